"""Column expressions shared by the jobs: money, dates, parsing, text and distance."""
