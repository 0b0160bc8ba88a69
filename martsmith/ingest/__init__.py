"""Ingestion and profiling of raw CSV exports landed by upstream systems."""
