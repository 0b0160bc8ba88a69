"""Raw table schemas and readers for Parquet, CSV and landed exports."""
