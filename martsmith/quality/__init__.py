"""Data quality audits and cleansing for the source tables."""
