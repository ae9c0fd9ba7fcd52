"""Ingestion of CSV exports into the strictly typed listings table, with data quality audits."""
