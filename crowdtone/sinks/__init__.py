"""Sinks for enriched rows: Parquet tables, a search index, and JSON document exports."""
