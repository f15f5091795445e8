"""Readers for the raw sources: Parquet tables, CSV and JSON exports, and relational databases."""
