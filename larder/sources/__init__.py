"""Parquet, CSV and file stream readers for the three feeds."""
