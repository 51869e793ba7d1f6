"""Plain Parquet tables with declared schemas and atomic commits."""
