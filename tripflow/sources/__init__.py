"""Data sources and sinks: Parquet tables, published versions, archives and databases."""
