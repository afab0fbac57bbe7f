"""Table sources and sinks for Parquet, catalogs and relational databases."""
