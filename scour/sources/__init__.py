"""Table sources and sinks: Parquet tables, CSV ingest with rejects, table writes."""
