"""Table-level jobs: each takes ``(spark, tables_dir)``, reads the named Parquet tables
under ``tables_dir`` and returns the result as a DataFrame. Jobs whose purpose is to
produce a table write it to a new location under the shared scratch folder and return
it read back; raw tables are never modified."""
