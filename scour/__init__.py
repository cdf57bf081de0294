"""scour: data-cleaning and exploratory reporting on Spark DataFrames.

The package audits dirty tables (duplicates, blanks, out-of-range values), repairs and
standardises columns, removes duplicates deterministically, fills gaps from related rows
or neighbouring years, and answers grouped, ranked and cumulative questions over the
cleaned data. Every operator is a ``DataFrame -> DataFrame`` function built from
built-in Spark expressions, so Catalyst sees one plan from the scan to the report.

Subpackages:

* ``functions``  column expressions: case/accent folding, text-to-number, dates, rounding
* ``operators``  generic audits, repairs, dedup, imputation, grouping and similarity
* ``sources``    Parquet tables, CSV ingest with rejects, table sinks
* ``plans``      the cleaning passes and reports of the three data sets
* ``streaming``  scheduled snapshot loads and incremental weekly loads
* ``jobs``       table-level entry points taking ``(spark, tables_dir)``
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
