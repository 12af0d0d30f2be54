"""Spark jobs for groundwater and remediation monitoring data.

Field teams and laboratories upload spreadsheet workbooks: pumped and
re-infiltrated volumes, weekly water and oil depths, in-situ probe readings and
laboratory results, written in Brazilian Portuguese with decimal commas, day-first
dates and free-text remarks mixed into numeric columns.  This package turns those
uploads into typed tables and computes the reports built on them, as DataFrame
jobs that scale with the number of files, wells and readings.

Layout:

* ``functions`` - Column expressions: text folding, locale numbers, day-first
  dates, level remarks and field-note terms.
* ``sources``   - readers for the record tables, the cell table and workbook files.
* ``operators`` - DataFrame -> DataFrame operators (loading, periods, volumes,
  levels, chemistry, series, layouts, ingestion).
* ``plans``     - named jobs of ``(spark, base_dir)`` that read the tables and run
  the operators with their default parameters.
* ``streaming`` - Structured Streaming loaders.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
