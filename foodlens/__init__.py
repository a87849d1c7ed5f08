"""foodlens: country-level food-security indicators as Spark DataFrame jobs.

The package reads landed statistical extracts (wide indicator matrices, nested
analysis records, JSON payloads, spreadsheet grids and raw CSV lines), cleans
and reshapes them into typed panels, resolves country names and codes, selects
latest or as-of observations, enriches them with income, GDP and map shapes,
and publishes rankings, shares and time series as chart-ready tables.

Layout:

* ``functions``  Column expressions (number and date parsing, phase helpers).
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, reshaping,
  ranking, joins with dimensions, metrics).
* ``sources``    Readers for landed tables, CSV lines, spreadsheet grids, JSON
  payloads and web pages, and the single-file chart sink.
* ``plans``      Dataset pipelines and chart tables composed from operators.
* ``streaming``  Incremental versions of the analysis and payload pipelines.
* ``jobs``       Entry points taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
