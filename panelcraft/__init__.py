"""panelcraft: turn messy statistical tables into complete, analysis-ready panels on Spark.

Modules:
  functions  - Column expressions for labels, dates and numbers
  sources    - raw tables, delivered CSV files, CSV sinks
  operators  - DataFrame -> DataFrame building blocks (cleaning, panels, allocation, schema discovery, quality)
  plans      - end-to-end jobs that read tables and write panels
  streaming  - incremental versions of the ingest and panel jobs
"""

__version__ = "0.1.0"
