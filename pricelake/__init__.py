"""pricelake: stock-price analytics for three markets as Spark DataFrame jobs.

The library loads landed price lines, raw CSV price files and JSON quote
responses, merges them into one keyed daily price table, reduces it to
month-end rows and month-over-month changes, checks a new snapshot against an
old one, tracks download failures and retries, and prepares retrieval-assisted
prompts for natural-language questions about the data.

Modules:

* ``functions``  column expressions shared by every job (date parsing, ticker
  keys, labels, text cleaning).
* ``sources``    readers and writers: landed tables, raw CSV files, CSV
  snapshot trees, JDBC, and versioned table publishing.
* ``operators``  pure DataFrame transforms, one module per domain.
* ``plans``      the jobs: read landed tables, run operators, publish results.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
