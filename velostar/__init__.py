"""velostar: a bike-share trip and weather warehouse built on Spark DataFrames.

The package turns raw monthly trip files, landed ZIP archives and weather API
documents into staged tables, a star schema (five dimensions around an
aggregated trip fact) and analyses of when, where and in what weather people
ride.

Sub-packages:

* ``functions``  - Column expressions (null tokens, wall-clock parsing, exact
  rounding, calendar keys, rain classes, distances).
* ``sources``    - Readers for the raw tables, ZIP archives and JSON documents.
* ``operators``  - DataFrame-to-DataFrame building blocks: cleaning,
  dimensions, the fact, profiling, statistics and approximate aggregates.
* ``plans``      - Jobs that read a folder of raw tables, write staged and
  warehouse tables, and return a result DataFrame.
* ``streaming``  - Structured Streaming versions of staging and counting.
"""

__version__ = "0.1.0"
