"""wattline: energy-meter readings from landed exports to trusted, query-ready tables on Spark.

The package is organised by what a data team touches:

* ``functions``  column expressions (parsing, UTC time parts, surrogate keys)
* ``sources``    readers and writers of files and stored tables
* ``operators``  DataFrame -> DataFrame building blocks (curation, dimensions,
                 measures, merges, type 2 history, quality, billing, analytics)
* ``plans``      runnable jobs that chain operators and store layers
* ``streaming``  Structured Streaming variants of the ingestion and curation jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
