"""loko: water-quality logger data on Spark.

Loggers in fishponds record water temperature, pH and dissolved oxygen and
export text files. This package turns those exports into one deduplicated,
published sensor table and answers the questions asked of it (snapshots,
series, summaries, threshold and data-quality reports, SQL), all as Spark
DataFrame plans.

Layout:

* ``loko.sources``   reading the project tables, raw export lines and the store
* ``loko.functions`` column expressions (names, headers, timestamps, units)
* ``loko.operators`` DataFrame -> DataFrame operators
* ``loko.plans``     end-to-end jobs over a folder of tables
* ``loko.streaming`` incremental ingest with Structured Streaming
"""

__version__ = "0.1.0"
