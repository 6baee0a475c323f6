"""keyloom: keyed-data jobs on Spark DataFrames.

The library computes what classic key/value data-algorithm jobs compute --
secondary sorting, top-N, joins with default values, distinct-value counts,
word-pair relative frequencies, ordered series and moving averages -- as lazy
DataFrame plans that Catalyst optimizes and Spark executes in parallel.

Subpackages:

* ``functions`` -- column expressions (splitting, strict number and time parsing,
  tokenizing) shared by every job.
* ``sources`` -- readers and writers: Parquet tables with fixed schemas, text
  lines, delimited files, Hadoop SequenceFiles, landed-file ingestion.
* ``operators`` -- reusable DataFrame -> DataFrame operators (joins,
  aggregations, ordering, series, word pairs, sketches, keyed upserts).
* ``plans`` -- end-to-end jobs bound to a folder of tables; each takes
  ``(spark, folder)`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
