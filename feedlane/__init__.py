"""feedlane: click-stream, merchant-feed and model-training jobs on Spark DataFrames.

Packages:

* ``sources``   -- readers: project tables, message logs, sparse-feature lines, JDBC, document exports.
* ``functions`` -- column expressions: click payload decoding, JSON records, text, scoring.
* ``operators`` -- DataFrame-to-DataFrame transformations: cells, upserts, mappings, offsets,
  click aggregates, features and models.
* ``streaming`` -- Structured Streaming jobs: restartable click totals, audit ledger, key-value sink.
* ``plans``     -- runnable jobs of the form ``job(spark, data_dir) -> DataFrame`` over the
  project tables, one per supported query.
"""

__version__ = "0.1.0"
