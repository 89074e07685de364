"""logtide: keyed event-log analytics on Spark DataFrames and Structured Streaming.

The library reads message logs landed in the Kafka record frame
(``key, value, topic, partition, offset, timestamp``) or consumed live, and turns
them into account balances, latest-value tables, colour vote counts with
retractions, tweet filters and document indexes, and incremental loads of
issue-tracker pages.

Subpackages:

* ``functions``  column expressions (JSON typing, white-space trimming, instants).
* ``sources``    record readers, page and text ingestion, record sinks.
* ``operators``  DataFrame -> DataFrame transforms, grouped by domain.
* ``plans``      ready-made jobs over a folder of tables, ``(spark, tables_dir)``.
* ``streaming``  Structured Streaming jobs with checkpoints and idempotent sinks.
"""

__version__ = "0.1.0"
