"""meterstream: usage billing and text stream jobs on Apache Spark.

The library turns raw record frames of message topics (key, value, topic,
partition, offset, broker timestamp) into billing reports and text analytics.
Every job is a DataFrame plan, so the same operators serve batch backfills over
Parquet exports of a topic and Structured Streaming jobs over a live topic.

Subpackages:

- ``functions``: column expressions (billable units, record keys, periods,
  word splitting, tagged JSON codec).
- ``sources``: readers and writers of record frames (Parquet folders, Kafka).
- ``operators``: DataFrame-to-DataFrame building blocks (window totals,
  last arrivals, late marks, report merging, word counts, audits).
- ``plans``: complete batch jobs over a folder of tables.
- ``streaming``: the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
