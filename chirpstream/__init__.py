"""Spark-native analytics for streams of social-media posts.

Posts arrive as raw JSON messages on a topic (or in collector archive
files).  The library decodes them once into typed rows, counts languages,
hashtags and client applications per arrival batch, keeps those counts in
partitioned history tables, and ranks and trends them with Spark SQL.

Sub-packages:

* ``functions`` - column expressions (JSON decoding, labels, minute buckets,
  tokenising) that stay inside Spark's code generation.
* ``sources``   - readers and writers for topics, archives and history tables.
* ``operators`` - ``DataFrame -> DataFrame`` transforms shared by batch jobs
  and streaming micro-batches.
* ``streaming`` - Structured Streaming jobs with checkpointed, idempotent
  history writes.
* ``plans``     - ready-made jobs that take ``(spark, tables_dir)`` and return
  the result frame.
"""

__version__ = "0.1.0"
