"""rivulet: text and log stream analytics on Spark DataFrames and Structured Streaming.

Subpackages:

- ``functions``: native column expressions (tokeniser, field extraction, UTF-8 repair, trims,
  log-line parsing, window starts).
- ``operators``: ``DataFrame -> DataFrame`` building blocks; they work unchanged on tables
  and on streams (inside ``foreachBatch`` where they aggregate).
- ``sources``: readers for landed tables, watched directories, Flume event files, log files,
  sockets and Kafka.
- ``streaming``: the micro-batch runner, sinks, checkpointed state and offset bookkeeping.
- ``plans``: the jobs, each a function of ``(spark, base_dir)`` over the named tables.
"""

__version__ = "0.1.0"
