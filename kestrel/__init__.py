"""kestrel: keyed event-stream and word-count analytics on Apache Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``kestrel.operators``),
table and stream readers (``kestrel.sources``), writers to files and external stores
(``kestrel.sinks``), column helpers (``kestrel.functions``), ready-made jobs over the
landed tables (``kestrel.plans``) and Structured Streaming forms of the stateful jobs
(``kestrel.streaming``).

Every order-dependent operator takes an explicit order column (an arrival position such
as ``line_id`` or ``seq``) because Spark keeps no arrival order of its own.
"""

__version__ = "0.1.0"
