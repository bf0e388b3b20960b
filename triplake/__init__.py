"""triplake: a PySpark batch and streaming analytics library for taxi-trip records.

Raw trip lines land as files; the library turns them into bronze, silver and gold
layers, a star schema and a set of reports, all as DataFrame plans that Catalyst
optimises and that run unchanged on a laptop or a cluster.

Subpackages:

- ``sources``: reading the raw tables with declared schemas; Parquet/CSV sinks and
  catalog registration.
- ``functions``: column expressions (time parts, label decoding, durations, formats).
- ``operators``: cleaning, quality rules, dimensional modelling, profiling, reports,
  delivery bookkeeping, approximate statistics, the zone-flow graph and models.
- ``plans``: the layered pipeline (bronze, silver, gold, star), full refresh and
  month refresh, plus one job function per query taking ``(spark, data_dir)``.
- ``streaming``: incremental ingestion and continuous reports with Structured
  Streaming.
"""

__version__ = "0.1.0"
