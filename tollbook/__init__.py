"""tollbook: token usage and cost analytics on Apache Spark.

Raw collector output (gateway counter samples, provider usage and cost reports,
organisation daily reports, flat-fee plans and manual uploads) is turned into
one windowed fact table of usage and cost.  On top of that table the package
serves dashboard and report queries, source freshness monitoring, capped
backfill and data-quality audits.

Layout:

* ``tollbook.functions``  - column expressions (provider rules, grids, money).
* ``tollbook.sources``    - table readers and payload decoders.
* ``tollbook.operators``  - DataFrame-to-DataFrame building blocks.
* ``tollbook.plans``      - runnable jobs taking ``(spark, folder)``.
* ``tollbook.streaming``  - Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
