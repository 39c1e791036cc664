"""lakeprep: data-lake preparation jobs on the public PySpark API.

Raw API responses and dropped files land in a raw JSON zone; the jobs in this
package turn them into deduplicated, trimmed, audited, date-partitioned Parquet
and build curated aggregates, enrichment joins and data-quality reports on top,
in batch or incrementally with Structured Streaming.

Layout:

* ``lakeprep.functions`` -- column expressions (time parsing, JSON checks, keys).
* ``lakeprep.operators`` -- ``DataFrame -> DataFrame`` transforms.
* ``lakeprep.sources`` / ``lakeprep.sinks`` -- readers and writers.
* ``lakeprep.plans`` -- whole jobs that read tables and compose operators.
* ``lakeprep.streaming`` -- the incremental and streaming jobs.

Importing the package starts nothing; every job takes a ``SparkSession``.
"""

__version__ = "0.1.0"
