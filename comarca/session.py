"""Build a SparkSession tuned for these jobs. The library also works with any other session."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

from comarca.runtime import is_local

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streaming jobs checkpoint in every micro-batch, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One country can hold a large share of all rows, so splitting a skewed join is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("comarca").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark):
        _apply_local_defaults(spark)
    return spark


def _apply_local_defaults(spark: SparkSession) -> None:
    defaults = {
        "spark.sql.shuffle.partitions": min(
            spark.sparkContext.defaultParallelism, os.cpu_count() or 1
        ),
        # On a local disk, listing directories on the driver is faster than scheduling a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 10_000,
    }
    spark_conf = spark.sparkContext.getConf()
    for key, value in defaults.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
