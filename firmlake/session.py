"""SparkSession creation and the configuration that the jobs are tuned for."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Duplicate company keys fan out the branch join, so split skewed partitions at a lower size.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Lets a task keep one sketch per sector and city in memory, avoiding sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Recording the Python call site of every column slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scope_lock = threading.Lock()
_open_scopes: Counter = Counter()
_original_conf_values: dict = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("firmlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings within a `with` block.

    When scopes overlap across threads, the last one to exit restores the original value.
    """
    with _scope_lock:
        for key, value in settings.items():
            _original_conf_values.setdefault((spark, key), spark.conf.get(key, None))
            _open_scopes[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _scope_lock:
            for key in settings:
                _open_scopes[spark, key] -= 1
                if _open_scopes[spark, key]:
                    continue
                del _open_scopes[spark, key]
                if (value := _original_conf_values.pop((spark, key))) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all of the session's tasks run on this machine."""
    return spark.sparkContext.master.startswith("local")


def is_single_jvm(spark: SparkSession) -> bool:
    """Return whether all of the session's tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"
