"""Session settings that the library relies on."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Without this, adaptive query execution (AQE) does not split a skewed join when the next step
# groups by the join key, which is the usual pattern for a join through a supernode.
_SPLIT_SKEWED_JOINS = "spark.sql.adaptive.forceOptimizeSkewedJoin"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    _SPLIT_SKEWED_JOINS: "true",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs cycle through more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Any other session also works."""
    builder = SparkSession.builder.appName("edgewise")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def enable_skew_join_splitting(spark: SparkSession) -> None:
    """Force AQE to split skewed joins, unless the session explicitly configures otherwise."""
    if spark.conf.get(_SPLIT_SKEWED_JOINS, None) is None:
        spark.conf.set(_SPLIT_SKEWED_JOINS, "true")


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count: shuffle partitions if set (at least one per core), or two per core."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        cores, int(spark.conf.get("spark.sql.shuffle.partitions", None) or 2 * cores)
    )


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone the session and apply ``settings`` without affecting queries in the original."""
    cloned = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        cloned.conf.set(name, str(value))
    return cloned


def bind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a DataFrame so that it is planned and executed with another session's settings."""
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, rows._jdf.logicalPlan()), spark
    )


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
