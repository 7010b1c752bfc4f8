"""Health checks for a graph's sources."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from edgewise.graph import PropertyGraph
from edgewise.operators.queries import format_error_message
from edgewise.sources.mapping import ElementSource
from edgewise.sources.tables import create_local_df


class SourceCheck(NamedTuple):
    source: str
    kind: str
    readable: bool
    row_count: int | None
    error: str | None


_CHECK_SCHEMA = (
    "source string, kind string, readable boolean, row_count bigint, error string"
)


@dataclass(frozen=True)
class StatusReport:
    """The results of one health check of all sources. Nothing is cached between checks."""

    spark: SparkSession
    database: str
    checks: list[SourceCheck]

    @property
    def status(self) -> str:
        return (
            "connected"
            if any(check.readable for check in self.checks)
            else "disconnected"
        )

    @property
    def error(self) -> str | None:
        return (
            " | ".join(f"{c.source}: {c.error}" for c in self.checks if c.error) or None
        )

    def rows(self) -> DataFrame:
        """Return the report as one row per source."""
        rows = [(*check, self.status) for check in self.checks]
        return create_local_df(self.spark, rows, f"{_CHECK_SCHEMA}, status string")

    def document(self) -> DataFrame:
        """Return the report as a single nested record."""
        sources = [check._asdict() for check in self.checks]
        schema = "status string, database string, error string"
        schema += f", sources array<struct<{_CHECK_SCHEMA}>>"
        return create_local_df(
            self.spark, [(self.status, self.database, self.error, sources)], schema
        )


def constant_row(spark: SparkSession) -> DataFrame:
    """Return one row with ``result`` 1, as a probe that needs a working executor but no table."""
    return spark.range(0, 1, numPartitions=1).selectExpr("1 AS result")


def check_status(graph: PropertyGraph) -> StatusReport:
    """Read and count every source, reporting failures without aborting the remaining checks."""
    sources = graph.mapping.sources
    try:
        constant_row(graph.spark).first()
    except Exception as error:
        checks = [_build_failed_check(source, error) for source in sources]
    else:
        row_counts: dict[str, int] = {}
        checks = [_check_source(graph, source, row_counts) for source in sources]
    return StatusReport(graph.spark, graph.tables.name, checks)


def _check_source(
    graph: PropertyGraph, source: ElementSource, row_counts: dict[str, int]
) -> SourceCheck:
    try:
        graph.check_source(source)
        if source.table not in row_counts:
            row_counts[source.table] = graph.tables[source.table].count()
    except Exception as error:
        return _build_failed_check(source, error)
    return SourceCheck(source.label, source.kind, True, row_counts[source.table], None)


def _build_failed_check(source: ElementSource, error: Exception) -> SourceCheck:
    return SourceCheck(
        source.label, source.kind, False, None, format_error_message(error)
    )
