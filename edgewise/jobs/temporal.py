"""Temporal graph jobs that depend on event order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from edgewise.jobs.film_sql import CONTACTS_CTE
from edgewise.operators import temporal
from edgewise.operators.topology import get_valid_edges
from edgewise.sources.films import PERSON_FEED, load_film_graph
from edgewise.sources.store import Output, write_output_table
from edgewise.sources.tables import Source, open_tables


def timed_rings(spark: SparkSession, source: Source, hours: float = 24) -> DataFrame:
    """Find temporal cycles through three people that complete within ``hours``.

    Such cycles suggest coordinated accounts. Timestamps must be strictly increasing, and parallel
    links produce separate cycles.
    """
    links = get_valid_edges(load_film_graph(spark, source), "CONNECTS_TO", once=True)
    return temporal.timed_rings(links, timedelta(hours=hours))


TIMED_RINGS_SQL = f"""
WITH {CONTACTS_CTE}
SELECT a.link_id AS first_link, b.link_id AS second_link, c.link_id AS third_link,
       a.src_id AS origin_id, epoch_us(c.created_at) - epoch_us(a.created_at) AS span_micros
FROM contacts a
JOIN contacts b ON b.src_id = a.dst_id AND b.created_at > a.created_at
JOIN contacts c ON c.src_id = b.dst_id AND c.created_at > b.created_at AND c.dst_id = a.src_id
WHERE a.src_id <> b.src_id AND b.src_id <> c.src_id AND c.src_id <> a.src_id
  AND c.created_at <= a.created_at + INTERVAL 24 HOURS
"""


def links_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each link with the sender's and receiver's cities as of its creation time.

    Joining on current values would leak future data. A link is dropped if either person didn't
    exist at that time.
    """
    graph = load_film_graph(spark, source)
    people = graph.tables["people"]
    changes = graph.tables["person_changes"]
    feed = PERSON_FEED.narrowed("city")
    enriched_links = temporal.join_endpoints_as_of(
        graph.edges("CONNECTS_TO"), feed, people, changes
    )
    return enriched_links.withColumnRenamed("key", "link_id")


LINKS_AS_OF_SQL = """
WITH states AS (
    SELECT person_id, '-infinity'::TIMESTAMP AS since, true AS alive, city FROM people
    UNION ALL
    SELECT person_id, changed_at, change_type = 'upsert', city FROM person_changes
    WHERE person_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY person_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT DISTINCT link_id, a.city AS src_city, b.city AS dst_city
FROM links
ASOF JOIN states a ON a.person_id = src_id AND created_at >= a.since
ASOF JOIN states b ON b.person_id = dst_id AND created_at >= b.since
WHERE a.alive AND b.alive
"""


def event_chain_edges(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Link each user's consecutive events and write them to the ``NEXT`` edge table.

    A user's journey can then be queried as a path. Each edge stores the time between its events.
    """
    edges = temporal.link_consecutive_events(
        open_tables(spark, source)["events"], "user_id", "event_id", "ts"
    )
    return write_output_table(edges, output, "NEXT")


EVENT_CHAIN_EDGES_SQL = """
SELECT user_id, event_id AS from_event, lead(event_id) OVER journey AS to_event,
       lead(micros) OVER journey - micros AS gap_micros
FROM (
    SELECT user_id, event_id, epoch_us(min(ts)) AS micros FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
WINDOW journey AS (PARTITION BY user_id ORDER BY micros, event_id)
QUALIFY to_event IS NOT NULL
"""
