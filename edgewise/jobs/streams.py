"""Streaming jobs that incrementally update stored tables.

Each job processes the available data and stops. A rerun with the same ``output`` processes only new
files. Use ``streaming.batches.start_stream`` to run the same updates continuously.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from edgewise.jobs.film_sql import CONTACTS_CTE
from edgewise.sources.films import FILM_SCHEMAS, PERSON_FEED, load_film_graph
from edgewise.sources.store import Output, Store
from edgewise.sources.tables import Source, open_tables
from edgewise.streaming import bursts, components, history, ingest, replies, totals
from edgewise.streaming.batches import Update, process_available

_DISTINCT_LINKS_CTE = "once AS (SELECT DISTINCT * FROM links WHERE src_id IS NOT NULL AND dst_id IS NOT NULL)"


def _consume_stream(
    spark: SparkSession, source: Source, output: Output, table: str, update: Update
) -> Store:
    stream = open_tables(spark, source).stream(table, FILM_SCHEMAS[table])
    return process_available(stream, Store(spark, output), update)


def stream_link_ingest(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Ingest deduplicated links into an edge or quarantine table and return daily counts.

    Duplicates are detected no matter how late they arrive. Links with a null endpoint or an unknown
    person are quarantined.
    """
    graph = load_film_graph(spark, source)
    update = partial(ingest.ingest_edges, graph, graph.source("CONNECTS_TO"))
    outcomes = ingest.read_outcomes(
        _consume_stream(spark, source, output, "links", update)
    )
    day = expr("date(received_at) AS received_day")
    return outcomes.groupBy(day, "outcome").agg(count("*").alias("link_count"))


STREAM_LINK_INGEST_SQL = f"""
WITH {CONTACTS_CTE}
SELECT received_at::DATE AS received_day, CASE
    WHEN src_id IS NULL OR dst_id IS NULL THEN 'null_end'
    WHEN link_id IN (SELECT link_id FROM contacts) THEN 'stored'
    ELSE 'dangling'
END AS outcome, count(DISTINCT link_id) AS link_count
FROM links GROUP BY ALL
"""


def stream_vertex_degrees(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Incrementally update each person's in-degree, out-degree and last activity time.

    Each distinct link is counted once, even if its endpoints are missing from the people table.
    """
    return totals.read_degrees(
        _consume_stream(spark, source, output, "links", totals.update_degrees)
    )


STREAM_VERTEX_DEGREES_SQL = f"""
WITH {_DISTINCT_LINKS_CTE}
SELECT person_id, count(*) FILTER (sends) AS out_degree, count(*) FILTER (NOT sends) AS in_degree,
       max(created_at) AS last_active_at
FROM (SELECT unnest([src_id, dst_id]) AS person_id, unnest([true, false]) AS sends, * FROM once)
GROUP BY person_id
"""


def stream_city_windows(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Count links by receiver city in 24-hour windows that slide every six hours.

    A late-arriving link updates the windows containing its event time, with no lateness limit.
    """
    people = open_tables(spark, source)["people"]
    update = partial(totals.update_city_windows, people, "24 hours", "6 hours")
    return totals.read_city_windows(
        _consume_stream(spark, source, output, "links", update)
    )


STREAM_CITY_WINDOWS_SQL = f"""
WITH {CONTACTS_CTE}
SELECT time_bucket(INTERVAL 6 HOURS, link.created_at) - to_hours(earlier) AS window_start, city,
       count(*) AS link_count, coalesce(sum(weight), 0)::BIGINT AS total_weight
FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier FROM contacts) link
JOIN people ON person_id = dst_id
WHERE link.created_at IS NOT NULL
GROUP BY ALL
"""


def stream_mutual_links(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Match each link with its replies: reverse links created within the following hour.

    A reply may arrive before the original link. Each match is stored once.
    """
    update = partial(replies.update_replies, timedelta(hours=1))
    return _consume_stream(spark, source, output, "links", update).read("replies")


STREAM_MUTUAL_LINKS_SQL = f"""
WITH {_DISTINCT_LINKS_CTE}
SELECT link.link_id, reply.link_id AS reply_id, link.src_id, link.dst_id,
       epoch_us(reply.created_at) - epoch_us(link.created_at) AS delay_micros
FROM once link JOIN once reply ON reply.src_id = link.dst_id AND reply.dst_id = link.src_id
WHERE link.src_id <> link.dst_id AND delay_micros BETWEEN 1 AND 3600000000
"""


def stream_fanout_alerts(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Alert when a sender contacts ten distinct people in a session with a five-minute gap timeout.

    Such bursts are typical of spam. A late-arriving link can extend a burst or merge two, in which
    case the stored alert is replaced.
    """
    update = partial(bursts.update_bursts, timedelta(minutes=5), 10)
    return bursts.read_alerts(_consume_stream(spark, source, output, "links", update))


STREAM_FANOUT_ALERTS_SQL = f"""
WITH {_DISTINCT_LINKS_CTE}, paused AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY src_id ORDER BY created_at) AS pause
    FROM once WHERE created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTES)
              OVER (PARTITION BY src_id ORDER BY created_at) AS burst
    FROM paused
)
SELECT src_id, min(created_at) AS first_at, max(created_at) AS last_at,
       count(*) AS link_count, count(DISTINCT dst_id) AS receivers
FROM numbered GROUP BY src_id, burst HAVING receivers >= 10
"""


def stream_person_history(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of people, handling late and duplicate changes.

    A version is valid from its change time until the person's next change. The row in the people
    table is the initial version.
    """
    update = partial(
        history.update_history, PERSON_FEED, open_tables(spark, source)["people"]
    )
    store = _consume_stream(spark, source, output, "person_changes", update)
    return history.read_history(PERSON_FEED, store)


STREAM_PERSON_HISTORY_SQL = """
WITH events AS (
    SELECT DISTINCT person_id, changed_at, change_id, change_type, name, age, city
    FROM person_changes
    WHERE person_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('upsert', 'delete')
    UNION ALL SELECT person_id, NULL, NULL, 'upsert', name, age, city FROM people
)
SELECT person_id, (count(*) FILTER (change_type = 'upsert') OVER timeline)::INT AS version_no,
       changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to, name, age, city
FROM events
WINDOW timeline AS (PARTITION BY person_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY change_type = 'upsert'
"""


def stream_components(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Incrementally update the connected components of all people referenced by a link.

    After each micro-batch, the stored components reflect all links processed so far.
    """
    store = _consume_stream(
        spark, source, output, "links", components.update_components
    )
    return components.read_components(store).toDF("person_id", "component_id")
