"""Export a graph as JSON Lines of node and relationship records, and read the export back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.types import StructType

from edgewise.functions import elements, json
from edgewise.graph import PropertyGraph
from edgewise.plans.frames import estimate_size_bytes, union_all
from edgewise.sources.files import Location
from edgewise.sources.store import Store

_TABLES = {"vertex": "nodes", "edge": "relationships"}

# JSON is about ten times the size of its source tables, so larger inputs are compressed by default.
_PLAIN_TABLE_BYTES = 32 << 20


def export_json(
    graph: PropertyGraph, store: Store, compression: str | None = None
) -> None:
    """Write the graph's deduplicated elements to the ``nodes`` and ``relationships`` tables.

    The output is partitioned by source, and each record schema is committed with the files.
    Previous exports remain on disk. External tools can locate the current export without this
    library: ``notes.folders`` in the latest JSON file in ``_manifests`` lists the two folders,
    relative to the output root.

    ``compression`` is a Spark text file codec, or 'none'. By default, source tables totalling more
    than 32 MiB are exported with gzip, to files that end in ``.gz``.
    """
    if compression is None:
        input_tables = {source.table for source in graph.mapping.sources}
        input_bytes = sum(
            estimate_size_bytes(graph.tables[table]) for table in input_tables
        )
        compression = "gzip" if input_bytes > _PLAIN_TABLE_BYTES else "none"
    options = {"compression": compression, "zlib.compress.level": "BEST_SPEED"}
    output_dfs, source_metadata = [], {}
    for source in graph.mapping.sources:
        df = graph.distinct_frame(source)
        record = elements.to_json_record(
            source.kind, graph.property_types([source]), df.columns
        )
        records = df.select(record.alias("record"))
        name, table = (
            source.id_prefix.rstrip(":").replace(":", "-"),
            _TABLES[source.kind],
        )
        source_metadata[name] = {
            "table": table,
            "schema": records.schema["record"].dataType.jsonValue(),
        }
        json_lines = records.select(json.to_json_text(col("record")).alias("value"))
        output_dfs.append(
            json_lines.withColumns({"source": lit(name), "table": lit(table)})
        )
    with store.commit() as txn:
        tables = dict.fromkeys(_TABLES.values(), ["value"])
        txn.split(
            union_all(output_dfs),
            col("table"),
            tables,
            "text",
            ["source"],
            options=options,
        )
        txn.notes["sources"] = source_metadata
        txn.notes["folders"] = {
            table: txn.paths(table)[0].removeprefix(f"{store.folder}/")
            for table in tables
        }
        for name in source_metadata:
            Location(store.spark, _source_folder(txn, name)).make_folder()


def read_export(store: Store) -> dict[str, DataFrame]:
    """Read each exported source as raw ``document`` lines and ``record`` parsed with its schema."""
    options = {**json.JSON_OPTIONS, "mode": "FAILFAST"}
    dfs = {}
    for name, metadata in store.notes["sources"].items():
        lines = store.spark.read.text(_source_folder(store, name))
        record = from_json("value", StructType.fromJson(metadata["schema"]), options)
        dfs[name] = lines.select(col("value").alias("document"), record.alias("record"))
    return dfs


def _source_folder(store: Store, name: str) -> str:
    (table_folder,) = store.paths(store.notes["sources"][name]["table"])
    return f"{table_folder}/source={name}"
