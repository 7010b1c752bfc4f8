"""Block-based message passing for algorithms where most arcs send a number in most supersteps.

One row per arc per superstep is too expensive for these. Instead, vertices are hash-partitioned
into blocks of bounded size, each task processes one block as NumPy arrays, and Spark shuffles a
single row per pair of sending and receiving blocks.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import IntegralType

from edgewise.functions.per_row import ship_with_tasks
from edgewise.plans.network import SuperstepRunner
from edgewise.plans.scratch import SavedFrame, stage
from edgewise.session import bind_to_session

Arrays = dict[str, np.ndarray]
SuperstepResult = tuple[Arrays, Arrays, Any]

_MESSAGE_SCHEMA = "block int, sender int, arrays binary, report binary"
# Sentinel sender id for the row that carries a block's own state to the next superstep.
_SELF_SENDER = -1


class GraphBlocks:
    """Approximately ``count`` half-edges, partitioned by vertex. All columns must be integers.

    A half-edge identifies its vertex by ``id`` and ``port``, and the opposite vertex by ``far`` and
    ``far_port``. Both halves of an edge must be present and share a ``lane``, which distinguishes
    parallel edges. Only a half-edge with a null ``far_port`` is unpaired; it receives zeros.

    Compute functions receive a block as arrays: ``id`` and ``port`` per vertex, and the ``kept``
    columns and ``vertex`` index per half-edge. Arrays are downcast to the smallest signed dtype.
    """

    def __init__(self, ends: DataFrame, count: int, kept: Sequence[str]) -> None:
        ship_with_tasks(_pack_block)
        self._spark = ends.sparkSession
        # Double the row count, since sorting a row costs about twice as much as scanning it.
        self._steps = SuperstepRunner(self._spark, 2 * count)
        num_blocks = self._steps.partitions
        assigned_df = ends.selectExpr(
            "*",
            f"pmod(hash(id, port), {num_blocks}) AS block",
            f"if(far_port IS NULL, {num_blocks}, pmod(hash(far, far_port), {num_blocks})) AS far_block",
        )
        packed_df = (
            self._placed(assigned_df)
            .groupBy("block")
            .applyInArrow(
                lambda rows: _pack_block(rows, num_blocks, kept),
                "block int, arrays binary",
            )
        )
        self._layout = self._steps.keep(self._placed(packed_df))

    def start(self, func: Callable[[Arrays], SuperstepResult]) -> SavedFrame:
        """Run the initial superstep. Like ``step``, but ``func`` receives only the block."""
        ship_with_tasks(func)

        def process_block(layout: pa.Table) -> pa.Table:
            (block,) = _unpickle_arrays(layout)
            return _serialize_messages(layout, block, *func(block))

        return self._kept(
            self._layout.rows.groupBy("block").applyInArrow(
                process_block, _MESSAGE_SCHEMA
            )
        )

    def step(
        self,
        func: Callable[[Arrays, Arrays, Arrays], SuperstepResult],
        messages: SavedFrame,
    ) -> SavedFrame:
        """Run one superstep and return the messages for the next.

        ``func`` receives a block, its state and the incoming messages per half-edge. It returns the
        next state, the outgoing messages per half-edge and a small report. Reports from all blocks
        are collected in the ``reports`` metric.
        """
        ship_with_tasks(func)

        def process_block(layout: pa.Table, block_messages: pa.Table) -> pa.Table:
            block, state, incoming = _deserialize_messages(layout, block_messages)
            return _serialize_messages(layout, block, *func(block, state, incoming))

        return self._kept(
            self._delivered(messages).applyInArrow(process_block, _MESSAGE_SCHEMA)
        )

    def read(
        self,
        func: Callable[[Arrays, Arrays, Arrays], Arrays],
        messages: SavedFrame,
        *names: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and stage the named output columns as 64-bit integers."""
        ship_with_tasks(func)

        def process_block(layout: pa.Table, block_messages: pa.Table) -> pa.Table:
            columns = func(*_deserialize_messages(layout, block_messages))
            return pa.table({name: columns[name].astype(np.int64) for name in names})

        rows = self._delivered(messages).applyInArrow(
            process_block, ", ".join(f"{n} long" for n in names)
        )
        return bind_to_session(
            stage(bind_to_session(rows, self._steps.session)), self._spark
        )

    def close(self) -> None:
        self._layout.release()

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._steps.partitions, "block")

    def _delivered(self, messages: SavedFrame) -> PandasCogroupedOps:
        messages_df = self._placed(messages.rows.drop("report"))
        return self._layout.rows.groupBy("block").cogroup(messages_df.groupBy("block"))

    def _kept(self, messages_df: DataFrame) -> SavedFrame:
        saved = self._steps.keep(messages_df, reports="collect_list(report)")
        return replace(
            saved, metrics={"reports": [*map(pickle.loads, saved.metrics["reports"])]}
        )


def is_integer_column(rows: DataFrame, name: str) -> bool:
    """Return whether a column has an integral type, as ``GraphBlocks`` requires."""
    return isinstance(rows.schema[name].dataType, IntegralType)


def assign_ports(ends: DataFrame, hubs_df: DataFrame) -> DataFrame:
    """Add ``port`` and ``far_port`` salts, spreading each hub's half-edges across its ``ports``."""
    return (
        ends.join(hubs_df, "id", "left")
        .join(hubs_df.toDF("far", "far_ports"), "far", "left")
        .selectExpr(
            *ends.columns,
            "pmod(hash(far), coalesce(ports, 1)) AS port",
            "pmod(hash(id), coalesce(far_ports, 1)) AS far_port",
        )
    )


def build_hub_port_links(hubs_df: DataFrame) -> DataFrame:
    """Build the half-edge pairs linking each hub's first port to each of its other ports."""
    ports_df = hubs_df.selectExpr("id", "explode(sequence(1, ports - 1)) AS other")
    return ports_df.selectExpr(
        "id", "id AS far", "stack(2, 0, other, other, 0) AS (port, far_port)"
    )


def _pack_block(rows: pa.Table, blocks: int, kept: Sequence[str]) -> pa.Table:
    """Pack a block's half-edges into one row of serialized arrays.

    Any two blocks store their shared edges in opposite orders, so messages are matched by position
    and need no destination ids.
    """
    half_edges = {
        name: rows[name].fill_null(0).to_numpy() for name in rows.column_names
    }
    src, src_port, dst, dst_port = (
        half_edges[name] for name in ("id", "port", "far", "far_port")
    )
    is_lower = (src < dst) | (src == dst) & (src_port < dst_port)
    ports = np.where(is_lower, src_port, dst_port), np.where(
        is_lower, dst_port, src_port
    )
    order = np.lexsort(
        (half_edges["lane"], *ports, np.minimum(src, dst), np.maximum(src, dst))
    )
    positions = np.arange(len(order))
    is_self_loop = (src == dst) & (src_port == dst_port)
    sort_key = np.where(
        np.where(is_self_loop[order], positions % 2, is_lower[order]),
        positions,
        ~positions,
    )
    order = order[np.lexsort((sort_key, half_edges["far_block"][order]))]

    vertex_keys = np.unique(src, return_inverse=True)[1] << 32 | src_port
    _, first_indices, vertex_indices = np.unique(
        vertex_keys, return_index=True, return_inverse=True
    )
    block = {
        "id": src[first_indices],
        "port": src_port[first_indices],
        "vertex": vertex_indices[order],
        "borders": np.searchsorted(
            half_edges["far_block"][order], np.arange(blocks + 1)
        ),
        **{name: half_edges[name][order] for name in kept},
    }
    return pa.table(
        {"block": rows["block"][:1], "arrays": [pickle.dumps(_narrowed(block))]}
    )


def _serialize_messages(
    layout: pa.Table, block: Arrays, state: Arrays, outgoing: Arrays, report: Any
) -> pa.Table:
    block_id, outgoing = layout["block"][0].as_py(), _narrowed(outgoing)
    rows = [
        (block_id, _SELF_SENDER, pickle.dumps(_narrowed(state)), pickle.dumps(report))
    ]
    for receiver, (start, stop) in enumerate(pairwise(block["borders"])):
        if start < stop or receiver == block_id:
            payload = {
                name: values[start:stop][::-1] for name, values in outgoing.items()
            }
            rows.append((receiver, block_id, pickle.dumps(payload), None))
    types = {
        "block": "int32",
        "sender": "int32",
        "arrays": "binary",
        "report": "binary",
    }
    return pa.table(dict(zip(types, zip(*rows))), pa.schema(types))


def _deserialize_messages(
    layout: pa.Table, messages: pa.Table
) -> tuple[Arrays, Arrays, Arrays]:
    (block,), (state, *payloads) = _unpickle_arrays(layout), _unpickle_arrays(
        messages.sort_by("sender")
    )
    padding = np.zeros(len(block["vertex"]) - int(block["borders"][-1]), np.int8)
    incoming = {
        name: np.concatenate([*(payload[name] for payload in payloads), padding])
        for name in payloads[0]
    }
    return block, state, incoming


def _unpickle_arrays(rows: pa.Table) -> list[Arrays]:
    return [pickle.loads(cell.as_buffer()) for cell in rows["arrays"]]


def _narrowed(arrays: Arrays) -> Arrays:
    def get_smallest_dtype(values: np.ndarray) -> np.dtype:
        return np.min_scalar_type(
            min(int(values.min(initial=0)), ~int(values.max(initial=0)))
        )

    return {
        name: values.astype(get_smallest_dtype(values))
        for name, values in arrays.items()
    }
