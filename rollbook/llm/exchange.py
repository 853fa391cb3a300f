"""Shuffle large numbers of small rows by batching them into messages, each a single Spark row.

A sender serializes its rows into one Arrow message per address. With all-to-all routing, the message count
would grow quadratically with the data. Above `FAN_OUT` destinations, messages are therefore routed in hops,
as in a butterfly network: each hop resolves one more digit of the destination and merges senders' messages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.arrays import find_runs, sort_order

FAN_OUT = 1024
MESSAGE_SCHEMA = pa.schema({"address": pa.int64(), "content": pa.binary()})

_GROUPS_PER_TASK = 8


def repartition_groups(rows: DataFrame, key: str, num_groups: int) -> DataFrame:
    """Repartition by `key` so that each task gets a few memory-sized groups, regardless of data size."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        min(
            num_groups,
            max(num_groups // _GROUPS_PER_TASK, _GROUPS_PER_TASK * parallelism),
        ),
        key,
    )


class Exchange:
    """Routes rows with the given `schema` to destinations in the range [0, `num_destinations`)."""

    def __init__(self, schema: pa.Schema, num_destinations: int):
        self.schema, self.count = schema, num_destinations
        self._labelled = schema.append(pa.field("to", pa.int32()))
        self._strides = [1]
        while self._strides[0] * FAN_OUT < num_destinations:
            self._strides.insert(0, self._strides[0] * FAN_OUT)

    def send(
        self, rows: pa.RecordBatch, destinations: np.ndarray, sender_id: int
    ) -> pa.Table:
        """Pack rows into messages for their `destinations`. `sender_id` spreads the load across relays."""
        labelled = pa.record_batch(
            [*rows.columns, pa.array(destinations, pa.int32())], self._labelled
        )
        return _pack_messages(labelled, sender_id, self._strides[0])

    def route(self, parcels: DataFrame) -> GroupedData:
        """Shuffle messages through all hops and group them by their final destination `address`."""
        grouped = repartition_groups(parcels, "address", self.count).groupBy("address")
        for stride in self._strides[1:]:
            grouped = repartition_groups(
                self._relayed(grouped, stride), "address", self.count
            ).groupBy("address")
        return grouped

    def receive(self, parcels: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
        """Deserialize messages into a single record batch."""
        return self._unpacked(parcels).drop_columns("to")

    def _relayed(self, grouped: GroupedData, stride: int) -> DataFrame:
        def relay(parcels: pa.Table) -> pa.Table:
            return _pack_messages(
                self._unpacked(parcels), parcels["address"][0].as_py(), stride
            )

        return grouped.applyInArrow(relay, from_arrow_schema(MESSAGE_SCHEMA))

    def _unpacked(self, parcels: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
        batches = [
            pa.ipc.read_record_batch(payload.as_py(), self._labelled)
            for payload in parcels["content"]
        ]
        return pa.concat_batches(
            batches or [pa.RecordBatch.from_pylist([], self._labelled)]
        )


def _pack_messages(rows: pa.RecordBatch, sender_id: int, stride: int) -> pa.Table:
    routing_keys = rows["to"].to_numpy().astype(np.int64) // stride
    order = sort_order(routing_keys)
    rows, (starts, sizes) = rows.take(order), find_runs(routing_keys[order])
    payloads = [
        rows.slice(*run).serialize().to_pybytes()
        for run in zip(starts.tolist(), sizes.tolist())
    ]
    return pa.table(
        [routing_keys[order[starts]] * stride + sender_id % stride, payloads],
        MESSAGE_SCHEMA,
    )
