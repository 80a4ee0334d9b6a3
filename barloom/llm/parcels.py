"""Shuffle small integer records as compressed columnar messages.

One Spark row per word takes several times the size of the source text. Instead, a task packs all its records
for one *node* (a partition of bounded size) into a single row, a *message*. When the node count exceeds
the fan-out, records are routed over multiple hops, each resolving one digit of the destination id.
"""

import struct
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.llm.kernels import (
    Batches,
    Columns,
    map_batches,
    lengths_to_offsets,
    run_offsets,
)

MESSAGE_SCHEMA = "node int, label string, data binary"

_CODEC = "zstd"
# Record count and column count.
_HEADER_FORMAT = "<IB"

Inbox = dict[str, np.ndarray]
NodeKernel = Callable[[int, Inbox], Iterable[Columns]]


@dataclass(frozen=True)
class Exchange:
    nodes: int
    fan_out: int = 4096
    """Maximum number of nodes a task sends to in one hop."""

    def parcels(
        self, label: str, sender: int, destinations: np.ndarray, *columns: np.ndarray
    ) -> Columns:
        """Encode records from ``sender`` to ``destinations`` as columns matching ``MESSAGE_SCHEMA``."""
        return _encode_messages(
            self._strides[0], label, sender, (destinations, *columns)
        )

    def deliver(
        self, messages: DataFrame, kernel: NodeKernel, schema: str
    ) -> DataFrame:
        """Route messages and run ``kernel`` on each node that receives records.

        The inbox maps each label to an array with one row per column, starting with the destinations.
        """
        for stride, next_stride in pairwise(self._strides):
            messages = _map_nodes(
                messages,
                self.nodes + -self.nodes % stride,
                partial(_forward_messages, next_stride),
                MESSAGE_SCHEMA,
            )
        return _map_nodes(messages, self.nodes, kernel, schema)

    @property
    def _strides(self) -> list[int]:
        """Stride per hop. After a hop, each record is in the same group of ``stride`` nodes as its destination."""
        strides = [1]
        while strides[0] * self.fan_out < self.nodes:
            strides.insert(0, strides[0] * self.fan_out)
        return strides


def _map_nodes(
    messages: DataFrame, n_nodes: int, kernel: NodeKernel, schema: str
) -> DataFrame:
    def process_partition(batches: Batches):
        payloads_by_label = defaultdict(list)
        for batch in batches:
            node = batch["node"][0].as_py()
            for label, data in zip(
                batch["label"].to_pylist(), batch["data"].to_pylist()
            ):
                payloads_by_label[label].append(data)
        if payloads_by_label:
            yield from kernel(
                node,
                {
                    label: np.hstack([*map(_decode_message, payloads)])
                    for label, payloads in payloads_by_label.items()
                },
            )

    return map_batches(
        messages.repartitionById(n_nodes, "node"), process_partition, schema
    )


def _forward_messages(stride: int, node: int, inbox: Inbox) -> Iterable[Columns]:
    return (
        _encode_messages(stride, label, node, records)
        for label, records in inbox.items()
    )


def _encode_messages(stride: int, label: str, sender: int, records: Columns) -> Columns:
    """Build one compressed message per next-hop node, using delta and zigzag encoding split into minimal byte planes."""
    if not len(records[0]):
        return []
    node_groups = records[0] // stride
    order = np.argsort(
        (node_groups - node_groups.min()).astype(
            np.min_scalar_type(np.ptp(node_groups))
        ),
        kind="stable",
    )
    offsets, planes = run_offsets(node_groups[order]), []
    for column in records:
        values = column.astype(
            np.int32
            if max(int(column.max()), -int(column.min())) < 1 << 30
            else np.int64
        )[order]
        deltas = values - np.roll(values, 1)
        deltas[offsets[:-1]] = values[offsets[:-1]]
        zigzag = ((deltas << 1) ^ (deltas >> 8 * deltas.itemsize - 1)).view(
            f"u{deltas.itemsize}"
        )
        shifts = range(0, max(int(zigzag.max()).bit_length(), 1), 8)
        planes.append([(zigzag >> shift).astype(np.uint8) for shift in shifts])
    byte_widths, planes = bytes(map(len, planes)), sum(planes, [])

    def pack_message(start: int, end: int) -> bytes:
        body = pa.compress(
            b"".join(plane[start:end] for plane in planes), _CODEC, asbytes=True
        )
        return (
            struct.pack(_HEADER_FORMAT, end - start, len(byte_widths))
            + byte_widths
            + body
        )

    data = [pack_message(start, end) for start, end in pairwise(offsets.tolist())]
    return (
        node_groups[order[offsets[:-1]]] * stride + sender % stride,
        [label] * len(data),
        data,
    )


def _decode_message(data: bytes) -> np.ndarray:
    (n_records, n_columns), header_size = struct.unpack_from(
        _HEADER_FORMAT, data
    ), struct.calcsize(_HEADER_FORMAT)
    offsets = lengths_to_offsets(
        np.frombuffer(data, np.uint8, n_columns, header_size)
    ).tolist()
    body = pa.decompress(
        data[header_size + n_columns :], n_records * offsets[-1], _CODEC, asbytes=True
    )
    planes = np.frombuffer(body, np.uint8).reshape(offsets[-1], n_records)
    deltas = np.empty((n_columns, n_records), np.int64)
    for column, (start, end) in zip(deltas, pairwise(offsets)):
        zigzag = planes[end - 1].astype(np.min_scalar_type(256 ** (end - start) - 1))
        for plane in planes[start : end - 1][::-1]:
            zigzag = zigzag << 8 | plane
        column[:] = ((zigzag >> 1) ^ -(zigzag & 1)).view(f"i{zigzag.itemsize}")
    return deltas.cumsum(axis=1, out=deltas)
