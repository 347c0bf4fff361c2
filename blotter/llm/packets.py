"""Shuffle numeric arrays as compressed packets, for workloads where one row per item is too expensive.

A packet is a row with a `target`, a `source`, a `topic` and a payload of arrays. Spark partitions packets by
target. Using one row per token would require several times the corpus size in shuffle space.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import lengths_to_offsets, find_run_starts, split_batches
from blotter.llm.frames import Batches, map_batches, materialize

PACKET_SCHEMA = "target long, source long, topic string, amount long, payload binary"

_BATCH_BYTES = 2**23
# Payloads are large and already compressed.
_PARQUET_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(_BATCH_BYTES),
    "parquet.page.size.row.check.min": "1",
}


class Packet(NamedTuple):
    """A message from `source` to `target`. Spark can sum `amount` by topic without deserializing the payload."""

    target: int
    source: int
    topic: str
    amount: int = 0
    payload: bytes = b""

    def arrays(self) -> list[np.ndarray]:
        return [
            _decompress_array(*compressed) for compressed in pickle.loads(self.payload)
        ]


class Inbox:
    """The packets for one target, grouped by topic and sorted by source."""

    def __init__(self, target: int, packets: Iterable[Packet]):
        self.target = target
        self.packets: dict[str, list[Packet]] = defaultdict(list)
        for packet in sorted(packets, key=attrgetter("source")):
            self.packets[packet.topic].append(packet)

    def read(self, topic: str) -> list[np.ndarray]:
        """Return the topic's arrays, each concatenated across its packets."""
        return self.read_with_senders(topic)[2]

    def read_with_senders(
        self, topic: str
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return each packet's source and item count, along with the concatenated arrays from `read`."""
        payloads = [packet.arrays() for packet in self.packets[topic]]
        sources = np.array([packet.source for packet in self.packets[topic]], np.int64)
        sizes = np.array([len(arrays[0]) for arrays in payloads], np.int64)
        return sources, sizes, [np.concatenate(column) for column in zip(*payloads)]

    def keep(self, topic: str, *arrays: np.ndarray, source: int = 0) -> Packet:
        """Create a packet addressed to this inbox's target, to carry state to a later step."""
        return pack(self.target, source, topic, *arrays)

    def report(self, topic: str, amount: int) -> Packet:
        return Packet(self.target, self.target, topic, int(amount))

    def scatter(
        self, topic: str, targets: np.ndarray, *arrays: np.ndarray
    ) -> Iterator[Packet]:
        """Send each item to its target. `targets` must be sorted so that replies arrive in item order."""
        starts = find_run_starts(targets)
        return self.reply(
            topic, targets[starts], np.diff(starts, append=len(targets)), *arrays
        )

    def reply(
        self, topic: str, targets: np.ndarray, sizes: np.ndarray, *arrays: np.ndarray
    ) -> Iterator[Packet]:
        offsets = lengths_to_offsets(sizes)
        for target, start, end in zip(targets.tolist(), offsets, offsets[1:]):
            yield pack(
                target, self.target, topic, *[values[start:end] for values in arrays]
            )


def pack(target: int, source: int, topic: str, *arrays: np.ndarray) -> Packet:
    """Compress `arrays` into a packet whose `amount` is the first array's length. int64 values must be non-negative."""
    compressor = zstandard.ZstdCompressor(1)
    payload = pickle.dumps([_compress_array(values, compressor) for values in arrays])
    return Packet(target, source, topic, len(arrays[0]), payload)


def _compress_array(
    values: np.ndarray, compressor: zstandard.ZstdCompressor
) -> tuple[str, int, bytes]:
    """Compress an array. int64 counts and indices are split into byte planes, omitting all-zero high planes."""
    if values.dtype != np.int64:
        return values.dtype.str, 0, compressor.compress(values.tobytes())
    n_planes = int(values.max(initial=0)).bit_length() // 8 + 1
    planes = b"".join(
        (values >> 8 * plane).astype(np.uint8).tobytes() for plane in range(n_planes)
    )
    return "u1", n_planes, compressor.compress(planes)


def _decompress_array(dtype: str, n_planes: int, data: bytes) -> np.ndarray:
    values = np.frombuffer(zstandard.decompress(data), dtype)
    if not n_planes:
        return values
    return sum(
        plane.astype(np.int64) << 8 * i
        for i, plane in enumerate(np.split(values, n_planes))
    )


def packets_to_batches(packets: Iterable[Packet]) -> Iterator[list[list]]:
    buffer, n_bytes = [], 0
    for packet in packets:
        buffer.append(packet)
        n_bytes += len(packet.payload)
        if n_bytes >= _BATCH_BYTES:
            yield [list(column) for column in zip(*buffer)]
            buffer, n_bytes = [], 0
    if buffer:
        yield [list(column) for column in zip(*buffer)]


def iter_inboxes(batches: Batches) -> Iterator[Inbox]:
    row_batches = (
        zip(*batch.to_pydict().values())
        for batch in split_batches(batches, _BATCH_BYTES, "payload")
    )
    packets = (Packet(*row) for rows in row_batches for row in rows)
    return (
        Inbox(target, group) for target, group in groupby(packets, attrgetter("target"))
    )


def partition_by_target(packets: DataFrame, n_partitions: int) -> DataFrame:
    """Partition and sort packets by target. Targets are assigned round-robin, which balances better than hashing."""
    partition_id = F.pmod(
        F.col("target") + F.shiftright("target", 32), F.lit(n_partitions)
    ).cast("int")
    return packets.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "target"
    )


def map_inboxes(
    packets: DataFrame, func: Callable[[Inbox], Iterable[Packet]]
) -> DataFrame:
    """Apply `func` to each inbox and return the packets it emits."""

    def process_partition(batches: Batches):
        return packets_to_batches(
            packet for inbox in iter_inboxes(batches) for packet in func(inbox)
        )

    return map_batches(
        packets.select(*Packet._fields), process_partition, PACKET_SCHEMA
    )


def materialize_packets(packets: DataFrame, purpose: str, **write_options) -> DataFrame:
    return materialize(packets, purpose, **_PARQUET_OPTIONS, **write_options)


def filter_by_topics(packets: DataFrame, *topics: str) -> DataFrame:
    return packets.filter(F.col("topic").isin(*topics)).select(*Packet._fields)


def sum_amounts_by_topic(packets: DataFrame, *topics: str) -> list[int]:
    totals = [
        F.zeroifnull(F.sum(F.when(F.col("topic") == topic, F.col("amount"))))
        for topic in topics
    ]
    return list(filter_by_topics(packets, *topics).agg(*totals).first())
