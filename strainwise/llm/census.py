"""Corpus-wide counting of hashed n-grams, shuffling only a few bytes per n-gram.

The corpus is hash-partitioned into chunks of bounded size. Each chunk pre-aggregates its hashes and
sends the partial counts to the buckets that own them, packed into one row per bucket. Each bucket
responds to a chunk with those of its hashes that occur in more than one document. An n-gram costs
at most one entry per chunk however frequent it is, which avoids skew. Chunk assignment depends only
on row hashes, so a retried task sends the same messages.

As the number of buckets grows, each row holds fewer entries. Before rows become too small, the
shuffle switches to two stages: a chunk packs one row per group of buckets, and a relay repacks the
rows from a group of chunks into one row per bucket. With a group size of ``sqrt(n_chunks)``, a
relay is as large as a chunk, and rows still hold tens of entries at 100 TB. The results are the
same either way.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from strainwise.llm.words import to_binary_array, opens_run, to_utf8_buffers
from strainwise.operators.partitioning import get_shuffle_partitions, get_task_slots

# A task needs about 20 times this much memory. Larger chunks shuffle fewer, larger rows.
CHUNK_BYTES = 4 << 20
# Above this many chunks, rows hold ten entries or fewer and a two-stage shuffle becomes cheaper.
MAX_DIRECT_CHUNKS = 1 << 16


def estimate_chunk_count(df: DataFrame, n_bytes: Column, chunk_bytes: int) -> int:
    """Return the number of chunks of about ``chunk_bytes`` needed for rows of ``n_bytes`` each.

    There is at least one chunk per task slot, to keep all cores busy.
    """
    total_bytes = df.agg(F.sum(n_bytes)).first()[0] or 0
    return max(math.ceil(total_bytes / chunk_bytes), get_task_slots(df))


def repartition_by_index(df: DataFrame, index_col: str, n_indices: int) -> DataFrame:
    """Repartition by assigning the ``n_indices`` values of a column to partitions round-robin."""
    n_partitions = min(n_indices, get_shuffle_partitions(df))
    return df.repartitionById(n_partitions, col(index_col))


def partition_into_chunks(df: DataFrame, n_chunks: int, *key_cols: str) -> DataFrame:
    """Hash ``key_cols`` into a ``chunk`` column and shuffle each chunk into a single partition."""
    chunk = coalesce(pmod(xxhash64(*key_cols), lit(n_chunks)).cast("int"), lit(0))
    return repartition_by_index(df.withColumn("chunk", chunk), "chunk", n_chunks)


class DistributedHashCounter:
    """Counts hashes through one exchange between chunks and an equal number of buckets.

    With 32-bit keys, about one in a few thousand hashes collides with another in its bucket,
    regardless of corpus size. Collisions can only overestimate a count. A holder is the numeric id
    of a document that contains the hash; responses report the minimum holder for each key.

    A relayed row identifies a group of chunks or buckets by its first member, and its ``lanes``
    column stores each entry's offset within that group.
    """

    def __init__(self, n_chunks: int, key_type: type, holder_type: type) -> None:
        self.n_chunks = n_chunks
        self.key_type = key_type
        self.holder_type = holder_type
        self._group = (
            1 if n_chunks <= MAX_DIRECT_CHUNKS else math.isqrt(n_chunks - 1) + 1
        )
        self._lanes = ["lanes"] if self._group > 1 else []
        packed_fields = (
            f"{name} binary" for name in ("keys", "counts", "holders", *self._lanes)
        )
        self.message_schema = ", ".join(["chunk int", "bucket int", *packed_fields])

    def messages(self, chunk: int, hashes: np.ndarray, holders: np.ndarray) -> pa.Table:
        """Pre-aggregate a chunk's hashes and pack the partial counts into messages to buckets."""
        counter_ids = self._counters(hashes)
        order = np.argsort(counter_ids)
        run_starts = np.flatnonzero(opens_run(counter_ids[order]))
        distinct_hashes = hashes[order[run_starts]]
        return self._packed(
            "bucket",
            chunk=np.full(len(run_starts), chunk),
            bucket=self._buckets(distinct_hashes),
            keys=distinct_hashes.astype(self.key_type),
            counts=np.diff(run_starts, append=len(order)).astype(np.uint32),
            holders=np.minimum.reduceat(
                holders.astype(self.holder_type)[order], run_starts
            ),
        )

    def answers(self, messages: DataFrame, *fields: str) -> DataFrame:
        """Return each chunk's ``keys`` that occur more than once in the corpus.

        ``fields`` selects from the corpus-wide ``counts``, the minimum ``holders``, and the
        ``holder_chunks`` that contain those holders.
        """
        incoming = self._relayed(messages, "chunk", "bucket")
        buckets = repartition_by_index(incoming, "bucket", self.n_chunks).groupBy(
            "bucket"
        )
        response_schema = f"{self.message_schema}, holder_chunks binary"
        responses = buckets.applyInArrow(
            lambda table: self._answer(table), response_schema
        )
        projected = responses.select("chunk", "bucket", "keys", *fields, *self._lanes)
        return self._relayed(projected, "bucket", "chunk")

    def delivered(self, responses: DataFrame) -> GroupedData:
        """Group responses by chunk, ready to be cogrouped with the documents."""
        keyed = responses.withColumn("chunk", coalesce("chunk", lit(0)))
        return repartition_by_index(keyed, "chunk", self.n_chunks).groupBy("chunk")

    def look_up(
        self, responses: pa.Table, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes found in ``responses``, and their positions in the
        unpacked response fields."""
        response_ids = field(responses, "keys", self.key_type).astype(np.uint64)
        if self.key_type is np.uint32:
            response_ids |= self._members(responses, "bucket").astype(np.uint64) << 32
        if not len(response_ids):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        order = np.argsort(response_ids)
        counter_ids = self._counters(hashes)
        positions = order[
            np.searchsorted(response_ids[order], counter_ids).clip(max=len(order) - 1)
        ]
        found = np.flatnonzero(response_ids[positions] == counter_ids)
        return found, positions[found]

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * np.uint64(self.n_chunks) >> 32

    def _counters(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to counter ids that sort by bucket."""
        if self.key_type is np.uint32:
            return self._buckets(hashes) << 32 | hashes.astype(np.uint32)
        return hashes

    def _per_key(self, table: pa.Table, column: str) -> np.ndarray:
        n_keys = (
            np.diff(to_utf8_buffers(table["keys"])[1])
            // np.dtype(self.key_type).itemsize
        )
        return np.repeat(table[column].to_numpy(), n_keys)

    def _members(self, table: pa.Table, group_col: str) -> np.ndarray:
        """Recover each entry's chunk or bucket id from its row's group and its own offset."""
        group_starts = self._per_key(table, group_col)
        return (
            group_starts + field(table, "lanes", np.uint16)
            if self._lanes
            else group_starts
        )

    def _packed(self, group_col: str, **entries: np.ndarray) -> pa.Table:
        """Pack consecutive entries with the same ``chunk`` and ``bucket`` into one row. Whichever
        of the two is named by ``group_col`` only needs to be in the same group."""
        route = {
            name: entries.pop(name).astype(np.int32) for name in ("chunk", "bucket")
        }
        if self._lanes:
            entries["lanes"] = (route[group_col] % self._group).astype(np.uint16)
            route[group_col] -= entries["lanes"]
        run_starts = np.flatnonzero(
            opens_run(route["chunk"]) | opens_run(route["bucket"])
        )
        offsets = np.append(run_starts, len(route["chunk"]))
        packed = {
            name: to_binary_array(values, offsets) for name, values in entries.items()
        }
        return pa.table({name: ids[run_starts] for name, ids in route.items()} | packed)

    def _relayed(self, df: DataFrame, sender_col: str, receiver_col: str) -> DataFrame:
        """Repack rows keyed by (sender, receiver group) as rows keyed by (sender group, receiver)."""
        if not self._lanes:
            return df
        dtypes = {
            "keys": self.key_type,
            "counts": np.uint32,
            "holders": self.holder_type,
            "holder_chunks": np.uint32,
        }
        payload_dtypes = {
            name: dtype for name, dtype in dtypes.items() if name in df.columns
        }

        def repack(table: pa.Table) -> pa.Table:
            entries = {
                name: field(table, name, dtype)
                for name, dtype in payload_dtypes.items()
            }
            entries[sender_col] = self._per_key(table, sender_col)
            entries[receiver_col] = self._members(table, receiver_col)
            order = np.argsort(field(table, "lanes", np.uint16), kind="stable")
            return self._packed(
                sender_col, **{name: values[order] for name, values in entries.items()}
            )

        keyed = df.withColumn(
            "senders", col(sender_col) - col(sender_col) % self._group
        )
        shuffled = keyed.repartition(
            get_shuffle_partitions(df), "senders", receiver_col
        )
        return shuffled.groupBy("senders", receiver_col).applyInArrow(repack, df.schema)

    def _answer(self, messages: pa.Table) -> pa.Table:
        keys = field(messages, "keys", self.key_type)
        chunks = self._members(messages, "chunk")
        order = np.argsort(keys)
        is_run_start = opens_run(keys[order])
        run_starts = np.flatnonzero(is_run_start)
        run_ids = np.empty(len(keys), np.int64)
        run_ids[order] = np.cumsum(is_run_start) - 1

        counts = field(messages, "counts", np.uint32)[order]
        totals = np.add.reduceat(counts, run_starts, dtype=np.int64)
        holders = field(messages, "holders", self.holder_type)
        min_holders = np.minimum.reduceat(holders[order], run_starts)
        candidate_chunks = np.where(
            holders == min_holders[run_ids], chunks, self.n_chunks
        )
        holder_chunks = np.minimum.reduceat(candidate_chunks[order], run_starts)

        duplicates = np.flatnonzero(totals[run_ids] > 1)
        duplicate_runs = run_ids[duplicates]
        return self._packed(
            "chunk",
            chunk=chunks[duplicates],
            bucket=np.full(len(duplicates), messages["bucket"][0].as_py()),
            keys=keys[duplicates],
            counts=totals[duplicate_runs].clip(max=2**32 - 1).astype(np.uint32),
            holders=min_holders[duplicate_runs],
            holder_chunks=holder_chunks[duplicate_runs].astype(np.uint32),
        )


def field(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    """Unpack all rows of a packed binary column into one flat array."""
    return to_utf8_buffers(table[name])[0].view(dtype)
