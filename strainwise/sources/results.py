"""Result tables that support safe overwrites and upserts on a plain file system.

Each write goes to a hidden directory that is then renamed to ``version=N``, so an interrupted job
leaves the previous state readable. Superseded versions are then archived, so any Parquet reader
sees only the current rows. A version is deleted only if the same table instance wrote it, as
happens across the micro-batches of a stream.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from strainwise import storage
from strainwise.operators.partitioning import keep_max_per_key

VERSION_PREFIX = "version="
MERGE_RULE_FILE = "_merge_rule.json"
# Lookups of up to this many keys use predicate pushdown to skip Parquet pages of PAGE_ROWS rows.
MAX_PUSHDOWN_KEYS = 1000
PAGE_ROWS = 1000


class SnapshotTable:
    """A versioned table that is fully overwritten by each write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        archive: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._archive = archive or f"{path}/_superseded"
        self._own_folders: set[str] = set()

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self.spark.read.schema(df.schema).parquet(self.commit(df.write.parquet))

    def commit(
        self, write_fn: Callable[[str], None], supersedes: Sequence[str] | None = None
    ) -> str:
        """Write the next version with ``write_fn``, replacing ``supersedes`` (default: all)."""
        supersedes = self._folders() if supersedes is None else supersedes
        version_dir = f"{self.path}/{VERSION_PREFIX}{self.version() + 1:010d}"
        storage.write_atomically(self.spark, write_fn, version_dir)
        self._own_folders.add(version_dir)
        for old_dir in supersedes:
            if old_dir in self._own_folders:
                self._own_folders.remove(old_dir)
                storage.delete(self.spark, old_dir)
            else:
                storage.move_to_dir(self.spark, old_dir, self._archive)
        return version_dir

    def version(self) -> int:
        """Return the latest version number, which equals the number of commits."""
        return int(next(iter(self._folders()), "0").rpartition("=")[2])

    def current_folders(self) -> list[str]:
        """Return the active version directories, newest first."""
        return self._folders()[:1]

    def read(self) -> DataFrame:
        """Read the current rows. An unwritten table reads as empty if its schema is known."""
        return self._read(self.current_folders())

    def _folders(self) -> list[str]:
        names = storage.list_dir(self.spark, self.path, f"{VERSION_PREFIX}*")
        return [f"{self.path}/{name}" for name in sorted(names, reverse=True)]

    def _read(self, version_dirs: Sequence[str]) -> DataFrame:
        if version_dirs:
            reader = (
                self.spark.read
                if self.schema is None
                else self.spark.read.schema(self.schema)
            )
            return reader.parquet(*version_dirs)
        if self.schema is None:
            raise FileNotFoundError(f"no result table has been written to {self.path}")
        return self.spark.createDataFrame([], self.schema).limit(0)


class UpsertTable(SnapshotTable):
    """A merge-on-read table that resolves each key to the row with the highest ``order``.
    A row that fails the SQL predicate ``live`` is a tombstone.

    Upserts write only their own rows and are idempotent and order-independent. Once
    ``merge_every`` versions of similar size accumulate, they are compacted into one, so a row is
    rewritten only when the version containing it grows by at least half.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None,
        key: Sequence[str],
        order: Sequence[str],
        live: str = "true",
        merge_every: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.key = key
        self.order = order
        self.live = live
        self.merge_every = merge_every
        if not storage.exists(spark, f"{path}/{MERGE_RULE_FILE}"):
            rule_json = json.dumps({"key": key, "order": order, "live": live})
            storage.write_text(spark, f"{path}/{MERGE_RULE_FILE}", rule_json)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, superseding lower-ordered rows per key, and read back the written rows."""
        if dirs_to_compact := self._piled_up():
            compacted_df = keep_max_per_key(
                self._read(dirs_to_compact), self.key, self.order
            )
            self._add(compacted_df.orderBy(*self.key), supersedes=dirs_to_compact)
        return self._add(df.sortWithinPartitions(*self.key), supersedes=[])

    def current_folders(self) -> list[str]:
        return self._folders()

    def unmerged(self) -> DataFrame:
        """Read all stored rows, including superseded ones."""
        return super().read()

    def touched_by(self, df: DataFrame) -> DataFrame:
        """Return the ``unmerged`` rows that match ``df`` on the first key column."""
        key_col = self.key[0]
        keys_df = df.select(key_col).distinct()
        if len(key_rows := keys_df.take(MAX_PUSHDOWN_KEYS + 1)) <= MAX_PUSHDOWN_KEYS:
            return self.unmerged().filter(
                col(key_col).isin([row[key_col] for row in key_rows])
            )
        return self.unmerged().join(keys_df, key_col, "left_semi")

    def merged(self, unmerged_df: DataFrame) -> DataFrame:
        """Deduplicate to the highest-ordered row per key and drop tombstones."""
        return keep_max_per_key(unmerged_df, self.key, self.order).filter(self.live)

    def read(self) -> DataFrame:
        return self.merged(self.unmerged())

    def _add(self, df: DataFrame, supersedes: Sequence[str]) -> DataFrame:
        writer = df.write.option("parquet.page.row.count.limit", PAGE_ROWS)
        return self.spark.read.schema(df.schema).parquet(
            self.commit(writer.parquet, supersedes)
        )

    def _piled_up(self) -> list[str]:
        """Select recent versions to compact, back to the oldest whose size is at most twice the
        combined size of all newer versions."""
        if len(version_dirs := self._folders()) < self.merge_every:
            return []
        sizes = [
            storage.get_dir_size(self.spark, version_dir)
            for version_dir in version_dirs
        ]
        running_totals = enumerate(zip(sizes, accumulate(sizes)), 1)
        n_eligible = max(
            (n for n, (size, total) in running_totals if 3 * size <= 2 * total),
            default=0,
        )
        return version_dirs[:n_eligible] if n_eligible >= self.merge_every else []


def open_result(spark: SparkSession, path: str) -> SnapshotTable | None:
    """Open the result table at ``path``, or return None if there is none."""
    if storage.exists(spark, rule_path := f"{path}/{MERGE_RULE_FILE}"):
        return UpsertTable(
            spark, path, None, **json.loads(storage.read_text(spark, rule_path))
        )
    return table if (table := SnapshotTable(spark, path)).version() else None
