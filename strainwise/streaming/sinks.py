"""Start streaming queries and write their micro-batches idempotently to persistent tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from strainwise.sources.results import UpsertTable
from strainwise.storage import exists, materialize, write_atomically

# Errors raised when a table version is superseded while it is being read.
MISSING_VERSION_ERRORS = ("FILE_NOT_EXIST", "PATH_NOT_FOUND", "FileNotFoundException")
MAX_READ_ATTEMPTS = 5
# Defaults unless overridden by the session: keep state on disk rather than on the heap, and
# upload only the changelog for each micro-batch.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Maximum files per micro-batch, and whether to stop after processing the available input."""

    files_per_trigger: int = 1
    drain: bool = False


@dataclass(frozen=True)
class RunningStream:
    """A started query, a ``read`` function for its output, and an optional upstream ``feeder``."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    feeder: StreamingQuery | None = None

    def result(self) -> DataFrame:
        """Return the current result, as a snapshot isolated from later batches if still running."""
        if not self.query.isActive:
            return self.read()
        for _ in range(MAX_READ_ATTEMPTS - 1):
            try:
                return materialize(self.read())
            except (PySparkException, Py4JJavaError) as error:
                if not any(marker in str(error) for marker in MISSING_VERSION_ERRORS):
                    raise
        return materialize(self.read())

    def catch_up(self) -> DataFrame:
        """Block until all available input has been processed, then return the result."""
        for query in self._queries():
            query.processAllAvailable()
        return self.result()

    def wait(self) -> DataFrame:
        """Block until the stream finishes or is stopped, then return its result."""
        while not self.query.awaitTermination(1):
            if self.feeder and (upstream_error := self.feeder.exception()):
                self.query.stop()
                raise upstream_error
        return self.stop()

    def stop(self) -> DataFrame:
        """Stop the stream and return its current result."""
        for query in self._queries():
            query.stop()
        return self.read()

    def _queries(self) -> list[StreamingQuery]:
        return [self.feeder, self.query] if self.feeder else [self.query]


class IdempotentBatchTable:
    """A plain Parquet table with one partition per micro-batch. Replayed batches are ignored."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self.pattern = f"{path}/batch=*"

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch unless it has already been written."""
        if not exists(self._spark, batch_dir := f"{self._path}/batch={batch_id}"):
            write_atomically(self._spark, batch_df.write.parquet, batch_dir)

    def read(self) -> DataFrame:
        """Read the rows of all micro-batches."""
        if not exists(self._spark, self._path):
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(self._path).drop("batch")


def append_to_table(stream_df: DataFrame, output: str, trigger: Pace) -> RunningStream:
    """Append every row exactly once using Spark's Parquet sink."""
    spark = stream_df.sparkSession
    table_path = f"{output}/table"
    query = _start(
        spark,
        stream_df.writeStream.format("parquet").option("path", table_path),
        output,
        trigger,
    )
    return RunningStream(
        query, lambda: spark.read.schema(stream_df.schema).parquet(table_path)
    )


def upsert_counts(
    counts_df: DataFrame, key_cols: Sequence[str], output: str, trigger: Pace
) -> RunningStream:
    """Upsert changed rows of a streaming aggregate. ``n_samples`` must increase monotonically."""
    table = UpsertTable(
        counts_df.sparkSession,
        f"{output}/table",
        counts_df.schema,
        key_cols,
        ["n_samples"],
    )
    query = for_each_batch(
        counts_df, lambda df, _: table.upsert(df), output, trigger, "update"
    )
    return RunningStream(query, table.read)


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    output: str,
    trigger: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``batch_handler`` must be idempotent, as batches can replay."""
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(batch_handler)
    return _start(stream_df.sparkSession, writer, output, trigger)


def _start(
    spark: SparkSession, writer: DataStreamWriter, output: str, trigger: Pace
) -> StreamingQuery:
    if trigger.drain:
        writer = writer.trigger(availableNow=True)
    with _use_state_store_conf(spark):
        return writer.option("checkpointLocation", f"{output}/checkpoint").start()


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults temporarily, since a query copies the session config on start."""
    # State partitions are never coalesced and each adds overhead per batch, so use one per core.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
    }
    defaults = STATE_STORE_CONF | shuffle_conf
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
