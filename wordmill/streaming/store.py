"""Tables in a shared folder that grow by one committed slice per micro-batch.

Each attempt at a micro-batch writes its slices into new folders named by the
batch and a fresh attempt id, and then an empty marker
``<root>/_commits/<batch>.<attempt>``. Readers only see committed attempts, so
a micro-batch that failed half way is simply redone in new folders when Spark
replays it, and a batch replayed after its commit is skipped: each change is
applied exactly once and nothing is overwritten.

Every ``compact_every`` batches a table's slices are merged into a base, and
readers need only the last base and the slices after it. What a micro-batch
reads therefore doesn't grow with the number of batches before it.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

COMPACT_EVERY = 8
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A batch then saves what it changed in the state, not the whole files that hold it.
SAVE_CHANGES = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


class TableStore:
    """Parquet tables under ``root`` on any Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_every = compact_every
        self.attempt = uuid.uuid4().hex[:12]
        # Listed once per store object (one micro-batch), then kept current by commit().
        self._known: dict[int, str] | None = None

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _commits(self) -> dict[int, str]:
        """The committed attempt of every batch, from one folder listing."""
        if self._known is None:
            fs, p = self._fs_path(f"{self.root}/_commits")
            names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
            self._known = {int(batch): attempt for batch, _, attempt in (n.partition(".") for n in names)}
        return self._known

    def last_committed(self, before: int | None = None) -> int | None:
        return max((b for b in self._commits() if before is None or b < before), default=None)

    def is_committed(self, batch: int) -> bool:
        return batch in self._commits()

    def commit(self, batch: int) -> None:
        """Publish this attempt's output for ``batch``."""
        fs, p = self._fs_path(f"{self.root}/_commits/{batch}.{self.attempt}")
        fs.create(p, False).close()
        self._commits()[batch] = self.attempt

    def _folder(self, name: str, kind: str, batch: int) -> str:
        return f"{self.root}/{name}/{kind}-{batch}.{self._commits().get(batch, self.attempt)}"

    def _write(self, df: DataFrame, folder: str, bucket: str | None) -> None:
        if bucket is not None:
            # Each bucket's rows lie together in a file: readers skip the pages of other buckets.
            df = df.sortWithinPartitions(bucket)
        df.write.parquet(folder)

    def append(self, name: str, df: DataFrame, batch: int, bucket: str | None = None) -> None:
        """Write the rows that ``batch`` adds to a table."""
        self._write(df, self._folder(name, "slice", batch), bucket)

    def read_slice(self, name: str, batch: int | None, schema: StructType) -> DataFrame:
        """The rows that one batch added."""
        if batch is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._folder(name, "slice", batch))

    def read_appended(self, name: str, schema: StructType) -> DataFrame:
        """All committed rows of a table that has no bases."""
        folders = [self._folder(name, "slice", b) for b in sorted(self._commits())]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def base_due(self, batch: int) -> bool:
        """Whether ``batch`` merges the slices into new bases."""
        return (batch + 1) % self.compact_every == 0

    def write_base(self, name: str, df: DataFrame, batch: int, bucket: str | None = None) -> None:
        """Write the merged rows of a table up to ``batch``; every table with bases does so when ``base_due``."""
        self._write(df, self._folder(name, "base", batch), bucket)

    def changes(
        self, name: str, upto: int | None, schema: StructType, bucket: str | None = None, where: Column | None = None
    ) -> DataFrame:
        """The last base of a table and the slices after it, up to ``upto`` (which may be the batch being applied).

        ``bucket`` is the integer column the table's files are sorted by, and
        ``where`` a condition on it that spares reading most other rows.
        """
        if upto is None:
            return self.spark.createDataFrame([], schema)
        done = [b for b in self._commits() if b <= upto]
        base = max((b for b in done if self.base_due(b)), default=None)
        folders = [] if base is None else [self._folder(name, "base", base)]
        folders += [self._folder(name, "slice", b) for b in sorted({*done, upto}) if base is None or b > base]
        if where is None:
            return self.spark.read.schema(schema).parquet(*folders)
        full = StructType([*schema.fields, StructField(bucket, IntegerType())])
        return self.spark.read.schema(full).parquet(*folders).where(where).select(*schema.names)


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started inside keep their state on disk by RocksDB, unless the session names another state store."""
    chosen, save_changes = spark.conf.get(STATE_STORE), spark.conf.get(SAVE_CHANGES, None)
    spark.conf.set(STATE_STORE, ON_DISK if chosen == IN_MEMORY else chosen)
    spark.conf.set(SAVE_CHANGES, save_changes or "true")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, chosen)
        if save_changes is None:
            spark.conf.unset(SAVE_CHANGES)


def run_available(stream: DataFrame, apply_batch, root: str) -> None:
    """Pass all input now available through ``apply_batch`` in micro-batches, resuming from progress saved in ``root``."""
    writer = stream.writeStream.outputMode("update").foreachBatch(apply_batch).option("checkpointLocation", f"{root}/_checkpoint")
    with state_on_disk(stream.sparkSession):
        writer.trigger(availableNow=True).start().awaitTermination()


def append_available(stream: DataFrame, root: str) -> DataFrame:
    """Add what the stream gives for all input now available to a table in ``root``, each row once; returns the whole table."""
    writer = stream.writeStream.format("parquet").option("path", f"{root}/rows").option("checkpointLocation", f"{root}/_checkpoint")
    with state_on_disk(stream.sparkSession):
        writer.trigger(availableNow=True).start().awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{root}/rows")


def file_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files that land in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)
