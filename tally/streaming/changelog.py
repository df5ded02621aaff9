"""Shared pieces of the streaming jobs: sources, versioned sinks and restart-safe runs.

A *changelog table* is a folder of ``batch=<id>`` sub-folders, each written by
``foreachBatch`` for one micro-batch.  Overwriting a batch's own folder makes a replayed batch
(after a failure between the sink write and the checkpoint commit) idempotent; readers take,
per key, the row of the newest batch, or merge the rows of all batches where each holds only what
that batch added.  Together with the checkpointed source offsets and state this gives exactly-once
results across stops and restarts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.plans.storage import is_dir, list_names, path_exists

BATCH = "batch"

# Files per micro-batch when reading a table folder as a stream.
FILES_PER_TRIGGER = 16


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` as a stream of Parquet files.

    A table stored as a folder is read as that folder; a single ``<name>.parquet`` file is read
    through its parent folder with a file-name filter.  New files appear as new micro-batches.
    """
    path = os.path.join(tables_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH}={batch_id}")


def write_batch(
    df: DataFrame, root: str, batch_id: int, *, partition_by: Sequence[str] = ()
) -> None:
    """Write one micro-batch's rows to ``root/batch=<id>``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(root, batch_id))


def committed_batches(spark: SparkSession, root: str, before: int | None = None) -> list[int]:
    """Batch ids with a committed folder under ``root`` (``_SUCCESS`` present)."""
    ids = []
    for entry in list_names(spark, root):
        if entry.startswith(f"{BATCH}=") and path_exists(spark, os.path.join(root, entry, "_SUCCESS")):
            bid = int(entry.split("=", 1)[1])
            if before is None or bid < before:
                ids.append(bid)
    return sorted(ids)


def read_batches(
    spark: SparkSession, root: str, schema: str, *, before: int | None = None
) -> DataFrame:
    """All committed batch folders of ``root`` (with a ``batch`` column); empty when none."""
    ids = committed_batches(spark, root, before)
    if not ids:
        return spark.createDataFrame([], f"{schema}, {BATCH} int")
    paths = [batch_path(root, i) for i in ids]
    return spark.read.option("basePath", root).parquet(*paths)


def latest_batch(
    spark: SparkSession, root: str, schema: str, *, before: int | None = None
) -> DataFrame:
    """The newest committed batch folder of a snapshot table (empty when none)."""
    ids = committed_batches(spark, root, before)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(root, ids[-1]))


def latest_rows(changes: DataFrame, keys: Sequence[str], version: str = BATCH) -> DataFrame:
    """Per key, the row from the newest version (changelog to current table)."""
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return changes.withColumn("_v", F.row_number().over(w)).filter("_v = 1").drop("_v", version)


def run_until_caught_up(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    output_mode: str = "update",
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now through ``sink``, with progress in ``checkpoint``.

    Restarting with the same checkpoint resumes after the last committed micro-batch.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


# State kept in RocksDB, in bounded memory beside the heap, of which each batch saves only its changes.
STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, unless the session names a state store itself."""
    wanted = {} if spark.conf.get(f"{STATE_STORE}.providerClass", None) else STATE_SETTINGS
    added = {k: v for k, v in wanted.items() if spark.conf.get(k, None) is None}
    try:
        for key, value in added.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


SNAPSHOT = "snapshot"
# Batches written after the newest snapshot before :func:`current_table` writes a new one.
SNAPSHOT_EVERY = 32


def _snapshots(spark: SparkSession, root: str) -> list[int]:
    ids = []
    for entry in list_names(spark, root):
        if entry.startswith(f"{SNAPSHOT}=") and path_exists(spark, os.path.join(root, entry, "_SUCCESS")):
            ids.append(int(entry.split("=", 1)[1]))
    return sorted(ids)


def current_table(
    spark: SparkSession,
    root: str,
    schema: str,
    keys: Sequence[str] = (),
    *,
    merge: Callable[[DataFrame], DataFrame] | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame:
    """The current table of a changelog: newest row per key, or all rows put together by ``merge``.

    Reads the newest snapshot (the current table as of some batch) plus only the batches after
    it.  When ``snapshot_every`` or more batches follow the newest snapshot, a new snapshot is
    written first, so reading cost stays bounded as batches accumulate; nothing is deleted.
    """
    combine = merge and (lambda rows: merge(rows.drop(BATCH))) or (lambda rows: latest_rows(rows, keys))
    snaps = _snapshots(spark, root)
    base_id = snaps[-1] if snaps else -1
    later = [b for b in committed_batches(spark, root) if b > base_id]
    if len(later) >= snapshot_every:
        merged = _merge(spark, root, schema, combine, base_id, later)
        merged.write.mode("overwrite").parquet(os.path.join(root, f"{SNAPSHOT}={later[-1]}"))
        base_id, later = later[-1], []
    return _merge(spark, root, schema, combine, base_id, later)


def _merge(
    spark: SparkSession, root: str, schema: str, combine: Callable[[DataFrame], DataFrame], base_id: int, later: list[int]
) -> DataFrame:
    if base_id >= 0:
        base = spark.read.schema(schema).parquet(os.path.join(root, f"{SNAPSHOT}={base_id}"))
    else:
        base = spark.createDataFrame([], schema)
    base = base.withColumn(BATCH, F.lit(base_id))
    if not later:
        return base.drop(BATCH)
    changes = spark.read.option("basePath", root).parquet(*[batch_path(root, b) for b in later])
    return combine(base.unionByName(changes.withColumn(BATCH, F.col(BATCH).cast("int"))))
