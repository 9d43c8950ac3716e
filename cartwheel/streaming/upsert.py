"""Versioned key-value tables updated once per micro-batch.

Rows lie in buckets by the hash of their key. An upsert rewrites only the buckets
that its batch touches, into a folder of its own, and then writes a small index that
names the current folder of every bucket: ``<table>/v<batch id>-<token>``, marked done
by Spark's ``_SUCCESS`` file. Readers follow the index of the highest completed batch,
so what a crash left half-written is never read and never in the way.

A batch replayed after a restart is always read to its end, because Spark then
expects its state to be committed again, but a version that is already complete
stays as it is. The stream's checkpoint lies beside its table, so both are found
again by a new application, or are lost together. Paths go through Hadoop's
FileSystem API, so the same code runs on HDFS, object stores or local disk.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import durable_dir

# Fixed for the life of a table: rows are found again by their bucket.
BUCKETS = 64
# New files that one micro-batch takes in. Every batch has fixed costs, so it takes many small files at once.
BATCH_BYTES = 512 * 1024 * 1024
INDEX_SCHEMA = "bucket int, folder string"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def stream_home(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """(checkpoint, table) folders of one job over one source, the same in every application."""
    key = hashlib.md5(source.encode("utf-8")).hexdigest()[:16]
    home = f"{durable_dir(spark)}/streams/{name}/{key}"
    return f"{home}/checkpoint", f"{home}/table"


def read_through(batch: DataFrame) -> None:
    """Run a batch without keeping its rows, so that its state is committed."""
    batch.write.format("noop").mode("overwrite").save()


def completed_versions(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("v"):
            continue
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if fs.exists(done):
            out.append((int(name[1:].split("-")[0]), status.getPath().toString()))
    return sorted(out)


def new_version(table: str, batch_id: int) -> str:
    """A fresh folder for one attempt at one batch."""
    return f"{table}/v{batch_id:012d}-{uuid.uuid4().hex[:8]}"


def write_buckets(rows: DataFrame, keys: list[str], folder: str) -> list[int]:
    """Write ``rows`` to ``folder`` by the bucket of their key, and return the buckets that got rows."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")
    # Rebalancing splits a crowded bucket over several tasks.
    rows.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
    return buckets_in(rows.sparkSession, folder)


def buckets_in(spark: SparkSession, folder: str) -> list[int]:
    fs, path, _ = _fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return sorted(int(name.split("=")[1]) for name in names if name.startswith("bucket="))


def bucket_paths(folder: str, buckets: list[int]) -> list[str]:
    return [f"{folder}/bucket={b}" for b in buckets]


def current_buckets(spark: SparkSession, table: str, before: int | None = None) -> dict[int, str]:
    """The folder of each bucket, relative to ``table``, in its newest version (of an earlier batch than ``before``)."""
    versions = [path for batch, path in completed_versions(spark, table) if before is None or batch < before]
    if not versions:
        return {}
    return {r["bucket"]: r["folder"] for r in spark.read.schema(INDEX_SCHEMA).parquet(versions[-1]).collect()}


def latest(spark: SparkSession, table: str, schema) -> DataFrame:
    folders = current_buckets(spark, table)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/{folder}" for folder in folders.values()])


def upsert_batch(
    changed: DataFrame, batch_id: int, table: str, keys: list[str], merge: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Put the rows of ``changed``, one per key, into the table, rewriting only their buckets.

    They replace the earlier rows of their ``keys``. With ``merge``, it gets the earlier and
    the new rows of the touched buckets together instead, and returns one row per key.
    """
    spark = changed.sparkSession
    if batch_id in dict(completed_versions(spark, table)):
        read_through(changed)
        return
    attempt = f"buckets/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    # Written first, so that the batch itself is computed once.
    touched = write_buckets(changed, keys, f"{table}/{attempt}/changes")
    folders, current = current_buckets(spark, table, before=batch_id), "changes"
    earlier = [f"{table}/{folders[b]}" for b in touched if b in folders]
    if earlier:
        rows = spark.read.schema(changed.schema).parquet(*bucket_paths(f"{table}/{attempt}/changes", touched))
        old = spark.read.schema(changed.schema).parquet(*earlier)
        rows = merge(old.unionByName(rows)) if merge else old.join(rows.select(*keys), keys, "left_anti").unionByName(rows)
        write_buckets(rows, keys, f"{table}/{attempt}/rows")
        current = "rows"
    folders.update(zip(touched, bucket_paths(f"{attempt}/{current}", touched)))
    index = spark.createDataFrame(sorted(folders.items()), INDEX_SCHEMA)
    index.coalesce(1).write.mode("errorifexists").parquet(new_version(table, batch_id))


def file_stream(spark: SparkSession, source: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``source``: a folder of files, or one file (its folder, filtered by name).

    A micro-batch takes new files up to ``BATCH_BYTES``, or up to ``max_files_per_trigger`` files if that is given.
    """
    fs, path, _ = _fs(spark, source)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)
