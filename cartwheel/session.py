"""Session helpers: where durable intermediate and output tables are written.

Jobs never write to machine-local temporary folders. Durable data goes below
the shared folder named by ``spark.checkpoint.dir`` (or ``cartwheel.output.dir``
when a deployment wants outputs elsewhere; with neither set, below the shared
``spark.sql.warehouse.dir``). Each written table gets a fresh
run folder, so nothing that already exists is ever overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "cartwheel.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        # Fall back to the cluster's shared warehouse location, never a local temp folder.
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_cartwheel_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def durable_dir(spark: SparkSession) -> str:
    """A shared folder with the same path in every application, for work that a later run resumes."""
    for key in (OUTPUT_DIR_KEY, "spark.checkpoint.dir"):
        configured = spark.conf.get(key, None)
        if configured:
            return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Folder under which jobs write their result tables."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/cartwheel-tables"


def new_table_path(spark: SparkSession, name: str) -> str:
    """A path that no earlier run has used, for one written table."""
    return f"{output_dir(spark)}/{name}/run-{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    Reading the written files back cuts the lineage, so a lost executor
    re-reads the table instead of recomputing the whole job.
    """
    spark = df.sparkSession
    target = path or new_table_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def write_csv(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as header CSV files and return them read back with the same schema."""
    spark = df.sparkSession
    target = path or new_table_path(spark, name)
    df.write.mode("errorifexists").option("header", True).csv(target)
    return spark.read.schema(df.schema).option("header", True).csv(target)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
