"""Session settings and shared-storage helpers.

Jobs that store tables (cleaned postings, reports, streaming sinks and their
checkpoints) write under the shared folder that the cluster names in
``spark.checkpoint.dir``. That folder must be visible to every executor, so
jobs never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs at any size: adaptive execution re-plans joins
# and partition counts from runtime statistics, and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(app_name: str = "hirescope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a folder under the session's warehouse
    directory is set. A warehouse on local disk serves only sessions whose
    tasks all run on this machine, so on a cluster it is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        if folder.startswith(("file:", "/")) and not sc.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to storage that all executors share: "
                             f"the warehouse {folder} is on local disk")
        sc.setCheckpointDir(folder)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return f"{checkpoint_root(spark)}/hirescope/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written as Parquet to a new folder of the shared storage and
    read back: one pass over the plan, and a lost executor never forces the
    plan to be recomputed.
    """
    spark = df.sparkSession
    target = fresh_folder(spark, name)
    df.write.parquet(target)
    return spark.read.parquet(target)
