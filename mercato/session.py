"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job session should carry. Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "mercato", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, progress logs and lineage checkpoints below it, so
    every executor and a restarted driver see the same files. When the setting
    is missing on a local session (tests, a laptop), a fresh folder is made and
    set; on a cluster a missing setting is an error, because a machine-local
    folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="mercato-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for one run of ``job``."""
    return f"{shared_root(spark)}/mercato/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` once as a table in the shared folder and continue from the copy.

    This cuts the lineage like a reliable checkpoint (a lost executor does not
    send Spark back through earlier steps), but computes ``df`` only once,
    where ``DataFrame.checkpoint`` on an unpersisted frame computes it twice.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/mercato/_steps/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread_out(df: DataFrame) -> DataFrame:
    """``df`` in at least as many partitions as the session runs tasks at once.

    A small file is read by one task. Steps that make many rows of each row are
    dealt to all cores by this; a large table is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)
