"""Session helpers: building a session for command-line runs, and finding the
shared folder where jobs cut lineage and publish their outputs.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``
(an HDFS/S3/ABFS path visible to every executor).  Nothing here falls back to
a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # A union of children that share a hash partitioning reports it; after
    # adaptive coalescing the children can disagree on the partition count,
    # and a join on such a union then fails.  The ledger jobs join on unions
    # of stored and new rows, so the report is switched off.
    "spark.sql.unionOutputPartitioning": "false",
}

#: Up to this size, Spark collects one side of a join and sends it to every executor.
BROADCAST_LIMITS = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")


def build_session(master: str | None = None, app_name: str = "tillbook",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses the checkpoint folder already set on the context, else the
    ``spark.checkpoint.dir`` setting of the session (and registers it on the
    context), else the SQL warehouse folder, which is shared storage on a
    cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_tillbook_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    return shared_root(spark)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark).rstrip('/')}/runs/{job}/{uuid.uuid4().hex}"


def joins_by_key(job: Callable) -> Callable:
    """Let ``job(spark, ...)`` deal out both sides of its joins by their key.

    Spark goes by the size of files, and a column of ids is many times larger in
    memory.  A job of dozens of joins would so collect more in the driver the
    larger the ledger is.  Tables marked with ``F.broadcast`` are still sent.  The
    session's own limits hold again when the job returns."""
    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        before = {key: spark.conf.get(key, None) for key in BROADCAST_LIMITS}
        try:
            for key in before:
                spark.conf.set(key, "-1")
            return job(spark, *args, **kwargs)
        finally:
            for key, value in before.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return run


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, survives lost
    executors, and gives a plain scan whose partitioning the planner does
    not assume anything about."""
    spark = df.sparkSession
    path = f"{shared_root(spark).rstrip('/')}/materialized/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
