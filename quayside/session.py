"""Session helpers: where jobs keep their tables, and scoped settings.

Every job that writes a lake table needs a location that all executors can
reach.  On a cluster that is the shared folder named by ``spark.checkpoint.dir``;
jobs read it from the session and never fall back to a machine-local folder
there.  Only a local-mode session without that setting gets a fresh folder
under the system temporary directory, which is what tests and single-machine
runs want.
"""

from __future__ import annotations

import contextlib
import re
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job tables and stream checkpoints.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on the
    SparkContext).  When neither is set and the session runs in local mode, a
    new folder is made and registered as the checkpoint folder; a cluster
    session without the setting is an error, because a machine-local folder
    would not be visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder: jobs keep their tables and "
            "stream checkpoints there"
        )
    root = tempfile.mkdtemp(prefix="quayside-")
    sc.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared root and read it back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, e.g. for a per-run database."""
    clean = re.sub(r"[^a-z0-9_]", "_", prefix.lower())
    return f"{clean}_{uuid.uuid4().hex[:10]}"


@contextlib.contextmanager
def scoped_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set session settings for the duration of an eager action, then restore them."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def dynamic_overwrite(spark: SparkSession):
    """Overwrite only the partitions that a write produces rows for."""
    return scoped_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"})


def partition_writes(spark: SparkSession):
    """Settings for writes into many table partitions.

    Rows reach the writer through a rebalance by partition value.  Adaptive
    execution splits a hot partition value over several tasks.  It may join
    small ones, which saves the cost of hundreds of tiny tasks, but must leave a
    task for every core, however few bytes there are: otherwise one task would
    write hundreds of partition folders one after another.
    """
    return scoped_conf(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        },
    )
