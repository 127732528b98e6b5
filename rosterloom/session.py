"""Session settings and the shared folder for checkpoints."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from real
# shuffle sizes (broadcasting only sides measured below the threshold) and
# splits skewed partitions of hot keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # MIN/MAX/COUNT over Parquet answered from file footers (next upload id).
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(app_name: str = "rosterloom", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; the web UI stays off."""
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false") \
        .config("spark.ui.showConsoleProgress", "false")
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When it is unset and Spark runs in local mode, a fresh local folder is
    used; on a cluster an unset folder is an error, since a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterloom-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running rosterloom jobs")


_SHIPPED: dict[str, set] = {}


def ship_package(spark: SparkSession, package_dir: str) -> None:
    """Make a Python package importable in executor Python workers.

    Functions handed to ``mapInArrow`` or ``applyInPandas`` are pickled by
    reference to their module, so the module must exist on every executor;
    ``addPyFile`` distributes a zip of the package with the job (once per
    SparkContext and package).
    """
    import os
    import shutil

    sc = spark.sparkContext
    key = sc.applicationId
    package_dir = os.path.abspath(package_dir)
    done = _SHIPPED.setdefault(key, set())
    if package_dir in done:
        return
    parent, name = os.path.split(package_dir)
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="pyfiles-"), name), "zip", parent, name)
    sc.addPyFile(archive)
    done.add(package_dir)


def ship_rosterloom(spark: SparkSession) -> None:
    """Ship this library to the executors' Python workers."""
    import os

    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))


def materialize(df):
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    return a DataFrame reading it back: later steps start from the written
    rows (lineage is cut, the plan runs only once, and a lost executor costs
    a re-read rather than a recomputation)."""
    import uuid

    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/materialized-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
