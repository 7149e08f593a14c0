"""Session settings the jobs rely on, applied at run time to a given session."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# SQL settings that every job needs: times are computed and shown in UTC, and
# adaptive execution re-plans joins and partition counts from runtime sizes
# (broadcast only below the measured threshold, split skewed join partitions).
_SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A union of two tables that are partitioned alike need not stay so once adaptive execution has
    # merged partitions on one side only; rows of one key would then end up in two tasks.
    "spark.sql.unionOutputPartitioning": "false",
    # Python workers get long texts in small batches, so that their memory doesn't grow with the length of texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4194304",
    # JSON with repeated keys is valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


_SHIPPED: set[str] = set()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs depend on and ship the package to workers."""
    for key, value in _SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark application).

    Python functions that run in tasks are pickled by reference to their
    module, so workers must be able to import ``eventweave``. The archive is
    built in a temporary folder of the driver; ``addPyFile`` sends it out.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="eventweave-"), "eventweave"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="eventweave")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps never recompute it.

    The files survive the loss of any executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without a setting gets a fresh scratch folder,
    which is then registered as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if root:
        if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="eventweave-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def subfolders(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> list[str]:
    """Names of the finished tables below ``path``, in any store that Spark reads; none if it doesn't exist."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    store = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(root):
        return []
    found = [s.getPath() for s in store.listStatus(root) if s.isDirectory()]
    return [p.getName() for p in found if store.exists(hadoop.Path(p, marker))]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run's output."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
