"""Reading the landed tables and locating shared working storage."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

ARCHIVES = "archives"
ARCHIVE_MEMBERS = "archive_members"
ACCEL_READINGS = "accel_readings"
MODEL_RUNS = "model_runs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the landing catalogue, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh private folder, so tests can run unconfigured;
    a cluster session without it is an error, because executors cannot share
    a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="herdsense-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    A lost executor then costs a reread, not a recomputation, and the planner
    knows the table's size when it picks a join.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_package_on_workers(spark: SparkSession) -> None:
    """Make ``herdsense`` importable in Python workers (needed by pandas UDFs).

    A cluster deployment ships the package with ``--py-files`` or installs
    it on the nodes.  A local-mode session gets a zip of the package added
    with ``addPyFile`` once per context.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if getattr(sc, "_herdsense_shipped", False):
            return
        _ship(sc)
        sc._herdsense_shipped = True


_SHIP_LOCK = threading.Lock()


def _ship(sc) -> None:
    if sc.master.startswith("local"):
        import shutil

        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="herdsense-pkg-")
        archive = shutil.make_archive(
            os.path.join(out_dir, "herdsense"), "zip", os.path.dirname(pkg_dir), os.path.basename(pkg_dir)
        )
        sc.addPyFile(archive)
