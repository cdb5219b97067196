"""Session helpers: the shared folder for checkpoints and job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    On a cluster it must be configured. Only a local session without one gets a fresh
    folder of its own, since there every task runs on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="drivefleet-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def default_parallelism(spark: SparkSession) -> int:
    """The cluster's default parallelism, or the shuffle partition count without a context."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def partition_count(df) -> int | None:
    """How many partitions a DataFrame's plan has, or None where that is not visible."""
    try:
        return df.rdd.getNumPartitions()
    except Exception:
        return None


def work_location(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job's output."""
    root = checkpoint_root(spark)
    loc = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in loc or loc.startswith("file:"):
        os.makedirs(loc.replace("file:", "", 1), exist_ok=True)
    return loc


def unique_name(prefix: str) -> str:
    """A catalog-safe unique name, such as a database per job run."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Operators that run Python on executors (archive expansion, model fits) call this;
    it zips the installed package once per application and adds it with addPyFile,
    as one would pass --py-files when submitting a job.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    folder = tempfile.mkdtemp(prefix="drivefleet-pkg-")
    archive = os.path.join(folder, "drivefleet.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def materialize(df, label: str):
    """Write `df` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like checkpoint(), so later steps (an append and a report
    from the same rows) see exactly one computation of the data, but it writes
    columnar files instead of serialised rows and survives the loss of executors.
    """
    spark = df.sparkSession
    path = work_location(spark, label) + "/data"
    df.write.parquet(path)
    return spark.read.parquet(path)
