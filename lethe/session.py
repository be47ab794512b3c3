"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import zipfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "lethe") -> SparkSession:
    """A local session with UTC times, adaptive execution and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.speculation", "false")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written plans, checkpoints and job state.

    It is the cluster's ``spark.checkpoint.dir``, a path or a URI. Where a
    local session names none, a fresh folder is made and set as the
    checkpoint folder for the rest of the session; on a cluster every node
    would write to its own disk, so a missing folder is an error there.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        current = sc.getCheckpointDir()
    if not current:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="lethe-work-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reaches."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def finished_folders(spark: SparkSession, parent: str) -> list[str]:
    """Names of the folders in ``parent`` whose writing job ended, sorted; none if ``parent`` is missing."""
    path = spark._jvm.org.apache.hadoop.fs.Path(parent)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
    return sorted(n for n in names if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{parent}/{n}/_SUCCESS")))


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable in executor tasks (``--py-files`` at run time).

    A cluster normally installs the library on every node; this covers
    sessions where it is only on the driver. The package is zipped into the
    driver's temporary folder, from which Spark serves it to the executors,
    once per session.
    """
    pkg = os.path.abspath(package_dir or os.path.dirname(os.path.abspath(__file__)))
    key = (spark.sparkContext.applicationId, pkg)
    if key in _SHIPPED:
        return
    name = os.path.basename(pkg)
    target = os.path.join(tempfile.mkdtemp(prefix="lethe-py-"), f"{name}.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.join(name, os.path.relpath(full, pkg)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)


def materialize(df):
    """Compute a small, reused intermediate once and cut its lineage.

    The rows are written to the session's checkpoint folder (the shared
    ``spark.checkpoint.dir`` on a cluster), so every later use reads them
    instead of re-running the joins that built them, and a lost executor
    does not send the job back through that lineage.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
