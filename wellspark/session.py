"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less timestamps are compared in UTC, AQE
# re-plans joins and coalesces small shuffles, skewed joins are split.  Intermediate
# tables (checkpoints) are deleted once no DataFrame reads them.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "wellspark") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", os.environ.get("WELLSPARK_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without
    one gets a fresh folder of its own; a cluster session must name it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="wellspark-checkpoints-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder, for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a package importable by Python workers (once per session).

    Only jobs that run Python on executors need it.  A cluster normally has the
    package installed on every node; for development and local sessions the
    package folder is zipped on the driver and added with ``addPyFile``.
    """
    import importlib
    import zipfile
    from pathlib import Path

    root = Path(package_dir) if package_dir else Path(importlib.import_module("wellspark").__file__).parent
    sc = spark.sparkContext
    shipped = getattr(sc, "_wellspark_shipped", set())
    if str(root) in shipped:
        return
    archive = Path(tempfile.mkdtemp(prefix="wellspark-code-")) / f"{root.name}.zip"
    with zipfile.ZipFile(archive, "w") as zf:
        for path in root.rglob("*.py"):
            zf.write(path, path.relative_to(root.parent))
    sc.addPyFile(str(archive))
    shipped.add(str(root))
    sc._wellspark_shipped = shipped
