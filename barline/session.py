"""Spark session helpers and the shared store folder used by writing jobs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "spark.barline.store"


def build_session(app_name: str = "barline", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str = "8g") -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that small shuffle outputs become broadcast
    joins at run time and skewed join partitions are split.  Driver memory
    only takes effect when this call starts the JVM.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.driver.maxResultSize", "4g")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh folder of its
    own; a cluster session without one is a configuration error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    path = tempfile.mkdtemp(prefix="barline-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def store_root(spark: SparkSession) -> str:
    """Folder that holds the tables written by the jobs.

    ``spark.barline.store`` names it; otherwise it lies under the shared
    checkpoint folder.  Spark gives each application a checkpoint folder of its
    own below the configured one; the store lies beside those, so that another
    application finds the tables and resumes the streams.
    """
    found = spark.conf.get(STORE_CONF, None)
    if found:
        return found.rstrip("/")
    shared = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir():
        shared = shared.rsplit("/", 1)[0]
    root = shared + "/barline-store"
    spark.conf.set(STORE_CONF, root)
    return root


def store_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([store_root(spark), *parts])


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs that run pandas functions on executors pickle them by reference to
    this package, so the package is zipped and added with ``addPyFile``,
    the programmatic form of ``--py-files``; Spark copies it to every node.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="barline-pyfiles-")
    archive = os.path.join(out_dir, f"barline-{sc.applicationId}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def task_slots(spark: SparkSession) -> int:
    """Partitions to spread per-group model work over: four per core.

    Adaptive execution merges small shuffle partitions, which is right for
    cheap rows but would put every compute-heavy model group into one task;
    an explicit repartition by the group key keeps them apart, and several
    partitions per core even out how many groups each task gets.
    """
    return 4 * spark.sparkContext.defaultParallelism


# Rows of whole series that one task sorts: a few hundred MB with the columns windows add.
ROWS_PER_TASK = 500_000


def spread_series(rows: DataFrame, key: str, count: int) -> DataFrame:
    """``rows`` dealt by series over so many tasks that each gets a bounded number of the ``count`` rows.

    Adaptive execution sizes partitions by their compressed bytes, which for a few
    numbers a day are far fewer than the memory that sorts and windows over them take.
    """
    tasks = max(task_slots(rows.sparkSession), -(-count // ROWS_PER_TASK))
    return rows.repartition(tasks, key)


def source_store(spark: SparkSession, source: str, *parts: str) -> str:
    """Store folder for the outputs of jobs over one source folder.

    Outputs are kept apart per source, so tables landed or derived from one
    set of inputs never mix with those of another.
    """
    key = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return store_path(spark, f"source-{key}", *parts)
