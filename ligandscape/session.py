"""Spark session settings for the jobs, and the shared work folder for lineage cuts and streams."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    app: str = "ligandscape",
    driver_memory: str | None = None,
) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster leave ``master`` and ``shuffle_partitions`` unset and size them
    through the submit configuration.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set on the session or its context).

    A local session without one gets a fresh private folder; a cluster session
    without one is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        configured = tempfile.mkdtemp(prefix="ligandscape-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` as a compressed table in the shared work folder, for results that several steps read.

    Later plans start from the table: they read only the columns they need, and know its size.
    """
    spark = rows.sparkSession
    path = f"{work_dir(spark)}/{uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def limit_batches(spark: SparkSession, most: int) -> None:
    """Let Spark hand rows to Python tasks in batches of at most ``most`` bytes, or of one row.

    The limit stays with the session, since plans read it when they run. A limit that the session was given is left as it is.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if setting not in spark.conf.getAll:
        spark.conf.set(setting, str(most))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, once per Spark application.

    Operators that run Python on executors (pandas UDFs, ``applyInPandas``)
    call this. When the package is already installed on the cluster nothing is
    needed, but a zip of it added with ``addPyFile`` works everywhere, the same
    way ``--py-files`` does.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="ligandscape-pkg-")
    archive = os.path.join(out_dir, "ligandscape.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
