"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Conf key naming the folder where jobs publish their tables.  When unset,
# published tables live under the cluster's checkpoint folder.
WAREHOUSE_CONF = "threatloom.warehouse.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "threatloom") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2048")
        # streaming windows keep hours of per-host state: keep it off the JVM heap
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Settings every job relies on, applied to a session made elsewhere.

    All times are UTC (text without an offset is read as UTC, windows and
    ISO output are UTC), and jobs cut lineage with checkpoints, so a
    checkpoint folder must exist; one is made only when the session names
    none.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    ship_package(spark)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Pandas UDFs and ``mapInPandas`` functions refer to this package's
    modules, which executors import by name.  Shipping a zip of the package
    with ``addPyFile`` (what ``--py-files`` does at submit time) makes that
    work wherever the application was started from.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import shutil

    pkg = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="threatloom-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "threatloom"), "zip",
                                  root_dir=os.path.dirname(pkg), base_dir=os.path.basename(pkg))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the cluster names, if any."""
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a private one only when unset.

    Clusters name a shared folder in ``spark.checkpoint.dir``; that setting
    always wins.  A local folder is made only for sessions that name none,
    such as tests on one machine.
    """
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return spark.sparkContext.getCheckpointDir() or current
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="threatloom-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def warehouse_dir(spark: SparkSession) -> str:
    """Folder under which jobs publish their tables.

    ``threatloom.warehouse.dir`` when set; otherwise a folder beside the
    checkpoints in the cluster's shared ``spark.checkpoint.dir`` (not the
    per-application subfolder, so histories outlive one application).
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/threatloom-warehouse"


def new_run_dir(root: str, job: str) -> str:
    """A fresh folder for one run of a job under ``root``, never shared with another run."""
    return f"{root.rstrip('/')}/{job}/run-{uuid.uuid4().hex}"


def table_path(base: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return os.path.join(base, f"{name}.parquet")
