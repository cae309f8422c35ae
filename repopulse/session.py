"""Spark session settings and the shared work folder for written tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
from contextlib import contextmanager
import uuid
import zipfile

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings every job of the library relies on or benefits from.
SESSION_DEFAULTS = {
    # Batch boundaries, hours and formatted times are defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffles, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state (every key and every seen seq) outgrows the JVM heap at scale.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting the rows of the state costs a lookup for each row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Commit what changed, not all files of the state.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "repopulse", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the library's defaults.

    On a cluster leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` to the data (roughly input bytes / 128 MB); AQE then
    coalesces what turns out small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) unless a provider was chosen.

    The choice is recorded in a query's checkpoint when it first starts, so it only
    affects new queries. The library's settings of RocksDB are used unless others were chosen.
    """
    current = spark.conf.get(_STATE_STORE_KEY, None)
    if current in (None, "", _DEFAULT_STATE_STORE):
        spark.conf.set(_STATE_STORE_KEY, SESSION_DEFAULTS[_STATE_STORE_KEY])
    for key, value in SESSION_DEFAULTS.items():
        if ".stateStore.rocksdb." in key and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start streams inside this block with ``partitions`` state partitions.

    A stateful stream fixes its number of state partitions (``spark.sql.shuffle.partitions``
    at its first start) for its whole life, and AQE does not resize them. A stream takes a
    copy of the session settings when it starts, so the setting is restored afterwards.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if partitions:
        spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, streaming checkpoints and lineage cuts below it. On a
    cluster it must be set (to storage every executor reaches). Only a local-mode
    session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="repopulse-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def require_unwritten(error: AnalysisException) -> None:
    """Raise ``error`` again unless it says that nothing has been written to the path yet."""
    if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
        raise error


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder so later stages start from it.

    Reliable checkpoints survive the loss of executors, unlike cached blocks.
    """
    root = checkpoint_root(df.sparkSession)
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor.

    Functions run by ``mapInPandas`` or ``applyInPandasWithState`` are sent by reference
    to their module, so the package travels with the job like ``--py-files`` would; done
    once per Spark application.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="repopulse-code-"), "repopulse.zip")
    with zipfile.ZipFile(archive, "w") as bundle:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    bundle.write(path, os.path.relpath(path, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
