"""Session set-up and shared work folders.

Jobs that write snapshots, quarantine tables or streaming checkpoints put them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``). Only a
local session without that setting gets a private temporary folder, so the same
code runs unchanged in tests and on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"

MIB = 1 << 20


def scale_settings(input_bytes: int, partition_bytes: int = 256 * MIB,
                   max_shuffle_partitions: int = 200_000) -> dict[str, str]:
    """Partition settings sized to the data a job reads.

    Scans split files into pieces of ``partition_bytes``; shuffles start with
    enough partitions that each holds about ``partition_bytes`` of input (AQE
    then merges small ones and splits skewed ones against the same target), so
    a task's share fits executor memory whether the input is gigabytes or
    hundreds of terabytes.
    """
    parts = max(8, min(max_shuffle_partitions, -(-input_bytes // partition_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }


def build_session(app_name: str = "sparkworks", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  driver_memory: str | None = None,
                  arrow_batch_rows: int = 256,
                  expected_input_bytes: int | None = None) -> SparkSession:
    """A session with the settings every job here assumes: UTC clock, AQE on
    (runtime coalescing and skew-join splitting), ANSI on and no web UI.

    ``arrow_batch_rows`` bounds the rows per Arrow batch sent to Python
    workers. The only Python work here is on images, whose rows are large, so
    the default is far below Spark's 10,000. ``expected_input_bytes`` sizes
    scan and shuffle partitions with ``scale_settings``; an explicit
    ``shuffle_partitions`` wins over it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", str(arrow_batch_rows))
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if expected_input_bytes:
        for k, v in scale_settings(expected_input_bytes).items():
            builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config(_CHECKPOINT_KEY, checkpoint_dir)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir`` of the session.

    When it is unset and the session is local, one private temporary folder is
    created per application and reused by later calls. A cluster session without
    the setting is an error: a machine-local folder would not be visible to the
    executors and would not survive their loss.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_KEY, None) or spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    app = sc.applicationId
    if app in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app]
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs keep snapshots and "
            "streaming state there")
    root = tempfile.mkdtemp(prefix="sparkworks-")
    _LOCAL_ROOTS[app] = root
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared root for one run of a job."""
    return fresh_name(f"{shared_root(spark)}/{purpose}")


def fresh_name(path: str) -> str:
    """``path`` with an ending that no other run uses."""
    return f"{path}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the shared root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor.

    Jobs that run Python code in tasks need it there. The package is zipped
    once per application on the driver and added with ``addPyFile``, the
    mechanism behind ``--py-files``; where the package is already installed on
    the executors this only adds a copy they do not need.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="sparkworks-pkg-"), "sparkworks.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(pkg):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
