"""Session construction and session-scoped settings."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Settings every job expects: UTC clock, adaptive execution with skew handling,
# Arrow batches of a few MB, whatever the size of the images in them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    BATCH_BYTES: str(8 * 1024 * 1024),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tubetally",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage every
    executor can reach. Only when the session has none (a local session, as in
    tests) does this set a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for cluster runs")
    local = tempfile.mkdtemp(prefix="tubetally-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path below the checkpoint folder for an intermediate table.

    Its parent folder is made here under a unique name and is removed when the
    driver's JVM ends.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return f"{folder}/data"


def kept_path(spark: SparkSession, name: str, source: str) -> str:
    """Where a table that outlives the session is kept for one source, below the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(folder)


def bound_batches(spark: SparkSession) -> None:
    """Let Spark send rows to Python in batches of a few MB, unless the session has a limit of its own."""
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, DEFAULT_CONF[BATCH_BYTES])


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Jobs send Python functions to executors; the workers must import
    ``tubetally``. When the package is installed on the cluster this is a
    no-op; when it runs from a source checkout it is zipped once per Spark
    context and added with ``addPyFile``, which distributes it to every node.
    """
    import zipfile
    from pathlib import Path

    import tubetally

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    _SHIPPED.add(key)
    package_dir = Path(tubetally.__file__).resolve().parent
    if "site-packages" in package_dir.parts or "dist-packages" in package_dir.parts:
        return
    archive = Path(tempfile.mkdtemp(prefix="tubetally-pkg-")) / "tubetally.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for source in sorted(package_dir.rglob("*.py")):
            zf.write(source, source.relative_to(package_dir.parent).as_posix())
    sc.addPyFile(str(archive))
