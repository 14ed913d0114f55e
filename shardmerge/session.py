"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

import shardmerge


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "shardmerge") -> SparkSession:
    """A session configured for merge jobs.

    Adaptive execution re-plans joins at run time (broadcasting sides whose
    measured size is small and splitting skewed partitions), timestamps are
    read in UTC, and the web UI stays off for batch runs.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder, taken from ``spark.checkpoint.dir``.

    Checkpoints, staging output and stream state go there. In local mode an
    unset folder is replaced by a fresh temporary one; on a cluster it must be
    configured, because a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="shardmerge-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir() or folder
    raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")


def input_fingerprint(spark: SparkSession, location: str, tables=None) -> str:
    """Digest of the input files' paths, sizes and modification times (of the
    given tables only, when named) and of the library version, so default
    output folders differ per input. Only file metadata is listed."""
    from shardmerge.sources.tables import table_path

    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(location)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    digest = hashlib.sha256(f"{shardmerge.__version__}|{fs.makeQualified(root).toString()}".encode())
    paths = [jvm.org.apache.hadoop.fs.Path(table_path(spark, location, t)) for t in tables] if tables else [root]
    entries = []
    for path in paths:
        files = fs.listFiles(path, True)
        while files.hasNext():
            f = files.next()
            entries.append(f"{f.getPath().toString()}|{f.getLen()}|{f.getModificationTime()}")
    for e in sorted(entries):
        digest.update(e.encode())
    return digest.hexdigest()[:16]


def default_output(spark: SparkSession, location: str, job: str, tables=None) -> str:
    """Deterministic output folder of ``job`` on ``location`` inside the shared
    folder; a rerun on the same inputs finds its earlier output and state."""
    return f"{shared_dir(spark)}/shardmerge/{job}-{input_fingerprint(spark, location, tables)}"


def stream_output(spark: SparkSession, location: str, job: str) -> str:
    """Output folder of a stream that reads ``location``. It stays the same when
    files arrive there, so that the stream finds its state and goes on."""
    place = hashlib.sha256(location.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/shardmerge/{job}-{place}"
