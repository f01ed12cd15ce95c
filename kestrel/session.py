"""Session settings the operators rely on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows one ordered scan task should hold at most; see ``kestrel.operators.scan``.
ROWS_PER_BUCKET_CONF = "kestrel.scan.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 2_000_000

#: Session settings every job here assumes: UTC clock, adaptive execution with
#: skew-join splitting, and Arrow for the few Python steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``RECOMMENDED_CONF`` to a running session and return it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def rows_per_bucket(spark: SparkSession) -> int:
    """Upper bound on the rows one ordered-scan bucket holds (session setting)."""
    return int(spark.conf.get(ROWS_PER_BUCKET_CONF, str(DEFAULT_ROWS_PER_BUCKET)))


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep stream state write below this folder, so it must be
    on storage every executor sees. It is read from the session and never invented.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder, or a temporary one for a session on one machine without that setting."""
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local"):
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-checkpoints-"))
        return checkpoint_dir(spark)


def stored(frame: DataFrame) -> DataFrame:
    """The frame, computed once and kept as Parquet in the shared folder, where it outlives any executor."""
    path = f"{shared_folder(frame.sparkSession)}/step-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _storage(spark: SparkSession, path: str):
    """The storage that holds a path, and the path on it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder is there, on any storage that Spark reaches."""
    storage, place = _storage(spark, path)
    return storage.exists(place)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder on any storage that Spark reaches. Callers pass only folders they made themselves."""
    storage, place = _storage(spark, path)
    storage.delete(place, True)


def ensure_importable(spark: SparkSession) -> None:
    """Let Python workers import this package for the Python steps of a job.

    Adds the folder holding ``kestrel`` to the ``PYTHONPATH`` that Spark passes to the
    Python workers it starts for pandas steps. On a cluster the package is shipped with
    ``--py-files`` or installed on the executors, and this path is only a harmless extra.
    """
    import os

    import kestrel

    root = os.path.dirname(os.path.dirname(os.path.abspath(kestrel.__file__)))
    env = spark.sparkContext.environment
    parts = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in parts:
        env["PYTHONPATH"] = os.pathsep.join([root, *parts])
