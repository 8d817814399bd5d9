"""Session settings and the shared working folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that folder must be
shared storage (HDFS, S3, ABFS ...); it is read from the session and never
replaced.  Only a local-mode session without the setting gets a private
temporary folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings a deployment should carry; every one is a public Spark option.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = "local[*]", app: str = "paddock",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def side_by_side(steps: Iterable[Callable[[], object]]) -> list:
    """Run steps that don't depend on each other at the same time, so that small Spark jobs
    of one fill the pauses of another.  Returns their results in order; the first error is
    raised once all have ended."""
    steps = list(steps)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        running = [pool.submit(step) for step in steps]
    return [r.result() for r in running]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session
    runs in local mode, a fresh temporary folder is set; on a cluster an
    unset value is an error, because a machine-local folder is not visible
    to executors.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        found = spark.sparkContext.getCheckpointDir()
        current = found if found else None
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    folder = tempfile.mkdtemp(prefix="paddock-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
