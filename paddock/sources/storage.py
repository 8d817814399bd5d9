"""Small file-system helpers over Hadoop's FileSystem API.

They work on any storage Spark can write to (local disk, HDFS, object
stores) because they go through the session's Hadoop configuration.  They
only list, test and delete; callers delete only folders they created in the
same run.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path`` (a folder this library created)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders directly under ``path`` (sorted)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one visible file."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = str(it.next().getPath().getName())
        if not name.startswith(("_", ".")):
            return True
    return False


def total_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``; 0 if there is none."""
    fs, p = _fs_and_path(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move a folder this library created (used to publish staged data)."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the visible files directly under ``path`` (sorted)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for s in fs.listStatus(p):
        name = str(s.getPath().getName())
        if s.isFile() and not name.startswith(("_", ".")):
            out.append(str(s.getPath()))
    return sorted(out)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small UTF-8 text file, e.g. a marker or manifest."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small UTF-8 text file."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
