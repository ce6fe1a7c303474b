"""Small file-system helpers on the Hadoop FileSystem API of the active session.

They work on any Hadoop-compatible store (local, HDFS, object stores) and are
used only for metadata: listing folders, writing small commit files and making
fresh working folders under the session's checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text`` only if it does not exist yet.

    The text is written to a hidden file beside it and renamed into place, so a
    reader sees either no file or the whole file. Returns False if another writer
    created ``path`` first.
    """
    fs, p = _path(spark, path)
    if fs.exists(p):
        return False
    tmp = spark._jvm.org.apache.hadoop.fs.Path(p.getParent(), "._tmp-" + uuid.uuid4().hex)
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    ok = bool(fs.rename(tmp, p))
    if not ok:
        fs.delete(tmp, False)
    return ok


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (a failed attempt)."""
    fs, p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def local_path(spark: SparkSession, path: str) -> str | None:
    """The path as the operating system knows it, or None if it isn't in a local or mounted folder."""
    fs, p = _path(spark, path)
    return str(fs.makeQualified(p).toUri().getPath()) if fs.getUri().getScheme() == "file" else None


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Give a file that this process created its final name."""
    fs, p = _path(spark, path)
    if not fs.rename(p, spark._jvm.org.apache.hadoop.fs.Path(to)):
        raise OSError(f"{path} could not be renamed to {to}")


def size_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a private folder under the system
    temporary directory is set as the checkpoint directory; on a cluster the
    setting is required, because only a shared folder survives lost executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="ferry-checkpoints-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for working files")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique working folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/ferry-{label}-{uuid.uuid4().hex[:12]}"
