"""Where jobs keep the tables they write, and small file-system helpers.

Jobs write staged tables, warehouse versions and streaming checkpoints below
one shared folder: the cluster's ``spark.checkpoint.dir``.  On a cluster that
setting must name shared storage (HDFS, S3, ...).  Only when it is unset, as in
local runs and tests, a fresh local folder is created and registered as the
checkpoint directory.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_APP_FOLDER = "velostar"

# Session setting that, when present, replaces ``<checkpoint dir>/velostar`` as
# the folder for written tables (tests point it at a fresh folder per run).
WORK_DIR_CONF = "velostar.work.dir"


# Written tables and stream checkpoints live below a folder named after this
# number.  Raise it when their meaning changes, so that jobs rebuild them instead
# of going on from rows written under other rules.
TABLES_VERSION = "v4"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a local one only when unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # getCheckpointDir() names a per-application sub-folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "written tables and checkpoints survive the loss of an executor"
        )
    folder = tempfile.mkdtemp(prefix="velostar-")
    sc.setCheckpointDir(folder)
    return folder


def work_root(spark: SparkSession, source_dir: str) -> str:
    """Folder for tables derived from the raw tables in ``source_dir``."""
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    base = spark.conf.get(WORK_DIR_CONF, None) or f"{checkpoint_root(spark)}/{_APP_FOLDER}"
    return f"{base.rstrip('/')}/{TABLES_VERSION}/{key}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file so that readers see all of it or none of it.

    The text goes to a hidden sibling first and is renamed into place.  An
    existing file is never touched: the write fails instead.
    """
    fs, p = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(tmp, p):
        raise IOError(f"could not publish {path}")


def _editions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the published texts of ``path``, in order."""
    folder, _, name = path.rpartition("/")
    tails = [n.removeprefix(f"{name}.") for n in list_names(spark, folder) if n.startswith(f"{name}.")]
    return sorted(int(t) for t in tails if t.isdigit())


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Publish a new edition of a small text.

    Editions are numbered files beside each other and readers take the newest.
    None is replaced or deleted, so a job stopped at any point leaves either the
    old edition or the new one in force.
    """
    newest = max(_editions(spark, path), default=0)
    write_text_atomic(spark, f"{path}.{newest + 1}", text)


def published_text(spark: SparkSession, path: str) -> str | None:
    """The newest edition of a published text, or None before the first."""
    editions = _editions(spark, path)
    return read_text(spark, f"{path}.{editions[-1]}") if editions else None


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None when it is missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def input_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Every data file under ``path`` with its length and modification time."""
    fs, p = _fs(spark, path)
    found, files = {}, fs.listFiles(p, True)
    while files.hasNext():
        st = files.next()
        if not st.getPath().getName().startswith(("_", ".")):
            found[st.getPath().toString()] = f"{st.getLen()}|{st.getModificationTime()}"
    return found


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the length and modification time of every file under ``paths``.

    Used to tell whether a published warehouse was built from the current raw
    tables.  Only file metadata is read, never the data.
    """
    parts = []
    for path in paths:
        fs, p = _fs(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()
