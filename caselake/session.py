"""Session helpers: time zone, shared working folders and small file-system calls.

Working folders live under the folder the cluster names in ``spark.checkpoint.dir`` (a
shared, fault-tolerant location). A local session that names none gets a temporary folder,
registered as the checkpoint folder; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; case dates and landing names are UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering a temporary one only when none is set."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="caselake-checkpoint-"))
    return sc.getCheckpointDir().rstrip("/")


def reliable_checkpoint(df):
    """Materialise a DataFrame in the checkpoint folder and cut its lineage, so later steps
    (and retried tasks after a lost executor) read the saved rows, not a recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run's outputs under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/caselake-work/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_files(spark: SparkSession, root: str) -> list[tuple[str, int, int]]:
    """Every file below ``root``, a folder or a pattern such as ``raw/*.json``, as (URI, length
    in bytes, modification time in ms).

    This is a metadata listing, the same one Spark's file sources make on the driver; it is
    needed because Spark's file sources skip zero-byte files, which audits must still see.
    Names starting with ``_`` or ``.`` (commit markers, checksums) are left out.
    """
    fs, jpath = _fs(spark, root)
    out = []
    for found in fs.globStatus(jpath) or []:
        it = fs.listFiles(found.getPath(), True)
        while it.hasNext():
            st = it.next()
            p = st.getPath()
            name = p.getName()
            if name.startswith("_") or name.startswith("."):
                continue
            out.append((p.toString(), int(st.getLen()), int(st.getModificationTime())))
    return out


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as Spark reports it in ``_metadata.file_path``."""
    fs, jpath = _fs(spark, path)
    return fs.makeQualified(jpath).toString()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that must not exist yet; of several writers one succeeds."""
    fs, jpath = _fs(spark, path)
    stream = fs.create(jpath, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
