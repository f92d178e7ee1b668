"""Small file-system helpers over the Hadoop FileSystem API of the session.

They work on any file system the cluster is configured for (HDFS, object
stores, local), because they go through the session's Hadoop configuration
rather than Python's ``os`` module. They only list, test and create paths, and
delete paths the caller created itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty if ``path`` does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of all files and folders in ``path``, fetched from the JVM at once, as there may be thousands."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(p))
    text = jvm.scala.collection.mutable.ArraySeq.make(paths).mkString("\n")
    return sorted(x.rsplit("/", 1)[-1] for x in text.splitlines())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file; fails if it exists."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small UTF-8 file, or ``None`` when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove_created(spark: SparkSession, path: str) -> None:
    """Recursively remove ``path``. Callers pass only paths they created in the same run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their staging files, target versions and streaming checkpoints
    under it. It must be set on the session: a machine-local default would not
    survive the loss of an executor.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once with a reliable checkpoint in the shared checkpoint folder.

    Later reads of the result see exactly the same rows, even if the source
    changes, and survive the loss of executors.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def new_run_id() -> str:
    """A run id that is safe in folder names."""
    return uuid.uuid4().hex[:16]
