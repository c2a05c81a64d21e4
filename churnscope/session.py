"""Session settings and storage locations shared by the jobs."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession

TABLE_DIR_CONF = "churnscope.table.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event times are UTC instants; dates and month starts derived from them
    must not move with the client's zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory;
    raises when neither is set, since a machine-local fallback would not
    survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        sc = spark.sparkContext
        getter = getattr(sc, "getCheckpointDir", None)
        path = getter() if getter else None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, a cluster-wide mount) before running jobs that persist state"
        )
    return str(path)


def table_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    ``churnscope.table.dir`` wins when set; otherwise a ``churnscope_tables``
    folder inside the shared checkpoint folder.
    """
    path = spark.conf.get(TABLE_DIR_CONF, None)
    if path:
        return path
    return posixpath.join(checkpoint_dir(spark).rstrip("/"), "churnscope_tables")


def table_path(spark: SparkSession, name: str) -> str:
    return posixpath.join(table_dir(spark).rstrip("/"), name)


def result_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Place of a table that a job writes from the tables in ``base_dir``; every source folder has its own."""
    tag = hashlib.md5(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return posixpath.join(table_path(spark, tag), name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
