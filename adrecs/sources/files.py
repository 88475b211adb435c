"""File-system helpers that go through Hadoop, so any Hadoop URI works."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path`` (parents included)."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in ``path``; none when it does not exist."""
    fs, p = _fs_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself made earlier in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def work_root(spark: SparkSession) -> str:
    """Shared folder for staged tables: the session's ``spark.checkpoint.dir``.

    The cluster names that folder; it is reachable by every executor and
    survives the loss of any one of them.  A session without the setting
    cannot stage tables, so the caller must set it (tests set a scratch one).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs stage tables under it")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared work root for one run of a job."""
    return f"{work_root(spark)}/adrecs/{purpose}/{uuid.uuid4().hex}"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder, replacing the previous one.

    Values are written as they are: leading and trailing spaces are kept
    (Spark trims them by default when writing CSV).  An empty string is
    written quoted; reading CSV logs treats an empty field as missing, so it
    reads back as null, like an absent value.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered CSV with every column as text and header names trimmed.

    No type is inferred from the values: ids keep leading zeros and text such
    as ``NA`` stays a value; only an empty field becomes null.  Surrounding
    spaces in header names are dropped so columns are found by name.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.toDF(*[c.strip() for c in df.columns])
