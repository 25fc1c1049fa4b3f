"""Parquet and CSV sinks and tolerant mart readers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def balanced_by(df: DataFrame, *cols: str) -> DataFrame:
    """``df`` laid out for a write partitioned by ``cols``.

    Rows of one partition value are gathered so each value gets few files, but the
    rebalance lets adaptive execution split a value that holds a large share of the
    rows across several tasks and merge small ones, where a plain repartition by
    ``cols`` would send a hot value to a single task.
    """
    return df.hint("rebalance", *cols)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing any earlier version of ``path`` whole."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a small report as one CSV file with a header, replacing the earlier report.

    White space in values is kept; the caller guarantees the report is small (one row
    per file or per output). Only the finished report is gathered, so the work behind it
    still runs in many tasks.
    """
    (
        df.repartition(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV report written by ``write_single_csv`` with every value as text."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


POINTER = "_CURRENT-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to the new file ``path``."""
    fs, hpath = _fs(spark, path)
    stream = fs.create(hpath, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The text of the file ``path``."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def file_sizes(spark: SparkSession, root: str, pattern: str) -> dict[str, int]:
    """The bytes of each file below ``root`` that matches the glob ``pattern``, by its path from there."""
    if not path_exists(spark, root):
        raise FileNotFoundError(f"landing folder not found: {root}")
    fs, glob = _fs(spark, os.path.join(root, pattern))
    depth = pattern.count("/") + 1
    found = [s for s in fs.globStatus(glob) or [] if s.isFile()]
    return {"/".join(s.getPath().toUri().getPath().split("/")[-depth:]): s.getLen() for s in found}


def table_stream_location(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where a file stream finds table ``name`` of ``folder``: its own directory when the
    table is a dataset folder, else ``folder`` with a glob matching just its file."""
    path = os.path.join(folder, f"{name}.parquet")
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path, None
    return folder, f"{name}.parquet"


def modified_files(spark: SparkSession, pattern: str) -> dict[str, float]:
    """The files that match the glob ``pattern``, with when each was last changed in Unix seconds."""
    fs, glob = _fs(spark, pattern)
    return {s.getPath().toString(): s.getModificationTime() / 1000 for s in fs.globStatus(glob) or []}


def remove(spark: SparkSession, path: str) -> None:
    """Remove ``path`` and all in it. Callers name only what they made themselves."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def _pointers(spark: SparkSession, out_dir: str) -> list[str]:
    """The pointer files of ``out_dir``, oldest first."""
    fs, pattern = _fs(spark, os.path.join(out_dir, f"{POINTER}*"))
    return sorted(status.getPath().getName() for status in fs.globStatus(pattern) or [])


def publish(spark: SparkSession, out_dir: str, version: str) -> None:
    """Make ``version`` the current output of ``out_dir`` in one step.

    ``version`` is any text that tells readers what to read. It is written beside the
    pointer files and then renamed to the next number; readers take the highest one. No
    pointer is ever deleted or changed, so a job stopped at any moment leaves either the
    previous version or the new one.
    """
    earlier = _pointers(spark, out_dir)
    number = int(earlier[-1].removeprefix(POINTER)) + 1 if earlier else 0
    path = os.path.join(out_dir, f"_draft-{uuid.uuid4().hex}")
    write_text(spark, path, version)
    fs, draft = _fs(spark, path)
    _, target = _fs(spark, os.path.join(out_dir, f"{POINTER}{number:012d}"))
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"another job has published to {out_dir} in the meantime")


def current_version(spark: SparkSession, out_dir: str) -> str | None:
    """What ``out_dir`` currently points at, or ``None`` before the first publish."""
    pointers = _pointers(spark, out_dir)
    return read_text(spark, os.path.join(out_dir, pointers[-1])) if pointers else None


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in ``path``."""
    fs, hpath = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]


def read_published(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Output ``name`` of the current version of ``out_dir``."""
    version = current_version(spark, out_dir)
    if version is None:
        raise FileNotFoundError(f"nothing published yet under {out_dir}")
    return spark.read.parquet(os.path.join(version, name))
