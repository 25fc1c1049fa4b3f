"""Stored tables whose parts, such as months or files, are replaced whole and in one step.

New parts are written to a new folder. A pointer then names the folder of every part, so a
reader sees either the parts before or those after, and a run that stops changes nothing.

Replaced folders stay until ``expire_parts`` removes them. It removes only what the same
process wrote, and nothing that a reader has opened with ``open_parts``. What an earlier
process left stays, so each restart of a job leaves at most one copy of the table behind.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staffwise.sources.files import (
    balanced_by, current_version, modified_files, publish, read_text, remove, subfolders, write_parquet, write_text,
)

READER = "_READER-"
READER_HOURS = 24  # a reader that has been open for longer is taken to have crashed

# By table, the folders of parts that this process has written and not removed since.
_written_here: dict[str, set[str]] = defaultdict(set)


def part_folders(spark: SparkSession, table: str) -> dict[str, str]:
    """Where the rows of each part of ``table`` lie. A part is named as in ``month=2024-01``."""
    return json.loads(current_version(spark, table) or "{}")


def replace_parts(
    spark: SparkSession, table: str, rows: DataFrame, column: str, emptied: Iterable[str] = (), balanced: bool = False
) -> None:
    """Make ``rows`` the new content of all parts of ``table`` that they belong to.

    ``column`` holds each row's part and isn't stored with the row. The parts ``emptied`` leave
    the table in the same step. Folders of earlier content stay for readers that still use
    them. With ``balanced``, the rows are written as they are dealt out already.
    """
    version = uuid.uuid4().hex
    path = os.path.join(table, version)
    write_parquet(rows if balanced else balanced_by(rows, column), path, partition_by=[column])
    written = {part: f"{version}/{part}" for part in subfolders(spark, path)}
    try:
        emptied = set(emptied)
        kept = {part: folder for part, folder in part_folders(spark, table).items() if part not in emptied}
        publish(spark, table, json.dumps(kept | written))
    finally:
        _written_here[table].update(written.values())


def expire_parts(spark: SparkSession, table: str, reader_hours: float = READER_HOURS) -> int:
    """Remove the replaced folders of ``table`` that this process wrote and no reader has open.

    Returns how many were removed. The table must be named as it was when it was written.
    """
    used = set(part_folders(spark, table).values())
    oldest = time.time() - reader_hours * 3600
    for reader, modified in modified_files(spark, os.path.join(table, f"{READER}*")).items():
        if modified >= oldest:
            used.update(json.loads(read_text(spark, reader)))
    expired = _written_here[table] - used
    for folder in expired:
        remove(spark, os.path.join(table, folder))
    _written_here[table] -= expired
    emptied = {os.path.dirname(f) for f in expired} - {os.path.dirname(f) for f in _written_here[table]}
    for version in emptied:
        remove(spark, os.path.join(table, version))
    return len(expired)


@contextmanager
def open_parts(spark: SparkSession, table: str, schema: StructType) -> Iterator[DataFrame]:
    """The rows of ``table`` as they are now; their folders stay until the ``with`` block ends."""
    folders, reader = None, None
    try:
        while folders is None or folders != part_folders(spark, table):  # replaced before the reader was known
            if reader:
                remove(spark, reader)
            folders = part_folders(spark, table)
            path = os.path.join(table, f"{READER}{uuid.uuid4().hex}")
            write_text(spark, path, json.dumps(list(folders.values())))
            reader = path
        yield read_folders(spark, table, schema, list(folders.values()))
    finally:
        if reader:
            remove(spark, reader)


def read_parts(spark: SparkSession, table: str, schema: StructType, parts: Iterable[str] | None = None) -> DataFrame:
    """The rows of ``table``; with ``parts``, only the folders of those are listed and read."""
    folders = part_folders(spark, table)
    names = folders if parts is None else [part for part in parts if part in folders]
    return read_folders(spark, table, schema, [folders[name] for name in names])


def read_folders(spark: SparkSession, table: str, schema: StructType, folders: list[str]) -> DataFrame:
    """The rows in ``folders`` of ``table``, as ``part_folders`` names them."""
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(table, folder) for folder in folders])
