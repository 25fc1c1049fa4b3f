"""Removal of replaced parts of a stored table, whose rows are made up for the tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql.types import LongType, StructField, StructType
from staffwise.sources import versions

SCHEMA = StructType([StructField("value", LongType())])


def _replace(spark, table, value, *parts):
    rows = spark.createDataFrame([(value, part) for part in parts], "value long, part string")
    versions.replace_parts(spark, table, rows, "part")


def _values(df):
    return sorted(r.value for r in df.collect())


def _stored(table):
    return sorted(part.name for part in Path(table).glob("*/*=*"))


def test_disk_use_stays_bounded_and_open_readers_keep_their_rows(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    _replace(spark, table, 0, "a", "b")
    with versions.open_parts(spark, table, SCHEMA) as first:
        for value in range(1, 11):
            _replace(spark, table, value, "a")
            versions.expire_parts(spark, table)
            assert _stored(table) == ["part=a", "part=a", "part=b"]  # the first, for its reader
        assert _values(first) == [0, 0]
        assert _values(versions.read_parts(spark, table, SCHEMA)) == [0, 10]
    assert versions.expire_parts(spark, table) == 1 and versions.expire_parts(spark, table) == 0
    assert _stored(table) == ["part=a", "part=b"]
    assert _values(versions.read_parts(spark, table, SCHEMA)) == [0, 10]
    assert not [name for name in os.listdir(table) if name.startswith(versions.READER)]


def test_only_folders_of_this_process_are_removed(spark, scratch_dir, monkeypatch):
    table = os.path.join(scratch_dir, "table")
    _replace(spark, table, 1, "a")
    versions._written_here.clear()  # as after a restart
    other = os.path.join(table, "other", "part=a")
    os.makedirs(other)
    _replace(spark, table, 2, "a")
    assert versions.expire_parts(spark, table) == 0 and _stored(table) == ["part=a"] * 3

    def fail(*_):
        raise RuntimeError("another job has published")

    with monkeypatch.context() as failing, pytest.raises(RuntimeError):
        failing.setattr(versions, "publish", fail)
        _replace(spark, table, 3, "a")
    assert versions.expire_parts(spark, table) == 1 and os.path.exists(other)
    assert _values(versions.read_parts(spark, table, SCHEMA)) == [2]


def test_a_reader_that_crashed_holds_nothing_for_ever(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    _replace(spark, table, 1, "a")
    with versions.open_parts(spark, table, SCHEMA):
        _replace(spark, table, 2, "a")
        assert versions.expire_parts(spark, table) == 0
        assert versions.expire_parts(spark, table, reader_hours=-1) == 1


def test_a_table_replaced_while_it_is_opened(spark, scratch_dir, monkeypatch):
    table, written = os.path.join(scratch_dir, "table"), []
    _replace(spark, table, 1, "a")

    def late(spark, path, text):
        if not written:
            _replace(spark, table, 2, "a")
            versions.expire_parts(spark, table)
        written.append(path)
        write(spark, path, text)

    write = versions.write_text
    monkeypatch.setattr(versions, "write_text", late)
    with versions.open_parts(spark, table, SCHEMA) as rows:
        assert _values(rows) == [2] and len(written) == 2
