"""Landing folders of real CSV files, read as the table of text lines that the landing jobs take."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.session import checkpoint_root
from staffwise.sources.files import file_sizes
from staffwise.sources.tables import RAW_FILES_SCHEMA


def _whole_records(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """(file_path, line_no, line) of ``lines`` in which lines that a quoted field spans are one.

    A line with an odd number of quotes opens or closes such a field. So a line lies inside one
    if an odd number of those come before it, and every two of them bound a record. ``parts``
    has how many there are in the parts before. A record takes the number of its first line.
    """
    before = Window.partitionBy("file_path", "part").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    turns = F.col("turns_before") + F.coalesce(F.sum("turn").over(before), F.lit(0))
    placed = lines.join(parts, ["file_path", "part"]).withColumn("turns", turns)
    broken = (F.col("turn") == 1) | (F.col("turns") % 2 == 1)
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    joined = placed.where(broken).groupBy("file_path", F.floor(F.col("turns") / 2)).agg(in_order.alias("lines"))
    text = F.array_join(F.transform("lines", lambda one: one["line"]), "\n")
    names = ["file_path", "line_no", "line"]
    return placed.where(~broken).select(*names).union(joined.select("file_path", F.col("lines")[0]["line_no"], text))


def read_csv_folder(spark: SparkSession, root: str) -> DataFrame:
    """The lines of every ``<root>/<folder>/<name>.csv``: file_path below ``root``, line_no and line.

    Files directly in ``root`` are read too, and listed under the name of ``root`` itself. A
    line break inside quotes is part of its line. A file whose quotes don't pair up is read
    line by line. An empty file gives line 0 without text. Fails naming ``root`` when it is missing.

    Files are read in parallel and large ones in parts. A line's number is its place in its
    part plus the lines of the parts before, so only one row per part is shuffled.
    """
    own = os.path.basename(os.path.normpath(root))
    nested = file_sizes(spark, root, "*/*.csv")
    flat = {f"{own}/{name}": size for name, size in file_sizes(spark, root, "*.csv").items()}
    if twice := nested.keys() & flat.keys():
        raise ValueError(f"{root} has two files that would be listed as {min(twice)}")
    sizes = nested | flat
    empty = spark.createDataFrame([(name, 0, None) for name, size in sizes.items() if not size], RAW_FILES_SCHEMA)
    if not any(sizes.values()):
        return empty
    checkpoint_root(spark)
    # Paths come as URIs, in which a plus sign stands for itself.
    uri = F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    path = F.url_decode(F.concat_ws("/", F.slice(F.split(uri, "/"), -2, 2)))
    found = [os.path.join(root, pattern) for pattern, files in (("*/*.csv", nested), ("*.csv", flat)) if files]
    # Row ids depend on how files were dealt to tasks, so they are stored before they are used.
    lines = (
        spark.read.text(found)
        .select(
            path.alias("file_path"),
            F.col("_metadata.file_block_start").alias("part"),
            F.monotonically_increasing_id().alias("id"),
            F.col("value").alias("line"),
            ((F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2).alias("turn"),
        )
        .checkpoint()
    )
    parts = lines.groupBy("file_path", "part").agg(F.min("id").alias("first"), F.count("*").alias("lines"), F.sum("turn").alias("turns"))
    through = Window.partitionBy("file_path").orderBy("part")
    parts = parts.select(
        "file_path", "part", "turns",
        (F.sum("lines").over(through) - F.col("lines") - F.col("first") + 1).alias("shift"),
        (F.sum("turns").over(through) - F.col("turns")).alias("turns_before"),
    ).checkpoint()
    numbered = lines.join(parts.select("file_path", "part", "shift"), ["file_path", "part"])
    numbered = numbered.withColumn("line_no", F.col("id") + F.col("shift")).drop("shift")
    turns = parts.groupBy("file_path").agg(F.sum("turns").alias("turns")).where("turns > 0 AND turns % 2 = 0")
    broken = F.col("file_path").isin([r.file_path for r in turns.collect()])  # names of files, as listed above
    whole = _whole_records(numbered.where(broken), parts.select("file_path", "part", "turns_before"))
    return numbered.where(~broken).select("file_path", "line_no", "line").union(whole).union(empty)
