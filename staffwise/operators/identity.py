"""The same facility behind different provider numbers.

Two numbers belong together if they were never in use in the same month and name nearly the
same facility in the same city. Names that are nearly equal are found by what is left of them
when characters are taken out, so no city is compared whole. Numbers of one name that were in
use in the same months behave alike and are compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.functions import strip_ws
from staffwise.operators.groups import lowest_connected

MOST_EDITS = 2
# Names up to this length are looked up by all that is left when one or two characters are
# taken out, longer ones by their first and last characters with one taken out: of two edits,
# one at most lies at one of the ends.
LONGEST_WHOLE = 64
END_CHARS = LONGEST_WHOLE // 2


def _without_one(text: Column, first: Column | int = 1) -> Column:
    """``text`` without one of its characters, for each of them from number ``first`` on."""
    size, first = F.length(text), F.lit(first) if isinstance(first, int) else first
    left = F.transform(F.sequence(first, size), lambda i: F.concat(F.substring(text, 1, i - 1), F.substring(text, i + 1, size)))
    return F.when(first <= size, left).otherwise(F.array().cast("array<string>"))


def _traces(name: Column) -> Column:
    """Texts of which two names share one whenever they are ``MOST_EDITS`` edits apart or less."""
    size = F.length(name)
    one = _without_one(name)
    two = F.flatten(F.transform(one, lambda text, i: _without_one(text, i + 1)))
    whole = F.concat(F.array(name), one, two)
    head = F.transform(_without_one(F.left(name, F.lit(END_CHARS))), lambda text: F.concat(text, F.lit("\n>")))
    tail = F.transform(_without_one(F.right(name, F.lit(END_CHARS))), lambda text: F.concat(F.lit("<\n"), text))
    none = F.array().cast("array<string>")
    # Names of lengths around the limit have both kinds, to meet shorter and longer ones.
    return F.concat(
        F.when(size < LONGEST_WHOLE + MOST_EDITS, whole).otherwise(none), F.when(size >= LONGEST_WHOLE, F.concat(head, tail)).otherwise(none)
    )


def similar_names(named: DataFrame) -> DataFrame:
    """(place, name, other): the pairs of names of one place that are two edits apart or less, equal ones included.

    ``named`` has distinct places and names.
    """
    traced = named.select("place", "name", F.explode(F.array_distinct(F.transform(_traces(F.col("name")), lambda text: F.xxhash64(text)))).alias("trace"))
    others = traced.select("place", F.col("name").alias("other"), "trace")
    # Spark takes rows made by explode for far fewer than they are, and would send them all to every task.
    pairs = traced.join(others.hint("merge"), ["place", "trace"]).where("name < other").select("place", "name", "other").distinct()
    near = pairs.where(F.levenshtein("name", "other", MOST_EDITS) >= 0)
    return near.union(named.select("place", "name", "name"))


def link_facility_identities(curated: DataFrame) -> DataFrame:
    """Per provider number: the smallest number of its facility (facility_id) and how many numbers that has.

    Numbers are read without outer white space; names and cities in lower case as well.
    Rows without a number are left out, and those without a state, city or name match nothing.
    """
    lower = {"city": F.lower(strip_ws(F.col("provider_city"))), "name": F.lower(strip_ws(F.col("PROVNAME")))}
    rows = curated.select(strip_ws(F.col("PROVNUM")).alias("number"), F.col("STATE").alias("state"), "month", *[c.alias(n) for n, c in lower.items()])
    rows = rows.where("number <> ''").distinct()
    in_use = F.array_sort(F.collect_set(F.when(F.col("month") != "ALL", F.col("month"))))
    months = rows.groupBy("number").agg(in_use.alias("months"))
    named = rows.where("state <> '' AND city <> '' AND name <> ''").select("number", F.struct("state", "city").alias("place"), "name").distinct()
    # Numbers of one name and the same months match the same others.
    alike = ["place", "name", "months"]
    members = named.join(months, "number").select("number", *alike)
    groups = members.groupBy(*alike).agg(F.min("number").alias("first"))
    others = groups.select("place", F.col("name").alias("other"), F.col("months").alias("other_months"), F.col("first").alias("other_first"))
    apart = ~F.arrays_overlap("months", "other_months")
    matches = similar_names(named.select("place", "name").distinct()).join(groups, ["place", "name"]).join(others, ["place", "other"]).where(apart)
    matched = matches.select("place", "name", "months").union(matches.select("place", "other", "other_months")).distinct()
    links = matches.select("first", "other_first").union(
        members.join(groups, alike).join(matched, alike, "left_semi").select("number", "first")
    )
    found = months.select("number").join(lowest_connected(links), F.col("number") == F.col("member"), "left")
    facility = found.select(F.col("number").alias("PROVNUM"), F.coalesce("lowest", "number").alias("facility_id"))
    sizes = facility.groupBy("facility_id").agg(F.count("*").alias("numbers"))
    return facility.join(sizes, "facility_id").select("PROVNUM", "facility_id", "numbers")
