"""Groups of similar documents, found through the signatures of their common words.

Documents with equal fingerprints form a class, and classes are compared with each other. A
class is looked up by its rarest signatures only: two sets that are similar enough must share
one of those. Classes are partitioned by the size of their sets, and only classes of the same or
of neighbouring partitions can be similar enough to be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.components import components
from staffwise.llm.rows import map_texts
from staffwise.llm.spot_signatures import SIMILAR, signatures, size_partition
from staffwise.session import checkpoint_root


def similar_classes(classes: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """(class, other, likeness): the pairs of classes whose sets have a Jaccard similarity of ``similar`` or more.

    ``classes`` has a class, its distinct ``hashes`` and their ``size_partition``. Signatures
    are put in order from the rarest to the most frequent. A set of n can leave out its last
    ``similar`` * n - 1 ones and still share one with every similar set.
    """
    spread = classes.select("class", "size_partition", F.size("hashes").alias("size"), F.explode("hashes").alias("hash"))
    uses = spread.groupBy("hash").agg(F.count("*").alias("uses"))
    in_order = F.array_sort(F.collect_list(F.struct("uses", "hash")))
    looked_up = F.slice("in_order", 1, (F.col("size") - F.ceil(F.col("size") * similar - 1e-9) + 1).cast("int"))
    keys = (
        spread.join(uses, "hash")
        .groupBy("class", "size_partition", "size")
        .agg(in_order.alias("in_order"))
        .select("class", "size_partition", "size", F.explode(F.transform(looked_up, lambda found: found["hash"])).alias("hash"))
    )
    others = keys.select(F.col("class").alias("other"), F.col("size_partition").alias("other_partition"), F.col("size").alias("other_size"), "hash")
    # Each class meets those of its own partition and of the next one.
    near = keys.withColumn("other_partition", F.explode(F.array("size_partition", F.col("size_partition") + 1)))
    within = F.least("size", "other_size") >= F.greatest("size", "other_size") * similar - 1e-9
    once = (F.col("size_partition") < F.col("other_partition")) | (F.col("class") < F.col("other"))
    pairs = near.join(others.hint("merge"), ["hash", "other_partition"]).where(within & once).select("class", "other").distinct()
    sets = classes.select("class", "hashes")
    both = pairs.join(sets, "class").join(sets.select(F.col("class").alias("other"), F.col("hashes").alias("other_hashes")), "other")
    common = F.size(F.array_intersect("hashes", "other_hashes"))
    likeness = common / (F.size("hashes") + F.size("other_hashes") - common)
    return both.select("class", "other", likeness.alias("likeness")).where(F.col("likeness") >= similar)


def group_similar_documents(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Per document: doc_id, class (the smallest doc_id with its fingerprint), the number of other
    classes that are similar (links) and group, the smallest doc_id that links lead to.

    Texts without words are alike. Rows with equal ids but different texts keep their own
    classes; a class whose documents all lack an id has none of its own and links to nothing.
    """
    checkpoint_root(docs.sparkSession)

    def sign(texts: list[bytes]) -> dict[str, list]:
        found = [signatures(text.decode("utf-8", "replace")) for text in texts]
        return {"hashes": found, "size_partition": [size_partition(len(hashes), similar) for hashes in found]}

    signed = map_texts(docs, sign, "hashes array<long>, size_partition int").withColumn("print", F.sha2(F.array_join("hashes", ","), 256)).checkpoint()
    classes = signed.groupBy("print").agg(F.min("doc_id").alias("id"), F.first("hashes").alias("hashes"), F.first("size_partition").alias("size_partition"))
    links = similar_classes(classes.select(F.col("print").alias("class"), "hashes", "size_partition"), similar).checkpoint()
    counts = links.select(F.explode(F.array("class", "other")).alias("print")).groupBy("print").agg(F.count("*").alias("links"))
    joined = components(links.select("class", "other")).toDF("print", "root")
    rooted = classes.select("print", "id").join(joined, "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("id").alias("group")), "root").join(counts, "print", "left")
    return signed.select("doc_id", "print").join(groups, "print").select(
        "doc_id", F.col("id").alias("class"), F.coalesce("links", F.lit(0)).alias("links"), "group"
    )
