"""Groups of similar documents against comparing all pairs, on made-up texts."""

from __future__ import annotations

import random

from staffwise.llm.similar_documents import group_similar_documents
from staffwise.llm.spot_signatures import likeness, signatures


def test_groups_equal_those_of_comparing_all_pairs(spark):
    rng = random.Random(11)
    words = ["the", "of", "and", *(f"w{i}" for i in range(400))]
    texts = ["", None, "w1 w2"]
    for size in (4, 30, 200):
        for _ in range(12):
            text = rng.choices(words[:3], k=size) + rng.choices(words[3:], k=size)
            rng.shuffle(text)
            for edits in (0, 0, 1, size // 20, size // 8):
                changed = list(text)
                for at in rng.sample(range(len(text)), edits):
                    changed[at] = rng.choice(words)
                texts.append(" ".join(changed))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, links int")
    got = {r.doc_id: (r["class"], r.links, r.group) for r in group_similar_documents(docs).collect()}

    prints = [signatures(t or "") for t in texts]
    classes = {i: next(j for j, other in enumerate(prints) if other.tolist() == own.tolist()) for i, own in enumerate(prints)}
    heads = sorted(set(classes.values()))
    near = {a: [b for b in heads if a != b and likeness(prints[a], prints[b]) >= 0.8] for a in heads}
    group = {a: a for a in heads}
    for _ in heads:
        group = {a: min([group[a], *(group[b] for b in near[a])]) for a in heads}
    assert got == {i: (head, len(near[head]), group[head]) for i, head in classes.items()}
    assert sum(map(len, near.values())) > 20


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "the cat"), (1, "the cat"), (1, "a dog"), (2, None), (None, "the x " * 300_000)], "doc_id long, text string")
    rows = group_similar_documents(docs).collect()
    assert len(rows) == 5 and {r["class"] for r in rows} == {1, 2, None}
    assert group_similar_documents(docs.limit(0)).count() == 0
