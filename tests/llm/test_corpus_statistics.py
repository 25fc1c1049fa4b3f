"""Token counts, filter audit and target sampling against plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from staffwise.llm import filter_audit, target_sampling, token_counts
from staffwise.llm.blocks import blocks

PARTS = ["a", "The", "ING", " ", "  ", "\n", "\t\v", "é", "É", "H̱", "中文", "😀", "12", ".", "\xa0", "\x85", "\x1c", "Σ", "İ", "'S", "don't",
         "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>x", "\x00", "#", "x" * 70]


def random_texts(count: int, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    return ["", " ", *("".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(count))]


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_blocks_keep_words_whole():
    text = " ".join(random_texts(300)).encode()
    parts = list(blocks(text, 40))
    assert b"".join(parts) == text and len(parts) > 20
    assert [w for part in parts for w in part.split()] == text.split()


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False), ("piece_bpe_32k.model", False)])
def test_token_counts_equal_the_library(spark, scratch_dir, name, by_word):
    texts = [*random_texts(1200), "word and Word\n " * 100_000, None]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, "a b", 7), (5, texts[5], 7)], "doc_id long, text string, digest int")
    vocabulary = token_counts.Vocabulary(vocabulary_file(name), by_word)
    got = token_counts.count_tokens(docs, vocabulary, scratch_dir).collect()
    if name.endswith("model"):
        size = lambda t: len(sentencepiece.SentencePieceProcessor(model_file=vocabulary.path).encode(t))
    else:
        library = Tokenizer.from_file(vocabulary.path)
        size = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    sizes = {t: size(t or "") for t in {*texts, "a b"}}
    wanted = [(r.doc_id, len((r.text or "").encode()), sizes[r.text], sizes[r.text] > 2048) for r in docs.collect()]
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)


def test_only_new_texts_are_tokenized(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "one two"), (2, "One  two "), (3, "three"), (4, None)], "doc_id long, text string")
    vocabulary = token_counts.Vocabulary(vocabulary_file("word_bpe_49k.json"), by_word=True)
    stored = lambda: spark.read.parquet(scratch_dir).count()
    assert token_counts.count_tokens(docs.limit(0), vocabulary, scratch_dir).count() == 0
    token_counts.count_tokens(docs, vocabulary, scratch_dir)
    assert stored() == 3
    more = docs.union(spark.createDataFrame([(5, "four"), (6, "four")], docs.schema))
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(more, vocabulary, scratch_dir).collect()} == {1: 2, 2: 2, 3: 1, 4: 0, 5: 1, 6: 1}
    assert stored() == 4
    token_counts.count_tokens(docs, token_counts.Vocabulary(vocabulary_file("byte_bpe_50k.json")), scratch_dir)
    assert stored() == 8  # another tokenizer's counts stand beside them


def test_positional_popcount():
    rng = np.random.default_rng(5)
    for size in (0, 1, 2, 3, 4, 7, 100, 1001):
        words = rng.integers(0, 1 << 32, size, dtype=np.uint32)
        assert filter_audit.positional_popcount(words).tolist() == [sum(int(w) >> bit & 1 for w in words) for bit in range(32)]


def audited_by_hand(rows: list[tuple], labels: dict) -> dict:
    """Every order of the filters applied document by document."""
    failing = {}
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": any((t or "") == text and i < doc_id for i, t, _ in rows)}
        failing[doc_id] = {letter for letter, fail in fails.items() if fail}
    made = {}
    for part in {source or "" for _, _, source in rows}:
        ids = [i for i, _, source in rows if (source or "") == part]
        removed_by = Counter()
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                fail = {i for i in ids if letter in failing[i]}
                removed = fail & left
                left -= removed
                removed_by[letter] += len(removed)
                made[part, "".join(order), step] = [
                    len(left), len(removed), len(fail - removed), sum(failing[i] == {letter} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in removed), sum(labels.get(i, (0, 0))[1] == 1 for i in removed)]
        for key in made:
            if key[0] == part:
                made[key].append(removed_by[key[1][key[2] - 1]])
    return made


def test_filter_audit_against_a_plain_version(spark):
    rng = random.Random(6)
    words = [*(f"w{i}" for i in range(300)), "BIG", "50%", "é"]
    texts = [" ".join(rng.choices(words[-rng.choice([3, 90, 303]):], k=rng.choice([5, 150, 260]))) for _ in range(60)]
    rows = [(i, rng.choice([*texts, "", None]), rng.choice(["x", "y", None])) for i in range(150)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)}
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, source string, part int")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1), (0, *labels[0])], "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit_filters(docs, marks).collect()}
    assert got == audited_by_hand(rows, labels)
    assert filter_audit.audit_filters(docs.limit(0), marks).count() == 0
    odd = spark.createDataFrame([(None, "a", "x"), (None, "a", "x"), (1, "a", "x"), (1, "a", "x")], "doc_id long, text string, source string")
    assert {r.removed for r in filter_audit.audit_filters(odd, marks.limit(0)).where("filter_order = 'EABCD' and step = 1").collect()} == {0}


@pytest.mark.parametrize("longest_run", [1, 2])
def test_target_sampling_against_a_plain_version(spark, monkeypatch, longest_run):
    monkeypatch.setattr(target_sampling, "HEAD_FEATURES", 9)  # most features come from the tail
    rng = random.Random(7)
    words = [f"w{i}" for i in range(60)] + ["É", "中文", "x" * 80, "A1", "-", "it's"]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 3, 19, 30, 60]))) for _ in range(300)] + [None]
    target = [" ".join(rng.choices(words[:20], k=40)) for _ in range(20)] + [None]
    docs = spark.createDataFrame([(3 * i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: tuple(r)[1:] for r in target_sampling.resample_toward(docs, wanted, longest_run).collect()}

    def features(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(found[i : i + n]) for n in range(1, longest_run + 1) for i in range(len(found) - n + 1)]
        return [zlib.crc32(run.encode()) % 10_000 for run in runs], len(found)

    corpus, aim = (Counter(b for t in of for b in features(t)[0]) for of in (texts, target))
    scores = {}
    for i, text in enumerate(texts):
        buckets, n_words = features(text)
        gains = [math.floor(1000 * math.log((aim[b] + 1) * (corpus.total() + 10_000) / ((corpus[b] + 1) * (aim.total() + 10_000)))) for b in buckets]
        h = int(hashlib.sha256(f"2024:{3 * i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        scores[3 * i] = (len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words)
    entered = sorted((i for i, s in scores.items() if s[3] >= 20), key=lambda i: (-scores[i][2], i))
    ranks = {i: place for place, i in enumerate(entered[: 10 * len(entered) // 100], 1)}
    assert got == {i: (*s[:3], ranks.get(i)) for i, s in scores.items()}


def test_ties_are_drawn_by_id(spark):
    rows = [(i, 5 if i % 3 else 6, i != 4) for i in range(40)] + [(None, 5, False)]
    got = target_sampling.draw_highest(spark.createDataFrame(rows, "doc_id long, score long, in_draw boolean"), 50).collect()
    order = sorted((r for r in rows if r[2]), key=lambda r: (-r[1], r[0]))[:19]
    assert {r.doc_id: r["rank"] for r in got if r["rank"]} == {r[0]: place for place, r in enumerate(order, 1)}
    assert len(got) == len(rows)


def test_target_sampling_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (None, "a " * 30), (1, None), (2, "b" * 3_000_000)], "doc_id long, text string")
    assert sorted(r.n_features for r in target_sampling.resample_toward(docs, docs.limit(0)).collect()) == [0, 1, 30, 30]
    assert target_sampling.resample_toward(docs.limit(0), docs).count() == 0
    with pytest.raises(ValueError):
        target_sampling.resample_toward(docs, docs, longest_run=3)
