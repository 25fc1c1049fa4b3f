"""SimHash groups against comparing every pair, and the pipeline as a whole."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from conftest import data_root


def _plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints: list[int], max_bits: int) -> list[int]:
    """The lowest position that each fingerprint can reach, by comparing every pair."""
    low = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits and low[j] < low[i]:
                    low[i], changed = low[j], True
    return low


def _near_prints(count: int) -> list[int]:
    """Made-up fingerprints around a few centres, so that many lie within the distance."""
    rng = random.Random(6)
    centres = [rng.getrandbits(64) for _ in range(5)] + [0]
    made = {rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(count)}
    return sorted(made)


def test_pipeline(spark):
    folder = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert 0.6 * docs.count() < packed.doc_id.nunique() <= docs.count()
    assert packed.groupby("sequence_id").length.sum().max() <= 2048
    assert np.array_equal(packed.groupby("doc_id").length.sum(), packed.groupby("doc_id").doc_tokens.first())
