"""HTML extraction, tokens, fingerprints and line dedup against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format
from tokenizers import Tokenizer

from staffwise.llm import html_text, line_dedup, packing, sentence_pieces, spot_signatures

# Made up for these tests.
PAGE = """<html><body class="has-sidebar"><header><h1>Site name</h1></header>
<div id="cookie-notice">We use cookies to give you the best of it and more of that.</div>
<ul class=menu><li><a href=/>Home</a><li><a href="/a>b">News</a></ul><script>var t = "</p><p>no";</script>
<div class="content"><h2>Storm hits &amp; passes</h2><p>The storm that came in from the sea was the worst in a
  decade, and it took the roofs of many houses with it.<p>Nobody was hurt.</p>
<p>See <a href="x">the map</a> for details of the places that were hit and for the ways to help with repairs.</div>
<div class=sidebar><p>The most read of the week is this one, and it is about the things that you like to read.</p></div>
<section id="comments"><p>I was there and it was the worst thing that I have seen in all of my life.</p></section>
<form><p>Sign up for the news of the day and get it by mail</form><footer>&copy; 2024 the paper</footer>"""


def test_main_text_of_a_page():
    assert html_text.main_text(PAGE).split("\n\n") == [
        "Storm hits & passes",
        "The storm that came in from the sea was the worst in a decade, and it took the roofs of many houses with it.",
        "Nobody was hurt.",
        "See the map for details of the places that were hit and for the ways to help with repairs.",
    ]


@pytest.mark.parametrize("page, text", [("", ""), ("<p>a</p><!-- b", "a"), ("1 &lt; 2", "1 < 2"), ("<nav>x", ""), ("a < b", "a < b")])
def test_main_text_of_odd_pages(page, text):
    assert html_text.main_text(page) == text


LONG = "It was the first of the storms that came in from the sea, and many of the houses by the shore were hit. "


@pytest.mark.parametrize("name", ["content no-sidebar", "has-header-image", "right-sidebar", "with-comments-closed widget"])
def test_an_element_around_the_text_is_kept_whatever_its_name(name):
    page = f'<div class="{name}"><nav><a href=/>Home</a></nav><p>{LONG}</p><p>{LONG}</p><div class="sidebar"><p>{LONG}</div></div>'
    kept = [] if "comments" in name else [LONG.strip()] * 2
    assert [t for t in html_text.main_text(page).split("\n\n") if t] == kept
    article = f'<form class="{name}"><article><p>{LONG}</p></article></form><div class=footer><p>{LONG * 3}</div>'
    assert html_text.main_text(article) == LONG.strip()


@pytest.mark.parametrize("text", [
    "Il temporale arrivato dal mare ha colpito molte case vicino alla riva, ma nessuno si è fatto male durante la notte.",
    "昨晚从海上来的暴风雨袭击了岸边的许多房屋，但没有人受伤。" * 4,
])
def test_text_in_other_languages(text):
    page = f"<ul><li><a href=/>Home</a><li><a href=/n>News</a></ul><p>{text}</p><p>{text}</p><div>© 2024</div>"
    assert html_text.main_text(page) == f"{text}\n\n{text}"


def test_marks_inside_the_text_are_kept():
    page = f"<svg/><p>{LONG}</p><p>Photo © the paper. {LONG}</p><button/><p>{LONG}<svg><title>No</title></svg></p><select><option>One</select>"
    assert html_text.main_text(page).split("\n\n") == [LONG.strip(), f"Photo © the paper. {LONG.strip()}", LONG.strip()]


@pytest.mark.parametrize("part", ["<a ", "<button>", "<div>", "</x>", "<a '", '<a ">', "<div></x>", "<li><ul>", "<div class=ad>", "<!--", "<svg", "<p><b id=x>"])
def test_broken_pages_take_little_time(part):
    start = time.process_time()
    html_text.main_text(part * (1_000_000 // len(part)))
    html_text.main_text(part * (1_000_000 // len(part)) + ">")
    assert time.process_time() - start < 10


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (None, None, PAGE, "x"), (1, "u", "<p>" * 200_000, "x")], "page_id long, url string, html string, text string")
    rows = html_text.extract_texts(pages).collect()
    assert sorted(r.n_chars > 0 for r in rows) == [False, False, True]
    assert html_text.extract_texts(pages.limit(0)).count() == 0


PARTS = ["a", "the", "ing", " ", "  ", " " * 17, "\n", "\t", "é", "中文", "😀", "12", ".", "ｂ", "<0x41>", "<s>", "<|endoftext|>", "\x00", "don't", "x" * 9]


def _random_texts(count: int) -> list[str]:
    rng = random.Random(9)
    return ["", *("".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(count))]


def test_pieces_equal_the_library_and_decode():
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL)
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), sentence_pieces.PieceTransducer(path)
    for text in [*_random_texts(1500), "▁ a▁"]:
        assert own.encode(text).tolist() == library.encode(text), repr(text)
        assert own.decode(own.encode(text)) == text.replace("▁", " ")


@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc"])
def test_unigram_pieces_equal_the_library(rules, scratch_dir):
    rng, model = random.Random(10), model_format.ModelProto()
    spec = sentencepiece.SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec()
    model.normalizer_spec.ParseFromString(spec)
    model.normalizer_spec.remove_extra_whitespaces = rules != "identity"
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = model_format.TrainerSpec.UNIGRAM, True
    kinds = model_format.ModelProto.SentencePiece
    for piece, kind in (("<unk>", kinds.UNKNOWN), ("<s>", kinds.CONTROL), ("</s>", kinds.CONTROL)):
        model.pieces.add(piece=piece, type=kind)
    for byte in range(256):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=kinds.BYTE)
    # A made-up vocabulary, in which many ways to cut a word compete.
    words = {"".join(rng.choices("▁theingax1.é中", k=rng.randint(1, 4))) for _ in range(900)}
    for piece in sorted({*"▁theingax1.", "▁▁", "▁the", "ing", *(w for w in words if "▁" not in w[1:])}):
        model.pieces.add(piece=piece, type=kinds.NORMAL, score=-rng.uniform(2, 12))
    path = os.path.join(scratch_dir, "made_up.model")
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), sentence_pieces.PieceTransducer(path)
    more = ["ﬁ", "e\u0301", "\u3000", "½", "¨", "\u200b", "ｶﾞ", "▁", "\r\n", "ing", "the", "then", "eating"]
    texts = [*_random_texts(500), *("".join(rng.choices([*PARTS, *more], k=rng.randint(1, 12))) for _ in range(2500)), "   ", "the ing " * 20_000]
    same = 0
    for text in texts:
        assert own.normalise(text) == library.normalize(text), repr(text)
        ids, expected = own.encode(text).tolist(), library.encode(text)
        assert own.decode(np.array(ids, int)) == library.decode(expected), repr(text)
        # Pieces in another order weigh the same, and the library's rounding decides between them.
        assert ids == expected or sorted(ids) == sorted(expected), repr(text)
        same += ids == expected
    assert same > 0.97 * len(texts)


def test_encoded_table(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "a b", 5), (1, "中 " * 50_000, 5)], "doc_id long, text string, ids int")
    assert sorted((r.n_ids > 0, r.restored) for r in sentence_pieces.encode_documents(docs).collect()) == [(False, True), (True, True), (True, True)]


def test_packing_loses_no_token(spark):
    texts = [*_random_texts(300), "word and word " * 3000, "a" + " " * 2_000_000, "\t" * 2_000_000 + "b", "\n" * 2_000_000 + "<|endoftext|>c"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(9999, None, 0)], "doc_id long, text string, offset int")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate([*texts])} | {9999: [1]}
    rows = packing.pack_documents(docs).collect()
    for doc_id, own in ids.items():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert [r.start for r in pieces] == list(np.cumsum([0, *(r.length for r in pieces)])[:-1])
        assert sum(r.length for r in pieces) == len(own) == pieces[0].doc_tokens
        for r in pieces:
            assert zlib.crc32(np.array(own[r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32
    for sequence in {r.sequence_id for r in rows}:
        inside = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in inside] == list(np.cumsum([0, *(n for _, n in inside)])[:-1])
        assert sum(n for _, n in inside) <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_first_fit_decreasing_against_a_scan():
    rng = np.random.default_rng(2)
    for _ in range(50):
        lengths = rng.integers(1, 101, rng.integers(1, 80))
        bins, _ = packing.first_fit_decreasing(lengths, 100)
        free, wanted = [], {}
        for i in np.argsort(-lengths, kind="stable"):
            at = next((b for b, room in enumerate(free) if room >= lengths[i]), len(free))
            free += [100] * (at == len(free))
            free[at] -= lengths[i]
            wanted[i] = at
        assert bins.tolist() == [wanted[i] for i in range(len(lengths))]


def test_fingerprints_stand_beside_the_next_document(spark):
    rng = random.Random(4)
    words = ["the", "of", "and", "kite", "river", "stone", "é😀", "lamp", "cloud"]
    rows = [(i * 3, " ".join(rng.choices(words, k=rng.randint(0, 60))), "x") for i in range(150)]
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, rows[5][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string")
    made = {r.doc_id: r for r in spot_signatures.fingerprint_documents(docs).collect()}
    assert len(made) == len(rows)
    for (doc_id, text, _), (_, following, _) in zip(rows, rows[1:] + rows[:1]):
        text, moved = text or "", len(text or "") // 4
        edited = text[: len(text) - moved] + (following or "")[:moved]
        assert made[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        own, next_own = (set(spot_signatures.signatures(t or "").tolist()) for t in (text, following))
        assert made[doc_id].near_next == (len(own & next_own) / len(own | next_own) if own | next_own else 1.0)
    assert made[1002].fingerprint == made[15].fingerprint
    one = spot_signatures.fingerprint_documents(docs.where("doc_id = 0")).collect()
    assert len(one) == 1 and one[0].near_next == 1.0
    assert spot_signatures.fingerprint_documents(docs.limit(0)).count() == 0


def test_likeness_is_pruned_only_below_the_bound():
    rng = np.random.default_rng(1)
    for _ in range(300):
        a, b = (np.unique(rng.integers(0, 12, rng.integers(0, 12)).astype(np.uint32)) for _ in range(2))
        full = spot_signatures.likeness(a, b)
        assert spot_signatures.likeness(a, b, 0.8) == (full if full >= 0.8 else 0.0)
        if full >= 0.8 and len(a) and len(b):
            assert abs(spot_signatures.size_partition(len(a)) - spot_signatures.size_partition(len(b))) <= 1


def _plain_dedup(rows: list[tuple]) -> dict:
    """Repeated windows removed document by document."""
    seen, left = set(), {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        spots = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for at, size in ((at, size) for at in range(len(spots)) for size in (1, 2, 3) if at + size <= len(spots)):
            window = tuple(lines[i].rstrip(" ") for i in spots[at : at + size])
            if size < 3 and len(" ".join(window).split()) <= 50:
                continue
            if window in seen:
                gone.update(range(spots[at], spots[at + size - 1] + 1))
            seen.add(window)
        left[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return left


def test_line_dedup_against_a_plain_version(spark):
    rng = random.Random(8)
    rows = [(i, "\n".join(rng.choices(["a", "b", "c  ", "", " ", "dd"], k=rng.randint(0, 12)))) for i in range(120)]
    docs = spark.createDataFrame([(*r, len(r[1]), "x") for r in rows], "doc_id long, text string, n_chars long, spans string")
    made = line_dedup.remove_repeated_lines(docs)
    assert made.schema.names == docs.schema.names
    left = _plain_dedup(rows)
    assert {r.doc_id: r.text for r in made.collect()} == left
    assert all(r.n_chars == len(r.text) and r.spans == "x" for r in made.collect())


def test_line_dedup_finds_long_passages_of_one_or_two_lines(spark):
    long, half, other = "word " * 50 + "end", "half " * 25 + "way", "other " * 24 + "side"
    rows = [(1, f"{long}\na"), (2, long), (3, f"b\n{long} \nc"), (4, f"{half}\n\n{other}"), (5, f"d\n{half}\n\n{other}")]
    rows += [(6, half), (7, "word " * 50), (8, "word " * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert left == dict(rows) | {2: "", 3: "b\nc", 5: "d"}
    rng = random.Random(12)
    lines = [long, half, other, "a", "b  ", "", "\t"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 5)))) for i in range(80)]
    made = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in made.collect()} == _plain_dedup(rows)


def test_line_dedup_of_odd_rows(spark):
    rows = [(1, None), (None, "a\nb\nc"), (2, "a\nb\nc\nd"), (2, "a\nb\nc\nd"), (3, "x\n" * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    made = [(r.doc_id, r.text) for r in line_dedup.remove_repeated_lines(docs).collect()]
    assert sorted(made, key=str) == sorted([(1, None), (None, "a\nb\nc"), (2, "d"), (2, "d"), (3, "x\n")], key=str)
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0
