"""SentencePiece encoding and decoding as a shortest path through a transducer.

A model becomes a weighted transducer of two parts. ``Normaliser`` rewrites characters by the
model's own rules, tidies spaces and writes them as a visible mark. ``PieceTransducer`` reads
normalised text and writes pieces, or the bytes of characters that no piece has. In the
tropical semiring, weights add along a path and the least total wins.

- Unigram models: a piece weighs its negative log-likelihood, so the shortest path is the
  likeliest way to cut the text. Equal totals go to the longer last piece. They arise when
  the same pieces fit in two orders, between which the library's rounding decides.
- Byte-pair models: the states are the pieces. The arc from piece a to piece b weighs 1 if
  merging the two strings' characters gives a and b again, and is infinite otherwise.
  Byte-pair merging is local in this sense, so one path of finite weight leads through a
  text, and it is the encoding.

No piece spans the start of a word, so a text is composed word by word, and the paths of
the first words seen, which are mostly the frequent ones, are kept.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import chain

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2 as model_format

from staffwise.llm.rows import documents, map_texts

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
KEPT_WORDS = 300_000
KEPT_CHARS = 64  # in a text without spaces, a word can be as long as the text
UNKNOWN_WEIGHT = 10.0  # what a character without a piece weighs beyond the heaviest piece
INFINITE = float("inf")
KINDS = model_format.ModelProto.SentencePiece


class Normaliser:
    """The rewriting of texts that a model asks for, compiled from its rules."""

    def __init__(self, spec: model_format.NormalizerSpec):
        if not spec.escape_whitespaces:
            raise ValueError("only models that mark spaces can be compiled")
        self.prefix, self.tidy = " " if spec.add_dummy_prefix else "", spec.remove_extra_whitespaces
        self.rules = None
        if spec.precompiled_charsmap:
            self.rules = ahocorasick.Automaton()
            for source, target in sentencepiece.SentencePieceNormalizer(normalizer_spec=spec).decompile():
                self.rules.add_word(source, (len(source), target))
            self.rules.make_automaton()

    def rewrite(self, text: str) -> str:
        """``text`` with the longest rule that fits applied at every place, from the left."""
        parts, done = [], 0
        for end, (size, target) in self.rules.iter_long(text):
            parts += [text[done : end + 1 - size], target]
            done = end + 1
        return "".join([*parts, text[done:]])

    def __call__(self, text: str) -> str:
        if self.rules is not None:
            text = self.rewrite(text)
        if self.tidy:
            text = re.sub("  +", " ", text).strip(" ")
        marked = (self.prefix + text).replace(" ", SPACE) if text else ""
        return marked.rstrip(SPACE) if self.tidy else marked


class PieceTransducer:
    """The transducer of one unigram or byte-pair SentencePiece model with byte fallback."""

    def __init__(self, model_path: str):
        model = model_format.ModelProto()
        with open(model_path, "rb") as file:
            model.ParseFromString(file.read())
        kind, pieces = model.trainer_spec.model_type, list(enumerate(model.pieces))
        if kind not in (model_format.TrainerSpec.UNIGRAM, model_format.TrainerSpec.BPE) or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only unigram and byte-pair models with spaces before words can be compiled")
        if any(p.type == KINDS.USER_DEFINED for _, p in pieces):
            raise ValueError("models with user-defined pieces can't be compiled")
        self.normalise = Normaliser(model.normalizer_spec)
        self.ids = {p.piece: i for i, p in pieces if p.type == KINDS.NORMAL}
        self.scores = {p.piece: p.score for _, p in pieces if p.type == KINDS.NORMAL}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in pieces if p.type == KINDS.BYTE}
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        self.shortest_path = self.likeliest_path if kind == model_format.TrainerSpec.UNIGRAM else self.merged_path
        self.unknown = UNKNOWN_WEIGHT - min(self.scores.values())
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece, (len(piece), piece))
        self.matches.make_automaton()
        self.output = [p.piece.replace(SPACE, " ").encode() if p.type == KINDS.NORMAL else b"" for _, p in pieces]
        for byte, i in self.byte_ids.items():
            self.output[i] = bytes([byte])
        spanning = any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids)
        self.words = re.compile(r"(?s).+" if spanning else rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.arcs: dict[tuple[str, str], float] = {}
        self.paths: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces that merging the best-scored neighbours, leftmost first, leaves of ``text``."""
        parts = list(text)
        while True:
            best, at = -INFINITE, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1], -INFINITE)
                if score > best:
                    best, at = score, i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def weight(self, before: str, piece: str) -> float:
        """The weight of the arc from ``before``, empty at the start, to ``piece``."""
        found = self.arcs.get((before, piece))
        if found is None:
            found = 1.0 if self.merge(before + piece) == [p for p in (before, piece) if p] else INFINITE
            if len(self.arcs) > 3 * KEPT_WORDS:
                self.arcs.clear()
            self.arcs[before, piece] = found
        return found

    def likeliest_path(self, word: str) -> list[str]:
        """The pieces along the shortest path through a unigram transducer composed with ``word``."""
        scores, size_of_word = self.scores, len(word)
        total, last, settled = [0.0] + [INFINITE] * size_of_word, [""] * (size_of_word + 1), 0
        for end, (size, piece) in chain(self.matches.iter(word), [(size_of_word, (0, ""))]):
            while settled < end:  # all pieces that end here are seen; a character without one goes as bytes
                char, weight = word[settled], total[settled] + self.unknown
                settled += 1
                if char not in scores and weight < total[settled]:
                    total[settled], last[settled] = weight, char
            if size and (weight := total[end + 1 - size] - scores[piece]) < total[end + 1]:
                total[end + 1], last[end + 1] = weight, piece
        return self.follow(last)

    @staticmethod
    def follow(last: list[str]) -> list[str]:
        """The path that ends with the last of ``last``, which holds the piece before each position."""
        path, end = [], len(last) - 1
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def merged_path(self, word: str) -> list[str]:
        """The pieces along the shortest path through a byte-pair transducer composed with ``word``.

        Every beginning of ``word`` has one encoding, so one arc of finite weight reaches
        each position and the search there ends with it. A character that no piece has
        is a state of its own.
        """
        arcs, last, reached = self.arcs, [""], 0
        for end, (size, piece) in self.matches.iter(word):
            if end < reached:
                continue
            while reached < end:
                last.append(word[reached])
                reached += 1
            before = last[end + 1 - size]
            if (arcs.get((before, piece)) or self.weight(before, piece)) < INFINITE:
                last.append(piece)
                reached += 1
        return self.follow([*last, *word[reached:]])

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``."""
        words = self.words.findall(self.normalise(text))
        new = set(words).difference(self.paths)
        for word in new:
            ids: list[int] = []
            for piece in self.shortest_path(word):
                ids += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]
            self.paths[word] = np.array(ids, np.int32).tobytes()
        ids = np.frombuffer(b"".join(map(self.paths.__getitem__, words)), np.int32)
        full = len(self.paths) > KEPT_WORDS
        for word in new:
            if full or len(word) > KEPT_CHARS:
                del self.paths[word]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding put before it."""
        return b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


@cache
def transducer(model_path: str) -> PieceTransducer:
    """The transducer of the model file, compiled once in each process."""
    return PieceTransducer(model_path)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, ids, n_ids, restored) of every document.

    ``restored`` tells whether decoding the ids gives the text again. With a model that keeps
    characters as they are, that holds for all texts but those with the mark that stands for
    a space. A null text has no ids.
    ``model_path`` must name the same file on every machine; it defaults to the public
    model in TOKENIZER_DIR.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)

    def encode(texts: list[bytes]) -> dict[str, list]:
        pieces, made = transducer(path), {"ids": [], "n_ids": [], "restored": []}
        for text in (t.decode("utf-8", "replace") for t in texts):
            ids = pieces.encode(text)
            made["ids"].append(ids)
            made["n_ids"].append(len(ids))
            made["restored"].append(pieces.decode(ids) == text)
        return made

    return map_texts(docs, encode, "ids array<int>, n_ids int, restored boolean")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every one of the ``documents`` of ``folder``."""
    return encode_documents(documents(spark, folder))
