"""Byte-pair encoding and decoding of a corpus with a public word-level vocabulary.

Each distinct word is encoded once per worker.  New words are visited in sorted
order, which walks their trie depth first: for every prefix the walk keeps the
last token of that prefix's encoding, so words with a common beginning share the
work for it.  The encoding of a longer string is that of a shorter prefix plus
one token, and the only fitting token is the one whose border with the prefix's
last token no earlier merge would cross.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import bound_batches, documents

#: Encoded words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 250_000
TEXTS_AT_ONCE = 500
NEVER = 1 << 30

_SPACES = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_ASCII_SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in plain}
    for k, b in enumerate(sorted(set(range(256)) - set(plain))):
        letters[b] = chr(256 + k)
    return letters


class WordEncoder:
    """Encodes words by a vocabulary file whose last letter of a word carries a suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocabulary = model["vocab"]
        self.suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.vocabulary.items(), *self.special.items()]}
        pieces = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pieces)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = str.maketrans({chr(b): c for b, c in _byte_letters().items()})
        self.inner = {t: i for t, i in self.vocabulary.items() if not t.endswith(self.suffix)}
        self.final = {t[:-len(self.suffix)]: i for t, i in self.vocabulary.items() if t.endswith(self.suffix)}
        self.longest = max(map(len, self.inner))
        self.longest_final = max(map(len, self.final))
        self.rank, self.parts, self.made = {}, {}, {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair, whole = (self.vocabulary[left], self.vocabulary[right]), self.vocabulary[left + right]
            self.rank[pair], self.parts[whole], self.made[whole] = rank, pair, rank
        self.fits: dict[int, bool] = {}
        self.known = {"": b""}
        self.piece_ids: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one edge of a token as merges build it, each with the rank that ends it."""
        edge, ends = [], NEVER
        while True:
            edge.append((token, ends))
            if token not in self.parts:
                return edge[::-1]
            ends, token = self.made[token], self.parts[token][side]

    def border_holds(self, left: int, right: int) -> bool:
        """Whether merging in rank order leaves both tokens whole next to each other."""
        a, b, i, j = self._edge(left, 1), self._edge(right, 0), 0, 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            across = self.rank.get((x, y), NEVER)
            if across < x_ends and across <= y_ends:
                return False
            if x_ends == y_ends == NEVER:
                return True
            i, j = (i + 1, j) if x_ends <= y_ends else (i, j + 1)

    def encode_pieces(self, pieces: set[str]) -> None:
        """Walk the trie of the pieces and remember the ids of each."""
        inner, final, fits, longest = self.inner.get, self.final.get, self.fits, max(self.longest, self.longest_final)
        before, tokens, starts = "", [0], [0]  # for each length of prefix, its last token and where that starts
        for text, piece in sorted((p.encode().decode("latin-1").translate(self.letters), p) for p in pieces):
            size, shared = len(text), 0
            for a, b in zip(before, text):
                if a != b:
                    break
                shared += 1
            shared = min(shared, len(tokens) - 1, size - 1)
            del tokens[shared + 1:], starts[shared + 1:]
            for end in range(shared + 1, size + 1):
                table = final if end == size else inner
                for start in range(end - longest if end > longest else 0, end):
                    token = table(text[start:end])
                    if token is not None:
                        if not start:
                            break
                        pair = tokens[start] << 32 | token
                        holds = fits.get(pair)
                        if holds is None:
                            holds = fits[pair] = self.border_holds(tokens[start], token)
                        if holds:
                            break
                else:
                    raise ValueError(f"no encoding for {piece!r}")
                tokens.append(token)
                starts.append(start)
            ids, end = [], size
            while end:
                ids.append(tokens[end])
                end = starts[end]
            (self.known if piece.isalpha() else self.piece_ids)[piece] = struct.pack(f"<{len(ids)}I", *ids[::-1])
            tokens.pop()  # the end of a word is no prefix of a longer one
            starts.pop()
            before = text

    def learn(self, new: set[str]) -> None:
        """Encode words in normal form that are not known yet.  A word of letters is one piece."""
        split = {w: self.pieces.findall(w) for w in new if not w.isalpha()}
        pieces = {w for w in new if w.isalpha()}.union(*split.values())
        self.encode_pieces(pieces.difference(self.piece_ids).difference(filter(str.isalpha, pieces.intersection(self.known))))
        for word, parts in split.items():
            self.known[word] = b"".join([(self.known if p.isalpha() else self.piece_ids)[p] for p in parts])

    def _words(self, text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")  # a last sigma is a sigma here
        text = text.lower()
        return _SPACES.split(text.strip()) if _ASCII_SEPARATORS.search(text) else text.split()

    def forget(self) -> None:
        """Free the memory that encoded words take."""
        self.known, self.piece_ids, self.fits = {"": b""}, {}, {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null."""
        out = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            rows = []  # of each text, lists of words and the ids of special tokens
            for text in texts[start:start + TEXTS_AT_ONCE]:
                parts = self.marks.split(text) if text and "<|" in text else [text or ""]
                rows.append([self.special.get(p) or self._words(p) for p in parts])
            if len(self.known) > REMEMBERED_WORDS:
                self.forget()
            new = set().union(*(p for row in rows for p in row if type(p) is list)).difference(self.known)
            if new:
                self.learn(new)
            known = self.known.__getitem__
            out += [b"".join([b"".join(map(known, p)) if type(p) is list else struct.pack("<I", p) for p in row]) for row in rows]
        return out

    def decode(self, ids: bytes) -> str:
        """The tokens' own texts with one space between."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for each vocabulary and worker."""
    return WordEncoder(path)


def encode(text: Column, path: str) -> Column:
    """Token ids of a text column as little-endian unsigned 32-bit integers (binary)."""
    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(encoder(path).encode(batch.to_pylist()), pa.binary())
        encoder(path).forget()  # the worker goes on to other tasks
    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """The text that token ids stand for."""
    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([encoder(path).decode(x) for x in batch.to_pylist()], pa.string())
    return text(ids)


def encode_and_check(text: Column, path: str) -> Column:
    """A struct of ``token_ids``, as ``encode`` gives them, and ``decoded_sha256``, the digest of their text.

    One Python worker encodes and decodes, with one copy of the vocabulary, and the
    decoded text never leaves it.
    """
    @F.arrow_udf("token_ids binary, decoded_sha256 string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = encoder(path)
        for batch in batches:
            ids = words.encode(batch.to_pylist())
            digests = [hashlib.sha256(words.decode(x).encode()).hexdigest() for x in ids]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(digests, pa.string())], ["token_ids", "decoded_sha256"])
        words.forget()  # the worker goes on to other tasks
    return both(text)


def with_token_ids(docs: DataFrame, path: str, column: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text``; an input column of that name is replaced.

    A null or empty text has no ids (an empty value).  Other columns stay as they are.
    """
    bound_batches(docs.sparkSession)
    return docs.withColumn(column, encode(F.col("text"), path))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return counts and digests of both.

    An empty table gives an empty result.
    """
    path = default_vocabulary()
    coded = documents(spark, data_dir).select("doc_id", encode_and_check(F.col("text"), path).alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("coded.token_ids", 256).alias("ids_sha256"), "coded.decoded_sha256")
