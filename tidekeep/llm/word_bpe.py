"""Word-level byte-pair encoding with a segment tree of merge ranks.

Each word starts as its bytes.  The leaves of a segment tree hold the ranks of
the adjacent pairs; its root is the leftmost pair of the lowest rank.  Merging
it changes three leaves, so a word of any length takes logarithmic time for
each merge until no pair can be merged.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import ref, with_fields
from .packing import SPACE, byte_letters

NO_PAIR = 1 << 62
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: control characters that Python takes for white space and the tokenizer does not
SEPARATORS = re.compile(r"[\x1c-\x1f]")
PART = re.compile(f"[^{SPACE}]+")
REMEMBERED = 400_000


class WordTokenizer(dict):
    """A tokenizer read from its JSON file; remembers the ids of white-space separated parts."""

    def __init__(self, file: str) -> None:
        super().__init__()
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary = spec["model"]["vocab"]
        end = spec["model"]["end_of_word_suffix"] or ""
        letters = {b: c for c, b in byte_letters().items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.inner = np.array([vocabulary[letters[b]] for b in range(256)])
        self.last = np.array([vocabulary[letters[b] + end] for b in range(256)])
        self.size = len(vocabulary) + len(self.special)
        merges = spec["model"]["merges"]
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges])
        self.result = np.array([vocabulary[a + b] for a, b in merges])
        self.rank = np.argsort(pairs)
        self.pairs = pairs[self.rank]
        self.tokens = {i: t for t, i in (vocabulary | self.special).items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, leaves: int) -> np.ndarray:
        """Rank and place of each pair as one number, so that the least is the leftmost of the lowest rank."""
        pair = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank[at] * leaves + place, NO_PAIR)

    def merged(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of words of similar length, which are merged side by side."""
        sizes = np.array([len(w) for w in words])
        leaves = 1 << int(sizes.max() - 1).bit_length() if sizes.max() > 1 else 2
        ids = np.full((len(words), leaves + 1), -1)
        held = np.arange(leaves + 1) < sizes[:, None]
        raw = np.frombuffer(b"".join(words), np.uint8)
        ids[held] = self.inner[raw]
        every = np.arange(len(words))
        ids[every, sizes - 1] = self.last[raw[np.cumsum(sizes) - 1]]
        # the last leaf and the last column stand for places outside the word
        tree = np.full((len(words), 2 * leaves), NO_PAIR)
        tree[:, leaves:] = self.leaf(ids[:, :-1], ids[:, 1:], np.arange(leaves), leaves)
        for node in range(leaves - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        after = np.minimum(np.tile(np.arange(1, leaves + 2), (len(words), 1)), leaves)
        before = np.tile(np.arange(-1, leaves), (len(words), 1))
        while len(every := every[tree[every, 1] != NO_PAIR]):
            rank, at = np.divmod(tree[every, 1], leaves)
            gone = after[every, at]
            beyond = after[every, gone]
            ids[every, at], ids[every, gone] = self.result[rank], -1
            after[every, at], before[every, beyond] = beyond, at
            left = before[every, at]
            node = np.stack([gone, at, left % leaves]) + leaves
            tree[every, node[0]] = NO_PAIR
            tree[every, node[1]] = self.leaf(ids[every, at], ids[every, beyond], at, leaves)
            tree[every, node[2]] = self.leaf(ids[every, left], ids[every, at], left, leaves)
            for _ in range(leaves.bit_length() - 1):
                node //= 2
                tree[every, node] = np.minimum(tree[every, 2 * node], tree[every, 2 * node + 1])
        return np.split(ids[ids >= 0], np.cumsum((ids >= 0).sum(axis=1))[:-1])

    def learn(self, texts: list[str]) -> None:
        """Remembers every part of the texts."""
        if len(self) >= REMEMBERED:
            self.clear()
        new = {p for t in texts for p in t}.difference(self)
        split = {p: WORD.findall(p) for p in new}
        words = sorted({w.encode() for ws in split.values() for w in ws}, key=len)
        known: dict[bytes, bytes] = {}
        start = 0
        while start < len(words):
            # words of up to twice the first one's length, within a fixed amount of memory
            longest = 2 * max(len(words[start]), 4)
            end = min(bisect_right(words, longest, start, key=len), start + max(1, (1 << 18) // longest))
            found = self.merged(words[start:end])
            known |= zip(words[start:end], (ids.astype("<u4").tobytes() for ids in found))
            start = end
        self.update((p, b"".join([known[w.encode()] for w in ws])) for p, ws in split.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit token ids of whole texts."""
        pieces, owners = [], []
        for number, text in enumerate(texts):
            own = self.cut.split(text) if self.cut and any(s in text for s in self.special) else [text]
            pieces += own
            owners += [number] * len(own)
        parts = [[] if p in self.special else self.parts(p) for p in pieces]
        self.learn(parts)
        out = [[] for _ in texts]
        for number, piece, own in zip(owners, pieces, parts):
            out[number].append(np.array([self.special[piece]], "<u4").tobytes() if piece in self.special else
                               b"".join(map(self.__getitem__, own)))
        return list(map(b"".join, out))

    @staticmethod
    def parts(text: str) -> list[str]:
        # letters are lowered one by one, so a capital sigma never takes its final form
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return PART.findall(text) if SEPARATORS.search(text) else text.split()

    def decode(self, ids: bytes) -> str:
        """The tokens' strings, joined by spaces; the file defines no decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def tokenizer(file: str) -> WordTokenizer:
    """The tokenizer of a file, read once by each process."""
    return WordTokenizer(file)


def with_token_ids(docs: DataFrame, tokenizer_file: str, text: str = "text", name: str = "ids") -> DataFrame:
    """Adds the token ids as little-endian unsigned 32-bit numbers; null texts count as empty."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(tokenizer(tokenizer_file).encode([t or "" for t in texts]), dtype=object)

    return with_fields(docs, F.struct(encode.asNondeterministic()(ref(text)).alias(name)), [name])


def with_token_digests(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Adds ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of each text's encoding.

    For comparing encodings without keeping them; null texts count as empty.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = tokenizer(tokenizer_file)
        for texts in batches:
            rows = []
            for ids in bpe.encode([t or "" for t in texts]):
                decoded = hashlib.sha256(bpe.decode(ids).encode()).hexdigest()
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), decoded))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return with_fields(docs, digest.asNondeterministic()(ref(text)), ["n_tokens", "ids_sha256", "decoded_sha256"])
