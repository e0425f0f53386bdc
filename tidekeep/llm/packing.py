"""Packing of tokenised documents into training sequences.

Documents are dealt into random groups.  Within a group every document is cut
into full sequences, half a sequence where enough is left, and a rest; halves
and rests are packed by first-fit decreasing.  A tournament tree over the free
room of the open sequences finds the first one that fits in logarithmic time.
Pieces of at most half a sequence leave almost no room over.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import ref

END_OF_DOCUMENT = 0
#: white space as the tokenizer's split pattern sees it
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: the longest pieces of a text that are tokenised alike wherever they stand
CHUNK = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 500_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokenizer(dict):
    """A byte-level BPE tokenizer read from its JSON file.

    Token ids come as little-endian unsigned 32-bit numbers.  The ids of text
    chunks are remembered, up to a fixed number of chunks.
    """

    def __init__(self, file: str) -> None:
        super().__init__()
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.size = len(spec["model"]["vocab"].keys() | self.special.keys())
        self.tokens = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in self.special.items()}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def __missing__(self, chunk: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(chunk), "<u4").tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(chunk) < 64:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.cut and any(s in text for s in self.special):
            parts = self.cut.split(text)
            return b"".join(np.uint32(self.special[p]).astype("<u4").tobytes() if p in self.special else
                            self.encode(p) for p in parts)
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        """Like ``encode``, but special tokens' strings are ordinary text."""
        return b"".join(map(self.__getitem__, CHUNK.findall(text)))

    def reserving(self, marks: tuple[str, ...]) -> dict[int, bytes]:
        """The tokens' bytes, with ids beyond the vocabulary standing for ``marks``."""
        return self.tokens | {self.size + i: mark.encode() for i, mark in enumerate(marks)}

    def decode(self, ids: np.ndarray, tokens: dict[int, bytes] | None = None) -> str:
        """The text of token ids."""
        return b"".join(map((tokens or self.tokens).__getitem__, ids.tolist())).decode("utf-8", "replace")


@cache
def tokenizer(file: str) -> ByteTokenizer:
    """The tokenizer of a file, read once by each process."""
    return ByteTokenizer(file)


class FirstFit:
    """Open sequences and a tournament tree whose root holds the most free room."""

    def __init__(self, length: int) -> None:
        self.length, self.size, self.used = length, 1, 0
        self.room = [0, length]

    def put(self, tokens: int) -> tuple[int, int]:
        """Places a piece; returns the number of its sequence and its offset there."""
        room = self.room
        if room[1] < tokens:
            # every open sequence is too full: double the leaves
            self.size *= 2
            leaves = room[self.size // 2:] + [self.length] * (self.size // 2)
            room = self.room = [0] * self.size + leaves
            for node in range(self.size - 1, 0, -1):
                room[node] = max(room[2 * node], room[2 * node + 1])
        node = 1
        while node < self.size:
            node *= 2
            node += room[node] < tokens
        number, offset = node - self.size, self.length - room[node]
        room[node] -= tokens
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return number, offset


def cut(tokens: int, length: int) -> list[int]:
    """Full sequences, then half a sequence where it fits, then the rest."""
    full, rest = divmod(tokens, length)
    half = length // 2 if rest > length // 2 else 0
    return [length] * full + [n for n in (half, rest - half) if n]


PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


def packed(docs: DataFrame, tokenizer_file: str, length: int = 1024, group_documents: int = 1000,
           doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Packs all documents into sequences of at most ``length`` tokens.

    A document's tokens are its text's and a closing token 0, so a null or empty
    text has one.  Returns one row per piece: ``doc_id``, ``start`` (tokens of
    the document before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` within the sequence and ``ids``, little-endian unsigned 32-bit
    token ids.  Repeated rows and rows without an id are packed like others.
    """
    groups = max(1, -(-docs.count() // group_documents))
    dealt = docs.select(ref(doc_id).cast("long").alias("doc_id"), ref(text).alias("text"))
    dealt = dealt.withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit("group")), F.lit(groups)))
    columns = PIECES.names

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_file).encode
        group, waiting, filled = None, [], 0
        rows: list[tuple] = []

        def close() -> Iterator[tuple]:
            bins = FirstFit(length)
            order = sorted(waiting, key=lambda p: (-p[2], p[0] is None, p[0], p[1], p[4]))
            for doc, start, size, total, ids in order:
                number, offset = bins.put(size)
                yield doc, start, size, total, (group << 32) + filled + number, offset, ids

        def batch(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found), PIECES.types)], names=columns)

        for part in batches:
            for doc, text, of in zip(part["doc_id"].to_pylist(), part["text"], part["group"].to_pylist()):
                if of != group:
                    rows += close()
                    group, waiting, filled = of, [], 0
                ids = encode(text.as_py() or "") + END_OF_DOCUMENT.to_bytes(4, "little")
                start, total = 0, len(ids) // 4
                for size in cut(total, length):
                    piece = ids[4 * start:4 * (start + size)]
                    if size == length:
                        rows.append((doc, start, size, total, (group << 32) + filled, 0, piece))
                        filled += 1
                    else:
                        waiting.append((doc, start, size, total, piece))
                    start += size
                if len(rows) >= 2000:
                    yield batch(rows)
                    rows = []
        rows += close()
        if rows:
            yield batch(rows)

    return (dealt.repartition("group").sortWithinPartitions("group", "doc_id")
            .mapInArrow(pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"))
