"""Byte-level byte-pair encoding by halves.

A piece of text is cut in half, the halves are encoded on their own, and the two
token lists are joined.  Tokens can only change near the cut, so a window around
it is encoded again and grown until the tokens outside it are known to stand.

They stand when each outer token and its neighbour in the window encode to
themselves.  Merging a longer text takes the same steps inside those two tokens
as merging the two alone until something merges across an edge, and the first
merge across an edge would happen in the two alone as well.

Joining is associative, so pieces form a tree of any shape; decoding joins the
tokens' bytes up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import ref, with_fields
from .packing import CHUNK

#: pieces that are encoded separately: contractions, words, numbers, signs and white space
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: bytes of a piece that are merged directly instead of being cut in half
LEAF_BYTES = 16
#: bytes up to which looking through all pairs is the fastest way to the next merge
SCANNED_BYTES = 200
NO_RANK = 1 << 62
REMEMBERED_PARTS = 1_000_000
REMEMBERED_LETTERS = 48


class RankedTokenizer:
    """Merge ranks read from a file of lines ``<base64 of a token> <rank>``."""

    def __init__(self, file: str) -> None:
        with open(file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.known: dict[str, bytes] = {}
        self.stands = lru_cache(1 << 18)(self._stands)

    def merged(self, text: bytes) -> list[int]:
        """Merges the leftmost pair of the lowest rank until no pair has one."""
        if len(text) > SCANNED_BYTES:
            return self.merged_by_queue(text)
        rank = self.ranks.get
        cuts = list(range(len(text) + 1))
        pairs = [rank(text[i:i + 2], NO_RANK) for i in range(len(text) - 1)]
        while pairs and (least := min(pairs)) != NO_RANK:
            at = pairs.index(least)
            del cuts[at + 1], pairs[at]
            if at < len(pairs):
                pairs[at] = rank(text[cuts[at]:cuts[at + 2]], NO_RANK)
            if at:
                pairs[at - 1] = rank(text[cuts[at - 1]:cuts[at + 1]], NO_RANK)
        return [self.ranks[text[a:b]] for a, b in pairwise(cuts)]

    def merged_by_queue(self, text: bytes) -> list[int]:
        """The same for long texts: the next pair comes from a queue instead of a scan."""
        size, rank = len(text), self.ranks.get
        end = list(range(1, size + 1))
        before = list(range(-1, size))
        queue = [(rank(text[i:i + 2], NO_RANK), i, i + 2) for i in range(size - 1)]
        heapify(queue)
        while queue:
            least, start, stop = heappop(queue)
            middle = end[start]
            # a pair is out of date once one of its tokens has been merged
            if least == NO_RANK or not middle or middle >= stop or end[middle] != stop:
                continue
            end[start], end[middle] = stop, 0
            if stop < size:
                before[stop] = start
                heappush(queue, (rank(text[start:end[stop]], NO_RANK), start, end[stop]))
            if start:
                heappush(queue, (rank(text[before[start]:stop], NO_RANK), before[start], stop))
        cuts = [i for i in range(size) if end[i]] + [size]
        return [self.ranks[text[a:b]] for a, b in pairwise(cuts)]

    def _stands(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens encode to themselves."""
        return self.merged(self.tokens[left] + self.tokens[right]) == [left, right]

    def joined(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two texts in a row, from the encoding of each."""
        if not left or not right or self.stands(left[-1], right[0]):
            return left + right
        before = after = 1
        while True:
            window = self.merged(self.decoded(left[-before:] + right[:after]))
            left_stands = before >= len(left) or self.stands(left[-before - 1], window[0])
            right_stands = after >= len(right) or self.stands(window[-1], right[after])
            if left_stands and right_stands:
                return left[:-before] + window + right[after:]
            before *= 1 if left_stands else 2
            after *= 1 if right_stands else 2

    def halves(self, text: bytes) -> list[int]:
        """Encodes both halves on their own and joins them."""
        if len(text) <= LEAF_BYTES:
            return self.merged(text)
        middle = len(text) // 2
        return self.joined(self.halves(text[:middle]), self.halves(text[middle:]))

    def learn(self, part: str) -> bytes:
        """Encodes a part between spaces, piece by piece, and remembers all of them."""
        pieces = [part] if part.removeprefix(" ").isalpha() else PIECE.findall(part)
        if len(pieces) > 1:
            ids = b"".join([self.known.get(p) or self.learn(p) for p in pieces])
        else:
            raw = part.encode()
            ids = array("I", [self.ranks[raw]] if raw in self.ranks else self.halves(raw)).tobytes()
        if len(part) <= REMEMBERED_LETTERS:
            self.known[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED_PARTS:
            self.known.clear()
        known = self.known.get
        return b"".join([known(part) or self.learn(part) for part in CHUNK.findall(text)])

    def decoded(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@cache
def tokenizer(file: str) -> RankedTokenizer:
    """The tokenizer of a file, read once by each process."""
    return RankedTokenizer(file)


def with_token_ids(docs: DataFrame, ranks_file: str, text: str = "text", name: str = "ids") -> DataFrame:
    """Adds the token ids of whole texts as an array; null texts count as empty.

    No text is treated as a special token.  A column of the same name is replaced.
    """

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        known = tokenizer(ranks_file)
        return pd.Series([np.frombuffer(known.encode(t or ""), "<u4").astype("int32") for t in texts], dtype=object)

    return with_fields(docs, F.struct(encode.asNondeterministic()(ref(text)).alias(name)), [name])


def with_decoded_text(docs: DataFrame, ranks_file: str, ids: str = "ids", name: str = "text") -> DataFrame:
    """Adds the text that token ids stand for; null ids give null.

    Bytes that are not UTF-8, as a cut list of ids may leave, become U+FFFD.
    """

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        known = tokenizer(ranks_file)
        return pd.Series([None if r is None else known.decoded(r).decode(errors="replace") for r in rows], dtype=object)

    return with_fields(docs, F.struct(decode.asNondeterministic()(ref(ids)).alias(name)), [name])


def with_token_digests(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """Adds ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of each text's encoding.

    For comparing encodings without keeping them: the digests are those of the
    decimal ids joined by one space and of the decoded bytes.  Null texts count as empty.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = tokenizer(ranks_file)
        for texts in batches:
            rows = []
            for text in texts:
                ids = np.frombuffer(known.encode(text or ""), "<u4").tolist()
                rows.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(known.decoded(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return with_fields(docs, digest.asNondeterministic()(ref(text)), ["n_tokens", "ids_sha256", "decoded_sha256"])
