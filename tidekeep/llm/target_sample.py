"""Sampling the documents that read most like a target, by importance weights.

Runs of one to three words are hashed into buckets by their CRC-32.  A bucket's
gain is the logarithm of how much more often it occurs in the target texts than
in the documents; a document's weight is the sum of its buckets' gains.  Adding
Gumbel noise to the weights and taking the highest sums draws documents without
replacement in proportion to the exponentials of their weights.

Each text is scanned once, keeping the CRC of everything before and up to each
word.  A CRC is linear over GF(2): the CRC of a stretch is that of its end xor
that of its beginning moved by the stretch's length, so no run is hashed itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sequence import with_positions
from .columns import others, ref, saved, with_fields

BUCKETS = 10_000
LONGEST_RUN = 3
#: the polynomial of CRC-32, lowest power first
POLYNOMIAL = 0xEDB88320
#: capital letters become small; ASCII characters other than letters and digits separate words
PLAIN = bytes(b | 32 if chr(b).isalpha() else b if chr(b).isdigit() else 32 for b in range(128)) + bytes(range(128, 256))
WORDS_AT_ONCE = 200_000


def _apply(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """Applies a linear map of 32 bits, given by its value for each byte at each of four places."""
    return tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]


@cache
def moves() -> tuple[np.ndarray, list[np.ndarray]]:
    """Maps that move a CRC past 0 to 63 bytes, and past 64, 128, 256, ... bytes."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, one >> 1 ^ np.uint32(POLYNOMIAL), one >> 1)
    few = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    while len(few) < 65:
        few.append(few[-1] >> 8 ^ one[few[-1] & 255])
    many = [few.pop()]
    while len(many) < 25:
        many.append(_apply(many[-1], many[-1]))
    return np.stack(few).reshape(-1), many


def moved(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRCs moved past ``length`` further bytes."""
    few, many = moves()
    at = (length & 63) << 10
    crc = few[at + (crc & 255)] ^ few[at + 256 + (crc >> 8 & 255)] ^ few[at + 512 + (crc >> 16 & 255)] ^ few[
        at + 768 + (crc >> 24)]
    far = length >> 6
    for tables in many:
        if not far.any():
            break
        odd = np.flatnonzero(far & 1)
        crc[odd] = _apply(tables, crc[odd])
        far >>= 1
    return crc


def word_runs(texts: list[str | None], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words in each text, and the text number and bucket of every run of one to three words."""
    words = [(t or "").encode().translate(PLAIN).split() for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    before, after, crc = [], [], 0
    for text in words:
        for word in text:
            before.append(crc)
            crc = crc32(word, crc)
            after.append(crc)
            crc = crc32(b" ", crc)
    begin, end = np.array(before, np.uint32), np.array(after, np.uint32)
    length = np.array([len(w) for text in words for w in text], np.int64)
    stop = np.cumsum(length + 1) - 1
    start = stop - length
    owner = np.repeat(np.arange(len(texts)), sizes)
    owners, found = [], []
    for run in range(LONGEST_RUN):
        first = np.flatnonzero(owner[:len(owner) - run] == owner[run:]) if len(owner) > run else owner[:0]
        last = first + run
        owners.append(owner[first])
        found.append((end[last] ^ moved(begin[first], stop[last] - start[first])) % buckets)
    return sizes, np.concatenate(owners), np.concatenate(found).astype(np.int64)


def some_at_once(texts: pd.Series) -> Iterator[list[str | None]]:
    """The texts in groups of a bounded total size; a longer text comes alone."""
    group, held = [], 0
    for text in texts:
        size = len(text or "") // 5
        if group and held + size > WORDS_AT_ONCE:
            yield group
            group, held = [], 0
        group.append(text)
        held += size
    yield group


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """How often each bucket occurs in all texts: ``bucket`` and ``runs``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for group in some_at_once(batch["text"]):
                total += np.bincount(word_runs(group, buckets)[2], minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "runs": total[held]})

    counts = texts.select(ref(text).alias("text")).mapInPandas(count, "bucket long, runs long")
    return counts.groupBy("bucket").agg(F.sum("runs").alias("runs"))


def gains(docs: DataFrame, target: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Each bucket's gain in thousandths: how much likelier it is in the target than in the documents.

    Both counts are smoothed by one per bucket.  The driver sees one row per bucket.
    """
    counts = np.zeros((2, buckets), np.int64)
    for row, table in enumerate((docs, target)):
        for bucket, runs in bucket_counts(table, text, buckets).collect():
            counts[row, bucket] = runs
    (all_docs, all_target), (s, t) = counts.sum(axis=1).tolist(), counts.tolist()
    return np.array([math.floor(1000 * math.log((b + 1) * (all_docs + buckets) / ((a + 1) * (all_target + buckets))))
                     for a, b in zip(s, t)], np.int64)


def with_weight(docs: DataFrame, gain: np.ndarray, text: str = "text") -> DataFrame:
    """Adds ``n_words``, ``n_features`` (runs of one to three words) and ``weight``, the sum of their gains.

    Null texts and texts without a word have weight 0.
    """
    names = ["n_words", "n_features", "weight"]

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = []
            for group in some_at_once(texts):
                sizes, owner, bucket = word_runs(group, len(gain))
                weight = np.zeros(len(group), np.int64)
                np.add.at(weight, owner, gain[bucket])
                parts.append(np.stack([sizes, np.bincount(owner, minlength=len(group)), weight], axis=1))
            yield pd.DataFrame(np.concatenate(parts), columns=names)

    return with_fields(docs, weigh.asNondeterministic()(ref(text)), names)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths from the SHA-256 of the seed and the key's text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def with_sample_rank(docs: DataFrame, target: DataFrame, share: float = 0.05, least_words: int = 20, seed: int = 42,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draws ``share`` of the documents with at least ``least_words`` words, likelier ones the more they read like the target.

    Returns all documents without their text, with ``n_words``, ``n_features``,
    ``weight``, ``score`` (weight plus noise) and ``rank``: 1, 2, ... by falling
    score for the drawn ones, ties to the smaller key, null for the others.
    Columns of ``docs`` with these names are replaced.  Null texts count as
    empty; without target texts every document of a kind is as likely.
    """
    names = ["n_words", "n_features", "weight", "score", "rank"]
    weighed = with_weight(docs.select(*others(docs, names)), gains(docs, target, text), text)
    scored = saved(weighed.select(*others(weighed, [text]), (F.col("weight") + gumbel_noise(ref(key), seed)).alias("score")))
    able = scored.where(F.col("n_words") >= least_words)
    drawn = round(share * 10_000) * able.count() // 10_000
    ranked = with_positions(able.withColumn("_falling", -F.col("score")), ["_falling", key], "rank").drop("_falling")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))
