"""Fingerprints whose likeness follows the edit distance of texts.

A random walk reads each text: at every time step a shared random bit, chosen
by the time and the current character, says whether to move on.  Walks over
similar texts fall into step again soon after an edit, so texts a few edits
apart are read alike at most times.  The fingerprint samples what the walk
reads at fixed random times.  Bands of samples bring likely pairs together, and
the whole fingerprints verify them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from operator import getitem, itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import ref, with_fields

SAMPLES = 128
PERIOD = 256
SYMBOLS = 256
STATE = itemgetter(SYMBOLS)
_random = np.random.default_rng(20_240_229)


def _walk_table() -> list[list]:
    """Row ``t`` holds, for each symbol read at time ``t``, the row of the time when it is left."""
    moves = _random.random((PERIOD, SYMBOLS)) < 0.5
    moves[0] |= ~moves.any(axis=0)
    rows = [[None] * SYMBOLS + [t] for t in range(PERIOD)]
    for symbol in range(SYMBOLS):
        times = np.flatnonzero(moves[:, symbol])
        left = times[np.searchsorted(times, np.arange(PERIOD)) % len(times)]
        for t in range(PERIOD):
            rows[t][symbol] = rows[(left[t] + 1) % PERIOD]
    return rows


def _sample_times() -> np.ndarray:
    """For every sample an increasing row of times; the last one within a walk is where it looks.

    Each row holds the record lows of a random priority over all times.  So a
    sample's time is spread evenly over a walk, and it is the same for most walks
    of about the same length.
    """
    times = np.zeros((SAMPLES, 64))
    for i in range(1, 64):
        times[:, i] = np.ceil((times[:, i - 1] + 1) / _random.random(SAMPLES))
    return np.minimum(times, 1 << 60).astype(np.int64)


START = _walk_table()[0]
TIMES = _sample_times()
MIX = _random.integers(1, 1 << 62, (SAMPLES, 3), dtype=np.uint64) | 1


def fingerprint(text: str | None) -> str:
    """The samples of a text's walk as hexadecimal digits, one each; an empty text has zeros."""
    if not text:
        return "0" * SAMPLES
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = ((points * np.uint32(2_654_435_761)) >> np.uint32(24)).astype(np.uint8)
    states = np.frombuffer(bytes(map(STATE, accumulate(symbols.tobytes(), getitem, initial=START))), np.uint8)
    # states are times modulo the period; a stay lasts from 1 step to a whole period
    left = np.cumsum((states[1:] - states[:-1] - np.uint8(1)).astype(np.int64) + 1)
    within = TIMES < 2 * len(points)
    when = TIMES[np.arange(SAMPLES), within.sum(axis=1) - 1]
    at = np.searchsorted(left, when, side="right")
    padded = np.concatenate([points.astype(np.uint64) + 1, np.zeros(3, np.uint64)])
    at = np.minimum(at, len(points))
    mixed = padded[at] * MIX[:, 0] + padded[at + 1] * MIX[:, 1] + padded[at + 2] * MIX[:, 2]
    digits = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(60)
    return bytes(digits.astype(np.uint8)).hex()[1::2]


def with_fingerprints(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    """Adds a fingerprint for each text column: ``names`` maps text columns to new columns."""

    @F.pandas_udf("string")
    def prints(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint)

    result = F.struct(*[prints.asNondeterministic()(ref(t)).alias(n) for t, n in names.items()])
    return with_fields(docs, result, list(names.values()))


def likeness(a: Column, b: Column) -> Column:
    """Share of agreeing samples beyond chance, from 0 to 1; null if a fingerprint is null."""
    agreeing = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda same: same))
    chance = SAMPLES / 16
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), (agreeing - chance) / (SAMPLES - chance)))


def spanning_links(prints: list[str], least: float) -> list[tuple[str, str]]:
    """Links that join exactly the fingerprints connected by likenesses of at least ``least``.

    A fingerprint that has been reached is not compared again, so many that are
    all alike take one comparison each.
    """
    digits = np.frombuffer("".join(prints).encode(), np.uint8).reshape(-1, SAMPLES)
    chance = SAMPLES / 16
    agreeing = np.ceil(chance + least * (SAMPLES - chance) - 1e-9)
    unreached, reached, links = np.arange(len(prints)), [], []
    while len(unreached):
        if not reached:
            reached, unreached = [unreached[0]], unreached[1:]
        at = reached.pop()
        near = (digits[unreached] == digits[at]).sum(axis=1) >= agreeing
        links += [(prints[at], prints[other]) for other in unreached[near]]
        reached += unreached[near].tolist()
        unreached = unreached[~near]
    return links


def alike(prints: DataFrame, least: float = 0.8, bands: int = 24, band_samples: int = 8, block: int = 4096) -> DataFrame:
    """Links ``(a, b, likeness)`` between fingerprints that are at least ``least`` alike.

    ``prints`` has a column ``fingerprint``; equal ones count once and null ones
    take no part.  Every band looks at its own few samples.  Fingerprints that
    agree on a whole band are candidates, and all their samples verify them.  Of
    the links among a band's candidates, enough are returned to connect all that
    are connected.  Candidates beyond ``block`` are dealt into blocks, and every
    two blocks are searched together, so no task holds more than two and no
    link between different groups is lost.
    """
    chosen = np.random.default_rng(7).integers(1, SAMPLES + 1, (bands, band_samples)).tolist()
    keys = [F.xxhash64(F.lit(i), *[F.substring("fingerprint", at, 1) for at in band]) for i, band in enumerate(chosen)]
    rows = prints.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
    rows = rows.select("fingerprint", F.explode(F.array(*keys)).alias("band"))
    shared = rows.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block)
    dealt = rows.join(shared, "band").select("band", "fingerprint", F.pmod(F.xxhash64("fingerprint"), blocks).alias("own"),
                                             F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    met = dealt.groupBy("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(
        F.collect_list("fingerprint").alias("candidates")).where("size(candidates) > 1")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for candidates in batch["candidates"]:
                yield pd.DataFrame(spanning_links(list(candidates), least), columns=["a", "b"], dtype="object")

    found = met.select("candidates").mapInPandas(search, "a string, b string")
    links = found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return links.withColumn("likeness", likeness(F.col("a"), F.col("b")))
