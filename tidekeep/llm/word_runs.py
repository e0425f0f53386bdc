"""Periodic runs: stretches of a text in which the same words come again and again.

A run is a stretch of words in which words one period apart are equal, of at
least four periods and six words, that no neighbouring word extends.

The words of many texts are numbered, laid end to end and compressed into a
grammar: repeats of one symbol become a block, then neighbouring symbols of two
classes become a pair, and so on until little is left.  Equal stretches are
compressed alike but for their ends, so the length that the texts at two places
have in common is found by climbing a few levels and coming down again.

A run of period q holds a pair of words q apart at some multiple of 3q, because
at least 3q such pairs lie in it.  Each such pair of equal words is extended
both ways by the grammar (and by that of the reversed texts).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import others, ref

LEAST_PERIODS = 4
LEAST_WORDS = 6
#: words that are compressed together, unless one text alone has more
WORDS_AT_ONCE = 200_000
LETTERS_A_WORD = 6
#: places compared at once
PLACES_AT_ONCE = 1_000_000
#: symbols that a grammar's top level may have
TOP_SYMBOLS = 32
RUN = "struct<start: long, length: long, period: long>"


def numbered(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Small numbers for pairs of numbers, equal exactly when the pairs are."""
    return np.unique(first * (int(second.max(initial=0)) + 1) + second, return_inverse=True)[1].reshape(-1)


class Grammar:
    """A run-length grammar of a text, for the length that two of its suffixes have in common.

    The last symbol of the text must occur only once.  ``starts[k]`` tells where
    each symbol of level k + 1 begins on level k, ``over[k]`` which symbol of
    level k + 1 holds each one of level k, and ``rest[k]`` how many equal symbols
    follow from each place on.
    """

    def __init__(self, text: np.ndarray) -> None:
        self.levels, self.starts, self.over, self.rest = [text], [], [], []
        rng = np.random.default_rng(0)
        while len(symbols := self.levels[-1]) > TOP_SYMBOLS:
            begins = np.r_[True, symbols[1:] != symbols[:-1]]
            if not begins.all():
                starts = np.flatnonzero(begins)
                self._add(begins, numbered(symbols[starts], np.diff(np.r_[starts, len(symbols)])))
                continue
            # neighbours differ here; those of an opening and a closing class become a pair
            opens = rng.random(int(symbols.max()) + 1) < 0.5
            closing = np.r_[False, opens[symbols[:-1]] & ~opens[symbols[1:]]]
            partner = np.where(np.r_[closing[1:], False], np.r_[symbols[1:], 0] + 1, 0)
            if closing.any():
                self._add(~closing, numbered(symbols[~closing], partner[~closing]))
        for symbols in self.levels:
            ends = np.r_[np.flatnonzero(symbols[1:] != symbols[:-1]) + 1, len(symbols)]
            self.rest.append(np.repeat(ends, np.diff(np.r_[0, ends])) - np.arange(len(symbols)))

    def _add(self, begins: np.ndarray, symbols: np.ndarray) -> None:
        self.starts.append(np.flatnonzero(begins))
        self.over.append(np.cumsum(begins) - 1)
        self.levels.append(symbols)

    def _pass_equal(self, level: int, a: np.ndarray, b: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Moves the places whose symbols are equal past them; returns which ones those were."""
        x, y = a[which], b[which]
        equal = self.levels[level][x] == self.levels[level][y]
        which, x, y = which[equal], x[equal], y[equal]
        step = np.minimum(self.rest[level][x], self.rest[level][y])
        a[which], b[which] = x + step, y + step
        return equal

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How long the texts from ``left`` and from ``right`` on are equal; left < right."""
        a, b = left.copy(), right.copy()
        rising = np.ones(len(a), bool)
        turned = []
        for level, (starts, over) in enumerate(zip(self.starts, self.over)):
            # up to where both places begin a symbol of the next level, or differ
            which, differ = np.flatnonzero(rising), []
            while len(which):
                x, y = a[which], b[which]
                which = which[(starts[over[x]] != x) | (starts[over[y]] != y)]
                equal = self._pass_equal(level, a, b, which)
                differ.append(which[~equal])
                which = which[equal]
            turned.append(np.concatenate(differ) if differ else which)
            rising[turned[-1]] = False
            up = np.flatnonzero(rising)
            a[up], b[up] = over[a[up]], over[b[up]]
        turned.append(np.flatnonzero(rising))
        active = turned[-1][:0]
        for level in reversed(range(len(self.levels))):
            active = np.concatenate([active, turned[level]])
            which = active
            while len(which):
                which = which[self._pass_equal(level, a, b, which)]
            if level:
                a[active], b[active] = self.starts[level - 1][a[active]], self.starts[level - 1][b[active]]
        return a - left


def places(sizes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every multiple of three periods in every text, for every period that fits in it often enough."""
    longest = sizes // LEAST_PERIODS
    text = np.repeat(np.arange(len(sizes)), longest)
    period = np.arange(len(text)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
    stride = (LEAST_PERIODS - 1) * period
    count = (sizes[text] - period - 1) // stride + 1
    ends = np.cumsum(count)
    begin = 0
    while begin < len(text):
        done = ends[begin] - count[begin]
        end = max(begin + 1, int(np.searchsorted(ends, done + PLACES_AT_ONCE, side="right")))
        some = slice(begin, end)
        number = np.arange(ends[end - 1] - done) - np.repeat(ends[some] - count[some] - done, count[some])
        step = np.repeat(period[some], count[some])
        yield np.repeat(offsets[text[some]], count[some]) + number * step * (LEAST_PERIODS - 1), step
        begin = end


def find_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start, length and period of every run, in this order, for texts of word numbers."""
    sizes = np.array([len(t) for t in texts], np.int64)
    # marks that occur only once stand before, between and after the texts
    offsets = np.cumsum(sizes + 1) - sizes
    mark = max((int(t.max()) for t in texts if len(t)), default=0) + 1
    joined = np.full(int(sizes.sum()) + len(texts) + 1, -1, np.int64)
    for text, offset in zip(texts, offsets):
        joined[offset:offset + len(text)] = text
    joined[joined < 0] = mark + np.arange(len(texts) + 1)
    found = [np.empty((3, 0), np.int64)]
    forward = backward = None
    for at, period in places(sizes, offsets):
        equal = joined[at] == joined[at + period]
        at, period = at[equal], period[equal]
        if not len(at):
            continue
        if forward is None:
            forward, backward = Grammar(joined), Grammar(joined[::-1])
        end = at + period + forward.common(at, at + period)
        last = len(joined) - 1
        start = at + 1 - backward.common(last - at - period, last - at)
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.unique(np.stack([start, end, period])[:, long], axis=1))
    start, end, period = np.concatenate(found, axis=1)
    # the same stretch also has every multiple of its period; only the least one counts
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    least = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]
    start, end, period = start[least], end[least], period[least]
    text = np.searchsorted(offsets, start, side="right") - 1
    order = np.lexsort((period, start))
    return text[order], (start - offsets[text])[order], (end - start)[order], period[order]


def described(texts: list[bytes | None]) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words joined by one space without those that repeat a run's first period."""
    ids: dict[bytes, int] = {}
    words = [(t or b"").split() for t in texts]
    owner, start, length, period = find_runs(
        [np.array([ids.setdefault(w, len(ids)) for w in ws], np.int64) for ws in words])
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    runs = pa.ListArray.from_arrays(bounds.astype("int32"), pa.StructArray.from_arrays(
        [pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"]))
    kept = []
    for ws, a, b in zip(words, bounds, bounds[1:]):
        if a < b:
            change = np.zeros(len(ws) + 1, np.int64)
            np.add.at(change, start[a:b] + period[a:b], 1)
            np.add.at(change, start[a:b] + length[a:b], -1)
            ws = [w for w, repeats in zip(ws, np.cumsum(change).tolist()) if not repeats]
        kept.append(b" ".join(ws))
    return runs, pa.array(kept, pa.large_binary()).cast(pa.large_string())


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds every text's periodic ``runs`` by start and period, and its ``collapsed`` text.

    Words are separated by ASCII white space and numbered from 0.  The collapsed
    text drops every word that a run holds after its first period.  Null and
    blank texts have no runs and an empty collapsed text.  Columns of ``docs``
    with these names are replaced.
    """

    @F.arrow_udf(f"struct<runs: array<{RUN}>, collapsed: string>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.cast(pa.large_binary()).to_pylist()
            size = np.cumsum([len(t or b"") for t in texts]) // (WORDS_AT_ONCE * LETTERS_A_WORD)
            cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(texts)]
            parts = [described(texts[a:b]) for a, b in pairwise(cuts)]
            runs, collapsed = (pa.chunked_array(p).combine_chunks() for p in zip(*parts))
            yield pa.StructArray.from_arrays([runs, collapsed.cast(pa.string())], ["runs", "collapsed"])

    names = ["runs", "collapsed"]
    found = docs.select("*", describe.asNondeterministic()(ref(text)).alias("_periodic_runs"))
    return found.select(*others(docs, names), *[ref("_periodic_runs").getField(n).alias(n) for n in names])
