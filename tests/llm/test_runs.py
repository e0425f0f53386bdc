"""Periodic runs against a plain search."""

import random
import re

import numpy as np
import pytest

from tidekeep.llm import word_runs

from .conftest import ODD_TEXTS


def _plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period - start), period)
            at += at == start
    return sorted((*stretch, period) for stretch, period in found.items())


def _random_words(rnd):
    size, kinds = rnd.choice([0, 1, 5, 6, 20, 60, 300]), rnd.choice([1, 2, 3, 50])
    words = [rnd.randrange(kinds) for _ in range(size)]
    if size > 5 and rnd.random() < 0.6:
        start, period = rnd.randrange(size), rnd.randint(1, size // 5)
        words = words[:start] + [words[start + (i - start) % min(period, size - start)] for i in range(start, size)]
    return words


@pytest.mark.parametrize("places_at_once", [5, 1_000_000])
def test_runs_equal_a_plain_search(monkeypatch, places_at_once):
    monkeypatch.setattr(word_runs, "PLACES_AT_ONCE", places_at_once)
    rnd = random.Random(7)
    for _ in range(100):
        texts = [_random_words(rnd) for _ in range(rnd.randint(1, 6))]
        found = word_runs.find_runs([np.array(t, np.int64) for t in texts])
        assert [tuple(map(int, r)) for r in zip(*found)] == [(n, *r) for n, t in enumerate(texts) for r in _plain_runs(t)]


def test_common_beginnings_equal_a_plain_comparison():
    rnd = random.Random(2)
    text = np.array(_random_words(rnd) * 3 + [0, 1] * 50 + [0] * 70 + [1, 0] * 40 + [99])
    left, right = np.array([sorted(rnd.sample(range(len(text)), 2)) for _ in range(500)]).T
    want = [next(i for i in range(len(text)) if text[a + i] != text[b + i]) for a, b in zip(left, right)]
    assert word_runs.Grammar(text).common(left, right).tolist() == want


def test_odd_documents_keep_their_columns_and_lose_repeats(spark, odd_docs):
    odd_docs = odd_docs.withColumnRenamed("Score", "Runs")
    got = word_runs.with_runs(odd_docs).collect()
    assert word_runs.with_runs(odd_docs).columns == ["doc_id", "text", "lang", "runs", "collapsed"]
    assert len(got) == len(ODD_TEXTS)
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        # the made-up texts hold at most one run, of one word
        assert [tuple(r) for r in row["runs"]] == ([(0, len(words), 1)] if len(words) > 1000 else [])
        assert row["collapsed"] == " ".join(words[:1] if len(words) > 1000 else words)
    assert word_runs.with_runs(odd_docs.limit(0)).count() == 0
