"""Weights, noise and ranks of the target sample against plain versions."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tidekeep.llm import target_sample

from .conftest import ODD_TEXTS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _plain_buckets(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), sorted(crc32(r.encode()) % 10_000 for r in runs)


def test_buckets_equal_hashing_every_run():
    rnd = random.Random(4)
    texts = ODD_TEXTS + ["x" * 70 + " y " + "z" * 5000] + [
        "".join(rnd.choices("abC 1-é漢\t", k=rnd.randint(1, 200))) for _ in range(200)]
    sizes, owner, bucket = target_sample.word_runs(texts)
    for number, text in enumerate(texts):
        assert (sizes[number], sorted(bucket[owner == number].tolist())) == _plain_buckets(text)


@pytest.mark.parametrize("with_target", [True, False])
def test_ranks_equal_a_plain_draw(spark, with_target):
    rnd = random.Random(6)
    texts = [None, "", "too short"] + [" ".join(rnd.choices(["sum", "the", "Of", "cat", "é"], k=rnd.randint(15, 60))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, Rank int")
    target = ["sum of the sum of", None] if with_target else []
    got = target_sample.with_sample_rank(docs, spark.createDataFrame([(t,) for t in target], "text string"), share=0.1)
    buckets = [_plain_buckets(t) for t in texts]
    ours, theirs = Counter(), Counter()
    for _, found in buckets:
        ours.update(found)
    for text in target:
        theirs.update(_plain_buckets(text)[1])
    gain = {b: math.floor(1000 * math.log((theirs[b] + 1) * (ours.total() + 10_000) / ((ours[b] + 1) * (theirs.total() + 10_000))))
            for b in ours}
    want = {}
    for number, (words, found) in enumerate(buckets):
        uniform = (int(hashlib.sha256(f"42:{number}".encode()).hexdigest()[:8], 16) + 0.5) / (1 << 32)
        weight = sum(map(gain.get, found))
        want[number] = [words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None]
    able = sorted((n for n in want if want[n][0] >= 20), key=lambda n: (-want[n][3], n))
    for place, number in enumerate(able[:len(able) // 10], 1):
        want[number][4] = place
    assert {r["doc_id"]: list(r)[1:] for r in got.collect()} == want


def test_odd_and_empty_documents(spark, odd_docs):
    got = target_sample.with_sample_rank(odd_docs, odd_docs)
    assert got.columns == ["doc_id", "lang", "n_words", "n_features", "weight", "score", "rank"]
    assert got.count() == len(ODD_TEXTS) and got.where(F.col("score").isNull()).count() == 0
    assert target_sample.with_sample_rank(odd_docs.limit(0), odd_docs).count() == 0
