"""Fingerprints, links and groups against comparisons of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from tidekeep.llm import edit_prints, simhash
from tidekeep.llm.components import group_labels

from .conftest import ODD_TEXTS


def _components(values, linked):
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("shard_size", [1, 64])
def test_links_connect_what_all_pairs_connect(spark, shard_size):
    rnd = random.Random(5)
    values = {rnd.getrandbits(63) for _ in range(60)}
    for v in list(values):
        for _ in range(rnd.randint(0, 3)):
            for bit in rnd.sample(range(63), rnd.randint(1, 6)):
                v ^= 1 << bit
            values.add(v)
    want = _components(sorted(values), lambda a, b: (a ^ b).bit_count() <= 4)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4, shard_size)
    labels = {r.node: r.label for r in group_labels(links).collect()}
    assert {v: labels.get(v, v) for v in values} == want


def test_fingerprint_majority_of_all_shingles():
    import xxhash

    text = "One two  THREE four five one two three four five"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode(), 4) & (1 << 64) - 1 == want
    assert simhash.fingerprint(b" \n", 4) == simhash.fingerprint(None, 4) == 0


def test_groups_of_odd_documents(spark, odd_docs):
    groups = simhash.near_duplicate_groups(odd_docs)
    assert groups.count() == len(ODD_TEXTS)
    assert {r.component_id for r in groups.where("fingerprint = 0").collect()} == {0}
    kept = simhash.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == groups.select("fingerprint").distinct().count()
    assert simhash.near_duplicate_groups(odd_docs.limit(0)).count() == 0
    assert simhash.without_near_duplicates(odd_docs.limit(0)).count() == 0


def test_edit_prints_follow_the_edit_distance(spark, odd_docs):
    rnd = random.Random(4)
    rows = []
    for i in range(20):
        text = "".join(rnd.choices("abcdefgh ", k=900))
        near = list(text)
        for at in rnd.sample(range(900), 5):
            near[at] = rnd.choice(["", "x", "yz"])
        other = "".join(rnd.choices("abcdefgh ", k=900))
        rows.append((i, text, "".join(near), text[:450] + other[450:], other))
    names = {"text": "p0", "near": "p1", "half": "p2", "other": "p3"}
    prints = edit_prints.with_fingerprints(spark.createDataFrame(rows, "id int, text string, near string, half string, other string"), names)
    like = prints.select(*[edit_prints.likeness(F.col("p0"), F.col(f"p{i}")).alias(f"l{i}") for i in range(4)]).toPandas()
    assert (like.l0 == 1).all() and like.l1.mean() > 0.8
    assert like.l2.between(0.25, 0.75).all() and like.l3.max() < 0.2
    both = prints.select(F.explode(F.array("p0", "p1", "p3")).alias("fingerprint"))
    pairs = {(r.a, r.b) for r in edit_prints.alike(both, 0.8).collect()}
    close = {tuple(sorted((r.p0, r.p1))) for r in prints.where(edit_prints.likeness(F.col("p0"), F.col("p1")) >= 0.8).collect()}
    close = {(a, b) for a, b in close if a != b}
    assert len(close & pairs) >= 0.9 * len(close) and pairs <= close
    odd = edit_prints.with_fingerprints(odd_docs, {"text": "score"}).collect()
    assert len(odd) == len(ODD_TEXTS) and "Score" not in odd[0].asDict() and odd[0].score == odd[1].score == "0" * 128


@pytest.mark.parametrize("block", [7, 4096])
def test_a_band_shared_by_many_loses_no_group(spark, block):
    # made-up fingerprints that all agree on most bands: groups of close ones, far from each other elsewhere
    rnd = random.Random(6)
    values = set()
    for _ in range(8):
        value = ["0"] * 64 + rnd.choices("0123456789abcdef", k=64)
        for _ in range(6):
            for at in rnd.sample(range(64, 128), 9):
                value[at] = rnd.choice("0123456789abcdef")
            values.add("".join(value))
    values = sorted(values)
    want = _components(values, lambda a, b: sum(x == y for x, y in zip(a, b)) >= 104)
    links = edit_prints.alike(spark.createDataFrame([(v,) for v in [*values, values[0], None]], "fingerprint string"), 0.8, block=block)
    assert links.where("likeness < 0.8 OR a >= b").count() == 0
    labels = {r.node: r.label for r in group_labels(links).collect()}
    assert {v: labels.get(v, v) for v in values} == want and 1 < len(set(want.values())) < len(values)
    assert edit_prints.alike(links.select(F.col("a").alias("fingerprint")).limit(0)).count() == 0
