"""Near-duplicate detection by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; a bit is set when it is set in more than half of the
document's word-shingle hashes.  Documents whose fingerprints differ in few
bits are linked, and linked documents form groups.

Fingerprints are compared once each, however many documents share one.  Two
fingerprints within ``max_bits`` agree on at least ``parts - max_bits`` of any
``parts`` pieces, so they meet in one of the shards keyed by that many pieces.
Each shard holds a BK-tree: children are keyed by their distance to the parent,
and a search follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import free_name, ref, saved, with_fields
from .components import group_labels

SEED = 42
BITS = 64


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of UTF-8 text, as a signed 64-bit number.

    A-Z count as a-z and words end at ASCII white space.  Repeated shingles
    count each time.  A text with fewer words than a shingle is one shingle;
    one without words has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    line = b" ".join(words)
    last = ends[min(shingle_words, len(words)) - 1:] - 1
    first = np.concatenate(([0], ends))[:len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(last))
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        block = hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 4, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Adds the documents' fingerprints as a long column; null texts count as empty."""

    @F.pandas_udf("fingerprint long")
    def prints(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"fingerprint": [fingerprint(t, shingle_words) for t in texts]}, dtype="int64")

    result = prints.asNondeterministic()(ref(text).cast("string").cast("binary"))
    return with_fields(docs, F.struct(result["fingerprint"].alias(name)), [name])


class BKTree:
    """Fingerprints in a tree whose edges carry the distance to the parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def near(self, value: int, radius: int) -> list[int]:
        """Positions of the values within ``radius`` bits of ``value``."""
        found, todo = [], [0] if self.values else []
        values, children = self.values, self.children
        while todo:
            at = todo.pop()
            distance = (values[at] ^ value).bit_count()
            if distance <= radius:
                found.append(at)
            below = children[at]
            if below:
                low, high = distance - radius, distance + radius
                todo += [child for edge, child in below.items() if low <= edge <= high]
        return found

    def add(self, value: int) -> int:
        new = len(self.values)
        at = 0
        while new:
            edge = (self.values[at] ^ value).bit_count()
            child = self.children[at].get(edge)
            if child is None:
                self.children[at][edge] = new
                break
            at = child
        self.values.append(value)
        self.children.append({})
        return new


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join exactly the values connected within ``radius`` bits.

    Of the links inside a connected set only a spanning tree is returned.
    """
    tree, parent, links = BKTree(), [], []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for value in values:
        near = tree.near(value, radius)
        own = tree.add(value)
        parent.append(own)
        for other in near:
            a, b = root(own), root(other)
            if a != b:
                parent[a] = b
                links.append((value, tree.values[other]))
    return links


def shard_plan(fingerprints: int, max_bits: int, shard_size: int) -> list[list[tuple[int, int]]]:
    """Bit ranges (start, length) of each shard key.

    Keys get longer as fingerprints get more, so that evenly spread
    fingerprints meet about ``shard_size`` others.  Any plan finds every pair.
    """
    for parts in range(max_bits + 1, BITS + 1):
        agreeing = parts - max_bits
        if fingerprints <= shard_size << (BITS * agreeing // parts) or comb(parts + 1, max_bits) > 100:
            break
    edges = [BITS * i // parts for i in range(parts + 1)]
    pieces = [(a, b - a) for a, b in zip(edges, edges[1:])]
    return [list(chosen) for chosen in combinations(pieces, agreeing)]


def fingerprint_links(prints: DataFrame, max_bits: int, shard_size: int = 64) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct values of column ``fingerprint``."""
    plan = shard_plan(prints.count(), max_bits, shard_size)
    keys = []
    for number, ranges in enumerate(plan):
        mask = sum(((1 << length) - 1) << start for start, length in ranges)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(number).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("key")))
    sharded = prints.select("fingerprint", F.explode(F.array(*keys)).alias("shard")).select("fingerprint", "shard.*")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[int] = []
        shard = None
        for batch in batches:
            links: list[tuple[int, int]] = []
            parts, keys = batch["part"].to_numpy(), batch["key"].to_numpy()
            values = batch["fingerprint"].to_numpy(np.int64).view(np.uint64).tolist()
            starts = np.flatnonzero(np.r_[True, (parts[1:] != parts[:-1]) | (keys[1:] != keys[:-1])]).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                if shard != (shard := (parts[start], keys[start])):
                    links += shard_links(held, max_bits)
                    held = []
                held += values[start:end]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="uint64").astype("int64")
        yield pd.DataFrame(shard_links(held, max_bits), columns=["a", "b"], dtype="uint64").astype("int64")

    return (sharded.repartition("part", "key").sortWithinPartitions("part", "key", "fingerprint")
            .mapInPandas(link, "a long, b long").distinct())


def fingerprint_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint``, its ``group`` and ``component_id``, the smallest ``doc_id`` of the group."""
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = group_labels(fingerprint_links(first.select("fingerprint"), max_bits))
    classes = saved(first.join(labels, first.fingerprint == labels.node, "left")
                    .select("fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("group")))
    named = classes.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return classes.join(named, "group").select("fingerprint", "group", "component_id")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id of the documents reachable over links of
    at most ``max_bits`` differing bits.  Repeated rows stay repeated; a null id
    names a group only if the group has no other.
    """
    slim = docs.select(ref(doc_id).alias("doc_id"), ref(text).alias("text"))
    prints = saved(with_fingerprint(slim, shingle_words).select("doc_id", "fingerprint"))
    return prints.join(fingerprint_groups(prints, max_bits), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, doc_id: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Repeated rows are near duplicates of each other, so one of them stays.
    Where different texts share an id, the text's hash decides between them.
    """
    keys = [ref(doc_id).alias("doc_id"), F.xxhash64(ref(text)).alias("text_hash")]
    prints = saved(with_fingerprint(docs.select(*keys, ref(text).alias("text")), shingle_words)
                   .select("doc_id", "text_hash", "fingerprint"))
    kept_id, kept_hash, text_hash = [free_name(docs, n) for n in ("_kept_id", "_kept_hash", "_text_hash")]
    choice = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")).alias("kept")
    kept = (prints.groupBy("fingerprint").agg(choice).join(fingerprint_groups(prints, max_bits), "fingerprint")
            .groupBy("group").agg(F.min("kept").alias("kept"))
            .select(F.col("kept.doc_id").alias(kept_id), F.col("kept.text_hash").alias(kept_hash)))
    hashed = docs.withColumn(text_hash, F.xxhash64(ref(text)))
    same = ref(doc_id).eqNullSafe(F.col(kept_id)) & (F.col(text_hash) == F.col(kept_hash))
    return hashed.join(kept, same, "left_semi").dropDuplicates([doc_id, text_hash]).drop(text_hash)
