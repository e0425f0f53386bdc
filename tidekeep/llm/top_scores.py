"""Exact nearest vectors by exhaustive term-at-a-time scoring.

Vector components become integers, so scores are exact.  Candidates are dealt
into blocks of bounded size, and so are the query rows; every query block meets
every candidate block once.  Inside a meeting the candidates form posting
lists, one for each component; a query adds its weighted postings to a dense
score array, term after term, and its best few scores go on to the merge.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import ref


def scaled(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, as longs; null if a component is null or not finite."""
    doubles = vector.cast("array<double>")
    usable = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(doubles, lambda x: F.floor(x * scale)))


def postings(vectors: list[np.ndarray]) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """For each component number: the rows where it is not zero, and its values there."""
    sizes = np.array([len(v) for v in vectors], np.int64)
    values = np.concatenate(vectors).astype(np.int64) if vectors else np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(vectors)), sizes)
    term = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    used = np.flatnonzero(values)
    used = used[np.argsort(term[used], kind="stable")]
    terms, starts = np.unique(term[used], return_index=True)
    return {int(t): (slice(None) if len(part) == len(vectors) else row[part], values[part])
            for t, part in zip(terms, np.split(used, starts[1:]))}


def best(scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores; equal ones in order of position."""
    if len(scores) <= count:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - count)[len(scores) - count]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[:count - len(above)]])


def top_scores(vectors: DataFrame, is_query: Column, count: int = 5, scale: int = 256, vector_id: str = "vec_id",
               vector: str = "embedding", query_block: int = 4096, candidate_block: int = 4096) -> DataFrame:
    """The ``count`` vectors with the highest inner product for every query row.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal
    scores go to the smaller id.  A query is not its own candidate.  Rows take no
    part if their id is null or their vector is null or holds a null or
    non-finite component.  Of rows that repeat an id the smallest vector counts.
    """
    rows = (vectors.select(ref(vector_id).cast("long").alias("id"), is_query.alias("is_query"),
                           scaled(ref(vector), scale).alias("v")).where("id IS NOT NULL AND v IS NOT NULL")
            .groupBy("id").agg(F.min("v").alias("v"), F.max("is_query").alias("is_query")))
    sizes = rows.agg(F.count("*"), F.count_if("is_query")).first()
    candidate_blocks = max(1, -(-sizes[0] // candidate_block))
    query_blocks = max(1, -(-sizes[1] // query_block))

    def dealt(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    candidates = rows.select("id", "v", dealt(candidate_blocks).alias("c"), every(query_blocks).alias("q"))
    queries = rows.where("is_query").select("id", "v", dealt(query_blocks).alias("q"), every(candidate_blocks).alias("c"))

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        left = left.sort_values("id", ignore_index=True)
        ids = left["id"].to_numpy(np.int64)
        lists = postings(list(left["v"]))
        found = []
        for query, weights in zip(right["id"], right["v"]):
            scores = np.zeros(len(ids), np.int64)
            for term in np.flatnonzero(weights).tolist():
                at, values = lists.get(term, (slice(0), 0))
                scores[at] += weights[term] * values
            own = np.searchsorted(ids, query)
            others = np.delete(np.arange(len(ids)), own) if own < len(ids) and ids[own] == query else np.arange(len(ids))
            top = others[best(scores[others], count)]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[top], "score": scores[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    scored = candidates.groupBy("q", "c").cogroup(queries.groupBy("q", "c")).applyInPandas(
        meet, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
