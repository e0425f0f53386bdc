"""Toxicity scores from two Kneser-Ney models of word spellings.

One model is estimated from toxic texts and one from ordinary texts.  Each
predicts a word letter by letter from the letters before it.  Counts are
Kneser-Ney continuation counts: a word counts once for every different word it
follows, so copies of a text add nothing.  The discounted share of both models
is pooled and spread alike, so a rare ending says nothing about the class while
the stem before it still does.

A passage's gain is how much likelier the toxic model finds it, in nats.  Any
run of up to ``PASSAGE_WORDS`` words may be the toxic passage of a text, so a
text's gain is that of one passage somewhere in it: the likelihood ratios of
all overlapping passages are averaged, by their root mean square.  Each further
passage thus raises what one passage must show, and a long text is no likelier
to be hit by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import ref, with_fields

WORD = re.compile(r"[^\W\d_]+")
END = "$"
LETTERS = 24
DISCOUNT = 0.75
PASSAGE_WORDS = 4
#: how much less likely, in nats, a toxic passage is for each further word
LONGER = 1.5
#: the power of the mean; a higher one lets a single passage count for more beside ordinary ones
POWER = 2


def words_of(text: str) -> list[str]:
    """The words in lower case.

    A run of more than ``LETTERS`` letters, such as a compound or a clause in a
    script without spaces, gives the piece of that length from each of its letters on.
    """
    found: list[str] = []
    for word in WORD.findall(text.lower()):
        found += [word] if len(word) <= LETTERS else [word[at:at + LETTERS] for at in range(len(word))]
    return found


class WordGains(dict):
    """Log-likelihood gains of words, worked out when first asked for."""

    def __init__(self, stems: dict[str, tuple[float, float]]) -> None:
        super().__init__()
        self.stems = stems

    def __missing__(self, word: str) -> float:
        spelled = (word + END)[:LETTERS]
        for size in range(len(spelled), -1, -1):
            found = self.stems.get(spelled[:size])
            if found:
                break
        gain = self[word] = found[size < len(spelled)]
        return gain


def _log_mean(logs: np.ndarray) -> float:
    """The logarithm of the mean of numbers given by their logarithms."""
    most = logs.max()
    return most + np.log(np.exp(logs - most).mean())


@dataclass
class ToxicityModel:
    """``stems`` maps the first letters of words to two gains: for a word spelled so, and for any rare way on."""

    stems: dict[str, tuple[float, float]]
    slope: float = 4.0
    middle: float = 1.0

    def gain(self, text: str | None, words: WordGains) -> float:
        gains = list(map(words.__getitem__, words_of(text))) if text else []
        if not gains:
            return 0.0
        total = np.concatenate(([0.0], np.cumsum(gains)))
        prior = -POWER * LONGER * np.arange(min(PASSAGE_WORDS, len(gains)))
        found = [_log_mean(POWER * (total[width:] - total[:-width])) for width in range(1, len(prior) + 1)]
        return float(np.logaddexp.reduce(prior + found) - np.logaddexp.reduce(prior)) / POWER

    def scores(self, gains: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (gains - self.middle), -30, 30)))


def spelling_gains(stems: pd.DataFrame) -> dict[str, tuple[float, float]]:
    """Gains from a table of word beginnings ``stem`` and their counts ``toxic`` and ``ordinary``.

    The larger class's counts are scaled down to the smaller's total.
    """
    stems = stems.sort_values("stem", ignore_index=True)
    place = {s: i for i, s in enumerate(stems["stem"])}
    if "" not in place:
        return {"": (0.0, 0.0)}
    counts = stems[["toxic", "ordinary"]].to_numpy(np.float64).T
    total = np.maximum(counts[:, place[""]], 1)
    counts = counts * (total.min() / total)[:, None]
    up = np.array([place.get(s[:-1], 0) for s in stems["stem"]])
    below = stems["stem"].to_numpy() != ""
    kept = np.maximum(counts - DISCOUNT, 0) * below
    used = np.stack([np.bincount(up, weights=kept[c], minlength=len(up)) for c in range(2)])
    # the share of each class that its discounts set aside, after each stem
    aside = np.where(counts > 0, np.maximum(counts - used, 1e-9) / np.maximum(counts, 1e-9), 1.0)
    pool = np.maximum((counts - used).sum(axis=0), 1e-9)
    spread = np.minimum((counts - kept).sum(axis=0) / pool[up], 1.0)
    likely = np.where(counts[:, up] > 0, kept / np.maximum(counts[:, up], 1e-9), 0.0) + aside[:, up] * spread
    step = np.where(below, np.log(np.maximum(likely[0], 1e-12) / np.maximum(likely[1], 1e-12)), 0.0)
    gains = np.zeros(len(up))
    lengths = stems["stem"].str.len().to_numpy()
    for length in range(1, lengths.max() + 1):
        at = lengths == length
        gains[at] = gains[up[at]] + step[at]
    rare = gains + np.log(aside[0] / aside[1])
    return dict(zip(stems["stem"], zip(gains.tolist(), rare.tolist())))


def _set_curve(model: ToxicityModel, gains: np.ndarray, toxic: np.ndarray, rounds: int = 500) -> None:
    """Fits the logistic curve from gains to scores by Newton's method, both classes weighing alike.

    A few texts move the curve only a little from the model's own.
    """
    if toxic.all() or not toxic.any():
        return
    x = np.stack([gains, np.ones_like(gains)])
    weight = np.where(toxic, 1 / toxic.mean(), 1 / (~toxic).mean()) / 2
    usual = np.array([model.slope, -model.slope * model.middle])
    at = usual.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        slope = x @ (weight * (p - toxic)) + 0.5 * (at - usual)
        move = np.linalg.solve((x * (weight * p * (1 - p))) @ x.T + np.diag([0.5, 0.5]), slope)
        at -= np.clip(move, -1, 1)
        if abs(move).max() < 1e-6:
            break
    if at[0] > 0.1:
        model.slope, model.middle = float(at[0]), float(-at[1] / at[0])


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", toxic: str = "toxic", doc_id: str = "doc_id",
        documents_per_class: int = 6000, least_count: int = 3) -> ToxicityModel:
    """Fits the model to about ``documents_per_class`` hash-chosen texts of each class.

    ``labels`` names documents by id and says 0 or 1; other labels do not count,
    nor do null texts.  Only the chosen labels, whose number is bounded, are
    joined to the texts.  A quarter of the texts is kept out of the counts and
    sets the curve from gains to scores.
    """
    known = labels.where(ref(toxic).isin(0, 1)).select(ref(doc_id).alias("id"), ref(toxic).cast("int").alias("toxic"))
    sizes = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    position = F.pmod(F.xxhash64("id", F.lit("toxicity")), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("toxic") == 1, documents_per_class / max(sizes.get(1, 0), 1)).otherwise(
        documents_per_class / max(sizes.get(0, 0), 1))
    texts = docs.where(ref(text).isNotNull()).select(ref(doc_id).alias("id"), ref(text).alias("text"))
    chosen = texts.join(F.broadcast(known.where(position < share)), "id").withColumn(
        "for_curve", F.pmod(F.xxhash64("id", F.lit("curve")), F.lit(4)) == 0).persist()

    def word_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                words = words_of(text)
                pairs = pd.DataFrame(set(zip(["", *words], words)), columns=["before", "word"])
                yield pairs.assign(word=pairs["word"].str.slice(0, LETTERS) + END, toxic=label)

    counted = (chosen.where("NOT for_curve").select("text", "toxic")
               .mapInPandas(word_pairs, "before string, word string, toxic int").distinct()
               .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")))
    stem = F.explode(F.expr(f"transform(sequence(0, least(length(word), {LETTERS})), n -> left(word, n))"))
    stems = (counted.select(stem.alias("stem"), "toxic", "ordinary").groupBy("stem")
             .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
             .where(F.col("toxic") + F.col("ordinary") >= least_count).toPandas())
    model = ToxicityModel(spelling_gains(stems))
    curve = with_score(chosen.where("for_curve"), model).select("gain", F.col("toxic") == 1).toPandas().to_numpy()
    chosen.unpersist()
    _set_curve(model, curve[:, 0].astype(np.float64), curve[:, 1].astype(bool))
    return model


def with_score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Adds ``score`` (0 to 1, higher: more likely toxic) and the ``gain`` behind it.

    Null texts, empty texts and texts without a word have gain 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, gain double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            words = WordGains(model.stems)
            gains = np.array([model.gain(t, words) for t in texts], np.float64)
            yield pd.DataFrame({"score": model.scores(gains), "gain": gains})

    return with_fields(docs, rate.asNondeterministic()(ref(text)), ["score", "gain"])
