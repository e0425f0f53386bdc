"""Language identification by a small convolutional network over bytes.

A text is cut into fixed-length windows of UTF-8 bytes.  Filters of several
widths slide over each window, the strongest response of each filter is kept,
and a softmax layer turns the responses into language probabilities.  A
document's probabilities are the mean over all its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import ref, with_fields

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 12
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def windows(text: str) -> np.ndarray:
    """The whole text as rows of ``WINDOW`` bytes, the last filled with spaces."""
    raw = text.lower().encode("utf-8", "replace")
    return np.frombuffer(raw.ljust(-(-max(len(raw), 1) // WINDOW) * WINDOW), np.uint8).reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """``filters[w][k]`` holds what byte ``b`` at offset ``k`` adds to each filter of width ``w``."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each window, and where it was."""
        best, where = [], []
        for width, table in self.filters.items():
            total = sum(table[k][rows[:, k:WINDOW - width + 1 + k]] for k in range(width))
            at = total.argmax(axis=1)
            best.append(np.take_along_axis(total, at[:, None], axis=1)[:, 0])
            where.append(at)
        return np.concatenate(best, axis=1) + self.bias, np.concatenate(where, axis=1)

    def probabilities(self, responses: np.ndarray) -> np.ndarray:
        scores = np.maximum(responses, 0) @ self.output + self.output_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def compiled(self) -> CompiledNetwork:
        return CompiledNetwork(self)


class CompiledNetwork:
    """The same network with the filters' offsets summed for every pair of bytes."""

    def __init__(self, network: ByteNetwork) -> None:
        self.network = network
        self.lookups = []
        for width, table in network.filters.items():
            pairs = [(k, (table[k][:, None] + table[k + 1][None]).reshape(1 << 16, -1)) for k in range(0, width - 1, 2)]
            self.lookups.append((width, pairs, table[-1] if width % 2 else None))

    def window_probabilities(self, rows: np.ndarray, block: int = 64) -> np.ndarray:
        out = []
        for start in range(0, len(rows), block):
            part = rows[start:start + block]
            pair = part[:, :-1].astype(np.int32) * 256 + part[:, 1:]
            best = []
            for width, pairs, single in self.lookups:
                span = WINDOW - width + 1
                total = pairs[0][1].take(pair[:, :span], axis=0)
                for k, table in pairs[1:]:
                    total += table.take(pair[:, k:k + span], axis=0)
                if single is not None:
                    total += single.take(part[:, width - 1:], axis=0)
                best.append(total.max(axis=1))
            out.append(np.concatenate(best, axis=1))
        return self.network.probabilities(np.concatenate(out) + self.network.bias)


def train(rows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6, batch: int = 64,
          rate: float = 0.004, seed: int = 7) -> ByteNetwork:
    """Fits the network to labelled windows with Adam; the same rows give the same network."""
    random = np.random.default_rng(seed)
    units = FILTERS * len(WIDTHS)
    net = ByteNetwork(
        languages, {w: random.normal(0, 0.3 / w, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
        np.zeros(units, np.float32), random.normal(0, 0.2, (units, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32))
    params = [*net.filters.values(), net.bias, net.output, net.output_bias]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    share = np.bincount(labels, minlength=len(languages))
    weight = (len(labels) / len(languages) / np.maximum(share, 1)).astype(np.float32)
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for start in range(0, len(rows), batch):
            chosen = order[start:start + batch]
            x, y = rows[chosen], labels[chosen]
            responses, where = net.responses(x)
            hidden = np.maximum(responses, 0)
            error = net.probabilities(responses)
            error[np.arange(len(y)), y] -= 1
            error *= weight[y, None] / len(y)
            back = (error @ net.output.T) * (responses > 0)
            grads = []
            for i, (width, table) in enumerate(net.filters.items()):
                cut = slice(i * FILTERS, (i + 1) * FILTERS)
                grad = np.zeros_like(table)
                for k in range(width):
                    seen = np.take_along_axis(x, where[:, cut] + k, axis=1)
                    np.add.at(grad[k], (seen, np.arange(FILTERS)[None]), back[:, cut])
                grads.append(grad)
            grads += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            scale = rate * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= scale * m / (np.sqrt(v) + 1e-7)
    return net


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
        documents_per_language: int = 1200, windows_per_document: int = 6) -> ByteNetwork:
    """Trains on about ``documents_per_language`` hash-chosen texts of each language.

    From each chosen text at most ``windows_per_document`` windows, spread over
    the whole text, reach the driver.  Rows with a null text or language are
    not used.  Without any labelled row the network knows no language.
    """
    rows = labelled.where(ref(text).isNotNull() & ref(lang).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(ref(lang)).count().collect()}
    if not counts:
        return ByteNetwork([], {}, *[np.zeros(0, np.float32)] * 3)
    share = F.coalesce(*[F.when(ref(lang) == k, F.lit(documents_per_language / n)) for k, n in sorted(counts.items())])
    position = F.pmod(F.xxhash64(ref(doc_id), F.lit("language")), F.lit(1 << 30)) / (1 << 30)

    @F.pandas_udf("binary")
    def spread(texts: pd.Series) -> pd.Series:
        def some(t: str) -> bytes:
            own = windows(t)
            return own[np.unique(np.linspace(0, len(own) - 1, windows_per_document).astype(int))].tobytes()
        return texts.map(some)

    found = rows.where(position < share).select(ref(lang), spread(ref(text))).collect()
    if not found:
        found = rows.select(ref(lang), spread(ref(text))).limit(documents_per_language).collect()
    found.sort(key=lambda r: (r[0], bytes(r[1])))
    languages = sorted(counts)
    blocks = [np.frombuffer(bytes(r[1]), np.uint8).reshape(-1, WINDOW) for r in found]
    labels = np.repeat([languages.index(r[0]) for r in found], [len(b) for b in blocks])
    return train(np.concatenate(blocks), labels, languages)


def with_language(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the probability of the predicted language.

    A text that is null or holds no letter gets ``und`` with score 0, as does
    every text if the network knows no language.  Equal
    probabilities go to the alphabetically first language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double")
    def predict(parts: pd.Series) -> pd.DataFrame:
        net = shared.value.compiled()
        out: list[tuple[str, float]] = []
        for t in parts:
            if t is None or not net.network.languages or not LETTER.search(t):
                out.append((UNKNOWN, 0.0))
                continue
            mean = net.window_probabilities(windows(t)).mean(axis=0, dtype=np.float64)
            best = int(mean.argmax())
            out.append((net.network.languages[best], min(1.0, float(mean[best]))))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return with_fields(docs, predict.asNondeterministic()(ref(text)), ["lang_pred", "score"])
