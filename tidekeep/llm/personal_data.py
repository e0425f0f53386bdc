"""Personal data in texts: pattern matches plus mentions a random field adds.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern.  Other number runs and spelled-out addresses are possible mentions.
All of them form a skip-chain conditional random field: neighbours in the text
share a potential, and so do distant mentions with the same digits or letters:
each is tied to the one before it and to the nearest pattern match among them.
Pattern matches are observed; loopy message passing then labels the rest, so a
phone number repeated without its country code is found as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import ref, with_fields

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
ABSENT = NONE + 1
#: characters of an address's local part
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"(?<!\w)[0-9][ ().0-9-]*[0-9](?!\w)")
SPELLED_AT = re.compile(r" ?(?:\(at\)|\[at\]| @|@ ) ?")
NOT_DIGIT = re.compile(r"[^0-9]+")
SPANS = "array<struct<kind:string,start:int,end:int,added:boolean>>"


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of every pattern match, by kind and then start."""
    found = [(0, *span) for span in _emails(text)]
    if not re.search("[0-9]", text):
        return found
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((3, *m.span()))
    return found


@dataclass
class Mentions:
    """A document's nodes in text order, with their shapes, labels and links."""

    spans: list[tuple[int, int]]
    shapes: np.ndarray
    labels: np.ndarray
    chain: np.ndarray
    skips: np.ndarray
    matches: np.ndarray


#: shapes of mentions: e-mail, also spelled with (at); IP address; up to 9 digits, up to 12, card length, card length
#: with a valid check digit; e-mail with a space beside its @
SHAPES = 7
SPACED_AT = 6


def mentions(text: str, found: list[tuple[int, int, int]], matches_alone: bool = False) -> Mentions | None:
    """The pattern matches and the other possible mentions.

    None if there are no others, or with ``matches_alone`` if there is nothing at all.
    """
    known = sorted((start, end, kind) for kind, start, end in found)
    possible = []
    for m in NUMBER.finditer(text):
        if 7 <= len(NOT_DIGIT.sub("", m[0])) <= 19:
            possible.append((*m.span(), NONE))
    passed = 0
    for m in SPELLED_AT.finditer(text):
        start = passed + len(text[passed:m.start()].rstrip(LOCAL))
        domain = DOMAIN.match(text, m.end())
        passed = m.end()
        if start < m.start() and domain:
            possible.append((start, domain.end(), NONE))
            passed = domain.end()
    starts = np.array([k[0] for k in known], np.int64)
    ends = np.maximum.accumulate([k[1] for k in known]) if known else starts
    new, free = [], 0
    for start, end, label in sorted(possible):
        before = np.searchsorted(starts, end)
        if start >= free and (before == 0 or ends[before - 1] <= start):
            new.append((start, end, label))
            free = end
    if not new and not (matches_alone and known):
        return None
    nodes = sorted(known + new)
    shapes, keys, last, skips = [], [], {}, []
    for i, (start, end, label) in enumerate(nodes):
        piece = text[start:end]
        digits = NOT_DIGIT.sub("", piece)
        if label == 0 or (label == NONE and re.search("[A-Za-z]", piece)):
            shapes.append(SPACED_AT if label == NONE and "@" in piece else 0)
            key = re.sub(r"\(at\)|\[at\]|[^a-z0-9.]", "", piece.lower())
        elif label == 1:
            shapes.append(1)
            key = piece
        else:
            shapes.append(2 if len(digits) <= 9 else 3 if len(digits) <= 12 else 4 + luhn(digits))
            key = digits[-7:]
        if key in last:
            skips.append((last[key], i))
        last[key] = i
        keys.append(key)
    order = np.arange(len(nodes) - 1)
    return Mentions([n[:2] for n in nodes], np.array(shapes), np.array([n[2] for n in nodes]),
                    np.stack([order, order + 1], axis=1), np.array(skips, np.int64).reshape(-1, 2),
                    np.array(_nearest_matches(keys, [n[2] for n in nodes], set(skips)), np.int64).reshape(-1, 2))


def _nearest_matches(keys: list[str], labels: list[int], linked: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """Links from the nearest pattern match to each other mention with its key, unless ``linked`` has them."""
    nearest: dict[int, int] = {}
    for order in (range(len(keys)), reversed(range(len(keys)))):
        match: dict[str, int] = {}
        for i in order:
            if labels[i] != NONE:
                match[keys[i]] = i
            elif keys[i] in match:
                nearest[i] = min(nearest.get(i, match[keys[i]]), match[keys[i]], key=lambda at: abs(at - i))
    return [(m, i) for i, m in nearest.items() if (min(m, i), max(m, i)) not in linked]


@dataclass
class SkipChainField:
    """Log potentials: shape by label, and label by label for neighbours and for repeated mentions."""

    shape: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def label(self, m: Mentions) -> np.ndarray:
        """Each node's label by loopy sum-product message passing, until the messages settle.

        Messages that go on swinging are damped more and more.
        """
        node = self.shape[m.shapes]
        seen = m.labels != NONE
        node[seen] = -1e9
        node[seen, m.labels[seen]] = 0.0
        repeats = np.concatenate([m.skips, m.matches])
        edges = np.concatenate([m.chain, repeats])
        tables = np.concatenate([np.repeat(self.chain[None], len(m.chain), 0), np.repeat(self.skip[None], len(repeats), 0)])
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(edges))
        sent = np.zeros((len(source), NONE + 1))
        step, change = 0.5, 1.0
        for number in count(1):
            belief = node.copy()
            np.add.at(belief, target, sent)
            new = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + tables, axis=1)
            new -= new.max(axis=1, keepdims=True)
            change = abs(new - sent).max(initial=0)
            sent += step * (new - sent)
            if step * change < 5e-4:
                break
            if number % 100 == 0:
                step /= 2
        belief = node.copy()
        np.add.at(belief, target, sent)
        return belief.argmax(axis=1)


def _examples(m: Mentions) -> Iterator[tuple[int, ...]]:
    """What a document teaches: shape, label and the labels beside a mention.

    The latter are those of the neighbours before and after and of the repeats
    before and after.  Each pattern match is hidden in turn: its kind is to be
    found from a repeat that matches too, and a number without such a repeat is
    not to be found at all.  Other numbers are no personal data, but for those that
    repeat a match; nothing is known of these, so they teach nothing.
    """
    beside = np.full((len(m.spans), 4), ABSENT)
    for column, links in ((0, m.chain), (2, m.skips)):
        beside[links[:, 1], column] = m.labels[links[:, 0]]
        beside[links[:, 0], column + 1] = m.labels[links[:, 1]]
    repeats = beside[:, 2:]
    repeats[repeats == NONE] = ABSENT
    repeated = (repeats != ABSENT).any(axis=1)
    repeated[m.matches[:, 1]] = True
    for shape, label, around, known in zip(m.shapes.tolist(), m.labels.tolist(), beside.tolist(), repeated.tolist()):
        if label != NONE and known:
            yield (shape, label, *around)
        if label != NONE or not known:
            # an address is personal data by its form alone
            yield (shape, label if shape == 0 else NONE, *around[:2], ABSENT, ABSENT)


def fit(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", documents: int = 20_000) -> SkipChainField:
    """Learns the potentials by pseudo-likelihood from about ``documents`` hash-chosen texts.

    Pattern matches give the labels (see :func:`_examples`).  Only counts of label
    neighbourhoods reach the driver.  Without any mention the field labels nothing
    but repeats of a match.
    """
    share = documents / max(docs.count(), 1)
    chosen = docs.where(F.pmod(F.xxhash64(ref(doc_id), F.lit("personal data")), F.lit(1 << 30)) < share * (1 << 30))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for t in batch["text"].dropna():
                found = mentions(t, pattern_spans(t), matches_alone=True)
                if found:
                    seen.update(_examples(found))
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["shape", "label", "a", "b", "c", "d", "n"], dtype="int64")

    columns = "shape long, label long, a long, b long, c long, d long"
    table = (chosen.select(ref(text).alias("text")).mapInPandas(examples, columns + ", n long")
             .groupBy("shape", "label", "a", "b", "c", "d").agg(F.sum("n").alias("n")).toPandas().to_numpy(np.int64))
    return estimate(table)


def estimate(table: np.ndarray, rounds: int = 400, rate: float = 0.05) -> SkipChainField:
    """Penalised pseudo-likelihood estimate from counted label neighbourhoods."""
    # a few solitary mentions of each shape: addresses are personal data by their form, others are not
    prior = np.array([[s, NONE if s else 0, ABSENT, ABSENT, ABSENT, ABSENT, 20] for s in range(SHAPES)])
    table = np.concatenate([table.reshape(-1, 7), prior])
    shape, label, beside, n = table[:, 0], table[:, 1], table[:, 2:6], table[:, 6] / table[:, 6].sum()
    params = [np.zeros((SHAPES, NONE + 1)), np.zeros((ABSENT + 1, NONE + 1)), np.zeros((ABSENT + 1, NONE + 1))]
    # what repeats says the same of both, before any repeat is seen
    params[2][:ABSENT] = 8 * np.eye(NONE + 1)
    start = params[2].copy()
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, rounds + 1):
        score = params[0][shape] + params[1][beside[:, :2]].sum(axis=1) + params[2][beside[:, 2:]].sum(axis=1)
        p = np.exp(score - score.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(p)), label] -= 1
        p *= n[:, None]
        grads = [1e-4 * params[0], 5e-2 * params[1], 1e-3 * (params[2] - start)]
        np.add.at(grads[0], shape, p)
        for table_of, columns in ((1, (0, 1)), (2, (2, 3))):
            for c in columns:
                np.add.at(grads[table_of], beside[:, c], p)
        for x, g, m, v in zip(params, grads, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
        params[1][ABSENT] = params[2][ABSENT] = 0
    chain, skip = (0.5 * (p[:NONE + 1] + p[:NONE + 1].T) for p in params[1:])
    return SkipChainField(params[0], chain, skip)


def spans(text: str | None, field: SkipChainField) -> list[tuple[str, int, int, bool]]:
    """Every span as (kind, start, end, added by the field), by kind and then start."""
    if not text:
        return []
    found = pattern_spans(text)
    all_spans = [(kind, start, end, False) for kind, start, end in found]
    nodes = mentions(text, found)
    if nodes:
        labels = field.label(nodes)
        new = np.flatnonzero((nodes.labels == NONE) & (labels != NONE))
        all_spans = sorted(all_spans + [(int(labels[i]), *nodes.spans[i], True) for i in new])
    return [(KINDS[kind], start, end, added) for kind, start, end, added in all_spans]


def with_spans(docs: DataFrame, field: SkipChainField, text: str = "text", name: str = "spans") -> DataFrame:
    """Adds an array of the text's spans; positions count code points, the end is exclusive.

    Null and empty texts have an empty array.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        keys = ("kind", "start", "end", "added")
        return texts.map(lambda t: [dict(zip(keys, s)) for s in spans(t, shared.value)])

    return with_fields(docs, F.struct(find.asNondeterministic()(ref(text)).alias(name)), [name])


def redacted(docs: DataFrame, field: SkipChainField, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans are replaced together by the first one's kind.  Column
    order and null texts stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        def one(t: str | None) -> str | None:
            out, free = [], 0
            for start, end, kind in sorted((s[1], s[2], s[0]) for s in spans(t, shared.value)):
                if start >= free:
                    out += [t[free:start], f"[{kind.upper()}]"]
                free = max(free, end)
            return "".join(out) + t[free:] if out else t
        return texts.map(one)

    cleaned: Column = clean.asNondeterministic()(ref(text)).alias(text)
    return docs.select(*[cleaned if c == text else ref(c) for c in docs.columns])
