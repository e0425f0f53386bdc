"""Language, toxicity and personal data: held-out accuracy, exact patterns and odd rows."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tidekeep.llm import language, personal_data, queries, toxicity

from .conftest import ODD_TEXTS


def _texts(rnd, syllables, count):
    return ["".join(rnd.choices(syllables + [" "], k=120)) for _ in range(count)]


def test_language_of_held_out_documents(spark, sf001):
    found = queries.document_language(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL")
    assert found.where("lang_pred = lang").count() > 0.97 * found.count()


def test_language_of_odd_texts(spark, odd_docs):
    rnd = random.Random(1)
    rows = [(i, t, k) for k, s in (("aa", ["ba", "du", "ko"]), ("bb", ["ße", "üh", "och"])) for i, t in enumerate(_texts(rnd, s, 60))]
    network = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = language.with_language(odd_docs, network).collect()
    assert len(got) == len(ODD_TEXTS) and got[0].asDict().keys() == {"doc_id", "text", "lang", "lang_pred", "score"}
    for row in got:
        assert 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not row.text or not any(map(str.isalpha, row.text)))
    assert language.with_language(odd_docs.limit(0), network).count() == 0


def test_without_labelled_texts_every_language_is_unknown(spark, odd_docs):
    network = language.fit(odd_docs.limit(0))
    assert {r.lang_pred for r in language.with_language(odd_docs, network).collect()} == {"und"}
    signs = spark.createDataFrame([(1, "² ½ Ⅳ 12")], "doc_id long, text string")
    trained = language.fit(spark.createDataFrame([(1, "ab cd", "aa")], "doc_id long, text string, lang string"))
    assert language.with_language(signs, trained).first().lang_pred == "und"


def test_toxicity_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    scored = queries.document_toxicity(spark, sf001).join(labels, "doc_id").where("held_out AND toxic IS NOT NULL").toPandas()
    toxic = scored[scored.toxic == 1]
    assert toxic.predicted.mean() > 0.6 and scored[scored.toxic == 0].predicted.mean() < 0.05
    assert scored.score.between(0, 1).all()


def test_toxicity_of_odd_texts_and_without_labels(spark, odd_docs):
    none = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    model = toxicity.fit(odd_docs, none)
    got = toxicity.with_score(odd_docs, model).collect()
    assert len(got) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in got) and "Score" not in got[0].asDict()


def test_toxicity_of_long_clean_texts_and_of_several_ordinary_words():
    # made up: gains of whole words; one ordinary word in a thousand looks toxic by chance
    gains = {"plain": -0.1, "chance": 3.0, "you": 2.2, "are": 2.2, "all": 2.2, "dirt": 2.2}
    model = toxicity.ToxicityModel({"": (0.0, 0.0)})

    def score(text):
        words = toxicity.WordGains(model.stems)
        words.update(gains)
        return model.scores(np.array([model.gain(text, words)]))[0]

    assert score(("plain " * 999 + "chance ") * 20) < 0.1
    assert score("plain " * 20 + "you are all dirt " + "plain " * 20) > 0.7
    assert score("plain " * 40 + "you " + "plain " * 40) < 0.3
    assert score("plain " * 5000 + "chance " * 4 + "plain " * 5000) > 0.7


def test_toxicity_reads_long_runs_to_their_end():
    # made up: one spelling with a high gain, late in a run of 60 letters
    model = toxicity.ToxicityModel({"": (0.0, 0.0), "zyx": (6.0, 6.0)})
    gains = [model.gain(run, toxicity.WordGains(model.stems)) for run in ("a" * 60, "a" * 50 + "zyx" + "a" * 7, "a" * 57 + "zyx")]
    assert gains[0] == 0 and min(gains[1:]) > 2


def test_patterns_equal_plain_searches():
    rnd = random.Random(6)
    # made up: random strings of address and number parts
    parts = ["a.b", "@", "mail", ".com", "1", "10", "256", ".", " ", "-", "+", "4111111111111111", "(", ")", "5555", "x@y.z"]

    def digits(s):
        return re.sub("[^0-9]", "", s)

    def luhn(s):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(s))) % 10 == 0

    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    for _ in range(4000):
        text = "".join(rnd.choices(parts, k=rnd.randint(1, 14)))
        want = [(k, m.start(), m.end()) for k, (rule, ok) in enumerate(rules) for m in re.finditer(rule, text) if ok(m[0])]
        assert personal_data.pattern_spans(text) == want, text


def test_repeated_mentions_share_their_kind(spark, odd_docs):
    # made up: the same number once with and once without its prefix
    text = "Call +1 (743) 555-3824 today. Or later: 743-555-3824. Order 9155550177."
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    known = [(i, f"Ring +1 (743) 555-{1000 + i} about order {9155550177 + i}, not about any other matter.") for i in range(60)]
    field = personal_data.fit(spark.createDataFrame(known, "doc_id long, text string"))
    found = {r.doc_id: r.spans for r in personal_data.with_spans(rows, field).collect()}
    assert [(text[s.start:s.end], s.kind, s.added) for s in found[1]] == [
        ("+1 (743) 555-3824", "phone", False), ("743-555-3824", "phone", True)]
    assert found[2] == []
    clean = {r.doc_id: r.text for r in personal_data.redacted(rows, field).collect()}
    assert clean == {1: "Call [PHONE] today. Or later: [PHONE]. Order 9155550177.", 2: None}
    assert personal_data.with_spans(odd_docs, personal_data.fit(odd_docs.limit(0))).count() == len(ODD_TEXTS)


def test_every_repeat_hears_of_the_pattern_match():
    # made up: a number once with and a hundred times without its prefix
    text = "Call +1 (743) 555-3824." + " Then 743-555-3824 again." * 100
    # made up: counts of solitary order numbers and of numbers with a prefix
    solitary, alone = [personal_data.ABSENT] * 4, personal_data.NONE
    field = personal_data.estimate(np.array([[3, alone, *solitary, 900], [3, 3, *solitary, 100]]))
    assert [s[0] for s in personal_data.spans(text, field)] == ["phone"] * 101


@pytest.mark.parametrize("repeating", [0, 1, 20, 100])
def test_repeats_are_found_however_many_texts_repeat_a_number(repeating):
    # made up: of a hundred texts so many give their number again without its prefix; all name an order
    seen = Counter()
    for i in range(1000):
        number = f"({700 + i % 100}) 555-{1000 + i}"
        text = f"Ring +1 {number} about order {9155550177 + 7 * i}." + f" Again: {number}." * (i % 100 < repeating)
        seen.update(personal_data._examples(personal_data.mentions(text, personal_data.pattern_spans(text), matches_alone=True)))
    field = personal_data.estimate(np.array([(*k, n) for k, n in seen.items()]))
    text = "Call +1 (743) 555-3824 today. Or later: 743-555-3824. Order 9155550177, token a7435553824f."
    assert [text[s[1]:s[2]] for s in personal_data.spans(text, field)] == ["+1 (743) 555-3824", "743-555-3824"]
    assert personal_data.spans("Order 9155550177 and 743-555-3824, see us @ www.example.org", field) == []


def test_labels_equal_exact_enumeration():
    rnd = np.random.default_rng(3)
    text = "Call +1 (743) 555-3824, 743-555-3824, order 9155550177, 9155550177."
    nodes = personal_data.mentions(text, personal_data.pattern_spans(text))
    kinds = range(personal_data.NONE + 1)
    for _ in range(20):
        chain, skip = (x + x.T for x in rnd.normal(0, 0.5, (2, len(kinds), len(kinds))))
        field = personal_data.SkipChainField(rnd.normal(0, 3, (personal_data.SHAPES, len(kinds))), chain, skip)
        total = np.zeros((len(nodes.spans), len(kinds)))
        for labels in product(kinds, repeat=len(nodes.spans)):
            if all(seen in (own, personal_data.NONE) for own, seen in zip(labels, nodes.labels)):
                score = sum(field.shape[s, k] for s, k, seen in zip(nodes.shapes, labels, nodes.labels) if seen == personal_data.NONE)
                score += sum(chain[labels[a], labels[b]] for a, b in nodes.chain)
                score += sum(skip[labels[a], labels[b]] for a, b in np.concatenate([nodes.skips, nodes.matches]))
                total[range(len(labels)), labels] += np.exp(score)
        share = np.sort(total / total.sum(axis=1, keepdims=True), axis=1)
        sure = share[:, -1] - share[:, -2] > 0.2  # message passing is exact up to loops
        assert (field.label(nodes) == total.argmax(axis=1))[sure].all()


def test_long_spelled_out_addresses_are_redacted_whole(spark):
    name, host = "n" * 90, "h" * 300
    field = personal_data.fit(spark.createDataFrame([(1, "mail a.b@c.org")], "doc_id long, text string"))
    assert personal_data.spans(f"to {name} (at) {host}.org", field) == [("email", 3, 3 + 90 + 6 + 304, True)]
