"""The one-pass history merge equals applying the changes one by one."""

import datetime as dt
import random

import pytest

from tidekeep.operators import history as H
from tidekeep.operators import history_checks as HC

OPEN = dt.datetime(9999, 12, 31)
HIST = "k bigint, v string, valid_from timestamp_ntz, valid_to timestamp_ntz"
CHANGES = "k bigint, op string, change_seq bigint, effective_at timestamp_ntz, v string"


def _feed(seed, keys=5, n=60):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    history = []
    for k in range(keys):
        # made-up starting history: closed versions, then an open one for most keys
        history.append((k, f"h{k}a", base - dt.timedelta(days=30), base - dt.timedelta(days=10)))
        if k % 4:
            history.append((k, f"h{k}b", base - dt.timedelta(days=10), OPEN))
    changes = []
    for seq in range(1, n + 1):
        k = 0 if rnd.random() < 0.4 else rnd.randrange(keys + 2)  # key 0 is hot; keys past `keys` are unknown
        op = rnd.choice("IUUD")
        changes.append((k, op, seq, base + dt.timedelta(hours=seq), None if op == "D" else f"c{seq}"))
    delivered = changes + rnd.sample(changes, 10)  # repeated deliveries
    rnd.shuffle(delivered)  # arrival order differs from sequence order
    return history, delivered


def _apply_one_by_one(history, changes):
    rows = [list(r) for r in history]
    for k, op, seq, at, v in sorted(set(changes), key=lambda c: c[2]):
        for r in rows:
            if r[0] == k and r[3] == OPEN:
                r[3] = at
        if op in "IU":
            rows.append([k, v, at, OPEN])
    return sorted(tuple(r) for r in rows)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_merge_equals_sequential_application(spark, seed):
    history, changes = _feed(seed)
    h = spark.createDataFrame(history, HIST)
    c = spark.createDataFrame(changes, CHANGES)
    got = sorted(tuple(r) for r in H.merge_changes(h, c, "k", bucket_width=7).collect())
    assert got == _apply_one_by_one(history, changes)
    merged = H.merge_changes(h, c, "k")
    assert HC.integrity_problems(merged, "k").where("problem = 'many_open'").count() == 0
    opens = sorted(tuple(r) for r in H.current_from_history(merged).collect())
    assert len({o[0] for o in opens}) == len(opens)


def test_statement_closes_and_opens_at_one_time(spark):
    history, _ = _feed(4)
    h = spark.createDataFrame(history, HIST)
    current = H.current_from_history(h)
    at = dt.datetime(2025, 7, 1)
    stmt = spark.createDataFrame([(1, "U", 1, at, "x"), (2, "D", 2, at, None), (9, "I", 3, at, "new")], CHANGES)
    cur, hist = H.apply_statement(current, h, stmt, "k", at)
    assert sorted(tuple(r) for r in H.current_from_history(hist).collect()) == sorted(tuple(r) for r in cur.collect())
    empty = stmt.limit(0)
    cur2, hist2 = H.apply_statement(current, h, empty, "k", at)
    assert sorted(hist2.collect()) == sorted(h.collect())
