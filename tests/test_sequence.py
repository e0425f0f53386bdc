import random

from pyspark.sql import functions as F

from tidekeep.operators.sequence import seq_bucket, with_neighbor, with_positions, with_running_max_before


def _rows(n=400, keys=3, seed=7):
    rnd = random.Random(seed)
    # one hot key holds most rows, as a skewed feed would
    return [(0 if rnd.random() < 0.7 else rnd.randint(1, keys), i, rnd.choice([None, rnd.randint(0, 50)])) for i in range(n)]


def test_bucketed_neighbours_equal_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k int, seq long, v int")
    for following in (True, False):
        plain = with_neighbor(df, "k", ["seq"], F.col("v"), "n", following=following)
        split = with_neighbor(df, "k", ["seq"], F.col("v"), "n", following=following, bucket=seq_bucket("seq", 7))
        assert sorted(plain.collect()) == sorted(split.collect())


def test_bucketed_running_max_equals_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k int, seq long, v int")
    plain = with_running_max_before(df, "k", ["seq"], F.col("v"), "m")
    split = with_running_max_before(df, "k", ["seq"], F.col("v"), "m", bucket=seq_bucket("seq", 5))
    assert sorted(plain.collect()) == sorted(split.collect())


def test_positions_of_many_rows_with_other_columns(spark):
    df = spark.range(600_000).select((F.col("id") * 7919 % 600_011).alias("x"), F.sha2(F.col("id").cast("string"), 256).alias("s"))
    numbered = with_positions(df, ["x"], "p")
    got = numbered.agg(F.countDistinct("p"), F.min("p"), F.max("p"), F.countDistinct("s")).first()
    assert tuple(got) == (600_000, 1, 600_000, 600_000)


def test_positions_are_consecutive_in_order(spark):
    df = spark.createDataFrame([(i * 3 % 101,) for i in range(101)], "x long")
    got = sorted((r["x"], r["p"]) for r in with_positions(df, ["x"], "p", 10).collect())
    assert [p for _, p in got] == list(range(11, 112))
