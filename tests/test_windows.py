"""Running maxima and global row numbers against brute force."""

import random

from tributary.operators.windows import global_row_number, running_max_before


def test_running_max_before_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(i * 3 + rnd.randint(0, 2), rnd.choice([None, rnd.randint(0, 1000)])) for i in range(400)]
    df = spark.createDataFrame(rows, "o long, v long")
    got = {r["o"]: r["m"] for r in running_max_before(df, "o", "v", "m", chunks=7).collect()}
    best = None
    for o, v in sorted(rows):
        assert got[o] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_global_row_number_is_dense_and_ordered(spark):
    rnd = random.Random(9)
    keys = rnd.sample(range(100000), 500)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = sorted((r["n"], r["k"]) for r in global_row_number(df, ["k"], "n", chunks=6).collect())
    assert [n for n, _ in got] == list(range(1, 501))
    assert [k for _, k in got] == sorted(keys)


def test_lag_splits_a_hot_key_and_matches_a_plain_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from tributary.operators.windows import lag_columns
    rnd = random.Random(21)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else rnd.choice(["a", "b", "c", None])  # one key holds 2/3 of rows
        rows.append((key, rnd.randint(0, 50), i, rnd.choice([None, rnd.random()])))
    df = spark.createDataFrame(rows, "k string, t long, o long, v double")
    order = [F.col("t"), F.col("o")]
    got = {r["o"]: (r["prev_v"], r["prev_o"]) for r in
           lag_columns(df, ["k"], order, ["v", "o"], slices=9).collect()}
    w = Window.partitionBy("k").orderBy(*order)
    want = {r["o"]: (r["pv"], r["po"]) for r in
            df.select("o", F.lag("v").over(w).alias("pv"), F.lag("o").over(w).alias("po")).collect()}
    assert got == want


def test_slices_agree_when_range_borders_come_from_a_poor_sample(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from tributary.operators.windows import lag_columns
    key = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    before = spark.conf.get(key)
    spark.conf.set(key, "1")
    try:
        df = spark.range(20000).select((F.col("id") % 3).alias("k"), F.xxhash64("id").alias("o"),
                                       *[(F.col("id") * i).alias(f"c{i}") for i in range(12)])
        w = Window.partitionBy("k").orderBy("o")
        want = df.select("k", "o", F.lag("c1").over(w).alias("prev_c1"))
        got = lag_columns(df, ["k"], [F.col("o")], ["c1"], slices=8)
        assert got.select(*df.columns, "prev_c1").join(want, ["k", "o"]).where(
            ~got["prev_c1"].eqNullSafe(want["prev_c1"])).isEmpty()
        ranks = global_row_number(df, ["o"], "n", chunks=8).agg(
            F.min("n"), F.max("n"), F.count_distinct("n")).first()
        assert tuple(ranks) == (1, 20000, 20000)
        peaks = running_max_before(df, "o", "c1", "m", chunks=8)
        plain = df.select("o", F.max("c1").over(Window.orderBy("o").rowsBetween(
            Window.unboundedPreceding, -1)).alias("want"))
        assert peaks.join(plain, "o").where("not (m <=> want)").isEmpty()
    finally:
        spark.conf.set(key, before)
