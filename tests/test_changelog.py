"""Changelog laws on hand-built envelopes: decode, materialize, merge."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tributary.operators.changelog import (
    current_rows, materialize, read_envelopes, to_changelog,
)
from tributary.streaming import change_sets as cs

ROW = "id bigint, name string"


def envelope(op, before, after, lsn):
    return json.dumps({"payload": {"before": before, "after": after, "op": op,
                                   "source": {"lsn": lsn, "table": "t"}, "ts_ms": lsn}})


def log_frame(spark, records):
    rows = [(i, 0, "t", None if r is None else bytearray(r.encode()), None)
            for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "change_offset bigint, change_partition int, topic string, "
                                       "change_value binary, arrived_at timestamp")


# made-up change records, including a redelivery, a tombstone and a truncated value
RECORDS = [
    envelope("r", None, {"id": 1, "name": "a"}, 10),
    envelope("c", None, {"id": 2, "name": "b"}, 11),
    envelope("u", {"id": 1, "name": "a"}, {"id": 1, "name": "a2"}, 12),
    envelope("u", {"id": 1, "name": "a"}, {"id": 1, "name": "a2"}, 12),
    envelope("d", {"id": 2, "name": "b"}, None, 13),
    None,
    '{"payload": {"before": null, "after": {"id": 3',
    envelope("c", None, {"id": 4, "name": None}, 14),
]


def test_decode_drops_tombstones_and_truncated_values(spark):
    env = read_envelopes(log_frame(spark, RECORDS), ROW)
    assert env.count() == 6


def test_changelog_row_kinds_and_redelivery(spark):
    env = read_envelopes(log_frame(spark, RECORDS), ROW)
    log = to_changelog(env, F.col("source.lsn"), key="id")
    got = sorted((r["_seq"], r["_op"], r["image"]["id"]) for r in log.collect())
    assert got == [(10, "+I", 1), (11, "+I", 2), (12, "+U", 1), (12, "-U", 1), (13, "-D", 2),
                   (14, "+I", 4)]


def test_materialize_equals_current_rows(spark):
    env = read_envelopes(log_frame(spark, RECORDS), ROW)
    log = to_changelog(env, F.col("source.lsn"), key="id").select("image.*", "_op", "_seq")
    from_log = {r["id"]: r["name"] for r in materialize(log, ["id"]).collect()}
    direct = {r["id"]: r["after"]["name"] for r in current_rows(env, "id").collect()}
    assert from_log == direct == {1: "a2", 4: None}


def test_current_rows_ignore_arrival_order(spark):
    shuffled = RECORDS[:]
    random.Random(3).shuffle(shuffled)
    a = {r["id"] for r in current_rows(read_envelopes(log_frame(spark, RECORDS), ROW), "id").collect()}
    b = {r["id"] for r in current_rows(read_envelopes(log_frame(spark, shuffled), ROW), "id").collect()}
    assert a == b == {1, 4}


def test_state_keeps_tombstones_and_is_idempotent(spark):
    schema = "id bigint, v string, last_seq bigint, _deleted boolean"
    table = spark.createDataFrame([(1, "x", 5, False), (2, "y", 6, False)], schema).withColumn("_batch", F.lit(0).cast("long"))
    batch = spark.createDataFrame([(1, None, 9, True), (3, "z", 7, False), (3, "z2", 8, False)], schema)
    once = cs.with_batch(table, batch, 1)
    twice = cs.with_batch(once, batch, 1)
    assert sorted(cs.state(once, ["id"]).collect()) == sorted(cs.state(twice, ["id"]).collect())
    late = spark.createDataFrame([(1, "old", 4, False)], schema)
    after_late = {r["id"]: (r["v"], r["_deleted"]) for r in cs.state(cs.with_batch(once, late, 2), ["id"]).collect()}
    assert after_late == {1: (None, True), 2: ("y", False), 3: ("z2", False)}


def test_diff_keyed_emits_retractions(spark):
    from tributary.operators.changelog import diff_keyed
    schema = "k long, v string"
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], schema)
    new = spark.createDataFrame([(2, "b2"), (3, None), (4, "d")], schema)
    got = sorted((r["k"], r["_op"], r["v"]) for r in diff_keyed(old, new, ["k"], F.lit(7)).collect())
    assert got == [(1, "-D", "a"), (2, "+U", "b2"), (2, "-U", "b"), (4, "+I", "d")]


CHANGE = st.tuples(st.integers(0, 4), st.integers(0, 30), st.booleans(), st.sampled_from("abc"))


@settings(max_examples=15, deadline=None)
@given(st.lists(CHANGE, max_size=25), st.integers(1, 4), st.randoms())
def test_merges_in_any_split_and_order_equal_latest_per_key(spark, changes, parts, rnd):
    # changes are (key, seq, deleted, value); a replayed batch is merged twice
    seen, uniq = set(), []
    for k, s, d, v in changes:
        if (k, s) not in seen:
            seen.add((k, s))
            uniq.append((k, s, d, v))
    schema = "k int, last_seq int, _deleted boolean, v string"
    target = spark.createDataFrame([], schema + ", _batch long")
    shuffled = uniq[:]
    rnd.shuffle(shuffled)
    for i in range(parts):
        chunk = shuffled[i::parts]
        batch = spark.createDataFrame(chunk, schema)
        target = cs.with_batch(cs.with_batch(target, batch, i), batch, i)
    got = {r["k"]: r["v"] for r in cs.live(cs.state(target, ["k"])).collect()}
    latest = {}
    for k, s, d, v in uniq:
        if k not in latest or s > latest[k][0]:
            latest[k] = (s, d, v)
    assert got == {k: v for k, (s, d, v) in latest.items() if not d}


def test_change_sets_survive_replays_and_late_changes(spark, tmp_path):
    path, schema = f"{tmp_path}/table", "k int, v string, last_seq long, _deleted boolean"
    assert cs.appended(spark, path, schema).count() == 0
    batches = [[(1, "a", 1, False), (2, "b", 2, False)], [(1, None, 5, True), (3, "c", 6, False)], [(1, "late", 3, False), (3, "d", 7, False)]]
    for n, rows in enumerate(batches):
        for _ in range(1 + (n == 1)):  # the second batch runs twice
            cs.append_batch(spark.createDataFrame(rows, schema), path, n)
    assert {tuple(r) for r in cs.read_table(spark, path, ["k"]).select("k", "v").collect()} == {(2, "b"), (3, "d")}
    assert cs.appended(spark, path, schema, before=1).count() == 2
    cs.compact(spark, path, f"{tmp_path}/small", ["k"])
    assert spark.read.parquet(f"{tmp_path}/small").count() == 3  # the deleted key stays known
    cs.append_batch(spark.createDataFrame([(1, "late", 4, False)], schema), f"{tmp_path}/small", 3)
    assert {r.k for r in cs.read_table(spark, f"{tmp_path}/small", ["k"]).collect()} == {2, 3}
