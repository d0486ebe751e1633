"""Sinks, schema conformance, lookups and embedding backends."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tributary.operators.joins import lookup_udf, service_enrich
from tributary.operators.schema import SchemaMismatch, conform
from tributary.operators.sinks import NotAppendOnly, append_json
from tributary.operators.text import embed, make_encoder
from tributary.session import work_path


def test_conform_renames_by_position_and_refuses_type_mismatch(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    assert conform(df, "id int, name string").columns == ["id", "name"]
    with pytest.raises(SchemaMismatch):
        conform(df, "id bigint, name string")
    with pytest.raises(SchemaMismatch):
        conform(df, "id int")


def test_append_sink_refuses_updates(spark):
    ok = spark.createDataFrame([(1, "+I")], "k int, _op string")
    append_json(ok, work_path(spark, "append_ok"))
    bad = spark.createDataFrame([(1, "+I"), (1, "-U"), (1, "+U")], "k int, _op string")
    with pytest.raises(NotAppendOnly):
        append_json(bad, work_path(spark, "append_bad"))


def test_service_enrich_calls_once_per_key_and_misses_give_null(spark):
    # a made-up nutrition service: known fruit return values, others are left out (not found)
    facts = {"apple": 52.0, "kiwi": 61.0}

    def fetch(keys: pd.Series) -> pd.DataFrame:
        hit = keys[keys.isin(list(facts))]
        return pd.DataFrame({"key": hit, "calories": hit.map(facts)})

    intake = spark.createDataFrame([("apple", 1), ("apple", 2), ("Apple", 3), ("", 4), (None, 5),
                                    ("kiwi", 6)], "name string, n int")
    got = {r["n"]: r["calories"] for r in service_enrich(intake, "name", fetch, "calories double").collect()}
    assert got == {1: 52.0, 2: 52.0, 3: None, 4: None, 5: None, 6: 61.0}


def test_lookup_udf_from_sql(spark):
    spark.udf.register("user_name_of", lookup_udf({0: "ann", 1: "bob"}))
    rows = spark.sql("SELECT user_name_of(k) AS n FROM VALUES (0), (1), (7) AS t(k)").collect()
    assert [r["n"] for r in rows] == ["ann", "bob", None]


def test_encoder_modes(spark):
    with pytest.raises(ValueError):
        make_encoder("cloud")
    # a made-up model service returning fixed-size vectors
    remote = make_encoder("remote", client=lambda texts: [[float(len(t)), 1.0] for t in texts])
    df = spark.createDataFrame([("ab",), ("abcd",)], "t string")
    vecs = [r[0] for r in df.select(embed(F.col("t"), remote)).collect()]
    assert vecs == [[2.0, 1.0], [4.0, 1.0]]
    local = make_encoder("local", dim=16)
    v = np.array(df.select(embed(F.col("t"), local)).first()[0])
    assert v.shape == (16,) and abs(np.linalg.norm(v) - 1.0) < 1e-9
