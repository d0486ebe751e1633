"""Column expressions: two's-complement decoding, log patterns, distances, timestamps."""

import base64
import random

from pyspark.sql import functions as F

from tributary.functions import haversine_km, http_date, iso_timestamp, twos_complement_int
from tributary.functions.grok import grok_fields
from tributary.plans.hostlogs import ACCESS_LOG_LAYOUT, HTTP_EVENT_LAYOUT


def test_twos_complement_matches_python(spark):
    rnd = random.Random(11)
    values = [0, 1, -1, 127, -128, 255, 256, -129, 2**63 - 1, -(2**63), 2**100 + 17, -(2**110)]
    values += [rnd.randint(-(2**119), 2**119) for _ in range(50)]
    rows = []
    for v in values:
        n = max(1, (v.bit_length() + 8) // 8)
        rows.append((v, base64.b64encode(v.to_bytes(n, "big", signed=True)).decode()))
    df = spark.createDataFrame([(str(v), b) for v, b in rows], "v string, b string")
    got = df.select("v", twos_complement_int(F.col("b")).cast("string").alias("d")).collect()
    for r in got:
        assert int(r["d"]) == int(r["v"])


def test_twos_complement_empty_and_null(spark):
    df = spark.createDataFrame([("",), (None,)], "b string")
    assert [r[0] for r in df.select(twos_complement_int(F.col("b"))).collect()] == [None, None]


def test_grok_access_log(spark):
    lines = [
        '[2026-03-02T00:40:04.893Z] "GET /login HTTP/1.1" 200 NR 2046 31 1844 1487 "10.1.1.1" '
        '"agent/1" "abc" "shop.example.test" "10.9.0.7:8080"',
        '[2026-03-02T00:40:04.893Z] "GET /login HTTP/1.1" 200 NR 2046',
        "garbage line",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    codes = [r[0] for r in df.select(grok_fields(F.col("line"), ACCESS_LOG_LAYOUT, ["code"])["code"]).collect()]
    assert codes == ["200", None, None]


def test_grok_http_event(spark):
    df = spark.createDataFrame([('[2026-03-02T03:30:58.227Z] "POST /products/2 HTTP/1.1" 500 UH 9414',)],
                               "line string")
    r = df.select(grok_fields(F.col("line"), HTTP_EVENT_LAYOUT,
                              ["method", "path", "proto", "status", "flags", "size"]).alias("g")).first()["g"]
    assert (r["method"], r["path"], r["proto"], r["status"], r["flags"], r["size"]) == \
        ("POST", "/products/2", "HTTP/1.1", "500", "UH", "9414")


def test_haversine_scan_pair(spark):
    df = spark.createDataFrame([(37.671, -122.328, 37.774, -122.475)], "a double, b double, c double, d double")
    km = df.select(haversine_km("a", "b", "c", "d")).first()[0]
    assert abs(km - 17.27) < 0.01


def test_timestamps(spark):
    df = spark.createDataFrame([("2026-03-02T03:04:42.722957Z", "Mon, 02 Mar 2026 10:00:00 GMT")],
                               "a string, b string")
    r = df.select(iso_timestamp("a").cast("string"), http_date("b").cast("string")).first()
    assert r[0] == "2026-03-02 03:04:42.722957" and r[1] == "2026-03-02 10:00:00"
