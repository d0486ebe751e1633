"""The click stream against a plain pass over the clicks in order of arrival."""

import datetime as dt
import json
import os

import pytest

from helpers import norm, rows_of
from tributary.plans import scenarios
from tributary.streaming.click_windows import JUDGED, summarize_judged
from tributary.streaming.replay import stream_of

HOUR, DELAY, LATE = dt.timedelta(hours=1), dt.timedelta(seconds=30), dt.timedelta(minutes=30)


def plain(clicks):
    """{window, site, user: totals} and the number of dropped clicks."""
    high, windows, dropped = None, {}, 0
    for c in sorted(clicks, key=lambda c: (c.arrived_at, c.msg_offset)):
        start = c.event_time.replace(minute=0, second=0, microsecond=0)
        passed = dt.timedelta(-1) if high is None else high - DELAY - start - HOUR
        high = max(high or c.event_time, c.event_time)
        if passed >= LATE:
            dropped += 1
            continue
        w = windows.setdefault((start, start + HOUR, c.site_id, c.user_id), [0, [], [], 0])
        w[0] += 1
        w[1] += [c.seconds] * (c.seconds is not None)
        w[2] += [c.percent] * (c.percent is not None)
        w[3] += passed >= dt.timedelta(0)
    rows = [(*k, n, sum(s) if s else None, sum(p) / len(p) if p else None, late) for k, (n, s, p, late) in windows.items()]
    return sorted((norm(r) for r in rows), key=repr), dropped


@pytest.mark.parametrize("folder, slices", [("sf0.001", 1), ("sf0.01", 3)])
def test_stream_equals_a_plain_pass_however_it_is_cut(spark, data_dir, tmp_path, folder, slices):
    root = os.path.join(data_dir, folder)
    want, dropped = plain(scenarios.clicks(spark, root).where("event_time is not null").collect())
    got = scenarios.clickstream_summary_stream(spark, root, str(tmp_path), slices)
    assert rows_of(got.collect()) == want
    assert scenarios.dropped_clicks(spark, str(tmp_path)) == dropped


def test_late_clicks_make_the_stream_tell_a_window_again(spark, tmp_path):
    """Clicks made up for this test; the last one comes too late."""
    rows = []
    for n, (arrived, event) in enumerate([("10:10", "10:10"), ("11:05", "11:05"), ("11:20", "10:50"), ("12:00", "12:00"), ("12:10", "10:30")]):
        value = json.dumps({"event_datetime": f"2026-03-02 {event}:00", "user_id": "u", "site_id": "s",
                            "engagement": {"seconds_on_data": 10 + n, "percent_viewed": None}})
        rows.append((n, 0, "clickstream", None, value.encode(), dt.datetime.fromisoformat(f"2026-03-02 {arrived}:00+00:00")))
    spark.createDataFrame(rows, "msg_offset long, msg_partition int, topic string, msg_key binary, msg_value binary, arrived_at timestamp") \
        .write.parquet(f"{tmp_path}/raw_messages.parquet")
    scenarios.clickstream_summary_stream(spark, str(tmp_path), f"{tmp_path}/work", 2)
    told = spark.read.parquet(f"{tmp_path}/work/summaries").orderBy("window_start", "pages_visited")
    assert [(r.window_start.hour, r.pages_visited, r.total_seconds_on_site, r.late_pages) for r in told.collect()] == [
        (10, 1, 10, 0), (10, 2, 22, 1), (11, 1, 11, 0), (12, 1, 13, 0)]
    assert scenarios.dropped_clicks(spark, f"{tmp_path}/work") == 1


def test_users_of_one_window_share_a_few_states(spark, tmp_path):
    """Clicks of 500 users in one hour, made up for this test."""
    hour = dt.datetime(2026, 3, 2, 10)
    spark.createDataFrame([(n, hour, "s", f"u{n}", 1, None, hour, "on time", hour, 0) for n in range(500)], JUDGED) \
        .write.parquet(f"{tmp_path}/clicks")
    query = (summarize_judged(stream_of(spark, f"{tmp_path}/clicks", JUDGED), 30, 1800).writeStream.format("parquet")
             .option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    states = [o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"] if "dedupe" not in o["operatorName"].lower()]
    assert 0 < max(states) <= 32
