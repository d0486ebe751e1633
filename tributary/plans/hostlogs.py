"""Host and HTTP logs: process-monitor cleansing, suspicious processes, routing, and access-log
parsing into typed events and live status counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import iso_timestamp
from tributary.functions.grok import grok_fields
from tributary.plans.messages import payloads, topic
from tributary.plans.sql import sql_text
from tributary.session import work_path
from tributary.sources import value_text

PROCESS_TEXT = ["cmdline", "cwd", "name", "path", "root", "state"]
PROCESS_INT = ["pid", "parent", "pgroup", "threads", "nice"]
PROCESS_BIGINT = ["start_time", "disk_bytes_read", "disk_bytes_written", "resident_size",
                  "total_size", "wired_size", "system_time", "user_time"]
PROCESS_IDS = ["uid", "gid", "euid", "egid", "suid", "sgid", "on_disk"]
PROCESS_COLUMNS = PROCESS_TEXT + PROCESS_INT + PROCESS_BIGINT + PROCESS_IDS

PROCESS_DDL = ("name string, hostIdentifier string, calendarTime string, unixTime bigint, "
               "epoch bigint, counter int, numerics boolean, action string, columns struct<"
               + ", ".join(f"{c}: string" for c in sorted(set(PROCESS_COLUMNS))) + ">")

# The collector's own processes carry this text in their command line.
COLLECTOR_MARK = "osquery"

# Command substrings of well-known system processes.
KNOWN_COMMANDS = ["sshd", "init", "systemd", "multipathd", "amazon", "bash", "syslog", "udisksd",
                  "snapd", "chron"]

SUSPICIOUS_AS_OF = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
LONG_RUNNING_SECONDS = 86400


def process_rows(spark: SparkSession, root: str) -> DataFrame:
    return payloads(spark, root, "host_processes", PROCESS_DDL).select("msg_offset", "v.*")


def keeps_process(cmdline: Column) -> Column:
    """Cleansing filter: a non-empty command line that is not the collector's own."""
    return cmdline.isNotNull() & (cmdline != "") & ~cmdline.contains(COLLECTOR_MARK)


def typed_process(df: DataFrame) -> DataFrame:
    c = F.col("columns")
    return df.select(
        "msg_offset", F.col("name").alias("osquery_name"), "hostIdentifier", "calendarTime",
        "unixTime", "epoch", "counter", "numerics", "action",
        *[c[f].alias(f) for f in PROCESS_TEXT],
        *[c[f].try_cast("int").alias(f) for f in PROCESS_INT],
        *[c[f].try_cast("bigint").alias(f) for f in PROCESS_BIGINT],
        *[c[f].try_cast("int").alias(f) for f in PROCESS_IDS])


def process_cleanse(spark: SparkSession, root: str) -> DataFrame:
    """Process-monitor rows without empty or collector-own command lines, fields typed."""
    rows = process_rows(spark, root).filter(keeps_process(F.col("columns.cmdline")))
    return typed_process(rows).drop("msg_offset")


def suspicion(cmdline: Column, start_time: Column, as_of: dt.datetime) -> Column:
    """``unknown_command`` when the command matches no known substring, else ``long_running``
    when the process started more than a day before ``as_of``, else null."""
    unknown = ~F.exists(F.array(*[F.lit(k) for k in KNOWN_COMMANDS]),
                        lambda k: F.instr(cmdline, k) > 0)
    long_running = (F.lit(int(as_of.timestamp())) - start_time) > LONG_RUNNING_SECONDS
    return F.when(unknown, F.lit("unknown_command")).when(long_running, F.lit("long_running"))


def suspicious_processes(spark: SparkSession, root: str,
                         as_of: dt.datetime = SUSPICIOUS_AS_OF) -> DataFrame:
    """Processes matching none of the known command substrings, or running over a day."""
    p = process_cleanse(spark, root)
    p = p.withColumn("reason", suspicion(F.col("cmdline"), F.col("start_time"), as_of))
    return p.filter(F.col("reason").isNotNull()).select(
        "hostIdentifier", "unixTime", "cmdline", "pid", "start_time", "reason")


def process_routes(spark: SparkSession, root: str, target: str | None = None,
                   as_of: dt.datetime = SUSPICIOUS_AS_OF) -> DataFrame:
    """Every process-monitor row routed to each output whose rule it meets (cleansed,
    suspicious, removed); each route is written to its own folder."""
    rows = typed_process(process_rows(spark, root))
    cleansed = keeps_process(F.col("cmdline"))
    suspicious = cleansed & suspicion(F.col("cmdline"), F.col("start_time"), as_of).isNotNull()
    removed = F.col("action") == "removed"
    routes = F.filter(F.array(F.when(cleansed, F.lit("cleansed")),
                              F.when(suspicious, F.lit("suspicious")),
                              F.when(removed, F.lit("removed"))), lambda r: r.isNotNull())
    out = rows.select("msg_offset", F.explode(routes).alias("route"), "hostIdentifier", "cmdline")
    path = target or work_path(spark, "process_routes")
    out.write.mode("append").partitionBy("route").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select(
        "msg_offset", "route", "hostIdentifier", "cmdline")


# -- Access logs ------------------------------------------------------------------------------

ACCESS_LOG_LAYOUT = ('[%{TIMESTAMP_ISO8601:time}] "%{DATA:method} %{DATA:path} %{DATA:protocol}" '
                     '%{DATA:code} %{DATA:flags} %{NUMBER:bytes_in} %{NUMBER:bytes_out} '
                     '%{NUMBER:duration} %{DATA:upstream} "%{DATA:xff}" "%{DATA:agent}" '
                     '"%{DATA:request_id}" "%{DATA:authority}" "%{DATA:upstream_host}"')

HTTP_EVENT_LAYOUT = ('[%{TIMESTAMP_ISO8601:time}] "%{DATA:method} %{DATA:path} %{DATA:proto}" '
                     '%{INT:status} %{DATA:flags} %{INT:size}')


def access_lines(spark: SparkSession, root: str) -> DataFrame:
    return topic(spark, root, "access_log").select("msg_offset", "arrived_at",
                                                   value_text("msg_value").alias("line"))


def status_codes(lines: DataFrame) -> DataFrame:
    """Status code of each access-log line (null when the line does not match the layout)."""
    f = grok_fields(F.col("line"), ACCESS_LOG_LAYOUT, ["code"])
    return lines.select("*", f["code"].alias("status_code"))


def http_events(spark: SparkSession, root: str) -> DataFrame:
    """Access-log lines as typed HTTP events; a line that does not match gives nulls."""
    lines = access_lines(spark, root)
    f = grok_fields(F.col("line"), HTTP_EVENT_LAYOUT,
                    ["time", "method", "path", "proto", "flags", "status", "size"], anchor_end=False)
    return lines.select(
        F.col("line").alias("_raw"), iso_timestamp(f["time"]).alias("_time"),
        f["method"].alias("req_method"), f["path"].alias("req_path"),
        f["proto"].alias("req_proto"), f["flags"].alias("req_flags"),
        f["status"].try_cast("int").alias("resp_status"),
        f["size"].try_cast("int").alias("resp_size"))





def status_code_totals(spark: SparkSession, root: str) -> DataFrame:
    """Batch form: count of access-log lines per response code."""
    return (status_codes(access_lines(spark, root)).groupBy("status_code")
            .agg(F.count(F.lit(1)).alias("count")))


def running_status_counts(lines: DataFrame) -> DataFrame:
    """Running count per status code of a stream of access-log lines (emit in update mode)."""
    return status_codes(lines).groupBy("status_code").agg(F.count(F.lit(1)).alias("count"))


def status_code_counts(spark: SparkSession, root: str, workdir: str | None = None,
                       slices: int = 2) -> DataFrame:
    """Live count of access-log lines per response code (null for lines that do not match),
    kept in a table keyed by status code: the running aggregate emits changed counts each
    micro-batch and they are upserted into the keyed table."""
    from tributary.streaming.change_sets import keep_table, read_table
    from tributary.streaming.replay import landed_in_order, stream_of

    base = workdir or work_path(spark, "status_code_counts")
    raw = topic(spark, root, "access_log")

    def prepare(b: DataFrame, batch_id: int) -> DataFrame:
        # a later batch carries the newer running count of a code
        return b.select("status_code", "count", F.lit(batch_id).cast("bigint").alias("_v"),
                        F.lit(False).alias("_deleted"))

    for _ in landed_in_order(raw, f"{base}/landing", "arrived_at", slices):
        lines = stream_of(spark, f"{base}/landing", raw.schema).select(
            value_text("msg_value").alias("line"))
        keep_table(running_status_counts(lines), f"{base}/table", ["status_code"], prepare, f"{base}/checkpoint",
                   seq="_v", mode="update").awaitTermination()
    return read_table(spark, f"{base}/table", ["status_code"], "_v").select("status_code", "count")


# DuckDB SQL that states the same results as the jobs above, kept as independent checks
# (files in plans/sql/, run over views named after the tables).
HTTP_EVENTS_SQL = sql_text("http_events")
PROCESS_CLEANSE_SQL = sql_text("process_cleanse")
PROCESS_ROUTES_SQL = sql_text("process_routes")
STATUS_CODE_COUNTS_SQL = sql_text("status_code_counts")
SUSPICIOUS_PROCESSES_SQL = sql_text("suspicious_processes")
