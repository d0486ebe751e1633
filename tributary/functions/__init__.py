"""Column expressions shared by the jobs. All are built-in Spark functions, so they stay in
whole-stage code generation; none is a Python UDF."""

from tributary.functions.expressions import (
    iso_timestamp, haversine_km, twos_complement_int, split_token, nullif_empty,
    epoch_micros, epoch_millis, epoch_seconds, http_date, query_param,
)

__all__ = [
    "iso_timestamp", "haversine_km", "twos_complement_int", "split_token", "nullif_empty",
    "epoch_micros", "epoch_millis", "epoch_seconds", "http_date", "query_param",
]
