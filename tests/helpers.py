"""Comparison helpers: order-insensitive row sets with rounded floats."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math


def norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of(spark_rows):
    return sorted((tuple(norm(x) for x in r) for r in spark_rows), key=repr)


def json_norm(text):
    return None if text is None else json.dumps(json.loads(text), sort_keys=True)
