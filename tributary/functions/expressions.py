"""Scalar column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Haversine in the form the scenarios use: Earth's diameter in km and degree factors
# pi/180 and pi/360, kept as written so results agree digit for digit.
EARTH_DIAMETER_KM = 12742.0
DEG_TO_RAD = 0.01745
HALF_DEG_TO_RAD = 0.008725


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def iso_timestamp(text) -> Column:
    """ISO-8601 text (``T`` or space, optional fraction of any width, ``Z`` or offset) to a
    UTC timestamp; unparseable text gives null. Upper-casing accepts ``t``/``z`` spellings."""
    return F.try_to_timestamp(F.upper(_c(text)))


def http_date(text) -> Column:
    """``Mon, 02 Mar 2026 10:00:00 GMT`` to a timestamp. The day name carries no information
    and Spark's parser has no day-of-week field, so the first five characters are dropped."""
    return F.try_to_timestamp(F.substring(_c(text), 6, 64), F.lit("dd MMM yyyy HH:mm:ss z"))


def epoch_micros(x) -> Column:
    return F.timestamp_micros(_c(x).cast("bigint"))


def epoch_millis(x) -> Column:
    return F.timestamp_millis(_c(x).cast("bigint"))


def epoch_seconds(x) -> Column:
    return F.timestamp_seconds(_c(x).cast("bigint"))


def haversine_km(lat_a, lon_a, lat_b, lon_b) -> Column:
    """Great-circle distance in km; null when any coordinate is null."""
    la, lo, lb, lob = _c(lat_a), _c(lon_a), _c(lat_b), _c(lon_b)
    inner = (F.pow(F.sin((la - lb) * HALF_DEG_TO_RAD), 2)
             + F.cos(lb * DEG_TO_RAD) * F.cos(la * DEG_TO_RAD)
             * F.pow(F.sin((lo - lob) * HALF_DEG_TO_RAD), 2))
    return F.lit(EARTH_DIAMETER_KM) * F.asin(F.sqrt(inner))


def nullif_empty(x) -> Column:
    """XML and CSV-like sources write unset values as empty text."""
    c = _c(x)
    return F.when(c == "", F.lit(None)).otherwise(c)


def split_token(x, sep: str, index: int) -> Column:
    """Zero-based token of ``x`` split at a literal separator; null when out of range."""
    import re
    return F.get(F.split(_c(x), re.escape(sep)), index)


def query_param(url, name: str) -> Column:
    """A URL query parameter as written (no percent-decoding); null when absent or the URL is bad."""
    return F.try_parse_url(_c(url), F.lit("QUERY"), F.lit(name))


def _unsigned_hex(hx: Column) -> Column:
    """Exact value of up to 30 hex digits as decimal(38,0): the last 14 digits and the rest are
    each read with ``conv`` (64-bit) and recombined in decimal arithmetic."""
    n = F.length(hx)
    low = F.conv(F.substring(hx, -14, 14), 16, 10).cast("decimal(38,0)")
    high = F.conv(F.substring(hx, 1, n - F.least(n, F.lit(14))), 16, 10).cast("decimal(38,0)")
    scale = F.lit(72057594037927936).cast("decimal(38,0)")  # 16^14
    return F.when(n <= 14, F.conv(hx, 16, 10).cast("decimal(38,0)")).otherwise(
        (high * scale + low).cast("decimal(38,0)"))


def twos_complement_int(b64) -> Column:
    """Base64 big-endian two's-complement bytes to a signed integer, as decimal(38,0).

    Built from Spark functions only. A non-negative value is its bytes read as an unsigned
    number; a negative one (top bit set) is minus (bitwise complement + 1), where the complement
    is taken digit by digit on the hex text. Leading bytes that only repeat the sign are dropped;
    values of up to 15 other bytes are exact. Larger ones, empty and missing input give null.
    """
    raw = F.unbase64(_c(b64))
    hx = F.regexp_replace(F.hex(raw), "^(?:(?:00)+(?=[0-7])|(?:FF)+(?=[89A-F]))", "")
    complement = F.translate(hx, "0123456789ABCDEF", "FEDCBA9876543210")
    top_bit = F.conv(F.substring(hx, 1, 1), 16, 10).cast("int") >= 8
    # 0 - x rather than unary minus: Spark's decimal negation rounds to 34 significant digits
    negative = (F.lit(0).cast("decimal(38,0)") - (_unsigned_hex(complement) + F.lit(1))).cast("decimal(38,0)")
    return (F.when(raw.isNull() | (F.length(raw) == 0) | (F.length(hx) > 30),
                   F.lit(None).cast("decimal(38,0)"))
            .when(top_bit, negative)
            .otherwise(_unsigned_hex(hx)))
