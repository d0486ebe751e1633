"""Readers for the message log, the change log, landed objects and lookup tables."""

from tributary.sources.tables import read_table
from tributary.sources.log import (
    topic_messages, key_text, value_text, parse_json, json_ok,
)
from tributary.sources.landed import latest_objects, distinct_notifications

__all__ = [
    "read_table", "topic_messages", "key_text", "value_text", "parse_json", "json_ok",
    "latest_objects", "distinct_notifications",
]
