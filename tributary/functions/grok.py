"""Named log patterns: a layout such as ``[%{TIMESTAMP_ISO8601:time}] %{INT:status}`` becomes one
Java regular expression with a capture group per named field, evaluated with built-in
``regexp_extract`` (no Python per row). Literal text in the layout matches itself; ``DATA`` is the
shortest text up to the next literal."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern definitions in the common grok vocabulary.
PATTERNS = {
    "INT": r"[+-]?\d+",
    "NUMBER": r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)",
    "DATA": r".*?",
    "GREEDYDATA": r".*",
    "WORD": r"\w+",
    "NOTSPACE": r"\S+",
    "TIMESTAMP_ISO8601": (r"\d{4}-\d{2}-\d{2}[T ]\d{2}:?\d{2}(?::?\d{2}(?:[.,]\d+)?)?"
                          r"(?:Z|[+-]\d{2}:?\d{2})?"),
}

_TOKEN = re.compile(r"%\{(\w+)(?::(\w+))?\}")


def compile_layout(layout: str) -> tuple[str, list[str]]:
    """Layout to (regex, field names in group order)."""
    out, names, pos = [], [], 0
    for m in _TOKEN.finditer(layout):
        out.append(re.escape(layout[pos:m.start()]))
        pat = PATTERNS[m.group(1)]
        if m.group(2):
            out.append(f"({pat})")
            names.append(m.group(2))
        else:
            out.append(f"(?:{pat})")
        pos = m.end()
    out.append(re.escape(layout[pos:]))
    return "".join(out), names


def grok_fields(line: Column, layout: str, fields: Sequence[str],
                anchor_end: bool = False) -> Column:
    """A struct of the requested fields; all null when the line does not match the layout.
    The match is anchored at the start; text after the layout is allowed unless
    ``anchor_end``."""
    regex, names = compile_layout(layout)
    regex = "^" + regex + ("$" if anchor_end else "")
    matched = line.rlike(regex)
    return F.struct(*[F.when(matched, F.regexp_extract(line, regex, names.index(f) + 1)).alias(f)
                      for f in fields])
