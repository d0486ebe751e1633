"""Files that driver and executors share: written tables, and byte ranges read through Arrow."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from tributary.session import work_path


def written(df: DataFrame, *name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint root and read it back.

    Later steps read the files, so a lost executor costs only the tasks it was running.
    """
    path = work_path(df.sparkSession, "llm", *name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder that does not exist yet under the shared checkpoint root."""
    return work_path(spark, "llm", name)


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's file system and path for a local path or URI."""
    path = re.sub(r"^file:/+", "/", path)
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def read_ranges(rows: Iterable[tuple[str, int, int]], gap: int = 64 << 10,
                span: int = 8 << 20) -> Iterator[bytes]:
    """The bytes of each (file, offset, length), in the order given.

    Neighbours in one file that lie at most ``gap`` bytes apart are fetched by one read of up to
    ``span`` bytes, so rows sorted by file and offset cost few requests.
    """
    opened, group = ("", None), []

    def fetch() -> Iterator[bytes]:
        nonlocal opened
        path, first = group[0][0], group[0][1]
        if opened[0] != path:
            if opened[1]:
                opened[1].close()
            fs, at = file_system(path)
            opened = (path, fs.open_input_file(at))
        last = max(o + n for _, o, n in group)
        data = opened[1].read_at(last - first, first)
        for _, o, n in group:
            yield data[o - first:o - first + n]

    for row in rows:
        if group:
            path, first = group[0][0], group[0][1]
            end = group[-1][1] + group[-1][2]
            if row[0] != path or not 0 <= row[1] - end <= gap or row[1] + row[2] - first > span:
                yield from fetch()
                group = []
        group.append(row)
    if group:
        yield from fetch()
    if opened[1]:
        opened[1].close()
