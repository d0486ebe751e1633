"""Table loading by name from a folder of Parquet files."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``.

    Parquet keeps predicate pushdown (``topic = ...``) and column pruning, so a job that
    needs one topic and two columns of the log reads only those row groups and columns.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def lake_table(spark: SparkSession, name: str, root: str, ddl: str, folder: str) -> str:
    """The folder of the lake table that keeps ``name`` of the log in ``root``.

    The table is created below ``folder`` if the catalog has none; later runs go on with the one that
    is there, wherever it lies. Each log has a table of its own, ``<name>_<CRC-32 of root>``.
    """
    table = f"{name}_{zlib.crc32(root.rstrip('/').encode()):08x}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION '{folder}/table'")
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
    return about.where("col_name = 'Location'").first()["data_type"].removesuffix("/table")
