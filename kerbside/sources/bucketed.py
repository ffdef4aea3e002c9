"""Parquet tables bucketed by a join key, so that joins on it avoid a shuffle.

Spark reads bucketing metadata only from its catalog. This module stores it alongside the data and
creates a temporary catalog entry to write or open the table, so any session can read the directory.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.literals import quote_identifier
from kerbside.sources.paths import qualify_path
from kerbside.sources.tables import create_summary_table

_LAYOUT_SCHEMA = "key string, buckets int, schema string"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, which preserves its files."""
    table_name = f"kerbside_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_in_place(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``df`` to a new directory without a shuffle: one file per non-empty bucket per task."""
    spark = df.sparkSession
    layout_df = create_summary_table(
        spark, [(key, buckets, df.schema.toNullable().toDDL())], _LAYOUT_SCHEMA
    )
    layout_df.write.parquet(f"{path}/layout")
    writer = df.write.bucketBy(buckets, key).sortBy(key)
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=qualify_path(spark, f"{path}/rows")
        )


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Deduplicate ``df`` and write it to a new directory, with one shuffle and a file per bucket."""
    write_in_place(df.repartition(buckets, key).distinct(), path, key, buckets)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by this module, exposing its bucketing to the query planner."""
    key, buckets, schema = spark.read.parquet(f"{path}/layout").first()
    location = (
        qualify_path(spark, f"{path}/rows").replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(f"""CREATE TABLE {table_name} ({schema}) USING parquet
            CLUSTERED BY ({quote_identifier(key)}) SORTED BY ({quote_identifier(key)}) INTO {buckets:d} BUCKETS
            LOCATION '{location}'""")
        return spark.table(table_name)
