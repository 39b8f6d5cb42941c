"""The listening history table: a Parquet folder partitioned by ``play_date``.

Readers always apply the declared schema. Writers only append whole
partitions' worth of new rows or replace named partitions; nothing here
deletes a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore import schemas
from encore.sources.storage import path_exists

COMPRESSION = "zstd"  # over a quarter less disk than Spark's default


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history at ``path`` with its declared schema."""
    return spark.read.schema(schemas.HISTORY).parquet(path)


def init_history(spark: SparkSession, path: str) -> DataFrame:
    """Create an empty, partitioned history at ``path`` unless something is
    already there; an existing table and its rows are left untouched."""
    if not path_exists(spark, path):
        empty = spark.createDataFrame([], schemas.HISTORY)
        empty.write.mode("errorifexists").partitionBy("play_date").parquet(path)
    return read_history(spark, path)


def append_history(rows: DataFrame, path: str) -> None:
    """Append history-shaped rows, one folder per play date. Rows are first
    rebalanced by date, so a date gets few files, and a large one several."""
    rows.select(*schemas.HISTORY_COLUMNS).hint("rebalance", "play_date").write.mode("append").partitionBy("play_date").parquet(path, compression=COMPRESSION)


def replace_partitions(rows: DataFrame, path: str) -> None:
    """Replace exactly the play-date partitions present in ``rows``."""
    (
        rows.select(*schemas.HISTORY_COLUMNS).hint("rebalance", "play_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("play_date").parquet(path, compression=COMPRESSION)
    )
