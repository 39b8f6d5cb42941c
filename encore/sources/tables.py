"""Read the catalog and activity tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from encore import schemas

DECLARED = {
    "artists": schemas.ARTISTS,
    "tracks": schemas.TRACKS,
    "audio_features": schemas.AUDIO_FEATURES,
    "listening_history": schemas.HISTORY,
    "play_feed": schemas.PLAY_FEED,
    "feed_payloads": schemas.FEED_PAYLOADS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema, never an inferred one."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the library's tables from a folder of ``<name>.parquet`` tables."""
    return read_parquet(spark, table_path(tables_dir, name), DECLARED[name])


def artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "artists")


def tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracks")


def audio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "audio_features")


def listening_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listening_history")


def play_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "play_feed")


def feed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_payloads")
