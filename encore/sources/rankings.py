"""The stored ranking: immutable versions under one root folder.

A run writes a complete new version and never touches the one readers are
using; readers take the newest version whose write has committed. Replacing
the ranking is therefore atomic for readers, and a run never overwrites data
it is reading. Old versions stay until the owner of the folder prunes them.

A version may have a basis, a table beside it that tells what it was made from.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from encore.sources.storage import is_committed, list_children

VERSION_PREFIX = "version="


def new_version() -> str:
    """The name of a version newer than all before it."""
    return f"{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_ranking(ranking: DataFrame, root: str, version: str | None = None) -> str:
    """Write ``ranking`` as the newest version under ``root``; return its path."""
    path = os.path.join(root, version or new_version())
    ranking.write.mode("errorifexists").parquet(path)
    return path


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version under ``root``, or None."""
    versions = sorted(n for n in list_children(spark, root) if n.startswith(VERSION_PREFIX))
    for name in reversed(versions):
        path = os.path.join(root, name)
        if is_committed(spark, path):
            return path
    return None


def read_ranking(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest committed version, or no rows with ``schema`` if none."""
    path = latest_version(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _basis(root: str, version: str) -> str:
    return os.path.join(root, f"basis-of-{version}")


def write_basis(spark: SparkSession, basis: DataFrame, root: str, version: str, schema: str) -> DataFrame:
    """Write the basis of a version that is yet to be written; return the stored rows."""
    basis.write.mode("errorifexists").parquet(_basis(root, version))
    return spark.read.schema(schema).parquet(_basis(root, version))


def read_basis(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The basis of the newest committed version, or no rows if it has none."""
    newest = latest_version(spark, root)
    path = newest and _basis(root, os.path.basename(newest))
    if not path or not is_committed(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
