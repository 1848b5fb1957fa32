"""Helpers for reading corpus tables and building document keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.errors import InputError
from tallygate.operators.skew import source_bytes
from tallygate.sources.folders import exists

# Tables up to this size are often a single row group, which Spark cannot split across tasks.
_SMALL_TABLE_BYTES = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a data directory without enforcing a schema."""
    path = f"{data_dir}/{name}.parquet"
    if not exists(spark, path):
        raise InputError(f"The data folder {data_dir} has no table {name}.parquet.")
    return spark.read.parquet(path)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table to parallelize expensive per-row work. Large tables keep their scan partitioning."""
    if source_bytes(df) > _SMALL_TABLE_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def doc_key() -> Column:
    """Build the non-null composite key ``doc``. Rows with the same id and text are the same document.

    Keys sort by id with nulls last, with ties broken by a hash of the text.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnumbered"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    ).alias("doc")


def packed(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct alongside ``columns`` to avoid column name collisions."""
    return docs.select(F.struct("*").alias("row"), *columns)
