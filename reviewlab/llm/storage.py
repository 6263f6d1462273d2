"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlab.session import new_output_dir


def stored(df: DataFrame) -> DataFrame:
    """Computes ``df`` once, as Parquet below ``spark.checkpoint.dir``, and reads it from there.

    Later steps then survive lost executors without repeating the work, and the optimizer knows
    the table's real size.
    """
    path = new_output_dir(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


ROW_KEY = ["_key", "_check"]


def row_key() -> list[Column]:
    """Two hashes of ``doc_id`` and ``text`` that join a row with its results, even under null or
    repeated ids. Rows with the same id and text share the key."""
    return [F.xxhash64("doc_id", "text").alias("_key"), F.hash("text", "doc_id").alias("_check")]


def with_row_key(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the row key."""
    return docs.select("doc_id", "text", *row_key())
