"""A stored table with one row per key that is updated in place.

Rows are dealt into buckets by a hash of the key. A version is a small write-once file that names the
folder of every bucket: an update writes only the buckets it touches and then publishes the next version,
so readers always see a whole table and a stopped update leaves no trace in it. Folders of older versions
stay, for readers that still use them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlab.session import publish_text, read_text

_BUCKET = "_bucket"


@dataclass(frozen=True)
class KeyedTable:
    """The table in the folder ``path``; ``state`` is the content of its newest version."""

    spark: SparkSession
    path: str
    version: int
    state: dict

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable | None:
        """The newest version, or None if there is no table."""
        version, state = 0, None
        while text := read_text(spark, f"{path}/versions/{version + 1}.json"):
            version, state = version + 1, json.loads(text)
        return cls(spark, path, version, state) if state else None

    @classmethod
    def create(cls, rows: DataFrame, key: str, path: str, buckets: int = 64) -> KeyedTable:
        """A new table of ``rows``, which hold no key twice."""
        empty = cls(rows.sparkSession, path, 0, {"key": key, "buckets": buckets, "schema": rows.schema.json(), "folders": {}})
        return empty._with(rows)

    def _place(self) -> Column:
        return F.pmod(F.xxhash64(self.state["key"]), F.lit(self.state["buckets"])).cast("int")

    def _with(self, rows: DataFrame) -> KeyedTable:
        """Publishes the next version, in which ``rows`` replace the buckets they belong to."""
        folder = f"{self.path}/rows/{uuid.uuid4().hex}"
        rows.withColumn(_BUCKET, self._place()).repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(folder)
        written = self.spark.read.parquet(folder).select(_BUCKET).distinct().collect()
        folders = self.state["folders"] | {str(r[0]): f"{folder}/{_BUCKET}={r[0]}" for r in written}
        following = KeyedTable(self.spark, self.path, self.version + 1, self.state | {"folders": folders})
        if not publish_text(self.spark, f"{self.path}/versions/{following.version}.json", json.dumps(following.state)):
            raise RuntimeError(f"{self.path} was changed by another job; open it again and repeat the update")
        return following

    def read(self, buckets: set[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        schema = StructType.fromJson(json.loads(self.state["schema"]))
        folders = [f for b, f in self.state["folders"].items() if buckets is None or int(b) in buckets]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def upsert(self, rows: DataFrame) -> KeyedTable:
        """``rows``, which hold no key twice, replace the rows with their keys or are added."""
        key = self.state["key"]
        touched = {r[0] for r in rows.select(self._place()).distinct().collect()}
        if not touched:
            return self
        others = self.read(touched)
        others = others.join(rows.select(F.col(key).alias("_new")).distinct(), F.col(key).eqNullSafe(F.col("_new")), "left_anti")
        return self._with(others.unionByName(rows.select(others.columns)))
