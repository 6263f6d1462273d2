"""Streaming versions of ingest and the running summaries.

Sinks write through ``foreachBatch`` into folders named by batch id and publish a write-once
marker per batch. A batch replayed after a restart finds its marker and is skipped, and a
batch that stopped half way left no marker, so its unmarked folder is ignored and the batch is
redone in a fresh folder: every batch lands exactly once. Together with the query checkpoint
(source offsets) this gives exactly-once output across restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlab.functions.columns import TWEET_DATE_FORMAT, parse_date
from reviewlab.operators.evaluate import training_history
from reviewlab.session import path_exists, publish_text, read_text
from reviewlab.sources import review_lines


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet stream over a folder of files (or a single file)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        path = path[:-1] + f"[{path[-1]}]"
    return reader.parquet(path)


class BatchLog:
    """Per-batch output folders under ``root`` with write-once markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def marker(self, batch_id: int) -> str:
        return f"{self.root}/_batches/{batch_id:012d}.done"

    def done(self, batch_id: int) -> bool:
        return path_exists(self.spark, self.marker(batch_id))

    def commit(self, batch_id: int, write) -> None:
        """Run ``write(folder)`` for a batch not committed before, then publish its marker."""
        if self.done(batch_id):
            return
        folder = f"{self.root}/batch={batch_id:012d}-{uuid.uuid4().hex}"
        write(folder)
        publish_text(self.spark, self.marker(batch_id), folder)

    def _markers(self) -> list[str]:
        fs_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_batches")
        fs = fs_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(fs_path):
            return []
        return sorted(s.getPath().toString() for s in fs.listStatus(fs_path) if s.getPath().getName().endswith(".done"))

    def folders(self) -> list[str]:
        return [read_text(self.spark, n).strip() for n in self._markers()]

    def latest(self) -> str | None:
        markers = self._markers()
        return read_text(self.spark, markers[-1]).strip() if markers else None


def _run(query, checkpoint: str, sink) -> None:
    q = query.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ------------------------------------------------------------------ ingest

def ingest_stream(lines: DataFrame, output_dir: str) -> None:
    """Drain a stream of (line_no, line): accepted records appended under
    ``output_dir/accepted``, rejects (line_no, reason, line) under ``output_dir/rejected``."""
    spark = lines.sparkSession
    accepted, rejected = BatchLog(spark, f"{output_dir}/accepted"), BatchLog(spark, f"{output_dir}/rejected")

    def sink(batch: DataFrame, batch_id: int) -> None:
        if accepted.done(batch_id) and rejected.done(batch_id):
            return
        parsed = review_lines.parse_review_lines(batch)
        tmp = f"{output_dir}/_parsed/batch={batch_id:012d}-{uuid.uuid4().hex}"
        parsed.write.parquet(tmp)
        again = spark.read.parquet(tmp)
        accepted.commit(batch_id, lambda f: review_lines.accepted_records(again).write.parquet(f))
        rejected.commit(batch_id, lambda f: review_lines.rejected_lines(again).write.parquet(f))

    _run(lines, f"{output_dir}/_checkpoint", sink)


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    folders = BatchLog(spark, root).folders()
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


# ------------------------------------------------------------------ running item stats

STATE_DDL = "reviewHash string, seq bigint, itemID string, rating double"
STATS_DDL = "itemID string, n_ratings bigint, rating_sum double"


def item_stats_stream(reviews: DataFrame, output_dir: str, placeholder: str = "R0") -> None:
    """Keep per-item rating counts and sums current as review records stream in.

    A record whose reviewHash was seen before replaces the earlier one when its seq is larger:
    the old item loses one rating and the old rating, the new item gains them. After every
    batch the latest-record state and the item table are written as a new version, published
    together, so a batch redone after a stop always starts from the version before it.
    """
    spark = reviews.sparkSession
    versions = BatchLog(spark, f"{output_dir}/versions")

    def sink(batch: DataFrame, batch_id: int) -> None:
        if versions.done(batch_id):
            return
        before = versions.latest()
        state = spark.read.schema(STATE_DDL).parquet(f"{before}/state") if before else spark.createDataFrame([], STATE_DDL)
        stats = spark.read.schema(STATS_DDL).parquet(f"{before}/stats") if before else spark.createDataFrame([], STATS_DDL)
        incoming = batch.filter(~F.col("reviewHash").eqNullSafe(placeholder)).groupBy("reviewHash").agg(
            F.max_by(F.struct("seq", "itemID", "rating"), "seq").alias("r")).select("reviewHash", "r.*")
        old = state.alias("o").join(incoming.alias("n"), "reviewHash").filter(F.col("n.seq") > F.col("o.seq"))
        replaced = old.select("reviewHash", F.col("o.itemID").alias("itemID"), F.col("o.rating").alias("rating"))
        winners = incoming.join(state.select("reviewHash", F.col("seq").alias("_old_seq")), "reviewHash", "left").filter(
            F.col("_old_seq").isNull() | (F.col("seq") > F.col("_old_seq"))).drop("_old_seq")
        deltas = winners.select("itemID", F.lit(1).alias("d_n"), F.col("rating").alias("d_sum")).unionByName(
            replaced.select("itemID", F.lit(-1).alias("d_n"), (-F.col("rating")).alias("d_sum")))
        per_item = deltas.groupBy("itemID").agg(F.sum("d_n").alias("d_n"), F.sum("d_sum").alias("d_sum"))
        merged = stats.join(per_item, "itemID", "full").select(
            "itemID", (F.coalesce("n_ratings", F.lit(0)) + F.coalesce("d_n", F.lit(0))).cast("long").alias("n_ratings"),
            (F.coalesce("rating_sum", F.lit(0.0)) + F.coalesce("d_sum", F.lit(0.0))).alias("rating_sum"))
        new_state = state.join(winners.select("reviewHash"), "reviewHash", "left_anti").unionByName(winners)

        def write(folder: str) -> None:
            new_state.write.parquet(f"{folder}/state")
            merged.filter(F.col("n_ratings") > 0).write.parquet(f"{folder}/stats")

        versions.commit(batch_id, write)

    _run(reviews.select("seq", "reviewHash", "itemID", "rating"), f"{output_dir}/_checkpoint", sink)


def current_item_stats(spark: SparkSession, output_dir: str) -> DataFrame:
    latest = BatchLog(spark, f"{output_dir}/versions").latest()
    stats = spark.read.schema(STATS_DDL).parquet(f"{latest}/stats") if latest else spark.createDataFrame([], STATS_DDL)
    return stats.select("itemID", "n_ratings", (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating"))


# ------------------------------------------------------------------ aggregations with full state

def _complete_mode(aggregated: DataFrame, output_dir: str) -> None:
    """Run a streaming aggregation in complete mode; each batch writes the whole current
    result as a new version. The state (one row per group) is kept by Spark's state store."""
    spark = aggregated.sparkSession
    log = BatchLog(spark, f"{output_dir}/result")
    q = (aggregated.writeStream.outputMode("complete")
         .foreachBatch(lambda df, b: log.commit(b, lambda f: df.write.parquet(f)))
         .option("checkpointLocation", f"{output_dir}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def latest_result(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    latest = BatchLog(spark, f"{output_dir}/result").latest()
    return spark.read.parquet(latest) if latest else spark.createDataFrame([], schema)


def daily_sentiment_stream(tweets: DataFrame, output_dir: str) -> None:
    """Tweets per (day, sentiment label as stored). No watermark: late tweets are never
    dropped, and the state holds one row per (day, label)."""
    counts = tweets.groupBy(parse_date("TweetAt", TWEET_DATE_FORMAT).alias("day"), "Sentiment").agg(
        F.count(F.lit(1)).alias("n"))
    _complete_mode(counts, output_dir)


def training_history_stream(losses: DataFrame, output_dir: str) -> None:
    """The per-epoch loss summary kept current over a loss-log stream; every aggregate is
    order-independent, so out-of-order rows give the batch result."""
    _complete_mode(training_history(losses), output_dir)
