"""The corpus operators applied to the tables of a data folder, one report per document or page.

Long outputs (texts, token ids) are given as counts and SHA-256 digests, so that runs can be
compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm import compression, decontaminate, language, line_runs, near_duplicates, pages, pieces, repeated_spans, secret_scan, toxicity
from reviewlab.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"


def held_out() -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def compression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept.

    Documents of under 20 words or with over 30 % of their words in repeated windows fail
    outright; the others must compress within the limits of their length.
    """
    found = compression.compression_bands(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("in_bands")).alias("kept"), "whole_ratio", "n_chunks", "n_bad_chunks")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which ones.

    A document is contaminated from a twentieth of its words on.
    """
    found = decontaminate.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        digest(F.array_join("item_ids", ",")).alias("items_sha256"), decontaminate.is_contaminated().alias("contaminated"))


def line_runs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that repeat earlier ones."""
    found = line_runs.remove_repeated_runs(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("n_removed_lines").cast("long").alias("n_removed_lines"), "text")


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts and a digest of the known shapes, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))

    def written(spans: Column) -> Column:
        kinds = F.array(*map(F.lit, secret_scan.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{secret_scan.KINDS[kind]}")

    known = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", count(0), count(1), count(2), digest(written(known)).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model that saw no held-out document."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out() & F.col("toxic").isNotNull())
    # As many labels as the model takes: a bounded table that finds its texts by broadcast.
    chosen = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(toxicity.SAMPLE_ROWS)
    model = toxicity.fit_toxicity(docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id"))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxic_score").alias("score"),
                         (F.col("toxic_score") >= toxicity.CUT_OFF).cast("int").alias("predicted"))


def near_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document; the one with the smallest id is kept."""
    found = near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def repeated_spans_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur more than once."""
    found = repeated_spans.remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, from a model that saw no held-out document."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(~held_out()))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def pieces_report(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document encoded to piece ids and decoded again.

    ``model_file`` is a SentencePiece model; by default the one in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    vocabulary = pieces.load_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    tokens = pieces.encode_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    decoded = pieces.decode_pieces(tokens.drop("text"), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
                          digest(F.col("decoded")).alias("decoded_sha256"))


def pages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = pages.extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
