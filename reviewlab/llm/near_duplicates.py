"""Near-duplicate documents: circulant MinHash, banding and exact Jaccard verification.

Two permutations make the whole signature: the first scatters a document's shingles over a fixed
range, the second orders that range, and each further coordinate uses the second one shifted by
one more place. Documents that agree on all rows of a band share a bucket.

Within a bucket no pairs are listed. Its members are compared with one leader, the member that
shares most buckets overall. Where that leaves a bucket in several components, a prefix-filtered
join finds the pairs across them that can still be similar. Equal shingle sets are one node from
the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.llm.components import connected_components
from reviewlab.llm.storage import stored
from reviewlab.llm.words import mix, run_hashes, text_slices, word_hashes

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
BANDS = 40
ROWS = 5
RANGE_BITS = 20


@cache
def _shifted_orders(size: int) -> np.ndarray:
    """Row i holds the places of slot i in the second permutation and in its shifts."""
    order = np.random.default_rng(11).permutation(1 << RANGE_BITS).astype(np.uint32)
    return sliding_window_view(np.concatenate([order, order[: size - 1]]), size)


def shingle_set(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct hashes of ``size`` consecutive words; the whole text if it has fewer."""
    return np.unique(run_hashes(words, min(size, len(words)))) if len(words) else words


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that equal sets share."""
    sums = [np.add.reduce(mix(shingles ^ np.uint64(salt))) for salt in (0x5BD1E995, 0x1B873593)]
    return np.array(sums, dtype=np.uint64).tobytes()


def band_keys(shingles: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key for each band of the signature."""
    slots = (mix(shingles) >> np.uint64(64 - RANGE_BITS)).astype(np.int64)
    orders = _shifted_orders(bands * rows)
    signature = np.min([orders[slots[i : i + 2048]].min(axis=0) for i in range(0, len(slots), 2048)], axis=0)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for row in signature.reshape(bands, rows).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def _each_set(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_slices(texts):
        hashes, words = word_hashes(data, offsets)
        for a, b in zip(words, words[1:]):
            yield shingle_set(hashes[a:b])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, bands = [], [], []
        for shingles in _each_set(batch.column(1)):
            sizes.append(len(shingles))
            nodes.append(set_key(shingles) if len(shingles) else None)
            bands.append(band_keys(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "node", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [s for s in _each_set(batch.column(0)) if len(s)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(map(set_key, found), pa.binary()), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
            ["node", "shingles"])


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough. The pairs are written first:
    while they are few, they are sent to the sets instead of the sets being shuffled."""
    shared, pairs = F.size(F.array_intersect("x", "y")), stored(pairs)
    return (pairs.join(sets.toDF("a", "x"), "a").join(pairs.join(sets.toDF("b", "y"), "b"), ["a", "b"])
            .filter(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b"))


def _across_components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of ``members`` in different components that can be similar enough.

    With shingles ordered by rarity, similar sets share one of their first few; how many count
    follows from the set's size and the ``shortest`` partner. The places of the shared shingle must
    then leave room for the overlap that both sizes demand. No pair that qualifies is lost.
    """
    def overlap(size: Column, other: Column) -> Column:
        return F.ceil(F.lit(percent) * (size + other) / F.lit(100 + percent))

    nodes = stored(members.groupBy("node").agg(F.first("component").alias("component"), F.first("size").alias("size"), F.greatest(
        F.min("shortest"), F.ceil(F.first("size") * percent / 100)).alias("shortest")))
    tokens = nodes.join(sets, "node").select(*nodes.columns, F.explode("shingles").alias("shingle"))
    shared = tokens.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    ordered = tokens.join(shared, "shingle").groupBy(*nodes.columns).agg(
        F.array_sort(F.collect_set(F.struct("n", "shingle"))).alias("order"))
    # Shingles that no other member has are the rarest; they match nothing but take up places.
    places = F.size("order") - overlap(F.col("size"), F.col("shortest")) + 1
    prefixes = stored(ordered.select("node", "component", "size", F.size("order").alias("n"), F.posexplode(
        F.slice("order", 1, F.greatest(places, F.lit(0)).cast("int"))).alias("at", "token")).select(
        F.col("token.shingle").alias("shingle"), "node", "component", "size", (F.col("n") - F.col("at")).alias("room")))

    largest = prefixes.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle").agg(
        F.max_by("component", "n").alias("largest"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    smaller = prefixes.join(largest, "shingle").filter("component != largest").drop("largest")
    pairs = smaller.alias("x").join(prefixes.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (
        F.col("x.component") != F.col("y.component")) & (
        F.least("x.room", "y.room") >= overlap(F.col("x.size"), F.col("y.size"))))
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Documents are linked when their sets of five-word shingles have a Jaccard similarity of at
    least ``percent`` %; ``component_id`` is the smallest doc_id that links lead to. Documents
    without words are linked with nothing, and neither are texts under a null doc_id. Banding
    misses a pair that is just similar enough with a chance of about 2 in 100,000.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    signed = stored(texts.mapInArrow(_signed, f"doc_id {id_type}, n_shingles long, node binary, bands array<long>"))

    classes = signed.filter("node is not null and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    # Few documents share a bucket, so only ids travel here; the rest is looked up for those few.
    crowded = stored(classes.select("doc_id", F.explode("bands").alias("bucket")).withColumn(
        "mates", F.count(F.lit(1)).over(Window.partitionBy("bucket"))).filter("mates > 1"))
    candidates = stored(crowded.select("doc_id").distinct())
    named = stored(signed.join(candidates, "doc_id").filter("node is not null").select("doc_id", "node", F.col("n_shingles").alias("size")).distinct())
    sets = stored(texts.join(candidates, "doc_id").select("text")
                  .mapInArrow(_sets, "node binary, shingles array<long>"))
    members = stored(crowded.join(named, "doc_id"))

    central = members.groupBy("node").agg(F.sum("mates").alias("weight"))
    leaders = members.join(central, "node").groupBy("bucket").agg(
        F.max(F.struct("weight", "node", "size")).alias("leader")).select(
        "bucket", F.col("leader.node").alias("leader"), F.col("leader.size").alias("leader_size"))
    led = members.join(leaders, "bucket")
    alike = F.lit(100) * F.least("size", "leader_size") >= F.lit(percent) * F.greatest("size", "leader_size")
    links = stored(_similar(led.filter((F.col("node") != F.col("leader")) & alike).select(
        F.col("leader").alias("a"), F.col("node").alias("b")).distinct(), sets, percent))
    labels = connected_components(links)

    labelled = led.join(labels, "node", "left").select(
        "bucket", "node", "size", "leader", F.coalesce("component", "node").alias("component"))
    split = labelled.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"),
        F.min("size").alias("shortest")).filter("low != high and n > 2").select("bucket", "shortest")
    open_members = labelled.join(split, "bucket").filter("node != leader")
    more = _similar(_across_components(open_members, sets, percent), sets, percent)
    labels = connected_components(links.union(more))

    found = signed.select("doc_id", "n_shingles", "node").join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component"))
    smallest = found.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
