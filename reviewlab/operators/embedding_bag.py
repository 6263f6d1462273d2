"""Two-class text classifier: the mean of learned token embeddings, followed by a linear layer.

Embeddings and layer are trained in cells (see ``cells``), so neither the embedding table nor the
training texts pass through the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.functions.columns import dot
from reviewlab.operators.cells import ROWS_PER_CELL, improved, parameter_matrix, solved_table, starting_parameters, uses_of
from reviewlab.session import cut_lineage

TOKEN, LAYER = "token", "layer"


@dataclass(frozen=True)
class EmbeddingBag:
    """``parameters`` holds the embedding of every token id (``field`` 'token') and the linear layer as
    one more row."""

    unknown_id: int
    parameters: DataFrame

    def transform(self, rows: DataFrame, key: str, ids: str = "ids", name: str = "p1") -> DataFrame:
        """Adds the probability of class 1 to ``rows``, which ``key`` identifies. Ids without an embedding
        count as the unknown id; a text without ids is judged by the layer's bias alone."""
        layer = self.parameters.filter(F.col("field") == LAYER).select(F.col("factors").alias("weights"), F.col("bias").alias("_bias"))
        # The layer is linear: its value for a mean of embeddings is the mean of its values for them.
        tokens = self.parameters.filter(F.col("field") == TOKEN).join(F.broadcast(layer.drop("_bias"))).select(
            F.col("value").cast("int").alias("_id"), dot("factors", "weights").alias("_value"))
        unknown = tokens.filter(F.col("_id") == self.unknown_id).select(F.col("_value").alias("_unknown"))
        found = rows.select(key, F.explode(ids).alias("_id")).join(tokens, "_id", "left").join(F.broadcast(unknown), how="left")
        means = found.groupBy(key).agg(F.avg(F.coalesce("_value", "_unknown", F.lit(0.0))).alias("_mean"))
        logit = F.coalesce("_mean", F.lit(0.0)) + F.col("_bias")
        return rows.join(means, key, "left").join(F.broadcast(layer.drop("weights"))).withColumn(name, 1 / (1 + F.exp(-logit))).drop("_mean", "_bias")


def _fit_cell(width: int, passes: int, rate: float, decay: float, batch: int):
    """Adaptive gradient steps over the texts of one cell, in small batches."""
    def run(rows: pa.Table, parameters: pa.Table) -> pa.Table:
        rows, parameters = rows.sort_by("_row"), parameters.combine_chunks()
        values = parameter_matrix(parameters, width)
        layer = int(np.flatnonzero(parameters.column("field").to_numpy() == LAYER)[0])
        lists = rows.combine_chunks().column("_ids").chunk(0)
        of_token = pa.array(np.where(np.arange(len(values)) == layer, None, parameters.column("value").to_numpy()), pa.string())
        at = pc.index_in(lists.flatten(), value_set=of_token).to_numpy(zero_copy_only=False)
        sizes, label = pc.list_value_length(lists).to_numpy(zero_copy_only=False), rows.column("_label").to_numpy()
        ends = np.cumsum(sizes)
        squares = np.full_like(values, 1e-8)
        for _ in range(passes):
            for first in range(0, len(label), batch):
                last = min(first + batch, len(label))
                tokens = at[ends[first] - sizes[first] : ends[last - 1]]
                text = np.repeat(np.arange(last - first), sizes[first:last])
                weight = 1 / np.maximum(sizes[first:last], 1)
                embedded = values[tokens, 1:] * weight[text][:, None]
                mean = np.zeros((last - first, width))
                np.add.at(mean, text, embedded)
                error = 1 / (1 + np.exp(-(mean @ values[layer, 1:] + values[layer, 0]))) - label[first:last]
                pull = np.bincount(tokens, (error * weight)[text], minlength=len(values))
                step = np.outer(pull, np.r_[0.0, values[layer, 1:]]) / (last - first)
                step[layer] = np.r_[error.sum(), error @ mean] / (last - first)
                touched = np.append(np.unique(tokens), layer)
                step = step[touched] + decay * values[touched]
                squares[touched] += step * step
                values[touched] -= rate * step / np.sqrt(squares[touched])
        uses = np.bincount(at, minlength=len(values))
        uses[layer] = len(label)
        return solved_table(parameters, values, uses)

    return run


def fit_embedding_bag(texts: DataFrame, ids: str = "ids", label: str = "label", width: int = 64, unknown_id: int = 1, epochs: int = 2,
                      passes: int = 4, rate: float = 0.05, decay: float = 1e-4, seed: int = 1, rows_per_cell: int = ROWS_PER_CELL) -> EmbeddingBag:
    """Learns from token id arrays and labels of 0 or 1.

    The unknown id learns from rare words: half of the tokens that occur once are read as unknown.
    """
    rows = texts.select(F.col(label).cast("double").alias("_label"), F.coalesce(ids, F.array().cast("array<int>")).alias("_ids")).filter("_label is not null")
    n = rows.count()
    cells = max(math.ceil(n / rows_per_cell), 1)
    rare = rows.select(F.explode("_ids").alias("id")).groupBy("id").count().filter("count = 1").filter(F.hash(F.lit(seed), "id") % 2 == 0)
    placed = rows.withColumns({"_cell": F.pmod(F.hash(F.lit(seed), "_ids", "_label"), F.lit(cells)), "_row": F.xxhash64("_ids", "_label")})
    # Only texts with such a token, which occurs nowhere else, are looked up.
    unknown = placed.select("_row", F.explode("_ids").alias("id")).join(rare.select("id"), "id").groupBy("_row").agg(F.collect_set("id").alias("_rare"))
    read = F.transform("_ids", lambda i: F.when(F.array_contains("_rare", i), F.lit(unknown_id)).otherwise(i).cast("string"))
    data = cut_lineage(placed.join(unknown, "_row", "left").select("_cell", "_row", "_label", read.alias("_ids")))

    of_cell = data.select("_cell").distinct().select("_cell", F.lit(LAYER).alias("field"), F.lit("all").alias("value"))
    always = data.select("_cell").distinct().select("_cell", F.lit(TOKEN).alias("field"), F.lit(str(unknown_id)).alias("value"))
    uses = uses_of(data.select("_cell", F.lit(TOKEN).alias("field"), F.explode("_ids").alias("value")).unionByName(of_cell).unionByName(always))
    model = EmbeddingBag(unknown_id, starting_parameters(uses, width, 0.1, seed))
    for _ in range(epochs):
        model = EmbeddingBag(unknown_id, improved(data, uses, model.parameters, _fit_cell(width, passes, rate, decay, batch=64)))
    return model
