"""Two-class text classifier with one hidden layer over sparse features.

A row stays the few slots that its text uses and their values; no row is ever written out as a dense
vector. The network is trained in cells (see ``cells``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.operators.cells import ROWS_PER_CELL, improved, parameter_matrix, solved_table, starting_parameters, uses_of
from reviewlab.session import cut_lineage

SLOT, LAYER = "slot", "layer"
# Rows whose features are laid out side by side at a time when scoring.
SCORED_AT_ONCE = 512


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


def _side_by_side(slots: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct slots of a few texts, and one row per text with its values for them."""
    used, column = np.unique(slots, return_inverse=True)
    rows = np.zeros((len(sizes), len(used)))
    rows[np.repeat(np.arange(len(sizes)), sizes), column] = values
    return used, rows


@dataclass(frozen=True)
class SparseNetwork:
    """``weights`` holds one row per slot, then the biases of the hidden units, then the output layer, whose
    own bias is ``bias``. Its size depends on the slots and the width only."""

    features: PipelineModel
    weights: np.ndarray
    bias: float

    def transform(self, rows: DataFrame, name: str = "p1") -> DataFrame:
        """Adds the probability of class 1. Slots that no training text used count nothing."""
        weights, bias = self.weights, self.bias

        @F.arrow_udf("double")
        def score(slots: pa.Array, values: pa.Array) -> pa.Array:
            sizes = pc.list_value_length(slots).to_numpy(zero_copy_only=False)
            ends, slots, values = np.cumsum(sizes), slots.flatten().to_numpy(), values.flatten().to_numpy()
            found = np.zeros(len(sizes))
            for first in range(0, len(sizes), SCORED_AT_ONCE):
                some = sizes[first : first + SCORED_AT_ONCE]
                part = slice(ends[first] - sizes[first], ends[first + len(some) - 1])
                used, texts = _side_by_side(slots[part], values[part], some)
                found[first : first + len(some)] = _sigmoid(np.tanh(texts @ weights[used] + weights[-2]) @ weights[-1] + bias)
            return pa.array(found)

        vector = F.unwrap_udt("features")
        return self.features.transform(rows).withColumn(name, score(vector["indices"], vector["values"])).select(*rows.columns, name)


def _fit_cell(width: int, passes: int, rate: float, decay: float, batch: int):
    """Adaptive gradient steps over the texts of one cell, in small batches."""
    def run(rows: pa.Table, parameters: pa.Table) -> pa.Table:
        rows, parameters = rows.sort_by("_row").combine_chunks(), parameters.combine_chunks()
        weights, names = parameter_matrix(parameters, width), parameters.column("value")
        layers = [pc.index(names, name).as_py() for name in ("hidden", "output")]
        hidden, output = layers
        lists, label = rows.column("_slots").chunk(0), rows.column("_label").to_numpy()
        at = pc.index_in(lists.flatten().cast(pa.string()), value_set=names).to_numpy()
        values, sizes = rows.column("_values").chunk(0).flatten().to_numpy(), pc.list_value_length(lists).to_numpy()
        ends, squares = np.cumsum(sizes), np.full_like(weights, 1e-8)
        for _ in range(passes):
            for first in range(0, len(label), batch):
                last = min(first + batch, len(label))
                part = slice(ends[first] - sizes[first], ends[last - 1])
                used, texts = _side_by_side(at[part], values[part], sizes[first:last])
                units = np.tanh(texts @ weights[used, 1:] + weights[hidden, 1:])
                error = (_sigmoid(units @ weights[output, 1:] + weights[output, 0]) - label[first:last]) / (last - first)
                back = np.outer(error, weights[output, 1:]) * (1 - units * units)
                step = np.zeros((len(used) + 2, width + 1))
                step[:-2, 1:], step[-2, 1:], step[-1] = texts.T @ back, back.sum(0), np.r_[error.sum(), error @ units]
                touched = np.append(used, layers)
                step += decay * weights[touched]
                squares[touched] += step * step
                weights[touched] -= rate * step / np.sqrt(squares[touched])
        uses = np.bincount(at, minlength=len(weights))
        uses[layers] = len(label)
        return solved_table(parameters, weights, uses)

    return run


def fit_sparse_network(train: DataFrame, features: PipelineModel, slots: int, label: str = "label", width: int = 64, epochs: int = 2, passes: int = 4,
                       rate: float = 0.02, decay: float = 1e-4, seed: int = 1, rows_per_cell: int = ROWS_PER_CELL) -> SparseNetwork:
    """Learns labels of 0 or 1 from the sparse vectors that ``features`` makes. The order of the rows, and of
    the words in a text, changes nothing."""
    vector = F.unwrap_udt("features")
    rows = features.transform(train).select(F.col(label).cast("double").alias("_label"), vector["indices"].alias("_slots"), vector["values"].alias("_values"))
    data = cut_lineage(rows.filter("_label is not null").withColumn("_row", F.xxhash64("_slots", "_values", "_label")))
    cells = max(math.ceil(data.count() / rows_per_cell), 1)
    data = data.withColumn("_cell", F.pmod("_row", F.lit(cells)))

    layers = data.select("_cell").distinct().select("_cell", F.lit(LAYER).alias("field"), F.explode(F.array(F.lit("hidden"), F.lit("output"))).alias("value"))
    uses = uses_of(data.select("_cell", F.lit(SLOT).alias("field"), F.explode(F.col("_slots").cast("array<string>")).alias("value")).unionByName(layers))
    parameters = starting_parameters(uses, width, 0.1, seed)
    for _ in range(epochs):
        parameters = improved(data, uses, parameters, _fit_cell(width, passes, rate, decay, batch=64))

    weights, bias = np.zeros((slots + 2, width)), 0.0
    for r in parameters.collect():  # as many as there are slots, whatever the number of texts
        weights[{"hidden": -2, "output": -1}[r["value"]] if r["field"] == LAYER else int(r["value"])] = r["factors"]
        bias = r["bias"] if r["value"] == "output" else bias
    return SparseNetwork(features, weights, bias)
