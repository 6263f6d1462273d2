"""The extension surface: a dataset builder that takes the caller's functions.

``preprocess`` maps table -> table, ``features`` and ``label`` map the prepared table to a
Column (built-in expressions, or a caller's ``pandas_udf`` applied to columns), and ``resolve``
maps (prepared training table, query pairs) -> pairs ready for ``features``. Everything stays a
DataFrame transformation, so callers' functions run where the data is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame


def _same(df: DataFrame) -> DataFrame:
    return df


@dataclass
class TaskDataset:
    features: Callable[[DataFrame], Column]
    label: Callable[[DataFrame], Column] | None = None
    preprocess: Callable[[DataFrame], DataFrame] = _same
    resolve: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    key: str = "reviewHash"

    def prepare(self, table: DataFrame) -> DataFrame:
        return table.transform(self.preprocess)

    def build(self, table: DataFrame) -> DataFrame:
        """(key, features, label) for every row of the prepared table."""
        prepared = self.prepare(table)
        cols = [prepared[self.key], self.features(prepared).alias("features")]
        if self.label is not None:
            cols.append(self.label(prepared).alias("label"))
        return prepared.select(*cols)

    def build_queries(self, table: DataFrame, pairs: DataFrame, key: str = "seq") -> DataFrame:
        """(key, features) for query pairs, resolved against the prepared training table."""
        prepared = self.prepare(table)
        resolved = self.resolve(prepared, pairs) if self.resolve else pairs
        return resolved.select(resolved[key], self.features(resolved).alias("features"))
