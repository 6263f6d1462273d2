"""Checking a table against rules before it is used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broken_rules(rows: DataFrame, rules: dict[str, Column], name: str = "broken") -> DataFrame:
    """Adds the names of the rules that each row breaks. A rule is the condition under which a row
    passes; an unknown outcome breaks it."""
    return rows.withColumn(name, F.array_compact(F.array(*(
        F.when(~F.coalesce(passes, F.lit(False)), F.lit(rule)) for rule, passes in rules.items()))))


def rule_summary(marked: DataFrame, rules: dict[str, Column], order: str = "seq", name: str = "broken") -> DataFrame:
    """One row per rule, in one pass: ``failed`` and ``total`` rows and the smallest failing ``order``."""
    def of(rule: str) -> Column:
        fails = F.array_contains(name, rule)
        return F.struct(F.lit(rule).alias("rule"), F.count_if(fails).alias("failed"), F.count(F.lit(1)).alias("total"),
                        F.min(F.when(fails, F.col(order))).alias(f"first_{order}"))

    return marked.agg(F.array(*map(of, rules)).alias("rules")).select(F.inline("rules"))
