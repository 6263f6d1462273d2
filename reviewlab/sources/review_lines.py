"""Raw review lines -> typed review records, with a quarantine table for bad lines.

Each line is meant to be one Python dict literal. Spark's JSON reader cannot read Python
literals (None, True, u'..' prefixes, \\x07 escapes), so lines are parsed with
``ast.literal_eval`` inside Arrow batches: it accepts only literals and never evaluates
code, so a function call or any other expression is rejected, not run.
"""

from __future__ import annotations

import ast
import math
import sys

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUIRED_KEYS = ["reviewHash", "reviewerID", "itemID", "rating", "reviewTime", "unixReviewTime",
                 "summary", "reviewText", "helpful", "categories", "categoryID"]

RECORD_DDL = (
    "line_no bigint, reviewHash string, reviewerID string, itemID string, rating double, reviewTime string, "
    "unixReviewTime bigint, summary string, reviewText string, nHelpful bigint, outOf bigint, "
    "categories array<array<string>>, categoryID int"
)
PARSED_DDL = RECORD_DDL + ", accepted boolean, reason string, line string"

_ARROW = pa.schema([
    ("line_no", pa.int64()), ("reviewHash", pa.string()), ("reviewerID", pa.string()), ("itemID", pa.string()),
    ("rating", pa.float64()), ("reviewTime", pa.string()), ("unixReviewTime", pa.int64()), ("summary", pa.string()),
    ("reviewText", pa.string()), ("nHelpful", pa.int64()), ("outOf", pa.int64()),
    ("categories", pa.list_(pa.list_(pa.string()))), ("categoryID", pa.int32()),
    ("accepted", pa.bool_()), ("reason", pa.string()), ("line", pa.string()),
])
_STRINGS = ["reviewHash", "reviewerID", "itemID", "reviewTime", "summary", "reviewText"]


class Rejected(ValueError):
    pass


def _text(v, key):
    if v is None:
        return v
    if not isinstance(v, str):
        raise Rejected(f"{key} is not text")
    if any("\ud800" <= c <= "\udfff" for c in v):
        raise Rejected(f"{key} holds half a character")
    return v


def _number(v, key, kind, bits=64):
    if v is None:
        return None
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        raise Rejected(f"{key} is not a number")
    if kind is int:
        if isinstance(v, float) and not v.is_integer():
            raise Rejected(f"{key} is not whole")
        if not -(1 << (bits - 1)) <= v < 1 << (bits - 1):
            raise Rejected(f"{key} is out of range")
        return int(v)
    if abs(v) > sys.float_info.max or math.isnan(v):
        raise Rejected(f"{key} is out of range")
    return float(v)


def _categories(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple)):
        raise Rejected("categories is not a list")
    out = []
    for path in v:
        if path is None:
            out.append(None)
            continue
        if not isinstance(path, (list, tuple)):
            raise Rejected("a category path is not a list")
        out.append([_text(level, "category") for level in path])
    return out


def parse_line(line: str | None) -> dict:
    """One record dict (typed) from one line, or ``Rejected`` with the reason."""
    if line is None or not line.strip():
        raise Rejected("empty line")
    try:
        tree = ast.parse(line.strip(" \t"), mode="eval")
        if any(isinstance(node, ast.Call) for node in ast.walk(tree)):
            raise Rejected("holds a function call")
        value = ast.literal_eval(tree)
    except Rejected:
        raise
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError) as exc:
        raise Rejected(f"not a literal: {type(exc).__name__}") from None
    if not isinstance(value, dict):
        raise Rejected("not a dict")
    missing = [k for k in REQUIRED_KEYS if k not in value]
    if missing:
        raise Rejected("missing " + ",".join(missing))
    helpful = value["helpful"]
    if helpful is None:
        n_helpful = out_of = None
    elif isinstance(helpful, dict) and "nHelpful" in helpful and "outOf" in helpful:
        n_helpful = _number(helpful["nHelpful"], "nHelpful", int)
        out_of = _number(helpful["outOf"], "outOf", int)
    else:
        raise Rejected("helpful lacks nHelpful/outOf")
    record = {k: _text(value[k], k) for k in _STRINGS}
    record.update(
        rating=_number(value["rating"], "rating", float),
        unixReviewTime=_number(value["unixReviewTime"], "unixReviewTime", int),
        categoryID=_number(value["categoryID"], "categoryID", int, bits=32),
        nHelpful=n_helpful, outOf=out_of, categories=_categories(value["categories"]),
    )
    return record


def _parse_batches(batches):
    for batch in batches:
        cols = {name: [] for name in _ARROW.names}
        for line_no, line in zip(batch.column("line_no").to_pylist(), batch.column("line").to_pylist()):
            try:
                rec = parse_line(line)
                rec.update(accepted=True, reason=None, line=None)
            except Rejected as why:
                rec = {"accepted": False, "reason": str(why), "line": line}
            rec["line_no"] = line_no
            for name in _ARROW.names:
                cols[name].append(rec.get(name))
        yield pa.RecordBatch.from_pydict(cols, schema=_ARROW)


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Every input line with its parse: record fields, ``accepted``, and for rejects the
    ``reason`` and original ``line``. One output row per input row."""
    return lines.select("line_no", "line").mapInArrow(_parse_batches, PARSED_DDL)


def accepted_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("accepted")).select(*[c.split(" ")[0] for c in RECORD_DDL.split(", ")])


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("accepted")).select("line_no", "reason", "line")


def ingest_review_lines(lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``lines`` once, write ``output_dir/accepted`` (typed records) and
    ``output_dir/rejected`` (line_no, reason, line), and return both tables read back."""
    spark = lines.sparkSession
    parsed_path = f"{output_dir}/parsed"
    parse_review_lines(lines).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    accepted_records(parsed).write.parquet(f"{output_dir}/accepted")
    rejected_lines(parsed).write.parquet(f"{output_dir}/rejected")
    return spark.read.parquet(f"{output_dir}/accepted"), spark.read.parquet(f"{output_dir}/rejected")
