"""Near duplicates, repeated spans, repeated lines and benchmark passages against plain loops."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pytest

from reviewlab.llm import decontaminate, line_runs, near_duplicates, repeated_spans
from reviewlab.llm.components import connected_components
from tests.llm.conftest import prose

WHITE = " \t\n\r\x0b\x0c"


def lowered(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return set(zip(*(words[i:] for i in range(5)))) or ({tuple(words)} if words else set())


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_near_duplicates_match_all_pairs(odd_docs, odd_rows):
    sets = {row[0]: shingles(row[1]) for row in odd_rows if row[0] is not None}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates.near_duplicates(odd_docs).collect()
    assert len(found) == len(odd_rows)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), component[row.doc_id])


def test_a_bucket_that_its_leader_does_not_cover(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join([*words[: 200 - 12 * k], *(f"v{k}x{i}" for i in range(12 * k))]) for k in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [shingles(t) for t in texts]
    linked = {frozenset((a, b)) for a in range(6) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert frozenset((0, 5)) not in linked and frozenset((0, 1)) in linked
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    reach = {0}
    for _ in range(6):
        reach |= {x for pair in linked if pair & reach for x in pair}
    assert {i for i, c in found.items() if c == 0} == reach


def test_repeated_spans_match_a_scan_of_all_strings(odd_docs, odd_rows):
    data = [(row[0], (row[1] or "").encode()) for row in odd_rows]
    seen = Counter(b[i : i + 200] for _, b in data for i in range(len(b) - 199))
    want = []
    for doc_id, b in data:
        gone = {k for i in range(len(b) - 199) if seen[b[i : i + 200]] > 1 for k in range(i, i + 200)}
        spans = sum(k - 1 not in gone for k in gone)
        want.append((str(doc_id), len(b), len(gone), spans, bytes(c for k, c in enumerate(b) if k not in gone)))
    found = [(str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in repeated_spans.remove_repeated_spans(odd_docs).collect()]
    assert sorted(found) == sorted(want)


def scan_of_line_runs(rows):
    """Removed lines and the text left for every doc_id: three lines, or fewer of over 50 words, seen before."""
    seen, want = set(), {}
    for row in sorted({r for r in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        lines = (row[1] or "").split("\n")
        filled, gone = [i for i, line in enumerate(lines) if line.strip(WHITE)], set()
        for at in range(len(filled)):
            for size in range(1, min(3, len(filled) - at) + 1):
                run = tuple(lines[i].strip(WHITE) for i in filled[at : at + size])
                if size == 3 or sum(len(re.findall(r"[^\x20\x09-\x0D]+", line)) for line in run) > 50:
                    gone |= set(filled[at : at + size]) if run in seen else set()
                    seen.add(run)
        want[row[0]] = (len(gone), row[1] if row[1] is None else "\n".join(x for i, x in enumerate(lines) if i not in gone))
    return want


def test_repeated_line_runs_match_a_scan_in_order(odd_docs, odd_rows):
    want = scan_of_line_runs(odd_rows)
    found = line_runs.remove_repeated_runs(odd_docs)
    assert found.columns == [*odd_docs.columns, "n_removed_lines"]
    rows = found.collect()
    assert len(rows) == len(odd_rows)
    assert all((r.n_removed_lines, r.text) == want[r.doc_id] for r in rows)


def test_long_passages_on_one_or_two_lines_are_removed(spark):
    def line(seed, words):
        return prose(seed, words).replace("\n", " \t")

    long, half, other, short = line(1, 51), line(2, 30), line(3, 21), line(4, 50)
    texts = [f"{long}\n{half}\n{other}\n{short}", f"own\n  {long} \nwords", f"{half}\n\n{other}\nmore", f"{half}\nelse\n{other}", short, long,
             f"{half}\n{half}\n{half}", f"{long}\n{half}\nend"]
    rows = list(enumerate(texts))
    found = {r.doc_id: (r.n_removed_lines, r.text) for r in line_runs.remove_repeated_runs(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    assert found == scan_of_line_runs(rows)
    assert [found[i][0] for i in range(8)] == [0, 1, 2, 0, 0, 1, 2, 2]


def test_benchmark_passages_match_a_scan(spark, odd_docs, odd_rows):
    items = [(1, odd_rows[0][1][:400]), (2, "WORD"), (3, None), (4, ""), (None, odd_rows[0][1][:400]), (5, odd_rows[12][1][500:700]), (2, "WORD")]
    split = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+").findall
    windows = {}
    for item, text in items:
        words = split(lowered(text))
        for i in range(max(len(words) - 12, 1) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(item)
    found = decontaminate.find_contamination(odd_docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    texts = {row[0]: row[1] for row in odd_rows}
    assert len(found) == len(odd_rows) and any(r.n_hit for r in found)
    for row in found:
        words, hit, ids = split(lowered(texts[row.doc_id])), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (w := tuple(words[i : i + size])) in windows:
                    hit |= set(range(i, i + size))
                    ids |= {str(x) for x in windows[w] if x is not None}
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(ids))


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicates, repeated_spans.remove_repeated_spans, line_runs.remove_repeated_runs,
    lambda docs: decontaminate.find_contamination(docs, docs.selectExpr("doc_id as item_id", "text"))])
def test_empty_tables_give_empty_results(no_docs, operator):
    assert operator(no_docs).collect() == []


def test_strings_that_only_count_carry_no_place():
    text = "".join(chr(97 + i * i % 23) for i in range(30))
    ranges = [{"low": 2, "high": 3, "single": 1}, {"low": 5, "high": 6, "single": 0}]
    kind = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32()), ("single", pa.int32())]))
    batch = pa.RecordBatch.from_arrays([pa.array([text]), pa.array([7]), pa.array([8], pa.int32()), pa.array([ranges], kind)],
                                       ["text", "_key", "_check", "ranges"])
    found = next(repeated_spans._string_rows(10)(iter([batch]))).to_pydict()
    assert found["single"] == [True, True, False, False]
    assert (found["_key"], found["_check"], found["start"]) == ([7, 7, 0, 0], [8, 8, 0, 0], [2, 3, 0, 0])
