"""Manifest proofs against a plain reading of the rules. All rows here are made up for the tests."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from tripmart.llm import jobs, merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, digest string"


def _h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text):
    fields = [row[0], row[3], row[2], row[4], text]
    return _h(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Root of some leaves, and for each leaf the siblings before and after it level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, at):
            start = place // 8 * 8
            path.append((nodes[start:place], nodes[place + 1:start + 8]))
        nodes = [_h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        at = [place // 8 for place in at]
    return nodes[0], paths


def _expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault((row[2] is not None, (row[2] or "").encode()), []).append(row)
    built = {key: _tree([_leaf(r, r[1]) for r in trees[key]]) for key in sorted(trees)}
    root, above = _tree([subroot for subroot, _ in built.values()])
    want = {}
    for (key, (subroot, paths)), upper in zip(built.items(), above):
        for row, path in zip(trees[key], paths):
            text = row[1]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = _leaf(row, text)
            for before, after in path + upper:
                node = _h(*before, node, *after)
            want[row[0]] = (_leaf(row, row[1]), subroot, root, _h(*(d for before, after in path + upper for d in before + after)), node, node == root)
    return want


@pytest.mark.parametrize("levels", [4, 1])
def test_proofs_match_a_plain_reading(spark, scratch, monkeypatch, levels):
    # Small segments make trees of several steps from few rows.
    build = merkle_manifest.build
    monkeypatch.setattr(merkle_manifest, "build", lambda *given: build(*given, levels=levels))
    langs = [None, "", "en", "en", "en", "en", "é", "z", "dé"]
    texts = ["Some Text", None, "", "nothing large", "É only", "x" * 50_000 + "Y"]
    rows = [(i * 7 % 1009 - 3, texts[i % 6], langs[i % 9 if i < 600 else 2], None if i % 5 == 0 else "web", None if i % 4 == 0 else i, "clash") for i in range(1009)]
    rows.append((5000, "alone", "only", "web", 5, "clash"))
    spark.createDataFrame(rows, SCHEMA).repartition(7).write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in jobs.manifest_proofs(spark, scratch).collect()}
    assert got == _expected(rows)


def test_one_row_no_rows_and_repeated_rows(spark):
    build = lambda rows: merkle_manifest.build(spark.createDataFrame(rows, "id long, tree string, digest string"), "tree", "id", "digest")
    assert build([]).proofs().count() == 0
    only = build([(None, None, "aa")]).proofs().first()
    assert (only["path"], only["subroot"], only["root"]) == ([], "aa", "aa")
    twice = build([(1, "t", "aa"), (1, "t", "aa")])
    assert sorted((p["before"], p["after"]) for r in twice.proofs().collect() for p in r["path"]) == [("", "aa"), ("aa", "")]
    assert [tuple(r) for r in twice.records().collect()] == [(_h("aaaa"), ["aa", "aa"])]
