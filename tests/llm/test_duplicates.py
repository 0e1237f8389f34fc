"""Near duplicates, repeated passages and repeated lines against plain versions of the same rules."""

import hashlib
import re

import numpy as np
import pytest

from tests.llm.rows import documents, frame
from tillroll.llm import graph, lines, passages, similarity
from tillroll.llm.graph import connected_components


def components(links, nodes):
    up = {n: n for n in nodes}

    def top(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        up[b] = a
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("at_once", [1000, 3])
def test_components_of_a_path_a_star_and_a_loop(spark, monkeypatch, at_once):
    monkeypatch.setattr(graph, "EDGES_AT_ONCE", at_once)
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 120)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    assert found == components(edges, {n for e in edges if e[0] != e[1] for n in e})


@pytest.mark.parametrize("tile", [4000, 3])
def test_similar_groups_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(similarity, "TILE_SETS", tile)
    rows = documents()
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = components(links, sets)
    found = {r[0]: (r[1], r[2]) for r in similarity.similar_groups(frame(spark)).collect()}
    assert found == {d: (len(s), expected[d]) for d, s in sets.items()}
    assert len(set(expected.values())) < len(expected)


def test_one_document_of_each_group_keeps_its_columns(spark):
    docs = frame(spark, [(1, "a b c d e f", 5), (2, "a b c d e f", 6), (3, None, 7)], "doc_id bigint, text string, component_id int")
    assert sorted(map(tuple, similarity.one_of_each_group(docs).collect())) == [(1, "a b c d e f", 5), (3, None, 7)]


def test_repeated_passages_match_a_scan_of_all_starts(spark):
    seen, expected = set(), {}
    for doc, text in sorted(documents()):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = [True] * 100
            seen.add(data[k : k + 100])
        runs = "".join("x" if g else " " for g in gone).split()
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[doc] = (len(data), [len(r) for r in runs], hashlib.sha256(kept).digest())
    found = passages.without_repeated_passages(frame(spark)).collect()
    assert {r[0]: (r[1], [s.end - s.start for s in r[2]], hashlib.sha256(r[3]).digest()) for r in found} == expected


def test_ranges_share_the_suffixes_evenly():
    data = np.random.default_rng(4).integers(97, 123, 400_000).astype(np.uint8)
    tokens = passages.Selected(data, np.array([0, len(data)])).tokens
    counts = np.bincount(np.searchsorted(passages.even_edges(50), tokens, "right"), minlength=50)
    assert counts.max() < 1.5 * len(tokens) / 50


@pytest.mark.parametrize("least", [1, 2, 3])
def test_repeated_lines_match_a_scan_of_all_blocks(spark, least):
    seen, expected = set(), {}
    for doc, text in sorted(documents()):
        if text is None:
            expected[doc] = (0, 0, None)
            continue
        own = text.split("\n")
        gone = [False] * len(own)
        blocks = [(k, tuple(own[k : k + least])) for k in range(len(own) - least + 1)]
        blocks += [(k, (line,)) for k, line in enumerate(own) if len(line.encode()) >= 100]
        for k, block in sorted(set(blocks)):
            if any(block) and block in seen:
                gone[k : k + len(block)] = [True] * len(block)
            seen.add(block)
        if len(own) == 1 and text:
            gone[0] |= ("document", text) in seen
            seen.add(("document", text))
        expected[doc] = (len(own), sum(gone), "\n".join(x for x, g in zip(own, gone) if not g))
    found = lines.without_repeated_lines(frame(spark), least_lines=least).collect()
    assert {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in found} == expected


def test_single_lines_are_copies_if_long_or_whole_documents(spark):
    long = "word " * 20
    rows = [(1, f"a\n{long}\nb"), (2, f"c\n{long}\nd"), (3, long), (4, "Thanks!"), (5, "Thanks!"), (6, "a\nThanks!\nc"), (7, ""), (8, "")]
    found = {r.doc_id: (r.n_removed, r.text) for r in lines.without_repeated_lines(frame(spark, rows)).collect()}
    expected = {doc: (0, text) for doc, text in rows} | {2: (1, "c\nd"), 3: (1, ""), 5: (1, "")}
    assert found == expected


def test_empty_tables(spark):
    none = frame(spark, [])
    assert similarity.similar_groups(none).count() == 0
    assert passages.without_repeated_passages(none).count() == 0
    assert lines.without_repeated_lines(none).count() == 0
