"""Periodic runs against a check of all periods at all places."""

import hashlib
import random
import re
from fractions import Fraction

import pytest

from tests.llm.rows import documents, frame
from tillroll.llm import periods
from tillroll.llm.queries import periodic_run_report


def plain_runs(words):
    """(start, length, period) of every longest stretch with a smallest period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - q:
            end = at
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end > at and end - at + q >= max(6, 4 * q):
                found.setdefault((at, end - at + q), q)
            at = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def looping_documents():
    """Made-up texts with loops of many periods, nested and neighbouring ones too."""
    r = random.Random(5)
    rows = documents(60)
    for k in range(120):
        some = [r.choice("abcdefgh") * r.randint(1, 3) for _ in range(r.randint(1, 90))]
        loop = (some * r.randint(3, 9))[: r.randint(5, 700)]
        if k % 4 == 0:
            loop = (["x", "x", "y"] * 5 + some) * 5
        if k % 4 == 1:
            loop[r.randrange(len(loop))] = "broken"
        lead = [r.choice("abcd") for _ in range(r.randint(0, 40))]
        rows.append((5000 + k, r.choice([" ", "\n", " \t "]).join(lead + loop + lead[:7])))
    return rows


@pytest.mark.parametrize("scanned", [16, 2])
def test_report_matches_a_check_of_all_periods(spark, monkeypatch, scanned):
    monkeypatch.setattr(periods, "SCANNED", scanned)
    rows = looping_documents()
    expected = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in sorted(runs, key=lambda r: (r[0], r[2])))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (listed, kept)]
        expected[doc] = (len(runs), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None, *digests)
    found = {r[0]: tuple(r)[1:] for r in periodic_run_report(frame(spark, rows)).collect()}
    assert found == expected
    assert sum(e[0] > 1 for e in expected.values()) > 20


def test_very_long_loop_other_columns_and_no_rows(spark):
    long = " ".join(f"w{k % 30011}" for k in range(150_000))
    rows = spark.createDataFrame([(1, long, 7), (1, long, 8), (2, None, 9)], "doc_id bigint, text string, runs int")
    found = periods.with_periodic_runs(rows, "found").orderBy("runs").collect()
    assert [r.runs for r in found] == [7, 8, 9]
    assert [[tuple(x) for x in r.found.runs] for r in found] == [[(0, 150_000, 30_011)]] * 2 + [[]]
    assert [len(r.found.collapsed.split()) for r in found] == [30_011, 30_011, 0]
    assert periodic_run_report(frame(spark, [])).count() == 0
