"""Counts, matches, tokens, archives, pages, mixes and learned scores on small made-up rows."""

import os
import random
import re
import subprocess
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, frame
from tillroll.llm import decontamination, html, mixing, quality, tokens, toxicity, warc
from tillroll.llm.frames import packed


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, text or "")


def test_quality_counts_match_plain_python(spark):
    expected = {}
    for doc, text in documents():
        own = words(text)
        windows = [tuple(own[k : k + 8]) for k in range(len(own) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        rows = [x for x in (text or "").split("\n") if words(x)]
        expected[doc] = (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(rows) - len(set(rows)), len(repeated),
            len(own) < 20 or 100 * len(repeated) > 30 * len(own),
        )
    found = quality.with_quality(frame(spark), None, "q").select("doc_id", "q.*").collect()
    assert {r[0]: tuple(r)[1:7] for r in found} == expected
    assert all(r.kept != r.base_failed for r in found)


def test_quality_model_tells_held_out_junk_from_prose(spark):
    r = random.Random(5)
    good = lambda: " ".join(r.choices(["the", "rain", "falls", "over", "green", "hills", "and", "rivers"], k=60))
    junk = lambda: " ".join(r.choices(["BUY!!", "now$$$", "click", "###", "win%%", "free**"], k=60))
    rows = [(k, junk() if k % 3 == 0 else good()) for k in range(300)]
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)], "doc_id bigint, quality int")
    found = quality.with_quality(docs, quality.fit_quality(docs, labels), "q").filter("doc_id >= 200 and not q.base_failed")
    right = [r.q.kept == (r.doc_id % 3 > 0) for r in found.collect()]
    assert len(right) > 50 and np.mean(right) > 0.95


def test_toxicity_finds_held_out_documents_and_spans(spark):
    # Made-up words stand for insults.
    r = random.Random(6)
    plain = ["".join(r.choices("aeioulmnrst", k=5)) for _ in range(300)]
    rows = []
    for k in range(600):
        own = r.choices(plain, k=40)
        if k % 4 == 0:
            own[r.randrange(40)] = r.choice(["zorkel", "Vexnab", "quibzod"])
        rows.append((k, " ".join(own)))
    rows += [(600, None), (601, ""), (602, "...")]
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id bigint, toxic int")
    found = toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels), "t").filter("doc_id >= 400").collect()
    assert len(found) == 203
    for row in found:
        toxic = row.doc_id % 4 == 0 and row.doc_id < 600
        assert (row.t.score >= 0.3) == toxic
        assert [row.text[s.start : s.end].lower() in ("zorkel", "vexnab", "quibzod") for s in row.t.spans] == [True] * toxic


def test_toxic_words_of_few_documents_are_learnt(spark):
    # Made-up words stand for insults; each marks three labelled documents.
    r = random.Random(8)
    plain = ["".join(r.choices("aeioulmnrst", k=5)) for _ in range(200)]
    insults = ["".join(r.choices("bdgkpvwxz", k=7)) for _ in range(20)]
    rows = [(20 * n + k, " ".join([*r.choices(plain, k=20), insults[k], *r.choices(plain, k=20)])) for n in range(4) for k in range(20)]
    rows += [(k, " ".join(r.choices(plain, k=41))) for k in range(80, 400)]
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(300) if not 60 <= k < 80], "doc_id bigint, toxic int")
    found = toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels), "t").filter("doc_id >= 300 or doc_id between 60 and 79")
    assert {x.doc_id for x in found.collect() if x.t.score >= 0.3} == set(range(60, 80))


def test_toxicity_learns_from_short_documents(spark):
    # A made-up word stands for an insult.
    r = random.Random(9)
    plain = ["".join(r.choices("aeioulmnrst", k=5)) for _ in range(100)]
    rows = [(k, " ".join([*r.choices(plain, k=r.randint(1, 9)), *["zorkel"] * (k % 4 == 0)])) for k in range(300)]
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id bigint, toxic int")
    found = toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels), "t").filter("doc_id >= 200").collect()
    assert {x.doc_id: [x.text[s.start : s.end] for s in x.t.spans] for x in found} == {
        k: ["zorkel"] * (k % 4 == 0) for k in range(200, 300)
    }


def test_padding_has_no_part_in_the_fit():
    r = np.random.default_rng(2)
    features, labels = r.integers(0, 9, (40, 6, 4)), r.integers(0, 2, (40, 6))
    plain = toxicity.fit_field(features, labels, np.ones((40, 6), bool))
    padded = toxicity.fit_field(
        np.concatenate([features, features[:, :3]], axis=1), np.pad(labels, ((0, 0), (0, 3))), np.arange(9) < np.full((40, 1), 6)
    )
    assert np.allclose(plain.weights, padded.weights) and np.allclose(plain.change, padded.change)


def test_marginals_match_all_label_sequences():
    field = toxicity.TokenField()
    field.change = np.array([[0.3, -0.7], [-0.2, 0.9]])
    emission = np.array([0.5, -1.0, 2.0, -0.3])
    weight = {}
    for code in range(16):
        path = [code >> k & 1 for k in range(4)]
        score = emission @ path + sum(field.change[a, b] for a, b in zip([0, *path], path))
        weight[tuple(path)] = np.exp(score)
    total = sum(weight.values())
    expected = [sum(w for p, w in weight.items() if p[k]) / total for k in range(4)]
    assert np.allclose(field.marginals(emission), expected)
    any_toxic = 1 - weight[0, 0, 0, 0] / total
    odds = field.toxic_odds(emission, np.array([0]), np.array([4]))[0]
    assert np.isclose(odds, np.log(any_toxic / (1 - any_toxic)))


@pytest.mark.parametrize("block", [1_000_000, 40])
def test_benchmark_matches_equal_a_window_scan(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    rows = documents()
    plain = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    items = [(k, " ".join(words(t)[3:30]).upper()) for k, (_, t) in enumerate(rows[:60:4])] + [(90, "é è"), (91, ""), (92, None), (0, "One")]
    expected = {}
    for doc, text in rows:
        own, hit, found = words(lower(text), plain), set(), set()
        for item, passage in items:
            test = words(lower(passage), plain)
            n = min(10, len(test))
            for k in range(len(own) - n + 1) if n else ():
                if any(own[k : k + n] == test[j : j + n] for j in range(len(test) - n + 1)):
                    hit.update(range(k, k + n))
                    found.add(str(item))
        expected[doc] = (len(own), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.with_benchmark_matches(frame(spark), benchmark, "m")
    found = found.select("doc_id", "m.n_words", decontamination.hit_words("m"), "m.items").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected
    assert decontamination.without_contaminated(frame(spark), benchmark.limit(0)).count() == len(rows)


def test_packed_ids_round_trip():
    r = np.random.default_rng(1)
    for size in (0, 1, 255, 256, 257, 3000):
        for top in (1, 2, 50_000, 1 << 32):
            ids = r.integers(0, top, size, np.int64).astype(np.uint32)
            ids[: size // 50] = top - 1
            data = tokens.pack(ids)
            assert (tokens.unpack(data) == ids).all()
            assert (tokens.unpack(data, size // 3, size // 2) == ids[size // 3 : size // 2]).all()


def test_written_tokens_equal_the_tokenizers_own(spark, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = documents() + [(5000, "it's a,b. don't x\n\nA.\nB \n c"), (5001, " a  b  x  y"), (5002, "ab×cd é.,é1a2,3 　b")]
    rows += [(5003, "a <|endoftext|> b"), (5004, "x.<|endoftext|><|endoftext|>\ny, z"), (5005, "<|endoftext|>"), (5006, "a <|endof text|> b")]
    expected, start = [], 0
    for doc, text in sorted(rows, key=lambda r: r[0]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    path = str(tmp_path / "tokens")
    tokens.write_tokens(frame(spark, rows), path)
    assert sorted(map(tuple, tokens.read_tokens(spark.read.parquet(path)).collect())) == expected


def test_archives_give_back_every_page(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 2000)
    pages = [(doc, None if doc % 5 == 0 else f"http://x.example/{doc}\n", text) for doc, text in documents()]
    bundles = warc.to_bundles(frame(spark, pages, "page_id bigint, url string, html string")).collect()
    found = {r["record_id"]: r for b in bundles for r in (warc.read_record(b.bundle, i.frame, i.offset) for i in b["index"])}
    first = {}
    for page, _, html_ in sorted(pages, key=lambda p: p[0]):
        body = (html_ or "").encode()
        record = found.pop(str(page))
        original = first.setdefault(body, page)
        assert record["payload_digest"] == warc.digest(body) and record["payload_bytes"] == len(body)
        assert record["payload"] == (body if original == page else None)
        assert record["refers_to"] == (None if original == page else str(original))
    assert not found


def test_one_page_id_with_two_payloads_keeps_both(spark):
    pages = [(3, None, "A"), (5, None, "A"), (5, None, "B"), (3, None, "A")]
    records = warc.read_bundles(warc.to_bundles(frame(spark, pages, "page_id bigint, url string, html string"))).collect()
    found = sorted((r.record_id, r.record_type, r.refers_to, bytes(r.payload) if r.payload is not None else None) for r in records)
    assert found == [("3", "response", None, b"A")] * 2 + [("5", "response", None, b"B"), ("5", "revisit", "3", None)]


def test_empty_drawings_and_own_elements_hide_no_text():
    model = html.fit_content_model(html.labelled_layouts())
    page = "<body><article><h1>Tea</h1><p>one<svg/> two</p><title-card>three</title-card><p>four <svg class='a'/>five</p><svg><text>no</text></svg></article>"
    assert " ".join(model.main_texts([page])[0].split()) == "Tea one two three four five"


def test_models_work_where_the_package_is_missing(tmp_path):
    model = packed(html.fit_content_model(html.labelled_layouts()))
    code = (
        "import importlib.util, pickle, sys\n"
        "assert importlib.util.find_spec('tillroll') is None\n"
        "print(pickle.loads(sys.stdin.buffer.read()).main_texts(['only text']))"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], input=model, capture_output=True, cwd=tmp_path, env=env, check=False)
    assert done.stdout.decode().strip().endswith("['only text']"), done.stderr.decode()


def test_main_text_of_pages_unlike_the_labelled_ones(spark):
    model = html.fit_content_model(html.labelled_layouts())
    page = (
        "<html><head><title>no</title><script>var a='<p>no</p>'</script></head><body><!-- no --><header><p>no</p></header>"
        "<div class='menu'><ul><li><a href=/>no</a></ul></div><article><h1>Tea &amp; cake</h1><p>One\n <b>two</b>&nbsp;three<p>four"
        "<div class=comments><p>no</p></div></article><footer>no</footer></body></html>"
    )
    assert model.main_texts([page, "", "only text"]) == ["Tea & cake\nOne two three\nfour", "", "only text"]
    rows = frame(spark, [(1, page), (2, None)], "page_id bigint, html string")
    assert {r[0]: r.main_text for r in html.with_main_text(rows, model).collect()}[2] == ""


def test_mix_meets_targets_within_the_clamp(spark):
    r = random.Random(2)
    rows = [(k, ["a", "b", None, "c"][min(3, r.randrange(40) // 3)], r.randrange(50)) for k in range(2000)]
    docs = frame(spark, rows, "doc_id bigint, source string, size bigint")
    found = mixing.with_mix(docs, "size").collect()
    sizes, taken, target = Counter(), Counter(), {}
    for row in found:
        sizes[row.source] += row.size
        taken[row.source] += row.mix.taken
        target[row.source] = row.mix.target
        assert 0 <= row.mix.taken <= 3 * row.size
    total, weights, clamped = sum(sizes.values()), {"a": 5, "b": 2, "c": 1, None: 5}, {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in clamped}
        share = {s: w * (total - sum(clamped.values())) / sum(rest.values()) for s, w in rest.items()}
        over = {s: 3 * sizes[s] for s in rest if share[s] > 3 * sizes[s]}
        if not over:
            break
        clamped |= over
    assert clamped and target == pytest.approx(share | clamped)
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sorted(found, key=lambda x: x.doc_id) == sorted(mixing.with_mix(docs.repartition(3), "size").collect(), key=lambda x: x.doc_id)


def test_mixed_documents_are_repeated_whole(spark):
    rows = [(k, "s", f"{k} b c") for k in range(50)] + [(99, "t", None)]
    docs = frame(spark, rows, "doc_id bigint, source string, text string").withColumn("mix", F.lit(1))
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs).count() == 50
