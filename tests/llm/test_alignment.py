"""Alignment of two tokenizers against a comparison of all token pairs of each text."""

import hashlib
import os
import random
from collections import Counter

import pytest

from tests.llm.rows import documents, frame
from tillroll.llm import alignment
from tillroll.llm.queries import tokenizer_alignments


def tokens_of_both():
    """Functions that give the (id, bytes) of a text's tokens by the two libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    hidden = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    byte = {chr(b): b for b in range(256) if b not in hidden} | {chr(0x100 + n): b for n, b in enumerate(hidden)}

    def a(text):
        return [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]

    def b(text):
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
        return [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]

    return a, b


def plain_alignment(rows):
    a_of, b_of = tokens_of_both()
    found, counts = {}, Counter()
    for doc, text in rows:
        a, b = (a_of(text), b_of(text)) if text else ([], [])
        full = (" " + (text or "")).encode()
        if not a or b"".join(t for _, t in a) != full or b"".join(t for _, t in b) != full:
            found[doc] = None
            continue
        spans = []
        for tokens in (a, b):
            at, own = 0, []
            for i, token in tokens:
                own.append((at, at + len(token), i))
                at += len(token)
            spans.append(own)
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ";".join(
            "|".join(",".join(str(i) for s, e, i in own if low <= s and e <= high) for own in spans) for low, high in zip([0, *cuts], cuts)
        )
        counts.update(links)
        found[doc] = (len(a), len(b), len(cuts), links, hashlib.sha256(groups.encode()).hexdigest())
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return {
        doc: (*f[:3], len(f[3]), sum(counts[x] == best[x[1]] for x in f[3]), sum(counts[x] for x in f[3]), f[4]) if f else (0,) * 6 + ("",)
        for doc, f in found.items()
    }


def odd_texts():
    """Made-up texts where the tokenizers disagree: white space, digits, many scripts and texts of special tokens."""
    r = random.Random(8)
    parts = [" ", "  ", "   ", "\n", "\n\n", "\t", "'s", "a", "Word", "wordword", "1234", "...", "<|endoftext|>", "<s>", "</s>", "<0x0A>", "é", "日本語"]
    parts += ["пример", "😀", " ", "　", "\x00", "====", " un", "able ", "́", "ﬁ"]
    return ["".join(r.choices(parts, k=r.randint(1, 30))) for _ in range(400)] + ["has a ▁ mark", "▁", " ", "\n", " x", "\nx\ny"]


@pytest.mark.parametrize(("stretch", "frequent"), [(256, 1_000_000), (3, 50)])
def test_alignment_matches_all_token_pairs(spark, monkeypatch, tmp_path, stretch, frequent):
    monkeypatch.setattr(alignment, "STRETCH", stretch)
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    rows = documents(60) + list(enumerate(odd_texts(), 10_000))
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = {r.doc_id: tuple(r[c] for c in columns) for r in tokenizer_alignments(spark, str(tmp_path)).collect()}
    assert found == plain_alignment(rows)


def test_long_text_repeated_ids_and_no_rows(spark, tmp_path):
    rows = [(1, "unbelievable words, again and again\n" * 20_000), (1, "short"), (2, None)]
    frame(spark, rows).write.parquet(f"{tmp_path}/full/documents.parquet")
    found = tokenizer_alignments(spark, f"{tmp_path}/full").collect()
    assert sorted(r.doc_id for r in found) == [1, 1, 2]
    assert max(r.n_links for r in found) > 100_000
    frame(spark, []).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert tokenizer_alignments(spark, f"{tmp_path}/none").count() == 0
