"""Byte-pair encoding and decoding against the tokenizers library."""

import hashlib
import os
import random

from tests.llm.rows import documents, frame
from tillroll.llm import byte_pairs
from tillroll.llm.queries import token_round_trip


def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def odd_texts():
    """Made-up texts of white space, contractions, digits, letters of many scripts and added tokens."""
    r = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "\r\n", "'s", "'LL", "we're", "a", "Word", "wordword", "12", "345.6", "...", "!!", "<|endoftext|>", "<|endof"]
    parts += [" ", "　", " ", "\u0085", "\x1c", "é", "ß", "日本語", "пример", "عرب", "😀", "👩‍👩‍👧", "́", "Ⅷ", "½", "\x00", "=" * 70, "aaaaaaaaa"]
    texts = ["".join(r.choices(parts, k=r.randint(1, 40))) for _ in range(3000)]
    return texts + ["".join(chr(r.choice([r.randint(1, 0xD7FF), r.randint(1, 0x2FF)])) for _ in range(60)) for _ in range(1000)]


def test_round_trip_matches_the_library(spark, tmp_path):
    rows = documents() + list(enumerate(odd_texts(), 10_000)) + [(9_999, "every word of it " * 60_000)]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r[0]: tuple(r)[1:] for r in token_round_trip(spark, str(tmp_path)).collect()}
    tokenizer, expected = library(), {}
    for doc, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        listed, decoded = ",".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False)
        expected[doc] = (len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, decoded)))
    assert found == expected


def test_any_ids_decode_as_in_the_library(spark):
    r = random.Random(4)
    lists = [[r.randrange(50_257) for _ in range(r.randint(0, 30))] for _ in range(300)]
    rows = spark.createDataFrame([(k, ids, "kept") for k, ids in enumerate(lists)] + [(-1, None, None)], "n int, ids array<int>, text string")
    found = {r.n: (r.text, r.text_) for r in byte_pairs.with_decoded_text(rows, "text_").collect()}
    tokenizer = library()
    assert found == {k: ("kept", tokenizer.decode(ids, skip_special_tokens=False)) for k, ids in enumerate(lists)} | {-1: (None, "")}


def test_no_rows(spark):
    assert byte_pairs.with_decoded_text(byte_pairs.with_token_ids(frame(spark, [])), "back").count() == 0
