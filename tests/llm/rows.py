"""Small documents for the tests: made-up words, copies, near copies, and odd rows."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", " ", "\n\n", "one", "One  two\tthree\x0bfour", "é è ü ß", "a" * 500, "x y " * 400, "\x00 \x7f", "..."]


def documents(count: int = 150, seed: int = 3) -> list[tuple[int, str | None]]:
    """(doc_id, text): prose, exact copies, copies with a changed word, and shared passages."""
    r = random.Random(seed)
    words = ["".join(r.choices("aeioubdklmnrst", k=r.randint(2, 8))) for _ in range(400)]
    passage = " ".join(r.choices(words, k=60))
    texts: list[str | None] = []
    for k in range(count):
        kind = k % 6
        if kind == 1 and texts:
            texts.append(r.choice(texts))
        elif kind == 2 and texts:
            changed = (r.choice(texts) or "none").split(" ")
            changed[r.randrange(len(changed))] = "Changed"
            texts.append(" ".join(changed))
        else:
            lines = [" ".join(r.choices(words, k=r.randint(3, 40))).capitalize() + "." for _ in range(r.randint(1, 8))]
            if kind == 3:
                lines.insert(r.randrange(len(lines)), passage)
            texts.append("\n".join(lines))
    texts += ODD_TEXTS + ODD_TEXTS[5:8]
    r.shuffle(texts)
    return [(7 * k + 1, text) for k, text in enumerate(texts)]


def frame(spark, rows=None, schema: str = "doc_id bigint, text string"):
    return spark.createDataFrame(documents() if rows is None else rows, schema).repartition(5)
