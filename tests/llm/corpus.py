"""Small made-up texts for the corpus operators, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, version string, labels string"


def prose(rng: random.Random, n: int) -> str:
    common = ["the", "of", "and", "to", "a", "in"]
    words = [rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices(["an", "er", "thi", "on", "é", "ó"], k=4)) for _ in range(n)]
    return "".join(w + rng.choice([" ", " ", " ", " ", ", ", ".\n"]) for w in words)


def documents() -> list[tuple]:
    """Copies, near copies, a shared passage, repetition, blanks, missing values and repeated rows."""
    rng = random.Random(5)
    texts = [prose(rng, rng.choice([3, 40, 120, 300])) for _ in range(40)]
    passage = prose(rng, 90)
    texts += [texts[3], texts[7], texts[3]]
    texts += [f"{prose(rng, 60)}\n{passage}\n{prose(rng, 50)}" for _ in range(4)]
    long = prose(rng, 400)
    for place in (50, 900, 1500):
        texts.append(long[:place] + "changed " + long[place:])
    texts += [long, None, "", " \n\t", "word", "word", "a b\nc\nd", "same " * 300, "no break \x1f x", "X" * 900, "line one\n\nline two\nline three\n" * 3]
    rows = [(i, t, "en", f"src{i % 3}", len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[5], (rows[6][0], "another text under the same id", None, None, None, None, None), (None, texts[8], None, None, 1, None, None)]


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
