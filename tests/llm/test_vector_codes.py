"""Vector codes against a plain restatement of Lloyd's method on integers."""

from __future__ import annotations

import math
import random

import pytest

from tillroll.llm import vector_codes

SCHEMA = "vec_id bigint, label int, embedding array<float>, code string"


def vectors():
    """Clustered vectors with ties, repeated rows, a missing id and unusable ones."""
    rng = random.Random(4)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(5)]
    rows = [(i, i % 3 or None, [x + rng.choice([0, 0, 0.001, -0.3]) for x in rng.choice(centres)], "clash") for i in range(90)]
    rows += [rows[7], rows[7], (None, 1, rows[3][2], None), (200, 2, [0.0] * 8, None), (201, 2, [float("-0.0001")] * 8, None)]
    return rows + [(300, 1, None, None), (301, 1, [], None), (302, 1, [math.nan] * 8, None), (303, 1, [0.0] * 7 + [None], None), (304, 1, [math.inf] + [0.0] * 7, None)]


def expected(rows, parts, entries, rounds):
    import numpy as np

    kept = [r for r in rows if r[2] and all(x is not None and math.isfinite(x) for x in r[2])]
    whole = [[math.floor(1024 * float(np.float32(x))) for x in r[2]] for r in kept]
    width = len(whole[0]) // parts
    cut = [[tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for v in whole]
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0] or 0))
    books = [[cut[i][p] for i in order[:entries]] for p in range(parts)]

    def assign(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, e, strict=True)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in cut:
                members.setdefault(assign(v[p], book)[1], []).append(v[p])
            for i, points in members.items():
                book[i] = tuple(sum(x) // len(points) for x in zip(*points, strict=True))
    coded = []
    for row, v in zip(kept, cut, strict=True):
        found = [assign(point, book) for point, book in zip(v, books, strict=True)]
        coded.append((row[0], "".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found)))
    return books, coded


@pytest.mark.parametrize("entries,owner_rows", [(6, 100_000), (256, 10)])
def test_codes_and_codebooks(spark, monkeypatch, entries, owner_rows):
    monkeypatch.setattr(vector_codes, "OWNER_ROWS", owner_rows)
    rows = vectors()
    usable = vector_codes.usable_vectors(spark.createDataFrame(rows, SCHEMA))
    codebooks = vector_codes.fit_codebooks(usable, parts=4, entries=entries, rounds=4)
    books, coded = expected(rows, 4, entries, 4)
    assert codebooks.tolist() == [[list(e) for e in book] for book in books]
    got = vector_codes.with_codes(usable.drop("code"), codebooks).select("vec_id", "code", "error").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(coded, key=repr)


def test_large_components_stay_exact():
    import numpy as np

    points = np.array([[2**28, -(2**28)], [2**28 - 1, 0]])
    found, distance = vector_codes.nearest(points, np.array([[2**28, -(2**28) + 1], [2**28, 1]]))
    assert found.tolist() == [0, 1] and distance.tolist() == [1, 2]


def test_vectors_that_do_not_fit(spark):
    empty = spark.createDataFrame([], SCHEMA)
    codebooks = vector_codes.fit_codebooks(vector_codes.usable_vectors(empty))
    assert vector_codes.with_codes(empty.drop("code"), codebooks).count() == 0
    mixed = spark.createDataFrame([(1, 1, [1.0] * 4, None), (2, 1, [1.0] * 8, None)], SCHEMA)
    with pytest.raises(ValueError, match="one length"):
        vector_codes.fit_codebooks(mixed)
