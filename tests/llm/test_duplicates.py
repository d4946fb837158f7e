"""Removal of repetitions and near-duplicate classes against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from tests.llm import corpus
from tillroll.llm import line_dedup, near_dedup, substring_dedup, suffix_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LAST = float("inf")


def rank(doc_id):
    return LAST if doc_id is None else doc_id


def collected(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def swapped_tables():
    """Two made-up tables that differ in the order of two rows in the middle."""
    lines = [f"total amount {i + 12} {i * 7} {i + 3}" for i in range(8)]
    other = [*lines[:3], lines[4], lines[3], *lines[5:]]
    return [(i, "\n".join(table), "en", "s", 1, None, None) for i, table in enumerate([lines, other])]


@pytest.mark.parametrize("rows", [corpus.documents(), swapped_tables()], ids=["documents", "swapped rows"])
def test_words_that_an_earlier_document_holds(spark, rows):
    first = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - 12):
            key = tuple(words[i : i + 13])
            first[key] = min(first.get(key, LAST), rank(doc_id))
    want = []
    for doc_id, text, *_ in rows:
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - 12):
            if first[tuple(words[i : i + 13])] < rank(doc_id):
                gone.update(range(i, i + 13))
        want.append((doc_id, len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = substring_dedup.without_repeated_spans(corpus.frame(spark, rows).coalesce(1))
    assert collected(got, "doc_id", "n_removed", "text") == sorted(want, key=repr)
    assert any(n for _, n, _ in want)


@pytest.mark.parametrize("length", [64, 400])
def test_bytes_in_repeated_strings(spark, length):
    rows = corpus.documents()
    found = Counter()
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    for _, text in texts:
        found.update(text[i : i + length] for i in range(len(text) - length + 1))
    want = []
    for doc_id, text in texts:
        gone = set()
        for i in range(len(text) - length + 1):
            if found[text[i : i + length]] > 1:
                gone.update(range(i, i + length))
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        want.append((doc_id, len(gone), sum(i - 1 not in gone for i in gone), kept))
    got = suffix_dedup.without_repeated_bytes(corpus.frame(spark), length)
    assert collected(got, "doc_id", "n_removed", "n_spans", "kept") == sorted(want, key=repr)


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicate_classes(spark, size, percent):
    rows = corpus.documents()
    sets = []
    for _, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))

    def top(i):
        return i if root[i] == i else top(root[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[top(i)] = top(j)
    want = defaultdict(list)
    for i, found in enumerate(sets):
        want[top(i) if found else None].append((rows[i][0], len(found)))
    got = defaultdict(list)
    for r in near_dedup.near_duplicates(corpus.frame(spark), size, percent).collect():
        got[r["class"]].append((r.doc_id, r.n_shingles))

    def classes(found):
        return sorted(repr(sorted(members, key=repr)) for members in found.values())

    assert classes(got) == classes(want)


def test_later_repeated_lines_go(spark):
    rows = corpus.documents()
    blanks = " \t\r\x0b\f"
    seen, cut = set(), {}
    for doc_id, text in sorted({(r[0], r[1] or "") for r in rows}, key=lambda x: rank(x[0])):
        lines = [(i, line.strip(blanks)) for i, line in enumerate(text.split("\n")) if line.strip(blanks)]
        gone = set()
        for i in range(max(1, len(lines) - 2) if lines else 0):
            window = lines[i : i + 3]
            if (key := tuple(line for _, line in window)) in seen:
                gone.update(range(window[0][0], window[-1][0] + 1))
            seen.add(key)
        cut[doc_id, text] = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
    # Documents of equal id are ordered by a hash; none of the made-up ones shares lines.
    want = [(r[0], cut[r[0], r[1]] if r[1] else r[1], r[3]) for r in rows]
    got = line_dedup.without_repeated_lines(corpus.frame(spark)).select("row.*")
    assert collected(got, "doc_id", "text", "source") == sorted(want, key=repr)


@pytest.mark.parametrize(
    "operator",
    [substring_dedup.without_repeated_spans, suffix_dedup.without_repeated_bytes, near_dedup.near_duplicates, line_dedup.without_repeated_lines],
)
def test_empty_table(spark, operator):
    assert operator(corpus.frame(spark, [])).count() == 0
