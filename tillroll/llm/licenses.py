"""Licence notices, identifier tags and licence expressions in texts.

An Aho-Corasick automaton finds all notice phrases in one pass over the words
of a text.  Where it meets an identifier tag, the expression behind the tag is
read by a shunting-yard parser and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import documents

# Phrase -> label of the notices that every scan reports.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Further phrases that name a licence.
MORE_NOTICES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "isc license": "isc",
    "cc by sa": "cc-by-sa",
    "cc by 4 0": "cc-by",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "all rights reserved": "all-rights-reserved",
}

TAG = "spdx license identifier"
EXPRESSION = re.compile(r"spdx-license-identifier\s*:[ \t]*([^\r\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")

# How freely a text under the licence may be reused; the longest matching prefix of the label counts.
FREEDOM = {
    "mit": 1.0,
    "apache": 1.0,
    "bsd": 1.0,
    "isc": 1.0,
    "cc0": 1.0,
    "cc-by": 0.9,
    "mpl": 0.6,
    "lgpl": 0.5,
    "cc-by-sa": 0.5,
    "gpl": 0.3,
    "agpl": 0.2,
    "cc-by-nc": 0.1,
    "all-rights-reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.2
BINDING = {"or": 1, "and": 2, "with": 3}

# A-Z become a-z; every other ASCII character outside letters and digits separates words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

FOUND = (
    "n_words long, findings array<struct<label:string, word:long, standard:boolean>>, "
    "expressions array<string>, score double"
)


def freedom(label: str) -> float:
    known = [prefix for prefix in FREEDOM if label.startswith(prefix)]
    return FREEDOM[max(known, key=len)] if known else UNKNOWN_FREEDOM


def to_postfix(expression: str) -> list[str]:
    """Licence names and operators of ``expression`` in postfix order.

    ``with`` binds tighter than ``and``, which binds tighter than ``or``.
    Reading stops at the first token that cannot continue the expression, so
    trailing prose is left out; unclosed parentheses end with the text.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in TOKEN.findall(expression):
        word = token.lower()
        if operand_next:
            if word == "(":
                waiting.append(word)
            elif word in BINDING or word == ")":
                break
            else:
                output.append(word)
                operand_next = False
        elif word in BINDING:
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif word == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                output.append(top)
        else:
            break
    if operand_next and waiting and waiting[-1] in BINDING:
        waiting.pop()  # an operator without a right side
    return output + [x for x in reversed(waiting) if x != "("]


def evaluate(postfix: list[str]) -> tuple[float, list[str]]:
    """Freedom granted by an expression and the licences it names; exceptions behind ``with`` only add rights.

    A choice grants its freest branch, a conjunction its strictest.
    """
    stack: list[tuple[float, list[str]]] = []
    for token in postfix:
        if token not in BINDING:
            stack.append((freedom(token), [token]))
        elif len(stack) > 1:
            right, left = stack.pop(), stack.pop()
            if token == "with":
                stack.append(left)
            else:
                stack.append(((max if token == "or" else min)(left[0], right[0]), left[1] + right[1]))
    return stack[-1] if stack else (0.0, [])


class LicenseScanner:
    def __init__(self, standard: dict[str, str], more: dict[str, str]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        phrases = {p: (label, False) for p, label in more.items()} | {p: (label, True) for p, label in standard.items()}
        for phrase, (label, is_standard) in (phrases | {TAG: (None, False)}).items():
            key = " " + phrase.encode().decode("latin-1") + " "
            self.automaton.add_word(key, (len(key), label, is_standard))
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list[dict], list[str], float]:
        words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
        line = " " + b" ".join(words).decode("latin-1") + " "
        findings, expressions, grants = [], [], []
        counted, at = 0, 0
        for end, (length, label, standard) in sorted(self.automaton.iter(line), key=lambda x: x[0] - x[1][0]):
            start = end - length + 1
            counted, at = counted + line.count(" ", at, start), start
            if label:
                findings.append({"label": label, "word": counted, "standard": standard})
                grants.append(freedom(label))
            elif not expressions:
                for found in EXPRESSION.findall(text):
                    if postfix := to_postfix(found):
                        grant, names = evaluate(postfix)
                        expressions.append(" ".join(postfix))
                        grants.append(grant)
                        findings += [{"label": name, "word": counted, "standard": False} for name in names]
        return len(words), findings, expressions, min(grants, default=0.0)


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    standard: dict[str, str] = NOTICES,
    more: dict[str, str] = MORE_NOTICES,
) -> DataFrame:
    """Licence findings of every text, one row per row of ``docs``.

    ``findings`` holds each place where a phrase's words stand consecutively
    (``word`` counts from 0; ``standard`` tells the phrases of ``standard``)
    and each licence named by an identifier tag.  ``expressions`` are the
    tags' expressions in postfix order.  ``score`` is the reuse that all
    findings together permit, 1 for permissive licences and 0 where nothing
    is permitted or stated.  Missing and empty texts have no findings.
    """

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = LicenseScanner(standard, more)
        for texts in batches:
            yield pd.DataFrame(map(scanner.scan, texts), columns=["n_words", "findings", "expressions", "score"])

    scanned = docs.select(F.col(id_col).alias("doc_id"), found(F.col(text_col)).alias("found"))
    return scanned.select("doc_id", "found.*")


def _labels(findings) -> F.Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(findings, lambda x: x["label"]))), ",")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document: places of the standard phrases, labels and permitted reuse."""
    scanned = scan_licenses(documents(spark, root))
    standard = F.filter("findings", lambda x: x["standard"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(standard).cast("long").alias("n_base"),
        F.array_min(F.transform(standard, lambda x: x["word"])).alias("first_word"),
        F.array_max(F.transform(standard, lambda x: x["word"])).alias("last_word"),
        _labels(standard).alias("base_labels"),
        _labels(F.col("findings")).alias("labels"),
        "score",
        "expressions",
    )
