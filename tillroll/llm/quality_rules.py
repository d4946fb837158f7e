"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is a built-in column expression over the whole text, so the
filter runs inside one scan without user functions and without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import documents

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and for in is it of on that the this to was with "
    "das dem den der des die ein eine in ist mit nicht sich und von zu "
    "de des du elle en est et il la le les que qui un une "
    "con de del el en es la las los no para por que se su un una y"
).split()


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie within ``[low, high]``; an open side is None."""

    measure: str
    low: float | None = None
    high: float | None = None

    def failed(self) -> Column:
        value, broken = F.col(self.measure), F.lit(False)
        if self.low is not None:
            broken = broken | (value < self.low)
        if self.high is not None:
            broken = broken | (value > self.high)
        return broken


# Without these a text is never kept.
BASE_RULES = (Rule("n_words", low=50), Rule("repeat_percent", high=50))

RULES = (
    Rule("mean_word_length", low=2, high=12),
    Rule("symbol_ratio", high=0.3),
    Rule("stop_word_ratio", low=0.02),
    Rule("dup_line_ratio", high=0.5),
    Rule("upper_ratio", high=0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur more than once in the text, each counted once.

    Windows are compared by hash.  Equal windows become neighbours by sorting;
    the sort only runs for texts in which some window repeats.
    """
    windows = F.slice(
        F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))),
        1,
        F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)),
    )
    placed = F.array_sort(F.transform(windows, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))

    def covered(ordered: Column) -> Column:
        repeated = F.filter(
            ordered,
            lambda x, i: x["key"].eqNullSafe(F.get(ordered, i - 1)["key"])
            | x["key"].eqNullSafe(F.get(ordered, i + 1)["key"]),
        )
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.sequence(x["at"], x["at"] + 2)))))

    # A one-element array binds the sorted windows to a name, so they are built once.
    bound = F.get(F.transform(F.array(placed), covered), F.lit(0))
    return F.when(F.size(F.array_distinct(windows)) < F.size(words) - (WINDOW - 1), bound).otherwise(0)


def with_quality_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``doc_id`` and every measure that rules may name.

    Missing texts have no words.  Ratios of texts without words or lines are zero.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    split = docs.select(
        "doc_id",
        text.alias("text"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("lines"),
    )
    joined = F.array_join("words", "")
    counts = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(joined).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("n_upper"),
        F.size(F.filter("words", lambda word: F.lower(word).isin(STOP_WORDS))).alias("n_stop_words"),
    )

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    return counts.withColumns(
        {
            "repeat_percent": 100 * share("n_repeat_words", "n_words"),
            "mean_word_length": share("word_chars", "n_words"),
            "symbol_ratio": share("n_symbols", "n_words"),
            "stop_word_ratio": share("n_stop_words", "n_words"),
            "dup_line_ratio": share("n_dup_lines", "n_lines"),
            "upper_ratio": share("n_upper", "word_chars"),
        }
    )


def apply_rules(measured: DataFrame, rules: tuple[Rule, ...] = RULES, base_rules: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (names of the measures out of range) and ``kept``."""
    failed = F.array_compact(F.array(*(F.when(rule.failed(), F.lit(rule.measure)) for rule in base_rules + rules)))
    base_failed = F.lit(False)
    for rule in base_rules:
        base_failed = base_failed | rule.failed()
    return measured.withColumns({"base_failed": base_failed, "failed_rules": failed, "kept": F.size(failed) == 0})


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return apply_rules(with_quality_measures(documents(spark, root))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
        "mean_word_length",
        "symbol_ratio",
        "stop_word_ratio",
        "dup_line_ratio",
        "upper_ratio",
    )
