"""Text expressions: white space, missing tokens, numbers, title case, keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that mean "missing" in uploaded CSV files (the usual CSV
# reader defaults); a field equal to one of them, case included, is null.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "null", "NULL", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# A plain decimal number: optional sign, digits with an optional point and
# digits, optional exponent.  Surrounding white space is ignored.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# All characters that Unicode counts as white space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and newlines too)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def null_if_missing(c: Column | str) -> Column:
    """Null when the text equals a missing-value token exactly."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def is_number(c: Column | str) -> Column:
    return trim_ws(c).rlike(NUMBER_PATTERN)


def to_number(c: Column | str) -> Column:
    """The text as a double when it is a plain number, else null."""
    t = trim_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def clean_text(c: Column | str) -> Column:
    """Trim, turn null or exactly 'nan' into 'unknown', then lower-case."""
    t = trim_ws(c)
    return F.lower(F.when(t.isNull() | (t == F.lit("nan")), F.lit("unknown")).otherwise(t))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every maximal run of letters, lower the rest.

    Other characters are kept, so o'fallon becomes O'Fallon and
    winston-salem becomes Winston-Salem.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.when(_col(c).isNotNull(), F.array_join(F.transform(runs, lambda r: F.initcap(r)), ""))


def url_decode_key(c: Column | str) -> Column:
    """Decode an object key from a bucket notification: '+' is a space, %XX a UTF-8 byte."""
    return F.try_url_decode(_col(c))


def normalize_name(c: Column | str) -> Column:
    """Header name as columns are known: trimmed, lower-cased, inner spaces to '_', 'dt' to 'date'."""
    n = F.regexp_replace(F.lower(trim_ws(c)), " ", "_")
    return F.when(n == F.lit("dt"), F.lit("date")).otherwise(n)
