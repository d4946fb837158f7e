"""Narration: choosing model answers, the built-in template narrative, insight records.

Text models are outside services, so they are plain Python callables
``prompt -> text`` that raise on failure.  ``narrate`` calls them in
preference order inside ``mapInPandas`` (one Arrow batch of prompts per
task, one prompt per period), keeping the first answer and recording an
error instead of aborting when all fail.  Answers can be kept in a folder,
so a repeated task or run does not ask again.  Recorded answers, one row per
period and model attempt, are resolved with a plain aggregate instead.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pandas as pd
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.bundle import cell_text
from tillroll.operators.periods import PERIOD_KEY

ALL_FAILED = "all models failed"
TEMPLATE_MODEL = "template"

Model = Callable[[str], str]

NARRATION_SCHEMA = ("report_type string, report_date string, model string, llm_summary string, "
                    "error string, attempts int")


def choose_model_reply(replies: DataFrame, ok_status: str = "ok") -> DataFrame:
    """Per period, the answer of the most preferred model that answered.

    Repeated identical log rows do not change a minimum or a distinct
    count, so no separate de-duplication pass is needed.
    """
    best = F.min(F.when(F.col("status") == F.lit(ok_status),
                        F.struct("model_rank", "model", "reply")))
    agg = replies.groupBy(*PERIOD_KEY).agg(best.alias("best"),
                                           F.count_distinct("model_rank").alias("ranks"))
    found = F.col("best").isNotNull()
    return agg.select(
        *PERIOD_KEY,
        F.col("best.model").alias("model"),
        F.col("best.reply").alias("llm_summary"),
        F.when(~found, F.lit(ALL_FAILED)).alias("error"),
        F.when(found, F.col("best.model_rank")).otherwise(F.col("ranks")).cast("int").alias("attempts"),
    )


def generated_on(run_time: Column) -> Column:
    """ISO-8601 UTC text with microseconds and a trailing 'Z'."""
    return F.concat(F.date_format(run_time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z"))


def insight_key(report_type: Column, report_date: Column) -> Column:
    return F.concat(F.lit("llm-insights/"), report_type, F.lit("/report_"), report_date, F.lit(".json"))


def insight_records(narrations: DataFrame, run_time: Column) -> DataFrame:
    """The saved record of every period whose narration succeeded.

    ``record`` is a JSON object with exactly the keys report_type,
    report_date, generated_on and llm_summary, in that order; a null
    summary is written as null rather than dropped.
    """
    ok = narrations.where(F.col("error").isNull())
    with_time = ok.withColumn("generated_on", generated_on(run_time))
    record = F.to_json(F.struct("report_type", "report_date", "generated_on", "llm_summary"),
                       {"ignoreNullFields": "false"})
    return with_time.select(*PERIOD_KEY, insight_key(F.col("report_type"), F.col("report_date")).alias("object_key"),
                            "generated_on", "llm_summary", record.alias("record"))


def _first_answer(prompt: str, models: Sequence[tuple[str, Model]], fallback: str | None) -> tuple:
    for rank, (name, model) in enumerate(models, start=1):
        try:
            return name, model(prompt), None, rank
        except Exception:  # any failure of an outside model means: try the next one
            continue
    if fallback is not None:
        return TEMPLATE_MODEL, fallback, None, len(models) + 1
    return None, None, ALL_FAILED, len(models)


class ReplyFolder:
    """Model answers kept as one small file per prompt, in a folder that all executors can reach."""

    def __init__(self, path: str):
        self.files, self.root = FileSystem.from_uri(path.removeprefix("file:") if path.startswith("file:/") else path)
        self.files.create_dir(self.root)

    def _file(self, prompt: str) -> str:
        return f"{self.root}/{hashlib.sha256(prompt.encode()).hexdigest()}.json"

    def find(self, prompt: str) -> tuple | None:
        """``model, answer, error, rank`` as kept for the prompt."""
        if self.files.get_file_info(self._file(prompt)).type == FileType.NotFound:
            return None
        with self.files.open_input_stream(self._file(prompt)) as file:
            return tuple(json.loads(file.read()))

    def keep(self, prompt: str, answer: tuple) -> None:
        # Written aside and moved, so a task that stops half way leaves no broken answer.
        aside = f"{self._file(prompt)}.{uuid.uuid4().hex}"
        with self.files.open_output_stream(aside) as file:
            file.write(json.dumps(answer).encode())
        self.files.move(aside, self._file(prompt))


def narrate(prompts: DataFrame, models: Sequence[tuple[str, Model]], fallback: str | None = "template",
            replies: str | None = None) -> DataFrame:
    """Call ``models`` in order for each period's ``prompt``; keep the first answer.

    ``fallback`` names a column of ready text (such as ``template_narrative``)
    used when every model fails; with ``None`` the row records the failure.
    ``replies`` is a shared folder in which answers are kept: a prompt that
    has one is not sent again, neither by a repeated task nor by a later run.
    Failures are not kept.
    """
    models = list(models)
    if not models:
        text = F.col(fallback) if fallback else F.lit(None).cast("string")
        used = fallback is not None
        return prompts.select(
            *PERIOD_KEY, F.lit(TEMPLATE_MODEL if used else None).cast("string").alias("model"), text.alias("llm_summary"),
            F.lit(None if used else ALL_FAILED).cast("string").alias("error"), F.lit(int(used)).alias("attempts"))
    cols = [*PERIOD_KEY, "prompt"] + ([fallback] if fallback else [])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = ReplyFolder(replies) if replies else None

        def answer(row) -> tuple:
            found = kept.find(row.prompt) if kept else None
            if found is None:
                found = _first_answer(row.prompt, models, getattr(row, fallback) if fallback else None)
                if kept and found[0] not in (None, TEMPLATE_MODEL):
                    kept.keep(row.prompt, found)
            return found

        for pdf in batches:
            out = [(r.report_type, r.report_date, *answer(r)) for r in pdf.itertuples(index=False)]
            yield pd.DataFrame(out, columns=["report_type", "report_date", "model", "llm_summary", "error",
                                             "attempts"]).astype({"attempts": "int32"})

    return prompts.select(*cols).mapInPandas(run, NARRATION_SCHEMA)


def _bullets(array_col: str, fmt: str, *fields: str) -> Column:
    lines = F.transform(array_col, lambda e: F.format_string(fmt, *[cell_text(e, f, "n/a") for f in fields]))
    return F.array_join(lines, "\n")


def template_narrative(bundle: DataFrame) -> DataFrame:
    """A deterministic five-section narrative written from the bundle alone.

    It needs no outside service and states only figures from the tables,
    so it is the narrator of last resort and the default without models.
    """
    top = F.col("top_sellers")[0]
    city = F.col("sales_by_city")[0]
    summary = F.format_string(
        "The %s report %s covers %s to %s. Product %s led with %s in sales; city %s led the cities with %s.",
        F.col("report_type"), F.col("report_date"), F.col("period_start").cast("string"),
        F.col("period_end").cast("string"), cell_text(top, "product_id", "n/a"),
        cell_text(top, "total_sales", "n/a"),
        cell_text(city, "city_id", "n/a"),
        cell_text(city, "total_sales", "n/a"))
    text = F.concat_ws(
        "\n",
        F.lit("### Executive Summary"), summary, F.lit(""),
        F.lit("### Sales Highlights"),
        _bullets("top_sellers", "- Product %s sold %s.", "product_id", "total_sales"),
        _bullets("sales_by_city", "- City %s sold %s.", "city_id", "total_sales"),
        _bullets("weekly_trend", "- Week of %s: %s over %s day(s).", "week", "total_sales", "days_covered"),
        F.lit(""),
        F.lit("### Consumer Behavior"),
        _bullets("store_day_reach", "- Product %s sold on %s store-days.", "product_id", "product_days"),
        F.lit(""),
        F.lit("### External Influences"),
        _bullets("holiday_sales", "- %s days averaged %s per sale.", "day_type", "avg_sales"),
        _bullets("weather_impact", "- %s and %s days averaged %s per sale.", "weather", "temp_range", "avg_sales"),
        _bullets("discount_impact", "- %s rows averaged %s per sale.", "discount_level", "avg_sales"),
        F.lit(""),
        F.lit("### Strategic Recommendations"),
        F.format_string("- Keep product %s in stock and review the weakest week.",
                        cell_text(top, "product_id", "n/a")),
    )
    return bundle.select(*PERIOD_KEY, text.alias("template"))


# Digits that state no value: list numbers opening a line, and dates written yyyy-MM-dd or yyyy-MM.
NOT_A_VALUE = r"(?m)^\s*[0-9]+\.\s|(?<![0-9])[0-9]{4}-[0-9]{2}(?:-[0-9]{2})?(?![0-9])"
VALUE_FIELDS = {"product_id", "city_id", "total_sales", "avg_sales", "product_days"}


def stated_numbers(records: DataFrame, text: str = "llm_summary") -> DataFrame:
    """``records`` with one row per number in the text, as ``number``; signs and thousands commas do not count."""
    plain = F.regexp_replace(F.regexp_replace(text, NOT_A_VALUE, " "), r"(?<=[0-9]),(?=[0-9])", "")
    found = F.regexp_extract_all(plain, F.lit(r"([0-9]+(?:\.[0-9]+)?)"), 1)
    return records.select("*", F.explode(found.cast("array<double>")).alias("number")).drop(text)


def table_values(results: dict[str, DataFrame]) -> DataFrame:
    """The distinct absolute values in the analysis results of each period."""
    parts = []
    for result in results.values():
        values = F.array(*[F.abs(F.col(c).cast("double")) for c in result.columns if c in VALUE_FIELDS])
        parts.append(result.select(*PERIOD_KEY, F.explode(values).alias("number")))
    return reduce(DataFrame.unionByName, parts).where("number IS NOT NULL").distinct()


def check_numbers(records: DataFrame, values: DataFrame) -> DataFrame:
    """Per narrative and number: how often it is stated, and whether its period's tables hold it."""
    stated = stated_numbers(records).groupBy("object_key", "number", *PERIOD_KEY).agg(F.count(F.lit(1)).alias("mentions"))
    known = values.withColumn("held", F.lit(True))
    return stated.join(known, [*PERIOD_KEY, "number"], "left").select(
        "object_key", "number", *PERIOD_KEY, "mentions", F.coalesce("held", F.lit(False)).alias("supported"))
