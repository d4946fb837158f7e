"""The seven period analyses, each computed once for all periods.

Every analysis takes period-tagged valid rows (``periods.period_rows``) and
groups by the period key plus its own keys, so a whole history of periods
is one hash aggregate with a map-side partial stage: a hot product or city
is pre-aggregated before the shuffle.  Rankings keep the first ``n`` rows of
each period with ``row_number``; Spark plans that as a per-partition group
limit before the shuffle, so only ``n`` rows per period and map task move.

Ties are broken by ascending id with null ids last, so rankings are
deterministic.

The rows may be sales or daily sums of sales (``daily_sums``), which give the
same results.  Three sets of daily sums serve all seven analyses, both kinds
of period, and streams that add new sales to old sums.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import bands
from tillroll.functions.dates import monday_of
from tillroll.functions.money import cents_to_value, rounded_mean, to_cents
from tillroll.operators.periods import PERIOD_KEY, Bounds, valid_rows, with_period
from tillroll.session import checkpointed, saved

TOP_N = 10
# Products whose pairs are counted first, and groups that the products of a basket are dealt into.
LEADERS = 50
PAIR_GROUPS = 32
BANDS = {"day_type": bands.day_type, "weather": bands.weather, "temp_range": bands.temp_range, "discount_level": bands.discount_level}
# What the daily sums are kept for, besides the day.
SUM_KEYS = {"products": ["product_id", "store_id"], "cities": ["city_id"], "conditions": list(BANDS)}


def measured(rows: DataFrame, amount: str = "sale_amount") -> DataFrame:
    """Rows with ``cents``, the number of amounts ``n`` and whether anything was ``sold``; daily sums have them."""
    if "cents" in rows.columns:
        return rows
    cents = to_cents(amount)
    return rows.withColumns({"cents": cents, "n": F.when(cents.isNotNull(), F.lit(1).cast("long")).otherwise(F.lit(0).cast("long")),
                             "sold": F.coalesce(F.col(amount) > 0, F.lit(False))})


def _band(rows: DataFrame, name: str) -> Column:
    return (F.col(name) if name in rows.columns else BANDS[name]()).alias(name)


def daily_sums(rows: DataFrame, kind: str, amount: str = "sale_amount") -> DataFrame:
    """Sums per ``day`` and the keys of ``kind``, from valid rows or from daily sums that are to be added up."""
    keys = [_band(rows, k) if k in BANDS else F.col(k) for k in SUM_KEYS[kind]]
    return measured(rows, amount).groupBy("day", *keys).agg(
        F.sum("cents").alias("cents"), F.sum("n").alias("n"), F.bool_or("sold").alias("sold"))


def product_days(rows: DataFrame, amount: str = "sale_amount") -> DataFrame:
    """Sums per ``day`` and product over all stores; ``stores`` counts those that sold it.

    Store-days never repeat from one day to the next, so a period's number is
    the sum of its days' numbers.  There are at most as many rows as products
    on every day, however many sales there are.
    """
    return measured(rows, amount).groupBy("day", "product_id").agg(
        F.sum("cents").alias("cents"), F.sum("n").alias("n"), F.bool_or("sold").alias("sold"),
        F.count_distinct(F.when(F.col("sold"), F.col("store_id"))).alias("stores"))


def _total() -> Column:
    return cents_to_value(F.sum("cents"))


def _mean() -> Column:
    return rounded_mean(F.sum("cents"), F.sum("n"))


def top_k(df: DataFrame, order: list[Column], n: int = TOP_N, keys: list[str] = PERIOD_KEY) -> DataFrame:
    """Keep the first ``n`` rows of each ``keys`` group in ``order`` as ``rank`` 1..n."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_sellers(rows: DataFrame, n: int = TOP_N, amount: str = "sale_amount") -> DataFrame:
    """Products with the highest exact sales sum per period."""
    sums = measured(rows, amount).groupBy(*PERIOD_KEY, "product_id").agg(_total().alias("total_sales"))
    ranked = top_k(sums, [F.col("total_sales").desc_nulls_last(), F.col("product_id").asc_nulls_last()], n)
    return ranked.select(*PERIOD_KEY, F.col("rank").cast("int"), "product_id", "total_sales")


def holiday_sales(rows: DataFrame, amount: str = "sale_amount") -> DataFrame:
    """Mean sale per row on holidays and other days, per period."""
    return measured(rows, amount).groupBy(*PERIOD_KEY, _band(rows, "day_type")).agg(_mean().alias("avg_sales"))


def weather_impact(rows: DataFrame, amount: str = "sale_amount") -> DataFrame:
    """Mean sale per row by rain band and temperature band, per period."""
    return measured(rows, amount).groupBy(*PERIOD_KEY, _band(rows, "weather"), _band(rows, "temp_range")).agg(_mean().alias("avg_sales"))


def discount_impact(rows: DataFrame, amount: str = "sale_amount") -> DataFrame:
    """Mean sale per row by discount level, per period."""
    return measured(rows, amount).groupBy(*PERIOD_KEY, _band(rows, "discount_level")).agg(_mean().alias("avg_sales"))


def weekly_trend(rows: DataFrame, amount: str = "sale_amount") -> DataFrame:
    """Sales per Monday-start week inside each period.

    ``days_covered`` counts the period's calendar days inside the week, so a
    partial week at a period edge is not mistaken for a drop in sales.
    """
    sums = (measured(rows, amount).groupBy(*PERIOD_KEY, "period_start", "period_end", monday_of(F.col("day")).alias("week"))
            .agg(_total().alias("total_sales")))
    covered = F.datediff(F.least(F.date_add("week", 6), F.col("period_end")),
                         F.greatest(F.col("week"), F.col("period_start"))) + 1
    return sums.select(*PERIOD_KEY, "week", "total_sales", covered.cast("int").alias("days_covered"))


def sales_by_city(rows: DataFrame, n: int = TOP_N, amount: str = "sale_amount") -> DataFrame:
    """Cities with the highest sales per period, on the sum rounded to cents."""
    sums = measured(rows, amount).groupBy(*PERIOD_KEY, "city_id").agg(_total().alias("total_sales"))
    ranked = top_k(sums, [F.col("total_sales").desc_nulls_last(), F.col("city_id").asc_nulls_last()], n)
    return ranked.select(*PERIOD_KEY, F.col("rank").cast("int"), "city_id", "total_sales")


def store_day_reach(rows: DataFrame, n: int = TOP_N, amount: str = "sale_amount") -> DataFrame:
    """Products sold (positive sale) on the most distinct store-days per period.

    The distinct pairs are formed by a grouping on (period, product, store,
    day) first, which pre-aggregates map-side, then counted per product; a
    null store is a pair that does not count.  ``product_days`` have the
    pairs of each day counted already.
    """
    sold = measured(rows, amount).where("sold")
    if "stores" in rows.columns:
        counts = sold.groupBy(*PERIOD_KEY, "product_id").agg(F.sum("stores").alias("product_days"))
    else:
        pairs = sold.select(*PERIOD_KEY, "product_id", "store_id", "day").distinct()
        counts = pairs.groupBy(*PERIOD_KEY, "product_id").agg(F.count("store_id").alias("product_days"))
    ranked = top_k(counts, [F.col("product_days").desc(), F.col("product_id").asc_nulls_last()], n)
    return ranked.select(*PERIOD_KEY, F.col("rank").cast("int"), "product_id", "product_days")


ANALYSES = {
    "top_sellers": top_sellers,
    "holiday_sales": holiday_sales,
    "weather_impact": weather_impact,
    "weekly_trend": weekly_trend,
    "discount_impact": discount_impact,
    "sales_by_city": sales_by_city,
    "store_day_reach": store_day_reach,
}

# The daily sums that each analysis can be made from.
SUMS_FOR = {"top_sellers": "products", "holiday_sales": "conditions", "weather_impact": "conditions", "weekly_trend": "conditions",
            "discount_impact": "conditions", "sales_by_city": "cities", "store_day_reach": "products"}


def all_daily_sums(sales: DataFrame, kinds: Sequence[str] = tuple(SUM_KEYS), by_store: bool = False) -> dict[str, DataFrame]:
    """Daily sums of the valid rows of ``sales``, saved: one scan for each kind, however many analyses follow.

    Those of products are ``product_days``, unless they are to be added to
    others later: then ``by_store`` keeps the stores apart.
    """
    rows = valid_rows(sales)
    return {kind: checkpointed(product_days(rows) if kind == "products" and not by_store else daily_sums(rows, kind)) for kind in kinds}


def from_daily_sums(sums: Mapping[str, DataFrame], mode: str, bounds: Bounds) -> dict[str, DataFrame]:
    """The analyses of all periods of ``mode`` that ``sums`` holds the days for."""
    return {name: analysis(with_period(sums[SUMS_FOR[name]], mode, bounds))
            for name, analysis in ANALYSES.items() if SUMS_FOR[name] in sums}


def _shared_days(items: DataFrame) -> DataFrame:
    """On how many store-days of a period each two products of ``items`` were sold together.

    The products of a basket are dealt into ``PAIR_GROUPS`` groups, and every
    two groups of a basket move as one row to the task that counts their
    pairs.  Single pairs are never shuffled, of which a store-day with many
    products has a great many.
    """
    basket = [*PERIOD_KEY, "store_id", "day"]
    group = F.pmod(F.xxhash64("product_id"), F.lit(PAIR_GROUPS)).alias("group")
    groups = items.groupBy(*basket, group).agg(F.collect_list("product_id").alias("products"))
    others = groups.select(*basket, F.col("group").alias("other_group"), F.col("products").alias("others"))
    dealt = [*PERIOD_KEY, "group", "other_group"]
    met = groups.join(others, basket).where("other_group >= group").select(*dealt, "products", "others").repartition(*dealt)
    one, other = F.col("one"), F.col("other")
    pairs = (met.select(*dealt, F.explode("products").alias("one"), "others").select(*dealt, "one", F.explode("others").alias("other"))
             .where((one < other) | ((one > other) & (F.col("group") < F.col("other_group")))))
    return (pairs.select(*dealt, F.least(one, other).alias("product_a"), F.greatest(one, other).alias("product_b"))
            .groupBy(*dealt, "product_a", "product_b").agg(F.count(F.lit(1)).alias("shared_days")).drop("group", "other_group"))


def co_purchases(rows: DataFrame, n: int = TOP_N, amount: str = "sale_amount") -> DataFrame:
    """Product pairs sold on the most store-days per period, with their lift.

    A basket is what one store sold on one day; a product counts once in it.
    ``lift`` compares the shared days with what the days of either product
    would give by chance.

    Pairs of the most sold products are counted first.  The ``n``-th best of
    them is a floor for the ranking: a product sold on fewer days cannot be
    in a ranked pair, so the pairs of such products are not counted.
    """
    sold = measured(rows, amount).where("sold AND store_id IS NOT NULL AND product_id IS NOT NULL")
    items = saved(sold.select(*PERIOD_KEY, "store_id", "day", "product_id").distinct(), "baskets")
    product = [*PERIOD_KEY, "product_id"]
    days = saved(items.groupBy(*product).agg(F.count(F.lit(1)).alias("days")), "product-days")
    baskets = items.select(*PERIOD_KEY, "store_id", "day").distinct().groupBy(*PERIOD_KEY).agg(F.count(F.lit(1)).alias("baskets"))

    best = F.desc("shared_days")
    leaders = top_k(days, [F.desc("days"), F.col("product_id")], max(LEADERS, n)).select(*product)
    leading = top_k(_shared_days(items.join(F.broadcast(leaders), product, "left_semi")), [best], n)
    floors = checkpointed(leading.groupBy(*PERIOD_KEY).agg(F.min("shared_days").alias("floor"), F.count(F.lit(1)).alias("pairs"))
                          .where(F.col("pairs") == n).drop("pairs"))

    def reaching(counted: DataFrame, count: str) -> DataFrame:
        return (counted.join(F.broadcast(floors), PERIOD_KEY, "left")
                .where(F.col(count) >= F.coalesce("floor", F.lit(1))).drop("floor"))

    shared = reaching(_shared_days(items.join(reaching(days, "days"), product, "left_semi")), "shared_days")
    ranked = top_k(shared, [best, F.col("product_a"), F.col("product_b")], n)
    for side in ("a", "b"):
        own = days.select(*PERIOD_KEY, F.col("product_id").alias(f"product_{side}"), F.col("days").alias(f"days_{side}"))
        ranked = ranked.join(own, [*PERIOD_KEY, f"product_{side}"])
    lift = F.col("shared_days") * F.col("baskets") / (F.col("days_a") * F.col("days_b"))
    return ranked.join(baskets, PERIOD_KEY).select(
        *PERIOD_KEY, F.col("rank").cast("int"), "product_a", "product_b", "shared_days", "days_a", "days_b", lift.alias("lift"))
