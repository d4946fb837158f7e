"""What holidays, weather and discounts each add to a sale of the same product.

The averages per condition mix these up: discounts may fall on holidays, and
dear products may sell on rainy days.  Here every sale is its product's own
level plus one effect for each condition, fitted by least squares.

Subtracting each product's means removes the product levels, however many
there are.  What is left per period are sums over pairs of conditions, which
Spark adds up; only these few numbers reach the solver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import bands
from tillroll.operators.analyses import BANDS, measured
from tillroll.operators.periods import PERIOD_KEY

# Effects are differences from each factor's remaining level: no holiday, dry, moderate, no discount.
LEVELS = [
    ("day_type", bands.HOLIDAY),
    ("weather", bands.RAINY),
    ("temp_range", bands.COLD),
    ("temp_range", bands.HOT),
    ("discount_level", bands.LOW_DISCOUNT),
    ("discount_level", bands.HIGH_DISCOUNT),
]
PAIRS = list(combinations_with_replacement(range(len(LEVELS)), 2))


def _effects(steps: np.ndarray, products: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    """Least-squares effects; NaN where the rows leave one undetermined.

    ``steps`` are the differences in level between sales of one product.  An
    effect is determined if they span its axis, which is decided on these
    small whole numbers, so that it does not depend on the number of sales.
    """
    _, size, axes = np.linalg.svd(steps, full_matrices=False)
    span = axes[size > 1e-9].T
    if not span.shape[1]:
        return np.full(len(LEVELS), np.nan)
    matrix = np.zeros((len(LEVELS),) * 2)
    for (i, j), value in zip(PAIRS, products, strict=True):
        matrix[i, j] = matrix[j, i] = value
    effects = span @ np.linalg.solve(span.T @ matrix @ span, span.T @ amounts)
    return np.where((span**2).sum(axis=1) > 1 - 1e-9, effects, np.nan)


def _solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for period in batch.itertuples(index=False):
            effects = _effects(np.stack(period.steps).astype(float), np.asarray(period.products), np.asarray(period.amounts))
            yield pd.DataFrame({
                "report_type": period.report_type,
                "report_date": period.report_date,
                "factor": [factor for factor, _ in LEVELS],
                "level": [level for _, level in LEVELS],
                "effect": effects,
                "sales_rows": np.asarray(period.sales_rows),
            })


def sales_drivers(rows: DataFrame, amount: str = "sale_amount") -> DataFrame:
    """Effect of every condition on a sale, products and other conditions equal, per period.

    ``rows`` are valid sales with their period; those without an amount are
    left out, repeated ones count each time, and a missing product is one
    product.  One row per period and level that occurs.  ``effect`` is null
    where the sales cannot tell it from others.
    """
    # Products have few combinations of levels, so a hot product is a few dozen rows from here on.
    cells = measured(rows, amount).where("cents IS NOT NULL").groupBy(
        *PERIOD_KEY, "product_id", *[band().alias(name) for name, band in BANDS.items()]
    ).agg(F.sum("n").cast("double").alias("n"), (F.sum("cents") / 100).alias("total"))
    levels = F.array(*[(F.col(factor) == level).cast("int") for factor, level in LEVELS])
    has = [F.get("levels", F.lit(i)) for i in range(len(LEVELS))]
    per_product = cells.withColumn("levels", levels).groupBy(*PERIOD_KEY, "product_id").agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.collect_set("levels").alias("seen"),
        *[F.sum(x * F.col("n")).alias(f"n_{i}") for i, x in enumerate(has)],
        *[F.sum(x * F.col("total")).alias(f"total_{i}") for i, x in enumerate(has)],
        *[F.sum(has[i] * has[j] * F.col("n")).alias(f"n_{i}_{j}") for i, j in PAIRS],
    )
    products = {f"p_{i}_{j}": F.col(f"n_{i}_{j}") - F.col(f"n_{i}") * (F.col(f"n_{j}") / F.col("n")) for i, j in PAIRS}
    amounts = {f"a_{i}": F.col(f"total_{i}") - F.col(f"n_{i}") * (F.col("total") / F.col("n")) for i in range(len(LEVELS))}
    counts = {f"r_{i}": F.col(f"n_{i}") for i in range(len(LEVELS))}
    sums = products | amounts | counts

    # A product's numbers go with one of its steps, so that they count once.
    step = F.zip_with("combination", F.array_min("seen"), lambda x, y: x - y)
    steps = (
        per_product.select(*PERIOD_KEY, "seen", *[c.alias(name) for name, c in sums.items()], F.posexplode("seen").alias("place", "combination"))
        .groupBy(*PERIOD_KEY, step.alias("step"))
        .agg(*[F.sum(F.when(F.col("place") == 0, F.col(name)).otherwise(0.0)).alias(name) for name in sums])
    )
    per_period = steps.groupBy(*PERIOD_KEY).agg(
        F.collect_list("step").alias("steps"),
        *[F.array(*[F.sum(name) for name in part]).alias(kind) for kind, part in (("products", products), ("amounts", amounts), ("sales_rows", counts))],
    )
    kinds = "report_type string, report_date string, factor string, level string, effect double, sales_rows double"
    solved = per_period.mapInPandas(_solved, kinds)
    return solved.withColumn("sales_rows", F.col("sales_rows").cast("long")).where("sales_rows > 0")
