"""Effects of conditions on sales against a full regression with one column per product."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators.analyses import BANDS
from tillroll.operators.drivers import LEVELS, sales_drivers
from tillroll.operators.periods import MONTHLY, period_rows
from tillroll.plans import report_jobs
from tests.conftest import data_dir

COLUMNS = "dt string, product_id long, sale_amount double, holiday_flag double, precpt double, avg_temperature double, discount double"


def direct(sales):
    """Every effect by least squares over all products' columns; None where leaving its column out loses no rank."""
    rows = period_rows(sales, MONTHLY).where("sale_amount IS NOT NULL").select(
        "report_date", "product_id", "sale_amount", *[band().alias(name) for name, band in BANDS.items()]).toPandas()
    found = {}
    for month, part in rows.groupby("report_date"):
        ids = part["product_id"].astype(object).where(part["product_id"].notna(), "none")
        products = (ids.to_numpy()[:, None] == ids.unique()[None, :]).astype(float)
        levels = np.array([(part[factor] == level).to_numpy(float) for factor, level in LEVELS]).T
        # Sales with their product's level taken out leave the same effects and a small matrix for the ranks.
        means = products / products.sum(axis=0)
        inside = levels - products @ (means.T @ levels)
        amounts = part["sale_amount"].to_numpy(float)
        effects = np.linalg.lstsq(inside, amounts - products @ (means.T @ amounts), rcond=1e-9)[0]
        rank = np.linalg.matrix_rank(inside, tol=1e-7)
        for i, name in enumerate(LEVELS):
            if levels[:, i].any():
                known = np.linalg.matrix_rank(np.delete(inside, i, axis=1), tol=1e-7) < rank
                found[(month, *name)] = (effects[i] if known else None, int(levels[:, i].sum()))
    return found


def result(df):
    return {(r["report_date"], r["factor"], r["level"]): (r["effect"], r["sales_rows"]) for r in df.collect()}


def assert_close(got, want):
    assert got.keys() == want.keys()
    for key, (effect, n) in want.items():
        assert got[key] == (None if effect is None else pytest.approx(effect, rel=1e-6, abs=1e-6), n), key


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drivers_match_a_direct_regression(spark, folder):
    root = data_dir(folder)
    want = direct(report_jobs.sales_table(spark, root))
    assert want
    assert_close(result(report_jobs.sales_drivers_monthly(spark, root)), want)


def test_effects_are_told_apart_from_products(spark):
    # Product 1 is dear and sells on holidays; a holiday adds 2 and rain takes 3.  February has no dry day.
    sales = [("2024-01-0%d" % day, product, price + 2 * holiday - 3 * rain, float(holiday), 9.0 * rain, 20.0, 0.0)
             for product, price, days in ((1, 100.0, [(1, 0), (1, 1), (0, 0), (1, 0)]), (None, 5.0, [(0, 0), (0, 1), (1, 1)]))
             for day, (holiday, rain) in enumerate(days, 1)]
    sales += [("2024-02-01", 1, 50.0, 0.0, 9.0, 20.0, 0.0), ("2024-02-02", 1, 54.0, 1.0, 9.0, 20.0, 0.0), ("2024-02-03", 2, None, 0.0, 0.0, 40.0, 0.0)]
    df = spark.createDataFrame(sales, COLUMNS)
    want = {
        ("2024-01", "day_type", "Holiday"): (2.0, 4),
        ("2024-01", "weather", "Rainy"): (-3.0, 3),
        ("2024-02", "day_type", "Holiday"): (4.0, 1),
        ("2024-02", "weather", "Rainy"): (None, 2),
    }
    assert_close(result(sales_drivers(period_rows(df, MONTHLY))), want)
    dearer = df.withColumn("sale_amount", F.when(F.col("product_id") == 1, F.col("sale_amount") + 70).otherwise(F.col("sale_amount")))
    assert_close(result(sales_drivers(period_rows(dearer, MONTHLY))), want)
    assert not result(sales_drivers(period_rows(df, MONTHLY).where("false")))
