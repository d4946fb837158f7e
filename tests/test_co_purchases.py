"""Product pairs against a count of all pairs, and how much of a table is paired for them."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

from tillroll.operators import analyses

WEEK = ("weekly", "2024-01-07")


def test_products_that_cannot_be_ranked_are_not_paired(spark, monkeypatch):
    # Products 1 to 6 are sold every day, 100 others on one day each; a basket may repeat a product.
    rows = [(*WEEK, store, dt.date(2024, 1, day), product, 1.0) for store in (1, 2) for day in range(1, 8)
            for product in [*range(1, 7), 1, *range(100 * day + store, 100 * day + 100, 14)]]
    sales = spark.createDataFrame(rows, "report_type string, report_date string, store_id long, day date, product_id long, sale_amount double")
    paired = []
    count = analyses._shared_days
    monkeypatch.setattr(analyses, "LEADERS", 10)
    monkeypatch.setattr(analyses, "_shared_days", lambda items: paired.append(items) or count(items))
    found = analyses.co_purchases(sales).orderBy("rank").collect()

    baskets = defaultdict(set)
    for *_, store, day, product, _ in rows:
        baskets[store, day].add(product)
    days = Counter(product for basket in baskets.values() for product in basket)
    shared = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    best = sorted(shared.items(), key=lambda pair: (-pair[1], pair[0]))[:10]
    assert [tuple(row)[2:] for row in found] == [
        (rank, a, b, n, days[a], days[b], n * len(baskets) / (days[a] * days[b])) for rank, ((a, b), n) in enumerate(best, 1)]
    assert {row[0] for row in paired[-1].select("product_id").distinct().collect()} == set(range(1, 7))


def test_a_period_with_few_pairs_lists_them_all(spark):
    rows = [(*WEEK, 1, dt.date(2024, 1, 1), product, 1.0) for product in (3, 1, 2)]
    sales = spark.createDataFrame(rows, "report_type string, report_date string, store_id long, day date, product_id long, sale_amount double")
    found = analyses.co_purchases(sales).orderBy("rank").collect()
    assert [(row["product_a"], row["product_b"], row["shared_days"]) for row in found] == [(1, 2, 1), (1, 3, 1), (2, 3, 1)]
