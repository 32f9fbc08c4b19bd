"""Buying periods equal a plain loop, and estimates of active customers stay
near the exact counts."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tierhouse.plans.customer_activity import active_customers, buying_periods, customers_between, daily_customers

SALES = "sls_cust_id long, sls_order_dt date, sls_ord_num string, sls_sales int"
START = dt.date(2024, 1, 1)


def made_up_sales(lines: int, customers: int, days: int, seed: int = 4) -> list[tuple]:
    """Made-up lines; one customer has a third of them."""
    pick = random.Random(seed)
    return [(pick.choice([1, pick.randint(2, customers), pick.randint(2, customers), None][:3 + (i % 50 == 0)]),
             None if i % 40 == 0 else START + dt.timedelta(pick.randint(0, days)),
             pick.choice([None, f"SO{pick.randint(1, lines // 3)}"]), pick.choice([None, 5, -3, 100]))
            for i in range(lines)]


@pytest.mark.parametrize("gap", [0, 5, 30])
def test_periods_equal_a_loop(spark, gap):
    rows = made_up_sales(600, 40, 400)
    by_customer = defaultdict(list)
    for customer, day, order, amount in rows + rows[:50]:
        if customer is not None and day is not None:
            by_customer[customer].append((day, order, amount or 0))
    expected = set()
    for customer, lines in by_customer.items():
        runs = []
        for line in sorted(lines, key=lambda x: x[0]):
            if not runs or (line[0] - runs[-1][-1][0]).days > gap:
                runs.append([])
            runs[-1].append(line)
        for n, run in enumerate(runs, 1):
            pause = (run[0][0] - runs[n - 2][-1][0]).days if n > 1 else None
            expected.add((customer, n, run[0][0], run[-1][0], len({o for _, o, _ in run} - {None}),
                          sum(a for *_, a in run), pause))
    found = buying_periods(spark.createDataFrame(rows + rows[:50], SALES), gap).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_active_customers_are_near_the_exact_counts(spark):
    rows = [r for r in made_up_sales(30_000, 6_000, 120) if r[1] is None or not 40 < (r[1] - START).days < 55]
    by_day = defaultdict(set)
    for customer, day, *_ in rows:
        if customer is not None and day is not None:
            by_day[day].add(customer)
    summaries = daily_customers(spark.createDataFrame(rows, SALES))
    found = {r.day: tuple(r)[1:] for r in active_customers(summaries, (1, 7, 30, 100)).collect()}
    first, last = min(by_day), max(by_day)
    assert found.keys() == {first + dt.timedelta(i) for i in range((last - first).days + 1)}
    for day, estimates in found.items():
        for length, estimate in zip((1, 7, 30, 100), estimates, strict=True):
            exact = len(set().union(*[by_day.get(day - dt.timedelta(i), set()) for i in range(length)]))
            assert abs(estimate - exact) <= max(1, 0.05 * exact), (day, length)
    exact = len(set().union(*[own for day, own in by_day.items() if dt.date(2024, 1, 20) <= day <= dt.date(2024, 3, 9)]))
    assert customers_between(summaries, "2024-01-20", "2024-03-09").first()[0] == pytest.approx(exact, rel=0.05)
    assert active_customers(daily_customers(spark.createDataFrame([], SALES))).count() == 0
