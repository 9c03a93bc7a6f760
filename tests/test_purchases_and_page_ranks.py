"""Purchases behind returns, products bought together, and page ranks."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from quarry.plans import clickstream, retail_purchases
from quarry.session import load_table
from tests.conftest import ORACLE_DIRS, assert_same_bag, data_dir


@pytest.mark.parametrize("which", ORACLE_DIRS)
def test_return_purchases_match_sql(spark, which):
    base = data_dir(which)
    assert_same_bag(retail_purchases.retail_return_purchases(spark, base), retail_purchases.RETURN_PURCHASES_SQL, base)


def test_a_return_takes_back_the_latest_purchase_before_it(spark):
    # made-up lines: (invoice, product, quantity, time, customer)
    lines = [
        (1, "a", 2, "1/1/2024 9:00", 7), (2, "a", 1, "1/2/2024 9:00", 7), (3, "a", 1, "1/2/2024 9:00", 7), (None, "a", 1, "1/3/2024 9:00", 7),
        (4, "a", -1, "1/2/2024 9:00", 7), (5, "a", -1, "1/2/2024 9:01", 7), (5, "a", -1, "1/2/2024 9:01", 7), (6, "a", -1, "1/4/2024 9:00", 7),
        (7, "a", -1, "1/4/2024 9:00", None), (8, "a", -1, "soon", 7), (9, "A", -1, "1/4/2024 9:00", 7),
    ]
    table = spark.createDataFrame(lines, "invoice_no long, stock_code string, quantity int, invoice_date string, customer_id long")
    found = retail_purchases.return_purchases(table.repartition(3)).collect()
    days = Counter((r.invoice_no, r.purchase_invoice_no, r.purchase_ts and r.purchase_ts.day) for r in found)
    assert days == {(4, 1, 1): 1, (5, 3, 2): 2, (6, None, 3): 1, (7, None, None): 1, (8, None, None): 1, (9, None, None): 1}


def sets_of(lines, share):
    baskets = {}
    for r in lines:
        if r.quantity and r.quantity > 0 and r.invoice_no is not None and r.stock_code is not None:
            baskets.setdefault(r.invoice_no, set()).add(r.stock_code)
    found, grown = {}, {(item,) for items in baskets.values() for item in items}
    while grown:
        counts = {c: sum(items.issuperset(c) for items in baskets.values()) for c in grown}
        frequent = {c: n for c, n in counts.items() if 1000 * n >= round(1000 * share) * len(baskets)}
        found |= frequent
        grown = {a + b[-1:] for a, b in combinations(sorted(frequent), 2) if a[:-1] == b[:-1]}
    return found


@pytest.mark.parametrize("which,share", [("sf0.001", 0.05), ("sf0.001", 0.03), ("odd", 0.05)])
def test_products_together_match_counted_sets(spark, which, share):
    found = retail_purchases.retail_products_together(spark, data_dir(which), share).collect()
    assert {tuple(r["items"]): r.invoices for r in found} == sets_of(load_table(spark, data_dir(which), "retail_lines").collect(), share)


def test_products_on_exactly_the_least_share_count(spark):
    rows = [(i, "a", 1) for i in range(100)] + [(i, "b", 1) for i in range(7)] + [(i, "c", 1) for i in range(6)] + [(1, "b", 5), (None, "c", 1), (8, "c", -1)]
    table = spark.createDataFrame(rows, "invoice_no long, stock_code string, quantity int")
    found = {tuple(r["items"]): (r.invoices, r.share) for r in retail_purchases.products_together(table, 0.07).collect()}
    assert found == {("a",): (100, 1.0), ("b",): (7, 0.07), ("a", "b"): (7, 0.07)}
    assert retail_purchases.products_together(table.where("quantity > 9")).count() == 0


def solved_ranks(rows):
    clicks = Counter()
    for r in rows:
        if r.prev_id is not None and r.curr_id is not None and r.n >= 1:
            clicks[r.prev_id, r.curr_id] += r.n
    pages = sorted({p for pair in clicks for p in pair})
    at = {p: i for i, p in enumerate(pages)}
    moves = np.zeros((len(pages), len(pages)))
    for (a, b), n in clicks.items():
        moves[at[b], at[a]] = n
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.where(out > 0, out, 1), 1 / len(pages))
    return dict(zip(pages, np.linalg.solve(np.eye(len(pages)) - 0.85 * moves, np.full(len(pages), 0.15 / len(pages)))))


@pytest.mark.parametrize("which", ORACLE_DIRS)
def test_page_ranks_solve_their_equations(spark, which):
    expected = solved_ranks(load_table(spark, data_dir(which), "clickstream").collect())
    found = {r.page_id: r.page_rank for r in clickstream.clickstream_page_rank(spark, data_dir(which)).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[p] / expected[p] - 1) < 1e-3 for p in found)


def test_page_ranks_of_loops_and_dead_ends(spark):
    rows = [(1, 1, 3), (1, 2, 1), (2, 3, 5), (3, 2, 5), (4, 5, 1), (4, 5, 1), (6, 6, 9), (None, 1, 4), (1, None, 4), (7, 8, 0)]
    table = spark.createDataFrame(rows, "prev_id int, curr_id int, n int")
    expected = solved_ranks(table.collect())
    found = {r.page_id: r.page_rank for r in clickstream.page_ranks(table).collect()}
    assert found.keys() == expected.keys() == {1, 2, 3, 4, 5, 6}
    assert all(abs(found[p] / expected[p] - 1) < 1e-3 for p in found) and abs(sum(found.values()) - 1) < 1e-9
    assert clickstream.page_ranks(table.where("n = 0")).count() == 0
