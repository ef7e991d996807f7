"""Related merchants against a count over all pairs of merchants."""

from itertools import permutations

import pytest

from ledgerlake.operators import merchants
from ledgerlake.operators.models import resolved_merchant_key
from ledgerlake.plans.current import current_transactions
from tests.support import data_dir


def _brute_force(pairs, k=10):
    customers = {}
    for customer, merchant in pairs:
        if customer is not None and merchant is not None:
            customers.setdefault(merchant, set()).add(customer)
    found = {}
    for a, b in permutations(customers, 2):
        shared = len(customers[a] & customers[b])
        if shared:
            found.setdefault(a, []).append((-shared / len(customers[a] | customers[b]), b, shared))
    return {
        (a, rank, b, shared, -share)
        for a, others in found.items()
        for rank, (share, b, shared) in enumerate(sorted(others)[:k], 1)
    }


@pytest.mark.parametrize("held", [50, merchants.HELD_PAIRS])
def test_small_shops(spark, held):
    # With few held pairs, tasks pass their counts on in many steps.
    rows = [(f"C{i % 7}", f"shop{'abcdefghijklmnop'[(i * i) % 13]}") for i in range(60)]
    rows += [*rows[:5], ("C1", None), (None, "shopa"), ("C9", "lonely")]
    found = merchants.related_merchants(spark.createDataFrame(rows, "customer_id string, merchant string"), held_pairs=held)
    assert {tuple(r) for r in found.collect()} == _brute_force(rows)
    assert "lonely" not in {r["merchant_key"] for r in found.collect()}
    assert merchants.related_merchants(spark.createDataFrame([], "customer_id string, merchant string")).isEmpty()


def test_current_transactions(spark):
    rows = current_transactions(spark, data_dir("sf0.001"))
    pairs = rows.select("customer_id", resolved_merchant_key("merchant")).distinct().collect()
    assert {tuple(r) for r in merchants.related_merchants(rows).collect()} == _brute_force(pairs)
