import datetime
import random
from decimal import Decimal
from itertools import islice

from tallyworks.operators.costing import fifo_profit
from tests.support.compare import assert_rows

LEDGER_SCHEMA = "moved_at timestamp_ntz, movement_id bigint, item_id bigint, kind string, qty int, unit_price decimal(14,2)"
NOON = datetime.datetime(2025, 11, 1, 12)


def expected_fifo_costs(movements):
    for item_id in {movement[2] for movement in movements}:
        ledger = sorted(movement for movement in movements if movement[2] == item_id)
        unit_cost_queue = (price for *_, qty, price in ledger for _ in range(qty))
        for moved_at, movement_id, _, kind, qty, price in ledger:
            costs = [
                cost
                for cost in islice(unit_cost_queue, max(-qty, 0))
                if cost is not None
            ]
            if kind == "sale" and qty < 0:
                revenue = None if price is None else -qty * price
                uncosted_qty = -qty - len(costs)
                profit = (
                    None if revenue is None or uncosted_qty else revenue - sum(costs)
                )
                yield movement_id, item_id, moved_at, -qty, revenue, sum(
                    costs
                ), uncosted_qty, profit


def test_costs_match_unit_level_fifo_reference(frame, as_if_large):
    rng = random.Random(5)
    movements = [
        (
            NOON + datetime.timedelta(days=rng.randrange(40)),
            movement_id,
            rng.choice([10, 10, rng.randrange(20)]),
            rng.choice(["sale", "sale", "adjustment"]),
            rng.choice([-9, -3, -1, -1, 0, 1, 2, 11]),
            rng.choice([None, Decimal(0), *[Decimal(rng.randrange(10**6)) / 100] * 6]),
        )
        for movement_id in range(900)
    ]
    assert_rows(
        fifo_profit(frame(LEDGER_SCHEMA, movements)), expected_fifo_costs(movements)
    )


def test_preserves_precision_at_max_quantity_and_price(frame):
    max_qty, price = 2**31, Decimal("999999999999.99")
    movements = [
        (NOON, 1, 1, "sale", -max_qty, price),
        (NOON, 2, 1, "purchase", max_qty - 1, price),
    ]
    assert_rows(
        fifo_profit(frame(LEDGER_SCHEMA, movements)),
        [(1, 1, NOON, max_qty, max_qty * price, (max_qty - 1) * price, 1, None)],
    )


def test_empty_ledger_returns_no_rows(frame):
    assert fifo_profit(frame(LEDGER_SCHEMA, [])).isEmpty()
