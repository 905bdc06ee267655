import random
from itertools import accumulate

import pytest

from tallyworks.operators.ordering import (
    fill_forward,
    add_previous_value,
    add_row_numbers,
    add_running_total,
)
from tests.support.compare import assert_rows
from tests.support.plans import largest_partition_share

pytestmark = pytest.mark.usefixtures("as_if_large")

# Include a skewed group that spans most range partitions and a group with a null key.
GROUP_SIZES = {"first": 3, "hot": 400, None: 150, "single": 1}


@pytest.fixture
def groups():
    rng = random.Random(3)
    return {
        name: [rng.choice([None, -2, 0, 5]) for _ in range(size)]
        for name, size in GROUP_SIZES.items()
    }


@pytest.fixture
def rows(frame, groups):
    rows = [
        (name, 10 * i, value)
        for name, values in groups.items()
        for i, value in enumerate(values)
    ]
    return frame(
        "name string, at int, value int", random.Random(4).sample(rows, len(rows))
    )


def build_expected_rows(groups, compute_columns):
    return [
        (name, 10 * i, value, *derived_values)
        for name, values in groups.items()
        for i, (value, *derived_values) in enumerate(
            zip(values, *compute_columns(values))
        )
    ]


def test_row_numbers(rows, groups):
    expected = build_expected_rows(
        groups, lambda values: [range(1, len(values) + 1), [len(values)] * len(values)]
    )
    assert_rows(add_row_numbers(rows, ["at"], ["name"]), expected)


def test_running_total(rows, groups):
    expected = build_expected_rows(
        groups, lambda values: [accumulate(value or 0 for value in values)]
    )
    assert_rows(add_running_total(rows, "value", ["at"], ["name"], "total"), expected)


def test_previous_value(rows, groups):
    expected = build_expected_rows(groups, lambda values: [[None, *values]])
    assert_rows(
        add_previous_value(rows, "value", ["at"], ["name"], "previous"), expected
    )


def test_fill_forward_propagates_across_all_null_partitions(frame):
    known = {("hot", 5): 1, ("hot", 390): 2, (None, 1): 3}
    rows = [
        (name, at, known.get((name, at)))
        for name, size in GROUP_SIZES.items()
        for at in range(size)
    ]
    expected = [
        (
            name,
            at,
            max(
                (
                    v
                    for (group, start), v in known.items()
                    if group == name and start <= at
                ),
                default=None,
            ),
        )
        for name, at, _ in rows
    ]
    assert_rows(
        fill_forward(
            frame("name string, at int, value int", rows), "value", ["at"], ["name"]
        ),
        expected,
    )


def test_skewed_group_is_split_across_partitions(rows):
    totals_df = add_running_total(rows, "value", ["at"], ["name"], "total")
    assert largest_partition_share(totals_df.filter("name = 'hot'")) < 0.7


def test_empty_input(rows):
    assert add_row_numbers(rows.limit(0), ["at"]).isEmpty()
    assert add_running_total(rows.limit(0), "value", ["at"], [], "total").isEmpty()
