import datetime

import pytest

from tallyworks.operators.visits import sessionize_events
from tests.support.compare import assert_rows

EVENTS_SCHEMA = (
    "event_id bigint, customer_id bigint, event_name string, event_ts timestamp_ntz"
)
# The clocks of the session's zone skip an hour at two o'clock on this night.
START = datetime.datetime(2025, 3, 9, 1, 45)
TICK = datetime.timedelta.resolution


@pytest.mark.parametrize("minutes", [0.5, 30, 3 * 24 * 60])
def test_only_a_gap_beyond_the_pause_ends_a_visit(frame, minutes):
    pause = datetime.timedelta(minutes=minutes)
    later = START + 3 * pause + TICK
    events = [
        (1, 7, "ViewProduct", START),
        (1, 7, "ViewProduct", START),
        (2, 7, "Payment", START + pause),
        (3, 7, "Login", START + 2 * pause),
        (3, 7, None, START + 2 * pause),
        (4, 7, "Checkout", later),
        (5, 7, None, later),
        (6, None, "Login", START),
    ]
    expected = [
        (7, 1, START, START + 2 * pause, 4, "Login", 2, True),
        (7, 2, later, later, 2, None, 0, False),
    ]
    assert_rows(
        sessionize_events(frame(EVENTS_SCHEMA, events), "customer_id", pause), expected
    )


def test_no_events_and_no_pause(frame):
    assert sessionize_events(frame(EVENTS_SCHEMA, []), "customer_id", TICK).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        sessionize_events(
            frame(EVENTS_SCHEMA, []), "customer_id", datetime.timedelta(0)
        )
