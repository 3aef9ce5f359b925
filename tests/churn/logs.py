"""Synthetic event logs."""

import datetime as dt
import math
import random

from tests.support import make_event, utc

START = utc("2018-09-01")


def make_skewed_log(n_users: int = 6, n_events: int = 900) -> list[dict]:
    """Generate events on a six-hour grid to cover ties and window bounds. User 0 is a hot key."""
    rng = random.Random(5)
    pages = ["NextSong"] * 5 + [
        "Thumbs Up",
        "Thumbs Down",
        "Roll Advert",
        "Submit Downgrade",
    ]
    rows = []
    for event_index in range(n_events):
        step = rng.randrange(4 * 80)
        rows.append(
            make_event(
                rng.choice([0, rng.randrange(n_users)]),
                START + dt.timedelta(hours=6 * step),
                (
                    "Cancellation Confirmation"
                    if event_index % 400 == 399
                    else rng.choice(pages)
                ),
                session_id=step // 12 + rng.choice([0, 0, 1, 9]),
                item_in_session=event_index,
                status=rng.choice([200, 307, 404, None]),
                level=rng.choice(["free", "paid", "paid", None]),
                gender=rng.choice(["F", "F", None]),
                location=rng.choice(["Town, AA", "Town, BB", None]),
                artist=rng.choice([*"abcdefghijklmnop", "", None]),
                song=rng.choice([str(rng.randrange(60)), None]),
                length=rng.choice([rng.uniform(60, 400), math.nan, math.inf, None]),
                registration=rng.choice([START, START + dt.timedelta(days=3), None]),
            )
        )
    return rows + rows[:40]


def make_log_with_churn_signal(n_users: int = 90) -> list[dict]:
    """Generate a log in which every third user churns after nine days of Thumbs Down events."""
    rng = random.Random(6)
    rows = []
    for user_id in range(n_users):
        is_churner = user_id % 3 == 0
        user_attrs = {
            "registration": START,
            "level": rng.choice(["free", "paid", None]),
        }
        for day in range(0, 70, 2):
            page = (
                "Thumbs Down"
                if is_churner and day > 60
                else rng.choice(["NextSong", "Thumbs Up"])
            )
            ts = START + dt.timedelta(days=day, minutes=user_id)
            rows.append(
                make_event(
                    user_id, ts, page, session_id=day, length=200.0, **user_attrs
                )
            )
        if is_churner:
            ts = START + dt.timedelta(days=70)
            rows.append(
                make_event(
                    user_id,
                    ts,
                    "Cancellation Confirmation",
                    session_id=70,
                    **user_attrs
                )
            )
    return rows
