"""Synthetic raw tables that cover as many edge cases as possible in a few hundred rows."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests.support import spell

# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
COUNTRIES = [
    *["Valdoria"] * 5,
    *["North Kestria"] * 4,
    None,
    "",
    "All",
    "d'Or",
    "Ａ",
    "𝐀",
]
GROUPS = [
    *["Skin Care"] * 6,
    None,
    "",
    "All",
    "Unknown",
    " Skin Care",
    'a "b", c',
    "肌ケア",
]
HOT_CUSTOMER = 7

HAND_MADE_SPELLS = [
    # Spells that start before the Unix epoch, span many bitmask blocks, or end on the maximum date.
    spell(101, 9001, "1968-12-30", "1970-01-05"),
    spell(101, 9002, "2009-03-01", "2021-02-28"),
    spell(102, 9003, "2019-01-31", "9999-12-31"),
    # Boundary cases for the snapshot date, the active window and the daily mart's start date.
    spell(103, 9004, "07-01", "07-15"),
    spell(104, 9005, "07-16", "07-16"),
    spell(105, 9006, "08-16", "08-16"),
    spell(106, 9007, "08-17", "08-31"),
    spell(107, 9008, "09-05", "10-05"),
    spell(108, 9009, "2022-11-01", "2022-11-30"),
    spell(109, 9010, "2022-11-01", "2022-12-01"),
    spell(110, 9011, "2023-01-31", "2023-02-01"),
    # Minimum and maximum bigint IDs, and a subscription that has only malformed rows.
    spell(-(2**63), 2**63 - 1, "01-01", "03-01"),
    spell(2**63 - 1, 0, "02-29", "09-30"),
    spell(111, 9012, None, None),
    spell(111, 9012, "03-02", "03-01"),
    # A chain of shared subscriptions whose first owner is missing from the customers table.
    *[
        spell(customer_id, 9100 + i, "05-01", "06-01")
        for i in range(6)
        for customer_id in (-6 + i, -5 + i)
    ],
]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate rows for all six raw tables."""
    rng = random.Random(seed)
    customers = [
        (customer_id, rng.choice(COUNTRIES))
        for customer_id in [*range(-4, 90), -(2**63), 2**63 - 1]
    ]
    customers += [(customer_id, "North Kestria") for customer_id in range(101, 112)] + [
        (112, "Never active")
    ]
    acq_orders = [(rng.randrange(95), rng.choice(GROUPS)) for _ in range(130)]
    activity = _generate_spells(rng, 420, last_customer=100) + HAND_MADE_SPELLS
    late_spells = _generate_spells(rng, 70, last_customer=130) + rng.sample(
        activity, 12
    )
    customer_updates = [
        (rng.randrange(80, 130), rng.choice(COUNTRIES)) for _ in range(45)
    ]
    return {
        "customers": customers,
        "acq_orders": acq_orders,
        "activity": activity + rng.sample(activity, 25),
        "customers_delta": _simulate_loads(rng, customer_updates),
        "acq_orders_delta": _simulate_loads(
            rng, [(customer_id, rng.choice(GROUPS)) for customer_id in range(0, 130, 9)]
        ),
        "activity_delta": _simulate_loads(rng, late_spells),
    }


def _generate_spells(rng: random.Random, count: int, last_customer: int) -> list[tuple]:
    """Generate spells that often overlap, adjoin or start shortly after the previous spell."""
    rows, customer_id, end = [], 0, date(2023, 1, 1)
    for _ in range(count):
        if rng.random() < 0.45:
            customer_id = (
                HOT_CUSTOMER if rng.random() < 0.25 else rng.randrange(last_customer)
            )
            start = date(2022, 6, 1) + timedelta(days=rng.randrange(860))
        else:
            start = end + timedelta(
                days=rng.choice([-40, -5, 0, 1, 2, 7, 8, 30, 31, 45, 70])
            )
        end = start + timedelta(days=rng.choice([0, 0, 3, 27, 30, 31, 60, 95, 400]))
        subscription_id = (
            rng.randrange(40)
            if rng.random() < 0.06
            else customer_id * 10 + rng.randrange(3)
        )
        date_ranges = [(start, end), (None, end), (start, None), (end, start)]
        rows.append(
            (customer_id, subscription_id, *rng.choices(date_ranges, [40, 1, 1, 1])[0])
        )
    return rows


def _simulate_loads(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate some rows and assign a few load timestamps around midnight to produce ties."""
    load_times = [
        datetime(2024, 8, 17, 23, 59),
        datetime(2024, 8, 18),
        datetime(2024, 9, 16, 0, 30),
    ]
    return [(*row, rng.choice(load_times)) for row in rows + rng.sample(rows, 6)]
