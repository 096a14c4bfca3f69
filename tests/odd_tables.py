"""Test tables for a small retail chain, covering every edge case the schemas allow.

All names, figures and corrupted lines are synthetic.
"""

from __future__ import annotations

import math
from datetime import date, datetime, time, timedelta
from itertools import product
from pathlib import Path
from random import Random

from tests.builders import day, make_file_lines, write_tables

# The last two store IDs sort in opposite orders by code point and by UTF-16 code unit.
STORES = ["S1", "S2", "s1", "", "Ａ", "\U0001f34e"]
PRODUCTS = ["P1", "P1 ", "P2", "P:3", "P4", "Ñ5", "P/6"]
CITIES = ["Quorvana", "Quorvana", "quorvana ", "Østby", "", None]
CATEGORIES = [
    "drinks",
    "sweets",
    "bakery",
    "bazaar",
    "fruit",
    "frozen",
    "DRINKS",
    "Sin categoria",
    "",
    None,
]
NAMES = [
    "plain",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "null",
    "#1",
    "",
    None,
]
MODELS = ["linear", "boosted_trees", "random_forest", "Zeta", "alpha"]
DAYS = [
    day(offset)
    for offset in (*range(-20, 9), -300, -48, -47, 40, 47, 54, 61, 80, 81, 82, 91)
]

_CELLS = {
    "date": (
        ["2026-01-02", "2026-01-03", " 2025-12-21 ", "2025-10-01"],
        ["2026-02-30", "2026-1-5", "1/2/2026", ""],
    ),
    "store": (["S1", " S2", '"S1"', "S9"], ["", '""', "  "]),
    "product": (["P1", "P2 ", '" P4"', "Ñ5"], ["", '" "']),
    "text": (
        ["drinks", '"a, ""b"""', "", "two  words", "\tß"],
        ['stray"quote', '"open', '"a"b', ' "padded"'],
    ),
    "integer": (
        ["7", "-3", "+0", "007", ""],
        ["1.0", "1e2", "n/a", "3000000000", "9223372036854775808", "٣"],
    ),
    "double": (
        ["2.5", ".5", "0.", "3e2", "-2.5e-1", "10", "12"],
        ["nan", "Infinity", "1e999", '"12,5"', "1d", ""],
    ),
    "priority": (["ALTA", "MEDIA", "BAJA"], ["alta", ""]),
}
_SOURCE_LAYOUTS = {
    "sales": "date store text text product text text integer double double integer",
    "weather": "date store text double double",
    "promotions": "date product integer double text",
    "events": "date store text double",
    "unknown": "date text",
}
_RESULT_LAYOUTS = {
    "forecasts": "date store product text double double double text",
    "metrics": "text double double double date",
    "replenishment": "store product text double integer double double priority",
    "unknown": "integer",
}


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write the edge-case tables and return the output directory."""
    rng = Random(seed)
    choice = rng.choice
    series_keys = [pair for pair in product(STORES, PRODUCTS) if rng.random() < 0.5]
    numbers = [0.0, -0.0, 0.5, 2.5, -2.5, 11.0, 12.0, 24.0, 31.25, None]
    weather = [
        dict(
            sale_date=sale_date,
            store_id=store_id,
            avg_temp=choice(numbers),
            rain_mm=choice(numbers),
        )
        for sale_date, store_id in _generate_keys(rng, [*DAYS, None], STORES)
    ]
    promotions = [
        dict(
            sale_date=sale_date,
            product_id=product_id,
            promo_active=choice([0, 0, 1, 2, None]),
            discount=choice([0.0, 0.0, 0.15, 0.125, None]),
            promo_type=choice(["none", "multibuy", None]),
        )
        for sale_date, product_id in _generate_keys(rng, [*DAYS, None], PRODUCTS)
    ]
    events = [
        dict(
            sale_date=sale_date,
            city=city,
            event_name=choice(["none", *NAMES]),
            event_impact=choice([0.0, 0.25, -1.5, None]),
        )
        for sale_date, city in _generate_keys(rng, [*DAYS, None], CITIES[1:-1])
    ]
    predictions = [*numbers, 25.0, math.nan, math.inf]
    scores = [
        dict(
            model=model,
            sale_date=sale_date,
            store_id=store_id,
            product_id=product_id,
            category=choice(CATEGORIES[-3:]),
            prediction=choice(predictions),
        )
        for model, sale_date, (store_id, product_id) in _generate_keys(
            rng, MODELS, DAYS[5:16], series_keys
        )
    ]
    return write_tables(
        output_dir,
        daily_sales=_generate_versioned_records(rng, _generate_sales(rng, series_keys)),
        store_weather=_generate_versioned_records(rng, weather),
        promotions=_generate_versioned_records(rng, promotions),
        city_events=_generate_versioned_records(rng, events),
        model_scores=_generate_versioned_records(rng, scores),
        stores=[
            dict(
                store_id=store_id,
                city=city,
                demand_factor=choice([0.5, 1.0, 1.25, None]),
            )
            for store_id, city in zip(STORES, CITIES[1:], strict=False)
        ],
        products=[
            dict(
                product_id=product_id,
                category=choice(CATEGORIES),
                base_units=choice(numbers),
                list_price=choice(numbers),
            )
            for product_id in PRODUCTS[:-1]
        ],
        published_forecasts=_generate_forecasts(rng, [*series_keys, ("S9", "P9")]),
        api_requests=_generate_requests(rng),
        landing_lines=_lines(rng, _SOURCE_LAYOUTS),
        result_lines=_lines(rng, _RESULT_LAYOUTS),
    )


def _generate_keys(rng: Random, *dimensions: list) -> list[tuple]:
    """Return the Cartesian product of the dimensions, with about 20% of keys dropped and 20% duplicated."""
    return [
        key for key in product(*dimensions) for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]


def _generate_versioned_records(rng: Random, records: list[dict]) -> list[dict]:
    """Assign random record IDs, duplicate some rows to simulate replays, and shuffle the result."""
    record_ids = rng.sample(range(-100, 10 * len(records)), len(records))
    rows = [
        record | {"record_id": record_id}
        for record, record_id in zip(records, record_ids, strict=True)
    ]
    rows += rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _generate_sales(rng: Random, series_keys: list[tuple[str, str]]) -> list[dict]:
    choice = rng.choice
    keys = _generate_keys(rng, [*DAYS, None], series_keys)
    keys += [(day(3), ("new store", "new product")), (day(-5), ("S1", "sold once"))]
    hot_key_copies = [(day(2), series_keys[0])] * (len(keys) // 2)
    return [
        dict(
            sale_date=sale_date,
            store_id=store_id,
            store_name=choice(NAMES),
            city=choice(CITIES),
            product_id=product_id,
            product_name=choice(NAMES),
            category=choice(CATEGORIES),
            units_sold=choice([*range(-2, 30), 0, 0, None, None, None, 5000]),
            unit_price=choice([0.0, 0.05, 1.25, 2.675, None]),
            revenue=choice([0.0, 12.5, -3.75, 0.01, None]),
            stock_on_hand=choice([-4, 0, 3, 9, 20, 35, None, None]),
            received_at=datetime.combine(sale_date or day(0), time())
            + timedelta(choice([0, 1, 1, 1, 45, 80])),
        )
        for sale_date, (store_id, product_id) in keys + hot_key_copies
    ]


def _generate_forecasts(rng: Random, series_keys: list[tuple[str, str]]) -> list[dict]:
    forecast_dates = [
        date(2026, 1, day_of_month) for day_of_month in (1, 2, 3, 7, 8, 14, 22, 23)
    ]
    units = [-30.0, -2.0, 0.0, 2.5, 4.0, 10.0, 25.0, 45.0, 90.0, None]
    keys = _generate_keys(rng, forecast_dates, series_keys)
    return [
        dict(
            doc_id=doc_id,
            sale_date=sale_date,
            store_id=store_id,
            product_id=product_id,
            category=rng.choice(CATEGORIES[-4:]),
            model=rng.choice([*MODELS, None]),
            **{
                name: rng.choice(units)
                for name in ("predicted_units", "lower_units", "upper_units")
            },
        )
        for doc_id, (sale_date, (store_id, product_id)) in enumerate(
            rng.sample(keys, len(keys))
        )
    ]


def _generate_requests(rng: Random) -> list[dict]:
    choice = rng.choice
    endpoints = [
        "forecasts",
        "forecasts",
        "product_forecasts",
        "replenishment",
        "metrics",
        "demand_summary",
        "Metrics",
    ]
    requests = [
        dict(
            request_id=request_id,
            requested_at=datetime(2026, 1, 1),
            endpoint=choice(endpoints),
            store_id=choice([choice(STORES), None]),
            product_id=choice([choice(PRODUCTS), choice(PRODUCTS), "absent", "", None]),
            category=choice([choice(CATEGORIES[-4:]), None]),
            priority=choice(["ALTA", "MEDIA", "BAJA", "ALL", "", None, None]),
            row_limit=choice([-1, 0, 1, 3, 500, 501, 1000, 1001, None, None]),
        )
        for request_id in range(200)
    ]
    return requests + requests[::9]


def _lines(rng: Random, layouts: dict[str, str]) -> list[dict]:
    def generate_field(field_type: str) -> str:
        valid_values, invalid_values = _CELLS[field_type]
        return rng.choice(invalid_values if rng.random() < 0.07 else valid_values)

    rows = []
    for feed, layout in [*layouts.items()] * 2:
        lines = [",".join(map(generate_field, layout.split())) for _ in range(40)]
        lines += [
            None,
            "",
            "   ",
            "\t",
            ",",
            lines[0],
            f"{lines[1]},surplus",
            lines[2].rpartition(",")[0],
        ]
        rows += make_file_lines(feed, lines, first_id=len(rows) + 1)
    return rows
