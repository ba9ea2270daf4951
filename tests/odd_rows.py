"""Generate small raw tables with random combinations of edge-case values.

All names, contact details, health data and corrupted text are synthetic. Each column is sampled from a
small set of values to produce duplicate keys, tied timestamps and rows with multiple data quality issues.
"""

import json
import math
from random import Random

_QUANTITIES = [
    "1",
    "2",
    " 3 ",
    "+4",
    "-1",
    "0",
    "007",
    "2147483647",
    "2147483648",
    "2.0",
    "1\n",
    "٣",
    "",
    None,
]
_AMOUNTS = [
    *["2.5", "2.50", " 5 ", "5.", ".5", "-1e3", "+1.25E+01", "0", "-0"],
    *[
        "NaN",
        "Infinity",
        "1e999",
        "$5",
        "1,200",
        "5d",
        "0x1p3",
        ".",
        "e3",
        "\t5",
        "5\n",
        "5\xa0",
        "",
        None,
    ],
]
# The second timestamp falls in New York's daylight saving time gap, and the third just after it.
_TIMES = [
    "2019-12-31 23:59:59",
    "2020-03-08 02:30:00",
    "2020-03-08 03:30:00",
    "2024-06-01 00:00:00",
    None,
]
_YES_NO = ["Yes", "YES ", "No", "no  ", " No", "No\t", "Unknown", "", None]
_CASE_DAYS = [
    "2021-12-31",
    "2022-01-01",
    "2022-01-02",
    "2022-01-09",
    "2022-03-13",
    "2023-01-01",
    None,
    None,
]
_MONTHS = [f"{year}-{month:02d}-01" for year in (2019, 2020) for month in range(1, 13)]


def _make_spelling_variants(word: str) -> list[str | None]:
    dirty_variants = [
        f" {word}",
        f"{word} ",
        f"{word}\r\n",
        f"\t {word}",
        f"{word}\xa0",
        word.upper(),
        "",
        "  ",
        "\n",
    ]
    return [word] * 12 + dirty_variants + [None] * 3


def _make_random_rows(rng: Random, count: int, *choices: list) -> list[tuple]:
    return [tuple(map(rng.choice, choices)) for _ in range(count)]


def _with_random_ids(rng: Random, rows: list[tuple]) -> list[tuple]:
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(-2, len(rows) - 2), len(rows)), rows)
    ]


def _make_retail_tables(rng: Random) -> dict[str, list[tuple]]:
    emails = _make_spelling_variants("a@x.test") + [
        "noemail@example.com",
        "nobody",
        *(f"u{i}@x.test" for i in range(40)),
    ]
    phones = [None] * 9 + [
        "000-000-0000",
        "12345",
        "(555) 010-0001",
        *(f"555 0100{i:03d}" for i in range(90)),
    ]
    names = _make_spelling_variants("Ann") + [
        "Zoé",
        "ZOÉ",
        "Zoe\u0301",
        "O'Neil",
        "A😀n",
    ]
    address_fields = [
        _make_spelling_variants(word) for word in ("1 Rd", "Rome", "RM", "00100")
    ]
    order_times = _TIMES * 6 + [
        "2020-03-08 02:30:00.000999",
        "2020-03-08 02:30:00.001",
        *_MONTHS,
    ]
    totals = [
        0.0,
        -0.0,
        5.0,
        -5.0,
        123456.7,
        123457.2,
        100000.5,
        100001.0,
        1234.565,
        1234.57,
    ]
    totals += [math.nan, math.inf, -math.inf, None]
    currencies = _make_spelling_variants("usd") + ["EUR", "more than ten", "😀" * 10]
    skus = _make_spelling_variants("a-1") + [f"B-{i}" for i in range(20)]
    foreign_keys = [*range(12), 9999, None]
    customers = _make_random_rows(
        rng,
        200,
        names,
        _make_spelling_variants("Lee"),
        emails,
        phones,
        *address_fields,
        _TIMES,
    )
    orders = _make_random_rows(
        rng,
        400,
        foreign_keys,
        order_times,
        _make_spelling_variants("paid"),
        totals,
        currencies,
        *address_fields,
    )
    order_ids = [*range(60), 9999, None]
    items = _make_random_rows(
        rng,
        900,
        order_ids,
        foreign_keys,
        _make_spelling_variants("a-1"),
        _QUANTITIES,
        _AMOUNTS,
        _AMOUNTS,
    )
    product_text_fields = [
        skus,
        _make_spelling_variants("Mallet"),
        _make_spelling_variants("Tools") + ["Décor"],
    ]
    products = _make_random_rows(
        rng, 40, *product_text_fields, _AMOUNTS, _AMOUNTS, [True, False, None], _TIMES
    )
    return {
        "retail_customers": _with_random_ids(rng, customers),
        "retail_orders": _with_random_ids(rng, orders),
        "retail_order_items": _with_random_ids(rng, items),
        "retail_products": _with_random_ids(rng, products),
    }


def _make_business_tables(rng: Random) -> dict[str, list[tuple]]:
    names = [
        "Inn",
        "inn",
        "Inn ",
        "",
        "NULL",
        None,
        'A "b", c\\',
        "two\r\nlines",
        "Éa",
        "Ａ",
        "😀",
    ]
    years = [-50, 900, 900, 1799, 1800, 2001, None]
    category_codes = ["K1", "K2", "K3", "K4", "k1", "K9", None]
    country_codes = ["A", "B", "C", "D", "a", "A ", "Z", None]
    return {
        "businesses": [
            *_make_random_rows(rng, 200, names, years, category_codes, country_codes),
            ("Undated", None, "K1", "G"),
        ],
        "new_businesses": _make_random_rows(
            rng, 90, names, [*years, -60], category_codes, [*country_codes, "E"]
        ),
        "countries": [
            ("A", "Aland", "North"),
            ("B", None, "North"),
            ("C", "Cland", "north"),
            ("D", "Dland", None),
            ("E", "Eland", "South"),
            ("F", None, "West"),
            ("G", "Gland", "South"),
            ("H", "Hland", None),
        ],
        "categories": [
            ("K1", "Food"),
            ("K2", "Food"),
            ("K3", None),
            ("K4", "Bank"),
            ("K5", "Unused"),
        ],
    }


def _make_patient_tables(rng: Random) -> dict[str, list[dict]]:
    text_columns = [
        "gender",
        "region",
        "preexisting_condition",
        "covid_strain",
        "severity",
        "smoking_status",
    ]
    flag_columns = [
        "hospitalized",
        "icu_admission",
        "recovered",
        "reinfection",
        "vaccination_status",
    ]
    date_columns = [
        "date_of_infection",
        "hospital_admission_date",
        "hospital_discharge_date",
    ]
    date_columns += ["date_of_recovery", "date_of_reinfection"]
    choices = {
        "patient_id": [*range(60), None],
        "age": [-1, 0, 9, 10, 89, 90, 120, 121, 999, None],
        "symptoms": ["Fever", "fever , Cough", "Cough,cough,", "None", "", None],
        "doses_received": [-1, 0, 2, 99, None],
        "bmi": [22.0, 31.5, 0.0, 340.0, math.nan, math.inf, None],
        **dict.fromkeys(text_columns, ["One", "ONE ", " one", "Two", "Ø", "", None]),
        **dict.fromkeys(flag_columns, _YES_NO),
        **dict.fromkeys(date_columns, _CASE_DAYS),
    }
    records = [
        dict(zip(choices, row))
        for row in _make_random_rows(rng, 250, *choices.values())
    ]
    return {"covid_patients": records + records[:20]}


def _make_series_tables(rng: Random) -> dict[str, list[tuple]]:
    series_ids = ["A", "a", "B", "Ü", "Flat", "Stray"]
    dates = [
        *_MONTHS,
        "2017-06-30",
        "2019-02-28",
        "2020-02-29",
        "2021-02-28",
        "2023-03-01",
        "2023-03-02",
    ]
    invalid_dates = [
        "2019-02-29",
        "2020-1-5",
        "2020",
        "2020-01-01 x",
        " 2020-01-01",
        "2020-01-01\n",
        "",
        None,
        7,
    ]
    values = [*_AMOUNTS, "3.9", "-3.9", 1.5, 7, True, [1], {"a": 1}]
    unusable_bodies = [
        "",
        "<html>",
        "[]",
        "null",
        '{"observations":[',
        '{"observations":[]}',
        '{"Observations":[]}',
    ]
    unusable_bodies += [
        '{"observations":{}}',
        '{"observations":[{"date":"2020-01-01","value":"."}]}',
        None,
    ]
    fetch_times = [
        "2024-05-27 08:00:00",
        "2024-05-28 12:00:00",
        "2024-05-28 12:00:00.000001",
        "2024-05-29 08:00:00",
    ]

    def make_response_body(series_id: str) -> str | None:
        if rng.random() < 0.3:
            return rng.choice(unusable_bodies)
        pairs = _make_random_rows(
            rng, 30, dates * 2 + invalid_dates, ["1"] if series_id == "Flat" else values
        )
        malformed_observations = rng.choice([[], [], [{}, None], [1, "x", []]])
        observations = malformed_observations + [
            {"value": value, "date": date} for date, value in pairs
        ]
        return json.dumps(
            {"count": 0, "observations": observations}, indent=rng.choice([None, 1])
        )

    fetches = _make_random_rows(
        rng, 90, series_ids, fetch_times, [200] * 8 + [304, 400, 503, None]
    )
    payloads = _with_random_ids(
        rng, [(*fetch, make_response_body(fetch[0])) for fetch in fetches]
    )
    stored_rows = [
        (series_id, date, rng.choice([2.5, 0.0, None, *extreme_values]))
        for series_id, extreme_values in [
            ("A", []),
            ("B", [math.nan, math.inf]),
            ("Big", [2.0**31]),
            ("Old", []),
        ]
        for date in [*rng.sample(dates, 12), "2001-01-01"]
    ]
    value_types = {
        "A": "INT",
        "a": "int",
        "B": "FLOAT",
        "Ü": "INT",
        "Flat": "FLOAT",
        "Big": "INT",
    }
    value_types |= {"Old": "FLOAT", "Failing": "INT", "Unused": "FLOAT"}
    return {
        "series_payloads": [
            *payloads,
            *payloads[:15],
            *payloads[:3],
            (999, "Failing", fetch_times[0], 500, "down"),
        ],
        "series_stored": stored_rows,
        "series_catalog": [
            (series_id, None, f"table/{series_id}", "v.1", value_type)
            for series_id, value_type in value_types.items()
        ],
    }


def make_edge_case_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    return (
        _make_retail_tables(rng)
        | _make_business_tables(rng)
        | _make_patient_tables(rng)
        | _make_series_tables(rng)
    )
