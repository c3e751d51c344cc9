"""Small input tables for tests. All rows, including the deliberately corrupted ones, are synthetic."""

import math
import random
from datetime import datetime, timedelta

from liftwright.sources.schemas import (
    CARDHOLDERS_SCHEMA,
    PURCHASE_MEASURES,
    PURCHASES_SCHEMA,
)

CUTOFF = datetime(2019, 2, 18)
PURCHASE_HEADER = ",".join(PURCHASES_SCHEMA.names)
CARDHOLDER_HEADER = ",".join(CARDHOLDERS_SCHEMA.names)

# IDs that differ only in case, padding or Unicode form, or that look like numbers or missing values.
EDGE_CASE_IDS = [
    "a",
    "A",
    "a ",
    " a",
    "",
    "007",
    "7",
    "1e5",
    "NA",
    "é",
    "é",
    "￮",
    "\U0001f600",
    'x,"y',
    "#1",
]

_TIMES = [
    None,
    CUTOFF,
    CUTOFF - timedelta(microseconds=1),
    datetime(2018, 12, 1),
    datetime(2019, 3, 10, 2, 30),
]
_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    0.1,
    0.2,
    -0.3,
    1.0,
    -2.5,
    3.0,
    20.0,
    148.5,
    4000.25,
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate all input tables with many nulls, non-finite numbers, ties, duplicates and one hot client key."""
    rng = random.Random(seed)
    choice = rng.choice
    client_ids = EDGE_CASE_IDS + [f"c{i}" for i in range(45)]
    purchase_client_ids = [None, "stranger", *client_ids[:40], *["a"] * 20]
    product_ids = [None, "", "p", "P", "p ", "q", "unlisted"]
    lines = [
        {
            "client_id": choice(purchase_client_ids),
            "transaction_id": choice(
                [None, "", "t1", "T1", "t2", f"t{rng.randrange(60)}"]
            ),
            "transaction_datetime": choice(_TIMES),
            "store_id": choice([None, "", "s1", "S1", "s2"]),
            "product_id": choice(product_ids),
            **{name: choice(_AMOUNTS) for name in PURCHASE_MEASURES},
        }
        for _ in range(260)
    ]
    sparse_lines = [
        {},
        {"client_id": "c30"},
        {"client_id": "c31", "transaction_id": "t", "transaction_datetime": CUTOFF},
    ]
    ages = [None, -5, 0, 25, 29, 61, 1900]
    genders = ["M", "F", "U", None, "", "m", "F ", "X", "М"]
    return {
        "cardholders": [
            (c, choice(_TIMES), choice(_TIMES), choice(ages), choice(genders))
            for c in client_ids
        ],
        "purchases": lines + lines[:25] + [lines[0]] * 30 + sparse_lines,
        "products": [
            ("p", "dairy", None, 'says "hi", twice', 3.5, 126, None, -128, 1),
            ("q", " DAIRY", "b", "two\nlines", math.nan, 1, None, 0, 0),
            ("", None, "b", "", 1e300, -127, None, None, 32767),
        ],
        "uplift_train": [
            (c, choice([0, 0, 0, 1, 1, 1, None, 2]), choice([0, 1]))
            for c in client_ids[5:50]
        ],
        "uplift_test": [(c,) for c in client_ids[:5] + client_ids[50:]],
        "purchase_feed": make_feed_rows(_generate_purchase_lines(rng)),
        "cardholder_feed": make_feed_rows(_generate_cardholder_lines(rng)),
    }


def make_campaign_tables(n_clients: int = 900) -> dict[str, list]:
    """Generate campaign tables where treatment raises the purchase rate of clients under 40 from 20% to 90%."""
    rng = random.Random(5)
    ages = {f"c{i:04d}": rng.randrange(18, 70) for i in range(n_clients)}
    client_ids = list(ages)
    treatment_flags = {
        client: rng.choice([0, 1] * 20 + [None, 2])
        for client in client_ids[: n_clients * 4 // 5]
    }
    purchase_probs = {
        client: 0.9 if flag == 1 and ages[client] < 40 else 0.2
        for client, flag in treatment_flags.items()
    }
    return {
        "cardholders": [
            (c, datetime(2018, 1, 1), None, age, rng.choice(["M", "F", None]))
            for c, age in ages.items()
        ],
        "purchases": [
            {
                "client_id": c,
                "transaction_id": c,
                "purchase_sum": rng.choice([math.nan, 5.0, 900.0]),
            }
            for c in client_ids[::2]
        ],
        "products": [{"product_id": "p"}],
        "uplift_train": [
            (client, flag, int(rng.random() < purchase_probs[client]))
            for client, flag in treatment_flags.items()
        ],
        "uplift_test": [(client,) for client in client_ids[n_clients * 4 // 5 :]],
    }


def make_feed_rows(lines: list[str | None], n_files: int = 4) -> list[tuple]:
    """Assign non-consecutive line numbers and split the lines across files in order."""
    return [
        (10 + 3 * i, f"day{i * n_files // len(lines)}.csv", line)
        for i, line in enumerate(lines)
    ]


def _generate_csv_line(
    rng: random.Random, *field_choices: tuple[list[str], list[str]]
) -> str:
    """Generate a CSV line that occasionally has invalid values, a wrong field count or malformed quoting."""
    fields = [
        rng.choice(invalid if invalid and rng.random() < 0.04 else valid)
        for valid, invalid in field_choices
    ]
    quoted = [
        '"' + f.replace('"', '""') + '"' if rng.random() < 0.2 or "," in f else f
        for f in fields
    ]
    line = ",".join(quoted)
    return rng.choice(
        [line] * 20
        + [line + ",", line.rsplit(",", 1)[0], '"' + line, line + '"', f'"a"{line}']
    )


_ID_TEXTS = (EDGE_CASE_IDS + ["c1", "c44", "new", "NaN"], [])
_TIME_TEXTS = (
    ["", "NA", "2019-02-18 00:00:00", "2019-03-10 02:30:00", "2016-02-29 23:59:59"],
    [
        "2019-02-30 10:00:00",
        "2019-03-01",
        "2019-3-1 10:00:00",
        "2019-03-01 24:00:00",
        "2019-03-01T10:00:00",
    ],
)
_NUMBER_TEXTS = (
    ["", "NaN", "0", "-0", "+7", "012", "0.25", "-3.5e1", "2E+2"],
    [" 1", "1.", ".5", "1,5", "1e999", "Infinity", "nan", "0x1F", "1d", "١٢"],
)
_AGE_TEXTS = (
    ["", "NA", "41", "+5", "-3", "007", "2147483647"],
    ["2147483648", "4O", "41.0", " 41"],
)


def _generate_purchase_lines(rng: random.Random) -> list[str | None]:
    key_texts = (["", "t1", "t2", "s1", "p"], [])
    field_choices = (
        _ID_TEXTS,
        key_texts,
        _TIME_TEXTS,
        *[_NUMBER_TEXTS] * 5,
        key_texts,
        key_texts,
        *[_NUMBER_TEXTS] * 3,
    )
    records = [_generate_csv_line(rng, *field_choices) for _ in range(200)]
    return [
        PURCHASE_HEADER,
        None,
        "",
        " ",
        *records,
        PURCHASE_HEADER,
        *records[:10],
        records[0] * 300,
    ]


def _generate_cardholder_lines(rng: random.Random) -> list[str | None]:
    field_choices = (
        _ID_TEXTS,
        _TIME_TEXTS,
        _TIME_TEXTS,
        _AGE_TEXTS,
        (["", "F", "M ", "F,M", "М"], []),
    )
    return [
        CARDHOLDER_HEADER,
        "",
        None,
        *(_generate_csv_line(rng, *field_choices) for _ in range(200)),
    ]
