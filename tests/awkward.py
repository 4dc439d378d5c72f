"""Market tables with edge cases: nulls, duplicates, a hot key, extreme values and orphaned ids.

All values are synthetic, and the malformed ones are intentional.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal as D
from random import Random

import pyarrow as pa

from tests.golden import EQUITY_SCHEMA, KEY_SCHEMA, RECORD_SCHEMA
from tests.support import table
from tickfold.market import DIMENSION, OBSERVATIONS, REGISTRY

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = [
    *(
        "",
        " ",
        "NULL",
        "None",
        "\\N",
        "a",
        "A",
        " a ",
        "d'x",
        'say "so"',
        "a,b",
        "back\\slash\\",
    ),
    *("two\nlines", "cr\r\nlf", "\r", "tab\t", "#1", "é", "é", "ﬁ", "\U0001f4c8"),
]
STORED_TEXTS = [
    *(
        "10.50",
        "10.5",
        "-3",
        "0",
        "007",
        "12,50",
        "0E-8",
        "5E-9",
        "-1,5E-8",
        "1E-10",
        "1e-2",
        "+1",
    ),
    *(
        "1.",
        ".5",
        "1.123456789",
        "7\n",
        " 7",
        "٧",
        "9" * 20 + ".99999999",
        "9" * 21,
        "nan",
    ),
    *(
        "2024-01-31",
        "31/01/2024",
        "2024-02-30",
        "29/02/2023",
        "0000-01-01",
        "0001-01-01",
    ),
    *(
        "10/10/1582",
        "2024-1-5",
        "2024-01-31\n",
        "true",
        "True",
        "FALSE",
        "falſe",
        "t",
        "yes",
    ),
]
CODES = [None, "", " ", "ab", " AB", "Ab ", "é", "É", *(f"c{i}" for i in range(40))]
DATES = [
    *(date(1969, 12, 31), date(2023, 12, 30), date(2023, 12, 31), date(2024, 1, 1)),
    *(date(1, 1, 2), date(9999, 12, 31)),
    *(date(2024, 1, 14), date(2024, 1, 15), date(2024, 2, 29), date(2024, 3, 15)),
    *(date(2024, 3, 16) + timedelta(days) for days in range(30)),
]
PRICES = [
    D(text) for text in ("10.50", "10.50", "9.99", "11.00", "12.25", "0.01", "0", "-3")
]

TRADING = {
    "open_price decimal(18,2)": PRICES,
    "close_price decimal(18,2)": PRICES,
    "high_price decimal(18,2)": [*PRICES, D("9999999999999999.99")],
    "low_price decimal(18,2)": PRICES,
    "volume bigint": [0, -3, 7, 10**17],
    "turnover decimal(20,2)": [
        D("0"),
        D("-1.10"),
        D("10.50"),
        D("999999999999999999.99"),
    ],
    "trade_count int": [0, 7, 2**31 - 1],
    "open_interest bigint": [2**63 - 1, 1],
    "lot_size int": [1, 100],
    "status string": TEXTS,
    "note string": [*TEXTS, "long " * 9000],
}
COMPANY = {
    "open_price decimal(18,2)": PRICES,
    "close_price decimal(18,2)": PRICES,
    "yield_rate decimal(9,4)": [D("0.05"), D("0")],
    "rating string": TEXTS,
    "shares_outstanding bigint": [0, 10**12],
    "dividend decimal(18,8)": [D("0"), D("1E-8"), D("-2.5")],
    "payment_date date": [date(1, 1, 1), date(2024, 1, 31), date(9999, 12, 31)],
    "split_factor decimal(12,6)": [D("0"), D("-1"), D("0.5"), D("2"), D("1")],
    "shortable boolean": [True, False],
    "free_float decimal(5,4)": [D("0.05"), D("1")],
    "lot_size bigint": [1, 10**10],
    "lending_rate decimal(9,4)": [None],
}
ATTRIBUTES = [
    (-2, "status", "CHAR"),
    (1, "open_price", "DECIMAL"),
    (2, "close_price", "DECIMAL"),
    (3, " VOLUME", "BIGINT"),
    (4, "num_trades", "INT"),
    (5, "volume", "BIGINT"),
    (6, "num_trades", "INT"),
    (7, "turnover", "DECIMAL"),
    (8, "turnover", "DOUBLE"),
    (9, "status", "VARCHAR"),
    (12, "rating", "VARCHAR"),
    (13, "Rating", "varchar"),
    (14, "payment_date", "DATE"),
    (15, "shortable", "BOOLEAN"),
    (16, "é", "VARCHAR"),
    (17, "É", "VARCHAR"),
    (18, "high_price", "INT"),
    (2**40, "id", "BIGINT"),
]


def tables(seed: int) -> dict[str, pa.Table]:
    """Generate all market tables by randomly sampling the values above."""
    rng = Random(seed)
    equity_ids = [-5, 0, *range(1, 20), 2**62]
    future_ids = list(range(100, 130))
    instrument_ids = [*equity_ids[:12], *future_ids[:6], 2**62, 999]

    def choose_or_null(choices, null_rate=0.25):
        return None if rng.random() < null_rate else rng.choice(choices)

    def choose_skewed_key(choices):
        return 1 if rng.random() < 1 / 3 else rng.choice(choices)

    def sample_ids(ids):
        return [key for key in ids if rng.random() < 0.8]

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 20
        return rng.sample(rows, len(rows))

    def make_daily_table(measures, num_rows):
        rows = []
        for row_id in rng.sample(range(-(2**61), 2**61), num_rows):
            null_rate = rng.choice([0.1, 0.1, 0.6, 0.9, 1])
            instrument_id = choose_or_null([choose_skewed_key(instrument_ids)], 0.05)
            trade_date = choose_or_null(
                DATES[:4] if instrument_id in (3, 4) else DATES, 0.05
            )
            values = [
                choose_or_null(choices, null_rate) for choices in measures.values()
            ]
            rows.append((row_id, instrument_id, trade_date, *values))
        return table(", ".join([KEY_SCHEMA, *measures]), add_duplicates(rows))

    def make_dimension_values():
        return [choose_or_null(TEXTS) for _ in range(9)]

    dimension_values = [make_dimension_values() for _ in range(2)] + [[None] * 9]
    timestamps = [
        datetime(day.year, day.month, day.day) + timedelta(microseconds=offset)
        for day in DATES[:12]
        for offset in (-1, 0, 120_000)
    ]
    records = [
        (
            record_id,
            rng.choice(timestamps),
            choose_or_null(TEXTS),
            choose_or_null([choose_skewed_key(instrument_ids)], 0.1),
        )
        + tuple(rng.choice(dimension_values))
        for record_id in range(150)
    ]
    observations = [
        (
            choose_skewed_key([*instrument_ids, 15]),
            rng.choice([*ATTRIBUTES, (11,)])[0],
            rng.choice([*DATES[:14], date(2024, 2, 1)]),
            rng.choice(rng.choice([STORED_TEXTS[:5], STORED_TEXTS, TEXTS])),
        )
        for _ in range(900)
    ]
    events = [
        (
            event_id,
            choose_or_null(timestamps),
            choose_or_null([1, 2]),
            choose_or_null(TEXTS),
            choose_or_null([0.0, 0.1, -2.0, 0.001]),
            choose_or_null(TEXTS),
        )
        for event_id in range(40)
    ]
    sectors = ["Oil", " oil", "", "ﬁ", "\U0001f4c8"]
    market_tables = {
        "equity": table(
            EQUITY_SCHEMA,
            [
                (
                    equity_id,
                    *rng.choices(CODES, k=2),
                    choose_or_null(TEXTS),
                    choose_or_null(sectors),
                    *make_dimension_values()[:2],
                )
                for equity_id in equity_ids
            ],
        ),
        "instrument": table(
            "id bigint, isin string",
            [
                (instrument_id, rng.choice(CODES))
                for instrument_id in sample_ids(equity_ids + future_ids)
            ],
        ),
        "fin_element": table(
            "id bigint, name string",
            [
                (equity_id, choose_or_null(TEXTS))
                for equity_id in sample_ids(equity_ids)
            ],
        ),
        "equity_future": table(
            "id bigint, equity_id bigint",
            [
                (
                    future_id,
                    choose_or_null([choose_skewed_key([*equity_ids, 999])], 0.1),
                )
                for future_id in future_ids
            ],
        ),
        "index_future": table(
            "id bigint, index_id bigint",
            [
                (future_id, choose_or_null(range(6)))
                for future_id in sample_ids(future_ids)
            ],
        ),
        "market_index": table(
            "id bigint, b3_code string",
            [(0, "X"), (1, "X"), (2, None), (3, ""), (4, "x")],
        ),
        "instrument_daily": make_daily_table(TRADING, 700),
        "equity_daily": make_daily_table(COMPANY, 300),
        "equity_record": table(RECORD_SCHEMA, add_duplicates(records)),
        "target_attribute": table(REGISTRY.columns, ATTRIBUTES),
        "target_equity": table(
            DIMENSION.columns,
            add_duplicates(
                [
                    (choose_skewed_key(instrument_ids), *make_dimension_values())
                    for _ in range(25)
                ]
            ),
        ),
        "target_observation": table(
            OBSERVATIONS.columns,
            add_duplicates([row for row in observations if (row[0] + row[2].day) % 4]),
        ),
        "events": table(
            "event_id bigint, ts timestamp, user_id bigint, event_type string, value double,"
            " props string",
            add_duplicates(events),
        ),
    }
    for table_name in ("instrument_daily", "equity_daily"):
        rows = market_tables[table_name].to_pylist()
        row_ids = [row["id"] for row in rows if row["trade_date"] is None] + [
            rows[0]["id"],
            0,
        ]
        repairs = [
            (repair_id, choose_or_null(row_ids, 0.1), choose_or_null(DATES))
            for repair_id in range(-9, 60)
        ]
        schema = "repair_id bigint, row_id bigint, trade_date date"
        market_tables[f"{table_name}_repair"] = table(schema, add_duplicates(repairs))
    return market_tables
