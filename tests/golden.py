"""Golden market dataset, small enough to verify by hand. All names and codes are fictional."""

from datetime import date, datetime
from decimal import Decimal as D

from tests.support import table
from tickfold.market import DIMENSION, OBSERVATIONS, REGISTRY
from tickfold.model import Period


def jan_date(day: int) -> date:
    return date(2020, 1, day)


PERIOD = Period(jan_date(2), jan_date(3))

EQUITY_SCHEMA = (
    "id bigint, ticker string, bloomberg_code string, share_type string,"
    " sector string, sub_sector string, segment string"
)
RECORD_SCHEMA = (
    f"record_id bigint, sent_at timestamp, sender string, {DIMENSION.columns}"
)
KEY_SCHEMA = "id bigint, instrument_id bigint, trade_date date"
PRICE_SCHEMA = "open_price decimal(18,2), close_price decimal(18,2)"

TABLES = {
    "equity": table(
        EQUITY_SCHEMA,
        [
            (1, "AAAA3", "AAAA3 BZ", "ON", "Energy", "Oil", "Refining"),
            (2, "BBBB4", None, "PN", "Health", "Care", "Hospitals"),
            (3, "CCCC3", "CCCC3 BZ", "ON", "Finance", "Banks", "Retail"),
            (4, "DDDD3", "DDDD3 BZ", "ON", "Finance", "Banks", "Retail"),
        ],
    ),
    # Equity 3 has no instrument row, and instrument 9 is not an equity.
    "instrument": table(
        "id bigint, isin string", [(1, "BR1"), (2, "BR2"), (4, "BR4"), (9, "BR9")]
    ),
    "fin_element": table(
        "id bigint, name string",
        [(1, "Alfa"), (2, "D'Beta"), (3, "Gama"), (4, "Delta")],
    ),
    # Equity 2 has four futures: two on index 7, one on index 8 and one with no index.
    "equity_future": table(
        "id bigint, equity_id bigint", [(101, 2), (102, 2), (103, 2), (104, 2)]
    ),
    "index_future": table("id bigint, index_id bigint", [(101, 7), (102, 7), (103, 8)]),
    "market_index": table("id bigint, b3_code string", [(7, "IDX7"), (8, "IDX8")]),
    "instrument_daily": table(
        f"{KEY_SCHEMA}, {PRICE_SCHEMA}, volume bigint, status string",
        [
            (1, 1, jan_date(1), D("10.00"), D("10.50"), 100, None),  # partially loaded
            (
                2,
                1,
                jan_date(2),
                D("10.50"),
                None,
                0,
                "",
            ),  # zero and empty string are valid values
            (3, 2, jan_date(2), None, None, None, None),
            (4, 2, jan_date(3), None, D("20.00"), None, "d'x"),
            (
                5,
                4,
                jan_date(5),
                D("5.00"),
                None,
                None,
                None,
            ),  # already loaded, outside the period
            (6, 9, jan_date(2), D("1.00"), D("1.00"), 1, "x"),  # not an equity
            (7, 1, None, D("3.00"), None, None, None),
            (8, None, jan_date(2), D("4.00"), None, None, None),
        ],
    ),
    "equity_daily": table(
        f"{KEY_SCHEMA}, {PRICE_SCHEMA}, yield_rate decimal(9,4), rating string",
        [
            (
                1,
                1,
                jan_date(2),
                D("99.00"),
                D("99.00"),
                D("0.0500"),
                "A",
            ),  # date in both sources
            (
                2,
                3,
                jan_date(3),
                D("7.00"),
                D("7.00"),
                None,
                None,
            ),  # only excluded columns are set
        ],
    ),
    "equity_record": table(
        RECORD_SCHEMA,
        [
            (1, datetime(2020, 1, 3), "desk", 1, "BR1", "NEWW3", "O'Novo", *[None] * 6),
            (2, datetime(2020, 1, 2), "desk", 1, "BR1", "OLDD3", None, *[None] * 6),
            (
                3,
                datetime(2020, 1, 2),
                "desk",
                None,
                "BR0",
                "NONE3",
                "Nobody",
                *[None] * 6,
            ),
        ],
    ),
    "target_attribute": table(
        REGISTRY.columns, [(1, "open_price", "DECIMAL"), (5, "volume", "BIGINT")]
    ),
    "target_equity": table(
        DIMENSION.columns,
        [
            (
                1,
                "BR1",
                "AAAA3",
                "Old name",
                None,
                "AAAA3 BZ",
                "ON",
                "Energy",
                "Oil",
                "Refining",
            ),
            (
                4,
                "BR4",
                "DDDD3",
                "Delta",
                None,
                "DDDD3 BZ",
                "ON",
                "Finance",
                "Banks",
                "Retail",
            ),
        ],
    ),
    "target_observation": table(
        OBSERVATIONS.columns,
        [
            (1, 1, jan_date(1), "9.99"),  # stale, before the period
            (3, 5, jan_date(3), "42"),  # within the period, deleted from the source
            (4, 1, jan_date(5), "5.00"),  # equity is inactive during the period
        ],
    ),
}

STORED_ROWS = [tuple(row.values()) for row in TABLES["target_observation"].to_pylist()]

NEW_ATTRIBUTES = [
    (6, "close_price", "DECIMAL"),
    (7, "rating", "VARCHAR"),
    (8, "status", "VARCHAR"),
    (9, "yield_rate", "DECIMAL"),
]
MISSING_TRADING = [
    (1, 1, jan_date(2), "10.50"),
    (1, 5, jan_date(2), "0"),
    (1, 8, jan_date(2), ""),
    (2, 6, jan_date(3), "20.00"),
    (2, 8, jan_date(3), "d'x"),
]
MISSING_COMPANY = [(1, 7, jan_date(2), "A"), (1, 9, jan_date(2), "0.0500")]
MISSING_ROWS = MISSING_TRADING + MISSING_COMPANY
