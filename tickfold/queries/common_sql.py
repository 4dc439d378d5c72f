"""CTEs and SQL fragments shared by the DuckDB reference queries.

They list the market tables' columns explicitly and share no code with the Spark jobs.
"""

from tickfold.queries import PERIOD_END, PERIOD_START

IN_PERIOD = f"trade_date BETWEEN DATE '{PERIOD_START}' AND DATE '{PERIOD_END}'"
IS_EQUITY = "instrument_id IN (SELECT id FROM equity)"
IS_NUMBER = "regexp_full_match(value, '-?[0-9]{1,20}([.][0-9]{1,8})?')"
MONTH = "CAST(date_trunc('month', trade_date) AS DATE)"
OBSERVATION_COLUMNS = "instrument_id, attribute_id, trade_date, value"
DESCRIPTION_COLUMNS = "isin, ticker, name, b3_code, bloomberg_code, share_type, sector, sub_sector, segment"

INSTRUMENT_MEASURES = (
    "open_price close_price high_price low_price volume turnover trade_count open_interest"
    " lot_size status note"
).split()
EQUITY_MEASURES = (
    "yield_rate rating shares_outstanding dividend payment_date split_factor shortable free_float"
    " lot_size lending_rate"
).split()


def cast_to_text_sql(measure: str) -> str:
    """Build SQL to cast a measure to text. DuckDB needs extra precision to print a leading zero."""
    value_expr = (
        "CAST(free_float AS DECIMAL(9,4))" if measure == "free_float" else measure
    )
    return f"CAST({value_expr} AS VARCHAR)"


def unpivot_sql(source: str, relation: str, measures: list[str]) -> str:
    """Build SQL to unpivot ``relation`` to one row per input row and measure, including nulls."""
    return " UNION ALL ".join(
        f"SELECT '{source}' AS source, id, instrument_id, trade_date,"
        f" '{measure}' AS name, {cast_to_text_sql(measure)} AS value FROM {relation}"
        for measure in measures
    )


def latest_rows_sql(table: str) -> str:
    """Build SQL to select the latest row (highest id) for each equity-day."""
    return f"""
        SELECT * FROM {table} WHERE {IS_EQUITY} AND trade_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY instrument_id, trade_date ORDER BY id DESC) = 1"""


CELLS = f"""
cells AS (
    SELECT * FROM (
        {unpivot_sql("instrument_daily", "instrument_daily", INSTRUMENT_MEASURES)}
        UNION ALL {unpivot_sql("equity_daily", "equity_daily", EQUITY_MEASURES)})
    WHERE value IS NOT NULL AND trade_date IS NOT NULL AND {IS_EQUITY})"""

MEASURES = f"""
measures AS (SELECT DISTINCT unnest({INSTRUMENT_MEASURES + EQUITY_MEASURES}) AS name)"""

# All cells with their attribute ids (`numbered`), and those on days not yet loaded (`missing`).
CELLS_WITH_ATTRIBUTE_IDS = f"""{CELLS}, {MEASURES},
ids AS (
    SELECT name, max(id) AS attribute_id FROM target_attribute GROUP BY name
    UNION ALL
    SELECT name,
        (SELECT coalesce(max(id), 0) FROM target_attribute) + row_number() OVER (ORDER BY name)
    FROM measures ANTI JOIN target_attribute USING (name)),
numbered AS (SELECT * FROM cells JOIN ids USING (name)),
missing AS (
    SELECT * FROM numbered ANTI JOIN target_observation USING (instrument_id, trade_date))"""

NAMED_OBSERVATIONS = """
named AS (
    SELECT instrument_id, trade_date, name, value
    FROM target_observation JOIN target_attribute ON attribute_id = id)"""

SOURCE_DAYS = """
source_days AS (
    SELECT instrument_id, trade_date FROM instrument_daily
    UNION SELECT instrument_id, trade_date FROM equity_daily)"""

ACTIVE_EQUITY_IDS = f"""{SOURCE_DAYS},
active AS (SELECT DISTINCT instrument_id FROM source_days WHERE {IN_PERIOD} AND {IS_EQUITY})"""

CATALOG = """
catalog AS (
    SELECT source, column_name AS name,
        replace(split_part(column_type, '(', 1), 'INTEGER', 'INT') AS type_name
    FROM (
        SELECT 'equity_daily' AS source, * FROM (DESCRIBE equity_daily)
        UNION ALL SELECT 'instrument_daily', * FROM (DESCRIBE instrument_daily))
    WHERE column_name NOT IN ('id', 'instrument_id', 'trade_date'))"""

WIDE_ROWS = """
wide AS (
    SELECT 'instrument_daily' AS source, * FROM instrument_daily
    UNION ALL BY NAME SELECT 'equity_daily' AS source, * FROM equity_daily)"""

MASTER_ROWS = f"""
master AS (
    SELECT e.id, {DESCRIPTION_COLUMNS}
    FROM equity e
    LEFT JOIN (instrument LEFT JOIN fin_element USING (id)) described ON described.id = e.id
    LEFT JOIN (
        SELECT equity_id, b3_code
        FROM equity_future LEFT JOIN index_future USING (id)
        LEFT JOIN market_index ON market_index.id = index_id) ON equity_id = e.id)"""

LATEST_RECORDS = """
latest AS (
    SELECT * FROM equity_record WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, record_id DESC) = 1)"""
