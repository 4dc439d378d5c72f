"""Reference SQL for the expected results of the views with default arguments."""

from tickfold.queries.common_sql import (
    IS_NUMBER,
    MONTH,
    NAMED_OBSERVATIONS,
    OBSERVATION_COLUMNS,
    latest_rows_sql,
)
from tickfold.queries.views import PIVOT_ATTRIBUTES

_DAILY_VALUES = f"""{NAMED_OBSERVATIONS},
daily AS (SELECT instrument_id, name, trade_date, max(value) AS value FROM named GROUP BY ALL)"""

_DAILY_NUMERIC_VALUES = f"""{NAMED_OBSERVATIONS},
figures AS (
    SELECT instrument_id, name, trade_date, max(TRY_CAST(value AS DECIMAL(28,8))) AS figure
    FROM named WHERE {IS_NUMBER} GROUP BY ALL)"""

_CALENDAR = "calendar AS (SELECT DISTINCT trade_date FROM target_observation)"

CONSOLIDATED_DAYS = f"""
SELECT instrument_id, trade_date,
    CASE WHEN e.id IS NULL THEN 'instrument_daily' WHEN i.id IS NULL THEN 'equity_daily'
        ELSE 'both' END AS sources,
    coalesce(i.open_price, e.open_price) AS open_price,
    coalesce(i.close_price, e.close_price) AS close_price,
    high_price, low_price, volume, turnover, trade_count, open_interest,
    coalesce(i.lot_size, e.lot_size) AS lot_size, status, note, yield_rate, rating,
    shares_outstanding, dividend, payment_date, split_factor, shortable, free_float, lending_rate
FROM ({latest_rows_sql("instrument_daily")}) i
FULL JOIN ({latest_rows_sql("equity_daily")}) e USING (instrument_id, trade_date)
"""

WIDE_DAYS = f"""
WITH per_name AS (
    SELECT instrument_id, trade_date, name, max(value) AS value, count(DISTINCT value) AS choices
    FROM target_observation LEFT JOIN target_attribute ON attribute_id = id GROUP BY ALL)
SELECT instrument_id, trade_date,
    {", ".join(f"max(value) FILTER (name = '{name}') AS {name}" for name in PIVOT_ATTRIBUTES)},
    CAST(count(*) FILTER (choices > 1 AND name IN {PIVOT_ATTRIBUTES}) AS INTEGER) AS conflicts
FROM per_name GROUP BY ALL
"""

# Numbers are scaled as integers in units of 1e-8 to avoid losing precision in a double.
TYPED_OBSERVATIONS = f"""
WITH pieces AS (
    SELECT *,
        regexp_extract(value, '^(-?)([0-9]{{1,20}})(?:[.,]([0-9]{{1,8}}))?(?:E-([0-9]))?$',
            ['sign', 'whole', 'fraction', 'exponent']) AS part,
        CASE WHEN regexp_full_match(value, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN value
            WHEN regexp_full_match(value, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
            THEN value[7:10] || '-' || value[4:5] || '-' || value[1:2] END AS iso
    FROM target_observation LEFT JOIN target_attribute ON attribute_id = id),
scaled AS (
    SELECT *, CAST(10 ** coalesce(TRY_CAST(part.exponent AS INTEGER), 0) AS HUGEINT) AS divisor,
        lpad(CAST((CAST(part.whole || rpad(coalesce(part.fraction, ''), 8, '0') AS HUGEINT)
            + divisor // 2) // divisor AS VARCHAR), 29, '0') AS digits
    FROM pieces),
typed AS (
    SELECT {OBSERVATION_COLUMNS}, type_name,
        CASE WHEN type_name IN ('DECIMAL', 'BIGINT', 'INT') AND part.whole <> '' THEN
            CAST(part.sign || digits[1:21] || '.' || digits[22:29] AS DECIMAL(28,8))
        END AS number_value,
        CASE WHEN type_name = 'DATE' AND iso >= '0001' THEN TRY_CAST(iso AS DATE) END AS date_value,
        CASE WHEN type_name = 'BOOLEAN' AND lower(value) IN ('true', 'false')
            THEN lower(value) = 'true' END AS flag_value
    FROM scaled)
SELECT * EXCLUDE (type_name),
    CASE WHEN type_name IS NULL THEN 'unregistered'
        WHEN type_name IN ('VARCHAR', 'CHAR') OR number_value IS NOT NULL
            OR date_value IS NOT NULL OR flag_value IS NOT NULL THEN 'ok'
        ELSE 'unreadable' END AS state
FROM typed
"""

DOCUMENTS = f"""
WITH {NAMED_OBSERVATIONS},
days AS (
    SELECT instrument_id, trade_date,
        list(struct_pack(name, value) ORDER BY name, value) AS observations
    FROM (SELECT DISTINCT * FROM named) GROUP BY ALL),
labels AS (
    SELECT id, min(ticker) AS ticker, list_sort(list_distinct(list(b3_code))) AS codes
    FROM target_equity GROUP BY id)
SELECT instrument_id, trade_date, ticker, coalesce(codes, []) AS b3_codes, observations
FROM days LEFT JOIN labels ON id = instrument_id
"""

SNAPSHOT = f"""
WITH {_DAILY_VALUES}
SELECT *, CAST(DATE '2023-12-31' - trade_date AS INTEGER) AS age_days
FROM daily WHERE age_days >= 0
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY instrument_id, name)
"""

CHANGE_INTERVALS = f"""
WITH {_DAILY_VALUES},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY instrument_id, name ORDER BY trade_date)
        - row_number() OVER (PARTITION BY instrument_id, name, value ORDER BY trade_date) AS island
    FROM daily),
runs AS (
    SELECT instrument_id, name, value, min(trade_date) AS first_date, max(trade_date) AS last_date,
        count(*) AS observed_days
    FROM islands GROUP BY instrument_id, name, value, island)
SELECT instrument_id, name, first_date, last_date,
    lead(first_date) OVER (PARTITION BY instrument_id, name ORDER BY first_date) AS next_date,
    value, observed_days
FROM runs
"""

FILLED_SERIES = f"""
WITH {_DAILY_VALUES}, {_CALENDAR},
starts AS (
    SELECT instrument_id, name, min(trade_date) AS first_date FROM daily
    WHERE name IN ('close_price', 'rating', 'shares_outstanding') GROUP BY ALL),
ends AS (SELECT instrument_id, max(trade_date) AS last_date FROM target_observation GROUP BY ALL),
dense AS (
    SELECT instrument_id, name, trade_date FROM starts JOIN ends USING (instrument_id)
    JOIN calendar ON trade_date BETWEEN first_date AND last_date)
SELECT dense.*, daily.trade_date AS observed_on, value
FROM dense ASOF JOIN daily ON dense.instrument_id = daily.instrument_id
    AND dense.name = daily.name AND dense.trade_date >= daily.trade_date
"""

GAPS = f"""
WITH {_CALENDAR},
steps AS (
    SELECT instrument_id, trade_date AS present,
        lead(trade_date) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS present_again
    FROM (SELECT DISTINCT instrument_id, trade_date FROM target_observation))
SELECT instrument_id, min(trade_date) AS first_missing, max(trade_date) AS last_missing,
    count(*) AS missing_days
FROM steps JOIN calendar ON trade_date > present AND trade_date < present_again
GROUP BY instrument_id, present
"""

MONTHLY_BARS = f"""
WITH {_DAILY_NUMERIC_VALUES}
SELECT instrument_id, {MONTH} AS trade_month,
    first(figure ORDER BY trade_date) FILTER (name = 'open_price') AS open_price,
    max(figure) FILTER (name = 'high_price') AS high_price,
    min(figure) FILTER (name = 'low_price') AS low_price,
    last(figure ORDER BY trade_date) FILTER (name = 'close_price') AS close_price,
    sum(figure) FILTER (name = 'volume') AS volume,
    count(DISTINCT trade_date) AS trading_days
FROM figures WHERE name IN ('open_price', 'high_price', 'low_price', 'close_price', 'volume')
GROUP BY ALL
"""

TURNOVER_BY_SECTOR = f"""
WITH {_DAILY_NUMERIC_VALUES},
classes AS (
    SELECT id, sector, sub_sector, segment FROM target_equity
    QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY sector NULLS LAST, sub_sector NULLS LAST, segment NULLS LAST) = 1),
classified AS (
    SELECT *, {MONTH} AS trade_month
    FROM figures LEFT JOIN classes ON id = instrument_id WHERE name = 'turnover')
SELECT trade_month,
    CAST(3 - grouping(sector) - grouping(sub_sector) - grouping(segment) AS INTEGER) AS depth,
    sector, sub_sector, segment, sum(figure) AS turnover,
    count(DISTINCT instrument_id) AS instruments
FROM classified GROUP BY trade_month, ROLLUP (sector, sub_sector, segment)
"""

HISTORY_PAGES = """
WITH numbered AS (
    SELECT instrument_id, trade_date, attribute_id, name, value,
        row_number() OVER (
            PARTITION BY instrument_id ORDER BY trade_date, attribute_id, value) AS place,
        count(*) OVER (PARTITION BY instrument_id) AS total
    FROM target_observation LEFT JOIN target_attribute ON attribute_id = id)
SELECT instrument_id, (place + 99) // 100 AS page, (total + 99) // 100 AS page_count,
    list({trade_date: trade_date, attribute_id: attribute_id, name: name, value: value}
        ORDER BY place) AS entries
FROM numbered GROUP BY ALL
"""
