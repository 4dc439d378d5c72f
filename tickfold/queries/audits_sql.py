"""DuckDB reference queries for the expected results of the audit checks."""

from tickfold.queries.common_sql import (
    CATALOG,
    CELLS,
    EQUITY_MEASURES,
    INSTRUMENT_MEASURES,
    IS_NUMBER,
    MEASURES,
    MONTH,
    NAMED_OBSERVATIONS,
    WIDE_ROWS,
    latest_rows_sql,
    unpivot_sql,
)

SCHEMA_DRIFT = f"""
WITH {CATALOG}, {NAMED_OBSERVATIONS},
types AS (
    SELECT name, max(type_name) FILTER (source = 'instrument_daily') AS instrument_daily_type,
        max(type_name) FILTER (source = 'equity_daily') AS equity_daily_type
    FROM catalog GROUP BY name),
registered AS (
    SELECT name, max(id) AS attribute_id, arg_max(type_name, id) AS registered_type, count(*) AS ids
    FROM target_attribute GROUP BY name),
stored AS (SELECT name, count(*) AS stored_rows FROM named GROUP BY name)
SELECT name, instrument_daily_type, equity_daily_type, attribute_id, registered_type,
    coalesce(ids, 0) AS id_count, coalesce(stored_rows, 0) AS observations,
    CASE WHEN instrument_daily_type <> equity_daily_type THEN 'type_conflict'
        WHEN attribute_id IS NULL THEN 'new'
        WHEN instrument_daily_type IS NULL AND equity_daily_type IS NULL THEN 'retired'
        WHEN coalesce(instrument_daily_type, equity_daily_type) <> registered_type
            THEN 'type_changed'
        ELSE 'ok' END AS state
FROM types FULL JOIN registered USING (name) LEFT JOIN stored USING (name)
"""

RENAMED_ATTRIBUTES = f"""
WITH {CELLS}, {MEASURES}, {NAMED_OBSERVATIONS},
retired AS (SELECT DISTINCT * FROM named ANTI JOIN measures USING (name)),
totals AS (
    SELECT name AS old_name, count(DISTINCT (instrument_id, trade_date)) AS old_days
    FROM retired GROUP BY name),
matches AS (
    SELECT retired.name AS old_name, cells.name AS new_name,
        count(DISTINCT (instrument_id, trade_date)) AS equal_days
    FROM retired JOIN cells USING (instrument_id, trade_date, value) GROUP BY ALL)
SELECT old_name, new_name, old_days, equal_days, equal_days * 10 >= old_days * 9 AS likely
FROM matches JOIN totals USING (old_name)
"""

COLUMN_PROFILE = f"""
SELECT source, name, count(value) AS filled, count(*) - count(value) AS missing,
    count(DISTINCT value) AS distinct_values,
    count(DISTINCT instrument_id) FILTER (value IS NOT NULL) AS instruments,
    min(trade_date) FILTER (value IS NOT NULL) AS first_date,
    max(trade_date) FILTER (value IS NOT NULL) AS last_date
FROM (
    {unpivot_sql("instrument_daily", "instrument_daily", INSTRUMENT_MEASURES)} UNION ALL
    {unpivot_sql("equity_daily", "equity_daily", ["open_price", "close_price", *EQUITY_MEASURES])})
GROUP BY source, name
"""

INVALID_ROWS = f"""
WITH {WIDE_ROWS},
checked AS (
    SELECT source, id, instrument_id, trade_date, concat_ws(',',
        CASE WHEN instrument_id IS NULL THEN 'no_instrument' END,
        CASE WHEN instrument_id IS NOT NULL
            AND instrument_id NOT IN (SELECT id FROM instrument UNION SELECT id FROM equity)
            THEN 'unknown_instrument' END,
        CASE WHEN trade_date IS NULL THEN 'no_date' END,
        CASE WHEN {" AND ".join(f"{m} IS NULL" for m in INSTRUMENT_MEASURES + EQUITY_MEASURES)}
            THEN 'no_values' END,
        CASE WHEN open_price <= 0 OR close_price <= 0 OR high_price <= 0 OR low_price <= 0
            THEN 'bad_price' END,
        CASE WHEN high_price < low_price THEN 'high_below_low' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END) AS faults
    FROM wide)
SELECT *, count(*) AS copies FROM checked WHERE faults <> '' GROUP BY ALL
"""

CELL_DIFFERENCES = f"""
WITH {CELLS}, {NAMED_OBSERVATIONS},
offered AS (
    SELECT instrument_id, trade_date, name, value, count(*) AS n
    FROM cells SEMI JOIN target_observation USING (instrument_id, trade_date) GROUP BY ALL),
stored AS (SELECT *, count(*) AS n FROM named GROUP BY ALL)
SELECT instrument_id, trade_date, name, value,
    coalesce(offered.n, 0) AS source_count, coalesce(stored.n, 0) AS target_count
FROM offered FULL JOIN stored USING (instrument_id, trade_date, name, value)
WHERE offered.n IS DISTINCT FROM stored.n
"""

CONTROL_TOTALS = f"""
WITH {CELLS}, {NAMED_OBSERVATIONS}, {CATALOG},
sides AS (
    SELECT trade_date, name, value, true AS in_source, true AS readable FROM cells
    UNION ALL SELECT trade_date, name, value, false, {IS_NUMBER} FROM named),
numbers AS (
    SELECT *, CASE WHEN readable THEN TRY_CAST(value AS DECIMAL(38,8)) END AS number FROM sides
    WHERE name IN (SELECT name FROM catalog WHERE type_name IN ('DECIMAL', 'BIGINT', 'INT')))
SELECT {MONTH} AS trade_month, name,
    count(*) FILTER (in_source) AS source_cells,
    coalesce(sum(number) FILTER (in_source), 0) AS source_sum,
    count(*) FILTER (NOT in_source) AS target_rows,
    coalesce(sum(number) FILTER (NOT in_source), 0) AS target_sum,
    count(*) FILTER (NOT readable) AS unreadable
FROM numbers GROUP BY ALL
"""

BACKLOG = f"""
WITH {CELLS},
offered AS (SELECT instrument_id, trade_date, count(*) AS n FROM cells GROUP BY ALL),
sources AS (SELECT instrument_id, count(*) AS days FROM offered GROUP BY ALL),
loaded AS (
    SELECT instrument_id, count(DISTINCT trade_date) AS days, max(trade_date) AS last_loaded
    FROM target_observation GROUP BY ALL),
pending AS (
    SELECT instrument_id, count(*) AS days, min(trade_date) AS first_pending, sum(n) AS n,
        count(*) FILTER (trade_date < last_loaded) AS late
    FROM offered ANTI JOIN target_observation USING (instrument_id, trade_date)
    LEFT JOIN loaded USING (instrument_id) GROUP BY ALL)
SELECT instrument_id, coalesce(sources.days, 0) AS source_days,
    coalesce(loaded.days, 0) AS loaded_days, last_loaded, coalesce(pending.days, 0) AS pending_days,
    first_pending, CAST(coalesce(n, 0) AS BIGINT) AS pending_cells, coalesce(late, 0) AS late_days
FROM (SELECT id AS instrument_id FROM equity)
LEFT JOIN sources USING (instrument_id) LEFT JOIN loaded USING (instrument_id)
LEFT JOIN pending USING (instrument_id)
"""

LATENESS = f"""
WITH {WIDE_ROWS},
arrivals AS (SELECT DISTINCT source, id, trade_date FROM wide WHERE trade_date IS NOT NULL),
lateness AS (
    SELECT source,
        CAST(max(trade_date) OVER (PARTITION BY source ORDER BY id) - trade_date AS INTEGER)
            AS days_late
    FROM arrivals),
counts AS (SELECT *, count(*) AS row_count FROM lateness GROUP BY ALL)
SELECT *, CAST(sum(row_count) OVER (PARTITION BY source ORDER BY days_late DESC) - row_count
    AS BIGINT) AS rows_later
FROM counts
"""

_PARENT_TABLES = {
    "equity.id": "instrument",
    "instrument.id": "fin_element",
    "equity_future.equity_id": "equity",
    "index_future.index_id": "market_index",
    "instrument_daily.instrument_id": "instrument",
    "equity_daily.instrument_id": "equity",
    "target_equity.id": "equity",
    "target_observation.instrument_id": "target_equity",
    "target_observation.attribute_id": "target_attribute",
}

ORPHANED_IDS = " UNION ALL ".join(
    f"""
    SELECT '{foreign_key}' AS link, {foreign_key} AS missing_id, count(*) AS row_count
    FROM {foreign_key.partition(".")[0]} ANTI JOIN {parent_table} ON {foreign_key} = {parent_table}.id
    WHERE {foreign_key} IS NOT NULL GROUP BY ALL"""
    for foreign_key, parent_table in _PARENT_TABLES.items()
)

PRICE_MISMATCHES = f"""
WITH pairs AS (
    SELECT instrument_id, trade_date, unnest(['open_price', 'close_price']) AS name,
        unnest([i.open_price, i.close_price]) AS instrument_price,
        unnest([e.open_price, e.close_price]) AS equity_price
    FROM ({latest_rows_sql("instrument_daily")}) i
    JOIN ({latest_rows_sql("equity_daily")}) e USING (instrument_id, trade_date))
SELECT *, CAST(CAST(equity_price AS DECIMAL(19,2)) - instrument_price AS DECIMAL(19,2))
    AS difference
FROM pairs WHERE equity_price <> instrument_price
"""

CONFLICTS = f"""
WITH {NAMED_OBSERVATIONS}
SELECT instrument_id, trade_date, name, count(*) AS row_count, count(DISTINCT value) AS value_count,
    min(value) AS least_value, max(value) AS greatest_value
FROM named GROUP BY ALL HAVING value_count > 1
"""

# Normalise a stored value to an ISO date or boolean string, or null if it does not parse.
_AS_DATE = """strftime(CASE
    WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND value NOT LIKE '0000%'
    THEN try_strptime(value, '%Y-%m-%d')
    WHEN regexp_full_match(value, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND value NOT LIKE '%0000'
    THEN try_strptime(value, '%d/%m/%Y') END, '%Y-%m-%d')"""
_AS_BOOLEAN = "if(lower(value) IN ('true', 'false'), lower(value), NULL)"

# Split a stored number into integer and fractional digits, trimming leading and trailing zeros.
_NUMERIC_PARTS = """
    regexp_extract(value, '([0-9]+)[.,]?([0-9]*)(?:E-([0-9]{1,2}))?', ['a', 'b', 'e']) AS parts,
    length(parts['b']) + CAST('0' || parts['e'] AS INT) AS places,
    repeat('0', 100) || parts['a'] || parts['b'] AS digits,
    ltrim(left(digits, length(digits) - places), '0') AS before_point,
    rtrim(right(digits, places), '0') AS after_point"""

VALUE_DIFFERENCES = f"""
WITH {CELLS}, {NAMED_OBSERVATIONS}, {CATALOG},
sides AS (
    SELECT instrument_id, trade_date, name, value, true AS in_source
    FROM cells SEMI JOIN target_observation USING (instrument_id, trade_date)
    UNION ALL SELECT *, false FROM named),
kinds AS (SELECT name, max(type_name) AS type_name FROM catalog GROUP BY name),
split AS (SELECT *, {_NUMERIC_PARTS} FROM sides LEFT JOIN kinds USING (name)),
meant AS (
    SELECT instrument_id, trade_date, name, in_source, coalesce(CASE
        WHEN type_name = 'DATE' THEN {_AS_DATE}
        WHEN type_name = 'BOOLEAN' THEN {_AS_BOOLEAN}
        WHEN type_name IN ('DECIMAL', 'BIGINT', 'INT')
            AND regexp_full_match(value, '-?[0-9]+([.,][0-9]+)?(E-[0-9]{{1,2}})?')
        THEN concat(
            if(value LIKE '-%' AND before_point || after_point != '', '-', ''),
            coalesce(nullif(before_point, ''), '0'), '.' || nullif(after_point, ''))
        END, value) AS value
    FROM split)
SELECT instrument_id, trade_date, name, value,
    count(*) FILTER (in_source) AS source_count, count(*) FILTER (NOT in_source) AS target_count
FROM meant GROUP BY ALL HAVING source_count != target_count
"""

INFERRED_TYPES = f"""
WITH split AS (
    SELECT *, {_NUMERIC_PARTS}, CASE
        WHEN regexp_full_match(value, '-?[0-9]{{1,20}}([.,][0-9]{{1,8}})?(E-[0-9])?') THEN 'NUMBER'
        WHEN {_AS_DATE} IS NOT NULL THEN 'DATE'
        WHEN {_AS_BOOLEAN} IS NOT NULL THEN 'BOOLEAN' END AS kind,
        if(after_point = '', if(value LIKE '-%', '-0', '0') || before_point, NULL) AS whole
    FROM target_observation),
totals AS (SELECT attribute_id, count(*) AS row_count FROM split GROUP BY ALL),
kinds AS (
    SELECT attribute_id, kind, count(*) AS fitting,
        CAST(max(length(before_point)) FILTER (kind = 'NUMBER') AS INT) AS whole_digits,
        CAST(max(length(after_point)) FILTER (kind = 'NUMBER') AS INT) AS scale,
        CASE WHEN kind != 'NUMBER' THEN kind
            WHEN count(TRY_CAST(whole AS INT)) = count(*) THEN 'INT'
            WHEN count(TRY_CAST(whole AS BIGINT)) = count(*) THEN 'BIGINT'
            ELSE 'DECIMAL' END AS inferred
    FROM split WHERE kind IS NOT NULL GROUP BY attribute_id, kind)
SELECT totals.attribute_id, type_name AS registered_type,
    coalesce(inferred, 'VARCHAR') AS inferred_type, whole_digits, scale, row_count,
    coalesce(row_count - fitting, 0) AS misfits
FROM totals
LEFT JOIN kinds ON kinds.attribute_id = totals.attribute_id AND 10 * fitting >= 9 * row_count
LEFT JOIN target_attribute ON id = totals.attribute_id
"""
