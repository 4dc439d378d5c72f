"""Reference SQL for the expected results of the repair jobs."""

from string import ascii_lowercase, ascii_uppercase

from tickfold.queries.common_sql import (
    EQUITY_MEASURES,
    IN_PERIOD,
    INSTRUMENT_MEASURES,
    IS_EQUITY,
    NAMED_OBSERVATIONS,
    CELLS_WITH_ATTRIBUTE_IDS,
    OBSERVATION_COLUMNS,
    SOURCE_DAYS,
    latest_rows_sql,
    unpivot_sql,
)

BACKFILLED_OBSERVATIONS = f"""
WITH {CELLS_WITH_ATTRIBUTE_IDS}, {NAMED_OBSERVATIONS}
SELECT {OBSERVATION_COLUMNS} FROM numbered
SEMI JOIN target_observation USING (instrument_id, trade_date)
ANTI JOIN named USING (instrument_id, trade_date, name)
"""


def _target_after_corrections_sql(
    date_predicate: str, loads_first: bool = False
) -> str:
    return f"""
WITH {CELLS_WITH_ATTRIBUTE_IDS},
trading AS ({latest_rows_sql("instrument_daily")}),
company AS ({latest_rows_sql("equity_daily")}),
corrections AS (
    SELECT * FROM (
        {unpivot_sql("instrument_daily", "trading", INSTRUMENT_MEASURES)}
        UNION ALL {unpivot_sql("equity_daily", "company", EQUITY_MEASURES)})
    WHERE value IS NOT NULL AND {date_predicate}
    QUALIFY row_number() OVER (
        PARTITION BY instrument_id, trade_date, name ORDER BY source = 'equity_daily') = 1)
SELECT {OBSERVATION_COLUMNS} FROM corrections JOIN ids USING (name)
UNION ALL
SELECT {OBSERVATION_COLUMNS}
FROM (
    SELECT {OBSERVATION_COLUMNS}, name FROM missing WHERE {loads_first}
    UNION ALL
    SELECT {OBSERVATION_COLUMNS}, name
    FROM target_observation LEFT JOIN target_attribute ON attribute_id = id)
ANTI JOIN corrections USING (instrument_id, trade_date, name)
"""


def _repaired_rows_sql(table: str) -> str:
    return f"""
    SELECT undated.* REPLACE (repair.trade_date AS trade_date)
    FROM (SELECT * FROM {table} WHERE trade_date IS NULL AND {IS_EQUITY}) undated
    JOIN (
        SELECT * FROM {table}_repair
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY repair_id DESC) = 1
    ) repair ON row_id = id
    WHERE repair.trade_date IS NOT NULL"""


TARGET_AFTER_CORRECTIONS = _target_after_corrections_sql("true")
TARGET_AFTER_LOAD_AND_CORRECTIONS = _target_after_corrections_sql(
    "true", loads_first=True
)
TARGET_AFTER_PERIOD_CORRECTIONS = _target_after_corrections_sql(IN_PERIOD)

REPAIRED_OBSERVATIONS = f"""
WITH {CELLS_WITH_ATTRIBUTE_IDS},
trading AS ({_repaired_rows_sql("instrument_daily")}),
company AS ({_repaired_rows_sql("equity_daily")})
SELECT {OBSERVATION_COLUMNS}
FROM ({unpivot_sql("instrument_daily", "trading", INSTRUMENT_MEASURES)}
    UNION ALL {unpivot_sql("equity_daily", "company", EQUITY_MEASURES)})
JOIN ids USING (name)
WHERE value IS NOT NULL
"""

TARGET_AFTER_ALIAS_MERGE = f"""
WITH survivors AS (
    SELECT id, max(id) OVER (
        PARTITION BY translate(trim(name, ' '), '{ascii_uppercase}', '{ascii_lowercase}')
    ) AS survivor
    FROM target_attribute)
SELECT instrument_id, coalesce(survivor, attribute_id) AS attribute_id, trade_date, value
FROM target_observation LEFT JOIN survivors ON attribute_id = id
"""

WITHDRAWN_OBSERVATIONS = f"""
WITH {SOURCE_DAYS}
SELECT {OBSERVATION_COLUMNS}, 'not_equity' AS reason FROM target_observation WHERE NOT {IS_EQUITY}
UNION ALL
SELECT {OBSERVATION_COLUMNS}, 'day_withdrawn'
FROM target_observation ANTI JOIN source_days USING (instrument_id, trade_date) WHERE {IS_EQUITY}
"""

DISTINCT_OBSERVATIONS = f"SELECT DISTINCT {OBSERVATION_COLUMNS} FROM target_observation"


def _repair_backlog_sql(source: str) -> str:
    return f"""(
WITH aside AS (SELECT id FROM {source} WHERE trade_date IS NULL AND {IS_EQUITY}),
newest AS (
    SELECT * FROM {source}_repair
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY repair_id DESC) = 1),
judged AS (
    SELECT id,
        if(repair_id IS NULL, 'unrepaired', if(trade_date IS NULL, 'withdrawn', 'ready')) AS state
    FROM aside LEFT JOIN newest ON row_id = id)
SELECT '{source}' AS source, state, CAST(NULL AS BIGINT) AS repair_id,
    CAST(NULL AS BIGINT) AS row_id, count(id) AS row_count
FROM (SELECT unnest(['ready', 'withdrawn', 'unrepaired']) AS state) LEFT JOIN judged USING (state)
GROUP BY state
UNION ALL
SELECT '{source}', CASE
    WHEN row_id IS NULL THEN 'no_row_id'
    WHEN row_id NOT IN (SELECT id FROM {source}) THEN 'unknown_row'
    WHEN row_id IN (SELECT id FROM {source} WHERE trade_date IS NOT NULL) THEN 'already_dated'
    ELSE 'not_equity' END, repair_id, row_id, n
FROM (SELECT repair_id, row_id, count(*) AS n FROM {source}_repair GROUP BY ALL)
ANTI JOIN aside ON id = row_id)"""


REPAIR_BACKLOG = " UNION ALL ".join(
    map(_repair_backlog_sql, ("instrument_daily", "equity_daily"))
)
