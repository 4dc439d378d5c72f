"""SQL for the expected results of the period jobs, using their default period."""

from tickfold.queries.common_sql import (
    ACTIVE_EQUITY_IDS,
    CELLS,
    IN_PERIOD,
    IS_EQUITY,
    MASTER_ROWS,
    MONTH,
    CELLS_WITH_ATTRIBUTE_IDS,
    OBSERVATION_COLUMNS,
    SOURCE_DAYS,
    WIDE_ROWS,
)

_IS_ACTIVE = "instrument_id IN (SELECT instrument_id FROM active)"

WIDE_ROWS_IN_PERIOD = (
    f"WITH {WIDE_ROWS} SELECT * FROM wide WHERE {IN_PERIOD} AND {IS_EQUITY}"
)

DELETE_PREVIEW = f"""
WITH {ACTIVE_EQUITY_IDS}
SELECT a.instrument_id,
    (SELECT count(*) FROM instrument_daily WHERE instrument_id = a.instrument_id AND {IN_PERIOD})
        AS instrument_daily_rows,
    (SELECT count(*) FROM equity_daily WHERE instrument_id = a.instrument_id AND {IN_PERIOD})
        AS equity_daily_rows,
    (SELECT count(*) FROM target_equity WHERE id = a.instrument_id) AS dimension_rows,
    (SELECT count(*) FROM target_observation WHERE instrument_id = a.instrument_id AND {IN_PERIOD})
        AS period_observations,
    (SELECT count(*) FROM target_observation WHERE instrument_id = a.instrument_id)
        AS all_observations
FROM active a
"""

TARGET_AFTER_HISTORY_DELETE = f"""
WITH {ACTIVE_EQUITY_IDS} SELECT {OBSERVATION_COLUMNS} FROM target_observation WHERE NOT {_IS_ACTIVE}
"""

TARGET_AFTER_PERIOD_DELETE = f"""
WITH {ACTIVE_EQUITY_IDS} SELECT {OBSERVATION_COLUMNS} FROM target_observation WHERE NOT ({_IS_ACTIVE} AND {IN_PERIOD})
"""

TARGET_AFTER_PERIOD_RELOAD = f"""
WITH {ACTIVE_EQUITY_IDS}, {CELLS_WITH_ATTRIBUTE_IDS}
SELECT {OBSERVATION_COLUMNS} FROM target_observation WHERE NOT ({_IS_ACTIVE} AND {IN_PERIOD})
UNION ALL SELECT {OBSERVATION_COLUMNS} FROM numbered WHERE {IN_PERIOD}
"""

TARGET_AFTER_HISTORY_RELOAD = f"""
WITH {ACTIVE_EQUITY_IDS}, {CELLS_WITH_ATTRIBUTE_IDS}
SELECT {OBSERVATION_COLUMNS} FROM target_observation WHERE NOT {_IS_ACTIVE}
UNION ALL SELECT {OBSERVATION_COLUMNS} FROM missing WHERE NOT {_IS_ACTIVE}
UNION ALL SELECT {OBSERVATION_COLUMNS} FROM numbered WHERE {_IS_ACTIVE}
"""

MIGRATION_TOTALS = f"""
WITH {ACTIVE_EQUITY_IDS}, {CELLS_WITH_ATTRIBUTE_IDS}, {MASTER_ROWS},
kept AS (SELECT * FROM target_equity ANTI JOIN active ON id = instrument_id),
totals AS (
    SELECT
        (SELECT count(*) FROM measures ANTI JOIN target_attribute USING (name)) AS attributes_added,
        (SELECT count(*) FROM target_observation WHERE {_IS_ACTIVE} AND {IN_PERIOD})
            AS observations_deleted,
        (SELECT count(*) FROM target_equity) - (SELECT count(*) FROM kept) AS dimension_deleted,
        (SELECT count(*) FROM (SELECT DISTINCT id, b3_code FROM master ANTI JOIN kept USING (id)))
            AS dimension_added,
        (SELECT count(*) FROM cells WHERE {IN_PERIOD}) AS period_cells,
        (SELECT count(*) FROM missing WHERE NOT {IN_PERIOD}) AS incremental_cells)
SELECT *, period_cells + incremental_cells AS total_cells FROM totals
"""

REBUILD_PROGRESS = f"""
WITH {SOURCE_DAYS}, {CELLS},
active AS (
    SELECT DISTINCT instrument_id, {MONTH} AS trade_month, true AS is_active
    FROM source_days WHERE {IS_EQUITY} AND trade_date IS NOT NULL),
months AS (SELECT trade_month, count(*) AS active_equities FROM active GROUP BY ALL),
old_rows AS (
    SELECT trade_month, count(is_active) AS deleted, count(*) - count(is_active) AS kept
    FROM (SELECT instrument_id, {MONTH} AS trade_month FROM target_observation)
    LEFT JOIN active USING (instrument_id, trade_month) GROUP BY ALL),
new_rows AS (SELECT {MONTH} AS trade_month, count(*) AS loaded FROM cells GROUP BY ALL)
SELECT trade_month, active_equities, coalesce(deleted, 0) AS rows_deleted,
    coalesce(kept, 0) AS rows_kept, coalesce(loaded, 0) AS cells_loaded
FROM months LEFT JOIN old_rows USING (trade_month) LEFT JOIN new_rows USING (trade_month)
"""
