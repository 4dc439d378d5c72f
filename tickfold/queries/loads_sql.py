"""SQL for the expected results of the load jobs."""

from tickfold.queries.common_sql import (
    CATALOG,
    CELLS,
    EQUITY_MEASURES,
    INSTRUMENT_MEASURES,
    IS_EQUITY,
    MEASURES,
    CELLS_WITH_ATTRIBUTE_IDS,
    OBSERVATION_COLUMNS,
    WIDE_ROWS,
)

MISSING_OBSERVATIONS = (
    f"WITH {CELLS_WITH_ATTRIBUTE_IDS} SELECT {OBSERVATION_COLUMNS} FROM missing"
)

TARGET_AFTER_LOAD = f"{MISSING_OBSERVATIONS} UNION ALL SELECT {OBSERVATION_COLUMNS} FROM target_observation"

TARGET_AFTER_SINGLE_SOURCE_LOAD = f"""
{MISSING_OBSERVATIONS} WHERE source = 'instrument_daily'
UNION ALL SELECT {OBSERVATION_COLUMNS} FROM target_observation
"""

OBSERVATIONS_LOADED_SEQUENTIALLY = f"""
WITH {CELLS_WITH_ATTRIBUTE_IDS},
loaded_first AS (SELECT * FROM missing WHERE source = 'equity_daily')
SELECT source, {OBSERVATION_COLUMNS} FROM loaded_first
UNION ALL
SELECT source, {OBSERVATION_COLUMNS} FROM missing ANTI JOIN loaded_first USING (instrument_id, trade_date)
"""

REGISTRY_AFTER_SYNC = f"""
WITH {CATALOG}
SELECT id, name, type_name, false AS is_new FROM target_attribute
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM target_attribute) + row_number() OVER (ORDER BY name),
    name, arg_min(type_name, source), true
FROM catalog ANTI JOIN target_attribute USING (name) GROUP BY name
"""

TARGET_AFTER_INITIAL_LOAD = f"""
WITH {CELLS}, {MEASURES},
ids AS (SELECT name, row_number() OVER (ORDER BY name) AS attribute_id FROM measures)
SELECT {OBSERVATION_COLUMNS} FROM cells JOIN ids USING (name)
"""

NEW_WIDE_ROWS = f"""
WITH {WIDE_ROWS}
SELECT * FROM wide ANTI JOIN target_observation USING (instrument_id, trade_date)
WHERE {IS_EQUITY} AND CASE source
    WHEN 'equity_daily' THEN {" OR ".join(f"{m} IS NOT NULL" for m in EQUITY_MEASURES)}
    ELSE {" OR ".join(f"{m} IS NOT NULL" for m in INSTRUMENT_MEASURES)} END
"""

# DuckDB's formatting of doubles matches this library's only for zero and from 0.001 up to 1e7.
LONG_EVENTS = """
WITH texts AS (
    SELECT user_id AS entity_id, CAST(ts AS DATE) AS observed_on,
        unnest([1, 2, 3, 4]) AS attribute_id,
        unnest(['event_type', 'props', 'ts', 'value']) AS name,
        unnest([event_type, props, CAST(ts AS VARCHAR), CAST(value AS VARCHAR)]) AS text
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT entity_id, CAST(attribute_id AS BIGINT) AS attribute_id, name, observed_on, text AS value
FROM texts WHERE text IS NOT NULL
"""
