"""SQL for the expected results of lookups and deletes on the clustered table."""

from tickfold.queries.common_sql import IN_PERIOD, IS_EQUITY, OBSERVATION_COLUMNS

_HAS_SPLIT = f"""instrument_id IN (
    SELECT instrument_id FROM equity_daily
    WHERE split_factor IS NOT NULL AND {IN_PERIOD} AND {IS_EQUITY})"""

SPLIT_HISTORIES = (
    f"SELECT {OBSERVATION_COLUMNS} FROM target_observation WHERE {_HAS_SPLIT}"
)

TARGET_WITHOUT_SPLIT_HISTORIES = f"""
SELECT {OBSERVATION_COLUMNS} FROM target_observation WHERE NOT {_HAS_SPLIT}
"""
