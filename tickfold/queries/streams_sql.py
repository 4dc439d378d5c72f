"""Reference SQL for the expected final tables of the streaming jobs."""

from tickfold.queries.common_sql import (
    CELLS,
    DESCRIPTION_COLUMNS,
    LATEST_RECORDS,
    latest_rows_sql,
)

LATEST_VALUES = f"""
WITH {CELLS}
SELECT instrument_id, name, trade_date, id AS source_id, value
FROM cells WHERE source = 'instrument_daily'
QUALIFY row_number() OVER (PARTITION BY instrument_id, name ORDER BY trade_date DESC, id DESC) = 1
"""

DAILY_TOTALS = f"""
SELECT trade_date, sector, count(*) AS equities,
    CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume,
    CAST(coalesce(sum(turnover), 0) AS DECIMAL(30,2)) AS turnover
FROM ({latest_rows_sql("instrument_daily")}) JOIN equity ON equity.id = instrument_id GROUP BY ALL
"""

MATCHED_DAYS = f"""
SELECT instrument_id, trade_date, i.id AS instrument_daily_id, e.id AS equity_daily_id,
    CASE WHEN e.id IS NULL THEN 'instrument_daily' WHEN i.id IS NULL THEN 'equity_daily'
        ELSE 'both' END AS state
FROM ({latest_rows_sql("instrument_daily")}) i
FULL JOIN ({latest_rows_sql("equity_daily")}) e USING (instrument_id, trade_date)
"""

CURRENT_EQUITIES = f"WITH {LATEST_RECORDS} SELECT id, {DESCRIPTION_COLUMNS}, record_id, sent_at FROM latest"
