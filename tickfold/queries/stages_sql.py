"""Reference SQL for the expected results of the individual load stages with default arguments."""

from tickfold.queries.common_sql import (
    ACTIVE_EQUITY_IDS,
    EQUITY_MEASURES,
    IN_PERIOD,
    INSTRUMENT_MEASURES,
    IS_EQUITY,
    MASTER_ROWS,
    CELLS_WITH_ATTRIBUTE_IDS,
    OBSERVATION_COLUMNS,
    WIDE_ROWS,
    cast_to_text_sql,
    unpivot_sql,
)
from tickfold.queries.loads_sql import NEW_WIDE_ROWS

TRADING_ROWS = "SELECT * FROM instrument_daily"

TRADING_ROWS_IN_PERIOD = f"{TRADING_ROWS} WHERE {IN_PERIOD}"

TRADING_ROWS_OF_EQUITIES = f"{TRADING_ROWS} WHERE {IS_EQUITY}"

TRADING_CELLS = f"""
SELECT instrument_id, trade_date, name, value
FROM ({unpivot_sql("instrument_daily", "instrument_daily", INSTRUMENT_MEASURES)})
WHERE value IS NOT NULL
"""

COMPANY_MEASURES = f"""
SELECT instrument_id, trade_date, {", ".join(EQUITY_MEASURES)} FROM equity_daily
"""

COMPANY_ROWS_WITH_CELLS = f"""
SELECT * FROM equity_daily WHERE {" OR ".join(f"{measure} IS NOT NULL" for measure in EQUITY_MEASURES)}
"""

COMPANY_TEXTS = f"""
SELECT instrument_id, trade_date, {", ".join(f"{cast_to_text_sql(measure)} AS {measure}" for measure in EQUITY_MEASURES)}
FROM equity_daily
"""

COMPANY_VALUES = f"""
SELECT instrument_id, trade_date, name, value
FROM ({unpivot_sql("equity_daily", "equity_daily", EQUITY_MEASURES)})
"""

PENDING_DAYS = f"WITH {CELLS_WITH_ATTRIBUTE_IDS} SELECT DISTINCT instrument_id, trade_date FROM missing"

PENDING_CELLS = (
    f"WITH {CELLS_WITH_ATTRIBUTE_IDS} SELECT source, {OBSERVATION_COLUMNS} FROM missing"
)

PERIOD_CELLS = f"WITH {CELLS_WITH_ATTRIBUTE_IDS} SELECT {OBSERVATION_COLUMNS} FROM numbered WHERE {IN_PERIOD}"

TARGET_WITH_COMPANY_CELLS = f"""
WITH {CELLS_WITH_ATTRIBUTE_IDS}
SELECT {OBSERVATION_COLUMNS} FROM target_observation
UNION ALL SELECT {OBSERVATION_COLUMNS} FROM numbered WHERE source = 'equity_daily'
"""

LOAD_COUNTS = f"""
WITH {CELLS_WITH_ATTRIBUTE_IDS}, {MASTER_ROWS}, {WIDE_ROWS}
SELECT 'dimension_added' AS name, count(*) AS total
FROM (SELECT DISTINCT * FROM master ANTI JOIN target_equity USING (id))
UNION ALL SELECT 'attributes_added', count(*) FROM measures ANTI JOIN target_attribute USING (name)
UNION ALL SELECT 'rows_set_aside', count(*) FROM wide WHERE trade_date IS NULL AND {IS_EQUITY}
UNION ALL SELECT 'cells', count(*) FROM missing
UNION ALL SELECT 'equity_daily_cells', count(*) FROM missing WHERE source = 'equity_daily'
UNION ALL SELECT 'instrument_daily_cells', count(*) FROM missing WHERE source = 'instrument_daily'
"""

ACTIVE_EQUITIES = f"WITH {ACTIVE_EQUITY_IDS} SELECT * FROM active"

OBSERVATIONS_OF_ACTIVE_EQUITIES = f"""
WITH {ACTIVE_EQUITY_IDS} SELECT {OBSERVATION_COLUMNS} FROM target_observation SEMI JOIN active USING (instrument_id)
"""

EQUITIES_NOT_IN_DIMENSION = "SELECT * FROM equity ANTI JOIN target_equity USING (id)"

JOINED_MASTER_ROWS = f"WITH {MASTER_ROWS} SELECT * FROM master"

DISTINCT_MASTER_ROWS = f"WITH {MASTER_ROWS} SELECT DISTINCT * FROM master"

NEW_DIMENSION_ROWS = f"{DISTINCT_MASTER_ROWS} ANTI JOIN target_equity USING (id)"

COMPANY_CELLS = f"SELECT * FROM ({COMPANY_VALUES}) WHERE value IS NOT NULL"

NEW_DATED_ROWS = f"SELECT * FROM ({NEW_WIDE_ROWS}) WHERE trade_date IS NOT NULL"
