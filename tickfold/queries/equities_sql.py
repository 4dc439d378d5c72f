"""DuckDB reference queries for the expected results of the equity dimension jobs and reports."""

from string import ascii_lowercase, ascii_uppercase

from tickfold.queries.common_sql import (
    ACTIVE_EQUITY_IDS,
    DESCRIPTION_COLUMNS,
    LATEST_RECORDS,
    MASTER_ROWS,
)

DIMENSION_AFTER_LOAD = f"""
WITH {MASTER_ROWS}
SELECT id, {DESCRIPTION_COLUMNS} FROM target_equity
UNION ALL SELECT DISTINCT * FROM master ANTI JOIN target_equity USING (id)
"""

DIMENSION_AFTER_APPEND = f"""
SELECT id, {DESCRIPTION_COLUMNS} FROM target_equity
UNION ALL SELECT id, {DESCRIPTION_COLUMNS} FROM equity_record WHERE id IS NOT NULL
"""

DIMENSION_AFTER_UPSERT = f"""
WITH {LATEST_RECORDS}
SELECT id, {DESCRIPTION_COLUMNS} FROM target_equity ANTI JOIN latest USING (id)
UNION ALL SELECT id, {DESCRIPTION_COLUMNS} FROM latest
"""

DIMENSION_AFTER_DELETE = f"""
WITH {ACTIVE_EQUITY_IDS} SELECT id, {DESCRIPTION_COLUMNS} FROM target_equity ANTI JOIN active ON id = instrument_id
"""

DIMENSION_AFTER_REFRESH = f"""
WITH {MASTER_ROWS}, kept AS ({DIMENSION_AFTER_DELETE})
SELECT * FROM kept UNION ALL SELECT DISTINCT * FROM master ANTI JOIN kept USING (id)
"""

DESCRIPTION_VERSIONS = f"""
WITH records AS (
    SELECT *, [{DESCRIPTION_COLUMNS}] AS description FROM equity_record WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, sent_at ORDER BY record_id DESC) = 1),
changes AS (
    SELECT * FROM records
    QUALIFY description IS DISTINCT FROM lag(description) OVER (PARTITION BY id ORDER BY sent_at))
SELECT id, CAST(row_number() OVER history AS INTEGER) AS version, sent_at AS valid_from,
    lead(sent_at) OVER history AS valid_to, {DESCRIPTION_COLUMNS}
FROM changes WINDOW history AS (PARTITION BY id ORDER BY sent_at)
"""

LABELLED_DAYS = """
WITH days AS (
    SELECT instrument_id, trade_date, count(*) AS observations FROM target_observation GROUP BY ALL)
SELECT instrument_id, trade_date, observations, record_id, ticker, name, sector
FROM days LEFT JOIN equity_record ON id = instrument_id AND CAST(sent_at AS DATE) <= trade_date
QUALIFY row_number() OVER (
    PARTITION BY instrument_id, trade_date ORDER BY sent_at DESC, record_id DESC) = 1
"""

_COMPARED_FIELDS = [
    field for field in DESCRIPTION_COLUMNS.split(", ") if field != "b3_code"
]

OUTDATED_FIELDS = f"WITH {MASTER_ROWS} " + " UNION ".join(
    f"""
    SELECT id, '{field}' AS field, t.{field} AS stored_value, m.{field} AS source_value
    FROM target_equity t JOIN master m USING (id) WHERE t.{field} IS DISTINCT FROM m.{field}"""
    for field in _COMPARED_FIELDS
)

IDENTITY_GROUPS = f"""
WITH RECURSIVE raw_codes AS (
    SELECT id, unnest([1, 2, 3]) AS field, unnest([ticker, bloomberg_code, isin]) AS code
    FROM equity LEFT JOIN instrument USING (id)),
codes AS (
    SELECT id, field, translate(trim(code, ' '), '{ascii_lowercase}', '{ascii_uppercase}') AS code
    FROM raw_codes WHERE trim(code, ' ') <> ''),
links AS (SELECT DISTINCT a.id, b.id AS other FROM codes a JOIN codes b USING (field, code)),
reached(id, other) AS (
    SELECT id, id FROM equity
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
"""
