"""SQL for the expected links, computed from all column-key and record-equity pairs."""

from tickfold.queries.common_sql import DESCRIPTION_COLUMNS

_INTEGER_COLUMNS = {
    "equity": "id",
    "instrument": "id",
    "fin_element": "id",
    "equity_future": "id equity_id",
    "index_future": "id index_id",
    "market_index": "id",
    "instrument_daily": "id instrument_id volume trade_count open_interest lot_size",
    "equity_daily": "id instrument_id shares_outstanding lot_size",
}
_INTEGER_VALUES = " UNION ALL ".join(
    f"SELECT '{table}' AS holder, '{table}.{column}' AS name, {column} AS value FROM {table}"
    for table, columns in _INTEGER_COLUMNS.items()
    for column in columns.split()
)

TABLE_LINKS = f"""
WITH integers AS ({_INTEGER_VALUES}),
profiles AS (
    SELECT name, count(DISTINCT value) AS distinct_values, distinct_values = count(*) AS is_key
    FROM integers GROUP BY name),
counted AS (SELECT *, count(*) AS n FROM integers GROUP BY ALL),
keys AS (SELECT * FROM integers JOIN profiles USING (name) WHERE is_key)
SELECT own.name AS from_column, keys.name AS key_column, profiles.distinct_values,
    count(*) AS matched_values, count(*) / profiles.distinct_values AS coverage,
    CAST(sum(n) AS BIGINT) AS matched_rows, max(n) AS fan_out,
    2 * count(*) > profiles.distinct_values AS proposed
FROM counted own
JOIN profiles ON profiles.name = own.name
JOIN keys ON keys.value = own.value AND keys.holder != own.holder
GROUP BY own.name, keys.name, profiles.distinct_values
"""

_TEXT_VALUES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS table_rows, * FROM ("
    f"UNPIVOT (SELECT row_number() OVER () AS place, CAST(COLUMNS(*) AS VARCHAR) FROM {table})"
    " ON COLUMNS(* EXCLUDE (place)) INTO NAME field VALUE content)"
    for table in _INTEGER_COLUMNS
)

CANDIDATE_KEYS = f"""
WITH texts AS MATERIALIZED ({_TEXT_VALUES}),
counted AS (
    SELECT table_name, a.table_rows, a.field AS one, b.field AS other, count(*) AS n
    FROM texts a JOIN texts b USING (table_name, place) WHERE a.field <= b.field
    GROUP BY table_name, a.table_rows, a.field, b.field, a.content, b.content),
telling AS (
    SELECT table_name, one, other, table_rows, CAST(sum(n) AS BIGINT) AS filled_rows,
        count(*) AS distinct_values, max(n) AS largest_group
    FROM counted GROUP BY table_name, one, other, table_rows
    HAVING 100 * count(*) >= 80 * table_rows)
SELECT table_name, if(one = other, one, one || ',' || other) AS key_columns,
    if(one = other, 1, 2) AS width, table_rows, filled_rows, distinct_values, largest_group,
    distinct_values = table_rows AS is_exact
FROM telling wide
WHERE one = other OR NOT EXISTS (
    SELECT 1 FROM telling narrow
    WHERE narrow.table_name = wide.table_name AND narrow.one = narrow.other
        AND narrow.one IN (wide.one, wide.other))
"""

_TYPED_TEXT_VALUES = " UNION ALL ".join(
    f"SELECT '{table}' AS holder, (SELECT count(*) FROM {table}) AS table_rows, place, field,"
    " content, replace(column_type, 'BIGINT', 'INTEGER') AS kind FROM ("
    f"UNPIVOT (SELECT row_number() OVER () AS place, CAST(COLUMNS(*) AS VARCHAR) FROM {table})"
    " ON COLUMNS(* EXCLUDE (place)) INTO NAME field VALUE content)"
    f" JOIN (DESCRIBE {table}) ON column_name = field"
    for table in (*_INTEGER_COLUMNS, "equity_record")
)

_REFERENCES = f"""
texts AS MATERIALIZED (SELECT * FROM ({_TYPED_TEXT_VALUES}) WHERE kind IN ('INTEGER', 'VARCHAR', 'DATE')),
counted AS MATERIALIZED (
    SELECT *, count(*) AS n FROM (
        SELECT holder, table_rows, [field] AS fields, [kind] AS kinds, [content] AS contents
        FROM texts
        UNION ALL
        SELECT holder, a.table_rows, [a.field, b.field], [a.kind, b.kind], [a.content, b.content]
        FROM texts a JOIN texts b USING (holder, place) WHERE a.field != b.field)
    GROUP BY ALL),
telling AS (
    SELECT holder, fields FROM counted WHERE fields = list_sort(fields)
    GROUP BY holder, fields, table_rows HAVING 100 * count(*) >= 80 * table_rows),
minimal AS (
    SELECT * FROM telling wide WHERE len(fields) = 1 OR NOT EXISTS (
        SELECT 1 FROM telling narrow WHERE narrow.holder = wide.holder AND len(narrow.fields) = 1
            AND list_contains(wide.fields, narrow.fields[1]))),
keys AS (SELECT * FROM counted SEMI JOIN minimal USING (holder, fields) WHERE kinds != ['INTEGER']),
found AS MATERIALIZED (
    SELECT own.holder AS from_table, array_to_string(own.fields, ',') AS from_columns,
        keys.holder AS key_table, array_to_string(keys.fields, ',') AS key_columns,
        own.table_rows, filled_rows, distinct_values, CAST(sum(own.n) AS BIGINT) AS matched_rows,
        count(*) AS matched_values, max(own.n) AS fan_out, max(keys.n) AS key_copies
    FROM (
        SELECT *, CAST(sum(n) OVER whole AS BIGINT) AS filled_rows,
            count(*) OVER whole AS distinct_values
        FROM counted WINDOW whole AS (PARTITION BY holder, fields)) own
    JOIN keys USING (kinds, contents) WHERE own.holder != keys.holder
    GROUP BY ALL HAVING 100 * sum(own.n) >= 50 * max(own.table_rows))"""

TEXT_LINKS = f"WITH {_REFERENCES} SELECT * FROM found"

ORPHANED_VALUES = f"""
WITH {_REFERENCES}
SELECT from_table, from_columns, key_table, key_columns,
    array_to_string(own.contents, ',') AS value, own.n AS dangling_rows
FROM found
JOIN counted own ON own.holder = from_table AND array_to_string(own.fields, ',') = from_columns
ANTI JOIN keys ON keys.holder = key_table AND array_to_string(keys.fields, ',') = key_columns
    AND keys.contents = own.contents
"""

_MAX_EDIT_DISTANCES = {"ticker": 1, "isin": 1, "name": 2}
_NORMALIZED_FIELDS = ", ".join(
    f"nullif(translate(trim({field}, ' '), 'abcdefghijklmnopqrstuvwxyz',"
    f" 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS {field}_text,"
    f" regexp_extract_all({field}_text, '(?s).') AS {field}_points,"
    f" regexp_replace({field}_text, '[^ -~]', '?', 'g') AS {field}_ascii"
    for field in _MAX_EDIT_DISTANCES
)


def _edit_distance_sql(field: str) -> str:
    """Build SQL for a list holding the field's edit distance, or an empty list if over the limit.

    DuckDB computes edit distance on bytes, so each code point is first mapped to a single byte.
    This is skipped if the limit is exceeded even when all characters outside printable ASCII are
    treated as equal.
    """
    alphabet = f"list_sort(list_distinct(r.{field}_points || e.{field}_points))"
    encoded_values = [
        f"array_to_string([chr(list_position({alphabet}, x)) FOR x IN {alias}.{field}_points], '')"
        for alias in "re"
    ]
    distance_sql = f"CAST(levenshtein({', '.join(encoded_values)}) AS INT)"
    max_distance = _MAX_EDIT_DISTANCES[field]
    return f"""CASE WHEN abs(len(r.{field}_points) - len(e.{field}_points)) > {max_distance} THEN []
        WHEN levenshtein(r.{field}_ascii, e.{field}_ascii) <= {max_distance}
        THEN [n FOR n IN [{distance_sql}] IF n <= {max_distance}] ELSE [] END"""


RECORD_LINKS = f"""
WITH records AS (SELECT DISTINCT record_id, {_NORMALIZED_FIELDS} FROM equity_record),
equities AS (
    SELECT id, {_NORMALIZED_FIELDS}
    FROM equity LEFT JOIN (instrument LEFT JOIN fin_element USING (id)) USING (id)),
compared AS MATERIALIZED (
    SELECT record_id, id, {" || ".join(map(_edit_distance_sql, _MAX_EDIT_DISTANCES))} AS edits
    FROM records r, equities e),
candidates AS (
    SELECT record_id, id, CAST(len(edits) AS INT) AS agreeing,
        CAST(list_sum(edits) AS INT) AS distance
    FROM compared WHERE len(edits) > 0),
best AS (
    SELECT *, count(*) OVER (PARTITION BY record_id) AS candidates,
        count(*) OVER (PARTITION BY record_id, agreeing, distance) AS tied
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY agreeing DESC, distance, id) = 1)
SELECT record_id, coalesce(candidates, 0) AS candidates, id AS equity_id,
    coalesce(agreeing, 0) AS agreeing, distance, (agreeing >= 2 AND tied = 1) IS TRUE AS linked
FROM records LEFT JOIN best USING (record_id)
"""

DIMENSION_WITH_LINKED_RECORDS = f"""
SELECT id, {DESCRIPTION_COLUMNS} FROM target_equity
UNION ALL
SELECT equity_id, {DESCRIPTION_COLUMNS}
FROM (SELECT DISTINCT * FROM equity_record WHERE id IS NULL) JOIN ({RECORD_LINKS}) USING (record_id)
WHERE linked
"""
