"""Unpivot wide rows into long format, with one row per value."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, raise_error, struct, to_json, when

from tickfold.functions.text import TIMESTAMP_FORMAT_OPTIONS, as_text, column, quoted
from tickfold.model import DAY_KEY, Feed, WideSource
from tickfold.operators.sparse import Cell, sparse_unpivot
from tickfold.sources.frames import union_by_name

# Up to about this width, Spark compiles its built-in unpivot and the next filter into one loop.
_MAX_DENSE_MEASURES = 96


def measure_texts(source: WideSource) -> dict[str, Column]:
    """Map each measure name to an expression that formats it as a string.

    Values are formatted before the unpivot. Otherwise Spark would first widen them to a common
    type, and an integer 7 unpivoted with a price would become 7.00.
    """
    return {f.name: as_text(column(f.name), f.dataType) for f in source.measures}


def unpivot(
    rows: DataFrame, id_cols: Sequence[str], value_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return one row per input row and expression, including nulls, with its key as ``name``."""
    if not value_exprs:
        null_string = lit(None).cast("string")
        return rows.where(lit(False)).select(
            *id_cols, null_string.alias("name"), null_string.alias("value")
        )
    wide = rows.select(
        *id_cols, *[expr.alias(name) for name, expr in value_exprs.items()]
    )
    return wide.unpivot(
        list(id_cols), [quoted(name) for name in value_exprs], "name", "value"
    )


def to_cells(
    source: WideSource, id_cols: Sequence[str] = DAY_KEY, sparse: bool | None = None
) -> DataFrame:
    """Unpivot non-null cells to ``name`` and ``value``, keeping zero, false and empty strings.

    The bitmap-based unpivot is used only for very wide sources, unless overridden by ``sparse``.
    """
    cells = [Cell(name, name, expr) for name, expr in measure_texts(source).items()]
    return _unpivot_non_null(source.rows, id_cols, cells, sparse)


def union_preserving_format(feed: Feed) -> Feed:
    """Union sources that share a name, preserving the string format a load gives each value.

    A plain union would widen 10.50 to 10.5000 if any file has that scale. To avoid this, a measure
    whose type differs between parts is first formatted as a string using each part's own type.
    """

    def union_parts(parts: Sequence[WideSource]) -> WideSource:
        types = defaultdict(dict)
        for field in (field for part in parts for field in part.measures):
            types[field.name.lower()][field.dataType] = None
        mixed_types = {
            name: list(data_types)
            for name, data_types in types.items()
            if len(data_types) > 1
        }

        def stringify_mixed_types(part: WideSource) -> DataFrame:
            mixed_fields = [
                field for field in part.measures if field.name.lower() in mixed_types
            ]
            string_exprs = {
                field.name: as_text(column(field.name), field.dataType)
                for field in mixed_fields
            }
            return part.rows.withColumns(string_exprs) if string_exprs else part.rows

        return replace(
            parts[0],
            rows=union_by_name(map(stringify_mixed_types, parts)),
            declared=mixed_types,
        )

    return replace(
        feed, sources=[union_parts(feed.only([name]).sources) for name in feed.names]
    )


def to_observations(feed: Feed, ids: Mapping[str, int]) -> DataFrame:
    """Unpivot all rows of a feed into the long table's schema, with a ``source`` column.

    Ids are resolved once per column rather than once per cell. A value for a measure without an id
    fails the job, whereas a join would silently drop it.
    """
    return union_by_name(_source_to_observations(source, ids) for source in feed)


def _source_to_observations(source: WideSource, ids: Mapping[str, int]) -> DataFrame:
    cells = []
    for name, expr in measure_texts(source).items():
        if name in ids:
            cells.append(Cell(name, str(ids[name]), expr))
        else:
            error = raise_error(f"{source.name}.{name} has a value but no attribute id")
            error_if_not_null = when(expr.isNotNull(), error).cast("string")
            cells.append(Cell(name, f"unregistered {name}", error_if_not_null))
    return _unpivot_non_null(source.rows, DAY_KEY, cells).select(
        lit(source.name).alias("source"),
        "instrument_id",
        col("name").try_cast("bigint").alias("attribute_id"),
        "trade_date",
        "value",
    )


def _unpivot_non_null(
    rows: DataFrame,
    id_cols: Sequence[str],
    cells: Sequence[Cell],
    sparse: bool | None = None,
) -> DataFrame:
    if len(cells) > _MAX_DENSE_MEASURES if sparse is None else sparse:
        return sparse_unpivot(rows, id_cols, cells)
    value_exprs = {cell.name: cell.text for cell in cells}
    return unpivot(rows, id_cols, value_exprs).where(col("value").isNotNull())


def quarantine_columns(rows: DataFrame, source: str, reason: str) -> list[Column]:
    """Build the standard quarantine columns: the source, the reason and the full row as JSON."""
    record = to_json(
        struct(*map(quoted, sorted(rows.columns))), TIMESTAMP_FORMAT_OPTIONS
    )
    return [
        lit(source).alias("source"),
        lit(reason).alias("reason"),
        record.alias("record"),
    ]


def to_quarantine_records(
    rows: DataFrame, source: str, reason: str, *extra_cols: Column | str
) -> DataFrame:
    """Select the :func:`quarantine_columns` for each row, plus any ``extra_cols``."""
    return rows.select(*quarantine_columns(rows, source, reason), *extra_cols)
