"""Job and report entry points: ``name(spark, data_dir, target_dir=None, ...) -> DataFrame``.

``data_dir`` holds the source tables and ``target_dir`` the warehouse; see
:class:`tickfold.workspace.Workspace`. Jobs log their run report and return the rows as stored
after the run. The CLI exposes the same functions.

Each module has a companion ``<module>_sql.py`` that defines the expected results in plain DuckDB
SQL, which the tests compare with the Spark output.
"""

from tickfold.model import Period


class _ExampleDate(str):
    """Marker type for a default date that the caller did not supply."""


# Default period for trial runs.
PERIOD_START = _ExampleDate("2024-01-15")
PERIOD_END = _ExampleDate("2024-03-15")


def resolve_period(start: str, end: str, target_dir: str | None) -> Period:
    """Return the period for a write job. Modifying a real warehouse requires explicit dates."""
    if target_dir and any(isinstance(bound, _ExampleDate) for bound in (start, end)):
        raise ValueError(f"Give both start and end to change {target_dir}")
    return Period(start, end)
