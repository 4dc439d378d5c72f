"""Run reports with the status, timing and metrics of each job."""

import json
import logging
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from threading import Lock

from tickfold.sources.tables import WriteResult

log = logging.getLogger("tickfold")
log.addHandler(logging.NullHandler())


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass
class RunReport:
    """Status and metrics of a run. ``counts`` come from its writes, labelled in ``written``."""

    job: str
    status: str = "running"
    started_at: datetime = field(default_factory=_utc_now)
    finished_at: datetime | None = None
    error: str | None = None
    counts: Counter = field(default_factory=Counter)
    written: dict[str, WriteResult] = field(default_factory=dict, repr=False)
    _lock: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    def add(self, **counts: int) -> None:
        """Increment the named counters. Thread-safe."""
        with self._lock:
            self.counts.update(counts)

    def add_cells(self, label: str, write_result: WriteResult) -> None:
        """Record an observation write: its cell count per source, and the total as ``cells``."""
        self.written[label] = write_result
        self.add(cells=write_result.rows, **write_result.tallies)

    def to_json(self) -> str:
        """Serialise the report as a single line of JSON, for logs and schedulers."""
        field_names = ("job", "status", "started_at", "finished_at", "error", "counts")
        return json.dumps(
            {name: getattr(self, name) for name in field_names},
            default=datetime.isoformat,
        )


@contextmanager
def reporting(job: str) -> Iterator[RunReport]:
    """Time a job and log its report, whether it succeeds or fails."""
    report = RunReport(job)
    try:
        yield report
    except BaseException as error:
        report.status, report.error = "failed", f"{type(error).__name__}: {error}"
        raise
    else:
        report.status = "succeeded"
    finally:
        report.finished_at = _utc_now()
        log.log(logging.ERROR if report.error else logging.INFO, "%s", report.to_json())
