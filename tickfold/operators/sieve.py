"""Semi-join and anti-join stored rows to a lookup of any size, without shuffling those rows.

A lookup that is too large to broadcast is replaced by its runtime filter. The few false positives,
keys that pass the filter but are not in the lookup, are computed from the key columns alone.
Broadcasting them alongside the filter makes the result exact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tickfold.operators.grouping import find_missing_keys
from tickfold.operators.runtime_filter import RuntimeFilter
from tickfold.operators.scratch import MaterializedResult
from tickfold.sources.frames import union_by_name


class MembershipFilter:
    """Semi and anti joins for the DataFrames in ``probe_dfs``, whose rows must not change.

    ``in_place`` is true when no shuffle is needed, i.e. unless both the lookup and its false
    positives are too large to broadcast.
    """

    def __init__(
        self,
        lookup: MaterializedResult,
        join_keys: Sequence[str],
        probe_dfs: Sequence[DataFrame],
    ):
        self._lookup = lookup
        self._keys = list(join_keys)
        self._strays = None
        self.in_place = lookup.is_small
        if not self.in_place:
            self._screen = RuntimeFilter(
                lookup.frame, join_keys, lookup.rows, lookup.scratch.keep
            )
            candidates_df = self._screen.passing(
                union_by_name(df.select(*join_keys) for df in probe_dfs)
            )
            false_positives = lookup.scratch.store(
                find_missing_keys(candidates_df, lookup.frame, join_keys)
            )
            if false_positives.is_small:
                self._strays = broadcast(false_positives.frame)
                self.in_place = True

    def matched(self, df: DataFrame) -> DataFrame:
        """Return the rows whose join key is in the lookup."""
        if self._strays is None:
            return self._lookup.look_up(df, self._keys, "left_semi")
        return self._screen.passing(df).join(self._strays, self._keys, "left_anti")

    def unmatched(self, df: DataFrame) -> DataFrame:
        """Return the rows with no match in the lookup, including those with a null key column."""
        if self._strays is None:
            return self._lookup.look_up(df, self._keys, "left_anti")
        flagged_df = df.join(
            self._strays.withColumn("_stray", lit(True)), self._keys, "left"
        )
        return self._screen.failing(flagged_df, col("_stray").isNull()).drop("_stray")
