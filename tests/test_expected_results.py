"""Every query whose result SQL can state returns exactly what DuckDB computes."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, changed_settings
from tickfold.operators.joins import BROADCAST_ROWS_SETTING
from tickfold.queries import (
    audits,
    audits_sql,
    equities,
    equities_sql,
    layout,
    layout_sql,
    links,
    links_sql,
    loads,
    loads_sql,
    periods,
    periods_sql,
    prices,
    prices_sql,
    repairs,
    repairs_sql,
    stages,
    stages_sql,
    streams,
    streams_sql,
    views,
    views_sql,
)

EXPECTED_SQL = {
    loads.load_incremental: loads_sql.MISSING_OBSERVATIONS,
    loads.load_new_deliveries: loads_sql.MISSING_OBSERVATIONS,
    loads.load_incremental_single_source: loads_sql.TARGET_AFTER_SINGLE_SOURCE_LOAD,
    loads.load_sources_in_turn: loads_sql.OBSERVATIONS_LOADED_SEQUENTIALLY,
    loads.sync_attributes: loads_sql.REGISTRY_AFTER_SYNC,
    loads.initial_load: loads_sql.TARGET_AFTER_INITIAL_LOAD,
    loads.resume_stopped_load: loads_sql.TARGET_AFTER_LOAD,
    loads.extract_new_rows: loads_sql.NEW_WIDE_ROWS,
    loads.load_other_wide_table: loads_sql.LONG_EVENTS,
    periods.extract_period: periods_sql.WIDE_ROWS_IN_PERIOD,
    periods.preview_period_delete: periods_sql.DELETE_PREVIEW,
    periods.delete_observation_history: periods_sql.TARGET_AFTER_HISTORY_DELETE,
    periods.delete_observations: periods_sql.TARGET_AFTER_PERIOD_DELETE,
    periods.reload_period: periods_sql.TARGET_AFTER_PERIOD_RELOAD,
    periods.reload_with_history_delete: periods_sql.TARGET_AFTER_HISTORY_RELOAD,
    periods.run_migration: periods_sql.MIGRATION_TOTALS,
    periods.rebuild_by_month: periods_sql.REBUILD_PROGRESS,
    equities.load_dimension: equities_sql.DIMENSION_AFTER_LOAD,
    equities.append_dimension_records: equities_sql.DIMENSION_AFTER_APPEND,
    equities.upsert_dimension_records: equities_sql.DIMENSION_AFTER_UPSERT,
    equities.delete_dimension_rows: equities_sql.DIMENSION_AFTER_DELETE,
    equities.refresh_dimension_period: equities_sql.DIMENSION_AFTER_REFRESH,
    equities.dimension_history: equities_sql.DESCRIPTION_VERSIONS,
    equities.label_days_as_of: equities_sql.LABELLED_DAYS,
    equities.dimension_drift: equities_sql.OUTDATED_FIELDS,
    equities.equity_identity_groups: equities_sql.IDENTITY_GROUPS,
    links.discover_table_links: links_sql.TABLE_LINKS,
    links.discover_candidate_keys: links_sql.CANDIDATE_KEYS,
    links.discover_text_links: links_sql.TEXT_LINKS,
    links.list_dangling_values: links_sql.ORPHANED_VALUES,
    links.flatten_discovered_links: stages_sql.DISTINCT_MASTER_ROWS,
    links.link_records_to_equities: links_sql.RECORD_LINKS,
    links.append_linked_records: links_sql.DIMENSION_WITH_LINKED_RECORDS,
    repairs.backfill_missing_cells: repairs_sql.BACKFILLED_OBSERVATIONS,
    repairs.merge_corrections: repairs_sql.TARGET_AFTER_CORRECTIONS,
    repairs.merge_corrections_period: repairs_sql.TARGET_AFTER_PERIOD_CORRECTIONS,
    repairs.load_and_correct: repairs_sql.TARGET_AFTER_LOAD_AND_CORRECTIONS,
    repairs.reload_set_aside_rows: repairs_sql.REPAIRED_OBSERVATIONS,
    repairs.repair_backlog: repairs_sql.REPAIR_BACKLOG,
    repairs.merge_attribute_aliases: repairs_sql.TARGET_AFTER_ALIAS_MERGE,
    repairs.purge_withdrawn_days: repairs_sql.WITHDRAWN_OBSERVATIONS,
    repairs.compact_observations: repairs_sql.DISTINCT_OBSERVATIONS,
    layout.find_split_histories: layout_sql.SPLIT_HISTORIES,
    layout.delete_split_histories: layout_sql.TARGET_WITHOUT_SPLIT_HISTORIES,
    audits.schema_drift_report: audits_sql.SCHEMA_DRIFT,
    audits.detect_renamed_attributes: audits_sql.RENAMED_ATTRIBUTES,
    audits.infer_attribute_types: audits_sql.INFERRED_TYPES,
    audits.profile_source_columns: audits_sql.COLUMN_PROFILE,
    audits.validate_daily_rows: audits_sql.INVALID_ROWS,
    audits.reconcile_cells: audits_sql.CELL_DIFFERENCES,
    audits.reconcile_values: audits_sql.VALUE_DIFFERENCES,
    audits.reconcile_control_totals: audits_sql.CONTROL_TOTALS,
    audits.load_backlog: audits_sql.BACKLOG,
    audits.late_arrival_profile: audits_sql.LATENESS,
    audits.referential_integrity: audits_sql.ORPHANED_IDS,
    audits.source_price_disagreements: audits_sql.PRICE_MISMATCHES,
    audits.observation_conflicts: audits_sql.CONFLICTS,
    views.consolidate_daily_sources: views_sql.CONSOLIDATED_DAYS,
    views.long_to_wide: views_sql.WIDE_DAYS,
    views.typed_observations: views_sql.TYPED_OBSERVATIONS,
    views.export_equity_documents: views_sql.DOCUMENTS,
    views.export_history_pages: views_sql.HISTORY_PAGES,
    views.snapshot_as_of: views_sql.SNAPSHOT,
    views.value_change_intervals: views_sql.CHANGE_INTERVALS,
    views.forward_fill_series: views_sql.FILLED_SERIES,
    views.series_gaps: views_sql.GAPS,
    views.monthly_bars: views_sql.MONTHLY_BARS,
    views.sector_turnover_rollup: views_sql.TURNOVER_BY_SECTOR,
    streams.stream_load_incremental: loads_sql.MISSING_OBSERVATIONS,
    streams.stream_latest_values: streams_sql.LATEST_VALUES,
    streams.stream_daily_totals: streams_sql.DAILY_TOTALS,
    streams.stream_match_sources: streams_sql.MATCHED_DAYS,
    streams.stream_dimension_upsert: streams_sql.CURRENT_EQUITIES,
    prices.split_adjusted_closes: prices_sql.ADJUSTED_CLOSES,
    prices.rolling_price_statistics: prices_sql.ROLLING_STATISTICS,
    prices.top_traded_equities: prices_sql.MOST_TRADED,
    prices.futures_basis: prices_sql.FUTURES_BASIS,
    stages.scan_table: stages_sql.TRADING_ROWS,
    stages.select_measures: stages_sql.COMPANY_MEASURES,
    stages.filter_period: stages_sql.TRADING_ROWS_IN_PERIOD,
    stages.filter_any_measure: stages_sql.COMPANY_ROWS_WITH_CELLS,
    stages.join_equity_membership: stages_sql.TRADING_ROWS_OF_EQUITIES,
    stages.anti_join_loaded_days: stages_sql.PENDING_DAYS,
    stages.screen_backlog_rows: stages_sql.NEW_DATED_ROWS,
    stages.values_to_text: stages_sql.COMPANY_TEXTS,
    stages.unpivot_measures: stages_sql.COMPANY_VALUES,
    stages.drop_null_cells: stages_sql.TRADING_CELLS,
    stages.unpivot_filled_cells: stages_sql.COMPANY_CELLS,
    stages.lookup_attribute_id: stages_sql.PENDING_CELLS,
    stages.wide_to_long: stages_sql.PERIOD_CELLS,
    stages.append_observations: stages_sql.TARGET_WITH_COMPANY_CELLS,
    stages.load_counts: stages_sql.LOAD_COUNTS,
    stages.union_active_instruments: stages_sql.ACTIVE_EQUITIES,
    stages.semi_join_active: stages_sql.OBSERVATIONS_OF_ACTIVE_EQUITIES,
    stages.anti_join_known_keys: stages_sql.EQUITIES_NOT_IN_DIMENSION,
    stages.join_dimension_chain: stages_sql.JOINED_MASTER_ROWS,
    stages.distinct_dimension: stages_sql.DISTINCT_MASTER_ROWS,
    stages.insert_select_dimension: stages_sql.NEW_DIMENSION_ROWS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", EXPECTED_SQL, ids=lambda query: query.__name__
)


def check_selected_queries(request, spark, folder):
    """Check the queries of the selected tests a few at a time, as each leaves most cores idle."""

    def check(query):
        assert_matches_sql(query(spark, folder), EXPECTED_SQL[query], folder)

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    checks = {}
    with ThreadPoolExecutor(4) as batch, ThreadPoolExecutor(1) as streaming:
        for query in (test.callspec.params["query"] for test in tests):
            pool = streaming if query.__module__ == streams.__name__ else batch
            checks[query] = pool.submit(check, query)
    return checks


@pytest.fixture(scope="module")
def sample_checks(request, spark, sample_dir):
    return check_selected_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_checks(request, spark, awkward_dir):
    no_broadcasts = {
        BROADCAST_ROWS_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with changed_settings(spark, no_broadcasts):
        return check_selected_queries(request, spark, awkward_dir)


@parametrize_queries
def test_on_the_sample_tables(sample_checks, query):
    sample_checks[query].result()


@parametrize_queries
def test_on_awkward_rows_with_the_plans_for_large_tables(awkward_checks, query):
    awkward_checks[query].result()
