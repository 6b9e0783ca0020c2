"""Each query of the library against the SQL statement of its expected result (DuckDB)."""

import os

import pytest

from conftest import tables_root
from oracle import assert_same_bag
from snapdiff.plans import catalog, crm, customers, deltas, history, links, loading, quality, runs, states, steps, streams, summaries

PAIRS = {
    "project_rename": (steps.project_rename, steps.PROJECT_RENAME_SQL),
    "filter_head_office": (steps.filter_head_office, steps.FILTER_HEAD_OFFICE_SQL),
    "filter_head_office_exact": (steps.filter_head_office_exact, steps.FILTER_HEAD_OFFICE_EXACT_SQL),
    "filter_valid_key": (steps.filter_valid_key, steps.FILTER_VALID_KEY_SQL),
    "filter_changes": (steps.filter_changes, steps.FILTER_CHANGES_SQL),
    "classify_portfolio_type": (steps.classify_portfolio_type, steps.CLASSIFY_PORTFOLIO_TYPE_SQL),
    "composite_key": (steps.composite_key, steps.COMPOSITE_KEY_SQL),
    "account_number": (steps.account_number, steps.ACCOUNT_NUMBER_SQL),
    "row_fingerprint": (steps.row_fingerprint, steps.ROW_FINGERPRINT_SQL),
    "row_fingerprint_json": (steps.row_fingerprint_json, steps.ROW_FINGERPRINT_JSON_SQL),
    "normalize_code": (steps.normalize_code_values, steps.NORMALIZE_CODE_SQL),
    "normalize_code_strict": (steps.normalize_code_strict_values, steps.NORMALIZE_CODE_STRICT_SQL),
    "coalesce_sides": (steps.coalesce_sides, steps.COALESCE_SIDES_SQL),
    "full_join_single_key": (steps.full_join_single_key, steps.FULL_JOIN_SINGLE_KEY_SQL),
    "full_join_composite_key": (steps.full_join_composite_key, steps.FULL_JOIN_COMPOSITE_KEY_SQL),
    "status_by_key": (steps.status_by_key, steps.STATUS_BY_KEY_SQL),
    "status_by_hash": (steps.status_by_hash, steps.STATUS_BY_HASH_SQL),
    "status_by_presence": (steps.status_by_presence, steps.STATUS_BY_PRESENCE_SQL),
    "dedupe_by_key": (steps.dedupe_by_key, steps.DEDUPE_BY_KEY_SQL),
    "delta_root": (deltas.delta_root, deltas.DELTA_ROOT_SQL),
    "delta_root_exact_head_office": (deltas.delta_root_exact_head_office, deltas.DELTA_ROOT_EXACT_HEAD_OFFICE_SQL),
    "delta_establishment": (deltas.delta_establishment, deltas.DELTA_ESTABLISHMENT_SQL),
    "delta_establishment_bucketed": (deltas.delta_establishment_bucketed, deltas.DELTA_ESTABLISHMENT_SQL),
    "delta_establishment_by_slices": (deltas.delta_establishment_by_slices, deltas.DELTA_ESTABLISHMENT_SQL),
    "delta_establishment_with_unchanged": (
        deltas.delta_establishment_with_unchanged,
        deltas.DELTA_ESTABLISHMENT_WITH_UNCHANGED_SQL,
    ),
    "delta_portfolio": (deltas.delta_portfolio, deltas.DELTA_PORTFOLIO_SQL),
    "delta_account": (deltas.delta_account, deltas.DELTA_ACCOUNT_SQL),
    "delta_account_deduped": (deltas.delta_account_deduped, deltas.DELTA_ACCOUNT_DEDUPED_SQL),
    "delta_account_presence_only": (deltas.delta_account_presence_only, deltas.DELTA_ACCOUNT_PRESENCE_ONLY_SQL),
    "delta_root_legacy": (deltas.delta_root_legacy, deltas.DELTA_ROOT_LEGACY_SQL),
    "delta_establishment_legacy": (deltas.delta_establishment_legacy, deltas.DELTA_ESTABLISHMENT_LEGACY_SQL),
    "delta_portfolio_legacy": (deltas.delta_portfolio_legacy, deltas.DELTA_PORTFOLIO_LEGACY_SQL),
    "delta_account_legacy": (deltas.delta_account_legacy, deltas.DELTA_ACCOUNT_LEGACY_SQL),
    "status_counts": (runs.status_counts, runs.STATUS_COUNTS_SQL),
    "run_summary": (runs.run_summary, runs.RUN_SUMMARY_SQL),
    "reconcile_entities": (runs.reconcile_entities, runs.RECONCILE_ENTITIES_SQL),
    "reconcile_entities_legacy": (runs.reconcile_entities_legacy, runs.RECONCILE_ENTITIES_LEGACY_SQL),
    "sync_all_entities": (runs.sync_all_entities, runs.SYNC_ALL_ENTITIES_SQL),
    "next_state_links": (links.next_state_links, links.NEXT_STATE_LINKS_SQL),
    "write_delta": (runs.write_delta_roundtrip, runs.WRITE_DELTA_SQL),
    "select_snapshot": (runs.select_snapshot, runs.SELECT_SNAPSHOT_SQL),
    "snapshot_diff_establishment": (history.snapshot_diff_establishment, history.SNAPSHOT_DIFF_ESTABLISHMENT_SQL),
    "delta_root_portfolio_link": (history.delta_root_portfolio_link, history.DELTA_ROOT_PORTFOLIO_LINK_SQL),
    "delta_account_customer_link": (history.delta_account_customer_link, history.DELTA_ACCOUNT_CUSTOMER_LINK_SQL),
    "delta_customer_portfolio_link": (history.delta_customer_portfolio_link, history.DELTA_CUSTOMER_PORTFOLIO_LINK_SQL),
    "delta_portfolio_account_link": (history.delta_portfolio_account_link, history.DELTA_PORTFOLIO_ACCOUNT_LINK_SQL),
    "rejects_portfolio": (quality.rejects_portfolio, quality.REJECTS_PORTFOLIO_SQL),
    "rejects_account": (quality.rejects_account, quality.REJECTS_ACCOUNT_SQL),
    "rejects_state_root": (quality.rejects_state_root, quality.REJECTS_STATE_ROOT_SQL),
    "lake_quality_report": (quality.lake_quality_report, quality.LAKE_QUALITY_REPORT_SQL),
    "state_key_duplicates": (quality.state_key_duplicates, quality.STATE_KEY_DUPLICATES_SQL),
    "lake_key_conflicts": (quality.lake_key_conflicts, quality.LAKE_KEY_CONFLICTS_SQL),
    "state_orphan_links": (quality.state_orphan_links, quality.STATE_ORPHAN_LINKS_SQL),
    "scan_paged_json": (crm.scan_paged_json, crm.SCAN_PAGED_JSON_SQL),
    "scan_paged_json_subset": (crm.scan_paged_json_subset, crm.SCAN_PAGED_JSON_SUBSET_SQL),
    "fetch_crm_accounts": (crm.fetch_crm_accounts, crm.FETCH_CRM_ACCOUNTS_SQL),
    "crm_accounts_latest": (crm.crm_accounts_latest, crm.CRM_ACCOUNTS_LATEST_SQL),
    "portfolio_moves": (customers.portfolio_moves, customers.PORTFOLIO_MOVES_SQL),
    "establishment_master": (summaries.establishment_master, summaries.ESTABLISHMENT_MASTER_SQL),
    "answer_crm_requests": (crm.answer_crm_requests, crm.ANSWER_CRM_REQUESTS_SQL),
    "crm_establishment_drift": (crm.crm_establishment_drift, crm.CRM_ESTABLISHMENT_DRIFT_SQL),
    "stream_crm_pages": (streams.stream_crm_pages, crm.STREAM_CRM_PAGES_SQL),
    "stream_establishment_changes": (streams.stream_establishment_changes, history.STREAM_ESTABLISHMENT_CHANGES_SQL),
    "establishment_load_plan": (loading.establishment_load_plan, loading.ESTABLISHMENT_LOAD_PLAN_SQL),
    "establishment_history": (history.establishment_history, history.ESTABLISHMENT_HISTORY_SQL),
    "crm_contact_directory": (crm.crm_contact_directory, crm.CRM_CONTACT_DIRECTORY_SQL),
    "scan_catalog_table": (catalog.scan_catalog_table, catalog.SCAN_CATALOG_TABLE_SQL),
    "next_state_root": (states.next_state_root, states.NEXT_STATE_ROOT_SQL),
    "next_state_establishment": (states.next_state_establishment, states.NEXT_STATE_ESTABLISHMENT_SQL),
    "next_state_portfolio": (states.next_state_portfolio, states.NEXT_STATE_PORTFOLIO_SQL),
    "next_state_account": (states.next_state_account, states.NEXT_STATE_ACCOUNT_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_equals_its_expected_sql(spark, name, scale):
    folder = os.path.join(tables_root(), scale)
    query, sql = PAIRS[name]
    assert_same_bag(query(spark, folder), folder, sql)
