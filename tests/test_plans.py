"""Plan checks: batch jobs stay JVM-side (no Python UDF), never multiply facts by a cartesian
product, and push status filters into the Parquet scan."""

import contextlib
import io

import pytest

from receiptflow import jobs

PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PRODUCTS = ("CartesianProduct", "BroadcastNestedLoopJoin")

BATCH_JOBS = ["verify_receipts", "verify_scans", "receipt_dossiers", "monthly_custodian_sla", "owner_portfolio",
              "settlement_history", "replay_receipt_status", "receipt_status_drift", "audit_log_view",
              "status_worklists", "dashboard_kpis", "value_receipts", "outstanding_advances", "create_advances",
              "settle_sales", "resolve_disputes", "issue_receipts", "validate_requests", "assign_ids",
              "receipt_document_lines", "tank_directory", "advances_at_risk"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_products(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(op in plan for op in PYTHON_EVAL), name
    assert not any(op in plan for op in PRODUCTS), name


def test_status_filters_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.outstanding_advances(spark, small_dir))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,active)]" in plan


def test_only_needed_columns_are_read(spark, small_dir):
    plan = _plan(jobs.verify_receipts(spark, small_dir))
    assert "qr_payload" not in plan and "notes" not in plan
