"""Named jobs over a ledger folder: each takes (spark, data_dir) plus optional parameters, reads the
tables it needs and returns the result DataFrame (lazy; nothing is collected).

Parameters default to values that make sense for the ledger's time span: `DEFAULT_AS_OF` is the
moment at which registry checks are made when none is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from receiptflow.constants import DEFAULT_AS_OF, DEFAULT_LTV
from receiptflow.operators import access, audit, books, finance, history, integrity, reconcile, registry, reports, storage, workflows
from receiptflow.operators.dedupe import first_per_key
from receiptflow.plans import command_log, outputs
from receiptflow.schemas import LEDGER_TABLES
from receiptflow.session import fresh_folder
from receiptflow.sources import csv
from receiptflow.sources.tables import Ledger
from receiptflow.streaming import audit_stream, request_stream, scan_stream, status_stream


def verify_receipts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Ledger(spark, data_dir)
    return registry.verify_receipts(t.dwr_receipts, t.advances, t.disputes, as_of)


def flag_expired(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return registry.flag_expired(Ledger(spark, data_dir).dwr_receipts, as_of)


def receipt_encumbrances(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return registry.receipt_encumbrances(t.dwr_receipts, t.advances, t.disputes)


def parse_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.parse_scans(Ledger(spark, data_dir).requests)


def verify_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return registry.verify_scans(t.requests, t.dwr_receipts, t.advances, t.disputes)


def unknown_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return registry.unknown_receipts(t.requests, t.dwr_receipts)


def receipt_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return registry.receipt_lots(t.dwr_receipts, t.dairy_lots)


def receipt_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return registry.receipt_dossiers(t.dwr_receipts, t.dairy_lots, t.entities, t.custodians)


def build_qr_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.build_qr_payloads(Ledger(spark, data_dir).dwr_receipts)


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.normalize_timestamps(Ledger(spark, data_dir).dwr_receipts)


def chunk_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.chunk_payloads(Ledger(spark, data_dir).dwr_receipts)


def receipt_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return registry.receipt_document_lines(t.dwr_receipts, t.dairy_lots)


def receipt_lien_flags(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Ledger(spark, data_dir)
    return registry.receipt_lien_flags(t.dwr_receipts, t.liens, as_of)


def check_ledger_references(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """References that lead nowhere, counted per table and column. The rows themselves are written
    to the table `quarantine` under `output_dir`, or a fresh folder below the shared checkpoint
    folder, with the column that fails."""
    t = Ledger(spark, data_dir)
    named = {n for names, target, _ in integrity.REFERENCES.values() for n in (*names, target)}
    tables = {name: t.table(name) for name in named}
    path = outputs.write_table(integrity.dangling_rows(tables), output_dir or fresh_folder(spark, "tables"), "quarantine")
    return integrity.reference_report(tables, spark.read.schema(integrity.QUARANTINE).parquet(path))


# Storage and intake views.

def tank_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return storage.tank_directory(t.tanks, t.custodians)


def sorted_tanks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return storage.sorted_tanks(t.tanks, t.custodians)


def custodian_tanks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return storage.custodian_tanks(t.tanks, t.custodians)


def selectable_tanks(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.selectable_tanks(Ledger(spark, data_dir).tanks)


def issuable_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return storage.issuable_lots(t.dairy_lots, t.entities, t.custodians)


def entity_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_per_key(Ledger(spark, data_dir).entities, "entity_id")


# Reports.

def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return reports.dashboard_kpis(t.entities, t.custodians, t.tanks, t.dairy_lots, t.dwr_receipts)


def licensed_custodians(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.licensed_custodians(Ledger(spark, data_dir).custodians)


def status_worklists(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return reports.status_worklists(t.dairy_lots, t.dwr_receipts, t.sales_contracts, t.release_orders, t.disputes)


def score_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_lots(Ledger(spark, data_dir).dairy_lots)


def monthly_custodian_sla(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The monthly scorecard, written as the sla_coldchain table (partitioned by month) under
    `output_dir`, or a fresh folder below the shared checkpoint folder; returns the written table."""
    t = Ledger(spark, data_dir)
    sla = reports.monthly_custodian_sla(t.dairy_lots, t.dwr_receipts, t.disputes)
    path = outputs.write_table(sla, output_dir or fresh_folder(spark, "tables"), "sla_coldchain",
                               partition_by=["month"])
    return spark.read.schema(sla.schema).parquet(path).select(*sla.columns)


def duplicate_issue_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return reports.duplicate_issue_lots(t.dwr_receipts, t.dairy_lots)


def release_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return reports.release_order_anomalies(t.release_orders, t.dwr_receipts)


def custodian_collateral_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return reports.custodian_collateral_risk(t.custodians, t.dwr_receipts, t.dairy_lots)


# Finance.

def value_receipts(spark: SparkSession, data_dir: str, prices: DataFrame | None = None) -> DataFrame:
    t = Ledger(spark, data_dir)
    return finance.value_receipts(t.dwr_receipts, t.dairy_lots, t.entities, prices)


def quote_advances(spark: SparkSession, data_dir: str, ltv=DEFAULT_LTV) -> DataFrame:
    return finance.quote_advances(value_receipts(spark, data_dir), ltv)


def advance_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.advance_terms(Ledger(spark, data_dir).requests)


def outstanding_advances(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Ledger(spark, data_dir)
    return finance.outstanding_advances(t.advances, t.dwr_receipts, t.dairy_lots, as_of)


def settlement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return finance.settlement_history(t.sales_contracts, t.advances)


def advances_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return finance.advances_at_risk(t.advances, t.dwr_receipts)


def advance_aging(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return finance.advance_aging(Ledger(spark, data_dir).advances, as_of)


def owner_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return finance.owner_portfolio(t.dwr_receipts, t.dairy_lots, t.advances, t.disputes)


def custody_stock_book(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return books.custody_stock_book(t.dairy_lots, t.dwr_receipts, t.release_orders)


def buyer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return books.buyer_accounts(t.sales_contracts, t.entities)


def overpledged_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return books.overpledged_lots(t.dairy_lots, t.dwr_receipts, t.advances, t.liens, t.entities, t.reference_prices)


def receipt_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.receipt_cohorts(Ledger(spark, data_dir).audit_events)


def market_prices(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """What buyers really paid per litre. The prices are also written as the table `market_prices`
    under `output_dir`, or a fresh folder below the shared checkpoint folder; `value_receipts` takes
    that table as its reference prices."""
    t = Ledger(spark, data_dir)
    prices = history.market_prices(t.sales_contracts, t.dwr_receipts, t.dairy_lots, t.entities)
    path = outputs.write_table(prices.withColumn("seq", F.lit(0).cast("long")), output_dir or fresh_folder(spark, "tables"), "market_prices")
    return spark.read.parquet(path).drop("seq")


def borrower_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return history.borrower_history(t.advances, t.dwr_receipts, t.disputes)


def double_pledged_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return history.double_pledged_periods(t.dwr_receipts, t.advances, t.liens)


def recall_list(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return history.recall_list(t.dairy_lots, t.dwr_receipts, t.sales_contracts, t.release_orders)


def reconcile_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return reconcile.reconcile_audit_log({name: t.table(name) for name in reconcile.TRAILS}, t.audit_events)


# Audit log. Default parameters: the audit filter shows issued receipts, the search looks for the
# largest cooperative hub, and the audit page lists receipt events.
AUDIT_FILTER_EVENT_TYPE = "receipt_issued"
AUDIT_SEARCH_PATTERN = "E-COOP-HUB-01"
AUDIT_VIEW_ENTITY_TYPE = "dwr"


def normalize_audit_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The canonical audit table, written as `audit_log` under `output_dir`, or a fresh folder
    below the shared checkpoint folder; returns the written table."""
    events = audit.normalize_audit_log(Ledger(spark, data_dir).audit_events)
    path = outputs.write_table(events, output_dir or fresh_folder(spark, "tables"), "audit_log")
    return spark.read.parquet(path)


def audit_filter(spark: SparkSession, data_dir: str, event_type: str = AUDIT_FILTER_EVENT_TYPE,
                 entity_type: str = audit.ALL) -> DataFrame:
    return audit.audit_filter(Ledger(spark, data_dir).audit_events, event_type, entity_type)


def audit_search(spark: SparkSession, data_dir: str, pattern: str = AUDIT_SEARCH_PATTERN) -> DataFrame:
    return audit.audit_search(Ledger(spark, data_dir).audit_events, pattern)


def audit_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_facets(Ledger(spark, data_dir).audit_events)


def audit_log_view(spark: SparkSession, data_dir: str, event_type: str = audit.ALL,
                   entity_type: str = AUDIT_VIEW_ENTITY_TYPE, pattern: str = "") -> DataFrame:
    return audit.audit_log_view(Ledger(spark, data_dir).audit_events, event_type, entity_type, pattern)


def replay_receipt_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.replay_receipt_status(Ledger(spark, data_dir).audit_events)


def receipt_status_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return audit.receipt_status_drift(t.dwr_receipts, t.audit_events)


# Access: actors, roles, validation, visibility, ids and intake rules.

def resolve_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return access.resolve_actors(t.requests, t.accounts)


def authorize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return access.authorize_requests(t.requests, t.accounts)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.validate_requests(Ledger(spark, data_dir).requests)


def visible_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return access.visible_receipts(t.accounts, t.dwr_receipts)


def receipt_access(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return access.receipt_access(t.accounts, t.dwr_receipts)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.assign_ids(Ledger(spark, data_dir).requests)


def intake_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.intake_expiry(Ledger(spark, data_dir).requests)


def screen_intakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.screen_intakes(Ledger(spark, data_dir).requests)


# Command workflows: each writes its decisions, the new snapshots of the tables it changes and its
# audit events, to `output_dir` or a fresh folder below the shared checkpoint folder, and returns
# the written decisions.

def _written(spark: SparkSession, result: workflows.CommandResult, output_dir: str | None) -> DataFrame:
    target = output_dir or fresh_folder(spark, "commands")
    outputs.write_command_result(result, target)
    return spark.read.parquet(os.path.join(target, "decisions"))


def assign_tanks(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    t = Ledger(spark, data_dir)
    result = workflows.assign_tanks(t.requests, t.tanks, t.accounts)
    return _written(spark, result, output_dir)


def intake_lots(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    t = Ledger(spark, data_dir)
    result = workflows.intake_lots(t.requests, t.tanks, t.custodians, t.entities, t.accounts, t.dairy_lots)
    return _written(spark, result, output_dir)


def issue_receipts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    t = Ledger(spark, data_dir)
    result = workflows.issue_receipts(t.requests, t.dairy_lots, t.entities, t.custodians, t.dwr_receipts,
                                    t.accounts)
    return _written(spark, result, output_dir)


def create_advances(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                    prices: DataFrame | None = None) -> DataFrame:
    t = Ledger(spark, data_dir)
    result = workflows.create_advances(t.requests, t.dwr_receipts, t.dairy_lots, t.entities, t.accounts,
                                       t.advances, prices=prices)
    return _written(spark, result, output_dir)


def create_sale_contracts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    t = Ledger(spark, data_dir)
    result = workflows.create_sale_contracts(t.requests, t.dwr_receipts, t.accounts, t.sales_contracts)
    return _written(spark, result, output_dir)


def settle_sales(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    t = Ledger(spark, data_dir)
    result = workflows.settle_sales(t.requests, t.sales_contracts, t.advances, t.accounts, t.dwr_receipts)
    return _written(spark, result, output_dir)


def create_release_orders(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    t = Ledger(spark, data_dir)
    result = workflows.create_release_orders(t.requests, t.dwr_receipts, t.release_orders, t.accounts)
    return _written(spark, result, output_dir)


def confirm_releases(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    t = Ledger(spark, data_dir)
    result = workflows.confirm_releases(t.requests, t.release_orders, t.dwr_receipts, t.accounts)
    return _written(spark, result, output_dir)


def file_disputes(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    t = Ledger(spark, data_dir)
    result = workflows.file_disputes(t.requests, t.dwr_receipts, t.accounts, t.disputes)
    return _written(spark, result, output_dir)


def resolve_disputes(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    t = Ledger(spark, data_dir)
    result = workflows.resolve_disputes(t.requests, t.disputes, t.dwr_receipts, t.accounts)
    return _written(spark, result, output_dir)


# CSV interchange.

def export_ledger_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export all twelve ledger tables as headed CSV to a fresh folder (below the shared
    checkpoint folder unless `output_dir` is given) and report the rows written per table."""
    target = output_dir or fresh_folder(spark, "exports")
    inside = os.path.commonpath([os.path.abspath(target), os.path.abspath(data_dir)]) == os.path.abspath(data_dir)
    if inside:
        raise ValueError("the export folder must not be the folder being read")
    t = Ledger(spark, data_dir)
    written = csv.export_ledger_csv({name: t.table(name) for name in LEDGER_TABLES}, target)
    return spark.createDataFrame(written, "table string, rows bigint")


def load_ledger_csv(spark: SparkSession, csv_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest a folder of headed CSV ledger files into typed tables (see sources.csv)."""
    return csv.load_ledger_csv(spark, csv_dir, output_dir)


# Streaming jobs, run to completion over the files present (availableNow) into fresh folders
# below the shared checkpoint folder; each returns what its sink or state table holds.

def stream_audit_log(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    run = fresh_folder(spark, "streams/audit_log")
    q = audit_stream.start_audit_log_stream(spark, os.path.join(data_dir, "audit_events.parquet"),
                                            os.path.join(run, "sink"), os.path.join(run, "checkpoint"),
                                            max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return spark.read.parquet(os.path.join(run, "sink"))


def stream_receipt_status(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    run = fresh_folder(spark, "streams/receipt_status")
    q = status_stream.start_status_stream(spark, os.path.join(data_dir, "audit_events.parquet"),
                                          os.path.join(run, "state"), os.path.join(run, "checkpoint"),
                                          max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return status_stream.latest_status(spark, os.path.join(run, "state"))


def stream_verify_scans(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    t = Ledger(spark, data_dir)
    run = fresh_folder(spark, "streams/verify_scans")
    registry_now = scan_stream.create_registry(spark, os.path.join(run, "registry"), t.dwr_receipts, t.advances, t.disputes)
    q = scan_stream.start_scan_stream(spark, os.path.join(data_dir, "requests.parquet"), registry_now, os.path.join(run, "sink"),
                                      os.path.join(run, "checkpoint"), max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return scan_stream.scan_verdicts(spark, os.path.join(run, "sink"))


# The whole command log.

def apply_request_log(spark: SparkSession, data_dir: str, output_dir: str | None = None, log: str = "requests") -> DataFrame:
    """Decisions of every request of a log table, applied in seq order. They are written together
    with new snapshots of the tables that commands change (payments included) and the new audit
    events, to `output_dir` or a fresh folder below the shared checkpoint folder, and returned as
    written."""
    target = output_dir or fresh_folder(spark, "request_log")
    t = Ledger(spark, data_dir)
    result = command_log.apply_request_log(t.table(log), {name: t.table(name) for name in LEDGER_TABLES})
    outputs.write_table(result.decisions, target, "request_decisions")
    for name, df in result.tables.items():
        outputs.write_table(df, target, name)
    outputs.write_table(result.events, target, "audit_events_new")
    return spark.read.parquet(os.path.join(target, "request_decisions"))


def apply_life_cycles(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The log of whole life cycles, in which requests name their target by the request that makes
    it, applied to the ledger like `apply_request_log`."""
    return apply_request_log(spark, data_dir, output_dir, log="flow_requests")


def stream_apply_requests(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                          log: str = "requests") -> DataFrame:
    """The command stream applied batch by batch to the ledger snapshots; returns every decision."""
    t = Ledger(spark, data_dir)
    initial = {name: t.table(name) for name in LEDGER_TABLES if name != "requests"}
    run = fresh_folder(spark, "streams/apply_requests")
    q = request_stream.start_request_stream(spark, os.path.join(data_dir, f"{log}.parquet"), initial,
                                            os.path.join(run, "state"), os.path.join(run, "checkpoint"),
                                            max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return request_stream.stream_decisions(spark, os.path.join(run, "state"))
