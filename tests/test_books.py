"""Receipt cohorts on a few hand-worked events (made up for the test)."""

from receiptflow.operators import books
from receiptflow.schemas import AUDIT_EVENTS


def _event(seq, kind, object_id, day, receipt=None):
    row = dict.fromkeys(AUDIT_EVENTS.names)
    row.update(seq=seq, event_type=kind, entity_id=object_id, timestamp=day and f"2025-{day}T00:00:00Z",
               details_json=f'{{"receipt_id": "{receipt}"}}' if receipt else "{}")
    return tuple(row[name] for name in AUDIT_EVENTS.names)


def test_cohorts_count_receipts_and_take_the_median_sale(spark):
    rows = [_event(1, "receipt_issued", "A", "01-01"), _event(2, "receipt_issued", "B", "01-02"),
            _event(3, "receipt_issued", "C", "02-01"), _event(4, "receipt_issued", "D", None),
            _event(5, "sale_contract_created", "S1", "01-03", "A"), _event(6, "sale_contract_created", "S2", "01-03", "B"),
            _event(7, "sale_settled", "S1", "01-05"), _event(8, "sale_settled", "S2", "01-03"),
            _event(9, "advance_created", "X", "01-01", "C"), _event(10, "dispute_filed", "Y", "01-01", "never issued"),
            _event(11, "released", "A", "01-09")]
    got = books.receipt_cohorts(spark.createDataFrame(rows + rows[:3], AUDIT_EVENTS)).collect()
    assert {tuple(r) for r in got} == {("2025-01", 2, 0, 2, 1, 0, 2.5), ("2025-02", 1, 1, 0, 0, 0, None),
                                       (None, 1, 0, 0, 0, 0, None)}
