"""Command jobs write what they decide; small rules on rates, details and payments."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from receiptflow import jobs
from receiptflow.operators import audit, finance


@pytest.mark.parametrize("job, table", [("assign_tanks", "tanks"), ("settle_sales", "payments"), ("file_disputes", "disputes")])
def test_commands_write_decisions_snapshots_and_events(spark, small_dir, tmp_path, job, table):
    decisions = getattr(jobs, job)(spark, small_dir, str(tmp_path))
    accepted = decisions.where("accepted").count()
    assert accepted and decisions.where("reason is not null").count()
    read = lambda name: spark.read.parquet(os.path.join(tmp_path, name))
    assert read("decisions").count() == decisions.count()
    assert read("audit_events_new").count() >= accepted
    assert read(table).count() >= accepted


def test_rates_keep_all_their_decimals(spark):
    value = spark.createDataFrame([("R", Decimal(26635))], "receipt_id string, est_value decimal(20,4)")
    assert finance.quote_advances(value, 0.725).first()["max_advance"] == 19310


def test_details_must_be_one_json_object(spark):
    texts = {'{"receipt_id": "A"}': "A", '{"receipt_id": "A", "fee": np.float64(2.5)}': "A", "{'receipt_id': 'A'}": None,
             '{"receipt_id": "A"} x': None, '{"receipt_id": "A"}, {"receipt_id": "B"}': None, "": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.rid for r in df.select("t", audit.details_receipt(F.col("t")).alias("rid")).collect()} == texts
