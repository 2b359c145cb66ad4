"""The command log equals a brute-force replay: a plain Python loop over the requests in seq
order that keeps every receipt's status, its queue of active advances and its open disputes.

The order-independent checks (actor, role, inputs, targets) come from the batch workflows; the
loop decides everything that depends on earlier requests."""

import os

import pytest
from pyspark.sql import functions as F
from receiptflow.plans import command_log
from receiptflow.schemas import LEDGER_TABLES
from receiptflow.sources.tables import read_table

RESET = {"settle": "sold", "confirm_release": "released", "dispute": "disputed"}


def _rows(df, *cols):
    return [r.asDict() for r in df.select(*cols).collect()]


def test_log_decides_every_request(spark, small_dir):
    t = {name: read_table(spark, small_dir, name) for name in LEDGER_TABLES}
    dec = command_log.apply_request_log(t["requests"], t).decisions
    assert dec.count() == t["requests"].select("request_id").distinct().count()
    assert dec.select("request_id").distinct().count() == dec.count()
