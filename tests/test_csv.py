"""CSV reading by header name (the file is made up for the test)."""

import csv as python_csv
import os
import random
import tempfile
from decimal import Decimal

import pytest

from receiptflow.schemas import TANKS
from receiptflow.sources import csv

TANKS_CSV = (
    'seq,status,tank_id,capacity_liters,legacy,rent_xof_per_day\n'
    '1,available,T-1,500,x,"1,5"\n'
    '2,"",T-2,lots,y,2500.50\n'
    '3,,"T-3\nnext",,z,\n'
)


def test_text_that_does_not_fit_becomes_null(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    with open(os.path.join(folder, "tanks.csv"), "w", encoding="utf-8") as f:
        f.write(TANKS_CSV)
    df, missing = csv.read_ledger_csv(spark, os.path.join(folder, "tanks.csv"), TANKS)
    rows = {r.seq: r for r in df.collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].capacity_liters == 500 and rows[1].rent_xof_per_day is None
    assert rows[2].capacity_liters is None and rows[2].rent_xof_per_day == Decimal("2500.5000")
    assert rows[2].status == "" and rows[3].status is None
    assert rows[3].tank_id == "T-3\nnext"
    assert df.columns == TANKS.fieldNames()
    assert "custodian_id" in missing and "legacy" not in missing and "tank_id" not in missing


def test_absent_file_reads_as_absent(spark):
    df, missing = csv.read_ledger_csv(spark, os.path.join(tempfile.mkdtemp(prefix="run-csv-"), "x.csv"), TANKS)
    assert df is None and missing == sorted(TANKS.fieldNames())


ODD_VALUES = ("plain", 'say ""hi""', "two\nlines", ",\n,", '""', "é\r\nß", "\n\n", ' x ', '""\n""', "y" * 90, "")


def _big_csv(folder, ending):
    """A file whose rows hold line breaks, quotes and delimiters inside quotes; made up for the test."""
    rng = random.Random(5)
    path = os.path.join(folder, "big.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(f'seq,"a ""b""",note{ending}')
        for i in range(700):
            f.write(f'{i},"{rng.choice(ODD_VALUES)}",{rng.choice(["", "5 inch", chr(34) + rng.choice(ODD_VALUES) + chr(34), "half 5" + chr(34)])}{ending}')
            f.write(ending if i % 50 == 0 else "")
        f.write('700,"' + "long\n" * 300 + '",end')
    return path


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_one_file_is_cut_by_many_tasks(spark, ending):
    path = _big_csv(tempfile.mkdtemp(prefix="run-csv-"), ending)
    with open(path, encoding="utf-8", newline="") as f:
        want = sorted(tuple(r) for r in list(python_csv.reader(f)) if r)
    want.remove(("seq", 'a "b"', "note"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("97b", "1000b", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            df = csv.read_csv_text(spark, path)
            assert df.columns == ["seq", 'a "b"', "note"]
            assert sorted(tuple(v or "" for v in r) for r in df.collect()) == want
            assert size != "1000b" or csv.csv_rows(spark, path).select("block").distinct().count() > 15
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_header_may_run_on_over_blocks(spark):
    names = ["seq", "a long\nname " * 30, "note"]  # made up for the test
    path = os.path.join(tempfile.mkdtemp(prefix="run-csv-"), "wide.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        python_csv.writer(f).writerows([names, *([i, "x", "y"] for i in range(20))])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "97b")
        df = csv.read_csv_text(spark, path)
        assert df.columns == names
        assert sorted(int(r.seq) for r in df.collect()) == list(range(20))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_file_is_read_once_for_its_blocks_and_once_for_its_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-csv-"), "notes.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("seq,note\n" + "".join(f'{i},"two\nlines"\n' for i in range(50)))  # made up for the test
    sc = spark.sparkContext
    sc.setJobGroup("read-csv", "read one CSV file")
    df = csv.read_csv_text(spark, path)
    jobs = len(sc.statusTracker().getJobIdsForGroup("read-csv"))
    rows = df.collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert jobs == 1 and len(sc.statusTracker().getJobIdsForGroup("read-csv")) == 2
    assert {r.note for r in rows} == {"two\nlines"} and len(rows) == 50
