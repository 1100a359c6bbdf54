"""Delimited readers, the review quarantine and catalog appends on small
made-up files with quoted commas and line breaks, bad numbers and nulls."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from martlens.plans import loads
from martlens.schemas import CUSTOMERS, ORDER_REVIEWS, PERSONS
from martlens.sources import delimited


def _write(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_csv_reader_keeps_quoted_fields_and_zeros(spark):
    root = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{root}/c")
    header = ",".join(CUSTOMERS.fieldNames()) + "\n"
    # Made-up customers: a quoted comma, a quoted line break, a zip with a leading zero.
    _write(f"{root}/c/a.csv", header + 'c1,u1,01234,"Sao, Paulo",SP\nc2,u2,00007,"two\nlines",RJ\n')
    _write(f"{root}/c/b.csv", header + "c3,u3,99999,,MG\n")
    rows = {r.customer_id: r for r in delimited.read_csv(spark, f"{root}/c", CUSTOMERS).collect()}
    assert set(rows) == {"c1", "c2", "c3"}
    assert rows["c1"].customer_city == "Sao, Paulo" and rows["c1"].customer_zip_code_prefix == "01234"
    assert rows["c2"].customer_city == "two\nlines" and rows["c2"].customer_zip_code_prefix == "00007"
    assert rows["c3"].customer_city is None


def test_raw_reader_splits_everything_and_quarantine_counts(spark):
    root = tempfile.mkdtemp(prefix="run-")
    header = ",".join(ORDER_REVIEWS.fieldNames())
    # Made-up reviews: clean, a quoted comma, a CR LF break, \N nulls, a bad score,
    # a missing trailing field and an extra field.
    records = [
        "r1,o1,5,\\N,fine,2024-01-01 00:00:00,2024-01-02 10:00:00",
        'r2,o2,4,\\N,"good, fast",2024-01-01 00:00:00,2024-01-02 00:00:00',
        'r3,o3,1,\\N,"broken\r\nline",2024-01-01 00:00:00,2024-01-03 00:00:00',
        "r4,o4,x,\\N,\\N,2024-01-01 00:00:00,2024-01-02 00:00:00",
        "r5,o5,3,\\N,\\N,2024-01-01 00:00:00",
        "r6,o6,2,\\N,\\N,2024-01-01 00:00:00,2024-01-02 00:00:00,extra",
    ]
    path = f"{root}/reviews.csv"
    _write(path, header + "\n" + "\n".join(records) + "\n")
    raw = loads.read_reviews_raw(spark, path).collect()
    assert len(raw) == 7
    by_id = {r.review_id: r for r in raw}
    assert by_id["r1"].review_comment_title is None and by_id["r1"].review_score == 5
    assert by_id["r1"].review_answer_timestamp == dt.datetime(2024, 1, 2, 10)
    assert by_id["r2"].review_comment_message == '"good' and by_id["r2"].review_creation_date is None
    assert by_id["r4"].review_score is None
    assert by_id["r5"].review_answer_timestamp is None
    assert by_id["r6"].review_score == 2
    status = {r.status: r.records for r in loads.load_reviews_with_quarantine(
        spark, path, f"q_{uuid.uuid4().hex[:8]}", f"{root}/tables").collect()}
    # r1 loads; r2 and r3 split into extra fields or short records; r4 has a bad
    # score; r5 is short; r6 is long.
    assert status == {"loaded": 1, "quarantined": 6}


def test_register_is_idempotent_and_defaults_fill(spark):
    root = tempfile.mkdtemp(prefix="run-")
    db = f"m_{uuid.uuid4().hex[:8]}"
    first = loads.register_tables(spark, db, f"{root}/m").collect()
    second = loads.register_tables(spark, db, f"{root}/m").collect()
    assert first == second and len(first) == 52
    assert ("order_items", 6, "price", "decimal(10,2)") in [tuple(r) for r in first]
    rows = spark.createDataFrame([(7, "20", dt.date(2000, 1, 2), 1, 0)],
                                 "id long, region string, date_birth date, gender short, "
                                 "is_marital short")
    table = loads.insert_persons_with_defaults(spark, rows, f"p_{uuid.uuid4().hex[:8]}",
                                               f"{root}/p", dt.datetime(2025, 12, 31))
    assert table.columns == PERSONS.fieldNames()
    assert [tuple(r) for r in table.collect()] == [
        (7, "20", dt.date(2000, 1, 2), 1, 0, dt.datetime(2025, 12, 31))]
