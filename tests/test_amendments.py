"""Amendments upserted into the stored sale table, against hand-worked answers.

All sales and amendments below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from support import tables
from trackside.operators.stored import overwrite_parts, read_stored, store_changes
from trackside.plans import amendments
from trackside.sources.feed import SALES_SCHEMA

AMENDMENTS_SCHEMA = "amendment_id long, Transaction_ID string, Amended_At timestamp, Field string, New_Value string, Source string"
COLUMNS = ["Transaction_ID", "Journey_Status", "Reason_for_Delay", "Refund_Request", "amended_fields", "last_amended_at"]


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, n, 12)


def sale(name: str, loaded: int) -> dict:
    return {"Transaction_ID": name, "Date_of_Purchase": f"2024-0{ord(name) - 64}-01", "Loaded_At": day(loaded), "Journey_Status": "Delayed", "Reason_for_Delay": "Weather", "Refund_Request": "No"}


SALES = [sale("A", 1), sale("B", 5), sale("C", 1)]
CHANGES = [
    # Two at the same instant: the greater id wins.
    (2, "A", day(2), "Refund_Request", "Yes", "desk"),
    (1, "A", day(2), "Refund_Request", "Maybe", "desk"),
    # A null clears the value; an exact copy counts once.
    (3, "A", day(3), "Reason_for_Delay", None, "desk"),
    (3, "A", day(3), "Reason_for_Delay", None, "desk"),
    # Older than the sale's latest delivery: does not apply.
    (4, "B", day(4), "Journey_Status", "On Time", "desk"),
    # No such sale.
    (5, "Z", day(4), "Journey_Status", "On Time", "desk"),
]
CORRECTED = {
    ("A", "Delayed", None, "Yes", 2, day(3)),
    ("B", "Delayed", "Weather", "No", 0, None),
    ("C", "Delayed", "Weather", "No", 0, None),
}


@pytest.fixture
def apply(spark, tmp_path, monkeypatch):
    """Applies amendments to sales; the stored tables lie in tmp_path."""

    def run(sales: list[dict], changes: list[tuple]) -> set[tuple]:
        rows = [tuple(row.get(field.name) for field in SALES_SCHEMA.fields) for row in sales]
        monkeypatch.setattr(amendments, "_current_records", lambda *_: spark.createDataFrame(rows, SALES_SCHEMA))
        monkeypatch.setattr(amendments, "read_amendments", lambda *_: spark.createDataFrame(changes, AMENDMENTS_SCHEMA))
        found = amendments.apply_sale_amendments(spark, "unused", str(tmp_path)).select(*COLUMNS).collect()
        assert len(found) == len(set(found))
        return {tuple(row) for row in found}

    return run


def files(folder: Path) -> dict[str, int]:
    return {str(path): path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def test_latest_amendment_of_each_field_wins(spark, apply, tmp_path):
    assert apply(SALES, CHANGES) == CORRECTED
    rejected = read_stored(spark, str(tmp_path / "rejected_amendments"), spark.createDataFrame([], AMENDMENTS_SCHEMA).schema)
    assert [row.amendment_id for row in rejected.collect()] == [5]


def test_rerun_writes_nothing(apply, tmp_path):
    apply(SALES, CHANGES)
    before = files(tmp_path)
    assert apply(SALES, CHANGES) == CORRECTED
    assert files(tmp_path) == before


def test_later_amendments_write_only_months_of_changed_sales(apply, tmp_path):
    apply(SALES, CHANGES)
    before = files(tmp_path / "sales")
    again = apply(SALES, [*CHANGES, (6, "C", day(6), "Refund_Request", "Yes", "desk")])
    assert again == CORRECTED - {("C", "Delayed", "Weather", "No", 0, None)} | {("C", "Delayed", "Weather", "Yes", 1, day(6))}
    assert {Path(path).parent.name for path in files(tmp_path / "sales").keys() ^ before.keys()} == {"part=in-2024-03"}


def test_sale_without_id_and_sale_that_left_the_feed(apply):
    apply(SALES, CHANGES)
    nameless = sale("D", 1) | {"Transaction_ID": None}
    expected = {(None, "Delayed", "Weather", "No", 0, None), *(row for row in CORRECTED if row[0] != "C")}
    assert apply([*SALES[:2], nameless], CHANGES) == expected
    assert apply([*SALES[:2], nameless], CHANGES) == expected


def test_half_written_table_is_completed(spark, apply, tmp_path):
    apply(SALES, CHANGES)
    schema = StructType([StructField("Transaction_ID", StringType())])
    stored = read_stored(spark, str(tmp_path / "sales"), schema)
    other = str(tmp_path / "stopped")
    overwrite_parts(stored.filter("Transaction_ID = 'A'"), other, ["in-2024-01", "in-2024-02"])
    assert store_changes(stored, other) == ["in-2024-02", "in-2024-03"]
    assert sorted(row.Transaction_ID for row in read_stored(spark, other, schema).collect()) == ["A", "B", "C"]


def test_repeated_call_on_tables_gives_the_same_rows(spark, tmp_path):
    first = amendments.apply_sale_amendments(spark, tables("sf0.001"), str(tmp_path)).collect()
    before = files(tmp_path)
    again = amendments.apply_sale_amendments(spark, tables("sf0.001"), str(tmp_path)).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again)) and files(tmp_path) == before
