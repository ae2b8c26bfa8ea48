"""Only sales that meet others of their key are joined and merged; the rest is carried over.

All sales and amendments below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import TimestampType

from trackside.operators import current
from trackside.operators.screen import may_match, repeated_slots, slots_of, surely_apart
from trackside.plans import amendments, incremental
from trackside.sources.feed import SALES_SCHEMA


def sales(spark, names, day=1, **values):
    values = {"Loaded_At": dt.datetime(2025, 1, day), "Refund_Request": "No", **values}
    rows = [tuple({"Transaction_ID": name, **values}.get(f.name) for f in SALES_SCHEMA.fields) for name in names]
    return spark.createDataFrame(rows, SALES_SCHEMA)


@pytest.fixture
def merged(monkeypatch):
    """The number of rows given to each merge of deliveries."""
    counts, merge = [], current.merged_records

    def counted(rows):
        counts.append(rows.count())
        return merge(rows)

    for module in (current, incremental):
        monkeypatch.setattr(module, "merged_records", counted)
    return counts


def test_rows_are_split_without_loss(spark):
    names = [f"K{i}" for i in range(500)]
    rows = sales(spark, [*names, "K7", None, None])
    for slots, wanted in ((repeated_slots(rows, "Transaction_ID"), {"K7": 2, None: 2}), (slots_of(sales(spark, ["K7", "K8"]), "Transaction_ID"), {"K7": 2, "K8": 1})):
        near = [r[0] for r in may_match(rows, slots, "Transaction_ID").collect()]
        apart = [r[0] for r in surely_apart(rows, slots, "Transaction_ID").collect()]
        assert {name: near.count(name) for name in set(near)} == wanted
        assert len(near) + len(apart) == 503 and not set(near) & set(apart)


def test_only_repeated_deliveries_are_merged(spark, merged):
    feed = sales(spark, [f"K{i}" for i in range(200)]).unionByName(sales(spark, ["K7"], 2, Refund_Request="Yes"))
    found = {r["Transaction_ID"]: (r["Refund_Request"], r["row_count"], r["conflict"]) for r in current.latest_records(feed).collect()}
    assert found == {f"K{i}": ("No", 1, False) for i in range(200)} | {"K7": ("Yes", 2, False)}
    assert merged == [2]


def test_upsert_merges_only_sales_that_are_stored_already(spark, merged):
    stored = incremental.upsert(None, sales(spark, [f"K{i}" for i in range(100)]))
    after = incremental.upsert(stored, sales(spark, ["K7", "N1"], 2, Refund_Request="Yes"))
    found = {r["Transaction_ID"]: (r["Refund_Request"], r["status"]) for r in after.collect()}
    assert found == {f"K{i}": ("No", "ok") for i in range(100)} | {"K7": ("Yes", "ok"), "N1": ("Yes", "ok")}
    assert merged == [0, 2]


def test_only_amended_sales_are_joined_with_amendments(spark, monkeypatch):
    joined, correct = [], amendments.corrections_by_sale
    monkeypatch.setattr(amendments, "corrections_by_sale", lambda rows, changes: joined.append(rows.count()) or correct(rows, changes))
    changes = spark.createDataFrame(
        [(1, "K7", dt.datetime(2025, 1, 2), "Refund_Request", "Yes", "desk")],
        "amendment_id long, Transaction_ID string, Amended_At timestamp, Field string, New_Value string, Source string",
    )
    after = amendments.apply_amendments(sales(spark, [f"K{i}" for i in range(100)]), changes)
    found = {r["Transaction_ID"]: (r["Refund_Request"], r["amended_fields"]) for r in after.collect()}
    assert found == {f"K{i}": ("No", 0) for i in range(100)} | {"K7": ("Yes", 1)}
    assert joined == [1] and after.schema["last_amended_at"].dataType == TimestampType()
