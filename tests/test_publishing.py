"""Publishing the model once, feeds without valid sales, and loads that arrive in parts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from trackside.plans import incremental, model, refunds
from trackside.sources.feed import SALES_SCHEMA


def sale(number: int, loaded: str, **changes):
    """A made-up sale: delayed by 40 minutes, with a refund requested."""
    row = {
        "Transaction_ID": f"TK{number:012d}", "Date_of_Purchase": "2025-01-01", "Time_of_Purchase": "08:00:00",
        "Purchase_Type": "Online", "Payment_Method": "Credit Card", "Railcard": None, "Ticket_Class": "Standard",
        "Ticket_Type": "Anytime", "Original_Price": Decimal("20.00"), "Discount": Decimal("0.00"),
        "Discount_Amount": Decimal("0.00"), "Price": Decimal("20.00"), "Departure_Station": "A", "Arrival_Destination": "B",
        "Date_of_Journey": "2025-01-02", "Departure_Time": "09:00:00", "Arrival_Time": "10:00:00",
        "Actual_Arrival_Time": "10:40:00", "Journey_Status": "Delayed", "Reason_for_Delay": "Weather", "Refund_Request": "Yes",
        "Loaded_At": dt.datetime.fromisoformat(f"{loaded}+00:00"),
    } | changes
    return tuple(row[name] for name in SALES_SCHEMA.names)


@pytest.fixture
def write_feed(spark, tmp_path):
    def write(*rows):
        spark.createDataFrame(rows, SALES_SCHEMA).write.mode("overwrite").parquet(f"{tmp_path}/ticket_sales.parquet")
        return str(tmp_path)

    return write


def test_published_model_is_read_again_and_follows_the_feed(spark, write_feed, monkeypatch):
    folder = write_feed(sale(1, "2025-01-01 09:00:00"))
    assert [row.Refunded_Amount for row in model.publish_model(spark, folder).collect()] == [Decimal("10.0000")]
    model.forget_models()
    with monkeypatch.context() as patch:
        patch.setattr(model, "build_model", None)  # a later session only reads
        assert model.publish_model(spark, folder).count() == 1
    write_feed(sale(1, "2025-01-01 09:00:00"), sale(2, "2025-01-01 09:00:00", Refund_Request="No"))
    assert model.publish_model(spark, folder).count() == 2


def test_published_tables_stay_readable_while_the_next_build_is_written(spark, write_feed, monkeypatch):
    folder = write_feed(sale(1, "2025-01-01 09:00:00"))
    in_use = model.publish_model(spark, folder)
    folder = write_feed(sale(1, "2025-01-01 09:00:00"), sale(2, "2025-01-01 09:00:00"))
    with monkeypatch.context() as patch:
        patch.setattr(model, "_publish", lambda *_: 1 / 0)  # stopped before it is complete
        with pytest.raises(ZeroDivisionError):
            model.publish_model(spark, folder)
    assert in_use.count() == 1
    assert model.publish_model(spark, folder).count() == 2
    assert in_use.count() == 1


def test_feeds_of_many_files_are_checked_by_spark(spark, write_feed, monkeypatch):
    states = lambda folder: model.feed_state(spark, f"{folder}/ticket_sales.parquet")
    monkeypatch.setattr(model, "LISTED_DIRECTLY", 0)
    folder = write_feed(sale(1, "2025-01-01 09:00:00"))
    before = states(folder)
    assert states(folder) == before
    assert states(write_feed(sale(2, "2025-01-01 09:00:00"))) != before


def test_feed_without_valid_sale(spark, write_feed):
    folder = write_feed(sale(1, "2025-01-01 09:00:00", Departure_Time="9:5"))
    assert model.publish_model(spark, folder).collect() == []
    assert model.quarantine_invalid_sales(spark, folder).count() == 1
    assert refunds.refund_totals(spark, folder).count() == 1
    assert model.publish_model(spark, write_feed()).collect() == []


def test_rest_of_a_partly_loaded_day_is_not_lost(spark, write_feed, tmp_path):
    morning, evening, next_day = (sale(n, at) for n, at in enumerate(["2025-01-01 09:00:00", "2025-01-01 18:00:00", "2025-01-02 00:30:00"]))
    store = f"{tmp_path}/store"
    assert incremental.incremental_sales_load(spark, write_feed(morning), store).count() == 1
    folder = write_feed(morning, evening, next_day)
    loaded = incremental.incremental_sales_load(spark, folder, store).collect()
    assert len(loaded) == 3 and {row.status for row in loaded} == {"ok"}
    assert sorted(incremental.incremental_sales_load(spark, folder, store).collect()) == sorted(loaded)
