"""Edge cases on small hand-built feeds: validation, cleaning, refunds, rollup, numbering.

All sale rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from trackside.functions import measures as M
from trackside.functions import rules
from trackside.operators.current import checked_records, latest_records
from trackside.operators.keys import number_in_order
from trackside.plans.model import build_model
from trackside.sources.feed import SALES_SCHEMA, conform, read_table

BASE = {
    "Transaction_ID": "T1",
    "Date_of_Purchase": "2025-01-01",
    "Time_of_Purchase": "08:00:00",
    "Purchase_Type": "Online",
    "Payment_Method": "Debit Card",
    "Railcard": None,
    "Ticket_Class": "Standard",
    "Ticket_Type": "Anytime",
    "Original_Price": Decimal("20.00"),
    "Discount": Decimal("0.00"),
    "Discount_Amount": Decimal("0.00"),
    "Price": Decimal("20.00"),
    "Departure_Station": "Alpha",
    "Arrival_Destination": "Beta",
    "Date_of_Journey": "2025-01-10",
    "Departure_Time": "08:00:00",
    "Arrival_Time": "09:00:00",
    "Actual_Arrival_Time": "09:00:00",
    "Journey_Status": "On Time",
    "Reason_for_Delay": None,
    "Refund_Request": "No",
    "Loaded_At": dt.datetime(2025, 1, 1, 9, 0, 0),
}


def feed(spark, *rows):
    """A feed DataFrame from partial rows over BASE (made-up sales)."""
    full = [tuple({**BASE, **r}[f.name] for f in SALES_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, SALES_SCHEMA)


def test_refund_policy_thresholds(spark):
    rows = [
        {"Transaction_ID": f"D{m}", "Journey_Status": "Delayed", "Refund_Request": "Yes",
         "Actual_Arrival_Time": f"09:{m:02d}:00"}
        for m in (14, 15, 29, 30, 59)
    ]
    rows.append({"Transaction_ID": "D60", "Journey_Status": "Delayed", "Refund_Request": "Yes",
                 "Actual_Arrival_Time": "10:00:00"})
    rows.append({"Transaction_ID": "ADV_C", "Ticket_Type": "Advance", "Journey_Status": "Cancelled",
                 "Refund_Request": "Yes", "Actual_Arrival_Time": None})
    rows.append({"Transaction_ID": "ADV_D", "Ticket_Type": "Advance", "Journey_Status": "Delayed",
                 "Refund_Request": "Yes", "Actual_Arrival_Time": "10:30:00"})
    rows.append({"Transaction_ID": "BAD", "Journey_Status": "Delayed", "Refund_Request": "Yes",
                 "Actual_Arrival_Time": "25:70:00"})
    m = build_model(feed(spark, *rows), None)
    got = {r["Transaction_ID"]: (r["Refunded_Amount"], r["Delay_Minutes"]) for r in m.transactions.collect()}
    assert got["D14"] == (Decimal("0.0000"), 14.0)
    assert got["D15"][0] == Decimal("5.0000")
    assert got["D29"][0] == Decimal("5.0000")
    assert got["D30"][0] == Decimal("10.0000")
    assert got["D59"][0] == Decimal("10.0000")
    assert got["D60"][0] == Decimal("20.0000")
    assert got["ADV_C"] == (Decimal("20.0000"), None)
    assert got["ADV_D"][0] == Decimal("0.0000")
    assert got["BAD"] == (Decimal("0.0000"), None)
    profit = m.transactions.agg(F.sum(F.col("Profit") + F.col("Refunded_Amount") - F.col("Price"))).first()[0]
    assert profit == 0


def test_cleaning_and_repair(spark):
    rows = [
        {"Transaction_ID": "A", "Railcard": "None", "Reason_for_Delay": "Signal failure",
         "Journey_Status": "Delayed", "Actual_Arrival_Time": "09:20:00"},
        {"Transaction_ID": "B", "Railcard": None, "Reason_for_Delay": "Staff Shortage",
         "Journey_Status": "Delayed", "Actual_Arrival_Time": "09:00:00"},
        {"Transaction_ID": "C", "Reason_for_Delay": " Weather", "Journey_Status": "Delayed",
         "Actual_Arrival_Time": "08:55:00"},
    ]
    m = build_model(feed(spark, *rows), None)
    got = {r["Transaction_ID"]: r for r in m.transactions.collect()}
    assert got["A"]["Railcard"] == "None" and got["B"]["Railcard"] == "None"
    assert got["A"]["Reason_for_Delay"] == "Signal Failure"
    # actual equals scheduled: repaired to On Time, reason reset, delay 0
    assert (got["B"]["Journey_Status"], got["B"]["Reason_for_Delay"], got["B"]["Delay_Minutes"]) == (
        "On Time", "No Delay", 0.0)
    # other spellings are kept as typed; early arrival is a negative delay
    assert got["C"]["Reason_for_Delay"] == " Weather"
    assert got["C"]["Delay_Minutes"] == -5.0


def test_overnight_rollover(spark):
    row = {"Departure_Time": "23:30:00", "Arrival_Time": "00:45:00", "Actual_Arrival_Time": "01:00:00",
           "Journey_Status": "Delayed"}
    r = build_model(feed(spark, row), None).transactions.first()
    assert r["Journey_Duration_Minutes"] == 75.0
    assert r["Delay_Minutes"] == 15.0
    assert r["Peak_Category"] == "Off-Peak"


def test_latest_record_copies_resends_and_conflicts(spark):
    t0, t1 = dt.datetime(2025, 1, 1, 9), dt.datetime(2025, 1, 2, 9)
    rows = [
        {"Transaction_ID": "COPY"}, {"Transaction_ID": "COPY"}, {"Transaction_ID": "COPY"},
        {"Transaction_ID": "FIX", "Loaded_At": t0, "Refund_Request": "No"},
        {"Transaction_ID": "FIX", "Loaded_At": t1, "Refund_Request": "Yes"},
        {"Transaction_ID": "FIX", "Loaded_At": t0, "Refund_Request": "Yes"},
        {"Transaction_ID": "TIE", "Loaded_At": t1, "Refund_Request": "No"},
        {"Transaction_ID": "TIE", "Loaded_At": t1, "Refund_Request": "Yes"},
        {"Transaction_ID": "NULLS", "Railcard": None, "Reason_for_Delay": None},
        {"Transaction_ID": "NULLS", "Railcard": None, "Reason_for_Delay": None},
    ]
    got = {r["Transaction_ID"]: r for r in latest_records(feed(spark, *rows)).collect()}
    assert (got["COPY"]["conflict"], got["COPY"]["row_count"]) == (False, 1)
    assert (got["FIX"]["conflict"], got["FIX"]["Refund_Request"], got["FIX"]["row_count"]) == (False, "Yes", 3)
    assert got["TIE"]["conflict"] is True
    assert got["NULLS"]["conflict"] is False


def test_validation_reasons_in_order(spark):
    t1 = dt.datetime(2025, 1, 2, 9)
    rows = [
        {"Transaction_ID": "TIE", "Loaded_At": t1, "Price": Decimal("1.00"), "Date_of_Journey": "bad"},
        {"Transaction_ID": "TIE", "Loaded_At": t1, "Price": Decimal("2.00")},
        {"Transaction_ID": "J1", "Date_of_Journey": "2025-02-30", "Date_of_Purchase": "x"},
        {"Transaction_ID": "J2", "Date_of_Journey": "31/01/2025"},
        {"Transaction_ID": "J3", "Date_of_Journey": " 2025-01-10"},
        {"Transaction_ID": "P1", "Date_of_Purchase": ""},
        {"Transaction_ID": "D1", "Departure_Time": "7:5"},
        {"Transaction_ID": "D2", "Departure_Time": "24:00:00"},
        {"Transaction_ID": "A1", "Arrival_Time": "12:3O:00"},
        {"Transaction_ID": "S1", "Arrival_Destination": None},
        {"Transaction_ID": "OK", "Actual_Arrival_Time": "n/a", "Journey_Status": "Delayed"},
    ]
    got = {r["Transaction_ID"]: r["reason"] for r in checked_records(feed(spark, *rows)).collect()}
    assert got == {
        "TIE": "conflict", "J1": "bad_journey_date", "J2": "bad_journey_date", "J3": "bad_journey_date",
        "P1": "bad_purchase_date", "D1": "bad_departure_time", "D2": "bad_departure_time",
        "A1": "bad_arrival_time", "S1": "missing_station", "OK": None,
    }


def test_trip_rollup_rules(spark):
    rows = [
        # one train run, three sales: mode tie between two reasons, mixed statuses
        {"Transaction_ID": "T3", "Journey_Status": "Delayed", "Reason_for_Delay": "Weather",
         "Actual_Arrival_Time": "09:30:00"},
        {"Transaction_ID": "T2", "Journey_Status": "Cancelled", "Reason_for_Delay": "Traffic",
         "Actual_Arrival_Time": None},
        {"Transaction_ID": "T1", "Journey_Status": "On Time", "Actual_Arrival_Time": None},
        {"Transaction_ID": "T4", "Journey_Status": "Delayed", "Reason_for_Delay": "Traffic",
         "Actual_Arrival_Time": "09:10:00"},
        {"Transaction_ID": "T5", "Journey_Status": "Delayed", "Reason_for_Delay": "Weather",
         "Actual_Arrival_Time": "09:20:00"},
    ]
    trip = build_model(feed(spark, *rows), None).trips.collect()
    assert len(trip) == 1
    t = trip[0]
    assert t["Journey_Status"] == "Delayed"
    assert t["Reason_for_Delay"] == "Traffic"  # Traffic 2, Weather 2: smallest string wins the tie
    assert t["Actual_Arrival_Time"] == "09:30:00"  # smallest Transaction_ID with a non-null value
    assert t["Delay_Minutes"] == pytest.approx((30 + 0 + 10 + 20) / 4)
    assert t["Trip_ID"] == 1


def test_number_in_order_matches_global_row_number(spark):
    rows = [(r, d, t) for r in (3, 1, 2) for d in ("2025-01-02", "2025-01-01") for t in ("10:00", "09:00", "11:00")]
    df = spark.createDataFrame(rows, "r int, d string, t string")
    got = number_in_order(df, ["r", "d"], ["t"], "id").orderBy("id").collect()
    expected = sorted(rows)
    assert [(g["r"], g["d"], g["t"]) for g in got] == expected
    assert [g["id"] for g in got] == list(range(1, len(rows) + 1))


def test_route_ids_binary_order_and_exact_names(spark):
    rows = [
        {"Transaction_ID": "1", "Departure_Station": "b", "Arrival_Destination": "A"},
        {"Transaction_ID": "2", "Departure_Station": "B", "Arrival_Destination": "A "},
        {"Transaction_ID": "3", "Departure_Station": "B", "Arrival_Destination": "A"},
        {"Transaction_ID": "4", "Departure_Station": "A", "Arrival_Destination": "B"},
    ]
    got = [tuple(r) for r in build_model(feed(spark, *rows), None).routes.orderBy("Route_ID").collect()]
    assert got == [
        (1, "A", "B", "A_B"), (2, "B", "A", "B_A"), (3, "B", "A ", "B_A "), (4, "b", "A", "b_A"),
    ]


def test_bands_are_right_closed(spark):
    df = spark.createDataFrame([(x,) for x in (0.0, 0.5, 15.0, 15.5, 999.0, 1000.0, -1.0, None)], "x double")
    got = [r[0] for r in df.select(M.band_of(F.col("x"), (0, 15, 999))).collect()]
    assert got == [None, "(0, 15]", "(0, 15]", "(15, 999]", "(15, 999]", None, None, None]
    neg = [r[0] for r in df.select(M.band_of(F.col("x"), (-1, 0, 15))).collect()]
    assert neg[0] == "(-1, 0]" and neg[6] is None


def test_discount_band_null_falls_last(spark):
    vals = [None, Decimal("0"), Decimal("0.25"), Decimal("0.26"), Decimal("0.50"), Decimal("0.80")]
    df = spark.createDataFrame([(v,) for v in vals], "d decimal(4,2)")
    got = [r[0] for r in df.select(rules.discount_band(F.col("d"))).collect()]
    assert got == [">50%", "No Discount", "1-25%", "26-50%", "26-50%", ">50%"]


def test_rate_keeps_null_predicates_in_denominator(spark):
    df = spark.createDataFrame([(None,), (5.0,), (0.0,)], "x double")
    assert df.agg(M.rate(F.col("x") > 0)).first()[0] == pytest.approx(100.0 / 3)


def test_csv_feed_with_spaced_headers(spark, scratch):
    pdf = feed(spark, {"Transaction_ID": "C1"}, {"Transaction_ID": "C2", "Railcard": "Adult"}).toPandas()
    pdf.columns = [c.replace("_", " ") + " " for c in pdf.columns]
    path = scratch / "csv_feed"
    pdf.to_csv(path, index=False)
    got = read_table(spark, str(path), SALES_SCHEMA, fmt="csv")
    assert got.schema == conform(feed(spark, BASE), SALES_SCHEMA).schema
    assert sorted(r["Transaction_ID"] for r in got.collect()) == ["C1", "C2"]
    assert got.filter(F.col("Railcard") == "Adult").count() == 1
