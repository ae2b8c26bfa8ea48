"""Approximate reports within their bounds, predictive scores above chance, plan shape.

Approximate results are checked against exact brute-force answers; scores
against held-out rows; plans for pushdown, pruning and the absence of
Python evaluation.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from support import tables
from trackside.plans import learning, refunds, routes, stations, trips
from trackside.plans.model import load_model


@pytest.fixture(scope="module")
def sf01(spark):
    path = tables("sf0.01")
    load_model(spark, path)
    return path


def test_delay_quantiles_within_rank_bound(spark, sf01):
    got = {r["Route_ID"]: r for r in routes.approx_route_delay_quantiles(spark, sf01).collect()}
    delays = (
        load_model(spark, sf01)
        .trips.filter(F.col("Delay_Minutes").isNotNull())
        .groupBy("Route_ID")
        .agg(F.sort_array(F.collect_list("Delay_Minutes")).alias("d"))
        .collect()
    )
    assert len(got) == len(delays)
    for row in delays:
        values, n = row["d"], len(row["d"])
        est = got[row["Route_ID"]]
        assert est["trips"] == n
        for p, name in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(p * n)
            lo = values[max(0, math.floor(target - 0.01 * n) - 1)]
            hi = values[min(n - 1, math.ceil(target + 0.01 * n) - 1)]
            assert lo <= est[name] <= hi, (row["Route_ID"], name, est[name], lo, hi)


def test_distinct_trips_by_station_within_five_percent(spark, sf01):
    exact = (
        load_model(spark, sf01)
        .transactions.groupBy("Departure_Station")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.countDistinct("Arrival_Station", "Date_of_Journey", "Departure_Time").alias("trips"),
            F.countDistinct("Date_of_Journey").alias("dates"),
        )
    )
    want = {r["Departure_Station"]: r for r in exact.collect()}
    got = stations.approx_distinct_trips_by_station(spark, sf01).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r["Departure_Station"]]
        assert r["sales"] == w["sales"]
        assert abs(r["trips"] - w["trips"]) <= 0.05 * w["trips"]
        assert abs(r["dates"] - w["dates"]) <= 0.05 * w["dates"]


def test_refund_request_scores_beat_chance_on_held_out_sales(spark, sf01):
    scored = learning.refund_request_model(spark, sf01)
    assert scored.count() == load_model(spark, sf01).transactions.count()
    assert scored.filter(F.col("split") == "test").count() > 0
    assert learning.held_out_auc(scored) > 0.75


def test_trip_delay_scores_beat_chance_on_held_out_trips(spark, sf01):
    scored = learning.trip_delay_risk_model(spark, sf01)
    assert scored.count() == load_model(spark, sf01).trips.count()
    assert learning.held_out_auc(scored) > 0.55


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report",
    [trips.trip_status_share, routes.route_trip_kpis, routes.high_risk_routes, refunds.refund_driver_breakdown,
     stations.station_activity, routes.top_routes_by_revenue],
)
def test_reports_stay_in_the_jvm(spark, sf01, report):
    plan = _plan(report(spark, sf01))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf01):
    plan = _plan(trips.trip_status_share(spark, sf01))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("Journey_Status" in s and "Delay_Minutes" not in s for s in read_schema)


def test_date_filter_prunes_transaction_partitions(spark, sf01):
    sales = load_model(spark, sf01).transactions.filter(F.col("Date_of_Journey") == F.lit("2025-03-01").cast("date"))
    plan = _plan(sales.groupBy("Ticket_Type").count())
    assert "PartitionFilters: [isnotnull(Date_of_Journey" in plan
