"""Questions asked in SQL over the published views agree with the report queries."""

from __future__ import annotations

from support import tables

from trackside.plans import model, revenue, routes, trips

SF = tables("sf0.001")


def _views(spark):
    model.publish_sql_views(spark, SF).count()


def test_route_count(spark):
    _views(spark)
    n = spark.sql("SELECT COUNT(*) AS n FROM Routes").first()["n"]
    assert n == model.build_routes_table(spark, SF).count()


def test_trip_status_counts(spark):
    _views(spark)
    got = spark.sql("SELECT Trip_Status, COUNT(*) AS trips FROM Trips GROUP BY Trip_Status").collect()
    want = trips.trip_status_share(spark, SF).select("Journey_Status", "trips").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_weekday_weekend_counts(spark):
    _views(spark)
    got = spark.sql(
        "SELECT CASE WHEN dayofweek(Trip_Date) BETWEEN 2 AND 6 THEN 'Weekday' ELSE 'Weekend' END AS d,"
        " COUNT(*) AS trips FROM Trips GROUP BY 1"
    ).collect()
    want = trips.trip_day_type_share(spark, SF).select("trips").collect()
    assert sorted(r["trips"] for r in got) == sorted(r["trips"] for r in want)


def test_gross_and_sales(spark):
    _views(spark)
    row = spark.sql("SELECT COUNT(*) AS sales, SUM(Final_Price) AS gross FROM Transactions").first()
    totals = revenue.revenue_totals(spark, SF).first()
    assert row["sales"] == totals["sales"]
    assert float(row["gross"]) == float(totals["gross"])


def test_sales_per_route_name(spark):
    _views(spark)
    got = spark.sql(
        "SELECT r.Route_Name, COUNT(*) AS sales FROM Transactions t JOIN Routes r ON t.Route_ID = r.Route_ID"
        " GROUP BY r.Route_Name"
    ).collect()
    want = routes.route_demand(spark, SF).select("Route_Name", "sales").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
