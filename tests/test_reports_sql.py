"""Every exactly stated report equals its DuckDB statement over the raw tables.

Run on the smallest generated tables and on the odd tables (nulls, repeated
rows, repeated keys, malformed values).
"""

from __future__ import annotations

import pytest

from support import DATA_ROOT, assert_matches_sql, duck, tables
from trackside.plans import amendments, incremental, model, model_sql, passengers, refunds, revenue, routes, sales, stations, trips
from trackside.streaming import ingest

REPORTS = [
    (model.build_transactions, model_sql.BUILD_TRANSACTIONS_SQL),
    (model.build_routes_table, model_sql.BUILD_ROUTES_SQL),
    (model.build_trips_table, model_sql.BUILD_TRIPS_SQL),
    (model.quarantine_invalid_sales, model_sql.QUARANTINE_INVALID_SALES_SQL),
    (model.publish_sql_views, model_sql.PUBLISH_SQL_VIEWS_SQL),
    (model.publish_model, model_sql.PUBLISH_MODEL_SQL),
    (passengers.route_pair_returns, passengers.ROUTE_PAIR_RETURNS_SQL),
    (passengers.unclaimed_refunds, passengers.UNCLAIMED_REFUNDS_SQL),
    (sales.railcard_discount_uptake, sales.RAILCARD_DISCOUNT_UPTAKE_SQL),
    (trips.trip_counts_by_period, trips.TRIP_COUNTS_BY_PERIOD_SQL),
    (trips.trip_status_share, trips.TRIP_STATUS_SHARE_SQL),
    (trips.trip_duration_delay_stats, trips.TRIP_DURATION_DELAY_STATS_SQL),
    (trips.trip_day_type_share, trips.TRIP_DAY_TYPE_SHARE_SQL),
    (trips.trip_peak_profile, trips.TRIP_PEAK_PROFILE_SQL),
    (trips.trip_time_of_day_share, trips.TRIP_TIME_OF_DAY_SHARE_SQL),
    (trips.weekday_delay_rate, trips.WEEKDAY_DELAY_RATE_SQL),
    (trips.duration_band_delay, trips.DURATION_BAND_DELAY_SQL),
    (trips.delay_band_trip_counts, trips.DELAY_BAND_TRIP_COUNTS_SQL),
    (trips.delay_reason_profile, trips.DELAY_REASON_PROFILE_SQL),
    (trips.delay_by_departure_hour, trips.DELAY_BY_DEPARTURE_HOUR_SQL),
    (trips.reason_share_by_status, trips.REASON_SHARE_BY_STATUS_SQL),
    (routes.route_trip_kpis, routes.ROUTE_TRIP_KPIS_SQL),
    (routes.top_routes_by_delay_rate, routes.TOP_ROUTES_BY_DELAY_RATE_SQL),
    (routes.top_routes_by_cancellation_rate, routes.TOP_ROUTES_BY_CANCELLATION_RATE_SQL),
    (routes.top_routes_by_duration, routes.TOP_ROUTES_BY_DURATION_SQL),
    (routes.route_top_delay_reason, routes.ROUTE_TOP_DELAY_REASON_SQL),
    (routes.route_reason_trip_counts, routes.ROUTE_REASON_TRIP_COUNTS_SQL),
    (routes.route_severe_delays, routes.ROUTE_SEVERE_DELAYS_SQL),
    (routes.route_daily_kpis, routes.ROUTE_DAILY_KPIS_SQL),
    (routes.route_month_delay_trend, routes.ROUTE_MONTH_DELAY_TREND_SQL),
    (routes.route_demand, routes.ROUTE_DEMAND_SQL),
    (routes.top_routes_by_sales, routes.TOP_ROUTES_BY_SALES_SQL),
    (routes.payment_method_mix_by_route, routes.PAYMENT_METHOD_MIX_BY_ROUTE_SQL),
    (routes.route_revenue, routes.ROUTE_REVENUE_SQL),
    (routes.top_routes_by_revenue, routes.TOP_ROUTES_BY_REVENUE_SQL),
    (routes.top_routes_by_refunds, routes.TOP_ROUTES_BY_REFUNDS_SQL),
    (routes.high_risk_routes, routes.HIGH_RISK_ROUTES_SQL),
    (routes.top_route_peak_type_profit, routes.TOP_ROUTE_PEAK_TYPE_PROFIT_SQL),
    (sales.sales_by_purchase_calendar, sales.SALES_BY_PURCHASE_CALENDAR_SQL),
    (sales.sales_by_purchase_hour, sales.SALES_BY_PURCHASE_HOUR_SQL),
    (sales.sales_share_by_attribute, sales.SALES_SHARE_BY_ATTRIBUTE_SQL),
    (sales.railcard_holder_share, sales.RAILCARD_HOLDER_SHARE_SQL),
    (sales.railcard_holder_comparison, sales.RAILCARD_HOLDER_COMPARISON_SQL),
    (sales.railcard_revenue, sales.RAILCARD_REVENUE_SQL),
    (sales.sales_by_month_and_ticket_type, sales.SALES_BY_MONTH_AND_TICKET_TYPE_SQL),
    (sales.railcard_sales_by_ticket_type, sales.RAILCARD_SALES_BY_TICKET_TYPE_SQL),
    (sales.booking_lead_time_share, sales.BOOKING_LEAD_TIME_SHARE_SQL),
    (revenue.revenue_totals, revenue.REVENUE_TOTALS_SQL),
    (revenue.revenue_by_attribute, revenue.REVENUE_BY_ATTRIBUTE_SQL),
    (revenue.profit_by_purchase_month, revenue.PROFIT_BY_PURCHASE_MONTH_SQL),
    (revenue.discount_vs_full_price, revenue.DISCOUNT_VS_FULL_PRICE_SQL),
    (revenue.discount_band_margin, revenue.DISCOUNT_BAND_MARGIN_SQL),
    (refunds.refund_totals, refunds.REFUND_TOTALS_SQL),
    (refunds.refund_request_share, refunds.REFUND_REQUEST_SHARE_SQL),
    (refunds.refund_rate_by_ticket_type, refunds.REFUND_RATE_BY_TICKET_TYPE_SQL),
    (refunds.refunds_by_reason_and_status, refunds.REFUNDS_BY_REASON_AND_STATUS_SQL),
    (refunds.sales_by_delay_band, refunds.SALES_BY_DELAY_BAND_SQL),
    (refunds.refund_rate_by_delay_band, refunds.REFUND_RATE_BY_DELAY_BAND_SQL),
    (refunds.refund_driver_breakdown, refunds.REFUND_DRIVER_BREAKDOWN_SQL),
    (stations.region_revenue, stations.REGION_REVENUE_SQL),
    (stations.station_activity, stations.STATION_ACTIVITY_SQL),
    (amendments.apply_sale_amendments, amendments.APPLY_SALE_AMENDMENTS_SQL),
    (amendments.orphan_amendments, amendments.ORPHAN_AMENDMENTS_SQL),
    (incremental.incremental_sales_load, incremental.INCREMENTAL_SALES_LOAD_SQL),
    (ingest.stream_sales_ingest, ingest.STREAM_SALES_INGEST_SQL),
    (ingest.stream_hourly_sales, ingest.STREAM_HOURLY_SALES_SQL),
    (ingest.stream_route_delay_rate, ingest.STREAM_ROUTE_DELAY_RATE_SQL),
]

TABLE_SETS = [name for name in ("sf0.001", "odd") if (DATA_ROOT / name).is_dir()]


@pytest.fixture(scope="module", params=TABLE_SETS)
def table_set(request):
    path = tables(request.param)
    con = duck(path)
    yield path, con
    con.close()


@pytest.mark.parametrize("report, sql", REPORTS, ids=[fn.__name__ for fn, _ in REPORTS])
def test_report_matches_sql(spark, table_set, report, sql):
    path, con = table_set
    assert_matches_sql(report(spark, path), con, sql)
