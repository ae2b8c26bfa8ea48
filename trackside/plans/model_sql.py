"""The model build written as one DuckDB SQL prelude, for checking the Spark jobs.

``MODEL_SQL`` is a ``WITH`` list over the raw tables (``ticket_sales``,
``stations``, ``sale_amendments`` registered as views) that ends in the
relations ``current_rows``, ``quarantine``, ``routes``, ``trips`` and
``transactions``.  Each report module appends its own ``SELECT`` to it,
giving an independent statement of what the report returns.  Trip_ID and
Route_ID are plain ``row_number()`` over the key order here.
"""

from __future__ import annotations

_TIME = "'^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$'"
_DATE = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"


def _real_date(c: str) -> str:
    return f"coalesce(regexp_matches({c}, {_DATE}) AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL, false)"


def _real_time(c: str) -> str:
    return f"coalesce(regexp_matches({c}, {_TIME}), false)"


def _seconds(c: str) -> str:
    return (
        f"CASE WHEN {_real_time(c)} THEN try_cast(substr({c}, 1, 2) AS INTEGER) * 3600 "
        f"+ try_cast(substr({c}, 4, 2) AS INTEGER) * 60 + try_cast(substr({c}, 7, 2) AS INTEGER) END"
    )


_RAW_COLUMNS = (
    "Transaction_ID, Date_of_Purchase, Time_of_Purchase, Purchase_Type, Payment_Method, Railcard, "
    "Ticket_Class, Ticket_Type, Original_Price, Discount, Discount_Amount, Price, Departure_Station, "
    "Arrival_Destination, Date_of_Journey, Departure_Time, Arrival_Time, Actual_Arrival_Time, "
    "Journey_Status, Reason_for_Delay, Refund_Request, Loaded_At"
)

TRANSACTION_SELECT = (
    "Transaction_ID, Date_of_Purchase, Time_of_Purchase, Purchase_Type, Payment_Method, Railcard, "
    "Ticket_Class, Ticket_Type, Original_Price, Discount, Discount_Amount, Price, Departure_Station, "
    "Arrival_Station, Date_of_Journey, Departure_Time, Arrival_Time, Actual_Arrival_Time, "
    "Journey_Status, Reason_for_Delay, Refund_Request, Journey_Duration_Minutes, Delay_Minutes, "
    "Peak_Category, Refunded_Amount, Profit"
)

# Among rows tied on the greatest Loaded_At, the one with the greatest content
# (field by field in feed order, a null below any value) is kept as current.
GREATEST_CONTENT_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in _RAW_COLUMNS.split(", ") if c not in ("Transaction_ID", "Loaded_At")
)

MODEL_SQL = f"""
WITH
feed AS (SELECT DISTINCT {_RAW_COLUMNS} FROM ticket_sales),
latest AS (
  SELECT Transaction_ID, max(Loaded_At) AS max_loaded, count(*) AS row_count
  FROM feed GROUP BY Transaction_ID),
at_latest AS (
  SELECT f.*, l.row_count, count(*) OVER (PARTITION BY f.Transaction_ID) > 1 AS conflict
  FROM feed f JOIN latest l
    ON f.Transaction_ID = l.Transaction_ID AND f.Loaded_At = l.max_loaded),
current_rows AS (
  SELECT *, CASE
      WHEN conflict THEN 'conflict'
      WHEN NOT {_real_date('Date_of_Journey')} THEN 'bad_journey_date'
      WHEN NOT {_real_date('Date_of_Purchase')} THEN 'bad_purchase_date'
      WHEN NOT {_real_time('Departure_Time')} THEN 'bad_departure_time'
      WHEN NOT {_real_time('Arrival_Time')} THEN 'bad_arrival_time'
      WHEN Departure_Station IS NULL OR Arrival_Destination IS NULL THEN 'missing_station'
    END AS reason
  FROM at_latest
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Price, Departure_Station) = 1),
quarantine AS (
  SELECT Transaction_ID, reason, Loaded_At, row_count FROM current_rows WHERE reason IS NOT NULL),
filled AS (
  SELECT * EXCLUDE (reason, conflict, row_count) REPLACE (
    coalesce(Railcard, 'None') AS Railcard,
    CASE coalesce(Reason_for_Delay, 'No Delay')
      WHEN 'Signal failure' THEN 'Signal Failure'
      WHEN 'Weather Conditions' THEN 'Weather'
      WHEN 'Staff Shortage' THEN 'Staffing'
      ELSE coalesce(Reason_for_Delay, 'No Delay') END AS Reason_for_Delay)
  FROM current_rows WHERE reason IS NULL),
repaired AS (
  SELECT * REPLACE (
    CASE WHEN Journey_Status = 'Delayed' AND Actual_Arrival_Time = Arrival_Time
         THEN 'On Time' ELSE Journey_Status END AS Journey_Status,
    CASE WHEN Journey_Status = 'Delayed' AND Actual_Arrival_Time = Arrival_Time
         THEN 'No Delay' ELSE Reason_for_Delay END AS Reason_for_Delay)
  FROM filled),
clock AS (
  SELECT *, {_seconds('Departure_Time')} AS dep_s, {_seconds('Arrival_Time')} AS arr_s,
         {_seconds('Actual_Arrival_Time')} AS act_s
  FROM repaired),
rolled AS (
  SELECT *, CASE WHEN arr_s < dep_s THEN arr_s + 86400 ELSE arr_s END AS sched_s,
            CASE WHEN act_s < dep_s THEN act_s + 86400 ELSE act_s END AS actual_s
  FROM clock),
measured AS (
  SELECT * EXCLUDE (Date_of_Purchase, Date_of_Journey),
    CAST(Date_of_Purchase AS DATE) AS Date_of_Purchase,
    CAST(Date_of_Journey AS DATE) AS Date_of_Journey,
    Arrival_Destination AS Arrival_Station,
    CAST(sched_s - dep_s AS DOUBLE) / 60 AS Journey_Duration_Minutes,
    CASE WHEN Journey_Status = 'On Time' THEN 0.0::DOUBLE
         WHEN Journey_Status = 'Cancelled' THEN NULL
         ELSE CAST(actual_s - sched_s AS DOUBLE) / 60 END AS Delay_Minutes,
    CASE WHEN dep_s // 3600 IN (7, 8, 9, 16, 17, 18) THEN 'Peak' ELSE 'Off-Peak' END AS Peak_Category
  FROM rolled),
refunded AS (
  SELECT *, CAST(CASE
      WHEN Journey_Status = 'Cancelled' AND Refund_Request = 'Yes' THEN Price
      WHEN Ticket_Type = 'Advance' THEN 0
      WHEN Journey_Status = 'Delayed' AND Refund_Request = 'Yes' AND Delay_Minutes >= 60 THEN Price
      WHEN Journey_Status = 'Delayed' AND Refund_Request = 'Yes' AND Delay_Minutes >= 30 THEN Price * 0.5
      WHEN Journey_Status = 'Delayed' AND Refund_Request = 'Yes' AND Delay_Minutes >= 15 THEN Price * 0.25
      ELSE 0 END AS DECIMAL(14, 4)) AS Refunded_Amount
  FROM measured),
sales AS (
  SELECT {TRANSACTION_SELECT.replace('Profit', 'CAST(Price - Refunded_Amount AS DECIMAL(15, 4)) AS Profit')}
  FROM refunded),
routes AS (
  SELECT row_number() OVER (ORDER BY Departure_Station, Arrival_Station) AS Route_ID,
         Departure_Station, Arrival_Station, Departure_Station || '_' || Arrival_Station AS Route_Name
  FROM (SELECT DISTINCT Departure_Station, Arrival_Station FROM sales)),
sales_r AS (
  SELECT s.*, r.Route_ID FROM sales s
  JOIN routes r ON s.Departure_Station = r.Departure_Station AND s.Arrival_Station = r.Arrival_Station),
trip_reason AS (
  SELECT Route_ID, Date_of_Journey, Departure_Time, Reason_for_Delay
  FROM (SELECT Route_ID, Date_of_Journey, Departure_Time, Reason_for_Delay, count(*) AS n
        FROM sales_r GROUP BY Route_ID, Date_of_Journey, Departure_Time, Reason_for_Delay)
  QUALIFY row_number() OVER (
    PARTITION BY Route_ID, Date_of_Journey, Departure_Time ORDER BY n DESC, Reason_for_Delay) = 1),
trip_agg AS (
  SELECT Route_ID, Date_of_Journey, Departure_Time,
    arg_min(Arrival_Time, Transaction_ID) FILTER (WHERE Arrival_Time IS NOT NULL) AS Arrival_Time,
    arg_min(Actual_Arrival_Time, Transaction_ID)
      FILTER (WHERE Actual_Arrival_Time IS NOT NULL) AS Actual_Arrival_Time,
    avg(Journey_Duration_Minutes) AS Journey_Duration_Minutes,
    avg(Delay_Minutes) AS Delay_Minutes,
    arg_min(Peak_Category, Transaction_ID) FILTER (WHERE Peak_Category IS NOT NULL) AS Peak_Category,
    CASE WHEN bool_or(Journey_Status = 'Delayed') THEN 'Delayed'
         WHEN bool_or(Journey_Status = 'Cancelled') THEN 'Cancelled'
         ELSE 'On Time' END AS Journey_Status
  FROM sales_r GROUP BY Route_ID, Date_of_Journey, Departure_Time),
trips AS (
  SELECT row_number() OVER (ORDER BY a.Route_ID, a.Date_of_Journey, a.Departure_Time) AS Trip_ID,
    a.Route_ID, a.Date_of_Journey, a.Departure_Time, a.Arrival_Time, a.Actual_Arrival_Time,
    a.Journey_Duration_Minutes, a.Delay_Minutes, a.Peak_Category, r.Reason_for_Delay, a.Journey_Status
  FROM trip_agg a JOIN trip_reason r
    ON a.Route_ID = r.Route_ID AND a.Date_of_Journey = r.Date_of_Journey
   AND a.Departure_Time = r.Departure_Time),
transactions AS (
  SELECT s.*, t.Trip_ID FROM sales_r s JOIN trips t
    ON s.Route_ID = t.Route_ID AND s.Date_of_Journey = t.Date_of_Journey
   AND s.Departure_Time = t.Departure_Time),
trip_routes AS (
  SELECT t.*, r.Departure_Station, r.Arrival_Station, r.Route_Name
  FROM trips t JOIN routes r ON t.Route_ID = r.Route_ID),
sale_routes AS (
  SELECT x.*, r.Route_Name FROM transactions x JOIN routes r ON x.Route_ID = r.Route_ID)
"""


PUBLISH_MODEL_COLUMNS = """Transaction_ID, Date_of_Purchase, Time_of_Purchase, Purchase_Type, Payment_Method, Railcard,
       Ticket_Class, Ticket_Type, Price, Departure_Station, Arrival_Station, Date_of_Journey, Departure_Time, Arrival_Time,
       Actual_Arrival_Time, Journey_Status, Reason_for_Delay, Delay_Minutes, Journey_Duration_Minutes, Peak_Category,
       Refund_Request, Refunded_Amount, Profit"""
PUBLISH_MODEL_SQL = MODEL_SQL + f"SELECT {PUBLISH_MODEL_COLUMNS} FROM transactions"


def with_model(select: str) -> str:
    """A full DuckDB statement: the model prelude followed by ``select``."""
    return MODEL_SQL + select


def band_case_sql(col: str, edges) -> str:
    """SQL CASE giving the right-closed band label of ``col``."""
    parts = [
        f"WHEN {col} > {lo} AND {col} <= {hi} THEN '({lo}, {hi}]'" for lo, hi in zip(edges[:-1], edges[1:])
    ]
    return "CASE " + " ".join(parts) + " END"


def band_values_sql(set_name: str, edges) -> str:
    """SQL VALUES list of (set_name, band label) rows."""
    rows = [f"('{set_name}', '({lo}, {hi}]')" for lo, hi in zip(edges[:-1], edges[1:])]
    return "VALUES " + ", ".join(rows)


BUILD_TRANSACTIONS_SQL = with_model(f"SELECT {TRANSACTION_SELECT}, Route_ID, Trip_ID FROM transactions")
BUILD_ROUTES_SQL = with_model("SELECT Route_ID, Departure_Station, Arrival_Station, Route_Name FROM routes")
BUILD_TRIPS_SQL = with_model("SELECT * FROM trips")
QUARANTINE_INVALID_SALES_SQL = with_model("SELECT * FROM quarantine")
PUBLISH_SQL_VIEWS_SQL = with_model(
    """SELECT 'Trips' AS view, CAST(Trip_ID AS VARCHAR) AS id, Date_of_Journey AS the_date,
       CAST(Journey_Duration_Minutes AS DOUBLE) AS amount FROM trips
UNION ALL
SELECT 'Transactions', Transaction_ID, Date_of_Purchase, CAST(Price AS DOUBLE) FROM transactions"""
)
