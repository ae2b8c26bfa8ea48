"""Reports on passengers, operations and accounts against answers worked out row by row in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, tables

from trackside.plans import accounts, forecast, history, network, operations, passengers
from trackside.plans.amendments import apply_sale_amendments
from trackside.plans.model import load_model
from trackside.sources.feed import read_amendments, read_passengers, read_sales


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(spark, request):
    """The tables' folder, its cleaned sales, and the sales made for a known passenger."""
    folder = tables(request.param)
    sales = load_model(spark, folder).transactions.collect()
    links = {row.Transaction_ID: row.passenger_id for row in read_passengers(spark, folder).collect() if row.passenger_id is not None}
    by_passenger = defaultdict(list)
    for sale in sales:
        if sale.Transaction_ID in links:
            by_passenger[links[sale.Transaction_ID]].append(sale)
    return folder, sales, by_passenger


def rows(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=lambda row: tuple((x is not None, x) for x in row))


def seconds(time: str | None) -> int | None:
    try:
        return None if time is None or len(time) != 8 else (dt.datetime.strptime(time, "%H:%M:%S") - dt.datetime(1900, 1, 1)).seconds
    except ValueError:
        return None


def moment(day: dt.date, second: float) -> dt.datetime:
    return dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=second)


def test_retention_and_rebooking(spark, data):
    folder, _, by_passenger = data
    month = lambda day: day.year * 12 + day.month - 1
    active, passengers_of = Counter(), Counter()
    rebooked = defaultdict(list)
    for sales in by_passenger.values():
        months = {month(sale.Date_of_Purchase) for sale in sales}
        passengers_of[min(months)] += 1
        active.update((min(months), later - min(months)) for later in months)
        first = min(sales, key=lambda sale: (sale.Date_of_Journey, sale.Departure_Time, sale.Transaction_ID))
        later = [sale.Date_of_Purchase for sale in sales if sale.Date_of_Purchase > first.Date_of_Journey]
        rebooked[first.Journey_Status].append((min(later) - first.Date_of_Journey).days if later else None)
    expected = [(f"{m // 12:04d}-{m % 12 + 1:02d}", later, passengers_of[m], n, 100 * n / passengers_of[m]) for (m, later), n in active.items()]
    assert_same_rows(passengers.passenger_retention(spark, folder).collect(), expected)
    found = {row.Journey_Status: tuple(row)[1:] for row in passengers.rebooking_after_disruption(spark, folder).collect()}
    assert found.keys() == rebooked.keys()
    for status, days in rebooked.items():
        again = [n for n in days if n is not None]
        assert found[status] == pytest.approx((len(days), len(again), 100 * len(again) / len(days), sum(again) / len(again) if again else None))


def test_passenger_scores(spark, data):
    folder, _, by_passenger = data
    values = {
        passenger: (max(s.Date_of_Journey for s in sales), len(sales), sum(s.Profit for s in sales)) for passenger, sales in by_passenger.items()
    }
    columns = list(zip(*values.values()))
    score = lambda i, value: 1 + 5 * sum(other < value for other in columns[i]) // len(values)
    expected = sorted((passenger, *own, *[score(i, value) for i, value in enumerate(own)]) for passenger, own in values.items())
    assert rows(passengers.passenger_value_scores(spark, folder)) == expected


def test_passengers_of_periods(spark, data):
    folder, _, by_passenger = data
    days = defaultdict(set)
    for passenger, sales in by_passenger.items():
        for sale in sales:
            days[sale.Date_of_Journey].add(passenger)
    found = rows(passengers.passengers_in_any_period(spark, folder))
    first, last = min(days), max(days)
    assert [row[0] for row in found] == [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    for day, *counts in found:
        exact = [len(set().union(*[days.get(day - dt.timedelta(i), set()) for i in range(n)])) for n in (1, 7, 28)]
        assert all(abs(a - b) <= 0.05 * b for a, b in zip(counts, exact)), (day, counts, exact)


def test_missed_trains(spark, data):
    folder, _, by_passenger = data
    expected = []
    for passenger, sales in by_passenger.items():
        for late in sales:
            if (late.Delay_Minutes or 0) > 0:
                start, due = seconds(late.Departure_Time), seconds(late.Arrival_Time)
                due = moment(late.Date_of_Journey, due + 86400 * (due < start))
                arrived = due + dt.timedelta(minutes=late.Delay_Minutes)
                for other in sales:
                    left = moment(other.Date_of_Journey, seconds(other.Departure_Time))
                    if (other.Transaction_ID != late.Transaction_ID and other.Departure_Station == late.Arrival_Station
                            and other.Journey_Status != "Cancelled" and due <= left < arrived):
                        expected.append((passenger, late.Transaction_ID, other.Transaction_ID, (arrived - left).seconds / 60))
    assert rows(passengers.missed_return_trains(spark, folder)) == sorted(expected)


def test_missed_trains_past_midnight(spark, monkeypatch):
    sale = lambda id, start, end, day, left, due, delay, status="Delayed": (id, start, end, dt.date(2025, 1, day), left, due, delay, status, 7)
    made_up = spark.createDataFrame(
        [sale("a", "X", "Y", 1, "22:00:00", "23:50:00", 90.0), sale("b", "Y", "Z", 2, "01:19:00", "02:00:00", 0.0, "On Time"),
         sale("c", "Y", "Z", 2, "01:20:00", "02:00:00", 0.0, "On Time"), sale("d", "Y", "X", 1, "23:50:00", "00:10:00", None, "Delayed"),
         sale("e", "Y", "X", 2, "00:30:00", "00:40:00", None, "Cancelled")],
        "Transaction_ID string, Departure_Station string, Arrival_Station string, Date_of_Journey date, Departure_Time string, "
        "Arrival_Time string, Delay_Minutes double, Journey_Status string, passenger_id long",
    )
    monkeypatch.setattr(passengers, "passenger_sales", lambda *_: made_up)
    assert rows(passengers.missed_return_trains(spark, "")) == [(7, "a", "b", 1.0), (7, "a", "d", 90.0)]


def test_refunds_are_restated(spark, data):
    folder, sales, _ = data

    def refund(status, request, ticket, delay, price):
        if status == "Cancelled" and request == "Yes":
            return price
        if ticket == "Advance" or status != "Delayed" or request != "Yes" or delay is None:
            return Decimal(0)
        return price * (Decimal(1) if delay >= 60 else Decimal("0.5") if delay >= 30 else Decimal("0.25") if delay >= 15 else 0)

    amended = {row.Transaction_ID: row for row in apply_sale_amendments(spark, folder).collect()}
    delivered = {row.Transaction_ID: row for row in load_model(spark, folder).current.collect()}
    expected = []
    for sale in sales:
        new, old = amended[sale.Transaction_ID], delivered[sale.Transaction_ID]
        status = new.Journey_Status
        if status != old.Journey_Status and status is not None and status.title() in accounts.STATUSES:
            status = status.title()
        start, due, actual = (seconds(t) for t in (old.Departure_Time, old.Arrival_Time, new.Actual_Arrival_Time))
        if status == "Delayed" and new.Actual_Arrival_Time == old.Arrival_Time:
            status = "On Time"
        late = None if actual is None else (actual + 86400 * (actual < start) - due - 86400 * (due < start)) / 60
        after = refund(status, new.Refund_Request, sale.Ticket_Type, late, sale.Price).quantize(Decimal("0.0001"))
        if after != sale.Refunded_Amount:
            expected.append((sale.Transaction_ID, sale.Refunded_Amount, after, after - sale.Refunded_Amount))
    assert rows(accounts.restate_refunds(spark, folder)) == sorted(expected) and expected


def test_ledger_and_cube(spark, data):
    folder, sales, _ = data
    received, earned, refunded = Counter(), Counter(), Counter()
    cube = defaultdict(lambda: [0, Decimal(0), Decimal(0), Decimal(0)])
    for sale in sales:
        day = max(sale.Date_of_Purchase, sale.Date_of_Journey)
        received[sale.Date_of_Purchase] += sale.Price
        earned[day] += sale.Price
        refunded[day] += sale.Refunded_Amount
        route, month = (sale.Departure_Station, sale.Arrival_Station), f"{sale.Date_of_Purchase:%Y-%m}"
        for drop in np.ndindex(2, 2, 2):
            key = (*((None, None) if drop[0] else route), None if drop[1] else month, None if drop[2] else sale.Ticket_Type, *map(bool, drop))
            cube[key] = [a + b for a, b in zip(cube[key], (1, sale.Price, sale.Refunded_Amount, sale.Profit))]
    found, balance = rows(accounts.unearned_revenue_ledger(spark, folder)), 0
    assert [row[0] for row in found] == [min(received) + dt.timedelta(i) for i in range((max(earned) - min(received)).days + 1)]
    for day, *amounts in found:
        balance += received[day] - earned[day]
        assert amounts == [received[day], earned[day], refunded[day], balance]
    assert balance == 0
    assert {tuple(row)[:7]: list(row)[7:] for row in accounts.revenue_cube(spark, folder).collect()} == cube


def test_unusual_fares(spark, data):
    folder, sales, _ = data
    groups = defaultdict(list)
    for sale in sales:
        groups[sale.Departure_Station, sale.Arrival_Station, sale.Ticket_Class, sale.Ticket_Type].append(sale)
    expected = [
        (sale.Transaction_ID, sale.Original_Price, float(middle)) for group in groups.values()
        for middle in [median(sale.Original_Price for sale in group)] for sale in group if sale.Original_Price > 3 * middle
    ]
    assert rows(accounts.unusual_fares(spark, folder)) == sorted(expected)


def test_episodes_and_trains_under_way(spark, data):
    folder, _, _ = data
    model = load_model(spark, folder)
    stations = {row.Route_ID: row.Departure_Station for row in model.routes.collect()}
    disrupted, running = defaultdict(list), defaultdict(list)
    for trip in model.trips.collect():
        start = seconds(trip.Departure_Time)
        if trip.Journey_Status != "On Time":
            disrupted[stations[trip.Route_ID]].append((moment(trip.Date_of_Journey, start), trip.Journey_Status == "Cancelled"))
        if trip.Journey_Status != "Cancelled":
            end = seconds(trip.Actual_Arrival_Time)
            end = seconds(trip.Arrival_Time) if end is None else end
            first, last = moment(trip.Date_of_Journey, start), moment(trip.Date_of_Journey, end + 86400 * (end < start))
            for day in {first.date(), last.date()}:
                running[day].append((max(first, moment(day, 0)), min(last, moment(day, 86400))))
    episodes = []
    for station, trips in disrupted.items():
        open_ones = []
        for at, cancelled in sorted(trips):
            if not open_ones or at - open_ones[-1][0] >= dt.timedelta(minutes=30):
                open_ones = []
                episodes.append((station, open_ones))
            open_ones.append((at, cancelled))
    expected = sorted((station, own[0][0], own[-1][0], len(own), sum(c for _, c in own)) for station, own in episodes)
    assert rows(operations.disruption_episodes(spark, folder)) == expected

    expected = []
    for day, trains in running.items():
        counts = [(-sum(a <= at < b for a, b in trains), at) for at in {a for a, b in trains if a < b}]
        if counts:
            expected.append((day, -min(counts)[0], min(counts)[1]))
    assert rows(operations.trains_running_at_once(spark, folder)) == sorted(expected)


def edits(a: str, b: str) -> int:
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, line[0] = line[0], i
        for j, y in enumerate(b, 1):
            last, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, last + (x != y))
    return line[-1]


def test_alike_texts_equal_all_pairs(spark, data):
    folder, sales, _ = data
    counts = Counter(sale.Reason_for_Delay for sale in sales)
    # Made-up spellings beside those of the feed.
    texts = {" ".join(reason.lower().split()) for reason in counts} | {"signal failre", "sygnal failre", "traffic", "staffing", "stafing", "abcdefg", "abcdefh", "xbcdefh"}
    notes = [text for text in texts if len(text) > 60]
    texts |= {text[:20] + "xx" + text[25:] for text in notes[:5]} | {text[9:] + "y" for text in notes[:5]} | {text[40:] for text in notes[:3]}
    expected = {
        frozenset((a, b)) for a in texts for b in texts if a < b and 100 * edits(a, b) <= 15 * max(len(a), len(b))
    }
    pairs = operations.alike_texts(spark.createDataFrame([(text,) for text in texts], "text string")).collect()
    assert len(pairs) == len(expected) and {frozenset(pair) for pair in pairs} == expected

    found = {row.Reason_for_Delay: (row.cause, row.sales) for row in operations.delay_reason_groups(spark, folder).collect()}
    assert {reason: n for reason, (_, n) in found.items()} == counts
    for reason, (cause, _) in found.items():
        assert counts[cause] >= counts[reason] and found[cause][0] == cause
    causes = {cause for cause, _ in found.values()}
    assert {"Signal Failure", "Weather", "Traffic", "Staffing", "Technical Issue"} & counts.keys() <= causes


def test_long_chains_form_one_group(spark):
    links = spark.createDataFrame([(f"{i:03d}", f"{i + 1:03d}") for i in range(40) if i != 20], "a string, b string")
    assert {row.text: row["first"] for row in operations.grouped_texts(links).collect()} == {f"{i:03d}": "000" if i <= 20 else "021" for i in range(41)}


def test_station_importance_solves_the_equations(spark):
    flows = [("a", "b", 5), ("a", "c", 1), ("b", "a", 2), ("c", "c", 3), ("c", "a", 1), ("d", "a", 9), ("b", "end", 1)]
    names = ["a", "b", "c", "d", "end"]
    step = np.zeros((5, 5))
    for start, end, n in flows:
        step[names.index(end), names.index(start)] = n
    totals = step.sum(axis=0)
    step = np.where(totals, step / np.where(totals, totals, 1), 1 / 5)
    exact = np.linalg.solve(np.eye(5) - 0.85 * step, np.full(5, 0.15 / 5))
    found = {row.station: row.importance for row in network.long_run_shares(spark.createDataFrame(flows, "start string, end string, n long")).collect()}
    assert [found[name] for name in names] == pytest.approx(exact.tolist(), rel=1e-3) and sum(found.values()) == pytest.approx(1)


def test_forecast_beats_the_same_day_four_weeks_before(spark):
    folder = tables("sf0.01")
    found = forecast.route_demand_forecast(spark, folder).collect()
    sales = Counter((row.Departure_Station, row.Arrival_Station, row.Date_of_Journey) for row in load_model(spark, folder).transactions.collect())
    last = max(day for *_, day in sales)
    assert len(found) == 28 * len({key[:2] for key in sales if key[2] <= last - dt.timedelta(28)})
    assert all(row.actual == sales[row.Departure_Station, row.Arrival_Station, row.Date_of_Journey] and row.forecast >= 0 for row in found)
    error = sum((row.forecast - row.actual) ** 2 for row in found)
    usual = sum((sales[row.Departure_Station, row.Arrival_Station, row.Date_of_Journey - dt.timedelta(28)] - row.actual) ** 2 for row in found)
    assert error < 0.75 * usual


def test_histories(spark, data):
    folder, _, _ = data
    fields = history.AMENDABLE_FIELDS
    events, unclear = defaultdict(set), set()
    for row in read_sales(spark, folder).distinct().collect():
        known = events[row.Transaction_ID]
        if any(at == row.Loaded_At for at, kind, *_ in known if kind == 1):
            unclear.add(row.Transaction_ID)
        known.add((row.Loaded_At, 1, 0, tuple(row[field] for field in fields)))
    for row in read_amendments(spark, folder).distinct().collect():
        if row.Transaction_ID in events and row.Field in fields:
            events[row.Transaction_ID].add((row.Amended_At, 0, row.amendment_id, (row.Field, row.New_Value)))
    expected = []
    for sale, known in events.items():
        if sale in unclear:
            continue
        state, states = None, {}
        for at, delivery, _, change in sorted(known, key=lambda event: event[:3]):
            if delivery:
                state = change
            elif state:
                state = tuple(change[1] if field == change[0] else value for field, value in zip(fields, state))
            if state:
                states[at] = state
        times = [at for i, at in enumerate(states) if i == 0 or states[at] != list(states.values())[i - 1]]
        expected += [(sale, at, until, *states[at]) for at, until in zip(times, [*times[1:], None])]
    found = history.sale_history_as_of(spark, folder)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    latest = {row.Transaction_ID: tuple(row)[3:] for row in found.filter("valid_to is null").collect()}
    amended = {row.Transaction_ID: tuple(row[field] for field in fields) for row in apply_sale_amendments(spark, folder).collect()}
    assert latest == {sale: state for sale, state in amended.items() if sale not in unclear}
    assert history.known_at(found, F.lit(dt.datetime(2100, 1, 1))).count() == len(latest)


def test_deliveries_add_up(spark, data):
    folder, _, _ = data
    sales, expected = read_sales(spark, folder).collect(), defaultdict(lambda: [0] * 5)
    first, different = {}, set()
    for row in sales:
        expected[row.Loaded_At.date()][0] += 1
        first[row.Transaction_ID] = min(row.Loaded_At.date(), first.get(row.Transaction_ID, dt.date.max))
        different.add(tuple(row))
    for day in first.values():
        expected[day][1] += 1
    for row in different:
        expected[row[-1].date()][3] += 1
    for row in load_model(spark, folder).quarantine.collect():
        expected[row.Loaded_At.date()][4] += 1
    expected = [(day, n, new, n - kinds, kinds - new, bad) for day, (n, new, _, kinds, bad) in expected.items()]
    assert rows(history.feed_delivery_report(spark, folder)) == sorted(expected)
