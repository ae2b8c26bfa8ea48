"""Business rules of rail ticketing as native Spark column expressions.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that it runs inside whole-stage code generation; nothing calls back into
Python per row.  Clock times stay strings (``HH:mm:ss``) and are turned into
seconds of the day when arithmetic is needed, which is exact and avoids any
time-zone handling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written yyyy-MM-dd, and a clock time written HH:mm:ss with
# hour 00-23 and minute/second 00-59.  Surrounding white space is not allowed.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

# Departure hours that count as peak travel.
PEAK_HOURS = (7, 8, 9, 16, 17, 18)

# Canonical spelling of delay reasons; exact, case-sensitive; other text is kept.
REASON_CANONICAL = {
    "Signal failure": "Signal Failure",
    "Weather Conditions": "Weather",
    "Staff Shortage": "Staffing",
}

NO_RAILCARD = "None"
NO_DELAY = "No Delay"
ON_TIME, DELAYED, CANCELLED = "On Time", "Delayed", "Cancelled"
SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_real_date(c) -> Column:
    """True when ``c`` is a real calendar date written exactly yyyy-MM-dd."""
    c = _col(c)
    ok = (F.length(c) == 10) & c.rlike(DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()
    return F.coalesce(ok, F.lit(False))


def is_real_time(c) -> Column:
    """True when ``c`` is a clock time written exactly HH:mm:ss."""
    c = _col(c)
    return F.coalesce((F.length(c) == 8) & c.rlike(TIME_PATTERN), F.lit(False))


def seconds_of_day(c) -> Column:
    """Seconds after midnight of an ``HH:mm:ss`` string; null when not a real time."""
    c = _col(c)
    secs = (
        F.substring(c, 1, 2).try_cast("int") * 3600
        + F.substring(c, 4, 2).try_cast("int") * 60
        + F.substring(c, 7, 2).try_cast("int")
    )
    return F.when(is_real_time(c), secs)


def leading_hour(c) -> Column:
    """Hour from the leading two characters of a clock string; null unless both are digits."""
    c = _col(c)
    head = F.substring(c, 1, 2)
    return F.when(head.rlike("^[0-9]{2}$"), head.try_cast("int"))


def canonical_reason(c) -> Column:
    """Null reason -> 'No Delay', then the exact canonical spelling map."""
    c = F.coalesce(_col(c), F.lit(NO_DELAY))
    out = c
    for raw, canon in REASON_CANONICAL.items():
        out = F.when(c == F.lit(raw), F.lit(canon)).otherwise(out)
    return out


def railcard_or_none(c) -> Column:
    """Null railcard and the text 'None' both mean no railcard."""
    return F.coalesce(_col(c), F.lit(NO_RAILCARD))


def rollover(arrival_s: Column, departure_s: Column) -> Column:
    """Arrival second count, moved to the next day when earlier than departure."""
    return F.when(arrival_s < departure_s, arrival_s + SECONDS_PER_DAY).otherwise(arrival_s)


def peak_category(departure_s: Column) -> Column:
    hour = F.floor(departure_s / 3600)
    return F.when(hour.isin(*PEAK_HOURS), F.lit("Peak")).otherwise(F.lit("Off-Peak"))


def delay_minutes(status: Column, departure_s: Column, scheduled_s: Column, actual_s: Column) -> Column:
    """Minutes late against the timetable: 0 when on time, null when cancelled or unknown."""
    actual = rollover(actual_s, departure_s)
    raw = (actual - scheduled_s) / F.lit(60.0)
    return (
        F.when(status == ON_TIME, F.lit(0.0))
        .when(status == CANCELLED, F.lit(None).cast("double"))
        .otherwise(raw)
    )


def refunded_amount(status: Column, request: Column, ticket_type: Column, delay: Column, price: Column) -> Column:
    """Refund policy, first match wins.

    Cancelled and requested: full price (Advance tickets too).  Otherwise an
    Advance ticket gets nothing.  Delayed and requested: full price from 60
    minutes late, half from 30, a quarter from 15.  Anything else: nothing.
    """
    requested = request == F.lit("Yes")
    delayed_claim = (status == DELAYED) & requested
    amount = (
        F.when((status == CANCELLED) & requested, price)
        .when(ticket_type == F.lit("Advance"), F.lit(0))
        .when(delayed_claim & (delay >= 60), price)
        .when(delayed_claim & (delay >= 30), price * F.lit(0.5))
        .when(delayed_claim & (delay >= 15), price * F.lit(0.25))
        .otherwise(F.lit(0))
    )
    return F.coalesce(amount, F.lit(0)).cast("decimal(14,4)")


def time_of_day(hour: Column) -> Column:
    return (
        F.when(hour.between(5, 11), F.lit("Morning"))
        .when(hour.between(12, 16), F.lit("Afternoon"))
        .when(hour.between(17, 20), F.lit("Evening"))
        .otherwise(F.lit("Night"))
    )


def day_type(date: Column) -> Column:
    """'Weekday' Monday to Friday, else 'Weekend' (weekday(): Monday = 0)."""
    return F.when(F.weekday(date) < 5, F.lit("Weekday")).otherwise(F.lit("Weekend"))


def discount_band(discount: Column) -> Column:
    """Discount fraction to its band; a null discount falls in the last band."""
    return (
        F.when(discount == 0, F.lit("No Discount"))
        .when((discount > 0) & (discount <= 0.25), F.lit("1-25%"))
        .when((discount > 0.25) & (discount <= 0.50), F.lit("26-50%"))
        .otherwise(F.lit(">50%"))
    )
