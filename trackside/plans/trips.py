"""Trip reports: punctuality, durations, delay bands and reasons over the trip rollup.

Every report reads the published ``trips`` table (one row per train run)
and aggregates it with one ``groupBy``; several grains are produced in the
same pass by exploding each trip into (grain, value) pairs before grouping,
so a report never scans the table once per grain.  Band reports join the
aggregate to a fixed band dimension to list empty bands.

Each ``*_SQL`` constant states the same report in DuckDB SQL over the raw
tables, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions import measures as M
from trackside.functions import rules
from trackside.plans.model import load_model
from trackside.plans.model_sql import band_case_sql, band_values_sql, with_model

DURATION_BANDS_A = (0, 30, 60, 999)
DURATION_BANDS_B = (0, 60, 120, 180, 999)
DELAY_BANDS_A = (0, 30, 60, 999)
DELAY_BANDS_B = (0, 15, 30, 60, 999)


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_model(spark, tables_dir).trips


def departure_hour(c: str = "Departure_Time"):
    return F.substring(F.col(c), 1, 2).try_cast("int")


# ------------------------------------------------------------------ counts


def trip_counts_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips overall and per journey year, year-month and date."""
    d = F.col("Date_of_Journey")
    grains = F.array(
        F.struct(F.lit("all").alias("grain"), F.lit("all").alias("period")),
        F.struct(F.lit("year").alias("grain"), F.date_format(d, "yyyy").alias("period")),
        F.struct(F.lit("month").alias("grain"), F.date_format(d, "yyyy-MM").alias("period")),
        F.struct(F.lit("day").alias("grain"), F.date_format(d, "yyyy-MM-dd").alias("period")),
    )
    return (
        _trips(spark, tables_dir)
        .select(F.explode(grains).alias("g"))
        .groupBy(F.col("g.grain").alias("grain"), F.col("g.period").alias("period"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


TRIP_COUNTS_BY_PERIOD_SQL = with_model(
    """SELECT 'all' AS grain, 'all' AS period, count(*) AS trips FROM trips
UNION ALL SELECT 'year', strftime(Date_of_Journey, '%Y'), count(*) FROM trips GROUP BY 2
UNION ALL SELECT 'month', strftime(Date_of_Journey, '%Y-%m'), count(*) FROM trips GROUP BY 2
UNION ALL SELECT 'day', strftime(Date_of_Journey, '%Y-%m-%d'), count(*) FROM trips GROUP BY 2"""
)


def trip_status_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and percentage share per trip status."""
    counts = _trips(spark, tables_dir).groupBy("Journey_Status").agg(F.count(F.lit(1)).alias("trips"))
    return counts.select("Journey_Status", "trips", M.share("trips"))


TRIP_STATUS_SHARE_SQL = with_model(
    """SELECT Journey_Status, count(*) AS trips,
       CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS share
FROM trips GROUP BY Journey_Status"""
)


def trip_duration_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: trip count, duration mean/max/min, delay sum/mean/max/min."""
    dur, dly = F.col("Journey_Duration_Minutes"), F.col("Delay_Minutes")
    return _trips(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(dur).alias("mean_duration"),
        F.max(dur).cast("double").alias("max_duration"),
        F.min(dur).cast("double").alias("min_duration"),
        F.coalesce(F.sum(dly), F.lit(0.0)).alias("delay_sum"),
        F.avg(dly).alias("mean_delay"),
        F.max(dly).alias("max_delay"),
        F.min(dly).alias("min_delay"),
    )


TRIP_DURATION_DELAY_STATS_SQL = with_model(
    """SELECT count(*) AS trips, avg(Journey_Duration_Minutes) AS mean_duration,
       max(Journey_Duration_Minutes) AS max_duration, min(Journey_Duration_Minutes) AS min_duration,
       coalesce(sum(Delay_Minutes), 0.0) AS delay_sum, avg(Delay_Minutes) AS mean_delay,
       max(Delay_Minutes) AS max_delay, min(Delay_Minutes) AS min_delay
FROM trips"""
)


def trip_day_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of trips on weekdays against weekends."""
    counts = (
        _trips(spark, tables_dir)
        .groupBy(rules.day_type(F.col("Date_of_Journey")).alias("day_type"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return counts.select("day_type", "trips", M.share("trips"))


TRIP_DAY_TYPE_SHARE_SQL = with_model(
    """SELECT CASE WHEN isodow(Date_of_Journey) <= 5 THEN 'Weekday' ELSE 'Weekend' END AS day_type,
       count(*) AS trips, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS share
FROM trips GROUP BY 1"""
)


def trip_peak_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per peak category: trips, share, known delays, delayed and on-time rates, mean delay."""
    dly = F.col("Delay_Minutes")
    agg = (
        _trips(spark, tables_dir)
        .groupBy("Peak_Category")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(dly).alias("with_delay"),
            M.rate(dly > 0).alias("delayed_rate"),
            M.rate(F.col("Journey_Status") == rules.ON_TIME).alias("on_time_rate"),
            F.avg(dly).alias("mean_delay"),
        )
    )
    return agg.select(
        "Peak_Category", "trips", M.share("trips"), "with_delay", "delayed_rate", "on_time_rate", "mean_delay"
    )


TRIP_PEAK_PROFILE_SQL = with_model(
    """SELECT Peak_Category, count(*) AS trips,
       CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS share,
       count(Delay_Minutes) AS with_delay,
       CAST(count(*) FILTER (WHERE Delay_Minutes > 0) AS DOUBLE) * 100 / count(*) AS delayed_rate,
       CAST(count(*) FILTER (WHERE Journey_Status = 'On Time') AS DOUBLE) * 100 / count(*) AS on_time_rate,
       avg(Delay_Minutes) AS mean_delay
FROM trips GROUP BY Peak_Category"""
)


def trip_time_of_day_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of trips by part of day of departure."""
    counts = (
        _trips(spark, tables_dir)
        .groupBy(rules.time_of_day(departure_hour()).alias("time_of_day"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return counts.select("time_of_day", "trips", M.share("trips"))


TRIP_TIME_OF_DAY_SHARE_SQL = with_model(
    """SELECT CASE WHEN h BETWEEN 5 AND 11 THEN 'Morning' WHEN h BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN h BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_of_day,
       count(*) AS trips, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS share
FROM (SELECT CAST(substr(Departure_Time, 1, 2) AS INTEGER) AS h FROM trips) GROUP BY 1"""
)


def weekday_delay_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of trips with positive delay per journey weekday."""
    return (
        _trips(spark, tables_dir)
        .groupBy(F.date_format("Date_of_Journey", "EEEE").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("trips"), M.rate(F.col("Delay_Minutes") > 0).alias("delayed_rate"))
    )


WEEKDAY_DELAY_RATE_SQL = with_model(
    """SELECT dayname(Date_of_Journey) AS weekday, count(*) AS trips,
       CAST(count(*) FILTER (WHERE Delay_Minutes > 0) AS DOUBLE) * 100 / count(*) AS delayed_rate
FROM trips GROUP BY 1"""
)


# ------------------------------------------------------------------- bands


def duration_band_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delay per duration band (set A) and delayed rate per finer band (set B)."""
    dur, dly = F.col("Journey_Duration_Minutes"), F.col("Delay_Minutes")
    pairs = F.array(
        F.struct(F.lit("A").alias("band_set"), M.band_of(dur, DURATION_BANDS_A).alias("band")),
        F.struct(F.lit("B").alias("band_set"), M.band_of(dur, DURATION_BANDS_B).alias("band")),
    )
    agg = (
        _trips(spark, tables_dir)
        .select(F.explode(pairs).alias("p"), dly.alias("d"))
        .filter(F.col("p.band").isNotNull())
        .groupBy(F.col("p.band_set").alias("band_set"), F.col("p.band").alias("band"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("d").alias("mean_delay"),
            M.rate(F.col("d") > 0).alias("delayed_rate"),
        )
    )
    dims = M.band_frame(spark, DURATION_BANDS_A, band_set="A").unionByName(
        M.band_frame(spark, DURATION_BANDS_B, band_set="B")
    )
    # The aggregate has at most one row per defined band, so it is the broadcast side.
    out = dims.join(F.broadcast(agg), on=["band_set", "band"], how="left")
    is_a = F.col("band_set") == "A"
    return out.select(
        "band_set",
        "band",
        F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
        F.when(is_a, F.col("mean_delay")).alias("mean_delay"),
        F.when(~is_a, F.col("delayed_rate")).alias("delayed_rate"),
    )


DURATION_BAND_DELAY_SQL = with_model(
    f"""SELECT d.band_set, d.band, coalesce(a.trips, 0) AS trips, a.mean_delay, a.delayed_rate
FROM ({band_values_sql('A', DURATION_BANDS_A)} UNION ALL {band_values_sql('B', DURATION_BANDS_B)})
     AS d(band_set, band)
LEFT JOIN (
  SELECT 'A' AS band_set, {band_case_sql('Journey_Duration_Minutes', DURATION_BANDS_A)} AS band,
         count(*) AS trips, avg(Delay_Minutes) AS mean_delay, NULL::DOUBLE AS delayed_rate
  FROM trips GROUP BY 2
  UNION ALL
  SELECT 'B', {band_case_sql('Journey_Duration_Minutes', DURATION_BANDS_B)}, count(*), NULL::DOUBLE,
         CAST(count(*) FILTER (WHERE Delay_Minutes > 0) AS DOUBLE) * 100 / count(*)
  FROM trips GROUP BY 2) a
ON d.band_set = a.band_set AND d.band = a.band"""
)


def delay_band_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and delay minutes per delay band: all trips (A), delayed trips on finer bands (B)."""
    dly = F.col("Delay_Minutes")
    delayed = F.col("Journey_Status") == rules.DELAYED
    pairs = F.array(
        F.struct(F.lit("A").alias("band_set"), M.band_of(dly, DELAY_BANDS_A).alias("band")),
        F.struct(F.lit("B").alias("band_set"), F.when(delayed, M.band_of(dly, DELAY_BANDS_B)).alias("band")),
    )
    agg = (
        _trips(spark, tables_dir)
        .select(F.explode(pairs).alias("p"), dly.alias("d"))
        .filter(F.col("p.band").isNotNull())
        .groupBy(F.col("p.band_set").alias("band_set"), F.col("p.band").alias("band"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("d").alias("delay_sum"))
    )
    dims = M.band_frame(spark, DELAY_BANDS_A, band_set="A").unionByName(
        M.band_frame(spark, DELAY_BANDS_B, band_set="B")
    )
    # The aggregate has at most one row per defined band, so it is the broadcast side.
    return (
        dims.join(F.broadcast(agg), on=["band_set", "band"], how="left")
        .select(
            "band_set",
            "band",
            F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
            F.coalesce(F.col("delay_sum"), F.lit(0.0)).alias("delay_sum"),
        )
    )


DELAY_BAND_TRIP_COUNTS_SQL = with_model(
    f"""SELECT d.band_set, d.band, coalesce(a.trips, 0) AS trips, coalesce(a.delay_sum, 0.0) AS delay_sum
FROM ({band_values_sql('A', DELAY_BANDS_A)} UNION ALL {band_values_sql('B', DELAY_BANDS_B)})
     AS d(band_set, band)
LEFT JOIN (
  SELECT 'A' AS band_set, {band_case_sql('Delay_Minutes', DELAY_BANDS_A)} AS band,
         count(*) AS trips, sum(Delay_Minutes) AS delay_sum
  FROM trips GROUP BY 2
  UNION ALL
  SELECT 'B', {band_case_sql('Delay_Minutes', DELAY_BANDS_B)}, count(*), sum(Delay_Minutes)
  FROM trips WHERE Journey_Status = 'Delayed' GROUP BY 2) a
ON d.band_set = a.band_set AND d.band = a.band"""
)


# ------------------------------------------------------------- delay causes


def delay_reason_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip delay reason: trips, total and mean delay minutes."""
    dly = F.col("Delay_Minutes")
    return (
        _trips(spark, tables_dir)
        .groupBy("Reason_for_Delay")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum(dly), F.lit(0.0)).alias("delay_sum"),
            F.avg(dly).alias("mean_delay"),
        )
    )


DELAY_REASON_PROFILE_SQL = with_model(
    """SELECT Reason_for_Delay, count(*) AS trips, coalesce(sum(Delay_Minutes), 0.0) AS delay_sum,
       avg(Delay_Minutes) AS mean_delay
FROM trips GROUP BY Reason_for_Delay"""
)


def delay_by_departure_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trip delay per departure hour."""
    return (
        _trips(spark, tables_dir)
        .groupBy(departure_hour().alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("Delay_Minutes").alias("mean_delay"))
    )


DELAY_BY_DEPARTURE_HOUR_SQL = with_model(
    """SELECT CAST(substr(Departure_Time, 1, 2) AS INTEGER) AS hour, count(*) AS trips,
       avg(Delay_Minutes) AS mean_delay
FROM trips GROUP BY 1"""
)


def reason_share_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each delay reason among delayed trips and among cancelled trips."""
    counts = (
        _trips(spark, tables_dir)
        .filter(F.col("Journey_Status").isin(rules.DELAYED, rules.CANCELLED))
        .groupBy("Journey_Status", "Reason_for_Delay")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return counts.select("Journey_Status", "Reason_for_Delay", "trips", M.share("trips", ["Journey_Status"]))


REASON_SHARE_BY_STATUS_SQL = with_model(
    """SELECT Journey_Status, Reason_for_Delay, count(*) AS trips,
       CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER (PARTITION BY Journey_Status) AS share
FROM trips WHERE Journey_Status IN ('Delayed', 'Cancelled')
GROUP BY Journey_Status, Reason_for_Delay"""
)
