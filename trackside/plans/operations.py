"""Reports on how trains ran: disruption at stations, trains under way, and causes of delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.functions import rules
from trackside.operators.written import written
from trackside.plans.model import Model, load_model

DAY = rules.SECONDS_PER_DAY
#: Departures this many seconds apart no longer belong to one episode.
EPISODE_GAP = 30 * 60


def departure_second(date: str = "Date_of_Journey", time: str = "Departure_Time") -> Column:
    """Seconds from 1970-01-01 to a departure, read as UTC."""
    return F.unix_date(date).cast("long") * DAY + rules.seconds_of_day(time)


def disruption_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, stretches of time in which one delayed or cancelled train followed another.

    Trains that depart together are counted first, so a station's order holds each moment once.
    """
    model = load_model(spark, tables_dir)
    moments = (
        model.trips.filter(F.col("Journey_Status").isin(rules.DELAYED, rules.CANCELLED))
        .join(model.routes.select("Route_ID", "Departure_Station"), on="Route_ID")
        .groupBy("Departure_Station", departure_second().alias("at"))
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("Journey_Status") == rules.CANCELLED).alias("cancelled"))
    )
    in_order = Window.partitionBy("Departure_Station").orderBy("at")
    opens = F.coalesce(F.col("at") - F.lag("at").over(in_order) >= EPISODE_GAP, F.lit(True))
    episodes = moments.withColumn("opens", opens.cast("int")).withColumn("episode", F.sum("opens").over(in_order))
    return episodes.groupBy("Departure_Station", "episode").agg(
        F.timestamp_seconds(F.min("at")).alias("started_at"), F.timestamp_seconds(F.max("at")).alias("ended_at"),
        F.sum("trips").alias("trips"), F.sum("cancelled").alias("cancelled"),
    ).drop("episode")


def trains_running_at_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the largest number of trains under way at one moment, and when it was first reached.

    A train that runs past midnight is cut there, so each day is swept on its own: the
    trains under way are the running sum of departures less arrivals.
    """
    start = rules.seconds_of_day("Departure_Time")
    end = F.coalesce(rules.seconds_of_day("Actual_Arrival_Time"), rules.seconds_of_day("Arrival_Time"))
    end = rules.rollover(end, start)
    piece = lambda days, first, last: F.struct(F.date_add("Date_of_Journey", days).alias("day"), first.alias("first"), last.alias("last"))
    pieces = F.array(piece(0, start, F.least(end, F.lit(DAY))), piece(1, F.lit(0), end - DAY))
    steps = F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("step")), F.struct(F.col("last").alias("at"), F.lit(-1).alias("step")))
    moments = (
        load_model(spark, tables_dir).trips.filter(F.col("Journey_Status") != rules.CANCELLED)
        .select(F.inline(pieces)).filter("first < last")
        .select("day", F.inline(steps))
        .groupBy("day", "at").agg(F.sum("step").alias("step"))
    )
    running = moments.withColumn("trains", F.sum("step").over(Window.partitionBy("day").orderBy("at")))
    most = F.max(F.struct("trains", (-F.col("at")).alias("before")))
    first_at = F.timestamp_seconds(F.unix_date("day").cast("long") * DAY - F.col("most.before"))
    return running.groupBy("day").agg(most.alias("most")).select("day", F.col("most.trains").alias("trains"), first_at.alias("first_at"))


# ------------------------------------------------------------------ causes of delay

#: Two spellings are alike up to this many edits for 100 characters of the longer one.
EDITS_PERCENT = 15
#: The lengths of parts that this leads to, from texts of seven characters (one edit) on.
PART_LENGTHS = range(3, 8)


def alike_texts(texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of different texts (column ``text``) that are few edits apart, each pair once.

    A text with k edits allowed is cut into k + 1 parts.  At least one part stands unchanged
    in any text within k edits, at most k places away; only pairs that share one are compared.
    """
    most_edits = F.floor(F.length("text") * EDITS_PERCENT / 100)
    sized = texts.filter(F.col("text").isNotNull()).select("text", F.length("text").alias("n"), most_edits.cast("int").alias("k"))
    # Part i of k + 1 begins at i * n div (k + 1).
    cut = "transform(sequence(0, k), i -> struct(int(i * n div (k + 1)) as at, substring(text, int(i * n div (k + 1)) + 1, int((i + 1) * n div (k + 1) - i * n div (k + 1))) as part))"
    parts = sized.filter("k > 0").select(F.col("text").alias("b"), F.col("n").alias("b_n"), "k", F.inline(F.expr(cut)))
    places = "transform(sequence(0, n - size), i -> struct(i as a_at, substring(text, i + 1, size) as part))"
    inside = sized.withColumn("size", F.explode(F.array(*map(F.lit, PART_LENGTHS)))).filter("n >= size")
    inside = inside.select(F.col("text").alias("a"), F.col("n").alias("a_n"), F.inline(F.expr(places)))
    near = "a != b and (a_n < b_n or a_n = b_n and a < b) and b_n - a_n <= k and abs(a_at - at) <= k"
    return inside.join(parts, on="part").filter(near).select("a", "b", "k").distinct().filter("levenshtein(a, b, k) >= 0").select("a", "b")


def grouped_texts(links: DataFrame) -> DataFrame:
    """For each linked text: text, first (the smallest text that a chain of links leads to).

    Each pass takes over the smallest text known to a neighbour, and then what that one knows.
    """
    both = written(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "alike-texts")
    known = written(both.groupBy(F.col("a").alias("text")).agg(F.least("text", F.min("b")).alias("first")), "text-groups")
    while True:
        seen = both.join(known.withColumnRenamed("text", "b"), on="b").groupBy(F.col("a").alias("text")).agg(F.min("first").alias("near"))
        nearer = known.join(seen, on="text").select("text", F.least("first", "near").alias("first"), F.col("first").alias("before"))
        further = known.select(F.col("text").alias("first"), F.col("first").alias("beyond"))
        step = nearer.join(further, on="first", how="left").select("text", F.least("first", "beyond").alias("first"), "before")
        step = written(step, "text-groups")
        known = step.select("text", "first")
        if step.filter("first != before").isEmpty():
            return known


def delay_causes(model: Model) -> DataFrame:
    """Each reason for delay as typed, with its sales and the usual spelling of its cause."""
    plain = F.trim(F.regexp_replace(F.lower("Reason_for_Delay"), r"(?U)\s+", " "))
    reasons = model.transactions.groupBy("Reason_for_Delay").agg(F.count(F.lit(1)).alias("sales")).withColumn("text", plain)
    reasons = written(reasons, "delay-reasons")
    groups = grouped_texts(alike_texts(reasons.select("text").distinct()))
    placed = reasons.join(groups, on="text", how="left").withColumn("group", F.coalesce("first", "text"))
    usual = placed.groupBy("group").agg(F.min(F.struct((-F.col("sales")).alias("fewer"), "Reason_for_Delay")).alias("usual"))
    return placed.join(usual, on="group").select("Reason_for_Delay", F.col("usual.Reason_for_Delay").alias("cause"), "sales")


def delay_reason_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of a delay reason, with the cause that it stands for."""
    return delay_causes(load_model(spark, tables_dir))
