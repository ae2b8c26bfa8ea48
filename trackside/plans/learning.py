"""Predictive scores: refund-request chance per sale, delay risk per trip.

Both are Spark ML pipelines (category indexing, one-hot encoding, vector
assembly, logistic regression) trained on a deterministic hash split of the
rows, so no sample is drawn and a rerun gives the same model.  The split is
kept in the output: rows marked 'test' were not seen in training and give
an honest accuracy figure.  Logistic regression is fitted by distributed
L-BFGS (tree aggregation of gradients), so training runs across executors
and every row of the table is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions import rules
from trackside.plans.model import load_model

TEST_BUCKETS = 2  # out of 10: about a fifth of the rows is held out


def hash_split(key: F.Column) -> F.Column:
    """'train' or 'test' from a hash of the key: deterministic, no sampling."""
    bucket = F.pmod(F.xxhash64(key), F.lit(10))
    return F.when(bucket < TEST_BUCKETS, F.lit("test")).otherwise(F.lit("train"))


def _pipeline(categorical: list[str], numeric: list[str]) -> Pipeline:
    indexed = [f"{c}_idx" for c in categorical]
    encoded = [f"{c}_vec" for c in categorical]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + numeric, outputCol="features", handleInvalid="keep"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def fit_and_score(rows: DataFrame, key: str, categorical: list[str], numeric: list[str]) -> DataFrame:
    """Fit on the 'train' rows, score every row: key, split, label, probability, prediction."""
    # Not kept in the session: the few passes read columns of the model's files, and the fit keeps its own form of the rows.
    prepared = rows.withColumn("split", hash_split(F.col(key)))
    model = _pipeline(categorical, numeric).fit(prepared.filter(F.col("split") == "train"))
    return model.transform(prepared).select(
        key,
        "split",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the held-out rows."""
    test = scored.filter(F.col("split") == "test").select(
        F.col("label").cast("double").alias("label"), F.col("probability").alias("rawPrediction")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(test)


def refund_request_features(transactions: DataFrame) -> DataFrame:
    """One row per sale: ticket, route and journey facts, label = a refund was requested."""
    delay = F.col("Delay_Minutes")
    return transactions.select(
        "Transaction_ID",
        F.col("Ticket_Type"),
        F.col("Ticket_Class"),
        F.col("Purchase_Type"),
        F.col("Payment_Method"),
        F.col("Railcard"),
        F.col("Journey_Status"),
        F.col("Peak_Category"),
        F.col("Route_ID").cast("string").alias("route"),
        F.coalesce(delay, F.lit(0.0)).alias("delay"),
        delay.isNull().cast("double").alias("delay_unknown"),
        F.log1p(F.col("Price").cast("double")).alias("log_price"),
        F.datediff("Date_of_Journey", "Date_of_Purchase").cast("double").alias("lead_days"),
        F.col("Journey_Duration_Minutes").alias("duration"),
        (F.col("Refund_Request") == "Yes").cast("double").alias("label"),
    )


def refund_request_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each sale gets a refund request, learned from ticket, route and journey facts."""
    rows = refund_request_features(load_model(spark, tables_dir).transactions)
    return fit_and_score(
        rows,
        "Transaction_ID",
        ["Ticket_Type", "Ticket_Class", "Purchase_Type", "Payment_Method", "Railcard", "Journey_Status",
         "Peak_Category", "route"],
        ["delay", "delay_unknown", "log_price", "lead_days", "duration"],
    )


def trip_delay_features(trips: DataFrame) -> DataFrame:
    """One row per trip: route, calendar, departure hour and peak facts; label = trip delayed."""
    d = F.col("Date_of_Journey")
    return trips.select(
        "Trip_ID",
        F.col("Route_ID").cast("string").alias("route"),
        F.month(d).cast("string").alias("month"),
        F.date_format(d, "EEEE").alias("weekday"),
        F.substring("Departure_Time", 1, 2).alias("hour"),
        F.col("Peak_Category"),
        (F.col("Journey_Status") == rules.DELAYED).cast("double").alias("label"),
    )


def trip_delay_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each trip runs delayed, from route, date, departure hour and peak category."""
    rows = trip_delay_features(load_model(spark, tables_dir).trips)
    return fit_and_score(rows, "Trip_ID", ["route", "month", "weekday", "hour", "Peak_Category"], [])
