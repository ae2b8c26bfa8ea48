"""The steps of the model build stay cheap for large feeds: short generated code, no sort of whole sales."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from trackside.operators import written
from trackside.operators.enrich import prepare_sales
from trackside.plans.learning import fit_and_score
from trackside.plans.model import build_model
from trackside.sources.feed import SALES_SCHEMA

COMPILED_UP_TO = 8000  # bytes of a method; the JVM interprets longer ones


@pytest.fixture(scope="module")
def feed(spark):
    """Sales made up for the test: two trains on each of three days, five sales each."""
    sale = {f.name: None for f in SALES_SCHEMA.fields} | {
        "Date_of_Purchase": "2025-01-01", "Time_of_Purchase": "08:00:00", "Departure_Station": "A", "Arrival_Destination": "B",
        "Arrival_Time": "00:10:00", "Actual_Arrival_Time": "00:25:00", "Journey_Status": "Delayed", "Loaded_At": dt.datetime(2025, 1, 1),
    }
    rows = [
        sale | {"Transaction_ID": f"{day}-{hour}-{i}", "Date_of_Journey": f"2025-01-0{day}", "Departure_Time": f"{hour}:40:00"}
        for day in (1, 2, 3) for hour in (22, 23) for i in range(5)
    ]
    return spark.createDataFrame([tuple(row.values()) for row in rows], SALES_SCHEMA)


def test_code_that_prepares_sales_is_short_enough_to_be_compiled(feed, capsys):
    prepare_sales(feed).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < COMPILED_UP_TO


def test_sales_are_written_by_date_without_a_sort(feed, scratch, monkeypatch):
    plans, write = {}, DataFrameWriter.parquet

    def parquet(writer, path, *args, **options):
        plans[path.rsplit("/", 1)[-1]] = writer._df._jdf.queryExecution().optimizedPlan().toString()
        open_files = writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        assert int(open_files) > 0 or not path.endswith("transactions")
        write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    model = build_model(feed, f"{scratch}/by-date")
    assert "RebalancePartitions" in plans["transactions"] and "Sort" not in plans["transactions"]
    assert model.transactions.count() == 30 and model.trips.count() == 6


def test_trips_are_rolled_up_from_small_portions_of_the_sales(feed, scratch, monkeypatch):
    portions, write = {}, DataFrameWriter.parquet

    def parquet(writer, path, *args, **options):
        portions[path.rsplit("/", 1)[-1]] = [int(writer._spark.conf.get(name).rstrip("bB")) for name in written.PORTIONS]
        write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    monkeypatch.setattr(written, "ROWS_PER_FILE", 4)
    model = build_model(feed.coalesce(1), f"{scratch}/portions")
    assert portions["trip_rollup"] == list(written.PORTIONS.values()) != portions["transactions"]
    assert max(row["count"] for row in model.current.groupBy(F.input_file_name()).count().collect()) <= 4
    assert model.trips.count() == 6


def test_a_model_is_learned_without_keeping_a_copy_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(DataFrame, "persist", lambda *_: pytest.fail("all rows were kept"))
    rows = spark.range(200).selectExpr("cast(id as string) as id", "cast(id % 3 as string) as kind", "cast(id % 3 = 0 as double) as label")
    scored = fit_and_score(rows, "id", ["kind"], []).collect()
    assert len(scored) == 200 and all(row.prediction == row.label for row in scored)
