"""Streaming ingest and incremental load: late rows, supersession and restart.

The feed of the smallest table set is written as several files in a
scrambled order, plus made-up corrections (a re-send that invalidates a
valid sale, a re-send that turns a delayed sale on time, exact copies) so
that later micro-batches replace earlier results.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from support import assert_matches_sql, assert_same_rows, tables
from trackside.plans import incremental
from trackside.sources.feed import SALES_SCHEMA
from trackside.streaming import ingest

N_FILES = 6


@pytest.fixture(scope="module")
def landing(scratch):
    """Feed files in scrambled order with late made-up corrections in the last file."""
    source = pq.read_table(f"{tables('sf0.001')}/ticket_sales.parquet")
    feed = source.to_pandas()
    feed = feed.sample(frac=1.0, random_state=7).reset_index(drop=True)
    valid = feed[feed["Departure_Time"].str.fullmatch(r"\d\d:\d\d:\d\d")]
    delayed = valid[valid["Journey_Status"] == "Delayed"]
    later = pd.Timedelta(days=400)
    # made up for the test: a later re-send with a malformed departure time
    broken = valid.iloc[[0]].assign(Departure_Time="7:5", Loaded_At=valid.iloc[0]["Loaded_At"] + later)
    # made up for the test: a later re-send turning a delayed sale on time
    on_time = delayed.iloc[[0]].assign(
        Journey_Status="On Time", Actual_Arrival_Time=delayed.iloc[0]["Arrival_Time"],
        Loaded_At=delayed.iloc[0]["Loaded_At"] + later,
    )
    copies = feed.iloc[:25]
    parts = [feed.iloc[i::N_FILES] for i in range(N_FILES)]
    parts[-1] = pd.concat([parts[-1], broken, on_time, copies])
    root = scratch / "landing_all"
    root.mkdir()
    for i, part in enumerate(parts):
        table = pa.Table.from_pandas(part, schema=source.schema, preserve_index=False)
        pq.write_table(table, root / f"part-{i:02d}.parquet", coerce_timestamps="us")
    return root


def _duck_over(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW ticket_sales AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    return con


def _assert_streamed(spark, root, folder):
    con = _duck_over(folder)
    assert_matches_sql(ingest.sale_table(spark, root), con, ingest.STREAM_SALES_INGEST_SQL)
    assert_matches_sql(ingest.hourly_table(spark, root), con, ingest.STREAM_HOURLY_SALES_SQL)
    assert_matches_sql(ingest.route_delay_table(spark, root), con, ingest.STREAM_ROUTE_DELAY_RATE_SQL)


def test_stream_resumes_to_the_batch_result(spark, scratch, landing):
    source = scratch / "landing_stream"
    source.mkdir()
    files = sorted(landing.glob("*.parquet"))
    root = str(scratch / "stream_restart")
    for some in (files[: N_FILES // 2], files[N_FILES // 2 :]):
        for f in some:
            (source / f.name).write_bytes(f.read_bytes())
        ingest.run_sale_stream(spark, str(source), root, max_files_per_trigger=1)
        _assert_streamed(spark, root, source)
    bad = ingest.quarantine_table(spark, root).count()
    assert bad > 0 and bad + ingest.sale_table(spark, root).count() == spark.read.parquet(str(landing)).select("Transaction_ID").distinct().count()


def test_stopped_micro_batch_is_run_again(spark, scratch, landing, monkeypatch):
    root = str(scratch / "stream_stopped")
    write = ingest.overwrite_parts

    def stop_before_sales(rows, path, parts):
        if path.endswith("/sales"):
            raise OSError("stopped for the test")
        write(rows, path, parts)

    *early, last = sorted(landing.glob("*.parquet"))
    ingest.apply_deliveries(spark.read.parquet(*map(str, early)), root)
    with monkeypatch.context() as patch:
        patch.setattr(ingest, "overwrite_parts", stop_before_sales)
        with pytest.raises(OSError):
            ingest.apply_deliveries(spark.read.parquet(str(last)), root)
    for _ in range(2):  # the second time it changes nothing
        ingest.apply_deliveries(spark.read.parquet(str(last)), root)
        _assert_streamed(spark, root, landing)


def test_micro_batch_replaces_only_its_partitions(spark, scratch, landing):
    root = scratch / "stream_parts"
    feed = spark.read.parquet(str(landing))
    ingest.apply_deliveries(feed.filter("Transaction_ID not like '%7'"), str(root))
    files = lambda: {path for table in ("sales", "hours", "routes") for path in (root / table).rglob("*.parquet")}
    before = files()
    late = feed.filter("Transaction_ID like '%7' and Date_of_Journey like '2025-02-%'")
    assert ingest.apply_deliveries(late, str(root)) == ["in-2025-02"]
    assert {path.parent.name for path in files() ^ before} == {"part=in-2025-02"}


def test_incremental_load_restart_gives_one_run_result(spark, scratch, landing):
    feed = spark.read.parquet(str(landing))
    stopped = str(scratch / "store_stopped")
    incremental.run_incremental_load(spark, feed, stopped, max_commits=2, days_per_commit=60)
    resumed = incremental.run_incremental_load(spark, feed, stopped, days_per_commit=60)
    monthly = incremental.run_incremental_load(spark, feed, str(scratch / "store_monthly"))
    assert_same_rows(resumed.collect(), monthly.collect())
    con = _duck_over(landing)
    assert_matches_sql(resumed.select(*incremental.STORE_COLUMNS), con, incremental.INCREMENTAL_SALES_LOAD_SQL)


def test_incremental_conflict_cleared_only_by_a_later_delivery(spark, scratch):
    t = dt.datetime(2025, 3, 1, 10)
    base = pd.read_parquet(f"{tables('sf0.001')}/ticket_sales.parquet").iloc[[0]]
    # made-up deliveries of one sale: a same-instant conflict, then a later correction
    a = base.assign(Loaded_At=pd.Timestamp(t, tz="UTC"), Refund_Request="No")
    b = base.assign(Loaded_At=pd.Timestamp(t, tz="UTC"), Refund_Request="Yes")
    c = base.assign(Loaded_At=pd.Timestamp(t + dt.timedelta(days=2), tz="UTC"), Refund_Request="Yes")
    rows = spark.createDataFrame(pd.concat([a, b]), SALES_SCHEMA)
    later = spark.createDataFrame(c, SALES_SCHEMA)
    stored = incremental.upsert(None, rows)
    assert stored.first()["status"] == "conflict"
    assert incremental.upsert(stored, rows.limit(1)).first()["status"] == "conflict"
    assert incremental.upsert(stored, later).first()["status"] == "ok"


def test_late_files_are_loaded_into_their_partitions_only(spark, scratch, landing):
    feed = spark.read.parquet(str(landing))
    root = str(scratch / "store_late")
    early = feed.filter("Transaction_ID not like '%7'")
    incremental.run_incremental_load(spark, early, root)
    files = lambda: {path: path.stat().st_mtime_ns for path in (scratch / "store_late/sales").rglob("*.parquet")}
    before = files()
    incremental.run_incremental_load(spark, early, root)
    assert files() == before  # nothing is pending
    # Sales of load days that are long committed, from one month of purchase.
    late = early.unionByName(feed.filter("Transaction_ID like '%7' and Date_of_Purchase like '2025-02-%'"))
    stored = incremental.run_incremental_load(spark, late, root)
    changed = {path.parent.name for path in files().keys() ^ before.keys()}
    assert changed == {"part=in-2025-02"}
    assert stored.count() == late.select("Transaction_ID").distinct().count()
    whole = incremental.run_incremental_load(spark, feed, root)
    assert_matches_sql(whole.select(*incremental.STORE_COLUMNS), _duck_over(landing), incremental.INCREMENTAL_SALES_LOAD_SQL)


def test_streamed_reports_follow_the_feed(spark, scratch, landing):
    source = scratch / "landing_live/ticket_sales.parquet"
    source.mkdir(parents=True)
    first, second = sorted(landing.glob("*.parquet"))[:2]
    for file in (first, second):
        (source / file.name).write_bytes(file.read_bytes())
        valid = ingest.stream_sales_ingest(spark, str(source.parent)).count()
        assert valid == _duck_over(source).sql(ingest.STREAM_SALES_INGEST_SQL).count("*").fetchall()[0][0]
