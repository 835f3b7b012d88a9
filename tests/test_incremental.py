"""Incremental jobs: resume after a stop, replayed batches, late rows, failed loads, re-ingest.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from restock.functions.columns import forecast_columns
from restock.plans import loading
from restock.sources import feed
from restock.sources.tables import ORDER_FEED, ORDER_LINES, ORDER_STATUS, STOCK_READINGS
from restock.streaming import demand, ingest, panel, status, stock
from restock.streaming.stores import KeyedTable


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def land(df, folder: str, name: str) -> None:
    """Write one arrival file into a landing folder."""
    tmp = os.path.join(folder, f"_tmp_{name}")
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def rows_of(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_panel_stream_resumes_and_takes_late_lines(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    first = [(1, ts("2024-03-01 10:00"), 7, "a", 1.0, 2, ts("2024-03-01 11:00")),
             (2, ts("2024-03-02 10:00"), 7, "a", 1.0, 1, ts("2024-03-02 11:00")),
             (3, ts("2024-03-02 12:00"), 8, "b", 2.0, None, ts("2024-03-02 13:00"))]
    # The second file holds a line for 1 March arriving ten days late, and a repeat.
    second = [(4, ts("2024-03-01 18:00"), 7, "a", 1.0, 5, ts("2024-03-11 09:00")),
              (2, ts("2024-03-02 10:00"), 7, "a", 1.0, 1, ts("2024-03-02 11:00"))]
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    land(spark.createDataFrame(first, ORDER_LINES), landing, "part1")
    panel.start_panel_stream(spark, landing, store, ckpt).awaitTermination()
    land(spark.createDataFrame(second, ORDER_LINES), landing, "part2")
    panel.start_panel_stream(spark, landing, store, ckpt).awaitTermination()
    out = panel.stored_panel(spark, store)
    assert rows_of(out, "sku_id", "day", "qty", "n_lines") == [
        (7, dt.date(2024, 3, 1), 7, 2), (7, dt.date(2024, 3, 2), 2, 2), (8, dt.date(2024, 3, 2), None, 1)]
    late = out.where("sku_id = 7 AND day = DATE'2024-03-01'").first()
    assert late.last_loaded_at == ts("2024-03-11 09:00")


def test_replayed_batch_is_applied_once(spark, scratch):
    lines = spark.createDataFrame([(1, ts("2024-03-01 10:00"), 7, "a", 1.0, 2, ts("2024-03-01 11:00"))],
                                  ORDER_LINES)
    store = KeyedTable(spark, os.path.join(scratch, "t"), panel.PANEL_STORE, "day")
    panel.merge_panel_batch(lines, store, 0)
    panel.merge_panel_batch(lines, store, 0)
    panel.merge_panel_batch(lines, store, 1)
    assert rows_of(store.read(), "qty", "n_lines") == [(4, 2)]


def readings_df(spark, rows):
    return spark.createDataFrame(rows, STOCK_READINGS)


def test_reading_streams_drop_resent_copies_and_keep_newest(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    first = [(1, 7, ts("2024-03-01 10:05"), ts("2024-03-01 10:06"), 5),
             (2, 7, ts("2024-03-01 12:00"), ts("2024-03-01 12:01"), 3)]
    # Reading 1 is re-sent, and reading 3 (taken before reading 2) arrives two days late.
    second = [(1, 7, ts("2024-03-01 10:05"), ts("2024-03-02 08:00"), 5),
              (3, 7, ts("2024-03-01 11:00"), ts("2024-03-03 11:30"), 9)]
    land(readings_df(spark, first), landing, "r1")
    dedup = os.path.join(scratch, "dedup")
    latest = os.path.join(scratch, "latest")
    stock.start_dedup_stream(spark, landing, f"{dedup}/log", f"{dedup}/ckpt").awaitTermination()
    stock.start_latest_stock_stream(spark, landing, latest, f"{latest}/ckpt").awaitTermination()
    land(readings_df(spark, second), landing, "r2")
    stock.start_dedup_stream(spark, landing, f"{dedup}/log", f"{dedup}/ckpt").awaitTermination()
    stock.start_latest_stock_stream(spark, landing, latest, f"{latest}/ckpt").awaitTermination()
    kept = stock.deduplicated_readings(spark, f"{dedup}/log")
    assert rows_of(kept, "reading_id", "arrived_at") == [
        (1, ts("2024-03-01 10:06")), (2, ts("2024-03-01 12:01")), (3, ts("2024-03-03 11:30"))]
    now = stock.latest_stock(spark, latest).first()
    assert (now.reading_id, now.stock, now.n_readings) == (2, 3, 3)


def test_hourly_levels_drop_readings_over_two_days_late(spark, scratch):
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    rows = [(1, 7, ts("2024-03-01 10:05"), ts("2024-03-01 10:06"), 5),
            (2, 7, ts("2024-03-01 10:40"), ts("2024-03-01 10:41"), 2),
            (2, 7, ts("2024-03-01 10:40"), ts("2024-03-01 12:00"), 2),
            (3, 7, ts("2024-03-01 10:50"), ts("2024-03-04 10:00"), 0),
            (4, 7, ts("2024-03-05 09:00"), ts("2024-03-05 09:01"), 8)]
    land(readings_df(spark, rows), tables, "stock_readings")
    out = loading.hourly_stock_levels(spark, tables, os.path.join(scratch, "h"))
    assert rows_of(out, "hour_start", "min_stock", "max_stock", "last_stock", "n_readings") == [
        (ts("2024-03-01 10:00"), 2, 5, 2, 2), (ts("2024-03-05 09:00"), 8, 8, 8, 1)]


def test_hourly_levels_resume_and_append_each_hour_once(spark, scratch):
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    os.makedirs(landing)
    batches = [
        [(1, 7, ts("2024-03-01 10:05"), ts("2024-03-01 10:06"), 5), (2, 7, ts("2024-03-01 10:40"), ts("2024-03-01 10:41"), 2)],
        # Reading 1 is re-sent under another hour and count; reading 3 is late but in time for an hour still open.
        [(1, 7, ts("2024-03-01 12:05"), ts("2024-03-02 08:00"), 99), (3, 7, ts("2024-03-01 10:50"), ts("2024-03-03 09:00"), 0)],
        [(4, 7, ts("2024-03-04 09:00"), ts("2024-03-04 09:01"), 8), (5000, 8, ts("2024-03-04 09:30"), ts("2024-03-04 09:31"), -1)],
        [(2, 7, ts("2024-03-04 09:10"), ts("2024-03-04 10:00"), 1), (5, 7, ts("2024-03-04 09:20"), ts("2024-03-04 10:00"), 6)],
    ]
    final = []
    for number, rows in enumerate(batches):
        land(readings_df(spark, rows), landing, f"r{number}")
        stock.start_hourly_levels_stream(spark, landing, store).awaitTermination()
        final.append(stock.final_hourly_levels(spark, store).count())
    assert final == [0, 0, 1, 1]
    out = stock.hourly_levels_so_far(spark, store)
    assert rows_of(out, "sku_id", "hour_start", "min_stock", "max_stock", "last_stock", "n_readings") == [
        (7, ts("2024-03-01 10:00"), 0, 5, 0, 3), (7, ts("2024-03-04 09:00"), 6, 8, 6, 2), (8, ts("2024-03-04 09:00"), -1, -1, -1, 1)]


def test_stock_alerts_are_raised_once_across_restarts(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    forecasts = spark.createDataFrame([(7, 4.0)], "sku_id long, pred_7d_q10 double")
    batches = [[(1, 7, ts("2024-03-01 10:05"), ts("2024-03-01 10:06"), 3), (2, 7, ts("2024-03-01 11:00"), ts("2024-03-01 11:01"), 5)],
               [(1, 7, ts("2024-03-01 10:05"), ts("2024-03-02 08:00"), 3), (3, 7, ts("2024-03-02 11:00"), ts("2024-03-02 11:01"), 4)]]
    for number, rows in enumerate(batches):
        land(readings_df(spark, rows), landing, f"r{number}")
        stock.start_stock_monitor(spark, landing, lambda: forecasts, out, f"{out}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    assert rows_of(stock.stock_checks(spark, out, alerts_only=True), "reading_id", "order_quantity") == [(1, 1), (3, 0)]
    assert stock.stock_checks(spark, out).count() == 3


def test_status_merge_keeps_newest_and_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "status")
    newer = spark.createDataFrame([(1, 5, ts("2024-03-02 10:00")), (2, 1, ts("2024-03-01 09:00"))], ORDER_STATUS)
    # A status of order 1 from before the one already stored arrives late.
    older = spark.createDataFrame([(1, 2, ts("2024-03-01 08:00")), (1, None, ts("2024-03-03 08:00"))],
                                  ORDER_STATUS)
    status.merge_status(newer, path, batch_id=10)
    status.merge_status(older, path, batch_id=11)
    status.merge_status(older, path, batch_id=11)
    out = {r.order_id: r for r in status.current_status(spark, path).collect()}
    assert (out[1].status_id, out[1].sold, out[1].n_rows) == (5, True, 2)
    assert (out[2].status_id, out[2].n_rows) == (1, 1)


def forecast_rows(spark, value: float):
    cols = ", ".join(f"{c} double" for c in forecast_columns())
    return spark.createDataFrame([(7, dt.date(2024, 3, 4), *[value] * 9)], f"sku_id long, day date, {cols}")


FEED = [
    ("orders_2024-12-02_x001.csv", 1, "", "2/12/2024 07:02:12", "4006", "Tray", "86.11", "2"),
    ("orders_2024-12-02_x001.csv", 2, " 73", "02.12.2024 20:59", " 4007", "  Brush ", "5,34", "1.0"),
    ("orders_2024-12-02_x001.csv", 3, "order_id", "timestamp", "sku_id", "sku", "price", "qty"),
    ("orders_2024-12-02_x001.csv", 4, "74", "31.02.2024", "4008", "Jar", "7.68", "1"),
    ("orders_2024-12-02_x001.csv", 5, "75", "2024-12-02 10:00:00", "x", "Jar", "7.68", "1"),
    ("orders_2024-12-02_x001.csv", 6, "76", "02-12-2024", "4009", "", "n/a", "1"),
    ("orders_2024-12-02_x001.csv", 7, "77", "02-12-2024", "4009", "Cup", "1.5", "-3"),
    ("orders_2024-12-02_x001.csv", 7, "77", "02-12-2024", "4009", "Cup", "1.5", "-3"),
]


def test_feed_parsing_rules(spark):
    parsed = {r.line_no: r for r in feed.parse_feed(spark.createDataFrame(FEED, ORDER_FEED)).collect()}
    assert 3 not in parsed
    assert parsed[1].reason is None and parsed[1].order_id is None
    assert parsed[1].timestamp == ts("2024-12-02 07:02:12")
    assert (parsed[2].order_id, parsed[2].sku_id, parsed[2].sku, parsed[2].price, parsed[2].qty) == (
        73, 4007, "  Brush ", 5.34, 1)
    assert parsed[4].reason == "bad_timestamp"
    assert parsed[5].reason == "bad_sku_id"
    assert parsed[6].reason == "bad_price"
    assert parsed[7].reason is None and parsed[7].qty == -3 and parsed[7].timestamp == ts("2024-12-02 00:00")


@pytest.mark.parametrize("ending", ["\u2028", "\u0085", "\u2029"])
def test_an_unusual_line_end_sends_a_row_to_quarantine(spark, ending):
    good = ("f", 1, "1", "02.12.2024", "7", "Cup", "1.5", "3")
    rows = [(*good[:1], i, *[value + ending if at == i else value for at, value in enumerate(good) if at > 1]) for i in (2, 3, 4, 6, 7)]
    reasons = {row.line_no: row.reason for row in feed.parse_feed(spark.createDataFrame(rows, ORDER_FEED)).collect()}
    assert reasons == {2: "bad_order_id", 3: "bad_timestamp", 4: "bad_sku_id", 6: "bad_price", 7: "bad_qty"}


def test_loading_a_file_twice_adds_nothing(spark, scratch):
    rows = spark.createDataFrame(FEED, ORDER_FEED)
    lines, bad = os.path.join(scratch, "lines"), os.path.join(scratch, "bad")
    ingest.ingest_feed(rows, lines, bad)
    ingest.ingest_feed(rows, lines, bad)
    assert ingest.ingested_lines(spark, lines).count() == 3
    assert rows_of(ingest.quarantine(spark, bad), "line_no", "reason") == [
        (4, "bad_timestamp"), (5, "bad_sku_id"), (6, "bad_price")]


STREAM_JOBS = {"daily_panel_incremental": "order_lines", "stock_readings_dedup": "stock_readings", "latest_stock": "stock_readings",
               "hourly_stock_levels": "stock_readings", "stock_monitor": "stock_readings", "stock_alerts": "stock_readings"}


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_streams_read_tables_stored_as_folders_of_part_files(spark, scratch, data_root, job):
    single, parts = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "parts")
    for name in {STREAM_JOBS[job], "forecast_upload"}:
        spark.read.parquet(f"{single}/{name}.parquet").repartition(3).write.parquet(f"{parts}/{name}.parquet")
    run = getattr(loading, job)
    expected = run(spark, single)
    assert expected.count() > 0
    found = run(spark, parts)
    assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0


def test_feed_rules_and_files_without_a_date(spark, scratch):
    # Made-up export lines, some of them broken on purpose.
    rows = [("extra.csv", 1, "9223372036854775807", "\t31.12.2024 07:02:59 ", "\t12", "a", " 1,5", "2.0"),
            ("extra.csv", 2, "1", "31.12.2024 07:02:60", "12", "a", "1", "2"),
            ("extra.csv", 3, "92233720368547758070", "31.12.2024", "12", "a", "1", "2"),
            ("extra.csv", 4, "", "31.12.2024", "0000000000000000000012", "a", "1", "2")]
    feed_rows = spark.createDataFrame(rows, "file_name string, line_no long, order_id string, timestamp string, "
                                            "sku_id string, sku string, price string, qty string")
    lines, bad = os.path.join(scratch, "lines"), os.path.join(scratch, "bad")
    for _ in range(2):
        ingest.ingest_feed(feed_rows, lines, bad)
    assert rows_of(ingest.ingested_lines(spark, lines), "line_no", "order_id", "sku_id", "price", "qty") == [
        (1, 9223372036854775807, 12, 1.5, 2), (4, None, 12, 1.0, 2)]
    assert rows_of(ingest.quarantine(spark, bad), "line_no", "reason") == [(2, "bad_timestamp"), (3, "bad_order_id")]


@pytest.mark.parametrize("cuts", [[], [2], [1, 3, 4], [4, 5]])
def test_surge_alerts_do_not_depend_on_batches(spark, scratch, cuts):
    # Product 1 passes 5 units only for as long as the return loaded at the same moment is missing, and for good later.
    rows = [(1, 2, 4), (1, 3, 3), (1, 3, -2), (2, 3, 9), (1, 4, 1), (1, 5, 7), (1, 6, -9)]
    lines = [(i, ts("2024-01-03"), sku, "p", 1.0, qty, ts(f"2024-01-0{loaded}")) for i, (sku, loaded, qty) in enumerate(rows)]
    outside = [(90, ts("2024-01-01 23:00"), 1, "p", 1.0, 50, ts("2024-01-02")), (91, ts("2024-01-09"), 2, "p", 1.0, 50, ts("2024-01-02"))]
    forecasts = spark.createDataFrame([(1, ts("2024-01-01").date(), 5.0), (2, ts("2024-01-01").date(), 9.0), (3, ts("2024-01-01").date(), None)],
                                      "sku_id long, day date, forecast double")
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    lines = outside + lines
    for start, end in zip([0, *cuts], [*cuts, len(lines)]):
        land(spark.createDataFrame(lines[start:end], ORDER_LINES), folder, f"lines-{start}")
        # Each file is read by a run of its own, which goes on from the checkpoint.
        demand.start_surge_stream(spark, folder, lambda: forecasts, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    found = rows_of(demand.alerts_so_far(spark, forecasts, f"{scratch}/out"), "sku_id", "alerted_at", "sold")
    assert found == [(1, ts("2024-01-04"), 6)]
    assert rows_of(demand.raised_alerts(spark, f"{scratch}/out"), "sku_id", "alerted_at", "sold") == found
