"""CSV files by path: columns by name, quoted fields, several files, and what must fail."""

from __future__ import annotations

import datetime as dt
import gzip
from pathlib import Path

import pytest

from restock.functions.columns import forecast_columns
from restock.plans import loading
from restock.sources import csv_files

AT = dt.datetime(2024, 3, 5, 14, 5, 9)


def write(folder, name, text):
    path = Path(folder, name)
    path.write_bytes(gzip.compress(text.encode()) if name.endswith("gz") else text.encode())
    return str(path)


def test_fields_of_one_file(spark, scratch):
    names = [' Café "Plate", large ', "two\nlines\r\nand\ttabs", "a\r", "x  y", "order_id", "Cafe\u0301", "\u2028"]
    quoted = ['"' + name.replace('"', '""') + '"' for name in names]
    lines = [f"{i},05.03.2024 14:05:09,7,{name},1.5E7,3" for i, name in enumerate(quoted)]
    path = write(scratch, "orders.csv", "\n".join(["order_id,timestamp,sku_id,sku,price,qty", *lines, ",,,,,", "x,31.02.2024,1.5,,NaN,2.0"]))
    found = csv_files.read_order_lines(spark, path).collect()
    assert [tuple(row) for row in found[:-2]] == [(i, AT, 7, name, 1.5e7, 3) for i, name in enumerate(names)]
    assert [tuple(row) for row in found[-2:]] == [(None,) * 6, (None, None, None, None, None, 2)]


def test_a_folder_of_files_that_order_their_columns_differently(spark, scratch):
    write(scratch, "a.csv", "\ufefforder_id,timestamp,sku_id,sku,price,qty\n1,05.03.2024 14:05:09,7,one,\"2,5\",3\n")
    write(scratch, "b.csv", "qty,more,sku,price,sku_id,order_id,timestamp\r\n3,x,two,2.5,7,2,2024-03-05 14:05:09\r\n")
    write(scratch, "c.csv.gz", "order_id,timestamp,sku_id,sku,price,qty\n3,05/03/2024 14:05:09,7,three,2.5,3\n")
    write(scratch, "only-a-header.csv", "order_id,timestamp,sku_id,sku,price,qty\n")
    write(scratch, "empty.csv", "")
    write(scratch, "_SUCCESS", "")
    found = csv_files.read_order_lines(spark, scratch).orderBy("order_id").collect()
    assert [tuple(row) for row in found] == [(i, AT, 7, name, 2.5, 3) for i, name in enumerate(["one", "two", "three"], 1)]


def test_what_cannot_be_read_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        csv_files.read_order_lines(spark, f"{scratch}/none.csv")
    with pytest.raises(FileNotFoundError):
        csv_files.read_order_lines(spark, scratch)
    write(scratch, "a.csv", "order_id,timestamp,sku_id,sku,price,qty\n")
    write(scratch, "b.csv", "order_id,time,sku_id,sku,price,qty\n")
    with pytest.raises(ValueError, match="b.csv lacks columns: .'timestamp'"):
        csv_files.read_order_lines(spark, scratch)


def test_forecasts_by_path_become_the_current_table(spark, scratch):
    columns = forecast_columns()
    path = write(scratch, "f.csv", ",".join(["day", *reversed(columns), "sku_id"]) + "\n2024-12-01," + "1.5," * 8 + "nan,7\n")
    loaded = loading.load_forecast_csv(spark, path, f"{scratch}/table")
    assert [tuple(row) for row in loaded.collect()] == [(7, dt.date(2024, 12, 1), None, *[1.5] * 8)]
    bad = write(scratch, "bad.csv", "day,sku_id\n2024-12-01,7\n")
    with pytest.raises(ValueError, match="lacks columns"):
        loading.load_forecast_csv(spark, bad, f"{scratch}/table")
    assert loading.current_forecasts(spark, f"{scratch}/table").count() == 1
