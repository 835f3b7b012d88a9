"""Order lines and forecasts from CSV files with a header, given by the path of a file or a folder.

Columns are found by the names in each file's header, so files may order them differently and
hold further ones. Fields may be quoted and then hold commas, line breaks and doubled quotes. Text is
kept as it stands; an empty field is NULL. Spark reads all files with the same header in
one scan; beforehand only the first line of each file is looked at.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.functions.columns import forecast_columns
from restock.functions.expressions import nan_to_null
from restock.sources.feed import FIELDS, WHITE_SPACE, parse_timestamp, parse_whole

HEADER_BYTES = 65_536
READERS = 32


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The file at ``path``, or the visible files of the folder; fails if there are none."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(conf)
    if not files.exists(place):
        raise FileNotFoundError(path)
    found = [status.getPath() for status in files.listStatus(place) if status.isFile()]
    names = sorted(file.toString() for file in found if file.getName()[0] not in "._")
    if not names:
        raise FileNotFoundError(f"no files in {path}")
    return names


def _header(spark: SparkSession, file: str) -> tuple[tuple[str, ...], bool] | None:
    """A file's column names, and whether its lines end with a carriage return too; None for an empty file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(place)
    stream = place.getFileSystem(conf).open(place)
    try:
        start = bytes((stream if codec is None else codec.createInputStream(stream)).readNBytes(HEADER_BYTES))
    finally:
        stream.close()
    line = start.split(b"\n", 1)[0].decode("utf-8-sig")
    if not start.strip():
        return None
    return tuple(name.strip() for name in next(csv.reader([line.rstrip("\r")]))), line.endswith("\r")


def read_headed(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The named columns of all data lines as text; fails when a file's header lacks one of them."""
    files = data_files(spark, path)
    with ThreadPoolExecutor(READERS) as readers:
        headers = list(readers.map(lambda file: _header(spark, file), files))
    groups: dict[tuple, list[str]] = defaultdict(list)
    for file, header in zip(files, headers):
        if header is None:
            continue
        if missing := [name for name in columns if name not in header[0]]:
            raise ValueError(f"{file} lacks columns: {missing}")
        groups[header].append(file)
    tables = [_read_alike(spark, names, returns, group, columns) for (names, returns), group in groups.items()]
    nothing = spark.createDataFrame([], ", ".join(f"`{name}` string" for name in columns))
    return reduce(DataFrame.union, tables) if tables else nothing


def _read_alike(spark: SparkSession, names: Iterable[str], returns: bool, files: list[str], columns: Sequence[str]) -> DataFrame:
    """Data lines of files that share a header."""
    names = list(names)
    reader = (spark.read.schema(", ".join(f"c{i} string" for i in range(len(names))))
              .options(header=True, multiLine=True, quote='"', escape='"', encoding="UTF-8",
                       ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))
    if not returns:
        # Without this, line breaks are guessed from the start of a file, quoted ones included.
        reader = reader.option("lineSep", "\n")
    rows = reader.csv(files)
    return rows.select(*[_filled(F.col(f"c{names.index(name)}")).alias(name) for name in columns])


def _filled(text: Column) -> Column:
    return F.when(text != "", text)


def parse_number(text: Column) -> Column:
    """Number text with a decimal point or comma to ``double``; NULL for other text and for NaN."""
    return nan_to_null(F.regexp_replace(F.btrim(text, F.lit(WHITE_SPACE)), ",", ".").try_cast("double"))


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Typed order lines: ``order_id``, ``timestamp`` (day first or ISO), ``sku_id``, ``sku``, ``price`` and ``qty``.

    A field that can't be read as its type is NULL.
    """
    rows = read_headed(spark, path, FIELDS)
    return rows.select(parse_whole(F.col("order_id")).alias("order_id"), parse_timestamp(F.col("timestamp")).alias("timestamp"),
                       parse_whole(F.col("sku_id")).alias("sku_id"), "sku", parse_number(F.col("price")).alias("price"),
                       parse_whole(F.col("qty"), allow_dot_zero=True).alias("qty"))


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Typed forecasts: ``sku_id``, ``day`` (ISO) and the forecast columns. A field that can't be read as its type is NULL."""
    rows = read_headed(spark, path, ["sku_id", "day", *forecast_columns()])
    return rows.select(parse_whole(F.col("sku_id")).alias("sku_id"), F.try_to_date("day", "yyyy-MM-dd").alias("day"),
                       *[parse_number(F.col(name)).alias(name) for name in forecast_columns()])
