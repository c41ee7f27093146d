"""Header CSV files: writing with a byte-order mark and reading back as text."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from csv import reader
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Writer options: fields quoted when they hold a delimiter, quote or line
# break (quoting every field would put the header's byte-order mark inside a
# quote), values never trimmed, null as an empty unquoted field and the empty
# string as "" so the two stay apart.
WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "lineSep": "\n",
}

# A quoted empty field reads as this marker, then becomes the empty string;
# an unquoted empty field reads as null.
EMPTY_MARK = "\u0001"

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as header CSV files in ``path``; returns the rows written.

    Every part file starts with a UTF-8 byte-order mark: the mark is written
    as the first character of the header line.
    """
    cols = df.columns
    marked = df.toDF(BOM + cols[0], *cols[1:]) if cols else df
    obs = Observation(f"csv_rows_{abs(hash(path))}")
    marked.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return int(obs.get["rows"])


def _clean_header(name: str) -> str:
    return name.lstrip(BOM).strip()


def _unmark_empty(df: DataFrame) -> DataFrame:
    strings = [c for c, t in df.dtypes if t == "string"]
    return df.withColumns({c: F.when(F.col(c) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(c))
                           for c in strings})


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV files with every column as text and header names trimmed."""
    df = spark.read.options(**READ_OPTIONS).option("inferSchema", "false").csv(path)
    return _unmark_empty(df.toDF(*[_clean_header(c) for c in df.columns]))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read header CSV files with declared column types (``schema`` as DDL)."""
    df = spark.read.options(**READ_OPTIONS).schema(schema).option("enforceSchema", "true").csv(path)
    return _unmark_empty(df)


def row_text_fingerprint(df: DataFrame) -> F.Column:
    """One text per row holding every value as text, nulls marked apart from empty strings."""
    parts = [F.when(F.col(c).isNull(), F.lit("\u0000N")).otherwise(F.concat(F.lit("\u0000V"), F.col(c).cast("string")))
             for c in df.columns]
    return F.sha2(F.concat(*parts), 256) if parts else F.lit("")


def text_mismatches(original: DataFrame, read_back: DataFrame) -> DataFrame:
    """Rows of ``original`` whose text is missing from ``read_back`` (multiset difference)."""
    cols = original.columns
    a = original.select(row_text_fingerprint(original.select(*cols)).alias("fp")).groupBy("fp").agg(
        F.count(F.lit(1)).alias("n_orig"))
    b = read_back.select(*cols)
    b = b.select(row_text_fingerprint(b).alias("fp")).groupBy("fp").agg(F.count(F.lit(1)).alias("n_read"))
    joined = a.join(b, "fp", "full_outer")
    return joined.agg(F.sum(F.greatest(F.coalesce("n_orig", F.lit(0)) - F.coalesce("n_read", F.lit(0)),
                                       F.lit(0))).cast("bigint").alias("mismatches"))



# --- deliveries whose columns change from file to file --------------------------------------


def _first_line(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def file_headers(spark: SparkSession, path: str) -> dict[str, tuple[str, ...]]:
    """The trimmed column names of every CSV file under ``path``, by file.

    Only names and first lines reach the driver, never rows.
    """
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
              .load(path).where("length > 0").select("path"))
    files = [unquote(r["path"]) for r in listed.collect()]
    with ThreadPoolExecutor(max_workers=16) as pool:
        lines = pool.map(lambda file: _first_line(spark, file), files)
    return {file: tuple(_clean_header(name) for name in next(reader([line]), [])) for file, line in zip(files, lines)}


def read_changing_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Read CSV files that differ in their columns as one table of text.

    Columns are matched by trimmed header name; of a name that a file has twice
    the first counts.  A column that a file lacks is null, one that is not
    asked for is left out, and empty text is null.  Files that share a header
    are read together.  Each file is read by one task, as its values may hold
    line breaks.

    Also returns, per file, its ``missing`` and ``unknown`` columns.
    """
    headers = file_headers(spark, path)
    parts = []
    for header in sorted(set(headers.values())):
        files = [f for f, h in headers.items() if h == header]
        places = ", ".join(f"_c{i} string" for i in range(len(header)))
        raw = spark.read.options(**READ_OPTIONS).schema(places).option("enforceSchema", "true").csv(files)
        values = {c: F.col(f"_c{header.index(c)}") if c in header else F.lit(None).cast("string") for c in columns}
        parts.append(raw.select(*(F.when(v != EMPTY_MARK, v).alias(c) for c, v in values.items())))
    rows = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
    report = [(f, [c for c in columns if c not in h], [c for c in h if c not in columns]) for f, h in sorted(headers.items())]
    return rows, spark.createDataFrame(report, "file string, missing array<string>, unknown array<string>")
