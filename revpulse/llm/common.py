"""Small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.sources.storage import run_dir, write_and_reload

FILE_ROWS_BITS = 33  # a file has fewer than 2**33 rows
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from every column of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def with_row(docs: DataFrame, name: str = "row") -> DataFrame:
    """Add ``name``, a key for each row's place in a stored table, in place of a column of that name.

    The key is made of the number of the row's file, in order of their names, and
    its place in that file. So it is the same each time the same files are read,
    however Spark splits them, and tells apart rows that repeat a ``doc_id``.
    ``docs`` must come straight from Parquet files.
    """
    path, number = unused(docs, "file"), unused(docs, "file_number")
    names = sorted(docs.inputFiles())
    # From an Arrow table, Spark knows its size and so whether to broadcast it.
    files = docs.sparkSession.createDataFrame(pa.table({
        path: pa.array(names, pa.string()), number: pa.array(range(len(names)), pa.int64())}))
    placed = docs.withColumns({name: docs.metadataColumn("_metadata")["row_index"], path: F.input_file_name()})
    known = F.coalesce(number, F.raise_error(F.concat(F.lit("not among the table's files: "), path)).cast("long"))
    return placed.join(files, path, "left").withColumn(
        name, F.shiftleft(known, FILE_ROWS_BITS) + F.col(name)).drop(path, number)


def rows_kept(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key, as ``with_row`` gives it, is in the column ``row`` of ``rows``; once for each time."""
    key = unused(docs, "row_key")
    return with_row(docs, key).join(rows.select(F.col("row").alias(key)), key).select(*map(quoted, docs.columns))


def quoted(name: str) -> Column:
    """The column of that exact name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and return the stored table.

    This cuts lineage durably, and a join to a stored table can be split by
    adaptive execution where one key is hot.
    """
    return write_and_reload(df, run_dir(df.sparkSession, job))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays. Null gives an empty string."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words(text: Column) -> Column:
    """The words of a text: runs without space, tab, line feed, vertical tab, form feed or carriage return."""
    text = F.coalesce(text, F.lit(""))
    for space in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")
