"""Loading CSV exports whose quoted text may hold anything, line breaks included.

A quoted field can run over many lines, so a task that starts in the middle of a file
can't tell whether it is inside one. That depends on all quotes before it: after an odd
number of them, a field is open. So the file is read in chunks of whole lines, in
parallel, and each chunk's quotes are counted. The counts, a row for each chunk, are
then carried forward. Every chunk learns how it begins, hands the end of a record that
another chunk began over to that chunk, and is parsed on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.csv as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from revpulse.sources.storage import run_dir, write_and_reload

CHUNK_BYTES = 4 << 20


def line_chunks(lines: DataFrame, size: int) -> DataFrame:
    """``file, at, odd, reach, text``: runs of whole lines of about ``size`` bytes, keyed by file and place.

    ``odd`` is 1 if a chunk has an odd number of quotes, else 0. ``reach`` is where its
    first line with an odd number of quotes so far ends: if a field is open when the
    chunk begins, its record ends there. Null if there is no such line.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, place, parts, filled, odd, reach = None, 0, [], 0, 0, None

        def chunk() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "file": [split[0]], "at": pa.array([split[1] + place], pa.int64()), "odd": pa.array([odd], pa.int32()),
                "reach": pa.array([reach], pa.int32()), "text": pa.array([b"".join(parts)], pa.binary())})

        for batch in batches:
            for file, start, line in zip(*(c.to_pylist() for c in batch.columns)):
                if parts and (filled >= size or (file, start) != split):
                    yield chunk()
                    place, parts, filled, odd, reach = place + filled, [], 0, 0, None
                if (file, start) != split:
                    split, place = (file, start), 0
                parts.append(line + b"\n")
                filled += len(line) + 1
                odd = (odd + line.count(b'"')) % 2
                if odd and reach is None:
                    reach = filled
        if parts:
            yield chunk()

    return lines.mapInArrow(gather, "file string, at long, odd int, reach int, text binary")


def whole_records(chunks: DataFrame) -> DataFrame:
    """``first, text``: chunks cut so that each holds whole records; ``first`` marks the first of its file."""
    order = Window.partitionBy("file").orderBy("at")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    opened = F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2 == 1
    size = F.octet_length("text")
    # Only these few numbers of each chunk are sorted, not its text.
    cuts = chunks.select("file", "at", "odd", "reach", size.alias("size")).withColumn(
        "first", F.row_number().over(order) == 1).withColumn(
        "given", F.when(opened, F.coalesce("reach", "size")).otherwise(F.lit(0))).withColumn(
        "owner", F.last(F.when(F.col("given") < F.col("size"), F.col("at")), ignorenulls=True).over(earlier)).select(
        "file", "at", "first", "given", "owner")
    cut = chunks.join(cuts, ["file", "at"])
    ends = cut.where("given > 0").groupBy("file", F.col("owner").alias("at")).agg(F.sort_array(F.collect_list(F.struct(
        F.col("at").alias("from"), F.substring(F.col("text"), F.lit(1), F.col("given")).alias("end")))).alias("ends"))
    rest = F.aggregate(F.coalesce("ends.end", F.array()), F.lit(b""), lambda text, end: F.concat(text, end))
    own = F.substring(F.col("text"), F.col("given") + 1, size)
    return cut.where(F.col("given") < size).join(ends, ["file", "at"], "left").select("first", F.concat(own, rest).alias("text"))


def read_export(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "ISO-8859-1",
                chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The rows of headered CSV files under ``path``, with text character for character as the files have it.

    Fields with commas, quotes or line breaks are quoted, and quotes inside them
    doubled. CR, LF, backslashes and outer white space stay. An empty field is null.
    Lines end in LF or CR LF; columns come in the order of ``schema``. A record with
    another number of fields, or text where a number should be, raises an error.
    A file with a header only gives no rows. A record has to fit in a task's memory.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.col("value").cast("binary"))
    chunks = write_and_reload(line_chunks(lines, chunk_bytes), run_dir(spark, "export_chunks"))
    kinds = to_arrow_schema(schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = text.decode(encoding).encode()
                table = pc.read_csv(
                    pa.BufferReader(text),
                    pc.ReadOptions(column_names=kinds.names, skip_rows_after_names=int(first), block_size=len(text) + 1),
                    pc.ParseOptions(newlines_in_values=True),
                    pc.ConvertOptions(column_types=kinds, null_values=[""], strings_can_be_null=True, check_utf8=False))
                yield from table.to_batches()

    return whole_records(chunks).mapInArrow(parse, schema)


def load_export(spark: SparkSession, path: str, schema: T.StructType, target: str, **options) -> DataFrame:
    """Read CSV exports, store them as a Parquet table at ``target`` and return that table."""
    return write_and_reload(read_export(spark, path, schema, **options), target)
