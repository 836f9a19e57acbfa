"""CSV exports come back character for character, however they are split."""

import csv
import random

import pytest

from revpulse.sources.exports import load_export, read_export

SCHEMA = "id long, title string, body string"


def test_text_survives_any_split(spark, tmp_path):
    rng = random.Random(2)
    pieces = ["a", " ", ",", '"', '""', "\n", "\r", "\r\n", "\\", "é", "nan", "N/A", "\\n", "x" * 30, '",\n"']
    rows = [(i, *("".join(rng.choices(pieces, k=rng.choice([0, 1, 4, 60]))) for _ in range(2))) for i in range(1500)]
    rows += [(None, "\n" * 3000, '"' * 3001), (7, " ", "repeated"), (7, " ", "repeated")]
    path = tmp_path / "in"
    path.mkdir()
    for name, some, end in (("a.csv", rows[:1000], "\n"), ("b.csv", rows[1000:], "\r\n"), ("c.csv", [], "\n")):
        with open(path / name, "w", newline="", encoding="ISO-8859-1") as f:
            out = csv.writer(f, lineterminator=end)
            out.writerow(["id", "title", "body"])
            out.writerows(some)
    want = sorted(((i, a or None, b or None) for i, a, b in rows), key=str)
    schema = spark.createDataFrame([], SCHEMA).schema
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3k")
    try:
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 10
        for size in (100, 1 << 20):
            assert sorted(map(tuple, read_export(spark, str(path), schema, chunk_bytes=size).collect()), key=str) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    loaded = load_export(spark, str(path), schema, str(tmp_path / "table"))
    assert loaded.schema == schema and loaded.count() == len(rows)


def test_damaged_records_are_not_passed_over(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id,title,body\n1,a,b\nx,a,b\n")
    with pytest.raises(Exception, match="conversion error"):
        read_export(spark, str(tmp_path / "t.csv"), spark.createDataFrame([], SCHEMA).schema).collect()
