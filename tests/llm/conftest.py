import pytest

SCHEMA = "doc_id long, text string, lang string, source string, row string, kept string"


@pytest.fixture(scope="session")
def documents(spark, tmp_path_factory):
    """Stores rows of (doc_id, text) or more as a table with extra columns that share names with results."""
    def make(rows):
        path = str(tmp_path_factory.mktemp("docs") / "t")
        full = [(*r, *("en", "s", "x", "y")[len(r) - 2:]) for r in rows]
        spark.createDataFrame(full, SCHEMA).coalesce(2).write.parquet(path)
        return spark.read.parquet(path)
    return make
