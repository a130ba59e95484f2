import pytest

DOCUMENTS = "doc_id long, text string, source string, row_key string, extra int"


@pytest.fixture()
def documents(spark):
    """Makes a documents table from (doc_id, text) or (doc_id, text, source), with columns of clashing names."""

    def make(*rows):
        return spark.createDataFrame([(*r, *["s"] * (3 - len(r)), "own", 7) for r in rows], DOCUMENTS)

    return make
