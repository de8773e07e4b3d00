import pytest

SCHEMA = "doc_id bigint, text string, id string, _text string, digest int, words array<string>"


@pytest.fixture()
def frame(spark):
    """Documents from (id, text) pairs, with further columns whose names operators might use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x", None, 3, ["y"]) for i, t in rows], SCHEMA)

    return make
