"""The corpus pipeline and the operations over stored tables, on small tables with odd rows and on empty ones."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tally.llm import queries
from tally.llm.spread import join_spread
from tally.llm.vocabularies import tokenizer_file

# Texts and the credential are made up for the test.
MORNING = ("Early in the morning a fisherman pushed his small boat across wet sand towards calm water. Gulls circled above, hoping for scraps, "
           "while two children collected shells beside an old stone wall. Nobody spoke much. Later, clouds gathered over distant hills and wind "
           "began to lift dust from empty roads, so every family went home, closed wooden shutters, lit their lamps and waited for heavy rain.")
MARKET = ("On market days farmers bring apples, cheese and honey to our square before sunrise. Buyers argue about prices, dogs sleep under tables, and "
          "somebody always plays an accordion near the fountain. By noon most baskets are empty, carts roll back along dusty lanes, and only pigeons "
          "remain to search between cobblestones for crumbs. My router uses password=hunter22x since last winter, which nobody should ever read.")
TABLES = {
    "documents": ("doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT", [
        (1, MORNING, "en", "a", len(MORNING)), (2, MORNING, None, None, None), (3, None, None, None, None), (4, "", "en", "a", 0),
        (5, "too short", "en", "b", 9), (6, MARKET, "en", "b", len(MARKET)), (7, "buy now " * 200, "en", "b", 1600)]),
    "pages": ("page_id BIGINT, url STRING, html STRING", [
        (1, "https://A.example.com/en/1", "x" * 1200), (2, None, "x" * 1200), (3, "http://b.example.net/es/2?q", None), (4, "odd", "")]),
    "embeddings": ("vec_id BIGINT, embedding ARRAY<FLOAT>, label INT", [
        (1, [1.0, 0.0], 0), (2, [2.0, 0.1], 1), (3, None, 0), (4, [0.0, 0.0], 0), (5, [0.0, 1.0], 0)]),
}


@pytest.fixture(params=["rows", "empty"])
def stored(request, spark, scratch):
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows if request.param == "rows" else [], schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch, request.param == "rows"


def test_pipeline_keeps_one_good_copy_without_its_secret(spark, stored):
    folder, filled = stored
    pieces = corpus_pipeline.run(spark, folder).orderBy("doc_id", "start").collect()
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    ids = {}
    for r in pieces:
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    want = {2: MORNING, 6: MARKET.replace("password=hunter22x", "[secret]")} if filled else {}
    assert ids == {i: library.encode(text, add_special_tokens=False).ids + [1] for i, text in want.items()}


def test_every_operation_takes_odd_and_empty_tables(spark, stored):
    folder, filled = stored
    by_table = {"doc_id": (queries.packed_sequences, queries.text_quality, queries.near_duplicate_groups, queries.secret_spans, queries.exact_duplicate_groups,
                           queries.encoded_and_decoded, queries.document_languages),
                "page_id": (queries.archived_pages, queries.judged_urls), "vec_id": (queries.near_duplicate_embeddings,)}
    for (_, rows), (key, operations) in zip(TABLES.values(), by_table.items()):
        for operation in operations:
            found = operation(spark, folder).collect()
            assert {r[key] for r in found} == ({r[0] for r in rows} if filled else set()), operation.__name__
    assert queries.license_notices(spark, folder).count() == 0


def test_spread_join_equals_a_plain_one(spark):
    rows = spark.range(3000).selectExpr("id", "if(id < 1500, 0, id % 700) AS k", "id AS n")
    groups = rows.groupBy("k").count().where("count > 1 and k <> 5").withColumnRenamed("count", "size")
    for how in ("inner", "left"):
        plain = rows.join(groups, "k", how).select("id", "k", "n", "size")
        spread = join_spread(rows, groups, ["k"], "size", by="id", how=how).select("id", "k", "n", "size")
        assert sorted(map(tuple, spread.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
        if how == "inner":
            assert spread.where("k = 0").selectExpr("spark_partition_id() AS p").distinct().count() > 1
    assert join_spread(rows, groups.where("false"), ["k"], "size", by="id").count() == 0
