"""Each stage of the corpus pipeline, and all of them together, on small made-up tables."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline
from tests.llm.conftest import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _x int, label string"


def table(spark, texts: dict, schema: str = SCHEMA):
    """Documents with two columns more than usual; the ids are those of ``texts``."""
    return spark.createDataFrame([(i, t, None if i % 5 == 4 else "xx", None, len(t or ""), i, "a") for i, t in texts.items()], schema).repartition(2)


def ids(df) -> list[int]:
    return sorted(r["doc_id"] for r in df.collect())


@pytest.fixture(scope="module")
def texts():
    return {i: prose(60 + i, 700 + i) for i in range(12)} | {20: None, 21: "", 22: " \n", 23: "123 456", 24: "Ж" * 3 + " и ещё немного слов на другом языке"}


def test_languages(spark, texts):
    docs = table(spark, texts)
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert ids(kept) == list(range(12)) and kept.columns == docs.columns
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert ids(pipeline.keep_known_languages(spark, unlabelled, "")) == [*range(12), 24]


def test_one_of_each_group(spark, texts):
    words = texts[3].split(" ")
    docs = table(spark, texts | {30: texts[3], 31: " ".join(words[:-2]), 32: texts[5].encode().upper().decode()})
    kept = pipeline.keep_one_of_each_group(spark, docs, "")
    assert ids(kept) == sorted(texts) and kept.columns == docs.columns


def test_contaminated_documents(spark, texts, tmp_path):
    spark.createDataFrame([(1, texts[2][:200]), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = pipeline.drop_contaminated(spark, table(spark, texts), str(tmp_path))
    assert ids(kept) == sorted(set(texts) - {2})


def test_whole_run(spark, texts, tmp_path):
    passage = prose(70, 5)
    docs = table(spark, texts | {30: texts[3], 33: prose(90, 41) + passage, 34: prose(80, 42) + passage})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, texts[2][:200])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {*range(12), 33, 34} - {2}
    assert all(r["length"] > 0 for r in packed)


def test_no_documents(spark, tmp_path):
    table(spark, {1: "x"}).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
