"""The text pipeline as a whole, and its stages on empty tables and on columns named like their own."""

import random

import pytest

import corpus_pipeline

draw = random.Random(11)
VOCABULARY = ["".join(draw.choices("abcdeiou", k=draw.randint(2, 7))) for _ in range(3000)]
NAMES = ["_score", "score", "_row", "_digest", "digest", "_spans", "_others", "component", "bands", "id", "m"]
KIND = "doc_id long, text string, n_chars long, " + ", ".join(f"{n} string" for n in NAMES)


def prose(n):
    return " ".join(draw.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good and bad texts made up for the test, with copies, benchmark passages and an address among the good ones."""
    root = str(tmp_path_factory.mktemp("corpus"))
    passage = prose(20)
    good = [prose(90) for _ in range(150)]
    good[10] = good[4]
    good[11] = good[5] + " end"
    good[12] += " " + passage
    good[13] += " write to someone@example.org"
    texts = good + ["!! ".join(draw.choices(VOCABULARY, k=90)).upper() for _ in range(50)]
    rows = [(i, t, len(t), *[f"{n}{i}" for n in NAMES]) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, KIND).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 150)) for i in range(200)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_the_whole_pipeline(spark, folder):
    before = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    after = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(after) == set(range(150)) - {10, 11, 12}
    for i, row in after.items():
        text = before[i]["text"].replace("someone@example.org", "[email]")
        assert (row["text"], row["n_chars"]) == (text, len(text)) and len(row["piece_ids"]) > 0
        assert [row[n] for n in NAMES] == [before[i][n] for n in NAMES]


def test_stages_take_empty_tables(spark, folder):
    docs = spark.createDataFrame([], KIND)
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, folder)
        assert found.count() == 0 and found.columns[:len(docs.columns)] == docs.columns, name
