"""Passages that repeat, in tables whose ids repeat or are missing."""

from epiledger.llm.repeated_passages import without_repeats


def test_rows_of_one_id_lose_only_what_they_repeat(spark):
    words = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, words("a")), (2, words("a")), (2, words("b")), (3, words("c")), (3, words("c")), (None, words("a")),
            (-5, words("d")), (9, words("d") + " end"), (9, None), (1 << 62, words("b"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept) for r in without_repeats(docs).collect())
    assert found == sorted([
        (0, 60, 0, words("a")), (1, 60, 0, words("a")), (2, 60, 60, ""), (2, 60, 0, words("b")),
        (3, 60, 0, words("c")), (3, 60, 60, ""), (-5, 60, 0, words("d")), (9, 61, 60, "end"), (9, 0, 0, ""),
        (1 << 62, 60, 60, "")])
