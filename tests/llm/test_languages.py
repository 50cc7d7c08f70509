"""Languages by n-gram filters: against plain sets of n-grams, and on texts kept from learning."""

import random
import re

import numpy as np
import pyarrow as pa

from epiledger.llm import languages

ENDINGS = {"aa": ["ing", "th", "er"], "bb": ["cht", "sch", "ung"], "cc": ["eau", "é", "oi"]}


def invented(draw, lang, n):
    """Words made up for the test from a language's syllables."""
    return " ".join("".join(draw.choices(ENDINGS[lang] + ["a", "e", "n"], k=draw.randint(1, 4))) for _ in range(n))


def plain_grams(text):
    padded = " " + re.sub("[^a-z\x80-\U0010ffff]+", " ", (text or "").lower()) + " "
    data = re.sub(" +", " ", padded).encode()
    return [data[i:i + languages.GRAM] for i in range(len(data) - languages.GRAM + 1)]


def test_grams_equal_a_plain_scan():
    texts = ["Ab, cdé  f!! 12 gh", None, "", "x", "...", "É" * 9, "  lead and trail  "]
    grams, first = languages.grams_of(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, first, first[1:]):
        assert [int(g).to_bytes(languages.GRAM, "big") for g in grams[a:b]] == plain_grams(text)


def test_filters_answer_for_seventy_languages_at_once():
    draw = np.random.default_rng(1)
    own = [draw.integers(0, 1 << 40, 3000) for _ in range(70)]
    filters = languages.build_filters([str(i) for i in range(70)], own)
    text = pa.array(["some words to look for here"])
    grams = languages.grams_of(text)[0].astype(np.int64)
    own[3], own[69] = np.append(own[3], grams[:10]), np.append(own[69], grams)
    share = languages.shares(languages.build_filters(filters.languages, own), text)[0]
    assert share[69] == 1 and abs(share[3] - 10 / len(grams)) < 0.01 and np.delete(share, [3, 69]).max() < 0.1


def test_chance_is_taken_off():
    draw = np.random.default_rng(4)
    full = languages.build_filters(["full", "right"], [draw.integers(0, 1 << 40, 600_000), np.arange(3)])
    text = pa.array([" ".join("".join(chr(97 + c) for c in draw.integers(0, 26, 8)) for _ in range(5000))])
    assert full.chance[0] > 0.5 and languages.shares(full, text)[0, 0] < 0.03


def test_texts_kept_from_learning_are_told_apart(spark):
    draw = random.Random(3)
    rows = [(i, invented(draw, lang, 60), lang) for i, lang in enumerate(list(ENDINGS) * 60)]
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 !?", "bb"), (1003, invented(draw, "bb", 30_000), None),
           (None, rows[0][1], None), (5, rows[0][1], None), (1004, "q", None)]
    docs = spark.createDataFrame([(*r, 1.5, "x") for r in rows + odd], "doc_id long, text string, lang string, score double, gram string")
    filters = languages.learn(docs.where("doc_id % 3 <> 1 or doc_id % 2 = 0"))
    found = docs.select("doc_id", "text", languages.language(docs, filters).alias("f")).collect()
    by_text = {r.text: r.f for r in found}
    assert len(found) == len(docs.collect())
    assert all(by_text[text].lang == lang for _, text, lang in rows) and by_text[odd[3][1]].lang == "bb"
    assert all(tuple(by_text[t]) == ("und", 0) for t in (None, "", "12 !?"))
    assert by_text["q"].lang in ENDINGS and all(0 <= r.f.score <= 1 for r in found)
    nothing = languages.learn(docs.limit(0))
    assert {r.f.lang for r in docs.select(languages.language(docs, nothing).alias("f")).collect()} == {"und"}


def test_documents_are_judged_by_text_alone(spark, tmp_path):
    draw = random.Random(6)
    rows = [(i, invented(draw, lang, 50), lang if i < 200 else None) for i, lang in enumerate(list(ENDINGS) * 80)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in languages.document_languages(spark, str(tmp_path)).collect()}
    import zlib
    for (i, _, _), lang in zip(rows, list(ENDINGS) * 80):
        assert (found[i].held_out, found[i].lang_pred) == (zlib.crc32(str(i).encode()) % 3 == 1, lang)
