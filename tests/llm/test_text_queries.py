"""What the text queries return, column by column, against plain versions over a small folder."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from epiledger.llm import contamination, pieces, privacy, quality, repeated_passages, token_files

draw = random.Random(21)
VOCABULARY = ["".join(draw.choices("abcdeiou", k=draw.randint(2, 7))) for _ in range(2000)]
prose = lambda n: " ".join(draw.choices(VOCABULARY, k=n))
digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
ITEMS = [("b", prose(12)), ("a", "Two words"), ("c", None)]
PASSAGE = prose(60)
#: Texts and personal data made up for the test.
TEXTS = [None, "", "  ", prose(40), f"{prose(5)} {ITEMS[0][1].upper()} two, WORDS {prose(4)}", f"{prose(9)} {PASSAGE}",
         f"{PASSAGE}\n{prose(9)}", "write to a.b@example.org or 10.0.0.1, card 4111 1111 1111 1111, call +1 (200) 555-0199",
         "été 日本語 🙂 " * 30, prose(3000)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("texts"))
    rows = [(3 * i, t, 1, "x") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, n_words int, spans string").repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(3 * i, i % 2) for i in range(len(TEXTS))], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    return root


def rows_of(frame):
    return {r[0]: tuple(r)[1:] for r in frame.collect()}


def each():
    return [(3 * i, t or "") for i, t in enumerate(TEXTS)]


def test_pieces(spark, folder):
    library = pieces.vocabulary(pieces.model_file()).library
    expected = {i: library.encode(t) for i, t in each()}
    assert rows_of(pieces.document_pieces(spark, folder)) == {
        i: (len(x), digest(",".join(map(str, x))), digest(library.decode(x))) for i, x in expected.items()}


def test_tokens(spark, folder):
    from tokenizers import Tokenizer
    library, start, expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0, {}
    for i, t in each():
        ids = library.encode(t, add_special_tokens=False).ids + [token_files.END]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert rows_of(token_files.document_tokens(spark, folder)) == expected


def test_quality(spark, folder):
    found = rows_of(quality.document_quality(spark, folder))
    assert {i: r[0] for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i, _ in each()}
    assert all(0 <= score <= 1 and predicted == int(score >= quality.THRESHOLD) for _, score, predicted in found.values())


def test_personal_data(spark, folder):
    found, own = rows_of(privacy.document_privacy(spark, folder)), TEXTS[7]
    parts = [("email", "a.b@example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (200) 555-0199")]
    spans = ",".join(f"{kind}:{own.index(x)}:{own.index(x) + len(x)}" for kind, x in parts)
    assert found[21] == (1, 1, 1, 1, digest(spans), spans)
    assert all(r == (0, 0, 0, 0, digest(""), "") for i, r in found.items() if i != 21) and len(found) == len(TEXTS)


def test_benchmark_passages(spark, folder):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    expected = {}
    for i, t in each():
        own, hit, items = words(t), set(), set()
        for item, text in ITEMS:
            parts = words(text)
            size = min(10, len(parts))
            for window in (parts[k:k + size] for k in range(len(parts) - size + 1) if size):
                for at in range(len(own) - size + 1):
                    if own[at:at + size] == window:
                        hit.update(range(at, at + size))
                        items.add(item)
        expected[i] = (len(own), len(hit), len(items), digest(",".join(sorted(items))), bool(hit))
    assert expected[12][1:3] == (14, 2)
    assert rows_of(contamination.document_contamination(spark, folder)) == expected


def test_repeated_passages(spark, folder):
    first, expected = {}, {}
    for i, t in each():
        own, gone = re.findall(r"[^\x20\x09-\x0D]+", t), set()
        for at in range(len(own) - 49):
            if first.setdefault(tuple(own[at:at + 50]), i) < i:
                gone.update(range(at, at + 50))
        expected[i] = (len(own), len(gone), digest(" ".join(w for n, w in enumerate(own) if n not in gone)))
    assert expected[18][1] == 60
    assert rows_of(repeated_passages.deduplicated_documents(spark, folder)) == expected
