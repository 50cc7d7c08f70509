"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np

from epiledger.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def plain_ranking(docs, items, best=10):
    """[(item_id, rank, doc_id, score)] by the formula alone."""
    terms = lambda text: TERM.findall((text or "").translate(FOLD))
    held = [(doc, Counter(terms(text))) for doc, text in docs]
    held = [(doc, c) for doc, c in held if c]
    words, df = sum(sum(c.values()) for _, c in held), Counter(t for _, c in held for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))
    out = []
    for item, text in items:
        scored = []
        for doc, c in held:
            m = 10 + 90 * c.total() * len(held) // words
            score = sum(weight(t) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score:
                scored.append((-score, doc is None, doc))
        out += [(item, i, doc, -score) for i, (score, _, doc) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out, key=repr)


def test_ranking_equals_scoring_everything(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeé12", k=draw.randint(1, 5))) for _ in range(400)]
    text = lambda n: " ".join(w.upper() if draw.random() < 0.1 else w for w in draw.choices(words, weights=range(1, 401), k=n))
    texts = [text(draw.choice([1, 5, 30, 30, 200])) for _ in range(300)] + [None, "", "?!"] + ["same words " + words[0]] * 40
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, words[1] + " " + words[2]), (7, texts[7])]
    draw.shuffle(docs)
    items = [(str(i), text(12)) for i in range(20)] + [("x", None), (None, words[0]), ("3", words[5]), ("none", "zzzzz"), ("same", "same")]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, m int, terms string").repartition(3)
    queries = spark.createDataFrame([(*i, 2) for i in items], "item_id string, text string, score int")
    expected = plain_ranking(docs, items)
    for block, best in ((1 << 20, 10), (150, 10), (1 << 20, 3)):
        found = ranked_search.ranked_documents(frame, queries, best, block).collect()
        assert sorted(map(tuple, found), key=repr) == [r for r in expected if r[1] <= best]
    assert ranked_search.ranked_documents(frame.limit(0), queries).count() == 0
    assert ranked_search.ranked_documents(frame, queries.limit(0)).count() == 0


def test_strata_that_cannot_reach_the_best_are_passed_over():
    import pyarrow as pa
    queries = ranked_search.make_queries([("a", "one")])
    stratum = lambda m, docs: {"m": m, "docs": docs, "terms": [0], "counts": [1], "ends": [len(docs)], "places": list(range(len(docs)))}
    strata = pa.RecordBatch.from_pylist([stratum(1000, [5, 6]), stratum(10, [7, 8]), stratum(10, [1])])
    found, added = ranked_search.Best(1, 2), []
    add = found.add
    found.add = lambda *rows: (added.append(rows[2].tolist()), add(*rows))
    ranked_search.visit(strata, queries, np.array([100]), found)
    assert added == [[7, 8], [1]] and found.top[:, 2].tolist() == [1, 7]
