"""Near-duplicate classes against a comparison of all pairs, and the dealing of hot keys and buckets."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np

from epiledger.llm import near_texts
from epiledger.llm.joins import join_evenly


def weighted_sets(texts):
    """Each text's runs of five words with their weights, in plain Python."""
    counts = []
    for text in texts:
        words = re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").lower())
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)] or ([tuple(words)] if words else [])
        counts.append(Counter(runs))
    having = Counter(run for c in counts for run in c)
    n, least = len(texts), near_texts.COMMON
    weight = lambda run: math.log1p(n / having[run] if having[run] >= least * n else 1 / least)
    return [{run: times * weight(run) for run, times in c.items()} for c in counts]


def similarity(a, b):
    both = sum(min(w, b[run]) for run, w in a.items() if run in b)
    return both / (sum(a.values()) + sum(b.values()) - both) if both else 0.0


def varied_texts(rng):
    """Made-up texts: a large group of near copies, chains of edits, shared opening lines and unrelated texts."""
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    opening, crowd = prose(12), prose(400)
    texts = [opening + prose(80) for _ in range(60)]
    for _ in range(150):
        copy = list(crowd)
        copy[rng.randrange(400)] = "edited"
        texts.append(copy)
    for _ in range(20):
        step = prose(120)
        for _ in range(4):
            texts.append(step)
            at = rng.randrange(110)
            step = step[:at] + prose(rng.randrange(1, 5)) + step[at + 2:]
    rng.shuffle(texts)
    return [" ".join(t) for t in texts] + [None, "", "...", "one two", "one two"]


def classes(sets, least):
    """Smallest member of each text's class when all pairs with at least ``least`` similarity are linked."""
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if group[a] != group[b] and similarity(sets[a], sets[b]) >= least:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def test_classes_equal_those_of_all_pairs(spark):
    texts = varied_texts(random.Random(5))
    sets = weighted_sets(texts)
    # A pair just above the threshold may share no band; classes that hang on such pairs are left out.
    exact, certain = classes(sets, near_texts.SIMILARITY), classes(sets, near_texts.SIMILARITY + 0.04)
    sure = [i for i, g in enumerate(exact) if all(certain[j] == g for j, other in enumerate(exact) if other == g)]
    assert len(sure) > 0.9 * len(texts)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in near_texts.near_duplicates(rows).collect()}
    assert [found[i].component_id for i in sure] == [exact[i] for i in sure]
    assert all(found[i].kept == (exact[i] == i) for i in sure)


def test_common_shingles_are_counted_exactly(spark):
    texts = varied_texts(random.Random(6))
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    having = Counter(run for s in weighted_sets(texts) for run in s)
    expected = sorted(math.log1p(len(texts) / n) for n in having.values() if n >= near_texts.COMMON * len(texts))
    assert np.allclose(sorted(near_texts.common_shingles(rows).weights), expected)


def test_block_pairs_join_components_only(spark):
    # One bucket: 90 rows of component 0, 30 of component 1, 5 single ones; another of two rows.
    component = [0] * 90 + [1] * 30 + list(range(200, 205))
    rows = [(7, i, c) for i, c in enumerate(component)] + [(8, 500, 500), (8, 501, 501)]
    dealt = near_texts.block_pairs(spark.createDataFrame(rows, "band long, doc_id long, component long"), size=10).collect()
    met, copies = Counter(), Counter((r.band, r.doc_id) for r in dealt)
    for _, group in itertools.groupby(sorted(dealt, key=lambda r: (r.part, str(r.i), str(r.j))), lambda r: (r.part, r.i, r.j)):
        for a, b in itertools.combinations(sorted(group, key=lambda r: r.doc_id), 2):
            if a.band == b.band and a.component != b.component and (a.i == a.j or a.left != b.left):
                met[a.band, a.doc_id, b.doc_id] += 1
    across = {(b, i, j) for (b, i, c), (d, j, e) in itertools.combinations(rows, 2) if b == d and c != e}
    assert set(met) == across and set(met.values()) == {1}
    # A row of the largest component meets three blocks of the other large one and the shared block.
    assert {copies[7, i] for i in range(90)} == {4}


def test_joins_split_frequent_keys_and_lose_nothing(spark):
    keys = [1] * 3000 + [None] * 5 + list(range(2, 40))
    rows = spark.createDataFrame(list(enumerate(keys)), "row long, key long")
    values = spark.createDataFrame([(k, f"v{k}") for k in range(30)], "key long, value string")
    expected = sorted((i, f"v{k}") for i, k in enumerate(keys) if k is not None and k < 30)
    for counts in (None, rows.groupBy("key").count().withColumnRenamed("count", "n")):
        joined = join_evenly(rows, values, "key", by="row", counts=counts)
        assert joined.columns == ["key", "row", "value"]
        assert sorted((r.row, r.value) for r in joined.collect()) == expected
    assert join_evenly(rows.limit(0), values, "key", by="row").count() == 0
