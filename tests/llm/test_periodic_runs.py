"""Periodic runs against a plain scan of every period."""

import hashlib
import random

import numpy as np

from epiledger.llm import periodic_runs


def plain_runs(words, least=12, repeats=2):
    """(start, length, period) of every run, by walking the text once per period."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(least, repeats * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def test_runs_equal_a_plain_scan():
    draw = random.Random(1)
    for least, repeats in [(12, 2)] * 150 + [(5, 2), (9, 3), (2, 2)] * 20:
        texts = []
        for _ in range(draw.randint(0, 5)):
            n, kinds = draw.choice([0, 1, 5, 12, 40, 150, 400]), draw.choice([1, 2, 3, 50])
            text = [draw.randrange(kinds) for _ in range(n)]
            if n and draw.random() < 0.5:
                a = draw.randrange(n)
                text = [text[i] if i < a else text[a + (i - a) % (1 + (n - a) // 4)] for i in range(n)]
            texts.append(text)
        found = periodic_runs.find_runs([np.array(t, np.int64) for t in texts], least, repeats)
        assert [tuple(map(int, r)) for r in zip(*found)] == [
            (i, a, length, p) for i, t in enumerate(texts)
            for a, length, p in sorted(plain_runs(t, least, repeats), key=lambda r: (r[0], r[2]))]


def test_common_prefixes_equal_a_plain_comparison():
    draw = np.random.default_rng(2)
    words = np.append(np.tile(draw.integers(0, 3, 37), 9), [-1])
    words[150] = 7
    prefixes = periodic_runs.CommonPrefixes(words)
    i, j = (draw.integers(0, len(words), 3000) for _ in range(2))
    i, j = i[i != j], j[i != j]
    expected = [next(k for k in range(len(words)) if max(a, b) + k >= len(words) or words[a + k] != words[b + k])
                for a, b in zip(i.tolist(), j.tolist())]
    assert prefixes(i, j).tolist() == expected


def test_texts_are_collapsed_to_the_first_period(spark):
    line = "one two three four five"
    texts = [None, "", " \t\n", "a b", f"say {line} {line}\n{line} end", " ".join(["x"] * 5000), "é\x0b" * 12 + "f",
             f"say {line} {line}\n{line} end", f"{line} {line}"]
    docs = spark.createDataFrame([(i if i != 7 else 4, t, "kept", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs string, _found int")
    rows = docs.select("doc_id", "text", periodic_runs.periodic_runs().alias("found")).collect()
    found = {r.text: r.found for r in rows}
    assert len(rows) == len(texts)
    assert found[None].n_words == found[""].n_words == found[" \t\n"].n_words == 0 and found[None].collapsed == ""
    assert found[texts[4]].runs == [(1, 15, 5)] and found[texts[4]].collapsed == f"say {line} end"
    assert found[texts[5]].runs == [(0, 5000, 1)] and found[texts[5]].collapsed == "x"
    assert found[texts[6]].runs == [(0, 12, 1)] and found[texts[6]].collapsed == "é f"
    assert not found[texts[8]].runs and found[texts[8]].collapsed == texts[8]  # ten words are too few
    summary = {r.doc_id: r for r in periodic_runs.run_summary(docs).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert tuple(summary[4]) == (4, 1, 1, 15, 5, 3000, digest("1,15,5\n"), digest(f"say {line} end"))
    assert tuple(summary[0]) == (0, 0, None, None, None, None, digest(""), digest(""))
    assert periodic_runs.run_summary(docs.limit(0)).count() == 0
