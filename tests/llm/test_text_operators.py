"""Operators on training text against plain versions, on small rows with odd ones among them."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from epiledger.llm import (contamination, html_text, near_texts, near_vectors, pieces, privacy, quality,
                           repeated_passages, token_files, web_archive)

DOCS = "doc_id long, text string, hit int, spans string"
draw = random.Random(5)
VOCABULARY = ["".join(draw.choices("abcdeiou", k=draw.randint(2, 7))) for _ in range(3000)]


def prose(n):
    return draw.choices(VOCABULARY, k=n)


def documents(spark, texts):
    """Texts as rows whose other columns have the names of results."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " ", "a  b", "  a\n\t b ", "日本語 ▁▁x", "<|endoftext|> <s> <0x41>", "x" * 5000, "\x00 b", "it's 12 345", "🙂🙂 ok "]


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>t</title></head><body class="no-ads"><header>Site</header><nav><li>Menu</nav>
        <div class="cookie-notice">We use cookies</div><article><h1>Head&amp;line</h1><p>One <b>bo</b>ld
        <br>line<p>Short.<div class="ad">Buy</div><form>Mail</form><p>Last one of the article.</article>
        <div id="comments"><p>First!</div><script>var a="<p>";</script><footer>&copy; Site</footer>"""
    assert html_text.main_text(page) == "Head&line One bold line Short. Last one of the article."
    assert html_text.main_text(None) == html_text.main_text("") == ""
    assert html_text.main_text("<p>only text") == "only text"
    assert html_text.main_text("<div>" * 20000 + "deep") == "deep"


def test_main_text_is_chosen_by_its_ratio_whatever_the_markup_is_called():
    story = " ".join(["A sentence of the story that goes on for a while."] * 8)
    body, links = f"<p>{story}</p><p>{story}</p>", "<ul>" + "<li><a>Link</a></li>" * 12 + "</ul>"
    both = f"{story} {story}"
    assert html_text.main_text(f"<form>{links}{body}</form>") == both
    assert html_text.main_text(f"<div class='content has-sidebar'><div class='sidebar'>Beside</div>{body}</div>") == both
    assert both in html_text.main_text(f"<article><a>Card</a></article><div>{body}</div>")
    assert html_text.main_text(f"<article>{body}{links}</article>") == both


def test_main_text_leaves_out_comments_and_footers_of_any_length():
    # An article, reader comments and a footer made up for the test.
    story = " ".join(["A sentence of the story that goes on for a while."] * 6)
    comment = " ".join(["I have read this and want to say a lot about it."] * 8)
    comments = "<div id='comments'>" + f"<div><p>{comment}</p></div>" * 6 + "</div>"
    for page in (f"<article><p>{story}</p></article>{comments}", f"<main><p>{story}</p>{comments}</main>",
                 f"<div><p>{story}</p></div>{comments}", f"<article><p>{story}</p></article><footer><p>{comment}</p></footer>",
                 f"<form><div><article><p>{story}</p></article></div>{comments}</form>"):
        assert html_text.main_text(page) == story


def test_main_text_ends_open_comments_in_linear_time():
    import time
    began = time.process_time()
    assert html_text.main_text("<p>only text" + "<!--" * 250_000) == "only text"
    assert time.process_time() - began < 1
    assert html_text.main_text("<script>a = '<!--'</script><p>only text") == "only text"


def test_pieces_equal_the_library_and_decode(spark):
    texts = ODD + [" ".join(prose(300))]
    path = pieces.model_file()
    library = pieces.vocabulary(path).library
    rows = (documents(spark, texts).select("doc_id", pieces.encode_text("text", path).alias("ids"))
            .select("doc_id", "ids", pieces.decode_pieces("ids", path).alias("text")).collect())
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "")
        assert row.ids == expected and row.text == library.decode(expected)
    own = pieces.Pieces(path)
    own.encode([t or "" for t in texts])
    assert own.differing == 0


def test_quality_scores_held_out_texts(spark):
    good = [(" ".join(prose(80)), 1) for _ in range(150)]
    bad = [("!! ".join(prose(80)).upper(), 0) for _ in range(50)]
    rows = good + bad
    docs = documents(spark, [t for t, _ in rows])
    labels = spark.createDataFrame([(i, q) for i, (_, q) in enumerate(rows)], "doc_id long, quality int")
    net = quality.learn(docs, labels.where("doc_id % 5 <> 0"))
    odd = documents(spark, [t for t, _ in rows] + [None, "", "x" * 100_000])
    scores = {r.doc_id: r.s for r in odd.select("doc_id", quality.score_texts(odd, net).alias("s")).collect()}
    assert all((scores[i] >= quality.THRESHOLD) == q for i, (_, q) in enumerate(rows) if i % 5 == 0)
    assert all(0 <= s <= 1 for s in scores.values())
    assert 0 < quality.score(quality.learn(docs, labels.limit(0)), pa_texts([None, "a"]))[0] < 1


def pa_texts(texts):
    import pyarrow as pa
    return pa.array(texts, pa.string())


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ODD + ["a\n \nb", " ".join(prose(200))]
    token_files.write_token_files(documents(spark, texts).repartition(3), path, f"{scratch}/t")
    found = {r.doc_id: r.tokens for r in token_files.read_tokens(spark, f"{scratch}/t").collect()}
    library = Tokenizer.from_file(path)
    expected = [library.encode(t or "", add_special_tokens=False).ids + [token_files.END] for t in texts]
    assert [found[i] for i in range(len(texts))] == expected
    index = sorted(token_files.read_index(spark, f"{scratch}/t").collect(), key=lambda r: r.doc_id)
    assert [r.start for r in index] == np.cumsum([0] + [len(x) for x in expected[:-1]]).tolist()
    assert token_files.read_tokens(spark, f"{scratch}/t", 3, 5).count() == 3
    crc = token_files.read_tokens(spark, f"{scratch}/t").select("doc_id", token_files.tokens_crc32("tokens").alias("c"))
    assert {r.doc_id: r.c for r in crc.collect()} == {i: zlib.crc32(np.array(x, "<u4").tobytes()) for i, x in enumerate(expected)}


def test_token_encoder_learns_words_apart_from_signs_and_equals_the_library():
    own = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    def ids(texts):
        flat, bounds = own.encode(pa_texts(texts))
        return [flat[a:b].tolist() for a, b in zip(bounds, bounds[1:])]

    def expected(texts):
        return [own.library.encode(t or "", add_special_tokens=False).ids for t in texts]

    words = ["river", "été", "мост", "42"]
    texts = [f"so {word}{sign} {word}\n{word}" for word in words for sign in (".", ",", "!?", ");", "...")]
    assert ids(texts) == expected(texts)
    assert set(own.words) == {"so", "\n", ".", ",", "!?", ");", "...", *words, *(f" {w}" for w in words)}
    # Made-up texts of characters at which the split is hard to tell.
    odd = [*"aZ09'.! \n\t\r\0\x1c\x7f\x85\xa0éß×÷ªж҂»’中か٣½😀\u0301\u2003\u2028\u200b\u3000",
           " ", "\n", "'s", "'ll", "<|endoftext|>"]
    pick = random.Random(3)
    texts = [None, "", *("".join(pick.choices(odd, k=pick.randrange(1, 14))) for _ in range(20_000))]
    assert ids(texts) == expected(texts)


def test_token_encoder_leaves_other_splits_and_added_words_to_the_library(scratch):
    from tokenizers import Tokenizer, pre_tokenizers
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spaced, added = Tokenizer.from_file(path), Tokenizer.from_file(path)
    spaced.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    added.add_tokens(["ree", ","])
    os.makedirs(scratch, exist_ok=True)
    texts = ["one, two.", "three\nfour", "three", " three", ",", ""]
    for name, library in ("spaced", spaced), ("added", added):
        library.save(f"{scratch}/{name}.json")
        flat, bounds = token_files.Encoder(f"{scratch}/{name}.json").encode(pa_texts(texts))
        assert [flat[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library.encode(t).ids for t in texts]


def test_fixed_forms_of_personal_data():
    text = "a@b.c_x@d.e a@b@c.d.e 1.2.3.4.5 1.2.3.400 +1 (234) 567-8901 or 4111 1111 1111 1111--4111111111111112 @x.y"
    found = [(privacy.KINDS[k], text[a:b]) for a, k, b in privacy.known_spans(text)]
    assert found == [("email", "a@b.c"), ("email", "_x@d.e"), ("email", "b@c.d.e"), ("ip", "1.2.3.4"),
                     ("phone", "+1 (234) 567-8901"), ("card", "4111 1111 1111 1111")]


def test_contexts_of_known_data_find_more(spark):
    # Numbers made up for the test.
    texts = [f"please call us +1 (200) 555-01{i:02d} today" for i in range(10)]
    texts += ["please call us 555.0199.77 today", "please see us 555.0199.78 today", None, ""]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in privacy.private_spans(docs).collect()}
    assert [(s.kind, texts[10][s.start:s.end]) for s in rows[10].spans] == [("phone", "555.0199.77")]
    assert not rows[10].base and not rows[11].spans and not rows[12].spans and len(rows) == len(texts)
    masked = {r.doc_id: r.text for r in privacy.masked_documents(spark, docs, "").collect()}
    assert masked[0] == masked[10] == "please call us [phone] today" and masked[12] is None


def test_contexts_find_spaced_numbers_and_unusual_addresses(spark):
    # Numbers and addresses made up for the test.
    texts = [f"please call us +1 (200) 555-01{i:02d} or write to a{i}@example.org today" for i in range(20)]
    odd = {"call us": ["020 7946 0958", "(212) 555-0187"], "write to": ["jane@localhost", "jane(at)example.org"]}
    texts += [f"please {before} {x} today" for before, own in odd.items() for x in own]
    rows = {r.doc_id: r for r in privacy.private_spans(documents(spark, texts)).collect()}
    found = [[(s.kind, texts[i][s.start:s.end]) for s in rows[i].spans] for i in range(20, 24)]
    assert found == [[("phone", x)] for x in odd["call us"]] + [[("email", x)] for x in odd["write to"]]


def test_contexts_are_followed_until_nothing_new_is_found(spark):
    # Each level's patterns hold the four instances found on the level before and one new one.
    rows = [(f"{level} {p}", f"{level}.{i}", None if level else "phone") for level in range(5) for p in range(4) for i in range(4)]
    rows += [(f"{level} {p}", f"{level + 1}.{p}", None) for level in range(5) for p in range(4)]
    found = privacy.bootstrap(spark.createDataFrame(rows, "pattern string, instance string, kind string")).collect()
    assert {r.instance for r in found} == {f"{level}.{i}" for level in range(1, 6) for i in range(4)}


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(20, 16))
    vectors = np.concatenate([centre[i] + rng.normal(size=(30, 16)) * 0.12 for i in range(20)])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [None] * 16, 0), (1003, [float("nan")] * 16, 0),
             (1004, vectors[0].tolist(), None), (1005, [1.0], 0), (1006, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in near_vectors.near_duplicates(table, window=16).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= near_vectors.SIMILARITY
    near &= np.arange(600)[:, None] % 2 == np.arange(600) % 2
    np.fill_diagonal(near, False)
    missed = sum(found[i].n_links != near[i].sum() for i in range(600))
    assert missed <= 6 and all(found[i].n_links == 0 and found[i].kept for i in range(1000, 1007))
    assert near_vectors.near_duplicates(table.limit(0)).count() == 0


def test_near_texts_find_copies_and_leave_others(spark):
    base = [prose(200) for _ in range(60)]
    changed = [[*b[:50], "changed", *b[51:]] for b in base[:30]]
    texts = [" ".join(x) for x in base + changed + base[:10]] + [None, "", "!!", "one two"]
    found = {r.doc_id: r for r in near_texts.near_duplicates(documents(spark, texts)).collect()}
    assert [found[60 + i].component_id for i in range(30)] == list(range(30))
    assert [found[90 + i].component_id for i in range(10)] == list(range(10))
    assert all(found[i].kept for i in [*range(60), *range(100, 104)]) and len(found) == len(texts)
    assert near_texts.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_every_similar_pair_of_a_bucket_is_linked(spark):
    # Texts of a bucket, with the bands that a pair shares by one only.
    words = prose(300)
    texts = [" ".join(words), " ".join([*words[:280], *prose(20)])]
    rows = [(7, i, i, [7] + [100 * i + n for n in range(1, near_texts.BANDS)], t) for i, t in enumerate(texts)]
    bucket = spark.createDataFrame(rows, "band long, doc_id long, component long, bands array<long>, text string")
    rarity = near_texts.Rarity(np.empty(0, np.uint64), np.empty(0))
    assert [tuple(r) for r in near_texts.links_across(bucket, rarity, 0.8).collect()] == [(0, 1)]


def test_rows_with_null_and_repeated_ids_take_part_in_every_stage(spark, scratch):
    # Texts and the address are made up for the test.
    story, other, passage = (" ".join(prose(n)) for n in (150, 60, 20))
    private = other + " write to someone@example.org"
    rows = [(4, story), (None, story + " end"), (4, story), (None, private), (7, private), (7, private),
            (None, passage), (None, "plain words"), (8, passage), (8, "more words"), (None, None)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS)
    texts = lambda df: sorted((r.doc_id or 0, r.text or "") for r in df.collect())
    plain = [(0, ""), (0, "plain words"), (8, "more words")]
    assert texts(near_texts.first_documents(spark, docs, "")) == sorted([*plain, (4, story), (7, private), (8, passage)])
    assert near_texts.near_duplicates(docs).count() == len(rows)

    benchmark = spark.createDataFrame([("a", passage), ("b", "no such words")], "item_id string, text string")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    assert texts(contamination.clean_documents(spark, docs, scratch)) == sorted((i or 0, t or "") for i, t in rows if t != passage)
    for size in (10, 1 << 20):
        found = contamination.contamination(docs, benchmark, block_bytes=size).collect()
        assert sorted((r.doc_id or 0, r.n_hit) for r in found) == sorted((i or 0, 20 * (t == passage)) for i, t in rows)

    masked = private.replace("someone@example.org", "[email]")
    assert texts(privacy.masked_documents(spark, docs, "")) == sorted((i or 0, masked if t == private else t or "") for i, t in rows)
    assert privacy.private_spans(docs).count() == len(rows)


def test_archives_round_trip(spark, scratch):
    long = "<p>" + "é" * 100
    html = {1: long, 2: long, 3: None, 4: "", 5: "short", 6: "short", 7: "a\r\n\r\nWARC/1.1\r\n" * 20, 0: "b" * 100}
    pages = spark.createDataFrame([(i, "http://x/ y\n", h) for i, h in html.items()], "page_id long, url string, html string")
    web_archive.write_archives(pages, f"{scratch}/w")
    rows = {r.page_id: r for r in web_archive.read_archives(spark, f"{scratch}/w").collect()}
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {2: 1}
    for i, h in html.items():
        assert rows[i].digest == hashlib.sha256((h or "").encode()).hexdigest()
        assert rows[i].payload is None if i == 2 else bytes(rows[i].payload) == (h or "").encode()


def test_archives_hold_pages_with_null_and_repeated_ids(spark, scratch):
    long, other = "a" * 200, "b" * 300
    pages = [(None, long), (1, long), (2, long), (2, other), (2, other), (None, "short"), (None, None)]
    spark.createDataFrame([(i, "u", h) for i, h in pages], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    rows = web_archive.archived_pages(spark, scratch).collect()
    assert sorted((r.page_id or 0, r.payload_bytes) for r in rows) == sorted((i or 0, len(h or "")) for i, h in pages)
    assert sorted((r.page_id or 0, r.refers_to) for r in rows if r.record_type == "revisit") == [(0, 1), (2, 1)]


def test_archives_of_no_pages_and_with_other_columns(spark, scratch):
    kind = "page_id long, url string, html string, digest int"
    for name, rows in (("none", []), ("some", [(i, "u", "x" * i, 1) for i in range(300)])):
        spark.createDataFrame(rows, kind).write.parquet(f"{scratch}/{name}/pages.parquet")
        found = web_archive.archived_pages(spark, f"{scratch}/{name}").collect()
        assert sorted((r.page_id, r.payload_bytes) for r in found) == [(i, i) for i, *_ in rows]


def test_benchmark_passages_equal_a_plain_search(spark):
    items = [("a", " ".join(prose(14))), ("b", "Zwei wörter"), ("c", None), ("d", ""), (None, " ".join(prose(10)))]
    items.append(("e", items[0][1]))
    inside = " ".join(prose(20) + items[0][1].upper().split()[2:] + prose(9))
    texts = [inside, "x zwei, WÖRTER y", "zwei wörter ZWEI wörter", items[4][1], None, "", " ".join(prose(50))]
    texts[1] = "x zwei, Wörter y"
    found = {r.doc_id: r for r in contamination.contamination(
        documents(spark, texts), spark.createDataFrame(items, "item_id string, text string"), block_bytes=40).collect()}
    assert [found[i].n_hit for i in range(7)] == [12, 2, 4, 10, 0, 0, 0]
    assert [found[i].items for i in range(4)] == [["a", "e"], ["b"], ["b"], []]


@pytest.mark.parametrize("size", [8, 50])
def test_repeated_passages_equal_a_plain_search(spark, size):
    passage = prose(size + 30)
    texts = [" ".join(prose(draw.randint(0, 90)) + (passage[draw.randint(0, 20):] if i % 3 else []) + prose(20)) for i in range(40)]
    texts += [texts[0], None, "", " \n".join(passage), " ".join(["same"] * 3 * size), " ".join(["same"] * 2 * size)]
    rows = repeated_passages.without_repeats(documents(spark, texts), size).collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == plainly_without_repeats(texts, size)


def plainly_without_repeats(texts, size):
    first, expected = {}, []
    for i, text in enumerate(texts):
        words, gone = (text or "").split(), set()
        for at in range(len(words) - size + 1):
            if first.setdefault(tuple(words[at:at + size]), i) < i:
                gone.update(range(at, at + size))
        expected.append((len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)))
    return expected


def test_a_common_line_in_different_texts_fills_no_bucket(spark):
    line, passage = prose(12), prose(40)
    texts = [" ".join(prose(30) + line + (passage if i % 9 == 0 else prose(30))) for i in range(400)]
    docs = documents(spark, texts)
    packed, _ = repeated_passages.packed_evenly(docs, 20, 4000)
    largest = packed.groupBy("bucket").sum("size").agg({"sum(size)": "max"}).first()[0]
    assert largest <= repeated_passages.OVERSIZED * 4000
    rows = repeated_passages.without_repeats(docs, 20, 4000).collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == plainly_without_repeats(texts, 20)


def test_words_are_found_as_by_patterns():
    from epiledger.llm.words import ALPHANUMERIC, find_words, hash_words, window_hashes
    texts = [t or "" for t in ODD] + ["Ab-c", "d"]
    words = find_words(pa_texts(texts), ALPHANUMERIC)
    found = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)]
    assert found == [w for t in texts for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t)]
    hashes = hash_words(words)
    again = np.concatenate([hashes, hashes])
    runs = window_hashes(again, 7)
    assert (runs[:5] == runs[len(hashes):len(hashes) + 5]).all() and len(runs) == len(again) - 6
