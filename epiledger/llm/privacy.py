"""Personal data in texts: fixed forms first, then what turns up in the same contexts.

One pass over the texts finds identifiers of known forms (the base) and every
other number, spaced or not, or address that looks like one.  Each is a mention: an instance (the token) in a
pattern (the words before it).  The rest is bootstrapping over the graph of
patterns and instances, which Spark scores in rounds: instances of known kind
give their patterns a confidence for that kind, confident patterns give it to
the unknown instances they hold, and these count as known in the next round, until a round finds nothing new.
Only the small table of mentions is shuffled, never a text.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.llm.storage import numbered, put_back, set_aside, stored, table

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A token with at least five digits, as identifiers of unknown form have.
NUMBERED = re.compile(r"(?<!\S)[^\s\d]*\d(?:[^\s\d]*\d){4,}[^\s\d]*")
#: Several numbers with single spaces between them, such as (212) 555-0187.
SPACED = re.compile(r"(?<!\S)[+(]*\d[\d().+/-]*(?:[ \u00a0]\(*\d[\d().+/-]*)+(?![^\s.,;:!?\])}>\"'])")
#: Digits that such numbers have together, as identifiers do; longer runs are lists.
DIGITS = range(5, 20)
#: Addresses without a full domain, or with the at sign written out in brackets.
AT = re.compile(r"@|[(\[{] ?at ?[)\]}]", re.I)
ADDRESS = re.compile(r"(?<![^\s(\[{<\"':,;])[^\s@()\[\]{}<>\"':,;]+(?:@| ?[(\[{] ?(?:at|@) ?[)\]}] ?)[^\s@()\[\]{}<>\"',;]+"
                     r"(?: ?[(\[{] ?dot ?[)\]}] ?[^\s@()\[\]{}<>\"',;]+)*", re.I)
CONTEXT_CHARS, CONTEXT_WORDS = 60, 2

#: A pattern counts when it holds this many distinct known instances ...
SUPPORT = 3
#: ... and they make up this share of all its instances.
CONFIDENCE = 0.8

SPAN = "struct<kind:string,start:int,end:int>"
MENTION = "struct<kind:string,start:int,end:int,pattern:string,instance:string>"


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str):
    """Leftmost non-overlapping addresses: each has one @, so the search goes from @ to @."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", at + 1)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's number, end) of the base identifiers, in order."""
    found = [(a, 0, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) < 4 and int(p) <= 255 for p in parts):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def beside(found, taken: list[tuple[int, int]]):
    """The matches in ``found`` that overlap no span of ``taken``; both are in order."""
    at = 0
    for m in found:
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            yield m


def mentions(text: str) -> list[dict]:
    """Base identifiers of a text and what looks like one, each with the words before it."""
    spans = [(start, end, KINDS[kind]) for start, kind, end in known_spans(text)]
    taken = sorted((start, end) for start, end, _ in spans)
    other = [m for m in beside(SPACED.finditer(text), taken) if sum(map(str.isdigit, m[0])) in DIGITS]
    if AT.search(text):
        taken = sorted(taken + [m.span() for m in other])
        other += beside(ADDRESS.finditer(text), taken)
    other += beside(NUMBERED.finditer(text), sorted(taken + [m.span() for m in other]))
    for m in other:
        start, end = m.span()
        while end > start and not text[end - 1].isalnum():
            end -= 1
        while start < end and not text[start].isalnum() and not (text[start] == "(" and ")" in text[start:end]):
            start += 1
        spans.append((start, end, None))
    out = []
    for start, end, kind in spans:
        before = text[max(0, start - CONTEXT_CHARS):start].lower().split()[-CONTEXT_WORDS:]
        out.append({"kind": kind, "start": start, "end": end,
                    "pattern": " ".join(before), "instance": text[start:end]})
    return out


def find_mentions(text):
    """Column of the mentions of each text (null: none)."""

    @F.arrow_udf(f"array<{MENTION}>")
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("pattern", pa.string()), ("instance", pa.string())]))
        return pa.array((mentions(x.as_py() or "") for x in texts), kind)

    return found(text)


def bootstrap(rows: DataFrame, support: int = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """(pattern, instance, kind): unknown instances with the kind that confident patterns give them.

    ``rows`` are mentions (pattern, instance, kind or null).  On a tie the
    kind first in alphabetical order counts.
    """
    graph = stored(rows.where("pattern <> ''").groupBy("pattern", "instance").agg(F.min("kind").alias("seed")), "graph")
    sizes = graph.groupBy("pattern").agg(F.count(F.lit(1)).alias("size"))
    unknown = graph.where("seed is null").select("pattern", "instance")
    known = graph.where("seed is not null").select("instance", F.col("seed").alias("kind")).distinct()
    before = 0
    while True:
        sure = (graph.join(known, "instance").groupBy("pattern", "kind")
                .agg(F.countDistinct("instance").alias("n")).where(F.col("n") >= support)
                .join(sizes, "pattern").where(F.col("n") >= confidence * F.col("size"))
                .groupBy("pattern").agg(F.max_by("kind", F.struct("n", F.lit(1))).alias("kind")))
        found = stored(unknown.join(sure, "pattern"), "found")
        if found.isEmpty():
            return found
        # What is known only grows, so the rounds end.
        known = stored(known.union(found.groupBy("instance").agg(F.min("kind").alias("kind"))).distinct(), "known")
        now = known.count()
        if now == before:
            return found
        before = now


def private_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, spans) per row: the base spans, and these with the discovered ones.

    Both are arrays of (kind, start, end) in code points, by start and then by
    kind in the order of ``KINDS``.  Ids may be null or repeat.
    """
    rows = numbered(docs.select(F.col(id_col).alias("id"), find_mentions(text_col).alias("m")))
    each = rows.select("_row", F.inline("m"))
    extra = (each.where("kind is null").drop("kind").join(bootstrap(each), ["pattern", "instance"])
             .groupBy("_row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("extra")))
    rank = F.array(*map(F.lit, KINDS))
    in_order = lambda spans: F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s["end"].alias("end"),
            s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    base = F.transform(F.filter("m", lambda m: m["kind"].isNotNull()),
                       lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return (rows.select("_row", "id", base.alias("base")).join(extra, "_row", "left")
            .select(F.col("id").alias(id_col), in_order(F.col("base")).alias("base"),
                    in_order(F.concat("base", F.coalesce("extra", F.expr(f"cast(array() as array<{SPAN}>)")))).alias("spans")))


def mask(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with each span of ``spans`` (digest of the text, spans) replaced by its kind in brackets.

    Equal texts have equal spans, so no row needs an id of its own.
    """

    @F.arrow_udf("string")
    def masked(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.to_pylist(), lists.to_pylist()):
            at, parts = 0, []
            for s in own or []:
                if s["end"] > at:
                    parts += [text[at:s["start"]], f"[{s['kind']}]"]
                    at = s["end"]
            out.append(text if not parts else "".join([*parts, text[at:]]))
        return pa.array(out, pa.string())

    some = spans.where(F.size("spans") > 0).groupBy(F.col("digest").alias("_digest")).agg(F.first("spans").alias("_spans"))
    rows = set_aside(docs).withColumn("_digest", F.sha2("text", 256)).join(some, "_digest", "left")
    return put_back(rows.withColumn("text", masked("text", "_spans")), docs.columns)


def _written(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_privacy(spark, base_dir: str) -> DataFrame:
    """Per document: base identifiers by kind, a digest of their places, and all spans."""
    found = private_spans(table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))


def masked_documents(spark, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` without personal data in their texts; n_chars follows."""
    out = mask(docs, private_spans(docs.select(F.sha2("text", 256).alias("digest"), "text"), "digest"))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
