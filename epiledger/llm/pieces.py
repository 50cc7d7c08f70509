"""SentencePiece ids of whole texts for merge-type (BPE) vocabularies, and back.

A text becomes symbols, one per character.  An agenda holds every adjacent
pair whose joined text is in the vocabulary; the best score merges first, the
leftmost on a tie, and each merge puts the new neighbours on the agenda.
New words of a batch share one agenda in numpy: each round merges the first
entry of every word.  Only very long words have a heap of their own.
What is left and not in the vocabulary falls back to byte pieces.  No piece of
such a vocabulary crosses from one word into the next space, so each run of
spaces with the word behind it is merged by itself and remembered.

Every Arrow batch holds its newly merged words, a line of them at a time,
against the sentencepiece library in one call; should a word differ, the
library's ids count.
"""

from __future__ import annotations

import heapq
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.llm.storage import table
from epiledger.llm.words import text_bytes

SPACE = "▁"
#: Words remembered by a Python worker; beyond it only those that occur again stay.
REMEMBERED = 600_000
#: Characters up to which words are merged together.
TOGETHER = 40
#: Words that the library encodes as one text when they are checked.
LINE = 64
NEVER = np.iinfo(np.int64).max
#: Ids per part when texts are decoded or joined.
PART = 1 << 20


class Pieces:
    """A vocabulary with its merge agenda; ``words`` maps a word to its packed 32-bit ids."""

    def __init__(self, model_path: str) -> None:
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = self.library.get_piece_size()
        special = {i for i in range(size)
                   if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        names = self.library.id_to_piece(list(range(size)))
        self.ids = {name: i for i, name in enumerate(names) if i not in special}
        self.cost = {name: -self.library.get_score(i) for name, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.words: dict[str, bytes] = {}
        self.differing = 0  # words for which the library had other ids
        # Merge table for whole batches: joined pairs as numbers, and the rank and id of what they become.
        order = sorted(self.ids, key=self.cost.__getitem__)
        rank = {name: i for i, name in enumerate(order)}
        pairs = sorted((self.ids[a] * size + self.ids[b], rank[name], self.ids[name])
                       for name in order for cut in range(1, len(name))
                       if (a := name[:cut]) in self.ids and (b := name[cut:]) in self.ids)
        self.pairs, self.ranks, self.joined = (np.array(x, np.int64) for x in zip(*pairs))
        self.size = size
        self.seen = np.zeros(1 << 24, bool)
        self.seen[self._slot(self.pairs)] = True
        # Numbers of single letters; ASCII letters in no piece at all stay the bytes they are.
        self.letters = np.full(0x110000, -1, np.int32)
        inner = set().union(*self.ids)
        for letter in [*map(chr, range(128)), *inner]:
            if letter in self.ids or letter not in inner:
                self.letters[ord(letter)] = self.ids.get(letter, self.bytes[ord(letter) & 0xFF])
        self.simple = {chr(i) for i in np.flatnonzero(self.letters >= 0)}

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return (pairs * 0x9E3779B1 >> 8) & 0xFFFFFF

    def entries(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Agenda entries of adjacent symbols: rank of the joined piece, then place; ``NEVER`` if it is none."""
        pairs, out = left.astype(np.int64) * self.size + right, np.full(len(left), NEVER)
        maybe = np.flatnonzero(self.seen[self._slot(pairs)])
        at = np.minimum(np.searchsorted(self.pairs, pairs[maybe]), len(self.pairs) - 1)
        right_ones = self.pairs[at] == pairs[maybe]
        out[maybe[right_ones]] = self.ranks[at[right_ones]] << 32 | place[maybe[right_ones]]
        return out

    def merge_together(self, words: list[str]) -> list[bytes]:
        """Packed ids of words whose letters are all in the vocabulary, each with one space symbol before it."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        symbols = self.letters[np.frombuffer((SPACE + SPACE.join(words)).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(symbols))
        end = np.append(np.diff(word) != 0, True)
        entry = np.where(end, NEVER, self.entries(symbols, np.append(symbols[1:], 0), place))
        done_words, done_symbols = [], []
        while len(word):
            heads = np.flatnonzero(np.append(True, np.diff(word) != 0))
            best = np.minimum.reduceat(entry, heads)
            over = np.repeat(best == NEVER, np.diff(np.append(heads, len(word))))
            done_words.append(word[over])
            done_symbols.append(symbols[over])
            if over.all():
                break
            at = np.searchsorted(place, best[best != NEVER] & 0xFFFFFFFF)
            left, right = symbols[at].astype(np.int64), symbols[at + 1]
            symbols[at] = self.joined[np.searchsorted(self.pairs, left * self.size + right)]
            end[at] = end[at + 1]
            keep = ~over
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            at = moved[at]
            word, symbols, place, entry, end = (x[keep] for x in (word, symbols, place, entry, end))
            near = np.concatenate([at, at[at > 0] - 1])
            entry[near] = np.where(end[near], NEVER, self.entries(
                symbols[near], symbols[np.minimum(near + 1, len(symbols) - 1)], place[near]))
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        packed = symbols[np.argsort(word, kind="stable")].tobytes()
        ends = (np.cumsum(np.bincount(word, minlength=len(words))) * symbols.itemsize).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def merge(self, text: str) -> list[str]:
        """The pieces of ``text``, which has its spaces written as the space symbol."""
        cost, symbols = self.cost, list(text)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        agenda = [(cost[pair], i, pair) for i, pair in enumerate(map("".join, zip(text, text[1:]))) if pair in cost]
        heapq.heapify(agenda)
        while agenda:
            _, left, joined = heapq.heappop(agenda)
            right = after[left]
            if symbols[left] is None or right >= len(symbols) or symbols[left] + symbols[right] != joined:
                continue  # one of the two has merged with another symbol meanwhile
            symbols[left], symbols[right] = joined, None
            after[left] = then = after[right]
            if then < len(symbols):
                before[then] = left
                if (pair := joined + symbols[then]) in cost:
                    heapq.heappush(agenda, (cost[pair], left, pair))
            first = before[left]
            if first >= 0 and (pair := symbols[first] + joined) in cost:
                heapq.heappush(agenda, (cost[pair], first, pair))
        return [s for s in symbols if s is not None]

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word with one space symbol put before it."""
        out = []
        for piece in self.merge(SPACE + word):
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out += [self.bytes[b] for b in piece.encode()]
        return out

    def learn(self, words: set[str]) -> None:
        """Merge words not seen before and check them against the library."""
        if len(self.words) > REMEMBERED:
            self.words = {w: self.words[w] for w in words & self.words.keys()}
        new = [w for w in words if w not in self.words]
        short = [w for w in new if w and len(w) <= TOGETHER and self.simple.issuperset(w)]
        own = dict(zip(short, self.merge_together(short))) if short else {}
        own.update((w, np.array(self.encode_word(w), np.int32).tobytes()) for w in new if w not in own)
        self.check(own)
        self.words.update(own)

    def check(self, words: dict[str, bytes]) -> None:
        """Replace ids in ``words`` that differ from the library's."""
        names = [w for w in words if w]  # the library gives no ids for an empty text, so a lone space can't be asked for
        lines = [names[at:at + LINE] for at in range(0, len(names), LINE)]
        for line, expected in zip(lines, self.library.encode([" ".join(x) for x in lines], num_threads=1)):
            if np.array(expected, np.int32).tobytes() != b"".join(map(words.__getitem__, line)):
                for word, ids in zip(line, self.library.encode(line, num_threads=1)):
                    right = np.array(ids, np.int32).tobytes()
                    self.differing += words[word] != right
                    words[word] = right

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; none for an empty one."""
        split = [split_words(t) for t in texts]
        self.learn(set().union(*split))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, s)), np.int32) for s in split]


def split_words(text: str) -> list[str]:
    """Runs of spaces with the word behind them, each without its first space."""
    if not text:
        return []
    text = text.replace(SPACE, " ")
    if text[0] != " " and "  " not in text:
        return text.split(" ")
    return [run[1:].replace(" ", SPACE) for run in re.findall(" +[^ ]*", " " + text)]


@lru_cache(2)
def vocabulary(model_path: str) -> Pieces:
    return Pieces(model_path)


def by_size(lengths: np.ndarray, limit: int):
    """Runs of rows whose lengths add up to about ``limit``."""
    part = np.cumsum(lengths) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(lengths)]
    return zip(edges, edges[1:])


def encode_text(text, model_path: str):
    """Column of piece ids (array<int>) of a text column; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        known, done = vocabulary(model_path), []
        for start, end in by_size(np.diff(text_bytes(texts)[1]), PART * 4):
            done += known.encode([x or "" for x in texts.slice(start, end - start).to_pylist()])
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in done])]).astype(np.int32)
        values = np.concatenate(done) if done else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))

    return encode(text)


def decode_pieces(ids, model_path: str):
    """Column of texts that the library decodes from a column of piece ids."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        library = vocabulary(model_path).library
        return pa.array((library.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in lists), pa.string())

    return decode(ids)


def model_file(folder: str | None = None) -> str:
    """The vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document: number and SHA-256 of its piece ids, and SHA-256 of the text decoded from them."""
    path = model_path or model_file()
    coded = (table(spark, base_dir, "documents").select("doc_id", encode_text("text", path).alias("ids"))
             .select("doc_id", "ids", decode_pieces("ids", path).alias("decoded")))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` with a column ``piece_ids``, ready for training; a column of that name is replaced."""
    return docs.select(*[docs[c] for c in docs.columns if c != "piece_ids"],
                       encode_text(docs["text"], model_file()).alias("piece_ids"))
