"""Which tokens of two tokenizers stand for the same pieces of text, counted over a corpus.

Byte offsets where tokens of both end cut a text into groups; every token of the one tokenizer is
linked with every token of the other in its group.  Both tokenizers treat a word in the same way
wherever it stands, so each word is aligned once and remembered.

The corpus-wide counts (how many documents link a pair) lie in a dense vector.  A minimal perfect
hash of the distinct pairs gives each pair its place there, tasks add up vectors of their own, and
these are summed along a tree.  Each document is aligned once and stored with its distinct pairs, for
which a second pass looks the counts up.
The pairs of one table are bounded: beyond ``TABLE_PAIRS`` there are several tables, split by the
first tokenizer's id, and a pass for each.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cdmbridge.llm import sums
from cdmbridge.llm.counts import byte_letters
from cdmbridge.llm.storage import stored

TABLE_PAIRS = 4_000_000
_WORDS = 400_000  # remembered by a process
_CHARS = 4 << 20  # of texts aligned together
_HELD_PAIRS = 2_000_000
#: Where both tokenizers begin a new word: a single space between two characters that aren't white space.
_CUT = re.compile(r"(?<=\S) (?=\S)")


class PairHash:
    """A minimal perfect hash: the n distinct ``keys`` get the places 0 to n - 1.

    A level is a bitmap of the cells that exactly one key falls on; the other keys go on to the
    next level.  A key's place is the number of set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        self.size, rest = len(keys), keys.astype(np.uint64)
        before = 0
        while len(rest):
            cells = 2 * len(rest) + 64
            at = self._cell(rest, len(self.levels), cells)
            hits = np.bincount(at, minlength=-(-cells // 64) * 64)
            bits = np.packbits(hits == 1, bitorder="little").view("<u8")
            ones = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((cells, bits, before + np.cumsum(ones) - ones))
            before += int(ones.sum())
            rest = rest[hits[at] != 1]

    @staticmethod
    def _cell(keys: np.ndarray, level: int, cells: int) -> np.ndarray:
        x = keys + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % 2**64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return ((x ^ (x >> np.uint64(31))) % np.uint64(cells)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The places of ``keys``.  For other keys it is any place, or -1."""
        keys = keys.astype(np.uint64)
        found, rest = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (cells, bits, before) in enumerate(self.levels):
            at = self._cell(keys[rest], level, cells)
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            here = (word >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[rest[here]] = (before[at >> 6] + lower)[here]
            rest = rest[~here]
        return found


class PairCounts:
    """The counts of a table's pairs, with the keys to verify them by."""

    def __init__(self, places: PairHash, keys: np.ndarray, counts: np.ndarray, second: int):
        self.hash, self.counts = places, counts
        self.keys = np.zeros(len(keys), np.int64)
        self.keys[places.places(keys)] = keys
        first = self.keys // second
        highest = np.zeros(int(first.max(initial=0)) + 1, np.int64)
        np.maximum.at(highest, first, counts)
        self.best = counts == highest[first]

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair its count, and whether no pair of its first id has a higher one; 0 and
        False for pairs of other tables."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = self.hash.places(keys)
        known = (at >= 0) & (self.keys[at] == keys)
        return np.where(known, self.counts[at], 0), known & self.best[at]


class Aligner:
    """Aligns texts between a byte-level tokenizer file and a sentencepiece model.

    Words are numbered as they come.  ``sizes`` has each word's tokens of both, groups and links
    (zeros with ``valid`` False if the tokens don't give back its bytes), ``links`` its linked pairs.
    """

    def __init__(self, first: str, second: str):
        self.first, self.second = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self.first.encode_special_tokens = True
        letters, pieces = byte_letters(), self.second.get_piece_size()
        tokens = map(self.first.id_to_token, range(self.first.get_vocab_size()))
        self.first_bytes = [bytes(letters.get(c, 0) for c in t or "") for t in tokens]
        text = lambda i: self.second.id_to_piece(i)
        self.second_bytes = [bytes([int(text(i)[3:5], 16)]) if self.second.is_byte(i) else text(i).replace("▁", " ").encode()
                             for i in range(pieces)]
        # A piece that goes on over a space would join words.
        self.by_word = not any(b" " in b.lstrip(b" ") for b in self.second_bytes)
        self.pairs = len(self.first_bytes) * pieces
        self.lengths = [np.array([*map(len, b)], np.int64) for b in (self.first_bytes, self.second_bytes)]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.shown: list[str] = []
        self.sizes = np.zeros((0, 4), np.int64)
        self.valid = np.zeros(0, bool)
        self.links, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def words(self, text: str) -> list[str]:
        return _CUT.split(text) if self.by_word else [text]

    def _learn(self, words: list[str]) -> None:
        """Align new words, each with a space before it."""
        ids = [[e.ids for e in self.first.encode_batch_fast([f" {w}" for w in words], add_special_tokens=False)],
               self.second.encode(words, num_threads=1)]
        expected = [b" " + w.encode() for w in words]
        valid = np.ones(len(words), bool)
        for all_ids, as_bytes in zip(ids, (self.first_bytes, self.second_bytes), strict=True):
            given = [b"".join(map(as_bytes.__getitem__, own)) for own in all_ids]
            valid &= np.fromiter(map(eq, given, expected), bool, len(words))
        flat, owner, end = [], [], []
        for own, lengths in zip(ids, self.lengths, strict=True):
            if not valid.all():
                own = [x if ok else [] for x, ok in zip(own, valid, strict=True)]
            held = [*map(len, own)]
            flat.append(np.fromiter(chain.from_iterable(own), np.int64, sum(held)))
            owner.append(np.repeat(np.arange(len(own)), held))
            end.append(np.cumsum(lengths[flat[-1]]))
        bounds = np.intersect1d(*end, assume_unique=True)
        group = [np.searchsorted(bounds, e) for e in end]
        held = [np.bincount(g, minlength=len(bounds)) for g in group]
        starts = np.cumsum(held[1]) - held[1]
        times = held[1][group[0]]  # each first token meets every second token of its group
        other = np.arange(times.sum()) + np.repeat(starts[group[0]] - (np.cumsum(times) - times), times)
        links = np.repeat(flat[0], times) * len(self.second_bytes) + flat[1][other]
        link_owner = np.repeat(owner[0], times)
        group_owner = np.zeros(len(bounds), np.int64)
        group_owner[group[0]] = owner[0]
        per_word = [np.bincount(x, minlength=len(words)) for x in (*owner, group_owner, link_owner)]
        self.shown += self._show(flat, group, owner, len(words))
        self.known.update(zip(words, range(len(self.valid), len(self.valid) + len(words)), strict=True))
        self.valid = np.append(self.valid, valid)
        self.sizes = np.concatenate([self.sizes, np.stack(per_word, 1)])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(per_word[3]))
        self.links = np.append(self.links, links)

    @staticmethod
    def _show(flat: list[np.ndarray], group: list[np.ndarray], owner: list[np.ndarray], words: int) -> list[str]:
        """Each word's groups as text, every one ended by a semicolon."""
        side = np.repeat([0, 1], [len(flat[0]), len(flat[1])])
        ids, groups = np.concatenate(flat), np.concatenate(group)
        order = np.argsort(2 * groups + side, kind="stable")
        part = (2 * groups + side)[order]
        last = np.append(part[1:] != part[:-1], True)[:len(part)]
        marks = np.where(last, np.where(part % 2, ";", "|"), ",").tolist()
        shown = [f"{i}{m}" for i, m in zip(ids[order].tolist(), marks, strict=True)]
        ends = np.cumsum(np.bincount(np.concatenate(owner), minlength=words)).tolist()
        return ["".join(shown[a:b]) for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' words, and each text's number of words.  Texts without tokens
        (null, empty, or not given back by both tokenizers) have none."""
        if len(self.known) > _WORDS:
            self._forget()
        split = [self.words(t) if t else [] for t in texts]
        if new := [w for w in dict.fromkeys(w for words in split for w in words) if w not in self.known]:
            self._learn(new)
        numbers = [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in split]
        numbers = [n if self.valid[n].all() else n[:0] for n in numbers]
        return np.concatenate([np.zeros(0, np.int64), *numbers]), np.array([*map(len, numbers)], np.int64)


@cache
def aligner(first: str, second: str) -> Aligner:
    """One for each pair of files and process."""
    return Aligner(first, second)


def _slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most about ``_CHARS`` bytes of a column, or one row."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + _CHARS, "right")))
            yield batch.slice(at, end - at)
            at = end


def _aligned(docs: DataFrame, first: str, second: str, kind: str) -> DataFrame:
    """Each document's sizes and checksum, with its distinct linked pairs (numbers of type ``kind``)
    and how often each of them is linked there."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = aligner(first, second)
        for batch in _slices(batches):
            words, sizes = words_of.encode(batch["text"].to_pylist())
            ends = np.cumsum(sizes)
            total = lambda values: np.diff(np.append(0, np.cumsum(values[words]))[np.append(0, ends)])
            links = words_of.sizes[words, 3]
            at = np.arange(links.sum()) + np.repeat(words_of.ends[words] - (np.cumsum(links) - links), links)
            owner = np.repeat(np.repeat(np.arange(len(sizes)), sizes), links)
            seen, times = np.unique(owner * words_of.pairs + words_of.links[at], return_counts=True)
            owner, pairs = np.divmod(seen, words_of.pairs)
            cuts = np.searchsorted(owner, np.arange(len(sizes) + 1)).tolist()
            packed = [[values[i:j].tobytes() for i, j in zip(cuts, cuts[1:])] for values in (pairs.astype(kind), times.astype("<u4"))]
            shown, ends = [words_of.shown[w] for w in words.tolist()], ends.tolist()
            texts = ["".join(shown[i:j])[:-1] for i, j in zip([0, *ends], ends)]
            digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts]
            zeros = pa.array(np.zeros(len(sizes), np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(total(words_of.sizes[:, i])) for i in range(4)], zeros, zeros, pa.array(digests, pa.string()),
                 *[pa.array(p, pa.binary()) for p in packed]],
                [c.split(" ")[0] for c in ALIGNED.split(", ")])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(align, ALIGNED)


def _joined(column: pa.Array, kind: str) -> np.ndarray:
    """The numbers of all rows of a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _linked_pairs(aligned: DataFrame, kind: str) -> DataFrame:
    """(pair, docs): how many of a task's documents link each pair."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summed() -> tuple[np.ndarray, np.ndarray]:
            pairs, at = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
            return pairs, np.bincount(at, np.concatenate([h[1] for h in held])).astype(np.int64)

        for batch in _slices(batches, "pairs"):
            pairs, docs = np.unique(_joined(batch["pairs"], kind), return_counts=True)
            held.append((pairs.astype(np.int64), docs))
            size += len(pairs)
            if size > _HELD_PAIRS:
                held = [summed()]
                size = len(held[0][0])
                if size > _HELD_PAIRS // 2:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, held.pop())], ["pair", "docs"])
                    size = 0
        if held:
            yield pa.RecordBatch.from_arrays([*map(pa.array, summed())], ["pair", "docs"])

    return aligned.select("pairs").mapInArrow(count, "pair bigint, docs bigint")


def pair_counts(linked: DataFrame, second: int, tables: int, table: int) -> PairCounts:
    """The counts of those pairs of ``linked`` (pair, docs) that belong to a table."""
    own = linked.filter(F.floor(F.col("pair") / second) % tables == table)
    keys = own.select("pair").distinct().toArrow()["pair"].to_numpy().astype(np.int64)
    places = PairHash(keys)
    sent = linked.sparkSession.sparkContext.broadcast(places)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sent.value.size, np.int64)
        for batch in batches:
            np.add.at(total, sent.value.places(batch["pair"].to_numpy()), batch["docs"].to_numpy())
        yield from sums.sliced(total)

    counts = np.zeros(-(-len(keys) // sums.SLICE) * sums.SLICE, np.int64)
    for row in sums.summed(own.mapInArrow(count, sums.VECTORS), own.rdd.getNumPartitions()).toLocalIterator():
        counts[row["slice"] * sums.SLICE:(row["slice"] + 1) * sums.SLICE] = np.frombuffer(row["counts"], "<i8")
    return PairCounts(places, keys, counts[:len(keys)], second)


RESULT = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
          "groups_sha256 string")
ALIGNED = f"{RESULT}, pairs binary, times binary"


def align_documents(docs: DataFrame, first: str, second: str, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """For each row (doc_id, text): the tokens of both tokenizers, their groups and links, the links
    whose pair is linked in as many documents as any pair of the same first token (``n_best``), the
    sum of the links' counts, and a checksum of the groups.

    Texts that are null, empty or not given back by both tokenizers have no tokens: zeros and an
    empty checksum.  Every row counts as a document of its own, also with a repeated or null id.
    """
    spark, pieces = docs.sparkSession, SentencePieceProcessor(model_file=second).get_piece_size()
    kind = "<u4" if Tokenizer.from_file(first).get_vocab_size() * pieces <= 1 << 32 else "<i8"
    rows = stored(_aligned(docs, first, second, kind), "aligned")
    linked = stored(_linked_pairs(rows, kind), "linked-pairs")
    tables = -(-linked.select("pair").distinct().count() // table_pairs) or 1

    def scored(table: int):
        sent = spark.sparkContext.broadcast(pair_counts(linked, pieces, tables, table))

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _slices(batches, "pairs"):
                times = _joined(batch["times"], "<u4").astype(np.int64)
                ends = np.cumsum(pc.binary_length(batch["times"]).to_numpy() // 4)
                count, best = sent.value.look_up(_joined(batch["pairs"], kind).astype(np.int64))
                for name, values in (("n_best", best * times), ("count_sum", count * times)):
                    own = np.diff(np.append(0, np.cumsum(values))[np.append(0, ends)])
                    batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(own + batch[name].to_numpy()))
                yield batch

        return score

    for table in range(tables - 1):
        rows = stored(rows.mapInArrow(scored(table), ALIGNED), "aligned")
    return rows.mapInArrow(scored(tables - 1), ALIGNED).drop("pairs", "times")
