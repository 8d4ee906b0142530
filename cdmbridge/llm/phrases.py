"""Phrases whose words occur together more often than by chance.

Phrases are counted by length.  A phrase can only be frequent if what is left of it without its
first word is, and without its last, and if the hash bucket that it falls into is.  What passes
these tests goes into a trie, kept as a double array: a transition is one addition and one
comparison.  A task moves all positions of its texts on at once, level by level, and counts the
states they end in; the counts are summed over tasks and tries.

Words and phrases are broadcast in blocks of bounded size; beyond one block there are several
passes over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmbridge.llm import sums
from cdmbridge.llm.storage import stored
from cdmbridge.operators import assign_ids

MIN_COUNT = 10
MAX_WORDS = 3
COVERED_PERCENT = 50  # a phrase is dropped if a longer one has this share of its occurrences
VOCABULARY_WORDS = 1_000_000  # sent at once
TRIE_PHRASES = 4_000_000
_BYTES = 4 << 20  # of texts taken together
_PLACES = 1 << 19  # of words looked at together
_MOST_BITS = 30  # of the bitmap of frequent buckets
_PHRASE = "phrase array<int>"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BREAKS = np.isin(np.arange(256), [*b".,;:!?\n\v\f\r"])
_SPACES = np.isin(np.arange(256), [*b" \t"]) | _BREAKS


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of the texts in lower case, for each word its text, and whether it begins a piece.
    Null texts have none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_SPACES[data]
    first, after = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    after[:-1] &= ~inside[1:]
    limits = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]  # words don't go on in the next text
    first[limits] |= inside[limits]
    after[limits - 1] |= inside[limits - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(after) + 1
    owner = np.searchsorted(offsets, starts, "right") - 1
    breaks = np.append(0, np.cumsum(_BREAKS[data], dtype=np.int32))[starts]
    begins = np.ones(len(starts), bool)
    begins[1:] = (owner[1:] != owner[:-1]) | (breaks[1:] != breaks[:-1])
    ends_packed = np.append(0, np.cumsum(ends - starts))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends_packed.astype(np.int64)),
                                             pa.py_buffer(_LOWER[data[inside]]))
    return words, owner, begins


def _by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Slices of about ``_BYTES`` of text in one language each."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            own = batch.filter(pc.equal(batch["lang"], lang))
            size = np.cumsum(pc.fill_null(pc.binary_length(own["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = np.flatnonzero(np.diff(size // _BYTES, prepend=0)).tolist()
            for a, b in zip([0, *cuts], [*cuts, own.num_rows]):
                if b > a:
                    yield lang, own.slice(a, b - a)


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, word, n) for the rows (lang, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, own in _by_lang(batches):
            found = split_words(own["text"])[0].value_counts()
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), found.field(0).cast(pa.string()), found.field(1)],
                                             ["lang", "word", "n"])

    return texts.mapInArrow(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _bytes(numbers: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Rows of numbers as bytes; row i ends before number ``ends[i]``."""
    offsets = np.append(0, ends).astype(np.int64) * 4
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(numbers.astype("<i4"))]).cast(pa.binary())


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All rows' numbers, and where each row ends."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] // 4
    return np.frombuffer(column.buffers()[2] or b"", "<i4")[offsets[0]:offsets[-1]], offsets[1:] - offsets[0]


def numbered_texts(texts: DataFrame, words: DataFrame, block: int = VOCABULARY_WORDS) -> DataFrame:
    """The texts (lang, text) as word numbers ``ids`` (four bytes each), for ``words`` (lang, word, id) with
    dense ids from 0.  Between two pieces stands -1, and so it does for a word that isn't listed."""
    rows, total = texts, words.count()

    def numbering(start: int):
        own: dict[str, dict[str, int]] = {}
        for lang, word, i in words.filter(F.col("id").between(start, start + block - 1)).select("lang", "word", "id").toLocalIterator():
            own.setdefault(lang, {})[word] = i
        sent, last = texts.sparkSession.sparkContext.broadcast(own), start + block >= total

        def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lang, batch in _by_lang(batches):
                found, owner, begins = split_words(batch["text"])
                coded, known = found.dictionary_encode(), sent.value.get(lang, {})
                ids = np.array([*[known.get(w, -1) for w in coded.dictionary.to_pylist()], -1], np.int32)[coded.indices.to_numpy()]
                placed = np.full(len(ids) + int(begins.sum()), -1, np.int32)
                placed[np.arange(len(ids)) + np.cumsum(begins)] = ids
                if "ids" in batch.schema.names:  # numbers from the blocks before
                    placed = np.maximum(placed, _numbers(batch["ids"])[0])
                arrays = _bytes(placed, np.cumsum(np.bincount(owner, 1 + begins, batch.num_rows)))
                yield (pa.RecordBatch.from_arrays([arrays], ["ids"]) if last else
                       pa.RecordBatch.from_arrays([batch["lang"], batch["text"], arrays], ["lang", "text", "ids"]))

        return number, "ids binary" if last else "lang string, text string, ids binary"

    for start in range(0, max(total, 1), block):
        rows = stored(rows.mapInArrow(*numbering(start)), "numbered-texts")
    return rows


class Trie:
    """Phrases of word numbers as a double array, each number read as half bytes from the highest.

    From state s, the half byte h leads to state ``base[s] + h`` if ``check`` names s there.  The
    last state of phrase i ``accepts`` i.
    """

    def __init__(self, phrases: np.ndarray):
        count, self.words = phrases.shape
        self.shifts = range(4 * (int(phrases.max(initial=0)).bit_length() // 4), -1, -4)
        order = np.lexsort(phrases.T[::-1])
        phrases = phrases[order]
        self.base, self.check = np.zeros(16, np.int32), np.full(16, -1, np.int32)
        state, new = np.zeros(count, np.int64), np.arange(count) == 0
        for number in phrases.T:
            for shift in self.shifts:
                half = number >> shift & 15
                first = np.flatnonzero(new)  # of the phrases that share a state
                low, high = half[first], half[np.append(first[1:], count)[:len(first)] - 1]
                room = (high - low + 1).astype(np.int64)
                self.base[state[first]] = len(self.base) + np.cumsum(room) - room - low
                self.base = np.append(self.base, np.zeros(room.sum(), np.int32))
                self.check = np.append(self.check, np.full(room.sum(), -1, np.int32))
                after = self.base[state] + half
                self.check[after] = state
                new = new | np.append(True, half[1:] != half[:-1])[:count]
                state = after
        self.base, self.check = (np.append(x, np.full(16, -1, np.int32)) for x in (self.base, self.check))
        self.accepts = np.full(len(self.base), -1, np.int32)
        self.accepts[state] = order

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases begin in ``ids``, and which."""
        at = np.arange(max(0, len(ids) - self.words + 1))
        state = np.zeros(len(at), np.int32)
        for word in range(self.words):
            known = ids[at + word] >> self.shifts[0]
            known = (known >= 0) & (known < 16)
            at, state = at[known], state[known]
            for shift in self.shifts:
                after = self.base[state] + (ids[at + word] >> shift & 15)
                fits = self.check[after] == state
                at, state = at[fits], after[fits]
        return at, self.accepts[state]


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word numbers and the numbers of the phrases found at every word (of one-word phrases, if there
    are no others), both with -1 at the end of each row, and the places of these ends."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, size = _numbers(batch["ids"])
        found = _numbers(batch["found"])[0] if "found" in batch.schema.names else ids
        cuts = np.flatnonzero(np.diff(size // _PLACES, prepend=0)).tolist()
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if b > a:
                start = size[a - 1] if a else 0
                ends = size[a:b] - start
                own = [np.insert(x[start:size[b - 1]], ends, -1) for x in (ids, found)]
                yield *own, ends + np.arange(len(ends))


def _bucket(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)


def candidates(rows: DataFrame, length: int, min_count: int, vocabulary: int, bits: int) -> DataFrame:
    """The phrases of ``length`` words that may occur ``min_count`` times or more; ``rows`` (ids, found)
    name the frequent phrases that are one word shorter."""
    def keys(ids: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero((found[:-1] >= 0) & (found[1:] >= 0))
        return at, found[at].astype(np.int64) * vocabulary + ids[at + length - 1]

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found, _ in _arrays(batches):
            hit = np.sort(_bucket(keys(ids, found)[1], bits))
            # More than min_count of one bucket don't change whether it is frequent.
            hit = hit[np.append(np.ones(min(min_count, len(hit)), bool), hit[min_count:] != hit[:-min_count])]
            if len(hit):
                edges = np.flatnonzero(np.diff(hit >> 16, prepend=-1, append=-1))
                low = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer((2 * edges).astype(np.int32)),
                                                                          pa.py_buffer(hit.astype("<u2"))])
                yield pa.RecordBatch.from_arrays([pa.array(hit[edges[:-1]] >> 16, pa.int32()), low], ["part", "hits"])

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, hits in zip(batch["part"].to_pylist(), batch["hits"].to_pylist(), strict=True):
                if part not in held:
                    held[part] = np.zeros(1 << 16, np.int64)
                np.add.at(held[part], np.frombuffer(hits, "<u2"), 1)
        for part, n in held.items():
            packed = np.packbits(n >= min_count, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([packed])], ["part", "bits"])

    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 << max(0, bits - 22))
    parts = rows.mapInArrow(buckets, "part int, hits binary").repartition(tasks, "part").mapInArrow(frequent, "part int, bits binary")
    bitmap = np.zeros(1 << (bits - 3), np.uint8)
    for part, held in parts.collect():
        bitmap[part << 13:(part + 1) << 13] = np.frombuffer(held, np.uint8)
    sent = rows.sparkSession.sparkContext.broadcast(bitmap)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found, _ in _arrays(batches):
            at, key = keys(ids, found)
            bucket = _bucket(key, bits)
            some = np.flatnonzero(sent.value[bucket >> 3] >> (bucket & 7).astype(np.uint8) & 1)
            at = at[some][np.unique(key[some], return_index=True)[1]]
            held = ids[at[:, None] + np.arange(length)].ravel()
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * length, held)], ["phrase"])

    return rows.mapInArrow(phrases, _PHRASE).distinct()


def _matrix(phrases: DataFrame, length: int) -> np.ndarray:
    return phrases.select("phrase").toArrow()["phrase"].combine_chunks().flatten().to_numpy().reshape(-1, length)


def counted(rows: DataFrame, listed: DataFrame, length: int, min_count: int, block: int = TRIE_PHRASES) -> DataFrame:
    """(phrase, n) for those of the phrases ``listed`` that occur ``min_count`` times or more in ``rows``."""
    def counting(part: int) -> DataFrame:
        phrases = _matrix(listed.filter(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == part), length)
        trie, spelling = map(rows.sparkSession.sparkContext.broadcast, (Trie(phrases), phrases))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size, np.int64)
            for ids, _, _ in _arrays(batches):
                total += np.bincount(trie.value.find(ids)[1], minlength=size)
            yield from sums.sliced(total)

        def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, counts in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                    n = np.frombuffer(counts, "<i8")
                    some = np.flatnonzero(n >= min_count)
                    held = pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * length, spelling.value[i * sums.SLICE + some].ravel())
                    yield pa.RecordBatch.from_arrays([held, pa.array(n[some])], ["phrase", "n"])

        size = len(phrases)
        # Stored in between, so that no task needs two Python workers.
        total = stored(sums.summed(rows.mapInArrow(count, sums.VECTORS), rows.rdd.getNumPartitions()), "phrase-vectors")
        return total.mapInArrow(spell, f"{_PHRASE}, n bigint")

    blocks = -(-listed.count() // block) or 1
    return reduce(DataFrame.unionByName, map(counting, range(blocks)))


def located(rows: DataFrame, frequent: DataFrame, length: int, block: int = TRIE_PHRASES) -> DataFrame:
    """``rows`` (ids) with ``found``: the number of the phrase of ``frequent`` that begins at each word, or -1."""
    numbered = stored(assign_ids(frequent.select("phrase"), "phrase", id_col="number"), "numbered-phrases")
    total = numbered.count()

    def locating(start: int):
        own = numbered.filter(F.col("number").between(start + 1, start + block)).orderBy("number")
        sent = rows.sparkSession.sparkContext.broadcast(Trie(_matrix(own, length)))

        def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, found, ends in _arrays(batches):
                at, which = sent.value.find(ids)
                found = found.copy() if start else np.full(len(ids), -1, np.int32)
                found[at] = which + start
                yield pa.RecordBatch.from_arrays([_bytes(np.delete(x, ends), ends - np.arange(len(ends))) for x in (ids, found)], ["ids", "found"])

        return locate

    for start in range(0, max(total, 1), block):
        rows = stored(rows.mapInArrow(locating(start), "ids binary, found binary"), "located-phrases")
    return rows


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """(phrase, a, l, r, score) by each phrase's lowest-scoring cut."""
    cuts = phrases.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("phrase", F.lit(1), F.col("k")).alias("left"),
                       F.slice("phrase", F.col("k") + 1, F.size("phrase") - F.col("k")).alias("right"))
    cuts = cuts.join(counts.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left")
    cuts = cuts.join(counts.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right")
    whole = cuts.select("*", *[F.col(c).cast("decimal(15,0)").alias(f"{c}_") for c in "alr"])
    score = whole.select("phrase", "a", "k", "l", "r", F.expr("cast(a_ * a_ * 1000000BD div (l_ * r_) as bigint)").alias("score"))
    best = score.groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return best.select("phrase", "a", "cut.l", "cut.r", "cut.score")


def _uncovered(phrases: DataFrame, percent: int) -> DataFrame:
    """The phrases that no longer one covers with ``percent`` of their occurrences or more."""
    size = F.size("phrase")
    inner = phrases.filter(size > 2).select(F.col("n").alias("outer"), F.explode(F.expr(
        "flatten(transform(sequence(2, size(phrase) - 1), k -> transform(sequence(1, size(phrase) - k + 1), i -> slice(phrase, i, k))))"
    )).alias("phrase")).groupBy("phrase").agg(F.max("outer").alias("outer"))
    return phrases.join(inner, "phrase", "left").filter(
        F.col("outer").isNull() | (100 * F.col("outer") < percent * F.col("n"))).drop("outer")


def collocations(texts: DataFrame, top: int, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, percent: int = COVERED_PERCENT,
                 vocabulary_block: int = VOCABULARY_WORDS, trie_block: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language for the rows (lang, text): lang, rank, phrase, its count
    a, the counts l and r of its two parts at the lowest-scoring cut, the language's words n, and
    the score, a million times a * a / (l * r).

    Without a language, a text counts for ``und``.  Null and empty texts have no words, repeated
    rows count each time, and a language without frequent phrases has no rows.
    """
    texts = texts.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    all_words = stored(word_counts(texts), "word-counts")
    sizes = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = assign_ids(all_words.filter(F.col("n") >= min_count), "lang", ["word"]).withColumn("id", (F.col("id") - 1).cast("int"))
    vocabulary, total = words.count(), sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    texts = rows = numbered_texts(texts, words, vocabulary_block)
    bits = min(max(int(total).bit_length(), 16), _MOST_BITS)
    phrases = None
    for length in range(2, max_words + 1):
        listed = stored(candidates(rows, length, min_count, max(vocabulary, 1), bits), "phrase-candidates")
        level = stored(counted(texts, listed, length, min_count, trie_block), "phrase-counts")
        phrases = level if phrases is None else phrases.unionByName(level)
        if length < max_words:
            rows = located(texts, level, length, trie_block)
    counts = phrases.unionByName(words.select(F.array("id").alias("phrase"), "n"))
    best = _scored(_uncovered(phrases, percent), counts)
    spelled = best.select("phrase", F.posexplode("phrase").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
    spelled = spelled.groupBy("phrase", "lang").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    shown = best.join(spelled, "phrase").select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "l", "r", "score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    first = shown.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return first.join(F.broadcast(sizes), "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
