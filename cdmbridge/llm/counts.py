"""Token counts by a finite-state tokenizer.

Byte-pair encoding splits a word in the same way wherever it stands, and the first tokens of a
word's encoding are the encoding of what they cover.  So a word can be read byte by byte: after
each byte, the encoding so far ends in exactly one token that fits the token before it, and only
those places matter where a longer token could still begin.  These places, with the token that
ends at each, are a state; there are finitely many.  A transition is annotated with the tokens
it adds to the count (a byte that completes a longer token may take some back).  The transducer
is deterministic and compiled as texts need it.

Words are told apart by the tokenizer's own splitting rule.  A text is read in chunks.  What a
chunk does is a map from the state before it to the state after it and the tokens counted, and
is known up to its first and last words, which may go on in its neighbours.  Such maps compose,
in any grouping, so they are joined pairwise, as a parallel prefix scan does.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from itertools import zip_longest

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies of this kind split texts into words.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A place where every reading of a text begins a new word: after a letter or a digit, before a space and a letter.
CUT = regex.compile(r"(?<=[\p{L}\p{N}])(?= \p{L})")
CHUNK = 1 << 16
_STATES = 200_000  # compiled transitions and remembered words are dropped beyond this
_WORDS = 400_000


def byte_letters() -> dict[str, int]:
    """The vocabulary file's letter for each byte: printable ones stand for themselves, the
    others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}


class CountingTransducer:
    """Counts the tokens of texts for a byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        split = file["pre_tokenizer"] or {}
        if file["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex"):
            raise ValueError(f"{path}: not a byte-level tokenizer without normalisation")
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = [t["content"] for t in file["added_tokens"]]
        self.special_split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        tokens = {t: i for t, i in file["model"]["vocab"].items() if t not in self.special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        self.rank = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        self.tokens = {as_bytes(t) for t in tokens}
        self.prefixes = {t[:i] for t in self.tokens for i in range(1, len(t) + 1)}
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.words: dict[str, int] = {}
        self._start()

    def _start(self) -> None:
        #: A state is a tuple of places: (bytes read since, token ending there, its count less the present count).
        self.states: dict[tuple, int] = {((b"", b"", 0),): 0}
        self.places: list[tuple] = [((b"", b"", 0),)]
        self.steps: list[dict[int, tuple[int, int]]] = [{}]

    def merge(self, word: bytes) -> list[bytes]:
        """The encoding by definition: again and again, merge the first of the earliest-ranked pairs."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: self.rank.get((parts[i], parts[i + 1]), 1 << 60))
            if (parts[best], parts[best + 1]) not in self.rank:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _fit(self, a: bytes, b: bytes) -> bool:
        """Whether the token ``b`` may follow ``a``: together they are encoded as just these two."""
        if (known := self.fits.get((a, b))) is None:
            if len(self.fits) > 2 * _WORDS:
                self.fits.clear()
            known = self.fits[a, b] = self.merge(a + b) == [x for x in (a, b) if x]
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition for ``byte``: the next state and the tokens added."""
        grown = [(read + bytes((byte,)), token, count) for read, token, count in self.places[state]]
        last, added = next((read, count + 1) for read, token, count in grown if read in self.tokens and self._fit(token, read))
        places = (*[(read, token, count - added) for read, token, count in grown if read in self.prefixes], (b"", last, 0))
        if (new := self.states.get(places)) is None:
            new = self.states[places] = len(self.places)
            self.places.append(places)
            self.steps.append({})
        self.steps[state][byte] = new, added
        return new, added

    def word(self, word: str) -> int:
        """The tokens of one word."""
        if (count := self.words.get(word)) is None:
            if len(self.places) > _STATES:
                self._start()
            if len(self.words) > _WORDS:
                self.words.clear()
            state = count = 0
            for byte in word.encode("utf-8", "surrogatepass"):
                step = self.steps[state].get(byte) or self._compile(state, byte)
                state, count = step[0], count + step[1]
            self.words[word] = count
        return count

    def chunk(self, text: str) -> tuple[str, int | None, str]:
        """What a chunk does to the count: (open start, tokens between, open end).  The start and
        the end may belong to words of the neighbours.  Without a certain cut it is all open."""
        if not (first := CUT.search(text)):
            return text, None, ""
        last = next(m for m in CUT.finditer(text, max(first.end(), len(text) - 200))) if CUT.search(text, max(first.end(), len(text) - 200)) else first
        return text[:first.end()], self._sum(text[first.end():last.end()]), text[last.end():]

    def _sum(self, text: str) -> int:
        known, words = self.words, SPLIT.findall(text)
        counts = [*map(known.get, words)]
        return sum(self.word(w) if c is None else c for w, c in zip(words, counts, strict=True)) if None in counts else sum(counts)

    def join(self, a: tuple[str, int | None, str], b: tuple[str, int | None, str]) -> tuple[str, int | None, str]:
        """What two neighbouring chunks do together."""
        if a[1] is None:
            return a[0] + b[0], b[1], b[2]
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self._sum(a[2] + b[0]) + b[1], b[2]

    def count(self, text: str, chunk: int = CHUNK) -> int:
        """The tokens of a text; strings of special tokens count as one each."""
        total = sum(1 for _ in self.special_split.finditer(text))
        for part in self.special_split.split(text) if total else [text]:
            maps = [self.chunk(part[i:i + chunk]) for i in range(0, len(part), chunk)] if len(part) > chunk else [(part, None, "")]
            while len(maps) > 1:
                maps = [self.join(a, b) if b else a for a, b in zip_longest(maps[::2], maps[1::2])]
            start, between, end = maps[0]
            total += self._sum(start) + (between or 0) + self._sum(end)
        return total


@cache
def transducer(path: str) -> CountingTransducer:
    """One for each file and process."""
    return CountingTransducer(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """For each row (doc_id, text): n_bytes (UTF-8), n_tokens, and over_limit, whether there
    are more than ``limit`` tokens.  A null or empty text has none."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = transducer(tokenizer).count
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            tokens = pa.array([count(t.as_py()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pc.binary_length(texts).cast("int64"), tokens, pc.greater(tokens, limit)],
                                             ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(counted, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
