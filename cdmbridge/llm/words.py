"""Token ids of whole texts, for tokenizers whose tokens never cross white space.

Such a tokenizer gives a text the ids of its space-separated pieces, one after the other.  So
each piece is encoded once and remembered; a batch of texts costs little more than finding
its different pieces, which Arrow does.  Other tokenizers encode each text as it is.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_REMEMBERED = 700_000  # pieces per process
_LATIN = [chr(i) for i in range(0x41, 0x250) if chr(i).isalpha()]


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class WordTokenizer:
    """A tokenizer file with its remembered pieces."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        probe = "Ab, c.\n\ndéf  1 <x> 's \t."
        self.by_piece = self._ids([probe])[0] == [i for ids in self._ids(re.split("[ \n]", probe)) for i in ids]
        self.letters = self._letters() if self.by_piece else {}
        self.plain = re.compile(f"([{''.join(map(chr, self.letters))}]+)([.,]?)" if self.letters else "(?!)")
        self.known: dict[str, bytes] = {}  # ids as uint32
        self.marks = {m: _packed(self._ids([m])[0]) for m in ("", ".", ",")}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self) -> dict[int, str]:
        """What the tokenizer's model gets to see of each Latin letter, if that is the same
        in every word; nothing if words of letters aren't passed to the model whole."""
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if not normal or not split:
            return {}
        seen = {c: normal.normalize_str(c) for c in _LATIN}
        seen = {c: split.pre_tokenize_str(n)[0][0] for c, n in seen.items() if len(n) == 1 and n.isalpha()}
        whole = "".join(seen)
        parts = split.pre_tokenize_str(normal.normalize_str(whole))
        return {ord(c): x for c, x in seen.items()} if [p for p, _ in parts] == ["".join(seen.values())] else {}

    def _learn(self, pieces: list[str]) -> None:
        """Remember new pieces.  For Latin letters, alone or before one mark, the outcome of the
        tokenizer's normalising and splitting is known, so its model is asked directly."""
        known, model, other = self.known, self.tokenizer.model, []
        plain, letters, words = self.plain.fullmatch, self.letters, {}
        for piece in pieces:
            if m := plain(piece):
                word = m[1].translate(letters)
                if (ids := words.get(word)) is None:
                    ids = words[word] = _packed([t.id for t in model.tokenize(word)])
                known[piece] = ids + self.marks[m[2]]
            else:
                other.append(piece)
        for piece, ids in zip(other, self._ids(other), strict=True):
            known[piece] = _packed(ids)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids (uint32) of all texts, each followed by ``end``, and every text's number
        of ids, ``end`` included.  A null text is an empty one."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        if not self.by_piece:
            ids = [np.array([*i, end], np.uint32) for i in self._ids(texts.to_pylist())]
            return np.concatenate(ids or [np.zeros(0, np.uint32)]), np.array([len(i) for i in ids], np.int64)
        pieces = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = pieces.flatten().dictionary_encode()
        own = coded.dictionary.to_pylist()
        own_ids = [*map(self.known.get, own)]
        if new := [p for p, ids in zip(own, own_ids, strict=True) if ids is None]:
            if len(self.known) > _REMEMBERED:
                self.known.clear()
            self._learn(new)
            own_ids = [self.known[p] if ids is None else ids for p, ids in zip(own, own_ids, strict=True)]
        own_ids.append(_packed([end]))  # one more piece, placed after each text's last
        sizes = np.fromiter(map(len, own_ids), np.int64, len(own_ids)) // 4
        starts = np.cumsum(sizes) - sizes
        bounds = pieces.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        order = np.insert(coded.indices.to_numpy(), bounds[1:], len(own))
        lengths = sizes[order]
        after = np.cumsum(lengths)
        flat = np.frombuffer(b"".join(own_ids), np.uint32)
        ids = flat[np.arange(after[-1] if len(after) else 0) + np.repeat(starts[order] - (after - lengths), lengths)]
        ends = after[bounds[1:] + np.arange(len(texts))] if len(texts) else np.zeros(0, np.int64)
        return ids, np.diff(ends, prepend=0)


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One for each file and process."""
    return WordTokenizer(path)
