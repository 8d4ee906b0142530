"""Chat conversations as token ids for training.

The text form marks every turn: ``<|im_start|>role``, a new line, the text, ``<|im_end|>`` and a
new line.  A turn's text may hold control strings itself.  They are escaped by a backslash after
their first character, and those that look escaped get one more, so unescaping restores any text.

The token form is put together from segments encoded one by one.  The two marks are ids beyond
the tokenizer's vocabulary, which no text can produce.  The loss mask covers the assistant's
texts: a one where such a text begins and a minus one after its end, summed up.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cdmbridge.llm.counts import SPLIT, byte_letters

START, END = "<|im_start|>", "<|im_end|>"
CONTROLS = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_BARE = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROLS))
FORMATTED = "conv_id bigint, ids array<int>, loss array<boolean>"
_REMEMBERED = 400_000  # words per process
READ = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def escape(text: str) -> str:
    return _BARE.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def _header(role: str) -> str:
    """A role on one line."""
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n") + "\n"


def _role(header: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], header))


class ByteTokenizer:
    """A byte-level tokenizer file, and the two reserved ids beyond its vocabulary.

    Such a tokenizer encodes every word (of SPLIT) by itself, so the ids of a word are
    remembered; and each of its ids stands for fixed bytes, so decoding joins those.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        letters = byte_letters()
        vocabulary = self.tokenizer.get_vocab()
        self.start = max(vocabulary.values()) + 1
        self.end = self.start + 1
        self.bytes = [b""] * self.start
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(letters[c] for c in token)
        self.words: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of a text, 4 bytes each."""
        words = SPLIT.findall(text)
        if len(self.words) > _REMEMBERED:
            self.words.clear()
        if new := [w for w in {*words} if w not in self.words]:
            for word, coded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
                self.words[word] = np.array(coded.ids, "<i4").tobytes()
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8")


@cache
def _tokenizer(path: str) -> ByteTokenizer:
    """One for each file and process."""
    return ByteTokenizer(path)


def assemble(turns: list[tuple[str, str]], tokenizer: ByteTokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Ids and loss mask of a conversation, a list of (role, text)."""
    start, end = (np.array(i, "<i4").tobytes() for i in (tokenizer.start, tokenizer.end))
    line, segments, steps = tokenizer.encode("\n"), [], []
    for role, text in turns:
        segments += [start, tokenizer.encode(_header(role)), tokenizer.encode(escape(text)), end, line]
        steps += [0, 0, 1, -1, 0] if role == "assistant" else [0] * 5
    sizes = np.array([len(s) // 4 for s in segments], np.int64)
    change = np.zeros(sizes.sum() + 1, np.int64)
    np.add.at(change, np.cumsum(sizes) - sizes, steps)
    return np.frombuffer(b"".join(segments), "<i4"), np.cumsum(change)[:-1] > 0


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Each conversation of ``turns`` (conv_id, turn, role, text) as one row of token ids and
    loss mask.  ``tokenizer`` is the file of a lossless (byte-level) tokenizer.

    Turns are in ascending order, null first; rows with the same turn in that of role and text,
    repeated rows included.  A null role or text is an empty one.
    """
    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held = _tokenizer(tokenizer), []

        def rows() -> pa.RecordBatch:
            made = [assemble(t, own) for _, t in held]
            return pa.RecordBatch.from_arrays([pa.array([c for c, _ in held], pa.int64()), pa.array([i for i, _ in made], pa.list_(pa.int32())),
                                               pa.array([m for _, m in made], pa.list_(pa.bool_()))], ["conv_id", "ids", "loss"])

        every = (row for batch in batches for row in zip(*[batch[c].to_pylist() for c in ("conv_id", "role", "text")], strict=True))
        for conversation, group in groupby(every, key=lambda row: row[0]):
            held.append((conversation, [(role, text) for _, role, text in group]))
            if len(held) == 500:
                yield rows()
                held = []
        if held:
            yield rows()

    filled = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    return filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(formatted, FORMATTED)


def read_back(ids: np.ndarray, loss: np.ndarray, tokenizer: ByteTokenizer) -> tuple[list[tuple[str, str]], list[str], str]:
    """The turns, the texts under the loss mask and the text form of a formatted conversation."""
    decode = tokenizer.decode
    starts, ends = np.flatnonzero(ids == tokenizer.start), np.flatnonzero(ids == tokenizer.end)
    turns, text = [], []
    for a, b, following in zip(starts, ends, [*starts[1:], len(ids)], strict=True):
        content = decode(ids[a + 1:b])
        header, _, own = content.partition("\n")
        turns.append((_role(header), unescape(own)))
        text += [START, content, END, decode(ids[b + 1:following])]
    edges = np.flatnonzero(np.diff(loss, prepend=False, append=False))
    return turns, [unescape(decode(ids[a:b])) for a, b in zip(edges[::2], edges[1::2], strict=True)], "".join(text)


def digests(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """What can be read back from each formatted conversation, as lengths and SHA-256 digests."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sha = _tokenizer(tokenizer), lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for batch in batches:
            rows = []
            for conversation, ids, loss in zip(*[batch[c] for c in ("conv_id", "ids", "loss")], strict=True):
                turns, learned, text = read_back(ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False), own)
                rows.append((conversation.as_py(), len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)),
                             sum(map(len, learned)), sha("".join(learned)), len(text)))
            names = [c.split()[0] for c in READ.split(", ")]
            kinds = [pa.string() if n.endswith("sha256") else pa.int64() for n in names]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows
                                             else [pa.array([], k) for k in kinds], names)

    return formatted.mapInArrow(read, READ)
