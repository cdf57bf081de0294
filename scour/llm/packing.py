"""Packing examples into training sequences: vector bin packing with a dot-product rule.

A sequence has three limits at once: tokens, segments, and tokens that bear loss. It is
filled with the example whose needs point most in the direction of the room that is left
(the largest dot product of the two vectors, each in shares of the limits). When no whole
example fits any more, one is cut to fill the sequence exactly.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer


#: Characters that stand for the bytes without a visible one in byte-level vocabularies.
BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}


class PieceTokens(dict):
    """Token ids (as bytes) of the parts of words in a byte-level vocabulary."""

    def __init__(self, model):
        super().__init__()
        self._tokenize = model.tokenize

    def __missing__(self, piece: str) -> bytes:
        shown = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_CHARS)
        self[piece] = found = array("I", [token.id for token in self._tokenize(shown)]).tobytes()
        return found


class WordTokens(dict):
    """Token ids (as bytes) of words, each distinct word being tokenized once.

    For tokenizers that never join across white space and drop it. At most ``most_words``
    words are remembered between calls. Plain words of lower-case byte-level vocabularies
    are split here and go straight to the model, which costs a third of a full encoding.
    They are looked up in lower case, once for all texts of a call."""

    def __init__(self, tokenizer_json: str, most_words: int = 400_000):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._most = most_words
        form = json.loads(tokenizer_json)
        steps = (form["pre_tokenizer"] or {}).get("pretokenizers", [])
        lower = {"type": "Lowercase"} in (form["normalizer"] or {}).get("normalizers", [])
        split = lower and [s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["invert"]
        split = split and r"[\p{L}]+" in steps[0]["pattern"]["Regex"]  # which keeps letters together
        self._pieces = regex.compile(steps[0]["pattern"]["Regex"]).findall if split else None
        self._of_piece = PieceTokens(self._tokenizer.model)

    def tokenized(self, words: list[str]) -> list[bytes]:
        """Token ids of new words. Those without special tokens or odd characters are brought into normal form all at once."""
        plain = [bool(self._pieces and w and w.isprintable() and "|" not in w) for w in words]  # special tokens have a bar
        joined = " ".join(compress(words, plain))
        normal = iter(self._tokenizer.normalizer.normalize_str(joined).split(" ") if joined else [])
        of_piece, pieces, encode = self._of_piece, self._pieces, self._tokenizer.encode
        found = []
        for word, is_plain in zip(words, plain, strict=True):
            if not is_plain:
                found.append(array("I", encode(word, add_special_tokens=False).ids).tobytes())
            elif (text := next(normal)).isascii() and text.isalpha():
                found.append(of_piece[text])
            else:
                found.append(b"".join([of_piece[piece] for piece in pieces(text)]))
        return found

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        for known in (self, self._of_piece):
            if len(known) > self._most:
                known.clear()
        every = [t.encode("utf-8", "replace") for t in texts]
        if self._pieces:  # the case of ASCII letters is lost anyway, but for that of special tokens
            every = [t if b"|" in t else t.lower() for t in every]
        words = pc.ascii_split_whitespace(pa.array(every, pa.large_binary()).cast(pa.large_string()))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        tokens = list(map(self.get, distinct))
        new = [i for i, found in enumerate(tokens) if found is None]
        for i, found in zip(new, self.tokenized([distinct[i] for i in new]), strict=True):
            tokens[i] = self[distinct[i]] = found
        # the tokens of each distinct word are taken as often as the word occurs
        n = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
        which = coded.indices.to_numpy()
        sizes = n[which]
        ends = np.cumsum(sizes)
        place = np.repeat((np.cumsum(n) - n)[which] - ends + sizes, sizes) + np.arange(sizes.sum())
        ids = np.frombuffer(b"".join(tokens), np.uint32)[place]
        cuts = np.concatenate(([0], ends))[words.offsets.to_numpy()]
        return [ids[i:j] for i, j in zip(cuts[:-1], cuts[1:], strict=True)]


class Packer:
    """Fills sequences from a pool of waiting examples, of which it keeps ``pool`` at most."""

    def __init__(self, tokens: int, segments: int, loss_tokens: int, pool: int = 512):
        self.limits, self.pool = np.array([tokens, segments, loss_tokens], float), pool
        self.waiting: list[list] = []  # [key, ids, start, first position that bears loss]
        self.needs = np.zeros((0, 3))
        self.sequence: list[tuple] = []
        self.left = self.limits.copy()
        self.number = 0

    def _need(self, piece: list) -> list[float]:
        _, ids, start, loss_from = piece
        return [len(ids) - start, 1, len(ids) - max(start, loss_from)]

    def add(self, examples: list[tuple]) -> Iterator[tuple]:
        """Take in (key, ids, loss_from); yield the pieces of sequences that became full."""
        new = [[key, ids, 0, loss_from] for key, ids, loss_from in examples]
        self.waiting += new
        self.needs = np.vstack([self.needs, [self._need(p) for p in new]]) if new else self.needs
        while len(self.waiting) > self.pool:
            yield from self._place()

    def finish(self) -> Iterator[tuple]:
        """Yield the rest. The last sequence is cut where that leaves powers of two, which need no padding."""
        while self.waiting:
            yield from self._place()
        yield from self._close(powers=True)

    def _place(self) -> Iterator[tuple]:
        score = self.needs @ (self.left / self.limits**2)
        fits = (self.needs <= self.left).all(axis=1)
        if self.left[1] == 1:  # the last segment has to fill the sequence
            fits &= self.needs[:, 0] == self.left[0]
        i = int(np.where(fits, score, -1).argmax()) if fits.any() else int(self.needs[:, 0].argmax())
        key, ids, start, loss_from = piece = self.waiting[i]
        take = int(min(len(ids) - start, self.left[0], max(loss_from - start, 0) + self.left[2]))
        if take > 0:
            self.sequence.append((key, ids, start, take))
            self.left -= [take, 1, max(0, start + take - max(start, loss_from))]
            piece[2] += take
            if piece[2] == len(ids):
                self.waiting[i] = self.waiting[-1]
                self.needs[i] = self.needs[-1]
                self.waiting.pop()
                self.needs = self.needs[:-1]
            else:
                self.needs[i] = self._need(piece)
        if take <= 0 or self.left[0] == 0 or self.left[1] == 0:
            yield from self._close()

    def _close(self, powers: bool = False) -> Iterator[tuple]:
        room = used = int(self.limits[0] - self.left[0])
        if powers and used < self.limits[0]:
            room = 1 << (used.bit_length() - 1) if used else 0
        offset = 0
        for key, ids, start, take in self.sequence:
            while take:
                part = min(take, room - offset)
                yield key, ids, start, part, self.number, offset
                start, take, offset, used = start + part, take - part, offset + part, used - part
                if offset == room:
                    self.number, offset = self.number + 1, 0
                    room = 1 << (used.bit_length() - 1) if used and powers else used
        self.sequence, self.left = [], self.limits.copy()


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    doc_id: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    end_id: int = 1,
    tokens: int = 2048,
    segments: int = 256,
    loss_tokens: int | None = None,
) -> DataFrame:
    """Pieces of examples, placed in sequences within three limits.

    An example is its prompt (if a column is named), its text and ``end_id``; the text and
    the end bear loss. Returns one row per piece: ``doc_id``, ``start`` (ids of the
    example before it), ``length``, ``ids`` (unsigned little-endian 32-bit), ``doc_tokens``
    (ids of the example), ``sequence_id`` and ``offset`` in the sequence. Every id is in
    exactly one piece. A null text is empty and has only its end; repeated rows are packed
    each; an empty table has no pieces. Other columns are ignored.

    Every task packs the rows it reads, so nothing is shuffled and a task that is run again
    gives the same sequences. Its last sequence is cut into powers of two.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        (F.coalesce(F.col(prompt), F.lit("")) if prompt else F.lit("")).alias("prompt"),
    )
    kind = rows.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = WordTokens(tokenizer_json)
        packer = Packer(tokens, segments, loss_tokens or tokens)
        base = TaskContext.get().partitionId() << 40

        def frame(pieces: Iterator[tuple]) -> pd.DataFrame:
            found = [
                (key, start, n, ids[start : start + n].astype("<u4").tobytes(), len(ids), base + number, offset)
                for key, ids, start, n, number, offset in pieces
            ]
            out = pd.DataFrame(found, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            return out.astype({"doc_id": "Int64"}) if kind == "bigint" else out

        for whole in batches:
            for i in range(0, len(whole), 2_000):
                batch = whole.iloc[i : i + 2_000]
                prompts = encode(batch["prompt"].tolist()) if prompt else [np.zeros(0, np.uint32)] * len(batch)
                bodies = encode(batch["text"].tolist())
                examples = [
                    (None if pd.isna(k) else k, np.concatenate([p, b, np.array([end_id], np.uint32)]), len(p))
                    for k, p, b in zip(batch["doc_id"], prompts, bodies, strict=True)
                ]
                for some in range(0, len(examples), 500):
                    yield frame(packer.add(examples[some : some + 500]))
        yield frame(packer.finish())

    return rows.mapInPandas(
        pack, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )
