"""Best-fit packing of tokenized documents into sequences of a fixed length.

Only the lengths matter for where a document goes, and there are at most
``capacity`` of them.  So the plan is made from the number of pieces of each
length: large pieces (over a third of the capacity) go first, at most two to a
sequence, each of the longest paired with the longest that still fits; smaller
pieces then fill the tightest gap that takes them.  A whole class of equal
sequences is handled in one step, so the plan has a few thousand entries however
many documents there are.  Spark numbers the pieces of each length and each one
looks up its place.
"""

from __future__ import annotations

import struct
import zlib
from array import array
from bisect import bisect_left, insort
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrecon.llm.frames import add_text_columns, numbered, written
from taxrecon.llm.tokenizing import Memo, encode, load

CAPACITY = 4096
END_OF_DOCUMENT = 1
BATCH_CHARS = 2_000_000

#: White space to Python's split() that the tokenizers may take for a symbol.
SEPARATORS = "\x1c\x1d\x1e\x1f"

PIECES = "pieces array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint,ids:binary>>"


def _id_bytes(path: str, texts: list[str]) -> list[bytes]:
    return [array("I", ids).tobytes() for ids in encode(path, texts)]


@lru_cache(maxsize=4096)
def _stops(path: str, signs: str) -> bytes:
    return _id_bytes(path, [signs])[0]


def _word_bytes(path: str, words: list[str]) -> list[bytes]:
    """Ids of single words.

    ASCII letters and the full stops or commas after them are tokenized apart, and
    nothing but their case is normalized, so the BPE model can be asked directly.
    """
    tokenize, out, others = load(path).model.tokenize, [], []
    for word in words:
        letters = word.rstrip(".,")
        if letters.isascii() and letters.isalpha():
            ids = array("I", [token.id for token in tokenize(letters.lower())]).tobytes()
            out.append(ids if letters == word else ids + _stops(path, word[len(letters):]))
        else:
            others.append(len(out))
            out.append(b"")
    for at, ids in zip(others, _id_bytes(path, [words[at] for at in others]), strict=True):
        out[at] = ids
    return out


@lru_cache(maxsize=2)
def _words(path: str) -> Memo:
    return Memo(partial(_word_bytes, path))


def token_bytes(path: str, texts: list[str]) -> list[bytes]:
    """Ids of each text as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space, as the ids of a text are then those of
    its words one after another; each word is encoded once.
    """
    words, split = _words(path), []
    for text in texts:
        odd = any(sign in text for sign in SEPARATORS)
        split.append(None if odd else text.split())
    words.learn(set().union(*(one for one in split if one)))
    return [_id_bytes(path, [text])[0] if one is None else b"".join(map(words.__getitem__, one))
            for text, one in zip(texts, split, strict=True)]


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, with_ids: bool = True,
                     keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """One row per piece: the document's columns, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` and ``ids``.

    A document is the ids of its text and the end token.  One of over ``capacity``
    tokens is cut into pieces of that length, of which the last may be shorter.  A
    null or empty text is the end token alone.  ``ids`` (binary, little-endian
    unsigned 32-bit) is left out without ``with_ids``.
    """
    end, step = struct.pack("<I", END_OF_DOCUMENT), 4 * capacity

    def compute(column: pa.Array) -> list:
        texts, out, start, size = [one or "" for one in column.to_pylist()], [], 0, 0
        for at, one in enumerate(texts):
            size += len(one)
            if size >= BATCH_CHARS or at == len(texts) - 1:
                for ids in token_bytes(tokenizer_path, texts[start:at + 1]):
                    ids += end
                    parts = [ids[cut:cut + step] for cut in range(0, len(ids), step)]
                    out.append([{"piece": k, "start": k * capacity, "length": len(part) // 4, "ids_crc32": zlib.crc32(part),
                                 "ids": part if with_ids else None} for k, part in enumerate(parts)])
                start, size = at + 1, 0
        return [out]

    added = ["piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    rows = add_text_columns(docs, PIECES, compute, keep, text, remembers=True).withColumn("__piece", F.explode("pieces")).drop("pieces")
    return rows.select(*[F.col(f"`{name}`") for name in rows.columns if name not in added and name != "__piece"],
                       *[F.col("__piece")[name].alias(name) for name in added])


def plan_sequences(lengths: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first number, count, first sequence, offset).

    The pieces numbered ``first number`` and up take the sequences from ``first
    sequence`` on, one each, at that offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    plan, taken, sequences = [], dict.fromkeys(lengths, 0), 0

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if not gaps.get(gap):
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, count))

    def put(length: int, first: int, count: int, offset: int) -> None:
        plan.append((length, taken[length], count, first, offset))
        taken[length] += count

    def fill(length: int) -> None:
        """Place all that is left of a length, tightest gaps first, then in new sequences."""
        nonlocal sequences
        while left := lengths[length] - taken[length]:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
            else:
                gap, first, count = capacity, sequences, -(-left // (capacity // length))
                sequences += count
            for layer in range(gap // length):
                some = min(count, lengths[length] - taken[length])
                if some:
                    put(length, first, some, capacity - gap + layer * length)
                if some < count:
                    leave(gap - layer * length, first + some, count - some)
                count = some
            leave(gap % length, first, count)

    large = sorted(length for length in lengths if 3 * length > capacity)
    for length in reversed(large):
        while left := lengths[length] - taken[length]:
            partner = next((other for other in reversed(large[:bisect_left(large, capacity - length + 1)])
                            if lengths[other] - taken[other] > (other == length)), None)
            if partner is None:
                put(length, sequences, left, 0)
                leave(capacity - length, sequences, left)
                sequences += left
                break
            count = left // 2 if partner == length else min(left, lengths[partner] - taken[partner])
            put(length, sequences, count, 0)
            put(partner, sequences, count, length)
            leave(capacity - length - partner, sequences, count)
            sequences += count
    for length in sorted((length for length in lengths if 3 * length <= capacity), reverse=True):
        fill(length)
    return plan


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (bigint) to rows with a ``length`` of 1 to ``capacity``.

    The pieces of a sequence lie gaplessly from offset 0.  ``order`` names columns
    that tell the pieces apart; rows equal in them are interchangeable.  ``pieces``
    is read twice and should be a written table.  An empty table stays empty.
    """
    lengths = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = np.array(sorted(plan_sequences(lengths, capacity)), np.int64).reshape(-1, 5)
    bounds = plan[:, 0] << 44 | plan[:, 1]
    names = [name for name in pieces.columns if name not in ("sequence_id", "offset")]

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
        entry = plan[np.searchsorted(bounds, length << 44 | number, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(entry[:, 3] + number - entry[:, 1]), pa.array(entry[:, 4])], ["sequence_id", "offset"])

    rows = numbered(pieces.select(*names), "length", order, "__number")
    rows = rows.withColumn("__place", place(F.col("length").cast("bigint"), F.col("__number").cast("bigint")))
    return rows.select(*[F.col(f"`{name}`") for name in names], "__place.sequence_id", "__place.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, with_ids: bool = True,
                   keep: list[str] | None = None) -> DataFrame:
    """Tokenize documents and pack them into as few sequences of ``capacity`` tokens as best fit finds.

    Returns the pieces with their places, see ``tokenized_pieces`` and ``pack``.
    """
    pieces = written(tokenized_pieces(docs, tokenizer_path, capacity, with_ids, keep), "token-pieces")
    order = [name for name in (["doc_id"] if "doc_id" in pieces.columns else []) + ["piece", "ids_crc32"]]
    return pack(pieces, order, capacity)
