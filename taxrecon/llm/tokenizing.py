"""Tokenizer files of the `tokenizers` library inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import lru_cache

from taxrecon.llm.frames import MEMORIES

#: At some 200 bytes an entry, a Python worker needs about 150 MB for them.
MEMO_ENTRIES = 700_000


@lru_cache(maxsize=4)
def load(path: str):
    """The tokenizer of a file, once per Python worker; threads are Spark's business."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def encode(path: str, texts: list[str]) -> list[list[int]]:
    """Ids of each text, without begin, end or other added tokens."""
    return [one.ids for one in load(path).encode_batch_fast(texts, add_special_tokens=False)]


class Memo(dict):
    """What a function gives for each string, worked out once and kept while there is room.

    It lives until the Python worker turns to other texts' work (see MEMORIES).  Beyond ``entries`` strings it starts
    afresh, so its memory is bounded and its answers never change.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], entries: int = MEMO_ENTRIES):
        super().__init__()
        self.compute, self.entries = compute, entries
        MEMORIES.append(self)

    def learn(self, strings: set[str]) -> None:
        """Make sure that all of the strings are known."""
        missing = list(strings.difference(self))
        if len(self) + len(missing) > self.entries:
            self.clear()
            missing = list(strings)
        for at in range(0, len(missing), 4096):
            part = missing[at:at + 4096]
            self.update(zip(part, self.compute(part), strict=True))
