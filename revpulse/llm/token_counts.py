"""Token counts that follow edits.

A document's words are grouped into segments, and a binary tree sums the
segments' lengths and token counts. An edit finds its place by walking down the
tree, encodes anew only the segments it touches, and corrects the sums above
them. Segments end at white space, across which the tokenizer never joins
anything, so counts stay those of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.llm.tokens import WordEncoder
from revpulse.worker_cache import once_per_worker

SEGMENT = 512  # characters, at least


def segments(text: str) -> list[str]:
    """Cut a text at spaces into runs of about ``SEGMENT`` characters."""
    cuts, at = [0], 0
    while (at := text.find(" ", at + SEGMENT)) >= 0:
        cuts.append(at)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class CountedText:
    """A text with a tree of its segments' lengths and token counts."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count, self.encoded = count, 0
        self._build(segments(text))

    def _build(self, leaves: list[str]) -> None:
        self.leaves, self.size = leaves, 1 << (len(leaves) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        for i, leaf in enumerate(leaves):
            self.sums[self.size + i] = len(leaf), self._encode(leaf)
        for i in range(self.size - 1, 0, -1):
            self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]

    def _encode(self, text: str) -> int:
        self.encoded += len(text)
        return self.count(text)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def _find(self, at: int) -> tuple[int, int]:
        """The segment that holds character ``at``, and where in it; the end of the text is in the last one."""
        if at >= self.sums[1, 0]:
            last = len(self.leaves) - 1
            return last, len(self.leaves[last]) + min(0, at - int(self.sums[1, 0]))
        node = 1
        while node < self.size:
            node *= 2
            if at >= self.sums[node, 0]:
                at -= int(self.sums[node, 0])
                node += 1
        return node - self.size, at

    def edit(self, at: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``at`` by ``inserted``. Places beyond the end mean the end."""
        at = max(0, min(at, int(self.sums[1, 0])))
        first, start = self._find(at)
        last, stop = self._find(min(at + max(0, removed), int(self.sums[1, 0])))
        text = self.leaves[first][:start] + inserted + self.leaves[last][stop:]
        # A word may now run on into a neighbour: take in what stands on both sides.
        while first and not text.startswith(" "):
            first -= 1
            text = self.leaves[first] + text
        while last + 1 < len(self.leaves) and not self.leaves[last + 1].startswith(" "):
            last += 1
            text += self.leaves[last]
        for i in range(first, last + 1):
            self.leaves[i] = text if i == first else ""
            node = self.size + i
            change = np.array([len(self.leaves[i]), self._encode(text) if i == first else 0]) - self.sums[node]
            while node:
                self.sums[node] += change
                node //= 2


def count_after_edits(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts of every whole text before and after its edits.

    ``docs`` has ``doc_id, text, edits``; edits are an array of ``at, removed,
    inserted`` (characters), applied in order. Returns ``doc_id, n_tokens,
    n_tokens_after, n_chars, n_chars_encoded``: the last is how many characters the
    edits made the tokenizer read again.

    Null and empty texts have no token but can be edited. Null edits are none, and
    a null insertion is empty. Repeated rows are counted each. An empty table gives
    an empty result. Other columns aren't read.
    """
    names = ["doc_id", "n_tokens", "n_tokens_after", "n_chars", "n_chars_encoded"]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker(("word encoder", tokenizer), lambda: WordEncoder(tokenizer))
        for batch in batches:
            rows = []
            for doc_id, text, edits in zip(*(c.to_pylist() for c in batch.columns)):
                counted = CountedText(text or "", lambda t: len(encoder.encode_text(t.encode())) // 4)
                before, size = counted.tokens, counted.encoded
                for e in edits or ():
                    counted.edit(e["at"], e["removed"], e["inserted"] or "")
                rows.append((doc_id, before, counted.tokens, size, counted.encoded - size))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "edits").mapInArrow(
        follow, ", ".join(f"{n} long" for n in names))


def default_tokenizer() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
