"""Token counts that follow edits.

A document is cut into segments of a few kilobytes, each starting where the
split pattern always starts a new piece: at a space after something else than
white space, or between letters, digits and other signs. A tree over the segments holds the sums of characters and tokens. An
edit finds its segments by character sums, encodes those anew and renews the
sums above them; all other segments keep their counts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from .byte_bpe import PATTERN, parse_ranks

SEGMENT_CHARS = 2_048
# Borders of pieces under any pattern that joins a space to the word after it, and under the usual one.
SPACES = regex.compile(r"(?<=\S)(?= )")
BORDERS = regex.compile(r"(?<=\S)(?= )|(?<=\p{L})(?=[^\s\p{L}])|(?<=\p{N})(?=[^\s\p{N}])|(?<=[^\s\p{L}\p{N}'])(?=[\p{L}\p{N}])")

# Personal data and what stands in for it.
MASKS = {
    r"[\w.+-]*@[\w-]+(?:\.[\w-]+)+": "<email>",
    r"\b\d{1,3}(?:\.\d{1,3}){3}\b": "<ip>",
    r"\+?\d[\d ().-]{8,}\d": "<number>",
}


class CountedText:
    """A text whose token count is kept up to date while it is edited."""

    def __init__(self, text: str, count: Callable[[str], int], segment: int = SEGMENT_CHARS, borders: regex.Pattern = BORDERS) -> None:
        self.count, self.encoded, self.borders = count, 0, borders
        self.parts, at = [], 0
        while len(text) - at > segment:
            cut = borders.search(text, at + segment)
            if cut is None:
                break
            self.parts.append(text[at : cut.start()])
            at = cut.start()
        self.parts.append(text[at:])
        # Node i has children 2i and 2i + 1; the segments are the last level.
        self.leaves = 1 << (len(self.parts) - 1).bit_length()
        self.parts += [""] * (self.leaves - len(self.parts))
        self.chars, self.tokens = [0] * (2 * self.leaves), [0] * (2 * self.leaves)
        for i in range(self.leaves):
            self._renew(i)
        for node in range(self.leaves - 1, 0, -1):
            self._add(node)

    def _add(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _renew(self, leaf: int) -> None:
        part = self.parts[leaf]
        self.encoded += len(part)
        self.chars[self.leaves + leaf], self.tokens[self.leaves + leaf] = len(part), self.count(part) if part else 0

    @property
    def total(self) -> int:
        return self.tokens[1]

    def _leaf(self, at: int) -> tuple[int, int]:
        """The segment that holds character ``at`` (the last one for the end), and the place in it."""
        node = 1
        while node < self.leaves:
            node *= 2
            if at >= self.chars[node] and self.chars[node + 1]:
                at -= self.chars[node]
                node += 1
        return node - self.leaves, at

    def replace(self, start: int, length: int, by: str) -> None:
        """Put ``by`` in place of ``length`` characters from ``start``."""
        size = self.chars[1]
        start = min(max(start, 0), size)
        first, inside = self._leaf(start)
        last, end = self._leaf(min(start + max(length, 0), size))
        touched = list(range(first, last + 1))
        text = self.parts[first][:inside] + by + self.parts[last][end:]
        # Context: a border may be none between the new neighbours.
        while (before := next((i for i in range(touched[0] - 1, -1, -1) if self.parts[i]), None)) is not None and not self.borders.match(self.parts[before][-1] + text[:1], 1):
            touched, text = [before, *touched], self.parts[before] + text
        while (after := next((i for i in range(touched[-1] + 1, self.leaves) if self.parts[i]), None)) is not None and not (text and self.borders.match(text[-1] + self.parts[after][0], 1)):
            touched, text = [*touched, after], text + self.parts[after]
        for i in range(touched[0], touched[-1] + 1):
            self.parts[i] = text if i == touched[0] else ""
            self._renew(i)
        for node in sorted({(self.leaves + i) >> up for i in range(touched[0], touched[-1] + 1) for up in range(1, self.leaves.bit_length())}, reverse=True):
            self._add(node)


def find_masks(text: str, masks: list[tuple[re.Pattern, str]]) -> list[tuple[int, int, str]]:
    """Non-overlapping places to mask, in text order; of overlapping ones the first and longest."""
    found = sorted((m.start(), m.start() - m.end(), by) for pattern, by in masks for m in pattern.finditer(text))
    out, end = [], 0
    for start, less, by in found:
        if start >= end:
            out.append((start, -less, by))
            end = start - less
    return out


def _count(lines: bytes, pattern: str, masks: dict[str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=parse_ranks(lines), special_tokens={}).encode_ordinary
        patterns = [(re.compile(p), by) for p, by in masks.items()]
        borders = BORDERS if pattern == PATTERN else SPACES
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                counted = CountedText(text, lambda part: len(encode(part)), borders=borders)
                before, read = counted.total, counted.encoded
                edits = find_masks(text, patterns)
                for start, length, by in reversed(edits):  # from the end, so that places stay right
                    counted.replace(start, length, by)
                rows.append((before, counted.total, len(edits), counted.encoded - read))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_tokens", "n_tokens_masked", "n_masked", "chars_encoded_again"])

    return run


def count_tokens(docs: DataFrame, ranks_file: str, masks: dict[str, str] = MASKS, pattern: str = PATTERN) -> DataFrame:
    """Count each document's tokens before and after masking personal data.

    ``masks`` maps patterns to what replaces their matches. Only segments with
    a match are encoded a second time.

    Returns a row per row of ``docs``: ``doc_id``, ``n_tokens``,
    ``n_tokens_masked``, ``n_masked`` (replacements) and
    ``chars_encoded_again``. Null and empty texts have no tokens.
    """
    with open(ranks_file, "rb") as file:
        lines = file.read()
    schema = "doc_id long, n_tokens long, n_tokens_masked long, n_masked long, chars_encoded_again long"
    return docs.select("doc_id", "text").mapInArrow(_count(lines, pattern, masks), schema)
