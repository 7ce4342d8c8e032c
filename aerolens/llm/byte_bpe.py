"""Byte-level BPE: texts to token ids and back.

Each piece of text that the split pattern cuts out is encoded for itself. A
piece's encoding has this property: the encoding of every byte prefix ends in
one certain token, and taking that token away leaves the encoding of a shorter
prefix. So one number a byte, the prefix's last token, describes the encoding of
all prefixes. Bytes can then be appended, or cut off and replaced, without
encoding what stands before them again.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# How texts are cut before merging, as published with the vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A task forgets what it remembers once it knows so many pieces.
REMEMBERED = 400_000
# Characters cut into pieces at once.
AT_ONCE = 1 << 20
_NEVER = 1 << 40


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens, one a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class Merges:
    """Which tokens may stand side by side in an encoding."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes = {rank: token for token, rank in ranks.items()}
        self.size = {rank: len(token) for token, rank in ranks.items()}
        self._edges: dict[tuple[int, int], list[tuple[bytes, int, int]] | None] = {}
        self.fits: dict[int, bool] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge makes ``token``, or None if merging its bytes never does."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int, int]] | None:
        """What stands at one edge of the token while it is merged: the part, and from and to which rank."""
        found = self._edges.get((token, side), _NEVER)
        if found == _NEVER:
            found, part, until = [], self.bytes[token], _NEVER
            while len(part) > 1:
                found.append((part, self.ranks[part], until))
                until, halves = self.ranks[part], self._halves(part)
                if halves is None:
                    found = None
                    break
                part = halves[side]
            else:
                found.append((part, -1, until))
            self._edges[token, side] = found
        return found

    def made(self, token: int) -> bool:
        """Whether merging the token's own bytes gives the token."""
        return self._edge(token, 0) is not None

    def fit(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives exactly these two."""
        if len(self.fits) > 4 * REMEMBERED:
            self.fits.clear()
        found = self.fits[left << 32 | right] = self._fit(self._edge(left, 1), self._edge(right, 0))
        return found

    def _fit(self, ends: list | None, starts: list | None) -> bool:
        if ends is None or starts is None:
            return False
        for a, a_from, a_to in ends:
            for b, b_from, b_to in starts:
                if a_from < b_to and b_from < a_to:
                    # Of equal ranks the leftmost pair merges first.
                    rank = self.ranks.get(a + b, _NEVER)
                    if rank < a_to and rank <= b_to and rank != _NEVER:
                        return False
        return True


class Endings:
    """Which tokens end at a byte: an automaton over token prefixes, built as texts need it."""

    def __init__(self, merges: Merges) -> None:
        self.merges = merges
        self._prefixes = {token[:i] for token in merges.ranks for i in range(1, len(token) + 1)}
        self._number = {b"": 0}
        self._state = [b""]
        self.ends: list[list[tuple[int, int]]] = [[]]
        self.next: dict[int, int] = {}

    def step(self, state: int, byte: int) -> int:
        """The longest token prefix that ends with ``byte`` after ``state``."""
        found = self._state[state] + bytes((byte,))
        while found and found not in self._prefixes:
            found = found[1:]
        number = self._number.get(found)
        if number is None:
            number = self._number[found] = len(self._state)
            self._state.append(found)
            ranks = self.merges.ranks
            self.ends.append([(ranks[found[i:]], len(found) - i) for i in range(len(found)) if found[i:] in ranks])
        self.next[state << 8 | byte] = number
        return number


class Piece:
    """A piece's bytes with the last token of each prefix."""

    def __init__(self, endings: Endings, data: bytes = b"") -> None:
        self.endings, self.merges, self.data = endings, endings.merges, b""
        self.last: list[int] = []
        self._states = [0]
        self.append(data)

    def cut(self, size: int) -> None:
        """Keep the first ``size`` bytes."""
        self.data = self.data[:size]
        del self.last[size:], self._states[size + 1 :]

    def append(self, more: bytes) -> None:
        last, states, following, ends = self.last, self._states, self.endings.next.get, self.endings.ends
        known, fit, state, at = self.merges.fits.get, self.merges.fit, self._states[-1], len(self.data)
        for byte in more:
            at += 1
            state = following(state << 8 | byte) or self.endings.step(state, byte)
            for token, size in ends[state]:
                if size == at:
                    fits = self.merges.made(token)
                else:
                    left = last[at - size - 1]
                    fits = known(left << 32 | token)
                    if fits is None:
                        fits = fit(left, token)
                if fits:
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token ends with byte {byte} in {(self.data + more)[:40]!r}")
            states.append(state)
        self.data += more

    def packed(self) -> bytes:
        """The encoding of all bytes as little-endian 32-bit ids."""
        whole = self.merges.ranks.get(self.data)
        if whole is not None:
            return whole.to_bytes(4, "little")
        out, at, last, size = [], len(self.data), self.last, self.merges.size
        while at:
            token = last[at - 1]
            out.append(token.to_bytes(4, "little"))
            at -= size[token]
        return b"".join(reversed(out))


class Encoder:
    """Token ids of whole texts as little-endian 32-bit integers."""

    def __init__(self, merges: Merges, pattern: str = PATTERN) -> None:
        self.endings, self.cut = Endings(merges), regex.compile(pattern).findall
        self._pieces: dict[str, bytes] = {}
        # Whether text can be cut before a space depends on the pattern; the usual one allows it.
        self._by_words = pattern == PATTERN
        self._words: dict[str, bytes | None] = {}

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces in byte order, each from the prefix it shares with the one before."""
        if len(self._pieces) > REMEMBERED:
            self._pieces.clear()
        known, whole, work, before = self._pieces, self.endings.merges.ranks.get, Piece(self.endings), b""
        for data, piece in sorted([(p.encode("utf-8", "surrogatepass"), p) for p in pieces if p not in known]):
            token = whole(data)
            if token is not None:
                known[piece] = token.to_bytes(4, "little")
                continue
            size = 0
            for a, b in zip(data, before):
                if a != b:
                    break
                size += 1
            work.cut(size)
            work.append(data[size:])
            known[piece], before = work.packed(), data

    def _one(self, text: str) -> bytes:
        pieces = self.cut(text)
        self._learn(set(pieces))
        return b"".join([self._pieces[p] for p in pieces])

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self._by_words:
            return [self._one(text) for text in texts]
        # A piece always starts at a space that is followed by something other
        # than white space, so " word" can be looked up whole.
        if len(self._words) > REMEMBERED:
            self._words.clear()
        split = [text.split(" ") for text in texts]
        known = self._words
        new = {word for word in set().union(*(words[1:] for words in split)) if word not in known}
        cut = {word: self.cut(" " + word) if word and not word[0].isspace() else None for word in new}
        self._learn({piece for pieces in cut.values() if pieces for piece in pieces})
        for word, pieces in cut.items():
            self._words[word] = b"".join([self._pieces[p] for p in pieces]) if pieces else None
        out, of = [], self._words.__getitem__
        for text, (first, *rest) in zip(texts, split):
            try:
                out.append((self._one(first) if first else b"") + b"".join(map(of, rest)))
            except TypeError:  # a None: white space after a space
                out.append(self._one(text))
        return out


def text_runs(texts: list[str], size: int = AT_ONCE) -> Iterator[list[str]]:
    """The texts in runs of about ``size`` characters."""
    run, n = [], 0
    for text in texts:
        run.append(text)
        n += len(text)
        if n >= size:
            yield run
            run, n = [], 0
    if run:
        yield run


def _encode(lines: bytes, pattern: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = Merges(parse_ranks(lines))
        encoder = Encoder(merges, pattern)
        size = np.zeros(max(merges.bytes) + 1, np.int64)
        for rank, token in merges.bytes.items():
            size[rank] = len(token)
        start = np.concatenate([[0], np.cumsum(size)])
        table = np.frombuffer(b"".join(merges.bytes.get(i, b"") for i in range(len(size))), np.uint8)
        for batch in batches:
            at = 0
            for texts in text_runs(["" if x is None else x for x in batch["text"].to_pylist()]):
                found = encoder.encode(texts)
                ids = np.frombuffer(b"".join(found), "<i4")
                ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])])
                # Decoding: the bytes of each id's token, one after another.
                byte_ends = np.concatenate([[0], np.cumsum(size[ids])])
                data = table[np.repeat(start[ids] - byte_ends[:-1], size[ids]) + np.arange(byte_ends[-1])]
                decoded = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(byte_ends[ends].astype(np.int32)), pa.py_buffer(data)])
                tokens = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
                rows = batch.slice(at, len(texts))
                yield pa.record_batch([*(rows[name] for name in rows.schema.names if name != "text"), tokens, decoded], [*(n for n in rows.schema.names if n != "text"), "token_ids", "decoded"])
                at += len(texts)

    return run


def encode_documents(docs: DataFrame, ranks_file: str, pattern: str = PATTERN) -> DataFrame:
    """Encode ``text`` and decode the result again.

    ``ranks_file`` holds a vocabulary as ranks (base64 token and rank a line);
    it is read here and travels with the tasks. Special tokens have no meaning:
    their names are ordinary text. Null counts as empty and gives no ids.

    Returns ``doc_id``, ``token_ids`` (array of int) and ``decoded`` (the bytes
    that the ids stand for), a row for each row of ``docs``.
    """
    with open(ranks_file, "rb") as file:
        lines = file.read()
    return docs.select("doc_id", "text").mapInArrow(_encode(lines, pattern), "doc_id long, token_ids array<int>, decoded binary")
