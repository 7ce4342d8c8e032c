"""Token ids in binary files that can be searched without unpacking them.

A shard holds the ids of consecutive documents as a wavelet matrix: one plane of
bits for each binary digit of the ids, highest digit first, where each plane
orders the tokens by the digits before it. Counting bits in the planes (rank)
and finding the k-th bit (select) answers which token stands at a place, how
often a token occurs before a place, and where its k-th occurrence is.

File layout, little-endian:

- header: magic ``WVLT``, version, number of planes, bits a block (32-bit each),
  then partition, shard in it, tokens, documents (64-bit each);
- for each document its id, 1 if it has one, and its number of tokens (64-bit each);
- for each plane the number of zeros, and for each block the ones before it and
  the end of its bytes (64-bit each);
- the blocks' bits, each block compressed for itself.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .byte_bpe import text_runs

HEAD = "<4sIII4q"
HEAD_BYTES = struct.calcsize(HEAD)
BLOCK_BITS = 1 << 17
# A shard is closed once it has so many tokens; a longer document has its own.
SHARD_TOKENS = 1 << 20
REMEMBERED = 500_000
WORDS_AT_ONCE = 10_000
END_ID = 0


def pack(partition: int, shard: int, doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """One shard's file."""
    planes = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    squeeze = zstandard.ZstdCompressor(level=1).compress
    table, blocks, end = [], [], 0
    for digit in range(planes - 1, -1, -1):
        bits = (ids >> digit) & 1 == 1
        table.append(len(ids) - int(np.count_nonzero(bits)))
        before = 0
        for start in range(0, len(ids), BLOCK_BITS):
            block = bits[start : start + BLOCK_BITS]
            blocks.append(squeeze(np.packbits(block, bitorder="little").tobytes()))
            end += len(blocks[-1])
            table += [before, end]
            before += int(np.count_nonzero(block))
        ids = np.concatenate([ids[~bits], ids[bits]])
    documents = np.array([[i or 0, i is not None, n] for i, n in zip(doc_ids, lengths)], "<i8")
    head = struct.pack(HEAD, b"WVLT", 1, planes, BLOCK_BITS, partition, shard, len(ids), len(lengths))
    return b"".join([head, documents.tobytes(), np.array(table, "<i8").tobytes(), *blocks])


class TokenShard:
    """A shard's file, opened for reading."""

    def __init__(self, data: bytes) -> None:
        self.data = data
        magic, version, self.planes, self.block, self.partition, self.shard, self.tokens, documents = struct.unpack_from(HEAD, data)
        if magic != b"WVLT" or version != 1:
            raise ValueError("not a token shard")
        self.documents = np.frombuffer(data, "<i8", 3 * documents, HEAD_BYTES).reshape(-1, 3)
        self.blocks = -(-self.tokens // self.block)
        at = HEAD_BYTES + 24 * documents
        table = np.frombuffer(data, "<i8", self.planes * (1 + 2 * self.blocks), at).reshape(self.planes, -1)
        self.zeros, self.before, self.ends = table[:, 0], table[:, 1::2], table[:, 2::2].reshape(-1)
        self.start = at + table.nbytes
        self._open = zstandard.ZstdDecompressor().decompress

    def _bits(self, plane: int, block: int) -> np.ndarray:
        k = plane * self.blocks + block
        data = self.data[self.start + (int(self.ends[k - 1]) if k else 0) : self.start + int(self.ends[k])]
        return np.unpackbits(np.frombuffer(self._open(data), np.uint8), count=min(self.block, self.tokens - block * self.block), bitorder="little")

    def _rank(self, plane: int, at: int) -> int:
        """Ones in the plane before ``at``."""
        block, inside = divmod(at, self.block)
        if block == self.blocks:
            return self.tokens - int(self.zeros[plane])
        return int(self.before[plane, block]) + (int(self._bits(plane, block)[:inside].sum()) if inside else 0)

    def _select(self, plane: int, bit: int, k: int) -> int:
        """Place of the plane's k-th (from 0) bit that equals ``bit``."""
        starts = np.arange(self.blocks) * self.block
        before = self.before[plane] if bit else starts - self.before[plane]
        block = int(np.searchsorted(before, k, "right")) - 1
        return block * self.block + int(np.flatnonzero(self._bits(plane, block) == bit)[k - int(before[block])])

    def access(self, at: int) -> int:
        """The id at a place."""
        if not 0 <= at < self.tokens:
            raise IndexError(at)
        token = 0
        for plane in range(self.planes):
            bit = int(self._bits(plane, at // self.block)[at % self.block])
            ones = self._rank(plane, at)
            at = int(self.zeros[plane]) + ones if bit else at - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, at: int) -> tuple[int, int]:
        """Where the tokens equal to ``token`` start below the last plane, and where those before ``at`` end."""
        start = 0
        for plane in range(self.planes):
            bit = token >> (self.planes - 1 - plane) & 1
            ones = [self._rank(plane, x) for x in (start, at)]
            start, at = (int(self.zeros[plane]) + x for x in ones) if bit else (start - ones[0], at - ones[1])
        return start, at

    def count(self, token: int, at: int | None = None) -> int:
        """How often a token occurs, before place ``at`` if given."""
        if token < 0 or token >> self.planes:
            return 0
        start, end = self._range(token, self.tokens if at is None else min(at, self.tokens))
        return end - start

    def find(self, token: int, k: int) -> int:
        """Place of the token's k-th occurrence, from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError(k)
        at = self._range(token, 0)[0] + k
        for plane in range(self.planes - 1, -1, -1):
            bit = token >> (self.planes - 1 - plane) & 1
            at = self._select(plane, bit, at - int(self.zeros[plane]) if bit else at)
        return at

    def ids(self) -> np.ndarray:
        """All ids in order."""
        out = np.zeros(self.tokens, np.uint32)
        for plane in range(self.planes - 1, -1, -1):
            bits = np.concatenate([self._bits(plane, b) for b in range(self.blocks)] or [np.zeros(0, np.uint8)]).astype(bool)
            zeros, above = int(self.zeros[plane]), np.empty_like(out)
            above[~bits], above[bits] = out[:zeros], out[zeros:] | np.uint32(1 << (self.planes - 1 - plane))
            out = above
        return out


class WordTokenizer:
    """Encodes texts with a byte-level tokenizer, each word with its leading space once."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self._known: dict[str, bytes | None] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        # A token is written with one character for each of its bytes.
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _apart(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word with a space before it, from one text of many words, cut where the spaces are."""
        for at in range(0, len(words), WORDS_AT_ONCE):
            text = " " + " ".join(words[at : at + WORDS_AT_ONCE])
            ids = self._ids([text])[0]
            ends = np.cumsum(self._bytes[np.frombuffer(ids, "<u4")])
            starts = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == 32)
            cuts = [*(4 * np.searchsorted(ends, starts, "right")).tolist(), len(ids)]
            yield from (ids[a:b] for a, b in zip(cuts, cuts[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text.

        The tokenizer never joins a word with the space that follows it, so
        words are encoded apart. Texts with white space after a space are
        encoded whole, as such white space belongs together.
        """
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
        split = [text.split(" ") for text in texts]
        new = [w for w in set().union(*(words[1:] for words in split)) if w not in known]
        apart = [w for w in new if w and not w[0].isspace()]
        known |= dict.fromkeys(new) | dict(zip(apart, self._apart(apart)))
        firsts, out = self._ids([words[0] for words in split]), []
        for text, first, words in zip(texts, firsts, split):
            try:
                out.append(first + b"".join(map(known.__getitem__, words[1:])))
            except TypeError:  # a None
                out += self._ids([text])
        return out


@lru_cache(1)
def _word_tokenizer(definition: str) -> WordTokenizer:
    """One for all tasks of a Python worker, so that later tasks find its words."""
    return WordTokenizer(definition)


def _shards(definition: str, end_id: int, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses all cores
        tokenizer, end, shard = _word_tokenizer(definition), np.array([end_id], "<u4").tobytes(), 0
        doc_ids, held, size = [], [], 0

        def close() -> pa.RecordBatch:
            data = pack(TaskContext.get().partitionId(), shard, doc_ids, [len(x) // 4 for x in held], np.frombuffer(b"".join(held), "<u4"))
            return pa.record_batch([pa.array([data], pa.binary())], ["file"])

        for batch in batches:
            rows = iter(batch["doc_id"].to_pylist())
            for texts in text_runs(["" if x is None else x for x in batch["text"].to_pylist()]):
                for ids in tokenizer.encode(texts):
                    doc_ids.append(next(rows))
                    held.append(ids + end)
                    size += len(held[-1]) // 4
                    if size >= most:
                        yield close()
                        doc_ids, held, size, shard = [], [], 0, shard + 1
        if held:
            yield close()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode the documents in ascending doc_id order, each followed by ``end_id``, into shards in the new folder ``path``.

    Null texts count as empty. A null doc_id comes first.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = rows.mapInArrow(_shards(definition, end_id, shard_tokens), "file binary")
    # A string column holds any bytes, and the text writer stores them as they
    # are, a row a file. The newline that it adds comes after the last block.
    files.select(F.col("file").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(path)


def _read(with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                shard = TokenShard(content.as_py())
                ids, ends = shard.ids(), np.concatenate([[0], np.cumsum(shard.documents[:, 2])])
                if with_ids:
                    last = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.view(np.int32)))
                else:
                    data = ids.astype("<u4").tobytes()
                    last = pa.array([crc32(data[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])], pa.int64())
                n = len(ends) - 1
                columns = {
                    "partition": pa.array(np.full(n, shard.partition)), "shard": pa.array(np.full(n, shard.shard)), "doc_id": pa.array(shard.documents[:, 0], mask=shard.documents[:, 1] == 0),
                    "place": pa.array(ends[:-1]), "n_tokens": pa.array(shard.documents[:, 2]), "token_ids" if with_ids else "ids_crc32": last,
                }
                yield pa.record_batch(list(columns.values()), list(columns))

    return run


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [struct.unpack(HEAD, head.as_py())[4:7] for head in batch["head"]]
        yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*found)] if found else [pa.array([], pa.int64())] * 3, ["partition", "shard", "tokens"])


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents in a folder of shards.

    Returns ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` (end id included) and ``token_ids``, or with ``with_ids`` false
    ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers.
    """
    last = "token_ids array<int>" if with_ids else "ids_crc32 long"
    files = spark.read.format("binaryFile").load(path).select("content")
    rows = files.mapInArrow(_read(with_ids), f"partition long, shard long, doc_id long, place long, n_tokens long, {last}")
    heads = files.select(F.substring("content", 1, HEAD_BYTES).alias("head")).mapInArrow(_heads, "partition long, shard long, tokens long")
    # A row for each shard, of a million tokens or more, not for each document.
    before = Window.orderBy("partition", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = heads.select("partition", "shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return rows.join(starts, ["partition", "shard"]).select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", last.split()[0])
