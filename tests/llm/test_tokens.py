"""Encoding, counting and token files against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from aerolens.llm.byte_bpe import PATTERN, Encoder, Endings, Merges, Piece, encode_documents, parse_ranks
from aerolens.llm.queries import vocabulary
from aerolens.llm.token_counts import CountedText, count_tokens
from aerolens.llm.token_files import TokenShard, pack, read_token_files, write_token_files

TEXTS = [
    None, "", " ", "  ", "a  b", "b\n \nfoo", "x \n\n  y\t\tz ", "don't we'll 'sa", "日本語 テキスト 混在", "\x1c \x1d", "😀😀 é", "a" * 3000,
    "ab" * 2000 + " " * 500, "1234567 89", "<|endoftext|>", "\r\n\r\n x", "the ration of nations, unbelievably stationed " * 300,
]


@pytest.fixture(scope="module")
def ranks():
    with open(vocabulary("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return parse_ranks(file.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def test_encode_and_decode(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")
    found = {r.doc_id: r for r in encode_documents(docs, vocabulary("byte_bpe_multi_50k.tiktoken")).collect()}
    for i, text in enumerate(TEXTS):
        assert found[i].token_ids == library(text or ""), text
        assert bytes(found[i].decoded) == (text or "").encode()


def test_random_words(ranks, library):
    chance = random.Random(5)
    texts = [" ".join("".join(chance.choice("aeinorstüé'9.") for _ in range(chance.randint(1, 14))) for _ in range(300)) for _ in range(20)]
    found = Encoder(Merges(ranks)).encode(texts)
    assert [np.frombuffer(x, "<i4").tolist() for x in found] == [library(t) for t in texts]


def test_pieces_are_appended_and_cut(ranks):
    endings = Endings(Merges(ranks))
    piece = Piece(endings, b"unbelievable")
    piece.cut(8)
    piece.append(b"ing")
    assert piece.packed() == Piece(endings, b"unbelieving").packed()


def test_counts_follow_edits(library):
    chance, count = random.Random(1), lambda t: len(library(t))
    text = " ".join(chance.choice(["word", "an", "other,", "x\n", "", "don't"]) for _ in range(800))
    counted = CountedText(text, count, segment=64)
    assert counted.total == count(text)
    for _ in range(150):
        start, length, by = chance.randint(0, len(text)), chance.choice([0, 1, 3, 90]), chance.choice(["", " ", "new", " of it ", "\n"])
        text = text[:start] + by + text[start + length :]
        counted.replace(start, length, by)
        assert counted.total == count(text)


def test_edits_in_text_without_spaces(library):
    chance, count = random.Random(3), lambda t: len(library(t))
    text = "".join(chance.choice(["文字", "x9", "'s", "'", "!", "été", "42", "\u3002", "\n", "\x1c"]) for _ in range(20_000))
    counted = CountedText(text, count, segment=64)
    assert counted.total == count(text)
    counted.encoded = 0
    for _ in range(300):
        at, length, by = chance.randrange(len(text)), chance.randrange(4), chance.choice(["", "s", "'", "7", " ", "文"])
        text = text[:at] + by + text[at + length :]
        counted.replace(at, length, by)
    assert counted.total == count(text)
    assert counted.encoded < 300 * 400  # some segments an edit, not the text


def test_masked_counts(spark):
    # Invented contact details.
    text = "ask ann.b@mail.example.org or +1 (555) 010-9999 about 10.0.0.1 " + "and more " * 2000
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    one, two, three = count_tokens(docs, vocabulary("byte_bpe_50k.tiktoken")).orderBy("doc_id").collect()
    assert one.n_masked == 3 and one.n_tokens_masked < one.n_tokens and one.chars_encoded_again < len(text)
    assert two.n_tokens == three.n_tokens == 0


def test_shard_answers():
    ids = np.random.default_rng(2).integers(0, 40, 300_000).astype(np.uint32)
    shard = TokenShard(pack(0, 0, [1], [len(ids)], ids) + b"\n")
    assert (shard.ids() == ids).all()
    for at in (0, 5, 131_072, 299_999):
        assert shard.access(at) == ids[at]
    places = np.flatnonzero(ids == 7)
    assert shard.count(7) == len(places) and shard.count(7, 140_000) == (places < 140_000).sum() and shard.count(99) == 0
    assert [shard.find(7, k) for k in (0, 3_000, len(places) - 1)] == [places[k] for k in (0, 3_000, -1)]


def test_token_files(spark, tmp_dir):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)][::-1], "doc_id long, text string")
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    write_token_files(docs, os.path.join(tmp_dir, "t"), vocabulary("byte_bpe_50k.json"), shard_tokens=1000)
    found, start = {r.doc_id: r for r in read_token_files(spark, os.path.join(tmp_dir, "t")).collect()}, 0
    sums = {r.doc_id: r.ids_crc32 for r in read_token_files(spark, os.path.join(tmp_dir, "t"), with_ids=False).collect()}
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[i].start, found[i].n_tokens, found[i].token_ids) == (start, len(ids), ids)
        assert sums[i] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    write_token_files(docs.limit(0), os.path.join(tmp_dir, "none"), vocabulary("byte_bpe_50k.json"))
    assert read_token_files(spark, os.path.join(tmp_dir, "none")).collect() == []
