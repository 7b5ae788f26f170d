"""Byte-pair encoding against the tiktoken library, and exact edits."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from starwright.llm.byte_pairs import SPLIT, Encoder, Piece, encode_documents, encoding_digests, read_rank_file


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def both(request):
    data = read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], request.param))
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in data.splitlines())}
    return Encoder(data), tiktoken.Encoding("x", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), data


#: Made-up texts with odd characters.
TEXTS = ["", " ", "Hello world, it's 12345!!", "aaaaaaaaaaaaaaaaaaa", "  \n\n\t x", "Überraschung ñandú çà 中文字符 🙂🙂",
         "<|endoftext|>", "abcabcabcabcabc" * 30, "=" * 300, " 　x\u0000y"]


def random_texts(count):
    pick = random.Random(3)
    for _ in range(count):
        letters = pick.choice(["ab", "the and ing", "eènrst ", "0123456789", "aeiou\n\t '.,!", "añßö中🙂x "])
        yield "".join(pick.choices(letters, k=pick.randrange(1, 60)))


def test_ids_equal_the_library(both):
    ours, library, _ = both
    for text in [*TEXTS, *random_texts(4000)]:
        ids = ours.encode(text)
        assert ids == ",".join(map(str, library.encode_ordinary(text))), text
        assert ours.decode(ids) == text.encode()


def test_appending_and_editing_equal_encoding_anew(both):
    vocabulary, pick = both[0].vocabulary, random.Random(5)
    piece = Piece(vocabulary)
    for text in random_texts(40):
        piece.append(text.encode())
        assert piece.last == Piece(vocabulary, piece.data).last
    for text in random_texts(60):
        start = pick.randrange(len(piece.data))
        redone = piece.replace(start, min(len(piece.data), start + pick.randrange(9)), text.encode())
        assert piece.last == Piece(vocabulary, piece.data).last
        assert redone <= len(piece.data) - start
    start = 5
    assert piece.replace(start, start + 1, b"q") < len(piece.data) / 2


def test_documents(spark, both):
    _, library, data = both
    rows = [(i, t, "clash") for i, t in enumerate([None, *TEXTS, "again", "again"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    expected = {i: library.encode_ordinary(t or "") for i, t, _ in rows}
    assert {r.doc_id: r.token_ids for r in encode_documents(docs, data).collect()} == expected
    for row in encoding_digests(docs, data).collect():
        ids = expected[row.doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((rows[row.doc_id][1] or "").encode()).hexdigest()
    assert encoding_digests(docs.limit(0), data).count() == 0
