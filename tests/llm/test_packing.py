"""Packed sequences against the tokenizer itself and a literal search for the best window.

All texts are made up for the tests.
"""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def made_up_rows():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeéß中.,'12") for _ in range(rng.randint(1, 8)))
    texts = [rng.choice([" ", "  ", "\n", " \t"]).join(word() for _ in range(rng.choice([1, 5, 60, 400]))) for _ in range(120)]
    texts += [None, "", " ", "  a  b ", "don't we'll\x1c x \x85 y  z", "one two", "one two", "long text " * 3000]
    return [*enumerate(texts), (0, texts[0]), (None, "no id")]


@pytest.mark.parametrize("window", [64, 1024])
def test_every_token_is_packed_once_without_padding(spark, vocabulary, window):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "1 as ids", "2 as pieces")
    sequences = packing.pack_documents(docs.coalesce(1), vocabulary, window, max_open=20).collect()
    assert len({s.sequence_id for s in sequences}) == len(sequences)
    parts = {}
    for s in sequences:
        ids = np.frombuffer(s.ids, "<u4").tolist()
        assert len(ids) == window or len(ids) < window and len(ids).bit_count() == 1
        assert [p.offset for p in s.pieces] == np.cumsum([0, *(p.length for p in s.pieces)])[:-1].tolist()
        assert sum(p.length for p in s.pieces) == len(ids)
        for p in s.pieces:
            parts.setdefault((p.id, p.start, p.doc_tokens), []).append(ids[p.offset:p.offset + p.length])
    encode = Tokenizer.from_file(vocabulary).encode
    for (doc, text), times in Counter(rows).items():
        expected = encode(text or "", add_special_tokens=False).ids + [0]
        for start, copies in sorted((k[1], v) for k, v in parts.items() if k[0] == doc):
            for found in copies:
                assert found == expected[start:start + len(found)]
        assert sum(len(p) for k, v in parts.items() if k[0] == doc for p in v) == times * len(expected)


def test_documents_go_where_the_sum_of_squares_is_smallest():
    rng, window = random.Random(1), 20
    packer, counts = packing.Packer(window), [0] * (window + 1)
    for k in range(2000):
        size = rng.choice([3, 4, 7, 9, 11, 16])
        after = {}
        for level in range(window + 1 - size):
            if level == 0 or counts[level]:
                c = counts.copy()
                c[level] -= level > 0
                c[level + size] += level + size < window
                after[level] = c
        chosen = packer.level_for(size)
        squares = {level: sum(n * n for n in c) for level, c in after.items()}
        assert squares[chosen] == min(squares.values())
        counts = after[chosen]
        list(packer.add(k, b"\0" * 4 * size))
        assert [int(n) for n in packer.levels[1:window]] == counts[1:window]


def test_texts_without_blanks_and_long_runs_are_safe(spark, vocabulary):
    texts = ["9" * 1_000_000, " " * 1_000_000, "a" * 1_000_000, "word " * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(docs, vocabulary).selectExpr("inline(pieces)").groupBy("id").sum("length").collect()
    encode = Tokenizer.from_file(vocabulary).encode
    assert dict(pieces) == {i: len(encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}


@pytest.mark.parametrize("text", ["one two, three", " one two ", "one  two", "one\n two \tthree", "one\x00 two", "a\x85 b",
                                  "", " ", "end.\nNext line\n"])
def test_pieces_have_the_tokens_of_the_whole_text(vocabulary, text):
    tokenizer = Tokenizer.from_file(vocabulary)
    encode = lambda t: tokenizer.encode(t, add_special_tokens=False).ids
    pieces = packing.split_at_blanks(text)
    assert "".join(pieces) == text
    assert [i for p in pieces for i in encode(p)] == encode(text)


def test_later_tasks_of_a_worker_know_the_words_of_earlier_ones(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        content = file.read()
    packing.shared_encoder(content).encode("some words")
    assert " words" in packing.shared_encoder(content[:1] + content[1:]).known


def test_nothing_to_pack(spark, vocabulary):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0


def test_document_pieces_state_the_tokens_of_each_piece(spark, vocabulary, tmp_path):
    import zlib
    rows = made_up_rows()[:40]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    encode = Tokenizer.from_file(vocabulary).encode
    found = packing.document_pieces(spark, str(tmp_path)).collect()
    ids = {i: encode(t or "", add_special_tokens=False).ids + [0] for i, t in rows}
    for r in found:
        piece = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert (len(piece), zlib.crc32(piece.tobytes()), len(ids[r.doc_id])) == (r.length, r.ids_crc32, r.doc_tokens)
    assert sum(r.length for r in found) == sum(map(len, ids.values()))
