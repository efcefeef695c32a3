"""Token ids, the binary store and packing, all held against whole-text encoding."""

import os
import random
import zlib
from array import array

import numpy as np
import pytest
from tokenizers import AddedToken, Tokenizer

from clickpath.llm.packing import best_fit, crossover, pack_documents, pack_lengths
from clickpath.llm.token_ids import TokenEncoder, word_form
from clickpath.llm.token_store import from_planes, read_token_store, to_planes, write_token_store

BYTE, WORD = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))


def whole(path, text):
    return Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("path", [BYTE, WORD])
def test_pieces_give_the_ids_of_whole_texts(path):
    rng, letters = random.Random(4), "ab é'.,!\n  \t5²½_-sŚİß中Ω\x1c\xa0\r"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(3000)]
    encoder = TokenEncoder(open(path, encoding="utf-8").read())
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [array("I", e.ids).tobytes() for e in expected]


@pytest.mark.parametrize("path", [BYTE, WORD])
def test_words_go_straight_to_the_model(path):
    """Made-up words and signs."""
    rng, letters = random.Random(5), "abcXYZéßŁøıɏ"
    texts = ["".join(rng.choice(["", " ", " "]) + "".join(rng.choice(letters) for _ in range(rng.randrange(1, 9))) + rng.choice(["", "", ".", "#", "$%", "&*\n", "'s"])
                     for _ in range(20)) for _ in range(500)]
    encoder = TokenEncoder(open(path, encoding="utf-8").read())
    expected = [array("I", e.ids).tobytes() for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == expected
    encoder = TokenEncoder(open(path, encoding="utf-8").read())
    encoder.tokenizer = None  # the model alone must do
    assert encoder.encode([" some Wörds met once"]) == [array("I", whole(path, " some Wörds met once")).tobytes()]


def test_words_that_are_tokens_of_their_own_are_left_to_the_tokenizer():
    tokenizer = Tokenizer.from_file(BYTE)
    tokenizer.add_tokens([AddedToken("word", normalized=False)])
    assert word_form(tokenizer) is None
    assert TokenEncoder(tokenizer.to_str()).encode([" swords"]) == [array("I", tokenizer.encode(" swords").ids).tobytes()]


@pytest.mark.parametrize("kind", ["byte", "bit"])
@pytest.mark.parametrize("count", [1, 7, 1000])
def test_planes_turn_back(kind, count):
    ids = np.random.default_rng(1).integers(0, 2**32, count, dtype=np.uint32)
    assert (from_planes(to_planes(ids, kind), count, kind) == ids).all()


@pytest.mark.parametrize("kind", ["byte", "bit"])
def test_store_round_trip(spark, odd_docs, scratch, kind):
    write_token_store(odd_docs, scratch, BYTE, plane_kind=kind, block_ids=512, frame_ids=2000)
    rows = sorted(read_token_store(spark, scratch).collect(), key=lambda r: r.start)
    docs = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    assert [r.doc_id for r in rows] == [d.doc_id for d in docs]
    start = 0
    for row, doc in zip(rows, docs):
        ids = array("I", [*whole(BYTE, doc.text or ""), 0])
        assert (row.start, bytes(row.ids)) == (start, ids.tobytes())
        start += len(ids)


def test_store_of_no_documents(spark, no_docs, scratch):
    write_token_store(no_docs, scratch, BYTE)
    assert read_token_store(spark, scratch).count() == 0


def check_places(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_packs_whole_documents(odd_docs, no_docs):
    rows = pack_documents(odd_docs, WORD, capacity=300).collect()
    check_places(rows, 300)
    by_doc = {}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4
        by_doc.setdefault(r.doc_id, set()).add((r.piece, r.start, bytes(r.ids)))
    for doc in odd_docs.collect():
        ids = array("I", [*whole(WORD, doc.text or ""), 1]).tobytes()
        pieces = sorted(by_doc[doc.doc_id])
        assert b"".join(p[2] for p in pieces) == ids and [p[1] for p in pieces] == list(range(0, len(ids) // 4, 300))
    assert pack_documents(no_docs, WORD).count() == 0


def test_packs_close_to_the_least_number_of_sequences(spark):
    rng = random.Random(2)
    lengths = [min(1000, int(rng.expovariate(1 / 180)) + 1) for _ in range(9000)]
    items = spark.createDataFrame(list(enumerate(lengths)), "item long, length int")
    rows = pack_lengths(items, capacity=1000).join(items, "item").collect()
    assert sorted(r.item for r in rows) == list(range(9000))
    assert check_places(rows, 1000) <= -(-sum(lengths) // 1000) + 2


def test_lengths_that_never_fill_a_sequence(spark):
    items = spark.range(9000).selectExpr("id AS item", "600 AS length")
    assert check_places(pack_lengths(items, 1000).join(items, "item").collect(), 1000) == 9000


def test_crossover_keeps_every_piece_once():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 60, 200)
    a, b = (best_fit([], rng.permutation(200).tolist(), lengths, 100) for _ in range(2))
    child = crossover(a, b, lengths, 100, rng)
    assert sorted(p for bin_ in child for p in bin_) == list(range(200))
    assert all(lengths[bin_].sum() <= 100 for bin_ in child)
