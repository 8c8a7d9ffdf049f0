"""Token ids, the coder, token files and packing."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartonflow.llm import encoding, packing, range_coder, token_files

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.mark.parametrize("name", FILES)
def test_pieces_encode_like_whole_texts(name, tokenizer_path, direct_ids, odd_texts):
    encoder = encoding.TextEncoder(encoding.load_spec(tokenizer_path(name)), remembered=50)
    for texts in (odd_texts, odd_texts[::-1], ["it's, we'll. don't.", "a.b, c..", "x,", ",", "é, ß."]):
        ids, lengths = encoder.encode(pa.array(texts, pa.string()))
        ends = np.cumsum(lengths)
        assert [ids[e - n : e].tolist() for e, n in zip(ends, lengths)] == [direct_ids(name, t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet="ab ,.\n\t é'1", max_size=40))
def test_any_white_space_encodes_alike(text):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    encoder = encoding.encoder_for(encoding.load_spec(path))
    ids, _ = encoder.encode(pa.array([text, "x"]))
    assert ids[:-1].tolist() == encoder._tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 40), max_size=300), st.integers(1, 64))
def test_coder_round_trip(symbols, block):
    known, index, counts = np.unique(np.array(symbols, np.int64), return_inverse=True, return_counts=True)
    freq, bits = range_coder.quantise(counts) if len(known) else (counts, 0)
    words, used = range_coder.encode(index, freq, bits, block)
    assert known[range_coder.decode(words, used, len(index), freq, bits, block)].tolist() == symbols


def test_coder_shrinks_repeats():
    ids = np.tile(np.arange(60), 200)
    freq, bits = range_coder.quantise(np.bincount(ids))
    words, _ = range_coder.encode(ids, freq, bits, 2048)
    assert len(words) * 32 < len(ids)


def test_damaged_block_is_noticed():
    ids = np.arange(500, dtype=np.uint32) % 7
    segment = bytearray(token_files.pack_segment([1], np.array([500]), ids, 100))
    segment[token_files._HEAD.size + token_files._HEAD.unpack_from(segment)[4] + 3] ^= 1  # in the first coded word
    with pytest.raises(ValueError):
        token_files.unpack_segment(bytes(segment))


def test_files_hold_all_documents_in_order(spark, docs_of, tmp_path, tokenizer_path, direct_ids, odd_texts):
    rows = [(i if i != 4 else None, t, "s") for i, t in enumerate(odd_texts)][::-1]
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs_of(rows).repartition(3), path, tokenizer_path(FILES[0]), block=64)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, 0, 1, 2, 3, 5, 6, 7, 8, 9, 10]
    start = 0
    for r in found:
        want = direct_ids(FILES[0], odd_texts[4 if r["doc_id"] is None else r["doc_id"]]) + [0]
        assert (r["start"], r["n_tokens"], r["ids"]) == (start, len(want), want)
        start += len(want)


def test_empty_tables(spark, docs_of, tmp_path, tokenizer_path):
    token_files.write_token_files(docs_of([]), str(tmp_path / "none"), tokenizer_path(FILES[0]))
    assert token_files.read_token_checksums(spark, str(tmp_path / "none")).count() == 0
    assert packing.pack_documents(docs_of([]), tokenizer_path(FILES[1])).count() == 0


@given(st.lists(st.integers(1, 20), min_size=1, max_size=80))
def test_best_fit_fills_bins_without_gaps(sizes):
    bins, offsets = packing.best_fit(np.array(sizes), 20)
    for b in set(bins.tolist()):
        at = 0
        for i in sorted(np.flatnonzero(bins == b), key=lambda i: offsets[i]):
            assert offsets[i] == at
            at += sizes[i]
        assert at <= 20
    assert len(set(bins.tolist())) <= 11 / 9 * -(-sum(sizes) // 20) * 2


def test_packing_places_every_piece(docs_of, tokenizer_path, direct_ids, odd_texts):
    rows = docs_of(odd_texts * 5).repartition(6)
    packed = packing.pack_documents(rows, tokenizer_path(FILES[1]), capacity=256).collect()
    total = 0
    for i, text in enumerate(odd_texts * 5):
        ids = np.array(direct_ids(FILES[1], text) + [0], "<u4")
        own = sorted((r for r in packed if r["doc_id"] == i), key=lambda r: r["piece"])
        cuts = range(0, len(ids), 256)
        want = [(k, at, len(ids[at : at + 256]), zlib.crc32(ids[at : at + 256].tobytes())) for k, at in enumerate(cuts)]
        assert [(r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in own] == want
        total += len(ids)
    places: dict = {}
    for r in packed:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert len(places) <= -(-total // 256) + 2


def test_documents_are_encoded_and_packed_in_one_python_step(monkeypatch, docs_of, tokenizer_path):
    plans, keep = [], packing.cut_lineage

    def watched(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df, purpose)

    monkeypatch.setattr(packing, "cut_lineage", watched)
    docs = docs_of(["one two", "three", None, ""]).repartition(2)
    encoded = packing.pack_documents(docs, tokenizer_path(FILES[1])).drop("sequence_id", "offset")
    assert [p.count("MapInArrow") for p in plans] == [1, 1]
    pieces = packing.token_pieces(docs, tokenizer_path(FILES[1]))
    assert sorted(encoded.collect()) == sorted(pieces.collect())
    assert packing.pack_pieces(pieces).count() == 4
