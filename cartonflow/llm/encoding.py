"""Token ids of whole texts, encoding each distinct word once.

Byte-pair encoders never merge across the border between a word and a space
that follows it, or between a letter and a punctuation mark, so a text can be
cut there, every distinct piece encoded once, and the ids gathered back.  Texts where white space surrounds a
space are encoded in one go, because there a cut could split a white-space
token.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLANK = r"[\s\p{Z}\x0b\x1c-\x1f\x85]"
_UNSAFE_CUT = rf"{_BLANK} (?:{_BLANK}|$)"


def load_spec(path: str) -> str:
    """The tokenizer file's text; it is sent to the executors instead of its path."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start : start + length]`` of every pair."""
    total = int(lengths.sum())
    kind = np.int32 if max(total, len(values)) < 1 << 31 else np.int64
    index = np.repeat((starts - (np.cumsum(lengths) - lengths)).astype(kind), lengths)
    index += np.arange(total, dtype=kind)
    return values[index]


def _ids_of(encodings: list) -> tuple[np.ndarray, np.ndarray]:
    lists = [e.ids for e in encodings]
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, int(lengths.sum())), lengths


def _word_starts(tokenizer) -> np.ndarray | None:
    """For each id, whether it begins with the space before a word; None for tokenizers that drop spaces."""
    if type(tokenizer.pre_tokenizer).__name__ != "ByteLevel" or tokenizer.normalizer is not None:
        return None
    starts = np.zeros(tokenizer.get_vocab_size(), bool)
    for token, number in tokenizer.get_vocab().items():
        starts[number] = token.startswith("\u0120")  # how byte-level vocabularies write a space
    return starts


class TextEncoder:
    """Encodes batches of texts; keeps the ids of recurring words between batches.

    ``remembered`` bounds the words kept, which only saves repeated work.
    """

    def __init__(self, spec: str, remembered: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._word_starts = _word_starts(self._tokenizer)
        self._remembered = remembered
        self._number: dict[str, int] = {}  # of each remembered word; the arrays below hold its ids
        self._starts, self._lengths, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, texts: list[str], at_once: int = 5000) -> tuple[np.ndarray, np.ndarray]:
        """Ids and lengths; encoded a part at a time, as the library's results take much memory."""
        parts = [
            _ids_of(self._tokenizer.encode_batch_fast(texts[at : at + at_once], add_special_tokens=False))
            for at in range(0, len(texts), at_once)
        ]
        if not parts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        return tuple(map(np.concatenate, zip(*parts)))

    def _encode_spaced(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and lengths of words, each after a space; where spaces show in the ids, many words are one text."""
        if self._word_starts is None:
            return self._encode([" " + w for w in words])
        ids, _ = self._encode([" " + " ".join(words[at : at + 500]) for at in range(0, len(words), 500)], at_once=40)
        first = np.flatnonzero(self._word_starts[ids])
        return ids, np.diff(first, append=len(ids))

    def _encode_words(self, words: list[str], seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of each word after a space, as (ids, starts, lengths)."""
        number = np.fromiter(map(self._number.get, words, repeat(-1)), np.int64, len(words))
        fresh, old = np.flatnonzero(number < 0), np.flatnonzero(number >= 0)
        new_ids, new_lengths = self._encode_spaced([words[i] for i in fresh])
        new_starts = np.cumsum(new_lengths) - new_lengths
        starts, lengths = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        starts[fresh], lengths[fresh] = new_starts, new_lengths
        starts[old], lengths[old] = len(new_ids) + self._starts[number[old]], self._lengths[number[old]]
        ids = np.concatenate([new_ids, self._ids])
        learnt = np.flatnonzero(seen[fresh] > 1)[: self._remembered - len(self._number)]
        self._number.update(zip((words[i] for i in fresh[learnt]), range(len(self._number), self._remembered)))
        size = new_lengths[learnt]
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(size) - size])
        self._lengths = np.concatenate([self._lengths, size])
        self._ids = np.concatenate([self._ids, ragged_take(new_ids, new_starts[learnt], size)])
        return ids, starts, lengths

    def _encode_pieces(self, pieces: pa.Array, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``_encode_words``, but a full stop or comma after a letter is encoded apart from its word."""
        marked = pc.or_(pc.ends_with(pieces, "."), pc.ends_with(pieces, ","))
        marked = pc.replace_with_mask(marked, marked, pc.match_substring_regex(pieces.filter(marked), r"\p{L}[.,]$"))
        words = pc.if_else(marked, pc.utf8_slice_codeunits(pieces, 0, -1), pieces).dictionary_encode()
        word = words.indices.to_numpy()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        ids, starts, lengths = self._encode_words(distinct, np.bincount(word, weights=seen))
        mark_ids, mark_lengths = self._encode([".", ","])
        comma = pc.ends_with(pieces, ",").to_numpy(zero_copy_only=False).astype(np.int64)
        mark_starts = len(ids) + comma * mark_lengths[0]
        mark_sizes = np.where(marked.to_numpy(zero_copy_only=False), mark_lengths[comma], 0)
        both = np.stack([lengths[word], mark_sizes], 1)
        ids = ragged_take(np.concatenate([ids, mark_ids]), np.stack([starts[word], mark_starts], 1).reshape(-1), both.reshape(-1))
        total = both.sum(1)
        return ids, np.cumsum(total) - total, total

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and the number of ids of each text.

        A null text counts as empty.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        unsafe = pc.match_substring_regex(texts, _UNSAFE_CUT).to_numpy(zero_copy_only=False)
        whole_ids, whole_lengths = self._encode(texts.filter(pa.array(unsafe)).to_pylist())
        pieces = pc.split_pattern(texts.filter(pa.array(~unsafe)), " ")
        sizes = pc.list_value_length(pieces).to_numpy().astype(np.int64)
        coded = pieces.flatten().dictionary_encode()
        piece = coded.indices.to_numpy().astype(np.int64)
        first = np.cumsum(sizes) - sizes
        is_first = np.zeros(len(piece), bool)
        is_first[first] = True
        ids, starts, lengths = self._encode_pieces(coded.dictionary, np.bincount(piece, minlength=len(coded.dictionary)))
        opening_ids, opening_lengths = self._encode(coded.dictionary.take(pa.array(piece[first])).to_pylist())
        at, size = starts[piece], lengths[piece]
        at[first] = len(ids) + np.cumsum(opening_lengths) - opening_lengths
        size[first] = opening_lengths
        cut_ids = ragged_take(np.concatenate([ids, opening_ids]), at, size)
        cut_lengths = np.add.reduceat(size, first) if len(first) else np.zeros(0, np.int64)
        total = np.empty(len(texts), np.int64)
        total[unsafe], total[~unsafe] = whole_lengths, cut_lengths
        if not unsafe.any():
            return cut_ids, total
        start = np.empty(len(texts), np.int64)
        start[~unsafe] = np.cumsum(cut_lengths) - cut_lengths
        start[unsafe] = len(cut_ids) + np.cumsum(whole_lengths) - whole_lengths
        return ragged_take(np.concatenate([cut_ids, whole_ids]), start, total), total


_encoders: dict[int, TextEncoder] = {}


def encoder_for(spec: str) -> TextEncoder:
    """One encoder per tokenizer file and Python worker."""
    key = zlib.crc32(spec.encode())
    if key not in _encoders:
        _encoders[key] = TextEncoder(spec)
    return _encoders[key]


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text's ids."""
    closed = lengths + 1
    out = np.full(int(closed.sum()), end_id, ids.dtype)
    keep = np.ones(len(out), bool)
    keep[np.cumsum(closed) - 1] = False
    out[keep] = ids
    return out, closed


def gather_batches(batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 8_000_000) -> Iterator[pa.Table]:
    """Join or cut Arrow batches so that each holds about ``target_bytes`` of one text column."""
    waiting, size = [], 0
    for batch in batches:
        step = max(1, int(batch.num_rows * target_bytes / max(1, batch.column(column).nbytes)))
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            waiting.append(part)
            size += part.column(column).nbytes
            if size >= target_bytes:
                yield pa.Table.from_batches(waiting).combine_chunks()
                waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()
        waiting = []
    pa.default_memory_pool().release_unused()  # a worker that waits for its next task needs little


def crc32_of(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4", copy=False).tobytes())
