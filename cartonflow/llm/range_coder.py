"""Context-mixing range coder for token ids.

Ids are cut into blocks of equal length.  All blocks of a segment are coded
side by side: NumPy arrays hold one coder and one model per block, and each
step codes the next id of every block.  A block starts from a fresh model and
can be decoded and checked alone.

The model predicts an id in three orders.  Order 2 and order 1 guess the id
that last followed the same two ids or the same id in the block.  Their guesses
get shares of the code space that adapt to how often such guesses were right,
depending on how long the guess has held.  The rest of the space belongs to
order 0, the frequencies of the ids in the segment.
"""

from __future__ import annotations

import numpy as np

_SHARE_BITS = 12
_FULL = 1 << _SHARE_BITS
_LEAST, _MOST = 32, 64_000  # bounds of a guess's chance, in 65,536ths; some space always stays for order 0
_SLOTS = 1024  # remembered contexts of a block and order
_WORD = np.uint64(32)
_LOW_WORD = np.uint64(0xFFFFFFFF)
_ONE_WORD = np.uint64(1 << 32)


class _Model:
    """Order-2 and order-1 guesses of every block and the shares they get, in two rows of each array."""

    def __init__(self, blocks: int):
        self._table = np.zeros(2 * blocks * _SLOTS, np.int32)  # (symbol + 1) * 8 + times it held
        self._share = np.full(2 * blocks * 8, 2048, np.int32)
        self._slot0 = np.arange(2 * blocks).reshape(2, blocks) * _SLOTS
        self._share0 = np.arange(2 * blocks).reshape(2, blocks) * 8
        self._last, self._older = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Shares of the order-2 and order-1 guesses of the first ``n`` blocks."""
        last = self._last[:n]
        self._at = self._slot0[:, :n].copy()
        self._at[0] += ((last * 40503 + self._older[:n] * 60493) >> 3) & (_SLOTS - 1)
        self._at[1] += last & (_SLOTS - 1)
        self._entry = self._table.take(self._at)
        self._share_at = self._share0[:, :n] + (self._entry & 7)
        self._was = self._share.take(self._share_at)
        second = (self._was[0] >> (16 - _SHARE_BITS)).astype(np.int64)
        return second, (((_FULL - second) * self._was[1]) >> 16) + 1

    def guesses(self) -> np.ndarray:
        self._guess = (self._entry >> 3) - 1
        return self._guess

    def learn(self, n: int, symbol: np.ndarray) -> None:
        right = self._guess == symbol
        self._share[self._share_at] = self._was + ((right * np.int32(_MOST - _LEAST) + np.int32(_LEAST) - self._was) >> 4)
        held = np.minimum(self._entry + 1, self._entry | 7)
        self._table[self._at] = np.where(right, held, ((symbol + 1) << 3).astype(np.int32))
        self._older[:n] = self._last[:n]
        self._last[:n] = symbol


def quantise(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Frequencies of at least 1 that sum to a power of two, and its exponent; for up to 500,000 symbols."""
    bits = min(20, max(14, int(len(counts)).bit_length() + 3))
    spare = (1 << bits) - len(counts)
    freq = 1 + counts.astype(np.int64) * spare // max(1, int(counts.sum()))
    freq[np.argmax(freq)] += (1 << bits) - int(freq.sum())
    return freq, bits


class _Coder:
    """State common to both directions: an interval of 64 bits for every block."""

    def __init__(self, blocks: int):
        self._low = np.zeros(blocks, np.uint64)
        self._range = np.full(blocks, np.iinfo(np.uint64).max, np.uint64)

    def _narrow(self, n: int, part: np.ndarray, start: np.ndarray, width: np.ndarray) -> np.ndarray:
        """Keep a part of each interval; return the blocks whose interval needs another word."""
        self._low[:n] += part * start.astype(np.uint64)
        self._range[:n] = part * width.astype(np.uint64)
        short = np.flatnonzero(self._range[:n] < _ONE_WORD)
        if len(short):
            low, size = self._low[short], self._range[short]
            torn = ((low ^ (low + size)) >> _WORD) != 0  # the upper word isn't settled: cut the interval there
            self._range[short] = np.where(torn, (~low + np.uint64(1)) & _LOW_WORD, size) << _WORD
            self._moved = low
            self._low[short] = low << _WORD
        return short


class _Encoder(_Coder):
    def __init__(self, blocks: int, longest: int):
        super().__init__(blocks)
        self._words = np.zeros((blocks, longest + 4), np.uint32)
        self._used = np.zeros(blocks, np.int64)

    def put(self, n: int, start: np.ndarray, width: np.ndarray, bits: int) -> None:
        short = self._narrow(n, self._range[:n] >> np.uint64(bits), start, width)
        if len(short):
            used = self._used[short]
            if used.max() + 3 > self._words.shape[1]:
                self._words = np.pad(self._words, ((0, 0), (0, self._words.shape[1])))
            self._words[short, used] = self._moved >> _WORD
            self._used[short] = used + 1

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """All words of the blocks one after another, and the number of words of each block."""
        blocks = np.arange(len(self._used))
        self._words[blocks, self._used] = self._low >> _WORD
        self._words[blocks, self._used + 1] = self._low & _LOW_WORD
        used = self._used + 2
        return self._words[np.arange(self._words.shape[1]) < used[:, None]], used


class _Decoder(_Coder):
    def __init__(self, words: np.ndarray, used: np.ndarray):
        super().__init__(len(used))
        self._words = np.append(words, np.zeros(2, np.uint32)).astype(np.uint64)
        self._next = np.cumsum(used) - used + 2
        self._code = (self._words[self._next - 2] << _WORD) | self._words[self._next - 1]

    def peek(self, n: int, bits: int) -> np.ndarray:
        self._part = self._range[:n] >> np.uint64(bits)
        return np.minimum((self._code[:n] - self._low[:n]) // self._part, np.uint64((1 << bits) - 1)).astype(np.int64)

    def take(self, n: int, start: np.ndarray, width: np.ndarray) -> None:
        short = self._narrow(n, self._part, start, width)
        if len(short):
            at = np.minimum(self._next[short], len(self._words) - 1)
            self._code[short] = (self._code[short] << _WORD) | self._words[at]
            self._next[short] += 1


def _active(total: int, block: int) -> tuple[int, int]:
    """Number of blocks, and the length of the last one."""
    blocks = -(-total // block)
    return blocks, total - (blocks - 1) * block


def encode(symbols: np.ndarray, freq: np.ndarray, bits: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Code symbols (indexes into ``freq``) in blocks; return the words and each block's number of words."""
    if not len(symbols):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    blocks, tail = _active(len(symbols), block)
    rows = np.zeros(blocks * block, np.int64)
    rows[: len(symbols)] = symbols
    rows = np.ascontiguousarray(rows.reshape(blocks, block).T)
    start0 = np.cumsum(freq) - freq
    model, coder = _Model(blocks), _Encoder(blocks, block // 2)
    for t in range(block if blocks > 1 else tail):
        n = blocks if t < tail else blocks - 1
        symbol = rows[t, :n]
        second, first = model.predict(n)
        guess2, guess1 = model.guesses()
        is2 = guess2 == symbol
        is1 = (guess1 == symbol) & ~is2
        both = second + first
        rest = _FULL - both
        coder.put(
            n,
            np.where(is2, 0, np.where(is1, second << bits, (both << bits) + rest * start0[symbol])),
            np.where(is2, second << bits, np.where(is1, first << bits, rest * freq[symbol])),
            bits + _SHARE_BITS,
        )
        model.learn(n, symbol)
    return coder.finish()


def decode(words: np.ndarray, used: np.ndarray, total: int, freq: np.ndarray, bits: int, block: int) -> np.ndarray:
    """The ``total`` symbols that ``encode`` was given."""
    if not total:
        return np.zeros(0, np.int64)
    blocks, tail = _active(total, block)
    start0 = np.cumsum(freq) - freq
    symbol_at = np.repeat(np.arange(len(freq), dtype=np.int32), freq)
    rows = np.zeros((block, blocks), np.int64)
    model, coder = _Model(blocks), _Decoder(words, used)
    for t in range(block if blocks > 1 else tail):
        n = blocks if t < tail else blocks - 1
        second, first = model.predict(n)
        guess2, guess1 = model.guesses()
        both = second + first
        rest = _FULL - both
        at = coder.peek(n, bits + _SHARE_BITS)
        is2 = at < second << bits
        hit = at < both << bits
        drawn = symbol_at[np.where(hit, 0, (at - (both << bits)) // rest)]
        symbol = np.where(is2, guess2, np.where(hit, guess1, drawn))
        coder.take(
            n,
            np.where(is2, 0, np.where(hit, second << bits, (both << bits) + rest * start0[symbol])),
            np.where(is2, second << bits, np.where(hit, first << bits, rest * freq[symbol])),
        )
        model.learn(n, symbol)
        rows[t, :n] = symbol
    return rows.T.reshape(-1)[:total]
