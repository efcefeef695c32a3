"""Hashes of words and of runs of words, as arrays."""

from __future__ import annotations

import numpy as np

_ODD = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)]
_MOD = 2**64
_BYTES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_LOWER_BYTES = _BYTES[np.frombuffer(bytes(range(256)).lower(), np.uint8)]

#: For every byte, whether it parts words: ASCII white space, or all of ASCII but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
NO_LETTER_OR_DIGIT = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Texts are hashed in blocks of this many bytes, so a long one needs no larger tables than a short one.
BLOCK = 1 << 16


def words_of(text: str | None) -> list[bytes]:
    """The text's words: runs without ASCII white space, as UTF-8."""
    return (text or "").encode("utf-8", "replace").split()


def _powers(base: int) -> np.ndarray:
    steps = np.full(BLOCK, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_BASE, _INVERSE = int(_ODD[0]), pow(int(_ODD[0]), -1, _MOD)
_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)
_NEXT_UP, _NEXT_DOWN = pow(_BASE, BLOCK, _MOD), pow(_INVERSE, BLOCK, _MOD)


def word_hashes(text: str | None, lower: bool = False, breaks: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """A 64-bit hash for each word, a run of bytes that ``breaks`` does not mark; with ``lower``, A-Z count as a-z.

    All words are hashed at once: with running sums of each byte's random value
    times a power of its place, a word's sum is the difference of two of them.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace") + b" ", np.uint8)
    values = _LOWER_BYTES if lower else _BYTES
    outside, total, up, down = True, 0, 1, 1  # state before the block: its sum so far, and both powers at its start
    sums, starts = [], []
    for at in range(0, len(data), BLOCK):
        block = data[at:at + BLOCK]
        is_break = np.empty(len(block) + 1, bool)
        is_break[0], is_break[1:] = outside, breaks[block]
        places = np.flatnonzero(is_break[1:] != is_break[:-1])
        running = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(values[block] * _UP[:len(block)], out=running[1:])
        sums.append(running[places] * np.uint64(up) + np.uint64(total))
        starts.append(_DOWN[places] * np.uint64(down))
        outside, total = is_break[-1], (total + up * int(running[-1])) % _MOD
        up, down = up * _NEXT_UP % _MOD, down * _NEXT_DOWN % _MOD
    sums, starts = (np.concatenate(x) if len(x) > 1 else x[0] for x in (sums, starts))
    return mixed((sums[1::2] - sums[::2]) * starts[::2])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def run_hashes(hashes: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """One hash for each run of ``length`` consecutive word hashes."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    out, width = np.zeros(len(hashes) - length + 1, np.uint64), 1
    part, at = hashes, 0  # part[i] covers width words from i; doubling builds any length in a few steps
    power = _ODD[which]
    while True:
        if length & width:
            out = out * power + part[at:at + len(out)]
            at += width
        if at == length:
            return mixed(out)
        part, width = part[:-width] * power + part[width:], width * 2
        power = np.uint64(int(power) ** 2 % 2**64)
