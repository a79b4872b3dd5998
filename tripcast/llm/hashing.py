"""Hashing words of many texts at once with numpy."""

from __future__ import annotations

import numpy as np

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(count: int) -> np.ndarray:
    """Powers 0, 1, ... of an odd base, modulo 2**64."""
    base = np.full(count, 0x5851F42D4C957F2D, np.uint64)
    base[:1] = 1
    return np.multiply.accumulate(base)


#: Bytes that end a word: ASCII white space, and everything but letters (non-ASCII bytes count as letters).
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


LETTERLESS = np.ones(256, bool)
LETTERLESS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def word_hashes(data: bytes, breaks: np.ndarray = SPACE,
                prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word in ``data``; words are runs of bytes not in ``breaks``.

    For each length in ``prefixes`` the beginnings of all longer words follow.
    """
    raw = np.frombuffer(data, np.uint8)
    at = np.flatnonzero(~breaks[raw])
    if not len(at):
        return np.zeros(0, np.uint64), at
    opens = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    sizes = np.diff(opens, append=len(at))
    place = np.arange(len(at)) - np.repeat(opens, sizes)
    terms = (raw[at].astype(np.uint64) + np.uint64(1)) * powers(int(sizes.max()))[place]
    hashes, first = [np.add.reduceat(terms, opens) + sizes.astype(np.uint64) * GOLDEN], [at[opens]]
    for length in prefixes:
        longer = opens[sizes > length]
        hashes.append(sum(terms[longer + k] for k in range(length)))
        first.append(at[longer])
    return mix(np.concatenate(hashes)), np.concatenate(first)
