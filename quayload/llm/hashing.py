"""Vectorized word hashing for batches of texts, deterministic across machines."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_POWER_CACHE_SIZE = 1 << 19


class HashedWords(NamedTuple):
    """Concatenated word hashes for a batch of texts. Text ``i`` maps to ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def of(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that maps similar 64-bit inputs to unrelated outputs."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and zero-based position within its group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and boundary offsets of the texts, each case-folded and space-padded."""
    padded = [f" {text.casefold()} " for text in texts]
    bounds = np.cumsum([0, *map(len, padded)])
    return np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), bounds


def hash_words(texts: Sequence[str], *, keep_punctuation: bool) -> HashedWords:
    """Hash case-folded words, splitting on whitespace if ``keep_punctuation`` and on non-alphanumerics otherwise."""
    code_points, bounds = to_code_points(texts)
    is_word_char = _word_character_mask(keep_punctuation).take(code_points)
    edges = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
    before_word, last_char = edges[::2], edges[1::2]
    powers, inverses = (
        _cached_powers()
        if len(code_points) <= _POWER_CACHE_SIZE
        else _compute_powers(len(code_points))
    )
    prefix_sums = np.cumsum(code_points * powers[: len(code_points)])
    return HashedWords(
        mix64(
            (prefix_sums[last_char] - prefix_sums[before_word]) * inverses[before_word]
        ),
        np.searchsorted(before_word, bounds),
    )


@cache
def _word_character_mask(keep_punctuation: bool) -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    return (
        ~np.strings.isspace(characters)
        if keep_punctuation
        else np.strings.isalnum(characters)
    )


def _compute_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return successive powers of the odd hash base and of its inverse, modulo 2 ** 64."""
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
    return np.cumprod(np.full(count, GOLDEN_RATIO_64)), np.cumprod(
        np.full(count, inverse)
    )


@cache
def _cached_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_powers(_POWER_CACHE_SIZE)
