"""Encode full texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Token ids are serialized as unsigned little-endian 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Default number of words whose token ids each worker caches (about 100 MB).
WORD_CACHE_SIZE = 690_000

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = " It's  a\ttest,\n\nisn't it? 12 345 naïve ÉTÉ ...end "


@dataclass(frozen=True)
class Encoding:
    """A tokenizer and the EOS token (``end_id``) appended to every document. No other special tokens are added.

    Set ``by_word`` if the tokenizer discards whitespace and tokenizes each word independently. Each worker then caches
    the token ids per word, which gives the same result several times faster. ``remembered_words`` is the cache size:
    lowering it saves memory at the cost of speed and never changes the output.
    """

    definition: Broadcast[str]
    end_id: int
    by_word: bool
    remembered_words: int

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        filename: str,
        *,
        end_id: int,
        by_word: bool = False,
        remembered_words: int = WORD_CACHE_SIZE,
        folder: str | None = None,
    ) -> Encoding:
        """Read ``filename`` from ``folder`` (default: ``$TOKENIZER_DIR``) and broadcast it to the executors."""
        definition = Path(
            folder or os.environ.get("TOKENIZER_DIR", "."), filename
        ).read_text(encoding="utf-8")
        encode = partial(_encode, _load_tokenizer(definition))
        if by_word and encode(_PROBE_TEXT.encode()) != b"".join(
            map(encode, _PROBE_TEXT.encode().split())
        ):
            raise ValueError(
                f"{filename} depends on white space, so it cannot encode word by word"
            )
        return cls(
            spark.sparkContext.broadcast(definition), end_id, by_word, remembered_words
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count per text, including the EOS token."""
        encode = _build_encoder(
            self.definition.value, self.by_word, self.remembered_words
        )
        eos = _pack_ids([self.end_id])
        encoded = [encode(text) + eos for text in texts.cast(pa.binary()).to_pylist()]
        counts = (
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_TYPE.itemsize
        )
        return np.frombuffer(b"".join(encoded), ID_TYPE), counts


class _WordIdCache(dict[bytes, bytes]):
    """A bounded cache of token ids per word that encodes the word on a cache miss."""

    def __init__(self, encode: Callable[[bytes], bytes], capacity: int) -> None:
        self._encode = encode
        self._capacity = capacity

    def __missing__(self, word: bytes) -> bytes:
        # Frequent words tend to be cached early, so evict the most recently inserted half.
        if len(self) >= self._capacity:
            for _ in range(len(self) // 2):
                self.popitem()
        ids = self._encode(word)
        if len(word) <= 32:
            self[word] = ids
        return ids


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _pack_ids(tokenizer.encode(text.decode(), add_special_tokens=False).ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _build_word_encoder(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
    """Build a single-word encoder with a fast path for Latin letters and an optional trailing punctuation mark.

    Normalization and pre-tokenization dominate the cost of encoding a word, so the fast path precomputes each letter's
    normalized form and calls the tokenizer's model directly. Falls back to ``_encode`` if the two paths disagree on
    any probe word.
    """
    slow_encode = partial(_encode, tokenizer)
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return slow_encode
    splits = {
        c: tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(c)
        )
        for c in _LATIN_LETTERS
    }
    char_map = str.maketrans(
        {letter: pieces[0][0] for letter, pieces in splits.items() if len(pieces) == 1}
    )
    letters = "".join(map(chr, char_map))
    match_word = re.compile(f"([{letters}]+)([{_PUNCTUATION}]?)").fullmatch
    tokenize = tokenizer.model.tokenize
    suffix_ids = {
        suffix: slow_encode(suffix.encode()) for suffix in ("", *_PUNCTUATION)
    }

    def fast_encode(word: bytes) -> bytes:
        if not (match := match_word(word.decode())):
            return slow_encode(word)
        return (
            _pack_ids([token.id for token in tokenize(match[1].translate(char_map))])
            + suffix_ids[match[2]]
        )

    probes = [
        f"{stem}{suffix}".encode()
        for stem in (letters, letters[::-1], "a", "Word")
        for suffix in suffix_ids
    ]
    return (
        fast_encode
        if all(fast_encode(probe) == slow_encode(probe) for probe in probes)
        else slow_encode
    )


@lru_cache(maxsize=1)
def _build_encoder(
    definition: str, by_word: bool, remembered_words: int
) -> Callable[[bytes], bytes]:
    if not by_word:
        return partial(_encode, _load_tokenizer(definition))
    encode_word = _WordIdCache(
        _build_word_encoder(_load_tokenizer(definition)), remembered_words
    ).__getitem__
    return lambda text: b"".join(map(encode_word, text.split()))
