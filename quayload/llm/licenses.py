"""Detect license declarations using conditional compression.

The context window around each cue (a license keyword) is compressed once per template, using the template as a raw
Zstandard dictionary. A window that contains the template compresses better, so templates are ranked by bytes saved.
Compression cannot distinguish version 2 from version 3, so candidate templates are then diffed against the window word
by word, and the differences are reported.

Documents without a cue are filtered out in the JVM. The rest are scanned in one pass, without a shuffle.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, exists, lower

from quayload.llm.frames import select_texts
from quayload.llm.license_templates import (
    LICENSE_KEYWORDS,
    DISTINGUISHING_WORDS,
    TEMPLATES,
    Template,
)
from quayload.llm.tasks import Batches, arrow_schema, map_texts

_SCHEMA = (
    "doc_id long, license string, form string, start long, end long, saved_bytes int, compression_rank int, "
    "similarity double, missing_words string, added_words string, confirmed boolean"
)
_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
# Lower levels use greedy matching, which can miss the savings from a short template.
_COMPRESSION_LEVEL = 15


class Finding(NamedTuple):
    """A license declaration at character offsets ``[start, end)``, with its differences from the template."""

    license: str
    form: str
    start: int
    end: int
    saved_bytes: int
    compression_rank: int
    similarity: float
    missing_words: str
    added_words: str
    confirmed: bool


def scan(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Return one row per license declaration, with ``doc_id`` and the fields of ``Finding``.

    Matching ignores case, whitespace and punctuation. A declaration is reported when its word-level similarity is at
    least ``min_similarity``, and is ``confirmed`` unless it differs in a word that distinguishes licenses. Ties between
    templates are broken by most bytes saved, then by template order.

    Texts are never truncated. Texts without a declaration, including null and empty texts, produce no rows. Duplicate
    rows and null ids are processed normally, and extra columns are ignored.
    """
    cues = [cue.lower() for cue in cues]
    if licenses_without_cue := [
        t.license for t in templates if not any(cue in t.text.lower() for cue in cues)
    ]:
        raise ValueError(
            f"no cue leads to the templates of {', '.join(licenses_without_cue)}"
        )
    schema = arrow_schema(_SCHEMA)

    def scan_batches(batches: Batches) -> Batches:
        scanner = Scanner(templates, cues, min_similarity)
        for batch in batches:
            rows = [
                {"doc_id": doc["doc_id"], **finding._asdict()}
                for doc in batch.to_pylist()
                for finding in scanner.findings(doc["text"])
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    lowercase_text = array(lower("text"))
    has_cue = exists(
        lowercase_text,
        lambda text: reduce(operator.or_, (text.contains(cue) for cue in cues)),
    )
    return map_texts(select_texts(docs).filter(has_cue), scan_batches, _SCHEMA)


class Scanner:
    """Match texts against license templates that are compiled once per task."""

    def __init__(
        self, templates: Sequence[Template], cues: Sequence[str], min_similarity: float
    ) -> None:
        self._wordings = [_CompiledTemplate(template) for template in templates]
        self._cue = re.compile("|".join(map(re.escape, cues)), re.IGNORECASE)
        self._min_similarity = min_similarity
        # Use an empty template as the baseline so that all sizes are measured with the same compression settings.
        self._plain = _compressor(_encode_padded([]))

    def findings(self, text: str) -> Iterator[Finding]:
        """Yield non-overlapping license declarations in order of appearance."""
        prev_end = 0
        for cue in self._cue.finditer(text):
            if cue.start() >= prev_end and (
                finding := self._identify(text, cue, prev_end)
            ):
                yield finding
                prev_end = finding.end

    def _identify(self, text: str, cue: re.Match, prev_end: int) -> Finding | None:
        # Size windows per template: in a long window, a short template's savings would be lost to encoder rounding.
        radii = {template.reach for template in self._wordings}
        windows = {
            radius: _ContextWindow.around(text, cue, radius, prev_end, self._plain)
            for radius in radii
        }
        savings = [
            (template.saving(windows[template.reach]), template)
            for template in self._wordings
        ]
        candidates = sorted(
            (pair for pair in savings if pair[0] >= pair[1].least_saving),
            key=lambda pair: -pair[0],
        )
        best_finding, best_score = None, 0
        for rank, (saved_bytes, template) in enumerate(candidates, start=1):
            score, finding = template.compare(
                windows[template.reach], saved_bytes, rank
            )
            if score > best_score and finding.similarity >= self._min_similarity:
                best_finding, best_score = finding, score
        return best_finding


class _ContextWindow(NamedTuple):
    """The tokens around a cue, with the cue's token index, the encoded ``content`` and its baseline compressed size."""

    tokens: list[re.Match]
    words: list[str]
    cue: int
    content: bytes
    plain_size: int

    @classmethod
    def around(
        cls,
        text: str,
        cue: re.Match,
        radius: int,
        prev_end: int,
        baseline: zstandard.ZstdCompressor,
    ) -> _ContextWindow:
        tokens = list(
            _WORD.finditer(
                text, max(prev_end, cue.start() - radius), cue.end() + radius
            )
        )
        words = [token[0].lower() for token in tokens]
        content = _encode_padded(words)
        cue_idx = sum(token.end() <= cue.start() for token in tokens)
        return cls(tokens, words, cue_idx, content, len(baseline.compress(content)))


class _CompiledTemplate:
    def __init__(self, template: Template) -> None:
        self._template = template
        self._words = _WORD.findall(template.text.lower())
        self._names = set(_WORD.findall(template.license.lower()))
        self._compressor = _compressor(_encode_padded(self._words))
        self._matcher = SequenceMatcher(None, b=self._words, autojunk=False)
        self.reach = 1 << (3 * len(template.text) // 2).bit_length()
        # Prose compresses by about 50%, so a full match saves about half the template size minus a few overhead bytes.
        self.least_saving = max(1, len(template.text) // 6 - 4)

    def saving(self, window: _ContextWindow) -> int:
        return window.plain_size - len(self._compressor.compress(window.content))

    def compare(
        self, window: _ContextWindow, saved_bytes: int, rank: int
    ) -> tuple[int, Finding | None]:
        """Return ``(score, finding)`` at the window's cue. The score is matched words minus missing and added words."""
        alignment = max(self._alignments(window), key=len, default={})
        if not alignment:
            return 0, None
        first, last = min(alignment), max(alignment)
        added = [
            window.words[index]
            for index in range(first, last)
            if index not in alignment
        ]
        missing = [
            self._words[index]
            for index in sorted({*range(len(self._words))} - {*alignment.values()})
        ]
        lacks_identifier = any(
            word in self._names or word[0].isdigit() for word in missing
        )
        finding = Finding(
            license=self._template.license,
            form=self._template.form,
            start=window.tokens[first].start(),
            end=window.tokens[last].end(),
            saved_bytes=saved_bytes,
            compression_rank=rank,
            similarity=len(alignment) / max(len(self._words), last + 1 - first),
            missing_words=" ".join(missing),
            added_words=" ".join(added),
            confirmed=not lacks_identifier
            and DISTINGUISHING_WORDS.isdisjoint([*missing, *added]),
        )
        return len(alignment) - len(missing) - len(added), finding

    def _alignments(self, window: _ContextWindow) -> Iterator[dict[int, int]]:
        """Yield a window-to-template word index mapping for each occurrence of the cue word in the template."""
        margin = 2 + len(self._words) // 4
        for anchor in (
            index
            for index, word in enumerate(self._words)
            if [word] == window.words[window.cue :][:1]
        ):
            start = max(0, window.cue - anchor - margin)
            self._matcher.set_seq1(
                window.words[start : window.cue - anchor + len(self._words) + margin]
            )
            matches = self._matcher.get_matching_blocks()
            yield {
                start + match.a + offset: match.b + offset
                for match in matches
                for offset in range(match.size)
            }


def _encode_padded(words: Sequence[str]) -> bytes:
    # Pad because Zstandard finds no matches in the final bytes, and stores a block raw unless it shrinks enough.
    return f" {' '.join(words)}{' ' * 48}".encode()


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL, dict_data=raw_dict)
