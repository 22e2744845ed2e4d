"""Detect license notices by ranking templates on compression gain and verifying by alignment."""

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import zstandard

WORD = re.compile(r"[^\W_]+")
# Lazy matching finds the short matches of one-line notices, which the fastest levels skip.
_COMPRESSION_LEVEL = 6

# An SPDX tag is followed by a one-line expression, e.g. "(MIT OR GPL-2.0+ WITH an-exception)".
_SPDX_TAG_WORDS = ["spdx", "license", "identifier"]
_IDENTIFIER = r"[^\W_]+(?:[.-][^\W_]+)*(?:\+| or later\b)?"
_TERM = rf"(?P<name>{_IDENTIFIER})(?P<exception>(?:[ \t]+with[ \t]+{_IDENTIFIER})?)"
_FIRST_TERM = re.compile(rf"\W+{_TERM}", re.IGNORECASE)
_NEXT_TERM = re.compile(rf"[ \t)]+(?:and|or)[ \t(]+{_TERM}", re.IGNORECASE)

# A sentence ends at terminal punctuation, a blank line, or a line break before a capital letter.
_SENTENCE_END = re.compile(r"[.!?;]\W*?(?:\s|\Z)|\n[^\w\n]*+(?:\n|(?=[A-Z]))")
_CONTRACTION = re.compile(r"n['’]t\b", re.IGNORECASE)
# Suffixes that change which license is named, as in "MIT-0". "2.0" is equivalent to "2".
_SUFFIX = re.compile(r"(?:\.0\b)?+(\+|(?:-[^\W_]|\.\d)[^\W_]*)")


class Vocabulary(NamedTuple):
    """Keywords checked inside a notice, as its granting verb, before it and after it."""

    decisive: Collection[str]
    granting: Collection[str]
    denials: Collection[str]
    riders: Collection[str]


class Notice(NamedTuple):
    """A template match in a text, with the word-level diff between the two."""

    license: str
    start: int
    end: int
    verdict: str
    saved_bytes: int
    missing: list[str]
    added: list[str]


def words_of(text: str) -> list[str]:
    """Tokenize a text into lowercase words."""
    return [word.lower() for word in WORD.findall(text)]


class Passage:
    """A tokenized text, with the negations and restrictions indexed by sentence."""

    def __init__(self, text: str, vocabulary: Vocabulary):
        self.text, self.words = text, words_of(text)
        self.starts, self.ends = zip(*(word.span() for word in WORD.finditer(text)))
        sentence_ends = [match.start() for match in _SENTENCE_END.finditer(text)]
        self.sentence_of = np.searchsorted(sentence_ends, self.starts).tolist()
        negated = {
            self.word_at(match.end() - 1) for match in _CONTRACTION.finditer(text)
        }
        self.first_denial, self.last_rider = {}, {}
        for pos, (word, sentence) in enumerate(zip(self.words, self.sentence_of)):
            word = "not" if pos in negated else word
            if word in vocabulary.denials:
                self.first_denial.setdefault(sentence, (pos, word))
            if word in vocabulary.riders:
                self.last_rider[sentence] = pos, word

    def word_at(self, offset: int) -> int:
        """Return the index of the word at a code point offset, or of the next word if none."""
        return bisect_right(self.ends, offset)

    def objections(self, start: int, end: int) -> list[str]:
        """Return any negation, name suffix or restriction that qualifies ``words[start:end]``."""
        denial_pos, denial = self.first_denial.get(self.sentence_of[start], (start, ""))
        rider_pos, rider = self.last_rider.get(self.sentence_of[end - 1], (start, ""))
        suffix = _SUFFIX.match(self.text, self.ends[end - 1])
        qualifiers = (
            denial * (denial_pos < start),
            suffix and suffix[1],
            rider * (rider_pos >= end),
        )
        return [word.lower() for word in qualifiers if word]


class LicenseScanner:
    """Finds license notices using one compressor per template, with it as the raw dictionary."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        cue_pattern: str,
        vocabulary: Vocabulary,
        tolerance: float,
    ):
        self.cue = re.compile(cue_pattern)
        self.vocabulary = vocabulary
        self.licenses = [license for license, _ in templates]
        self.wordings = [words_of(wording) for _, wording in templates]
        self.allowed = np.array(
            [int(tolerance * len(wording)) for wording in self.wordings]
        )
        self.reaches = self.allowed + [*map(len, self.wordings)]
        self.tags = {}
        self.places = [defaultdict(list) for _ in templates]
        for template_id, wording in enumerate(self.wordings):
            for pos, word in enumerate(wording):
                self.places[template_id][word].append(pos)
            if wording[: len(_SPDX_TAG_WORDS)] == _SPDX_TAG_WORDS:
                self.tags.setdefault(
                    tuple(wording[len(_SPDX_TAG_WORDS) :]), template_id
                )
        terms = sorted({word for wording in self.wordings for word in wording})
        self.column_of = {word: column for column, word in enumerate(terms)}
        self.uses = np.array(
            [[*map(wording.count, terms)] for wording in self.wordings], np.int32
        )
        self.plain = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        self.primed = [
            _build_template_compressor(_encode_words(wording))
            for wording in self.wordings
        ]

    def scan(self, text: str) -> Iterator[Notice]:
        """Yield the notices in a text from left to right, with spans in code points."""
        passage = Passage(text, self.vocabulary)
        words = passage.words
        starts = passage.starts
        ends = passage.ends
        cursor = 0
        for cue in self.cue.finditer(text):
            cue_pos = passage.word_at(cue.start())
            if cue_pos < cursor:
                continue
            is_tag = self.tags and words[cue_pos - 1 : cue_pos + 2] == _SPDX_TAG_WORDS
            if is_tag and (term := _FIRST_TERM.match(text, ends[cue_pos + 1])):
                cursor = cue_pos + 2
                for notice in self._tagged(term, starts[cue_pos - 1]):
                    # An unknown identifier may be the first word of another notice.
                    if notice.verdict == "exact":
                        cursor = passage.word_at(notice.end)
                    yield notice
            elif notice := self._first_confirmed(passage, cue_pos, cursor):
                cursor = notice.end
                yield notice._replace(start=starts[notice.start], end=ends[cursor - 1])

    def _tagged(self, term: re.Match, start: int) -> Iterator[Notice]:
        """Yield a notice for each term of the SPDX tag that begins at ``start``."""
        yield self._identify(term, start)
        while term := _NEXT_TERM.match(term.string, term.end()):
            yield self._identify(term, term.start("name"))

    def _identify(self, term: re.Match, start: int) -> Notice:
        """Look up an SPDX identifier. It must match in full, since "MIT-0" is not "MIT"."""
        name = words_of(term["name"].replace("+", "-or-later"))
        added = words_of(term["exception"])
        if (template_id := self.tags.get(tuple(name))) is None:
            return Notice(
                term["name"], start, term.end(), "altered", 0, [], name + added
            )
        gain = self._saving(template_id, _SPDX_TAG_WORDS + name)
        verdict = "altered" if added else "exact"
        return Notice(
            self.licenses[template_id], start, term.end(), verdict, gain, [], added
        )

    def _first_confirmed(
        self, passage: Passage, cue_pos: int, cursor: int
    ) -> Notice | None:
        """Return the best match around a cue, trying templates by descending compression gain.

        Stops at an exact match. An inexact match is kept unless a later template scores higher.
        """
        words, best, best_score = passage.words, None, 0
        gains = {
            template_id: self._saving(
                template_id, self._block(template_id, words, cue_pos, cursor)
            )
            for template_id in self._candidates(words, cue_pos, cursor)
        }
        for template_id in sorted(gains, key=gains.get, reverse=True):
            wording = self.wordings[template_id]
            window = _window_around(cue_pos, self.reaches[template_id], cursor)
            start, end, edits = _align(wording, words[window], cue_pos - window.start)
            if (
                edits <= self.allowed[template_id]
                and len(wording) - 2 * edits > best_score
            ):
                best_score = len(wording) - 2 * edits
                span = (window.start + start, window.start + end)
                best = self._compare(template_id, passage, *span, gains[template_id])
                if best.verdict == "exact":
                    break
        return best

    def _candidates(self, words: list[str], cue_pos: int, cursor: int) -> list[int]:
        """Return the ids of the templates that could match around a cue.

        Each missing word costs one edit, so this prefilter has no false negatives.
        """
        distances = np.full(len(self.column_of), np.inf)
        window = _window_around(cue_pos, self.reaches.max(), cursor)
        for pos, word in enumerate(words[window], window.start):
            if (column := self.column_of.get(word)) is not None:
                distances[column] = min(distances[column], abs(pos - cue_pos))
        missing_counts = np.vecdot(self.uses, distances >= self.reaches[:, None])
        return np.flatnonzero(missing_counts <= self.allowed).tolist()

    def _block(
        self, template_id: int, words: list[str], cue_pos: int, cursor: int
    ) -> list[str]:
        """Return a template-length block of words, with its start chosen by offset voting."""
        positions = self.places[template_id]
        size = len(self.wordings[template_id])
        window = _window_around(cue_pos, size, cursor)
        votes = Counter(
            pos - template_pos
            for pos, word in enumerate(words[window], window.start)
            for template_pos in positions.get(word, ())
            if cue_pos - size < pos - template_pos <= cue_pos
        )
        start = max(votes, key=votes.get, default=cue_pos)
        return words[max(start, cursor) : start + size]

    def _saving(self, template_id: int, block: list[str]) -> int:
        """Return the extra bytes saved by compressing the block with the template dictionary."""
        data = _encode_words(block)
        return len(self.plain.compress(data)) - len(
            self.primed[template_id].compress(data)
        )

    def _compare(
        self, template_id: int, passage: Passage, start: int, end: int, gain: int
    ) -> Notice:
        expected = self.wordings[template_id]
        actual = passage.words[start:end]
        missing = []
        added = []
        for opcode, i1, i2, j1, j2 in SequenceMatcher(
            None, expected, actual, False
        ).get_opcodes():
            if opcode != "equal":
                missing += expected[i1:i2]
                added += actual[j1:j2]
        decisive = self.vocabulary.decisive
        granting = self.vocabulary.granting
        diff_words = missing + added
        qualifiers = passage.objections(start, end)
        has_other_verb = expected[0] in granting and actual[0] not in granting
        is_significant = any(
            word in decisive or not word.isalpha() for word in diff_words
        )
        is_altered = is_significant or has_other_verb or qualifiers
        verdict = "altered" if is_altered else "variant" if diff_words else "exact"
        license = self.licenses[template_id]
        return Notice(license, start, end, verdict, gain, missing, added + qualifiers)


def _window_around(center: int, reach: int, min_start: int) -> slice:
    return slice(max(center - int(reach) + 1, min_start), center + int(reach))


def _align(wording: list[str], block: list[str], cue_pos: int) -> tuple[int, int, int]:
    """Return the start, end and word edit distance of the best-matching span around the cue."""
    distances = _edit_distances_by_end(wording, block, cue_pos)
    end = len(block) - int(distances[:cue_pos:-1].argmin())
    reverse_distances = _edit_distances_by_end(wording[::-1], block[:end][::-1], 0)
    return (
        int(reverse_distances[: end - cue_pos - 1 : -1].argmin()),
        end,
        int(distances[end]),
    )


def _edit_distances_by_end(
    wording: list[str], block: list[str], max_start: int
) -> np.ndarray:
    """Return, for each position in the block, the minimum edit distance of a span ending there."""
    positions = np.arange(len(block) + 1)
    words = np.array(block, object)
    edits = np.maximum(positions - max_start, 0)
    for word in wording:
        edits = np.append(
            edits[0] + 1, np.minimum(edits[1:] + 1, edits[:-1] + (words != word))
        )
        edits = np.minimum.accumulate(edits - positions) + positions
    return edits


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _build_template_compressor(template_bytes: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        template_bytes, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)
