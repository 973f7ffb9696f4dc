"""Normalize texts to templates: lowercase words, with typed placeholders for numbers, names, units and pronouns.

"Ann buys 3 kg of tea" and "Tom Lee buys twelve pounds of tea" both become `<name> buys <number> <unit> of tea`.
Punctuation and whitespace are ignored. Token classification is context-free, so a passage has the same template
wherever it appears. In scripts that are written without spaces, every letter is a token.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.arrays import (
    Spans,
    changes,
    mix64,
    row_indices,
    random_uint64s,
    find_runs,
)
from tidemark.llm.texts import (
    CHAR_CLASSES,
    CURRENCY,
    DIGIT,
    LOWER,
    UPPER,
    TextBuffer,
    translate,
)

TOKEN_KINDS = WORD, NUMBER, NAME, UNIT, PRONOUN = range(5)

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()

# Units of length, mass, volume, time, currency, etc. Spelled-out units also match with a plural "s".
UNIT_ABBREVIATIONS = "mm cm m km ft mi mg g kg lb lbs oz ml l sec min hr hrs mph kph usd eur gbp kb mb gb feet inches".split()
UNIT_WORDS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot yard mile gram
    kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon second minute hour day week
    month year cent dollar euro yen rupee percent degree""".split()

# Pronouns get a placeholder because they change with the names they refer to.
PRONOUNS = (
    "he she they him her them his hers their theirs himself herself themselves".split()
)

# English words that often start a sentence and must not be classified as names when capitalized.
SENTENCE_STARTERS = """a after all an and are as at before but by calculate can choose compute determine did do does during each
    every explain find for from given how i if in is it let no of on select since so solve suppose that the then there
    these this those to was we were what when where which while who why with write you""".split()

# Inclusive code point ranges for Thai and Lao, Myanmar, Khmer, kana and Han, plus additional Han and kana blocks.
UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
)

_KIND_BY_WORD = {
    **dict.fromkeys(SENTENCE_STARTERS, WORD),
    **dict.fromkeys(NUMBER_WORDS, NUMBER),
    **dict.fromkeys(
        [*UNIT_ABBREVIATIONS, *UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS)], UNIT
    ),
    **dict.fromkeys(PRONOUNS, PRONOUN),
}
_TOKEN_CLASSES = bytes(
    {LOWER: LOWER, UPPER: LOWER, DIGIT: DIGIT, CURRENCY: CURRENCY}.get(cls, 0)
    for cls in CHAR_CLASSES
)
_KIND_BY_INITIAL = np.array(
    [
        {UPPER: NAME, DIGIT: NUMBER, CURRENCY: UNIT}.get(cls, WORD)
        for cls in CHAR_CLASSES
    ],
    np.int8,
)
_PLACEHOLDERS = random_uint64s(len(TOKEN_KINDS))


class Reading(NamedTuple):
    """Tokenized texts: each token's byte span, kind, hash used for matching (`shapes`) and value hash (`values`)."""

    spans: Spans
    kinds: np.ndarray
    shapes: np.ndarray
    values: np.ndarray

    def links(self) -> np.ndarray:
        """Return the token distance from each number, name or unit to its previous occurrence in the text, or 0."""
        slots = np.flatnonzero((self.kinds != WORD) & (self.kinds != PRONOUN))
        keys = mix64(
            self.values[slots]
            + row_indices(self.spans.offsets)[slots].astype(np.uint64)
        )
        order = np.argsort(keys, kind="stable")
        slots = slots[order]
        repeats = np.flatnonzero(~changes(keys[order]))
        distances = np.zeros(len(self.kinds), np.int32)
        distances[slots[repeats]] = slots[repeats] - slots[repeats - 1]
        return distances


def _find_unspaced_chars(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each byte in `UNSPACED_SCRIPT_RANGES` and its character's index among non-ASCII ones."""
    non_ascii = np.flatnonzero(texts.data >= 0x80)
    encoded = texts.data[non_ascii]
    code_points = np.frombuffer(encoded.tobytes().decode().encode("utf-32-le"), "<u4")
    is_unspaced = (
        np.searchsorted(
            (np.array(UNSPACED_SCRIPT_RANGES) + [0, 1]).ravel(), code_points, "right"
        )
        % 2
        == 1
    )
    char_indices = np.cumsum(encoded >= 0xC0) - 1
    return non_ascii[is_unspaced[char_indices]], char_indices[is_unspaced[char_indices]]


def read(texts: TextBuffer) -> tuple[Reading, Reading]:
    """Tokenize texts into case-insensitive literal tokens and template tokens, merging adjacent slots of one kind."""
    classes = texts.classes()
    groups = translate(classes, _TOKEN_CLASSES)
    positions, char_indices = _find_unspaced_chars(texts)
    groups[positions] = np.where(
        groups[positions] == LOWER,
        len(CHAR_CLASSES) + char_indices % 2,
        groups[positions],
    )
    spans = find_runs(groups, texts.offsets)
    tokens = texts.take(spans.starts, spans.ends).dictionary_encode()
    codes = tokens.indices.to_numpy()
    casefolded = pc.replace_substring(pc.utf8_lower(tokens.dictionary), "ß", "ss")
    vocabulary = TextBuffer(casefolded)
    values = vocabulary.hashes(vocabulary.offsets[:-1], vocabulary.offsets[1:])[codes]

    known_kinds = pa.array(_KIND_BY_WORD.values(), pa.int8()).take(
        pc.index_in(casefolded, pa.array(_KIND_BY_WORD.keys(), casefolded.type))
    )
    kinds = known_kinds.fill_null(-1).to_numpy()[codes]
    kinds = np.where(kinds < 0, _KIND_BY_INITIAL[classes[spans.starts]], kinds)
    literal = Reading(spans, np.zeros_like(kinds), values, values)

    is_boundary = np.append(changes(kinds) | (kinds == WORD), True)
    is_boundary[spans.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_starts = boundaries[:-1]
    merged_spans = Spans(
        spans.starts[run_starts],
        spans.ends[boundaries[1:] - 1],
        np.searchsorted(run_starts, spans.offsets),
    )
    kinds = kinds[run_starts]
    values = np.diff(np.append(np.uint64(0), np.cumsum(values))[boundaries])
    return literal, Reading(
        merged_spans,
        kinds,
        np.where(kinds == WORD, values, _PLACEHOLDERS[kinds]),
        values,
    )
