"""Match lexicon terms in a batch of texts and score each match by its context window."""

from __future__ import annotations

import re
from functools import cache, cached_property
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stayledger.llm.characters import alphabet, to_code_points, to_lowercase_code_points
from stayledger.llm.levenshtein import LexiconTrie
from stayledger.llm.tasks import lengths_to_offsets

# Characters that are normalized to a letter when adjacent to one.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
# Characters that are treated as a masked letter when they appear between two letters.
MASK_CHARACTERS = "*!#"
# Opening and closing quote pairs. Unspaced pairs allow no whitespace just inside the quotes.
UNSPACED_QUOTE_PAIRS = ('""', "''", "“”", "‘’", "„“", "‚‘", "»«")
SPACED_QUOTE_PAIRS = ("«»", "「」", "『』")
APOSTROPHES = "'’"
# Cue words for reported speech, second person and first person, in English, German, French and
# Spanish.
REPORTING_WORDS = frozenset(
    "said says wrote writes called calling quoted reported word term slur "
    "sagte schrieb nannte wort begriff dit écrit traité mot terme "
    "dijo escribió llamó palabra término".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein tu toi vous tú usted eres".split()
)
FIRST_PERSON_WORDS = frozenset("i we ich wir je j nous yo nosotros".split())
CONTEXT_WORDS, SUBJECT_WORDS = 5, 2
# Multipliers applied to a term's weight in each kind of context.
QUOTED, REPORTED, ADDRESSED = 0.1, 0.3, 2.0
MAX_CACHED_CHARACTERS = 3_000_000


class TokenizedWords(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order.

    Attributes:
        spellings: The distinct words, lowercased and with leetspeak normalized.
        codes: The index of each word in `spellings`.
        starts: The start offset of each word in `points`.
        offsets: The index of each text's first word, followed by the total word count.
        points: The code points of the texts, with a line feed before and after each text.
        borders: The start offset of each text in `points`, followed by the last text's end offset.
    """

    spellings: list[str]
    codes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray
    points: np.ndarray
    borders: np.ndarray


class LexiconHits(NamedTuple):
    """Lexicon matches: word index in `TokenizedWords`, text index, mention flag and score."""

    word: np.ndarray
    text: np.ndarray
    is_mention: np.ndarray
    score: np.ndarray


class Lexicon:
    """Terms weighted by edit distance (0, 1 or 2), with an allowlist that blocks fuzzy matches."""

    def __init__(
        self, weights: dict[str, list[float]], allowlist: frozenset[str]
    ) -> None:
        self.weights, self.innocent = weights, allowlist
        self._remembered: dict[str, float] = {}
        self._n_characters = 0

    @cached_property
    def _trie(self) -> LexiconTrie:
        return LexiconTrie(
            {term: len(weights) - 1 for term, weights in self.weights.items()}
        )

    def weigh(self, words: list[str]) -> np.ndarray:
        """Return the weight of each word's best match, or 0 if it has none."""
        if self._n_characters > MAX_CACHED_CHARACTERS:
            self._remembered, self._n_characters = {}, 0
        weight_cache = self._remembered
        term_weights = list(self.weights.values())
        uncached = [word for word in words if word not in weight_cache]
        self._n_characters += sum(map(len, uncached))
        weight_cache.update(dict.fromkeys(uncached, 0.0))
        for word, term_idx, distance in self._trie.search(uncached):
            if not distance or word not in self.innocent:
                weight_cache[word] = max(
                    weight_cache[word], term_weights[term_idx][distance]
                )
        return np.fromiter(
            map(weight_cache.get, words, repeat(0.0)), np.float64, len(words)
        )


def split_words(texts: pa.Array) -> TokenizedWords:
    """Tokenize non-null texts into alphanumeric words, handling leetspeak and masked letters."""
    code_points, text_offsets = to_lowercase_code_points(texts)
    is_letter = alphabet().is_letter.take(code_points)
    symbol_idx = np.flatnonzero(~is_letter[:-1] & (code_points[:-1] != ord(" ")))
    symbols = code_points[symbol_idx]
    prev_is_letter = is_letter[symbol_idx - 1]
    next_is_letter = is_letter[symbol_idx + 1]
    in_word = is_letter.copy()
    is_mask = (
        np.isin(symbols, to_code_points(MASK_CHARACTERS))
        & prev_is_letter
        & next_is_letter
    )
    in_word[symbol_idx[is_mask | alphabet().is_digit[symbols]]] = True
    for symbol, letter in LEETSPEAK_MAP.items():
        positions = symbol_idx[
            (symbols == ord(symbol)) & (prev_is_letter | next_is_letter)
        ]
        code_points[positions], in_word[positions] = ord(letter), True

    starts, ends = (1 + np.flatnonzero(in_word[1:] != in_word[:-1])).reshape(-1, 2).T
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(ends - starts)),
        pa.py_buffer(code_points[in_word]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    spellings = " ".encode("utf-32-le").join(distinct_words).decode("utf-32-le").split()
    codes = encoded.indices.to_numpy()
    return TokenizedWords(
        spellings,
        codes,
        starts,
        starts.searchsorted(text_offsets),
        code_points,
        text_offsets,
    )


def find_hits(words: TokenizedWords, lexicon: Lexicon) -> LexiconHits:
    """Find lexicon matches and score each by its context window.

    A term in quotation marks, in a quoted line or shortly after a reporting word is a mention and
    is down-weighted. Any other match counts double if a second-person word is nearby. First-person
    reports aimed at the addressee, as in "I said you are…", do not count as reported speech.
    """
    weights = lexicon.weigh(words.spellings)
    word_idx = np.flatnonzero((weights > 0)[words.codes])
    text_idx = words.offsets.searchsorted(word_idx, "right") - 1
    is_quoted = _is_quoted(words, words.starts[word_idx], text_idx)

    def is_cue(relative_positions: np.ndarray, cues: frozenset[str]) -> np.ndarray:
        positions = word_idx + relative_positions[:, None]
        codes = words.codes.take(positions, mode="clip")
        cue_codes = [code for code in np.unique(codes) if words.spellings[code] in cues]
        is_in_text = (positions >= words.offsets[text_idx]) & (
            positions < words.offsets[text_idx + 1]
        )
        return np.isin(codes, cue_codes) & is_in_text

    left_window = np.arange(-CONTEXT_WORDS, 0)
    full_window = np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1)
    is_addressed = is_cue(full_window, SECOND_PERSON_WORDS).any(axis=0)
    first_person_masks = [
        is_cue(left_window - 1 - shift, FIRST_PERSON_WORDS)
        for shift in range(SUBJECT_WORDS)
    ]
    is_self_report = np.any(first_person_masks, axis=0) & is_addressed
    is_reported = (is_cue(left_window, REPORTING_WORDS) & ~is_self_report).any(axis=0)
    is_mention = is_quoted | is_reported
    multiplier = (
        QUOTED**is_quoted
        * REPORTED**is_reported
        * ADDRESSED ** (is_addressed & ~is_mention)
    )
    return LexiconHits(
        word_idx, text_idx, is_mention, weights[words.codes[word_idx]] * multiplier
    )


@cache
def _build_quotation_pattern() -> re.Pattern:
    """Compile a regex for lines that start with `>` and quoted spans, which may be multiline."""
    patterns = [r"^>.*"]
    for opening, closing in UNSPACED_QUOTE_PAIRS:
        inside = f"[^{opening}{closing}]*"
        if closing in APOSTROPHES:
            inside += rf"(?:\b{closing}\b{inside})*"
        patterns.append(rf"{opening}(?<!\w.)(?=\S){inside}(?<=\S){closing}(?!\w)")
    patterns += [
        f"{opening}[^{opening}{closing}]*{closing}"
        for opening, closing in SPACED_QUOTE_PAIRS
    ]
    return re.compile("|".join(patterns), re.MULTILINE)


def _is_quoted(
    words: TokenizedWords, positions: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return whether each position in `words.points` is quoted. Only scans `text_indices`."""
    boundaries = []
    for text_idx in np.unique(text_indices):
        start, end = words.borders[text_idx : text_idx + 2]
        content = words.points[start:end].tobytes().decode("utf-32-le")
        for quotation in _build_quotation_pattern().finditer(content):
            boundaries += [start + quotation.start(), start + quotation.end()]
    return np.searchsorted(boundaries, positions, "right") % 2 == 1
