"""Dense text feature extraction for the toxicity model."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from lapsewatch.llm.batches import WHITESPACE_BYTES, Segments

_LEXICON_FEATURES = (
    "strongest",
    "hits",
    "density",
    "strong_hits",
    "strong_density",
    "weighted_density",
)
FEATURES = (
    *(f"{kind}_{name}" for kind in ("word", "stem") for name in _LEXICON_FEATURES),
    "log_words",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_hit_rate",
)

# Prefix lengths used as stems to match inflected forms of longer words. Lexicon stems have a trailing hyphen.
STEM_LENGTHS = (4, 5, 6, 7)
STRONG_WEIGHT = 0.6
PROXIMITY_WINDOW_WORDS = 4

# Second-person pronouns and possessives of English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    """you your yours youre yourself yourselves u ur du dich dir dein deine euch euer
    tu toi te ton ta tes vous votre vos tú ti tus usted ustedes vosotros""".split()
)
# Map digits and symbols to the letters they replace in leetspeak.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
_LETTER = regex.compile(r"\p{L}")
_STRIP_CHARS = string.whitespace + string.punctuation + "¡¿«»“”„‘’…–— "

_WORD_BOUNDARY_TABLE = np.zeros((256, 256), bool)
_WORD_BOUNDARY_TABLE[:, WHITESPACE_BYTES] = True
_WORD_BOUNDARY_TABLE[np.ix_(list(b',;:?()"/'), list(string.ascii_letters.encode()))] = (
    True
)


class TokenizedBatch:
    """Dictionary-encoded tokens for a batch of texts.

    For each token, ``codes`` holds its index into the distinct ``spellings`` and ``text`` holds its text's index.
    ``terms`` holds each spelling as lowercase letters with leetspeak decoded, and ``stems`` holds its prefixes.
    """

    def __init__(self, texts: pa.Array) -> None:
        segments = Segments.of(texts, _WORD_BOUNDARY_TABLE)
        self.spellings = pc.utf8_ltrim_whitespace(
            segments.distinct.cast(pa.large_string())
        )
        self.cores = pc.utf8_trim(self.spellings, _STRIP_CHARS)
        lowered = pc.utf8_lower(self.cores)
        is_non_alpha = pc.invert(pc.utf8_is_alpha(lowered))
        normalized = [
            (
                _NOT_LETTERS.sub("", word.translate(_LEETSPEAK_TABLE))
                if _LETTER.search(word)
                else ""
            )
            for word in lowered.filter(is_non_alpha).to_pylist()
        ]
        self.terms = pc.replace_with_mask(
            lowered, is_non_alpha, pa.array(normalized, pa.large_string())
        )
        self.is_obfuscated = _to_numpy(is_non_alpha) & (
            _to_numpy(pc.binary_length(self.terms)) > 0
        )
        term_lengths = pc.utf8_length(self.terms)
        self.stems = [
            pc.if_else(
                pc.greater(term_lengths, stem_length),
                pc.utf8_replace_slice(self.terms, stem_length, 2**31 - 1, "-"),
                "",
            )
            for stem_length in STEM_LENGTHS
        ]
        is_word = (_to_numpy(pc.binary_length(self.spellings)) > 0)[segments.codes]
        self.codes = segments.codes[is_word].astype(np.intp)
        self.text = np.repeat(np.arange(len(texts)), np.diff(segments.bounds))[is_word]


def extract_dense_features(
    texts: pa.Array, lexicon: pa.Array, weights: np.ndarray
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, given a weight in [0, 1] for each word and stem in ``lexicon``."""
    tokens, weights = TokenizedBatch(texts), np.append(weights, 0.0)
    word_counts = np.bincount(tokens.text, minlength=len(texts))
    lengths = np.maximum(word_counts, 1)

    def lookup_weights(terms: pa.Array) -> np.ndarray:
        return weights[pc.index_in(terms, lexicon).fill_null(-1).to_numpy()]

    def sum_by_text(
        positions: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(tokens.text[positions], values, len(texts))

    def find_hit_positions(vocab_values: np.ndarray) -> np.ndarray:
        return np.flatnonzero((vocab_values > 0)[tokens.codes])

    def compute_rate(vocab_values: np.ndarray) -> np.ndarray:
        positions = find_hit_positions(vocab_values)
        return sum_by_text(positions, vocab_values[tokens.codes[positions]]) / lengths

    columns = []
    word_weights = lookup_weights(tokens.terms)
    for vocab_weights in (
        word_weights,
        np.max([word_weights, *map(lookup_weights, tokens.stems)], axis=0),
    ):
        hits = find_hit_positions(vocab_weights)
        hit_weights = vocab_weights[tokens.codes[hits]]
        max_weights = np.zeros(len(texts))
        np.maximum.at(max_weights, tokens.text[hits], hit_weights)
        num_hits = sum_by_text(hits)
        num_strong = sum_by_text(hits, hit_weights >= STRONG_WEIGHT)
        columns += [
            max_weights,
            num_hits,
            num_hits / lengths,
            num_strong,
            num_strong / lengths,
            sum_by_text(hits, hit_weights**4) / lengths,
        ]

    is_second_person = _to_numpy(
        pc.is_in(tokens.terms, pa.array(SECOND_PERSON_PRONOUNS, pa.large_string()))
    )
    context = np.clip(
        hits[:, None] + np.arange(-PROXIMITY_WINDOW_WORDS, PROXIMITY_WINDOW_WORDS + 1),
        0,
        len(tokens.codes) - 1,
    )
    is_near_pronoun = (
        is_second_person[tokens.codes[context]]
        & (tokens.text[context] == tokens.text[hits, None])
    ).any(axis=1)
    return np.column_stack(
        [
            *columns,
            np.log1p(word_counts),
            compute_rate(is_second_person),
            sum_by_text(hits, hit_weights * is_near_pronoun) / lengths,
            compute_rate(
                _to_numpy(pc.utf8_is_upper(tokens.cores))
                & (_to_numpy(pc.utf8_length(tokens.cores)) > 1)
            ),
            compute_rate(_to_numpy(pc.count_substring(tokens.spellings, "!"))),
            compute_rate(
                _to_numpy(pc.utf8_length(tokens.spellings))
                - _to_numpy(pc.utf8_length(tokens.cores))
            ),
            compute_rate(tokens.is_obfuscated),
            sum_by_text(hits, tokens.is_obfuscated[tokens.codes[hits]]) / lengths,
        ]
    )


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
