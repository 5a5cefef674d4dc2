"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a reference text. A document is greedily parsed from left to right into the longest phrases that
occur in that reference, using a suffix automaton with one transition per symbol. The phrase count times the
encoding cost per phrase estimates the cross-entropy, and the language with the fewest bits is predicted.

Symbols are the UTF-8 bytes of the lowercased text, with each run of non-letter ASCII characters collapsed to
one space. The full text is parsed in vectorized chunks of ``STRIP`` symbols. Each chunk resumes from the end
state of the previous one, so the phrases are identical to those of a single sequential pass.
"""

from __future__ import annotations

import math
import random
from collections.abc import Collection, Mapping
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.errors import SetupError
from lapsewatch.llm.batches import (
    Columns,
    lengths_to_offsets,
    sanitize_text,
    with_text_columns,
)
from lapsewatch.operators.joins import unique_column_name

UNDETERMINED = "und"
MAX_LANGUAGES = 256
PASSAGE_CHARS = 160
STRIP = 256

_LETTER = regex.compile(r"\p{L}")
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_PADDING, _UNKNOWN = 0, 1
# Softmax temperature: a margin of this many bits makes one language e times as likely as another.
_BITS_PER_NAT = 16.0
# Bits used for the length when a phrase is encoded as (offset in the reference, length).
_LENGTH_BITS = 8
# Parses starting at different offsets almost always synchronize within this many symbols.
_WARMUP_LENGTH = 48
# Each end of a text can truncate a phrase. These are discounted to avoid penalizing short texts.
_END_PHRASES = 2
# Position of the threshold between in-language (0) and shuffled (1) passages. Mixes of known languages reach 0.5.
_NOISE_MARGIN_FRACTION = 0.75
# Minimum threshold as a multiple of the in-language bit cost, even if the reference has poor coverage.
_MIN_MARGIN_FACTOR = 1.25


def fit_language_model(labelled: DataFrame, passages: int = 400) -> LanguageModel:
    """Build each ``lang``'s reference from at most ``passages`` distinct passages of ``PASSAGE_CHARS``.

    Passages are sampled by hash, at most one per row. Rows without a label or any letters are ignored.
    Workers need about 250 bytes per reference character, so reduce ``passages`` when there are many languages.
    """
    labelled = labelled.select("doc_id", sanitize_text(), "lang").where(
        F.col("lang").isNotNull()
    )
    counts = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise SetupError(f"the labels name more than {MAX_LANGUAGES} languages")
    if not counts:
        return LanguageModel({})

    # Downsample by hash first so that a dominant language does not create a skewed partition.
    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, n in counts.items()
            for value in (lang, 8 * passages / n)
        )
    )
    sampled = labelled.where(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**40)) / 2**40
        < fractions[F.col("lang")]
    )
    start = (
        F.pmod(
            F.xxhash64("text"),
            F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1,
        )
        + 1
    )
    passage = F.substr("text", start.cast("int"), F.lit(PASSAGE_CHARS))
    fallback = F.regexp_extract("text", rf"(?s)\p{{L}}.{{0,{PASSAGE_CHARS - 1}}}", 0)
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage")
    )
    selected = (
        sampled.select(
            "lang",
            F.when(passage.rlike(_LETTER.pattern), passage)
            .otherwise(fallback)
            .alias("passage"),
        )
        .distinct()
        .where("passage != ''")
        .withColumn("place", rank)
        .where(F.col("place") <= passages)
    )
    references = selected.groupBy("lang").agg(
        F.array_join(F.sort_array(F.collect_list("passage")), " ")
    )
    return LanguageModel(dict(references.collect()))


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    output_cols: tuple[str, str] = ("lang_pred", "score"),
) -> DataFrame:
    """Add the predicted language of each full text and a score from 0 to 1 as ``output_cols``.

    The score is the predicted language's probability, reduced when the mean phrase length is below two symbols,
    as for a script absent from every reference. Ties are broken by language name. The result is ``und`` with
    score 0 if the text is null or has no letters, or if the model has no languages. Predictions depend only on the
    text, so duplicate rows get identical results. Existing ``output_cols`` are overwritten and other columns are
    preserved. Empty input produces no rows. No shuffle is required.
    """
    return with_text_columns(
        docs, model, f"{output_cols[0]} string, {output_cols[1]} double"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows scoring at least ``min_score`` in one of ``languages`` (default: all model languages).

    Rows are returned unchanged. Text in an unknown language still has a best match, so it must also be within
    :meth:`LanguageModel.bit_limits`.
    """
    lang_col = unique_column_name("lang_pred", docs)
    score_col = unique_column_name("score", docs)
    is_target_language = F.col(lang_col).isin(
        list(model.languages if languages is None else languages)
    )
    is_accepted = (
        is_target_language
        & (F.col(lang_col) != UNDETERMINED)
        & (F.col(score_col) >= min_score)
    )
    scored = with_text_columns(
        docs,
        partial(model, bit_limits=model.bit_limits()),
        f"{lang_col} string, {score_col} double",
    )
    return scored.where(is_accepted).drop(lang_col, score_col)


class LanguageModel:
    """Language classifier with one reference text per language. Each worker builds the automata once."""

    def __init__(self, references: Mapping[str, str]) -> None:
        self.references = dict(sorted(references.items()))
        self.languages = list(self.references)

    def __call__(
        self, texts: pa.Array, bit_limits: np.ndarray | None = None
    ) -> Columns:
        texts = texts.to_pylist()
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = [i for i, text in enumerate(texts) if _LETTER.search(text)]
        if valid_indices and self.languages:
            symbols = [symbols_of(texts[i]) for i in valid_indices]
            phrase_counts = self.count_phrases(symbols)
            bits = phrase_counts * np.array(
                [[parser.phrase_bits] for parser in self._parsers]
            )
            best = bits.argmin(axis=0)
            probability = 1 / np.exp((bits.min(axis=0) - bits) / _BITS_PER_NAT).sum(
                axis=0
            )
            mean_phrase_length = (
                np.array([len(text) for text in symbols])
                / phrase_counts[best, np.arange(len(best))]
            )
            langs[valid_indices] = np.array(self.languages, object)[best]
            scores[valid_indices] = probability * np.clip(mean_phrase_length - 1, 0, 1)
            if bit_limits is not None:
                adjusted_bits = bits.min(axis=0) * (
                    1 - _END_PHRASES / phrase_counts[best, np.arange(len(best))]
                )
                exceeds_limit = adjusted_bits > bit_limits[best] * [
                    len(text) for text in symbols
                ]
                rejected_indices = np.array(valid_indices)[exceeds_limit]
                langs[rejected_indices], scores[rejected_indices] = UNDETERMINED, 0
        return langs, scores

    def bit_limits(self) -> np.ndarray:
        """Return each language's rejection threshold in bits per symbol.

        Every fourth reference passage is held out and parsed against the rest, both as is and with its characters
        shuffled. The threshold is interpolated between the 90th percentile of the former and the median of the
        latter, subject to a minimum margin. A single-passage reference has no limit.
        """
        return np.array(
            [
                _compute_bit_threshold(reference)
                for reference in self.references.values()
            ]
        )

    def count_phrases(self, symbols: list[bytes]) -> np.ndarray:
        """Return a matrix of phrase counts with one row per language and one column per text."""
        chunk_counts = np.array([math.ceil(len(text) / STRIP) for text in symbols])
        padded = b"".join(
            text.ljust(count * STRIP, b"\0")
            for text, count in zip(symbols, chunk_counts)
        )
        interleaved = np.frombuffer(padded, np.uint8).reshape(-1, STRIP).T.tobytes()
        offsets = lengths_to_offsets(chunk_counts)
        is_continuation = np.ones(offsets[-1], bool)
        is_continuation[offsets[:-1]] = False
        return np.array(
            [
                np.diff(
                    lengths_to_offsets(parser.parse(interleaved, is_continuation))[
                        offsets
                    ]
                )
                for parser in self._parsers
            ]
        )

    @cached_property
    def _parsers(self) -> list[_PhraseParser]:
        return [_PhraseParser(symbols_of(text)) for text in self.references.values()]


def _compute_bit_threshold(reference: str) -> float:
    passages = [
        reference[i : i + PASSAGE_CHARS]
        for i in range(0, len(reference), PASSAGE_CHARS)
    ]
    if len(passages) < 2:
        return math.inf
    model = LanguageModel(
        {"others": "".join(text for i, text in enumerate(passages) if i % 4)}
    )

    def bits_per_symbol(texts: list[str]) -> np.ndarray:
        symbols = list(map(symbols_of, texts))
        return (
            model.count_phrases(symbols)[0]
            * model._parsers[0].phrase_bits
            / list(map(len, symbols))
        )

    rng = random.Random(0)
    holdout_bits = np.quantile(bits_per_symbol(passages[::4]), 0.9)
    shuffled_bits = np.median(
        bits_per_symbol(
            ["".join(rng.sample(text, len(text))) for text in passages[::4]]
        )
    )
    return max(
        holdout_bits + _NOISE_MARGIN_FRACTION * (shuffled_bits - holdout_bits),
        _MIN_MARGIN_FACTOR * holdout_bits,
    )


def symbols_of(text: str) -> bytes:
    return b" %b " % b" ".join(
        text.lower().encode().translate(_NORMALIZATION_TABLE).split()
    )


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 correspond exactly to the substrings of ``text``."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


class _PhraseParser:
    """A suffix automaton stored as a dense transition table, where a missing transition starts a new phrase.

    The first rows, one per symbol, are the states entered when a phrase starts with that symbol, so the phrase
    count is the number of visits to those rows. The last row is the padding state.
    """

    def __init__(self, reference: bytes) -> None:
        self.phrase_bits = math.log2(len(reference)) + _LENGTH_BITS
        alphabet = {0: _PADDING} | {
            byte: code for code, byte in enumerate(sorted(set(reference)), _UNKNOWN + 1)
        }
        self._codes = bytes(alphabet.get(byte, _UNKNOWN) for byte in range(256))
        self._width = width = len(alphabet) + 1
        transitions = build_suffix_automaton(reference.translate(self._codes))
        table = np.tile(
            np.arange(width, dtype=np.int32), (width + len(transitions) + 1, 1)
        )
        states = np.repeat(
            np.arange(len(transitions)), [len(edges) for edges in transitions]
        )
        targets = np.array(
            [target for edges in transitions for target in edges.values()]
        )
        table[width + states, [symbol for edges in transitions for symbol in edges]] = (
            width + targets
        )
        for symbol, state in transitions[0].items():
            table[symbol] = table[width + state]
        table[:, _PADDING] = len(table) - 1
        table *= width
        self._table = table.ravel()

    def parse(self, interleaved: bytes, is_continuation: np.ndarray) -> np.ndarray:
        """Count the phrases starting in each chunk. ``is_continuation`` flags chunks that continue the previous one.

        ``interleaved`` holds the first symbol of every chunk, then the second, and so on. Start states are predicted
        by a warm-up pass. If the previous chunk ends in a different state, the chunk is reparsed from that state.
        """
        columns = np.frombuffer(interleaved.translate(self._codes), np.uint8).reshape(
            STRIP, -1
        )
        initial_states = np.full(len(is_continuation), _UNKNOWN * self._width, np.int32)
        predicted_states, _ = self._advance_all(
            initial_states, columns[-_WARMUP_LENGTH:]
        )
        start_states = np.where(
            is_continuation, np.roll(predicted_states, 1), initial_states
        )
        end_states, phrase_counts = self._advance_all(start_states, columns)
        for i in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ).tolist():
            while (
                i < len(start_states)
                and is_continuation[i]
                and start_states[i] != end_states[i - 1]
            ):
                start_states[i] = end_states[i - 1]
                end_states[i], phrase_counts[i] = self._advance_one(
                    int(start_states[i]), columns[:, i].tobytes()
                )
                i += 1
        return phrase_counts

    def _advance_all(
        self, states: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros(len(states), np.int16)
        for symbols in columns:
            states = self._table.take(states + symbols)
            phrase_counts += states < self._width**2
        return states, phrase_counts

    def _advance_one(self, state: int, symbols: bytes) -> tuple[int, int]:
        table = self._table.data
        phrase_start_limit = self._width**2
        phrase_count = 0
        for symbol in symbols:
            state = table[state + symbol]
            phrase_count += state < phrase_start_limit
        return state, phrase_count
