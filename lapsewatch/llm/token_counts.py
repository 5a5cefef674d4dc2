"""Count tokens for a SentencePiece byte-pair encoding (BPE) model without generating token ids.

Each text starts as one symbol per character. A heap tracks adjacent pairs that can be merged into a vocabulary
piece, and a linked list tracks the remaining symbols. The lowest-ranked pair is merged until none remain, and
the token count is the initial number of symbols minus the number of merges.

A merge cannot span two bytes that are never adjacent in any vocabulary piece. Splitting at these boundaries
produces roughly word-sized segments, and the count for each distinct segment is computed once and cached.
"""

from __future__ import annotations

from array import array
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.errors import SetupError
from lapsewatch.llm.batches import SegmentCache, Segments, with_text_columns

# SentencePiece's whitespace marker. Occurrences in the input text are also treated as spaces.
SPACE_MARK = "▁"
# Exclusive upper bound on the piece lengths that SentencePiece allows.
_PIECE_CHARS = 1024


def with_token_counts(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns for each text, excluding BOS and EOS tokens.

    Rows are counted independently, without truncation or deduplication. Null or empty text has zero bytes and
    zero tokens. Special token strings are treated as ordinary text. Existing columns with the output names are
    overwritten and all others are preserved. Empty input returns an empty result. No shuffle is required.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return with_text_columns(
        docs_df.withColumn("n_bytes", n_bytes),
        BpeTokenCounter.load(model_path),
        "n_tokens long",
    )


class BpeTokenCounter:
    """Counts BPE tokens using the merge rank of each piece. Pairs of equal rank are merged left to right."""

    def __init__(self, ranks: dict[str, int], prefix: str = " ") -> None:
        self.ranks, self.prefix = ranks, prefix
        self.alphabet = frozenset(piece for piece in ranks if len(piece) == 1)
        self.cuts = np.ones((256, 256), bool)
        self.cuts[:, 0x80:0xC0] = False
        for left_byte, right_byte in {
            pair for piece in ranks for pair in pairwise(piece.encode())
        }:
            self.cuts[left_byte, right_byte] = False
        self._memo = SegmentCache(self._count_each)

    @classmethod
    def load(cls, model_path: str) -> BpeTokenCounter:
        """Load a BPE model, which must use byte fallback and identity normalization, as is typical for LLMs."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
        piece_ids = range(model.get_piece_size())
        probe = "ﬁ  Å\n"
        normalized = model.normalize(probe).replace(SPACE_MARK, " ")
        if (
            normalized not in (probe, " " + probe)
            or sum(map(model.is_byte, piece_ids)) != 256
        ):
            raise SetupError(f"{model_path} normalizes texts or has no byte fallback")
        scores = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in piece_ids
            if not (
                model.is_byte(piece_id)
                or model.is_control(piece_id)
                or model.is_unknown(piece_id)
            )
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        counter = cls(
            {piece: rank_by_score[score] for piece, score in scores.items()},
            normalized.removesuffix(probe),
        )
        # SentencePiece does not expose the model type, but non-BPE models tokenize a sample of their pieces differently.
        sample_text = "".join(list(scores)[::16])
        if counter.count(counter.prefix + sample_text) != len(
            model.encode(sample_text)
        ):
            raise SetupError(f"{model_path} is not a plain byte-pair model")
        return counter

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        normalized = pc.replace_substring(texts, SPACE_MARK, " ")
        segments = Segments.of(
            pc.binary_replace_slice(normalized, 0, 0, self.prefix), self.cuts
        )
        counts = np.array(
            self._memo(segments.distinct.to_numpy(zero_copy_only=False).tolist()),
            np.int64,
        )
        return [
            np.where(pc.binary_length(texts).to_numpy() > 0, segments.totals(counts), 0)
        ]

    def count(self, segment: str) -> int:
        """Count the tokens in a segment. Out-of-vocabulary characters fall back to bytes, which are never merged."""
        num_symbols = len(segment)
        if not self.alphabet.issuperset(segment):
            num_symbols += sum(
                len(char.encode()) - 1 for char in segment if char not in self.alphabet
            )
        return num_symbols - self._merges(segment)

    def _count_each(self, segments: list[bytes]) -> list[int]:
        return [self.count(segment.decode()) for segment in segments]

    def _merges(self, segment: str) -> int:
        """Count BPE merges. Symbols are indexed by start offset; heap keys pack (rank, start, length) into an integer."""
        get_rank, size = self.ranks.get, len(segment)
        heap = [
            (rank * size + left) * _PIECE_CHARS + 2
            for left in range(size - 1)
            if (rank := get_rank(segment[left : left + 2])) is not None
        ]
        heapify(heap)
        next_pos = array("i", range(1, size + 2))
        prev_pos = array("i", range(-1, size))
        num_merges = 0
        while heap:
            rank_and_start, length = divmod(heappop(heap), _PIECE_CHARS)
            left = rank_and_start % size
            right, end = next_pos[left], left + length
            if right < 0 or next_pos[right] != end:
                continue
            num_merges += 1
            next_pos[left], next_pos[right], prev_pos[end] = end, -1, left
            prev_start = prev_pos[left]
            next_end = next_pos[end]
            if left and (rank := get_rank(segment[prev_start:end])) is not None:
                heappush(
                    heap, (rank * size + prev_start) * _PIECE_CHARS + end - prev_start
                )
            if end < size and (rank := get_rank(segment[left:next_end])) is not None:
                heappush(heap, (rank * size + left) * _PIECE_CHARS + next_end - left)
        return num_merges
