"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

The first pass tokenizes each partition and materializes every document with its partition-local offset.
Prefix sums of the per-partition token counts give global offsets, and the second pass splits at each multiple
of the sequence length. Tokens are never shuffled, and only the final sequence can be short. Materializing the
intermediate table keeps the passes consistent if an executor is lost between them.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsewatch.errors import SetupError
from lapsewatch.llm.batches import (
    WHITESPACE_BYTES,
    Columns,
    SegmentCache,
    Segments,
    from_byte_buffers,
    to_byte_buffers,
    map_batches,
    lengths_to_offsets,
    iter_slices,
    sanitize_text,
)
from lapsewatch.session import stored

ID_BYTES = 4
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

_SENTENCE_PUNCTUATION = ".,;:!?"
# Latin and Cyrillic letters, whose Unicode normalization and lowercasing are context-independent.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x250), *range(0x400, 0x530)]))
)


class Encoder:
    """Encodes texts with a ``tokenizers`` file, appending ``end_id`` to each and adding no other special tokens.

    ``by_word`` caches the encoding of each distinct word, which is several times faster. It is exact only if the
    tokenizer discards whitespace and treats consecutive letters before whitespace or sentence punctuation as one word.
    """

    def __init__(self, tokenizer_path: str, end_id: int, by_word: bool = False) -> None:
        self.tokenizer = Tokenizer.from_file(str(tokenizer_path))
        self.end_id = end_id
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._memo = SegmentCache(self._encode_each)
        self.cuts = np.zeros((256, 256), bool)
        self._spelling = {}
        self._plain_word = None
        if by_word:
            self.cuts[:, WHITESPACE_BYTES] = True
            self.cuts[
                np.ix_(
                    list(string.ascii_letters.encode()),
                    list(_SENTENCE_PUNCTUATION.encode()),
                )
            ] = True
            self._learn_plain_words()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        segments = Segments.of(texts, self.cuts)
        encoded = pa.array(
            self._memo(segments.distinct.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        data, offsets = to_byte_buffers(encoded.take(segments.codes))
        bounds = offsets[segments.bounds] // ID_BYTES
        return (
            np.insert(data.view(np.uint32), bounds[1:], self.end_id).astype(
                "<u4", copy=False
            ),
            np.diff(bounds) + 1,
        )

    def _encode_each(self, segments: list[bytes]) -> list[bytes]:
        """Encode each segment. Plain words bypass the normalizer and pre-tokenizer, which would dominate runtime."""
        encoded = []
        tokenize = self.tokenizer.model.tokenize
        for segment in map(bytes.decode, segments):
            if self._plain_word and (word_match := self._plain_word.fullmatch(segment)):
                ids = [
                    token.id
                    for group in word_match.groups()
                    if group
                    for token in tokenize(group.translate(self._spelling))
                ]
            else:
                ids = self.tokenizer.encode_batch_fast(
                    [segment], add_special_tokens=False
                )[0].ids
            encoded.append(array("I", ids).tobytes())
        return encoded

    def _learn_plain_words(self) -> None:
        """Build the fast path's character translation table and regex, and validate them against the tokenizer."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer

        def preprocess(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
                if pre_tokenizer
                else [text]
            )

        letters = "".join(
            letter for letter in _PLAIN_LETTERS if len(preprocess(letter)) == 1
        )
        self._spelling = {
            ord(char): "".join(preprocess(char))
            for char in letters + _SENTENCE_PUNCTUATION
        }
        expected_words = [
            chars.translate(self._spelling)
            for chars in (letters, _SENTENCE_PUNCTUATION)
        ]
        word_pattern = re.compile(f"[ \n]?([{letters}]*)([{_SENTENCE_PUNCTUATION}]*)")
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        if preprocess(f" {letters}{_SENTENCE_PUNCTUATION}\n") != expected_words or any(
            map(word_pattern.fullmatch, added_tokens)
        ):
            raise SetupError(
                "this tokenizer does not treat words on their own, so it must encode whole texts"
            )
        self._plain_word = word_pattern


def pack(docs_df: DataFrame, encoder: Encoder, length: int = 2048) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per document piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens from position ``start``, and is placed at
    ``offset`` in sequence ``sequence_id``. ``ids`` stores the token ids as little-endian unsigned 32-bit integers.
    Documents are concatenated in input partition order, and a long document spans as many sequences as needed.

    Null or empty text encodes to just the end id. All rows are packed, including duplicates and rows with a
    null id. Empty input returns an empty result. Other columns are ignored.
    """
    if length < 1:
        raise SetupError("a sequence must hold at least one token")
    sc = docs_df.sparkSession.sparkContext
    tokenized_df = stored(
        map_batches(
            docs_df.select(F.col("doc_id").cast("long"), sanitize_text()),
            partial(_tokenize, sc.broadcast(encoder)),
            "doc_id long, part int, before long, doc_tokens long, ids binary",
        )
    )
    totals = dict(tokenized_df.groupBy("part").sum("doc_tokens").collect())
    partition_offsets = lengths_to_offsets(
        np.array(
            [
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0) + 1)
            ],
            np.int64,
        )
    )
    return map_batches(
        tokenized_df,
        partial(_split_at_sequence_boundaries, sc.broadcast(partition_offsets), length),
        PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces_df: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Assemble :func:`pack` output into sequences with ``sequence_id``, ``n_tokens``, ``ids`` and ``boundaries``.

    A short sequence is padded to ``length``, unless its ``n_tokens`` is a power of two.
    """
    piece_struct = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
    )
    ids = F.aggregate("pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids))
    padded_size = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(length)
        * ID_BYTES
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            ids, padded_size.cast("int"), F.lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize(
    encoder_bc: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    partition_id = TaskContext.get().partitionId()
    total_tokens = 0
    for batch in batches:
        for start, texts in iter_slices(batch["text"]):
            ids, token_counts = encoder_bc.value(texts)
            offsets = lengths_to_offsets(token_counts)
            doc_ids = batch["doc_id"].slice(start, len(texts))
            partition_ids = np.full(len(texts), partition_id)
            yield doc_ids, partition_ids, total_tokens + offsets[
                :-1
            ], token_counts, from_byte_buffers(ids, offsets * ID_BYTES)
            total_tokens += offsets[-1]


def _split_at_sequence_boundaries(
    partition_offsets_bc: Broadcast, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        token_counts = batch["doc_tokens"].to_numpy()
        doc_starts = (
            partition_offsets_bc.value[batch["part"].to_numpy()]
            + batch["before"].to_numpy()
        )
        doc_ends = doc_starts + token_counts
        piece_counts = (doc_ends - 1) // length - doc_starts // length + 1
        doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        sequence_ids = (doc_starts // length - lengths_to_offsets(piece_counts)[:-1])[
            doc_idx
        ] + np.arange(len(doc_idx))
        piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * length)
        piece_lengths = (
            np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * length) - piece_starts
        )
        ids = from_byte_buffers(
            to_byte_buffers(batch["ids"])[0],
            lengths_to_offsets(piece_lengths) * ID_BYTES,
        )
        yield batch["doc_id"].take(doc_idx), piece_starts - doc_starts[
            doc_idx
        ], piece_lengths, token_counts[
            doc_idx
        ], sequence_ids, piece_starts % length, ids
