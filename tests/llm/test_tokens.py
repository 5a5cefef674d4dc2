"""Tests that token counts match SentencePiece and that packing round-trips token IDs exactly."""

import struct
import zlib
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from lapsewatch.errors import SetupError
from lapsewatch.llm import queries
from lapsewatch.llm.batches import SLICE_BYTES, SegmentCache
from lapsewatch.llm.packing import Encoder, pack, assemble_sequences
from lapsewatch.llm.token_counts import BpeTokenCounter, with_token_counts
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.rows import frame

TRICKY_TEXTS = st.lists(
    st.text(st.sampled_from(" \n\r▁aenstTH.,'!1é́語") | st.characters(codec="utf-8")),
    min_size=1,
)


@pytest.fixture(scope="module")
def model_path():
    return queries.resolve_tokenizer_path(queries.COUNTING_MODEL)


@pytest.fixture(scope="module")
def pieces_of(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path).encode


@pytest.fixture(scope="module")
def merger(model_path):
    return BpeTokenCounter.load(model_path)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        end_id=1,
        by_word=True,
    )


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids))


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        BpeTokenCounter({"a": 9, "b": 9, "c": 9, "ab": 1, "bc": 0, "abc": 2}).count(
            "abcab"
        )
        == 2
    )
    assert BpeTokenCounter({"a": 9, "b": 9, "aa": 0, "ab": 1}).count("aaab") == 2
    assert BpeTokenCounter({"a": 9}).count("a語") == 4


@settings(deadline=None, max_examples=300, database=None)
@given(TRICKY_TEXTS)
def test_matches_reference_tokenizers_on_arbitrary_text(
    merger, pieces_of, encoder, ids_of, texts
):
    assert merger(pa.array(texts))[0].tolist() == [
        len(pieces_of(text)) for text in texts
    ]
    ids, counts = encoder(pa.array(texts))
    assert ids.tolist() == [token_id for text in texts for token_id in ids_of(text)]
    assert counts.tolist() == [len(ids_of(text)) for text in texts]


def test_counts_tokens_for_edge_case_long_and_duplicate_rows(
    spark, model_path, pieces_of
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
        (99, prose(1, SLICE_BYTES // 4)),
    ]
    counts_df = with_token_counts(
        with_conflicting_columns(frame(spark, DOCS_SCHEMA, *rows)), model_path
    )
    expected = [
        (doc_id, len((text or "").encode()), len(pieces_of(text or "")), "mine")
        for doc_id, text in rows
    ]
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "measured"), expected
    )


def test_invalid_utf8_counts_as_replacement_characters(spark, model_path, pieces_of):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert with_token_counts(invalid_df, model_path).select("n_tokens").first()[
        0
    ] == len(pieces_of("a�b"))


def test_full_cache_evicts_entries_and_returns_correct_results():
    cache = SegmentCache(lambda segments: list(map(len, segments)), capacity=8)
    for size in range(1, 200, 3):
        assert cache([b"x" * size, b"y" * size, b"x"]) == [size, size, 1]
    assert len(cache._known) <= 8


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, encoder, ids_of
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (70, "twice over"),
        (70, "twice over"),
        (99, prose(1, 900)),
    ]
    docs = with_conflicting_columns(frame(spark, DOCS_SCHEMA, *rows)).repartition(5)
    pieces = pack(docs, encoder, length=16).orderBy("sequence_id", "offset").collect()

    reconstructed, position = [], 0
    for piece in pieces:
        assert (
            divmod(position, 16) == (piece.sequence_id, piece.offset)
            and 0 < piece.length <= 16 - piece.offset
        )
        position += piece.length
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(unpack_token_ids(piece.ids))
    assert_same_rows(
        reconstructed,
        [(doc_id, len(ids_of(text)), ids_of(text)) for doc_id, text in rows],
    )


@pytest.mark.parametrize(("words", "last_length"), [(10, 8), (11, 4), (15, 8)])
def test_pads_last_sequence_only_if_length_is_not_power_of_two(
    spark, encoder, ids_of, words, last_length
):
    packed_df = assemble_sequences(
        pack(documents(spark, ["the " * words]), encoder, 8), 8, pad_id=300
    )
    first, last = packed_df.orderBy("sequence_id").collect()
    assert unpack_token_ids(first.ids + last.ids) == ids_of("the " * words) + [300] * (
        7 + last_length - words
    )
    assert [tuple(boundary) for boundary in last.boundaries] == [(0, 0, 8, words - 7)]


def test_whitespace_preserving_tokenizer_requires_whole_text_encoding():
    encoder = Encoder(queries.resolve_tokenizer_path("byte_bpe_50k.json"), end_id=50256)
    tokenizer = encoder.tokenizer
    texts = EDGE_CASE_TEXTS[1:]
    expected = [
        token_id
        for text in texts
        for token_id in (*tokenizer.encode(text, add_special_tokens=False).ids, 50256)
    ]
    assert encoder(pa.array(texts))[0].tolist() == expected
    with pytest.raises(SetupError, match="whole texts"):
        Encoder(
            queries.resolve_tokenizer_path("byte_bpe_50k.json"),
            end_id=50256,
            by_word=True,
        )


def test_low_code_points_match_reference_inside_and_around_words(encoder, ids_of):
    texts = [
        f"{char} A{char}b{char}{char}. {char}é?!" for char in map(chr, range(0x600))
    ]
    assert encoder(pa.array(texts))[0].tolist() == [
        token_id for text in texts for token_id in ids_of(text)
    ]


def test_task_retries_do_not_change_packing_output(spark, encoder):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    docs = documents(
        spark, [prose(seed, 30) for seed in range(20)]
    ).sortWithinPartitions("doc_id")
    flaky_df = docs.mapInArrow(fail_at_end_of_first_attempt, docs.schema)
    assert_same_rows(pack(flaky_df, encoder, 16), pack(docs, encoder, 16))


def test_empty_input_returns_no_rows(spark, encoder, model_path):
    assert collect_rows(pack(documents(spark, []), encoder)) == []
    assert collect_rows(with_token_counts(documents(spark, []), model_path)) == []


def test_queries_match_reference_tokenizers_on_sample_documents(
    spark, data_dir, pieces_of, ids_of
):
    texts = dict(
        collect_rows(
            queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    counts = {doc_id: len(pieces_of(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in counts.items()
    ]
    assert_same_rows(queries.document_token_counts(spark, data_dir), expected)

    sequence_lengths = Counter()
    for doc_id, pieces in groupby(
        sorted(queries.packed_pieces(spark, data_dir).collect()),
        lambda piece: piece.doc_id,
    ):
        ids, start = ids_of(texts.pop(doc_id)), 0
        for piece in pieces:
            checksum = zlib.crc32(
                struct.pack(f"<{piece.length}I", *ids[start : start + piece.length])
            )
            assert (piece.start, piece.ids_crc32, piece.doc_tokens) == (
                start,
                checksum,
                len(ids),
            )
            start += piece.length
            sequence_lengths[piece.sequence_id] += piece.length
        assert start == len(ids)
    assert not texts and {
        sequence_lengths[sequence_id]
        for sequence_id in range(len(sequence_lengths) - 1)
    } == {2048}
