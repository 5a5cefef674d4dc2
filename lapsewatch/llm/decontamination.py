"""Detect and remove benchmark contamination in training documents using only Spark SQL functions.

Benchmark word windows (n-grams) are broadcast as a hash table. Each document window probes it by 64-bit hash,
and matches are verified against the text to rule out collisions. Only hits and one marker row per document
are shuffled.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.errors import SetupError
from lapsewatch.llm.frames import ROW_KEY, join_documents, estimate_size_bytes, row_key
from lapsewatch.operators.joins import unique_column_name
from lapsewatch.session import stored

WINDOW_WORDS = 10
# A window table above this size is broadcast in several parts, each requiring a scan of the documents.
BROADCAST_BYTES = 128 * 2**20

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_SEPARATOR_CLASS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Texts are scanned in overlapping chunks so that each window row references at most this many other words.
_CHUNK_WORDS = 512


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, sorted matching ``item_ids`` and ``spans`` for each input row.

    ``benchmark`` must have ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an item,
    or the whole item if it is shorter. A word is a hit if any matching window covers it. A span is a maximal
    run of hit words from ``start`` (zero-based, inclusive) to ``end`` (exclusive).

    Null and empty texts in either input have no words. Texts are never truncated. Duplicate documents are
    preserved, while duplicate items count once. Items with a null id match but are omitted from ``item_ids``.
    An empty benchmark produces no hits, and empty ``docs`` produces no rows. Other columns are ignored.
    """
    results = _scan(docs, benchmark, window_words, broadcast_bytes)
    with_duplicates = results.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return with_duplicates.select("doc_id", "n_words", "n_hit", "item_ids", "spans")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination` and return the rest unchanged."""
    results = _scan(docs, benchmark, window_words, BROADCAST_BYTES)
    return join_documents(docs, results.where("contaminated").select(ROW_KEY), "anti")


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated words and their trailing separators from ``text``.

    All rows are returned, and uncontaminated texts are unchanged.
    """
    spans_col = unique_column_name("spans", docs)
    tokens_col = unique_column_name("pieces", docs)
    contaminated = _scan(docs, benchmark, window_words, BROADCAST_BYTES).where(
        "contaminated"
    )
    joined = join_documents(
        docs, contaminated.select(ROW_KEY, F.col("spans").alias(spans_col)), "left"
    )
    has_hits = F.col(spans_col).isNotNull()
    token_pattern = F.lit(f"[^{_SEPARATOR_CLASS}]+[{_SEPARATOR_CLASS}]*")
    joined = joined.withColumn(
        tokens_col, F.when(has_hits, F.regexp_extract_all("text", token_pattern, 0))
    )
    clean_segments = F.zip_with(
        F.array_prepend(F.col(spans_col)["end"], 0),
        F.array_append(F.col(spans_col)["start"], F.size(tokens_col)),
        lambda start, end: F.array_join(
            F.slice(tokens_col, start + 1, end - start), ""
        ),
    )
    clean_text = F.concat(
        F.regexp_extract("text", f"^[{_SEPARATOR_CLASS}]*", 0),
        F.array_join(clean_segments, ""),
    )
    return joined.withColumn(
        "text", F.when(has_hits, clean_text).otherwise(F.col("text"))
    ).drop(spans_col, tokens_col)


def split_words(text: Column) -> Column:
    folded = F.translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(F.coalesce(folded, F.lit("")), " "), "")


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows as ``hash``, ``phrase``, ``size`` (in words) and ``item_id``."""
    items = benchmark.select("item_id", split_words(F.col("text")).alias("words"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, window_words))
    )
    return (
        items.select("item_id", windows.alias("words"))
        .where(F.size("words") > 0)
        .selectExpr(
            "xxhash64(words) AS hash",
            "array_join(words, ' ') AS phrase",
            "size(words) AS size",
            "item_id",
        )
        .distinct()
    )


def _scan(
    docs: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> DataFrame:
    """Return contamination results for each distinct document, with its input row count in ``copies``."""
    if window_words < 1:
        raise SetupError("a window needs at least one word")
    windows = stored(build_benchmark_windows(benchmark, window_words))
    window_sizes = sorted(windows.agg(F.collect_set("size")).first()[0]) or [
        window_words
    ]
    probes = _build_probe_windows(docs, window_sizes)
    num_parts = estimate_size_bytes(windows) // broadcast_bytes + 1
    if num_parts == 1:
        hits = _match_windows(probes, windows)
    else:
        partial_hits = (
            _match_windows(
                probes,
                windows.where(F.pmod("hash", F.lit(num_parts)) == part),
                with_markers=part == 0,
            )
            for part in range(num_parts)
        )
        hits = reduce(DataFrame.union, map(stored, partial_hits))

    # The collected sets are bounded: hits by document length, and item ids by benchmark size.
    results = hits.groupBy("doc_id", ROW_KEY, "n_words").agg(
        F.count_if(F.col("hit").isNull()).alias("copies"),
        F.collect_set("hit").alias("hits"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    hit_positions = F.flatten(
        F.transform("hits", lambda hit: F.sequence(hit.start, hit.start + hit.size - 1))
    )
    results = results.withColumn(
        "covered", F.sort_array(F.array_distinct(hit_positions))
    )
    starts = F.filter(
        "covered", lambda pos, i: ~F.get("covered", i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        "covered", lambda pos, i: ~F.get("covered", i + 1).eqNullSafe(pos + 1)
    )
    spans = F.zip_with(
        starts,
        ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
    return results.withColumns(
        {
            "n_hit": F.size("covered").cast("long"),
            "spans": spans,
            "contaminated": F.size("hits") > 0,
        }
    )


def _build_probe_windows(docs: DataFrame, window_sizes: list[int]) -> DataFrame:
    """Explode documents into windows of each size, plus one marker row each so clean documents are reported."""
    tokenized = docs.select(
        "doc_id", row_key().alias(ROW_KEY), split_words(F.col("text")).alias("words")
    )
    size_with_overlap = _CHUNK_WORDS + window_sizes[-1] - 1
    chunks = F.transform(
        F.sequence(
            F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(_CHUNK_WORDS)
        ),
        lambda offset: F.struct(
            offset.alias("first"),
            F.slice("words", offset + 1, size_with_overlap).alias("chunk"),
        ),
    )
    window = F.when(
        F.col("at") >= 0, F.slice("chunk", F.col("at") + 1, F.col("probed"))
    )
    return (
        tokenized.withColumn("n_words", F.size("words").cast("long"))
        .select("doc_id", ROW_KEY, "n_words", F.inline(chunks))
        .withColumn("probed", F.explode(F.lit(window_sizes)))
        .withColumn(
            "at",
            F.explode(
                F.sequence(F.lit(-1), F.least(F.size("chunk"), F.lit(_CHUNK_WORDS)) - 1)
            ),
        )
        .withColumn("hash", F.xxhash64(window))
        .withColumn(
            "is_marker",
            (F.col("first") + F.col("at") < 0) & (F.col("probed") == window_sizes[0]),
        )
    )


def _match_windows(
    probes: DataFrame, windows: DataFrame, with_markers: bool = True
) -> DataFrame:
    is_match = F.expr(
        "phrase IS NOT NULL AND at >= 0 AND phrase = array_join(slice(chunk, abs(at) + 1, probed), ' ')"
    )
    hit = F.struct((F.col("first") + F.col("at")).alias("start"), "size")
    return (
        probes.join(F.broadcast(windows), "hash", "left")
        .where(is_match | (F.col("is_marker") & F.lit(with_markers)))
        .select(
            "doc_id",
            ROW_KEY,
            "n_words",
            "item_id",
            F.when(F.col("at") >= 0, hit).alias("hit"),
        )
    )
