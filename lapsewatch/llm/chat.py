"""Render conversations from each participant's perspective, using only Spark SQL functions.

The output is ChatML. The selected participant becomes the assistant, other participants become named users, and
system turns keep their role. Only the assistant's message content and end markers contribute to the loss.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.errors import SetupError
from lapsewatch.llm.frames import adaptive_join
from lapsewatch.operators.ordering import (
    row_index_in_partition,
    range_partition_and_sort,
)
from lapsewatch.session import stored

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"

_TURN_ORDER = ("unnumbered", "turn", "speaker")


def build_chat_perspectives(
    turns: DataFrame,
    speaker_column: str = "role",
    system_roles: Collection[str] = ("system",),
    turns_per_part: int = 512,
) -> DataFrame:
    """Return ``perspective``, ``messages``, ``text`` and ``loss_spans`` per conversation part and participant.

    ``turns`` must have ``conv_id``, a ``turn`` number, ``text`` and the column named by ``speaker_column``. Loss
    spans are zero-based code point offsets into ``text``, from ``start`` (inclusive) to ``end`` (exclusive). Turn
    markers inside a message are escaped with a space to prevent role injection.

    Long conversations are split so that no task has to hold one in full: every ``turns_per_part`` consecutive turns
    form a zero-based ``part``. Each part is rendered for every participant in the conversation, so concatenating one
    perspective's parts reproduces the unsplit rendering. Turn numbers only set the order; gaps do not cause splits.

    Duplicate rows are dropped, and ties are broken by speaker, then text. Null text is treated as empty and a null
    speaker as ``unknown``; null turn numbers sort last, and null ids form one conversation. A conversation with
    only system turns is rendered once, with a null perspective and no loss spans. Empty input yields an empty
    result. Texts are never truncated, and other columns are ignored.
    """
    if turns_per_part < 1:
        raise SetupError("a part must hold at least one turn")
    turn = F.struct(*_TURN_ORDER, "content")
    turns_with_part, long_conv_turns = _split_conversations(
        turns, speaker_column, turns_per_part
    )
    parts = turns_with_part.groupBy("conv_id", "part").agg(
        F.min("turn").alias("first_turn"),
        F.sort_array(F.collect_set(turn)).alias("turns"),
    )
    # Only long conversations can have participants who are missing from a given part.
    non_system_turns = long_conv_turns.where(~F.col("speaker").isin(list(system_roles)))
    participants_df = non_system_turns.select(
        "conversation", F.col("speaker").alias("participant")
    ).distinct()
    parts = adaptive_join(
        parts.withColumn("conversation", F.struct("conv_id")),
        participants_df,
        ["conversation"],
        ["part"],
    )
    part_speakers = F.filter(
        F.array_distinct("turns.speaker"), lambda name: ~name.isin(list(system_roles))
    )
    participants = F.when(F.isnull("participant"), part_speakers).otherwise(
        F.array("participant")
    )

    def to_message(turn: Column) -> Column:
        is_system = turn.speaker.isin(list(system_roles))
        is_assistant = turn.speaker == F.col("perspective")
        return F.struct(
            F.when(is_system, "system")
            .when(is_assistant, "assistant")
            .otherwise("user")
            .alias("role"),
            F.when(
                ~is_system & ~is_assistant,
                F.regexp_replace(turn.speaker, r"(?U)[\s<|>]", "_"),
            ).alias("name"),
            turn.content.alias("content"),
        )

    rendered_df = (
        parts.withColumn("perspective", F.explode_outer(participants))
        .withColumn("messages", F.transform("turns", to_message))
        .withColumns(
            {
                "text": render_chatml(F.col("messages")),
                "loss_spans": loss_spans(F.col("messages")),
            }
        )
    )
    return rendered_df.select(
        "conv_id", "part", "first_turn", "perspective", "messages", "text", "loss_spans"
    )


def render_chatml(messages: Column) -> Column:
    """Render an array of (``role``, ``name``, ``content``) structs as a ChatML string."""
    blocks = F.transform(
        messages,
        lambda message: F.concat(
            _render_header(message), message.content, F.lit(TURN_END + "\n")
        ),
    )
    return F.array_join(blocks, "")


def loss_spans(messages: Column) -> Column:
    """Return the spans of assistant messages, including end markers, in the output of :func:`render_chatml`."""

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.written + F.length(_render_header(message))
        end = start + F.length(message.content) + len(TURN_END)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message.role == "assistant", extended_spans).otherwise(acc.spans)
        return F.struct((end + 1).alias("written"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    initial_state = F.struct(
        F.lit(0).cast("long").alias("written"), empty_spans.alias("spans")
    )
    return F.aggregate(messages, initial_state, accumulate_spans, lambda acc: acc.spans)


def _render_header(message: Column) -> Column:
    role_and_name = F.concat_ws(" name=", message.role, message["name"])
    return F.concat(F.lit(TURN_START), role_and_name, F.lit("\n"))


def _split_conversations(
    turns: DataFrame, speaker_column: str, turns_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Return all turns with their ``part`` number, and separately the turns of long conversations.

    Long conversations are identified from ids alone, so the text of short conversations is shuffled only once.
    """
    normalized_df = turns.select(
        "conv_id",
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").cast("long"),
        F.coalesce(F.col(speaker_column).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"<(?=\|im_(?:start|end)\|>)", "< "
        ).alias("content"),
    )
    long_conversations = (
        normalized_df.groupBy("conversation")
        .count()
        .where(F.col("count") > turns_per_part)
    )
    joined_df = adaptive_join(
        normalized_df,
        long_conversations,
        ["conversation"],
        ["turn", "speaker", "content"],
    )
    short_df = joined_df.where("count IS NULL").selectExpr(
        *normalized_df.columns, "0L AS part"
    )
    long_df = _with_turn_position(
        joined_df.where("count IS NOT NULL").drop("count").distinct()
    )
    return (
        short_df.union(
            long_df.selectExpr(
                *normalized_df.columns, f"position DIV {turns_per_part} AS part"
            )
        ),
        long_df,
    )


def _with_turn_position(df: DataFrame) -> DataFrame:
    """Number each conversation's turns from 0 using range partitions. The window only reads per-partition counts."""
    sorted_df = range_partition_and_sort(df, ["conversation", *_TURN_ORDER, "content"])
    indexed_df = stored(sorted_df.withColumn("place", row_index_in_partition()))
    join_keys = ["conversation", "_slice"]
    partition_counts = indexed_df.groupBy(join_keys).agg(
        F.count("*").alias("turns"), F.max("place").alias("last")
    )
    running_total = F.sum("turns").over(
        Window.partitionBy("conversation").orderBy("_slice")
    )
    offsets = partition_counts.select(
        *join_keys, (running_total - 1 - F.col("last")).alias("offset")
    )
    return adaptive_join(indexed_df, offsets, join_keys, ["place"], "inner").withColumn(
        "position", F.expr("place + offset")
    )
