"""Convert a multi-party conversation into one training sample per participant.

In each sample, that participant is the assistant, all others are named users, and the loss mask
covers the participant's messages. Everything runs in the JVM.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.llm.columns import let, running
from metricloom.llm.frames import require, materialize, replicate_rows
from metricloom.operators.layout import join_lookup

SYSTEM, UNKNOWN = "system", "unknown"
TURNS_PER_PART = 512


class ChatTemplate(NamedTuple):
    """The markers around a message: ``<opening><role>[ name=<name>]\\n<text><closing>\\n``."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"


def render_speaker_perspectives(
    conversations_df: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
    repeat_opening: bool = False,
) -> DataFrame:
    """Render each conversation once per distinct value of its ``speaker`` column.

    The input has one row per message, with ``conv_id``, ``turn``, ``role`` and ``text``. The output
    has ``conv_id``, ``part``, ``perspective``, ``n_messages``, the rendered ``text`` and its
    ``loss_spans``: end-exclusive code point ranges covering the participant's text and closing
    markers. Markers inside a message or a name are escaped to prevent turn injection.

    To bound row size, each sample is split into consecutive parts of ``turns_per_part`` messages,
    regardless of turn numbering. Concatenating a participant's parts with ``concat_parts``
    reproduces the full sample exactly. To train on individual parts instead, set
    ``repeat_opening`` to start each part with the conversation's leading system messages.

    Messages with the role 'system' have no speaker; a sample containing only those has a null
    perspective and no spans. A null speaker becomes 'unknown', null text becomes empty, rows with
    a null ``conv_id`` form one conversation, and null turns sort last. Tied turns sort system
    first, then by speaker and text; if a part boundary splits one speaker's ties, a hash of the
    text determines the part. Exact duplicate rows are deduplicated. Empty input gives empty
    output, and other columns are ignored.
    """
    require(turns_per_part > 0, "turns_per_part must be positive")
    require(
        all(len(marker) > 1 for marker in template),
        "markers need two characters or more",
    )
    speaker_name = F.coalesce(F.col(speaker).cast("string"), F.lit(UNKNOWN))
    messages_df = conversations_df.select(
        F.struct("conv_id").alias("chat"),
        F.expr("struct(turn IS NULL AS is_missing, turn) AS moment"),
        F.when(~F.col("role").eqNullSafe(SYSTEM), speaker_name).alias("speaker"),
        _escape_markers(F.coalesce("text", F.lit("")), template).alias("text"),
    )
    messages_sql = (
        "collect_set(struct(moment, speaker, text)) FILTER (WHERE text IS NOT NULL)"
    )
    parts_df = (
        _assign_parts(messages_df, turns_per_part, repeat_opening)
        .groupBy("chat", "part")
        .agg(
            F.expr(f"sort_array({messages_sql}) AS messages"),
            F.collect_set("speaker").alias("speakers"),
        )
    )
    perspectives_df = parts_df.withColumn("perspective", F.explode_outer("speakers"))
    rendered = F.transform(
        "messages", lambda message: _render_message(message, template)
    )
    return perspectives_df.withColumn("rendered", rendered).select(
        "chat.conv_id",
        "part",
        "perspective",
        F.size("messages").alias("n_messages"),
        F.array_join("rendered", "").alias("text"),
        _loss_spans(template).alias("loss_spans"),
    )


def concat_parts(samples_df: DataFrame) -> DataFrame:
    """Concatenate the parts of each conversation and perspective; each result must fit in a row."""
    part_window = Window.partitionBy("conv_id", "perspective").orderBy("part")
    length = F.length("text")
    with_offsets_df = samples_df.withColumn(
        "offset", F.sum(length).over(part_window) - length
    )
    shift_span_sql = (
        "span -> struct(span.start + offset AS start, span.end + offset AS end)"
    )
    part_sql = (
        f"struct(part, text, transform(loss_spans, {shift_span_sql}) AS loss_spans)"
    )
    grouped_df = with_offsets_df.groupBy("conv_id", "perspective").agg(
        F.sum("n_messages").alias("n_messages"),
        F.expr(f"sort_array(collect_list({part_sql})) parts"),
    )
    return grouped_df.selectExpr(
        "* EXCEPT (parts)",
        "array_join(parts.text, '') AS text",
        "flatten(parts.loss_spans) AS loss_spans",
    )


def _assign_parts(messages_df: DataFrame, size: int, repeat_opening: bool) -> DataFrame:
    """Add a ``part`` column to limit how many messages are aggregated into one row.

    Only long conversations are ranked, using keys that hold a hash instead of the full text.
    """
    long_chats_df = materialize(
        messages_df.groupBy("chat").count().filter(F.col("count") > size), "long-chats"
    )
    if not (num_long_chats := long_chats_df.count()):
        return messages_df.selectExpr("*", "0L AS part")
    with_counts_df = join_lookup(
        messages_df, long_chats_df, ["chat"], num_long_chats, "left"
    )
    keyed_df = with_counts_df.filter("count IS NOT NULL").selectExpr(
        "struct(chat, moment, speaker, xxhash64(text) AS content) AS key", "text"
    )
    texts_df = keyed_df.groupBy("key").agg(F.collect_set("text").alias("texts"))
    ranked_df = texts_df.join(
        _rank_message_keys(keyed_df.select("key").distinct()), "key"
    ).selectExpr(
        "key.chat", "key.moment", "key.speaker", "explode(texts) AS text", "place"
    )
    split_df = materialize(
        ranked_df.selectExpr("*", f"place div {size} AS part"), "cut-chats"
    )
    unsplit_df = with_counts_df.filter("count IS NULL").selectExpr(
        *messages_df.columns, "0L AS part"
    )
    context_df = _build_part_context_rows(split_df, num_long_chats, repeat_opening)
    return unsplit_df.unionByName(split_df.drop("place")).unionByName(context_df)


def _build_part_context_rows(
    split_df: DataFrame, num_chats: int, repeat_opening: bool
) -> DataFrame:
    """Build each part's null-text participant rows and, optionally, its leading system messages."""
    chat_stats_df = split_df.groupBy("chat").agg(
        F.expr("max(part) + 1 AS count"),
        F.expr("min(place) FILTER (WHERE speaker IS NOT NULL) AS first_spoken"),
    )
    speakers_df = (
        split_df.filter("speaker IS NOT NULL").select("chat", "speaker").distinct()
    )
    system_messages_df = split_df.filter(f"speaker IS NULL AND {repeat_opening}")
    context_df = system_messages_df.unionByName(speakers_df, allowMissingColumns=True)
    with_stats_df = join_lookup(context_df, chat_stats_df, ["chat"], num_chats)
    replicated_df = replicate_rows(
        with_stats_df.filter("text IS NULL OR place < first_spoken"), "chat"
    )
    return replicated_df.filter("text IS NULL OR copy > part").selectExpr(
        "chat", "moment", "speaker", "text", "copy AS part"
    )


def _rank_message_keys(keys: DataFrame) -> DataFrame:
    """Compute each key's ``place`` in its chat from its range partition's offset and local rank."""
    partitioned_df = keys.repartitionByRange("key").withColumn(
        "band", F.spark_partition_id()
    )
    materialized_df = materialize(partitioned_df, "message-order").selectExpr(
        "*", "key.chat"
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("chat").orderBy("band"))
    counts_df = materialized_df.groupBy("chat", "band").count()
    offsets_df = counts_df.select(
        "chat", "band", (cumulative_count - F.col("count")).alias("start")
    )
    local_rank = F.row_number().over(Window.partitionBy("chat", "band").orderBy("key"))
    position = (F.col("start") + local_rank - 1).alias("place")
    return materialized_df.join(offsets_df, ["chat", "band"]).select("key", position)


def _render_message(message: Column, template: ChatTemplate) -> Column:
    name = _escape_markers(
        F.regexp_replace(message["speaker"], r"(?U)\s", "_"), template
    )
    role = (
        F.when(message["speaker"].isNull(), SYSTEM)
        .when(message["speaker"] == F.col("perspective"), "assistant")
        .otherwise(F.concat(F.lit("user name="), name))
    )
    opening = F.lit(template.opening)
    closing = F.lit(template.closing + "\n")
    return F.concat(opening, role, F.lit("\n"), message["text"], closing)


def _loss_spans(template: ChatTemplate) -> Column:
    def build_span(message: Column, cumulative_length: Column) -> Column:
        end = cumulative_length - 1
        start = end - len(template.closing) - F.length(message["text"])
        is_assistant = message["speaker"] == F.col("perspective")
        return F.when(is_assistant, F.struct(start.alias("start"), end.alias("end")))

    lengths = F.transform("rendered", lambda text: F.length(text).cast("bigint"))
    return F.array_compact(F.zip_with("messages", let(lengths, running), build_span))


def _escape_markers(text: Column, template: ChatTemplate) -> Column:
    """Insert a zero-width space after the first character of every marker in the text."""
    for marker in template:
        text = F.replace(
            text, F.lit(marker), F.lit(f"{marker[0]}\N{ZERO WIDTH SPACE}{marker[1:]}")
        )
    return text
