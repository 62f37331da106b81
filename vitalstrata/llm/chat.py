"""Build one chat training example per conversation participant, using only Spark SQL functions.

The selected participant takes the assistant role, all others become named users, and only assistant messages
contribute to the loss.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    floor,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from vitalstrata.llm.building_blocks import broadcast_if_small, exclusive_prefix_sums
from vitalstrata.session import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class Template:
    """Chat template defining the message start and end markers. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def disarm(self, text: Column) -> Column:
        """Escape markers in `text` with a zero-width space so that a speaker cannot inject a fake turn."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]}\u200b{marker[1:]}"))
        return text

    def header(self, message: Column) -> Column:
        """Return the message header: the start marker, the role and, for users, the name."""
        name = coalesce(concat(lit(" name="), message["name"]), lit(""))
        return concat(lit(self.start), message["role"], name, lit("\n"))

    def render(self, message: Column) -> Column:
        """Render a complete message, including the trailing newline."""
        return concat(self.header(message), message["content"], lit(f"{self.end}\n"))


CHATML = Template()


def rotate_perspectives(
    turns_df: DataFrame,
    speaker: str = "speaker",
    template: Template = CHATML,
    segment_turns: int = 1024,
) -> DataFrame:
    """Render `turns_df` (conv_id, turn, the `speaker` column, text) once per participant.

    Returns conv_id, first_turn, assistant (the participant), messages (role, name, content, train), the rendered
    text, and loss_spans: the [start, end) code point offsets of each assistant message, including the end marker.
    The `system` speaker keeps its role and is not a participant, so system-only segments produce no example.

    Long conversations are split into segments of about `segment_turns` turns without dropping any, and each segment
    is rendered for its own participants. Turns are sorted by number, then speaker and text; turns with a null number
    go into separate segments. Duplicate rows are removed, null text is treated as empty, a null speaker becomes
    `unknown`, and rows with a null conv_id form one conversation. Other columns are ignored. Empty input produces
    empty output.
    """
    normalized_df = turns_df.select(
        "conv_id",
        col("turn").cast("long"),
        coalesce(col(speaker).cast("string"), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        coalesce("text", lit("")).alias("text"),
    )
    turn_struct = struct("turn", "speaker", "text")
    segments_df = (
        _with_segments(normalized_df, segment_turns)
        .groupBy("conv_id", "stretch", "part")
        .agg(
            F.min("turn").alias("first_turn"),
            sort_array(collect_set(turn_struct)).alias("turns"),
        )
    )

    def build_message(turn: Column) -> Column:
        is_assistant = turn["speaker"] == col("assistant")
        is_system = turn["speaker"] == SYSTEM
        return struct(
            when(is_assistant, "assistant")
            .when(is_system, SYSTEM)
            .otherwise("user")
            .alias("role"),
            when(
                ~is_assistant & ~is_system,
                template.disarm(regexp_replace(turn["speaker"], r"\s", "_")),
            ).alias("name"),
            template.disarm(turn["text"]).alias("content"),
            is_assistant.alias("train"),
        )

    def build_loss_span(message: Column, offset: Column) -> Column:
        start = offset + length(template.header(message))
        end = start + length(message["content"]) + len(template.end)
        return when(message["train"], struct(start.alias("start"), end.alias("end")))

    offsets = exclusive_prefix_sums(
        transform("rendered", lambda message_text: length(message_text))
    )
    return (
        segments_df.withColumn(
            "assistant", explode(array_remove(array_distinct("turns.speaker"), SYSTEM))
        )
        .withColumn("messages", transform("turns", build_message))
        .withColumn("rendered", transform("messages", template.render))
        .select(
            "conv_id",
            "first_turn",
            "assistant",
            "messages",
            array_join("rendered", "").alias("text"),
            array_compact(zip_with("messages", offsets, build_loss_span)).alias(
                "loss_spans"
            ),
        )
    )


def _with_segments(df: DataFrame, segment_turns: int) -> DataFrame:
    """Add `stretch`, a bucket of turn numbers, and `part`, which splits buckets oversized by duplicate turn numbers.

    Only counts are shuffled to detect oversized buckets, and usually there are none.
    """
    df = df.withColumns(
        {
            "stretch": floor(col("turn") / segment_turns),
            "said": xxhash64("speaker", "text"),
        }
    )
    running_count = F.sum("tied").over(
        Window.partitionBy("conv_id", "stretch").orderBy("turn")
    )
    overflow_df = materialize(
        df.groupBy("conv_id", "stretch", "turn")
        .agg(count_distinct("said").alias("tied"))
        .select(
            struct("conv_id", "turn").alias("slot"),
            "tied",
            (running_count - col("tied")).alias("before"),
        )
        .filter(col("before") + col("tied") > segment_turns)
    )
    position = col("before") + pmod("said", "tied")
    joined_df = df.withColumn("slot", struct("conv_id", "turn")).join(
        broadcast_if_small(overflow_df), "slot", "left"
    )
    return joined_df.withColumn(
        "part", coalesce(floor(position / segment_turns), lit(0))
    )
