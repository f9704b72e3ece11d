"""Convert conversations into training examples: one per assistant turn, with all earlier turns as context.

Each turn is formatted as ChatML: `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. Only
built-in Spark functions are used.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import sanitize_text
from linkloom.plans.settings import get_shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Escape special tokens by adding a backslash to `<|`, `<\\|` and so on, leaving other text unchanged."""
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def expand_replies(
    turns: DataFrame,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    examples_per_task: int = 128,
) -> DataFrame:
    """Expand (conv_id, turn, role, text) rows into (conv_id, n_turns, text, loss_start, loss_length, ...).

    An example's `text` holds the first `n_turns` turns. The loss mask covers only the last turn's escaped
    text: `loss_length` code points from offset `loss_start`. With `keep_unanswered`, a conversation that
    does not end in a reply also produces a full example with an empty mask, so that no turn is dropped.
    `trainable` is false for those, and `is_whole` marks the example that contains every turn.

    Turns are ordered by `turn` with nulls last, then by role and text. A null role or text is treated as
    empty. Duplicate rows are separate turns, rows with a null `conv_id` are dropped, and other columns are
    ignored. Each example is a single column value, so a conversation must fit in one. Output size is
    quadratic in the turn count, so long conversations are repartitioned in chunks of `examples_per_task`.
    """
    sortable_turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    conversations = (
        turns.filter(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(
            F.transform(
                F.sort_array(F.collect_list(sortable_turn)),
                lambda turn: _format_turn(turn, target_role),
            ).alias("turns")
        )
    )

    def is_example_end(position: Column) -> Column:
        return F.element_at("turns", position).trainable | (
            F.lit(keep_unanswered) & (position == F.size("turns"))
        )

    end_positions = F.filter(F.sequence(F.lit(1), F.size("turns")), is_example_end)
    with_end_positions = conversations.withColumns(
        {"all_turns": F.size("turns"), "ends": end_positions}
    )
    is_long = F.col("all_turns") > 2 * examples_per_task
    long_chunks = (
        with_end_positions.filter(is_long)
        .withColumn(
            "skipped",
            F.explode(F.sequence(F.lit(0), F.size("ends"), F.lit(examples_per_task))),
        )
        .withColumn("ends", F.slice("ends", F.col("skipped") + 1, examples_per_task))
        .drop("skipped")
        .filter(F.size("ends") > 0)
        .withColumn("turns", F.slice("turns", 1, F.array_max("ends")))
        .repartition(get_shuffle_partitions(turns.sparkSession), "conv_id", "ends")
    )
    prefixes = (
        with_end_positions.filter(~is_long)
        .union(long_chunks)
        .withColumn("n_turns", F.explode("ends"))
    )
    last_turn = F.element_at("turns", F.col("n_turns"))
    examples = prefixes.withColumns(
        {
            "text": F.array_join(F.slice("turns", 1, F.col("n_turns")).written, ""),
            "loss_length": F.when(last_turn.trainable, last_turn.text_length).otherwise(
                0
            ),
        }
    )
    return examples.select(
        "conv_id",
        "n_turns",
        "text",
        (F.length("text") - len(TURN_END) - F.col("loss_length")).alias("loss_start"),
        "loss_length",
        last_turn.trainable.alias("trainable"),
        (F.col("n_turns") == F.col("all_turns")).alias("is_whole"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example back into its original (role, text) turns."""

    def parse_turn(formatted: Column) -> Column:
        newline_pos = F.instr(formatted, "\n")
        role = F.substr(
            formatted, F.lit(len(TURN_START) + 1), newline_pos - len(TURN_START) - 1
        )
        return F.struct(
            F.url_decode(role).alias("role"),
            unescape(F.substr(formatted, newline_pos + 1)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse_turn
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums for reconciling examples with their source.

    `n_turns` and `turns_sha256` (role and text of each turn, each followed by a newline) come from
    the `is_whole` example, and are null without one. `loss_chars` and `loss_sha256` cover the unescaped
    text under all loss masks, in order. `formatted_chars` is the total length of all examples, and
    `n_examples` is the number of trainable examples.
    """
    loss_text = unescape(F.substr("text", F.col("loss_start") + 1, "loss_length"))
    parsed = examples.select(
        "conv_id",
        "trainable",
        F.length("text").alias("chars"),
        F.struct("n_turns", loss_text.alias("text")).alias("loss"),
        F.when(F.col("is_whole"), parse_turns(F.col("text"))).alias("turns"),
    )
    transcript = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
        ),
        "",
    )
    all_loss_text = F.array_join(F.sort_array(F.collect_list("loss")).text, "")
    return parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(transcript, 256)).alias("turns_sha256"),
        F.length(all_loss_text).cast("long").alias("loss_chars"),
        F.sha2(all_loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count_if("trainable").alias("n_examples"),
    )


def _format_turn(turn: Column, target_role: str) -> Column:
    """Return a struct of the formatted turn (`written`), its `trainable` flag and its escaped `text_length`."""
    escaped_text = escape(turn.text)
    # URL encoding leaves standard roles unchanged and escapes newlines and special tokens in any others.
    formatted = F.concat(
        F.lit(TURN_START),
        F.url_encode(turn.role),
        F.lit("\n"),
        escaped_text,
        F.lit(TURN_END),
    )
    trainable = turn.role == target_role
    return F.struct(
        formatted.alias("written"),
        trainable.alias("trainable"),
        F.length(escaped_text).alias("text_length"),
    )
