"""Deduplicate logged conversations by prefix and render them with a chat template for training.

A chat service logs the full history with every request, so one dialogue appears as many conversations, each
a prefix of the next. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart.llm.support.frames import sanitize_text
from docmart.operators.joins import null_safe_join
from docmart.operators.running import (
    RunningAggregate,
    with_row_number,
    with_running_aggregates,
)
from docmart.session import written

# A sequence of turns is identified by a 128-bit hash, stored as two independent 64-bit halves.
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``begin`` + role + ``after_role`` + text + ``end`` + ``after_turn``. Defaults to ChatML."""

    begin: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def defused(self, content: Column) -> Column:
        """Escape turn markers in ``content`` by inserting a space into each, so that it cannot inject a turn."""
        for marker in (self.begin, self.end):
            content = F.replace(
                content, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}")
            )
        return content


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the conversations in ``turns`` (conv_id, turn, role, text) that are not a prefix of a longer one.

    Identical conversations are deduplicated to the lowest id and counted in ``n_copies``. The result has conv_id,
    part, n_parts, n_turns, n_copies, text and ``trained_spans``: the code point offsets (end exclusive) of the
    trained role's messages, including their end markers. A conversation with more than ``turns_per_part`` turns
    is split into one row per part, numbered from 0, so no task has to hold a whole long conversation.
    Concatenating the parts gives the full text.

    Duplicate rows count once. Null turn numbers sort last, and ties are broken by role and the MD5 of the
    text. A null role becomes "unknown", null text is treated as empty, and all rows with a null id form one
    conversation. Other columns are ignored, and empty input produces an empty result.
    """
    role = F.coalesce(F.col("role"), F.lit("unknown"))
    text = sanitize_text("text")
    turns = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        F.md5(text).alias("digest"),
    )
    turns = turns.withColumn(
        "turn_key",
        F.unhex(F.md5(F.to_json(F.struct("conv_id", "turn", "role", "digest")))),
    )
    prefixes = written(_add_prefix_hashes(turns.drop("text").distinct()))

    part = F.floor((F.col("position") - 1) / turns_per_part)
    maximal = _find_maximal_conversations(prefixes).withColumn(
        "n_parts", F.ceil(F.col("length") / turns_per_part)
    )
    maximal_parts = maximal.withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1))
    )
    positions = prefixes.select("turn_key", "conv_id", "position", part.alias("part"))
    contents = turns.select("turn_key", "role", "text").dropDuplicates(["turn_key"])
    return _render_conversations(
        null_safe_join(positions, maximal_parts, ["conv_id", "part"]).join(
            contents, "turn_key"
        ),
        template,
    )


def _add_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position``, its own hash and the rolling hash of the preceding turns."""
    order_by = ["unnumbered", "turn", "role", "digest"]
    numbered = with_row_number(
        turns.withColumn("unnumbered", F.isnull("turn")),
        ["conv_id"],
        order_by,
        "position",
    )
    turn_hashes = [
        F.xxhash64(F.lit(half), "position", "role", "digest").alias(f"own_{half}")
        for half in _HASH_HALVES
    ]
    prefix_hashes = {
        half: RunningAggregate(F.bit_xor, F.col(f"own_{half}"), _xor_hashes)
        for half in _HASH_HALVES
    }
    hashed = numbered.select("turn_key", "conv_id", "position", *turn_hashes)
    return with_running_aggregates(
        hashed, ["conv_id"], ["position"], include_current=False, **prefix_hashes
    )


def _xor_hashes(earlier: Column, later: Column) -> Column:
    return F.zeroifnull(earlier).bitwiseXOR(F.zeroifnull(later))


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return one id per distinct conversation whose hash matches no prefix hash. Both join sides are unique on the hash."""
    full_hash = [F.bit_xor(f"own_{half}").alias(half) for half in _HASH_HALVES]
    conversations = prefixes.groupBy("conv_id").agg(
        F.count("*").alias("length"), *full_hash
    )
    deduplicated = conversations.groupBy(*_HASH_HALVES).agg(
        F.min("conv_id").alias("conv_id"),
        F.max("length").alias("length"),
        F.count("*").alias("n_copies"),
    )
    return deduplicated.join(
        prefixes.select(*_HASH_HALVES).distinct(), list(_HASH_HALVES), "left_anti"
    ).drop(*_HASH_HALVES)


def _render_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = F.concat(
        F.lit(template.begin),
        template.defused(F.col("role")),
        F.lit(template.after_role),
    )
    body = F.concat(template.defused(F.col("text")), F.lit(template.end))
    formatted_turns = turns.withColumns({"head": header, "body": body}).drop("text")
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    separator_length = len(template.after_turn)
    end_offset = (
        F.sum(F.length("head") + F.length("body") + separator_length).over(
            running_window
        )
        - separator_length
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    rendered_turn = F.struct(
        "position", F.concat("head", "body", F.lit(template.after_turn)).alias("text")
    )
    grouped_by_part = formatted_turns.withColumn("end", end_offset).groupBy(
        "conv_id", "part"
    )
    return grouped_by_part.agg(
        F.max("n_parts").alias("n_parts"),
        F.count("*").alias("n_turns"),
        F.max("n_copies").alias("n_copies"),
        F.array_join(F.sort_array(F.collect_list(rendered_turn))["text"], "").alias(
            "text"
        ),
        F.sort_array(
            F.collect_list(F.when(F.col("role") == template.trained_role, span))
        ).alias("trained_spans"),
    )
