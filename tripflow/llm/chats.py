"""Convert chat logs to training text using only built-in Spark functions.

A service that logs every request stores a conversation again each time it grows. These snapshots are prefixes of
the finished conversation. A rolling hash over the turns identifies every prefix, and an anti join drops the
conversations that are a prefix of another. Deduplication shuffles only hashes; text is shuffled once, for rendering.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.exact import trunc_div
from tripflow.operators.keyed import BYTES_PER_ID, null_safe_join, stage_lookup_table
from tripflow.operators.running import with_running_sums
from tripflow.sources.scratch import release_staged, staged

# Sort key for turns within a conversation. Role and text are represented by two independent hashes.
_TURN_ORDER_COLUMNS = [
    "is_unnumbered",
    "turn",
    "role_rank",
    "content_hash",
    "check_hash",
]
_PREFIX_KEY = ["position", "step_so_far", "check_step_so_far"]
_ROLE_ORDER = ["system", "user", "assistant"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``start``, the role, a newline, the text, ``end`` and another newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: Collection[str] = ("assistant",)
    unknown_role: str = "unknown"

    def defused(self, text: Column) -> Column:
        """Escape markers in logged text with a space after their first character, to prevent turn injection."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_row: int = 4096
) -> DataFrame:
    """Deduplicate and render the conversations in ``turns`` (conv_id, turn, role, text).

    A conversation is dropped if its sequence of roles and texts is a prefix of a longer one, or duplicates one with
    a smaller id. Turn numbers are used only for ordering. Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``
    (identical conversations, including this one), ``text`` and ``trained_spans``: the character range [``start``,
    ``end``) of each text and end marker to train on. A conversation with more than ``turns_per_row`` turns is split
    across rows, with ``part`` numbered from 0.

    Duplicate rows count once. Unnumbered turns sort last, and ties are broken by role (other roles, then system,
    user, assistant) and then by hash. Null text is treated as empty and a null role as the template's unknown role.
    Rows with a null ``conv_id`` belong to no conversation and are dropped. Other columns are ignored, and empty
    input returns no rows.
    """
    role = F.coalesce(F.col("role"), F.lit(template.unknown_role))
    text = F.coalesce(F.col("text"), F.lit(""))
    turns = turns.filter(F.isnotnull("conv_id")).select(
        "conv_id",
        F.isnull("turn").alias("is_unnumbered"),
        F.zeroifnull(F.col("turn").cast("long")).alias("turn"),
        F.array_position(F.lit(_ROLE_ORDER), role).alias("role_rank"),
        F.xxhash64(role, text).alias("content_hash"),
        F.xxhash64(F.lit(1), role, text).alias("check_hash"),
        role.alias("role"),
        text.alias("text"),
    )
    prefixes = staged(
        _add_prefix_hashes(
            turns.select("conv_id", *_TURN_ORDER_COLUMNS).distinct(), turns_per_row
        )
    )
    part = trunc_div(F.col("position") - 1, turns_per_row).cast("int")
    parts = _filter_maximal_conversations(prefixes).select(
        "conv_id", F.explode(F.sequence(F.lit(0), part)).alias("part"), "n_copies"
    )
    parts = stage_lookup_table(parts, 2 * BYTES_PER_ID)
    overflow_turns = prefixes.select(
        "conv_id", *_TURN_ORDER_COLUMNS, part.alias("part")
    ).filter(F.col("part") > 0)
    overflow_turns = stage_lookup_table(overflow_turns, 6 * BYTES_PER_ID)
    release_staged(prefixes)
    turns_with_part = null_safe_join(
        turns, overflow_turns, ["conv_id", *_TURN_ORDER_COLUMNS], "left"
    ).withColumn("part", F.zeroifnull("part"))
    return _render_conversations(
        turns_with_part.join(parts, ["conv_id", "part"]), template
    )


def _add_prefix_hashes(turns: DataFrame, turns_per_block: int) -> DataFrame:
    """Add each turn's 1-based ``position``, ``n_turns``, and the rolling hash of the prefix ending at that turn.

    The hash is a running sum of (position, content) hashes, so long conversations can be summed in blocks.
    """
    block = F.struct(
        "is_unnumbered", trunc_div(F.col("turn"), turns_per_block).alias("stretch")
    )
    numbered = with_running_sums(
        turns.withColumn("one", F.lit(1)),
        ["conv_id"],
        _TURN_ORDER_COLUMNS,
        ["one"],
        block,
    )
    numbered = numbered.drop("one").withColumnsRenamed(
        {"one_so_far": "position", "one_in_all": "n_turns"}
    )
    hash_exprs = {
        "step": F.xxhash64("position", "content_hash"),
        "check_step": F.xxhash64("position", "check_hash"),
    }
    hashed = numbered.withColumns(
        {name: expr.cast("decimal(19,0)") for name, expr in hash_exprs.items()}
    )
    prefixes = with_running_sums(
        hashed, ["conv_id"], _TURN_ORDER_COLUMNS, list(hash_exprs), block
    )
    return prefixes.select("conv_id", *_TURN_ORDER_COLUMNS, "n_turns", *_PREFIX_KEY)


def _filter_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    is_last_turn = F.col("position") == F.col("n_turns")
    grouped = prefixes.filter(is_last_turn).groupBy(*_PREFIX_KEY)
    deduplicated = grouped.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    return deduplicated.join(
        prefixes.filter(~is_last_turn).select(*_PREFIX_KEY).distinct(),
        _PREFIX_KEY,
        "left_anti",
    )


def _render_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    turn = F.struct(
        *_TURN_ORDER_COLUMNS,
        F.concat(
            F.lit(template.start), template.defused(F.col("role")), F.lit("\n")
        ).alias("head"),
        F.concat(template.defused(F.col("text")), F.lit(template.end)).alias("body"),
        F.col("role").isin(*template.trained_roles).alias("is_trained"),
    )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.length + F.length(turn.head)
        end = start + F.length(turn.body)
        spans = F.when(
            turn.is_trained,
            F.array_append(acc.spans, F.struct(start.alias("start"), end.alias("end"))),
        )
        return F.struct(
            (end + 1).alias("length"), spans.otherwise(acc.spans).alias("spans")
        )

    initial_state = F.expr(
        "struct(0 AS length, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    chats = turns.groupBy("conv_id", "part", "n_copies").agg(
        F.sort_array(F.collect_set(turn)).alias("turns")
    )
    return chats.select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        "n_copies",
        F.concat_ws(
            "", F.transform("turns", lambda t: F.concat(t.head, t.body, F.lit("\n")))
        ).alias("text"),
        F.aggregate("turns", initial_state, accumulate_spans).spans.alias(
            "trained_spans"
        ),
    )
