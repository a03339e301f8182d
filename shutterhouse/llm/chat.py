"""Chat formatting: validate turn order with a role state machine and emit text with loss flags.

The template is declarative and compiles to column expressions: a lookup for transitions and one
regular expression for escaping. The state is just the previous turn's role, so validation recovers
after an out-of-order turn, and a long conversation can be processed in blocks that only carry
over their last role. The text is shuffled once.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shutterhouse.llm.corpus import null_to_empty

TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Allowed role transitions, roles included in the training loss, and the turn format.

    A turn is `turn_start`, the role, `text_start`, the text, `turn_end` and a newline. Roles and
    text are escaped by inserting a backslash after every backslash and after the first character
    of every marker. This prevents marker injection; removing the escapes restores the original.
    """

    opening_roles: tuple[str, ...] = ("system", "user")
    next_roles: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("tool", "assistant"),
        }
    )
    closing_roles: tuple[str, ...] = ("assistant",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    turn_start: str = "<turn>"
    text_start: str = "<says>"
    turn_end: str = "</turn>"

    def __post_init__(self) -> None:
        if any(
            len(marker) < 2 or {"\\", "\n"} & set(marker) for marker in self.markers
        ):
            raise ValueError(
                "A marker needs two characters, and no backslash or line break."
            )
        for (i, left), (j, right) in product(enumerate(self.markers), repeat=2):
            suffixes = (left[start:] for start in range(1, len(left)))
            if (i != j and left in right) or any(map(right.startswith, suffixes)):
                raise ValueError(f"The markers {left!r} and {right!r} can overlap.")

    @property
    def markers(self) -> tuple[str, str, str]:
        """The control strings that delimit a turn."""
        return self.turn_start, self.text_start, self.turn_end

    def allows(self, prev_role: Column, role: Column) -> Column:
        """Check whether `role` may follow `prev_role`, which is null for the first turn."""
        allowed = F.when(prev_role.isNull(), role.isin(*self.opening_roles))
        for from_role, to_roles in self.next_roles.items():
            allowed = allowed.when(prev_role == from_role, role.isin(*to_roles))
        return allowed.otherwise(False)

    def escape(self, text: Column) -> Column:
        """Escape markers and backslashes in `text`."""
        marker_pattern = "|".join(rf"\Q{marker}\E" for marker in self.markers)
        return F.regexp_replace(text, rf"(?s)(?=\\|{marker_pattern}).", r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        """Undo `escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into one (role, text) pair per turn."""
        turns = re.findall(
            "(.*?)".join(map(re.escape, self.markers)), formatted, re.DOTALL
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def chat_segments(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Validate turn order and build segments from rows of `conv_id`, `turn`, `role` and `text`.

    Returns one row per turn with `conv_id`, zero-based `position`, `role`, `in_order` (whether the
    transition is valid), `segments` (header, text and end marker, each with a `loss` flag), its
    `part` of at most `turns_per_part` turns, and the conversation's `n_parts`.

    Out-of-order, duplicate and unknown-role turns are formatted and flagged rather than dropped.
    Null roles and text become empty strings. Null turn numbers sort last, and ties are broken by
    role and text. Rows with a null `conv_id` are filtered out. Other columns are ignored.
    """
    block = F.coalesce(F.expr(f"turn div {turns_per_part}"), F.lit(2**63 - 1))
    df = turns.filter("conv_id IS NOT NULL").select(
        *("conv_id", "turn", block.alias("block")),
        *(null_to_empty(name).alias(name) for name in ("role", "text")),
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        "turn", "role", "text"
    )
    index_in_block = F.row_number().over(block_window) - 1
    role = F.col("role")
    prev_role = F.coalesce(F.lag("role").over(block_window), "entry_state")
    is_loss_role = role.isin(*template.loss_roles)
    header = F.concat(
        F.lit(template.turn_start), template.escape(role), F.lit(template.text_start)
    )
    segments = (
        (header, F.lit(False)),
        (template.escape(F.col("text")), is_loss_role),
        (
            F.lit(template.turn_end + "\n"),
            is_loss_role & F.lit(template.loss_on_turn_end),
        ),
    )
    structs = (
        F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments
    )
    return df.join(
        _block_initial_states(df, turns_per_part), ["conv_id", "block"]
    ).select(
        *(
            "conv_id",
            "block",
            (F.col("turns_before") + index_in_block).alias("position"),
            "role",
        ),
        template.allows(prev_role, role).alias("in_order"),
        F.array(*structs).alias("segments"),
        (F.col("parts_before") + F.floor(index_in_block / turns_per_part)).alias(
            "part"
        ),
        "n_parts",
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Concatenate the segments from `chat_segments` into one row per conversation part.

    A conversation whose turn numbers stay below `turns_per_part` has one part; a longer one is
    split into ordered parts. Returns `conv_id`, `part`, `n_parts` and:

    - `formatted`: the formatted text
    - `loss_spans`: the half-open code point ranges included in the training loss
    - `n_out_of_order`: the number of turns with an invalid role transition
    - `closed`: whether the last turn's role may end a conversation
    """
    segments = chat_segments(turns, template, turns_per_part).select(
        "*", F.posexplode("segments").alias("piece", "segment")
    )
    # A part never spans blocks, so including `block` in the keys avoids another shuffle.
    keys = ["conv_id", "block", "part", "n_parts"]
    length = F.length("segment.text")
    end = (
        F.sum(length)
        .over(Window.partitionBy(*keys).orderBy("position", "piece"))
        .cast("int")
    )
    span = F.struct((end - length).alias("start"), end.alias("end"))
    texts = F.sort_array(F.collect_list(F.struct("span", "segment.text")))["text"]
    return (
        segments.withColumn("span", span)
        .groupBy(*keys)
        .agg(
            F.array_join(texts, "").alias("formatted"),
            F.expr(
                "sort_array(collect_list(span) FILTER (WHERE segment.loss)) AS loss_spans"
            ),
            F.expr("count_if(piece = 0 AND NOT in_order) AS n_out_of_order"),
            F.max_by("role", "position").isin(*template.closing_roles).alias("closed"),
        )
        .drop("block")
    )


def _block_initial_states(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each block's initial state, turn and part offsets, and the total part count."""
    blocks = df.groupBy("conv_id", "block").agg(
        F.count("*").alias("turns"),
        F.ceil(F.count("*") / turns_per_part).alias("parts"),
        F.max(F.struct("turn", "role"))["role"].alias("last_role"),
    )
    conversation_window = Window.partitionBy("conv_id")
    running_window = conversation_window.orderBy("block")
    return blocks.select(
        *(
            "conv_id",
            "block",
            F.lag("last_role").over(running_window).alias("entry_state"),
        ),
        (F.sum("turns").over(running_window) - F.col("turns")).alias("turns_before"),
        (F.sum("parts").over(running_window) - F.col("parts")).alias("parts_before"),
        F.sum("parts").over(conversation_window).alias("n_parts"),
    )
