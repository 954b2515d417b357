"""Format conversations for training from a declarative template, using only DataFrame functions.

The template defines a finite-state machine whose states are the roles. Entering a state emits the
turn's segments, each with its loss flag, and any transition not listed in the template counts as a
fault. Because the state after a turn is that turn's role, building segments needs no shuffle and
validation can start anywhere in a conversation.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    floor,
    lag,
    length,
    lit,
    max_by,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

# Maximum number of consecutive turn numbers of a conversation validated in one window partition.
_SLICE_TURNS = 4096


def _default_transitions() -> dict[str, tuple[str, ...]]:
    return {
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, allowed role transitions and the roles that contribute to the loss.

    A turn is rendered as ``turn_start`` role ``text_start`` text ``turn_end``. The control strings
    are ``turn_start`` and ``turn_end``, stripped of surrounding whitespace, plus the ``reserved``
    strings. Within a text, they are escaped with a backslash after their first character, and
    existing backslashes are doubled. Roles are percent-encoded.
    """

    turn_start: str = "<turn "
    text_start: str = ">\n"
    turn_end: str = "</turn>\n"
    reserved: tuple[str, ...] = ()
    first_roles: tuple[str, ...] = ("system", "user")
    next_roles: Mapping[str, tuple[str, ...]] = field(
        default_factory=_default_transitions
    )
    last_roles: tuple[str, ...] = ("assistant",)
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more and no backslash"
            )
        if not re.match(r"[^A-Za-z0-9%+*._-]", self.text_start):
            raise ValueError(
                "text_start must begin with a character that no encoded role has"
            )
        for control in self.controls:
            for split_idx in range(1, len(control)):
                prefix = control[:split_idx]
                suffix = control[split_idx:]
                if self.text_start.endswith(prefix) or self.turn_end.startswith(suffix):
                    raise ValueError(
                        f"A text and the marker next to it could spell {control!r}"
                    )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start.strip(), self.turn_end.strip(), *self.reserved


def escape(text: Column, template: ChatTemplate) -> Column:
    """Escape all control strings and backslashes in the text."""
    control_patterns = [
        f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in template.controls
    ]
    return regexp_replace(text, "|".join([r"(?=\\)", *control_patterns]), r"\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape` to restore the original text."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _role_or_empty() -> Column:
    return coalesce("role", lit(""))


def with_segments(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add each turn's ``segments``: header, content and footer, each with ``text`` and ``loss``.

    A null ``role`` or ``text`` is treated as an empty string.
    """
    has_loss = _role_or_empty().isin(*template.learned_roles)
    header = concat(
        lit(template.turn_start), url_encode(_role_or_empty()), lit(template.text_start)
    )
    segments = [
        struct(lit(kind).alias("kind"), text.alias("text"), loss.alias("loss"))
        for kind, text, loss in (
            ("header", header, lit(False)),
            ("content", escape(coalesce("text", lit("")), template), has_loss),
            ("footer", lit(template.turn_end), has_loss & lit(template.learn_turn_end)),
        )
    ]
    return turns.withColumn("segments", array(*segments))


def _is_valid_transition(
    prev_role: Column, role: Column, template: ChatTemplate
) -> Column:
    """Check whether ``role`` may follow ``prev_role``, which is null for the first turn."""
    allowed = when(prev_role.isNull(), role.isin(*template.first_roles))
    for from_role, to_roles in template.next_roles.items():
        allowed = allowed.when(prev_role == from_role, role.isin(*to_roles))
    return allowed.otherwise(False)


def validate_turn_order(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return ``n_faults``, ``first_fault_turn`` and ``valid`` for each ``conv_id``.

    After an invalid transition, validation continues from the role encountered. A conversation is
    valid if it has no invalid transitions and ends with one of ``last_roles``. Each slice of a
    conversation is validated independently, followed by the transitions between slices. Ties on
    turn number are broken by role, and null turn numbers sort last.
    """
    role, turn = col("role"), col("turn")
    sliced_turns = turns.select(
        "conv_id",
        "turn",
        _role_or_empty().alias("role"),
        floor(turn / _SLICE_TURNS).alias("slice"),
    )
    prev_role = lag(role).over(
        Window.partitionBy("conv_id", "slice").orderBy(turn, role)
    )
    slice_stats = (
        sliced_turns.withColumn(
            "fault",
            prev_role.isNotNull() & ~_is_valid_transition(prev_role, role, template),
        )
        .groupBy("conv_id", "slice")
        .agg(
            F.min(struct(turn, role)).alias("opening"),
            F.max(struct(turn, role))["role"].alias("state"),
            count_if("fault").alias("faults"),
            F.min(when(col("fault"), turn)).alias("fault_turn"),
        )
    )
    slice_order = struct(col("slice").isNull(), "slice")
    prev_role = lag("state").over(Window.partitionBy("conv_id").orderBy(slice_order))
    n_faults = F.sum("faults") + count_if("fault")
    fault_turn = when(col("fault"), col("opening.turn")).otherwise(col("fault_turn"))
    return (
        slice_stats.withColumn(
            "fault", ~_is_valid_transition(prev_role, col("opening.role"), template)
        )
        .groupBy("conv_id")
        .agg(
            n_faults.alias("n_faults"),
            F.min(fault_turn).alias("first_fault_turn"),
            (
                (n_faults == 0)
                & max_by("state", slice_order).isin(*template.last_roles)
            ).alias("valid"),
        )
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build one training example per ``conv_id``: ``text``, ``segments`` and validation results.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Every row
    is formatted, including duplicates and rows of invalid conversations. Turns are ordered as in
    :func:`validate_turn_order`, then by text. Rows with a null ``conv_id`` form one conversation.

    Each example must fit in a single row. For larger conversations, use :func:`with_segments` and
    :func:`validate_turn_order`, which never collect a conversation into one row.
    """
    turn = struct(col("turn").isNull(), "turn", _role_or_empty(), "segments")
    segments = flatten(sort_array(collect_list(turn))["segments"])
    # Wrapping the id in a struct makes the join null-safe while shuffling the texts only once.
    join_key = struct("conv_id").alias("key")
    examples = (
        with_segments(turns, template).groupBy(join_key).agg(segments.alias("segments"))
    )
    validated = (
        validate_turn_order(turns, template).select(join_key, "*").join(examples, "key")
    )
    return validated.drop("key").withColumn("text", array_join("segments.text", ""))


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into an array of turns with their original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, template.text_start, 1)
        header_len = length(role) + len(template.text_start)
        content = substr(
            turn, header_len + 1, length(turn) - header_len - len(template.turn_end)
        )
        return struct(url_decode(role).alias("role"), unescape(content).alias("text"))

    parts = split(text, re.escape(template.turn_start))
    return transform(F.filter(parts, lambda _, index: index > 0), parse_turn)


def extract_loss_text(segments: Column) -> Column:
    """Concatenate and unescape the text of all segments that contribute to the loss."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return unescape(array_join(loss_segments["text"], ""))
