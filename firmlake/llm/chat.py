"""Format conversations as loss-masked training text and validate role order with a state machine.

No task has to hold a whole conversation. Turns are grouped into parts by turn number range, and
most conversations fit in one part. Each part's end state is precomputed for every start state, so
validating a long conversation only composes these small results. Text is shuffled only once.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    format_string,
    get,
    length,
    lit,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from firmlake.llm.expressions import null_to_empty

TURNS_PER_PART = 256
ESCAPE = "\\"

# Maps each state to its allowed roles and their next states. The first key is the initial state.
ROLE_TRANSITIONS = {
    "start": {"system": "briefed", "user": "asked"},
    "briefed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `before_role`, role, `before_text`, text and `after_text`.

    Within roles and text, backslashes, these three delimiters and the `reserved` strings are
    escaped as a backslash and a digit. This is reversible and prevents text from injecting a turn.
    The loss mask covers the text of `trained_roles`, plus the end delimiter if `train_on_end`.
    """

    before_role: str = "<turn>"
    before_text: str = "<text>\n"
    after_text: str = "</turn>\n"
    reserved: Sequence[str] = ("###", "<|")
    trained_roles: Collection[str] = ("assistant",)
    train_on_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: ROLE_TRANSITIONS
    )
    final_states: Collection[str] = ("answered",)

    def __post_init__(self):
        markers = self.controls[1:]
        if len(markers) > 9 or any(
            not m or ESCAPE in m or m[0].isdigit() for m in markers
        ):
            raise ValueError(
                "up to nine marks, none blank, with a backslash or led by a digit"
            )
        targets = {
            target for edges in self.transitions.values() for target in edges.values()
        }
        if targets - self.transitions.keys():
            raise ValueError("every transition must lead to a listed state")

    @property
    def controls(self) -> list[str]:
        markers = (self.before_role, self.before_text, self.after_text, *self.reserved)
        return [ESCAPE, *dict.fromkeys(marker.strip() for marker in markers)]

    def escape(self, text: Column) -> Column:
        for code, control in enumerate(self.controls):
            text = replace(text, lit(control), lit(f"{ESCAPE}{code}"))
        return text

    def unescape(self, text: Column) -> Column:
        for code, control in reversed(list(enumerate(self.controls))):
            text = replace(text, lit(f"{ESCAPE}{code}"), lit(control))
        return text

    def advance(self, state: Column, role: Column) -> Column:
        """Return the next state. An unexpected role yields an error message, which propagates."""
        branches = [
            when((state == source) & (role == allowed_role), target)
            for source, edges in self.transitions.items()
            for allowed_role, target in edges.items()
        ]
        error_message = format_string("role '%s' in state %s", role, state)
        return coalesce(
            *branches, when(state.isin(*self.transitions), error_message), state
        )

    def segments(self, turn: Column) -> Column:
        """Return a turn's header, text and end delimiter as structs of `text` and `loss`."""
        is_trained = turn.role.isin(*self.trained_roles)
        header = concat(
            lit(self.before_role), self.escape(turn.role), lit(self.before_text)
        )
        pieces = [
            (header, lit(False)),
            (self.escape(turn.text), is_trained),
            (lit(self.after_text), is_trained & lit(self.train_on_end)),
        ]
        return array(
            *(struct(text.alias("text"), loss.alias("loss")) for text, loss in pieces)
        )

    def read_turns(self, formatted_text: Column) -> Column:
        """Parse formatted text back into the original `role` and `text` of each turn."""

        def parse_turn(pair: Column) -> Column:
            role = substring(pair[0], len(self.before_role) + 1, length(pair[0]))
            return struct(
                self.unescape(role).alias("role"), self.unescape(pair[1]).alias("text")
            )

        turns = array_remove(split(formatted_text, rf"\Q{self.after_text}\E"), "")
        pairs = transform(
            turns, lambda turn: split(turn, rf"\Q{self.before_text}\E", 2)
        )
        return transform(pairs, parse_turn)


def format_chats(
    df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into one row per conversation part.

    Returns `conv_id`, `part` (zero-based), `n_parts`, `segments` (structs of `text` and `loss`),
    and the conversation-level columns `valid` and `problem` (the first validation error). Invalid
    conversations are still formatted.

    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    Null turn numbers sort last. Rows with the same turn number go in the same part, ordered by
    role and then text. Duplicate rows are preserved.
    """
    states = lit(list(template.transitions))
    bucket = expr(f"coalesce(turn div {turns_per_part}, {(1 << 63) - 1})").alias(
        "stretch"
    )
    sort_cols = (
        col("turn").isNull().alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
    )
    by_part = df.groupBy(struct("conv_id", bucket).alias("key"))

    def collect_sorted(*fields: Column | str) -> Column:
        return sort_array(collect_list(struct(*fields)))

    def get_end_state(state: Column, part: Column) -> Column:
        return coalesce(
            get(part.ends, array_position(states, state).cast("int") - 1), state
        )

    end_states = transform(
        states, lambda start: aggregate("roles", start, template.advance)
    )
    state = col("state")
    end_error = when(
        array_contains(states, state), concat(lit("ends in state "), state)
    )
    validation_df = (
        by_part.agg(collect_sorted(*sort_cols).role.alias("roles"))
        .groupBy("key.conv_id")
        .agg(collect_sorted("key", end_states.alias("ends")).alias("parts"))
        .withColumn("state", aggregate("parts", states[0], get_end_state))
        .withColumn("n_parts", size("parts"))
        .select(posexplode("parts.key").alias("part", "key"), "n_parts", "state")
        .withColumn("valid", state.isin(*template.final_states))
        .withColumn("problem", when(~col("valid"), coalesce(end_error, state)))
    )
    sorted_turns = collect_sorted(*sort_cols, null_to_empty("text").alias("text"))
    segments = flatten(transform("turns", template.segments))
    return (
        by_part.agg(sorted_turns.alias("turns"))
        .join(validation_df, "key")
        .select(
            "key.conv_id",
            "part",
            "n_parts",
            segments.alias("segments"),
            "valid",
            "problem",
        )
    )


def merge_chat_parts(parts_df: DataFrame) -> DataFrame:
    """Merge `format_chats` output into one row per conversation.

    Use this when each conversation must fit in a single value. Only multi-part conversations are
    shuffled again.
    """
    sorted_parts = sort_array(collect_list(struct("part", "segments")))
    segments = flatten(sorted_parts.segments).alias("segments")
    merged_df = (
        parts_df.filter("n_parts > 1")
        .groupBy("conv_id", "valid", "problem")
        .agg(segments)
    )
    return parts_df.filter("n_parts = 1").drop("part", "n_parts").unionByName(merged_df)
