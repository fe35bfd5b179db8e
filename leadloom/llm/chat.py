"""Chat formatting with a finite-state machine over roles, defined by a declarative template.

The state is the role of the previous message. Each message is a transition that is validated against
the template and emits three segments, each with a loss flag: a header, the text and an end marker.
Control strings in message text are reversibly escaped to prevent turn injection. Everything is
implemented as column expressions. `format_chats` takes one row per conversation and needs no shuffle;
`format_turns` takes one row per turn and supports conversations of any length.

A conversation with an invalid role order or an unknown role is still formatted, but gets an `error`;
the caller decides whether to train on it. Null roles, texts and message arrays are treated as empty.
Long texts are not truncated, and duplicate messages are preserved. Other columns are ignored by
`format_turns`, and kept by `format_chats` unless they are named `segments` or `error`. Empty input
produces an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.conversations import (
    TURNS_PER_CHUNK,
    collect_conversation_chunks,
    message_struct,
    fill_null_messages,
)

# The n-th control string is escaped as a backslash followed by the digit n. An existing backslash
# before a digit is escaped by appending the digit 0; other backslashes are left unchanged.
_ESCAPE_CODES = [f"\\{digit}" for digit in string.digits]


class Role(NamedTuple):
    """A role's turn `header`, whether its text counts toward the `loss`, and the roles it may be `followed_by`."""

    header: str
    loss: bool
    followed_by: tuple[str, ...]


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format and the allowed role transitions.

    roles: the state machine's states, keyed by role name.
    first, last: the roles allowed to start and end a conversation.
    unknown_header: the prefix and suffix around the hex-encoded name of an unknown role.
    end: the end-of-turn marker.
    control: the strings to escape in message text. Every header and the end marker must contain one.
    end_bears_loss: whether the end marker inherits its text's loss flag, so that a model learns to stop.
    """

    roles: Mapping[str, Role]
    first: tuple[str, ...]
    last: tuple[str, ...]
    unknown_header: tuple[str, str]
    end: str
    control: tuple[str, ...]
    end_bears_loss: bool = False

    def __post_init__(self):
        referenced = {
            *self.first,
            *self.last,
            *(name for role in self.roles.values() for name in role.followed_by),
        }
        headers = [
            *(role.header for role in self.roles.values()),
            self.unknown_header[0],
        ]
        if undeclared := referenced - self.roles.keys():
            raise ValueError(f"undeclared roles: {sorted(undeclared)}")
        if sum(
            header.startswith(other) for header in headers for other in headers
        ) > len(headers):
            raise ValueError("no header may be the start of another")
        if not all(
            any(control in marker for control in self.control)
            for marker in (*headers, self.end)
        ):
            raise ValueError(
                "every header and the end mark must contain a control string"
            )
        if any(
            self.end.startswith(self.end[offset:]) for offset in range(1, len(self.end))
        ):
            raise ValueError("the end mark must not overlap itself")
        if len(self.control) >= len(_ESCAPE_CODES) or any(
            "\\" in text or text[:1] in string.digits for text in self.control
        ):
            raise ValueError(
                "up to nine control strings are allowed, without a backslash or a leading digit"
            )


HEADINGS_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("### System: ", loss=False, followed_by=("user",)),
        "user": Role("### User: ", loss=False, followed_by=("assistant",)),
        "assistant": Role("### Assistant: ", loss=True, followed_by=("user", "tool")),
        "tool": Role("### Tool: ", loss=False, followed_by=("assistant", "tool")),
    },
    first=("system", "user"),
    last=("assistant",),
    unknown_header=("### Role ", ": "),
    end="</turn>\n",
    control=("###", "</turn>"),
)


def format_chats(
    conversations: DataFrame, template: ChatTemplate = HEADINGS_TEMPLATE
) -> DataFrame:
    """Format each row's `messages` as `segments` (`text` and `loss` flag) and add the first validation `error`."""
    return _with_segments_and_error(
        conversations,
        template,
        _state_struct(F.lit(None), F.lit(0)),
        goes_on=F.lit(False),
    )


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = HEADINGS_TEMPLATE,
    piece_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Like `format_chats`, but for each chunk produced by `collect_conversation_chunks`.

    Each chunk starts from the previous chunk's final state, so chunk size does not affect the result. A
    conversation's segments are its chunks' segments in order, and its error is the first error in any chunk.
    """
    initial_state = _state_struct(F.col("role_before"), F.col("turns_before"))
    return _with_segments_and_error(
        collect_conversation_chunks(turns, piece_turns),
        template,
        initial_state,
        F.col("goes_on"),
    )


def formatted_text(segments: Column | str) -> Column:
    """Concatenate the segments into a single string."""
    return F.array_join(F.transform(segments, lambda segment: segment["text"]), "")


def loss_texts(
    segments: Column | str, template: ChatTemplate = HEADINGS_TEMPLATE
) -> Column:
    """Return the unescaped text of each segment that counts toward the loss."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return F.transform(
        loss_segments, lambda segment: unescape(segment["text"], template)
    )


def parse(text: Column | str, template: ChatTemplate = HEADINGS_TEMPLATE) -> Column:
    """Parse formatted text back into messages."""

    def parse_turn(turn: Column) -> Column:
        def extract_text(header_length: Column | int) -> Column:
            return unescape(F.substr(turn, F.lit(header_length + 1)), template)

        prefix, suffix = template.unknown_header
        role_hex = F.regexp_extract(turn, rf"\A\Q{prefix}\E([0-9A-F]*?)\Q{suffix}\E", 1)
        unknown = message_struct(
            F.unhex(role_hex).cast("string"),
            extract_text(F.length(role_hex) + len(prefix + suffix)),
        )
        known = (
            F.when(
                turn.startswith(role.header),
                message_struct(F.lit(name), extract_text(len(role.header))),
            )
            for name, role in template.roles.items()
        )
        return F.coalesce(*known, unknown)

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{template.end}\E"), ""), parse_turn
    )


def escape(text: Column, template: ChatTemplate = HEADINGS_TEMPLATE) -> Column:
    """Replace control strings with escape codes."""
    backslash_escaped = F.regexp_replace(text, r"\\(?=[0-9])", r"\\0")
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        zip(template.control, _ESCAPE_CODES[1:]),
        backslash_escaped,
    )


def unescape(text: Column, template: ChatTemplate = HEADINGS_TEMPLATE) -> Column:
    """Reverse `escape` to restore the original text."""
    replacements = reversed(list(zip(_ESCAPE_CODES, ("\\", *template.control))))
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
    )


def _with_segments_and_error(
    df: DataFrame, template: ChatTemplate, initial_state: Column, goes_on: Column
) -> DataFrame:
    messages = fill_null_messages("messages")
    segments = F.flatten(
        F.transform(messages, lambda message: _message_segments(message, template))
    )
    return df.withColumns(
        {
            "segments": segments,
            "error": _first_transition_error(
                messages["role"], template, initial_state, goes_on
            ),
        }
    )


def _message_segments(message: Column, template: ChatTemplate) -> Column:
    """Build the header, text and end marker segments for a message."""
    role, (prefix, suffix) = message["role"], template.unknown_header
    headers = (
        F.when(role == name, spec.header) for name, spec in template.roles.items()
    )
    header = F.coalesce(*headers, F.concat(F.lit(prefix), F.hex(role), F.lit(suffix)))
    loss = role.isin([name for name, spec in template.roles.items() if spec.loss])
    segments = (
        (header, F.lit(False)),
        (escape(message["text"], template), loss),
        (F.lit(template.end), loss & template.end_bears_loss),
    )
    return F.array(
        *(F.struct(text.alias("text"), flag.alias("loss")) for text, flag in segments)
    )


def _state_struct(
    role: Column, turn_count: Column, error: Column | None = None
) -> Column:
    return F.struct(role, turn_count, F.lit(error)).cast(
        "STRUCT<role: STRING, turns: BIGINT, error: STRING>"
    )


def _first_transition_error(
    roles: Column, template: ChatTemplate, initial_state: Column, goes_on: Column
) -> Column:
    """Return the first error in the role sequence, or null if valid. The final role check is skipped if `goes_on`."""

    def transition(state: Column, role: Column) -> Column:
        checks = (
            F.when(state["role"] == name, role.isin(*spec.followed_by))
            for name, spec in template.roles.items()
        )
        allowed = F.coalesce(
            *checks, state["role"].isNull() & role.isin(*template.first)
        )
        context = F.coalesce(
            F.concat(F.lit("follow '"), state["role"], F.lit("'")), F.lit("begin")
        )
        error = F.when(
            ~allowed,
            F.format_string("turn %d: '%s' may not %s", state["turns"], role, context),
        )
        return _state_struct(
            role, state["turns"] + 1, F.coalesce(state["error"], error)
        )

    def finalize(state: Column) -> Column:
        is_valid_end = goes_on | state["role"].isin(*template.last)
        end_error = F.when(
            ~is_valid_end, F.format_string("'%s' may not end", state["role"])
        )
        return F.when(state["turns"] == 0, "no turns").otherwise(
            F.coalesce(state["error"], end_error)
        )

    return F.aggregate(roles, initial_state, transition, finalize)
