"""A reversible chat template with a loss mask, implemented using only built-in Spark expressions.

    <s>[SYSTEM]text[/SYSTEM][INST]text[/INST][REPLY]text</s>[ROLE]another role[TURN]text[/TURN]

Control strings inside a text or role are escaped by inserting a backslash after their first character, even if they
already have backslashes there. All other text is unchanged, so code and markup are preserved verbatim for training.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from panelcast.llm.columns import sanitize_text
from panelcast.llm.reply_trees import select_top_branches

# Chat template control strings.
_BOS_TOKEN = "<s>"
_ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_ROLE = "[ROLE]"
_TURN = "[TURN]"
_TURN_END = "[/TURN]"

_START_MARKERS = {
    role: start_marker for role, (start_marker, _) in _ROLE_MARKERS.items()
}
_END_MARKERS = {role: end_marker for role, (_, end_marker) in _ROLE_MARKERS.items()}
CONTROL_STRINGS = (
    _BOS_TOKEN,
    *_START_MARKERS.values(),
    *_END_MARKERS.values(),
    _ROLE,
    _TURN,
    _TURN_END,
)


def format_reply_trees(messages: DataFrame, branches_per_tree: int = 1) -> DataFrame:
    """Apply the chat template to each branch returned by ``select_top_branches``, one conversation per branch.

    The result has ``conv_id``, ``branch``, ``branch_score``, the formatted ``text`` and its ``loss_spans``: the
    zero-based ``start`` and the ``length``, in code points, of each assistant message.

    Null roles and texts are treated as empty strings, and text is never truncated. Empty input returns an empty result.
    Turns are collected per branch, so a task never has to collect a whole tree.
    """
    role = sanitize_text("role")
    start_marker = coalesce(
        _map_lookup(_START_MARKERS, role), concat(lit(_ROLE), escape(role), lit(_TURN))
    )
    end_marker = coalesce(_map_lookup(_END_MARKERS, role), lit(_TURN_END))
    turns = select_top_branches(messages, branches_per_tree).withColumn(
        "body", escape(sanitize_text("text"))
    )
    turns = turns.withColumn("piece", concat(start_marker, "body", end_marker))

    turn_end = len(_BOS_TOKEN) + F.sum(F.length("piece")).over(
        Window.partitionBy("conv_id", "branch").orderBy("turn")
    )
    length = col("body_length")
    span = struct(
        (turn_end - F.length(end_marker) - length).alias("start"),
        length.alias("length"),
    )
    ordered_turns = sort_array(collect_list(struct("turn", "piece")))["piece"]
    return (
        turns.withColumn("body_length", F.length("body").cast("long"))
        .withColumn("span", when(role == "assistant", span))
        .groupBy("conv_id", "branch", "branch_score")
        .agg(
            concat(lit(_BOS_TOKEN), array_join(ordered_turns, "")).alias("text"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[])(?=\\*{_control_suffix_pattern()})", r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[])\\(?=\\*{_control_suffix_pattern()})", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (``role``, ``text``) structs, one per turn."""
    start_pattern = f"{_regex_alternation(_START_MARKERS.values())}|{re.escape(_ROLE)}(.*?){re.escape(_TURN)}"
    turn_pattern = f"(?s)({start_pattern})(.*?){_regex_alternation([*_END_MARKERS.values(), _TURN_END])}"
    role_by_marker = {marker: role for role, marker in _START_MARKERS.items()}

    def parse_turn(turn: Column) -> Column:
        marker, custom_role, body = (
            regexp_extract(turn, turn_pattern, group) for group in (1, 2, 3)
        )
        role = coalesce(_map_lookup(role_by_marker, marker), unescape(custom_role))
        return struct(role.alias("role"), unescape(body).alias("text"))

    return transform(regexp_extract_all(formatted, lit(turn_pattern), 0), parse_turn)


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(formatted.substr(span["start"] + 1, span["length"])),
    )


def _regex_alternation(strings) -> str:
    return f"(?:{'|'.join(map(re.escape, strings))})"


def _control_suffix_pattern() -> str:
    return _regex_alternation(control[1:] for control in CONTROL_STRINGS)


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    return try_element_at(
        create_map(*(lit(value) for entry in mapping.items() for value in entry)), key
    )
