import random

from pyspark.sql.functions import col

from panelcast.llm.chat import (
    CONTROL_STRINGS,
    format_reply_trees,
    extract_loss_span_texts,
    parse_turns,
)
from panelcast.llm.reply_trees import turns_to_reply_trees, select_top_branches
from tests.llm.made_up import collect_by_id, add_conflicting_columns

# All chat turns in this module are synthetic.
MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_branch_paths(branches) -> dict:
    paths = {}
    for row in branches.orderBy("turn").collect():
        path = paths.setdefault((row.conv_id, row.branch), [])
        assert row.turn == len(path)
        path.append(row.text)
    return paths


def test_top_branches_match_brute_force(frame):
    rng, rows, expected = random.Random(1), [], {}
    for conv_id in range(12):
        paths, scores = {None: []}, {}
        for node in range(rng.randint(1, 30)):
            parent = rng.randrange(max(0, node - 4), node) if node else None
            paths[node], scores[node] = [*paths[parent], node], rng.randint(0, 2)
            rows.append((conv_id, node, parent, "user", str(node), float(scores[node])))
        leaves = set(scores) - {node for path in paths.values() for node in path[:-1]}
        ranked_leaves = sorted(
            leaves,
            key=lambda leaf: (
                -sum(map(scores.get, paths[leaf])) / len(paths[leaf]),
                leaf,
            ),
        )
        expected |= {
            (conv_id, rank): list(map(str, paths[leaf]))
            for rank, leaf in enumerate(ranked_leaves[:3], 1)
        }
    assert (
        collect_branch_paths(
            select_top_branches(frame(MESSAGES_SCHEMA, rows), per_tree=3)
        )
        == expected
    )


def test_handles_orphans_cycles_duplicates_and_nulls(frame):
    rows = [
        (None, 1, 99, "user", "orphan", None),
        (None, 2, 1, "assistant", "reply", float("nan")),
        (None, 2, 1, "assistant", "reply", float("nan")),
        (None, None, 2, "user", "no id", 9.0),
        (7, 1, 2, "user", "circle", 1.0),
        (7, 2, 1, "user", "circle", 1.0),
        (7, 3, 2, "user", "below a circle", 1.0),
        (7, 4, None, "user", "alone", -1.0),
    ]
    messages = add_conflicting_columns(
        frame(MESSAGES_SCHEMA, rows), "tree", "node", "turn", "branch"
    )
    assert collect_branch_paths(select_top_branches(messages, per_tree=5)) == {
        (None, 1): ["orphan", "reply"],
        (7, 1): ["alone"],
    }


def test_adversarial_texts_round_trip(frame):
    rng = random.Random(2)
    fragments = [
        *CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "/s>",
        "INST]",
        "\n",
        "😀",
        " ",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "tool[TURN]</s>"]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 12))) or None,
        )
        for conv_id in range(60)
        for turn in range(rng.randint(1, 4))
    ]
    rows += [
        (60, 0, "assistant", "long </s> " * 50_000),
        (61, 0, "user", "a[0] <b>"),
        (61, 1, "assistant", "😀</s>"),
    ]
    rows += [
        (None, 3, "user", "a"),
        (None, 3, "user", "a"),
        (None, 3, "user", "b"),
        (None, None, "assistant", "c"),
    ]
    formatted_df = format_reply_trees(
        turns_to_reply_trees(
            add_conflicting_columns(
                frame(TURNS_SCHEMA, rows[::-1]), "score", "message_id"
            )
        )
    )
    parsed_columns = {
        "turns": parse_turns(col("text")),
        "learned": extract_loss_span_texts(col("text"), col("loss_spans")),
    }
    result = collect_by_id(formatted_df.withColumns(parsed_columns), "conv_id")

    assert len(result) == 63
    for conv_id, row in result.items():
        expected_turns = [
            (role or "", text or "")
            for turn_conv_id, _, role, text in rows
            if turn_conv_id == conv_id
        ]
        assert list(map(tuple, row.turns)) == expected_turns
        assert row.learned == [
            text for role, text in expected_turns if role == "assistant"
        ]
    assert result[61].text == "<s>[INST]a[0] <b>[/INST][REPLY]😀<\\/s></s>"
    assert list(map(tuple, result[61].loss_spans)) == [(31, 6)]


def test_empty_table(frame):
    assert format_reply_trees(frame(MESSAGES_SCHEMA, [])).collect() == []
