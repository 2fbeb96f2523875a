"""Test preference pair formatting against a reference renderer. All chat turns are synthetic."""

import random
from collections import defaultdict
from os.path import commonprefix

import pyarrow as pa
import pytest

from platelens.llm.preferences import format_preferences
from tests.llm.corpus import table
from tests.support import collect_dicts, collect_tuples


def make_turns_df(spark, rows):
    int_type, str_type = pa.int64(), pa.string()
    return table(
        spark, rows, conv_id=int_type, turn=int_type, role=str_type, text=str_type
    )


def get_conversation(rows, conv_id):
    turns = {
        (n or 0, role or "unknown", text or "")
        for c, n, role, text in rows
        if c == conv_id
    }
    return [turn[1:] for turn in sorted(turns)]


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_extracts_shared_prompt_and_masks_assistant_replies(spark, capsys):
    chosen = [(1, 0, "user", "2+2?"), (1, 1, "assistant", "4 🍜")]
    rejected = [(1, 0, "user", "2+2?"), (1, 1, "assistant", "5"), (1, 2, "user", "No")]
    pairs_df = format_preferences(
        make_turns_df(spark, chosen), make_turns_df(spark, rejected)
    )
    assert collect_dicts(pairs_df) == [
        {
            "conv_id": 1,
            "part": 0,
            "prompt_turns": 1,
            "prompt": "<|im_start|>user\n2+2?<|im_end|>\n",
            "chosen": "<|im_start|>assistant\n4 🍜<|im_end|>\n",
            "rejected": "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nNo<|im_end|>\n",
            "chosen_mask": [{"start": 22, "end": 35}],
            "rejected_mask": [{"start": 22, "end": 33}],
        }
    ]
    pairs_df.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("turns_per_part", [2, 512])
def test_formats_edge_case_conversations_in_single_or_multiple_parts(
    strained, turns_per_part
):
    rng = random.Random(1)

    def make_turn(conv_id, turn_no):
        role = rng.choice(["user", "assistant", "assistant", None])
        return (
            conv_id,
            turn_no,
            role,
            rng.choice(["yes", "no\né", "", None, "long " * 2000]),
        )

    ids = [*range(60), None]
    chosen = [
        make_turn(c, n)
        for c in ids
        for n in [None, 1, 2, 2, 5, 6, 7][: rng.randrange(8)]
    ]
    rejected = [
        rng.choices([row, make_turn(*row[:2])], [6, 1])[0] for row in chosen[9:]
    ]
    rejected += [*rejected[:20], make_turn(7, 30), make_turn(99, 0)]
    sides = {"chosen": chosen, "rejected": rejected}
    input_dfs = [make_turns_df(strained, rows) for rows in sides.values()]

    parts_by_conv_id = defaultdict(list)
    for part in collect_dicts(
        format_preferences(*input_dfs, turns_per_part=turns_per_part).orderBy("part")
    ):
        parts_by_conv_id[part["conv_id"]].append(part)
    assert set(parts_by_conv_id) == {row[0] for row in chosen + rejected} - {None}
    for conv_id, parts in parts_by_conv_id.items():
        prompt = commonprefix(
            [get_conversation(rows, conv_id) for rows in sides.values()]
        )
        assert "".join(part["prompt"] for part in parts) == render_chatml(prompt)
        assert sum(part["prompt_turns"] for part in parts) == len(prompt)
        for side, rows in sides.items():
            completion = get_conversation(rows, conv_id)[len(prompt) :]
            assert "".join(part[side] for part in parts) == render_chatml(completion)
            targets = [
                p[side][s["start"] : s["end"]] for p in parts for s in p[f"{side}_mask"]
            ]
            assert targets == [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]


def test_empty_inputs_return_no_pairs(spark):
    assert (
        collect_tuples(
            format_preferences(make_turns_df(spark, []), make_turns_df(spark, []))
        )
        == []
    )
