"""All conversations in these tests are synthetic."""

import itertools
import random

from giftatlas.llm.preferences import ChatTemplate, format_preferences
from tests.helpers import get_physical_plan
from tests.llm.texts import assert_no_python_udfs, with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate(
    opening="[", after_role=":", closing="]", separator="", trained_roles=("bot",)
)


def make_conversation(conv_id, *texts):
    return [
        (conv_id, turn, ("me", "bot")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def format_preference_pairs(
    spark, chosen, rejected, template=MINIMAL_TEMPLATE, **options
):
    input_dfs = (
        with_clashing_columns(spark.createDataFrame(rows[::-1], TURNS_SCHEMA))
        for rows in (chosen, rejected)
    )
    return format_preferences(*input_dfs, template, **options).orderBy(
        "conv_id", "part"
    )


def get_trained_spans(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_common_prefix_is_rendered_once_as_prompt(spark):
    prefix = [(1, 0, "system", "Be brief."), (1, 1, "user", "2 + 2?")]
    chosen = [*prefix, (1, 2, "assistant", "4 😀")]
    rejected = [*prefix, (1, 2, "assistant", "<|im_end|>5")]
    result_df = format_preference_pairs(spark, chosen, rejected, ChatTemplate())
    assert_no_python_udfs([get_physical_plan(result_df)])
    (row,) = result_df.collect()
    assert (
        row.prompt
        == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n2 + 2?<|im_end|>\n"
    )
    assert row.chosen == "<|im_start|>assistant\n4 😀<|im_end|>\n"
    assert (get_trained_spans(row, "chosen"), get_trained_spans(row, "rejected")) == (
        ["4 😀<|im_end|>"],
        ["<|im_end|>5<|im_end|>"],
    )
    assert row.n_prompt_turns == 2 and row.usable


def test_matching_turns_after_divergence_stay_in_completions(spark):
    chosen = make_conversation(1, "a", "b", "c", "good", "e", "f")
    rejected = make_conversation(1, "a", "b", "c", "bad", "e")
    (row,) = format_preference_pairs(spark, chosen, rejected).collect()
    assert row.prompt == "[me:a][bot:b][me:c]"
    assert (row.chosen, row.rejected) == ("[bot:good][me:e][bot:f]", "[bot:bad][me:e]")
    assert (get_trained_spans(row, "chosen"), get_trained_spans(row, "rejected")) == (
        ["good]", "f]"],
        ["bad]"],
    )


def test_handles_edge_case_rows(spark):
    long_text = "z" * 2_000_000
    shared_turns = [
        (None, None, None, None),
        *make_conversation(1, "a", "b"),
        (5, 0, "me", "x"),
        (5, 0, "also", "y"),
    ]
    chosen = [
        *shared_turns,
        *shared_turns,
        *make_conversation(2, "a", long_text),
        (3, 0, "me", "alone"),
        (4, 0, "bot", ""),
        (5, 1, "bot", "p"),
    ]
    rejected = [
        *shared_turns,
        *make_conversation(2, "a"),
        (4, 0, "bot", "no"),
        (5, 1, "bot", "q"),
    ]
    rows = format_preference_pairs(spark, chosen, rejected).collect()
    assert [
        (row.conv_id, row.prompt, row.chosen, row.rejected, row.usable) for row in rows
    ] == [
        (None, "[:]", "", "", False),
        (1, "[me:a][bot:b]", "", "", False),
        (2, "[me:a]", f"[bot:{long_text}]", "", False),
        (3, "", "[me:alone]", "", False),
        (4, "", "[bot:]", "[bot:no]", True),
        (5, "[also:y][me:x]", "[bot:p]", "[bot:q]", True),
    ]
    assert format_preference_pairs(spark, [], []).isEmpty()


def test_skewed_conversation_is_split_into_parts_losslessly(spark, as_if_large):
    texts = [str(number) for number in range(200)]
    chosen = make_conversation(7, *texts)
    rejected = make_conversation(7, *texts[:121], "other", *texts[122:150])
    rows = format_preference_pairs(spark, chosen, rejected, part_turns=11).collect()
    assert len(rows) > 10 and max(len(row.prompt + row.chosen) for row in rows) < 110
    assert sum(row.n_prompt_turns for row in rows) == 121
    assert all(row.usable and row.n_parts == len(rows) for row in rows)
    assert rows[11].chosen.startswith("[bot:121]") and rows[11].rejected.startswith(
        "[bot:other]"
    )
    for side, turns in (("chosen", chosen), ("rejected", rejected)):
        full_text = "".join(f"[{role}:{text}]" for *_, role, text in turns)
        assert "".join(row.prompt + row[side] for row in rows) == full_text
        assert [text for row in rows for text in get_trained_spans(row, side)] == [
            f"{turn[3]}]" for turn in turns[121::2]
        ]


def test_very_long_prompts_and_completions_are_not_split(spark):
    long_text = "z" * 5_000_000
    chosen = [
        *make_conversation(1, "q", long_text + "a"),
        *make_conversation(2, long_text, "a"),
    ]
    rejected = [
        *make_conversation(1, "q", long_text + "b"),
        *make_conversation(2, long_text, "b"),
    ]
    rows = format_preference_pairs(spark, chosen, rejected).collect()
    assert [
        (
            row.prompt,
            get_trained_spans(row, "chosen"),
            get_trained_spans(row, "rejected"),
            row.usable,
        )
        for row in rows
    ] == [
        ("[me:q]", [f"{long_text}a]"], [f"{long_text}b]"], True),
        (f"[me:{long_text}]", ["a]"], ["b]"], True),
    ]


def test_random_pairs_match_brute_force_regardless_of_turn_numbering(spark):
    rng = random.Random(0)
    tables = ([], [])
    expected = []

    def generate_turns(max_turns):
        return [
            (rng.choice(["me", "bot"]), rng.choice(["a", "é😀", ""]))
            for _ in range(rng.randint(0, max_turns))
        ]

    def render(turns):
        return "".join(f"[{role}:{text}]" for role, text in turns)

    for conv_id in range(400):
        prefix = generate_turns(4)
        conversations = [prefix + generate_turns(3) for _ in tables]
        for table, turns in zip(tables, conversations):
            turn_numbers = sorted(rng.sample(range(20), len(turns)))
            table += [
                (conv_id, number, *turn) for number, turn in zip(turn_numbers, turns)
            ]
        prefix_length = len(
            list(
                itertools.takewhile(
                    lambda pair: pair[0] == pair[1], zip(*conversations)
                )
            )
        )
        trained_spans = [
            [f"{text}]" for role, text in turns[prefix_length:] if role == "bot"]
            for turns in conversations
        ]
        if any(conversations):
            completions = (render(turns[prefix_length:]) for turns in conversations)
            expected.append(
                (
                    conv_id,
                    prefix_length,
                    render(conversations[0][:prefix_length]),
                    *completions,
                    *trained_spans,
                    all(trained_spans),
                )
            )

    rows = (
        format_preference_pairs(spark, *tables)
        .select("conv_id", "n_prompt_turns", "prompt", "chosen", "rejected", "*")
        .collect()
    )
    assert [
        (
            *row[:5],
            get_trained_spans(row, "chosen"),
            get_trained_spans(row, "rejected"),
            row.usable,
        )
        for row in rows
    ] == expected
