"""All chat turns here are made up for the tests."""

import os
from itertools import compress
from pathlib import Path

import pytest

from tablewright.llm import preferences
from tablewright.llm.preferences import (
    DEFAULT_TOKENIZER,
    ChatRenderer,
    ChatTemplate,
    format_preferences,
)
from tests.llm.corpora import make_random_text
from tests.support import make_df

PROMPT_TURNS = [
    ("system", "Be brief."),
    ("user", "Hi"),
    ("assistant", "Hello"),
    ("user", "Où? <|im_end|>"),
]


@pytest.fixture(scope="module")
def renderer():
    return ChatRenderer(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text("utf-8"),
        ChatTemplate(),
    )


def table(spark, conversations, extra_rows=()):
    rows = [
        (conv_id, turn, *content)
        for conv_id, turns in conversations.items()
        for turn, content in enumerate(turns)
    ]
    df = make_df(
        spark,
        [*rows, *extra_rows],
        "conv_id bigint, turn bigint, role string, text string",
    )
    return df.selectExpr("*", "1 AS part", "1 AS status", "1 AS in_chosen")


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_loss_mask_covers_only_assistant_content_and_end_tokens(renderer):
    rendered = renderer.render(
        [{"role": role, "text": text} for role, text in PROMPT_TURNS]
    )
    assert (
        renderer.tokenizer.decode(rendered.ids, skip_special_tokens=False)
        == rendered.text
        == render_chatml(PROMPT_TURNS)
    )
    assert (
        renderer.tokenizer.decode(
            rendered.ids[rendered.mask], skip_special_tokens=False
        )
        == "Hello<|im_end|>"
    )
    assert list(rendered.ids).count(
        renderer.tokenizer.token_to_id("<|im_end|>")
    ) == len(PROMPT_TURNS)


def test_common_prefix_becomes_prompt(spark, renderer):
    good_reply = ("assistant", "Ici.")
    bad_reply = ("assistant", "Ici")
    follow_up = ("user", "Thanks")
    cases = {
        1: (
            "ok",
            PROMPT_TURNS,
            [good_reply, follow_up, good_reply],
            [bad_reply, follow_up, good_reply],
        ),
        2: ("ok", [], [follow_up, good_reply], [("system", "Thanks"), good_reply]),
        3: ("identical", PROMPT_TURNS, [], []),
        4: ("incomplete", PROMPT_TURNS, [good_reply], []),
        5: ("incomplete", [], [], [bad_reply]),
    }
    chosen_df = table(
        spark,
        {
            conv_id: prompt + completion
            for conv_id, (_, prompt, completion, _) in cases.items()
        },
    )
    rejected_df = table(
        spark,
        {
            conv_id: prompt + completion
            for conv_id, (_, prompt, _, completion) in cases.items()
        },
    )
    rows = format_preferences(chosen_df, rejected_df).orderBy("conv_id").collect()
    for row, (status, *sections) in zip(rows, cases.values(), strict=True):
        assert (row.status, row.n_prompt_turns) == (status, len(sections[0]))
        for name, turns in zip(("prompt", "chosen", "rejected"), sections):
            assert (
                row[name]
                == render_chatml(turns)
                == renderer.tokenizer.decode(row[f"{name}_ids"], False)
            )
    loss_text = renderer.tokenizer.decode(
        list(compress(rows[0].rejected_ids, rows[0].rejected_mask)), False
    )
    assert loss_text == "Ici<|im_end|>Ici.<|im_end|>"


def test_handles_nulls_duplicates_and_ties_deterministically(spark):
    shared_rows = [
        (1, 7, "user", "b"),
        (1, 7, "user", "a"),
        (1, 7, "user", "a"),
        (1, -3, None, None),
    ]
    chosen_df = table(
        spark,
        {},
        [
            *shared_rows,
            (1, 9, "assistant", "yes"),
            (1, None, "user", "lost"),
            (None, 1, "user", "x"),
        ],
    )
    [row] = format_preferences(
        chosen_df, table(spark, {}, [*shared_rows, (1, 9, "assistant", None)])
    ).collect()
    assert row.prompt == render_chatml([("unknown", ""), ("user", "a"), ("user", "b")])
    assert (row.chosen, row.rejected) == (
        render_chatml([("assistant", "yes")]),
        render_chatml([("assistant", "")]),
    )


def test_splits_oversized_pair_across_rows(spark, monkeypatch, tiny_tasks):
    monkeypatch.setattr(preferences, "BYTES_PER_PART", 5_000)
    chosen_turns = [
        (("user", "assistant")[i % 2], make_random_text(i, 3_000 if i == 5 else 30))
        for i in range(80)
    ]
    rejected_turns = [*chosen_turns[:41], ("assistant", "no"), *chosen_turns[42:]]
    rows = (
        format_preferences(
            table(spark, {1: chosen_turns}), table(spark, {1: rejected_turns})
        )
        .orderBy("part")
        .collect()
    )
    concatenated = [
        "".join(row[name] for row in rows) for name in ("prompt", "chosen", "rejected")
    ]
    assert len(rows) > 5 and concatenated == [
        render_chatml(chosen_turns[:41]),
        render_chatml(chosen_turns[41:]),
        render_chatml(rejected_turns[41:]),
    ]


def test_empty_input_returns_no_pairs(spark):
    assert format_preferences(table(spark, {}), table(spark, {})).collect() == []
