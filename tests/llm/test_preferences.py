"""Tests for preference pair formatting. All conversations are synthetic."""

from lauter.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpus import uses_python_workers, table, add_conflicting_columns
from tests.support import values

SHORT_TEMPLATE = ChatTemplate(
    "<", ">", "$", ";", learned_roles=("a",), missing_role="?"
)
TEXT_COLUMNS = ("prompt", "chosen", "rejected")


def make_turns_df(spark, rows):
    return table(spark, rows, "conv_id long, turn long, role string, text string")


def make_alternating_turns(conv_id, *texts):
    return [(conv_id, turn, "ua"[turn % 2], text) for turn, text in enumerate(texts)]


def learned(row, column):
    return [row[column][span.start : span.end] for span in row[f"{column}_mask"]]


def test_renders_shared_turns_once_in_chatml(spark):
    chosen_df, rejected_df = (
        make_turns_df(spark, [(1, 0, "user", "Hi"), (1, 1, "assistant", answer)])
        for answer in "YN"
    )
    pairs_df = format_preferences(chosen_df, rejected_df)
    row = pairs_df.first()
    assert row.prompt == "<|im_start|>user\nHi<|im_end|>\n"
    assert row.chosen == "<|im_start|>assistant\nY<|im_end|>\n"
    assert learned(row, "rejected") == ["N<|im_end|>"]
    assert not uses_python_workers(pairs_df)


def test_prompt_ends_at_divergence_and_loss_mask_covers_only_assistant_turns(spark):
    chosen = make_alternating_turns(1, "q", "same", "r", "🍺 good", "s", "end")
    rejected = make_alternating_turns(1, "q", "same", "r", "bad", "s")
    input_dfs = make_turns_df(spark, chosen[::-1]), make_turns_df(spark, rejected)
    row = format_preferences(*input_dfs, SHORT_TEMPLATE).first()
    assert [row[name] for name in TEXT_COLUMNS] == [
        "<u>q$;<a>same$;<u>r$;",
        "<a>🍺 good$;<u>s$;<a>end$;",
        "<a>bad$;<u>s$;",
    ]
    assert [row[f"{name}_turns"] for name in TEXT_COLUMNS] == [3, 3, 2]
    assert (learned(row, "chosen"), learned(row, "rejected")) == (
        ["🍺 good$", "end$"],
        ["bad$"],
    )


def test_renders_edge_case_rows(spark):
    long_text = "y" * 10**6
    shared = [
        (None, 0, "u", "no id"),
        (1, None, None, None),
        (1, 0, "u", "b"),
        (1, 0, "u", "a"),
    ]
    chosen = [
        *shared,
        *shared,
        (2, 0, "a", long_text),
        (4, 0, "u", "x"),
        *make_alternating_turns(5, "q", "more"),
    ]
    rejected = [
        *shared,
        (3, 0, "a", ""),
        (4, 0, "a", "x"),
        *make_alternating_turns(5, "q"),
    ]
    extra_columns = ("side", "fork", "prompt")
    input_dfs = (
        add_conflicting_columns(make_turns_df(spark, rows), *extra_columns)
        for rows in (chosen, rejected)
    )
    assert values(
        format_preferences(*input_dfs, SHORT_TEMPLATE), "conv_id", *TEXT_COLUMNS
    ) == [
        (None, "<u>no id$;", "", ""),
        (1, "<?>$;<u>a$;<u>b$;", "", ""),
        (2, "", f"<a>{long_text}$;", ""),
        (3, "", "", "<a>$;"),
        (4, "", "<u>x$;", "<a>x$;"),
        (5, "<u>q$;", "<a>more$;", ""),
    ]


def test_splits_long_conversation_into_segments(spark):
    texts = [f"turn {n}" for n in range(50)]
    chosen_df = make_turns_df(spark, make_alternating_turns(1, *texts))
    rejected_df = make_turns_df(
        spark, make_alternating_turns(1, *texts[:21], "other", *texts[22:])
    )
    unsplit = format_preferences(chosen_df, rejected_df, SHORT_TEMPLATE).first()
    segments = sorted(
        format_preferences(
            chosen_df, rejected_df, SHORT_TEMPLATE, turns_per_row=8
        ).collect()
    )
    assert len(segments) == 7 and unsplit.prompt_turns == 21
    assert all(
        "".join(segment[name] for segment in segments) == unsplit[name]
        for name in TEXT_COLUMNS
    )
    assert [
        text for segment in segments for text in learned(segment, "chosen")
    ] == learned(unsplit, "chosen")


def test_empty_inputs_return_no_pairs(spark):
    assert (
        format_preferences(make_turns_df(spark, []), make_turns_df(spark, [])).collect()
        == []
    )
