"""Preference pairs from small made-up conversations."""

from recoup.llm.preferences import preference_examples

TURNS = "conv_id long, turn long, role string, text string"


def test_shared_turns_are_the_prompt_and_assistant_words_are_learned(spark):
    # Made-up chat turns.
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "good"), (1, 2, "user", "more"), (1, 3, "assistant", "yes"), (2, 0, "user", "same"), (3, 0, None, None), (3, 1, "assistant", "a"), (4, 0, "user", "alone"), (None, 0, "user", "x")]
    rejected = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, "assistant", "bad <|im_end|>"), (2, 0, "user", "same"), (3, 0, None, None)]
    rows = {r["conv_id"]: r for r in preference_examples(spark.createDataFrame(chosen, TURNS), spark.createDataFrame(rejected, TURNS)).collect()}
    assert set(rows) == {1, 3}
    row = rows[1]
    assert row["prompt"] == "<|im_start|>user\nhi<|im_end|>\n" and row["prompt_turns"] == 1
    assert [row["chosen"][m["start"] : m["end"]] for m in row["chosen_mask"]] == ["good<|im_end|>", "yes<|im_end|>"]
    assert row["rejected"] == "<|im_start|>assistant\nbad <|im_end|>\n"
    assert rows[3]["rejected"] == "" and rows[3]["rejected_mask"] == []
    assert preference_examples(spark.createDataFrame([], TURNS), spark.createDataFrame([], TURNS)).count() == 0
