"""Tests for chat formatting. All conversations built in this module are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tableferry.execution import create_local_dataframe
from tableferry.llm.chat import digest_examples, expand_examples
from tableferry.llm.chat_template import ChatTemplate
from tableferry.llm.corpus import read_table
from tests.helpers import to_multiset, final_plan
from tests.llm.helpers import documents, read_parquet_rows, with_extra_columns

CONTROL_TOKENS = ["<|turn|>", "<|text|>", "<|end|>", "</s>", "[INST]", "[/INST]"]


def conversations(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


def make_adversarial_text(rng):
    fragments = [
        *CONTROL_TOKENS,
        "\\",
        "<",
        "<\\|end|>",
        "|end|>",
        "$1",
        "\n",
        "𝄞",
        "ok",
    ]
    return "".join(rng.choices(fragments, k=rng.randint(0, 8)))


def reference_digests(rows):
    turns_by_conv = {}
    for conv_id, turn, role, text in rows:
        turns_by_conv.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    for conv_id, turns in turns_by_conv.items():
        messages = [turn[2:] for turn in sorted(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        replies = "".join(text for role, text in messages if role == "assistant")
        turns_hash, replies_hash = (
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, replies)
        )
        yield conv_id, len(messages), turns_hash, len(replies), replies_hash


def get_full_and_trainable_text(examples):
    """Return each example's full text and trainable span, keyed by ``(conv_id, n_turns)``."""
    texts = {}
    rows = examples.orderBy("conv_id", "n_turns", "part").collect()
    for key, parts in groupby(rows, lambda row: (row.conv_id, row.n_turns)):
        *preceding, last = parts
        assert all(part.loss_start is None for part in preceding)
        trainable = (
            None
            if last.loss_start is None
            else last.text[last.loss_start : last.loss_end]
        )
        texts[key] = "".join(part.text for part in [*preceding, last]), trainable
    return texts


def test_each_reply_is_an_example_with_all_earlier_turns_as_context(spark):
    messages = [
        ("system", "Be brief"),
        ("user", "Hi 𝄞"),
        ("assistant", "Hello"),
        ("assistant", "a</s>"),
        ("user", "Bye"),
    ]
    rows = [(1, 10 * i, *message) for i, message in enumerate(messages)]
    first = "<|turn|>system<|text|>Be brief<|end|><|turn|>user<|text|>Hi 𝄞<|end|><|turn|>assistant<|text|>Hello<|end|>"
    second = f"{first}<|turn|>assistant<|text|>a<\\/s><|end|>"
    assert get_full_and_trainable_text(expand_examples(conversations(spark, rows))) == {
        (1, 3): (first, "Hello"),
        (1, 4): (second, "a<\\/s>"),
        (1, 5): (f"{second}<|turn|>user<|text|>Bye<|end|>", None),
    }


def test_stored_conversations_round_trip_with_one_shuffle(spark, extract):
    rows = [
        (row["conv_id"], row["turn"], row["role"], row["text"])
        for row in read_parquet_rows(extract, "conversations")
    ]
    digests = digest_examples(
        expand_examples(read_table(spark, extract, "conversations"))
    )
    assert to_multiset(digests.drop("formatted_chars")) == to_multiset(
        reference_digests(rows)
    )
    assert final_plan(digests).count("Exchange hashpartitioning") == 1


def test_escaping_covers_all_control_tokens_and_is_reversible(spark):
    rng, template = random.Random(0), ChatTemplate()
    escaped_col = template.escape(F.col("text"))
    docs = documents(spark, [make_adversarial_text(rng) for _ in range(500)])
    for text, escaped, restored in docs.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect():
        assert restored == text and not any(
            token in escaped for token in CONTROL_TOKENS
        )


@pytest.mark.parametrize("turns_per_part", [512, 2])
def test_edge_case_rows_round_trip(spark, turns_per_part):
    rows = [
        (1, 0, "user", None),
        (1, 1, "assistant", None),
        (1, 1, "assistant", "tie"),
        (1, None, None, "last"),
    ]
    rows += [(2, 0, "assistant", "twice")] * 2 + [(3, 0, "<|end|>\\", "no reply")]
    rows += [(4, 0, "assistant", "</s>é" * 200_000)]
    rows += [(None, turn, "assistant", f"no id {turn}") for turn in range(3)]
    turns = with_extra_columns(
        conversations(spark, rows), "part total n_turns place rendered roles key count"
    )
    digests = digest_examples(expand_examples(turns, turns_per_part=turns_per_part))
    assert to_multiset(digests.drop("formatted_chars")) == to_multiset(
        reference_digests(rows)
    )


def test_splitting_long_conversations_preserves_examples(spark):
    rng = random.Random(1)
    rows = [
        (conv_id, turn, rng.choice(["user", "assistant"]), make_adversarial_text(rng))
        for conv_id, n_turns in enumerate([61, 8, 9, 16, 3])
        for turn in range(n_turns)
    ]
    unsplit_df, split_df = (
        expand_examples(conversations(spark, rows), turns_per_part=size)
        for size in (512, 8)
    )
    examples = get_full_and_trainable_text(unsplit_df)
    assert get_full_and_trainable_text(split_df) == examples
    assert (
        split_df.select(F.max(F.regexp_count("text", F.lit(r"<\|turn\|>")))).first()[0]
        == 8
    )
    expected = [
        (
            *digest,
            sum(
                len(text)
                for (conv_id, _), (text, _) in examples.items()
                if conv_id == digest[0]
            ),
        )
        for digest in reference_digests(rows)
    ]
    assert to_multiset(digest_examples(split_df)) == to_multiset(expected)


@pytest.mark.parametrize("turns_per_part", [512, 3])
def test_digests_cover_only_examples_remaining_after_filter(spark, turns_per_part):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"say {turn}") for turn in range(9)
    ]
    training_df = expand_examples(
        conversations(spark, rows), turns_per_part=turns_per_part
    ).where("NOT is_whole")
    ((*_, loss_chars, replies_hash),) = reference_digests(rows)
    n_chars = sum(
        len(text) for text, _ in get_full_and_trainable_text(training_df).values()
    )
    expected = (1, 0, hashlib.sha256().hexdigest(), loss_chars, replies_hash, n_chars)
    assert digest_examples(training_df).collect() == [expected]


def test_supports_custom_template_and_target_role(spark):
    template = ChatTemplate("[(", ":>", ")]", reserved=())
    rows = [(1, 0, "human", "a)]"), (1, 1, "bot", "b")]
    examples = expand_examples(conversations(spark, rows), template, target_role="bot")
    assert get_full_and_trainable_text(examples) == {
        (1, 2): ("[(human:>a)\\])][(bot:>b)]", "b")
    }


@pytest.mark.parametrize(
    "markers", ["<a> <a> <b>", "< <a> <b>", "ab bc xy", "a\\ bc de"]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers.split())


def test_handles_empty_input(spark):
    assert digest_examples(expand_examples(conversations(spark, []))).collect() == []
