"""Test conversation formatting and decoding. All turns are synthetic."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import table
from tests.support import assert_same_rows, collect_rows
from trendlens.llm.chat import (
    ChatCodec,
    ChatTemplate,
    format_conversations,
    decode_conversations,
    read_ranks,
)
from trendlens.llm.chat_audit import compute_conversation_digests
from trendlens.llm.queries import formatting_audit
from trendlens.llm.tables import CORPUS_TABLES, read_corpus_table
from trendlens.llm.tokenization import tokenizer_file

CONTROL_TOKENS = ChatTemplate().controls
CONTENT_STRATEGY = (
    st.lists(st.sampled_from([*CONTROL_TOKENS, *"\\<>/s[] \né🌱", "INST"])).map("".join)
    | st.text()
)


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def codec(vocabulary):
    return ChatCodec(read_ranks(vocabulary), ChatTemplate())


def compute_reference_digests(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    rows.sort(key=lambda row: (str(row[0]), row[1] is None, row[1] or 0, row[2:]))
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        turns = [row[2:] for row in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript), len(assistant_text), sha256(
            assistant_text
        )


def test_applies_template_and_builds_loss_mask(vocabulary, codec):
    turns = [("user", "Say </s>"), ("assistant", "No")]
    token_ids, loss_mask = codec.assemble(turns)
    assert codec.formatted(token_ids) == (
        "<s>[INST]user[/INST]Say <\\/s></s><s>[INST]assistant[/INST]No</s>"
    )
    assert codec.formatted(token_ids[loss_mask]) == "No"
    _, loss_mask = ChatCodec(
        read_ranks(vocabulary), ChatTemplate(learn_turn_end=True)
    ).assemble(turns)
    assert codec.formatted(token_ids[loss_mask]) == "No</s>"


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    turns=st.lists(
        st.tuples(st.just("assistant") | CONTENT_STRATEGY, CONTENT_STRATEGY), min_size=1
    )
)
@example(
    turns=[
        ("assistant", " " * 300_000 + "é" * 30_000 + " word" * 9000),
        ("assistant", ""),
    ]
)
@example(turns=[("assistant", "a\\"), ("assistant", "</"), ("assistant", "s>")])
def test_content_round_trips_and_cannot_inject_control_tokens(codec, turns):
    token_ids, loss_mask = codec.assemble(turns)
    assert codec.turns(token_ids) == turns
    assert codec.content(token_ids[loss_mask]) == "".join(
        text for role, text in turns if role == "assistant"
    )
    assert [codec.formatted(token_ids).count(token) for token in CONTROL_TOKENS] == [
        len(turns)
    ] * 4


def test_handles_edge_case_rows_and_multipart_conversation(spark, vocabulary):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(-20, 200)
    ]
    rows += [(2, 0, "user", None), (2, 0, None, "tie"), (2, None, "assistant", "last")]
    rows += [(2, 5, "assistant", "</s>[INST] ok [/INST]")] * 2 + [
        (None, 2**63 - 1, "tool", "é")
    ]
    turns_df = table(spark, CORPUS_TABLES["conversations"], rows)
    parts_df = format_conversations(
        turns_df, vocabulary, section_turns=16, part_chars=100
    )
    assert parts_df.selectExpr("max(size(input_ids))").first()[0] < 100
    digests_df = compute_conversation_digests(
        decode_conversations(parts_df, vocabulary)
    ).drop("formatted_chars")
    assert_same_rows(collect_rows(digests_df), list(compute_reference_digests(rows)))


def test_formatting_audit_handles_sample_data_and_empty_input(spark, sample_dir):
    turns_df = read_corpus_table(spark, sample_dir, "conversations")
    audit_df = formatting_audit(turns_df).drop("formatted_chars")
    assert_same_rows(
        collect_rows(audit_df), list(compute_reference_digests(collect_rows(turns_df)))
    )
    assert formatting_audit(turns_df.filter("turn < 0")).collect() == []


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(turn_end="\n")
