"""All conversations in these tests are synthetic, including the turns that imitate control strings."""

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotlens.llm.chat import (
    BOS_TOKEN,
    MARKERS,
    ChatFormatter,
    conversation_digests,
    format_conversations,
    decode_conversations,
)
from lotlens.llm.queries import CHAT_TOKENIZER, PACKING_TOKENIZER
from lotlens.llm.tasks import read_vocabulary
from lotlens.llm.token_spans import ByteLevelSpanEncoder, OffsetSpanEncoder
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, values

FRAGMENTS = [*MARKERS, "<|endoftext|>", *"\\<>[]/ \nsé😀", "INST]", "/s>"]
TEXT_STRATEGY = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map(
    "".join
)
TURNS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["system", "user", "assistant", "assistant"]) | TEXT_STRATEGY,
        TEXT_STRATEGY,
    ),
    max_size=6,
)


@pytest.fixture(scope="module")
def formatter():
    return ChatFormatter(read_vocabulary(CHAT_TOKENIZER))


def format_chat_rows(spark, rows, **options):
    turns_df = documents(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return format_conversations(turns_df, CHAT_TOKENIZER, **options)


@settings(max_examples=400, deadline=None, database=None)
@given(turns=TURNS_STRATEGY)
def test_arbitrary_text_preserves_turn_boundaries_and_loss_mask(formatter, turns):
    text, spans = formatter.render(turns, BOS_TOKEN)
    ids, mask = formatter.encode(text, spans)
    assert formatter.parse(text) == turns
    assert formatter.masked_text(ids.tolist(), mask) == "".join(
        content for role, content in turns if role == "assistant"
    )
    assert not set(ids[mask]) & set(formatter.tokenizer.get_added_tokens_decoder())


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    text=TEXT_STRATEGY
    | st.integers().map(lambda seed: generate_text(seed, language="cc"))
)
def test_byte_level_offsets_match_tokenizer_offsets(formatter, text):
    assert isinstance(formatter.encoder, ByteLevelSpanEncoder)
    assert np.array_equal(
        formatter.encoder.encode(text),
        OffsetSpanEncoder(formatter.tokenizer).encode(text),
    )


def test_normalizing_tokenizer_uses_its_own_offsets_for_loss_mask():
    lossy_formatter = ChatFormatter(read_vocabulary(PACKING_TOKENIZER))
    ids, mask = lossy_formatter.encode(
        *lossy_formatter.render(
            [("user", "  Any   News? "), ("assistant", "Good   News")], BOS_TOKEN
        )
    )
    assert isinstance(lossy_formatter.encoder, OffsetSpanEncoder)
    assert [
        lossy_formatter.tokenizer.id_to_token(token_id) for token_id in ids[mask]
    ] == ["good</w>", "news</w>"]


def test_formats_conversation_with_expected_text_mask_and_digests(spark, formatter):
    turns = [
        (1, 2, "assistant", "Hi </s> there"),
        (1, 1, "user", r"C:\dir"),
        (1, 0, "system", "Be brief"),
    ]
    formatted_df = format_chat_rows(spark, turns)
    ((text, ids, mask),) = values(formatted_df, "text", "input_ids", "loss_mask")
    assert (
        text == r"<s>[SYS]Be brief[/SYS][INST]C:\dir[/INST][ANSWER]Hi <\/s> there</s>"
    )
    assert (
        formatter.tokenizer.decode(
            [token_id for token_id, in_loss in zip(ids, mask) if in_loss]
        )
        == r"Hi <\/s> there"
    )
    expected_digest = sha256(
        b"system\nBe brief\nuser\nC:\\dir\nassistant\nHi </s> there\n"
    ).hexdigest()
    digests_df = conversation_digests(
        decode_conversations(formatted_df, CHAT_TOKENIZER)
    )
    assert values(digests_df, *digests_df.columns) == [
        (1, 3, expected_digest, 13, sha256(b"Hi </s> there").hexdigest(), len(text))
    ]


def test_split_conversation_matches_unsplit_output(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], generate_text(turn, 8))
        for turn in range(-100, 500)
    ]
    unsplit_df = format_chat_rows(spark, rows)
    split_df = format_chat_rows(spark, rows, part_bytes=8000)
    columns = ("part", "text", "input_ids", "loss_mask")
    part_numbers, texts, ids, masks = zip(*values(split_df, *columns))
    assert len(part_numbers) > 3 and values(unsplit_df, *columns) == [
        (0, "".join(texts), sum(ids, []), sum(masks, []))
    ]
    assert values(unsplit_df, "is_whole") == [True] and not any(
        values(split_df, "is_whole")
    )
    assert_same_rows(
        *(
            conversation_digests(decode_conversations(df, CHAT_TOKENIZER))
            for df in (unsplit_df, split_df)
        )
    )


def test_splits_oversized_conversation_with_duplicate_turn_numbers(spark):
    expected_turns = [("user", "again")] * 300 + sorted(
        ("assistant", generate_text(seed, 8)) for seed in range(300)
    )
    rows = [
        (None, 0 if role == "user" else None, role, text)
        for role, text in reversed(expected_turns)
    ]
    decoded_df = decode_conversations(
        format_chat_rows(spark, [*rows, (1, 0, "user", "short")], part_bytes=2000),
        CHAT_TOKENIZER,
    )
    *split_rows, unsplit_row = values(
        decoded_df, "conv_id", "part", "is_whole", "turns"
    )
    assert unsplit_row == (1, 0, True, [{"role": "user", "text": "short"}])
    assert max(len(turns) for *_, turns in split_rows) <= 64
    assert [
        tuple(turn.values()) for *_, turns in split_rows for turn in turns
    ] == expected_turns


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 50_000)
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    rows += [(1, 1, None, "who"), (None, 0, "tool", "")]
    rows += [
        (1, 2, "assistant", None),
        *[(1, 3, "assistant", "again")] * 2,
        (2, 0, "assistant", long_text),
    ]
    actual = values(
        decode_conversations(format_chat_rows(spark, rows), CHAT_TOKENIZER),
        "conv_id",
        "turns",
        "loss_text",
    )
    assistant_turns = [("assistant", text) for text in ("", "again", "again")]
    assert [
        (conv_id, [tuple(turn.values()) for turn in turns], loss_text)
        for conv_id, turns, loss_text in actual
    ] == [
        (None, [("tool", "")], ""),
        (
            1,
            [
                ("user", "a"),
                ("user", "b"),
                ("", "who"),
                *assistant_turns,
                ("user", "last"),
            ],
            "againagain",
        ),
        (2, [("assistant", long_text)], long_text),
    ]
    assert conversation_digests(
        decode_conversations(format_chat_rows(spark, []), CHAT_TOKENIZER)
    ).isEmpty()
