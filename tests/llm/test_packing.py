import struct
import zlib
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotlens.llm import queries
from lotlens.llm.packing import TextEncoder, assemble_sequences, pack_documents
from lotlens.llm.queries import CHAT_TOKENIZER, PACKING_TOKENIZER
from lotlens.llm.tasks import read_vocabulary
from tests.llm.support import documents, get_executed_plan, generate_text
from tests.support import as_dicts, read_table_rows, values

FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0́aAsS.,!?'1éΣİ漢",
    "'s",
    "'LL",
    "word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(PACKING_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_vocabulary(PACKING_TOKENIZER))


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=1000, deadline=None, database=None)
@given(text=st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, text):
    assert encoder.by_word and encoder.encode([text.encode()]) == [
        pack_token_ids(ids_of(text))
    ]


def test_encoding_matches_tokenizer_for_european_scripts(encoder, ids_of):
    text = " ".join(
        f"{letter} a{letter}{letter}b." for letter in map(chr, range(0x600))
    )
    assert encoder.encode([text.encode()]) == [pack_token_ids(ids_of(text))]


def test_whitespace_preserving_tokenizer_disables_per_word_encoding():
    assert not TextEncoder(read_vocabulary(CHAT_TOKENIZER)).by_word


def test_packs_each_token_once_and_fills_all_but_last_sequence(
    spark, small_dir, ids_of
):
    tokens_by_doc = {
        row["doc_id"]: [*ids_of(row["text"]), 1]
        for row in read_table_rows(small_dir, "documents")
    }
    pieces = sorted(
        as_dicts(queries.packed_pieces(spark, small_dir)),
        key=itemgetter("sequence_id", "offset"),
    )
    position = 0
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for piece in pieces:
        token_ids, start, length = (
            tokens_by_doc[piece["doc_id"]],
            piece["start"],
            piece["length"],
        )
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, 2048)
        assert 0 < length <= 2048 - piece["offset"]
        assert (start, piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            pack_token_ids(token_ids[start : start + length])
        )
        position, packed_counts[piece["doc_id"]] = position + length, start + length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


@pytest.mark.parametrize(("words", "padding"), [(10, [9] * 5), (11, []), (15, [])])
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, ids_of, words, padding
):
    pieces_df = pack_documents(
        documents(spark, [(7, "a " * words)]), PACKING_TOKENIZER, 1, sequence_length=8
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(pieces_df)
    sequences_df = assemble_sequences(pieces_df, pad_id=9)
    assert values(
        sequences_df, "sequence_id", "input_ids", "n_tokens", "doc_ids", "offsets"
    ) == [
        (0, ids_of("a") * 8, 8, [7], [0]),
        (1, [*ids_of("a") * (words - 8), 1, *padding], words - 7, [7], [0]),
    ]


def test_edge_case_rows_round_trip_through_packed_sequences(spark, ids_of):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(1, 60_000)),
    ]
    sequences_df = assemble_sequences(
        pack_documents(
            documents(spark, rows), PACKING_TOKENIZER, 1, sequence_length=512
        )
    )
    unpacked_docs = [[]]
    for _, ids, n_tokens in values(
        sequences_df, "sequence_id", "input_ids", "n_tokens"
    ):
        for token_id in ids[:n_tokens]:
            if token_id == 1:
                unpacked_docs.append([])
            else:
                unpacked_docs[-1].append(token_id)
    assert sorted(unpacked_docs[:-1]) == sorted(ids_of(text) for _, text in rows)
    assert assemble_sequences(
        pack_documents(documents(spark, []), PACKING_TOKENIZER, 1)
    ).isEmpty()
