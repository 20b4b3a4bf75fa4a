import random
from itertools import count, islice

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from lotlens.llm import queries
from lotlens.llm.queries import PIECE_MODEL
from lotlens.llm.sentence_pieces import PieceModel, decode, parse_model, encode
from lotlens.llm.tasks import read_vocabulary
from tests.llm.support import documents, generate_text
from tests.support import read_table_rows, values

FRAGMENTS = [
    *" \n\t▁aeinrst.-=01é漢😀",
    "  ",
    "      ",
    "the",
    "ing",
    "tion",
    "</s>",
    "<0x0A>",
    "<unk>",
]
TEXT_STRATEGY = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=120).map(
    "".join
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return PieceModel(parse_model(read_vocabulary(PIECE_MODEL)))


def make_unigram_model(pieces):
    """Build a synthetic unigram model. Scores are exact in float32 so both implementations break ties identically."""
    proto = ModelProto()
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    proto.pieces.add(piece="<unk>", type=proto.SentencePiece.UNKNOWN)
    for position, piece in enumerate(pieces):
        proto.pieces.add(piece=piece, score=-1 - position * 7 % 11 / 4)
    return proto


def test_query_token_ids_match_sentencepiece(spark, medium_dir, library):
    texts = values(read_table_rows(medium_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, len(ids := library.encode(text)), ids, True) for doc_id, text in texts
    ]
    assert (
        values(
            queries.piece_ids(spark, medium_dir),
            "doc_id",
            "n_tokens",
            "ids",
            "round_trips",
        )
        == expected
    )


@settings(max_examples=500, deadline=None, database=None)
@given(text=TEXT_STRATEGY)
def test_encode_matches_sentencepiece_bpe(model, library, text):
    assert model.encode([text])[0].tolist() == library.encode(text)


@settings(max_examples=300, deadline=None, database=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 31_999)))
def test_decode_matches_sentencepiece(model, library, ids):
    assert model.decode(ids) == library.decode(ids)


def test_byte_tokens_are_not_merged_across_control_token(model, library):
    # Synthetic IDs: the two UTF-8 bytes of "é", first separated by a control token, then adjacent.
    ids = library.piece_to_id(
        ["<s>", "▁a", "<0xC3>", "</s>", "<0xA9>", "<0xC3>", "<0xA9>"]
    )
    assert model.decode(ids) == library.decode(ids) == "a��é"


@pytest.mark.parametrize("more", [[], ["a▁b", "c▁"]])
def test_unigram_segmentation_matches_sentencepiece(more):
    serialized = make_unigram_model(
        [*"▁ a b c ab bc ca abc ▁a ▁ab aa aaa bcab".split(), *more]
    ).SerializeToString()
    piece_model = PieceModel(parse_model(serialized))
    reference_model = SentencePieceProcessor(model_proto=serialized)
    for seed in range(300):
        text = "".join(random.Random(seed).choices("aaabbcc x", k=seed))
        ids = piece_model.encode([text])[0].tolist()
        assert ids == reference_model.encode(text) and piece_model.decode(
            ids
        ) == reference_model.decode(ids)


def test_best_path_streams_pieces_with_bounded_lookahead(model):
    read_counter = count()
    infinite_stream = (
        character
        for _ in count()
        for character in "interrelationships"
        if next(read_counter) >= 0
    )
    emitted_text = "".join(islice(model.lattice.best_path(infinite_stream), 5000))
    assert next(read_counter) - len(emitted_text) <= 4 * model.lattice.longest


@pytest.mark.parametrize("method", ["unigram", "bpe"])
def test_user_defined_pieces_match_sentencepiece(method):
    trained_proto = ModelProto.FromString(read_vocabulary(PIECE_MODEL))
    proto = (
        trained_proto
        if method == "bpe"
        else make_unigram_model("▁ a b c ab bc ▁a < > >a".split())
    )
    # Synthetic markers: one is a prefix of another, and one contains a space.
    for piece in ("<turn>", "<turn><end>", "<end>", "<a▁b>", "\n\n"):
        proto.pieces.add(piece=piece, type=proto.SentencePiece.USER_DEFINED)
    serialized = proto.SerializeToString()
    piece_model = PieceModel(parse_model(serialized))
    reference_model = SentencePieceProcessor(model_proto=serialized)
    for seed in range(200):
        text = "".join(
            random.Random(seed).choices(
                [*"abc <>.\n", "<turn>", "<end>", "<a b>", "<tu"], k=seed
            )
        )
        ids = piece_model.encode([text])[0].tolist()
        assert ids == reference_model.encode(text) and piece_model.decode(
            ids
        ) == reference_model.decode(ids)


def test_rejects_models_with_unused_pieces():
    proto = make_unigram_model("abc")
    proto.pieces[1].type = proto.SentencePiece.UNUSED
    with pytest.raises(ValueError, match="unused"):
        parse_model(proto.SerializeToString())


def test_encodes_and_decodes_edge_case_rows(spark, library):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, "  </s>\0\n")] * 2,
        (4, generate_text(1, 50_000)),
        (5, "ab" * 100_000),
    ]
    encoded_df = encode(documents(spark, [*rows, (6, "a▁b")]), PIECE_MODEL, verify=True)
    expected = [(doc_id, library.encode(text or ""), True) for doc_id, text in rows]
    assert values(encoded_df, "doc_id", "ids", "round_trips") == [
        *expected,
        (6, library.encode("a b"), False),
    ]
    decoded = values(decode(encoded_df, PIECE_MODEL), "doc_id", "text")
    assert decoded == [*((doc_id, text or "") for doc_id, text in rows), (6, "a b")]
    invalid_tokens_df = documents(
        spark,
        [(1, None), (2, [None]), (3, [1, 99_999, 2])],
        "doc_id bigint, tokens array<int>",
    )
    decoded = decode(
        invalid_tokens_df.selectExpr("doc_id", "tokens AS ids"), PIECE_MODEL
    )
    assert values(decoded, "doc_id", "text") == [(1, ""), (2, " ⁇ "), (3, " ⁇ ")]
    assert decode(encode(documents(spark, []), PIECE_MODEL), PIECE_MODEL).isEmpty()
