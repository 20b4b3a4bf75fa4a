"""SentencePiece encoding and decoding, using a streaming Viterbi search for segmentation.

The search reads one character at a time and tracks the best path ending at each recent boundary. The maximum piece
length bounds the number of boundaries that can still be extended. Once all surviving paths converge on one boundary,
the prefix before it is final, so its ids are emitted and the window advances.

A unigram model scores a path by its pieces. A BPE model has merge ranks instead of probabilities, but its encoding is
the only path where applying BPE to each adjacent pair's concatenated text reproduces that pair (Berglund and van der
Merwe, "Formalizing BPE Tokenization"). Using that check as the transition score yields the exact BPE ids.
"""

from __future__ import annotations

import math
import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from lotlens.llm.tasks import (
    BoundedCache,
    batch_documents,
    select_id_and_bytes,
    map_rows,
    cache_per_worker,
    read_vocabulary,
    translate_words,
)

SPACE_SYMBOL = "▁"

# This byte never occurs in valid UTF-8, so it is safe to use as a word delimiter.
_SPLIT_MARKER = b"\xff"
_INVALID_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")
_UNKNOWN_PENALTY = 10.0
# Unigram score of a user-defined piece, per byte after the first.
_USER_PIECE_BONUS = 0.1
_REMEMBERED_WORDS = 1_000_000
_REMEMBERED_STEPS = 500_000


def encode(docs: DataFrame, model_file: str, verify: bool = False) -> DataFrame:
    """Tokenize each row's full text and return `doc_id` and `ids`. With `verify`, add a `round_trips` check column.

    Null or empty text produces no ids. Control strings such as `</s>` are treated as plain text, while user-defined
    pieces are recognised. `round_trips` is false when the model's normalisation is lossy, as with a literal
    `▁`, which decodes to a space. Null ids and duplicate rows are preserved, and extra columns are ignored.
    """
    get_model = cache_per_worker(
        docs.sparkSession, PieceModel, parse_model(read_vocabulary(model_file))
    )

    def encode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        model = get_model()
        for doc_ids, raw_texts in batch_documents(rows):
            texts = [text.decode(errors="replace") for text in raw_texts]
            for doc_id, text, ids in zip(
                doc_ids, texts, model.encode(texts), strict=True
            ):
                yield (
                    (doc_id, ids, model.decode(ids) == text)
                    if verify
                    else (doc_id, ids)
                )

    return map_rows(
        select_id_and_bytes(docs),
        encode_partition,
        "doc_id bigint, ids array<int>" + ", round_trips boolean" * verify,
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `ids` and return `doc_id` and `text`.

    A null array decodes to an empty string, and control ids produce no text. Null and out-of-vocabulary ids map to the
    unknown piece. Each invalid UTF-8 byte is replaced with U+FFFD.
    """
    get_model = cache_per_worker(
        encoded.sparkSession, PieceModel, parse_model(read_vocabulary(model_file))
    )

    def decode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        model = get_model()
        return (
            (
                doc_id,
                model.decode(
                    [-1 if token_id is None else token_id for token_id in ids or ()]
                ),
            )
            for doc_id, ids in rows
        )

    return map_rows(
        encoded.selectExpr("bigint(doc_id)", "ids"),
        decode_partition,
        "doc_id bigint, text string",
    )


def parse_model(serialized: bytes) -> dict:
    """Parse a serialized model into the plain Python values needed to build a `PieceModel`."""
    proto = ModelProto.FromString(serialized)
    piece_types = [proto.SentencePiece.Type.Name(entry.type) for entry in proto.pieces]
    method = proto.trainer_spec.ModelType.Name(proto.trainer_spec.model_type)
    if method not in ("UNIGRAM", "BPE") or "UNUSED" in piece_types:
        raise ValueError(
            "Only unigram and BPE models without unused pieces are supported."
        )
    return {
        "serialized": serialized,
        "method": method,
        "pieces": [
            (entry.piece, entry.score, piece_type)
            for entry, piece_type in zip(proto.pieces, piece_types, strict=True)
        ],
        "leading_space": proto.normalizer_spec.add_dummy_prefix,
        "unknown_text": proto.trainer_spec.unk_surface,
    }


class PieceModel:
    """Executor-side SentencePiece encoder and decoder."""

    def __init__(self, description: dict):
        pieces = description["pieces"]
        self.normalize = SentencePieceProcessor(
            model_proto=description["serialized"]
        ).normalize
        user_pieces = sorted(
            (piece for piece, _, piece_type in pieces if piece_type == "USER_DEFINED"),
            key=len,
            reverse=True,
        )
        scores = {
            piece: score
            for piece, score, piece_type in pieces
            if piece_type == "NORMAL"
        }
        scores |= {
            piece: _USER_PIECE_BONUS * (len(piece.encode()) - 1)
            for piece in user_pieces
        }
        self.ids = {
            piece: token_id
            for token_id, (piece, _, piece_type) in enumerate(pieces)
            if piece_type in ("NORMAL", "USER_DEFINED")
        }
        self.byte_ids = {
            int(piece[1:-1], 16): token_id
            for token_id, (piece, _, piece_type) in enumerate(pieces)
            if piece_type == "BYTE"
        }
        self.unknown_id = [piece_type for _, _, piece_type in pieces].index("UNKNOWN")
        self.lattice = Lattice(scores, description["method"])
        self.packed_pieces = BoundedCache(self._pack_piece, 2 * len(pieces))

        # BPE extracts user-defined pieces first (leftmost-longest match) and only merges the text between them.
        has_frozen_pieces = user_pieces and self.lattice.merges
        self.frozen = (
            re.compile(f"({'|'.join(map(re.escape, user_pieces))})")
            if has_frozen_pieces
            else None
        )

        # If no piece spans two words, all paths converge at each word start, so ids can be cached per word.
        self.splits_at_words = not any(
            SPACE_SYMBOL in piece.lstrip(SPACE_SYMBOL) for piece in self.ids
        )
        self.words = BoundedCache(self._packed_ids, _REMEMBERED_WORDS)
        # Paths also converge before trailing punctuation that no piece combines with the preceding letter.
        piece_bigrams = {
            left + right for piece in self.ids for left, right in pairwise(piece)
        }
        punctuation_bigrams = {
            letter + mark
            for letter in ascii_letters
            for mark in ".,;:!?"
            if mark in self.ids
        }
        self.closed_endings = {
            bigram.encode() for bigram in punctuation_bigrams - piece_bigrams
        }

        id_to_bytes = {
            token_id: piece.replace(SPACE_SYMBOL, " ").encode()
            for piece, token_id in self.ids.items()
        }
        self.spaced = {
            token_id
            for token_id, text in id_to_bytes.items()
            if text.startswith(b" ") and description["leading_space"]
        }
        id_to_bytes |= {
            token_id: bytes([value]) for value, token_id in self.byte_ids.items()
        }
        id_to_bytes[self.unknown_id] = description["unknown_text"].encode()
        self.silent = {
            token_id for token_id in range(len(pieces)) if not id_to_bytes.get(token_id)
        }
        self.texts = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(len(pieces))],
            pa.binary(),
        )

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        normalized, space = (
            self.normalize(text).encode() for text in texts
        ), SPACE_SYMBOL.encode()
        if self.splits_at_words:
            normalized = (
                text.replace(space, _SPLIT_MARKER + space).replace(
                    space + _SPLIT_MARKER, space
                )
                for text in normalized
            )
        words = pc.split_pattern(pa.array(normalized, pa.binary()), _SPLIT_MARKER)
        return [
            np.frombuffer(ids, np.int32) for ids in translate_words(words, self.words)
        ]

    def decode(self, ids: Sequence[int]) -> str:
        token_ids = np.asarray(ids, np.int64)
        token_ids = np.where(
            (token_ids >= 0) & (token_ids < len(self.texts)), token_ids, self.unknown_id
        )
        first_text_id = next(
            (token_id for token_id in token_ids if token_id not in self.silent), None
        )
        texts = self.texts.take(token_ids)
        raw = bytes(texts.buffers()[2] or b"")
        lengths = pc.binary_length(texts).to_numpy()
        # Control ids produce no text, but the bytes on either side must not combine into one character.
        split_offsets = lengths.cumsum()[lengths == 0]
        bounds = [
            first_text_id in self.spaced,
            *split_offsets[split_offsets > 0],
            texts.total_values_length,
        ]
        return "".join(_decode_utf8(raw[start:end]) for start, end in pairwise(bounds))

    def _packed_ids(self, word: bytes) -> bytes:
        if word[-2:] in self.closed_endings:
            return self.words[word[:-1]] + self.words[word[-1:]]
        packed = map(self.packed_pieces.__getitem__, self._pieces(word.decode()))
        if not self.byte_ids:
            packed_unknown = _ids_to_bytes([self.unknown_id])
            packed = (
                ids if ids == packed_unknown else b"".join(run)
                for ids, run in groupby(packed)
            )
        return b"".join(packed)

    def _pieces(self, word: str) -> Iterator[str]:
        if not self.frozen:
            return self.lattice.best_path(word)
        parts = enumerate(self.frozen.split(word))
        return chain.from_iterable(
            [part] if index % 2 else self.lattice.best_path(part)
            for index, part in parts
        )

    def _pack_piece(self, piece: str) -> bytes:
        """Pack a piece's ids, using byte fallback if available. Otherwise a run of unknowns later collapses to one id."""
        if piece in self.ids or not self.byte_ids:
            return _ids_to_bytes([self.ids.get(piece, self.unknown_id)])
        return _ids_to_bytes([self.byte_ids[value] for value in piece.encode()])


def _ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(_INVALID_BYTES)


class Lattice:
    """Streaming Viterbi search over the pieces in `scores`. An out-of-vocabulary character becomes its own piece.

    The pieces ending at each character and the transition scores between pieces are computed lazily and cached.
    """

    def __init__(self, scores: dict[str, float], method: str):
        self.scores, self.merges = scores, method == "BPE"
        self.longest = max(map(len, scores))
        self.unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self.openings = {
            piece[:length] for piece in scores for length in range(1, len(piece))
        }
        self.moves = defaultdict(dict)
        self.gains = defaultdict(dict)
        self.learned = 0

    def best_path(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path incrementally, once further input can no longer change them."""
        if self.learned > _REMEMBERED_STEPS:
            self.moves, self.gains, self.learned = (
                defaultdict(dict),
                defaultdict(dict),
                0,
            )
        # Sliding window: the score and last piece of the best path to each boundary since the last emitted piece.
        path_scores, last_pieces = [0.0], [""]
        prefix = ""
        transitions = self.moves[""]
        window_limit = 2 * self.longest
        neg_inf, has_unique_path = -math.inf, self.merges
        for character in characters:
            prefix, transitions, matches = transitions.get(
                character
            ) or self._learn_move(prefix, character)
            best_score = neg_inf
            for piece, offset, step_scores in matches:
                if (step_score := step_scores.get(last_pieces[offset])) is None:
                    step_score = step_scores[last_pieces[offset]] = self._learn_gain(
                        last_pieces[offset], piece
                    )
                if (
                    step_score > neg_inf
                    and (path_score := path_scores[offset] + step_score) > best_score
                ):
                    best_score, best_piece = path_score, piece
                    if has_unique_path:
                        break
            path_scores.append(best_score)
            last_pieces.append(best_piece)
            if len(last_pieces) > window_limit:
                convergence_point = _find_convergence_point(
                    last_pieces, len(prefix) + 1
                )
                yield from _backtrack(last_pieces, convergence_point)
                del path_scores[:convergence_point], last_pieces[:convergence_point]
                # Paths can be slow to converge on periodic text. Checking less often keeps the runtime linear.
                window_limit = 2 * max(self.longest, len(last_pieces))
        yield from _backtrack(last_pieces, len(last_pieces) - 1)

    def _learn_move(
        self, prefix: str, character: str
    ) -> tuple[str, dict, list[tuple[str, int, dict]]]:
        """Cache and return the longest suffix that can extend to a piece, its transitions, and the matched pieces."""
        suffixes = [
            sys.intern(prefix[start:] + character) for start in range(len(prefix) + 1)
        ]
        matches = [
            (suffix, -len(suffix), self.gains[suffix])
            for suffix in suffixes
            if suffix in self.scores or suffix == character
        ]
        next_prefix = next(
            (suffix for suffix in suffixes if suffix in self.openings), ""
        )
        self.learned += 1
        return self.moves[prefix].setdefault(
            character, (next_prefix, self.moves[next_prefix], matches)
        )

    def _learn_gain(self, previous: str, piece: str) -> float:
        self.learned += 1
        if not self.merges:
            return self.scores.get(piece, self.unknown_score)
        return (
            0.0
            if self._merged(previous + piece)
            == ([previous, piece] if previous else [piece])
            else -math.inf
        )

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to a short text in rank order, breaking ties from the left."""
        symbols = list(text)
        while ranks := [
            self.scores.get(left + right, -math.inf)
            for left, right in pairwise(symbols)
        ]:
            if (best_rank := max(ranks)) == -math.inf:
                break
            index = ranks.index(best_rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols


def _find_convergence_point(last_pieces: list[str], n_active: int) -> int:
    """Return the latest boundary shared by the paths to the last `n_active` boundaries."""
    boundaries = set(range(len(last_pieces) - n_active, len(last_pieces)))
    while len(boundaries) > 1:
        boundaries.remove(latest := max(boundaries))
        boundaries.add(latest - len(last_pieces[latest]))
    return boundaries.pop()


def _backtrack(last_pieces: list[str], end: int) -> Iterator[str]:
    pieces = []
    while end:
        pieces.append(piece := last_pieces[end])
        end -= len(piece)
    return reversed(pieces)
