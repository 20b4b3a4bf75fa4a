"""Encode text into token ids and their code point offsets.

`tokenizers` spends most of its time tracking byte alignments through normalisation and pre-tokenization. Plain
byte-level BPE does not need this: its tokens concatenate to the original text, so offsets are cumulative sums of token
lengths and the much faster `tiktoken` can compute the ids.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Regex that byte-level BPE uses to split text into words.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte-level vocabularies represent these non-printing Latin-1 bytes as code points starting at 256.
_INVISIBLE_BYTES = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], 256))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Token ids, start offsets and stop offsets for one text.
Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def create_span_encoder(
    tokenizer: Tokenizer,
) -> OffsetSpanEncoder | ByteLevelSpanEncoder:
    """Return the fastest span encoder that supports the tokenizer."""
    return (
        ByteLevelSpanEncoder(tokenizer)
        if _is_plain_byte_level(json.loads(tokenizer.to_str()))
        else OffsetSpanEncoder(tokenizer)
    )


class OffsetSpanEncoder:
    """Span encoder for any tokenizer, using the offsets the tokenizer reports."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, text: str) -> Spans:
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        starts, stops = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
        return np.array(encoding.ids, np.int32), starts, stops

    def decode(self, ids: Sequence[int]) -> str:
        return self.tokenizer.decode(ids, skip_special_tokens=False)


class ByteLevelSpanEncoder:
    """Span encoder for plain byte-level BPE. A code point split across tokens is included in each token's span."""

    def __init__(self, tokenizer: Tokenizer):
        added_tokens = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        ranks = {
            token.translate(_INVISIBLE_BYTES).encode("latin-1"): token_id
            for token, token_id in tokenizer.get_vocab().items()
            if token not in added_tokens
        }
        self.engine = tiktoken.Encoding(
            "spans",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        vocab_entries = [
            *ranks.items(),
            *(
                (content.encode(), token_id)
                for content, token_id in added_tokens.items()
            ),
        ]
        token_ids = [token_id for _, token_id in vocab_entries]
        self.points_begun, self.continues = np.zeros((2, max(token_ids) + 1), np.int32)
        self.points_begun[token_ids] = [
            len(token.translate(None, _CONTINUATION_BYTES))
            for token, _ in vocab_entries
        ]
        self.continues[token_ids] = [
            token[0] in _CONTINUATION_BYTES for token, _ in vocab_entries
        ]

    def encode(self, text: str) -> Spans:
        ids = self.engine.encode_to_numpy(
            text, allowed_special="all", disallowed_special=()
        ).astype(np.int32)
        code_point_counts = self.points_begun.take(ids)
        stops = np.cumsum(code_point_counts)
        return ids, stops - code_point_counts - self.continues.take(ids), stops

    def decode(self, ids: Sequence[int]) -> str:
        return self.engine.decode(ids)


def _is_plain_byte_level(config: dict) -> bool:
    """Check that unmodified text is split only by `_PRETOKENIZER_PATTERN` and merged token ids are in rank order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer["use_regex"]
    ):
        return False
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"],
        *(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        ),
    ]
    merged_ids = (model["vocab"][left + right] for left, right in model["merges"])
    return not any(unsupported_options) and all(
        prev_id < next_id for prev_id, next_id in pairwise(merged_ids)
    )
