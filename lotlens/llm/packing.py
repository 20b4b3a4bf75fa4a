"""Sequence packing: concatenate documents and split them into fixed-length training sequences.

The first pass tokenises each partition and materializes every document with its partition-local offset. Prefix sums
of the per-partition token counts convert these to global offsets. The second pass splits the token stream into
sequences and records where each document crosses a boundary. Tokens are not shuffled until sequences are assembled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import accumulate
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, expr, sort_array, struct
from tokenizers import Tokenizer

from lotlens.llm.tasks import (
    BoundedCache,
    batch_documents,
    select_id_and_bytes,
    map_rows,
    cache_per_worker,
    read_vocabulary,
    translate_words,
)
from lotlens.session import create_local_dataframe, materialize

SEQUENCES_SCHEMA = "sequence_id bigint, input_ids array<int>, n_tokens bigint, doc_ids array<bigint>, offsets array<bigint>"

_ID_BYTES = 4
_WORD_CACHE_SIZE = 650_000
_TRAILING_PUNCTUATION = b".,;:!?"

# Latin, Greek and Cyrillic letters that normalise to a single letter regardless of the surrounding letters.
_PLAIN_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΣ-ώЀ-џ]+")

# Per-word encoding is only enabled if it gives the same ids as whole-text encoding for this text.
_PROBE_TEXT = " Plain words,  MiXed Case?!\tit's\r\n3.14 (x-y)\x0b\x0cÉté é ΟΔΟΣ 漢字 zqxjkvw... ".encode()


def pack_documents(
    docs: DataFrame, tokenizer_file: str, separator_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece (the part of a document within one sequence).

    Each document is encoded as its token ids followed by `separator_id`, for a total of `doc_tokens`. A piece has
    `doc_id`, `start` within the document, `length`, `ids` as little-endian unsigned 32-bit integers, `sequence_id`,
    `offset` within the sequence and that sequence's `padded_length`. Only the last sequence can be short. It is padded
    to `sequence_length` unless its length is a power of two. Documents are concatenated in input partition order.

    A null or empty text produces only the separator, and a long text can span multiple sequences. Every row is packed,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    spark = docs.sparkSession
    get_encoder = cache_per_worker(spark, TextEncoder, read_vocabulary(tokenizer_file))

    def tokenize(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = get_encoder()
        partition_id = TaskContext.get().partitionId()
        local_offset = 0
        for doc_ids, texts in batch_documents(rows):
            for doc_id, ids in zip(doc_ids, encoder.encode(texts), strict=True):
                doc_tokens = len(ids) // _ID_BYTES + 1
                yield partition_id, local_offset, doc_id, doc_tokens, ids + _ids_to_bytes(
                    [separator_id]
                )
                local_offset += doc_tokens

    # Materialize offsets together with their rows so that a task retry cannot leave a gap.
    schema = (
        "partition int, before bigint, doc_id bigint, doc_tokens bigint, ids binary"
    )
    tokenized = materialize(map_rows(select_id_and_bytes(docs), tokenize, schema))
    partition_totals = dict(
        sorted(tokenized.groupBy("partition").sum("doc_tokens").collect())
    )
    *base_offsets, n_tokens = accumulate(partition_totals.values(), initial=0)
    partition_offsets = create_local_dataframe(
        spark,
        zip(partition_totals, base_offsets, strict=True),
        "partition int, base bigint",
    )
    docs_with_offsets = tokenized.join(broadcast(partition_offsets), "partition")
    return _split_at_sequence_boundaries(
        docs_with_offsets.withColumn("first", expr("base + before")),
        n_tokens,
        sequence_length,
    )


def _split_at_sequence_boundaries(
    docs_with_offsets: DataFrame, n_tokens: int, sequence_length: int
) -> DataFrame:
    last_sequence_id, remainder = divmod(n_tokens, sequence_length)
    last_length = remainder if remainder.bit_count() == 1 else sequence_length
    sequence_ids_sql = f"sequence(first div {sequence_length}, (first + doc_tokens - 1) div {sequence_length})"
    return (
        docs_with_offsets.selectExpr("*", f"explode({sequence_ids_sql}) AS sequence_id")
        .selectExpr(
            "*", f"greatest(sequence_id * {sequence_length} - first, 0) AS start"
        )
        .selectExpr(
            "*",
            f"least((sequence_id + 1) * {sequence_length} - first, doc_tokens) - start AS length",
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            f"substring(ids, int(start * {_ID_BYTES} + 1), int(length * {_ID_BYTES})) AS ids",
            "doc_tokens",
            "sequence_id",
            f"(first + start) % {sequence_length} AS offset",
            f"bigint(if(sequence_id = {last_sequence_id}, {last_length}, {sequence_length})) AS padded_length",
        )
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum to each piece so that a data loader can verify the ids it reads."""
    placement_cols = ("doc_tokens", "sequence_id", "offset", "padded_length")
    return pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", *placement_cols, "ids"
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence: padded `input_ids`, unpadded `n_tokens`, and its pieces' `doc_ids` and `offsets`."""

    def concat_pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        for sequence_id, padded_length, parts in rows:
            ids = np.frombuffer(b"".join(part["ids"] for part in parts), "<i4")
            padded = np.pad(ids, (0, padded_length - len(ids)), constant_values=pad_id)
            yield sequence_id, padded, len(ids), [part["doc_id"] for part in parts], [
                part["offset"] for part in parts
            ]

    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return map_rows(
        pieces.groupBy("sequence_id", "padded_length").agg(parts.alias("parts")),
        concat_pieces,
        SEQUENCES_SCHEMA,
    )


class TextEncoder:
    """Worker-side tokenizer wrapper that caches ids per word if the tokenizer ignores case and whitespace."""

    def __init__(self, tokenizer_json: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.words = BoundedCache(self._encode_word, _WORD_CACHE_SIZE)
        self.letters = BoundedCache(self._spell, _WORD_CACHE_SIZE)
        self.by_word = self._encode_words([_PROBE_TEXT]) == [
            self._encode_whole(_PROBE_TEXT)
        ]

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        return (
            self._encode_words(texts)
            if self.by_word
            else [self._encode_whole(text) for text in texts]
        )

    def _encode_whole(self, text: bytes) -> bytes:
        return _ids_to_bytes(
            self.tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def _encode_words(self, texts: Sequence[bytes]) -> list[bytes]:
        return translate_words(
            pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string())),
            self.words,
        )

    def _encode_word(self, word: bytes) -> bytes:
        """Encode a word. Plain letters go straight to the model, as normalising and pre-tokenising dominate runtime."""
        stripped = word.rstrip(_TRAILING_PUNCTUATION)
        letters = stripped.decode(errors="replace")
        if not _PLAIN_LETTERS.fullmatch(letters):
            return self._encode_whole(word)
        if (lowered := stripped.lower()) != word:
            return self.words[lowered] + self.words[word[len(stripped) :]]
        normalized = (
            letters
            if letters.isascii()
            else "".join(map(self.letters.__getitem__, letters))
        )
        return _ids_to_bytes([token.id for token in self.model.tokenize(normalized)])

    def _spell(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a single letter."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )


def _ids_to_bytes(ids: Sequence[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)
