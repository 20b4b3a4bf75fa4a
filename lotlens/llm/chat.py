"""Tokenize conversations and build a loss mask that selects the assistant turns.

Each conversation is rendered in full and encoded once, with token offsets. Assistant turns and tokens are both
sorted spans, so binary search finds the tokens of each turn. The chat template's markers are special tokens, and
any occurrences in message text are escaped, so a message cannot end its own turn or inject another.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from lotlens.llm.tasks import map_rows, cache_per_worker, read_vocabulary
from lotlens.llm.token_spans import create_span_encoder
from lotlens.operators.joins import join_null_safe
from lotlens.operators.ordering import add_row_numbers, add_group_row_numbers
from lotlens.session import materialize

# Chat template: the BOS token, start and end markers for each known role, and fallback markers for other roles.
BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")
MARKERS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *FALLBACK_ROLE_MARKERS,
)

TRAINED_ROLE = "assistant"

FORMATTED_SCHEMA = "conv_id bigint, part bigint, is_whole boolean, text string, input_ids array<int>, loss_mask array<boolean>"
DIGESTS_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

_TURNS_PER_BLOCK = 64
_TURN_OVERHEAD_BYTES = 32
_TOTAL_BYTES_SQL = (
    f"sum(octet_length(role) + octet_length(text) + {_TURN_OVERHEAD_BYTES}) AS bytes"
)
_CONVERSATION_BATCH_SIZE = 64


def format_conversations(
    turns: DataFrame, tokenizer_file: str, part_bytes: int = 1 << 20
) -> DataFrame:
    """Render and tokenize conversations into `conv_id`, `part`, `is_whole`, `text`, `input_ids` and `loss_mask`.

    `turns` must have `conv_id`, `turn`, `role` and `text`. The markers are appended to the tokenizer's vocabulary in
    `MARKERS` order. A conversation normally yields one row, with `part` 0 and `is_whole` true. Conversations larger
    than `part_bytes` are split at turn boundaries and distributed across tasks; concatenating the parts in order
    reproduces the unsplit output exactly.

    Null text or roles are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation. Extra columns are ignored.
    """
    get_formatter = _formatter_factory(turns.sparkSession, tokenizer_file)

    def format_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        formatter = get_formatter()
        for conv_id, part, is_whole, part_turns in rows:
            text, spans = formatter.render(
                map(itemgetter("role", "text"), part_turns),
                BOS_TOKEN if part == 0 else "",
            )
            yield conv_id, part, is_whole, text, *formatter.encode(text, spans)

    sorted_turns = sort_array(collect_list(struct("turn", "role", "text"))).alias(
        "said"
    )
    parts_df = (
        _assign_parts(turns, part_bytes)
        .groupBy("conv_id", "part", "is_whole")
        .agg(sorted_turns)
    )
    return map_rows(parts_df, format_rows, FORMATTED_SCHEMA, _CONVERSATION_BATCH_SIZE)


def decode_conversations(formatted_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Parse each row from `format_conversations` into `turns`, and decode the mask-selected tokens into `loss_text`.

    `loss_text` is exact for lossless tokenizers, such as byte-level ones.
    """
    get_formatter = _formatter_factory(formatted_df.sparkSession, tokenizer_file)

    def decode_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        formatter = get_formatter()
        for *keys, text, ids, mask in rows:
            yield *keys, formatter.parse(text), formatter.masked_text(ids, mask), len(
                text
            )

    turns_field = "turns array<struct<role: string, text: string>>"
    schema = f"conv_id bigint, part bigint, is_whole boolean, {turns_field}, loss_text string, formatted_chars bigint"
    input_df = formatted_df.select(
        "conv_id", "part", "is_whole", "text", "input_ids", "loss_mask"
    )
    return map_rows(
        input_df,
        decode_rows,
        schema,
        _CONVERSATION_BATCH_SIZE,
        as_numpy=("input_ids", "loss_mask"),
    )


def conversation_digests(parts_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests to validate `decode_conversations` output against the source.

    `turns_sha256` covers each turn's role and text, each followed by a newline. Unsplit conversations are hashed
    before the shuffle. Hashing is order-dependent, so a split conversation's parts stream sequentially through one task.
    """

    def finalize_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, precomputed), group in groupby(rows, itemgetter(0, 1)):
            yield conv_id, *(
                precomputed.values()
                if precomputed
                else _digest_parts(map(itemgetter(2), group))
            )

    transcript_sql = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS said"
    digests_sql = "struct(n_turns, sha2(said, 256), length(loss_text), sha2(loss_text, 256), formatted_chars)"
    partial_digests_df = parts_df.selectExpr(
        "*", "size(turns) AS n_turns", transcript_sql
    ).selectExpr(
        "conv_id",
        "part",
        f"if(is_whole, {digests_sql}, NULL) AS done",
        "if(is_whole, NULL, struct(n_turns, said, loss_text, formatted_chars)) AS pending",
    )
    sorted_df = partial_digests_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_rows(
        sorted_df.drop("part"),
        finalize_digests,
        DIGESTS_SCHEMA,
        _CONVERSATION_BATCH_SIZE,
    )


def _digest_parts(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        turns_hash.update(part["said"].encode())
        loss_hash.update(part["loss_text"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss_text"])
        formatted_chars += part["formatted_chars"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add `part` and `is_whole` to each turn. Oversized conversations are rare, so separating them out is cheap."""
    normalized_df = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"coalesce(bigint(turn), {2**63 - 1}) AS turn",
        "make_valid_utf8(coalesce(role, '')) AS role",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )
    sizes_df = normalized_df.groupBy("conv_id").agg(expr(_TOTAL_BYTES_SQL))
    oversized_df = materialize(
        sizes_df.where(col("bytes") > part_bytes).select("conv_id")
    )
    unsplit_df = normalized_df.selectExpr("*", "0L AS part", "true AS is_whole")
    if oversized_df.isEmpty():
        return unsplit_df
    split_df = _split_at_turn_boundaries(
        join_null_safe(normalized_df, oversized_df, ["conv_id"], "left_semi"),
        part_bytes,
    )
    return join_null_safe(unsplit_df, oversized_df, ["conv_id"], "left_anti").union(
        split_df.select(*unsplit_df.columns)
    )


def _split_at_turn_boundaries(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Group turns into blocks and assign part numbers by cumulative block size.

    Blocks are based on rank in a distributed sort, so they stay small even with many duplicate or null turn numbers.
    """
    indexed_df = materialize(
        turns_df.withColumn("serial", monotonically_increasing_id())
    )
    ranked_df = add_group_row_numbers(
        add_row_numbers(indexed_df, indexed_df.columns), ["conv_id"], "position", "rank"
    )
    blocks_df = ranked_df.selectExpr("*", f"(rank - 1) div {_TURNS_PER_BLOCK} AS block")
    sizes_df = blocks_df.groupBy("conv_id", "block").agg(expr(_TOTAL_BYTES_SQL))
    byte_offset_sql = "sum(bytes) OVER (PARTITION BY conv_id ORDER BY block) - bytes"
    parts_df = sizes_df.selectExpr(
        "conv_id", "block", f"({byte_offset_sql}) div {part_bytes:d} AS part"
    )
    parts_df = parts_df.selectExpr(
        "*", "max(part) OVER (PARTITION BY conv_id) = 0 AS is_whole"
    )
    return join_null_safe(blocks_df, materialize(parts_df), ["conv_id", "block"])


def _formatter_factory(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], ChatFormatter]:
    return cache_per_worker(spark, ChatFormatter, read_vocabulary(tokenizer_file))


class ChatFormatter:
    """Apply the chat template and tokenizer on an executor.

    Special tokens in message text, from the template or the tokenizer, are escaped with a backslash after the first
    character: `[INST]` becomes `[\\INST]`. Already escaped tokens get one more backslash; all other text is unchanged.
    """

    def __init__(self, tokenizer_json: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.add_special_tokens(list(MARKERS))
        self.encoder = create_span_encoder(self.tokenizer)
        special_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
            if token.special
        ]
        token_patterns = [
            (re.escape(token[0]), re.escape(token[1:])) for token in special_tokens
        ]
        self.control = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in token_patterns)
        )
        self.escaped_control = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in token_patterns)
        )
        self.marker = re.compile(f"({'|'.join(map(re.escape, MARKERS))})")

    def escape(self, text: str) -> str:
        return self.control.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self.escaped_control.sub(lambda match: match[0][0], text)

    def render(
        self, turns: Iterable[tuple[str, str]], prefix: str
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and the character spans of the non-empty `TRAINED_ROLE` messages."""
        segments = [prefix]
        spans = []
        length = len(prefix)
        for role, text in turns:
            start_marker, end_marker = ROLE_MARKERS.get(role) or (
                FALLBACK_ROLE_MARKERS[0] + self.escape(role) + FALLBACK_ROLE_MARKERS[1],
                FALLBACK_ROLE_MARKERS[2],
            )
            body = self.escape(text)
            start = length + len(start_marker)
            if role == TRAINED_ROLE and body:
                spans.append((start, start + len(body)))
            segments += start_marker, body, end_marker
            length = start + len(body) + len(end_marker)
        return "".join(segments), spans

    def encode(
        self, text: str, spans: Sequence[tuple[int, int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of `text` and a mask that is true for tokens overlapping any of the `spans`."""
        ids, starts, stops = self.encoder.encode(text)
        mask = np.zeros(len(ids), bool)
        for start, stop in spans:
            mask[stops.searchsorted(start, "right") : starts.searchsorted(stop)] = True
        return ids, mask

    def parse(self, text: str) -> list[tuple[str, str]]:
        """Parse text produced by `render` back into (role, text) pairs."""
        role_by_marker = {
            start_marker: role for role, (start_marker, _) in ROLE_MARKERS.items()
        }
        turns = []
        for marker, body in batched(self.marker.split(text)[1:], 2):
            if marker == FALLBACK_ROLE_MARKERS[0]:
                role_by_marker[FALLBACK_ROLE_MARKERS[1]] = self.unescape(body)
            elif marker in role_by_marker:
                turns.append((role_by_marker[marker], self.unescape(body)))
        return turns

    def masked_text(self, ids: Sequence[int], mask: Sequence[bool]) -> str:
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        decoded_spans = (
            self.encoder.decode(np.asarray(ids[start:stop]).tolist())
            for start, stop in batched(boundaries, 2)
        )
        return "".join(map(self.unescape, decoded_spans))
