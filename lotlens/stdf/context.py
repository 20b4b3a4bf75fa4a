"""Join the records of a log by their order, such as a die to the preceding wafer or a test to the following die.

The task that decodes a chunk has its records in order and joins them locally, so normal-sized logs need no
shuffle. For oversized logs, matches across chunk boundaries are computed from one summary row per chunk and
join key, then joined back.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.pandas.types import to_arrow_schema

from lotlens.session import materialize
from lotlens.sources.files import split_by_size
from lotlens.stdf.framing import split_logs, schema_with_file_id, whole_logs_as_chunks
from lotlens.stdf.layouts import standard_layouts
from lotlens.stdf.records import to_column_ddl, iter_typed_batches

LATEST, FIRST, NEXT = "latest", "first", "next"

_NO_KEY = -1
_ROWS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class RecordRelation:
    """A lookup of `fields` from a record of type `name` in the same log.

    `same` lists the unsigned fields used as join keys, and `which` selects the `LATEST`, `FIRST` or `NEXT` match.
    """

    which: str
    name: str
    fields: Sequence[str]
    same: Sequence[str] = ()


def read_related_records(
    files: DataFrame,
    record_type: str,
    fields: Sequence[str],
    **relations: RecordRelation,
) -> DataFrame:
    """Return one row per `record_type` record: `file_id`, `rec_idx` and a struct of `fields` named after the type.

    Each relation adds a struct of the related record's `rec_idx` and fields, which is null if there is no match.
    """
    regular_files, oversized_files = split_by_size(files)
    records = _join_within_chunks(
        whole_logs_as_chunks(regular_files),
        record_type,
        fields,
        relations,
        all_rows=False,
    )
    if oversized_files is not None:
        chunk_records = joined = materialize(
            _join_within_chunks(
                split_logs(oversized_files),
                record_type,
                fields,
                relations,
                all_rows=True,
            )
        )
        for alias, relation in relations.items():
            coalesce_order = (
                ["_carried", alias] if relation.which == FIRST else [alias, "_carried"]
            )
            cross_chunk_matches = materialize(_carried(chunk_records, alias, relation))
            joined = joined.join(
                cross_chunk_matches, ["file_id", "piece", *relation.same], "left"
            )
            joined = joined.withColumn(alias, coalesce(*coalesce_order)).drop(
                "_carried"
            )
        records = records.unionByName(joined.where(col(record_type).isNotNull()))
    return records.select("file_id", "rec_idx", record_type, *relations)


def _carried(records: DataFrame, alias: str, relation: RecordRelation) -> DataFrame:
    """For each chunk and join key, return the match from the preceding chunks, or the following ones for `NEXT`."""
    agg_func = "max" if relation.which == LATEST else "min"
    group_cols = ["file_id", *relation.same]
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY piece {'DESC' if relation.which == NEXT else 'ASC'}"
    preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    candidates = records.groupBy(*group_cols, "piece").agg(
        expr(f"{agg_func}({alias}) AS choice")
    )
    return candidates.selectExpr(
        *group_cols,
        "piece",
        f"{agg_func}(choice) OVER ({preceding_window}) AS _carried",
    )


def _join_within_chunks(
    chunks: DataFrame,
    record_type: str,
    fields: Sequence[str],
    relations: Mapping[str, RecordRelation],
    all_rows: bool,
) -> DataFrame:
    """Return `record_type` records with their join keys and related records from the same chunk.

    If `all_rows` is set, also return the rows of the related record types.
    """
    layouts = standard_layouts()
    join_keys = list(
        dict.fromkeys(key for relation in relations.values() for key in relation.same)
    )
    fields_by_type = {record_type: [*fields, *join_keys]}
    for relation in relations.values():
        fields_by_type[relation.name] = [
            *fields_by_type.get(relation.name, ()),
            *relation.fields,
            *relation.same,
        ]
    projected_layouts = {
        name: layouts[name].select(list(dict.fromkeys(names)))
        for name, names in fields_by_type.items()
    }
    structs = {record_type: to_column_ddl(layouts[record_type].select(fields))}
    for alias, relation in relations.items():
        structs[alias] = [
            "rec_idx bigint",
            *to_column_ddl(layouts[relation.name].select(relation.fields)),
        ]
    key_ddl = (f"{name} bigint" for name in ("piece", "rec_idx", *join_keys))
    schema = schema_with_file_id(
        chunks,
        *key_ddl,
        *(f"{name} struct<{', '.join(ddl)}>" for name, ddl in structs.items()),
    )
    arrow_schema = to_arrow_schema(schema)

    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _align_batches_to_chunks(
            iter_typed_batches(batches, layouts, projected_layouts)
        ):
            columns = {name: records[name] for name in ("file_id", "piece", "rec_idx")}
            for key in join_keys:
                key_structs = [
                    records[name]
                    for name in fields_by_type
                    if key in fields_by_type[name]
                ]
                columns[key] = pc.coalesce(
                    *(pc.struct_field(struct, key) for struct in key_structs)
                )
            columns[record_type], chunk_ids = _select_struct_fields(
                records, record_type, fields
            ), np.cumsum(_chunk_start_mask(records))
            for alias, relation in relations.items():
                key_arrays = (
                    columns[key].cast(pa.int64()).fill_null(_NO_KEY).to_numpy()
                    for key in relation.same
                )
                candidates = _select_struct_fields(
                    records, relation.name, ["rec_idx", *relation.fields]
                )
                indices = _find_candidate_indices(
                    relation.which,
                    np.array([chunk_ids, *key_arrays]),
                    np.asarray(candidates.is_valid()),
                )
                columns[alias] = candidates.take(pa.array(indices, mask=indices < 0))
            joined = (
                pa.table(columns)
                if all_rows
                else pa.table(columns).filter(records[record_type].is_valid())
            )
            yield from joined.cast(arrow_schema).to_batches(_ROWS_PER_BATCH)

    return chunks.mapInArrow(join_batches, schema)


def _select_struct_fields(
    records: pa.RecordBatch, name: str, fields: Sequence[str]
) -> pa.StructArray:
    columns = [
        records[field] if field == "rec_idx" else pc.struct_field(records[name], field)
        for field in fields
    ]
    return pa.StructArray.from_arrays(
        columns, list(fields), mask=records[name].is_null()
    )


def _chunk_start_mask(records: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask marking the first row of each chunk."""
    changes = (
        np.asarray(pc.not_equal(records[name][1:], records[name][:-1]))
        for name in ("file_id", "piece")
    )
    return np.concatenate([[True], np.logical_or(*changes)])


def _align_batches_to_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no chunk spans multiple batches."""
    buffered = []
    for batch in filter(len, batches):
        last_start = np.flatnonzero(_chunk_start_mask(batch))[-1]
        continues_chunk = buffered and all(
            buffered[-1][name][-1] == batch[name][0] for name in ("file_id", "piece")
        )
        if last_start or (buffered and not continues_chunk):
            yield pa.concat_batches([*buffered, batch[:last_start]])
            buffered = []
        buffered.append(batch[last_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _find_candidate_indices(
    match_mode: str, keys: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Return each row's candidate index by `match_mode` among rows with equal `keys` (keys x rows), or -1 if none."""
    order = np.lexsort(keys)[:: -1 if match_mode == NEXT else 1]
    keys = keys[:, order]
    positions = np.arange(len(order))
    group_start = np.maximum.accumulate(
        positions * np.diff(keys, prepend=0).any(axis=0)
    )
    is_eligible = is_candidate[order] & (keys != _NO_KEY).all(axis=0)
    if match_mode == FIRST:
        preceding_counts = np.cumsum(is_eligible) - is_eligible
        is_eligible &= preceding_counts == preceding_counts[group_start]
    last_eligible = np.maximum.accumulate(np.where(is_eligible, positions, -1))
    indices = np.empty_like(order)
    indices[order] = np.where(last_eligible >= group_start, order[last_eligible], -1)
    return indices
