"""The four stages of the disposition job and the tables they maintain.

1. `lot_info`: deduplicate dies against earlier tasks, and record the new runs under the next task id.
2. `lot_data`: compute bin yields per lot, wafer and site, and check them against the limits in effect *before* the task.
3. `lot_stats`: compute new control limits from the task's yields, and overwrite the old ones.
4. `lot_analysis`: report excursions with root cause, expected retest recovery and defect pattern.

Each stage ends with a single commit tagged with its task id. An interrupted job can be resumed from any point by
rerunning it: completed stages are skipped, and an incomplete stage overwrites its partial output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce
from itertools import batched, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotlens.operators import runs
from lotlens.operators.excursions import excursion_report
from lotlens.operators.limits import (
    DEFAULT_POLICY,
    LIMIT_COLUMNS,
    LimitPolicy,
    apply_limits,
)
from lotlens.operators.readings import drop_empty_columns
from lotlens.operators.yields import compute_bin_yields
from lotlens.plans.report_models import ReportModels
from lotlens.schemas import (
    LOT_ANALYSIS_SCHEMA,
    LOT_DATA_SCHEMA,
    LOT_INFO_SCHEMA,
    LOT_STATS_SCHEMA,
    RUNS_SCHEMA,
    column_names,
)
from lotlens.session import (
    run_concurrently,
    map_concurrently,
    create_local_dataframe,
    materialize,
    scratch_scope,
    with_session_defaults,
)
from lotlens.sources import exports, filesystem
from lotlens.sources.csv_files import write_csv
from lotlens.sources.files import (
    quarantine,
    quarantine_skipped,
    read_files,
    read_listed_files,
)
from lotlens.sources.store import StagedPart, StoredTable

# Identifies a delivery. Reloading the same id is a no-op, even if its dies have no timestamps.
DeliveryId = int | str

# A backlog is loaded in groups of this many deliveries, whose dies are scanned and written concurrently.
MAX_CONCURRENT_DELIVERIES = 8

# One open writer per delivery lets a Spark task skip sorting the wide die rows by delivery, which spills to disk.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 32}


class YieldStore:
    """The stage tables stored under one root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.lot_info = StoredTable(spark, f"{path}/lot_info")
        self.lot_yields = StoredTable(spark, f"{path}/lot_yields")
        self.lot_data = StoredTable(spark, f"{path}/lot_data")
        self.lot_stats = StoredTable(spark, f"{path}/lot_stats")
        self.limit_history = StoredTable(spark, f"{path}/limit_history")
        self.lot_analysis = StoredTable(spark, f"{path}/lot_analysis")
        self.quarantine = StoredTable(spark, f"{path}/quarantine")
        self.delivered_files = StoredTable(spark, f"{path}/delivered_files")

    def stage_tables(self) -> dict[str, StoredTable]:
        """Return the output tables of the four stages, keyed by name."""
        return {
            name: getattr(self, name)
            for name in ("lot_info", "lot_data", "lot_stats", "lot_analysis")
        }

    def new_dies(self, task_id: int) -> StoredTable:
        """Return a task's die table. Each task has its own because the parameter columns vary between deliveries."""
        return StoredTable(self.spark, f"{self.path}/new_dies/task-{task_id}")

    def seed(
        self, ledger: DataFrame | None = None, limits: DataFrame | None = None
    ) -> YieldStore:
        """Initialize a new store with the runs and limits of a previous system."""
        writes = []
        if ledger is not None:
            lot_info_df = ledger.selectExpr(
                *column_names(RUNS_SCHEMA), "bigint(NULL) AS new_dies"
            )
            writes.append(partial(self.lot_info.create, lot_info_df))
        if limits is not None:
            writes.append(
                partial(self.lot_stats.create, limits.selectExpr(*LIMIT_COLUMNS))
            )
        run_concurrently(self.spark, writes)
        return self

    def ledger(self) -> DataFrame:
        return self.lot_info.read_or_empty(LOT_INFO_SCHEMA)

    def limits(self) -> DataFrame:
        """Return the current control limits."""
        return self.lot_stats.read_or_empty(LOT_STATS_SCHEMA)

    def report(self) -> DataFrame:
        return self.lot_analysis.read_or_empty(LOT_ANALYSIS_SCHEMA)

    def tasks(self) -> dict[int, DeliveryId]:
        """Map the id of each task loaded by this store to its delivery id, oldest first."""
        return {
            tags["task_id"]: tags["delivery"] for tags in self.lot_info.tags() if tags
        }

    def with_batch_numbers(
        self, df: DataFrame, get_batch_no: Callable[[DeliveryId], int] = int
    ) -> DataFrame:
        """Filter `df` to this store's tasks and add the `batch_no` of each task's delivery after `task_id`."""
        tasks = [
            (task_id, get_batch_no(delivery_id))
            for task_id, delivery_id in self.tasks().items()
        ]
        return create_local_dataframe(
            self.spark, tasks, "task_id bigint, batch_no int"
        ).join(df, "task_id")

    def unloaded(
        self, deliveries: Mapping[DeliveryId, DataFrame]
    ) -> dict[DeliveryId, DataFrame]:
        loaded_ids = set(self.tasks().values())
        return {
            delivery_id: df
            for delivery_id, df in deliveries.items()
            if delivery_id not in loaded_ids
        }


def list_task_ids(table: StoredTable) -> list[int]:
    """Return the ids of the tasks committed to a stage table, in ascending order."""
    return sorted(tags["task_id"] for tags in table.tags() if tags)


def _with_task_id(df: DataFrame, task_id: int, schema: str) -> DataFrame:
    return df.selectExpr(
        f"{task_id:d}L AS task_id",
        *(name for name in column_names(schema) if name != "task_id"),
    )


def load_lot_info(
    store: YieldStore, deliveries: Mapping[DeliveryId, DataFrame]
) -> None:
    """Run stage 1 on separate deliveries of dies, in the given order. A delivery with no new dies gets no task id."""
    for group in batched(store.unloaded(deliveries).items(), MAX_CONCURRENT_DELIVERIES):
        with scratch_scope(store.spark):
            _load_deliveries(store, dict(group))


def _load_deliveries(
    store: YieldStore, deliveries: Mapping[DeliveryId, DataFrame]
) -> None:
    ledger = store.ledger()

    def write_new_dies(entries: StagedPart, loaded_spans: DataFrame) -> None:
        store.new_dies(entries.tags["task_id"]).replace(
            runs.new_dies(deliveries[entries.tags["delivery"]], loaded_spans)
        )

    spans = map_concurrently(
        store.spark,
        deliveries,
        lambda delivery_id: materialize(
            runs.check_spans(deliveries[delivery_id], ledger)
        ),
    )
    tasks = list(_stage_tasks(store, spans))
    run_concurrently(store.spark, [partial(write_new_dies, *task) for task in tasks])
    store.lot_info.commit(*(entries for entries, _ in tasks))


def load_die_table(
    store: YieldStore, dies: DataFrame, max_tasks: int | None = None
) -> None:
    """Run stage 1 on a die table's deliveries by ascending `batch_no`, loading up to `max_tasks` that have new dies.

    Takes two scans regardless of the number of deliveries: one to find their spans and one to write their new dies.
    """
    loaded_batches = [
        delivery_id
        for delivery_id in store.tasks().values()
        if isinstance(delivery_id, int)
    ]
    with scratch_scope(store.spark):
        pending_dies = dies.where(~col("batch_no").isin(loaded_batches))
        spans = materialize(
            runs.check_spans(pending_dies, store.ledger(), by=["batch_no"]), "batch_no"
        )
        batch_numbers = sorted(
            row.batch_no for row in spans.select("batch_no").distinct().collect()
        )
        spans_by_delivery = {
            batch_no: spans.where(f"batch_no = {batch_no:d}")
            for batch_no in batch_numbers
        }
        if not (
            tasks := list(islice(_stage_tasks(store, spans_by_delivery), max_tasks))
        ):
            return
        task_id_by_delivery = {
            entries.tags["delivery"]: entries.tags["task_id"] for entries, _ in tasks
        }
        loaded_spans = reduce(DataFrame.union, (task_spans for _, task_spans in tasks))
        new_dies = runs.new_dies(
            dies.where(col("batch_no").isin(*task_id_by_delivery)),
            loaded_spans,
            by=["batch_no"],
        )
        staging_table = StoredTable(store.spark, f"{store.path}/new_dies/shared")
        for part in staging_table.stage_split(
            with_session_defaults(new_dies, _CONCURRENT_WRITER_CONF),
            "batch_no",
            "delivery",
        ):
            store.new_dies(task_id_by_delivery[part.tags["delivery"]]).replace_with(
                part
            )
        store.lot_info.commit(*(entries for entries, _ in tasks))


def _stage_tasks(
    store: YieldStore, spans: Mapping[DeliveryId, DataFrame]
) -> Iterator[tuple[StagedPart, DataFrame]]:
    """Yield the staged ledger entries and previously loaded spans of each delivery that has new dies.

    Only these small tables depend on one another. The caller must commit the entries last, after writing the dies.
    """
    task_id = runs.next_task_id(store.ledger())
    staged_entries = None
    for delivery_id, delivery_spans in spans.items():
        entries = store.lot_info.stage(
            runs.ledger_entries(delivery_spans, task_id, staged_entries),
            task_id=task_id,
            delivery=delivery_id,
        )
        if not entries.rows.isEmpty():
            yield entries, runs.loaded_spans(delivery_spans, staged_entries)
            task_id = task_id + 1
            staged_entries = (
                entries.rows
                if staged_entries is None
                else staged_entries.union(entries.rows)
            )
            if task_id % MAX_CONCURRENT_DELIVERIES == 0:
                staged_entries = materialize(staged_entries)


def load_exports(store: YieldStore, deliveries: Mapping[DeliveryId, DataFrame]) -> None:
    """Run stage 1 on deliveries of raw export files. Invalid files are copied to quarantine with the reason."""
    pending = store.unloaded(deliveries)

    def parse_delivery(delivery_id: DeliveryId) -> DataFrame:
        headers = exports.check_headers(pending[delivery_id])
        quarantine_invalid = partial(
            quarantine, store.quarantine, headers.where("status IS NOT NULL")
        )
        return run_concurrently(
            store.spark,
            [
                partial(exports.read_wide_dies, pending[delivery_id], headers),
                quarantine_invalid,
            ],
        )[0]

    with scratch_scope(store.spark):
        load_lot_info(store, map_concurrently(store.spark, pending, parse_delivery))


def load_export_folder(
    store: YieldStore, folder: str, label: str | None = None
) -> None:
    """Run stage 1 on the files in `folder` that have not been loaded yet, as a single delivery.

    Files are identified by path and content digest, so the next run picks up new or modified files.
    The delivery id is the folder path, or `label`, plus a hash of the listing. Empty and hidden files are quarantined.
    """
    spark = store.spark
    loaded_ids = set(store.tasks().values())

    def load_new_files() -> None:
        files = read_files(spark, folder)
        listing = files.select("file_id", "length", "digest")
        if has_history := store.delivered_files.exists():
            loaded_files = store.delivered_files.read_parts(
                lambda tags: tags["delivery"] in loaded_ids
            )
            listing = listing.join(loaded_files, ["file_id", "digest"], "left_anti")
        listing = materialize(listing)
        if listing_hash := listing.selectExpr(
            "hex(bit_xor(xxhash64(file_id, digest)))"
        ).first()[0]:
            delivery_id = (
                f"{label or filesystem.qualify_path(spark, folder)}@{listing_hash}"
            )
            store.delivered_files.append(listing, delivery=delivery_id)
            load_exports(
                store,
                {delivery_id: read_listed_files(listing) if has_history else files},
            )

    with scratch_scope(spark):
        run_concurrently(
            spark,
            [
                load_new_files,
                partial(
                    quarantine_skipped, store.quarantine, folder, exports.MISSING_COLUMN
                ),
            ],
        )


def write_handoff_csvs(store: YieldStore, output_dir: str) -> None:
    """Write the new dies of each task not yet in `output_dir` as CSV, dropping entirely empty optional columns."""
    existing_names = filesystem.list_child_names(store.spark, output_dir)
    for task_id in store.tasks():
        if f"task-{task_id}" not in existing_names:
            with filesystem.new_folder(
                store.spark, f"{output_dir}/task-{task_id}"
            ) as staging_dir:
                write_csv(
                    drop_empty_columns(
                        store.new_dies(task_id).read(), keep=exports.REQUIRED_COLUMNS
                    ),
                    staging_dir,
                )


def write_yields(store: YieldStore, task_id: int, dies: DataFrame) -> None:
    """Write the unrounded yields (first half of stage 2), which stage 3 also reads. No-op if `dies` is empty."""
    if not store.lot_yields.has(task_id=task_id) and not dies.isEmpty():
        store.lot_yields.append(compute_bin_yields(dies), task_id=task_id)


def load_lot_data(
    store: YieldStore,
    task_id: int,
    limits: DataFrame,
    policy: LimitPolicy = DEFAULT_POLICY,
) -> None:
    """Check the task's stored yields against `limits` and append them to `lot_data` (second half of stage 2)."""
    if store.lot_yields.has(task_id=task_id):
        offsets = apply_limits(store.lot_yields.read(task_id=task_id), limits, policy)
        store.lot_data.append(
            _with_task_id(offsets, task_id, LOT_DATA_SCHEMA), task_id=task_id
        )


def replace_limits(store: YieldStore, limits: DataFrame, **tags: int) -> None:
    """Overwrite the limits (stage 3). The old ones, including custom bounds, stay readable until the write completes."""
    store.lot_stats.replace(limits.selectExpr(*LIMIT_COLUMNS), **tags)


def save_revised_limits(store: YieldStore, revised_limits: DataFrame) -> DataFrame:
    """Save the result of `merge_limits` or `apply_edits` as the current limits, and return it for auditing."""
    revised_limits = materialize(revised_limits)
    current_tags = store.lot_stats.tags()
    replace_limits(store, revised_limits, **(current_tags[-1] if current_tags else {}))
    return revised_limits


def analyse_lots(
    store: YieldStore,
    task_id: int,
    dies: DataFrame,
    limits: DataFrame,
    models: ReportModels | None = None,
) -> None:
    """Run stage 4 on the task's `lot_data` rows. `limits` is used to detect new bins; only `models` reads `dies`."""
    if not store.lot_data.has(task_id=task_id):
        return
    report = excursion_report(store.lot_data.read(task_id=task_id), limits)
    with scratch_scope(store.spark):
        if models:
            report = models.annotate(report, dies)
        else:
            report = report.selectExpr(
                "*", "bigint(NULL) AS retest", "string(NULL) AS wafer_signature"
            )
        store.lot_analysis.append(
            _with_task_id(report, task_id, LOT_ANALYSIS_SCHEMA), task_id=task_id
        )
