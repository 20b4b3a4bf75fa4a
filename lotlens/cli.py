"""Command-line interface. Each job function becomes a subcommand, and its parameters become the options."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from lotlens import queries
from lotlens.ml.retest_bins import DEFAULT_INPUTS, manifest_inputs
from lotlens.operators.limits import DEFAULT_POLICY, LimitPolicy, apply_edits
from lotlens.operators.registry import filter_manifests
from lotlens.plans import database_state, report_models, scoring, stages, training
from lotlens.plans.disposition import Disposition
from lotlens.plans.report_models import ReportModels
from lotlens.plans.stages import YieldStore
from lotlens.session import build_session
from lotlens.sources.database import URL_SETTING, Database
from lotlens.sources.files import read_files
from lotlens.sources.store import StoredTable
from lotlens.sources.tables import read_existing_tables, read_table, run_sql, table_path
from lotlens.stdf.conversion import write_exports
from lotlens.stdf.export import export_dies
from lotlens.stdf.layouts import load_layouts, standard_layouts
from lotlens.stdf.tables import write_record_tables
from lotlens.streaming import deliveries
from lotlens.streaming import logs as log_streams

OPTION_HELP = {
    "any_features": "let a manifest name any column of the dies, such as vdd.min, and not only t01 to t28 and the keys",
    "csv": "CSV file or folder with the pattern model's features",
    "data": "folder of input tables, each named <table>.parquet",
    "delivery": "label under which the delivery is recorded; its folder by default",
    "dies": "Parquet table of dies",
    "edits": "Parquet table of limit edits",
    "exports": "folder of raw export files",
    "handoff": "folder that gets each task's new dies as CSV",
    "interval": 'keep running and look for new files this often, such as "5 minutes"',
    "landing": "folder that senders move their finished files into",
    "layouts": "specification file whose record layouts extend or replace the standard ones",
    "ledger": "Parquet table of the runs that are loaded already",
    "limits": "Parquet table of the control limits in force",
    "logs": "folder of STDF logs",
    "maps": "Parquet table of square wafer maps",
    "models": "folder of saved models",
    "name": "name of a function in lotlens.queries",
    "out": "new folder for the results",
    "parameters": "JSON object with the value of each :name marker",
    "registry": "folder of a stored model registry",
    "statement": "SQL over the input tables",
    "store": "folder of the job's stored tables",
}

# CLI options used to resolve a job's `saved_models` parameter.
MODEL_SOURCES = ("models", "registry")

JOBS: dict[str, Callable[..., None]] = {}


def job(function: Callable[..., None]) -> Callable[..., None]:
    JOBS[function.__name__.replace("_", "-")] = function
    return function


def _load_models(
    spark: SparkSession, models: str | None, registry: str | None
) -> ReportModels | None:
    if models and registry:
        raise SystemExit("Give either --models or --registry.")
    if registry:
        return ReportModels.fetch(StoredTable(spark, registry))
    return ReportModels.load(spark, models) if models else None


def _build_disposition(
    spark: SparkSession,
    store: str,
    policy: LimitPolicy,
    models: ReportModels | None = None,
) -> Disposition:
    return Disposition(YieldStore(spark, store), policy, models)


def _get_database(spark: SparkSession) -> Database:
    if not spark.conf.get(URL_SETTING, None):
        raise SystemExit(f"Name the database with --conf {URL_SETTING}=...")
    return Database.from_settings(spark)


def _load_training_tables(spark: SparkSession, data: str) -> list[DataFrame]:
    """Load the training tables for the report models, keeping all columns of the dies table."""
    dies_table, *other_tables = report_models.TRAINING_TABLES
    return [
        spark.read.parquet(table_path(data, dies_table)),
        *(read_table(spark, data, name) for name in other_tables),
    ]


def _write_or_show(df: DataFrame, out: str | None) -> None:
    if out:
        df.write.parquet(out)
    else:
        df.show(truncate=False)


@job
def seed(
    spark: SparkSession,
    store: str,
    ledger: str | None = None,
    limits: str | None = None,
) -> None:
    """Initialize a new store with the runs and limits from a legacy system."""
    YieldStore(spark, store).seed(
        *(spark.read.parquet(path) if path else None for path in (ledger, limits))
    )


@job
def lot_info(
    spark: SparkSession,
    exports: str,
    store: str,
    delivery: str | None = None,
    handoff: str | None = None,
) -> None:
    """Stage 1: ingest new dies from a directory of raw exports under the next task id."""
    yield_store = YieldStore(spark, store)
    stages.load_export_folder(yield_store, exports, delivery)
    if handoff:
        stages.write_handoff_csvs(yield_store, handoff)


@job
def lot_data(spark: SparkSession, store: str, policy: LimitPolicy) -> None:
    """Stage 2: compute bin yields for the loaded tasks and check them against the current control limits."""
    _build_disposition(spark, store, policy).run_lot_data()


@job
def lot_stats(spark: SparkSession, store: str, policy: LimitPolicy) -> None:
    """Stage 3: replace the control limits with those computed for the latest task."""
    _build_disposition(spark, store, policy).run_lot_stats()


@job
def lot_analysis(
    spark: SparkSession,
    store: str,
    policy: LimitPolicy,
    saved_models: ReportModels | None,
) -> None:
    """Stage 4: generate excursion reports for tasks that have not been reported yet."""
    _build_disposition(spark, store, policy, saved_models).run_lot_analysis()


@job
def disposition(
    spark: SparkSession,
    exports: str,
    store: str,
    policy: LimitPolicy,
    saved_models: ReportModels | None,
    delivery: str | None = None,
) -> None:
    """Run all four stages on a directory of raw exports and store the report."""
    _build_disposition(spark, store, policy, saved_models).process_folder(
        exports, delivery
    )


@job
def next_delivery(
    spark: SparkSession,
    dies: str,
    store: str,
    policy: LimitPolicy,
    saved_models: ReportModels | None,
) -> None:
    """Run all four stages on the earliest batch_no in the dies table that has unprocessed dies."""
    _build_disposition(spark, store, policy, saved_models).process_next(
        spark.read.parquet(dies)
    )


@job
def database_delivery(
    spark: SparkSession,
    dies: str,
    policy: LimitPolicy,
    saved_models: ReportModels | None,
) -> None:
    """Like next-delivery, with the stage tables in the SQL database that spark.lotlens.jdbc.url names."""
    database_state.process_next_delivery(
        _get_database(spark), spark.read.parquet(dies), policy, saved_models
    )


@job
def watch_exports(
    spark: SparkSession,
    landing: str,
    store: str,
    policy: LimitPolicy,
    saved_models: ReportModels | None,
    interval: str | None = None,
) -> None:
    """Run all four stages on each numbered delivery directory that has arrived since the last run."""
    deliveries.watch_exports(
        _build_disposition(spark, store, policy, saved_models), landing, interval
    )


@job
def edit_limits(
    spark: SparkSession, edits: str, store: str, policy: LimitPolicy
) -> None:
    """Apply engineers' edits of custom bounds to the current control limits."""
    yield_store = YieldStore(spark, store)
    stages.save_revised_limits(
        yield_store,
        apply_edits(yield_store.limits(), spark.read.parquet(edits), policy),
    )


@job
def publish(spark: SparkSession, store: str) -> None:
    """Append the store's new tasks and publish its limits to the SQL database at spark.lotlens.jdbc.url."""
    database_state.publish_new_tasks(YieldStore(spark, store), _get_database(spark))


@job
def train(spark: SparkSession, data: str, out: str) -> None:
    """Cross-validate, fit, evaluate and save the retest and pattern ensembles."""
    samples_df = read_table(spark, data, "retest_samples")
    maps_df = read_table(spark, data, "wafer_maps")
    training.train_and_evaluate(samples_df, maps_df, out).show(vertical=True)


@job
def train_report_models(
    spark: SparkSession, data: str, out: str, any_features: bool = False
) -> None:
    """Fit and save the models that populate the report's retest and wafer_signature columns."""
    dies_df, results_df, entries_df, maps_df = _load_training_tables(spark, data)
    inputs = manifest_inputs(entries_df, dies_df) if any_features else DEFAULT_INPUTS
    report_models.train_report_models(
        dies_df, results_df, entries_df, maps_df, out, inputs
    )


@job
def publish_report_models(
    spark: SparkSession, data: str, registry: str, any_features: bool = False
) -> None:
    """Fit the report models and add them to a registry. A new registry is seeded with the input manifests."""
    dies_df, results_df, entries_df, maps_df = _load_training_tables(spark, data)
    registry_table = StoredTable(spark, registry)
    if not registry_table.exists():
        registry_table.create(filter_manifests(entries_df))
    inputs = (
        manifest_inputs(registry_table.read(), dies_df)
        if any_features
        else DEFAULT_INPUTS
    )
    report_models.publish_report_models(
        dies_df, results_df, maps_df, registry_table, inputs
    )


@job
def score_maps(spark: SparkSession, maps: str, models: str, out: str) -> None:
    """Score wafer maps with the models saved by `train`."""
    scoring.score_maps(spark.read.parquet(maps), models, out)


@job
def score_csv(spark: SparkSession, csv: str, models: str, out: str) -> None:
    """Score precomputed features with the models saved by `train`. The CSV header must name map_id and the features."""
    scoring.score_feature_csv(spark, csv, models, out)


@job
def score_bare_csv(spark: SparkSession, csv: str, models: str, out: str) -> None:
    """Score CSV files that contain only the features, in order, and identify predictions by line number."""
    scoring.score_bare_csv(spark, csv, models, out)


@job
def stdf_tables(
    spark: SparkSession, logs: str, out: str, layouts: str | None = None
) -> None:
    """Decode a directory of STDF logs into one Parquet table per record type."""
    custom_layouts = load_layouts(spark, layouts) if layouts else {}
    write_record_tables(
        read_files(spark, logs), out, standard_layouts() | custom_layouts
    )


@job
def stdf_export(spark: SparkSession, dies: str, out: str) -> None:
    """Write a table of dies as one STDF log per lot and insertion."""
    export_dies(spark.read.parquet(dies), out)


@job
def stdf_to_exports(spark: SparkSession, logs: str, out: str) -> None:
    """Convert a directory of STDF logs into the raw export format read by lot-info and disposition."""
    write_exports(read_files(spark, logs), out)


@job
def watch_logs(
    spark: SparkSession, landing: str, store: str, interval: str | None = None
) -> None:
    """Ingest dies from the STDF logs that have arrived since the last run."""
    log_streams.watch_logs(log_streams.LogStore(spark, store), landing, interval)


@job
def sql(
    spark: SparkSession,
    statement: str,
    data: str,
    parameters: str = "{}",
    out: str | None = None,
) -> None:
    """Run parameterized SQL on the input tables. Without --out, show the first rows."""
    _write_or_show(
        run_sql(
            spark, statement, read_existing_tables(spark, data), json.loads(parameters)
        ),
        out,
    )


@job
def query(spark: SparkSession, name: str, data: str, out: str | None = None) -> None:
    """Run a predefined query on the input tables. Without --out, show the first rows."""
    available_queries = queries.catalog()
    if name not in available_queries:
        raise SystemExit(
            f"There is no query {name}. Choose from: {', '.join(available_queries)}"
        )
    _write_or_show(available_queries[name](spark, data), out)


def _add_policy_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("control limits", inspect.getdoc(LimitPolicy))
    for name, default in vars(DEFAULT_POLICY).items():
        kwargs = (
            {"action": "store_true"}
            if isinstance(default, bool)
            else {"type": type(default)}
        )
        group.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help=f"default: {default}",
            **kwargs,
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lotlens", description="Yield analytics for wafer test data, on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; under spark-submit its own applies"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, function in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for option, parameter in list(inspect.signature(function).parameters.items())[
            1:
        ]:
            if option == "policy":
                _add_policy_options(subparser)
            elif option == "saved_models":
                for source in MODEL_SOURCES:
                    subparser.add_argument(f"--{source}", help=OPTION_HELP[source])
            elif parameter.default is False:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    action="store_true",
                    help=OPTION_HELP[option],
                )
            elif parameter.default is parameter.empty:
                subparser.add_argument(
                    f"--{option}", required=True, help=OPTION_HELP[option]
                )
            else:
                subparser.add_argument(
                    f"--{option}", default=parameter.default, help=OPTION_HELP[option]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    function = JOBS[options.pop("job")]
    spark = build_session(
        options.pop("master"),
        dict(setting.split("=", 1) for setting in options.pop("conf")),
    )
    if "policy" in inspect.signature(function).parameters:
        options["policy"] = LimitPolicy(
            **{field.name: options.pop(field.name) for field in fields(LimitPolicy)}
        )
    if "saved_models" in inspect.signature(function).parameters:
        options["saved_models"] = _load_models(spark, *map(options.pop, MODEL_SOURCES))
    function(spark, **options)
