"""Command-line interface: `python -m tidysheets <command>`."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidysheets.jobs import Job, get_all_jobs
from tidysheets.model import DATASETS, OIL, SERIES_KEY, Layout
from tidysheets.plans.audit import HEALTHY_STATUSES, audit_workbooks
from tidysheets.plans.changes import NoEarlierVersionError, diff_last_write
from tidysheets.plans.corrections import upsert_gold
from tidysheets.plans.intake import (
    ingest_folder,
    list_pending_files,
    reinstate_workbooks,
    reload_files,
    withdraw_workbooks,
)
from tidysheets.plans.loads import load_gold, load_silver
from tidysheets.plans.periods import load_periods
from tidysheets.plans.refresh import STAGES, BronzeValidationError, refresh_folder
from tidysheets.plans.serving import export_gold
from tidysheets.plans.upkeep import lookup_series_histories, create_workbook_ids_df
from tidysheets.session import build_session, staged
from tidysheets.sources.buckets import BUCKET_BYTES
from tidysheets.sources.compaction import compact
from tidysheets.sources.folders import read_workbook_files
from tidysheets.sources.inputs import SCHEMAS, read_bronze, read_bronze_files
from tidysheets.sources.lake import FILE_FORMATS, Lake, MissingSourceIdError
from tidysheets.sources.table import ConcurrentWriteError, Table, TableNotReadyError
from tidysheets.streaming.downloads import follow_workbooks
from tidysheets.streaming.feeds import ChangedInputError, read_input_stream
from tidysheets.streaming.monitoring import (
    follow_daily_quality,
    follow_restatements,
    prepare_baseline,
)
from tidysheets.streaming.revisions import (
    follow_into_silver,
    follow_state_totals,
    prepare_silver,
)
from tidysheets.streaming.sheet_rows import follow_sheet_rows

DATASETS_BY_NAME = {dataset.name: dataset for dataset in DATASETS}
SQL_LAYERS = ("silver", "gold", "periods")

# Exceptions reported as an error message instead of a traceback.
HANDLED_ERRORS = (
    ChangedInputError,
    FileNotFoundError,
    BronzeValidationError,
    NoEarlierVersionError,
    ConcurrentWriteError,
    TableNotReadyError,
    MissingSourceIdError,
)

# Maps each stream name to its query function and the input table that defines its source schema.
STREAMS = {
    "workbooks": (partial(follow_workbooks, all_cell_kinds=True), "workbooks"),
    "sheet-rows": (follow_sheet_rows, "sheet_rows"),
    "silver-revisions": (follow_into_silver, "oil_revisions"),
    "state-totals": (follow_state_totals, "oil_revisions"),
    "daily-quality": (follow_daily_quality, "oil_revisions"),
    "restatements": (follow_restatements, "oil_revisions"),
}

# Initializers for streams that are bootstrapped from the oil bronze table.
STREAM_INITIALIZERS = {
    "silver-revisions": prepare_silver,
    "restatements": prepare_baseline,
}

# argparse kwargs for job options, keyed by type annotation. Options of any other type are parsed as strings.
OPTION_KWARGS_BY_TYPE = {
    bool: {
        "type": lambda text: {"true": True, "false": False}.get(text.lower()),
        "choices": (True, False),
    },
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+"},
    Sequence[int] | None: {"type": int, "nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On any of `HANDLED_ERRORS`, print the message and exit with status 1."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.action(SparkSession.getActiveSession() or build_session(), arguments)
    except HANDLED_ERRORS as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidysheets",
        description="Clean monthly time series from fuel sales workbooks.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument(
        "--lake",
        required=True,
        help="root folder of the bronze, silver and gold layers",
    )
    lake.add_argument(
        "--format",
        default="parquet",
        choices=FILE_FORMATS,
        help="of silver and gold (default: parquet)",
    )
    lake.add_argument(
        "--buckets",
        type=int,
        help="buckets per year of a new table (default: by the size of its input)",
    )
    lake.add_argument(
        "--bucket-bytes",
        type=int,
        default=BUCKET_BYTES,
        help="size at which a bucket splits",
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--save",
        help="new folder for the whole result as Parquet; without it, the first rows are shown",
    )
    _add_load_commands(subparsers, lake)
    _add_maintenance_commands(subparsers, lake)
    _add_query_commands(subparsers, lake, output)
    _add_job_commands(subparsers, output)
    return parser


def _add_load_commands(subparsers, lake: argparse.ArgumentParser) -> None:
    files_parent = argparse.ArgumentParser(add_help=False, parents=[lake])
    files_parent.add_argument(
        "workbooks", help="folder of .xls or .xlsx files, at any depth"
    )
    repair_parent = argparse.ArgumentParser(add_help=False, parents=[files_parent])
    repair_parent.add_argument(
        "--no-repair",
        action="store_true",
        help="the measures of these workbooks are not rotated",
    )

    refresh = subparsers.add_parser(
        "refresh",
        parents=[repair_parent],
        help="load a folder of workbooks into all layers",
    )
    refresh.add_argument(
        "--run-id", help="continue the run with this id instead of starting over"
    )
    refresh.add_argument("--stop-after", choices=STAGES)
    refresh.add_argument(
        "--max-unbalanced",
        type=float,
        default=0.5,
        help="share of rows that may fail to add up",
    )
    refresh.add_argument(
        "--reinstate",
        action="store_true",
        help="forget all withdrawals, and load those files too",
    )
    refresh.add_argument(
        "--drop-revisions",
        action="store_true",
        help="forget the revisions that have been merged",
    )
    refresh.set_defaults(action=_cmd_refresh)

    add = subparsers.add_parser(
        "add",
        parents=[repair_parent],
        help="load the files of a folder that are new or changed",
    )
    add.set_defaults(action=_cmd_add)

    reload = subparsers.add_parser(
        "reload",
        parents=[repair_parent],
        help="load some files again, even if they were withdrawn",
    )
    reload.add_argument(
        "file_names", nargs="+", metavar="file", help="path below the folder"
    )
    reload.set_defaults(action=_cmd_reload)

    periods = subparsers.add_parser(
        "periods",
        parents=[files_parent],
        help="load workbooks of another layout, such as quarters",
    )
    periods.add_argument(
        "--layout",
        required=True,
        type=_parse_layout,
        help="JSON file with the fields of a Layout",
    )
    periods.set_defaults(action=_cmd_periods)

    load = subparsers.add_parser(
        "load",
        parents=[lake],
        help="load silver and gold from rows that are already repaired",
    )
    load.add_argument("dataset", choices=DATASETS_BY_NAME)
    load.add_argument(
        "bronze",
        help="Parquet file or folder with the workbook's headers as column names",
    )
    load.set_defaults(action=_cmd_load)

    merge = subparsers.add_parser(
        "merge", parents=[lake], help="merge revisions into oil gold"
    )
    merge.add_argument(
        "revisions", help="Parquet file or folder with the columns of oil_revisions"
    )
    merge.set_defaults(action=_cmd_merge)

    follow = subparsers.add_parser(
        "follow",
        parents=[lake],
        help="keep tables up to date from a feed of Parquet files",
    )
    follow.add_argument("stream", choices=STREAMS)
    follow.add_argument("feed", help="folder in which the files arrive")
    follow.add_argument(
        "--data",
        help=f"folder with bronze_oil, for the first start of {' or '.join(STREAM_INITIALIZERS)}",
    )
    follow.add_argument(
        "--interval", help="keep running, with a batch every '5 minutes', say"
    )
    follow.set_defaults(action=_cmd_follow)


def _add_maintenance_commands(subparsers, lake: argparse.ArgumentParser) -> None:
    tables_parent = argparse.ArgumentParser(add_help=False, parents=[lake])
    tables_parent.add_argument(
        "tables",
        nargs="+",
        metavar="table",
        help=f"path in the lake, such as gold/{OIL.name}",
    )

    compaction = subparsers.add_parser(
        "compact",
        parents=[lake],
        help="fold small files into large ones, in all layers",
    )
    compaction.set_defaults(action=_cmd_compact)

    withdraw = subparsers.add_parser(
        "withdraw", parents=[lake], help="take workbooks out of bronze, silver and gold"
    )
    withdraw.add_argument("workbook_ids", type=int, nargs="+", metavar="workbook_id")
    withdraw.set_defaults(action=_cmd_withdraw)

    rollback = subparsers.add_parser(
        "rollback",
        parents=[tables_parent],
        help="take back the last write to these tables",
    )
    rollback.set_defaults(action=_cmd_rollback)

    unused = subparsers.add_parser(
        "unused",
        parents=[tables_parent],
        help="print the folders that these tables no longer need",
    )
    unused.set_defaults(action=_cmd_unused)


def _add_query_commands(
    subparsers, lake: argparse.ArgumentParser, output: argparse.ArgumentParser
) -> None:
    sql = subparsers.add_parser(
        "sql", parents=[lake, output], help=f"query tables such as gold_{OIL.name}"
    )
    sql.add_argument(
        "statement",
        help=f"may name <layer>_<dataset> for the layers {', '.join(SQL_LAYERS)}",
    )
    sql.set_defaults(action=_cmd_sql)

    lookup = subparsers.add_parser(
        "lookup",
        parents=[lake, output],
        help="fetch all years of one series from silver",
    )
    lookup.add_argument("dataset", choices=DATASETS_BY_NAME)
    for name in SERIES_KEY:
        lookup.add_argument(name, type=int if name == "source_id" else str)
    lookup.set_defaults(action=_cmd_lookup)

    pending = subparsers.add_parser(
        "pending", parents=[lake, output], help="list the files that `add` would load"
    )
    pending.add_argument(
        "workbooks", help="folder of .xls or .xlsx files, at any depth"
    )
    pending.set_defaults(action=_cmd_pending)

    changes = subparsers.add_parser(
        "changes",
        parents=[lake, output],
        help="list what the last write changed in gold",
    )
    changes.add_argument("dataset", choices=DATASETS_BY_NAME)
    changes.set_defaults(action=_cmd_changes)

    audit = subparsers.add_parser(
        "audit",
        parents=[lake, output],
        help="list the workbooks on which the layers disagree",
    )
    audit.set_defaults(action=_cmd_audit)

    export = subparsers.add_parser(
        "export", parents=[lake], help="copy gold to plain tables for other tools"
    )
    export.add_argument("folder", help="where the new tables go")
    export.add_argument(
        "--as",
        dest="export_format",
        default="parquet",
        help="any Spark format, such as delta",
    )
    export.set_defaults(action=_cmd_export)


def _add_job_commands(subparsers, output: argparse.ArgumentParser) -> None:
    job_subparsers = subparsers.add_parser(
        "run", help="run a job on a folder of input tables"
    ).add_subparsers(required=True, metavar="job")
    for name, job in sorted(get_all_jobs().items()):
        description = inspect.getdoc(job)
        job_parser = job_subparsers.add_parser(
            name,
            parents=[output],
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        job_parser.add_argument("data", help="folder of the input tables")
        for option in _get_job_options(job):
            option_kwargs = OPTION_KWARGS_BY_TYPE.get(option.annotation, {})
            job_parser.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=option.default,
                help="default: %(default)s",
                **option_kwargs,
            )
        job_parser.set_defaults(action=_cmd_run, job=job)


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _parse_layout(path: str) -> Layout:
    try:
        return Layout(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _open_lake(spark: SparkSession, arguments: argparse.Namespace) -> Lake:
    return Lake(
        spark,
        arguments.lake,
        arguments.format,
        arguments.buckets,
        arguments.bucket_bytes,
    )


def _cmd_refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lake = _open_lake(spark, arguments)
    if arguments.reinstate:
        reinstate_workbooks(lake)
    refresh_folder(
        arguments.workbooks,
        lake,
        run_id=arguments.run_id,
        stop_after=arguments.stop_after,
        repair=not arguments.no_repair,
        max_unbalanced=arguments.max_unbalanced,
        keep_revisions=not arguments.drop_revisions,
    )


def _cmd_add(spark: SparkSession, arguments: argparse.Namespace) -> None:
    counts = ingest_folder(
        arguments.workbooks,
        _open_lake(spark, arguments),
        repair=not arguments.no_repair,
    )
    print(counts["new"], "new workbooks")
    if counts["changed"]:
        print(counts["changed"], "changed workbooks")


def _cmd_reload(spark: SparkSession, arguments: argparse.Namespace) -> None:
    count = reload_files(
        arguments.workbooks,
        arguments.file_names,
        _open_lake(spark, arguments),
        not arguments.no_repair,
    )
    print(count, "reloaded workbooks")


def _cmd_pending(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(
        list_pending_files(arguments.workbooks, _open_lake(spark, arguments)).drop(
            "file_stamp"
        ),
        arguments.save,
    )


def _cmd_changes(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(
        diff_last_write(
            _open_lake(spark, arguments).gold(DATASETS_BY_NAME[arguments.dataset])
        ),
        arguments.save,
    )


def _cmd_audit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    with staged(
        audit_workbooks(_open_lake(spark, arguments)).filter(
            f"status NOT IN {HEALTHY_STATUSES}"
        )
    ) as findings_df:
        _write_or_show(findings_df, arguments.save)
        if count := findings_df.count():
            raise SystemExit(f"{count} workbooks need attention")


def _cmd_periods(spark: SparkSession, arguments: argparse.Namespace) -> None:
    workbooks_df = read_workbook_files(spark, arguments.workbooks)
    load_periods(
        workbooks_df,
        _open_lake(spark, arguments),
        arguments.layout,
        all_cell_kinds=True,
    )


def _cmd_load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lake = _open_lake(spark, arguments)
    dataset = DATASETS_BY_NAME[arguments.dataset]
    load_silver(read_bronze_files(spark, arguments.bronze), lake, dataset)
    load_gold(lake, dataset)


def _cmd_merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    upsert_gold(
        spark.read.schema(SCHEMAS["oil_revisions"]).parquet(arguments.revisions),
        _open_lake(spark, arguments),
    )


def _cmd_compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for table in _open_lake(spark, arguments).layers():
        compact(table)


def _cmd_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lake = _open_lake(spark, arguments)
    tables = {
        f"{layer}_{name}": lake.table(layer, name)
        for layer in SQL_LAYERS
        for name in DATASETS_BY_NAME
    }
    for name, table in tables.items():
        if name in arguments.statement.lower():
            table.register(name)
    _write_or_show(spark.sql(arguments.statement), arguments.save)


def _cmd_withdraw(spark: SparkSession, arguments: argparse.Namespace) -> None:
    withdraw_workbooks(
        create_workbook_ids_df(spark, arguments.workbook_ids),
        _open_lake(spark, arguments),
    )


def _resolve_tables(spark: SparkSession, arguments: argparse.Namespace) -> list[Table]:
    root = _open_lake(spark, arguments).root
    return [Table(spark, f"{root}/{path.strip('/')}") for path in arguments.tables]


def _cmd_rollback(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for table in _resolve_tables(spark, arguments):
        print(
            table.path,
            "rolled back" if table.roll_back() else "has no write to take back",
        )


def _cmd_unused(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for table in _resolve_tables(spark, arguments):
        for folder in table.unused_folders():
            print(folder)


def _cmd_lookup(spark: SparkSession, arguments: argparse.Namespace) -> None:
    series_key_df = spark.createDataFrame(
        [[getattr(arguments, name) for name in SERIES_KEY]], SERIES_KEY
    )
    _write_or_show(
        lookup_series_histories(
            _open_lake(spark, arguments),
            series_key_df,
            DATASETS_BY_NAME[arguments.dataset],
        ),
        arguments.save,
    )


def _cmd_export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    export_gold(_open_lake(spark, arguments), arguments.folder, arguments.export_format)


def _cmd_follow(spark: SparkSession, arguments: argparse.Namespace) -> None:
    start_query, input_table = STREAMS[arguments.stream]
    lake = _open_lake(spark, arguments)
    if arguments.data and arguments.stream in STREAM_INITIALIZERS:
        STREAM_INITIALIZERS[arguments.stream](
            read_bronze(spark, arguments.data, OIL), lake
        )
    start_query(
        read_input_stream(spark, arguments.feed, input_table), lake, arguments.interval
    ).awaitTermination()


def _cmd_run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {
        option.name: getattr(arguments, option.name)
        for option in _get_job_options(arguments.job)
    }
    _write_or_show(arguments.job(spark, arguments.data, **options), arguments.save)


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=40)
