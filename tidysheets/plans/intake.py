"""Incremental workbook ingestion: add new workbooks, reload changed ones and withdraw unwanted ones.

A refresh and all later incremental loads share one registry, `state/handled_workbooks`, so no workbook is decoded or
loaded twice. An incremental load writes a commit marker (`mark`) to each target table, and to the registry last. If a
table's marker differs from the registry's, e.g. after a crash between the two writes, the next load also deduplicates
against the ids in that table. A full reload of gold invalidates the registry.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from functools import partial

from pyspark.sql import DataFrame

from tidysheets.functions.text import quote
from tidysheets.model import DATASETS, Dataset
from tidysheets.operators.caches import unreadable_workbooks, get_workbook_statuses
from tidysheets.operators.combining import aggregate, join_lookup, union_all
from tidysheets.operators.layers import to_silver
from tidysheets.plans.extract import (
    UNREADABLE_TABLE,
    build_bronze_rows,
    decode_downloads,
)
from tidysheets.session import run_concurrently, staged
from tidysheets.sources.buckets import BucketedTable
from tidysheets.sources.folders import list_workbook_files, load_file_contents
from tidysheets.sources.lake import Lake
from tidysheets.sources.table import Table
from tidysheets.sources.versions import Version, get_version_number

WORKBOOK_KEY = ("workbook_id",)

# Sentinel commit marker for a registry that is missing some loaded workbooks. It never matches a table's marker.
INCOMPLETE = "incomplete"


def handled_workbooks(lake: Lake) -> BucketedTable:
    """Return the registry of processed workbooks, with their id, name, format, `readable` flag and `loaded_by`."""
    return lake.bucketed("state", "handled_workbooks", WORKBOOK_KEY, within=())


def withdrawn_workbooks(lake: Lake) -> BucketedTable:
    """Return the table of ids that refreshes, streams and incremental loads skip until reloaded or reinstated."""
    return lake.bucketed("state", "withdrawn_workbooks", WORKBOOK_KEY, within=())


def get_registry_version(lake: Lake) -> Version | None:
    """Return the registry's version, or None if it does not exist or a full reload of gold has invalidated it."""
    return handled_workbooks(lake).version() if _is_registry_valid(lake) else None


def reset_registry(statuses: DataFrame, lake: Lake, run_id: str) -> None:
    """Overwrite the registry with the workbooks from which both gold tables have just been fully reloaded."""
    registry = handled_workbooks(lake)
    rows = registry.clustered(
        registry.with_new_buckets(_build_registry_entries(statuses, "refresh"))
    )
    registry.replace(rows, run_id, origins=_get_gold_origins(lake))


def filter_unprocessed(downloads: DataFrame, lake: Lake) -> DataFrame:
    """Return the rows whose `workbook_id` is not in the registry, reading only the buckets for those ids."""
    if not _is_registry_valid(lake):
        return downloads
    return join_lookup(
        downloads,
        handled_workbooks(lake).lookup(downloads).select(*WORKBOOK_KEY),
        WORKBOOK_KEY,
        "left_anti",
    )


def exclude_withdrawn(downloads: DataFrame, lake: Lake) -> DataFrame:
    """Return the rows whose `workbook_id` has not been withdrawn."""
    if not (withdrawn := withdrawn_workbooks(lake)).sizes():
        return downloads
    return join_lookup(
        downloads, withdrawn.read().select(*WORKBOOK_KEY), WORKBOOK_KEY, "left_anti"
    )


def list_pending_files(folder: str, lake: Lake) -> DataFrame:
    """Return the manifest entries that `ingest_folder` would load, without opening any files.

    A file's `status` is `new` if it is not in the registry, and `changed` if its size or modification time differs from
    the registered `file_stamp`. A workbook first ingested from a table has no stamp and is treated as unchanged.
    """
    manifest = exclude_withdrawn(list_workbook_files(lake.spark, folder), lake)
    new_files = filter_unprocessed(manifest, lake).selectExpr("*", "'new' AS status")
    if (
        not _is_registry_valid(lake)
        or "file_stamp" not in handled_workbooks(lake).schema().names
    ):
        return new_files
    stored_stamps = (
        handled_workbooks(lake)
        .lookup(manifest)
        .select(*WORKBOOK_KEY, "file_stamp")
        .dropna()
    )
    tracked_files = join_lookup(manifest, stored_stamps, WORKBOOK_KEY, "left_semi")
    # Rows are replaced by workbook id, so all files sharing an id are reloaded if any of them has changed.
    changed_ids = join_lookup(
        tracked_files, stored_stamps, stored_stamps.columns, "left_anti"
    ).select(*WORKBOOK_KEY)
    return new_files.unionByName(
        join_lookup(manifest, changed_ids, WORKBOOK_KEY, "left_semi").selectExpr(
            "*", "'changed' AS status"
        )
    )


def add_workbooks(
    workbooks: DataFrame,
    lake: Lake,
    loaded_by: str,
    repair: bool = True,
    all_cell_kinds: bool = False,
) -> int:
    """Idempotently ingest the workbooks that have not been processed yet, and return their count.

    Workbooks are identified and deduplicated by id alone. Unreadable ones are reported once and marked as processed.
    Rows are appended to gold, and also to bronze and silver if the same workbook refresh loaded those tables.
    """
    base = get_version_number(handled_workbooks(lake).version())
    id_counts = aggregate(workbooks, WORKBOOK_KEY, "count(*) AS copies")
    with staged(
        filter_unprocessed(exclude_withdrawn(id_counts, lake), lake)
    ) as new_ids:
        count, max_copies = new_ids.selectExpr("count(*)", "max(copies)").first()
        if count or not _is_registry_valid(lake):
            new_workbooks = join_lookup(
                workbooks, new_ids.select(*WORKBOOK_KEY), WORKBOOK_KEY, "left_semi"
            )
            deduplicated = (
                new_workbooks
                if max_copies == 1
                else new_workbooks.dropDuplicates(list(WORKBOOK_KEY))
            )
            _ingest_decoded(
                decode_downloads(deduplicated, all_cell_kinds),
                lake,
                base,
                loaded_by,
                repair,
            )
    return count


def ingest_folder(folder: str, lake: Lake, repair: bool = True) -> Counter[str]:
    """Ingest the new and changed files under a folder, accepting all cell types. Return file counts by status.

    A retried partial download, or a report republished under the same name every month, replaces its earlier
    copy. Unchanged files are not opened, and rows from deleted files are retained.
    """
    base = get_version_number(handled_workbooks(lake).version())
    with staged(list_pending_files(folder, lake)) as pending:
        counts = Counter(dict(pending.groupBy("status").count().collect()))
        if counts:
            changed_ids = (
                pending.filter("status = 'changed'").select(*WORKBOOK_KEY)
                if counts["changed"]
                else None
            )
            decoded = decode_downloads(
                load_file_contents(pending, folder), all_cell_kinds=True
            )
            _ingest_decoded(decoded, lake, base, "folder", repair, changed_ids)
    return counts


def reload_workbooks(
    workbooks: DataFrame, lake: Lake, repair: bool = True, all_cell_kinds: bool = False
) -> int:
    """Reload the given workbooks, replacing any rows stored under their ids, and return their count.

    Use this to fix a load with the wrong `repair` setting, or to restore withdrawn or rolled-back workbooks. Each table
    swaps the old rows for the new atomically, so readers never see both or neither. Rerun it if interrupted.
    """
    base = get_version_number(handled_workbooks(lake).version())
    with staged(workbooks.select(*WORKBOOK_KEY).distinct()) as ids:
        if count := ids.count():
            decoded = decode_downloads(
                workbooks.dropDuplicates([*WORKBOOK_KEY, "file_name"]), all_cell_kinds
            )
            _ingest_decoded(decoded, lake, base, "reload", repair, ids)
            withdrawn_workbooks(lake).delete(ids)
    return count


def reload_files(
    folder: str, file_names: Collection[str], lake: Lake, repair: bool = True
) -> int:
    """Run `reload_workbooks` on the given paths under a folder, accepting all cell types. All paths must exist."""
    manifest = list_workbook_files(lake.spark, folder)
    requested_files = manifest.filter(manifest["file_name"].isin(list(file_names)))
    if missing := set(file_names) - {
        name for (name,) in requested_files.select("file_name").collect()
    }:
        raise FileNotFoundError(f"{folder} does not hold {', '.join(sorted(missing))}")
    files_to_reload = join_lookup(
        manifest, requested_files.select(*WORKBOOK_KEY), WORKBOOK_KEY, "left_semi"
    )
    return reload_workbooks(
        load_file_contents(files_to_reload, folder), lake, repair, all_cell_kinds=True
    )


def withdraw_workbooks(workbooks: DataFrame, lake: Lake) -> None:
    """Delete all rows with the given `workbook_id`s from bronze, silver and gold. Rerun it if interrupted.

    Only partitions with matching rows are rewritten. The ids are added to `withdrawn_workbooks` first, so that
    neither a stream nor a later refresh re-ingests them.
    """
    with staged(
        workbooks.selectExpr("CAST(workbook_id AS BIGINT) AS workbook_id")
        .dropna()
        .distinct()
    ) as ids:
        withdrawn_workbooks(lake).add_unseen(ids, WORKBOOK_KEY)
        run_concurrently(
            lake.spark,
            *(partial(table.as_stored().delete, ids) for table in lake.layers()),
        )


def reinstate_workbooks(lake: Lake) -> None:
    """Truncate `withdrawn_workbooks`, so that the next refresh loads every workbook in its source."""
    if (withdrawn := withdrawn_workbooks(lake)).sizes():
        withdrawn.replace(withdrawn.read(partitions=()))


def _ingest_decoded(
    decoded: DataFrame,
    lake: Lake,
    base: int,
    loaded_by: str,
    repair: bool,
    replacing: DataFrame | None = None,
) -> None:
    """Ingest workbooks selected against registry version `base`. Ids in `replacing` may already be registered."""
    registry = handled_workbooks(lake)
    commit_marker = uuid.uuid4().hex
    registry.require_unchanged(base)
    registry_version = get_registry_version(lake)
    targets = list(
        _iter_load_targets(lake, registry_version and registry_version.run_id)
    )
    versions = {table: table.version() for _, table, _ in targets}
    registry_marker = (
        registry_version.facts.get("mark") if registry_version else INCOMPLETE
    )
    out_of_sync_tables = [
        table
        for table, version in versions.items()
        if version and version.facts.get("mark") != registry_marker
    ]

    def load_target(dataset: Dataset, table: Table, append: Callable) -> None:
        rows = build_bronze_rows(decoded, dataset, repair)
        if table in out_of_sync_tables:
            existing_ids = _stored_ids(table)
            rows = join_lookup(
                rows,
                existing_ids if replacing is None else existing_ids.subtract(replacing),
                WORKBOOK_KEY,
                "left_anti",
            )
        append(
            dataset, rows, replacing=replacing, base=versions[table], mark=commit_marker
        )

    def update_unreadable() -> None:
        unreadable = lake.table("rejected", UNREADABLE_TABLE)
        if replacing is not None:
            unreadable.delete(replacing)
        unreadable.add_unseen(unreadable_workbooks(decoded), WORKBOOK_KEY)

    run_concurrently(
        lake.spark,
        update_unreadable,
        *(partial(load_target, *target) for target in targets),
    )
    entries = registry.with_bucket(
        _build_registry_entries(get_workbook_statuses(decoded), loaded_by)
    )
    entries = entries.to(registry_version.schema) if registry_version else entries
    all_entries = entries.unionByName(registry.read()) if registry_version else entries
    is_complete = (
        not out_of_sync_tables
        or union_all(map(_stored_ids, out_of_sync_tables))
        .join(all_entries, list(WORKBOOK_KEY), "left_anti")
        .isEmpty()
    )
    write_registry = (
        partial(registry.append, replacing=replacing, base=registry_version)
        if registry_version
        else registry.replace
    )
    write_registry(
        registry.clustered(entries),
        origins=_get_gold_origins(lake),
        mark=commit_marker if is_complete else INCOMPLETE,
    )


def _iter_load_targets(
    lake: Lake, refresh_id: str | None
) -> Iterator[tuple[Dataset, Table, Callable]]:
    """Yield `(dataset, table, append)` for each table that receives new workbooks; `append` takes bronze rows."""

    def with_silver_transform(append: Callable) -> Callable:
        return lambda dataset, rows, **options: append(
            dataset, to_silver(rows), **options
        )

    for dataset in DATASETS:
        yield dataset, lake.gold(dataset), with_silver_transform(lake.add_gold)
        upstream_targets = (
            (lake.silver(dataset), with_silver_transform(lake.add_silver)),
            (lake.bronze(dataset), lake.add_bronze),
        )
        yield from (
            (dataset, table, append)
            for table, append in upstream_targets
            if refresh_id and table.loaded_by(refresh_id)
        )


def _stored_ids(table: Table) -> DataFrame:
    return table.read().select(*WORKBOOK_KEY).dropna().distinct()


def _build_registry_entries(statuses: DataFrame, loaded_by: str) -> DataFrame:
    return statuses.selectExpr(
        "*", "error IS NULL AS readable", f"{quote(loaded_by)} AS loaded_by"
    ).drop("error")


def _is_registry_valid(lake: Lake) -> bool:
    return handled_workbooks(lake).facts().get("origins") == _get_gold_origins(lake)


def _get_gold_origins(lake: Lake) -> list[int | None]:
    return [
        version and version.origin
        for version in (lake.gold(dataset).version() for dataset in DATASETS)
    ]
