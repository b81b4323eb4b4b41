"""Validation rules, quarantine and column profiling for the bronze tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.labels import UNIT_SUFFIX
from tidysheets.functions.measures import any_negative, is_balanced
from tidysheets.functions.text import array_of, comma_join, quote
from tidysheets.jobs import job
from tidysheets.model import (
    DATASETS,
    RECORD_KEY,
    MEASURES,
    NUMBER_COLUMNS,
    SHEET_COLUMNS,
    Dataset,
)
from tidysheets.operators.combining import aggregate, join_lookup
from tidysheets.operators.layers import HAS_COMPLETE_KEY, with_key
from tidysheets.plans.loads import load_silver
from tidysheets.session import for_each_dataset, stage
from tidysheets.sources.inputs import read_combined_bronze, read_bronze
from tidysheets.sources.lake import Lake, union_datasets


@dataclass(frozen=True)
class Rule:
    """A validation rule on keyed bronze rows: SQL predicates for when it applies (`checks`) and when it `fails`."""

    name: str
    checks: str
    fails: str


# Key uniqueness is the only rule that cannot be evaluated on a single row.
KEYS_UNIQUE = Rule("keys_unique", HAS_COMPLETE_KEY, "repeated")


def standard_rules(first_year: int = 2000, last_year: int = 2025) -> tuple[Rule, ...]:
    """Return the six standard validation rules for incoming data."""
    return (
        Rule("keys_present", "true", f"NOT {HAS_COMPLETE_KEY}"),
        KEYS_UNIQUE,
        Rule(
            "unit_suffix",
            "combustivel IS NOT NULL",
            f"NOT endswith(combustivel, {quote(UNIT_SUFFIX)})",
        ),
        Rule(
            "year_range",
            "ano IS NOT NULL",
            f"ano < {first_year:d} OR ano > {last_year:d} OR ano != rint(ano)",
        ),
        Rule("volumes_not_negative", "true", any_negative(MEASURES)),
        Rule("total_balanced", "true", f"NOT {is_balanced()}"),
    )


def validate(bronze: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Count `checked` and `failed` rows per `rule` in one pass. A key's rows after the first fail as duplicates."""

    def failure_count_expr(rule: Rule) -> str:
        if rule == KEYS_UNIQUE:
            return f"count_if({rule.checks}) - count(DISTINCT {comma_join(RECORD_KEY)})"
        return f"count_if(({rule.checks}) AND ({rule.fails}))"

    count_exprs = (
        f"named_struct('rule', {quote(rule.name)}, 'checked', count_if({rule.checks}), 'failed', {failure_count_expr(rule)})"
        for rule in rules
    )
    return (
        with_key(bronze)
        .selectExpr(f"{array_of(count_exprs)} AS counts")
        .selectExpr("inline(counts)")
    )


@job
def validate_source(
    spark: SparkSession, data_dir: str, *, first_year: int = 2000, last_year: int = 2025
) -> DataFrame:
    """Count the checked and failed rows of both bronze tables for each of the six standard rules.

    Keys must be non-null and unique, labels must end with the unit suffix, years must be integers within range,
    measures must be non-negative, and totals must match the sum of their months. A row can fail several rules.
    """
    rules = standard_rules(first_year, last_year)
    return union_datasets(
        lambda dataset: validate(read_bronze(spark, data_dir, dataset), rules)
    )


def find_duplicate_keys(bronze: DataFrame) -> DataFrame:
    """Return the keys that have more than one row."""
    counts = aggregate(
        with_key(bronze).filter(HAS_COMPLETE_KEY),
        RECORD_KEY,
        "count(*) > 1 AS repeated",
    )
    return counts.filter("repeated")


def with_reasons(
    bronze: DataFrame, duplicate_keys: DataFrame, rules: tuple[Rule, ...]
) -> DataFrame:
    """Add `reasons`, the names of the rules that the row fails. All rows with a duplicate key fail `keys_unique`."""
    failed_rules = array_of(
        f"if(({rule.checks}) AND ({rule.fails}), {quote(rule.name)}, NULL)"
        for rule in rules
    )
    flagged = join_lookup(with_key(bronze), duplicate_keys, RECORD_KEY, "left")
    return flagged.selectExpr(
        *bronze.columns, f"array_compact({failed_rules}) AS reasons"
    )


@job
def quarantine_bad_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    first_year: int = 2000,
    last_year: int = 2025,
) -> DataFrame:
    """Load valid bronze rows to silver, and quarantine the invalid ones with the rules they fail.

    Every row is routed to exactly one of the two. Returns the stored quarantine rows.
    """
    lake = Lake(spark, out)
    rules = standard_rules(first_year, last_year)

    def load_dataset(dataset: Dataset) -> None:
        bronze = read_bronze(spark, data_dir, dataset)
        rows = with_reasons(bronze, stage(find_duplicate_keys(bronze)), rules)
        load_silver(rows.filter("size(reasons) = 0").drop("reasons"), lake, dataset)
        lake.table("quarantine", dataset.name).replace(rows.filter("size(reasons) > 0"))

    for_each_dataset(spark, load_dataset)
    quarantine = union_datasets(
        lambda dataset: lake.table("quarantine", dataset.name).read()
    )
    return quarantine.selectExpr("dataset", "source_id", *SHEET_COLUMNS, "reasons")


@job
def source_scorecard(
    spark: SparkSession, data_dir: str, *, first_year: int = 2000, last_year: int = 2025
) -> DataFrame:
    """Report failure counts per rule and the share of valid rows for each dataset and source, to prioritize follow-up.

    Counts match the quarantine, so every row with a duplicate key fails `keys_unique`.
    """
    rules = standard_rules(first_year, last_year)
    fail_conditions = {
        rule.name: f"({rule.checks}) AND ({rule.fails})"
        for rule in rules
        if rule != KEYS_UNIQUE
    }
    flagged = with_key(read_combined_bronze(spark, data_dir)).selectExpr(
        "dataset",
        *RECORD_KEY,
        *(
            f"if({condition}, 1, 0) AS {name}"
            for name, condition in fail_conditions.items()
        ),
    )
    key_stats = aggregate(
        flagged,
        ["dataset", *RECORD_KEY],
        "count(*) AS row_count",
        f"count_if({' + '.join(fail_conditions)} = 0) AS sound_rows",
        *(f"sum({name}) AS {name}" for name in fail_conditions),
    ).selectExpr(
        "*",
        f"if({HAS_COMPLETE_KEY} AND row_count > 1, row_count, 0) AS {KEYS_UNIQUE.name}",
    )
    return aggregate(
        key_stats,
        ["dataset", "source_id"],
        "sum(row_count) AS row_count",
        *(f"sum({rule.name}) AS {rule.name}" for rule in rules),
        f"sum(if({KEYS_UNIQUE.name} = 0, sound_rows, 0)) / sum(row_count) AS valid_share",
    )


@job
def profile_bronze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the year and each measure per dataset: null, zero, negative and exact distinct counts, range and mean.

    Values are pre-aggregated before the shuffle, so the many nulls and zeros each collapse to one row per task.
    """
    cells = read_combined_bronze(spark, data_dir).selectExpr(
        "dataset", f"posexplode({array_of(NUMBER_COLUMNS)}) AS (place, value)"
    )
    value_counts = aggregate(cells, ["dataset", "place", "value"], "count(*) AS times")

    # Add a zero-count placeholder row for each column, so that an empty table still produces a profile.
    dataset_names = array_of(quote(dataset.name) for dataset in DATASETS)
    placeholders = spark.range(0, len(NUMBER_COLUMNS), numPartitions=1).selectExpr(
        f"explode({dataset_names}) AS dataset",
        "CAST(id AS INT) AS place",
        "CAST(NULL AS DOUBLE) AS value",
        "0L AS times",
    )
    profile = aggregate(
        value_counts.unionByName(placeholders),
        ["dataset", "place"],
        "sum(times) AS row_count",
        "sum(if(value IS NULL, times, 0)) AS nulls",
        "sum(if(value = 0, times, 0)) AS zeros",
        "sum(if(value < 0, times, 0)) AS negatives",
        "count(value) AS distinct_values",
        "min(value) AS min_value",
        "max(value) AS max_value",
        "try_divide(sum(value * times), sum(if(value IS NULL, 0, times))) AS mean_value",
    )
    column_name_expr = f"{array_of(map(quote, NUMBER_COLUMNS))}[place] AS column_name"
    return profile.selectExpr("dataset", column_name_expr, *profile.columns[2:])
