"""Detection of state and product spelling variants that split volumes across keys."""

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.labels import fold
from tidysheets.functions.measures import sum_non_null
from tidysheets.jobs import job
from tidysheets.model import MONTHS, OIL
from tidysheets.operators.combining import aggregate, join_lookup
from tidysheets.operators.components import connected_components
from tidysheets.operators.layers import to_silver
from tidysheets.operators.matching import match_fuels, match_states, find_one_edit_edges
from tidysheets.session import materialize
from tidysheets.sources.inputs import read_combined_bronze, read_bronze, read_input


@job
def conform_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling of a state to the official list, by name or by two-letter code.

    `wrong_region` counts the rows whose region is missing or does not match the state's. It and the official columns
    are null for unmatched spellings.
    """
    spellings = aggregate(
        to_silver(read_combined_bronze(spark, data_dir)),
        ["dataset", "uf", "regiao"],
        "count(*) AS row_count",
        f"sum({sum_non_null(MONTHS)}) AS volume",
    )
    matched = match_states(spellings, read_input(spark, data_dir, "states"))
    return aggregate(
        matched.withColumn("right_region", fold("regiao") == fold("state.regiao")),
        ["dataset", "uf"],
        "min(state).estado AS official_uf",
        "min(state).sigla AS sigla",
        "min(state).regiao AS official_regiao",
        "sum(row_count) AS row_count",
        "sum(CASE WHEN state IS NULL THEN NULL WHEN right_region THEN 0 ELSE row_count END) AS wrong_region",
        "sum(volume) AS volume",
    )


@job
def match_fuel_labels(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each product to the closest official fuel in its dataset, so that typos do not split its volume.

    `distance` is the Levenshtein distance, ignoring case, accents and extra spaces. Products beyond `max_distance`,
    such as private-label brands, are left unmatched.
    """
    products = aggregate(
        to_silver(read_combined_bronze(spark, data_dir)).filter("product IS NOT NULL"),
        ["dataset", "product"],
        "count(*) AS row_count",
        "count(DISTINCT source_id) AS source_count",
    )
    return match_fuels(
        products, read_input(spark, data_dir, "fuels"), max_distance
    ).selectExpr(
        "dataset",
        "product",
        "fuel.product AS official_product",
        "fuel.distance",
        "row_count",
        "source_count",
    )


def group_variants(products: DataFrame) -> DataFrame:
    """Add `group_name`, `group_size` and `group_rows` to distinct values of `product` with their `row_count`."""
    normalized = materialize(products.withColumn("name", fold("product")))
    components = connected_components(
        find_one_edit_edges(normalized.select("name").distinct())
    ).withColumnRenamed("node", "name")
    members = join_lookup(normalized, components, ["name"], "left").selectExpr(
        "product", "row_count", "coalesce(root, name) AS root"
    )
    groups = aggregate(
        members,
        ["root"],
        "min(struct(-row_count, product)).product AS group_name",
        "count(*) AS group_size",
        "sum(row_count) AS group_rows",
    )
    return join_lookup(members, groups, ["root"]).drop("root")


@job
def label_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster oil product spellings without a reference list, transitively linking labels at edit distance 1.

    Each group is named after its most frequent spelling. Labels are compared in full, regardless of length.
    """
    rows = to_silver(read_bronze(spark, data_dir, OIL)).filter("product IS NOT NULL")
    return group_variants(aggregate(rows, ["product"], "count(*) AS row_count"))
