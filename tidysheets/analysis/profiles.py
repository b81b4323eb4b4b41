"""Clustering and similarity search on seasonal profiles (each calendar month's share of a complete year)."""

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.measures import sum_nulls_as_zero
from tidysheets.functions.text import array_of
from tidysheets.jobs import job
from tidysheets.model import MONTHS, OIL, SERIES_KEY
from tidysheets.operators.clustering import assign_clusters
from tidysheets.operators.combining import aggregate, join_lookup
from tidysheets.operators.layers import to_silver
from tidysheets.operators.neighbours import nearest_neighbours
from tidysheets.operators.series import aggregate_yearly_values
from tidysheets.session import materialize
from tidysheets.sources.inputs import read_bronze


def compute_seasonal_profiles(silver_df: DataFrame, agg_func: str) -> DataFrame:
    """Compute each series' `profile`: the `avg` or `median` share of each month over its complete `years`.

    A year is complete if all twelve months have a positive value.
    """
    complete_years_df = aggregate_yearly_values(silver_df, SERIES_KEY).filter(
        " AND ".join(f"{month} > 0" for month in MONTHS)
    )
    return aggregate(
        complete_years_df.selectExpr("*", f"{sum_nulls_as_zero(MONTHS)} AS total"),
        SERIES_KEY,
        "CAST(count(*) AS INT) AS years",
        f"{array_of(f'{agg_func}({month} / total)' for month in MONTHS)} AS profile",
    )


@job
def cluster_seasonal_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 4,
    min_years: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Cluster the oil series by seasonal profile, such as harvest, summer, winter or flat demand.

    The profile is a median over at least `min_years` complete years, which makes it robust to one outlier year.
    `distance` is the distance from a series' profile to its cluster centroid.
    """
    profiles_df = compute_seasonal_profiles(
        to_silver(read_bronze(spark, data_dir, OIL)), "median"
    )
    return assign_clusters(
        materialize(profiles_df.filter(f"years >= {min_years:d}")),
        "profile",
        clusters,
        seed,
    )


@job
def similar_series_search(
    spark: SparkSession, data_dir: str, *, peers: int = 5
) -> DataFrame:
    """Find the `peers` nearest neighbours by mean seasonal profile for each oil series with a complete year.

    Matches can come from any source, product or state. The search is approximate, so a peer may be slightly farther
    than the true nearest neighbour, but every `distance` is the exact Euclidean distance.
    """
    profiles_df = compute_seasonal_profiles(
        to_silver(read_bronze(spark, data_dir, OIL)), "avg"
    )
    series_df = materialize(
        profiles_df.selectExpr(
            "monotonically_increasing_id() AS id", *SERIES_KEY, "profile AS vector"
        )
    )
    peer_keys_df = series_df.selectExpr(
        "id AS peer", *(f"{name} AS peer_{name}" for name in SERIES_KEY)
    )
    pairs_df = join_lookup(
        nearest_neighbours(series_df, peers).join(series_df.drop("vector"), "id"),
        peer_keys_df,
        ["peer"],
    )
    return pairs_df.select(
        *SERIES_KEY, "position", *peer_keys_df.columns[1:], "distance"
    )
