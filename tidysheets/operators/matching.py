"""Match spelling variants of state and product names.

Names are normalized before comparison, so case, accents and extra whitespace are ignored. Normalization runs in
Python, so aggregate to one row per spelling first.
"""

from pyspark.sql import DataFrame

from tidysheets.functions.labels import fold
from tidysheets.operators.combining import aggregate, join_lookup


def match_states(df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Add `state`: the official `estado`, `sigla` and `regiao` whose name or code matches `uf`, or null if none does.

    If several states match, the first by name is used.
    """
    names_df = states_df.selectExpr(
        "*", "explode(array(estado, sigla)) AS _name"
    ).withColumn("_name", fold("_name"))
    lookup_df = aggregate(
        names_df, ["_name"], "min(struct(estado, sigla, regiao)) AS state"
    )
    return join_lookup(
        df.withColumn("_name", fold("uf")), lookup_df, ["_name"], "left"
    ).drop("_name")


def match_fuels(df: DataFrame, fuels_df: DataFrame, max_distance: int) -> DataFrame:
    """Add `fuel`: the closest official `product` in the row's dataset and its Levenshtein `distance`.

    `fuel` is null if no product is within `max_distance`, and ties are broken by name. Name length serves as a
    blocking key, so a product is only compared with official names of similar length.
    """
    length_range = (
        f"sequence(length(name) - {max_distance:d}, length(name) + {max_distance:d})"
    )
    lengths_df = fuels_df.withColumn("name", fold("product")).selectExpr(
        "*", f"explode({length_range}) AS _length"
    )
    candidates_df = aggregate(
        lengths_df,
        ["dataset", "_length"],
        "collect_list(struct(name, product)) AS _fuels",
    )
    normalized_df = df.withColumn("_name", fold("product")).selectExpr(
        "*", "length(_name) AS _length"
    )
    distances = "transform(_fuels, f -> struct(levenshtein(_name, f.name) AS distance, f.product))"
    return join_lookup(
        normalized_df, candidates_df, ["dataset", "_length"], "left"
    ).selectExpr(
        *df.columns,
        f"array_min(filter({distances}, f -> f.distance <= {max_distance:d})) AS fuel",
    )


def _filter_match_candidates(names_df: DataFrame) -> DataFrame:
    """Return the names that share their first or last half with another name of similar length.

    A single edit cannot affect both halves, so no match is lost. This prunes nearly all long free-text values,
    for which generating every wildcard pattern would be expensive.
    """
    prefix_hash, suffix_hash = (
        f"xxhash64(shorter, '{side}', {side}(name, shorter DIV 2))"
        for side in ("left", "right")
    )
    lengths_df = names_df.selectExpr(
        "name", "explode(array(length(name) - 1, length(name))) AS shorter"
    )
    halves_df = lengths_df.selectExpr(
        "name", f"explode(array({prefix_hash}, {suffix_hash})) AS half"
    )
    shared_df = aggregate(halves_df, ["half"], "count(*) AS sharing").filter(
        "sharing > 1"
    )
    return (
        join_lookup(halves_df, shared_df, ["half"], "left_semi")
        .select("name")
        .distinct()
    )


def find_one_edit_edges(names_df: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) that connect all `name` values within edit distance 1 of each other.

    Two names are within one edit if and only if they share a pattern with a single wildcard that matches zero or
    one character. Each name is linked to the minimum name of each of its patterns, which avoids generating all
    pairs, and a pattern has at most one name per character of the alphabet. Patterns are shuffled as hashes; only
    those shared by multiple names are expanded to strings and compared in full.
    """
    candidates_df = _filter_match_candidates(names_df).selectExpr(
        "name", "xxhash64(name) AS name_hash"
    )
    # The cost is quadratic in name length, so repartition even a small input across all cores.
    repartitioned_df = candidates_df.repartition(
        names_df.sparkSession.sparkContext.defaultParallelism, "name_hash"
    )
    splits_df = repartitioned_df.selectExpr(
        "*", "explode(sequence(0, 2 * length(name))) AS cut"
    )
    prefix = "substring(name, 1, cut DIV 2)"
    suffix = "substring(name, (cut + 1) DIV 2 + 1)"
    hashed_df = splits_df.selectExpr(
        "name_hash", "cut", f"xxhash64({prefix}, cut DIV 2, {suffix}) AS pattern_hash"
    )
    shared_df = hashed_df.selectExpr(
        "*", "count(*) OVER (PARTITION BY pattern_hash) AS sharing"
    ).filter("sharing > 1")
    patterns_df = shared_df.join(candidates_df, "name_hash")
    return patterns_df.selectExpr(
        "name AS a", f"min(name) OVER (PARTITION BY {prefix}, {suffix}) AS b"
    )
