"""Filter pages by URL using host and path allowlists and blocklists of any size."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysheets.functions.text import quote
from tidysheets.llm.canonical_urls import (
    clean_url,
    extract_host,
    canonicalize_host,
    canonicalize_path,
    percent_decode,
)
from tidysheets.llm.digest_index import MAX_ARRAY_BYTES, DigestIndex
from tidysheets.operators.combining import aggregate

ALLOW, BLOCK = VERDICTS = "allow", "block"
RULE_COLUMNS = ("verdict", "host", "path")
ADDED_COLUMNS = ("host", "path", "rule", "verdict")

# Captures the host after the first "://" and the path after the host. A query or fragment terminates both.
URL_PARTS_PATTERN = "'://([^/?#]*)([^?#]*)'"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small collection of (verdict, host, path) tuples."""
    records = [dict(zip(RULE_COLUMNS, rule, strict=True)) for rule in rules]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            records, pa.schema(dict.fromkeys(RULE_COLUMNS, pa.string()))
        )
    )


def read_rule_lists(spark: SparkSession, path: str, verdict: str = BLOCK) -> DataFrame:
    """Read rules from text files with one `host` or `host/path` per line, skipping blank lines and `#` comments."""
    lines = spark.read.text(path).select(
        F.regexp_extract("value", r"^\s*([^\s#]*)", 1).alias("line")
    )
    return lines.filter("line != ''").selectExpr(
        f"{quote(verdict)} AS verdict",
        "substring_index(line, '/', 1) AS host",
        "regexp_extract(line, '/.*', 0) AS path",
    )


class UrlFilter:
    """URL filter that indexes `rules` (columns `verdict`, `host` and `path`) as a sorted array of digests.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. A null or empty rule path
    matches any path. The longest matching rule takes precedence, with ties broken by the longer host. Duplicate rules
    are accepted, and a rule listed with both verdicts blocks. Malformed rules raise `ValueError`.

    With `canonical`, URLs are canonicalized before matching, so userinfo, ports, trailing dots, percent-encoding and
    `..` segments cannot bypass a block rule or falsely match an allow rule. Rules must not include a port in this mode.

    Each URL needs only a few index lookups regardless of the rule count: one per host suffix, plus one per distinct
    path length for each suffix that has rules. Pages are not shuffled as long as the rules fit in `max_array_bytes`.
    """

    def __init__(
        self,
        rules: DataFrame,
        default: str = ALLOW,
        max_array_bytes: int = MAX_ARRAY_BYTES,
        digest_bits: int = 64,
        canonical: bool = False,
    ):
        if default not in VERDICTS:
            raise ValueError(f"default must be {ALLOW} or {BLOCK}")
        rules = rules.selectExpr(
            "verdict",
            f"{_ascii_lower(_to_valid_utf8('host'))} AS host",
            f"{_to_valid_utf8('path')} AS path",
        )
        is_valid = f"verdict IN {VERDICTS} AND host RLIKE '^[^/?#]+$' AND (path = '' OR path LIKE '/%')"
        host, path = (
            (canonicalize_host("host"), percent_decode("path"))
            if canonical
            else ("host", "path")
        )
        if canonical:
            is_valid += f" AND host = {extract_host('host')} AND {host} != ''"
        malformed_rule, max_labels = rules.selectExpr(
            f"min(struct(*)) FILTER (WHERE ({is_valid}) IS NOT TRUE)",
            f"max(size(split({host}, '[.]')))",
        ).first()
        if malformed_rule:
            raise ValueError(
                f"A rule needs a verdict, a host, and no path or one that starts with /: {malformed_rule}"
            )
        keys = rules.selectExpr(
            "verdict", f"{host} AS host", f"{path} AS path"
        ).selectExpr(
            "stack(2, host, NULL, length(path), concat(host, path), verdict, NULL) AS (key, verdict, path_length)"
        )
        entries = aggregate(
            keys,
            ["key"],
            "max(verdict) AS verdict",
            "collect_set(path_length) AS path_lengths",
        )
        self.default = default
        self.canonical = canonical
        self._most_labels = max_labels or 1
        self._index = DigestIndex(entries, max_array_bytes, digest_bits)

    def judge(self, pages: DataFrame) -> DataFrame:
        """Add the `host` and `path` of each row's `url`, the best matching `rule` (or null), and the `verdict`.

        The host is the text between the first `://` and the next `/`, `?` or `#`, including any port, with ASCII
        letters lowercased. The path extends to the next `?` or `#` and preserves case. Both are empty if the URL is
        null or has no `://`, in which case the default verdict applies. URLs are never truncated, and duplicate rows
        are preserved. A `canonical` filter returns the canonical host and path, where an empty path becomes `/`.
        """
        return self._judged(pages.drop(*ADDED_COLUMNS)).select("page.*", *ADDED_COLUMNS)

    def keep_allowed(self, pages: DataFrame) -> DataFrame:
        """Return the pages that `judge` allows, preserving the input schema."""
        return self._judged(pages).filter(F.col("verdict") == ALLOW).select("page.*")

    def _judged(self, pages: DataFrame) -> DataFrame:
        url = (
            clean_url(_to_valid_utf8("url"))
            if self.canonical
            else _to_valid_utf8("url")
        )
        host, path = (
            f"regexp_extract({url}, {URL_PARTS_PATTERN}, {group})" for group in (1, 2)
        )
        host, path = (
            (canonicalize_host(host), canonicalize_path(path))
            if self.canonical
            else (_ascii_lower(host), path)
        )
        parsed = pages.selectExpr(
            "struct(*) AS page", f"{host} AS host", f"{path} AS path"
        )

        suffixes = f"transform(sequence(1, {self._most_labels:d}), labels -> substring_index(host, '.', -labels))"
        host_matches = self._index.with_matches(
            parsed.selectExpr("*", f"array_distinct({suffixes}) AS keys")
        )

        path_lengths = "filter(site.path_lengths, n -> n <= length(path))"
        prefixes = f"transform(matches, site -> transform({path_lengths}, n -> concat(site.key, left(path, n))))"
        rule_matches = self._index.with_matches(
            host_matches.selectExpr(*parsed.columns, f"flatten({prefixes}) AS keys")
        )

        precedence = "length(fit.key) AS size, length(substring_index(fit.key, '/', 1)) AS host_size"
        best_match = f"array_max(transform(matches, fit -> struct({precedence}, fit.key AS rule, fit.verdict AS verdict)))"
        return rule_matches.selectExpr(
            *parsed.columns, f"{best_match} AS best"
        ).selectExpr(
            *parsed.columns,
            "best.rule",
            f"coalesce(best.verdict, {quote(self.default)}) AS verdict",
        )


def _to_valid_utf8(column: str) -> str:
    return f"make_valid_utf8(coalesce(CAST({column} AS STRING), ''))"


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
