"""Tests for URL filtering. All URLs and rules are synthetic."""

import random
import re
from urllib.parse import quote

import pyarrow as pa
import pytest

from tests.compare import assert_matches_reference_sql, assert_same_rows, to_tuples
from tests.llm.corpus import ascii_lower
from tidysheets.llm.digest_index import DigestArray
from tidysheets.llm.queries import URL_RULES, url_verdicts
from tidysheets.llm.urls import (
    ADDED_COLUMNS,
    ALLOW,
    BLOCK,
    UrlFilter,
    read_rule_lists,
    create_rule_table,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://NET",
    "http://NET/",
    "http://planet/",
    "http://a.Example.NET/en/x?y=/de/#z",
    "http://a.example.net/EN/",
    "http://example.net?x=/en/",
    "http://example.net#/en/",
    "http://example.net:80/",
    "http://example.net./",
    "http://Écolé.ORG/fr/🛢\n/x",
    "x?to=https://example.com/de/://b",
    "http://" + "a." * 50_000 + "example.com/de/" + "x" * 200_000,
]


def pages(spark, urls):
    table = pa.table(
        {
            "page_id": pa.array(range(len(urls)), pa.int64()),
            "url": pa.array(urls, pa.string()),
        }
    )
    return spark.createDataFrame(table)


def reference_match_rules(urls, rules, default=ALLOW) -> list[tuple]:
    rows = []
    for page_id, url in enumerate(urls):
        host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = ascii_lower(host), slash + rest
        matches = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                verdict,
                ascii_lower(rule_host) + path_prefix,
            )
            for verdict, rule_host, path_prefix in rules
            if f".{host}".endswith(f".{ascii_lower(rule_host)}")
            and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matches, default=(default, None))
        rows.append((page_id, url, host, path, rule, verdict))
    return rows


@pytest.mark.parametrize("max_array_bytes", [2**20, 2000], ids=["mapped", "sharded"])
@pytest.mark.parametrize("digest_bits", [64, 2])
def test_verdicts_match_brute_force_even_with_digest_collisions(
    spark, max_array_bytes, digest_bits
):
    rng = random.Random(1)

    def random_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "b", "AB", "é"], k=rng.randint(1, max_labels))
        )

    def random_path(max_chars: int) -> str:
        return rng.choice(
            ["", "/" + "".join(rng.choices("xX/🛢", k=rng.randint(0, max_chars)))]
        )

    rules = [
        *URL_RULES,
        *(
            (
                rng.choice([ALLOW, BLOCK]),
                f"{random_host(2)}.{random_host(1)}",
                random_path(3),
            )
            for _ in range(120)
        ),
    ]
    urls = [
        *EDGE_CASE_URLS,
        *(f"https://{random_host(4)}{random_path(6)}" for _ in range(600)),
        *["http://a.b/x"] * 300,
    ]
    verdicts_df = UrlFilter(
        create_rule_table(spark, rules), BLOCK, max_array_bytes, digest_bits
    ).judge(pages(spark, urls))
    expected = reference_match_rules(urls, rules, BLOCK)
    assert len({row[4] for row in expected}) > 40
    assert_same_rows(verdicts_df, expected)


@pytest.mark.parametrize("max_array_bytes", [2**20, 300], ids=["mapped", "sharded"])
def test_canonical_filter_gives_equivalent_urls_the_same_verdict(
    spark, max_array_bytes
):
    rng = random.Random(2)

    def randomly_percent_encode(text: str) -> str:
        return "".join(
            rng.choice([char, quote(char), "%" + char.encode().hex("%")])
            for char in text
        )

    def make_obfuscated_url(host: str, segments: list[str]) -> str:
        userinfo = rng.choice(["", "example.org@", "a:b@c@"])
        host_suffix = rng.choice(["", ".", ":8080", ".:"])
        separators = ["/", "\\", "/./", "/en/../", "/a/b/%2e%2E/../", "/\t"]
        path = "".join(
            rng.choice(separators) + randomly_percent_encode(segment)
            for segment in segments
        )
        return f" https://{userinfo}{randomly_percent_encode(rng.choice([host, host.upper()]))}{host_suffix}{rng.choice(['', '/..'])}{path} "

    hosts = ["example.net", "a.example.com", "école.org", "planet"]
    segment_names = ["en", "de", "fr", "é", "a+b", "...", ""]
    url_parts = [
        (rng.choice(hosts), rng.choices(segment_names, k=rng.randint(1, 3)))
        for _ in range(500)
    ]
    url_filter = UrlFilter(
        create_rule_table(spark, [*URL_RULES, (BLOCK, "ÉCOLE.org.", "/%c3%a9")]),
        ALLOW,
        max_array_bytes,
        canonical=True,
    )
    canonical_urls = [
        f"https://{host}/{'/'.join(segments)}" for host, segments in url_parts
    ]
    expected = reference_match_rules(
        canonical_urls, [*URL_RULES, (BLOCK, "école.org", "/é")]
    )
    assert len({row[4] for row in expected}) == 6
    verdicts_df = url_filter.judge(
        pages(spark, [make_obfuscated_url(*parts) for parts in url_parts])
    )
    assert_same_rows(verdicts_df.drop("url"), [(row[0], *row[2:]) for row in expected])


def test_canonicalizes_edge_case_urls(spark):
    canonical_forms = {
        None: ("", "/"),
        "http://NET": ("net", "/"),
        "http://[::1]:80/a/b/..": ("[::1]", "/a/"),
        "http://a.net\\@example.org/": ("a.net", "/@example.org/"),
        "http://a/%2f..%2F%252e%/%zz%ff": ("a", "/%2F..%2F%252e%/%zz\ufffd"),
        "http://a" + "/b" * 50_000 + "/.." * 49_999: ("a", "/b/"),
    }
    verdicts_df = UrlFilter(create_rule_table(spark, URL_RULES), canonical=True).judge(
        pages(spark, [*canonical_forms, *EDGE_CASE_URLS])
    )
    assert (
        canonical_forms.items()
        <= {
            row[0]: row[1:]
            for row in to_tuples(verdicts_df.select("url", "host", "path"))
        }.items()
    )
    for host in ("example.net:8080", "."):
        with pytest.raises(ValueError, match="A rule needs"):
            UrlFilter(create_rule_table(spark, [(BLOCK, host, "/")]), canonical=True)


def test_ties_prefer_longer_host_then_block(spark):
    rules = [
        (ALLOW, "a.org", "/"),
        (BLOCK, "org", "/xy"),
        (ALLOW, "b.org", None),
        (BLOCK, "B.org", ""),
    ]
    verdicts_df = UrlFilter(create_rule_table(spark, rules)).judge(
        pages(spark, ["http://a.org/xy", "http://b.org"])
    )
    assert_same_rows(
        verdicts_df.select("page_id", "rule", "verdict"),
        [(0, "a.org/", ALLOW), (1, "b.org", BLOCK)],
    )


def test_preserves_extra_columns_and_duplicate_rows_without_shuffle(spark):
    conflicting_columns = ["page", "keys", "matches", "best", "verdict", "a.b c"]
    pages_df = pages(spark, ["http://a.net/", "http://a.org/"]).selectExpr(
        "*", *(f"7 AS `{name}`" for name in conflicting_columns)
    )
    url_filter = UrlFilter(create_rule_table(spark, URL_RULES))
    verdicts_df = url_filter.judge(pages_df.union(pages_df))
    allowed_df = url_filter.keep_allowed(pages_df.union(pages_df))
    assert verdicts_df.columns == [*pages_df.drop("verdict").columns, *ADDED_COLUMNS]
    assert_same_rows(
        verdicts_df.select("page_id", "page", "verdict"),
        [(0, 7, BLOCK), (1, 7, ALLOW)] * 2,
    )
    assert (allowed_df.columns, to_tuples(allowed_df)) == (
        pages_df.columns,
        [(1, "http://a.org/", *[7] * len(conflicting_columns))] * 2,
    )
    assert "Exchange" not in verdicts_df._jdf.queryExecution().executedPlan().toString()


def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(spark):
    url_filter = UrlFilter(create_rule_table(spark, []))
    assert_same_rows(
        url_filter.judge(pages(spark, EDGE_CASE_URLS)),
        reference_match_rules(EDGE_CASE_URLS, []),
    )
    assert url_filter.judge(pages(spark, [])).collect() == []


@pytest.mark.parametrize(
    "rule",
    [(None, "a", "/"), ("deny", "a", "/"), (BLOCK, None, "/"), (BLOCK, "a", "x")],
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="A rule needs"):
        UrlFilter(create_rule_table(spark, [*URL_RULES, rule]))


def test_reads_rules_from_list_files(spark, tmp_path):
    (tmp_path / "list.txt").write_text(
        "# hosts\n  a.example  # why\n\nb.example/x/y\r\n"
    )
    assert_same_rows(
        read_rule_lists(spark, str(tmp_path)),
        [(BLOCK, "a.example", ""), (BLOCK, "b.example", "/x/y")],
    )


def test_searches_memory_mapped_array_without_loading_it(tmp_path):
    entries = pa.record_batch(
        {
            "digest": [index // 2 for index in range(200_000)],
            "key": ["a", "b"] * 100_000,
        }
    )
    with pa.ipc.new_file(tmp_path / "array", entries.schema) as writer:
        writer.write(entries)
    bytes_before = pa.total_allocated_bytes()
    array = DigestArray.mapped(str(tmp_path / "array"))
    assert array.find(
        pa.array(list("bacaa")), pa.array([7, 7, 7, -1, 10**6])
    ).tolist() == [15, 14, -1, -1, -1]
    assert pa.total_allocated_bytes() - bytes_before < 10_000


def test_sample_verdicts_match_reference_sql(spark, sample_dir):
    assert_matches_reference_sql(
        url_verdicts, url_verdicts(spark, sample_dir), sample_dir
    )
