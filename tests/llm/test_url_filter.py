import re
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from stakeline.llm.queries import URL_VERDICTS_SQL, url_verdicts
from stakeline.llm.url_filter import apply_url_rules
from tests.llm import corpora

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "HTTP://WWW.Example.ORG/es/x?y#z",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org./es/",
    "http://example.org:80/es/",
    "http://İ.example.org/en/1\n2",
    "http://org/",
    "http://a.com?/de/",
    "x?u=http://a.com/de/://b.org/",
    "http://" + "a." * 5000 + "com/de/" + "b" * 50_000,
]


def make_pages_df(spark, rows):
    return corpora.corpus(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


def make_rules_df(spark, rules):
    columns = [pa.array([rule[n] for rule in rules], pa.string()) for n in range(3)]
    return spark.createDataFrame(pa.table(columns, ["verdict", "host", "path"]))


def reference_verdict(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_deeply_nested_rules_and_skewed_urls_match_brute_force(spark):
    rng = Random(0)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "ab", "a-", "é", "b"], k=rng.randint(1, 4)))

    def random_path() -> str:
        return "/" + "".join(rng.choices("xy/😀", k=rng.randint(0, 5)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(500)
    ]
    urls = [f"http://{random_host()}{random_path()}?q" for _ in range(2000)] + [
        "http://b.a/xx"
    ] * 1000
    actual = corpora.collect_by_id(
        apply_url_rules(make_pages_df(spark, urls), make_rules_df(spark, rules))
    )
    assert [actual[n][1:] for n in range(len(urls))] == [
        reference_verdict(url, rules) for url in urls
    ]


def test_ties_edge_case_rules_and_duplicate_rows(spark):
    rules = [
        ("allow", "a.com", "/x"),
        ("block", "com", "/xyz"),
        ("allow", "b.com", "/"),
        ("block", "B.com", "/"),
        ("allow", "c.com", None),
        ("allow", None, "/"),
        ("allow", "", ""),
    ]
    rows = [(1, "s://a.com/xyz")] * 2 + [
        (None, "s://b.com/"),
        (2, "s://c.com"),
        (2, None),
    ]
    result = apply_url_rules(
        make_pages_df(spark, rows), make_rules_df(spark, rules), default="block"
    )
    assert sorted(
        f"{row.page_id} {row.rule} {row.verdict}" for row in result.collect()
    ) == [
        "1 a.com/x allow",
        "1 a.com/x allow",
        "2 None block",
        "2 c.com allow",
        "None b.com/ block",
    ]


def test_empty_tables_and_unknown_verdicts(spark):
    pages = make_pages_df(spark, ["s://a.com/"])
    assert (
        apply_url_rules(
            make_pages_df(spark, []), make_rules_df(spark, [("block", "com", "/")])
        ).count()
        == 0
    )
    assert apply_url_rules(pages, make_rules_df(spark, [])).first()[3:] == (
        None,
        "allow",
    )
    with pytest.raises(PySparkException, match="verdict must be"):
        apply_url_rules(pages, make_rules_df(spark, [("maybe", "com", "/")]))


def test_edge_case_urls_match_sql(spark, tmp_path):
    pages = corpora.make_documents_table(EDGE_CASE_URLS).rename_columns(
        ["page_id", "url"]
    )
    data_dir = corpora.write_tables(tmp_path, pages=pages)
    corpora.assert_matches_sql(
        url_verdicts(spark, data_dir), URL_VERDICTS_SQL, data_dir
    )


def test_matches_sql(spark, exported):
    corpora.assert_matches_sql(
        url_verdicts(spark, exported), URL_VERDICTS_SQL, exported
    )
