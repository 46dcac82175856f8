import random
from itertools import combinations

import pytest

from barlake.llm import queries
from barlake.llm.corpus import SITE_LIST, Corpus
from barlake.llm.urls import MiningSettings, classify_urls, mine_rules
from tests.llm.plain import ASCII_LOWERCASE_TABLE
from tests.llm.samples import (
    assert_columns_preserved,
    sort_rows,
    read_table_rows,
    with_conflicting_columns,
)

ADDED_COLUMNS = ["host", "path", "rule", "mined_rule", "verdict"]


def pages(spark, urls):
    rows = [(None, url) for url in urls]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


def make_labelled_urls(spark, rows):
    return spark.createDataFrame(rows, "url string, blocked boolean")


def reference_classify_url(url):
    """Return ``(host, path, rule, verdict)`` using the longest matching site list rule, if any."""
    host_and_path = (url or "").partition("://")[2].split("#")[0].split("?")[0]
    host = host_and_path.split("/")[0].translate(ASCII_LOWERCASE_TABLE)
    path = host_and_path[len(host) :]
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in SITE_LIST
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda entry: len(entry[0]), default=(None, None)),
    )


@pytest.fixture
def site_list(spark, data_dir):
    return Corpus(spark, data_dir).site_list()


def test_edge_case_urls_match_reference_classification(spark, site_list):
    urls = [
        None,
        None,
        "",
        "a.net/",
        "://",
        "x://net/",
        "http://a.net",
        "http://a.net?x=/en/",
    ]
    urls += [
        "HTTP://A.Example.NET/en/",
        "http://a.example.net/EN/",
        "http://badexample.net/en/",
    ]
    urls += [
        "http://É.org/fr/#/x",
        "http://example.com/de",
        "http://example.com/de/\n?a://b.net/",
    ]
    urls += [
        "http://a.net:80/",
        "http://planet/",
        "http://" + "a." * 50_000 + "net/" + "b/" * 9999,
    ]
    pages_df = pages(spark, urls)
    result = classify_urls(pages_df, site_list, make_labelled_urls(spark, []))
    expected = [
        (*entry[:3], None, entry[3] or "allow")
        for entry in map(reference_classify_url, urls)
    ]
    assert sort_rows(result.select(ADDED_COLUMNS).collect()) == sort_rows(expected)
    assert_columns_preserved(result, pages_df, ADDED_COLUMNS)


def test_mined_rules_match_brute_force(spark):
    rng, letters = random.Random(6), "abcdefg"
    baskets = [set(rng.sample(letters, rng.randint(1, 5))) for _ in range(500)]
    labels = [
        x >= {"a", "b"} or x >= {"c", "d", "e"} or rng.random() < 0.1 for x in baskets
    ]
    expected = {}
    for items in (
        combo for size in range(1, 6) for combo in combinations(letters, size)
    ):
        matched_labels = [
            label for basket, label in zip(baskets, labels) if basket >= set(items)
        ]
        is_minimal = not any(set(rule) < set(items) for rule in expected)
        if is_minimal and sum(matched_labels) >= max(
            0.05 * sum(labels), 0.9 * len(matched_labels)
        ):
            expected[items] = sum(matched_labels) / sum(labels), sum(
                matched_labels
            ) / len(matched_labels)

    rows = [
        (f"x:///{'/'.join(x)}/{i}", label)
        for i, (x, label) in enumerate(zip(baskets, labels))
    ]
    rows += [(None, True), ("x:///a/b", None), rows[0]]
    rules = mine_rules(
        make_labelled_urls(spark, rows),
        MiningSettings(min_support=0.05, min_confidence=0.9),
    )
    actual = {tuple(item[-1] for item in x["items"]): x[2:] for x in rules.collect()}
    assert actual == expected and {("a", "b"), ("c", "d", "e")} <= set(actual)


def test_mined_rules_block_unlisted_pages_but_site_list_takes_precedence(
    spark, site_list
):
    long_path = "/".join(f"word{i}" for i in range(60))
    rows = [(f"http://cheap-pills.s{i}.com/{long_path}", True) for i in range(9)]
    rows += [
        (f"http://{x}.s{i}.com/{long_path}", False)
        for i in range(9)
        for x in ("cheap", "pills")
    ]
    urls = [
        "http://pills.cheap.org/",
        "http://pills.cheap.org/fr/",
        "http://cheap.org/pills",
    ]
    classified_rows = classify_urls(
        pages(spark, urls), site_list, make_labelled_urls(spark, rows)
    ).collect()
    rule = ["host:cheap", "host:pills"]
    expected = dict(zip(urls, [(rule, "block"), (rule, "allow"), (None, "allow")]))
    assert {
        row.url: (row.mined_rule, row.verdict) for row in classified_rows
    } == expected


def test_mines_jointly_predictive_tokens_from_long_urls(spark, site_list):
    long_path = "/".join(f"word{i}" for i in range(60))
    rows = [(f"http://cheap-pills.s{i}.com/{long_path}", True) for i in range(9)]
    rows += [
        (f"http://{x}.s{i}.com/{long_path}", False)
        for i in range(9)
        for x in ("cheap", "pills")
    ]
    rows += [(f"http://cheap.t{i}.com/", False) for i in range(10)]
    # Omit one token per URL so that no two path tokens occur in exactly the same set of URLs.
    rows += [
        (f"http://u.com/{long_path}/".replace(f"/word{i}/", "/"), False)
        for i in range(60)
    ]
    rows += [(f"http://pills.v{i}.com/", False) for i in range(100)]
    pages_df = pages(spark, ["http://pills.cheap.org/"])
    for n_rows in (37, len(rows)):
        (row,) = classify_urls(
            pages_df, site_list, make_labelled_urls(spark, rows[:n_rows])
        ).collect()
        assert (row.mined_rule, row.verdict) == (["host:cheap", "host:pills"], "block")


@pytest.mark.parametrize("min_confidence", [0.6, 0.9])
def test_rules_mined_from_long_urls_match_brute_force(spark, min_confidence):
    rng = random.Random(7)
    letters = "abcdefghijklmnop"
    baskets = [set(rng.sample(letters[:14], rng.randint(8, 12))) for _ in range(150)]
    baskets = [
        x | {paired_item for item, paired_item in ("ao", "bp") if item in x}
        for x in baskets
    ]
    labels = [
        x >= set("abc") or x >= set("defgh") or rng.random() < 0.05 for x in baskets
    ]
    expected = {}
    for items in (
        combo for size in range(1, 15) for combo in combinations(letters, size)
    ):
        itemset = set(items)
        if not any(map(itemset.issuperset, expected)):
            matched_labels = [
                label for basket, label in zip(baskets, labels) if basket >= itemset
            ]
            if (
                sum(matched_labels) >= 3
                and sum(matched_labels) / len(matched_labels) >= min_confidence
            ):
                expected[items] = sum(matched_labels) / sum(labels), sum(
                    matched_labels
                ) / len(matched_labels)

    rows = [
        (f"x:///{'/'.join(x)}/{i}", label)
        for i, (x, label) in enumerate(zip(baskets, labels))
    ]
    rules = mine_rules(
        make_labelled_urls(spark, rows), MiningSettings(min_confidence=min_confidence)
    )
    actual = [(tuple(item[-1] for item in x["items"]), x[2:]) for x in rules.collect()]
    assert sorted(actual) == sorted(expected.items()) and max(map(len, expected)) > 2


def test_empty_tables(spark, site_list):
    assert classify_urls(pages(spark, []), site_list.limit(0)).collect() == []


def test_url_verdicts_query_applies_site_list(spark, data_dir):
    urls = dict(read_table_rows(data_dir, "pages", "page_id", "url"))
    classified_rows = queries.url_verdicts(spark, data_dir).collect()
    assert len(classified_rows) == len(urls)
    for row in classified_rows:
        *expected_fields, verdict = reference_classify_url(urls[row.page_id])
        assert row[1:5] == (
            *expected_fields,
            verdict or ("block" if row.mined_rule else "allow"),
        )
