import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchframe.llm import queries
from matchframe.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    filter_urls,
    extract_host_links,
    propagate_trust,
)
from tests.builders import make_df, settings
from tests.llm.corpus import (
    LONG_TEXT,
    has_no_python_operators,
    with_conflicting_columns,
)
from tests.work import measured_work

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
URL_RULE_CASES = {
    "https://A.Example.NET/en/Page?q=1#top": (
        "a.example.net",
        "/en/Page",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/english": ("example.net", "/english", "net/", BLOCK),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
    "http://example.net?to=/en/": ("example.net", "", None, None),
    "http://example.com/de/#x": ("example.com", "/de/", "example.com/de/", BLOCK),
    "http://example.com/DE/": ("example.com", "/DE/", None, None),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, None),
    "x://É.example.org/fr/a://b\nc": (
        "É.example.org",
        "/fr/a://b\nc",
        "org/fr/",
        ALLOW,
    ),
    "http://planet/": ("planet", "/", None, None),
    "example.net/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def test_longest_matching_rule_takes_precedence(spark):
    result_df = apply_rules(
        make_pages_df(
            spark, [(page_id, url, None) for page_id, url in enumerate(URL_RULE_CASES)]
        ),
        queries.URL_RULES,
    )
    assert [row[1:] for row in sorted(result_df.collect())] == list(
        URL_RULE_CASES.values()
    )


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule(ALLOW, "a.test"), UrlRule(BLOCK, "a.test")]
    assert (
        apply_rules(make_pages_df(spark, [(1, "http://a.test/", None)]), rules)
        .first()
        .verdict
        == BLOCK
    )


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = """<A class=x HREF='HTTP://B.test/x'> <a href=//c.test> <a href="/own"> <a href="http://a.test/">
        <img src="http://d.test"> <a data-href="http://e.test"> <a href="https://b.test?again">"""
    links_df = extract_host_links(
        make_pages_df(
            spark,
            [(1, "http://a.test/", html), (2, None, html), (3, "http://f.test", None)],
        )
    )
    assert sorted(links_df.collect()) == [("a.test", "b.test"), ("a.test", "c.test")]


def test_trust_scores_match_exact_pagerank_solution(spark):
    links = [(0, 1), (0, 2), (1, 2), (2, 0), (2, 3), (4, 3), (3, 5)]
    seeds_df = make_df(
        spark,
        "host string, verdict string",
        [("0", ALLOW), ("0", ALLOW), ("5", BLOCK), (None, BLOCK)],
    )
    links_df = make_df(
        spark, "source string, target string", [tuple(map(str, link)) for link in links]
    )
    actual = np.array(
        [
            row[1:]
            for row in sorted(
                propagate_trust(
                    links_df, seeds_df, damping=0.4, tolerance=0.001
                ).collect()
            )
        ]
    )
    adjacency = np.zeros((6, 6))
    adjacency[tuple(zip(*links))] = 1
    for column, (edges, seed) in enumerate([(adjacency, 0), (adjacency.T, 5)]):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(6) - 0.4 * transition_matrix.T, np.eye(6)[seed]
        )
        assert actual[:, column] == pytest.approx(expected, abs=0.002)


def test_large_skewed_graph_shuffles_links_only_for_initial_partitioning(
    spark, tmp_path
):
    num_hosts, rng = 20_000, np.random.default_rng(1)
    hub_links = np.arange(1, num_hosts) * num_hosts
    sources, targets = np.divmod(
        np.union1d(rng.integers(num_hosts**2, size=1_000_000), hub_links), num_hosts
    )
    pq.write_table(
        pa.table({"source": sources.astype(str), "target": targets.astype(str)}),
        tmp_path / "links.parquet",
    )
    seeds_df = make_df(
        spark, "host string, verdict string", [("7", ALLOW), ("0", BLOCK)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured_work(
        spark
    ) as metrics:
        scores_df = propagate_trust(
            spark.read.parquet(str(tmp_path)),
            seeds_df,
            tolerance=1e-3,
            links_per_piece=2000,
        )
    actual = np.array(
        sorted(scores_df.selectExpr("int(host)", "trust", "distrust").collect())
    )

    directions = [(sources, targets), (targets, sources)]
    deltas = [[(np.arange(num_hosts) == seed).astype(float) for seed in (7, 0)]]
    while np.max(deltas[-1]) > 1e-3:
        contributions = [
            0.85 * mass[src] / np.bincount(src)[src]
            for mass, (src, _) in zip(deltas[-1], directions)
        ]
        deltas.append(
            [
                np.bincount(dst, contribution, num_hosts)
                for contribution, (_, dst) in zip(contributions, directions)
            ]
        )
    assert len(deltas) > 15 and np.allclose(
        actual[:, 1:], np.sum(deltas, axis=0).T, rtol=1e-9, atol=0
    )
    # Each link is used in both directions, and is shuffled once to join its source's degree and once for bucketing.
    assert metrics.rows_shuffled < 2 * len(sources) * (2 + len(deltas) / 4)


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_outweighs_distrust(
    spark, as_if_huge
):
    rows = [
        (1, "http://spam.test/", '<a href="http://victim.test/">'),
        (2, "http://good.test/", '<a href="http://critic.test/">'),
        (3, "http://critic.test/", '<a href="http://spam.test/">'),
        (4, "http://farm.test/", f'{LONG_TEXT}<a href="http://spam.test/">'),
        (5, "http://victim.test/", ""),
        (None, None, None),
        *[(6, "http://farm.test/other", None)] * 40,
    ]
    verdicts_df = filter_urls(
        make_pages_df(spark, rows),
        [UrlRule(BLOCK, "spam.test"), UrlRule(ALLOW, "good.test")],
    )
    expected = {
        (1, BLOCK): 1,
        (4, BLOCK): 1,
        (6, BLOCK): 40,
        **{(page_id, ALLOW): 1 for page_id in (2, 3, 5, None)},
    }
    assert Counter(
        (row.page_id, row.verdict) for row in verdicts_df.collect()
    ) == expected and has_no_python_operators(verdicts_df)


def test_empty_input_without_rules_produces_no_rows(spark):
    assert filter_urls(make_pages_df(spark, []), []).collect() == []


def test_query_assigns_verdict_to_every_page(spark, small_dir):
    rows = queries.url_verdicts(spark, small_dir).collect()
    verdicts_by_rule = {rule.name: rule.verdict for rule in queries.URL_RULES}
    assert len(rows) == queries.read_corpus(spark, small_dir, "pages").count()
    assert {row.verdict for row in rows} == {ALLOW, BLOCK}
    assert all(row.verdict == verdicts_by_rule[row.rule] for row in rows if row.rule)

    urls = dict(
        queries.read_corpus(spark, small_dir, "pages")
        .select("page_id", "url")
        .collect()
    )
    for row in rows:
        host, path = re.match(
            "([^/?#]*)([^?#]*)", urls[row.page_id].partition("://")[2]
        ).groups()
        matching_rules = [
            rule.name
            for rule in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        assert row[1:4] == (
            host.lower(),
            path,
            max(matching_rules, key=len, default=None),
        )
        assert row.rule or (row.verdict == BLOCK) == (
            row.distrust >= 0.1 and row.distrust > row.trust
        )
