"""Corpus operators on numbers, URLs and sources against plain Python; all rows are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lagscope.llm import jobs, mixture, neighbours, url_reputation


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 16)) + 3 * rng.integers(0, 3, (600, 1))
    vectors[50:80] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (1000, [0.0] * 16), (1100, [float("nan")] * 16), (1200, [None] * 16), (None, [1.0] * 16)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect()
    assert {r.query_id for r in found} == {0, 100, 200, 300, 400, 500}
    hits = 0
    for q in range(0, 600, 100):
        exact = neighbours.distances(vectors, vectors[q])
        best = [i for i in np.lexsort((np.arange(600), exact)) if i != q][:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11)) and all(r.score == exact[r.vec_id] for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 57


def test_huge_vectors_have_neighbours(spark):
    """Components whose squares overflow, among ordinary ones, and a distance that no double holds."""
    rows = [(k, [1e160 * (1 + k), 0.0]) for k in range(5)] + [(k, [float(k), 1.0]) for k in range(5, 10)] + [(10, [1.7e308, 0.0]), (11, [-1.7e308, 0.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id").isin(0, 5, 10), 3)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
    assert [got[5, k] for k in (1, 2, 3)] == [(6, 1.0), (7, 2.0), (8, 3.0)]
    assert [got[0, k][0] for k in (1, 2, 3)] == [1, 5, 6] and got[0, 1][1] == pytest.approx(1e160)
    assert [got[10, k][0] for k in (1, 2, 3)] == [0, 1, 2]


def test_registered_domains(spark):
    hosts = {
        "a.b.example.com": "example.com", "a.example.com.tr": "example.com.tr", "x.shop.co.uk:8080": "shop.co.uk", "co.uk": "co.uk",
        "t.co": "t.co", "1.2.3.4": "1.2.3.4", "1.2.3.4:80": "1.2.3.4", "[::1]": "[::1]", "localhost": "localhost", "": "",
    }
    rows = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert {r.host: r.domain for r in rows.select("host", url_reputation.registered_domain(F.col("host")).alias("domain")).collect()} == hosts


def test_reputations_foretell_unseen_pages_better_than_raw_shares(spark):
    """Hosts of a domain are alike; a host's few pages say less than its domain's many."""
    rng = np.random.default_rng(5)
    seen, unseen = [], {}
    for domain in range(40):
        usual = rng.beta(1, 4)
        for host in range(12):
            rate, name = rng.beta(20 * usual + 0.01, 20 * (1 - usual) + 0.01), f"h{host}.d{domain}.com"
            seen += [(name, bool(failed)) for failed in rng.random(rng.integers(1, 12)) < rate]
            unseen[name] = rate
    found = url_reputation.reputations(spark.createDataFrame([*seen, ("new.d0.com", None)], "host string, failed boolean")).collect()
    judged = [r for r in found if r.n]
    assert len(judged) == len(unseen) and len(found) == len(unseen) + 1
    error = [sum((guess(r) - unseen[r.host]) ** 2 for r in judged) for guess in (lambda r: r.share, lambda r: r.bad / r.n)]
    assert error[0] < error[1] / 2


def test_longest_rule_wins_and_bad_hosts_are_blocked(spark):
    rules = [("com/", "allow"), ("bad.com/en/", "block"), ("www.bad.com/en/", "allow")]
    urls = ["http://x.bad.com/en/1?a", "https://WWW.bad.com/en/2#b", "http://notbad.com/en/", "//no", None, "http://spam.net/1"]
    rows = [(k, u, None) for k, u in enumerate(urls)] + [(100 + k, "http://spam.net/", True) for k in range(50)] + [(200 + k, f"http://h{k % 9}.org/", False) for k in range(90)]
    found = {r.page_id: r for r in url_reputation.judge(spark.createDataFrame(rows, "page_id long, url string, failed boolean"), rules).collect()}
    assert [(found[k].host, found[k].path, found[k].rule, found[k].verdict) for k in range(6)] == [
        ("x.bad.com", "/en/1", "bad.com/en/", "block"),
        ("www.bad.com", "/en/2", "www.bad.com/en/", "allow"),
        ("notbad.com", "/en/", "com/", "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("spam.net", "/1", None, "block"),
    ]


@pytest.mark.parametrize("share", [0.5, 1.5, 1.9])
def test_sources_come_near_their_targets(spark, share):
    rows = [(i, "w " * (1 + i * 7 % 40), None if i % 11 == 0 else f"s{i % 5 % (1 + i % 3)}", "clash") for i in range(600)] + [(None, None, "s0", None), (7, "", "s9", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    quality = spark.createDataFrame([(i, 5.0) for i in range(0, 600, 2)], "doc_id long, quality double")
    found = mixture.mixed(docs, quality, share=share).collect()
    assert sorted(map(str, found)) == sorted(map(str, mixture.mixed(docs.repartition(7), quality, share=share).collect()))
    sizes, taken, target = {}, {}, {}
    for r in found:
        assert r.taken <= 2 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = dict(zip(order, [5, 2, 1] * len(order)))
    expected, capped = {}, set()
    while True:
        rest = share * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        expected = {s: 2 * sizes[s] if s in capped else rest * weight[s] / sum(weight[o] for o in order if o not in capped) for s in order}
        over = {s for s in order if expected[s] > 2 * sizes[s]}
        if not over - capped:
            break
        capped |= over
    for s in order:
        assert target[s] == pytest.approx(expected[s]) and 0 <= target[s] - taken[s] <= 40
    mix = mixture.take_mix(docs, quality, share=share)
    assert mix.columns == docs.columns and mix.count() == sum(r.copies for r in found)


def test_pipeline_keeps_columns_up_to_the_last_stage(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).columns == docs.columns
    assert corpus_pipeline.run(spark, sf0001).count() > 0


@pytest.mark.parametrize("empty", [True])
def test_stages_accept_an_empty_table(spark, sf0001, empty):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0


def test_pages_are_garbled_by_share_of_their_words(spark):
    """Made-up pages, some deliberately garbled."""
    banner = "*" * 30
    prose = "plain words " * 20
    pages = [
        (f"<script>/* {banner} */</script><style>/{banner}/</style><!-- {banner} --><p>{prose}</p>", False),
        ("<p>some ### wor$$$ds are %%%%%% garbled &amp;&amp;&amp; here</p>", True),
        (f"<p>{prose * 50}{'*** ' * 12}</p>", False),
        (f"<p>{'wo###rd text ' * 500}</p>", True),
        ("", False),
        (None, None),
    ]
    found = spark.createDataFrame([(k, html) for k, (html, _) in enumerate(pages)], "k int, html string").select("k", jobs.garbled(F.col("html"))).collect()
    assert [row[1] for row in sorted(found)] == [failed for _, failed in pages]
