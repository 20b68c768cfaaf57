"""Page reputation by hand-computed cases, vector links against brute force, and the corpus pipeline."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from curbside.llm import url_reputation, vector_dedup
from curbside.llm.queries import URL_RULES

#: Addresses made up for the test: (url, host, path, rule, verdict by rule).
URLS = [
    ("http://A.Example.org/es/1?x=/y", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("https://example.org/en/12#top", "example.org", "/en/12", "example.org/en/1", "block"),
    ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("https://notexample.org/es/2", "notexample.org", "/es/2", "org/", "allow"),
    ("https://x.org", "x.org", "", None, None),
    ("https://x.com/de/http://y.com/fr/", "x.com", "/de/http://y.com/fr/", "com/de/", "block"),
    ("no address", "", "", None, None),
    (None, "", "", None, None),
]


def test_rules_hosts_and_paths(spark):
    pages = spark.createDataFrame([(i, u[0], None) for i, u in enumerate(URLS)], "page_id int, url string, good long")
    got = url_reputation.filter_urls(pages, URL_RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in got] == [u[1:4] for u in URLS]
    assert [r.verdict for r in got] == [u[4] or "allow" for u in URLS]
    assert url_reputation.filter_urls(pages.limit(0), URL_RULES).count() == 0


def test_only_well_known_bad_hosts_are_blocked(spark):
    rows = [("bad.site.net", 0)] * 60 + [("good.site.net", 1)] * 60 + [("new.site.net", 0)] + [("other.net", None)] * 3
    pages = spark.createDataFrame([(i, f"http://{h}/{i}", g) for i, (h, g) in enumerate(rows)], "page_id int, url string, good long")
    got = url_reputation.filter_urls(pages, []).select("host", "verdict").distinct().collect()
    assert dict(map(tuple, got)) == {"bad.site.net": "block", "good.site.net": "allow", "new.site.net": "allow", "other.net": "allow"}


def test_vector_links_against_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((150, 64))
    near = np.repeat(centres, 6, axis=0) + 0.22 * rng.standard_normal((900, 64))
    vectors = [v.tolist() for v in np.concatenate([near, near[:40], near[:1] * 3])]
    odd = [None, [0.0] * 64, [1.0, None] * 32, [float("nan")] * 64, [float("inf")] * 64, [], [1.0]]
    rows = spark.createDataFrame(list(enumerate([*vectors, *odd])), "vec_id long, embedding array<double>")
    unit = np.array(vectors)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    for tile in (2048, 10):
        got = vector_dedup.link_vectors(rows, tile_vectors=tile).orderBy("vec_id").collect()
        counts = np.array([r.n_links for r in got])
        assert len(got) == len(vectors) + len(odd) and not counts[len(vectors) :].any()
        assert (counts[: len(vectors)] <= linked.sum(1)).all() and counts.sum() >= 0.98 * linked.sum()
        assert all(r.kept == (r.component_id == r.vec_id) for r in got)
        assert got[900].component_id == got[0].component_id


def test_pipeline_keeps_one_copy_of_a_repeated_passage(spark):
    # Made-up texts: document 1 is wholly contained in 2, and 3 has nothing of its own.
    shared, own = " ".join(f"s{i}" for i in range(50)), " ".join(f"o{i}" for i in range(50))
    rows = [(1, shared, len(shared)), (2, f"{own} {shared}", len(own) + 1 + len(shared)), (3, shared, len(shared)), (None, own, len(own))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    left = corpus_pipeline.without_repeated_passages(spark, docs, "").collect()
    assert sorted(tuple(r) for r in left) == [(1, shared, len(shared)), (2, own, len(own))]


def test_pipeline_keeps_the_columns_and_round_trips(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:1]:
        assert stage(spark, docs, sf_small).columns == docs.columns, name
    out = corpus_pipeline.run(spark, sf_small)
    assert 0 < out.count() < docs.count() and out.where(~F.col("exact")).count() == 0
