"""Vectors, addresses, tool calls and classifiers on small invented rows, odd ones included."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripnet.llm import jobs
from tripnet.llm.tool_calls import Parameter, link_tool_calls
from tripnet.llm.toxicity import fit_toxicity, with_toxicity, word_weight
from tripnet.llm.url_reputation import judge_urls
from tripnet.llm.vector_search import nearest_vectors


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.integers(-3, 4, 5) / 8 for i in range(300)}  # coarse steps make many ties
    rows = [(i, [float(x) for x in v]) for i, v in vectors.items()]
    odd = [(400, None), (420, [float("nan")] * 5), (440, [1.0, None]), (None, [1.0] * 5), (460, [float("inf")] * 5)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=7, query_block=4, block=90).collect()
    want = []
    for q in range(0, 300, 20):
        scores = sorted((-int(np.floor(64 * vectors[q]) @ np.floor(64 * v)), i) for i, v in vectors.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:7], 1)]
    assert sorted(map(tuple, found)) == want


def test_url_rules(spark):
    urls = [
        "http://A.net/x?q", "https://example.net/en/1", "http://b.example.com/de/", "http://x.org/fr/#a", "http://x.org/en/", "no address", None,
        "http://a.net", "http://notnet/x",
    ]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    none = spark.createDataFrame([], "url string, bad int")
    found = {r["page_id"]: r for r in judge_urls(rows, jobs.URL_RULES, none).collect()}
    assert [found[i]["rule"] for i in range(9)] == ["net/", "example.net/en/", "example.com/de/", "org/fr/", None, None, None, None, None]
    assert [found[i]["verdict"] for i in range(5)] == ["block", "allow", "block", "allow", "allow"]
    assert (found[0]["host"], found[0]["path"], found[6]["host"], found[7]["path"]) == ("a.net", "/x", "", "")
    # A host whose pages are nearly all bad is blocked where no rule speaks.
    bad = spark.range(200).select(F.col("id").alias("page_id"), F.when(F.col("id") == 0, "http://bad.net").otherwise("http://bad.net/x").alias("url"))
    assert judge_urls(bad, jobs.URL_RULES, bad.select("url", F.lit(1).alias("bad"))).where("rule is null").first()["verdict"] == "block"
    assert judge_urls(rows.limit(0), jobs.URL_RULES, none).count() == 0


def test_labelled_pages_make_a_host_bad(spark, scratch):
    # Made-up hosts that no rule covers: a third of the pages is labelled, bad on one host and good on the other.
    page = F.col("id")
    url = F.concat(F.when(page < 300, "http://bad.org/en/").otherwise("http://good.org/en/"), page, F.lit(".html?page=2"))
    spark.range(600).select(page.alias("page_id"), url.alias("url")).write.parquet(f"{scratch}/pages.parquet")
    labels = spark.range(0, 600, 3).select(page.alias("doc_id"), (page >= 150).cast("int").alias("quality"), page.between(150, 299).cast("int").alias("toxic"))
    labels.write.parquet(f"{scratch}/labels.parquet")
    verdicts = jobs.judged_urls(spark, scratch).select("host", "verdict").distinct().collect()
    assert sorted(map(tuple, verdicts)) == [("bad.org", "block"), ("good.org", "allow")]


def test_tool_calls(spark):
    # Chat turns made up for the test.
    calls = [
        {"id": "b", "name": "find", "arguments": {"text": "result:a", "n": 2}}, {"id": "a", "name": "find", "arguments": {"text": "x"}},
        {"id": "c", "name": "find", "arguments": {"n": "2"}}, {"id": "d", "name": "find", "arguments": {"text": "result:d"}},
    ]
    rows = [
        (1, 0, "assistant", json.dumps({"tool_calls": calls})), (1, 1, "tool", '{"tool_call_id": "a", "content": "ok"}'), (1, 2, "assistant", "hello"),
        (None, None, None, None),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["call_id"]: r for r in link_tool_calls(messages, {"find": {"text": Parameter("string", True), "n": Parameter("integer")}}).collect()}
    assert {i: r["step"] for i, r in found.items()} == {"a": 0, "b": 1, "c": 0, "d": None}
    assert found["b"]["errors"] == [] and found["c"]["errors"] == ["missing text", "n is no integer"]
    assert found["a"]["record"] == '{"arguments":{"text":"x"},"id":"a","name":"find","result":"ok"}' and not found["b"]["answered"]
    assert link_tool_calls(messages.limit(0), {}).count() == 0


@pytest.mark.parametrize(("job", "label", "least"), [(jobs.quality_scores, "quality", 0.9), (jobs.toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, job, label, least):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    tested = job(spark, tables).where("held_out").join(labels, "doc_id")
    assert tested.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_toxicity_without_labels(spark):
    documents = spark.createDataFrame([(1, None), (2, "you fool")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["toxicity"] for r in with_toxicity(documents, fit_toxicity(documents, labels)).collect()] == [0.0, 0.0]


def test_toxic_texts_are_found_in_every_language(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels, languages = (spark.read.parquet(f"{tables}/{t}.parquet").select("doc_id", c) for t, c in (("labels", "toxic"), ("documents", "lang")))
    tested = jobs.toxicity_scores(spark, tables).where("held_out").join(labels, "doc_id").join(languages, "doc_id")
    rates = tested.groupBy("lang", "toxic").agg(F.avg("predicted").alias("caught")).where("toxic is not null").collect()
    assert len(rates) == 8
    assert all(r["caught"] >= 0.8 if r["toxic"] else r["caught"] <= 0.01 for r in rates), rates


def test_longest_and_shortest_beginnings_count():
    weights = {"abcd": 2.0, "abcdefghi": 5.0}
    assert [word_weight(w, weights) for w in ("abc", "abcd", "abcdx", "abcdefghijk", "")] == [0, 2, 2, 5, 0]
