"""Text operators on small invented rows, odd ones included, against plain Python."""

from __future__ import annotations

import math
import re
import time
import zlib

import pytest
from pyspark.sql import functions as F

from tripnet.llm.jobs import tokenizer_path
from tripnet.llm.near_duplicates import near_duplicates
from tripnet.llm.page_text import extract_text, main_text, page_nodes
from tripnet.llm.quality_votes import fit_votes, text_measures
from tripnet.llm.sequence_packing import pack_pieces, text_encoder, token_pieces
from tripnet.llm.source_mixing import mix_sources, source_targets

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = " ".join(f"word{i}" for i in range(60))

# Made up for the tests: copies, edited copies, odd white space, null and empty texts, a long text.
TEXTS = [
    (1, BASE), (2, BASE.upper()), (3, BASE.replace("word30", "other")), (4, "one two three"), (5, "One\ttwo\nthree"), (6, None), (7, ""),
    (8, " \n "), (9, "a b c d a b c x\na b\na b\n\nzz"), (10, "long " * 30_000), (11, " ".join(f"new{i}" for i in range(60))), (None, BASE),
    (12, "É ü #tag | 100% & <b> $5 *!"),
]
DOCUMENTS = "doc_id long, text string, source string, component_id string, size string"


@pytest.fixture(scope="module")
def documents(spark):
    """With columns whose names the operators use themselves."""
    rows = [(i, t, f"s{k % 3}" if k % 5 else None, "mine", "mine") for k, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_near_duplicates(documents):
    found = {r["doc_id"]: r for r in near_duplicates(documents, width=4).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == {
        1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10, 11: 11, 12: 12, None: None,
    }
    assert [found[i]["n_shingles"] for i in (1, 4, 6, 8, 10)] == [57, 1, 0, 0, 1]
    assert found[1]["kept"] and not found[2]["kept"] and found[None]["kept"]


def test_chain_of_copies_is_one_group(spark):
    words = [f"w{i}" for i in range(100)]
    # Each text drops one more word at the front: neighbours are alike, the ends are not.
    chain = spark.createDataFrame([(i, " ".join(words[6 * i : 6 * i + 60])) for i in range(7)], "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates(chain, width=4, percent=80).collect()} == {0}


def test_no_documents(documents):
    none = documents.limit(0)
    assert near_duplicates(none).count() == mix_sources(none).count() == 0
    assert pack_pieces(token_pieces(none, tokenizer_path())).count() == 0


def measures(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {w for w in windows if windows.count(w) > 1} if len(words) < 1000 else set(windows)
    covered = {i + k for i, w in enumerate(windows) if w in again for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_text_measures(documents):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = documents.select("text", *(c.alias(n) for n, c in text_measures(F.col("text")).items())).collect()
    for row in found:
        assert tuple(row[c] for c in columns) == measures(row["text"]), row["text"]


def test_one_reliable_vote_is_enough():
    base, weights = fit_votes({"ggggggg": 900, "bgggggg": 60, "gbbgggg": 40})
    odds = {p: base + sum(w[v] for w, v in zip(weights, p, strict=True)) for p in ("ggggggg", "bgggggg", "gbbgggg")}
    assert odds["ggggggg"] > 0 > odds["bgggggg"] and odds["gbbgggg"] < 0


def test_mix_meets_targets(spark, documents):
    sizes = spark.createDataFrame([("a", 100), ("b", 100), (None, 10), ("c", 0)], "source string, size long")
    targets = {r["source"]: r["target"] for r in source_targets(sizes, (1, 2, 3), 3).collect()}
    # Weights 1, 2, 3 and 1; c is empty and the last can give 30 at most.
    assert targets["c"] == 0 and targets[None] == 30 and targets["a"] == pytest.approx(60) and targets["b"] == pytest.approx(120)
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), F.col("id").cast("int") % 9).alias("text"), (F.col("id") % 4).cast("string").alias("source"))
    mix = mix_sources(many, rows_per_bucket=100)
    for row in mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(row["taken"] - row["target"]) <= 16
    assert sorted(mix.collect()) == sorted(mix_sources(many, rows_per_bucket=100).collect())
    assert mix.where("taken > 3 * size").isEmpty() and mix_sources(documents).count() == len(TEXTS)


def test_packing_is_a_round_trip(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    packed = pack_pieces(token_pieces(documents, tokenizer_path(), with_ids=True)).collect()
    for doc_id, text in TEXTS:
        own = sorted((r for r in packed if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        ids = [i for r in own for i in r["ids"]]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r["length"] == 2048 for r in own[1:]) and [r["start"] for r in own[1:]] == [own[0]["length"] + 2048 * k for k in range(len(own) - 1)]
        assert own[0]["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in own[0]["ids"]))
    ends = {}
    for row in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 2048


def test_encoding_equals_the_tokenizer():
    from tokenizers import Tokenizer

    tokenizer, encode = Tokenizer.from_file(tokenizer_path()), text_encoder(tokenizer_path())
    # Made up for the test: end marks inside texts, every kind of white space, a very long run of it.
    spaces = [c for c in map(chr, range(0x3001)) if c.isspace()]
    odd = [f"a{c}b!{c}{d}c {c}{c}{d} 1{c}" for c in spaces for d in spaces]
    for text in ["one <|endoftext|> two  <|endoftext|>", "<|endoftext|>", " " * 1_500_000, "x" * 50_000, *odd]:
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids, text[:40]
    assert 50256 in encode("one <|endoftext|> two")


def test_page_text(spark):
    page = """<html><head><title>T</title></head><body><nav><p>Menu</nav><div class="ad">Buy</div><article><h1>Head
      line</h1><p>One &amp; <b>two<br>three<p>Four<script>if (a < b) "</p>"</script></article><footer>&copy;</footer>"""
    assert main_text(page) == "Head line\n\nOne & two three\n\nFour"
    assert main_text("<p>5 < 6 <a href='x>y'>link</a><!-- open") == "5 < 6 link"
    # Made-up site without marked articles: the first block is the same on every page.
    site = [(i, "http://a.example/x", f"<div class=top>Site</div><div class=text><p>Story {i}</div>") for i in range(8)]
    rows = spark.createDataFrame([*site, (8, None, None), (9, "x", "")], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract_text(rows).collect()} == {**{i: f"Story {i}" for i in range(8)}, 8: "", 9: ""}


def test_style_tree_judges_articles_and_what_is_beside_them(spark):
    # Made-up sites: a notice inside every article, a story beside teasers, one article on all pages.
    notice = "<article><div class=cookie-notice>We set cookies</div><p>Story {}</article>"
    teaser = "<div class=top>Site</div><div class=text><p>Story {}</div><article><p>Read more</article>"
    same = "<div class=top>Site</div><article><p>One story</article>"
    sites = [("a", notice), ("b", teaser), ("c", same)]
    pages = [(8 * k + i, f"http://{host}.example/x", html.format(i)) for k, (host, html) in enumerate(sites) for i in range(8)]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(8)] == [f"Story {i}" for i in range(8)]
    assert [found[8 + i] for i in range(8)] == [f"Story {i}\n\nRead more" for i in range(8)]
    assert [found[16 + i] for i in range(8)] == ["One story"] * 8


def test_headings_that_a_site_repeats_stay_in_its_articles(spark):
    # Made-up sites whose articles have the same headings and answers, with and without marked articles.
    marked = "<article><h1>Title {0}</h1><h2>Summary</h2><p>Story {0}<ul><li>Yes</ul></article>"
    plain = "<div class=top>Site</div><div class=text><h1>Title {0}</h1><h2>Summary</h2><p>Story {0}<ul><li>Yes</ul></div>"
    pages = [(8 * k + i, f"http://{k}.example/x", page.format(i)) for k, page in enumerate([marked, plain]) for i in range(8)]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {8 * k + i: f"Title {i}\n\nSummary\n\nStory {i}\n\nYes" for k in range(2) for i in range(8)}


@pytest.mark.parametrize("page", ["<a x " * 200_000, "<div>x" * 100_000, '<p "x ' * 200_000 + ">", "<div>" * 100_000 + "</p>" * 100_000])
def test_broken_pages_take_seconds(page):
    start = time.perf_counter()
    main_text(page)
    page_nodes(page)
    assert time.perf_counter() - start < 30


def test_no_pages_and_repeated_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>Text")] * 2, "page_id long, url string, html string")
    assert [r["text"] for r in extract_text(pages).collect()] == ["Text"] * 2
    assert extract_text(pages.limit(0)).count() == 0


def test_one_weak_vote_does_not_condemn_a_text():
    # Made-up counts: one rule finds the bad texts, another errs on a few good ones.
    patterns = {"ggggggg": 9000, "bgggggg": 700, "ggbgggg": 12}
    base, weights = fit_votes(patterns)

    def good(pattern):
        """Bayes' rule with the estimated weights, rule by rule."""
        odds = math.exp(base)
        for k, vote in enumerate(pattern):
            odds *= math.exp(weights[k][vote])
        return odds / (1 + odds)

    assert good("ggggggg") > 0.9 and good("ggbgggg") > 0.5 and good("bgggggg") < 0.5
