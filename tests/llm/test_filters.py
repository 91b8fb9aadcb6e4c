"""Quality, boilerplate, benchmark leaks, vector search and the whole pipeline."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm.contamination import contained, leaks, without_leaks
from ledgerloom.llm.lines import without_boilerplate
from ledgerloom.llm.quality import bad_chances, good_documents
from ledgerloom.llm.search import top_products


def test_votes_reveal_bad_rows():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.2
    votes = np.stack([np.where(rng.random(4000) < right, truth, ~truth) for right in (0.95, 0.85, 0.8, 0.9)], axis=1).astype(int)
    votes[rng.random(votes.shape) < 0.2] = -1
    assert ((bad_chances(votes) > 0.5) == truth).mean() > 0.95


def test_held_out_documents_are_judged_well(spark, sf_dir):
    docs, labels = spark.read.parquet(f"{sf_dir}/../sf0.1/documents.parquet"), spark.read.parquet(f"{sf_dir}/../sf0.1/labels.parquet")
    known, held = labels.filter("doc_id % 4 <> 0"), labels.filter("doc_id % 4 = 0")
    kept = good_documents(docs, known).select("doc_id", F.lit(1).alias("kept"))
    rows = held.join(kept, "doc_id", "left").selectExpr("quality = 0 or toxic = 1 as bad", "kept is null as dropped").toPandas()
    assert rows.dropped[rows.bad].mean() > 0.9
    assert rows.dropped[~rows.bad].mean() < 0.02


def test_without_annotations_all_documents_stay(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None), (2, "")], "doc_id long, bad_chance string").toDF("doc_id", "text")
    labels = spark.createDataFrame([(None, 0, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    assert good_documents(docs, labels).count() == 4


def test_lines_go_by_their_share_of_the_site(spark):
    rows = [(i, f"own {i}\nmenu\n\n  menu \nrare" if i < 6 else f"own {i}", "a") for i in range(20)]
    rows += [(100 + i, "menu" if i == 0 else f"other {i}", "b") for i in range(20)] + [(200, None, "a"), (201, "menu", None), (202, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lines", F.lit("own column"))
    out = {r.doc_id: r for r in without_boilerplate(docs, share=0.25).collect()}
    assert len(out) == len(rows) and out[0].lines == "own column"
    assert out[3].text == "own 3\n" and out[3].n_removed == 3
    assert out[7].text == "own 7" and out[100].text == "menu" and out[201].text == "menu"
    assert out[200].text is None and out[202].text == ""


def test_copies_of_a_text_keep_their_lines(spark):
    body = [f"Paragraph {i} of the story that everybody copies." for i in range(20)]
    notice = "All rights reserved by this site."
    # Made-up pages: exact copies, copies with one changed line, long and short pages, and some with only the notice.
    texts = ["\n".join(body)] * 30 + ["\n".join([f"Copied by reader {i}.", *body[1:], notice]) for i in range(30)]
    texts += [f"Page {i} has a long enough text of its own to tell.\n{notice}" for i in range(30)]
    texts += [f"Note {i}\n{notice}" for i in range(5)] + [notice] * 5
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    out = {r.doc_id: r.text for r in without_boilerplate(docs).collect()}
    assert [out[i] for i in range(len(texts))] == [t if t == notice else t.replace("\n" + notice, "") for t in texts]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(list(out.items()), "doc_id long, text string"), "")
    assert sum(body[5] in r.text for r in kept.collect()) == 1


def test_a_notice_on_about_a_tenth_of_the_pages_goes_from_every_site(spark):
    # Made-up sites that have the same notice on 8 to 13 of 100 pages.
    rows = [(f"site {n}", f"Page {i} has its own text.\nA notice." if i < n else f"Page {i} has its own text.") for n in range(8, 14) for i in range(100)]
    out = without_boilerplate(spark.createDataFrame(rows, "source string, text string"))
    assert out.filter("text like '%notice%'").count() == 0 and out.filter("n_removed = 1").count() == sum(range(8, 14))


def test_small_sites_lose_their_boilerplate(spark):
    # Made-up sites of 1, 2, 4 and 30 pages; the largest has the menu on 4 of them.
    rows = [(f"site {n}", f"Page {i} has its own text." + "\nMenu" * (i < 4)) for n in (1, 2, 4, 30) for i in range(n)]
    out = without_boilerplate(spark.createDataFrame(rows, "source string, text string")).filter("text like '%Menu%'").collect()
    assert [r.source for r in out] == ["site 1"]


def test_items_are_found_in_long_documents(spark):
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    items = [(i, text(rng.randint(6, 60))) for i in range(30)] + [(30, None), (31, ""), (32, "two words"), (33, "just three words"), (None, "an item without id")]
    docs = [(i, text(4000) + " (" + items[i][1].upper() + ") " + text(3000)) for i in range(30)]
    docs += [(40, text(5000)), (41, None), (42, ""), (43, "Two words!"), (44, " ".join(items[5][1].split()[: len(items[5][1].split()) // 2]))]
    docs += [(45, text(3000) + " just, THREE words " + text(3000)), (46, "just two three words"), (None, "an item without id"), (43, "Two words!")]
    benchmark = spark.createDataFrame(items + items[:2], "item_id long, text string").withColumn("entry", F.lit("own column"))
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("text_key", F.lit("own column"))
    found = sorted(((r.doc_id, r.item_id) for r in leaks(frame, benchmark).collect()), key=str)
    assert found == sorted([*((i, i) for i in range(30)), (43, 32), (43, 32), (45, 33), (None, None)], key=str)
    clean = without_leaks(frame, benchmark)
    assert clean.columns == frame.columns and sorted(r.doc_id for r in clean.collect()) == [40, 41, 42, 44, 46]
    assert leaks(frame, benchmark.limit(0)).count() == 0 and leaks(frame.limit(0), benchmark).count() == 0


def test_shares_of_items_match_brute_force(spark):
    rng = random.Random(7)
    text = lambda n: [rng.choice("abcdefghijklmnop") + str(rng.randint(0, 99)) for _ in range(n)]
    runs = lambda words, k: {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}
    items = [text(rng.choice([1, 3, 4, 5, 6, 14, 24, 54, 104, 404])) for _ in range(60)]
    docs = []
    for item in items:
        # Keep from under to over four fifths of the item, in one or two pieces.
        cut = max(1, round(len(item) * rng.uniform(0.7, 0.95)))
        docs += [text(300) + item[:cut] + text(200), text(50) + item[: cut // 2] + ["x"] + item[cut // 2 :] + text(400)]
    want = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            k = min(5, len(item))
            share = len(runs(item, k) & runs(doc, k)) / len(runs(item, k))
            if share >= 0.8:
                want[d, i] = share
    frames = [spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    got = {(r.doc_id, r.item_id): r.containment for r in leaks(*frames).collect()}
    assert got == want and 0.8 <= min(want.values()) < 0.85


def test_each_pair_is_compared_once(spark):
    pairs = spark.createDataFrame([("t", "i", "one two three four five six", "two three four five six"), ("t", "j", "one two", "six")], "text_key string, item_key string, text string, item string")
    found = contained(pairs, 0.8)
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [tuple(row) for row in found.collect()] == [("t", "i", 1.0)]


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-40, 40, (700, 8))
    vectors[100:300] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows + rows[:3] + [(None, rows[0][1]), (900, None)], "vec_id long, vector array<long>")
    got = {}
    for r in top_products(df, F.col("vec_id") % 50 == 0, 5).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert len(got) == 14
    for query, found in got.items():
        scores = vectors @ vectors[query]
        best = sorted((int(-s), i) for i, s in enumerate(scores) if i != query)[:5]
        assert found == {rank: (i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert top_products(df.limit(3), F.col("vec_id") == 0, 5).count() == 2
    assert top_products(df.limit(0), F.col("vec_id") == 0, 5).count() == 0


def test_pipeline_stages_pass_documents_on(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    names = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small_dir).checkpoint()
        assert out.columns == names and 0 < out.count() <= docs.count()
        docs = out
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).count() == docs.count()
    assert all(stage(spark, docs.limit(0), small_dir).count() == 0 for _, stage in corpus_pipeline.STAGES)
