"""Training-text operators against brute force, round trips and held-out labels.

All rows are made up for the tests and include null, empty and repeated texts.
"""

from __future__ import annotations

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from impactlens.llm import ann, html_text, language_model, linededup, linking, mixing, neardup, packing, tables, topk, toxicity, warc
from impactlens.session import setting

DOCS = "doc_id long, text string, source string, number long, component string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su") for b in ("ra", "to", "vi", "xe", "zu", "")]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def documents(spark, texts, source="s"):
    """Rows with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, source, 7, "x") for i, t in enumerate(texts)], DOCS)


def near_copies(groups: int = 12) -> list[str | None]:
    texts: list[str | None] = [None, "", " \n", "one", "one", "One two", "one TWO"]
    for g in range(groups):
        base = prose(g, 60).split()
        for k in range(1 + g % 4 * 4):
            copy = list(base)
            for j in range(k % 5):
                copy[(7 * j + k) % 60] = f"edit{k}{j}"
            texts.append(" ".join(copy))
    return texts


def shingle_set(text: str | None, n: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def linked(sets: list[frozenset]) -> list[int]:
    """Smallest index reachable over pairs with a Jaccard similarity of 0.8 or more."""
    label = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and label[j] < label[i] and 100 * len(a & b) >= 80 * len(a | b):
                    label[i], changed = label[j], True
    return label


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_brute_force(spark, words):
    texts = near_copies()
    found = {r["doc_id"]: r for r in neardup.near_duplicates(documents(spark, texts), words).collect()}
    sets = [shingle_set(t, words) for t in texts]
    assert [found[i]["component_id"] for i in range(len(texts))] == linked(sets)
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_equal_lines_stay_once_and_blank_lines_stay(spark):
    long = prose(1, 40)
    texts = [f"{long}\n\nonly here", f"{long}\n\nnew line of text", long.replace("ra", "ra ", 1), None, ""]
    found = {r["doc_id"]: r for r in linededup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [found[i]["text"] for i in range(5)] == [texts[0], "\nnew line of text", "", None, ""]
    assert [found[i]["removed_lines"] for i in range(5)] == [0, 1, 1, 0, 0]


def test_keys_of_lines_travel_in_small_rows(spark, monkeypatch):
    docs = documents(spark, ["\n".join(f"{i} {prose(i, 5)}" for i in range(3000))]).coalesce(1)
    monkeypatch.setattr(linededup, "LINES_AT_ONCE", 1000)
    sizes = linededup.line_bands(docs, 5).groupBy("part").agg(F.count("*").alias("rows"), F.sum(F.length("ids")).alias("bytes")).collect()
    assert {r["rows"] for r in sizes} == {3} and sum(r["bytes"] for r in sizes) == 3000 * linededup.BANDS * 8


def test_short_lines_that_differ_by_a_character_or_a_word_equal_brute_force(spark):
    lines = []
    for g in range(12):
        base = prose(100 + g, 60)[: 44 + 5 * g].rsplit(" ", 1)[0]
        middle = base.index(" ", len(base) // 2) + 1
        word = base[middle:].split(" ")[0]
        lines += [base, base[:middle] + "#" + base[middle + 1 :], base[:middle] + "new" + base[middle + len(word) :], base + "!", base[:middle] + "two new words " + base[middle:]]
    sets = [frozenset(x[i : i + 5] for i in range(len(x) - 4)) for x in lines]
    found = {r["doc_id"]: r["removed_lines"] for r in linededup.drop_repeated_lines(documents(spark, lines)).collect()}
    first = linked(sets)
    assert [found[i] for i in range(len(lines))] == [int(first[i] != i) for i in range(len(lines))]
    assert 12 < sum(found.values()) < 48


def test_few_similar_lines_share_no_band():
    assert (1 - 0.8**linededup.ROWS) ** linededup.BANDS < 1e-4


def test_every_prefix_of_a_mixture_is_within_a_block_of_its_weights(spark):
    shares = mixing.whole_shares([5.0, 3.0, 1.5, 0.5], 1000)
    placed = np.zeros(4)
    for slot, (source, block, release, deadline) in enumerate(mixing.schedule(shares), 1):
        assert release < slot <= deadline and block == placed[source]
        placed[source] += 1
        assert np.all(np.abs(placed - np.array(shares) / 1000 * slot) < 1)
    rows = documents(spark, ["a"] * 90).withColumn("source", F.when(F.col("doc_id") > 60, None).when(F.col("doc_id") > 30, "b").otherwise("a"))
    found = mixing.mix_sources(rows, {"a": 2.0, "b": 1.0, None: 1.0}, block_docs=4, period=100).collect()
    assert len({r["position"] for r in found}) == 90
    assert {r["source"]: r["weight"] for r in found} == pytest.approx({"a": 0.5, "b": 0.25, None: 0.25}, abs=0.02)


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "It's 12 fine—words, é! <|endoftext|> <|ENDOFTEXT|> İs"] + [prose(i, 5 * i) for i in range(40)]
    rows = packing.pack_documents(documents(spark, texts), file, capacity=64).toPandas()
    encode = Tokenizer.from_file(file).encode
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
        assert pieces["length"].sum() == len(ids)
    rows = rows.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all() and ends.max() <= 64
    assert rows["sequence_id"].nunique() <= math.ceil(rows["length"].sum() / 64) + 1


def vectors(spark):
    random = np.random.default_rng(3)
    rows = [(i, random.normal(size=8).round(2).tolist()) for i in range(300)]
    rows += [(300 + i, rows[10][1]) for i in range(30)]
    rows += [(400, None), (401, []), (402, [None] * 8), (403, [math.nan] * 8), (450, [0.0] * 8)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_top_k_is_exact_with_ties(spark):
    rows, table = vectors(spark)
    good = {i: np.floor(256 * np.array(v)) for i, v in rows if i < 400 or i == 450}
    found = topk.top_k(table, table.filter("vec_id % 50 = 0")).collect()
    best = {q: sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:5] for q in good if q % 50 == 0}
    assert {(r["query_id"], r["rank"]): (-r["score"], r["vec_id"]) for r in found} == {(q, k): x for q, b in best.items() for k, x in enumerate(b, 1)}


def test_graph_search_finds_nine_of_ten_neighbours(spark):
    rows, table = vectors(spark)
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i < 400}
    found = ann.nearest(table, table.filter("vec_id % 10 = 0"), shard_rows=100).collect()
    best = {(q, i) for q in good if q % 10 == 0 for _, i in sorted((-round(float(good[q] @ v), 12), i) for i, v in good.items() if i != q)[:5]}
    assert len(found) == len(best) and len(best & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(best)


def test_toxicity_is_learnt_from_labels(spark):
    texts = [prose(i, 30) + (" vile nasty" if i % 3 == 0 else "") for i in range(300)] + [None, ""]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")).filter("doc_id < 200")
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert [found[i] for i in range(200, 300)] == [int(i % 3 == 0) for i in range(200, 300)]
    assert found[300] == found[301] == 0
    assert {r["predicted"] for r in toxicity.score(docs, toxicity.fit(docs, labels.limit(0))).collect()} == {0}


def test_language_model_learns_which_words_follow(spark):
    cycle = " ".join(WORDS * 3).split()
    texts = [" ".join(cycle[i % 25 : i % 25 + 40]) for i in range(90)]
    docs = documents(spark, [*texts, "unheard-of", None])
    found = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") >= 80).collect()}
    assert all(r["train_tokens"] == 80 * 41 and r["held_out"] == (i >= 80) for i, r in found.items())
    assert (found[90]["n_tokens"], found[90]["n_known"], found[91]["n_tokens"]) == (2, 1, 1)
    for i in range(80, 90):
        assert 0.3 * found[i]["base_score"] < found[i]["score"] < 0 and found[i]["n_known"] == 41


def test_words_after_rare_words_are_scored_by_their_context(spark):
    follows = {f"first{i}": f"second{i}" for i in range(2500)}
    texts = [" ".join(x for pair in random.Random(i).sample(sorted(follows.items()), 500) for x in pair) for i in range(40)]
    right = " ".join(x for pair in list(follows.items())[:200] for x in pair)
    wrong = " ".join(x for a, b in zip(list(follows)[:200], list(follows.values())[1:201]) for x in (a, b))
    found = {r["doc_id"]: r for r in language_model.score_texts(documents(spark, [*texts, right, wrong]), F.col("doc_id") >= 40).collect()}
    assert found[40]["n_known"] == found[41]["n_known"] == 401
    assert found[40]["score"] > found[41]["score"] + 200


def test_repeated_rows_in_two_files_are_all_counted_and_scored(spark, tmp_path):
    texts = [None, "", "One one\ttwo", *[prose(i, 20 + i) for i in range(20)]]
    for _ in range(2):
        documents(spark, texts).coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
    found = language_model.score_texts(spark.read.parquet(str(tmp_path / "docs")), F.col("doc_id") % 5 == 4).collect()
    words = [[*(t or "").lower().split(), ""] for t in texts]
    counts = Counter(w for i, some in enumerate(words) if i % 5 != 4 for w in some * 2)
    total = sum(counts.values())
    assert sorted(r["doc_id"] for r in found) == sorted([*range(len(texts))] * 2)
    for r in found:
        some = words[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(some), sum(w in counts for w in some), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in some))


def test_discounts_come_from_all_counts(spark, monkeypatch):
    given, discount = [], language_model.discount
    monkeypatch.setattr(language_model, "discount", lambda *counts: given.append(counts) or discount(*counts))
    texts = [prose(i, 30) + f" only{i} twice{i // 2}" for i in range(40)]
    language_model.score_texts(documents(spark, texts), F.lit(False))
    words = [["", *t.split(), ""] for t in texts]
    pairs, single = Counter(p for w in words for p in zip(w, w[1:])), Counter(x for w in words for x in w[1:])
    assert given == [tuple(list(c.values()).count(k) for k in (1, 2)) for c in (pairs, single)]


def test_probabilities_of_all_words_and_an_unknown_one_sum_to_one():
    context, word = (x.ravel() for x in np.indices((4, 30)))
    n = np.random.default_rng(1).poisson(3, 120) + (context == 0)
    n[word == 29] = 0
    customers = np.bincount(context, n).astype(float)
    model = language_model.Restaurants(customers, 0.7, 0.6, np.tile(np.full(4, 20.0), (language_model.SWEEPS, 1)), 29)
    for sweep, (tables, root) in enumerate(list(language_model.sweeps(context, word, n, 30, model, 5))):
        model.tables[sweep] = [root.sum(), *np.bincount(context, tables)[1:]]
        p = language_model.probabilities(context, word, n, root, tables, model, sweep)
        assert np.bincount(context, p) == pytest.approx(np.ones(4))


def test_archives_round_trip(spark, tmp_path):
    body = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 9
    rows = [(3, "http://b.example/x y", body), (1, "http://a.example:81/?q", body), (2, None, ""), (4, "http://[bad", None), (5, "http://b.example/x y", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archives"), F.timestamp_seconds("page_id"), file_bytes=1000)
    found = warc.capture_index(warc.read_captures(spark, str(tmp_path / "archives")), rows_per_range=2).collect()
    assert [(r["url_key"], r["page_id"]) for r in found] == sorted((r["url_key"], r["page_id"]) for r in found)
    by_id = {r["page_id"]: r for r in found}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in by_id.items()} == {3: ("revisit", 1)} | {i: ("response", None) for i in (1, 2, 4, 5)}
    assert by_id[3]["payload_bytes"] == len(body.encode()) and by_id[3]["payload_digest"] == by_id[1]["payload_digest"]


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7])
def test_loser_tree_merges_sorted_runs(runs):
    made = [[(j, f"k{(j * 7 + i) % 5}", "t") for j in range(i * 3)] for i in range(runs)]
    made = [sorted(r, key=warc.in_order) for r in made]
    assert [warc.in_order(x) for x in warc.merge_runs(made)] == sorted(warc.in_order(x) for r in made for x in r)


def test_visible_text_is_laid_out():
    page = """<title>no</title><h1>Head</h1>one <b>two</b>
      three<div hidden>no</div><ul><li>a<li>b<ol><li>c</ol></ul><table><tr><th>Name<th>Age<tr><td>Jo<td>3</table><script>"</p>"</script>"""
    assert html_text.visible_text(page).split("\n") == ["Head", "", "one two three", "", " - a", " - b", "   1. c", "", "Name  Age", "Jo    3"]
    assert html_text.visible_text(None) == html_text.visible_text("<p") == ""
    assert html_text.visible_text("<b>" * 5000 + "x" + "<td></table></p>") == "x"


@pytest.mark.parametrize("start", ["<h1>Head</h1>", "Head", "<img src=x>Head"])
def test_a_head_without_end_tag_ends_at_the_first_content(start):
    head = "<!doctype html><html lang=en><head>\n<meta charset=utf-8><title>no</title>\n<style>no</style><script>no</script>\n"
    assert html_text.visible_text(f"{head}{start}<p>one<div>two</div>").split("\n") == ["Head", "", "one", "", "two"]
    assert html_text.visible_text(f"{head}<noscript>no</noscript>\n</head><body>{start}").strip() == "Head"


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["a"]).limit(0)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        neardup.near_duplicates(docs), linededup.drop_repeated_lines(docs), mixing.mix_sources(docs), packing.pack_documents(docs, file),
        topk.top_k(empty, empty), ann.nearest(empty, empty), language_model.score_texts(docs, F.lit(False)), html_text.extract_text(pages),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_items_of_a_shared_key_meet_in_few_pairs():
    """Unlike items end at their sketches; many alike ones are linked through one of them."""
    keys = np.full((300, 1), 7, np.uint64)
    apart = np.random.default_rng(1).integers(0, 2**63, 300).astype(np.uint64)
    apart[1] = apart[0] ^ np.uint64(3)
    found = linking.pairs_of_part(linking.packed_keys(keys, np.arange(300), 1, apart))
    assert {(0, 1)} <= set(zip(found["a"], found["b"])) and len(found) < 30 and not found["large"].any()
    found = linking.pairs_of_part(linking.packed_keys(keys, np.arange(300), 1, np.zeros(300, np.uint64)))
    assert len(found) == 299 and found["large"].all() and found["likely"].all()


@pytest.mark.parametrize("small", [0, linking.SMALL_TABLE])
def test_few_links_are_joined_in_few_rounds_without_being_shuffled(spark, monkeypatch, small):
    plans = []

    def save(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return tables.save(df, name)

    monkeypatch.setattr(linking, "save", save)
    monkeypatch.setattr(linking, "SMALL_TABLE", small)
    chain, star = [(i, i + 1) for i in range(10, 30)], [(50, i) for i in range(40, 60)]
    links = tables.save(spark.createDataFrame(chain + star + star[:3] + [(70, 70)], "a long, b long"), "links")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        found = linking.components(links).collect()
        rounds = len(plans)
        again = linking.components(tables.save(spark.createDataFrame(found).toDF("a", "b"), "links")).collect()
    assert sorted(map(tuple, found)) == [(i, 10) for i in range(11, 31)] + [(i, 40) for i in range(41, 60)] == sorted(map(tuple, again))
    assert rounds <= 5 and len(plans) == rounds + 1
    assert all(("SortMergeJoin" in p) == (small == 0) for p in plans)


def test_saved_tables_leave_no_shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: str(blocks.getAllFiles().toString()).count("shuffle_")
    before = shuffles()
    tables.save(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert shuffles() <= before


def test_long_texts_are_dealt_few_at_a_time(monkeypatch):
    monkeypatch.setattr(language_model, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 1)))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(100)), "text": ["word " * 40_000] * 100, "held": [False] * 100})
    found = list(language_model.slices(iter([batch])))
    assert [i for _, ids, _, _ in found for i in ids] == list(range(100)) and len({number for number, *_ in found}) == len(found)
    assert max(len(ids) for _, ids, _, _ in found) <= 21


def test_every_step_of_scoring_takes_few_long_texts_at_a_time(spark, monkeypatch):
    docs = documents(spark, ["word " * 40_000] * 60).coalesce(1)
    before, largest, save = spark.conf.get(language_model.BATCH_CONF, None), {}, language_model.save

    def batch_bytes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.nbytes]})

    def watched(df, name):
        largest[name] = docs.select("text").mapInArrow(batch_bytes, "n long").agg(F.max("n")).first()[0]
        return save(df, name)

    monkeypatch.setattr(language_model, "save", watched)
    assert language_model.score_texts(docs, F.lit(False)).agg(F.sum("n_known")).first()[0] == 60 * 40_001
    assert {"word_survey", "context_tables", "text_scores"} <= largest.keys() and max(largest.values()) < 4 << 20
    assert spark.conf.get(language_model.BATCH_CONF, None) == before


def test_features_take_memory_for_some_texts_only():
    texts = pa.array([None, "", *[prose(k, 400) for k in range(2000)]])
    want = [x.tolist() for i in (0, 1, 2, 300, 2001) for x in toxicity.features(texts.slice(i, 1))]
    tracemalloc.start()
    found = {i: x.tolist() for i, x in enumerate(toxicity.features(texts)) if i in (0, 1, 2, 300, 2001)}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert list(found.values()) == want and peak < 16 << 20
