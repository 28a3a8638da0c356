"""Similar texts, benchmark items, notices and vectors against brute force on small rows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from spotwatt.llm import cover_tree, decontamination, jaccard_join, license_scan
from spotwatt.llm.components import connected_components


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i: i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def near_copies():
    """Texts in groups with more and more words changed; copies, empty and very short ones among them."""
    draw, words = random.Random(5), [f"w{i}" for i in range(500)]
    texts = ["", None, None, "...", "...", "two words", "Two  words!", "one"]
    for _ in range(12):
        base = draw.choices(words, k=120)
        for changes in (0, 0, 1, 2, 3, 5, 9):
            new = list(base)
            for _ in range(changes):
                new[draw.randrange(len(new))] = draw.choice(words)
            texts.append(" ".join(new))
    return texts + [" ".join(draw.choices(words, k=20_000))]


@pytest.mark.parametrize("compared", [512, 3])
def test_classes_and_links_equal_brute_force(spark, monkeypatch, compared):
    monkeypatch.setattr(jaccard_join, "COMPARED_SETS", compared)  # small parts meet like large ones
    texts = near_copies()
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, set_id INT")
    sets = {t: shingles(t) for t in texts if t is not None}
    links = {t: {o for o in sets if o != t and sets[t] and len(sets[t] & sets[o]) >= 0.8 * len(sets[t] | sets[o])} for t in sets}
    rows = {r["doc_id"]: r for r in jaccard_join.similar_documents(table).collect()}
    for i, text in enumerate(texts):
        reached = {text}
        while text is not None and (more := {o for t in reached for o in links[t]} - reached):
            reached |= more
        first = i if text is None else min(j for j, t in enumerate(texts) if t in reached)
        assert (rows[i]["class_id"], rows[i]["n_links"]) == (first, len(links.get(text, ()))), text
    kept = jaccard_join.keep_one_of_each_class(table)
    assert {r["doc_id"] for r in kept.collect()} == {r["class_id"] for r in rows.values()}
    assert kept.columns == table.columns


def test_a_subtree_is_connected_from_its_deepest_nodes_up():
    draw = np.random.default_rng(3)
    for _ in range(50):
        leaves = draw.integers(0, 2, (40, 4), np.uint8)
        leaves = leaves[np.lexsort(leaves.T[::-1])]
        codes = draw.integers(0, 3, (40, 12), np.uint8)
        linked = (codes[:, None] == codes).sum(2) >= 8
        root = np.arange(40)  # brute force: every pair of leaves is compared
        while (new := np.where(linked, root, 40).min(1)).tolist() != root.tolist():
            root = new
        assert jaccard_join._climb(leaves, codes, 8).tolist() == root.tolist()


def test_prefixes_are_shortened_until_the_target_recall():
    for threshold in (0.5, 0.8, 0.95):
        length = jaccard_join.shortest_prefix(threshold)
        recall = [1 - (1 - threshold**n) ** jaccard_join.TREES for n in (length, length + 1)]
        assert recall[0] >= jaccard_join.TARGET_RECALL or length == 1
        assert recall[1] < jaccard_join.TARGET_RECALL or length == jaccard_join.DEPTH


def test_no_documents_have_no_classes(spark):
    table = spark.createDataFrame([], "doc_id BIGINT, text STRING")
    assert jaccard_join.similar_documents(table).count() == 0


def test_components_of_paths_stars_and_repeated_edges(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (1, 0), (1, 0)]
    found = connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT"))
    assert sorted(map(tuple, found.collect())) == [(i, 0) for i in range(41)] + [(i, 100) for i in range(100, 160)]


def test_items_are_found_with_other_values_if_these_are_consistent(spark):
    item = "so If Anna pays 12 dollars for 3 apples then how much does Anna pay for 9 apples today"
    texts = [item, item.replace("Anna", "Bob").replace("12", "15"), item.replace("Anna", "Bob", 1), "", None,
             "padding before it. " + item + " and after", "how much does it cost to pay for apples", item,
             item.replace("Anna", "Bob", 1).replace("12", "15").replace("9", "8")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, item_id INT")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id BIGINT, text STRING")
    found = {r["doc_id"]: r["exact"] for r in decontamination.find_items(docs, benchmark).collect()}
    assert found == {0: True, 1: False, 2: False, 5: True, 7: True}  # 2 still holds 16 words in a row
    assert {r["doc_id"] for r in decontamination.without_items(docs, benchmark).collect()} == {3, 4, 6, 8}
    assert decontamination.find_items(docs, benchmark.limit(0)).count() == 0


def test_items_are_found_in_any_case(spark):
    item = "Yesterday morning Maria Lopez drove 40 km from Lyon to a small farm where Jean sells fresh apples"
    texts = [item.upper(), item.lower(), item.replace("Maria Lopez", "Anna Berg"), "SOMETHING ELSE IN CAPITALS, WITH NO ITEM AT ALL"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    found = decontamination.find_items(docs, spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING"))
    assert {r["doc_id"]: r["exact"] for r in found.collect()} == {0: True, 1: True, 2: False}


def test_short_items_are_found_word_for_word_wherever_they_stand(spark):
    items = ["What is the capital of France?", "What is 12 + 30 * 4?", "Did Goethe or Schiller write Faust?",
             "How many apples does Anna buy for 12 dollars?"]
    texts = [f'Then she asked, "{item}" and left.' for item in items]
    # With other values, these are everyday phrases.
    texts += [items[3].replace("Anna", "Bob"), texts[3].replace("12", "15"), "What is the capital of Spain?", "What is 13 + 30 * 4?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    found = decontamination.find_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id BIGINT, text STRING")).collect()
    assert {(r["doc_id"], r["item_id"], r["exact"]) for r in found} == {
        (0, 0, True), (1, 1, True), (2, 2, True), (3, 3, True)}


def test_everyday_questions_are_no_leaks(spark):
    docs = spark.createDataFrame([(1, "How old is Bob now?"), (2, "What is the capital of Spain?"), (3, "How old is Anna now?")], "doc_id BIGINT, text STRING")
    benchmark = spark.createDataFrame([(1, "How old is Anna now?"), (2, "What is the capital of France?")], "item_id BIGINT, text STRING")
    assert {r["doc_id"] for r in decontamination.without_items(docs, benchmark).collect()} == {1, 2}


def test_items_copied_word_for_word_equal_brute_force(spark):
    draw, words = random.Random(8), [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    items = [draw.choices(words, k=draw.choice([4, 5, 7, 8, 12, 13, 30])) for _ in range(30)]
    texts = []
    for item in items * 6:
        first = draw.randrange(len(item))
        part = item[first: first + draw.randrange(1, 31)] if draw.random() < 0.7 else item
        texts.append([*draw.choices(words, k=draw.randrange(9)), *part, *draw.choices(words, k=draw.randrange(9))])
    expected = set()
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            size = min(len(item), decontamination.WINDOW_WORDS)
            held = {tuple(text[k: k + size]) for k in range(len(text) - size + 1)}
            shared = {k + n for k in range(len(item) - size + 1) if tuple(item[k: k + size]) in held for n in range(size)}
            if len(item) >= decontamination.LEAST_WORDS and len(shared) >= min(len(item), decontamination.SHARED_WORDS):
                expected.add((i, j, len(shared)))
    docs, benchmark = (spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], f"{key} BIGINT, text STRING")
                       for rows, key in ((texts, "doc_id"), (items, "item_id")))
    found = decontamination.find_items(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["shared_words"]) for r in found} == expected and len(expected) > 40


def test_values_may_have_more_words_than_the_items_own(spark):
    item = "so If Anna pays 12 dollars for 3 apples then how much does Anna pay for 9 apples today"
    other = item.replace("Anna", "Mary Ann").replace("12", "1,200").replace("3", "3.5")
    texts = [other, item.replace("12", "1 200"), f'They asked, "{other[3:]}"', other.replace("Mary Ann", "Bob", 1), item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    for start in (0, 3):  # without its first word, the item opens a sentence
        benchmark = spark.createDataFrame([(1, item[start:]), (2, other[start:])], "item_id BIGINT, text STRING")
        found = decontamination.find_items(docs, benchmark).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found if r["doc_id"] != 3} == {(d, i) for d in (0, 1, 2, 4) for i in (1, 2)}
        assert {r["item_words"] for r in found} == {19 - (start > 0), 23 - (start > 0)}


def test_notices_equal_brute_force(spark):
    draw = random.Random(4)
    filler = ["plain", "words", "version", "license", "the", "2", "under"]
    texts = [None, "", "MIT license mit LICENSE", "the apache\nlicense"]
    for _, template in license_scan.TEMPLATES:
        words = template.split()
        for drop in (0, 1, 3):
            kept = [w for i, w in enumerate(words) if i not in draw.sample(range(len(words)), drop)]
            texts.append(" ".join(draw.choices(filler, k=draw.randrange(60)) + kept + draw.choices(filler, k=30)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, words STRING")
    rows = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        expected = set()
        for label, template in license_scan.TEMPLATES:
            own = set(license_scan.template_words(template))
            share = max((len(own & set(words[at: at + 40])) / len(own) for at in range(0, len(words), 20)), default=0)
            if share >= 0.8:
                expected.add((label, round(share, 9)))
        assert {(n["label"], round(n["share"], 9)) for n in rows[i]["notices"]} == expected
        assert rows[i]["n_words"] == len(words)
    assert (rows[2]["places"], rows[2]["phrase_labels"], rows[3]["places"]) == ([0, 2], ["mit"], [1])


def test_a_fuller_notice_only_hides_its_own_words(spark):
    by, nc, sa, both = (f"Licensed under CC {name} 4.0." for name in ("BY", "BY-NC", "BY-SA", "BY-NC-SA"))
    far = " plain words" * 60 + " "
    cases = {by: "by", nc: "nc", sa: "sa", both: "nc sa", by + far + nc: "by nc", nc + far + by: "by nc", by + nc: "by nc", nc + by: "by nc",
             nc + nc: "nc", nc + sa: "nc sa", both + by: "by nc sa", "This CC BY-NC 4.0 work is licensed under its terms": "nc"}
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id BIGINT, text STRING")
    labels = license_scan.notice_labels(F.col("notices"))
    found = {r["doc_id"]: set(r["labels"]) for r in license_scan.scan_licenses(docs).select("doc_id", labels.alias("labels")).collect()}
    for i, (text, expected) in enumerate(cases.items()):
        assert found[i] == {"cc-by" if e == "by" else f"cc-by-{e}" for e in expected.split()}, text


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "LEAF", 8)  # deep trees from few points
    monkeypatch.setattr(cover_tree, "BLOCK_VECTORS", 100)
    draw = np.random.default_rng(2)
    vectors = np.repeat(draw.integers(-900, 900, (30, 6)), 12, axis=0) + draw.integers(-9, 9, (360, 6)) // 8
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None]), (902, [])]
    table = spark.createDataFrame(rows, "vec_id BIGINT, vector ARRAY<BIGINT>")
    expected = []
    for q in range(0, 360, 20):
        order = [i for i in np.lexsort((np.arange(360), -(vectors @ vectors[q]))) if i != q][:5]
        expected += [(q, rank, int(i), int(vectors[i] @ vectors[q])) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, cover_tree.top_products(table, "vec_id % 20 = 0", 5).collect())) == expected
    few = cover_tree.top_products(table.where("vec_id < 3"), "vec_id = 0", 5).collect()
    assert [r["rank"] for r in few] == [1, 2]
    assert cover_tree.top_products(table.where(F.lit(False)), "vec_id = 0", 5).count() == 0


def test_joint_search_beyond_single_precision_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "BLOCK_QUERIES", 10)
    monkeypatch.setattr(cover_tree, "JOINT_BLOCKS", 3)
    monkeypatch.setattr(cover_tree, "BLOCK_VECTORS", 50)
    vectors = np.random.default_rng(3).integers(-40_000, 40_000, (400, 5))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id BIGINT, vector ARRAY<BIGINT>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in cover_tree.top_products(table, "vec_id % 4 = 0", 3).collect()}
    for q in range(0, 400, 4):
        order = [i for i in np.lexsort((np.arange(400), -(vectors @ vectors[q]))) if i != q][:3]
        assert [found[q, rank] for rank in (1, 2, 3)] == [(i, vectors[i] @ vectors[q]) for i in order]


def test_candidates_travel_once_however_many_queries(spark, monkeypatch):
    def arrived(batches, k):
        """Each task's bytes of vectors in place of what it finds."""
        size = sum(len(v) for b in batches for v in b.column("vectors").to_pylist())
        yield pa.record_batch([pa.array([TaskContext.get().partitionId()]), pa.array([0]), pa.array([size])], ["query_id", "vec_id", "score"])

    monkeypatch.setattr(cover_tree, "BLOCK_QUERIES", 10)
    monkeypatch.setattr(cover_tree, "BLOCK_VECTORS", 500)
    monkeypatch.setattr(cover_tree, "_search", arrived)
    table = spark.range(1000).selectExpr("id AS vec_id", "array(id, id + 1, id + 2, id + 3) AS vector")
    sizes = [r["score"] for r in cover_tree.top_products(table, "vec_id % 10 = 0", 3).collect()]
    assert 0 < sum(sizes) <= 1.5 * 1000 * 4 * 8
