"""Shards, URL verdicts and language predictions on small rows."""

import random
import subprocess
import sys

from pyspark.sql import functions as F

from spotwatt.llm import language_id, sharding
from spotwatt.llm.url_filters import ALLOW, BLOCK, Rule, judge_pages
from tests.compare import data_dir


def test_one_more_shard_only_takes_rows(spark):
    rows = spark.range(20_000).select(F.col("id").alias("key"), F.lit("x").alias("shard"))
    for shards in (1, 7, 16, 300):
        placed = sharding.assign_shards(rows, "key", shards)
        counts = [r["count"] for r in placed.groupBy("shard").count().collect()]
        assert len(counts) == shards and max(counts) < 1.8 * 20_000 / shards
        assert placed.where((F.col("shard") != F.col("grown_shard")) & (F.col("grown_shard") != shards)).count() == 0
        again = placed.select("key", F.col("grown_shard").alias("before"))
        assert sharding.assign_shards(again, "key", shards + 1).where("shard != before").count() == 0


def test_slots_have_no_gaps(spark):
    keys = [(i % 50 if i % 3 else None, i % 7) for i in range(500)]  # repeated and null keys
    rows = spark.createDataFrame(keys, "key BIGINT, size INT")
    placed = sharding.number_slots(sharding.assign_shards(rows, "key", 4), "key", ["key", "size"]).collect()
    for shard in range(4):
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len(placed) == 500


def test_sharding_works_after_the_same_table_was_read():
    """What a session ran before can lead Spark to other filters, so this takes a new one."""
    job = """if True:
        import sys
        from spotwatt.llm.queries import document_shards
        from spotwatt.session import build_session
        spark = build_session("local[2]", shuffle_partitions=4)
        spark.read.parquet(sys.argv[1] + "/documents.parquet").select("doc_id", "text", "lang").collect()
        assert document_shards(spark, sys.argv[1]).count() > 0
    """
    subprocess.run([sys.executable, "-c", job, data_dir("sf0.001")], check=True, timeout=300)


def test_verdicts_spread_to_aliases_and_allow_goes_first(spark):
    rules = [Rule(BLOCK, "bad.com"), Rule(ALLOW, "bad.com", "/ok/"), Rule(BLOCK, "spam.org", "/x")]
    link = '<link href="{}" rel=canonical>'
    pages = [
        (1, "http://sub.BAD.com/a?q#f", None), (2, "https://bad.com/ok/b", None), (3, "http://notbad.com/", None),
        (4, "http://mirror.net/a", link.format("http://bad.com/a")), (5, "http://other.net/a", link.format("http://mirror.net/a")),
        (6, "http://mixed.net/", link.format("http://bad.com/1") + '<meta http-equiv="refresh" content="0; url=http://bad.com/ok/2">'),
        (7, None, None), (8, "no url", ""), (9, "http://spam.org/xyz", None), (9, "http://spam.org/xyz", None), (10, "http://spam.org", None),
    ]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id BIGINT, url STRING, html STRING, verdict STRING")
    rows = judge_pages(table, rules).collect()
    assert len(rows) == len(pages)
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in rows} == {
        1: ("bad.com/", BLOCK), 2: ("bad.com/ok/", ALLOW), 3: (None, ALLOW), 4: (None, BLOCK), 5: (None, BLOCK),
        6: (None, ALLOW), 7: (None, ALLOW), 8: (None, ALLOW), 9: ("spam.org/x", BLOCK), 10: (None, ALLOW)}
    assert judge_pages(table.limit(0), rules).count() == 0


def test_links_lead_to_sites_and_folders_that_are_no_pages(spark):
    rules = [Rule(BLOCK, "net"), Rule(BLOCK, "site.com", "/de/")]
    links = {"https://spam.example.net/": BLOCK, "https://spam.example.net": BLOCK, "//spam.example.net/?q": BLOCK, "/de/": BLOCK,
             "../de/1": BLOCK, "../../../de/./x": BLOCK, "../de/..": ALLOW, "de/": ALLOW, "/login?next=http://a.net/": ALLOW,
             "?de": ALLOW, "#de": ALLOW, "mailto:a@b.net": ALLOW, "http://site.com/de/2": BLOCK}
    for html in ('<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'):
        rows = [(i, f"http://site.com/en/{i}", html.format(link)) for i, link in enumerate(links)]
        found = judge_pages(spark.createDataFrame([*rows, (99, None, html.format("/de/"))], "page_id BIGINT, url STRING, html STRING"), rules)
        assert {r["page_id"]: r["verdict"] for r in found.collect()} == {**dict(enumerate(links.values())), 99: ALLOW}


def test_held_out_texts_get_their_language(spark):
    draw = random.Random(6)
    syllables = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["schn", "ung", "ei", "ver"], "cc": ["é", "eau", "ou", "ç"]}

    def text(lang, n):
        return " ".join("".join(draw.choices(syllables[lang], k=draw.randrange(1, 4))) for _ in range(n))

    rows = [(i, text(lang, 60), lang) for i in range(240) for lang in [list(syllables)[i % 3]]]
    labelled = spark.createDataFrame(rows + [(990, None, "aa"), (991, "kaka", None)], "key BIGINT, text STRING, lang STRING")
    network = language_id.train(labelled)
    tests = [(i, text(lang, n), lang) for i, (lang, n) in enumerate([(x, n) for x in syllables for n in (8, 40, 3000)])]
    unknown = [(100, None, "und"), (101, "", "und"), (102, "12 - 34!", "und")]
    table = spark.createDataFrame(tests + unknown, "key BIGINT, text STRING, lang_pred STRING")
    found = {r["key"]: r for r in language_id.identify(table, network).collect()}
    assert {k: r["lang_pred"] for k, r in found.items()} == {k: lang for k, _, lang in tests + unknown}
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language_id.train(labelled.where("lang IS NULL")) is None
    assert {r["lang_pred"] for r in language_id.identify(table, None).collect()} == {"und"}
