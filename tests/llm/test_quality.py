"""Language, quality, line rules and URL verdicts on small tables and on held-out documents."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from catalogflow.llm import language, line_rules, site_quality, url_filter
from catalogflow.llm.inputs import WORD_GAP, documents
from tests.conftest import data_folder
from tests.llm.conftest import SCHEMA, prose


def test_language_of_held_out_documents(spark):
    path = data_folder("sf0.01")
    found = language.document_languages(spark, path).where("held_out").join(documents(spark, path).select("doc_id", "lang"), "doc_id")
    right, n = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 250 and right / n > 0.98


def test_language_of_odd_texts(odd_docs, no_docs):
    model = language.fit(odd_docs)
    got = language.predict(odd_docs, model).collect()
    assert len(got) == odd_docs.count()
    by_id = {r.doc_id: r for r in got}
    assert all((by_id[i].lang_pred, by_id[i].score) == ("und", 0.0) for i in (4, 5, 9))
    assert all(0 <= r.score <= 1 and r.lang_pred in ("en", "de", "und") for r in got)
    assert {r.lang_pred for r in language.predict(odd_docs, language.fit(no_docs)).collect()} == {"und"}
    kept = language.keep_identified(odd_docs, model)
    assert kept.columns == odd_docs.columns
    told = language.predict(odd_docs, model).where("lang_pred != 'und' AND score >= 0.5")
    assert Counter(r.doc_id for r in kept.collect()) == Counter(r.doc_id for r in told.collect())
    assert language.keep_identified(no_docs, model).count() == 0
    unlabelled = language.keep_identified(odd_docs, language.fit(no_docs))
    assert {r.doc_id for r in odd_docs.collect()} - {r.doc_id for r in unlabelled.collect()} == {4, 5, 9}
    signs = odd_docs.sparkSession.createDataFrame([(1, "½ ²"), (2, "Ⅷ 一")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language.predict(signs, model).orderBy("doc_id").collect()] == [True, False]


def base_statistics(text: str | None) -> tuple:
    text = text or ""
    words = [w for w in re.split(WORD_GAP, text) if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.sub(WORD_GAP, "", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_word_statistics_match_brute_force(odd_docs, odd_rows, no_docs):
    got = line_rules.apply_line_rules(odd_docs).collect()
    want = Counter((r[0], *base_statistics(r[1])) for r in odd_rows)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == want
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in got)
    assert line_rules.apply_line_rules(no_docs).count() == 0


def test_pages_of_boilerplate_are_rejected_and_copies_are_not(spark):
    menu = "\n".join(prose(50 + i, 10) for i in range(8))
    rows = [(i, f"{menu}\n{prose(200 + i, 4)}", "en", "shop", 0, "") for i in range(30)]
    rows += [(100 + i, f"{menu}\n{prose(300 + i, 90)}", "en", "shop", 0, "") for i in range(5)]
    rows += [(200 + i, prose(7, 90), "en", "shop", 0, "") for i in range(30)]
    kept = {r.doc_id for r in line_rules.apply_line_rules(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == {r[0] for r in rows if r[0] >= 100}


def test_quality_classifier_on_documents_it_has_not_seen(spark):
    path = data_folder("sf0.1")
    labels = spark.read.parquet(f"{path}/labels.parquet")
    unseen = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    weights = site_quality.fit(documents(spark, path), labels.where(~unseen))
    found = site_quality.judge_documents(documents(spark, path), weights, F.col("source"), F.col("lang"))
    found = found.select("doc_id", (F.col("quality") >= 0.5).alias("good"), (F.col("toxic") >= 0.5).alias("bad"))
    rows = found.join(labels.where(unseen), "doc_id").collect()
    assert sum(r.good == bool(r.quality) for r in rows) / len(rows) > 0.95
    toxic = [r.bad for r in rows if r.toxic]
    assert sum(toxic) / len(toxic) > 0.8
    assert sum(r.bad for r in rows if not r.toxic) / len(rows) < 0.03


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0), (8, 0, 1), (9, None, 1), (None, 1, 1), (12, 0, 0)], "doc_id long, quality int, toxic int")
    weights = site_quality.fit(odd_docs, labels)
    got = site_quality.judge_documents(odd_docs, weights, F.col("source"), F.lit(None).cast("string")).collect()
    assert len(got) == odd_docs.count() and all(0 <= r.quality <= 1 and 0 <= r.toxic <= 1 for r in got)
    assert site_quality.judge_documents(no_docs, weights, F.col("source"), F.col("lang")).count() == 0


def test_pages_that_are_mostly_boilerplate_are_rejected(spark):
    footer = "all rights reserved by the makers of this page " * 6
    rows = [(i, f"{prose(i, 20 if i % 3 else 90)}\n{footer}", "site") for i in range(40)]
    rows += [(100 + i, f"{prose(100 + i, 60)}\n{footer}", f"site {i}") for i in range(9)] + [(200, footer, None)]
    found = line_rules.apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeat_percent=100).collect()
    texts: dict = {}
    for _, text, host in rows:
        texts.setdefault(host, set()).add(text)
    for (key, text, host), r in zip(rows, sorted(found, key=lambda r: r["doc_id"]), strict=True):
        lines = [x for x in text.split("\n") if x.strip()]
        often = [x for x in lines if (n := sum(x in t.split("\n") for t in texts[host])) >= 10 and n > 0.01 * len(texts[host])]
        left = sum(len(x.split()) for x in lines if x not in often)
        assert (r["doc_id"], r["kept"]) == (key, len(text.split()) >= 50 and left >= 0.5 * len(text.split()))
    assert 0 < sum(r["kept"] for r in found) < len(rows)


def test_boilerplate_is_taken_out_and_the_rest_is_judged(spark):
    menu = "Home  News About this shop and its makers"
    texts = {i: f"{menu.upper() if i % 2 else menu}\n\n{prose(i, 80)}" for i in range(20)}
    texts |= {20: f"{prose(20, 45)}\n{menu}", 21: f"{prose(21, 40)}\n{menu}\n" + "same old words " * 12, 22: prose(22, 80)}
    texts[23] = f"{' '.join(['a b c'] * 13)}\n{prose(23, 34)}\n{menu}"
    rows = spark.createDataFrame([(i, t, "shop") for i, t in texts.items()], "doc_id long, text string, source string")
    left = {r.doc_id: r.text for r in line_rules.take_out_boilerplate(rows).collect()}
    found = {r.doc_id: r for r in line_rules.apply_line_rules(rows).collect()}
    for i, t in texts.items():
        assert left[i] == "\n".join(x for x in t.split("\n") if x.lower() != menu.lower())
        assert found[i].n_boilerplate_words == (0 if i == 22 else 8)
    assert not any(r.base_failed for r in found.values())
    assert {i for i, r in found.items() if not r.kept} == {20, 23}


def test_unwanted_hosts_that_training_has_not_seen(spark):
    known = {u.split("/")[2] for u in url_filter.BLOCKED_URLS}
    unseen = ["casino-night", "lucky-casino", "bets-today", "cheap-pills", "spam-farm", "adult-videos", "ads-click", "free-money-win"]
    good = ["thistle-garden", "northern-art", "river-notes", "library-news", "the-orchard", "string-quartet", "maps-and-tides", "bread-oven"]
    assert not known & {f"{h}.example" for h in unseen}
    rows = [(i, f"http://{h}.example.org/en/{i}") for i, h in enumerate(unseen + good)]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), url_filter.fit(url_filter.labelled_urls(spark)))
    blocked = {r["page_id"] for r in found.where("verdict = 'block'").collect()}
    assert len(blocked & set(range(8))) >= 7 and len(blocked - set(range(8))) <= 1


def test_url_parts_rules_and_learned_verdicts(spark):
    cases = [  # invented addresses
        (1, "http://a.com/x?q", "a.com", "/x", "com/", "allow"),
        (2, "https://M.Example.com/en/1#t", "m.example.com", "/en/1", "example.com/en/", "block"),
        (3, "http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        (4, "http://b.net/fr/9", "b.net", "/fr/9", "net/fr/", "block"),
        (5, "http://c.com", "c.com", "", None, "allow"),
        (6, "http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (7, None, "", "", None, "allow"),
        (8, "no address", "", "", None, "allow"),
        (9, "http://the-casino-bets.example.org/de/5", "the-casino-bets.example.org", "/de/5", None, "block"),
        (10, "http://thornbury.example.org/de/5", "thornbury.example.org", "/de/5", None, "allow"),
        (None, "x://É.ORG/A://b", "É.org", "/A://b", None, "allow"),
    ]
    pages = spark.createDataFrame([(c[0], c[1], "x") for c in cases], "page_id long, url string, features string")
    model = url_filter.fit(url_filter.labelled_urls(spark))
    got = url_filter.judge_urls(pages, model).drop("p_block").collect()
    assert [tuple(r) for r in got] == [(c[0], *c[2:]) for c in cases]
    assert url_filter.judge_urls(pages.limit(0), model).count() == 0
