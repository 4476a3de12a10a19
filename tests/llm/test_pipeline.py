"""Pipeline stages on rows made up for the tests."""

from collections import Counter

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed):
    return " ".join(f"word{seed * 1000 + i}" for i in range(200))


def test_one_document_of_each_group_stays(spark):
    long, other, third = prose(1), prose(2), prose(3)
    near = long.rsplit(" ", 1)[0] + " edited"
    rows = [(1, long), (1, long), (2, near), (2, other), (None, third), (None, third), (3, third)]
    docs = spark.createDataFrame([(i, text, "en", f"s{n % 2}", len(text)) for n, (i, text) in enumerate(rows)], SCHEMA)
    kept = [row.text for row in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert Counter("first" if t in (long, near) else t for t in kept) == Counter(["first", other, third])


def test_quality_stage_leaves_columns_as_they_are(spark, scratch):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame([(1, prose(1), "en", "a", 7), (2, "short", "en", "b", 8)], SCHEMA)
    docs = docs.selectExpr("*", "'own' as n_words", "'own' as stratum")
    kept = corpus_pipeline.apply_quality_rules(spark, docs, scratch).collect()
    assert kept == docs.where("doc_id = 1").collect()


def test_language_stage_drops_texts_that_fit_no_language(spark):
    words = {
        "en": "the old man walked down to harbour early in morning where boats were waiting for wind and rain".split(),
        "es": "el viejo hombre caminaba hacia puerto por la mañana donde los barcos esperaban viento y lluvia".split(),
    }
    draw = np.random.default_rng(0)
    known = [(lang, " ".join(draw.choice(own, 40))) for lang, own in words.items() for _ in range(200)]
    missing = [(None, " ".join(draw.choice(own, 40))) for own in words.values()]
    letters = " ".join("".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(40))
    finnish = "vanhan kalastajan vene odotti satamassa kun aamun ensimmäinen valo nousi hitaasti meren ylle ja tuuli tyyntyi"
    rows = [*known, *missing, (None, letters), (None, finnish)]
    docs = spark.createDataFrame([(i, text, lang, "s", len(text)) for i, (lang, text) in enumerate(rows)], SCHEMA)
    kept = {row.doc_id: row.lang for row in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert kept[400] == "en" and kept[401] == "es"
    assert 402 not in kept and 403 not in kept and len(kept) >= 400
