"""Language mixtures and toxicity by held-out accuracy on made-up languages."""

import random

import pytest
from pyspark.sql import functions as F

from alertlake.llm import languages, toxicity

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["str", "ein", "üb", "och"], "cc": ["ção", "lha", "em", "dos"]}


def _text(rng, lang, n=60):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts in three invented languages; toxic ones hold one of two invented insults."""
    rng, rows = random.Random(2), []
    for i in range(600):
        lang, toxic = rng.choice(list(SYLLABLES)), int(rng.random() < 0.3)
        words = _text(rng, lang).split()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["grobnik", "zzurf"]))
        rows.append((i, " ".join(words), lang, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").cache()


def test_languages_of_held_out_and_mixed_texts(spark, labelled):
    model = languages.learn_languages(labelled.where("doc_id % 2 = 0"))
    mixture = languages.language_mixture(model)
    told = labelled.where("doc_id % 2 = 1").select("lang", mixture("text").alias("m"))
    assert told.where(F.get("m", F.lit(0))["lang"] != F.col("lang")).count() == 0
    rng = random.Random(3)
    rows = [(0, None), (1, ""), (2, "12 34 !?"), (3, _text(rng, "aa", 70) + " " + _text(rng, "bb", 30))]
    got = [r.m for r in spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", mixture("text").alias("m")).orderBy("doc_id").collect()]
    assert got[:3] == [[], [], []]
    assert [x.lang for x in got[3]] == ["aa", "bb"] and abs(got[3][0].share - 0.7) < 0.1
    nothing = languages.language_mixture(languages.learn_languages(labelled.where("false")))
    assert labelled.where(F.size(nothing("text")) > 0).count() == 0


def test_toxicity_of_held_out_texts(spark, labelled):
    learned = labelled.where("doc_id % 2 = 0")
    model = languages.learn_languages(learned)
    score = toxicity.toxicity_score(toxicity.learn_toxicity(learned.select("doc_id", "text"), learned.select("doc_id", "toxic"), model), model)
    rows = labelled.where("doc_id % 2 = 1").select("toxic", score("text").alias("score")).collect()
    assert sum((r.score >= toxicity.THRESHOLD) == r.toxic for r in rows) >= 0.97 * len(rows)
    blank = spark.createDataFrame([(None,), ("",), (" ",)], "text string").select(score("text").alias("score"))
    assert [r.score for r in blank.collect()] == [0.0, 0.0, 0.0]


def test_texts_in_languages_without_labels_are_unknown(spark, labelled):
    known = languages.known_language(languages.learn_languages(labelled.where("doc_id % 2 = 0")))
    held_out = labelled.where("doc_id % 2 = 1 and text is not null")
    assert held_out.count() > 0 and held_out.where(~known("text")).count() == 0
    others = ["Все люди рождаются свободными и равными", "人人生而自由", "", "12 + 3", None]
    rows = spark.createDataFrame([(t,) for t in others], "text string")
    assert rows.where(known("text")).count() == 0
    nothing = languages.known_language(languages.learn_languages(labelled.where("false")))
    assert labelled.where(nothing("text")).count() == 0


def test_texts_outside_the_start_teach_too(spark, labelled):
    model = languages.learn_languages(labelled)
    later = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) > 500_000  # the start takes texts with the lowest of these
    # made up for the test: another invented insult in toxic texts that the start doesn't hold
    changed = labelled.withColumn("text", F.when(later & (F.col("toxic") == 1), F.concat("text", F.lit(" vrumpel"))).otherwise(F.col("text")))
    one, other = (toxicity.learn_toxicity(docs.select("doc_id", "text"), labelled.select("doc_id", "toxic"), model, per_class=20) for docs in (labelled, changed))
    assert (one.embedding != other.embedding).any()


def test_labels_are_never_broadcast(spark, labelled):
    texts = toxicity.labelled_texts(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    assert texts.count() == labelled.count()
    plan = texts._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
