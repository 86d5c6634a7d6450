"""Stages of the corpus pipeline on made-up documents."""

import random

import pytest

import corpus_pipeline


def test_near_duplicate_stage_keeps_rows_without_id_and_one_of_equal_rows(spark):
    text = lambda start: " ".join(f"w{i}" for i in range(start, start + 60))
    rows = [(1, text(0), "a"), (1, text(0), "a"), (2, text(0) + " more", "a"), (3, text(100), "b"), (3, text(100), "a"), (4, None, "a"),
            (None, text(200), "a"), (None, text(300), "a"), (None, text(300), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    want = [(1, text(0), "a"), (3, text(100), "a"), (4, None, "a"), (None, text(200), "a"), (None, text(300), "a")]
    assert got.columns == docs.columns and sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "le"], "bb": ["str", "ein", "üb", "och", "zt"]}
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(rng, lang, n=120):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(2, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents in two invented languages; toxic ones hold an invented insult. Some
    are copies, one language has no labels, a passage repeats, and texts are missing."""
    rng, rows, labels = random.Random(11), [], []
    passage = _text(rng, "aa", 60)
    for i in range(500):
        lang, toxic = rng.choice("ab") * 2, int(rng.random() < 0.3)
        words = _text(rng, lang).split()
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), "zzurfgrobnik")
        rows.append((i, " ".join(words), lang))
        labels.append((i, 1 - toxic, toxic))
    clean = [i for i, _, toxic in labels if not toxic]
    rows += [(1000, rows[clean[0]][1], "aa"), (1001, rows[clean[1]][1] + " more", "aa"), (1002, None, "aa"), (1003, "", None), (1004, "12 + 3", None),
             (1005, "Все люди рождаются свободными и равными в своем достоинстве", None)]
    rows += [(1010 + i, _text(rng, "aa") + " " + passage + " " + _text(rng, "aa"), None) for i in range(3)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, text, lang, "made-up", None if text is None else len(text)) for i, text, lang in rows], DOCUMENTS)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {i: text for i, text, _ in rows}, {i for i, _, toxic in labels if toxic}, clean, passage


def _ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_each_stage_does_its_part(spark, corpus):
    folder, texts, toxic, clean, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept[name] = stage(spark, docs, folder)
        assert kept[name].dtypes == docs.dtypes
    gone = set(texts) - _ids(kept["toxicity"])
    assert len(gone & toxic) >= 0.95 * len(toxic) and len(gone - toxic) <= 0.02 * len(texts) and 1002 not in gone
    assert set(texts) - _ids(kept["language"]) == {1002, 1003, 1004, 1005}
    assert set(texts) - _ids(kept["near_duplicates"]) == {1000, 1001}
    left = [r.text for r in kept["repeated_passages"].where("doc_id >= 1010").orderBy("doc_id").collect()]
    middle = " ".join(passage.split()[10:50])
    assert [middle in text for text in left] == [True, False, False]


def test_the_whole_run_places_every_kept_document(spark, corpus):
    folder, texts, toxic, clean, _ = corpus
    placed = _ids(corpus_pipeline.run(spark, folder))
    assert len(placed & set(clean)) >= 0.97 * len(clean) and len(placed & toxic) <= 0.05 * len(toxic)
    assert not placed & {1000, 1001, 1002, 1003, 1004, 1005} and {1010, 1011, 1012} <= placed


def test_missing_labels_drop_nothing_and_empty_tables_run(spark, corpus, tmp_path):
    folder, texts, *_ = corpus
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    for name, rows in {"none": labels.limit(0), "clean": labels.where("toxic = 0")}.items():
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        rows.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert _ids(corpus_pipeline.drop_toxic(spark, docs, f"{tmp_path}/{name}")) == set(texts)
    docs.limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    labels.limit(0).write.parquet(f"{tmp_path}/empty/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
