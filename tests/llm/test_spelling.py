"""Spelling variants against a comparison of all pairs of made-up words."""

import random

from pyspark.sql import functions as F

from alertlake.llm import spelling


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def _expected(counts, min_length, min_count, ratio):
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    out = {}
    for w, n in words.items():
        near = sorted(((-m, v) for v, m in words.items() if _near(w, v)))
        form = near[0] if near and -near[0][0] >= ratio * n else None
        out[w] = [form and form[1], None, n, len(near), form and -form[0]]
    for w, row in out.items():
        root = w
        while out[root][0]:
            root = out[root][0]
        row[1] = root
    return {w: tuple(row) for w, row in out.items()}


def _words(seed):
    """Made-up words of few letters, so that many are near; some repeat letters or hold marks above letters."""
    rng, counts = random.Random(seed), {}
    for _ in range(60):
        word = "".join(rng.choice("abcéß") for _ in range(rng.randint(5, 9)))
        counts[word] = rng.randint(1, 2000)
        for _ in range(rng.randint(0, 12)):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "é", word[at] * 2]) + word[at + 1 :]
            counts[word] = max(1, counts[word] if word in counts else rng.choice([3, 5, 25, 130]))
    return counts


def _run(spark, counts, **options):
    table = spark.createDataFrame(list(counts.items()), "word string, times int")
    words = table.select("word", F.lit("x").alias("n"), F.explode(F.sequence(F.lit(1), "times")).alias("near"))
    return {r.word: tuple(r)[1:] for r in spelling.spelling_variants(words, **options).collect()}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    for seed in (1, 2):
        counts = _words(seed)
        got = _run(spark, counts)
        assert got == _expected(counts, 6, 5, 5)
        assert max(n for _, _, _, n, _ in got.values()) > 3 and any(form and form != root for form, root, *_ in got.values())


def test_a_filter_too_small_for_the_words_changes_nothing(spark, monkeypatch):
    counts = _words(3)
    monkeypatch.setattr(spelling, "MAX_BLOCKS", 4)
    assert _run(spark, counts) == _expected(counts, 6, 5, 5)


def test_ties_long_words_nulls_and_empty_tables(spark):
    long = "ab" * 3000
    counts = {"colour": 5, "colours": 100, "colou": 900, "colouß": 100, "dolour": 100, long: 500, long[:-1]: 6, "apart!": 7}
    got = _run(spark, counts)
    assert got["colour"][0] == "colours" and got["colour"][3] == 3 and got[long[:-1]][0] == long and "colou" not in got
    assert got["apart!"] == (None, "apart!", 7, 0, None)
    assert _run(spark, {}) == {}
    texts = [(1, "Grün-grün ÉTÉ2x"), (2, None), (None, ""), (3, "a")]
    words = spelling.document_words(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(map(tuple, words.collect())) == [(1, "grün"), (1, "grün"), (1, "x"), (1, "ÉtÉ"), (3, "a")]
    assert spelling.spelling_variants(spark.createDataFrame([(None,)] * 9, "word string")).count() == 0
