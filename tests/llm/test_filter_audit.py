"""The filter audit against filters applied one after another to made-up documents."""

import random
import re
from itertools import permutations

from alertlake.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, mask string"


def _fails(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": text in earlier,
    }


def _expected(docs, labels):
    rows, earlier = [], set()
    for doc_id, text, lang, *_ in sorted(docs, key=lambda r: r[0]):
        rows.append((lang or "", _fails(text or "", earlier), labels.get(doc_id, (0, 0))))
        earlier.add(text or "")
    out, shapley = {}, {}
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                lost = [r for r in left if r[1][f]]
                left = [r for r in left if not r[1][f]]
                shapley[part, f] = shapley.get((part, f), 0) + len(lost)
                alone = sum(r[1][f] and sum(r[1].values()) == 1 for r in own)
                out[part, order, step] = [len(left), len(lost), sum(r[1][f] for r in own) - len(lost), alone,
                                          sum(r[2][0] == 1 for r in lost), sum(r[2][1] == 1 for r in lost)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def _documents():
    rng, texts = random.Random(5), ["", None, "A B\x0bC", "Ä" * 40 + "B"]
    for _ in range(60):
        vocabulary = [f"w{i}" for i in range(rng.choice([20, 400]))] + ["UPPER"] * rng.choice([0, 30]) + ["a|b"] * rng.choice([0, 1])
        texts.append(" ".join(rng.choice(vocabulary) for _ in range(rng.choice([50, 199, 200, 300]))))
    texts += rng.choices(texts, k=60)
    return [(i * 3, text, rng.choice(["en", "de", None, ""]), "x") for i, text in enumerate(texts)]


def test_every_order_equals_filters_applied_in_turn(spark):
    docs, rng = _documents(), random.Random(6)
    labels = {row[0]: (rng.choice([0, 1, None]), rng.choice([0, 1])) for row in docs[::2]}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.filter_interactions(filter_audit.failed_filters(spark.createDataFrame(docs, SCHEMA), table), "ABCDE").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == _expected(docs, labels) and len(got) == 3 * 600


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(250))
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    rows = [(None, text, "en", "x"), (1, text, "en", "x"), (1, text, "en", "x"), (None, text + " more", "en", "x")]
    cells = filter_audit.failed_filters(spark.createDataFrame(rows, SCHEMA), labels)
    assert {(r["mask"], r.n, r.good, r.toxic) for r in cells.collect() if r.n} == {(0, 2, 1, 1), (16, 2, 1, 1)}
    assert filter_audit.filter_interactions(filter_audit.failed_filters(spark.createDataFrame([], SCHEMA), labels), "ABCDE").count() == 0
