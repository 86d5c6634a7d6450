"""Near duplicates, repeated passages and fingerprints against brute-force versions."""

import hashlib
import random
import re

import numpy as np

from alertlake.llm import fingerprints, near_duplicates, passages, vectors


def _groups(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, i in enumerate(ids):
        for j in ids[a + 1 :]:
            if linked(i, j):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in ids}


def _edited_copies(rng):
    """Made-up texts: originals, and copies of them with a few words changed."""
    out = [None, "", "  ", "two words", "TWO words", "one", "one"]
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice((8, 60, 300)))]
        out.append(" ".join(words))
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(copy) // 30)):
                copy[rng.randrange(len(copy))] = "changed"
            out.append(" \t".join(copy))
    return out


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    texts = _edited_copies(random.Random(4))
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    want = _groups(list(range(len(texts))), lambda i, j: sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    for block in (500, 3):  # whole groups, and groups cut into blocks
        monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block)
        got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, width=4).collect()}
        assert {i: r.component_id for i, r in got.items()} == want
        assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}
        assert all(r.kept == (r.component_id == i) for i, r in got.items())
    assert near_duplicates.near_duplicates(docs.where("false")).count() == 0


def test_a_missing_id_joins_no_group(spark):
    text = "a text that is long enough for some shingles"
    docs = spark.createDataFrame([(5, text), (None, text), (5, text), (7, text.upper())], "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs).select("doc_id", "component_id", "kept").collect()
    assert sorted(got, key=str) == [(5, 5, True), (5, 5, True), (7, 5, False), (None, None, False)]


def test_a_large_group_sends_only_texts_apart_to_other_blocks(spark, monkeypatch):
    """Made-up group: 40 joined texts and 2 apart, in blocks of 10. Joined texts meet the one block of the others."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 10)
    seen = []
    monkeypatch.setattr(near_duplicates, "_linked", lambda cells, percent: seen.append(cells) or cells)
    sets = spark.range(42).selectExpr("id as doc_id", "X'00' as shingles", "array(named_struct('head', 0L, 'blocks', 5)) as groups")
    members = spark.range(42).selectExpr("0L as head", "id as doc_id", "1L as room", "if(id < 40, 0L, id) as component")
    near_duplicates.links_across_blocks(sets, members, 80)
    copies = {r.part: r["count"] for r in seen[0].groupBy("part").count().collect()}
    assert copies == {0: 40, 40: 5, 41: 5}


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 8, [2.0] * 8]
    for _ in range(40):
        centre = rng.standard_normal(16)
        rows += [(centre + 0.15 * rng.standard_normal(16)).tolist() for _ in range(5)] + [centre.tolist()] * 2
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)}
    near = lambda i, j: i in good and j in good and len(good[i]) == len(good[j]) and good[i] @ good[j] >= 0.9
    want = _groups(list(range(len(rows))), near)
    links = {i: sum(near(i, j) for j in range(len(rows)) if j != i) for i in range(len(rows))}
    for block in (1000, 4):
        monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
        got = {r.vec_id: r for r in vectors.near_vectors(table).collect()}
        assert {i: r.component_id for i, r in got.items()} == want
        assert {i: r.n_links for i, r in got.items()} == links
    assert vectors.near_vectors(table.where("false")).count() == 0


def test_rows_that_repeat_an_id_are_one_vector(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [5.0, 5.0]), (2, [1.0, 0.1]), (3, [1.0, 1.0]), (None, [1.0, 0.0]), (4, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(vectors.near_vectors(table).collect(), key=str)
    assert got == sorted([(1, 1, 1, True)] * 3 + [(2, 1, 1, False), (3, 0, 3, True), (None, 0, None, False), (4, 0, 4, True)], key=str)


def test_repeated_passages_go_and_first_ones_stay(spark):
    rng = random.Random(6)
    sentence = lambda: " ".join(f"w{rng.randrange(9000)}" for _ in range(9)) + ". "
    own = lambda n: "".join(sentence() for _ in range(n))
    passage = own(8)
    a, b, c = own(6) + passage + own(5), own(4) + passage + own(7), own(20)
    # made-up rows: a shared passage, a text that repeats itself, a copy, and texts too short for a span
    rows = [(1, a), (2, b), (3, c), (4, passage + "Between. " + passage), (5, c), (6, None), (7, ""), (8, "Short é."), (9, "Short é.")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, span string")
    got = {r.doc_id: r for r in passages.without_repeats(docs).collect()}
    texts = {i: r.text for i, r in got.items()}
    assert texts[1] == a and texts[3] == c and texts[5].strip() == "" and texts[6] is None and texts[7] == "" and texts[8] == texts[9] == "Short é."
    assert len(texts[2]) <= len(b) - 0.8 * len(passage) and texts[2].startswith(b[:100]) and texts[2].endswith(b[-200:])
    assert len(texts[4]) < 0.3 * len(passage) and {r.span for r in got.values()} == {"x"}
    for i, t in rows:
        cut = "".join(t[x.start : x.end] for x in got[i].removed) if t else ""
        assert len(cut) == len(t or "") - len(texts[i] or "")


def test_short_passages_without_marks_are_found_inside_sentences(spark):
    """Made-up texts: each pair shares 51 words, in one of the two over several lines."""
    rng = random.Random(7)
    own = lambda n, kinds=9000: " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))
    rows, shared = [], 200
    for i in range(shared):
        passage = own(51, 9000 if i % 4 else 3)
        rows.append((2 * i, f"{own(20)} {passage} {own(20)}"))
        rows.append((2 * i + 1, f"{own(33)} {re.sub(r'((?:[^ ]+ ){10})', lambda m: m[1][:-1] + chr(10), passage)} {own(12)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in passages.without_repeats(docs).collect()}
    for i in range(shared):
        before, after = rows[2 * i + 1][1].split(), got[2 * i + 1].text.split()
        assert len(before) - len(after) >= passages.SPAN_WORDS
        assert after[:33] == before[:33] and after[-12:] == before[-12:]


def test_fingerprints_tell_edits_from_other_texts(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [None, "é", " ".join(words[:200]), "\n".join(words[200:300]), "a\n\nb  c", "a\n\nb  c", " ".join(words[300:])]
    docs = spark.createDataFrame([(10 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = fingerprints.edited_fingerprints(docs).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for i, r in enumerate(rows):
        text, following = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint == r.edited_fingerprint) == (text == edited)
    assert rows[4].fingerprint == rows[5].fingerprint and rows[4].near_next == 1
    assert 0.3 < rows[2].near_edited < 0.8 and rows[2].near_next == 0
    assert 45 <= rows[3].edited_paragraph <= 55 and rows[3].edited_section == rows[3].edited_paragraph // 8
    assert fingerprints.edited_fingerprints(docs.where("false")).count() == 0
