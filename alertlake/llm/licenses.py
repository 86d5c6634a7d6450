"""License statements in texts, found by ordered signature rules.

A text is read as its words in lower case, so that line breaks and marks inside a
statement don't matter. Each rule is a regular expression over words, with a
keyword that must stand nearby before the expression is tried. Rules overlap on
purpose: a detection goes when an earlier rule's detection contains it, so
"licensed under the Apache License, Version 2.0" is one statement and not three.
Plain phrases are the exception: every place of theirs is kept.

Long texts are searched in pieces that overlap by more words than any statement
has, and each detection belongs to the piece in which it starts. So the work on
a text grows with its length, and one statement in it costs one piece.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.sources.tables import table_path

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of a piece, and words by which it reaches into its neighbours.
PIECE, REACH = 200, 32
#: Every statement holds one of these.
TRIGGER = r"(?i)licen[cs]|reserved|commons|gpl|(?<![^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])cc"

#: Phrases of which every place counts, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Names that stand before the word "license": label, keyword, expression, versions.
NAMES = [
    ("academic-free", "academic free", "academic free", "1.1 1.2 2.0 2.1 3.0"),
    ("agpl", "affero", "(?:gnu )?affero general public", "1.0 3.0"),
    ("apache", "apache", "apache(?: software)?", "1.0 1.1 2.0"),
    ("apple-public-source", "apple", "apple public source", "1.0 1.1 1.2 2.0"),
    ("artistic", "artistic", "(?:perl )?artistic", "1.0 2.0"),
    ("boost", "boost", "boost(?: software)?", "1.0"),
    ("bsd", "bsd", "(?:original |modified |new |revised |simplified )?bsd(?: style)?", ""),
    ("bsd-2-clause", "bsd", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd)", ""),
    ("bsd-3-clause", "bsd", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd)", ""),
    ("business-source", "business source", "business source", "1.1"),
    ("cc-by", "attribution", "(?:creative commons )?attribution", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc", "noncommercial", "(?:creative commons )?attribution noncommercial", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-sa", "sharealike", "(?:creative commons )?attribution sharealike", "1.0 2.0 2.5 3.0 4.0"),
    ("cddl", "common development", "common development and distribution", "1.0 1.1"),
    ("cecill", "cecill", "cecill(?: free software)?", "1.0 2.0 2.1"),
    ("common-public", "common public", "common public", "1.0"),
    ("creative-commons", "creative commons", "creative commons", ""),
    ("eclipse", "eclipse", "eclipse public", "1.0 2.0"),
    ("educational-community", "educational", "educational community", "1.0 2.0"),
    ("eupl", "european union", "european union public", "1.0 1.1 1.2"),
    ("free-documentation", "free documentation", "(?:gnu )?free documentation", "1.1 1.2 1.3"),
    ("gpl", "general public", "(?:gnu )?general public", "1.0 2.0 3.0"),
    ("isc", "isc", "isc", ""),
    ("latex-project", "latex", "latex project public", "1.0 1.1 1.2 1.3"),
    ("lgpl", "general public", "(?:gnu )?(?:lesser|library) general public", "2.0 2.1 3.0"),
    ("microsoft-public", "microsoft", "microsoft public", ""),
    ("microsoft-reciprocal", "microsoft", "microsoft reciprocal", ""),
    ("mit", "mit", "(?:mit|expat)", ""),
    ("mozilla", "mozilla", "mozilla public", "1.0 1.1 2.0"),
    ("netscape", "netscape", "netscape public", "1.0 1.1"),
    ("open-database", "open database", "open database", "1.0"),
    ("open-font", "open font", "(?:sil )?open font", "1.0 1.1"),
    ("open-government", "open government", "open government", "1.0 2.0 3.0"),
    ("open-software", "open software", "open software", "1.0 1.1 2.0 2.1 3.0"),
    ("openssl", "openssl", "openssl", ""),
    ("php", "php", "php", "3.0"),
    ("postgresql", "postgresql", "postgresql", ""),
    ("python", "python", "python(?: software foundation)?", "2.0"),
    ("server-side-public", "server side", "server side public", "1.0"),
    ("universal-permissive", "universal permissive", "universal permissive", "1.0"),
    ("w3c", "w3c", "w3c(?: software)?", ""),
    ("zlib", "zlib", "zlib", ""),
    ("zope", "zope", "zope public", "1.1 2.0 2.1"),
]
#: Short names that need no word "license".
CODES = [
    ("agpl", "agpl", "(?:gnu )?agpl", "3.0"),
    ("cc-by", "cc by", "cc by", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc", "cc by nc", "cc by nc", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nd", "cc by nd", "cc by nd", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-sa", "cc by sa", "cc by sa", "1.0 2.0 2.5 3.0 4.0"),
    ("cc0", "cc0", "cc0", "1.0"),
    ("gpl", "gpl", "(?:gnu )?gpl", "1.0 2.0 3.0"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", "2.0 2.1 3.0"),
]

TERMS = "(?:the |a |an )?(?:terms (?:and conditions )?of (?:the |a |an )?)?"
#: How a name is used, the surest use first, and how sure each is.
USES = [
    (f"licen[cs]ed under {TERMS}", 1.0),
    (f"(?:available|distributed|made available|offered|provided|published|released) under {TERMS}", 0.9),
    (f"(?:governed by|subject to) {TERMS}", 0.8),
    ("", 0.6),
]
PHRASE_SCORE = 0.5


def _version(version: str) -> str:
    """``2.0`` as in "2", "2.0", "v2" or "version 2.0"; other minor numbers must be there."""
    major, minor = version.split(".")
    return f"(?:v|(?: version| release| v)? v?){major}" + ("(?: 0)?" if minor == "0" else f" {minor}")


def needed(words: str) -> str:
    """An expression without its optional parts."""
    shorter = re.sub(r"\(\?:[^()]*\)\?", "", words)
    return words if shorter == words else needed(shorter)


def signature_rules() -> list[dict]:
    """All rules, earlier ones first: names with a version before those without, each
    in its surest use first, longer names before names that they hold and 2.1 before
    2.0, of which "2" is enough, then phrases."""
    named = [(label, key, f"{name} licen[cs]e", versions) for label, key, name, versions in NAMES] + CODES
    named.sort(key=lambda row: -len(needed(row[2])))
    found = [(f"{label}-{v}", key, name + _version(v)) for label, key, name, versions in named for v in sorted(versions.split(), key=lambda v: v.endswith(".0"))]
    found += [(label, key, name) for label, key, name, _ in named]
    rules = [{"label": label, "keyword": key, "words": use + name, "score": score, "phrase": False} for label, key, name in found for use, score in USES]
    rules += [{"label": label, "keyword": words, "words": words, "score": PHRASE_SCORE, "phrase": True} for words, label in PHRASES.items()]
    return [rule | {"place": i} for i, rule in enumerate(rules)]


def _pattern(words: str) -> str:
    """An expression over words as one over words that carry their number, like ``cc#7 by#8``."""
    return "(?<![^ ])" + words.replace(" ", r"#\d+ ") + r"#\d++"


def _rules() -> Column:
    rows = [{**rule, "pattern": _pattern(rule["words"])} for rule in signature_rules()]
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<label string, keyword string, pattern string, score double, phrase boolean, place int>>")


def _piece(words: Column, start: Column) -> Column:
    begin = F.greatest(start - REACH, F.lit(0))
    text = F.translate(F.array_join(F.slice(words, begin + 1, start + PIECE + REACH - begin), " "), UPPER, LOWER)
    return F.struct(start.alias("start"), begin.alias("begin"), text.alias("text"))


def _numbered(piece: Column) -> Column:
    words = F.transform(F.split(piece["text"], " "), lambda word, i: F.concat(word, F.lit("#"), (i + piece["begin"]).cast("string")))
    return F.struct(piece["start"].alias("start"), piece["text"].alias("text"), F.array_join(words, " ").alias("numbered"))


def _detections(piece: Column, rules: Column) -> Column:
    def of_rule(rule: Column) -> Column:
        def place(found: Column) -> Column:
            first, last = (F.regexp_extract(found, number, 1).cast("int") for number in (r"#(\d+)", r"#(\d+)$"))
            return F.struct(rule["label"].alias("label"), first.alias("first_word"), last.alias("last_word"), rule["score"].alias("score"),
                            rule["phrase"].alias("phrase"), rule["place"].alias("rule"))

        return F.transform(F.regexp_extract_all(piece["numbered"], rule["pattern"], F.lit(0)), place)

    tried = F.filter(rules, lambda rule: F.contains(piece["text"], rule["keyword"]))
    return F.struct(piece["start"].alias("start"), F.flatten(F.transform(tried, of_rule)).alias("found"))


def _kept(piece: Column) -> Column:
    def stays(one: Column) -> Column:
        contained = F.exists(
            piece["found"],
            lambda other: (other["rule"] < one["rule"]) & (other["first_word"] <= one["first_word"]) & (other["last_word"] >= one["last_word"]),
        )
        own = (one["first_word"] >= piece["start"]) & (one["first_word"] < piece["start"] + PIECE)
        return own & (one["phrase"] | ~contained)

    return F.filter(piece["found"], stays)


def license_statements(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, statements)`` for every row of ``docs``.

    ``statements`` lists each detection's ``label``, ``first_word`` and
    ``last_word`` (from 0), ``score``, whether it is a plain ``phrase``, and its
    ``rule``. It is empty for a text that is null, empty or without statements.
    Rows may repeat or lack an id; other columns don't matter."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"), F.col("text").rlike(TRIGGER).alias("likely"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(PIECE))
    pieces = F.filter(F.transform(starts, lambda start: _piece(F.col("words"), start)), lambda piece: piece["text"].rlike(TRIGGER))
    rules = _rules()
    found = F.transform(F.transform(F.transform(pieces, _numbered), lambda piece: _detections(piece, rules)), _kept)
    none = F.array().cast("array<struct<label:string,first_word:int,last_word:int,score:double,phrase:boolean,rule:int>>")
    return rows.select("doc_id", F.size("words").cast("long").alias("n_words"), F.when(F.col("likely"), F.flatten(found)).otherwise(none).alias("statements"))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements of the table ``documents``, one row for each document."""
    found = license_statements(spark.read.parquet(table_path(data_dir, "documents")))
    phrases = F.filter("statements", lambda x: x["phrase"])
    labels = lambda rows: F.array_join(F.array_sort(F.array_distinct(rows["label"])), ",")
    return found.select("doc_id", "n_words", "statements", phrases.alias("phrases")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").cast("long").alias("first_word"),
        F.array_max("phrases.first_word").cast("long").alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"),
        labels(F.col("statements")).alias("labels"),
        F.coalesce(F.array_max("statements.score"), F.lit(0.0)).alias("score"),
        "statements",
    )
