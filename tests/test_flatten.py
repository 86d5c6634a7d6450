"""Flattening against a plain-Python version, on made-up records with odd keys."""

import json

import pyarrow as pa

from alertlake.functions import json_text
from alertlake.functions.json_text import element_texts

# made-up records: mixed kinds under one key, quotes, keys that differ in case, colliding names
RECORDS = [
    '{"a": 1, "it\'s": {"b?": true}, "Ab": "x", "ab": 1.50, "n": null}',
    '{"a": {"b": 2, "c": {"d": [1, 2.50, 2e3]}}, "e": {}, "f": [], "g": [null, 1.50], "n": {"m": 3}}',
    '{"a_b": 12345678901234567890.5, "a": {"b": null}, "h": ["x", true, 7]}',
]


def _plain(value, path=()):
    if isinstance(value, dict):
        return {k: v for key, inner in value.items() for k, v in _plain(inner, (*path, key)).items()}
    if isinstance(value, list) and value and all(isinstance(x, (str, int, float)) for x in value):
        return {"_".join(path): None}  # list text is compared on its own
    return {"_".join(path): value}


def test_element_texts_are_verbatim(spark):
    bodies = ['{"x": [1], "features": [ {"a": 1.50} , 7,"é" ], "y": {}}', '{"features": []}', '{"features": [1], "features": [2e3]}',
              '{"features": 3}', "{}", "[1]", '{"features": [1', None, ""]
    df = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    got = [r[1] for r in df.select("i", element_texts("body")).orderBy("i").collect()]
    assert got == [['{"a": 1.50}', "7", '"é"'], [], ["2e3"], None, None, None, None, None, None]


def test_few_texts_are_held_as_python_objects_at_once():
    held = []

    class Texts:
        """Stands for an Arrow array and notes how many texts are taken from it at once."""

        def __len__(self):
            return 7

        def slice(self, at, n):
            held.append(len(range(at, min(at + n, 7))))
            return pa.array([str(i) for i in range(at, min(at + n, 7))])

    got = json_text._converted(Texts(), lambda x: [x], pa.list_(pa.string()), 3)
    assert got.to_pylist() == [[str(i)] for i in range(7)] and held == [3, 3, 1]
