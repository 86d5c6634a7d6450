"""Column functions on JSON text that keep numbers as they were written.

Spark's JSON reader rewrites numbers (``1.50`` becomes ``1.5`` and long ones
lose digits), so the text of list elements and leaves is cut out here, in
Arrow batches.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from decimal import Decimal
from json.decoder import WHITESPACE

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from alertlake.functions.canonical_json import content_id

LEAF_SEPARATOR = "_"
LEAF = StructType([StructField(name, StringType()) for name in ("column", "kind", "value_text", "value_json")])


#: So many texts are held as Python objects at once, which take many times the memory of their Arrow form.
BODIES_AT_ONCE, ALERTS_AT_ONCE = 10, 200


class Number(str):
    """A JSON number as written."""


def _elements(body: str | None) -> list[str] | None:
    """JSON text of each element of a document's ``features`` list; of several
    such keys the last counts."""
    scan = json.JSONDecoder(strict=False).raw_decode
    skip = lambda at: WHITESPACE.match(body, at).end()
    try:
        at, out = skip(0), None
        if body[at] != "{":
            return None
        at = skip(at + 1)
        while body[at] != "}":
            key, at = scan(body, at)
            at = skip(skip(at) + 1)
            if key == "features" and body[at] == "[":
                at, out = skip(at + 1), []
                while body[at] != "]":
                    end = scan(body, at)[1]
                    out.append(body[at:end])
                    at = skip(end)
                    at = skip(at + 1) if body[at] == "," else at
                at += 1
            else:
                out = None if key == "features" else out
                at = scan(body, at)[1]
            at = skip(at)
            at = skip(at + 1) if body[at] == "," else at
        return out
    except (TypeError, ValueError, IndexError):
        return None


def _converted(texts: pa.Array, convert: Callable[[str | None], list | None], kind: pa.DataType, at_once: int) -> pa.Array:
    """``convert`` of each text, as an array of type ``kind``."""
    parts = [pa.array([], kind)]
    for at in range(0, len(texts), at_once):
        parts.append(pa.array([convert(x) for x in texts.slice(at, at_once).to_pylist()], kind))
    return pa.concat_arrays(parts)


@F.arrow_udf(ArrayType(StringType()))
def element_texts(body: pa.Array) -> pa.Array:
    """Texts of the elements of ``features``; null unless the body is an object with such a list."""
    return _converted(body, _elements, pa.list_(pa.string()), BODIES_AT_ONCE)


@F.arrow_udf(ArrayType(StringType()))
def element_content_ids(body: pa.Array, wanted: pa.Array) -> pa.Array:
    """Content ids of those elements of ``features`` for which ``wanted``, a list of
    booleans, is true; null for the others.

    Bodies that hold none are passed too: Spark limits the bytes of a batch by what
    it passes, and keeps the rows of a batch until their results are there."""
    def ids(text: pa.StringScalar, flags: list[bool] | None) -> list[str | None] | None:
        if not flags or True not in flags:
            return None
        return [content_id(x) if flag else None for x, flag in zip(_elements(text.as_py()) or [], flags)]

    return pa.array(map(ids, body, wanted.to_pylist()), pa.list_(pa.string()))


def _whole(text: str) -> str:
    """Half of a surrogate pair, which no UTF-8 text can hold, becomes ``?``."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _written(value: object) -> str:
    if isinstance(value, dict):
        return "{" + ", ".join(f"{json.dumps(k)}: {_written(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(map(_written, value)) + "]"
    return str(value) if isinstance(value, Number) else json.dumps(value, ensure_ascii=False)


def _kind(value: object) -> str:
    if isinstance(value, Number):
        if value.lstrip("-").isdigit():
            return "integer" if -(1 << 63) <= int(value) < 1 << 63 else "long number"
        return "decimal" if Decimal(repr(float(value))) == Decimal(value) else "long number"
    return {bool: "boolean", type(None): "null"}.get(type(value), "string")


def _walk(value: object, path: tuple[str, ...]) -> Iterator[tuple[str, object]]:
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from _walk(inner, (*path, key))
    elif isinstance(value, list):
        plain = value and all(isinstance(x, (str, bool)) for x in value)
        yield LEAF_SEPARATOR.join(path), ", ".join(map(str, value)) if plain else _written(value)
    else:
        yield LEAF_SEPARATOR.join(path), value


def _leaves(text: str | None) -> list[dict] | None:
    if text is None:
        return None
    found: dict[str, object] = {}
    for name, value in _walk(json.loads(text, parse_int=Number, parse_float=Number, strict=False), ()):
        name, value = _whole(name), _whole(value) if type(value) is str else value
        if value is not None or name not in found:
            found[name] = value
    return [
        {
            "column": name,
            "kind": _kind(value),
            "value_text": value if value is None or isinstance(value, str) else json.dumps(value),
            "value_json": _written(value),
        }
        for name, value in found.items()
    ]


@F.arrow_udf(ArrayType(LEAF))
def json_leaves(text: pa.Array) -> pa.Array:
    """Leaves of a JSON value: name, kind, text and JSON text. Names join keys
    from the top with ``_``; of leaves that share a name, the last one that is
    not null counts."""
    kind = pa.list_(pa.struct([(name, pa.string()) for name in LEAF.names]))
    return _converted(text, _leaves, kind, ALERTS_AT_ONCE)
