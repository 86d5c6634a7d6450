"""Canonical JSON text of a value, the input of the content hash.

Object keys are sorted by code point at every level, items are separated by
``", "`` and keys followed by ``": "``; strings use the standard JSON escapes
with every non-ASCII character written as ``\\uXXXX``; numbers keep the text
they were written with. The text depends only on the value, never on key
order or spacing in the source.
"""

from __future__ import annotations

import hashlib
import json


class _Number(str):
    """A JSON number kept as the token it was written as."""


def _loads(text: str):
    return json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=_Number, strict=False)


def _encode(value, out: list[str]) -> None:
    if isinstance(value, dict):
        out.append("{")
        for i, key in enumerate(sorted(value)):
            if i:
                out.append(", ")
            out.append(json.dumps(key))
            out.append(": ")
            _encode(value[key], out)
        out.append("}")
    elif isinstance(value, list):
        out.append("[")
        for i, item in enumerate(value):
            if i:
                out.append(", ")
            _encode(item, out)
        out.append("]")
    elif isinstance(value, _Number):
        out.append(str.__str__(value))
    elif value is True:
        out.append("true")
    elif value is False:
        out.append("false")
    elif value is None:
        out.append("null")
    else:
        out.append(json.dumps(value))


def canonical_text(text: str) -> str:
    out: list[str] = []
    _encode(_loads(text), out)
    return "".join(out)


def content_id(text: str | None) -> str | None:
    """First 16 hex digits of the SHA-256 of the canonical text."""
    if text is None:
        return None
    return hashlib.sha256(canonical_text(text).encode("utf-8")).hexdigest()[:16]
