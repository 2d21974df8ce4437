"""A strict, streaming JSON parser for report payloads that preserves the exact digits of every number.

Spark's built-in readers cannot do this. ``from_json`` accepts trailing text and converts numbers through doubles, and
the variant type does the latter for exponents and is limited to 128 MiB. This parser never builds a tree of the whole
payload. Nested field values are validated with a stack and sliced from the source, so nesting depth is unlimited.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark import cloudpickle

# Serialize this module with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NEXT_CHARACTER = re.compile(r"[ \t\n\r]*(.?)", re.DOTALL)
_STRING_OR_SPACE = re.compile(r'"(?:[^"\\]++|\\.)*+"|[ \t\n\r]+')
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_CONTAINER_TYPES = frozenset((dict, list))


class _RawJson(str):
    """The raw JSON text of a number, array or object."""


class Payload(NamedTuple):
    """A parse result: whether the text is a single JSON object and, if so, its company info and processed items.

    ``misshapen`` holds the malformed text if the payload, its ``data`` or its ``reportData`` has the wrong type.
    """

    is_valid: bool
    items: object
    company_info: dict
    misshapen: bytes | None = None

    def stated(self) -> tuple[bytes | None, bytes | None]:
        """Return the company name and business model given in the payload."""
        return as_text(self.company_info.get("companyName")), as_text(
            self.company_info.get("businessModelName")
        )


def as_text(value: str | bool | None) -> bytes | None:
    """Encode a field as UTF-8: strings and numbers verbatim, other values as JSON text. Return ``None`` for null."""
    if value is None:
        return None
    return (value if isinstance(value, str) else json.dumps(value)).encode(
        errors="replace"
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _minify_token(found: re.Match) -> str:
    """Drop a whitespace token, or remove unnecessary escapes from a string token."""
    return (
        json.dumps(json.loads(found[0]), ensure_ascii=False)
        if "\\" in found[0]
        else found[0].strip()
    )


class _JsonCursor:
    def __init__(self, text: str):
        self._text, self._at = text, 0
        self._decode = json.JSONDecoder(
            parse_float=_RawJson, parse_int=_RawJson, parse_constant=_reject_constant
        ).raw_decode

    def peek(self) -> str:
        match = _NEXT_CHARACTER.match(self._text, self._at)
        self._at = match.start(1)
        return match[1]

    def skip(self, character: str) -> bool:
        is_next = self.peek() == character
        self._at += is_next
        return is_next

    def expect(self, character: str) -> None:
        if not self.skip(character):
            raise ValueError(f"Expected {character!r} at {self._at}")

    def _scalar(self) -> str | bool | None:
        value, self._at = self._decode(self._text, self._at)
        return value

    def _key(self) -> str:
        if self.peek() != '"':
            raise ValueError(f"Expected a key at {self._at}")
        key = self._scalar()
        self.expect(":")
        return key

    def _pass_over_value(self) -> None:
        """Validate and skip the next value. ``bracket_stack`` holds the expected closing brackets."""
        bracket_stack = []
        while True:
            if closing := _CLOSING_BRACKETS.get(self.peek()):
                self._at += 1
                bracket_stack.append(closing)
            else:
                self._scalar()
            if not closing or self.peek() == closing:
                while bracket_stack and self.skip(bracket_stack[-1]):
                    bracket_stack.pop()
                if not bracket_stack:
                    return
                self.expect(",")
            if bracket_stack[-1] == "}":
                self._key()

    def field(self) -> str | bool | None:
        """Read the next value, returning an array or object as minified JSON text."""
        if self.peek() not in _CLOSING_BRACKETS:
            return self._scalar()
        start = self._at
        self._pass_over_value()
        return _RawJson(
            _STRING_OR_SPACE.sub(_minify_token, self._text[start : self._at])
        )

    def record(self) -> dict | str | bool | None:
        """Read the next value like ``field``, but return an object as a dictionary of its fields."""
        if self.peek() != "{":
            return self.field()
        return self._flat_record() or {key: self.field() for key in self.keys()}

    def _flat_record(self) -> dict | None:
        """Decode the next object in one call if it is flat and non-empty (the common case), else return ``None``."""
        try:
            fields, end = self._decode(self._text, self._at)
        except RecursionError:
            return None
        if not fields or not _CONTAINER_TYPES.isdisjoint(map(type, fields.values())):
            return None
        self._at = end
        return fields

    def _entries(self, opening: str, read_entry: Callable[[], object]) -> Iterator:
        self.expect(opening)
        has_next = self.peek() != _CLOSING_BRACKETS[opening]
        while has_next:
            yield read_entry()
            has_next = self.skip(",")
        self.expect(_CLOSING_BRACKETS[opening])

    def records(self) -> Iterator[object]:
        """Iterate over the elements of an array."""
        return self._entries("[", self.record)

    def keys(self, *selected_keys: str) -> Iterator[str]:
        """Yield an object's keys, or only ``selected_keys``. The caller must read each value before advancing."""
        for key in self._entries("{", self._key):
            if key in selected_keys or not selected_keys:
                yield key
            else:
                self._pass_over_value()


def read_payload(
    text: bytes | None, gather: Callable[[Iterator[object]], object]
) -> Payload:
    """Parse all of ``text``, passing an iterator over ``data.reportData`` to ``gather``, which must exhaust it.

    For duplicate keys, the last value wins. If the array is missing, the items are the result of calling ``gather``
    on an empty iterator.
    """
    empty = payload = Payload(True, gather(iter(())), {})
    try:
        cursor = _JsonCursor((text or b"").decode())
        for _ in cursor.keys("data"):
            payload = _read_data(cursor, gather, empty)
        cursor.expect("")
    except ValueError:
        return Payload(
            False, empty.items, {}, (text or b"").decode(errors="replace").encode()
        )
    return payload


def _read_data(
    cursor: _JsonCursor, gather: Callable[[Iterator[object]], object], empty: Payload
) -> Payload:
    if cursor.peek() != "{":
        return empty._replace(misshapen=as_text(cursor.field()))
    payload = empty
    for key in cursor.keys("companyInfo", "reportData"):
        if key == "companyInfo":
            payload = payload._replace(
                company_info=info if isinstance(info := cursor.record(), dict) else {}
            )
        elif cursor.peek() == "[":
            payload = payload._replace(items=gather(cursor.records()), misshapen=None)
        else:
            payload = payload._replace(
                items=empty.items, misshapen=as_text(cursor.field())
            )
    return payload
