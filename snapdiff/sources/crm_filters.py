"""Filter text as the CRM's users write it, turned into a Spark condition.

    statecode eq 0 and contains(name,'LTDA')

A condition compares record fields with each other or with values: text in single
quotes (a quote inside is doubled), numbers, ``true``, ``false``, ``null``, dates
and instants.  ``not`` binds before ``and``, and ``and`` before ``or``.  Records are
read as text, so any field of any entity set can be named without a schema; the
kind of the other side says how the two compare.

A comparison is true or false, never NULL: a missing field equals only ``null``, and
every order or ``contains`` on it is false.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

INSTANT = r"\d{4}-\d\d-\d\d(?:T\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d:\d\d)?)?(?![\w-])"
RECORD_ID = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![\w-])"
TOKEN = re.compile(
    rf"""\s*(?:(?P<text>'(?:[^']|'')*')|(?P<id>{RECORD_ID})|(?P<instant>{INSTANT})|(?P<number>[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?(?![\w.]))
    |(?P<word>[A-Za-z_@][\w.@]*)|(?P<mark>[(),]))""",
    re.VERBOSE,
)
ORDERS: dict[str, Callable[[Column, Column], Column]] = {
    "gt": lambda a, b: a > b,
    "ge": lambda a, b: a >= b,
    "lt": lambda a, b: a < b,
    "le": lambda a, b: a <= b,
}
COMPARISONS = ("eq", "ne", *ORDERS)
RESERVED = {*COMPARISONS, "and", "or", "not", "contains"}


class FilterError(ValueError):
    """The filter text is malformed."""


@dataclass(frozen=True)
class Operand:
    """A field (kind ``field``, its name as value) or a value of some kind."""

    kind: str
    value: str

    def column(self, kind: str) -> Column:
        """The operand as text, a number or an instant; NULL if it cannot be read as that."""
        if self.kind == "null":
            return F.lit(None).cast("string")
        text = F.col(f"`{self.value}`") if self.kind == "field" else F.lit(self.value)
        if kind == "number":
            return text.try_cast("decimal(38,12)")
        return F.try_to_timestamp(text) if kind == "instant" else text


def _compare(left: Operand, word: str, right: Operand) -> Column:
    kinds = {left.kind, right.kind}
    kind = next((k for k in ("number", "instant") if k in kinds and kinds <= {k, "field"}), "text")
    a, b = left.column(kind), right.column(kind)
    if word in ORDERS:
        return F.coalesce(ORDERS[word](a, b), F.lit(False))
    same = a.eqNullSafe(b)
    return same if word == "eq" else ~same


class _Reader:
    """Reads one filter text from left to right."""

    def __init__(self, text: str):
        self.tokens: list[tuple[str, str]] = []
        self.fields: dict[str, None] = {}
        at, end = 0, len(text.rstrip())
        while at < end:
            found = TOKEN.match(text, at)
            if not found:
                raise FilterError(f"unexpected {text[at:].strip()[:20]!r} in filter {text!r}")
            self.tokens.append((str(found.lastgroup), found[str(found.lastgroup)]))
            at = found.end()
        self.text, self.at = text, 0

    def peek(self) -> tuple[str, str]:
        return self.tokens[self.at] if self.at < len(self.tokens) else ("end", "")

    def take(self, *wanted: str) -> str:
        """The next token, if it is a mark or keyword among ``wanted``; otherwise ''."""
        kind, value = self.peek()
        if kind in ("mark", "word") and value in wanted:
            self.at += 1
            return value
        return ""

    def need(self, *wanted: str) -> str:
        found = self.take(*wanted)
        if not found:
            raise FilterError(f"expected {' or '.join(wanted)} but found {self.peek()[1] or 'the end'!r} in filter {self.text!r}")
        return found

    def either(self) -> Column:
        found = self.both()
        while self.take("or"):
            found = found | self.both()
        return found

    def both(self) -> Column:
        found = self.single()
        while self.take("and"):
            found = found & self.single()
        return found

    def single(self) -> Column:
        if self.take("not"):
            return ~self.single()
        if self.take("("):
            found = self.either()
            self.need(")")
            return found
        if self.take("contains"):
            self.need("(")
            whole = self.operand()
            self.need(",")
            part = self.operand()
            self.need(")")
            return F.coalesce(whole.column("text").contains(part.column("text")), F.lit(False))
        left = self.operand()
        return _compare(left, self.need(*COMPARISONS), self.operand())

    def operand(self) -> Operand:
        kind, value = self.peek()
        if kind in ("end", "mark") or (kind == "word" and value in RESERVED):
            raise FilterError(f"expected a field or a value but found {value or 'the end'!r} in filter {self.text!r}")
        self.at += 1
        if kind == "text":
            return Operand("text", value[1:-1].replace("''", "'"))
        if kind != "word":
            return Operand("text" if kind == "id" else kind, value)
        if value == "null":
            return Operand("null", value)
        if value in ("true", "false"):
            return Operand("text", value)
        self.fields[value] = None
        return Operand("field", value)


def read_filter(text: str) -> tuple[Column, list[str]]:
    """The condition that ``text`` states over text columns, and the fields that it names.

    Raises ``FilterError`` for malformed text.
    """
    reader = _Reader(text)
    condition = reader.either()
    if reader.peek()[0] != "end":
        raise FilterError(f"unexpected {reader.peek()[1]!r} in filter {text!r}")
    return condition, list(reader.fields)
