"""Strict JSON validation, which Spark's built-in functions do not provide."""

from __future__ import annotations

import re

# Whitespace, strings and other scalar values as defined by RFC 8259.
_WHITESPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR = (
    rf"{_STRING}|true|false|null|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
)

_OBJECT_KEY = rf"{_WHITESPACE}{_STRING}{_WHITESPACE}:"
_STRING_PAIR = rf"{_OBJECT_KEY}{_WHITESPACE}{_STRING}{_WHITESPACE}"
_OBJECT_OF_STRINGS = re.compile(
    rf"{_WHITESPACE}\{{(?:{_STRING_PAIR}(?:,{_STRING_PAIR})*+|{_WHITESPACE})\}}{_WHITESPACE}"
)

_VALUE = re.compile(
    rf"{_WHITESPACE}(?:{_SCALAR}|\[{_WHITESPACE}\]|\{{{_WHITESPACE}\}}|(\[)|(\{{){_OBJECT_KEY}){_WHITESPACE}"
)
_AFTER_VALUE = re.compile(rf"(,)|\]{_WHITESPACE}"), re.compile(
    rf"(,){_OBJECT_KEY}|\}}{_WHITESPACE}"
)


def is_object_of_strings(text: str) -> bool:
    """Return whether ``text`` is a single JSON object whose values are all strings."""
    return bool(_OBJECT_OF_STRINGS.fullmatch(text))


def is_json(text: str) -> bool:
    """Return whether ``text`` is a single valid JSON value, with no limit on nesting depth."""
    pos, container_stack, expects_value = 0, [], True
    while expects_value or container_stack:
        match = (_VALUE if expects_value else container_stack[-1]).match(text, pos)
        if not match:
            return False
        if expects_value and match.lastindex:
            container_stack.append(_AFTER_VALUE[match.lastindex - 1])
        elif not expects_value and not match.lastindex:
            container_stack.pop()
        pos = match.end()
        expects_value = bool(match.lastindex)
    return pos == len(text)
