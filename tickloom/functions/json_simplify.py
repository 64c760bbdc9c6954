"""Fallback parser for the rare JSON documents that Spark's variant parser cannot handle.

Spark's parser rejects duplicate keys and very long tokens, and traversing a deeply nested
variant overflows the executor's stack. Such documents are still valid JSON. This module validates
them without recursion and rewrites them in a form that yields the same tick field values.
"""

import json
import re
from dataclasses import dataclass, field

# Spark's parser limits numbers to 1,000 characters, keys to 50,000 and strings to 20 million.
# The significant digits retained are enough to round any double correctly.
MAX_SIGNIFICANT_DIGITS = 800
MAX_KEY_LENGTH = 25_000
MAX_STRING_LENGTH = 10_000_000

_TOKEN = re.compile(
    r"""[ \t\n\r]*+(
        [\[\]{},:]
        | "(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"
        | -?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?
        | true | false | null
    )""",
    re.VERBOSE,
)
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


@dataclass
class _Container:
    """A partially parsed array or object, with its serialized members stored by index or key."""

    opener: str
    start: int
    name: str | None = None
    parts: dict[str | int, str] = field(default_factory=dict)

    def add(self, value: str) -> None:
        if self.opener == "[":
            self.parts[len(self.parts)] = value
        else:
            self.parts[self.name] = f"{json.dumps(self.name)}:{value}"

    def text(self) -> str:
        return (
            self.opener + ",".join(self.parts.values()) + _CLOSING_BRACKETS[self.opener]
        )


def simplify(text: str, depth: int) -> str | None:
    """Rewrite ``text`` in a form Spark can parse, or return ``None`` if it is not valid JSON.

    Duplicate keys keep their last value. An array or object nested inside ``depth`` containers is
    replaced by a string containing its original text, and oversized tokens are truncated.
    """
    stack: list[_Container] = []
    expected, pos = "value", 0
    while match := _TOKEN.match(text, pos):
        token, pos = match[1], match.end()
        container = stack[-1] if stack else None
        value = None
        if container and token == _CLOSING_BRACKETS[container.opener]:
            if expected != "," and match.start() != container.start + 1:
                return None
            stack.pop()
            if len(stack) < depth:
                value = container.text()
            else:
                value = (
                    _simplify_scalar(json.dumps(text[container.start : pos]))
                    if len(stack) == depth
                    else ""
                )
        elif expected == token:
            expected = "name" if token == "," and container.opener == "{" else "value"
        elif expected == "name" and token[0] == '"':
            container.name, expected = json.loads(token)[:MAX_KEY_LENGTH], ":"
        elif expected == "value" and token in _CLOSING_BRACKETS:
            stack.append(_Container(token, match.start(1)))
            expected = "name" if token == "{" else "value"
        elif expected == "value" and token[0] not in "]},:":
            value = _simplify_scalar(token)
        else:
            return None
        if value is not None:
            if not stack:
                return None if text[pos:].strip(" \t\n\r") else value
            stack[-1].add(value)
            expected = ","
    return None


def _simplify_scalar(token: str) -> str:
    if token[0] == '"':
        is_within_limit = len(token) <= MAX_STRING_LENGTH
        return (
            token
            if is_within_limit
            else json.dumps(json.loads(token)[:MAX_STRING_LENGTH])
        )
    if len(token) <= MAX_SIGNIFICANT_DIGITS:
        return token
    mantissa, _, exponent_text = token.lower().partition("e")
    integer_part, _, fractional_part = mantissa.lstrip("-").partition(".")
    digits = (integer_part + fractional_part).lstrip("0")
    exponent = int(exponent_text.lstrip("+-0")[:12] or 0) * (
        -1 if "-" in exponent_text else 1
    )
    magnitude = max(-9999, min(9999, exponent + len(digits) - len(fractional_part)))
    # A sticky digit records any nonzero truncated digits, so truncation cannot create a rounding tie.
    sticky_digit = "1" if digits[MAX_SIGNIFICANT_DIGITS:].strip("0") else "0"
    return f"{'-' * (token[0] == '-')}0.{digits[:MAX_SIGNIFICANT_DIGITS]}{sticky_digit}e{magnitude}"
