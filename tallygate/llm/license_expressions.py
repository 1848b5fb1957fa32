"""Reading and rating license expressions such as ``(MIT OR GPL-2.0+ WITH Classpath-exception-2.0) AND ISC``."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Restrictiveness score for each license category, from 0 (least) to 1 (most).
RESTRICTION_SCORES = {
    "none found": 0.0,
    "public domain": 0.1,
    "permissive": 0.2,
    "weak copyleft": 0.5,
    "strong copyleft": 0.7,
    "unknown": 0.8,
    "restricted": 1.0,
}

# Maps each license family, given as a lowercase SPDX identifier prefix, to its category.
FAMILIES = {
    "cc0": "public domain",
    "unlicense": "public domain",
    "0bsd": "public domain",
    "mit": "permissive",
    "apache": "permissive",
    "bsd": "permissive",
    "bsl": "permissive",
    "isc": "permissive",
    "zlib": "permissive",
    "cc-by": "permissive",
    "lgpl": "weak copyleft",
    "mpl": "weak copyleft",
    "epl": "weak copyleft",
    "cddl": "weak copyleft",
    "gpl": "strong copyleft",
    "agpl": "strong copyleft",
    "gfdl": "strong copyleft",
    "cc-by-sa": "strong copyleft",
    "cc-by-nc": "restricted",
    "cc-by-nd": "restricted",
    "proprietary": "restricted",
}

_PRECEDENCE = {"(": 0, "OR": 1, "AND": 2, "WITH": 3}
_ATOM_PRECEDENCE = 4
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?)")
_FAMILY_PATTERN = re.compile(
    rf"({'|'.join(sorted(FAMILIES, key=len, reverse=True))})(?![a-z])"
)


class LicenseTerms(NamedTuple):
    """The result of evaluating a license expression."""

    text: str
    kind: str
    labels: frozenset[str]
    precedence: int = _ATOM_PRECEDENCE


def get_license_terms(identifier: str) -> LicenseTerms:
    """Return the terms for a single license identifier, labelled with its family."""
    family = (
        match[1] if (match := _FAMILY_PATTERN.match(identifier.lower())) else "unknown"
    )
    return LicenseTerms(
        identifier, FAMILIES.get(family, "unknown"), frozenset([family])
    )


def combine(operator: str, left: LicenseTerms, right: LicenseTerms) -> LicenseTerms:
    """Apply an operator: OR takes the less restrictive category, AND the stricter; WITH makes strong copyleft weak."""
    precedence = _PRECEDENCE[operator]
    operand_texts = (
        operand.text if operand.precedence >= precedence else f"({operand.text})"
        for operand in (left, right)
    )
    text = f" {operator} ".join(operand_texts)
    if operator != "WITH":
        select_kind = min if operator == "OR" else max
        return LicenseTerms(
            text,
            select_kind(left.kind, right.kind, key=RESTRICTION_SCORES.get),
            left.labels | right.labels,
            precedence,
        )
    if min(left.precedence, right.precedence) < _ATOM_PRECEDENCE:
        raise ValueError("WITH joins one license and one exception.")
    return LicenseTerms(
        text,
        "weak copyleft" if left.kind == "strong copyleft" else left.kind,
        left.labels,
        precedence,
    )


def evaluate(text: str, start: int = 0) -> LicenseTerms:
    """Evaluate the license expression at offset ``start``, raising ``ValueError`` if it is malformed.

    Parsing stops at the end of the line, an unsupported character or an unexpected token. Operators are case-insensitive.
    """
    stack: list[LicenseTerms] = []
    for token in _to_postfix(_tokenize(text, start)):
        if token in _PRECEDENCE:
            right = stack.pop()
            stack.append(combine(token, stack.pop(), right))
        else:
            stack.append(get_license_terms(token))
    return stack.pop()


def _tokenize(text: str, position: int) -> Iterator[str]:
    while match := _TOKEN_PATTERN.match(text, position):
        yield match[1].upper() if match[1].upper() in _PRECEDENCE else match[1]
        position = match.end()


def _to_postfix(tokens: Iterable[str]) -> Iterator[str]:
    """Convert infix tokens to postfix with Dijkstra's shunting-yard algorithm. Operators are left-associative."""
    operator_stack: list[str] = []
    depth, expects_operand = 0, True
    for token in tokens:
        if expects_operand:
            if token == "(":
                operator_stack.append(token)
                depth += 1
            elif token == ")" or token in _PRECEDENCE:
                break
            else:
                yield token
                expects_operand = False
        elif token == ")" and depth:
            yield from iter(operator_stack.pop, "(")
            depth -= 1
        elif _PRECEDENCE.get(token):
            while (
                operator_stack and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
            expects_operand = True
        else:
            break
    if expects_operand or depth:
        raise ValueError("The expression lacks a license or a closing parenthesis.")
    yield from reversed(operator_stack)
