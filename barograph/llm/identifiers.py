"""PII detection patterns: strict rules for seed matches and loose formats for each identifier type.

Patterns use Java regex syntax. Possessive quantifiers and lookbehinds are only there to keep
matching linear and avoid stack overflows on very long runs; they do not change the matches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DetectionRule:
    """A rule that detects leftmost, non-overlapping matches of ``pattern`` that pass ``check``.

    Every match contains one of the substrings in ``marks``, so texts with none can be skipped.
    """

    pattern: str
    marks: Sequence[str]
    check: Callable[[Column], Column] = lambda value: F.lit(True)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return ~value.rlike(r"(?:^|\.)0*+(?:[0-9]{4}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""

    def to_luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).try_cast("int")

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), to_luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


_DIGITS = "0123456789"

RULES = {
    "email": DetectionRule(
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": DetectionRule(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _DIGITS, _is_ip_address
    ),
    "card": DetectionRule(r"[0-9](?:[ -]?[0-9])++", _DIGITS, _is_card_number),
    "phone": DetectionRule(r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone_number),
}

# Prefixes of long-term and temporary cloud access key ids.
_ACCESS_KEY_PREFIXES = ("AKIA", "ASIA")
_ACCESS_KEY_PATTERN = f"(?:{'|'.join(_ACCESS_KEY_PREFIXES)})[A-Z0-9]{{16}}"

# Matches candidate identifiers: short groups of digits, a token containing a digit or an @, or an
# access key, which may contain neither.
CANDIDATE_RULE = DetectionRule(
    r"(?<![\w@%+.:/-])(?:"
    r"(?=[ ()+0-9-]{6})\+?(?:\(?[0-9]{1,5}\)?[ -]){1,5}[0-9]{2,8}(?![\w@]|[.:/-]\w)"
    r"|(?=[A-Za-z_%+.:/-]*+[0-9@])[\w@%+.:/-]{5,}[A-Za-z0-9]"
    rf"|{_ACCESS_KEY_PATTERN}(?!\w))",
    (*_DIGITS, "@", *_ACCESS_KEY_PREFIXES),
)

# Seed pattern for the "secret" type: an access key, or a 128- to 256-bit hexadecimal string.
_SECRET_PATTERN = rf"^(?:{_ACCESS_KEY_PATTERN}|(?i:(?=[0-9]*+[a-f])[0-9a-f]{{32,64}}))$"
# A candidate in the secret format is also a seed when it is assigned to one of these names.
_SECRET_LABEL_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api[_-]?key)["']?\s*+[=:]\s*+["']?$"""
)

# A candidate must match a type's format before it can be classified as that type from context.
FORMAT_PATTERNS = {
    "email": r"^[^@]++@[^@]++$",
    "ip": r"^(?=(?:[^.:]*+[.:]){3})[0-9A-Fa-f.:]{7,45}$",
    "card": r"^[0-9](?:[ .-]?[0-9]){11,18}$",
    "phone": r"^\+?(?:[ ().-]*+[0-9]){7,15}$",
    "secret": r"^(?=[^A-Za-z]*+[A-Za-z])[\w+/-]{16,}+$",
}


def is_secret(left_context: Column, value: Column) -> Column:
    """Check whether a candidate is a secret, based on its format or the text just before it.

    Seeds are flagged wherever they occur, so short passwords are excluded: they could be any
    ordinary word or number.
    """
    return value.rlike(_SECRET_PATTERN) | (
        value.rlike(FORMAT_PATTERNS["secret"])
        & left_context.rlike(_SECRET_LABEL_PATTERN)
    )
