"""Detect PII mentions in text and resolve each one to an entity.

Most kinds are detected by format. Names and passwords are detected by context: a title, a known
given name or a label. Once detected, they are matched everywhere they occur in the document.
"""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.llm.pii.checksums import with_luhn_digit
from martflow.llm.pii.names import (
    GIVEN_NAMES,
    LONG_TITLES,
    SHORT_TITLES,
    SURNAME_ENDING,
)

ALL_GIVEN_NAMES = list(chain.from_iterable(GIVEN_NAMES.values()))
# Access key prefixes of well-known services.
KEY_PREFIX = "AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-"

_START = "(?<![A-Za-z0-9])"
_END = "(?![A-Za-z0-9])"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΆ-ώЀ-ӿ"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
_COUNTRY_CODE = r"^(?:\+[17]|\+\d{2,3}(?=[ .(-])|\+\d\d|1-)"

# Regex for each kind of PII, in order of precedence.
PII_PATTERNS = {
    "email": (
        rf"[0-9{_LETTERS}][0-9._%+\-{_LETTERS}]{{0,63}}+"
        rf"@(?:[0-9\-{_LETTERS}]{{1,63}}\.){{1,8}}[{_LETTERS}]{{2,24}}"
    ),
    "secret": (
        "A[KS]IA[A-Z0-9]{16}|(?:gh[pousr]_|sk-)[A-Za-z0-9]{20,200}|xox[abp]-[A-Za-z0-9-]{10,200}"
    ),
    "iban": r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){2,6}(?: ?\d{1,3})?",
    "card": r"(?<!\d\.)(?:[2-6]\d{3}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "ipv4": rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": (
        rf"(?=[A-Fa-f:]{{0,9}}\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})"
    ),
    "phone": (
        r"(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+[1-9](?!\.\d{5})(?:[ .-]?\(?\d(?:\)(?= ?\d))?){8,13}(?![.-]\d)"
    ),
}

_ANY_PII_PATTERN = "|".join(PII_PATTERNS.values())
# Colons also appear in prose, so a value after a colon must contain a digit.
_LABELLED_SECRET = (
    r"""(?i:password|passwd|pwd|secret|token|api[_-]?key)["']? ?(?:=|:(?= ?\S{0,200}\d)) ?["']?"""
    r"""([^\s"'\\,;&=(]{5,999}[^\s"'\\,;&=().])(?![\w.]{0,200}\()"""
)
_NAME_WORD = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}(?!\p{L})"
_NAME = rf"{_NAME_WORD}(?:-{_NAME_WORD})?"
_TITLE = rf"(?:(?:{'|'.join(SHORT_TITLES)})\.?|{'|'.join(LONG_TITLES)})"
_PERSON = (
    r"(?=\p{Lu}\p{Ll}{1,30}+\.? \p{Lu})(?<!\p{L})"
    rf"(?:(?:{_TITLE} ){{1,3}}(?:{_NAME} )?|(?:(?:{'|'.join(ALL_GIVEN_NAMES)}) ){{1,3}})"
    rf"(?:\p{{Lu}}\. )?{_NAME}"
)


def has_personal_data(text: Column) -> Column:
    return text.rlike(
        f"{_START}(?:(?:{_ANY_PII_PATTERN}){_END}|{_LABELLED_SECRET}|{_PERSON})"
    )


def extract_labelled_secrets(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(_START + _LABELLED_SECRET), 1)
    )


def mention_pattern(text: Column, secrets: Column) -> Column:
    """Build a per-document regex matching its secrets, ``PII_PATTERNS`` and its name tokens."""
    persons = F.array_join(F.regexp_extract_all(text, F.lit(_START + _PERSON), 0), " ")
    words = F.regexp_extract_all(persons, F.lit(_NAME_WORD), 0)
    names = F.array_except(words, F.lit(SHORT_TITLES + LONG_TITLES))
    return F.concat_ws(
        "|",
        _alternation_pattern(secrets, _START, _END),
        F.lit(f"{_START}(?:{_ANY_PII_PATTERN}){_END}"),
        _alternation_pattern(names, r"(?<!\p{L})", r"(?!\p{L})"),
    )


def classify_mention(mention: Column, secrets: Column) -> Column:
    """Return the mention's PII kind.

    Card-like numbers that fail the Luhn check, such as order numbers, return null.
    """
    digits = F.regexp_replace(mention, r"\D", "")
    checks = {"card": with_luhn_digit(digits) == digits}
    kind = F.when(F.array_contains(secrets, mention), "secret")
    for name, pattern in PII_PATTERNS.items():
        validated_kind = F.when(checks.get(name, F.lit(True)), name)
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), validated_kind)
    is_given_name = mention.rlike(f"^(?:{'|'.join(ALL_GIVEN_NAMES)})$")
    return kind.when(is_given_name, "given_name").otherwise("surname")


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return the canonical form shared by all mentions of the same entity."""
    national_number = F.regexp_replace(
        F.regexp_replace(mention, _COUNTRY_CODE, ""), r"\D", ""
    )
    return (
        F.when(kind.isin("email", "ipv6"), F.lower(mention))
        .when(
            kind.isin("iban", "card", "national_id"),
            F.regexp_replace(mention, "[ -]", ""),
        )
        .when(kind == "phone", F.regexp_replace(national_number, "^0", ""))
        .when(kind == "surname", F.regexp_replace(F.lower(mention), SURNAME_ENDING, ""))
        .otherwise(mention)
    )


def _alternation_pattern(literals: Column, lookbehind: str, lookahead: str) -> Column:
    """Build a regex matching any literal, trying each before its prefixes; null if there are none."""
    alternatives = F.nullif(
        F.array_join(F.sort_array(literals, asc=False), r"\E|\Q"), F.lit("")
    )
    return F.concat(
        F.lit(rf"{lookbehind}(?:\Q"), alternatives, F.lit(rf"\E){lookahead}")
    )
