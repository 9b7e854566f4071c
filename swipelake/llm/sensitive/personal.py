"""PII detection using strict patterns, plus boosted trees that classify loose candidates by format and context.

The strict patterns match email addresses, IPv4 addresses, card numbers and international phone numbers. The model
also detects obfuscated or accented addresses, IPv6 addresses, national phone numbers, mistyped or unusually grouped
card numbers, social security numbers, IBANs and dates of birth. It rejects false positives such as order numbers,
version numbers and times.
"""

import ipaddress
import re
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from swipelake.llm.sensitive.boosting import BoostedTrees
from swipelake.llm.sensitive.calibration import best_f_threshold
from swipelake.llm.sensitive.scanning import (
    Rule,
    Scanner,
    ScanConfig,
    Span,
    train_scanner,
)

_BEFORE, _AFTER = 40, 16

# Keyword prefixes in English, German, French and Spanish that indicate the kind of a nearby value.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|kontakt|courriel|correo",
    "ip": r"ip\b|ipv|host|server|client|login",
    "card": "card|visa|master|amex|credit|debit|karte|kredit|carte|tarjeta",
    "phone": r"phone|tel\b|tele[fp]|call|mobil|cell|fax|dial|text me|handy|ruf|tél|appel|teléf|móvil|llam",
    "ssn": "ssn|social sec|taxpayer",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "birthdate": r"born|birth|dob\b|geb[ou]r|née? le|naissance|nacid|nacim",
    "other": r"order|invoice|ref|isbn|serial|track|version|build|ticket|sku|total|id\b|bestell|rechnung|factur|pedido",
}
_CONTEXT_PATTERNS = [
    re.compile(rf"\b(?:{keywords})") for keywords in _CONTEXT_KEYWORDS.values()
]
_PUNCTUATION = " -./:()+@["

_AT_PATTERN = r"(?:\x20?@\x20?|\x20?[\[({](?:at|AT)[\])}]\x20?|\x20(?:at|AT)\x20(?=[\w-]++\x20(?:dot|DOT)\x20))"
_DOT_PATTERN = r"(?:\.|\x20?[\[({](?:dot|DOT)[\])}]\x20?|\x20(?:dot|DOT)\x20)"


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by card numbers."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an ASCII alphanumeric string, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_ipv4(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def _is_card(digits: str) -> bool:
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_well_formed(kind: str, value: str) -> bool:
    """Return whether a candidate passes the checksum or format check for its kind, or False if there is none."""
    if kind == "card":
        return _is_card(extract_digits(value))
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    if kind == "email":
        return re.search(r"\W[A-Za-z]{2,4}$", value) is not None
    if kind == "ip":
        try:
            return bool(ipaddress.ip_address(value.replace("[.]", ".")))
        except ValueError:
            return False
    return False


def _extract_features(text: str, span: Span) -> np.ndarray:
    """Build a feature vector from a candidate's format, adjacent characters and distance to each keyword group."""
    value = text[span.start : span.end]
    kind_index = list(_CONTEXT_KEYWORDS).index(span.kind)
    before = text[max(span.start - _BEFORE, 0) : span.start].lower()
    after = text[span.end : span.end + _AFTER].lower()
    digits = extract_digits(value)
    group_lengths = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    keyword_distances = [
        min((len(before) - m.end() for m in pattern.finditer(before)), default=_BEFORE)
        for pattern in _CONTEXT_PATTERNS
    ]
    features = [
        *(kind_index == i for i in range(len(_CONTEXT_KEYWORDS) - 1)),
        _is_well_formed(span.kind, value),
        len(value),
        len(digits),
        sum(map(str.isalpha, value)),
        int(digits[:1] or -1),
        *(
            len(group_lengths),
            group_lengths[0],
            group_lengths[-1],
            min(group_lengths),
            max(group_lengths),
        ),
        *map(value.count, _PUNCTUATION),
        re.search(r"\w[-.:/]?\Z", before) is not None,
        re.match(r"[-.:/]?\w", after) is not None,
        re.search(r"[0-9)]\x20\Z", before) is not None,
        re.match(r"\x20[0-9]", after) is not None,
        *keyword_distances,
        keyword_distances[kind_index],
        keyword_distances[kind_index] - min(keyword_distances),
        _CONTEXT_PATTERNS[kind_index].search(after) is not None,
    ]
    return np.array(features, np.float32)


PERSONAL_DATA = ScanConfig(
    strict=(
        Rule("email", r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        Rule("ip", r"[0-9]++(*SKIP)(?:\.[0-9]+){3}", lambda match: _is_ipv4(match[0])),
        Rule(
            "card",
            r"[0-9](?:[\x20-]?[0-9]++)++",
            lambda match: _is_card(extract_digits(match[0])),
        ),
        Rule(
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match[0])) <= 15,
        ),
    ),
    loose=(
        Rule(
            "email",
            rf"[\w.%+-]++(*SKIP)(?:{_DOT_PATTERN}\w++){{0,2}}{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++)+",
        ),
        Rule("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
        Rule("ip", r"(?<![0-9])[0-9]{1,3}(?:\[\.\][0-9]{1,3}){3}"),
        Rule(
            "card",
            r"(?<![0-9])[0-9]{4}([\x20.-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
        ),
        Rule("phone", r"(?<![0-9])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,14}(?![0-9])"),
        Rule(
            "phone",
            r"(?<![0-9])(?:\+1\x20)?\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        ),
        Rule("ssn", r"(?<![0-9])[0-9]{3}([\x20-]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
        Rule(
            "iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[0-9]{1,3})?\b"
        ),
        Rule(
            "birthdate", r"(?<![0-9])[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{1,4}(?![0-9])"
        ),
    ),
    hint=r"[0-9@]|:[0-9A-Fa-f]{0,4}:|[\[({](?:at|AT)[\])}]| (?:dot|DOT) ",
    describe=_extract_features,
)


def train_personal_data_scanner(
    labelled_df: DataFrame, beta: float = 2.0, max_examples: int = 50_000
) -> Scanner:
    """Train a PII scanner with `train_scanner`, choosing each kind's threshold to maximize the F-beta score."""
    return train_scanner(
        labelled_df,
        PERSONAL_DATA,
        BoostedTrees.fit,
        partial(best_f_threshold, beta=beta),
        max_examples,
    )
