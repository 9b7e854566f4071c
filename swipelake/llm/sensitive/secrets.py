"""Secret detection using strict patterns, plus a character-level CNN that classifies loose candidates in context.

The strict patterns match password and token assignments, cloud access keys and long hexadecimal strings. The model
also detects other key and token formats, short passwords and passwords embedded in URLs. It rejects false positives
such as checksums, identifiers, paths and placeholders.
"""

import re
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from swipelake.llm.sensitive.calibration import recall_threshold
from swipelake.llm.sensitive.convolution import ConvolutionalNetwork
from swipelake.llm.sensitive.scanning import (
    Rule,
    Scanner,
    ScanConfig,
    Span,
    train_scanner,
)

_BEFORE, _AFTER = 32, 8

# Each ASCII character has three symbol IDs: before, inside and after the candidate. Non-ASCII is clamped to 127.
_CHARSET_SIZE = 128

_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_VALUE_CHAR_PATTERN = r"""[^\s"'`,;]"""


def _encode_candidate(text: str, span: Span) -> np.ndarray:
    """Encode the full candidate and its context as symbol IDs, offset by segment (before, inside or after)."""
    before = text[max(span.start - _BEFORE, 0) : span.start].rjust(_BEFORE)
    segments = (
        before,
        text[span.start : span.end],
        text[span.end : span.end + _AFTER].ljust(_AFTER),
    )
    char_codes = np.minimum(
        np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32),
        _CHARSET_SIZE - 1,
    )
    return (
        char_codes
        + _CHARSET_SIZE * np.arange(3).repeat([len(segment) for segment in segments])
    ).astype(np.float32)


def _has_digit_or_camel_case(value: str) -> bool:
    """Return whether the value contains a digit, or a lowercase letter followed by an uppercase one."""
    return re.search("[0-9]|[a-z][A-Z]", value) is not None


SECRETS = ScanConfig(
    strict=(
        Rule("assign", _ASSIGNMENT_PATTERN, lambda match: len(match[2]) >= 12),
        Rule("access", "AKIA[A-Z0-9]{14,}"),
        Rule("hex", "[0-9a-f]{16,}"),
    ),
    loose=(
        Rule(
            "secret",
            rf"{_TOKEN_CHAR_PATTERN}{{16,}}+(?:\.{_TOKEN_CHAR_PATTERN}{{16,}}+)*+={{0,2}}",
            lambda match: _has_digit_or_camel_case(match[0]),
        ),
        Rule(
            "secret", rf"""[:=]\x20?["']?(?!//)(?P<span>{_VALUE_CHAR_PATTERN}{{6,}}+)"""
        ),
        Rule("secret", r"://[^\s:/@]++:(?P<span>[^\s/@]++)@"),
        Rule(
            "secret",
            rf"(?ai)pass(?:word|phrase)\x20(?:is\x20)?(?P<span>{_VALUE_CHAR_PATTERN}{{6,}}+)",
        ),
    ),
    hint=rf"[:=]|{_TOKEN_CHAR_PATTERN}{{16}}|(?i:pass(?:word|phrase))",
    describe=_encode_candidate,
)


def train_secret_scanner(
    labelled_df: DataFrame, recall: float = 0.98, max_examples: int = 50_000
) -> Scanner:
    """Train a scanner with `train_scanner` on spans labelled with the kind `secret`.

    The threshold is chosen to achieve at least the target `recall` on the held-out candidates.
    """
    if not 0 <= recall <= 1:
        raise ValueError("recall is a share, from 0 to 1")
    network = ConvolutionalNetwork(3 * _CHARSET_SIZE)
    return train_scanner(
        labelled_df,
        SECRETS,
        network.fit,
        partial(recall_threshold, recall=recall),
        max_examples,
    )
