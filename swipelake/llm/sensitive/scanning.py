"""Scanning texts in two tiers: strict patterns that always count, and loose ones that a classifier decides on.

A scan is one pass without a shuffle. Patterns take time in proportion to the text: where one begins with a run of
characters, `(*SKIP)` or a look-behind keeps it from trying again from inside that run.
"""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipelake.llm.common.spans import replace_spans
from swipelake.llm.common.tasks import (
    Batches,
    annotate,
    broadcast,
    repartition_if_small,
    sanitized_text,
)
from swipelake.llm.sensitive.calibration import Calibration, compute_margin_histogram
from swipelake.workspace import materialize, working_tables

_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, probability: double, strict: boolean>>"

# How many candidates are described and classified together.
_BATCH_SIZE = 2048

# One labelled text in so many is held out from the fit, for calibration.
_NUM_FOLDS = 3

# A candidate is right if it and a labelled span of its kind have this share of their characters in common.
_MIN_OVERLAP = 0.9


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Rule:
    """Finds the leftmost matches of a pattern that don't overlap, and keeps those that pass a check.

    If the pattern has a group named `span`, only that part of a match is reported.
    """

    def __init__(
        self, kind: str, pattern: str, check: Callable[[regex.Match], bool] = bool
    ):
        self.kind = kind
        self._pattern = regex.compile(pattern)
        self._check = check

    def find(self, text: str) -> Iterator[Span]:
        group = self._pattern.groupindex.get("span", 0)
        return (
            Span(self.kind, *match.span(group))
            for match in self._pattern.finditer(text)
            if self._check(match)
        )


@dataclass(frozen=True)
class ScanConfig:
    """What to look for.

    Attributes:
        strict: the rules whose spans are always findings.
        loose: the rules that propose candidates, which may overlap.
        hint: an RE2 pattern that occurs in every text in which any rule finds something. It is far quicker.
        describe: the classifier's input for a candidate in a text.
    """

    strict: Sequence[Rule]
    loose: Sequence[Rule]
    hint: str
    describe: Callable[[str, Span], np.ndarray]

    @property
    def kinds(self) -> list[str]:
        return list(dict.fromkeys(rule.kind for rule in (*self.strict, *self.loose)))

    def candidates(self, text: str) -> list[Span]:
        return list(
            dict.fromkeys(span for rule in self.loose for span in rule.find(text))
        )


class Classifier(Protocol):
    def margins(self, examples: Sequence[np.ndarray]) -> np.ndarray: ...


type Fit = Callable[[Sequence[np.ndarray], np.ndarray], Classifier]


@dataclass(frozen=True)
class Scanner:
    """A search with its trained classifier, and for each kind the probability from which a candidate counts."""

    search: ScanConfig
    classifier: Classifier
    calibration: Calibration
    thresholds: Mapping[str, float]

    def scan(self, texts: pa.Array) -> list[list]:
        """The findings of each text, as the one column of `find_spans`."""
        hinted = pc.indices_nonzero(pc.match_substring_regex(texts, self.search.hint))
        suspects = dict(zip(hinted.to_pylist(), texts.take(hinted).to_pylist()))
        accepted = {row: {} for row in suspects}
        candidates = (
            (row, span)
            for row, text in suspects.items()
            for span in self.search.candidates(text)
        )
        for batch in batched(candidates, _BATCH_SIZE):
            margins = self.classifier.margins(
                [self.search.describe(suspects[row], span) for row, span in batch]
            )
            for (row, span), probability in zip(
                batch, self.calibration.probabilities(margins).tolist()
            ):
                if probability >= self.thresholds.get(span.kind, 0.5):
                    accepted[row][span] = probability
        return [
            [
                self._findings(suspects[row], accepted[row]) if row in suspects else []
                for row in range(len(texts))
            ]
        ]

    def _findings(self, text: str, accepted: Mapping[Span, float]) -> list[tuple]:
        """All strict spans, and then, likeliest first, each accepted candidate that covers something new."""
        findings = [
            (*span, 1.0, True)
            for rule in self.search.strict
            for span in rule.find(text)
        ]
        covered = np.zeros(len(text), bool)
        for _, start, end, *_ in findings:
            covered[start:end] = True
        for span in sorted(accepted, key=accepted.get, reverse=True):
            if not covered[span.start : span.end].all():
                covered[span.start : span.end] = True
                findings.append((*span, accepted[span], False))
        kinds = self.search.kinds
        return sorted(
            findings,
            key=lambda finding: (finding[1], kinds.index(finding[0]), finding[2]),
        )


def train_scanner(
    labelled: DataFrame,
    search: ScanConfig,
    fit: Fit,
    choose_threshold: Callable[[pd.DataFrame], float],
    max_examples: int,
) -> Scanner:
    """Train on texts whose true findings are listed in `spans`, each with a `kind`, `start` and `end`.

    The classifier is fitted on at most `max_examples` candidates, drawn by hash from two thirds of the texts.
    Probabilities and thresholds come from all candidates of the other third. Null `spans` list nothing.
    """
    with working_tables():
        examples = materialize(_build_examples(labelled, search))
        sample = (
            examples.where(~F.col("held_out"))
            .orderBy(F.xxhash64("input", "label"))
            .limit(max_examples)
        )
        classifier = _fit_classifier(fit, sample)
        shared = broadcast(labelled.sparkSession, classifier)

        @F.arrow_udf("double")
        def margin(inputs: pa.Array) -> pa.Array:
            return pa.array(
                shared.value.margins(_to_numpy_arrays(inputs)), pa.float64()
            )

        histogram = compute_margin_histogram(
            examples.where("held_out").withColumn("margin", margin("input"))
        )

    calibration = Calibration.fit(histogram)
    by_kind = histogram.assign(
        probability=calibration.probabilities(histogram["margin"])
    ).groupby("kind")
    return Scanner(
        search,
        classifier,
        calibration,
        {kind: choose_threshold(own) for kind, own in by_kind},
    )


def find_spans(documents: DataFrame, scanner: Scanner) -> DataFrame:
    """Add `spans`: each finding's `kind`, `start`, `end`, `probability`, and whether a `strict` rule found it.

    Places are code points, with the end excluded. Findings are sorted by start, and then by kind in the order of
    the rules. Texts of any length are read whole, and a null or empty one has no findings. Every row gets its
    result, repeated ones too, and a column of the same name is replaced.
    """
    return annotate(documents, scanner.scan, _SPANS_SCHEMA)


def redact(documents: DataFrame, scanner: Scanner) -> DataFrame:
    """Like `find_spans`, with a tag such as [EMAIL] in the text in place of each finding. Null stays null."""
    return find_spans(documents, scanner).withColumn(
        "text", replace_spans("spans", _format_redaction_tag)
    )


def _format_redaction_tag(span: dict) -> str:
    return f"[{span['kind'].upper()}]"


def _build_examples(labelled: DataFrame, search: ScanConfig) -> DataFrame:
    """A row per candidate. Copies of a text are on the same side of `held_out`."""
    shared = broadcast(labelled.sparkSession, search)
    schema = StructType.fromDDL(
        "held_out boolean, kind string, input array<float>, label boolean"
    )

    def described(
        held_out: bool, text: str, spans: list[dict] | None
    ) -> Iterator[dict]:
        truths = [
            Span(span["kind"], span["start"], span["end"]) for span in spans or []
        ]
        for span in shared.value.candidates(text):
            label = any(_spans_match(span, truth) for truth in truths)
            yield {
                "held_out": held_out,
                "kind": span.kind,
                "input": shared.value.describe(text, span),
                "label": label,
            }

    def describe_all(batches: Batches) -> Batches:
        examples = (
            example
            for batch in batches
            for row in batch.to_pylist()
            for example in described(**row)
        )
        return (
            pa.RecordBatch.from_pylist(some, to_arrow_schema(schema))
            for some in batched(examples, _BATCH_SIZE)
        )

    held_out = F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)) == 0
    texts = repartition_if_small(
        labelled.select(held_out.alias("held_out"), sanitized_text(), "spans")
    )
    return texts.mapInArrow(describe_all, schema)


def _fit_classifier(fit: Fit, sample: DataFrame) -> Classifier:
    """Run the fit in a task, so that only the classifier is collected and not its bounded sample."""

    def fit_all(batches: Batches) -> Batches:
        if batches := list(batches):
            examples = pa.Table.from_batches(batches)
            classifier = fit(
                _to_numpy_arrays(examples["input"]), examples["label"].to_numpy()
            )
            yield pa.record_batch({"classifier": [pickle.dumps(classifier)]})

    fitted = sample.coalesce(1).mapInArrow(fit_all, "classifier binary").collect()
    if not fitted:
        raise ValueError("the labelled texts hold no candidates to learn from")
    return pickle.loads(fitted[0].classifier)


def _spans_match(span: Span, truth: Span) -> bool:
    shared = min(span.end, truth.end) - max(span.start, truth.start)
    both = max(span.end, truth.end) - min(span.start, truth.start)
    return span.kind == truth.kind and shared >= _MIN_OVERLAP * both


def _to_numpy_arrays(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return list(lists.to_numpy(zero_copy_only=False))
