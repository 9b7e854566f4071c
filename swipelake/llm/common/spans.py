"""Text span replacement. A span has a `start` and an exclusive `end`, measured in code points."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(spans_col: str, replacement_fn: Callable[[dict], str]) -> Column:
    """Replace each span in the `text` column with `replacement_fn(span)`. `spans_col` must be sorted by start.

    Overlapping spans are merged and use the first span's replacement. Text with no spans is returned unchanged.
    """

    def replace_in_text(text: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                parts += text[cursor : span["start"]], replacement_fn(span)
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    @F.arrow_udf("string")
    def replace(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), all_spans.to_pylist())
        return pa.array(
            [text and replace_in_text(text, text_spans) for text, text_spans in rows],
            pa.string(),
        )

    return F.coalesce(
        replace(F.when(F.size(spans_col) > 0, F.make_valid_utf8("text")), spans_col),
        "text",
    )
