"""Detect and redact PII with validated regex patterns and a semi-Markov CRF.

Validated pattern matches (``pii_patterns``) are always kept. In the remaining text, the CRF
(``semi_crf``) scores candidate spans (``pii_features``) and jointly selects their boundaries and
types. It detects what patterns cannot: names, addresses, secrets, spelled-out email addresses, and
adjacent numbers with ambiguous boundaries. No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.llm import arrays
from stakeline.llm.corpus import sanitized_text
from stakeline.llm.pii_examples import generate_examples
from stakeline.llm.pii_features import Tokens
from stakeline.llm.pii_patterns import KINDS, Span, find_pattern_spans
from stakeline.llm.semi_crf import (
    Candidates,
    Examples,
    ScoreBounds,
    Segment,
    SemiCrf,
    fit_semi_crf,
)
from stakeline.llm.tasks import map_values

GENERATED_EXAMPLES = 4096
_BATCH_EXAMPLES, _EPOCHS = 32, 2
_SLICE_BYTES = 1 << 19
_SPANS = "array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"
_ARROW_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)

Example = tuple[str, list[Span]]


@cache
def default_detector() -> SemiCrf:
    """Return the default model, trained deterministically on synthetic examples only."""
    return _train([])


def fit_detector(annotated_docs: DataFrame, max_examples: int = 5_000) -> SemiCrf:
    """Train a detector on synthetic examples and a sample of annotated sentences or paragraphs.

    Args:
        annotated_docs: ``text`` and its ``spans``, each with a ``kind`` from ``KINDS``, ``start``
            and ``end``. Rows where either column is null are dropped.
        max_examples: maximum number of rows to use, sampled by text hash.
    """
    sample = annotated_docs.select("text", "spans").dropna().orderBy(F.xxhash64("text"))
    return _train(
        [
            (
                text,
                [Span(span.start, KINDS.index(span.kind), span.end) for span in spans],
            )
            for text, spans in sample.limit(max_examples).collect()
        ]
    )


def detect_pii(docs: DataFrame, detector: SemiCrf | None = None) -> DataFrame:
    """Return each document's ``doc_id`` and its PII ``spans``, ordered by start, then ``KINDS``.

    A span has a ``kind``, code point offsets ``start`` and ``end`` (exclusive), and ``by_pattern``.
    Only pattern spans of different kinds can overlap. Null or empty texts have no spans, and long
    texts are not truncated. Null and duplicate ids pass through, and empty input returns no rows.
    Extra columns are dropped regardless of their names.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        detector or default_detector()
    )

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = [()] * len(texts)
        for row_idx, _, spans in _detect(texts, broadcast_model.value):
            spans_by_row[row_idx] = [
                (KINDS[s.kind], s.start, s.end, by_pattern) for s, by_pattern in spans
            ]
        return pa.array(spans_by_row, _ARROW_SPANS)

    spans = map_values(docs.sparkSession, detect_batch, _SPANS)(sanitized_text())
    return docs.select(F.col("doc_id").cast("long"), spans.alias("spans"))


def redact_pii(docs: DataFrame, detector: SemiCrf | None = None) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans share one placeholder. Null texts and texts without PII are unchanged.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        detector or default_detector()
    )

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_texts = [None] * len(texts)
        for row_idx, text, spans in _detect(texts, broadcast_model.value):
            parts, cursor = [], 0
            for span, _ in spans:
                if span.start >= cursor:
                    parts += text[cursor : span.start], f"[{KINDS[span.kind].upper()}]"
                cursor = max(cursor, span.end)
            redacted_texts[row_idx] = "".join(parts) + text[cursor:]
        return pa.array(redacted_texts, pa.string())

    redacted_col = map_values(docs.sparkSession, redact_batch, "string")(
        sanitized_text()
    )
    return docs.withColumn("text", F.coalesce(redacted_col, "text"))


def _detect(
    texts: pa.Array, model: SemiCrf
) -> Iterator[tuple[int, str, list[tuple[Span, bool]]]]:
    """Yield the row index, text and ``(span, by_pattern)`` pairs for each text containing PII."""
    indexed_texts = pa.record_batch({"place": np.arange(len(texts)), "text": texts})
    bounds = ScoreBounds(model)
    for batch in arrays.slice_batches([indexed_texts.drop_null()], _SLICE_BYTES):
        batch_texts = batch["text"].to_pylist()
        pattern_spans = [find_pattern_spans(text) for text in batch_texts]
        detections = [[(span, True) for span in spans] for spans in pattern_spans]
        tokens = Tokens(batch_texts, pattern_spans)
        scored = [
            entry
            for chunk in tokens.candidates(bounds)
            for entry in model.promising(chunk)
        ]
        for start, stop, kind in model.best_segmentation(scored):
            span = Span(int(tokens.start[start]), kind, int(tokens.end[stop - 1]))
            detections[tokens.text[start]].append((span, False))
        for row_idx, text, spans in zip(
            batch["place"].to_pylist(), batch_texts, detections
        ):
            if spans:
                yield row_idx, text, sorted(spans)


def _train(annotated_examples: list[Example]) -> SemiCrf:
    examples = [*generate_examples(GENERATED_EXAMPLES), *annotated_examples]
    shuffled = (
        examples[idx] for idx in np.random.default_rng(0).permutation(len(examples))
    )
    batches = [
        _to_training_examples(batch) for batch in batched(shuffled, _BATCH_EXAMPLES)
    ]
    return fit_semi_crf(
        [b for b in batches if len(b.candidates.starts)], len(KINDS), _EPOCHS
    )


def _to_training_examples(examples: Sequence[Example]) -> Examples:
    """Tokenize examples and map spans to token offsets, dropping spans not aligned to tokens."""
    tokens = Tokens([text for text, _ in examples], [()] * len(examples))
    token_by_start, token_by_end = (
        {
            key: token_idx
            for token_idx, key in enumerate(zip(tokens.text.tolist(), offsets.tolist()))
        }
        for offsets in (tokens.start, tokens.end)
    )
    segments = [
        Segment(
            token_by_start[text_idx, span.start],
            token_by_end[text_idx, span.end] + 1,
            span.kind,
        )
        for text_idx, (_, spans) in enumerate(examples)
        for span in spans
        if (text_idx, span.start) in token_by_start
        and (text_idx, span.end) in token_by_end
    ]
    candidates = Candidates(*map(np.concatenate, zip(*tokens.candidates())))
    return Examples(tokens.text_offsets, candidates, segments)
