"""All names, numbers, addresses and credentials in this module are synthetic test data."""

import math
import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stakeline.llm import pii
from stakeline.llm.pii_examples import generate_examples
from stakeline.llm.pii_features import MAX_SPAN_TOKENS, Tokens
from stakeline.llm.pii_patterns import KINDS, PATTERN_KINDS, find_pattern_spans
from stakeline.llm.queries import personal_data_spans
from stakeline.llm.semi_crf import ScoreBounds, Segment, SemiCrf, marginals
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    corpus,
    generate_text,
    read_rows,
    has_same_ids,
)

FRAGMENTS = [
    *"a_@.-+ (0é٣",
    "255",
    "256",
    "1.2",
    "b@c.d",
    "4242 4242",
    "4242",
    "+49 30",
]


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_card_number(candidate: str) -> bool:
        luhn_digits = [
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(reversed(extract_digits(candidate)))
        ]
        return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0

    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": bool,
        r"[0-9]+(\.[0-9]+){3}": lambda candidate: max(map(int, candidate.split(".")))
        <= 255,
        r"[0-9]([\x20-]?[0-9])+": is_card_number,
        r"\+[0-9][\x20().0-9-]+[0-9]": lambda candidate: 9
        <= len(extract_digits(candidate))
        <= 15,
    }
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(validators.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert sorted(find_pattern_spans(text)) == reference_spans(text)


def enumerate_segmentations(start: int, n_tokens: int):
    """Yield every segmentation with segments of up to three tokens and two entity types."""
    if start >= n_tokens:
        yield []
        return
    yield from enumerate_segmentations(start + 1, n_tokens)
    for stop in range(start + 1, min(start + 3, n_tokens) + 1):
        for rest in enumerate_segmentations(stop, n_tokens):
            yield from ([Segment(start, stop, kind), *rest] for kind in range(2))


@pytest.mark.parametrize("seed", range(20))
def test_inference_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(5, 3, 2))
    transitions = 2 * rng.normal(size=(2, 2))

    def get_score_index(segment: Segment) -> tuple:
        return segment.start, segment.stop - segment.start - 1, segment.kind

    def get_transitions(path: list[Segment]) -> list[tuple]:
        return [(a.kind, b.kind) for a, b in pairwise(path) if a.stop == b.start]

    def score_path(path: list[Segment]) -> float:
        return sum(scores[get_score_index(s)] for s in path) + sum(
            transitions[t] for t in get_transitions(path)
        )

    paths = list(enumerate_segmentations(0, 5))
    scored_segments = [
        (segment, scores[get_score_index(segment)])
        for segment in {s for path in paths for s in path}
    ]
    assert SemiCrf(None, None, transitions).best_segmentation(scored_segments) == max(
        paths, key=score_path
    )

    expected = np.zeros_like(scores), np.zeros_like(transitions)
    for path in paths:
        for counts, indices in zip(
            expected, (map(get_score_index, path), get_transitions(path))
        ):
            for index in indices:
                counts[index] += math.exp(score_path(path))
    partition_function = sum(math.exp(score_path(path)) for path in paths)
    for actual, counts in zip(marginals(scores[..., None], transitions), expected):
        assert actual.squeeze() == pytest.approx(counts / partition_function)


def test_redacts_pii_beyond_regex_patterns_without_false_positives(spark):
    cases = {
        "😀 write to jo.1@mail.example.org.": "😀 write to [EMAIL].",
        "ask jo [at] example [dot] org today": "ask [EMAIL] today",
        "see Dr. Quilla Vantrop at 12 Elmwick Road soon": "see Dr. [NAME] at [ADDRESS] soon",
        "use 4242424242424242 4000056655665556 here": "use [CARD] [CARD] here",
        "on +1 (202) 555-0143 192.0.2.17 now": "on [PHONE] [IP] now",
        f'set token = "{"ab12" * 10}" first': 'set token = "[SECRET]" first',
        "mail 10.0.0.1@example.org": "mail [EMAIL]",
    }
    non_pii_texts = [
        "Licensed under CC BY-NC 4.0.",
        "the key is 12 pages, version 3.",
        "order 4242424242424241",
    ]
    actual = collect_by_id(pii.redact_pii(corpus(spark, [*cases, *non_pii_texts])))
    assert [actual[i].text for i in range(len(actual))] == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_detects_secrets_without_digits_or_nearby_cues(spark):
    # Fake API key for this test.
    fake_key = "qWeRtYuIoPaSdFgHjKlZxCvBnMqWeRtY"
    filler = "and so the tale went on " * 20
    cases = {f"api_key='{fake_key}'": "api_key='[SECRET]'"}
    cases |= dict.fromkeys([f"ghp_{fake_key}", f"sk-{fake_key}"], "[SECRET]")
    texts, expected = (
        [
            f"{prefix}{filler}{snippet} {filler}"
            for snippet in snippets
            for prefix in ("", "page 7 ")
        ]
        for snippets in (cases, cases.values())
    )
    actual = collect_by_id(pii.redact_pii(corpus(spark, texts)))
    assert [actual[i].text for i in range(len(actual))] == expected


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text(max_size=60), min_size=1, max_size=4))
def test_candidates_cover_all_spans_up_to_max_length(texts):
    token_offsets = [
        [match.span() for match in re.finditer(r"[^\W_]+|\S", text)] for text in texts
    ]
    expected = [
        (text_index, start, end)
        for text_index, offsets in enumerate(token_offsets)
        for token_index, (start, _) in enumerate(offsets)
        for _, end in offsets[token_index : token_index + MAX_SPAN_TOKENS]
    ]
    tokens = Tokens(texts, [()] * len(texts))
    [(starts, stops, _)] = tokens.candidates()
    assert (
        sorted(zip(tokens.text[starts], tokens.start[starts], tokens.end[stops - 1]))
        == expected
    )


@pytest.mark.parametrize("noise", [0, 1])
def test_score_bound_pruning_keeps_all_viable_spans(noise):
    rng = np.random.default_rng(0)
    features, *weights = pii.default_detector()
    perturbed_weights = (
        w + noise * (w != 0) * rng.normal(size=w.shape) for w in weights
    )
    model = SemiCrf(features, *perturbed_weights)
    texts = [text for text, _ in generate_examples(600, seed=2)]
    tokens = Tokens([*texts, " ".join(texts)], [()] * (len(texts) + 1))
    with_pruning, without_pruning = (
        [
            entry
            for batch in tokens.candidates(bounds)
            for entry in model.promising(batch)
        ]
        for bounds in (ScoreBounds(model), None)
    )
    assert without_pruning and with_pruning == without_pruning


def test_held_out_precision_and_recall(spark):
    examples = list(generate_examples(500, seed=1))
    result = pii.detect_pii(corpus(spark, [text for text, _ in examples])).collect()
    actual = {
        (row.doc_id, s.start, KINDS.index(s.kind), s.end)
        for row in result
        for s in row.spans
    }
    expected = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_detector_learns_new_format_from_annotations(spark, monkeypatch):
    monkeypatch.setattr(pii, "GENERATED_EXAMPLES", 256)
    texts = [
        f"{generate_text(i, 2)} K/{700 + i}/{10_000 + 431 * i} {generate_text(i, 3)}"
        for i in range(100)
    ]
    rows = [
        (text, [("national_id", text.index("K"), text.index("K") + 11)])
        for text in texts
    ]
    schema = "text string, spans array<struct<kind:string,start:long,end:long>>"
    detector = pii.fit_detector(
        spark.createDataFrame([*rows, (None, []), ("x", None)], schema)
    )
    redacted_df = pii.redact_pii(corpus(spark, ["it is K/912/55501 now"]), detector)
    assert redacted_df.first().text == "it is [NATIONAL_ID] now"


def test_edge_case_rows_are_unchanged(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "7" * 50_000 + ".1.1.1"),
        (21, "a" * 100_000 + "@"),
        (22, "x1 " * 9000),
    ]
    docs_df = corpus(spark, rows)
    result = pii.detect_pii(docs_df).collect()
    assert has_same_ids(result, rows) and all(row.spans == [] for row in result)
    assert pii.redact_pii(docs_df).collect() == docs_df.collect()
    assert pii.redact_pii(corpus(spark, [])).collect() == []


def test_exported_pattern_spans_match_reference_and_are_preserved(spark, exported):
    actual = collect_by_id(personal_data_spans(spark, exported))
    for doc_id, doc in read_rows(exported, "documents").items():
        spans = [
            f"{KINDS[kind]}:{start}:{end}"
            for start, kind, end in reference_spans(doc["text"])
        ]
        counts = Counter(span.partition(":")[0] for span in spans)
        digest = sha256(",".join(spans).encode()).hexdigest()
        assert actual[doc_id][1:6] == (
            *(counts[kind] for kind in PATTERN_KINDS),
            digest,
        )
        assert [
            span for span in actual[doc_id].spans.split(",") if span in spans
        ] == spans
        assert re.search("[0-9]{2}", doc["text"]) or not actual[doc_id].spans
