import math
import tracemalloc
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stakeline.llm import exchange
from stakeline.llm.class_lm import END, fit_class_model, score_documents
from stakeline.llm.queries import language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    corpus,
    lower_words,
    read_rows,
    has_same_ids,
)

# Synthetic grammar: each sentence has one word from each class, in order.
WORD_CLASSES = [
    words.split()
    for words in ("the a one", "red old shy big", "cat dog fox owl", "ran sat hid")
]


def sentences(seed: int, count: int) -> str:
    rng = Random(seed)
    return " ".join(rng.choice(words) for _ in range(count) for words in WORD_CLASSES)


def tokenize(text: str | None) -> list[str]:
    return [*lower_words(text), END]


def compute_unigram_stats(
    text: str | None, counts: Counter, total_tokens: int
) -> tuple:
    tokens = tokenize(text)
    base_score = sum(
        math.log10((counts[token] + 1) / (total_tokens + len(counts) + 1))
        for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), base_score


def get_word_classes(model, words: list[str]) -> list[int]:
    class_by_word = dict(model.vocabulary.select("word", "class").collect())
    return list(
        map(
            class_by_word.get,
            words,
            model.tables.classes_of_unseen(pa.array(words)).tolist(),
        )
    )


TRAINING_TEXTS = [sentences(seed, 10) for seed in range(60)]
TOKEN_COUNTS = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with most words outside the broadcast tables, so their counts come from the join."""
    docs_df = corpus(spark, TRAINING_TEXTS)
    return fit_class_model(docs_df, n_classes=8, rounds=4, common_words=5)


def test_clustering_separates_parts_of_speech(model):
    classes = [set(get_word_classes(model, words)) for words in WORD_CLASSES]
    assert sum(map(len, classes)) == len(set.union(*classes))


def test_rare_words_with_same_suffix_are_clustered_by_context(spark):
    templates = "the a{}ing ran", "we b{}ing it"
    texts = [template.format(i) for i in range(12_000) for template in templates]
    model = fit_class_model(corpus(spark, texts), n_classes=16, common_words=100)
    eval_texts = [
        "the a9999ing ran",
        "the b9999ing ran",
        "we b9999ing it",
        "we a9999ing it",
    ]
    actual = collect_by_id(score_documents(corpus(spark, eval_texts), model))
    assert (
        actual[0].score > actual[1].score + 1 and actual[2].score > actual[3].score + 1
    )


@pytest.mark.parametrize("seed", range(5))
def test_incremental_reassignment_matches_full_recount(seed):
    rng = np.random.default_rng(seed)
    right = np.append(np.arange(9), rng.integers(0, 6, 60))
    classes = rng.integers(0, 4, 9)
    left = np.roll(right, 1)

    def build_clustering(classes: np.ndarray) -> exchange.Clustering:
        transitions = np.zeros((4, 4))
        np.add.at(transitions, (classes[left], classes[right]), 1)
        return exchange.Clustering(classes, transitions)

    def score_move(unit: int, target_class: int) -> float:
        return build_clustering(
            np.where(np.arange(9) == unit, target_class, classes)
        ).log_likelihood

    new_classes, transitions = build_clustering(classes.copy())
    sides = np.repeat([0, 1], len(left))
    cells = np.append(left, right), sides, np.append(right, left), np.ones_like(sides)
    exchange._reassign_units(new_classes, transitions, np.arange(9), *cells)
    assert (transitions == build_clustering(new_classes).transitions).all()
    for unit, target_class in enumerate(new_classes):
        assert score_move(unit, target_class) == pytest.approx(
            max(score_move(unit, c) for c in range(4))
        )


def test_likelihood_gains_do_not_allocate_a_row_per_context():
    rng = np.random.default_rng(0)
    contexts = rng.integers(1, 4, (500, 2, 64)).astype(float)
    current_classes = rng.integers(0, 64, 500)
    tracemalloc.start()
    try:
        exchange._likelihood_gains(
            np.full((64, 64), 1e4), current_classes, contexts, np.zeros(500)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 32 * contexts.nbytes


@pytest.mark.parametrize("largest", [1, 255, 256, 2**31, 2**32, 2**62])
def test_block_encoding_round_trips_all_integer_widths(largest):
    cells = np.array([0, largest])
    counts = np.array([largest, 1])
    [(shard, *decoded)] = exchange._decode_blocks(
        [exchange._encode_blocks([(3, cells, counts)])]
    )
    assert shard == 3 and np.array_equal(decoded, [cells, counts])


def test_word_order_affects_class_model_but_not_unigram_baseline(spark, model):
    text = sentences(100, 20)
    actual = collect_by_id(
        score_documents(corpus(spark, [text, " ".join(sorted(text.split()))]), model)
    )
    assert actual[0].base_score == pytest.approx(actual[1].base_score)
    assert actual[0].perplexity < 4.5 and actual[1].perplexity > 100


def test_edge_case_scores_match_reference_implementation(spark, model):
    def get_classes(tokens: list[str]) -> list[int]:
        return get_word_classes(model, tokens)

    class_sequence = get_classes(
        [END, *(token for text in TRAINING_TEXTS for token in tokenize(text))]
    )
    bigram_counts = Counter(zip(class_sequence, class_sequence[1:]))
    class_counts = Counter(class_sequence[1:])
    type_counts = Counter(get_classes([*TOKEN_COUNTS]))

    def score(text: str | None) -> float:
        tokens = tokenize(text)
        log_prob = 0
        token_classes = get_classes([END, *tokens])
        for token, prev_class, curr_class in zip(
            tokens, token_classes, token_classes[1:]
        ):
            prior = (class_counts[curr_class] + 1) / (TOKEN_COUNTS.total() + 8)
            log_prob += math.log10(
                (bigram_counts[prev_class, curr_class] + 8 * prior)
                / (class_counts[prev_class] + 8)
            )
            log_prob += math.log10(
                (TOKEN_COUNTS[token] + 1)
                / (class_counts[curr_class] + type_counts[curr_class] + 1)
            )
        return log_prob

    rows = [*EDGE_CASE_ROWS, (20, "The OLD unseen cat\that ran ran")]
    result = score_documents(corpus(spark, rows), model).collect()
    assert has_same_ids(result, rows)
    expected = [
        (score(text), *compute_unigram_stats(text, TOKEN_COUNTS, TOKEN_COUNTS.total()))
        for _, text in rows
    ]
    actual = [(row.score, row.n_tokens, row.n_known, row.base_score) for row in result]
    assert np.array(sorted(actual)) == pytest.approx(np.array(sorted(expected)))


def test_training_handles_edge_case_rows_and_empty_corpus(spark):
    edge_case_model = fit_class_model(
        corpus(spark, EDGE_CASE_ROWS), n_classes=4, rounds=1
    )
    counts = Counter(token for _, text in EDGE_CASE_ROWS for token in tokenize(text))
    assert (edge_case_model.train_tokens, edge_case_model.train_types) == (
        counts.total(),
        len(counts),
    )
    assert score_documents(corpus(spark, []), edge_case_model).count() == 0

    empty_model = fit_class_model(corpus(spark, []), n_classes=4, rounds=1)
    assert score_documents(corpus(spark, ["a b"]), empty_model).first()[1:4] == (
        3,
        0,
        0,
    )


def test_exported_counts_are_exact_and_model_beats_unigram_baseline(spark, exported):
    docs = read_rows(exported, "documents")
    actual = collect_by_id(language_model_scores(spark, exported))
    held_out_ids = {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for i in docs.keys() - held_out_ids for token in tokenize(docs[i]["text"])
    )
    total_tokens = counts.total()
    for doc_id, doc in docs.items():
        row = actual[doc_id]
        assert (row.held_out, row.train_tokens) == (
            doc_id in held_out_ids,
            total_tokens,
        )
        expected = compute_unigram_stats(doc["text"], counts, total_tokens)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected, rel=1e-10
        )
    assert sum(actual[i].score - actual[i].base_score for i in held_out_ids) > 0
