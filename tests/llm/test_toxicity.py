import zlib

import pyarrow as pa
import pytest

from stakeline.llm.queries import toxicity_scores
from stakeline.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    sample_training_data,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    corpus,
    generate_text,
    read_rows,
    has_same_ids,
)

# Made-up insults.
INSULTS = ("grobnik", "zärpel", "fluxwit")


def make_labels_df(spark, pairs):
    ids, toxic = (pa.array([pair[i] for pair in pairs], pa.int64()) for i in (0, 1))
    return spark.createDataFrame(pa.table({"doc_id": ids, "toxic": toxic}))


@pytest.fixture(scope="module")
def model(spark):
    def make_text(doc_id: int) -> str:
        insult = INSULTS[doc_id % 3] if doc_id % 5 == 0 else ""
        return (
            f"{generate_text(doc_id, 30)} {insult} {generate_text(doc_id + 1000, 30)}"
        )

    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (9999, 1)]
    docs = corpus(spark, [make_text(doc_id) for doc_id in range(400)])
    return fit_toxicity(docs, make_labels_df(spark, labels + edge_case_labels))


def test_model_trained_on_document_labels_flags_toxic_sentences(spark, model):
    text = "Ko 😀 mi. You «ZÄRPEL», ba!\nTu ren? Ba grobnik's ko"
    row = score_toxicity(corpus(spark, [text]), model).first()
    assert row.predicted == 1
    offending = [text[sentence.start : sentence.end] for sentence in row.offending]
    assert offending == ["You «ZÄRPEL», ba!\n", "Ba grobnik's ko"]


def test_score_is_robust_to_document_length(spark, model):
    scores = collect_by_id(
        score_toxicity(corpus(spark, [LONG_TEXT, f"{LONG_TEXT} fluxwit"]), model)
    )
    assert scores[0].score < 0.1 and scores[1].score > 0.7


def test_edge_case_rows(spark, model):
    docs = corpus(spark, [*EDGE_CASE_ROWS, (8, "grobnik"), (None, "fluxwit")])
    result = score_toxicity(docs, model).collect()
    assert has_same_ids([row for row in result if not row.predicted], EDGE_CASE_ROWS)
    assert all(0 < row.score <= 1 for row in result)
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns
    assert sorted(str(row[:2]) for row in non_toxic_df.collect()) == sorted(
        map(str, EDGE_CASE_ROWS)
    )


def test_flags_nothing_without_positive_labels(spark, model):
    docs = corpus(spark, EDGE_CASE_ROWS)
    for labels in ([], [(1, 0), (6, 0)]):
        no_positives_model = fit_toxicity(docs, make_labels_df(spark, labels))
        assert (
            score_toxicity(docs, no_positives_model).where("predicted = 1").count() == 0
        )
    assert drop_toxic(corpus(spark, []), model).count() == 0


def test_hot_key_does_not_inflate_training_sample(spark):
    docs = corpus(spark, [(max(i - 200, 0), generate_text(i, 5)) for i in range(204)])
    labels = make_labels_df(spark, [(0, 1), (1, 0), (2, 0), (3, 0)])
    sample, repartitioned_sample = (
        sorted(sample_training_data(df, labels, max_examples=4).collect())
        for df in (docs, docs.repartition(5))
    )
    assert [row.toxic for row in sample] == [True, False, False]
    assert sample == repartitioned_sample


def test_held_out_accuracy(spark, exported):
    labels = read_rows(exported, "labels")
    scores = collect_by_id(toxicity_scores(spark, exported))
    assert all(
        row.held_out == (zlib.crc32(str(i).encode()) % 3 == 1)
        for i, row in scores.items()
    )
    held_out = [doc_id for doc_id in labels if scores[doc_id].held_out]
    toxic = {doc_id for doc_id in held_out if labels[doc_id]["toxic"]}
    flagged = {doc_id for doc_id in held_out if scores[doc_id].predicted}
    assert len(toxic & flagged) >= max(0.7 * len(toxic), 0.9 * len(flagged))
