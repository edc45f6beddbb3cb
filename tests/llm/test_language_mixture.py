import zlib

import pytest

from stakeline.llm.language_mixture import fit_profiles, identify_languages
from stakeline.llm.queries import document_languages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    corpus,
    generate_text,
    read_rows,
    has_same_ids,
)

# Synthetic languages, each defined by a set of syllables.
SYLLABLES = {"aa": "ba ko mi tu ren", "bb": "sch ü ein zu ber", "cc": "жи ну ло вэ да"}


@pytest.fixture(scope="module")
def profiles(spark):
    texts = [generate_text(1, 800, syllables) for syllables in SYLLABLES.values()]
    return fit_profiles(
        corpus(spark, [*texts, "xyz", None, "123"], lang=[*SYLLABLES, None, "dd", "ee"])
    )


def test_profiles_use_only_labelled_texts_with_letters(profiles):
    assert profiles.languages == ["aa", "bb", "cc"]


def test_detects_languages_and_their_proportions(spark, profiles):
    def mix_languages(**word_counts: int) -> str:
        return " ".join(
            generate_text(7, count, SYLLABLES[lang])
            for lang, count in word_counts.items()
        )

    texts = [
        mix_languages(bb=200),
        mix_languages(aa=60, cc=140),
        mix_languages(aa=100, bb=60, cc=40),
        mix_languages(aa=400, bb=1),
    ]
    actual = collect_by_id(identify_languages(corpus(spark, texts), profiles))
    expected = [
        {"bb": 1},
        {"cc": 0.7, "aa": 0.3},
        {"aa": 0.5, "bb": 0.3, "cc": 0.2},
        {"aa": 1},
    ]
    for doc_id, proportions in enumerate(expected):
        row = actual[doc_id]
        assert [component.lang for component in row.mixture] == list(proportions)
        assert dict(row.mixture) == pytest.approx(proportions, abs=0.02)
        assert (row.lang_pred, row.score) == pytest.approx(
            next(iter(proportions.items())), abs=0.02
        )


def test_higher_penalty_selects_fewer_languages(spark, profiles):
    docs_df = corpus(
        spark,
        [
            generate_text(2, 90, SYLLABLES["aa"])
            + " "
            + generate_text(2, 10, SYLLABLES["bb"])
        ],
    )
    mixture_sizes = [
        len(identify_languages(docs_df, profiles, penalty).first().mixture)
        for penalty in (1, 100)
    ]
    assert mixture_sizes == [2, 1]


def test_handles_edge_case_rows(spark, profiles):
    rows = [*EDGE_CASE_ROWS, (20, "12 + 3 ...")]
    result = identify_languages(corpus(spark, rows), profiles).collect()
    assert has_same_ids(result, rows)
    undetermined = [row for row in result if row.lang_pred == "und"]
    assert {row.doc_id for row in undetermined} == {1, 2, 3, 20, None}
    assert all(row.score == 0 and row.mixture == [] for row in undetermined)
    assert all(0 <= row.score <= 1 for row in result)


def test_ties_are_broken_alphabetically(spark):
    docs_df = corpus(spark, ["same words", "same words"], lang=["zz", "aa"])
    assert {
        row.lang_pred
        for row in identify_languages(docs_df, fit_profiles(docs_df)).collect()
    } == {"aa"}


def test_empty_tables(spark, profiles):
    empty_df = corpus(spark, [], lang=[])
    assert identify_languages(empty_df, profiles).count() == 0
    assert (
        identify_languages(corpus(spark, ["word"]), fit_profiles(empty_df))
        .first()
        .lang_pred
        == "und"
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_profiles(corpus(spark, ["a", "b"], lang=["aa", "bb"]), max_languages=1)


def test_held_out_accuracy(spark, exported):
    docs = read_rows(exported, "documents")
    actual = collect_by_id(document_languages(spark, exported))
    assert actual.keys() == docs.keys()
    held_out_ids = {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert held_out_ids == {doc_id for doc_id, row in actual.items() if row.held_out}
    assert sum(
        actual[i].lang_pred == docs[i]["lang"] for i in held_out_ids
    ) >= 0.95 * len(held_out_ids)
