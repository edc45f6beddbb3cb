from pyspark.sql import functions as F

from stakeline.llm.chunk_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from stakeline.llm.queries import EXACT_COPY_GROUPS_SQL, exact_copy_groups
from tests.llm import corpora
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    corpus,
    generate_text,
)


def collect_chunks(spark, texts):
    rows_by_id = collect_by_id(
        corpus(spark, texts).select("doc_id", content_defined_chunks(F.col("text"), 4))
    )
    return [rows_by_id[doc_id][1] for doc_id in range(len(texts))]


def test_chunks_are_bounded_and_concatenate_to_original_text(spark):
    texts = [LONG_TEXT, "😀" * 30_000, "a." * 5000, "b," * 5000, "", ".", "no end"]
    for text, chunks in zip(texts, collect_chunks(spark, texts)):
        assert "".join(chunks) == text
        assert all(0 < len(chunk) <= 4 * 8 * 256 for chunk in chunks)


def test_insertion_changes_only_nearby_chunks(spark):
    text = generate_text(1, 3000)
    before, after = collect_chunks(
        spark, [text, f"{text[:500]} new words {text[500:]}"]
    )
    assert len(before) > 100
    assert len(set(after) - set(before)) <= 2


def test_chunk_ids_are_extended_on_hash_collision(spark):
    texts = [f"text {i}" for i in range(600)]
    result = find_exact_duplicates(corpus(spark, texts * 2), id_bytes=1).collect()
    assert all((row.keep_id, row.group_size) == (row.doc_id % 600, 2) for row in result)
    assert {len(row.recipe[0]) for row in result} <= {2, 4}


def test_dedup_is_sensitive_to_order_case_and_surrounding_whitespace(spark, tmp_path):
    first = generate_text(1, 900) + ". "
    second = generate_text(2, 900) + ". "
    texts = [
        "a b",
        "a\tb",
        "a \r\n b",
        "a  b",
        " a b",
        "\na b",
        "a b ",
        "A b",
        "a\u00a0b",
        "ab",
    ]
    texts += [
        first + second,
        second + first,
        first * 2,
        first * 3,
        *(text for _, text in EDGE_CASE_ROWS),
    ]
    data_dir = corpora.write_tables(
        tmp_path, documents=corpora.make_documents_table(texts)
    )
    corpora.assert_matches_sql(
        exact_copy_groups(spark, data_dir), EXACT_COPY_GROUPS_SQL, data_dir
    )


def test_deduplicates_edge_case_rows(spark):
    docs_df = corpus(spark, EDGE_CASE_ROWS)
    result = find_exact_duplicates(docs_df).collect()
    assert corpora.has_same_ids(result, EDGE_CASE_ROWS)
    assert {row[:4] for row in result if row.group_size > 1} == {
        (1, 1, 3, True),
        (2, 1, 3, False),
        (None, 1, 3, False),
        (6, 6, 3, True),
        (7, 6, 3, False),
    }
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = set(EDGE_CASE_ROWS) - {(2, ""), (None, None), (7, generate_text(6, 60))}
    assert sorted(str(row[:2]) for row in deduped_df.collect()) == sorted(
        map(str, expected)
    )


def test_empty_table(spark):
    assert drop_exact_duplicates(corpus(spark, [])).count() == 0


def test_matches_sql(spark, exported):
    corpora.assert_matches_sql(
        exact_copy_groups(spark, exported), EXACT_COPY_GROUPS_SQL, exported
    )
