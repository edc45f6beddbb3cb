from random import Random

import pytest
from pyspark.errors import PySparkException

from stakeline.llm import rule_ledger
from stakeline.llm.queries import QUALITY_VERDICTS_SQL, quality_verdicts
from stakeline.llm.rule_ledger import (
    POLICIES,
    RULES,
    compute_ablations,
    apply_policy,
    compute_quality_metrics,
)
from stakeline.session import materialize_as_parquet
from tests.comparing import get_physical_plan
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_id, corpus

CLEAN_TEXT = (
    " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(40)) + "."
)
# Each text is built to fail exactly one quality rule.
FAILING_TEXT_BY_RULE = {
    "too_few_words": "Only a few words.",
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": "".join(
        f"{word}.\nBack to the top.\n" for word in CLEAN_TEXT.split()
    ),
    "odd_word_length": CLEAN_TEXT.replace("word", "wordwordwordword"),
    "few_letters": CLEAN_TEXT.replace("word", "1234"),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "unfinished_lines": CLEAN_TEXT.replace(" ", "\n"),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
}


@pytest.fixture(scope="module")
def ledger(spark):
    return materialize_as_parquet(
        compute_quality_metrics(
            corpus(
                spark, [*FAILING_TEXT_BY_RULE.values(), CLEAN_TEXT, "A # B", "A # B"]
            )
        )
    )


def test_each_rule_flags_only_its_failing_text(ledger):
    actual = collect_by_id(apply_policy(ledger, rule_ledger.STRICT_POLICY))
    assert [actual[i].failed_rules for i in range(len(FAILING_TEXT_BY_RULE))] == [
        [name] for name in FAILING_TEXT_BY_RULE
    ]
    assert [doc_id for doc_id, row in actual.items() if row.kept] == [
        len(FAILING_TEXT_BY_RULE)
    ]


def test_later_policies_keep_fewer_documents(ledger):
    assert [
        apply_policy(ledger, policy).where("kept").count() for policy in POLICIES
    ] == [8, 2, 1]


def test_ablations_match_leave_one_out_counts(ledger):
    rows = ledger.collect()
    actual = {
        (row.policy_version, row.rule): row
        for row in compute_ablations(ledger).collect()
    }
    for policy in POLICIES:
        for rule in policy.rules:
            failures = [row for row in rows if row.failure_bits >> rule.bit & 1]
            exclusive_failures = [
                row
                for row in failures
                if row.failure_bits & policy.mask == 1 << rule.bit
            ]
            expected = (
                len(failures),
                len(exclusive_failures),
                sum(row.n_words for row in exclusive_failures),
            )
            assert actual[policy.version, rule.name][2:5] == expected
    assert actual[2, "many_symbols"][5:] == (0b1010001, 0)
    assert actual[3, "too_many_words"][5:] == (None, None)


def test_rejects_missing_policy_rules_and_duplicate_rule_bits(spark):
    outdated_ledger_df = compute_quality_metrics(corpus(spark, [CLEAN_TEXT]), RULES[:2])
    with pytest.raises(PySparkException, match="lacks rules of policy 2"):
        apply_policy(outdated_ledger_df).collect()
    with pytest.raises(ValueError, match="bit of its own"):
        compute_quality_metrics(corpus(spark, [CLEAN_TEXT]), [RULES[0], RULES[0]])


def test_handles_edge_case_rows_and_empty_tables(spark):
    verdicts_df = apply_policy(compute_quality_metrics(corpus(spark, EDGE_CASE_ROWS)))
    result = verdicts_df.collect()
    assert corpora.has_same_ids(result, EDGE_CASE_ROWS)
    assert all(
        sum(row[1:13]) == 0 and not row.kept
        for row in result
        if row.doc_id in (1, 2, 3)
    )
    assert "Python" not in get_physical_plan(
        verdicts_df
    ) and "InArrow" not in get_physical_plan(verdicts_df)
    assert compute_ablations(compute_quality_metrics(corpus(spark, []))).count() == 0


def test_metrics_match_sql_on_highly_repetitive_text(spark, tmp_path):
    rng = Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "😀<\t", "\r\n", "\u00a0 "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 70))) for _ in range(300)]
    texts += [text for _, text in EDGE_CASE_ROWS]
    data_dir = corpora.write_tables(
        tmp_path, documents=corpora.make_documents_table(texts)
    )
    corpora.assert_matches_sql(
        quality_verdicts(spark, data_dir), QUALITY_VERDICTS_SQL, data_dir
    )


def test_matches_sql(spark, exported):
    corpora.assert_matches_sql(
        quality_verdicts(spark, exported), QUALITY_VERDICTS_SQL, exported
    )
