"""Evaluate quality rules into a per-document bitmask, using only Spark SQL functions.

Scanning the text is the expensive part of quality filtering, so it happens once:
``compute_quality_metrics`` records each document's metrics and one failure bit per rule. A policy
is then just a mask, so applying, comparing or ablating policies reads only the metrics table.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeline.llm.corpus import WORD_PATTERN, bind, select_texts
from stakeline.operators.relational import with_optimizer_barrier

WINDOW_WORDS = 8
SYMBOL = "[#*$%&|<>]"


class Rule(NamedTuple):
    """A failure condition over the metrics. Persisted tables depend on its bit; never reuse one."""

    bit: int
    name: str
    fails_when: str


class Policy(NamedTuple):
    """The rules that one version of the filter enforces."""

    version: int
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return _rules_to_bitmask(self.rules)


RULES = (
    Rule(0, "too_few_words", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "repeated_lines", "100 * dup_line_chars > 30 * line_chars"),
    Rule(4, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    Rule(5, "few_letters", "100 * n_letters < 50 * word_chars"),
    Rule(6, "mostly_capitals", "100 * n_capitals > 50 * n_letters"),
    Rule(7, "unfinished_lines", "100 * n_finished_lines < 50 * n_lines"),
    Rule(8, "too_many_words", "n_words > 100000"),
    Rule(9, "stuttering", "100 * n_stutters > 30 * n_words"),
)
BASE_POLICY = Policy(1, RULES[:2])
STANDARD_POLICY = Policy(2, (*RULES[:7], RULES[9]))
STRICT_POLICY = Policy(3, RULES)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def compute_quality_metrics(
    docs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return one row per document: ``doc_id``, its metrics, ``failure_bits`` and ``judged_bits``.

    All metrics are 0 for null or empty text, and long text is not truncated. Rows are evaluated
    independently, so null or duplicate ids pass through and empty input returns no rows.
    Extra columns are dropped regardless of their names.
    """
    evaluated_mask = _rules_to_bitmask(rules)
    bits = (
        F.when(F.expr(rule.fails_when), 1 << rule.bit).otherwise(0) for rule in rules
    )
    return with_optimizer_barrier(_compute_text_stats(docs)).select(
        "*",
        reduce(Column.bitwiseOR, bits, F.lit(0).cast("long")).alias("failure_bits"),
        F.lit(evaluated_mask).cast("long").alias("judged_bits"),
    )


def passes(policy: Policy) -> Column:
    """Return whether a row passes every rule in the policy. Raises if a rule was not evaluated."""
    return _policy_failure_bits(policy) == 0


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``kept``, ``failed_rules`` (rule names) and ``policy_version`` to the metrics table."""
    failed_names = (
        F.when(_has_bit(F.col("failure_bits"), rule), rule.name)
        for rule in policy.rules
    )
    return metrics.withColumns(
        {
            "kept": passes(policy),
            "failed_rules": F.array_compact(
                F.array(*failed_names).cast("array<string>")
            ),
            "policy_version": F.lit(policy.version),
        }
    )


def compute_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Report the failures of each rule in each policy and the effect of removing that rule.

    Returns ``policy_version``, ``rule``, the number of documents that ``failed`` it, the number of
    documents and words rejected by it alone (``regained``, ``regained_words``), and bitmasks of the
    rules that fail ``sometimes_with`` and ``always_with`` it (null if it never fails). Empty input
    returns no rows.
    """
    counts_by_bitmask = metrics.groupBy("failure_bits", "judged_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_results = (
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule.name).alias("rule"),
            _has_bit(_policy_failure_bits(policy), rule).alias("fails"),
            _policy_failure_bits(policy).bitwiseAND(~(1 << rule.bit)).alias("others"),
        )
        for policy in policies
        for rule in policy.rules
    )
    return (
        counts_by_bitmask.select("documents", "words", F.inline(F.array(*rule_results)))
        .groupBy("policy_version", "rule")
        .agg(
            F.expr("sum(if(fails, documents, 0)) AS failed"),
            F.expr("sum(if(fails AND others = 0, documents, 0)) AS regained"),
            F.expr("sum(if(fails AND others = 0, words, 0)) AS regained_words"),
            F.expr("bit_or(others) FILTER (WHERE fails) AS sometimes_with"),
            F.expr("bit_and(others) FILTER (WHERE fails) AS always_with"),
        )
    )


def _rules_to_bitmask(rules: Sequence[Rule]) -> int:
    bits = {rule.bit for rule in rules}
    if len(bits) < len(rules) or not bits <= set(range(63)):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62")
    return sum(1 << bit for bit in bits)


def _has_bit(bits: Column, rule: Rule) -> Column:
    return bits.bitwiseAND(1 << rule.bit) != 0


def _policy_failure_bits(policy: Policy) -> Column:
    all_evaluated = F.col("judged_bits").bitwiseAND(policy.mask) == policy.mask
    error = F.raise_error(
        f"The ledger lacks rules of policy {policy.version}; build it again"
    )
    return F.when(
        all_evaluated, F.col("failure_bits").bitwiseAND(policy.mask)
    ).otherwise(error)


def _compute_text_stats(docs: DataFrame) -> DataFrame:
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = select_texts(docs).select(
        "*",
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    n_non_letters = F.regexp_count(text, F.lit(r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"))
    punctuated_lines = F.filter(
        lines, lambda line: F.right(F.rtrim(line), F.lit(3)).rlike("[.!?。]")
    )
    stats = {
        "n_words": F.size(words),
        "word_chars": _count_chars(words),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stutters": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_lines": F.size(lines),
        "n_finished_lines": F.size(punctuated_lines),
        "line_chars": _count_chars(lines),
        "dup_line_chars": _count_chars(lines) - _count_chars(F.array_distinct(lines)),
        "n_letters": _count_chars(words) - n_non_letters,
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    columns = (value.cast("long").alias(name) for name, value in stats.items())
    return with_optimizer_barrier(tokenized).select("doc_id", *columns)


def _count_chars(strings: Column) -> Column:
    return F.length(F.concat_ws("", strings))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram of ``WINDOW_WORDS`` words that occurs more than once.

    Most texts have all-distinct n-gram hashes, which rules out repeats and skips the n-gram sort.
    """
    n_ngrams = F.size(words) - (WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(1), n_ngrams)

    def hash_ngrams(hashes: Column) -> Column:
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(hashes, start, WINDOW_WORDS))
        )

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
        return F.struct(ngram.alias("window"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            neighbours = (
                F.get(sorted_ngrams, index + step)["window"] for step in (-1, 1)
            )
            return entry["window"].isin(*neighbours)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(
                start - F.get(duplicate_starts, index - 1), F.lit(WINDOW_WORDS)
            )

        return F.aggregate(
            F.transform(duplicate_starts, count_newly_covered),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    ngram_hashes = bind(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams)
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(ngram_hashes)) == n_ngrams, 0)
        .otherwise(
            bind(
                bind(
                    F.sort_array(F.transform(starts, build_ngram)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )
