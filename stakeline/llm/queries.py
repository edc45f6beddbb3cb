"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic) and ``pages``
(page_id, url). Models are trained on some folds of the ids; the rest are held out for evaluation.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.llm import (
    byte_bpe,
    chunk_dedup,
    class_lm,
    language_mixture,
    near_dedup,
    pii,
    retrieval_packing,
    rule_ledger,
    toxicity,
    url_filter,
)
from stakeline.llm.corpus import in_fold, read_corpus_table
from stakeline.llm.pii_patterns import PATTERN_KINDS
from stakeline.llm.tokenizing import TextEncoder
from stakeline.session import materialize_as_parquet

BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
NEAR_DUPLICATE_THRESHOLD = 0.85
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
_TOXICITY_FOLD = (3, 1)

QUALITY_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS eight FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), covered AS (
    SELECT doc_id, unnest(range(place, place + 8)) AS place FROM windows
    QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS places FROM covered GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(places, 0) AS n_repeat_words,
           coalesce(length(array_to_string(lines, '')), 0) AS line_chars,
           coalesce(length(array_to_string(list_distinct(lines), '')), 0) AS new_line_chars,
           len(regexp_extract_all(body, '[\p{L}\p{M}]')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len([pair FOR pair IN list_zip(words, words[2:]) IF pair[1] = pair[2]]) AS n_stutters,
           CAST(
               (n_words < 20)::INT
               + 2 * (100 * n_repeat_words > 30 * n_words)::INT
               + 4 * (10 * n_symbols > n_words)::INT
               + 8 * (100 * new_line_chars < 70 * line_chars)::INT
               + 16 * (word_chars < 2 * n_words OR word_chars > 15 * n_words)::INT
               + 32 * (2 * n_letters < word_chars)::INT
               + 64 * (2 * n_capitals > n_letters)::INT
               + 512 * (100 * n_stutters > 30 * n_words)::INT AS BIGINT
           ) AS failure_bits
    FROM parts LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failure_bits % 4 > 0 AS base_failed, failure_bits = 0 AS kept, failure_bits,
       2 AS policy_version
FROM measured
"""

URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))})
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule,
       coalesce(rules.verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
  ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

EXACT_COPY_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, sha256(body) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body
      FROM documents)
WINDOW equal AS (PARTITION BY body)
"""


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language mixture, training on four fifths of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    profiles = language_mixture.fit_profiles(docs.where(~held_out))
    return language_mixture.identify_languages(docs, profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdicts under the base and standard policies."""
    metrics = materialize_as_parquet(
        rule_ledger.compute_quality_metrics(
            read_corpus_table(spark, data_dir, "documents")
        )
    )
    return rule_ledger.apply_policy(metrics, rule_ledger.STANDARD_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~rule_ledger.passes(rule_ledger.BASE_POLICY)).alias("base_failed"),
        "kept",
        F.col("failure_bits")
        .bitwiseAND(rule_ledger.STANDARD_POLICY.mask)
        .alias("failure_bits"),
        "policy_version",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class bigram model trained on six sevenths of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = class_lm.fit_class_model(docs.where(~held_out))
    return class_lm.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    tokenizer = byte_bpe.ByteBpe.from_file(
        get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    return byte_bpe.encode(docs, tokenizer, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched ones."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return pii.detect_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``. Pages that match no rule are allowed."""
    columns = ("verdict", "host", "path")
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1).select(F.inline(rule_structs)).toDF(*columns)
    )
    return url_filter.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), rules
    )


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return the pieces with ids and checksums."""
    encoder = TextEncoder(get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    pieces = retrieval_packing.pack_documents(docs, encoder, END_OF_DOCUMENT)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's sequence and offset after packing related documents together."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_packed_pieces(docs, tokenizer_dir).drop("ids")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    groups = chunk_dedup.find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the sentence-level toxicity classifier on two thirds of the labels."""
    labels = read_corpus_table(spark, data_dir, "labels").where(
        ~in_fold(*_TOXICITY_FOLD)
    )
    return toxicity.fit_toxicity(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        in_fold(*_TOXICITY_FOLD).alias("held_out"),
        "score",
        "predicted",
        "offending",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_dedup.find_near_duplicates(docs, NEAR_DUPLICATE_THRESHOLD).drop(
        "identity"
    )
