"""Preprocess raw documents into packed training sequences.

Toxicity filtering runs first so that deduplication never keeps a toxic document as the canonical
record. Exact deduplication runs before the more expensive near-duplicate search. PII is redacted
after both, since redaction would make distinct texts look alike. Each stage writes Parquet that
the next stage reads back, so losing an executor recomputes at most part of one stage.

Every stage processes long texts without truncation and returns no rows for empty input. Extra
columns, regardless of name or null values, pass through unchanged until the last stage drops them.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.llm import chunk_dedup, near_dedup, pii, queries, toxicity
from stakeline.llm.stages import count_rows_by_stage, run_stages
from stakeline.session import build_session, new_scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in ``sf_dir``.

    Rows are scored on text only, so null ids and duplicate rows get no special handling. Null or
    empty text gets the lowest score, and a score equal to the threshold is rejected.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the smallest id in each group.

    Null and empty texts form one group. Null ids sort last, and rows with the same id and text are
    reduced to one.
    """
    return chunk_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingle similarity >= 0.8).

    Null and blank texts never match and are kept. Null ids sort last, and rows with the same id
    and text are reduced to one.
    """
    return near_dedup.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column exists.

    All rows are kept, including duplicates. Null or empty text is unchanged, and null text keeps
    its original ``n_chars``. Overlapping spans are merged into one placeholder.
    """
    redacted = pii.redact_pii(docs)
    if "n_chars" not in docs.columns:
        return redacted
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", F.coalesce(length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each chunk with its token ids and position.

    Null or empty text produces only the end token. Rows with null or duplicate ids are each
    packed, and ties between neighbours are broken by the smaller id.
    """
    return queries.build_packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Output lasts only for the lifetime of the application. Use ``main`` to persist or resume a run.
    """
    return run_stages(spark, STAGES, sf_dir, new_scratch_folder(spark))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages missing from the output directory and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="holds the documents and their labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("stakeline").setLevel(logging.INFO)

    spark = build_session()
    run_stages(spark, STAGES, args.data_dir, args.output)
    for stage_name, row_count in count_rows_by_stage(spark, args.output).items():
        print(f"{stage_name}: {row_count:,} rows")


if __name__ == "__main__":
    main()
