"""Run one corpus operator: ``python -m stakeline.llm QUERY --data-dir FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from stakeline.llm import queries
from stakeline.session import build_session

QUERIES = (
    queries.document_languages,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.token_digests,
    queries.personal_data_spans,
    queries.url_verdicts,
    queries.packing_plan,
    queries.exact_copy_groups,
    queries.toxicity_scores,
    queries.near_copy_groups,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and show its first rows, or write the full result to Parquet."""
    parser = argparse.ArgumentParser(prog="python -m stakeline.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        help_text = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__, help=help_text, description=help_text
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of Parquet tables"
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new folder"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    result = args.query(build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
