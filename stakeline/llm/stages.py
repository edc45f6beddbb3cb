"""Run a resumable pipeline of stages over a corpus.

Each stage writes to a hidden staging directory, which is renamed to the stage name on success. A
directory with that name therefore always holds complete, plain Parquet and is never recomputed.
"""

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stakeline.llm.corpus import read_corpus_table
from stakeline.sources.folder import Folder, new_managed_name

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_MANIFEST_FILE = "_origin.json"


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> DataFrame:
    """Run the stages on the ``documents`` table in ``data_dir`` and return the final output.

    Each stage's output is saved in ``output_dir`` under the stage name and read by the next stage.
    Existing output is never overwritten: resuming with different stages, or with documents of a
    different path or size, raises an error.
    """
    names = [name for name, _ in stages]
    if len(set(names)) < len(names):
        raise ValueError("Each stage needs a name of its own")
    docs = read_corpus_table(spark, data_dir, "documents")
    source = Folder(spark, f"{data_dir}/documents.parquet")
    output = Folder(spark, output_dir).made()
    _ensure_manifest(
        output, {"documents": source.path, "bytes": source.size(), "stages": names}
    )
    for name, stage in stages:
        if output.exists(name):
            log.info("Stage %s was finished before", name)
        else:
            _write_atomically(stage(spark, docs, data_dir), output, name)
            log.info("Stage %s is finished", name)
        docs = spark.read.parquet(output / name)
    return docs


def count_rows_by_stage(spark: SparkSession, output_dir: str) -> dict[str, int]:
    """Return the output row count of each completed stage, in pipeline order."""
    output = Folder(spark, output_dir)
    completed = filter(
        output.exists, json.loads(output.read_text(_MANIFEST_FILE))["stages"]
    )
    return {name: spark.read.parquet(output / name).count() for name in completed}


def _ensure_manifest(output: Folder, manifest: dict) -> None:
    """Write the manifest for a new run, or validate it against the existing one when resuming."""
    if output.exists(_MANIFEST_FILE):
        if (existing := json.loads(output.read_text(_MANIFEST_FILE))) != manifest:
            raise ValueError(
                f"{output.path} holds the results of another run: {existing}"
            )
    elif output.children():
        raise ValueError(f"{output.path} is not empty")
    else:
        output.write_bytes(_MANIFEST_FILE, json.dumps(manifest).encode())


def _write_atomically(df: DataFrame, output: Folder, name: str) -> None:
    staging_name = f"_{new_managed_name()}"
    try:
        df.write.parquet(output / staging_name)
        output.move(staging_name, name)
    finally:
        output.discard(staging_name)
