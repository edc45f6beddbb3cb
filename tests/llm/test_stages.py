import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stakeline.llm.__main__ import main
from stakeline.llm.stages import count_rows_by_stage, run_stages
from tests.llm.corpora import make_documents_table, write_tables


@pytest.fixture
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=make_documents_table(["a", "b", "c", "a"]),
    )


def make_drop_stage(doc_id: int, calls: list):
    def stage(spark, docs, data_dir):
        calls.append(doc_id)
        return docs.where(F.col("doc_id") != doc_id)

    return f"without_{doc_id}", stage


def test_resume_reruns_only_failed_stage(spark, data_dir, tmp_path):
    def failing_stage(spark, docs, data_dir):
        return docs.where(F.assert_true(F.col("doc_id") < 3, "stopped").isNull())

    calls, output = [], str(tmp_path)
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            spark,
            [make_drop_stage(0, calls), ("without_1", failing_stage)],
            data_dir,
            output,
        )
    assert count_rows_by_stage(spark, output) == {"without_0": 3}

    result = run_stages(
        spark, [make_drop_stage(0, calls), make_drop_stage(1, calls)], data_dir, output
    )
    assert calls == [0, 1]
    assert sorted(result.collect()) == [(2, "c"), (3, "a")]
    assert count_rows_by_stage(spark, output) == {"without_0": 3, "without_1": 2}


def test_rejects_output_from_different_run(spark, data_dir, tmp_path):
    run_stages(spark, [make_drop_stage(0, [])], data_dir, str(tmp_path))
    with pytest.raises(ValueError, match="another run"):
        run_stages(
            spark,
            [make_drop_stage(1, []), make_drop_stage(0, [])],
            data_dir,
            str(tmp_path),
        )
    pq.write_table(
        make_documents_table(["changed since"]), f"{data_dir}/documents.parquet"
    )
    with pytest.raises(ValueError, match="another run"):
        run_stages(spark, [make_drop_stage(0, [])], data_dir, str(tmp_path))


def test_rejects_non_empty_output_dir_without_modifying_it(spark, data_dir, tmp_path):
    (tmp_path / "without_0").mkdir()
    with pytest.raises(ValueError, match="not empty"):
        run_stages(spark, [make_drop_stage(0, [])], data_dir, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["without_0"]


def test_rejects_duplicate_stage_names(spark, data_dir, tmp_path):
    with pytest.raises(ValueError, match="name of its own"):
        run_stages(
            spark,
            [make_drop_stage(0, []), make_drop_stage(0, [])],
            data_dir,
            str(tmp_path),
        )


def test_cli_writes_full_result(spark, data_dir, tmp_path):
    main(
        [
            "quality_verdicts",
            "--data-dir",
            data_dir,
            "--output",
            str(tmp_path / "verdicts"),
        ]
    )
    assert pq.read_table(tmp_path / "verdicts")["n_words"].to_pylist() == [1] * 4
