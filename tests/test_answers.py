"""Tests for prompts, model calls and the answer cache. All questions and replies are synthetic."""

import json
import uuid
from collections import defaultdict
from dataclasses import replace
from decimal import Decimal
from pathlib import Path
from random import Random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from stakeline.functions.text import first_sentences
from stakeline.operators import answer_cache, cells, indexing
from stakeline.operators.answers import RESPONSES
from stakeline.operators.embedders import hashing_embedder
from stakeline.operators.prompts import PromptTemplate, client_model
from stakeline.plans import answering, vector_index
from stakeline.queries import answers as queries
from stakeline.queries.dataset import location, table, create_working_copy
from stakeline.queries.reports import recent_facts
from stakeline.queries.retrieval import search_documents_by_text, vector_topk_batch
from stakeline.schemas import ANSWER_CACHE, REQUESTS
from stakeline.session import checkpointed
from stakeline.sources.streams import read_stream
from stakeline.sources.tables import Table, IdempotencyKey, read_table
from stakeline.streaming.answering import start_answering
from tests.builders import (
    NOW,
    add_stream_file,
    make_df,
    collect_records,
    values,
    write_unrelated_texts,
)
from tests.comparing import assert_same_rows, shuffled_bytes
from tests.stops import stopping


@pytest.fixture
def calls(tmp_path) -> Path:
    """Create the directory where the fake model writes one file per call."""
    (tmp_path / "calls").mkdir()
    return tmp_path / "calls"


@pytest.fixture
def assistant(awkward, calls):
    def complete(prompt: str, **sampling_params) -> str:
        (calls / uuid.uuid4().hex).write_text(json.dumps(sampling_params))
        return f"Reply {uuid.uuid4()}."

    table_paths = location(awkward, "docs_index"), location(awkward, "live_bets")
    return answering.Assistant(
        *table_paths, model=client_model(lambda: complete), now=NOW
    )


@pytest.fixture
def cache(spark, awkward):
    return create_working_copy(spark, awkward, "qa_cache")


@pytest.fixture(scope="module")
def requests(spark, awkward):
    return table(spark, awkward, "ask_requests")


@pytest.fixture(scope="module")
def missed(spark, awkward) -> list[str]:
    return values(queries.cache_misses(spark, awkward), "q_hash")


@pytest.mark.parametrize(
    ("reply", "kept"),
    [
        (" One. Two! Three?", "One. Two!"),
        ("Odds of 2.5... really?!\nYes.", "Odds of 2.5... really?!"),
        ("No end ", "No end"),
        ("No end\N{NO-BREAK SPACE}", "No end\N{NO-BREAK SPACE}"),
        (". . .", ". ."),
        ("", ""),
    ],
)
def test_sentence_limit(spark, reply, kept):
    assert spark.range(1).select(first_sentences(F.lit(reply), 2)).first()[0] == kept


def test_template_loads_from_file_and_does_not_expand_values(spark, tmp_path):
    assert PromptTemplate.load(tmp_path / "missing.json") == PromptTemplate()
    template_config = {
        "system": "Be {brief}.",
        "user": "{{question}} {{ facts }}",
        "postprocess": {"max_sentences": 2},
    }
    (tmp_path / "prompts.json").write_text(json.dumps({"default": template_config}))
    template = PromptTemplate.load(f"file:{tmp_path}/prompts.json")
    prompt = template.fill(question=F.lit("{{ facts }}"), facts=F.lit("[]"))
    assert spark.range(1).select(prompt).first()[0] == "Be {brief}.\n\n{{ facts }} []"
    assert template.max_sentences == 2
    with pytest.raises(ValueError, match="facts"):
        template.fill(question=F.lit(""))


def test_template_loads_from_yaml(spark, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "prompts.yaml").write_text("default:\n  system: Be brief.\n")
    assert PromptTemplate.load(tmp_path / "prompts.yaml") == PromptTemplate(
        system="Be brief."
    )


@pytest.mark.parametrize("dataset", ["exported", "awkward"])
def test_prompts_contain_question_passages_and_facts_in_order(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    chunks = {
        row["chunk_id"]: row
        for row in collect_records(table(spark, data_dir, "docs_index"))
    }
    nearest = collect_records(vector_topk_batch(spark, data_dir), "place")
    facts = collect_records(
        recent_facts(spark, data_dir).orderBy("place").drop("place")
    )
    prompts = collect_records(queries.build_prompts(spark, data_dir), "q_hash")
    misses = collect_records(queries.cache_misses(spark, data_dir), "q_hash")
    for row, miss in zip(prompts, misses, strict=True):
        assert (row["request_id"], row["question"]) == (
            miss["first_request_id"],
            miss["question"],
        )
        chunk_ids = [
            match["chunk_id"]
            for match in nearest
            if match["request_id"] == row["request_id"]
        ]
        assert row["chunk_ids"] == chunk_ids
        assert row["fact_games"] == [fact["game_id"] for fact in facts]
        cited_texts = (
            chunks[n][field] or ""
            for n in chunk_ids
            for field in ("source_uri", "content")
        )
        position = 0
        for text in (row["question"], *cited_texts, *row["fact_games"]):
            position = row["prompt"].index(text, position) + len(text)
        prompt_facts = json.loads(
            row["prompt"].rpartition("\n")[2], parse_float=Decimal
        )
        for prompt_fact, fact in zip(prompt_facts, facts, strict=True):
            assert (prompt_fact["bets"], prompt_fact["stake"]) == (
                fact["bets"],
                fact["stake"],
            )


def test_failure_before_response_commit_does_not_repeat_model_calls(
    requests, assistant, cache, calls, missed, tmp_path
):
    with stopping(commit=2):
        answering.answer_batch(requests, assistant, cache.path, tmp_path / "responses")
    renumbered = requests.withColumn("request_id", F.col("request_id") + 1000)
    responses = answering.answer_batch(
        renumbered, assistant, cache.path, tmp_path / "responses"
    )
    assert values(responses, "request_id") == values(renumbered, "request_id")
    assert values(responses.where("NOT cached"), "q_hash") == missed
    assert len(list(calls.iterdir())) == len(missed)


@pytest.mark.parametrize(("commit", "after"), [(2, True), (3, False)])
def test_rerun_returns_same_answers_without_new_model_calls(
    spark, requests, assistant, cache, calls, missed, tmp_path, commit, after
):
    with stopping(commit, after):
        answering.answer_batch(requests, assistant, cache.path, tmp_path / "responses")
    first_run_df = read_table(spark, tmp_path / "responses", RESPONSES)
    rerun_df = answering.answer_batch(
        requests, assistant, cache.path, tmp_path / "responses"
    )

    sampling_params = [json.loads(call.read_text()) for call in calls.iterdir()]
    assert sampling_params == [{"temperature": 0.2, "max_output_tokens": 512}] * len(
        missed
    )
    assert values(cache.read().where(F.col("created_ts") == NOW), "q_hash") == missed
    assert rerun_df.where("NOT cached").isEmpty()
    response_cols = "request_id", "error", "answer", "context", "facts"
    assert_same_rows(
        rerun_df.select(*response_cols), first_run_df.select(*response_cols)
    )
    rejected_df = rerun_df.where("answer IS NULL AND q_hash IS NULL")
    assert set(values(rejected_df, "error")) == {"Missing question"}


@pytest.mark.parametrize("commit", [2, 3])
def test_stream_calls_model_once_per_question_and_builds_index_once(
    spark, requests, assistant, cache, calls, missed, tmp_path, commit
):
    rows = requests.toArrow()
    for start in range(0, len(rows), 40):
        add_stream_file(tmp_path / "inbox", rows[start : start + 40])

    def run_stream():
        stream = read_stream(spark, tmp_path / "inbox", REQUESTS, batch_bytes=1)
        paths = cache.path, tmp_path / "out", tmp_path / "state"
        start_answering(stream, assistant, *paths).awaitTermination()

    with mock.patch.object(
        vector_index, "build_cells", wraps=vector_index.build_cells
    ) as build_spy:
        with stopping(commit):
            run_stream()
        run_stream()
    assert build_spy.call_count == 1
    responses = read_table(spark, tmp_path / "out", RESPONSES)
    assert values(responses, "request_id") == values(requests, "request_id")
    assert values(responses.where("NOT cached"), "q_hash") == missed
    assert values(cache.read().where(F.col("created_ts") == NOW), "q_hash") == missed
    assert len(list(calls.iterdir())) == len(missed)
    cached_answers = answer_cache.lookup(requests, cache.read()).select(
        "request_id", "answer"
    )
    assert_same_rows(
        responses.where("error IS NULL").select("request_id", "answer"), cached_answers
    )


def test_repeated_text_question_calls_model_once(spark, assistant, cache, calls):
    text_assistant = replace(assistant, embedder=hashing_embedder(), k=2)
    rejected, first, second = (
        answering.ask(spark, text, text_assistant, cache.path).first()
        for text in ("", "Void?", "Void?")
    )
    assert rejected == ("Missing question", None, None, None, None)
    assert (first.cached, second.cached, len(first.context)) == (False, True, 2)
    assert first[2:] == second[2:]
    assert len(list(calls.iterdir())) == 1


def test_streaming_answers_match_batch(spark, exported):
    batch = queries.answer_questions(spark, exported).selectExpr(
        "request_id",
        "outcome = 'rejected' AS rejected",
        "q_hash",
        "nullif(outcome, 'rejected') = 'cached' AS cached",
        "answer",
    )
    assert_same_rows(queries.stream_answer_questions(spark, exported), batch)


@pytest.mark.parametrize("dataset", ["exported", "awkward"])
def test_answers_from_raw_documents_cite_text_search_results(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    requests_df = table(spark, data_dir, "ask_requests")
    responses = collect_records(
        queries.answer_from_documents(spark, data_dir).join(requests_df, "request_id")
    )
    sources_by_request = defaultdict(list)
    for match in collect_records(search_documents_by_text(spark, data_dir), "place"):
        sources_by_request[match["request_id"]].append(match["source_uri"])

    assert len(responses) == requests_df.count()
    questions = {row["question"][:2000] for row in responses if row["question"]}
    assert sum(row["outcome"] == "generated" for row in responses) == len(questions)
    for row in responses:
        if row["question"] in questions:
            assert row["sources"] == sources_by_request[row["request_id"]]
            assert row["answer"].endswith(f"[5] {row['sources'][-1]}")


def test_generation_resumes_without_repeating_calls(
    requests, assistant, cache, calls, missed, tmp_path
):
    prompts = answering.write_prompts(
        requests, assistant, cache.path, tmp_path / "prompts"
    ).read()

    def generate():
        return answering.generate_replies(
            prompts, tmp_path / "replies", assistant.model, 3
        )

    with stopping(after=True):
        generate()
    assert 0 < len(list(calls.iterdir())) < len(missed)
    generate()
    assert values(generate().read(), "q_hash") == missed
    assert len(list(calls.iterdir())) == len(missed)


def test_stores_recorded_replies_when_no_model_is_set(spark, awkward, requests):
    first_requests = queries.cache_misses(spark, awkward).selectExpr(
        "first_request_id AS request_id"
    )
    recorded = first_requests.join(requests, "request_id").selectExpr(
        "request_id", "model_reply AS reply"
    )
    stored = queries.generate_answers(spark, awkward)
    assert_same_rows(stored.select("request_id", "reply"), recorded)


def test_compaction_preserves_lookup_results(spark, requests, cache):
    before = checkpointed(cache.read())
    with stopping():
        answering.compact_cache(spark, cache.path)
    assert_same_rows(cache.read(), before)
    answering.compact_cache(spark, cache.path)
    assert values(cache.read(), "q_hash") == sorted(set(values(before, "q_hash")))
    assert_same_rows(
        *(answer_cache.lookup(requests, df) for df in (cache.read(), before))
    )


def test_eviction_removes_all_versions_and_is_idempotent(spark, awkward, cache):
    cache.append(
        make_df(ANSWER_CACHE, [{"q_hash": "apart", "question": "?"}]),
        IdempotencyKey("apart"),
    )
    unrelated_files = set(cache.read_appended_by("apart").inputFiles())
    documents = table(spark, awkward, "help_docs")
    before = checkpointed(cache.read())
    evicted = values(answering.evict_stale(documents, cache.path), "q_hash")
    assert evicted
    assert unrelated_files < set(cache.read().inputFiles())
    assert_same_rows(cache.read(), before.where(~F.col("q_hash").isin(evicted)))
    assert answering.evict_stale(documents, cache.path).isEmpty()


def test_answering_does_not_shuffle_questions_to_every_cell(
    spark, tmp_path, monkeypatch
):
    # Reduce the cell size so that a small corpus produces as many cells as a large table.
    monkeypatch.setattr(cells, "SEARCH_CELL_ROWS", 1)
    data_dir = write_unrelated_texts(tmp_path, documents=300, questions=1500)
    with shuffled_bytes(spark) as shuffle_sizes:
        responses = collect_records(queries.answer_from_documents(spark, data_dir))
    assert [len(row["sources"]) for row in responses] == [5] * 1500
    assert 0 < sum(shuffle_sizes) < 4 * 1800 * 8 * indexing.TEXT_SEARCH_DIMENSIONS


def test_prompts_are_shuffled_once_and_committed_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    texts = [Random(n).randbytes(4000).hex() for n in range(120)]
    rows = ({"q_hash": f"q{n}", "prompt": text} for n, text in enumerate(texts))
    original_append, batch_sizes = Table.append, []

    def append_and_count(replies: Table, batch_df) -> None:
        original_append(replies, batch_df)
        batch_sizes.append(replies.read().count() - sum(batch_sizes))

    monkeypatch.setattr(Table, "append", append_and_count)
    with shuffled_bytes(spark) as shuffle_sizes:
        replies = answering.generate_replies(
            make_df(answering.PROMPTS, rows), tmp_path, F.upper, 40
        )
    assert values(replies.read(), "reply") == sorted(text.upper() for text in texts)
    assert 0 < sum(shuffle_sizes) < 1.5 * sum(map(len, texts))
    assert max(batch_sizes) <= 40
