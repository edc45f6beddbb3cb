from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stakeline.llm import arrays, crowds, hyperminhash
from stakeline.llm.components import connected_components
from stakeline.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from stakeline.llm.queries import near_copy_groups
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    corpus,
    lower_words,
    generate_text,
    read_rows,
)


def reference_groups(texts: dict[int, str], threshold_pct: int) -> dict[int, tuple]:
    """Group near-duplicates by the exact Jaccard similarity of all pairs that share a shingle."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        words = lower_words(text)
        shingle_sets[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if 100 * len(shingle_sets[a] & shingle_sets[b]) >= threshold_pct * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return {
        i: (i, len(shingle_sets[i]), min(groups[i]), i == min(groups[i])) for i in texts
    }


def edited(text: str, rng: Random, n_edits: int, novelty: int = 10**9) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(novelty)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def families() -> list[str]:
    """Build many variants of one text, a chain of cumulative edits, a tight outlier cluster and short texts."""
    rng, base_text = Random(0), generate_text(1, 150)
    texts = [edited(base_text, rng, rng.randint(0, 5), novelty=3) for _ in range(150)]
    edit_chain = [base_text]
    for _ in range(60):
        edit_chain.append(edited(edit_chain[-1], rng, rng.randint(1, 3)))
    outlier = edited(base_text, rng, 4)
    texts += [*edit_chain, *(edited(outlier, rng, 1) for _ in range(20))]
    texts += ["a b", "A\n b", "a b c", "É", "é", "", None, "a " * 9, "a " * 5, "a " * 4]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("block_shingles", "few_blocks"),
    [(500_000, 100), (6000, 100), (6000, 0)],
    ids=["one tile", "every block", "rare shingles"],
)
def test_groups_match_brute_force(
    spark, monkeypatch, families, block_shingles, few_blocks
):
    monkeypatch.setattr(crowds, "FEW_BLOCKS", few_blocks)
    groups_df = find_near_duplicates(
        corpus(spark, families), 0.85, block_shingles=block_shingles
    )
    assert collect_by_id(groups_df.drop("identity")) == reference_groups(
        dict(enumerate(families)), 85
    )


def test_applies_exact_threshold_and_handles_edge_case_rows(spark):
    def make_numbered_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(count))

    at_threshold = [
        (20, make_numbered_text("a", 104)),
        (21, make_numbered_text("a", 84)),
    ]
    below_threshold = [
        (22, make_numbered_text("b", 1004)),
        (23, make_numbered_text("b", 803)),
    ]
    rows = [*EDGE_CASE_ROWS, *at_threshold, *below_threshold, (24, LONG_TEXT[5000:])]
    docs_df = corpus(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {row for row in rows if row[0] not in (7, 21, 24)}
    assert sorted(str(row[:2]) for row in deduped_df.collect()) == sorted(
        map(str, expected)
    )


def test_empty_table(spark):
    assert find_near_duplicates(corpus(spark, [])).count() == 0


def test_exported_groups_match_brute_force(spark, exported):
    texts = {
        doc_id: doc["text"] for doc_id, doc in read_rows(exported, "documents").items()
    }
    assert collect_by_id(near_copy_groups(spark, exported)) == reference_groups(
        texts, 85
    )


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 200)),
        (7, 7),
        (300, None),
    ]
    table = pa.table({"a": [a for a, _ in edges], "b": [b for _, b in edges]})
    actual = dict(connected_components(spark.createDataFrame(table)).collect())
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        range(101, 201), 100
    )


def build_sketches(*sets: np.ndarray) -> np.ndarray:
    offsets = arrays.lengths_to_offsets(np.array([len(members) for members in sets]))
    return hyperminhash.sketch(arrays.splitmix64(np.concatenate(sets)), offsets)


@pytest.mark.parametrize("size", [40, 400, 40_000])
def test_jaccard_estimates_are_within_tolerance(size):
    shifts = np.array([0, size // 10, size // 2, size])
    registers = build_sketches(*(np.arange(size) + shift for shift in shifts))
    estimates = hyperminhash.estimate_jaccard(
        registers[0], size, registers, np.full(4, size)
    )
    assert estimates == pytest.approx((size - shifts) / (size + shifts), abs=0.07)


@pytest.mark.parametrize("size", [300, 3000])
def test_expected_collisions_match_observed_for_disjoint_sets(size):
    registers = build_sketches(*np.arange(600 * size).reshape(600, size))
    collisions = [
        ((registers[:i] == row) & (row > 0)).sum(axis=1)
        for i, row in enumerate(registers)
    ]
    expected = hyperminhash.expected_collisions(size, np.array(size))
    assert np.concatenate(collisions).mean() == pytest.approx(expected, rel=0.08)


def test_sketches_merge_by_elementwise_maximum():
    left, right, union = build_sketches(
        np.arange(500), np.arange(300, 900), np.arange(900)
    )
    assert (np.maximum(left, right) == union).all()
