import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyworks.llm import decontamination
from tallyworks.llm.arrays import RaggedArray, mix64
from tallyworks.llm.bm25 import Bm25Index
from tallyworks.llm.decontamination import drop_contaminated, find_leaks
from tallyworks.llm.queries import benchmark_leaks
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    VERY_LONG_TEXT,
    apply_random_edits,
    generate_text,
)
from tests.support.compare import assert_rows
from tests.support.plans import physical_plan


@pytest.mark.parametrize("threshold", [0.2, 0.55, 0.9])
def test_block_max_wand_matches_brute_force_scoring(threshold):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, rng.integers(1, 30)) % 300 for _ in range(400)]
    queries = [set(rng.zipf(1.2, rng.integers(0, 120)) % 300) for _ in range(60)]
    doc_freq = Counter(t for entry in entries for t in set(entry))
    mean_length = np.mean([len(e) for e in entries])
    expected = set()
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        weights = {
            t: math.log(401 / (doc_freq[t] + 0.5)) * n / (n + length_norm)
            for t, n in Counter(entry).items()
        }
        scores = (
            sum(weights.get(t, 0) for t in query) / sum(weights.values())
            for query in queries
        )
        expected |= {
            (query_id, entry_id)
            for query_id, score in enumerate(scores)
            if score >= threshold
        }

    def hash_terms(rows):
        return RaggedArray.of_lengths(
            mix64(np.array([t for row in rows for t in row], np.uint64)),
            [len(row) for row in rows],
        )

    index = Bm25Index(hash_terms(entries))
    query_hashes = hash_terms(queries)
    terms = index.terms.positions(query_hashes.values)
    assert sorted(
        zip(
            *index.search(query_hashes.rows()[terms >= 0], terms[terms >= 0], threshold)
        )
    ) == sorted(expected)


@pytest.mark.parametrize("index_bytes", [2**20, 1_500])
def test_detects_verbatim_edited_and_long_items_at_any_offset(
    documents, frame, index_bytes
):
    items = [
        generate_text("short", 15),
        generate_text("usual", 60),
        generate_text("long", 400),
    ]
    verbatim_leaks = [
        f"{generate_text(offset, offset)} {items[1]} {generate_text(-offset, 70)}"
        for offset in range(0, 140, 7)
    ]
    cases = {
        **dict.fromkeys(verbatim_leaks, [1]),
        f"{items[0].upper().replace(' ', '!! ')}\n{apply_random_edits(items[1], 0, 6)}": [
            0,
            1,
        ],
        apply_random_edits(items[2], 0, 30): [2],
        f"{generate_text('usual', 13)} {generate_text('other', 200)}": [1],
        " ".join(sorted(items[1].split())): [],
        f"{generate_text('usual', 12)} {generate_text('other', 200)}": [],
    }
    benchmark_df = frame("item_id long, text string", enumerate(items))
    leaks_df = find_leaks(
        documents(enumerate(cases)), benchmark_df, index_bytes=index_bytes
    )
    assert_rows(leaks_df.select("doc_id", "leaks.item_id"), enumerate(cases.values()))


def test_detects_every_13_gram_of_long_item(documents, frame):
    words = generate_text("long", 400).split()
    docs_df = documents(
        (
            i,
            f"{generate_text(i, i % 90)} {' '.join(words[i : i + 13])} {generate_text(-i, 9)}",
        )
        for i in range(388)
    )
    leaks_df = find_leaks(
        docs_df, frame("item_id long, text string", [(1, " ".join(words))])
    )
    assert leaks_df.filter("contaminated").count() == 388


@pytest.mark.parametrize("indexes_per_scan", [16, 4])
def test_sharded_index_finds_same_leaks_in_single_or_multiple_scans(
    documents, frame, monkeypatch, indexes_per_scan
):
    monkeypatch.setattr(decontamination, "INDEXES_PER_SCAN", indexes_per_scan)
    items = [generate_text(f"item {i}", 20) for i in range(40)]
    docs_df = documents(
        [*((i, f"{items[i]} {items[39 - i]}") for i in (0, 0, 5, 19)), (None, None)]
    )
    shard_bytes = sum(len(item.encode()) + 8 for item in items) // 10 + 1

    leaks_df = find_leaks(
        docs_df,
        frame("item_id long, text string", enumerate(items)),
        index_bytes=shard_bytes,
    )

    assert ("Join" in physical_plan(leaks_df)) == (indexes_per_scan < 10)
    assert_rows(
        leaks_df.select("doc_id", "leaks.item_id"),
        [*((i, [i, 39 - i]) for i in (0, 0, 5, 19)), (None, [])],
    )


def test_question_and_answer_are_verified_separately(documents, frame):
    question = generate_text("question", 12)
    answer = generate_text("answer", 50)
    benchmark_df = frame(
        "item_id long, text string, solution string", [(9, question, answer)]
    )
    docs_df = documents(
        [
            (1, f"{question} who knows"),
            (2, f"{question}? Answer: {answer}"),
            (3, generate_text("answer", 10)),
        ]
    )
    expected = [(1, True, [(9, 1.0, 0.0)]), (2, True, [(9, 1.0, 1.0)]), (3, False, [])]
    assert_rows(find_leaks(docs_df, benchmark_df, answer="solution"), expected)


def test_handles_edge_case_documents_and_benchmark_items(odd_documents, frame):
    suffix = " ".join(VERY_LONG_TEXT.split()[-20:])
    items = [
        (1, suffix),
        (1, suffix),
        (2, None),
        (3, ""),
        (4, "one"),
        (None, generate_text("no id", 30)),
    ]
    benchmark_df = frame("item_id long, text string", items)
    expected_leaks = {
        VERY_LONG_TEXT: [1],
        f"{VERY_LONG_TEXT} end": [1],
        generate_text("no id", 30): [None],
    }

    leaks_df = find_leaks(odd_documents, benchmark_df).selectExpr(
        "doc_id", "contaminated", "leaks.item_id"
    )
    assert_rows(
        leaks_df,
        [
            (doc_id, text in expected_leaks, expected_leaks.get(text, []))
            for doc_id, text in EDGE_CASE_DOCUMENTS
        ],
    )
    clean_rows = [
        row for row in odd_documents.collect() if row.text not in expected_leaks
    ]
    assert_rows(drop_contaminated(odd_documents, benchmark_df), clean_rows)


def test_handles_empty_benchmark_and_empty_corpus(odd_documents, no_documents, frame):
    benchmark_df = frame("item_id long, text string", [(1, generate_text(1, 20))])
    assert drop_contaminated(odd_documents, benchmark_df.limit(0)).count() == len(
        EDGE_CASE_DOCUMENTS
    )
    assert find_leaks(no_documents, benchmark_df).isEmpty()


def test_sample_corpus_matches_reference(spark, sample, sample_documents):
    items = pq.read_table(f"{sample}/benchmark.parquet").sort_by("item_id").to_pylist()
    expected = [
        (doc_id, ",".join(map(str, plain.find_leaked_items(text, items))))
        for doc_id, text in sample_documents
    ]
    assert sum(bool(leaked_ids) for _, leaked_ids in expected) > 10
    assert_rows(benchmark_leaks(spark, sample).select("doc_id", "items"), expected)
