import random

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import near_duplicates
from tallyworks.llm.arrays import RaggedArray, mix64
from tallyworks.llm.components import connected_components
from tallyworks.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tallyworks.llm.queries import near_duplicate_groups
from tallyworks.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tallyworks.llm.setsketch import JointLikelihood, band_keys, sketch
from tallyworks.llm.similarity import Similarity
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_DOCUMENTS, apply_random_edits, generate_text
from tests.support.compare import assert_rows


def sketch_ranges(starts, length):
    elements = mix64(
        (np.asarray(starts)[:, None] + np.arange(1, length + 1))
        .astype(np.uint64)
        .ravel()
    )
    return sketch(RaggedArray.of_lengths(elements, np.full(len(starts), length)), 160)


def test_union_sketch_equals_register_wise_maximum():
    assert np.array_equal(
        sketch_ranges([0, 300], 500).max(axis=0), sketch_ranges([0], 800)[0]
    )


def test_joint_estimate_is_centred_on_true_jaccard_for_unequal_set_sizes():
    starts = np.arange(400) * 10_000
    sketches = sketch_ranges(starts, 300), sketch_ranges(starts + 50, 450)
    likelihood = JointLikelihood(*sketches, np.full(400, 300), np.full(400, 450))
    fractions_above = [
        likelihood.peaks_above(jaccard).mean() for jaccard in (0.35, 0.5, 0.65)
    ]
    assert fractions_above == pytest.approx([1, 0.5, 0], abs=0.1)


def test_pairs_at_threshold_share_lsh_bucket_and_pass_sketch_filter():
    starts = np.arange(5_000) * 1_000
    sizes = np.full(5_000, 90)
    left = sketch_ranges(starts, 90)
    right = sketch_ranges(starts + 10, 90)
    assert (band_keys(left, 5) == band_keys(right, 5)).any(axis=1).all()
    assert Similarity().plausible(left, right, sizes, sizes).all()
    assert (
        not Similarity()
        .plausible(left, sketch_ranges(starts + 45, 90), sizes, sizes)
        .any()
    )


@pytest.mark.parametrize("n_words", [3, 40, 150, 400, 20_000])
def test_parity_filter_keeps_all_matches_and_rejects_short_text_near_misses(n_words):
    texts = [
        apply_random_edits(
            generate_text("family", n_words), seed, seed * n_words // 1_000
        )
        for seed in range(40)
    ]
    similarity, (i, j) = Similarity(), np.triu_indices(len(texts))
    shingles = similarity.shingles(pa.array(texts))
    shingle_sets = [set(shingles[row].tolist()) for row in range(len(texts))]
    sizes = shingles.lengths
    intersection_sizes = np.array(
        [len(shingle_sets[a] & shingle_sets[b]) for a, b in zip(i, j)]
    )
    jaccard_pct = 100 * intersection_sizes / (sizes[i] + sizes[j] - intersection_sizes)

    bitmaps = RaggedArray.from_bytes(
        similarity.parities(pa.array(texts)), np.uint64
    ).values.reshape(len(texts), -1)
    is_candidate = similarity.possible(bitmaps[i], bitmaps[j], sizes[i], sizes[j])

    assert is_candidate[jaccard_pct >= 80].all()
    assert n_words > 400 or not is_candidate[jaccard_pct < 77].any()


def test_connected_components_of_chain_star_and_pair(frame):
    edges = (
        [(i, i + 1) for i in range(40)]
        + [(100, 100 + i) for i in range(30)]
        + [(201, 200), (200, 201), (7, 7)]
    )
    labels = dict(connected_components(frame("a long, b long", edges)).collect())
    expected = plain.components({node for edge in edges for node in edge}, edges)
    assert {
        node: {other for other in labels if labels[other] == labels[node]}
        for node in labels
    } == expected


def test_loose_clusters_and_chains_in_small_blocks_match_brute_force(
    documents, as_if_large
):
    texts = [
        apply_random_edits(generate_text("family", 120), seed, 1 + seed % 5)
        for seed in range(120)
    ] + [generate_text("copied", 40)] * 80
    passage = generate_text("passage", 60)
    texts += [f"{passage} {generate_text(seed, seed % 25)}" for seed in range(60)]
    texts.append(generate_text("chain", 100))
    for seed in range(25):
        texts.append(apply_random_edits(texts[-1], seed, 2))
    random.Random(0).shuffle(texts)
    docs = list(enumerate(texts))
    assert_rows(
        find_near_duplicates(documents(docs), block_size=8),
        plain.near_duplicates(docs, 5),
    )


def test_pages_sharing_a_template_are_kept_without_cross_block_comparison(
    documents, monkeypatch
):
    template = generate_text("template", 170)
    comparison_counts = []
    original_fn = near_duplicates._meetings

    def count_comparisons(members, *args):
        comparison_counts.append(members.filter("stray_parts > 1").count())
        return original_fn(members, *args)

    monkeypatch.setattr(near_duplicates, "_meetings", count_comparisons)
    pages = documents(
        (doc_id, f"{template} {generate_text(doc_id, 30)}") for doc_id in range(600)
    )
    assert find_near_duplicates(pages, block_size=32).filter("kept").count() == 600
    assert comparison_counts == [0]


def test_near_miss_cluster_shuffles_few_texts_between_blocks(documents, monkeypatch):
    captured_dfs = []
    original_fn = near_duplicates._meetings
    monkeypatch.setattr(
        near_duplicates,
        "_meetings",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[0],
    )
    docs = [
        (seed, apply_random_edits(generate_text("family", 150), seed, 3))
        for seed in range(200)
    ]

    assert_rows(
        find_near_duplicates(documents(docs), block_size=32),
        plain.near_duplicates(docs, 5),
    )
    assert captured_dfs[0].count() < 2 * len(docs)


def test_edge_case_rows_and_threshold_boundary_match_reference(
    odd_documents, documents
):
    boundary_docs = [
        (20, generate_text(1, 103)),
        (21, generate_text(1, 83)),
        (22, generate_text(2, 103)),
        (23, generate_text(2, 82)),
    ]
    docs = odd_documents.unionByName(documents(boundary_docs), allowMissingColumns=True)
    expected = plain.near_duplicates(EDGE_CASE_DOCUMENTS + boundary_docs, 4)
    assert [component for _, _, component, _ in expected[-4:]] == [20, 20, 22, 23]
    assert_rows(find_near_duplicates(docs, Similarity(shingle_words=4)), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_documents):
    rows = odd_documents.collect()
    dropped_indices = [
        EDGE_CASE_DOCUMENTS.index(row)
        for row in (
            (3, "one"),
            (6, generate_text("twice", 30)),
            (None, generate_text("twice", 30)),
        )
    ]
    expected = [
        row
        for i, row in enumerate(rows)
        if i not in dropped_indices and row.doc_id != 2**62
    ]
    assert_rows(drop_near_duplicates(odd_documents), expected)


def test_empty_input_returns_no_rows(no_documents):
    assert find_near_duplicates(no_documents).isEmpty()


def test_sample_corpus_matches_sql_reference(spark, sample):
    assert_rows(
        near_duplicate_groups(spark, sample),
        plain.query_documents(sample, NEAR_DUPLICATE_GROUPS),
    )
