import itertools
import random
import re

import pytest

from tallyworks.llm.periodic_runs import RunRule, find_periodic_runs
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_DOCUMENTS, generate_text
from tests.support.compare import assert_rows
from tests.support.plans import physical_plan


def make_nested_repeats(rng, depth):
    parts = (
        make_nested_repeats(rng, depth - 1) if depth else [rng.choice("abc")]
        for _ in range(rng.randint(1, 3))
    )
    return [word for part in parts for word in part] * rng.randint(1, 5)


@pytest.mark.parametrize("rule", [RunRule(), RunRule(2, 2), RunRule(11, 3)])
def test_runs_match_brute_force_over_all_periods(documents, rule):
    rng, fibonacci = random.Random(0), ["a", "ab"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        *itertools.product("ab", repeat=10),
        *fibonacci,
        *(make_nested_repeats(rng, 2) for _ in range(150)),
    ]
    texts += [rng.choices("aA", k=400) for _ in range(20)]

    result_df = find_periodic_runs(documents(enumerate(map(" ".join, texts))), rule)

    expected = (
        plain.periodic_runs(list(words), rule.min_words, rule.min_repeats)
        for words in texts
    )
    assert_rows(
        result_df, [(i, len(texts[i]), *result) for i, result in enumerate(expected)]
    )


def test_long_runs_and_periods_are_fully_detected_without_shuffle(documents):
    passage = generate_text("verse", 20_000)
    docs = documents(
        [
            (1, "start " + "la\n" * 200_000),
            (2, "\t".join([passage] * 4)),
            (3, " ".join([passage] * 3)),
        ]
    )
    result_df = find_periodic_runs(docs)
    expected = [
        ([(1, 200_000, 1)], "start la"),
        ([(0, 80_000, 20_000)], passage),
        ([], " ".join([passage] * 3)),
    ]
    assert_rows(result_df.select("runs", "collapsed"), expected)
    assert "Exchange" not in physical_plan(result_df)


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    tokenized = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_rows(
        find_periodic_runs(odd_documents),
        [(doc_id, len(words), [], " ".join(words)) for doc_id, words in tokenized],
    )
    assert_rows(
        find_periodic_runs(odd_documents.filter("doc_id = 0")), [(0, 0, [], "")]
    )
    assert find_periodic_runs(no_documents).isEmpty()


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="at least twice"):
        RunRule(min_repeats=1)
