"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re

import pytest
import regex

from tallyworks.llm.calibration import sigmoid
from tallyworks.llm.pii import find_pii, fit_pii_model
from tallyworks.llm.pii_candidates import GENERATORS, PII_KINDS, with_candidates
from tallyworks.llm.pii_examples import generate_synthetic_examples
from tallyworks.llm.queries import personal_data_report
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_DOCUMENTS
from tests.support.compare import assert_rows
from tests.support.plans import physical_plan

REDACTIONS = {
    "📎 Mail ann.lee@example.org, or ann [at] example [dot] org.": "📎 Mail <EMAIL>, or <EMAIL>.",
    "Ring (415) 555-0132 today": "Ring <PHONE> today",
    "Phone: 4155550132": "Phone: <PHONE>",
    "+1 (415) 555-0132 4111111111111111 paid": "<PHONE> <CARD> paid",
    "from 10.0.0.255 and 2001:db8:85a3::8a2e:7334": "from <IP> and <IP>",
    "SSN 900-12-3456, IBAN DE00 1234 5678 9012 3456 78": "SSN <NATIONAL_ID>, IBAN <IBAN>",
    "set password=0123abcd4567ef89ab now": "set password=<SECRET> now",
    "\ufeffa@b.c\ufeff a@b.c\ufeff": "\ufeff<EMAIL>\ufeff <EMAIL>\ufeff",
}
NON_PII_TEXTS = [
    "Order no. 4155550132 ships on 2025-03-14 at 09:30:15.",
    "Fixed in commit 0123456789abcdef0123456789abcdef01234567.",
    "Licensed under the Apache License, Version 2.0.",
    "Counted 4111111111111112 grains and 12 345 678 stars in 1998-2004.",
    "Not an address: 999.12.1.300",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def certain(row):
    return [(span.kind, span.start, span.end) for span in row.spans if span.certain]


def test_redacts_based_on_format_and_context(documents, model):
    expected = REDACTIONS | {text: text for text in NON_PII_TEXTS}
    result_df = find_pii(documents(enumerate(expected)), model)
    assert [row.redacted for row in result_df.collect()] == list(expected.values())


def test_unambiguous_spans_match_reference_regexes_on_random_text(documents, model):
    fragments = [*"@.+-_ ()0𠀧", "a", "b.c", "a@b.c", "255", "256", "1.2.3", "007."]
    fragments += ["+4915112345678", "4111 1111 1111 1111"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(600)]
    rows = find_pii(documents(enumerate(texts)), model).collect()
    assert [certain(row) for row in rows] == [
        plain.find_unambiguous_pii_spans(text) for text in texts
    ]
    assert {kind for row in rows for kind, _, _ in certain(row)} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_redacts_every_email_in_very_long_text(documents, model):
    row = find_pii(documents([(1, "é a@b.c " * 20_000)]), model).first()
    assert row.redacted == "é <EMAIL> " * 20_000


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents, model):
    assert_rows(
        find_pii(odd_documents, model),
        [(doc_id, [], text or "") for doc_id, text in EDGE_CASE_DOCUMENTS],
    )
    assert find_pii(no_documents, model).isEmpty()


def test_untrained_model_detects_only_unambiguous_spans(spark, documents):
    untrained_model = fit_pii_model(generate_synthetic_examples(spark).limit(0))
    assert (
        find_pii(documents([(1, "a@b.c (415) 555-0132")]), untrained_model)
        .first()
        .redacted
        == "<EMAIL> (415) 555-0132"
    )


def test_report_matches_reference_without_python_udfs_or_shuffle(
    spark, sample, sample_documents
):
    report = personal_data_report(spark, sample)
    assert_rows(
        report.drop("spans"),
        [plain.build_pii_report(*document) for document in sample_documents],
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(report))


def test_candidates_and_selected_spans_match_reference(
    spark, documents, model, sample, sample_documents
):
    def non_pii_prob(candidate):
        return 1 - sigmoid(
            model.slope * plain.tree_log_odds(model.trees, candidate.features)
            + model.intercept
        )

    expected, n_model_spans = [], 0
    for doc_id, text, candidates in with_candidates(
        documents(sample_documents).fillna("")
    ).collect():
        # Obfuscated email patterns run only on texts containing "at]", "at)" or "dot".
        generators = [
            g
            for g in GENERATORS
            if "dot" not in g.pattern or re.search(r"at[\])]|dot", text)
        ]
        matches = [
            (g.kind, *m.span())
            for g in generators
            for m in regex.finditer(g.pattern, text, regex.ASCII)
        ]
        assert [candidate[:3] for candidate in candidates] == matches
        selected = []
        for c in sorted(
            candidates,
            key=lambda c: (c.start, -c.end, not c.certain, non_pii_prob(c), c.kind),
        ):
            if c.certain or (
                1 - non_pii_prob(c) > model.thresholds[c.kind]
                and all(c.end > other.end for other in selected)
            ):
                selected.append(c)
        n_model_spans += sum(not c.certain for c in selected)
        selected.sort(key=lambda c: (c.start, PII_KINDS.index(c.kind), c.end))
        expected.append(
            (doc_id, ",".join(f"{c.kind}:{c.start}:{c.end}" for c in selected))
        )

    assert n_model_spans
    assert_rows(personal_data_report(spark, sample).select("doc_id", "spans"), expected)
