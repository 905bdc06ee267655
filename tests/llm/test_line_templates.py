import math
import random
from collections import Counter, defaultdict

from tallyworks.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    recurring_templates,
)
from tallyworks.llm.queries import texts_without_boilerplate
from tests.llm.texts import EDGE_CASE_DOCUMENTS, generate_text
from tests.support.compare import assert_rows


def expected_cleaned_documents(docs, depth=3, similarity=0.5, min_documents=5):
    def tokenize(line):
        words = line.split()
        masked = ["<*>" if set(word) & set("0123456789") else word for word in words]
        return tuple(
            masked if masked.count("<*>") <= (1 - similarity) * len(words) else words
        )

    supports = defaultdict(Counter)
    for text in {text for _, text in docs}:
        for line in set(map(tokenize, text.split("\n"))):
            for pos, token in enumerate(line):
                supports[len(line), line[:depth], pos][token] += 1

    def infer_template(line):
        fields = [
            (supports[len(line), line[:depth], pos], token)
            for pos, token in enumerate(line)
        ]
        ranked = sorted(
            (counts[token] for counts, token in fields[depth:] or fields), reverse=True
        )
        if (
            not line
            or (line_support := ranked[math.ceil(len(ranked) * similarity) - 1])
            < min_documents
        ):
            return None
        template_tokens = []
        for counts, token in fields:
            candidates = token, max(counts, key=lambda other: (counts[other], other))
            template_tokens.append(
                next(
                    (
                        t
                        for t in candidates
                        if counts[t] >= min_documents and 2 * counts[t] > line_support
                    ),
                    "<*>",
                )
            )
        return tuple(template_tokens)

    parsed = [
        (doc_id, [(line, infer_template(tokenize(line))) for line in text.split("\n")])
        for doc_id, text in docs
    ]
    distinct_docs = {tuple(lines) for _, lines in parsed}
    doc_freq = Counter(
        template
        for lines in distinct_docs
        for template in {template for _, template in lines} - {None}
    )
    for doc_id, lines in parsed:
        content_lines = [
            line for line, template in lines if doc_freq[template] < min_documents
        ]
        yield doc_id, "\n".join(content_lines), len(lines), len(lines) - len(
            content_lines
        )


def make_page(page_number):
    author, topic = generate_text(f"by {page_number}", 2).split()
    body_lines = [
        generate_text(page_number, 20),
        "",
        "  said  twice here\r",
        "  said  twice here\r",
    ][: 2 if page_number > 3 else 4]
    footer = f"Posted in the x{topic} forum by x{author} with no replies"
    return body_lines, "\n".join(
        [f"Page {page_number} of  12", *body_lines, footer, "Share"]
    )


def test_removes_templates_with_variable_fields_and_preserves_other_lines(documents):
    docs_df = documents((doc_id, make_page(doc_id)[1]) for doc_id in range(12))
    expected = [(doc_id, "\n".join(make_page(doc_id)[0]), 3) for doc_id in range(12)]
    templates = [
        "Page <*> of <*>",
        "Posted in the <*> forum by <*> with no replies",
        "Share",
    ]
    assert_rows(drop_template_lines(docs_df).drop("n_lines"), expected)
    assert_rows(
        recurring_templates(docs_df), [(template, 12) for template in templates]
    )


def test_preserves_body_of_duplicate_documents_and_removes_shared_footer(documents):
    docs_df = documents((doc_id, make_page(min(doc_id, 6))[1]) for doc_id in range(12))
    expected = [
        (doc_id, "\n".join(make_page(min(doc_id, 6))[0])) for doc_id in range(12)
    ]
    assert_rows(drop_template_lines(docs_df).select("doc_id", "text"), expected)


def test_leaves_with_many_lines_match_reference(documents, as_if_large):
    rng = random.Random(0)

    def generate_line():
        tokens = ["a", "b", "c", "d", "7", generate_text(rng.random(), 1)]
        return " ".join(rng.choices(tokens, [9, 3, 1, 1, 1, 2], k=rng.randint(0, 7)))

    docs = [
        (doc_id, "\n".join(generate_line() for _ in range(6))) for doc_id in range(150)
    ]
    assert_rows(
        drop_template_lines(documents(docs), TemplateTree(leading_tokens=2)),
        expected_cleaned_documents(docs, depth=2),
    )


def test_duplicate_rows_count_once_and_edge_case_texts_are_unchanged(
    odd_documents, no_documents
):
    cleaned_df = drop_template_lines(odd_documents, TemplateTree(min_documents=3))
    assert_rows(
        cleaned_df.drop("n_lines"),
        [(doc_id, text or "", 0) for doc_id, text in EDGE_CASE_DOCUMENTS],
    )
    assert drop_template_lines(no_documents).isEmpty()


def test_sample_corpus_matches_reference(spark, sample, sample_documents):
    assert_rows(
        texts_without_boilerplate(spark, sample),
        expected_cleaned_documents(sample_documents),
    )
