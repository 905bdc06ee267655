import datetime
import json
from collections import Counter, defaultdict
from pathlib import Path
from statistics import multimode

from tallyworks.operators.entities import Gazetteer, extract_entity_spans, find_entities
from tallyworks.plans.legal import annotation
from tallyworks.session import session_settings
from tallyworks.sources.store import latest_release
from tests.support import plain_text
from tests.support.compare import assert_rows
from tests.support.plans import shuffled_bytes
from tests.support.tables import read_rows, write_source

NOON = datetime.datetime(2025, 10, 1, 12)


def expected_dataset(source):
    return [
        (page["page_id"], page["url"], *tagged)
        for page, *tagged in plain_text.tagged_documents(source)
    ]


def expected_spans(source):
    phrases = plain_text.read_phrase_labels(source)
    return [
        (page["page_id"], start, end, label, text[start:end])
        for page, text in plain_text.documents(source)
        for start, end, label in plain_text.spans(text, phrases)
    ]


def test_page_text(spark, source):
    pages = plain_text.read_fetched_pages(source)
    expected = [
        (page["page_id"], page["url"], *plain_text.extract_title_and_body(page["html"]))
        for page in pages
    ]
    assert_rows(annotation.legal_page_text(spark, source), expected)


def test_clean_documents(spark, source):
    expected = [
        (page["page_id"], page["url"], text, len(text))
        for page, text in plain_text.documents(source)
    ]
    assert_rows(annotation.legal_clean_documents(spark, source), expected)


def test_tokens(spark, source):
    expected = [
        (page["page_id"], position, *token)
        for page, text in plain_text.documents(source)
        for position, token in enumerate(plain_text.tokens(text))
    ]
    assert_rows(annotation.legal_tokens(spark, source), expected)


def test_entity_spans(spark, source):
    assert_rows(annotation.legal_entity_spans(spark, source), expected_spans(source))


def test_entity_index(spark, source):
    gazetteer = {
        (label, " ".join(words))
        for words, labels in plain_text.read_phrase_labels(source).items()
        for label in labels
    }
    page_ids = defaultdict(set)
    mentions = defaultdict(list)
    for page_id, _, _, label, text in expected_spans(source):
        entity = label, " ".join(
            token.lower() for token, _, _ in plain_text.tokens(text)
        )
        page_ids[entity].add(page_id)
        mentions[entity].append(text)
    expected = [
        (
            *entity,
            entity in gazetteer,
            len(mentions[entity]),
            len(page_ids[entity]),
            min(multimode(mentions[entity]), default=None),
        )
        for entity in gazetteer | set(mentions)
    ]
    assert_rows(annotation.legal_entity_index(spark, source), expected)


def test_bio_dataset(spark, source):
    assert_rows(annotation.legal_bio_dataset(spark, source), expected_dataset(source))


def test_rerun_as_json_lines_replaces_dataset(spark, awkward_source, tmp_path):
    annotation.legal_bio_dataset(spark, awkward_source, tmp_path)
    annotation.legal_bio_dataset(spark, awkward_source, tmp_path, file_format="json")

    expected = expected_dataset(awkward_source)
    assert_rows(latest_release(spark, tmp_path).read("bio_dataset"), expected)
    lines = [
        line
        for file in Path(tmp_path, "bio_dataset").glob("*/*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert sorted(tuple(json.loads(line).values()) for line in lines) == sorted(
        expected
    )


def test_long_page_with_overlapping_matches_is_fully_annotated(spark, tmp_path):
    html = (
        "<i></i><!-- -->" * 20_000
        + "<title>T</title>"
        + "an &amp; an an an " * 10_000
        + "an " * 40_001
        + "Điều 7"
    )
    tables = {
        "legal_pages": [(1, "u", NOON, 200, html)],
        "legal_gazetteer": [(1, "an an", "ORG")],
    }
    source = write_source(tmp_path, tables)

    assert_rows(
        annotation.legal_page_text(spark, source),
        [(1, "u", *plain_text.extract_title_and_body(html))],
    )
    assert_rows(annotation.legal_entity_spans(spark, source), expected_spans(source))
    assert_rows(annotation.legal_bio_dataset(spark, source), expected_dataset(source))


def test_patterns_match_without_gazetteer(spark, tmp_path):
    source = write_source(
        tmp_path, {"legal_pages": [(1, "u", NOON, 200, "Theo Điều 7 Điều 8.")]}
    )
    tags = ["O", "B-ARTICLE", "I-ARTICLE", "B-ARTICLE", "I-ARTICLE", "O"]
    assert_rows(
        annotation.legal_bio_dataset(spark, source).select("tags", "n_entities"),
        [(tags, 2)],
    )


def test_offsets_reset_across_null_empty_and_duplicate_documents(
    spark, frame, at_any_size
):
    # Synthetic texts. The first contains a code point above U+FFFF, which counts as one character.
    texts = [
        (1, "\U00020000 Điều 7, Huế"),
        (2, None),
        (3, ""),
        (4, "không"),
        (None, "ở Huế"),
        *[(5, "Điều 8")] * 2,
    ]
    gazetteer = Gazetteer.of(
        frame("phrase string, label string", [("huế", "LOC")]), "phrase", "label"
    )
    expected = [
        (1, 2, 8, "ARTICLE", "Điều 7"),
        (1, 10, 13, "LOC", "Huế"),
        (5, 0, 6, "ARTICLE", "Điều 8"),
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        annotated_df = find_entities(
            frame("id int, clean_text string", texts),
            "id",
            annotation.LEGAL_PATTERNS,
            gazetteer,
        )
        assert_rows(
            extract_entity_spans(annotated_df, "id"),
            [*expected, (None, 2, 5, "LOC", "Huế")],
        )


def test_thousand_token_phrase_matches_with_low_shuffle_overhead(
    spark, tmp_path, as_if_large
):
    phrase = " ".join(f"luật số {i} và" for i in range(250))
    shuffle_sizes = []
    pages = [
        (
            1,
            "u",
            NOON,
            200,
            f"Theo {phrase.upper()} bộ, {phrase.replace('số 7 ', 'số ')} và",
        )
    ]
    for terms in ([(1, "luật số", "LAW")], [(1, "luật số", "LAW"), (2, phrase, "ORG")]):
        source = write_source(
            tmp_path / str(len(terms)), {"legal_pages": pages, "legal_gazetteer": terms}
        )
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            spans_df = annotation.legal_entity_spans(spark, source)
            shuffle_sizes.append(shuffled_bytes(spans_df))
    assert_rows(
        spans_df.filter("entity_label = 'ORG'").select("start_offset", "entity_text"),
        [(5, phrase.upper())],
    )
    assert shuffle_sizes[1] < 1.25 * shuffle_sizes[0]


def test_crawl_history(spark, source):
    fetched_ids = {page["page_id"] for page in plain_text.read_fetched_pages(source)}
    latest_by_url = {}
    expected = []
    for page in sorted(
        read_rows(source, "legal_pages"),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    ):
        (previous_id, old_text, version), outcome, changes = (
            latest_by_url.get(page["url"], (None, "", 0)),
            "failed",
            (None, None),
        )
        if page["page_id"] in fetched_ids:
            new_text = plain_text.cleaned(
                plain_text.extract_title_and_body(page["html"])[1]
            )
            outcome = (
                "new"
                if previous_id is None
                else "unchanged" if new_text == old_text else "amended"
            )
            before, after = (
                Counter(token for token, _, _ in plain_text.tokens(text))
                for text in (old_text, new_text)
            )
            version = version + (outcome != "unchanged")
            changes = ((after - before).total(), (before - after).total())
            latest_by_url[page["url"]] = page["page_id"], new_text, version
        expected.append(
            (page["page_id"], page["url"], previous_id, outcome, version, *changes)
        )
    assert_rows(annotation.legal_crawl_history(spark, source), expected)
