"""Naive reference implementations of the legal text jobs, scanning each page character by character."""

import re
import unicodedata
from itertools import groupby

from tests.support.tables import read_rows

WHITE_SPACE = "\t\n\v\f\r \x85\xa0     \u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)
NAMED_HTML_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "nbsp": "\xa0"}
PATTERNS = {
    "DATE": "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
    "DOCNO": "[0-9]+/[0-9]{4}/[A-ZĐ]+-[A-ZĐ]+",
    "ARTICLE": "Điều [0-9]+",
}
_TAG_NAME = re.compile(r"<(/?[^ \t\n\v\f\r/>]*)")


def spaced(text):
    return " ".join(
        "".join(chars)
        for is_space, chars in groupby(text, WHITE_SPACE.__contains__)
        if not is_space
    )


def decode_html_entities(text):
    def decode_entity(match):
        name, decimal, hexadecimal = match.groups()
        if name:
            return NAMED_HTML_ENTITIES[name]
        code_point = int(decimal) if decimal else int(hexadecimal, 16)
        return (
            match[0]
            if code_point > 0x10FFFF or 0xD800 <= code_point <= 0xDFFF
            else chr(code_point)
        )

    return re.sub(
        f"&(?:({'|'.join(NAMED_HTML_ENTITIES)})|#([0-9]+)|#[xX]([0-9a-fA-F]+));",
        decode_entity,
        text,
    )


def extract_title_and_body(html):
    visible, titles, pos = [], [], 0
    while pos < len(html):
        tag = _tag_name(html, pos)
        if html.startswith("<!--", pos):
            visible.append(" ")
            pos = _index_after(html, "-->", pos + 4)
        elif tag in ("script", "style", "nav", "title"):
            close_pos = next(
                (i for i in range(pos, len(html)) if _tag_name(html, i) == f"/{tag}"),
                len(html),
            )
            titles += [html[_index_after(html, ">", pos) : close_pos]] * (
                tag == "title"
            )
            visible.append(" ")
            pos = _index_after(html, ">", close_pos)
        else:
            visible.append(html[pos])
            pos += 1
    visible, text, pos = "".join(visible), [], 0
    while pos < len(visible):
        if re.match("<[A-Za-z/!]", visible[pos : pos + 2]):
            tag = _tag_name(visible, pos).removeprefix("/")
            text.append("" if tag in ("a", "b", "i", "em", "strong", "span") else " ")
            pos = _index_after(visible, ">", pos)
        else:
            text.append(visible[pos])
            pos += 1
    return spaced(decode_html_entities(titles[0])) if titles else None, spaced(
        decode_html_entities("".join(text))
    )


def cleaned(text):
    return spaced(
        unicodedata.normalize(
            "NFC",
            "".join(c for c in text if unicodedata.category(c) not in ("Cc", "Cf")),
        )
    )


def tokens(text):
    """Tokenize the text into ``(token, start, end)`` tuples."""
    token_spans, pos = [], 0
    for is_word, chars in groupby(text, lambda c: unicodedata.category(c)[0] in "LMN"):
        for token in ["".join(chars)] if is_word else chars:
            token_spans += [(token, pos, pos + len(token))] * (token not in WHITE_SPACE)
            pos += len(token)
    return token_spans


def read_phrase_labels(source):
    labels = {}
    for term in read_rows(source, "legal_gazetteer"):
        words = tuple(
            token.lower()
            for token, _, _ in tokens(
                unicodedata.normalize("NFC", term["phrase"] or "")
            )
        )
        if words and term["entity_label"] is not None:
            labels.setdefault(words, []).append(term["entity_label"])
    return labels


def spans(text, phrase_labels):
    """Return non-overlapping ``(start, end, label)`` entity spans by checking every n-gram short enough to match."""
    token_spans = tokens(text)
    words = tuple(token.lower() for token, _, _ in token_spans)
    max_tokens = max([8, *map(len, phrase_labels)])
    entity_regex = re.compile("|".join(f"(?P<{k}>{v})" for k, v in PATTERNS.items()))
    candidates = []
    for first, (_, start, _) in enumerate(token_spans):
        for last, (_, _, end) in enumerate(
            token_spans[first : first + max_tokens], first
        ):
            match = entity_regex.fullmatch(text, start, end)
            labels = phrase_labels.get(words[first : last + 1], []) + (
                [match.lastgroup] if match else []
            )
            candidates += [(start, end, label) for label in labels]
    selected_spans = []
    for candidate in sorted(candidates, key=lambda c: (c[0], -c[1], c[2])):
        if not selected_spans or candidate[0] >= selected_spans[-1][1]:
            selected_spans.append(candidate)
    return selected_spans


def read_fetched_pages(source):
    pages = read_rows(source, "legal_pages")
    return [
        page
        for page in pages
        if page["http_status"] == 200 and page["html"] is not None
    ]


def documents(source):
    """Return ``(page, cleaned text)`` for the latest page of each URL, skipping those with empty text."""
    sorted_pages = sorted(
        read_fetched_pages(source),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    )
    latest_by_url = {page["url"]: page for page in sorted_pages}
    return [
        (page, text)
        for page in latest_by_url.values()
        if (text := cleaned(extract_title_and_body(page["html"])[1]))
    ]


def tagged_documents(source):
    """Yield ``(page, tokens, BIO tags, entity count)`` for each document."""
    phrase_labels = read_phrase_labels(source)
    for page, text in documents(source):
        entities, token_spans = spans(text, phrase_labels), tokens(text)
        tags = {
            pos: f"I-{label}"
            for start, end, label in entities
            for pos in range(start, end)
        }
        tags |= {start: f"B-{label}" for start, _, label in entities}
        yield page, [token for token, _, _ in token_spans], [
            tags.get(start, "O") for _, start, _ in token_spans
        ], len(entities)


def _tag_name(text, pos):
    return _TAG_NAME.match(text, pos)[1].lower() if text[pos] == "<" else None


def _index_after(text, delimiter, start):
    pos = text.find(delimiter, start)
    return len(text) if pos < 0 else pos + len(delimiter)
