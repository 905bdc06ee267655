"""Naive reference implementations of the corpus operators."""

import hashlib
import itertools
import math
import re
import string
import struct
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def in_fold(doc_id, num_folds, fold):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def shingles(text, n):
    tokens = words(text)
    return {tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n, 0) + 1)} - {()}


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    reachable = {node: {node} for node in nodes}
    for a, b in edges:
        if reachable[a] is not reachable[b]:
            reachable[a] |= reachable[b]
            reachable.update(dict.fromkeys(reachable[b], reachable[a]))
    return reachable


def near_duplicates(docs, n):
    sets = [shingles(text, n) for _, text in docs]

    def is_similar(a, b):
        overlap = (
            len(a & b) if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) else 0
        )
        return overlap and 100 * overlap >= 80 * (len(a) + len(b) - overlap)

    rows = range(len(docs))
    clusters = components(
        rows,
        (
            (i, j)
            for i, j in itertools.combinations(rows, 2)
            if is_similar(sets[i], sets[j])
        ),
    )
    min_ids = [
        min((docs[j][0] for j in clusters[i] if docs[j][0] is not None), default=None)
        for i in rows
    ]
    return [
        (docs[i][0], len(sets[i]), min_ids[i], docs[i][0] == min_ids[i]) for i in rows
    ]


def find_unambiguous_pii_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value):
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, regex, is_valid in rules
        for m in re.finditer(regex, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def build_pii_report(doc_id, text):
    spans = find_unambiguous_pii_spans(text)
    counts = Counter(kind for kind, _, _ in spans)
    digest = hashlib.sha256(
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
    ).hexdigest()
    return (
        doc_id,
        counts["email"],
        counts["ip"],
        counts["card"],
        counts["phone"],
        digest,
    )


def token_manifest(docs, tokenizer, end_id=2):
    """Return ``(doc_id, token offset, token count, CRC32)`` for each document. ``docs`` must already be sorted."""
    rows, offset = [], 0
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        rows.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    return rows


def unigram_scores(texts, train_texts):
    counts = Counter(token for text in train_texts for token in [*words(text), None])
    total = counts.total()
    rows = []
    for text in texts:
        token_counts = [counts[token] for token in [*words(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        rows.append(
            (len(token_counts), sum(count > 0 for count in token_counts), total, score)
        )
    return rows


def bigram_score(texts, train_texts, end_id, discount=0.75):
    """Return the log10 probability of token ID lists under absolute discounting, interpolated with add-one unigrams."""
    bigrams = Counter(
        pair for text in train_texts for pair in zip([end_id, *text], text)
    )
    counts = Counter(itertools.chain(*train_texts))
    n_successors = Counter(prev for prev, _ in bigrams)
    total, score = counts.total() + end_id + 1, 0
    for prev, token in (pair for text in texts for pair in zip([end_id, *text], text)):
        prob = (counts[token] + 1) / total
        if counts[prev]:
            prob = (
                max(bigrams[prev, token] - discount, 0)
                + discount * n_successors[prev] * prob
            ) / counts[prev]
        score += math.log10(prob)
    return score


def attention_score(model, ids):
    """Return the log10 probability of a text, looping over each token, attention head and tree branch."""

    def softmax(logits):
        return np.exp(logits - np.logaddexp.reduce(logits))

    weights = model.network.weights
    arch = model.network.architecture
    score = 0
    inputs = weights["embedding"][model.symbol[[-1, *ids]]]
    for pos, token in enumerate(ids):
        reversed_window = inputs[
            max(pos // arch.stride - 1, 0) * arch.stride : pos + 1
        ][::-1]
        heads = zip(
            np.split(inputs[pos] @ weights["query"], arch.heads),
            weights["position_bias"],
        )
        context = [
            softmax(reversed_window @ query + bias[: len(reversed_window)])
            @ reversed_window
            for query, bias in heads
        ]
        hidden = np.maximum(
            inputs[pos] @ weights["own"] + np.concatenate(context) @ weights["context"],
            0,
        )
        for node, branch in zip(
            *divmod(model.network.tree.paths[token], arch.branches)
        ):
            score += math.log10(
                softmax(np.append(hidden[:-1], 1) @ weights["output"][node])[branch]
            )
    return score


def tree_log_odds(model, features):
    total = model.prior
    for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
        node = 0
        while node < len(feature):
            node = 2 * node + (2 if features[feature[node]] > threshold[node] else 1)
        total += leaf[node - len(feature)]
    return total


def document_statistics(text):
    """Compute word and character-class statistics. Sizes are in UTF-8 bytes, with a space appended to the text."""
    char_classes = {
        "lower_case": string.ascii_lowercase,
        "upper_case": string.ascii_uppercase,
        "digit": string.digits,
        "non_ascii": "".join(map(chr, range(128, 256))),
        "space": " \t\r",
        "line_break": "\n",
        "full_stop": ".",
        "pause": ",;:",
        "exclamation": "!?",
    }
    class_by_byte = {
        ord(character): name
        for name, members in char_classes.items()
        for character in members
    }
    utf8 = (text or "").encode() + b" "
    tokens = utf8.split()
    class_counts = Counter(class_by_byte.get(byte, "symbol") for byte in utf8)
    counts = Counter(tokens)

    def duplicate_ngram_fraction(n):
        ngrams = [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]
        return (len(ngrams) - len(set(ngrams))) / max(len(ngrams), 1)

    totals = {
        "mean_word_bytes": sum(map(len, tokens)),
        "short_words": sum(len(token) in (2, 3) for token in tokens),
        "one_byte_words": sum(len(token) == 1 for token in tokens),
        "long_words": sum(len(token) > 15 for token in tokens),
        "words_ending_in_symbol": sum(
            token[-1] not in class_by_byte for token in tokens
        ),
        "distinct_words": len(counts),
        "words_used_once": sum(count == 1 for count in counts.values()),
        "commonest_word": max(counts.values(), default=0),
    }
    return {
        "words": len(tokens),
        **{name: total / max(len(tokens), 1) for name, total in totals.items()},
        "repeated_bigrams": duplicate_ngram_fraction(2),
        "repeated_five_grams": duplicate_ngram_fraction(5),
        **{
            f"{name}_bytes": class_counts[name] / len(utf8)
            for name in ("symbol", *char_classes)
        },
    }


def find_leaked_items(text, items):
    """Yield IDs of items with at least half their words in 4-grams shared with ``text``, or 13 such words in a row."""

    def extract_ngrams(text):
        tokens = re.findall(r"[^\W_]+", text.lower())
        return list(zip(tokens, tokens[1:], tokens[2:], tokens[3:]))

    doc_ngrams = set(extract_ngrams(text))
    for item in items:
        ngrams = extract_ngrams(item["text"])
        covered = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram in doc_ngrams
            for k in range(4)
        }
        if 2 * len(covered) >= len(ngrams) + 3 or any(
            doc_ngrams >= set(ngrams[i : i + 10]) for i in range(len(ngrams) - 9)
        ):
            yield item["item_id"]


def filter_report(docs, labels):
    """Audit every filter permutation on ``(doc_id, text, source)`` docs with ``(doc_id, quality, toxic)`` labels."""
    quality_ids, toxic_ids = (
        {label[0] for label in labels if label[i] == 1} - {None} for i in (1, 2)
    )
    ids_by_text, docs_by_source, rows = {}, {}, []
    for doc_id, text, _ in docs:
        ids_by_text.setdefault(text or "", set()).add(doc_id)
    for doc_id, text, source in docs:
        text = text or ""
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
        failure_flags = [
            len(tokens) < 50,
            100 * len(set(tokens)) < 65 * len(tokens),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(set("#$%&*|") & set(text)),
            doc_id is not None
            and any(other_id < doc_id for other_id in ids_by_text[text] - {None}),
        ]
        docs_by_source.setdefault(source or "", []).append(
            (doc_id, set(itertools.compress("ABCDE", failure_flags)))
        )
    for source_name, source_docs in docs_by_source.items():
        steps, shapley = [], Counter()
        for order in itertools.permutations("ABCDE"):
            remaining, already_removed = source_docs, []
            for step, filter_id in enumerate(order, 1):
                removed = [doc for doc in remaining if filter_id in doc[1]]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                overlaps = sum(
                    filter_id in failed for _, failed in already_removed
                ), sum(failed == {filter_id} for _, failed in source_docs)
                removed_by_label = (
                    sum(doc_id in labeled_ids for doc_id, _ in removed)
                    for labeled_ids in (quality_ids, toxic_ids)
                )
                steps.append(
                    (
                        filter_id,
                        (
                            source_name,
                            "".join(order),
                            step,
                            len(remaining),
                            len(removed),
                            *overlaps,
                            *removed_by_label,
                        ),
                    )
                )
                already_removed += removed
                shapley[filter_id] += len(removed)
        rows += [(*row, shapley[filter_id]) for filter_id, row in steps]
    return rows


def periodic_runs(tokens, min_words=6, min_repeats=4):
    """Return the periodic runs as ``(start, length, period)`` and the collapsed text, brute-forcing every period."""
    token_ids = np.unique(np.array(tokens, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(tokens) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                token_ids[period:] == token_ids[:-period], prepend=False, append=False
            )
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end + period - start >= max(min_words, min_repeats * period):
                periods.setdefault((start, end + period - start), period)
    runs = sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return runs, " ".join(token for i, token in enumerate(tokens) if i not in dropped)


def f1(actual, predicted):
    return 2 * len(actual & predicted) / (len(actual) + len(predicted))


def held_out_f1(scores, source, label_col):
    labels = {
        row["doc_id"]: row[label_col]
        for row in pq.read_table(f"{source}/labels.parquet").to_pylist()
    }
    eval_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    return f1(
        {row.doc_id for row in eval_rows if labels[row.doc_id]},
        {row.doc_id for row in eval_rows if row.predicted},
    )


def query_documents(source, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{source}/documents.parquet").create_view("documents")
        return conn.sql(sql).fetchall()
