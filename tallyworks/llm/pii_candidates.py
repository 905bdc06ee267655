"""High-recall PII candidate generation and feature extraction, implemented in Spark SQL."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")


class CandidateGenerator(NamedTuple):
    """A rule that extracts the leftmost non-overlapping matches of ``pattern`` as PII candidates.

    ``gate`` is a cheap SQL prefilter that a text must pass before the pattern is applied.
    ``certain`` is a SQL predicate on the candidate ``c`` that marks it as PII regardless of the model's prediction.
    """

    kind: str
    gate: str
    pattern: str
    certain: str = "false"


_IS_VALID_IPV4 = (
    r"c.value || '.' RLIKE r'^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){4}'"
)

# Possessive quantifiers and lookbehinds keep matching time linear and stack depth constant on very long runs.
GENERATORS = (
    CandidateGenerator(
        "email",
        "contains(text, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip", "has_digit", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _IS_VALID_IPV4
    ),
    CandidateGenerator("card", "has_digit", r"[0-9](?:[ -]?[0-9])++", "c.luhn"),
    CandidateGenerator(
        "phone",
        "has_digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "length(c.digits) BETWEEN 9 AND 15",
    ),
    CandidateGenerator(
        "email",
        "contains(text, 'at]') OR contains(text, 'at)') OR contains(text, 'dot')",
        r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?|@| at )[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]++)++",
    ),
    CandidateGenerator(
        "ip",
        "contains(text, ':')",
        r"(?<![\w:])\p{XDigit}{0,4}(?::\p{XDigit}{0,4}){2,7}(?![\w:])",
    ),
    CandidateGenerator(
        "card",
        "has_digit",
        r"(?<!\w)(?:\d{13,19}|\d{4}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{4})?)(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        "has_digit",
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        "has_digit",
        r"(?<![\w+])(?:\(\d{2,5}\)|\d{2,5})(?:[ ./-]?\d{2,4}){2,4}(?!\w)",
    ),
    CandidateGenerator(
        "national_id", "has_digit", r"(?<![\w-])\d{3}([ -]?)\d{2}\1\d{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        "has_digit",
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret",
        "has_digit OR contains(text, 'AKIA')",
        r"(?<![\w-])(?=[\w-]*?(?:\d|AKIA))[\w-]{16,}+",
    ),
    CandidateGenerator(
        "secret",
        "contains(text, '=') OR contains(text, ':')",
        r'(?<=[=:] ?"?)[\w!#$%&*+/@^~-]{6,}+',
    ),
)

# Context keywords that precede each kind of PII, and keywords that precede non-PII numbers or codes.
_CUES = {
    "email": "mail|contact|write|reach",
    "ip": r"\bip|host|server|client|address",
    "card": "card|visa|amex|credit|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobil|\bcell|fax|contact",
    "national_id": r"\bssn|social security|tax id|passport|national id",
    "iban": "iban|account|konto|compte|cuenta|transfer",
    "secret": r"passw|pwd|token|secret|key\b|bearer|auth\b",
}
_NON_PII_CUES = r"order|invoice|version|isbn|\bsku|serial|tracking|\bref|commit|sha\d|md5|checksum|build|total"
_KIND_CUE_CASES = " ".join(
    rf"WHEN '{kind}' THEN c.before RLIKE r'(?i)({cue})\D*$'"
    for kind, cue in _CUES.items()
)


def _count_chars_sql(char_class: str) -> str:
    return f"length(regexp_replace(c.value, r'[^{char_class}]+', ''))"


FEATURES = {
    **{f"from_generator_{i}": f"c.generator = {i}" for i in range(len(GENERATORS))},
    "length": "length(c.value)",
    "digits": "length(c.digits)",
    "capitals": _count_chars_sql("A-Z"),
    "small_letters": _count_chars_sql("a-z"),
    "spaces": _count_chars_sql(" "),
    "dots": _count_chars_sql("."),
    "dashes": _count_chars_sql("-"),
    "colons": _count_chars_sql(":"),
    "brackets": _count_chars_sql(r"(\["),
    "passes_luhn": "c.luhn",
    "is_four_bytes": _IS_VALID_IPV4,
    "joins_words": "c.value RLIKE '[a-z]{4}[-_][a-z]{4}'",
    "has_at_sign": "contains(c.value, '@')",
    "starts_like_a_phone": "c.value RLIKE r'^[+(0]'",
    "starts_like_a_card": "c.value RLIKE r'^[3-6]'",
    "starts_like_a_key": "c.value RLIKE r'^(AKIA|gh[pos]_|sk[_-]|xox[bp]-|AIza)'",
    "starts_like_a_date": r"c.value RLIKE r'^((19|20)\d\d[./-]\d\d[./-]\d\d|\d\d[./-]\d\d[./-](19|20)\d\d)'",
    "is_hexadecimal": r"c.value RLIKE r'^[\p{XDigit}-]++$'",
    "spells_out_dot": r"c.value RLIKE r'\Wdot\W'",
    "has_double_colon": "contains(c.value, '::')",
    "own_cue_before": f"CASE c.kind {_KIND_CUE_CASES} END",
    "impersonal_cue_before": rf"c.before RLIKE r'(?i)({_NON_PII_CUES}).{{0,10}}$'",
    "assigned": r"""c.before RLIKE r'[=:] ?"?$'""",
    "continues_a_number": r"c.before RLIKE r'\d[.,:/-]$' OR c.after RLIKE r'^[.,:/-]\d'",
    "beside_a_number": r"c.before RLIKE r'\d $' OR c.after RLIKE r'^ \d'",
}


def with_candidates(df: DataFrame) -> DataFrame:
    """Add a ``candidates`` column with the matches of all generators, including overlaps. ``text`` must not be null.

    Each candidate has a ``kind``, a ``start`` and exclusive ``end`` in code points, ``certain`` and ``features``.
    """
    columns = df.columns
    indexed_generators = list(enumerate(GENERATORS))
    match_exprs = [
        f"if({g.gate}, regexp_extract_all(text, r'{g.pattern}', 0), array()) AS found_{i}"
        for i, g in indexed_generators
    ]
    # Spark does not return match offsets, so derive them from the lengths of the matches and the gaps between them.
    match_structs_sql = ", ".join(
        f"if(size(found_{i}) = 0, NULL, named_struct('generator', {i}, 'kind', '{g.kind}', "
        f"'matches', found_{i}, 'gaps', split(text, r'{g.pattern}')))"
        for i, g in indexed_generators
    )
    offset_deltas_sql = (
        "transform(p.matches, (value, i) -> length(p.gaps[i]) + length(value))"
    )
    with_offsets_sql = f"""flatten(transform(array_compact(array({match_structs_sql})), p ->
        transform({prefix_scan_sql(offset_deltas_sql, "{} + {}")}, (stop, i) -> named_struct(
            'generator', p.generator, 'kind', p.kind, 'value', p.matches[i], 'end', stop,
            'digits', regexp_replace(p.matches[i], '[^0-9]+', ''),
            'before', right(p.gaps[i], 32), 'after', left(p.gaps[i + 1], 2)))))"""
    with_luhn_sql = f"""transform({with_offsets_sql}, c -> struct(
        c.generator, c.kind, c.value, c.end, c.digits, c.before, c.after, {is_card_number("c.digits")} AS luhn))"""
    certain_cases_sql = " ".join(
        f"WHEN {i} THEN {g.certain}" for i, g in indexed_generators
    )
    features_sql = ", ".join(f"int({feature})" for feature in FEATURES.values())
    candidates_sql = f"""transform({with_luhn_sql}, c -> named_struct(
        'kind', c.kind, 'start', c.end - length(c.value), 'end', c.end,
        'certain', CASE c.generator {certain_cases_sql} END, 'features', array({features_sql})))"""
    flagged_df = df.selectExpr(*columns, "text RLIKE '[0-9]' AS has_digit")
    return flagged_df.selectExpr(*columns, *match_exprs).selectExpr(
        *columns, f"{candidates_sql} AS candidates"
    )


def prefix_scan_sql(array_sql: str, combine_template: str) -> str:
    """Build SQL for the running sum or maximum of an array of non-negative integers.

    ``combine_template`` has two placeholders. Doubling the stride at each step takes O(n log n) time, whereas
    appending to an array would take O(n^2).
    """
    previous_sql = "coalesce(get(so_far, place - shiftleft(1, step)), 0)"
    return f"""transform(array({array_sql}), numbers -> aggregate(sequence(0, int(log2(size(numbers) + 1))), numbers,
        (so_far, step) -> transform(so_far, (own, place) -> {combine_template.format("own", previous_sql)})))[0]"""


def luhn_sum(digits_sql: str) -> str:
    """Build SQL for the Luhn sum, where every second digit from the right counts as the digit sum of its double."""
    digit_sql = f"substr({digits_sql}, -place, 1)"
    return f"""aggregate(sequence(1, length({digits_sql})), 0, (total, place) ->
        total + int(if(place % 2 = 1, {digit_sql}, translate({digit_sql}, '0123456789', '0246813579'))))"""


def is_card_number(digits_sql: str) -> str:
    return f"if(length({digits_sql}) BETWEEN 12 AND 19, {luhn_sum(digits_sql)} % 10 = 0, false)"
