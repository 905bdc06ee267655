"""Synthetic annotated examples for training the PII model when no labelled data is available.

No real values are used: Spark fills format masks with characters chosen by hash and embeds them in short contexts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.pii_candidates import luhn_sum

# The alphabet for each mask placeholder. A trailing "=" is replaced with the Luhn check digit.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "~": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
# Formats that are PII unless the preceding context indicates otherwise.
_DISTINCTIVE_FORMATS = {
    "email": [
        *("????.??@?????.com", "??@??.io", "?????.##@????#.?????.org"),
        *("????? [at] ???? [dot] org", "???#(at)?????.de", "?????? at ????? dot com"),
    ],
    "ip": [
        *("1##.%#.1##.%", "10.#.#.1##", "%#.1##.1##.1##"),
        *(
            "2001:~~~:~~~~:~~~~:~~:~~~~:~~~:~~~~",
            "fe80::~~~~:~~~:~~~~:~~~~",
            "2a0#:~~~::~~",
        ),
    ],
    "card": [
        *("4##############=", "37############="),
        *("5### #### #### ###=", "6###-####-####-###=", "4###.####.####.###="),
    ],
    "phone": [
        "+1 (%##) ###-####",
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "0% ## ## ## ##",
        "0## #### ####",
    ],
    "national_id": ["###-##-####"],
    "iban": [
        "DE## #### #### #### #### ##",
        "FR#########################",
        "GB## ^^^^ #### #### #### ##",
    ],
    "secret": [
        "AKIA" + "^" * 16,
        "ghp_" + "*" * 36,
        "sk_live_" + "*" * 24,
        "xoxb-##########-" + "*" * 24,
    ],
}
# Formats that are PII only when preceded by a context keyword.
_AMBIGUOUS_FORMATS = {
    "phone": ["%#########", "0##########", "%## ### ####", "%## ## ## ##"],
    "national_id": ["#########", "### ## ####"],
    "secret": [
        "~" * 18,
        "~" * 32,
        "~" * 40,
        "~" * 64,
        "*" * 23 + "#",
        "??????##",
        "****#!***",
    ],
}
# Hard negatives: dates, times, amounts, versions, codes and words that the candidate generators also match.
_NON_PII_FORMATS = [
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "0%/1#/20##",
        "20##-0%-2# 1#:3#:4#",
        "0#:2#:5#",
        "19##-20##",
        "%# ### ###",
    ),
    *(
        "%##.###.###",
        "%####.##",
        "%#####",
        "1############",
        "%###############",
        "9##.%##.#.###",
        "#.#.%###.##",
    ),
    *(
        "978-#-###-#####-#",
        "## ## ## ## ## ## ##",
        "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
        "AB## ^^^^ ^^^^",
    ),
    *(
        "????_??????_???_v#",
        "note: ????????",
        "width=????##",
        "https://?????.org/???",
        "dots at ?????.org",
    ),
    *("?????-1#-???????-??????????", "1#.0.1####.#"),
]
_CUES = {
    "email": ["E-mail: ", "write to "],
    "ip": ["client IP ", "host="],
    "card": ["Card number: ", "paid with Visa "],
    "phone": ["Tel. ", "Phone: ", "call me on ", "Teléfono "],
    "national_id": ["SSN: ", "social security number "],
    "iban": ["IBAN: ", "transfer it to "],
    "secret": ["password=", 'token = "', "api_key: ", "Authorization: Bearer "],
}
_NEUTRAL_PREFIXES = [
    "",
    "????? ??? ",
    "??? ??, ????. ",
    "??????: ",
    "???? %#, ",
    "??? %-%# ",
]
_NON_PII_CUES = [
    "Order no. ",
    "invoice ",
    "serial: ",
    "commit ",
    "checksum=",
    "version ",
]
_SUFFIXES = ["", ".", " ???? ??", ", ???", '" ???', " 1###############"]


def generate_synthetic_examples(
    spark: SparkSession, examples_per_case: int = 8
) -> DataFrame:
    """Generate ``examples_per_case`` rows of ``text`` and its PII ``spans`` for each pair of format and context."""
    case_exprs = [
        f"struct('{prefix}', '{mask}', '{kind}')"
        for prefix, mask, kind in _iter_cases()
    ]
    suffixes_sql = ", ".join(f"'{suffix}'" for suffix in _SUFFIXES)
    templates_df = spark.range(len(case_exprs) * examples_per_case).selectExpr(
        "id",
        f"array({', '.join(case_exprs)})[int(id % {len(case_exprs)})] AS form",
        f"array({suffixes_sql})[int(pmod(xxhash64(id), {len(_SUFFIXES)}))] AS ending",
    )
    mask_columns = {"before": "form.col1", "value": "form.col2", "after": "ending"}
    filled_df = templates_df.selectExpr(
        "form.col3 AS kind",
        *(f"{_fill_mask_sql(mask)} AS {name}" for name, mask in mask_columns.items()),
    )
    digits_df = filled_df.selectExpr(
        "*", "regexp_replace(value, '[^0-9]', '') || '0' AS digits"
    )
    check_digit_sql = f"string(pmod(-{luhn_sum('digits')}, 10))"
    span_sql = "named_struct('kind', kind, 'start', length(before), 'end', length(before || value))"
    return digits_df.selectExpr(
        f"before || regexp_replace(value, '=$', {check_digit_sql}) || after AS text",
        f"if(kind = '', array(), array({span_sql})) AS spans",
    )


def _iter_cases() -> Iterator[tuple[str, str, str]]:
    """Yield ``(prefix, mask, kind)`` tuples, with an empty ``kind`` for negative examples."""
    for kind, cues in _CUES.items():
        for mask in _DISTINCTIVE_FORMATS[kind]:
            yield from ((prefix, mask, kind) for prefix in cues + _NEUTRAL_PREFIXES)
            if kind in ("phone", "national_id"):
                yield from ((prefix, mask, "") for prefix in _NON_PII_CUES[:3])
        for mask in _AMBIGUOUS_FORMATS.get(kind, []):
            yield from ((prefix, mask, kind) for prefix in cues)
            yield from (
                (prefix, mask, "") for prefix in _NEUTRAL_PREFIXES + _NON_PII_CUES
            )
    for mask in _NON_PII_FORMATS:
        yield from (
            (prefix, mask, "")
            for prefix in [*_NEUTRAL_PREFIXES, "version ", "client IP ", "call me on "]
        )


def _fill_mask_sql(mask: str) -> str:
    cases_sql = " ".join(
        f"WHEN '{placeholder}' THEN substr('{alphabet}', 1 + int(pmod(xxhash64(id, place, {mask}), {len(alphabet)})), 1)"
        for placeholder, alphabet in _ALPHABETS.items()
    )
    return f"array_join(transform(split({mask}, ''), (mark, place) -> CASE mark {cases_sql} ELSE mark END), '')"
