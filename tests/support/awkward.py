"""Small synthetic tables covering edge cases: nulls, duplicates, ties, skewed keys and malformed text."""

import datetime
import random
import unicodedata
from decimal import Decimal

from tallyworks.plans.students.inputs import ROLES

# Start of the one-hour daylight saving gap in the test session's time zone.
DST_TRANSITION = datetime.datetime(2025, 3, 9, 2)

# Synthetic, deliberately malformed markup and text fragments, concatenated at random to build pages.
MARKUP = [
    *(
        "<p>",
        "</P>",
        "<br/>",
        "<b>",
        "</B >",
        "<span lang='vi'>",
        "<a/>",
        "<abbr>",
        "<b-x>",
        "<!DOCTYPE x>",
        "<!>",
    ),
    *(
        "<p title='<b>'>",
        "<i x='<p>'>",
        "< ",
        "<3",
        "<<b>p>",
        ">",
        "<navigation>",
        "</script>",
        "-->",
    ),
    *(
        "<!-- <title>no</title> -->",
        "<!---->",
        "<SCRIPT>a<b; '<!--'</script >",
        "<nav><title>x</nav>",
    ),
    *("<style>p>b{}</STYLE>", "<title> T&amp;\n<b>1</b> </title>", "<title></title>"),
    *(
        "&amp;",
        "&amp;lt;",
        "&lt;b&gt;",
        "&quot;",
        "&nbsp;",
        "&AMP;",
        "&sect;",
        "&",
        "&#;",
        "&am<b>p;",
        "&#38;gt;",
    ),
    *(
        "&#7873;",
        "&#x1EC1;",
        "&#X1f4ce;",
        "&#00000000065;",
        "&#xD800;",
        "&#1114112;",
        "&#xFEFF;",
        "&#99999999999;",
    ),
    *(
        "\n",
        "\t",
        "\r\n",
        "\x85",
        "\x1c",
        "\x07",
        "\u2003",
        "\u200b",
        "\xad",
        "\u0301",
        "_",
    ),
    *("m²", "📎", "𠀧", "$1", "\\"),
]
TRUNCATED_ENDINGS = [
    "",
    "",
    "",
    "<p cla",
    "<!-- cut",
    "<script>x=",
    "<title>cut",
    "<b",
    "<nav",
]
WORDS = [
    *("an", "AN", "Bộ", "bộ", "Luật", "luật", "đất", "Hà", "Nội", "ΟΔΟΣ", "İl"),
    *("Điều", "điều", "12", "7a", "-", "/", ","),
    *(
        "Điều 5",
        "Điều 5/6/2020",
        "1/2/2020",
        "123/2/2020",
        "1/2/20201",
        "1 / 2/2020",
        "15/2020/NĐ-CP",
    ),
    *(
        "1/2/2020/QĐ-AB",
        "15/2020/NĐ-CPx",
        "Hà-Nội",
        "Hà - Nội",
        "Bộ Luật đất",
        "an an an",
    ),
    unicodedata.normalize("NFD", "Điều 9 Hà Nội"),
]
PHRASES = [
    *(
        ("an an", "ORG"),
        ("Bộ Luật", "ORG"),
        ("bộ  luật", "LAW"),
        ("Luật đất", "LAW"),
        ("Bộ Luật đất an", "LAW"),
    ),
    *(
        (unicodedata.normalize("NFD", "HÀ NỘI"), "LOC"),
        ("Hà\u00a0-Nội", "LOC"),
        ("οδος", "LOC"),
        ("İL", "LOC"),
    ),
    *(
        ("Điều 5", "AAA"),
        ("điều 12", "ORG"),
        ("an an", "ORG"),
        ("đất", None),
        (" ", "ORG"),
        (None, "ORG"),
    ),
]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    students = _generate_students(rng)
    return {
        "students": students,
        "student_csv_lines": _generate_csv_lines(rng, students),
        **_generate_cafe_tables(rng),
        "app_events": _generate_app_events(rng),
        "gold_movements": _generate_movements(rng),
        "gold_backups": _generate_backups(rng),
        "legal_pages": _generate_pages(rng),
        "legal_gazetteer": [(term_id, *term) for term_id, term in enumerate(PHRASES)],
    }


def _random_skewed_id(rng, max_id):
    """Return a random ID up to ``max_id``, using hot key 1 for a third of the draws."""
    return 1 if rng.random() < 1 / 3 else rng.randint(1, max_id)


def _maybe_null(rng, value, null_rate=0.08):
    return None if rng.random() < null_rate else value


def _add_duplicates(rng, rows):
    """Duplicate a sample of rows, repeat one row to fill about a third of the table, and shuffle the result."""
    rows = (
        rows + rng.sample(rows, len(rows) // 8) + [rng.choice(rows)] * (len(rows) // 2)
    )
    return rng.sample(rows, len(rows))


def _random_amount(rng):
    return Decimal(
        rng.choice(
            ["0.00", "0.10", "25000.00", "25000.00", "39999.99", "9999999999.99"]
        )
    )


def _generate_students(rng):
    """Generate students with constant, identical and all-null columns, and levels that differ only in case."""
    rows = []
    for student_id in rng.sample(range(-20, 3000), 900):
        hours, attendance, previous = (
            int(rng.gauss(20, 6)),
            rng.randint(50, 100),
            rng.randint(-40, 100),
        )
        hours = rng.choice([hours] * 40 + [-300, 900])
        tutoring, activity, flag = (
            int(rng.expovariate(0.6)),
            rng.randint(0, 7),
            rng.choice(["No", "Yes"]),
        )
        score = int(
            30
            + 0.3 * attendance
            + 0.1 * previous
            + 2 * (flag == "Yes")
            + rng.gauss(0, 1 + activity / 3)
        )
        numeric = [
            _maybe_null(rng, value, 0.01)
            for value in (hours, attendance, previous, tutoring, 7, activity)
        ]
        ordinal = [
            _maybe_null(rng, rng.choice(["Secondary", "Bachelor", "Master"])),
            _maybe_null(rng, rng.choice(["Low", "low", "High"])),
            _maybe_null(
                rng, rng.choice(["Low", "Medium"] * 60 + [f"Rare {student_id}"])
            ),
        ]
        nominal = [
            _maybe_null(rng, rng.choice(["", "Nữ", "it's `x`.${y}\\"])),
            rng.choice(["～", "\U0001f3eb"]),
            _maybe_null(rng, rng.choice(["Close", "close", " Close"])),
            *("Only", None, flag, flag, "Only", "Only"),
            rng.choice(["No"] * 5 + ["Yes"]),
        ]
        rows.append(
            (
                student_id,
                *numeric,
                *ordinal,
                *nominal,
                _maybe_null(rng, rng.choice([score] * 50 + [0]), 0.01),
            )
        )
    return rows + [(5000 + i, *rows[i % 3][1:]) for i in range(12)]


def _generate_csv_lines(rng, students):
    """Generate synthetic CSV lines with deliberately malformed fields."""
    edge_cases = [
        "NA",
        "N/A",
        "null",
        "None",
        "NULL",
        '""',
        '"NA"',
        '"7"',
        '"a,""b"""',
        '""""',
    ]
    edge_cases += ['a"b', '"a', '"a"b', ' "a"']
    edge_cases += [
        "85%",
        "6.5",
        "-0",
        "+1",
        " 5",
        "1234567890",
        "1" * 19,
        "٣",
        "Doctorate",
        "a,b",
        "5\u2028",
        "x" * 20_000,
    ]
    header = ",".join([*ROLES.numeric, *ROLES.categorical, f'"{ROLES.target}"'])
    lines = []
    for index, student in enumerate(students[:240]):
        record = ["" if value is None else str(value) for value in student[1:]]
        if index % 2:
            record[rng.randrange(20)] = rng.choice(edge_cases)
        line = rng.choice(
            [",".join(record)] * 12
            + ["", " ", ";".join(record), ",".join(record[:-1]), "," * 19]
        )
        line_no = index % 60 + 1
        if line_no == 1:
            line = {0: header.upper(), 60: header}.get(index, "cut,header")
        lines.append(
            (1000 - index, f"{index // 60}.csv", line_no, DST_TRANSITION, line)
        )
    return lines


def _generate_cafe_tables(rng):
    def dirty_label(*names):
        return rng.choice(
            [
                *names * 3,
                f" {names[0]}  ",
                names[0].lower(),
                f"\t{names[0]}",
                "",
                " ",
                None,
            ]
        )

    orders = []
    for order_id in range(1, 300):
        day_offset = rng.choice(
            [-150, 0, 0, 144, 145, 180, 200, 236, 237, rng.randint(100, 260)]
        )
        placed_at = DST_TRANSITION + datetime.timedelta(
            days=day_offset, minutes=rng.choice([-120, 0, 59, 60, 1319])
        )
        loaded_at = placed_at + datetime.timedelta(
            days=rng.choice([0, 0, 0, 200]), microseconds=rng.randrange(3)
        )
        labels = dirty_label("Delivery", "Take-away", "In-store"), dirty_label(
            "Cash", "Card"
        )
        customer_id = _maybe_null(rng, _random_skewed_id(rng, 70))
        store_id = _maybe_null(rng, _random_skewed_id(rng, 6))
        orders.append(
            (
                order_id,
                customer_id,
                store_id,
                placed_at,
                *labels,
                loaded_at,
                dirty_label("Hot"),
            )
        )
    details = [
        (
            i,
            _random_skewed_id(rng, 310),
            _maybe_null(rng, _random_skewed_id(rng, 9)),
            dirty_label("Tea", "Cà phê"),
        )
        + (
            _maybe_null(rng, rng.choice([1, 1, 2, 0, -1])),
            _maybe_null(rng, _random_amount(rng)),
        )
        for i in range(900)
    ]
    signup_date = datetime.date(2025, 1, 1)
    return {
        "cafe_orders": _add_duplicates(rng, orders),
        "cafe_order_details": _add_duplicates(rng, details),
        "cafe_customers": [
            (
                i,
                dirty_label("An"),
                dirty_label("Silver", "Gold", "Platinum"),
                dirty_label("F", "M"),
                _maybe_null(rng, signup_date, 0.2),
            )
            for i in range(0, 62)
        ],
        "cafe_products": [
            (i, dirty_label("Latte", "Sen"), _maybe_null(rng, _random_amount(rng), 0.3))
            for i in range(8)
        ],
        "cafe_stores": [
            (i, dirty_label("Centre", "Lake"), dirty_label("Huế")) for i in range(6)
        ],
    }


def _generate_app_events(rng):
    event_names = ["Login", "ViewProduct", "AddToCart", "Checkout", "Payment"] * 3 + [
        "login",
        "Payment ",
        "Search",
        None,
    ]
    events = []
    for i in range(1500):
        offset = datetime.timedelta(
            days=rng.choice([0, 0, 0, 1, 29, 30, 70]), minutes=10 * rng.randint(-14, 14)
        )
        ts = (
            DST_TRANSITION
            + offset
            + datetime.timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
        )
        customer_id = _maybe_null(rng, _random_skewed_id(rng, 75))
        events.append(
            (
                i // 2,
                customer_id,
                rng.choice(event_names),
                ts,
                rng.choice(["web", "phone", None]),
                ts,
            )
        )
    return _add_duplicates(rng, events)


def _generate_movements(rng):
    rows = []
    for movement_id in rng.sample(range(5000), 600):
        ts = DST_TRANSITION + datetime.timedelta(
            hours=rng.choice([0, 0, 0, rng.randint(-60, 60)])
        )
        kind = rng.choice(["sale", "sale", "sale", "Sale", "purchase", "adjustment"])
        qty = rng.choice([-3, -1, 0, 1, 3] * 60 + [-(2**31), 2**31 - 1])
        rows.append(
            (
                movement_id,
                _random_skewed_id(rng, 45),
                kind,
                qty,
                _maybe_null(rng, _random_amount(rng)),
                ts,
                ts,
                None,
            )
        )
    return rows


def _generate_backups(rng):
    """Generate a backup chain with no initial full backup, sequence gaps, and one backup that mixes levels 0 and 1."""
    rows = []
    for backup_no in (1, 2, 4, 5, 6, 9, 10, 11, 12, 13, 15, 16):
        levels = {4: [0], 9: [0, 1], 11: [2], 13: [0]}.get(backup_no, [1])
        taken_at = datetime.datetime(2025, 11, 10 + backup_no, 12)
        for item_id in range(10, 60):
            level = rng.choice(levels)
            if rng.random() < (0.85 if level == 0 else 0.35):
                name = rng.choice(["Ring"] * 8 + ["ring", "Ring ", None])
                attributes = (
                    name,
                    _maybe_null(rng, 24),
                    Decimal("3.750"),
                    _maybe_null(rng, Decimal("8500000.50")),
                    None,
                )
                is_deleted = rng.random() < 0.15
                all_null = is_deleted or item_id == 13
                rows.append(
                    (
                        item_id,
                        backup_no,
                        level,
                        taken_at,
                        is_deleted,
                        *((None,) * 5 if all_null else attributes),
                    )
                )
    return _add_duplicates(rng, rows)


def _generate_pages(rng):
    pages = []
    for page_id in range(260):
        num_parts = rng.choice([0, 2, 40, 90])
        parts = [
            rng.choice(rng.choice([MARKUP, WORDS, WORDS])) + rng.choice(["", " ", " "])
            for _ in range(num_parts)
        ]
        html = _maybe_null(rng, "".join(parts) + rng.choice(TRUNCATED_ENDINGS))
        fetched_at = DST_TRANSITION + datetime.timedelta(
            minutes=rng.choice([0, 30, 60])
        )
        pages.append(
            (
                page_id,
                f"https://example.org/{_random_skewed_id(rng, 130)}",
                fetched_at,
                rng.choice([200] * 8 + [404, None]),
                html,
            )
        )
    return pages
