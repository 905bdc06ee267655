"""Test documents and text generators. All words, addresses and numbers are synthetic."""

import random

_SYLLABLES = [consonant + vowel for consonant in "bdfklmnprstv" for vowel in "aeiouéö"]


def generate_text(seed, n_words):
    """Generate seeded random words, about a third of them from a small one-syllable vocabulary."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = "x" + "".join(rng.choices(_SYLLABLES, k=4))
    return " ".join(words)


VERY_LONG_TEXT = generate_text("long", 150_000)

# Covers nulls, blanks, ties, duplicate rows and ids, unusual characters, and texts that exceed a task's chunk size.
EDGE_CASE_DOCUMENTS = [
    (-5, "One"),
    (0, None),
    (1, ""),
    (2, " \t\r\n\x0b\x0c"),
    (3, "one"),
    (
        4,
        "É İ ß ΟΔΟΣ e\u0301 \u0301x a\u00a0b 📎𠀧 \x00 \ufeff\x1c <|endoftext|> <|ENDOFTEXT|> it's",
    ),
    (5, "é i\u0307 ß οδος"),
    (6, generate_text("twice", 30)),
    (6, generate_text("twice", 30)),
    (7, generate_text("one text", 30)),
    (7, generate_text("another text", 30)),
    (8, VERY_LONG_TEXT),
    (9, "a" * 100_000 + " " + "7" * 30_000),
    (2**62, VERY_LONG_TEXT + " end"),
    (None, generate_text("twice", 30)),
    (None, generate_text("no id", 30)),
    (None, None),
]
