"""Small synthetic corpora. All words, insults and personal data in these tests are fictitious."""

import random

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "en": "th er in on an ing tion ed ly wh".split(),
    "de": "sch ung ein keit ach ge ü ö tz pf".split(),
    "fr": "eau oi é è que ment aux ier ou ç".split(),
    "es": "ción ñ ado ez ll rr os ja ó í".split(),
}


def words(rng: random.Random, n_words: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, language: str = "en") -> str:
    """Generate `n_words` random words, grouped into sentences of up to eight words."""
    tokens = words(rng, n_words, language)
    return " ".join(
        " ".join(tokens[start : start + 8]).capitalize() + "."
        for start in range(0, n_words, 8)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate IDs and duplicate rows."""
    rng = random.Random(1)
    duplicate_row = (4, generate_text(rng, 30), "en", "a")
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\n", "en", None),
        duplicate_row,
        duplicate_row,
        (4, generate_text(rng, 30, "de"), "de", "b"),
        (None, generate_text(rng, 30), "en", "b"),
        (None, None, None, None),
        (-7, generate_text(rng, 60_000, "fr"), "fr", "b"),
        (2**62, "\U0001d538 \0 ÀÉ x 12345", "es", ""),
    ]
