"""Finding personal data and secrets with SQL functions alone.

For each kind, a regular expression proposes spans, a validator such as a checksum confirms them, and words nearby
raise or lower their score. The work is linear in the text: no pattern backtracks over a long run or recurses.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat,
    concat_ws,
    conv,
    exists,
    forall,
    get,
    get_json_object,
    greatest,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    try_to_binary,
    when,
)

from panelmill.functions.expressions import let
from panelmill.llm.support.rows import sanitize_text
from panelmill.llm.support.sql_arrays import prefix_sums
from panelmill.operators.columns import with_expensive_column

CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CONTEXT_WEIGHT = 0.3

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"


def _digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _digit_sum(digits: Column, term: Callable[[Column, Column], Column]) -> Column:
    """The sum of ``term(digit, place)``, with places counted from 0 at the right."""
    terms = transform(
        split(reverse(digits), ""),
        lambda digit, place: term(F.ascii(digit) - ord("0"), place),
    )
    return aggregate(terms, lit(0), lambda total, value: total + value)


def has_digit_count(least: int, most: int) -> Callable[[Column], Column]:
    return lambda match: length(_digits(match)).between(least, most)


def passes_luhn(least: int, most: int) -> Callable[[Column], Column]:
    """Confirms numbers of so many digits whose last is a Luhn check digit."""

    def term(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return lambda match: has_digit_count(least, most)(match) & (
        _digit_sum(_digits(match), term) % 10 == 0
    )


def passes_routing_check(match: Column) -> Column:
    """The check of American bank routing numbers: the digits, weighted 3, 7, 1 in turn, sum to a multiple of ten."""
    return (
        _digit_sum(match, lambda digit, place: digit * get(lit([1, 7, 3]), place % 3))
        % 10
        == 0
    )


def passes_mod_97(match: Column) -> Column:
    """The check of ISO 13616: with its first four characters moved to the end, an IBAN is 1 modulo 97."""

    def step(rest: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (rest * when(value < 10, 10).otherwise(100) + value) % 97

    moved = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return length(moved).between(15, 34) & (
        aggregate(split(moved, ""), lit(0), step) == 1
    )


def has_byte_parts(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda part: part.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?$"),
    )


def is_issuable_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def is_ipv6(match: Column) -> Column:
    """Eight groups, or three to seven around one double colon. Shorter forms are mostly names in program code."""
    groups = "(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,7})"
    n_groups = regexp_count(match, lit("[0-9A-Fa-f]+"))
    is_shortened = match.rlike(f"^{groups}?::{groups}?$") & n_groups.between(3, 7)
    return is_shortened | match.rlike(f"^{groups}$") & (n_groups == 8)


def looks_random(match: Column) -> Column:
    """Generated keys mix letters with digits or both cases, and use many characters. Placeholders and words don't."""
    is_mixed = match.rlike("[A-Za-z]") & match.rlike(
        "[0-9]|[a-z][A-Z].*[a-z][A-Z].*[a-z][A-Z].*[a-z][A-Z]"
    )
    return is_mixed & has_enough_distinct_chars(match)


def has_enough_distinct_chars(match: Column) -> Column:
    return size(array_distinct(split(match, ""))) >= 8


def has_token_header(match: Column) -> Column:
    """The first part of a JSON web token is an object that names an algorithm, in base 64."""
    header = try_to_binary(
        translate(substring_index(match, ".", 1), "-_", "+/"), lit("base64")
    )
    return get_json_object(make_valid_utf8(header.cast("string")), "$.alg").isNotNull()


def has_key_body(match: Column) -> Column:
    return match.rlike("[A-Za-z0-9+/]{32}")


@dataclass(frozen=True)
class PiiKind:
    """One kind of personal data.

    Attributes:
        pattern: A Java regular expression that can't match empty text. Its leftmost matches that don't overlap
            are proposed, and a match that fails is not tried again in a shorter form.
        confirm: Whether a match is valid.
        score: The score of a confirmed match before its context is weighed.
        hints: Words that make it likelier.
        decoys: Words that suggest a harmless look-alike.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    hints: Sequence[str] = ()
    decoys: Sequence[str] = ("order", "invoice", "serial", "tracking", "isbn", "sku")


# Countries by the length of their IBANs. Knowing it keeps a following word in capitals out of a grouped number.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|BH|DE|GB|GE|IE|ME|RS",
    23: "AE|GI|IL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "AL|AZ|CY|HU|LB|PL",
    29: "BR|EG|QA|UA",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}"
    for n, codes in IBAN_LENGTHS.items()
)

# The publicly documented forms of some services' keys: AWS, GitHub, GitLab, Slack, Stripe, Google and others.
API_KEY_PATTERNS = (
    "(?:AKIA|ASIA)[A-Z0-9]{16}",
    "gh[pousr]_[A-Za-z0-9]{36,}+",
    "github_pat_[A-Za-z0-9_]{22,}+",
    "glpat-[A-Za-z0-9_-]{20,}+",
    "xox[abprs]-[A-Za-z0-9-]{10,}+",
    "sk_(?:live|test)_[A-Za-z0-9]{16,}+",
    "AIza[A-Za-z0-9_-]{35}",
    "sk-[A-Za-z0-9_-]{20,}+",
)
_SECRET_WORDS = tuple(
    "key apikey token secret password passwd credential credentials bearer auth".split()
)
_PLACEHOLDER_WORDS = ("example", "sample", "dummy", "placeholder")

PII_KINDS = (
    # A look-behind starts these two only where a run of their first characters does, or where the last match ended.
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        0.9,
        hints=("email", "e-mail", "mail", "contact", "courriel", "correo"),
        decoys=("git", "ssh", "scp"),
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        has_byte_parts,
        0.8,
        hints=("ip", "address", "host", "client", "server"),
        decoys=("version", "release", "build", "section"),
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        passes_luhn(13, 19),
        0.85,
        hints=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "carte",
            "karte",
            "tarjeta",
        ),
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        has_digit_count(9, 15),
        0.8,
        hints=(
            "phone",
            "tel",
            "call",
            "mobile",
            "fax",
            "telefon",
            "téléphone",
            "teléfono",
        ),
    ),
    PiiKind(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{_IBAN_PATTERN}|[A-Z]{{2}}[0-9]{{2}}[A-Z0-9]{{11,30}})(?![A-Za-z0-9])",
        passes_mod_97,
        0.9,
        hints=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    PiiKind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        is_issuable_ssn,
        0.55,
        hints=("ssn", "social security"),
    ),
    PiiKind(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,8}+(?![\w:])",
        is_ipv6,
        0.8,
        hints=("ip", "ipv6", "address", "host", "client", "server"),
        decoys=("fingerprint", "mac"),
    ),
    PiiKind(
        "api_key",
        rf"(?<![A-Za-z0-9])(?=[Agsx])(?:{'|'.join(API_KEY_PATTERNS)})(?![A-Za-z0-9])",
        lambda match: has_enough_distinct_chars(substr(match, lit(5)))
        & match.rlike("[0-9A-Z]"),
        0.9,
        hints=_SECRET_WORDS,
        decoys=_PLACEHOLDER_WORDS,
    ),
    PiiKind(
        "web_token",
        r"eyJ(?<![\w-]eyJ)[\w-]++\.[\w-]++\.[\w-]*+",
        has_token_header,
        0.9,
        hints=(*_SECRET_WORDS, "jwt"),
        decoys=_PLACEHOLDER_WORDS,
    ),
    PiiKind(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,6}-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]++-----|[\w\s+/=]*+)",
        has_key_body,
        0.95,
        decoys=_PLACEHOLDER_WORDS,
    ),
    # So many harmless values have the following forms that they count only next to a hint.
    PiiKind(
        "social_insurance",
        r"(?<![0-9])(?<![0-9][ -])[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{3}(?![ -]?[0-9])",
        passes_luhn(9, 9),
        0.3,
        hints=("social insurance", "assurance sociale"),
    ),
    PiiKind(
        "routing_number",
        r"(?<![0-9])[0-9]{9}(?![0-9])",
        passes_routing_check,
        0.3,
        hints=("routing", "aba"),
    ),
    PiiKind(
        "local_phone",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        has_digit_count(10, 10),
        0.3,
        hints=("phone", "tel", "call", "mobile", "fax"),
    ),
    PiiKind(
        "secret",
        r"(?<![\w+/-])[\w+/-]{20,}+={0,2}",
        looks_random,
        0.3,
        hints=_SECRET_WORDS,
        decoys=(*_PLACEHOLDER_WORDS, "commit", "checksum", "begin", "end"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    text_column: str = "text",
    kinds: Sequence[PiiKind] = PII_KINDS,
    min_score: float = 0.5,
) -> DataFrame:
    """Every row with ``pii_spans``: the ``kind``, ``start``, ``end`` and ``score`` of its personal data.

    Spans are in the order of `kinds`, then by start. Offsets count code points from 0, and the end is exclusive.
    Spans of different kinds may overlap. At the default `min_score`, no context discards a confirmed email, IP
    address, card, international phone number or IBAN. Null and empty texts have no spans. Only the text is looked
    at, so repeated rows get the same spans. Nothing is shuffled.
    """
    spans = let(
        sanitize_text(text_column),
        lambda text: concat(*[_find_spans(kind, text) for kind in kinds]),
    )
    return with_expensive_column(
        docs, "pii_spans", F.filter(spans, lambda span: span["score"] >= min_score)
    )


def _find_spans(kind: PiiKind, text: Column) -> Column:
    """SQL can't tell where a match lies, so offsets are added up from the matches and the gaps between them."""

    def located(matches: Column, gaps: Column) -> Column:
        steps = transform(
            matches,
            lambda match, at: (length(get(gaps, at)) + length(match)).cast("long"),
        )

        def span(end: Column, at: Column) -> Column:
            match = get(matches, at)
            before = get(gaps, at)
            after = get(gaps, at + 1)
            context = concat_ws(
                " ", right(before, lit(CONTEXT_BEFORE)), left(after, lit(CONTEXT_AFTER))
            )
            shift = _contains_keyword(context, kind.hints) - _contains_keyword(
                context, kind.decoys
            )
            score = F.round(
                F.least(
                    greatest(kind.score + CONTEXT_WEIGHT * shift, lit(0.0)), lit(1.0)
                ),
                6,
            )
            return when(
                kind.confirm(match),
                struct(lit(kind.name), end - length(match), end, score),
            )

        return array_compact(transform(prefix_sums(steps), span)).cast(_SPANS_TYPE)

    def if_any_is_confirmed(matches: Column) -> Column:
        spans = let(split(text, kind.pattern), lambda gaps: located(matches, gaps))
        return when(exists(matches, kind.confirm), spans).otherwise(
            array().cast(_SPANS_TYPE)
        )

    return let(regexp_extract_all(text, lit(kind.pattern), 0), if_any_is_confirmed)


def _contains_keyword(context: Column, words: Sequence[str]) -> Column:
    """1 if the context has any of the words, in any case and not as part of a longer one, else 0."""
    if not words:
        return lit(0)
    return context.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{L}})"
    ).cast("int")
