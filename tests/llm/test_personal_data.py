"""Tests for PII detection. All addresses and numbers are synthetic or well-known example values."""

import base64
import random
import re

from panelmill.llm.personal_data import find_personal_data
from tests.support import executed_plan

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def reference_pii_spans(text: str) -> list[tuple]:
    """Find email, IP, card and phone spans using unoptimized Python regular expressions."""

    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_pii_spans(frame, *texts: str, **options) -> list[list]:
    rows = find_personal_data(
        frame(enumerate(texts), "number int, text string"), **options
    ).collect()
    return [row.pii_spans for row in sorted(rows)]


def test_spans_match_reference_patterns(frame):
    rng = random.Random(0)
    fragments = [
        CARD,
        "4111111111111112",
        "10.0.0.1",
        "256",
        "0000255",
        "a@b.c",
        "+49 (30) 123-4567",
        "order",
        "version",
    ]
    fragments += [*"..@@_+- -1209\né\U0001d538", "x"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "0.00.000.0255",
        f"1 {CARD}",
    ]
    for text, spans in zip(texts, collect_pii_spans(frame, *texts), strict=True):
        assert [span[:3] for span in spans] == reference_pii_spans(text), text


def test_validates_bank_and_national_id_numbers(frame):
    cases = {
        f"to {IBAN} BIC": [("iban", 3, 30)],
        "BE68 5390 0754 7034 SOON": [("iban", 0, 19)],
        "DE89370400440532013000": [("iban", 0, 22)],
        "DE89370400440532013001": [],
        "routing 011000015": [("routing_number", 8, 17)],
        "routing 011000016": [],
        "Social Insurance 046 454 286": [("social_insurance", 17, 28)],
        "Social Insurance 046 454 287": [],
        "078-05-1120": [("ssn", 0, 11)],
        "666-05-1120": [],
    }
    assert [
        [span[:3] for span in spans] for spans in collect_pii_spans(frame, *cases)
    ] == list(cases.values())


def test_detects_secrets_and_ipv6_addresses(frame):
    # These keys are synthetic test values, not real credentials.
    key_body = "aB3dE5gH7jK9mN1pQ2sT4vW6yZ8cF0iL2oR4"
    jwt_header, invalid_header = (
        base64.urlsafe_b64encode(text).decode().rstrip("=")
        for text in (b'{"alg":"none"}', b'{"a":1}')
    )
    format_pem = "-----BEGIN {0} KEY-----\n{1}\n-----END {0} KEY-----".format
    positives = {
        ("at ", "2001:db8::8a2e:370:7334", "."): "ipv6",
        ("[", "2001:0db8:0:0:0:ff00:42:8329", "]"): "ipv6",
        ("id=", "AKIA" + key_body[:16].upper(), ""): "api_key",
        ("", f"ghp_{key_body}", " x"): "api_key",
        ("", f"{jwt_header}.e30.c2ln", ""): "web_token",
        ("é ", format_pem("RSA PRIVATE", key_body * 2), " more"): "private_key",
        ('API_TOKEN = "', "0123456789abcdef" * 2, '"'): "secret",
    }
    negatives = [
        "12:30:45",
        "std::bad",
        "1:2:3:4:5:6",
        "1::2::3",
        "AKIA" + "X" * 16,
        f"{invalid_header}.e30.c2ln",
        key_body,
    ]
    negatives += [
        format_pem("PRIVATE", "..."),
        format_pem("PUBLIC", key_body * 2),
        "token = " + "x" * 30,
        f"example key {key_body}",
    ]
    spans = collect_pii_spans(frame, *map("".join, positives), *negatives)
    expected = [
        [(kind, len(prefix), len(prefix + secret))]
        for (prefix, secret, _), kind in positives.items()
    ]
    assert [[span[:3] for span in doc_spans] for doc_spans in spans] == expected + [
        []
    ] * len(negatives)
    assert [
        doc_spans[0].score
        for doc_spans in collect_pii_spans(
            frame, f"ghp_{key_body}", f"a sample: ghp_{key_body}"
        )
    ] == [0.9, 0.6]


def test_context_words_adjust_score(frame):
    texts = [
        CARD,
        f"VISA: {CARD}",
        f"{CARD} is the order",
        f"visa {'.' * 50} {CARD}",
        f"revisal {CARD}",
    ]
    assert [spans[0].score for spans in collect_pii_spans(frame, *texts)] == [
        0.85,
        1.0,
        0.55,
        0.85,
        0.85,
    ]
    context_dependent_spans = collect_pii_spans(
        frame, "call 202-555-0123", "202-555-0123", "invoice 078-05-1120"
    )
    assert [[span.kind for span in spans] for spans in context_dependent_spans] == [
        ["local_phone"],
        [],
        [],
    ]


def test_handles_long_runs_and_many_matches(frame):
    *long_run_spans, email_spans = collect_pii_spans(
        frame,
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000,
        "a@" + "b." * 150_000,
        "a@b.c " * 30_000,
    )
    assert list(map(len, long_run_spans)) == [0, 0, 0, 1]
    assert [span.start for span in email_spans] == list(range(0, 180_000, 6))


def test_handles_edge_case_rows(on_odd_rows, spark):
    assert all(
        row.pii_spans == []
        for row in on_odd_rows(find_personal_data, replaced="pii_spans")
    )
    plan = executed_plan(
        find_personal_data(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not re.search("Exchange|Python|Arrow", plan)
