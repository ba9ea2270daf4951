"""All addresses, numbers and accounts in these tests are synthetic or published example values."""

import hashlib
import re
from random import Random

import pyarrow.parquet as pq

from tallyworks.llm import jobs
from tallyworks.llm.pii import detect_pii
from tests.llm.corpus import (
    make_documents_table,
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    read_sample_rows,
)
from tests.support import get_executed_plan


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(match)))
    )
    return 16 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force_pii_scan(doc_id, text):
    spans = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
    ]
    return (
        doc_id,
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def scan_for_pii(spark, texts):
    return sorted(
        detect_pii(make_documents_df(spark, list(enumerate(texts)))).collect()
    )


def test_base_pii_types_match_reference_regexes(spark, sample_dir, tmp_path):
    rng = Random(0)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "1",
        "0",
        "255",
        "256",
        "😀",
        "\n",
        "b@c.d",
        "1.2.",
        "+1 555 0100 ",
    ]
    fragments += [
        "4111111111111111",
        "4111 1111-1111 1111",
        "0000000000000001",
        "99999999999",
    ]
    rows = [
        (-i, "".join(rng.choices(fragments, k=rng.randrange(25)))) for i in range(3000)
    ]
    rows += [
        *read_sample_rows(sample_dir, "documents", "doc_id", "text"),
        (None, None),
        (1, "x@y.z"),
        (1, "x@y.z"),
    ]
    pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")
    result_df = jobs.personal_data(spark, str(tmp_path))
    assert sort_rows(result_df.drop("spans").collect()) == sort_rows(
        brute_force_pii_scan(*row) for row in rows
    )
    assert "Python" not in get_executed_plan(result_df)


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32 today": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.85)
        ],
        "IBAN: DE89370400440532013000": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN: DE88370400440532013000": [],
        "my Visa is 4111-1111-1111-1111": [("card", "4111-1111-1111-1111", 1.0)],
        "my Visa is 4111-1111-1111-1112": [],
        "Amex 378282246310005": [("short_card", "378282246310005", 0.75)],
        "see 378282246310005": [],
        "078-05-1120 is the SSN": [("ssn", "078-05-1120", 0.75)],
        "SSN 666-05-1120, part 1078-05-1120": [],
        "call (212) 555-0100": [("national_phone", "(212) 555-0100", 0.65)],
        "call +1 (212) 555-0100": [("phone", "+1 (212) 555-0100", 1.0)],
        "call about order 212-555-0100": [],
        "call" + " " * 50 + "212-555-0100": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
    }
    for text, row in zip(cases, scan_for_pii(spark, cases)):
        assert [
            (span.kind, text[span.start : span.end], span.score) for span in row.spans
        ] == cases[text]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "😀 a@b.cd﻿ and 10.0.0.1.": "😀 <email>﻿ and <ip>.",
        "me@10.0.0.1 or +1 555 0100 2000": "<email> or <phone>",
        "nothing": "nothing",
        "": "",
        None: None,
    }
    assert [row.redacted for row in scan_for_pii(spark, cases)] == list(cases.values())


def test_adversarial_input_does_not_cause_stack_overflow_or_quadratic_runtime(spark):
    texts = ["7" * 500_000, "1 " * 300_000, "a" * 500_000, "a@b" + ".c" * 200_000]
    texts += ["+1" + "." * 500_000, "a@b.c " * 20_000]
    assert [len(row.spans) for row in scan_for_pii(spark, texts)] == [
        0,
        0,
        0,
        1,
        0,
        20_000,
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    actual = detect_pii(make_documents_df(spark, make_edge_case_documents())).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, [], text) for doc_id, text in make_edge_case_documents()
    )
    assert detect_pii(make_documents_df(spark, [])).count() == 0
