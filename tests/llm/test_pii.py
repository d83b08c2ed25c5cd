"""Tests for PII detection and masking against reference regexes. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from tests.llm.support import CONFLICTING_COLUMNS, collect_by_id, make_documents
from wellbook.llm import queries
from wellbook.llm.corpus import read_table
from wellbook.llm.pii import BASE_RECOGNIZERS, find_personal_data, mask_personal_data


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_luhn_valid(value):
    doubled = [
        digit * (1 + position % 2)
        for position, digit in enumerate(extract_digits(value)[::-1])
    ]
    return sum(sum(divmod(number, 10)) for number in doubled) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19 and is_luhn_valid(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(extract_digits(v)) <= 15),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(*texts):
    rows = collect_by_id(find_personal_data(make_documents(enumerate(texts))))
    return [
        [
            (span.kind, text[span.start : span.end], span.score)
            for span in rows[doc_id].spans
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_fuzzed_near_misses_match_reference_detectors():
    fragments = [
        *"@._-+ ()0é😀a\n",
        "a@b.c",
        "10.0.",
        "255.256",
        "4111 1111",
        "1111-1111",
        "+49 30",
    ]
    fragments += [
        "4111111111111111",
        "1.2.3.4",
        "00000000000001.",
        "9" * 12,
        "order ",
        "555-0100",
    ]
    rng = random.Random(0)
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)),
    ]
    rows = collect_by_id(
        find_personal_data(make_documents(enumerate(texts)), BASE_RECOGNIZERS)
    )
    assert {kind for text in texts for kind, _, _ in reference_spans(text)} == set(
        REFERENCE_DETECTORS
    )
    for doc_id, text in enumerate(texts):
        assert [span[:3] for span in rows[doc_id].spans] == reference_spans(text), text


def test_checksums_validate_matches_and_context_adjusts_scores():
    card = "4111-1111-1111-1111"
    iban = "GB82 WEST 1234 5698 7654 32"
    assert collect_pii_spans(
        f"{card}.", f"Visa: {card}", f"{card} (order)", "4111-1111-1111-1112"
    ) == [
        [("card", card, 0.7)],
        [("card", card, 1.0)],
        [("card", card, 0.55)],
        [],
    ]
    assert collect_pii_spans(f"{iban} EUR", iban.replace("82", "83")) == [
        [("iban", iban, 0.8)],
        [],
    ]
    assert collect_pii_spans(
        "(555) 555-0100", "TÉLÉPHONE (555) 555-0100", "routing 123456780"
    ) == [
        [],
        [("local_phone", "(555) 555-0100", 0.65)],
        [("routing_number", "123456780", 0.65)],
    ]
    assert collect_pii_spans(
        "123-45-6789", "part 123-45-6789", "666-45-6789", "routing 123456781"
    ) == [
        [("ssn", "123-45-6789", 0.55)],
        *[[]] * 3,
    ]


def test_detects_assigned_secrets_but_not_identifiers_or_placeholders():
    key = "made_UP0123456789abcdef"
    non_secrets = [
        "token = read_token_from_file",
        "password: xxxxxxxxxxxxxxx1",
        f"public key: {key}",
    ]
    assert collect_pii_spans(f'TOKEN = "{key}"!', f"api key={key}", *non_secrets) == [
        [("secret", f'TOKEN = "{key}"', 0.6)],
        [("secret", f"key={key}", 0.95)],
        *[[]] * 3,
    ]


def test_masking_merges_overlapping_spans_and_preserves_other_content():
    expected_by_input = {
        "😀 a@b.cd\ufeff or 1.2.3.4": "😀 [EMAIL]\ufeff or [IP]",
        "\ufeffx1.2.3.4y5.6.7.8@b.cd!": "\ufeff[EMAIL]!",
        "+1 555 555 0100x@b.cd.": "[PHONE].",
        "nothing 1.2.3": "nothing 1.2.3",
        "": "",
        None: None,
    }
    masked_df = mask_personal_data(make_documents(enumerate(expected_by_input)))
    assert masked_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert [(row.text, row.spans) for row in masked_df.sort("doc_id").collect()] == [
        (text, "extra") for text in expected_by_input.values()
    ]


@pytest.mark.parametrize("operator", [find_personal_data, mask_personal_data])
def test_plan_has_no_shuffle_or_python_udf_and_preserves_row_count(operator):
    result = operator(make_documents([(1, "a@b.cd"), (1, "a@b.cd"), (None, None)]))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|EvalPython|InArrow|InPandas", plan)
    assert len(result.collect()) == 3 and operator(make_documents([])).collect() == []


def test_masking_handles_long_character_runs_and_many_spans():
    long_runs = (
        f"{'1 ' * 200_000}{'a' * 300_000} @ {'1' * 300_000}. x@{'a.' * 100_000}b"
    )
    masked = collect_by_id(
        mask_personal_data(make_documents([(1, long_runs), (2, "é a@b.cd " * 30_000)]))
    )
    assert masked[1].text == long_runs[: long_runs.index("x@")] + "[EMAIL]"
    assert masked[2].text == "é [EMAIL] " * 30_000


def test_sample_corpus_report_matches_reference_detectors(spark, sample_dir):
    report = collect_by_id(queries.personal_data(spark, sample_dir))
    for doc in read_table(spark, sample_dir, "documents").collect():
        spans = reference_spans(doc.text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert report[doc.doc_id][1:6] == (
            *counts,
            sha256(serialized.encode()).hexdigest(),
        )
        spans += [
            ("secret", *match.span())
            for match in re.finditer(r'(?i)token = "\w+"', doc.text)
        ]
        spans.sort(key=lambda span: span[1])
        assert report[doc.doc_id].spans == ",".join(
            ":".join(map(str, span)) for span in spans
        )
