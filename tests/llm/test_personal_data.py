"""Tests for PII detection. All addresses, numbers, names and keys are synthetic."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, records
from trustgauge.llm.personal_data import (
    estimate_reliabilities,
    find_personal_data,
    fit_span_classifier,
)
from trustgauge.llm.span_labelers import LABELERS


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda span: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda span: 16 <= len(extract_digits(span)) <= 19
        and passes_luhn(extract_digits(span)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 8 <= len(extract_digits(span)) <= 15,
    ),
}


def reference_pii_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_RULES[kind][1](match[0])
    ]


def extract_span_texts(text, spans):
    return [(span["kind"], text[span["start"] : span["end"]]) for span in spans]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        "a",
        "b.c",
        "@",
        "x@y.z",
        "_",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "1",
        "25",
        "256",
        "007",
        "🙂",
        "\n",
        "1.2.3.4",
    ]
    parts += ["4539578763621486", "4539 5787 6362 1486", "+1 (415) 555-0134"]
    texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0000000000000000000255.1.1.1",
        "a@b.co 🙂 " * 3000,
    ]
    spans_by_id = collect_as_dict(
        find_personal_data(with_conflicting_columns(documents(spark, texts))),
        "doc_id",
        "spans",
    )
    for doc_id, text in enumerate(texts):
        assert [
            (s["kind"], s["start"], s["end"]) for s in spans_by_id[doc_id] if s["base"]
        ] == reference_pii_spans(text), text
    assert {
        kind for text in texts for kind, *_ in reference_pii_spans(text)
    } == REFERENCE_RULES.keys()


def test_long_inputs_avoid_stack_overflow_and_quadratic_runtime(spark):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " b@c.de",
        "a@" + "b." * 100_000,
        "Ab " * 70_000 + "1",
    ]
    spans_by_id = collect_as_dict(
        find_personal_data(documents(spark, texts)), "doc_id", "spans"
    )
    assert [
        [(span["start"], span["end"]) for span in spans_by_id[doc_id]]
        for doc_id in range(5)
    ] == [
        [],
        [],
        [(200_001, 200_007)],
        [(0, 200_001)],
        [],
    ]


def test_classifier_detects_additional_pii_without_false_positives(spark):
    expected = {
        "Dear Maria Olvenak, hello": [("name", "Maria Olvenak")],
        "her ssn is 219-09-9999": [("national_id", "219-09-9999")],
        "call (415) 555-0134 now": [("local_phone", "(415) 555-0134")],
        "call +1 (415) 555-0134 now": [("phone", "+1 (415) 555-0134")],
        'token = "a1b2c3d4e5f6a7b8c9d0e1f2"': [("secret", "a1b2c3d4e5f6a7b8c9d0e1f2")],
        "iban GB82 WEST 1234 5698 7654 32.": [
            ("bank_account", "GB82 WEST 1234 5698 7654 32")
        ],
        "see commit a1b2c3d4e5f6a7b8c9d0e1f2": [],
        "order 9807915762804491 is late": [],
        "the GNU General Public License, version 3": [],
        "Some Heading": [],
        prose(random.Random(2), 500): [],
    }
    spans_by_id = collect_as_dict(
        find_personal_data(documents(spark, expected)), "doc_id", "spans"
    )
    assert {
        text: extract_span_texts(text, spans_by_id[doc_id])
        for doc_id, text in enumerate(expected)
    } == expected


def test_classifier_learns_context_not_covered_by_labelers(spark):
    training_df = documents(
        spark, ["regards, Peter Voltek"] * 100 + ["visit Voltek Street"] * 100
    )
    unseen_texts = ["regards, Zorblat Quux", "visit Zorblat Quux"]
    predictions_df = documents(spark, unseen_texts).withColumn(
        "spans", fit_span_classifier(training_df).spans()
    )
    assert {
        text: extract_span_texts(text, spans)
        for text, spans in collect_as_dict(predictions_df, "text", "spans").items()
    } == {
        unseen_texts[0]: [("name", "Zorblat Quux")],
        unseen_texts[1]: [],
    }


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = random.Random(3)
    true_accuracies = [0.95, 0.6, 0.8, 0.7]

    def simulate_votes(label):
        return tuple(
            (rng.random() < 0.7) * (label if rng.random() < accuracy else -label)
            for accuracy in true_accuracies
        )

    estimated = estimate_reliabilities(
        Counter(simulate_votes(rng.choice([-1, 1])) for _ in range(40_000))
    )
    assert [estimated[labeler] for labeler in LABELERS] == pytest.approx(
        true_accuracies, abs=0.03
    )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    rows = records(
        find_personal_data(
            documents(spark, [(None, "a@b.cd"), (1, "a@b.cd"), (1, "a@b.cd")])
        )
    )
    assert Counter((row["doc_id"], len(row["spans"])) for row in rows) == {
        (None, 1): 1,
        (1, 1): 2,
    }
    assert find_personal_data(documents(spark, [])).count() == 0
