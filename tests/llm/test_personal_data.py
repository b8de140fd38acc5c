"""Test PII span detection against Python's regular expressions. All addresses and numbers are synthetic."""

from hashlib import sha256

from grantlens.llm import queries
from grantlens.llm.personal_data import find_personal_data, redact
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    assert_same_rows,
    colliding_rows,
    frame,
    edge_case_rows,
    preserves_clashing_columns,
)

TEXT_FRAGMENTS = [
    "a@b.c",
    "_",
    "@",
    ".",
    "1",
    "25",
    "256",
    "0",
    " ",
    "-",
    "+4",
    "(0)",
    "4111 1111 1111 1111",
    "1.2.3",
    "𝔘",
    "\n",
]


def base_spans(rows):
    return [
        (
            row.doc_id,
            [(span.kind, span.start, span.end) for span in row.spans if span.base],
        )
        for row in rows
    ]


def detect_spans(spark, *texts):
    rows = (
        find_personal_data(frame(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, row.text[span.start : span.end], span.score) for span in row.spans]
        for row in rows
    ]


def test_base_spans_on_edge_case_and_colliding_rows(spark):
    rows = edge_case_rows() + colliding_rows(1, TEXT_FRAGMENTS, count=300)
    rows += [
        (600, "a@b.c_d@e.f"),
        (601, "0000000000001.2.3.4 99999999999999999999.1.1.1"),
    ]
    result = find_personal_data(
        frame(spark, rows, [*CLASHING_COLUMNS, "spans"])
    ).collect()
    assert_same_rows(
        base_spans(result),
        [(doc_id, brute_force.base_personal_data(text)) for doc_id, text in rows],
    )
    assert preserves_clashing_columns(result, CLASHING_COLUMNS)


def test_handles_long_inputs_and_many_matches(spark):
    rows = [
        (1, "1 " * 200_000),
        (2, "a" * 400_000 + " @"),
        (3, "x@y" + ".z" * 100_000),
        (4, "é a@b.cc" * 20_000),
    ]
    spans = dict(base_spans(find_personal_data(frame(spark, rows)).collect()))
    email_spans = [("email", 8 * i + 2, 8 * i + 8) for i in range(20_000)]
    assert spans == {1: [], 2: [], 3: [("email", 0, 200_003)], 4: email_spans}


def test_validates_iban_checksums(spark):
    valid_iban = "DE89 3704 0044 0532 0130 00"
    invalid_iban = "DE89 3704 0044 0532 0130 01"
    assert detect_spans(
        spark,
        f"to {valid_iban} BY monday",
        f"to {invalid_iban}",
        "GB82WEST12345698765432",
    ) == [
        [("iban", valid_iban, 0.85)],
        [],
        [("iban", "GB82WEST12345698765432", 0.85)],
    ]


def test_context_filters_weak_patterns_but_only_rescores_base_patterns(spark):
    texts = [
        "her SSN: 219-09-9999",
        "part 219-09-9999",
        "SSN 666-09-9999",
        "call (202) 555-0143",
        "version 1.2.3.4",
    ]
    assert detect_spans(spark, *texts) == [
        [("ssn", "219-09-9999", 0.65)],
        [],
        [],
        [("national_phone", "(202) 555-0143", 0.6)],
        [("ip", "1.2.3.4", 0.3)],
    ]


def test_redacts_overlapping_spans(spark):
    rows = [
        (1, "𝔘 a@b.cc, x@10.0.0.1 or\n+1 202 555 0143"),
        (2, None),
        (3, "nothing here"),
    ]
    redacted = {row.doc_id: row.text for row in redact(frame(spark, rows)).collect()}
    assert redacted == {1: "𝔘 [EMAIL], [EMAIL] or\n[PHONE]", 2: None, 3: "nothing here"}


def test_empty_table(spark):
    assert redact(frame(spark, [])).collect() == []


def test_query_on_sample_corpus_uses_no_python_udfs(spark, sample_dir, sample_rows):
    expected = []
    for doc_id, text in sample_rows:
        spans = brute_force.base_personal_data(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(
                    ",".join("%s:%d:%d" % span for span in spans).encode()
                ).hexdigest(),
            )
        )
    result = queries.personal_data(spark, sample_dir)
    assert_same_rows(result.drop("spans").collect(), expected)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
