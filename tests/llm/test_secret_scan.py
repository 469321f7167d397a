"""Tests for secret scanning against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re
from dataclasses import replace

import pytest

from feedworks import FileStore
from feedworks.llm.secret_scan import BASE_RULES, BlobLedger, SecretRule, redact_secrets
from feedworks.runtime import create_local_df
from tests.brute_force import table
from tests.comparing import assert_rows_equal, get_physical_plan, records
from tests.llm.documents import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df

HEX_SECRET = "0123456789abcdef" * 2
FILLERS = ["😀\n" * count for count in range(1, 400)]
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
]
REFERENCE_RULES += [("hex", "[0-9a-f]+", 0, 32)]


def expected_base_spans(text: str | None, whole_match: bool = False) -> list[dict]:
    spans = [
        {
            "kind": kind,
            "start": match.start(0 if whole_match else group),
            "end": match.end(group),
        }
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobLedger(spark, str(tmp_path / "ledger"))


def test_spans_match_python_regex_reference(spark, ledger):
    rng = random.Random(3)
    parts = [
        "token",
        "Secret",
        "API_key",
        "=",
        " : ",
        '"',
        "😀",
        "\n",
        "AKIA",
        "ABCD1234",
        HEX_SECRET[:20],
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    texts += [
        "token=secret = abcdefghij",
        "toKen=abcdefgh",
        f"{LONG_TEXT} {HEX_SECRET}",
        f"é{HEX_SECRET}" * 5000,
    ]
    rows = [
        *enumerate(texts),
        (None, HEX_SECRET),
        (None, HEX_SECRET),
        (0, f"x{HEX_SECRET}"),
    ]
    scanned_df = replace(ledger, rules=BASE_RULES).scan(
        create_documents_df(spark, rows)
    )
    assert_rows_equal(
        scanned_df.select("doc_id", "secrets"),
        [(i, expected_base_spans(text)) for i, text in rows],
    )
    assert not re.search("Python|Arrow", get_physical_plan(scanned_df))


def test_scans_only_new_blob_and_rule_version_pairs(spark, ledger):
    def scan(rules, *revisions):
        history_df = create_local_df(
            spark, revisions, "path string, revision int, text string"
        )
        scanned_df = replace(ledger, rules=rules).scan(history_df, ["path", "revision"])
        pair_count = ledger.entries().selectExpr("sum(size(versions))").first()[0]
        return pair_count, [
            len(row.secrets) for row in scanned_df.orderBy("path", "revision").collect()
        ]

    pin_rule = SecretRule("pin", "[0-9]{4}")
    word_rule = SecretRule("word", "[a-z]{4}")
    initial_rows = [("a", 1, "1234"), ("b", 1, "1234"), ("b", 2, "none")]
    assert scan([pin_rule], *initial_rows) == (2, [1, 1, 0])
    assert scan([pin_rule], *initial_rows, ("c", 1, "1234"), ("c", 2, "12 34")) == (
        3,
        [1, 1, 0, 1, 0],
    )
    assert scan([pin_rule, word_rule], *initial_rows) == (5, [1, 1, 1])
    assert scan([replace(pin_rule, pattern="[0-9]{2}"), word_rule], *initial_rows) == (
        7,
        [2, 2, 1],
    )


def test_failed_scan_leaves_ledger_unchanged(spark, ledger, monkeypatch):
    docs = create_documents_df(spark, [(1, HEX_SECRET)])
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(FileStore, "move")
        ledger.scan(docs)
    assert ledger.entries().isEmpty()
    assert len(ledger.scan(docs).first().secrets) == 1


def test_redaction_replaces_each_merged_span_with_one_mask(spark, ledger):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    expected_by_input = {
        f'😀 token = "{HEX_SECRET}" é': '😀 token = "#" é',
        f"{HEX_SECRET} and {HEX_SECRET}": "# and #",
        f"password=XYZ{HEX_SECRET}XYZ, AKIAMADEUPMADEUP0{HEX_SECRET}": "password=#, #",
        f"<{private_key}>": "<#>",
        HEX_SECRET.join(FILLERS): "#".join(FILLERS),
        "db://user:made-up@host eyJtYWRlIjoidXAifQ.eyJtYWRlIjoidXAifQ.c2ln": "db://user:#@host #",
    }
    result = redact_secrets(
        create_documents_df(spark, enumerate(expected_by_input)), ledger, mask="#"
    )
    assert_rows_equal(
        result.select("doc_id", "text"), enumerate(expected_by_input.values())
    )


def test_edge_case_rows_and_empty_input_pass_through_unchanged(
    odd_docs, no_docs, ledger
):
    assert_rows_equal(
        ledger.scan(odd_docs).select("doc_id", "secrets"),
        [(i, []) for i, _ in EDGE_CASE_ROWS],
    )
    assert_rows_equal(redact_secrets(odd_docs, ledger), map(tuple, odd_docs.collect()))
    assert redact_secrets(no_docs, ledger).isEmpty()
