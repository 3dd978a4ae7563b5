"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

import hashlib
import random
import re
from string import ascii_letters, ascii_lowercase, digits

import pyarrow as pa
import pytest

from pacemark.llm import recipe
from pacemark.llm.jobs import secret_findings
from pacemark.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_edge_case_documents,
    generate_documents,
)

HIGH_ENTROPY_KEY = "q7Zx0KpV3mWc9RtYb2LhN8dF"


@pytest.fixture(scope="module")
def scanner():
    return recipe.load_scanner()


def by_patterns(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        ("assign", *m.span(2))
        for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 12
    ]
    findings += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    findings += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(findings, key=lambda secret: secret[1])


def test_scanner_matches_reference_regexes(scanner):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "toKen",
        "=",
        " = ",
        ":",
        '"',
        " ",
        "é\U0001f600",
        "AKIA",
    ]
    fragments += ["0123456", "abcdef012", "XYZ4567", "secret: "]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(4000)]
    findings = scanner.scan_all(pa.array(texts))
    assert [
        [tuple(s) for s in secrets if s.kind != "random"] for secrets in findings
    ] == list(map(by_patterns, texts))


def test_random_strings_are_detected_by_tokenization(scanner):
    rng = random.Random(1)
    for alphabet in (
        ascii_letters + digits + "+/",
        ascii_lowercase + digits,
        ascii_letters,
    ):
        keys = [
            "".join(rng.choices(alphabet, k=rng.randint(24, 48))) for _ in range(300)
        ]
        detected = [
            scanner.scan(f"é use {key} here") == [("random", 6, 6 + len(key))]
            for key in keys
        ]
        assert sum(detected) >= 0.95 * len(keys)


@pytest.mark.parametrize(
    "harmless",
    [
        "123e4567-e89b-12d3-a456-426614174000",
        "9233A8ECF7C5B09FE5949719B6B82BC439E9329B",
        f"sha384-{HIGH_ENTROPY_KEY}",
        f"sha1:{HIGH_ENTROPY_KEY}",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractSingletonProxyFactoryBean",
        "XMLHttpRequestEventTarget2",
        "MAX_RETRIES_PER_SHARD_V2",
        "/var/lib/x86_64/123e4567-e89b-12d3-a456-426614174000/run",
        "Donaudampfschifffahrtsgesellschaft",
        "=" * 40 + "-" * 40,
    ],
)
def test_digests_and_identifiers_are_not_flagged(scanner, harmless):
    assert scanner.scan(f"see {harmless} for more") == []


def test_findings_and_redaction_cover_full_text_without_false_positives(
    spark, scanner, tmp_path
):
    filler = "\U0001f600 " * 200_000
    secret_text = f'token = "0123456789abcdef" and AKIA{"A1" * 8}, then {filler}{HIGH_ENTROPY_KEY}'
    clean_docs = generate_documents(50) + generate_edge_case_documents()
    docs_df = create_df(spark, [*clean_docs, (77_777, secret_text, "a")])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    base_spans = "assign:0:25,hex:9:25,access:31:51"
    spans = f"{base_spans},random:{len(secret_text) - 24}:{len(secret_text)}"
    expected = [
        (doc_id, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0)
        for doc_id, _, _ in clean_docs
    ]
    expected.append(
        (77_777, 1, 1, 1, hashlib.sha256(base_spans.encode()).hexdigest(), spans, 1)
    )
    assert to_multiset(secret_findings(spark, str(tmp_path))) == to_multiset(expected)

    redacted_df = redact_secrets(docs_df, scanner)
    expected_text = f'token = "[REDACTED]" and [REDACTED], then {filler}[REDACTED]'
    assert redacted_df.dtypes == docs_df.dtypes
    assert to_multiset(redacted_df.select("doc_id", "text", "source")) == to_multiset(
        [*clean_docs, (77_777, expected_text, "a")]
    )


def test_report_lists_full_match_spans_and_applies_min_length_to_value_only(
    spark, tmp_path
):
    spans_by_text = {
        "é\U0001f600 API_Key' : 'hunter2hunter'": "assign:3:28",
        "password = elevenchars": "",
        "passwd=twelve_chars": "assign:0:19",
        f"secret={'AKIA' + 'B' * 14}": "assign:0:25,access:7:25",
        f"{'0' * 15}apikey=twelve_chars": "hex:0:16,assign:15:34",
    }
    create_df(
        spark, [(n, text, "a") for n, text in enumerate(spans_by_text)]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    report = (
        secret_findings(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("spans", "base_sha256")
        .collect()
    )
    assert report == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in spans_by_text.values()
    ]


def test_empty_input_produces_no_findings(spark, scanner):
    assert find_secrets(create_df(spark, []), scanner).collect() == []
