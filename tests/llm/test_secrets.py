"""Test secret detection against a brute-force pairwise search. All credentials here are fake."""

from __future__ import annotations

import random
import re

from assayer.llm import queries, secrets
from assayer.llm.secrets import PLACEHOLDER, SECRET
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    make_corpus,
    in_order,
    uses_python_workers,
    sha256,
    stored,
    with_conflicting_columns,
)

ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2
BASE64 = "MadeUp/Key" * 4


def reference_findings(text: str, max_distance: int) -> list[tuple]:
    candidates = sorted(
        (match.start(rule.group), rule_index, match.end(rule.group), rule)
        for rule_index, rule in enumerate(secrets.RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.group]) >= rule.shortest
    )
    strong_spans = [(start, end) for start, _, end, rule in candidates if not rule.weak]
    paragraph_breaks = [match.start() for match in re.finditer(r"\n[ \t\r]*\n", text)]
    candidates = [
        (start, end, rule, sum(offset < start for offset in paragraph_breaks))
        for start, _, end, rule in candidates
        if not (
            rule.weak
            and any(
                strong_start <= start and end <= strong_end
                for strong_start, strong_end in strong_spans
            )
        )
    ]

    def is_complementary(other: secrets.Rule, rule: secrets.Rule) -> bool:
        return other.role != rule.role and (
            SECRET in (other.role, rule.role) or not other.weak
        )

    findings = []
    for start, end, rule, paragraph in candidates:
        nearby_rules = [
            other
            for other_start, other_end, other, other_paragraph in candidates
            if other_paragraph == paragraph
            and max(other_start - end, start - other_end) <= max_distance
        ]
        if (
            linked := any(is_complementary(other, rule) for other in nearby_rules)
        ) or not rule.weak:
            findings.append((start, end, rule.kind, rule.role, rule.weak, linked))
    return findings


def test_weak_matches_require_complementary_match_in_same_paragraph(spark):
    cases = {
        f"{BASE64} alone": [],
        f"{ACCESS} {BASE64}": ["access", "base64"],
        f"{ACCESS}\n\n{BASE64}": ["access"],
        f"{ACCESS}{' ' * 256}{BASE64}": ["access", "base64"],
        f"{ACCESS}{' ' * 257}{BASE64}": ["access", "base64"],
        "user=sam at https://db.example.com/x": [],
        "user=sam pwd=b!rd at https://db.example.com/x": [
            "account",
            "passphrase",
            "endpoint",
        ],
        f'TOKEN = "{HEX}"': ["assign", "hex"],
        "token=secret: abcdefghij": [],
    }
    rows = in_order(secrets.find_secrets(make_corpus(spark, cases)))
    assert [[finding.kind for finding in row.findings] for row in rows] == list(
        cases.values()
    )


def test_matches_link_at_any_distance_but_not_across_paragraphs(spark):
    gap = "\nand so on " * 5000
    texts = [
        f"{ACCESS}{gap}{BASE64}",
        f"{BASE64}{gap}{ACCESS}",
        f"user=sam{gap}pwd=b!rd",
        f"{ACCESS}{gap}\n\n{BASE64}",
    ]
    scanned_rows = in_order(secrets.find_secrets(make_corpus(spark, texts)))
    assert [row.findings for row in scanned_rows] == [
        reference_findings(text, len(text)) for text in texts
    ]
    redacted_rows = in_order(secrets.redact_secrets(make_corpus(spark, texts)))
    assert [row.text.count(PLACEHOLDER) for row in redacted_rows] == [2, 2, 2, 1]


def test_findings_and_redaction_match_reference_on_random_texts(spark):
    rng = random.Random(1)
    fragments = [
        ACCESS,
        HEX,
        BASE64,
        "Secret",
        "=",
        ": '",
        "pwd=ab#d",
        "user:kim",
        "host=a.b",
        "x://h.example/p",
    ]
    fragments += ["api_key", " ", " ", " ", "\n", "\n\n", "🙂é", "wxyz", "~" * 300]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    scanned_rows = in_order(secrets.find_secrets(make_corpus(spark, texts), reach=20))
    redacted_rows = in_order(
        secrets.redact_secrets(make_corpus(spark, texts), reach=20)
    )
    for text, row, redacted_row in zip(texts, scanned_rows, redacted_rows, strict=True):
        assert row.findings == reference_findings(text, 20)
        secret_offsets = {
            offset
            for finding in row.findings
            for offset in range(finding.start, finding.end)
        }
        masked_text = "".join(
            "\0" if offset in secret_offsets else char
            for offset, char in enumerate(text)
        )
        assert redacted_row.text == re.sub("\0+", PLACEHOLDER, masked_text)


def test_redaction_handles_edge_case_rows_and_many_secrets(spark):
    docs_df = with_conflicting_columns(
        make_corpus(spark, [*EDGE_CASE_TEXTS, f"é {ACCESS} " * 20_000, "f" * 1_000_000])
    )
    rows = in_order(secrets.redact_secrets(docs_df.union(docs_df)))
    assert [row.text for row in rows[::2]] == [
        *EDGE_CASE_TEXTS,
        f"é {PLACEHOLDER} " * 20_000,
        PLACEHOLDER,
    ]
    assert rows[::2] == rows[1::2]
    assert conflicting_columns_preserved(rows)


def test_report_on_sample_documents_matches_reference_without_python_workers(
    spark, medium_dir
):
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    report_df = queries.secret_findings(spark, medium_dir)
    texts = {doc["doc_id"]: doc["text"] for doc in stored(medium_dir, "documents")}
    for row in report_df.collect():
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                rules.items()
            )
            for match in re.finditer(pattern, texts[row.doc_id], re.ASCII)
            if len(match[group]) >= min_length
        )
        assert list(row[1:4]) == [
            sum(rule_index == i for _, rule_index, _ in spans) for i in range(3)
        ]
        assert row.base_sha256 == sha256(",".join(span_str for *_, span_str in spans))
        assert {span_str for *_, span_str in spans} <= set(row.spans.split(","))
    assert not uses_python_workers(report_df)


def test_report_spans_full_assignment_when_value_meets_min_length(spark, tmp_path):
    cases = {
        f'🙂 Token = "{HEX}"': "assign:2:43,hex:11:43",
        "password = 1234567": "",
        "apikey:12345678": "assign:0:15",
    }
    docs_df = spark.createDataFrame(
        list(enumerate(cases)), "doc_id bigint, text string"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    assert [(row.spans, row.base_sha256) for row in rows] == [
        (spans, sha256(spans)) for spans in cases.values()
    ]
