"""Tests for secret scanning, using Python regular expressions as the reference. All credentials here are fake."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from roadledger.llm import queries
from roadledger.llm.secret_scan import redact_secrets, scan_secrets
from roadledger.session import create_small_dataframe
from roadledger.sources.tables import read_table, write_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    rows,
)

HEX_SECRET = "3fa9c01b77de4a6290bc15e8"
ACCESS_KEY = "AKIA" + "Q7MADEUP4TESTS9Z"
PROVIDER_TOKEN = "ghp_" + "madeUp4Tests9Qz7Lk2Vb8Xn"
HIGH_ENTROPY_SECRET = "madeUp4Tests9Qz7Lk2Vb8Xn5Rw3Jh6Gy0"
BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_base_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def assert_base_spans(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    result = queries.secret_spans(spark, data_dir).collect()
    assert len(result) == len(texts)
    for row in result:
        expected = find_base_spans(texts[row.doc_id])
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in expected) for kind, *_ in BASE_RULES
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        ] == expected


def test_sample_spans_match_reference(spark, sample_dir):
    assert_base_spans(spark, sample_dir)


def test_handles_overlapping_matches_near_misses_and_edge_case_texts(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "token",
        "API_Key",
        "paſſword",
        "to\u212aen",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "abc",
        "AKIA",
    ]
    fragments += [
        HEX_SECRET,
        HEX_SECRET[1:],
        ACCESS_KEY,
        ACCESS_KEY[:-1],
        "secret=",
        "passwd:",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=12)) for _ in range(500)),
        "token=token: abcdefg",
    ]
    write_table(
        documents(
            spark, [*texts, f"{generate_text(1, 150_000)} é " + f"{HEX_SECRET} " * 5000]
        ),
        str(tmp_path),
        "documents",
    )
    assert_base_spans(spark, str(tmp_path))


def test_assignment_span_covers_name_and_value(spark, tmp_path):
    texts = [
        f'😀 token = "{HEX_SECRET}"',
        "my Password: letmein, passwd=short",
        f"{HEX_SECRET}api_key={ACCESS_KEY}",
        f"secret: {HIGH_ENTROPY_SECRET}",
    ]
    write_table(documents(spark, texts), str(tmp_path), "documents")
    assert rows(
        queries.secret_spans(spark, str(tmp_path)).select("doc_id", "spans")
    ) == [
        (0, "assign:2:35,hex:11:35"),
        (1, "assign:3:20"),
        (2, "hex:0:25,assign:24:52,access:32:52"),
        (3, "assign:0:42"),
    ]
    secrets = scan_secrets(documents(spark, texts[:1])).first().secrets
    assert [texts[0][secret.value_start : secret.end] for secret in secrets] == [
        HEX_SECRET,
        HEX_SECRET,
    ]


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    multi_owner_rows = [
        (i, f"{PROVIDER_TOKEN} {ACCESS_KEY} {i}", f"owner{i % 3}") for i in range(5)
    ]
    single_owner_rows = [
        (10 + i, f"{PROVIDER_TOKEN}2 {HIGH_ENTROPY_SECRET} password=letmein {i}", "one")
        for i in range(9)
    ]
    docs_df = create_small_dataframe(
        spark,
        [
            *multi_owner_rows,
            *single_owner_rows,
            single_owner_rows[0],
            (20, "Ab" * 30, None),
        ],
        DOCUMENTS_SCHEMA,
    )
    secrets_by_doc = dict(scan_secrets(docs_df).collect())
    findings = {
        doc_id: [(s.kind, s.status, s.owners, s.repositories) for s in secrets]
        for doc_id, secrets in secrets_by_doc.items()
    }
    assert findings[0] == [("access", "example", 3, 5)]
    assert findings[10] == [
        ("provider", "live", 1, 9),
        ("random", "live", 1, 9),
        ("assign", "weak", 1, 9),
    ]
    assert findings[20] == []


def test_redaction_masks_only_secret_values_and_preserves_columns(spark):
    redactions = {
        f'😀 token = "{HEX_SECRET}" é {ACCESS_KEY}': '😀 token = "<SECRET>" é <SECRET>',
        f"{HEX_SECRET} secret:x.{HEX_SECRET}.{ACCESS_KEY}.y\nend": "<SECRET> secret:<SECRET>\nend",
        "token = short": "token = short",
        "": "",
        None: None,
    }
    texts = [*redactions, *redactions]
    ids = [None, 1, 1, 2, 3] * 2
    extra_columns = {
        name: F.lit(-1) for name in ("n_chars", "key", "masked", "secrets")
    }
    docs_df = documents(spark, texts, ids).withColumns(extra_columns)
    redacted_df = redact_secrets(docs_df, length_column="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    lengths = [
        -1 if redactions[text] == text else len(redactions[text]) for text in texts
    ]
    expected = [
        (doc_id, redactions[text], "web", length, -1, -1, -1)
        for doc_id, text, length in zip(ids, texts, lengths)
    ]
    assert sorted(rows(redacted_df), key=str) == sorted(expected, key=str)
    assert scan_secrets(redacted_df, carry=["secrets", "key"]).distinct().collect() == [
        (-1, [])
    ]
