"""Secret scanning tests. All keys, tokens and passwords are dummy values in realistic formats, not real credentials."""

import base64
import hashlib
import json
import random
import re
import textwrap
from collections import Counter

import pytest

from tapemill.llm.key_formats import is_signed_jwt, private_key_kind
from tapemill.llm.queries import secret_findings
from tapemill.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpora import documents, generate_text, collect_tuples


def random_bytes(size: int) -> bytes:
    return random.Random(size).randbytes(size)


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def encode_length_prefixed(*fields: bytes) -> bytes:
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def token(header, signature_size: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_size),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


RSA_PRIVATE_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    *(
        encode_der(2, random_bytes(size))
        for size in (257, 3, 256, 129, 129, 128, 128, 128)
    ),
)
ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
KEYS = {
    "rsa_private_key": RSA_PRIVATE_KEY,
    "dsa_private_key": encode_der(
        0x30, encode_der(2, b"\0"), *[encode_der(2, random_bytes(40))] * 5
    ),
    "ec_private_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA1, encode_der(3, random_bytes(53))),
    ),
    "pkcs8_private_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ALGORITHM_IDENTIFIER,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "encrypted_private_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, random_bytes(200)),
    ),
    "openssh_private_key": b"".join(
        [
            b"openssh-key-v1\0",
            encode_length_prefixed(b"none", b"none", b""),
            (1).to_bytes(4),
            encode_length_prefixed(random_bytes(51), random_bytes(136)),
        ]
    ),
}
PUBLIC_KEY = encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, random_bytes(33)))


def reference_base_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def find_secrets(spark, texts: list[str]) -> list[list[tuple[str, str]]]:
    scanned_rows = (
        scan_secrets(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(kind, row.text[start:end]) for kind, start, end in row.secrets]
        for row in scanned_rows
    ]


def test_findings_match_regex_reference(spark, sample_folder, sample_texts):
    findings = secret_findings(spark, sample_folder).collect()
    assert len(findings) == len(sample_texts) and any(row.spans for row in findings)
    for row in findings:
        spans = reference_base_spans(sample_texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        kind_counts = Counter(span[0] for span in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
            serialized_spans,
        )


def test_findings_start_assignment_spans_at_keyword(spark, tmp_path):
    cases = {
        f"😀 Token = '{'0' * 24}'": (1, 0, 1, "assign:2:35,hex:11:35"),
        f"passwd=short my_apikey:AKIA{'X' * 16}": (
            1,
            1,
            0,
            "assign:16:43,access:23:43",
        ),
        f"{'0' * 23}api_key=abcdef": (1, 0, 1, "hex:0:24,assign:23:37"),
        None: (0, 0, 0, ""),
    }
    documents(spark, list(enumerate(cases))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in cases.values()
    ]
    assert [
        row[1:]
        for row in secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    ] == expected


def test_base_patterns_at_boundary_values(spark):
    cases = {
        '😀é API_KEY\' :  "abc.12"': [("assign", "abc.12")],
        "passwd=abc12 token:token:abcdefg secret=\tabcdefg to\u212aen=abcdefg": [],
        f"AKIA{'X' * 15} xAKIA{'X' * 16}": [("access", "AKIA" + "X" * 16)],
        f"{'a' * 23} {'A' * 24} token={'0' * 24}": [
            ("assign", "0" * 24),
            ("hex", "0" * 24),
        ],
        generate_text(0, 100_000) + " secret=the-end": [("assign", "the-end")],
    }
    assert find_secrets(spark, list(cases)) == list(cases.values())


@pytest.mark.parametrize("kind, key", KEYS.items(), ids=KEYS)
def test_private_key_kind_rejects_truncated_keys_and_trailing_bytes(kind, key):
    assert private_key_kind(key) == kind and private_key_kind(key + b"\0") is None
    assert not any(private_key_kind(key[:size]) for size in range(len(key)))


def test_detects_each_key_in_unpadded_base64_list(spark):
    key, noise = (
        base64.b64encode(data).decode()
        for data in (KEYS["pkcs8_private_key"], random_bytes(48))
    )
    assert "=" not in key
    assert find_secrets(spark, [f"{key}\n{noise}\n{key} {key} end"]) == [
        [("pkcs8_private_key", key)] * 3
    ]


def test_detects_base64_encoded_pem_file(spark):
    def encode_pem_as_base64(*blocks: bytes) -> str:
        pem_blocks = (
            b"-----BEGIN KEY-----\n"
            + base64.encodebytes(block)
            + b"-----END KEY-----\n"
            for block in blocks
        )
        return base64.b64encode(b"".join(pem_blocks)).decode()

    encoded_files = {
        kind: encode_pem_as_base64(PUBLIC_KEY, key) for kind, key in KEYS.items()
    }
    cases = {
        f"key-data: {value}\nname: test": [(kind, value)]
        for kind, value in encoded_files.items()
    }
    cases |= {
        encode_pem_as_base64(PUBLIC_KEY): [],
        encode_pem_as_base64(RSA_PRIVATE_KEY[:-1]): [],
    }
    assert find_secrets(spark, list(cases)) == list(cases.values())


def test_detects_bare_wrapped_escaped_and_hex_keys(spark):
    cases = {}
    for kind, key in KEYS.items():
        lines = textwrap.wrap(base64.b64encode(key).decode(), 64)
        for separator in ("\n", "\r\n  ", "\\n"):
            cases[
                separator.join(["-----BEGIN KEY-----", *lines, "-----END KEY-----"])
            ] = [(kind, separator.join(lines))]
        cases[f"é {''.join(lines)} and more"] = [(kind, "".join(lines))]
        hex_key = key.hex().upper()
        cases[f"0x{hex_key};"] = [
            (kind, hex_key),
            *(("hex", digits) for digits in re.findall("[0-9]{24,}", hex_key)),
        ]
    assert find_secrets(spark, list(cases)) == list(cases.values())


def test_no_false_positives_on_key_like_data(spark):
    nested_der = b""
    for _ in range(2000):
        nested_der = encode_der(0x30, nested_der)
    wrong_inner_length = RSA_PRIVATE_KEY[:10] + b"\x02" + RSA_PRIVATE_KEY[11:]
    blobs = [
        PUBLIC_KEY,
        wrong_inner_length,
        nested_der,
        b"\x30" + random_bytes(300),
        encode_der(0x30) + random_bytes(60),
    ]
    texts = [base64.b64encode(blob).decode() for blob in blobs] + [
        "MA" * 200_000,
        "eyJ" * 200_000,
        "M" + "A" * 40,
    ]
    assert find_secrets(spark, texts) == [[]] * len(texts)


def test_jwt_algorithm_must_match_signature_length(spark):
    signed_jwts = [
        token({"alg": "HS256"}, 32),
        token({"typ": "JWT", "alg": "RS256"}, 256),
    ]
    assert find_secrets(spark, [f"Bearer {token}." for token in signed_jwts]) == [
        [("signed_token", token)] for token in signed_jwts
    ]
    for header, signature_size in [
        ({"alg": "HS256"}, 48),
        ({"alg": "none"}, 32),
        ({"alg": []}, 32),
        ({}, 32),
        (["alg"], 32),
    ]:
        assert not is_signed_jwt(token(header, signature_size))


def test_redaction_merges_overlapping_secrets_and_leaves_no_findings(spark):
    text = f"é token={'a' * 30}-x, AKIA{'B' * 16} and {token({'alg': 'ES256'}, 64)}"
    redacted_df = redact_secrets(documents(spark, [(1, text)]))
    assert collect_tuples(scan_secrets(redacted_df), "text", "secrets") == [
        ("é token=[SECRET], [SECRET] and [SECRET]", [])
    ]


def test_leaves_edge_case_rows_unchanged(awkward):
    rows, docs = awkward
    assert collect_tuples(scan_secrets(docs), "secrets") == [([],)] * len(rows)
    assert Counter(collect_tuples(redact_secrets(docs), "doc_id", "text")) == Counter(
        rows
    )
