import base64
import hashlib
import json
import re
import textwrap

import pyarrow.parquet
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcellar.llm.key_formats import parse_private_key
from starcellar.llm.queries import secret_findings
from starcellar.llm.secret_scan import scan_secrets
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    with_conflicting_columns,
)

# All keys, tokens and passwords in this module are synthetic test data, not real credentials.


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_der_integers(*numbers):
    return b"".join(
        encode_der(2, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    )


def encode_ssh_strings(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def b64(data):
    return base64.b64encode(data).decode()


def make_jwt(header, signature_length):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        bytes(range(signature_length)),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 2**521 - 1, 2**607 - 1
RSA = encode_der(0x30, encode_der_integers(0, P * Q, 65537, 3, P, Q, 5, 7, 11))
EC = encode_der(0x30, encode_der_integers(1), encode_der(4, bytes(range(32))))
ED25519 = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
PKCS8 = encode_der(
    0x30,
    encode_der_integers(0),
    ED25519,
    encode_der(4, encode_der(4, bytes(range(32)))),
)
ENCRYPTED = encode_der(
    0x30,
    encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
    encode_der(4, bytes(48)),
)
OPENSSH = (
    b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(encode_ssh_strings(b"ssh-ed25519"), b"samesame...")
)
RSA_LINES = "\n".join(textwrap.wrap(b64(RSA), 64))
PEM = f"-----BEGIN RSA PRIVATE KEY-----\n{RSA_LINES}\n-----END RSA PRIVATE KEY-----"

SECRETS = [
    ("rsa_key", RSA_LINES),
    ("rsa_key", RSA_LINES.replace("\n", "\\n")),
    ("rsa_key", RSA_LINES.replace("\n", "\r\n    ")),
    ("ec_key", b64(EC)),
    ("ec_key", EC.hex().upper()),
    ("dsa_key", b64(encode_der(0x30, encode_der_integers(0, 2 * P + 1, P, 2, 3, 5)))),
    ("pkcs8_key", b64(PKCS8)),
    ("encrypted_key", b64(ENCRYPTED)),
    ("openssh_key", b64(OPENSSH)),
    ("signed_token", make_jwt({"alg": "HS256", "typ": "JWT"}, 32)),
    ("signed_token", make_jwt({"alg": "RS256"}, 256)),
    ("wrapped", b64(PEM.encode())),
]
NON_SECRETS = [
    b64(RSA[:-9]),
    b64(encode_der(0x30, encode_der_integers(0, P * Q + 2, 65537, 3, P, Q, 5, 7, 11))),
    b64(encode_der(0x30, encode_der_integers(1), b"\x04\x21" + bytes(32))),
    b64(encode_der(0x30, ED25519, encode_der(3, bytes(33)))),
    b64(OPENSSH.replace(b"samesame", b"sameelse")),
    b64(b"an ordinary sentence that someone happened to encode"),
    make_jwt({"alg": "HS256"}, 33),
    make_jwt({"typ": "JWT", "kid": "1"}, 32),
    make_jwt(["alg", "HS256"], 32),
]
CONTEXTS = [("é😀 ", ", and so on"), ("", ""), ('"-----\\n', '\\n-----"')]


@pytest.fixture(scope="module")
def confirmed(spark):
    values = [*(value for _, value in SECRETS), *NON_SECRETS]
    texts = [prefix + value + suffix for value in values for prefix, suffix in CONTEXTS]
    texts += [f"{b64(PKCS8)} follows", f"{'x' * 50}\n{b64(EC)}"]
    return {
        row.text: row
        for row in scan_secrets(make_corpus(spark, enumerate(texts))).collect()
    }


@pytest.mark.parametrize(("kind", "value"), SECRETS, ids=[kind for kind, _ in SECRETS])
def test_structurally_valid_secret_is_confirmed(confirmed, kind, value):
    for prefix, suffix in CONTEXTS:
        row = confirmed[prefix + value + suffix]
        assert row.confirmed == [(kind, len(prefix), len(prefix + value))]
        assert row.redacted_text == f"{prefix}[{kind.upper()}]{suffix}"


def test_non_secrets_are_not_confirmed(confirmed):
    assert [confirmed[non_secret].confirmed for non_secret in NON_SECRETS] == [
        []
    ] * len(NON_SECRETS)


def test_key_span_excludes_adjacent_words(confirmed):
    assert confirmed[f"{b64(PKCS8)} follows"].redacted_text == "[PKCS8_KEY] follows"
    assert confirmed[f"{'x' * 50}\n{b64(EC)}"].redacted_text == f"{'x' * 50}\n[EC_KEY]"


def test_key_is_confirmed_regardless_of_line_width_or_prefix(spark):
    values = {
        "rsa_key": b64(RSA),
        "ec_key": EC.hex(),
        "openssh_key": b64(OPENSSH),
        "wrapped": b64(PEM.encode()),
    }
    expected = {}
    for kind, value in values.items():
        for width in (7, 16, 32, 64):
            lines = "\n".join(textwrap.wrap(value, width))
            for prefix in ("", "here it is ", f"{'A' * 41}\n"):
                expected[f"{prefix}{lines}, and so on"] = [
                    (kind, len(prefix), len(prefix + lines))
                ]
    lines = "\n".join(textwrap.wrap(b64(PKCS8), 40))
    expected[f"{lines}\n{lines}"] = [
        ("pkcs8_key", 0, len(lines)),
        ("pkcs8_key", len(lines) + 1, 2 * len(lines) + 1),
    ]
    assert {
        row.text: row.confirmed
        for row in scan_secrets(make_corpus(spark, enumerate(expected))).collect()
    } == expected


@settings(database=None, deadline=None)
@given(
    st.sampled_from([RSA, EC, PKCS8, ENCRYPTED, OPENSSH]),
    st.integers(0, 60),
    st.binary(max_size=3),
)
def test_parsing_truncated_or_corrupted_keys_does_not_raise(key, offset, replacement):
    assert parse_private_key(key[: offset % len(key)]) is None
    parse_private_key(key[:offset] + replacement + key[offset + 1 :])


def reference_spans(text):
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_regex, text, re.ASCII | re.IGNORECASE)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    return spans + [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]


def test_suspected_secrets_in_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        '😀 API_KEY\' : "abc123" passwd=short token: token: abcdef paſſword=abcdefg toKen=abcdefg',
        f"AKIA{'A' * 15} AKIA{'B' * 16} {'a' * 23} secret={'f' * 24}",
        "A" * 1_000_000 + " password=hunter22",
    ]
    rows = scan_secrets(
        with_conflicting_columns(
            make_corpus(spark, [(None, text) for text in texts * 2])
        )
    ).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert row.suspected == reference_spans(row.text or "")
        assert (row.redacted_text == row.text) == (not row.suspected)
        assert [row[name] for name in CONFLICTING_COLUMNS] == ["extra"] * len(
            CONFLICTING_COLUMNS
        )
    assert scan_secrets(make_corpus(spark, [])).collect() == []


def test_report_matches_reference_regexes(spark, sample):
    report = collect_by_id(secret_findings(spark, sample))
    for doc in pyarrow.parquet.read_table(f"{sample}/documents.parquet").to_pylist():
        spans = sorted(reference_spans(doc["text"]), key=lambda span: span[1])
        expected_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [expected_spans.count(kind) for kind in ("assign", "access", "hex")]
        assert report[doc["doc_id"]][1:6] == (
            *counts,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        )
