"""Detect private keys and signed tokens by their structure.

Supports RFC 8017 (RSA), RFC 5915 (elliptic curves), RFC 5958 (PKCS #8), RFC 7515 (signed tokens) and OpenSSH key
files. Certificates and public keys are also well-formed, but they are not secrets and match none of these formats.
"""

import base64
import json
from typing import NamedTuple

# DER tags.
INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
# OID prefixes for password-based encryption: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.
PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
OPENSSH_MAGIC = b"openssh-key-v1\0"
# Signature sizes in bytes for each token algorithm. An RSA signature is the size of the modulus.
SIGNATURE_SIZES = {
    **{"HS256": [32], "HS384": [48], "HS512": [64]},
    **{
        "ES256": [64],
        "ES256K": [64],
        "ES384": [96],
        "ES512": [132],
        "EdDSA": [64, 114],
    },
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 1025)
    ),
}


class PrivateKeyInfo(NamedTuple):
    kind: str
    size: int
    """Encoded size in bytes, according to the key's length fields."""


def parse_private_key(data: bytes, start: int = 0) -> PrivateKeyInfo | None:
    """Parse the private key at offset ``start``. Return None if there is none or its nested lengths are inconsistent."""
    try:
        return (
            _parse_openssh_key(data, start)
            if data.startswith(OPENSSH_MAGIC, start)
            else _parse_der_key(data, start)
        )
    except ValueError:
        return None


def is_signed_token(token: str) -> bool:
    """Check that ``header.payload.signature`` has a JSON header naming an algorithm, and a matching signature size."""
    try:
        header, _, signature = (
            base64.urlsafe_b64decode(part + "==") for part in token.split(".")
        )
        return len(signature) in SIGNATURE_SIZES[json.loads(header)["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


class _LengthPrefixedReader:
    """Reader for length-prefixed values. Raises ``ValueError`` if a length overruns the enclosing buffer."""

    def __init__(self, data: bytes, offset: int = 0):
        self.data, self.at = data, offset

    def take(self, size: int) -> bytes:
        if self.at + size > len(self.data):
            raise ValueError("A length overruns its container")
        self.at += size
        return self.data[self.at - size : self.at]

    def number(self, size: int) -> int:
        return int.from_bytes(self.take(size))

    def ssh_string(self) -> bytes:
        return self.take(self.number(4))

    def der_value(self) -> tuple[int, bytes]:
        tag, size = self.take(2)
        return tag, self.take(self.number(size & 0x7F) if size & 0x80 else size)


def _parse_der_values(data: bytes) -> tuple[list[int], list[bytes]]:
    """Parse all of ``data`` as consecutive DER values and return their tags and contents."""
    reader, values = _LengthPrefixedReader(data), []
    while reader.at < len(data):
        values.append(reader.der_value())
    return [tag for tag, _ in values], [content for _, content in values]


def _parse_der_key(data: bytes, start: int) -> PrivateKeyInfo | None:
    reader = _LengthPrefixedReader(data, start)
    tag, content = reader.der_value()
    kind = _classify_der_key(*_parse_der_values(content)) if tag == SEQUENCE else None
    return PrivateKeyInfo(kind, reader.at - start) if kind else None


def _classify_der_key(tags: list[int], values: list[bytes]) -> str | None:
    if tags == [SEQUENCE, OCTET_STRING]:
        return (
            "encrypted_key"
            if _parse_algorithm_oid(values[0]).startswith(PBE_OID_PREFIXES)
            else None
        )
    if tags[:1] != [INTEGER] or values[0] not in (b"\0", b"\1"):
        return None
    if tags[:9] == [INTEGER] * 9:
        modulus, p, q = (int.from_bytes(values[index]) for index in (1, 4, 5))
        return "rsa_key" if 1 < p * q <= modulus and modulus % (p * q) == 0 else None
    if tags == [INTEGER] * 6:
        p, q = map(int.from_bytes, values[1:3])
        return "dsa_key" if 1 < q < p and (p - 1) % q == 0 else None
    if tags[:2] == [INTEGER, OCTET_STRING]:
        return "ec_key" if values[0] == b"\1" and 20 <= len(values[1]) <= 72 else None
    if tags[:3] == [INTEGER, SEQUENCE, OCTET_STRING]:
        inner_tags, _ = _parse_der_values(values[2])
        return (
            "pkcs8_key"
            if _parse_algorithm_oid(values[1]) and len(inner_tags) == 1
            else None
        )
    return None


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    tags, values = _parse_der_values(identifier)
    return values[0] if tags[:1] == [OBJECT_ID] else b""


def _parse_openssh_key(data: bytes, start: int) -> PrivateKeyInfo | None:
    reader = _LengthPrefixedReader(data, start)
    reader.take(len(OPENSSH_MAGIC))
    cipher, _, _ = (reader.ssh_string() for _ in range(3))
    key_types = [
        _LengthPrefixedReader(reader.ssh_string()).ssh_string()
        for _ in range(reader.number(4))
    ]
    private_section = _LengthPrefixedReader(reader.ssh_string())
    # An unencrypted private section starts with two identical check integers.
    is_valid = cipher != b"none" or private_section.take(4) == private_section.take(4)
    return (
        PrivateKeyInfo("openssh_key", reader.at - start)
        if key_types and is_valid
        else None
    )
