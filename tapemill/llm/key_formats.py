"""Detect private keys and signed JWTs by their structure. Certificates and public keys are not treated as secrets."""

import base64
import json
import re

# ASN.1 DER tags (ITU-T X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_FLAG = 0x20
_MAX_NESTING_DEPTH = 16

# Password-based encryption OIDs start with the PKCS #5 or PKCS #12 prefix.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Captures the base64 body of a PEM block in a key or certificate file (RFC 7468).
_PEM_BLOCK_RE = re.compile(
    r"-----BEGIN [A-Z ]+-----([A-Za-z0-9+/\s]*+)[=\s]*+-----END ", re.ASCII
)

# Minimum and maximum JWT signature size in bytes, by algorithm (RFC 7518, 8037 and 8812).
_SIGNATURE_SIZES = {
    "HS256": (32, 32),
    "HS384": (48, 48),
    "HS512": (64, 64),
    "ES256": (64, 64),
    "ES256K": (64, 64),
    "ES384": (96, 96),
    "ES512": (132, 132),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), (128, 2048)
    ),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding."""
    unpadded = text.rstrip("=")
    return base64.urlsafe_b64decode(unpadded + "=" * (-len(unpadded) % 4))


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple[int, bytes]]:
    """Parse DER data into ``(tag, content)`` pairs. Declared lengths must consume the data exactly at every level."""
    elements, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length >= 0x80:
            num_length_bytes = length - 0x80
            length = int.from_bytes(data[offset : offset + num_length_bytes])
            offset = offset + num_length_bytes
        content = data[offset : offset + length]
        offset = offset + length
        if offset > len(data) or depth > _MAX_NESTING_DEPTH:
            raise ValueError("An element overruns its container.")
        if tag & _DER_CONSTRUCTED_FLAG:
            _parse_der_elements(content, depth + 1)
        elements.append((tag, content))
    return elements


def _detect_der_key_format(data: bytes) -> str | None:
    ((outer_tag, body),) = _parse_der_elements(data)
    if outer_tag != _SEQUENCE:
        return None
    tags, values = zip(*_parse_der_elements(body))
    version = int.from_bytes(values[0]) if tags[0] == _INTEGER else None
    if version in (0, 1) and tags[:9] == (_INTEGER,) * 9:
        return "rsa_private_key"
    if version == 0 and tags == (_INTEGER,) * 6:
        return "dsa_private_key"
    if version == 1 and tags[:2] == (_INTEGER, _OCTETS) and 20 <= len(values[1]) <= 72:
        return "ec_private_key"
    if version in (0, 1) and tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS):
        (first_tag, _), *_ = _parse_der_elements(values[1])
        return (
            "pkcs8_private_key"
            if first_tag == _OBJECT_ID and len(_parse_der_elements(values[2])) == 1
            else None
        )
    if tags == (_SEQUENCE, _OCTETS):
        (first_tag, scheme_oid), *_ = _parse_der_elements(values[0])
        return (
            "encrypted_private_key"
            if first_tag == _OBJECT_ID and scheme_oid.startswith(_PBE_OID_PREFIXES)
            else None
        )
    return None


def _is_openssh_key(data: bytes) -> bool:
    """Check for three length-prefixed encryption fields, a key count of 1, then length-prefixed public and private keys."""

    def skip_fields(offset: int, num_fields: int) -> int:
        for _ in range(num_fields):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    count_offset = skip_fields(len(_OPENSSH_MAGIC), 3)
    # Authenticated ciphers append a 16-byte tag.
    return int.from_bytes(data[count_offset : count_offset + 4]) == 1 and len(
        data
    ) - skip_fields(count_offset + 4, 2) in (0, 16)


def private_key_kind(data: bytes) -> str | None:
    """Return the key format if ``data`` is a complete private key with no trailing bytes, otherwise None."""
    if data.startswith(_OPENSSH_MAGIC):
        return "openssh_private_key" if _is_openssh_key(data) else None
    try:
        return _detect_der_key_format(data)
    except ValueError:
        return None


def _decode_base64(encoded: str) -> bytes:
    """Decode base64, returning empty bytes if the input length is invalid."""
    return b"" if len(encoded.rstrip("=")) % 4 == 1 else decode_base64(encoded)


def detect_base64_key_format(encoded: str) -> str | None:
    """Return the format of a base64-encoded private key, either raw or a whole PEM file with no trailing data."""
    data = _decode_base64(encoded)
    if not data.rstrip().endswith(b"-----"):
        return private_key_kind(data)
    blocks = (
        _decode_base64("".join(block.split()))
        for block in _PEM_BLOCK_RE.findall(data.decode("latin-1"))
    )
    return next(filter(None, map(private_key_kind, blocks)), None)


def is_signed_jwt(text: str) -> bool:
    """Check for three base64 segments: a JSON header naming an algorithm, a payload, and a signature of matching size."""
    try:
        header, _, signature = map(decode_base64, text.split("."))
        min_size, max_size = _SIGNATURE_SIZES[json.loads(header)["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    return min_size <= len(signature) <= max_size
