"""Structural detection of private keys and signed JSON Web Tokens."""

from __future__ import annotations

import base64
import json

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature lengths in bytes for each JSON Web Signature algorithm (RFC 7518 and 8037).
_RSA_SIGNATURE_LENGTHS = range(128, 1025)
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
} | {
    f"{family}{bits}": _RSA_SIGNATURE_LENGTHS
    for family in ("RS", "PS")
    for bits in (256, 384, 512)
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, with or without padding. Raises ValueError on invalid input."""
    text = text.rstrip("=")
    return base64.b64decode(
        text + "=" * (-len(text) % 4), altchars=b"-_", validate=True
    )


def detect_private_key_type(data: bytes) -> str | None:
    """Return ``rsa_key``, ``dsa_key``, ``ec_key``, ``pkcs8_key`` or ``ssh_key`` if ``data`` is exactly one such key.

    Returns None for public keys, certificates and keys with inconsistent length fields.
    """
    try:
        return (
            _detect_openssh_key_type(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_key_type(memoryview(data))
        )
    except (ValueError, IndexError):
        return None


def is_signed_jwt(text: str) -> bool:
    """Check that ``header.payload.signature`` has a JSON header whose algorithm matches the signature length."""
    try:
        header, _, signature = map(from_base64, text.split("."))
        return len(signature) in _SIGNATURE_BYTES[json.loads(header)["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def _detect_der_key_type(data: memoryview) -> str | None:
    if data[0] != _SEQUENCE:
        return None
    ((_, body),) = _parse_der_values(data)
    stack = [body]
    while stack:
        stack += [
            content for tag, content in _parse_der_values(stack.pop()) if tag & 0x20
        ]
    fields = _parse_der_values(body)
    tags = [tag for tag, _ in fields]
    has_version = tags[0] == _INTEGER and fields[0][1] in (b"\0", b"\1")
    if has_version and tags[:9] == [_INTEGER] * 9:
        return "rsa_key"
    if has_version and tags == [_INTEGER] * 6:
        return "dsa_key"
    if has_version and tags[1] == _OCTETS and len(fields[1][1]) >= 20:
        return "ec_key"
    # PKCS #8 stores an algorithm identifier followed by the key. The encrypted form has no leading version field.
    (algorithm_tag, algorithm), (key_tag, key) = fields[1:3] if has_version else fields
    has_algorithm_oid = (
        algorithm_tag == _SEQUENCE and _parse_der_values(algorithm)[0][0] == _OBJECT_ID
    )
    is_key = has_version or _parse_der_values(algorithm)[-1][0] == _SEQUENCE
    return (
        "pkcs8_key"
        if has_algorithm_oid and is_key and key_tag == _OCTETS and len(key) >= 20
        else None
    )


def _parse_der_values(data: memoryview) -> list[tuple[int, memoryview]]:
    """Parse ``data`` into consecutive (tag, content) pairs, which must span the entire buffer."""
    values, offset = [], 0
    while offset < len(data):
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length & 0x80:
            length, offset = (
                int.from_bytes(data[offset : offset + length - 0x80], "big"),
                offset + length - 0x80,
            )
        if offset + length > len(data):
            raise ValueError("A value is longer than what contains it.")
        values.append((tag, data[offset : offset + length]))
        offset += length
    return values


def _detect_openssh_key_type(data: bytes) -> str | None:
    def read_uint32(offset: int) -> int:
        if offset + 4 > len(data):
            raise ValueError("The key is cut off.")
        return int.from_bytes(data[offset : offset + 4], "big")

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + read_uint32(offset)
        return offset

    # Layout: cipher name, KDF name, KDF options, key count, one string per public key, one for all private keys.
    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    num_keys = read_uint32(offset)
    # Some ciphers append a 16-byte authentication tag.
    return (
        "ssh_key"
        if num_keys and len(data) - skip_strings(offset + 4, num_keys + 1) in (0, 16)
        else None
    )
