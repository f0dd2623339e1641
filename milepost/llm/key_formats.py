"""Structural validation of decoded private keys and signed tokens."""

import base64
import json

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_IDENTIFIER = 0x06
_SEQUENCE = 0x30
_CONTEXT_SPECIFIC_TAGS = (0xA0, 0xA1, 0x81)
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# OpenPGP (RFC 9580) secret-key packet tag, key versions and key algorithms.
_PGP_SECRET_KEY = 5
_PGP_VERSIONS = (4, 5, 6)
_PGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)
_MIN_PGP_KEY_BYTES = 64
# Block sizes in bytes for the ciphers allowed in a DEK-Info header (RFC 1421).
_BLOCK_BYTES = {
    "DES-CBC": 8,
    "DES-EDE3-CBC": 8,
    **{f"AES-{n}-CBC": 16 for n in (128, 192, 256)},
}
_MIN_ENCRYPTED_BYTES = 48
# Signature sizes in bytes for the JWS algorithms in RFC 7518 and RFC 8037.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{scheme}{bits}": range(128, 1025)
        for scheme in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes if invalid."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""


def from_hex(text: str) -> bytes:
    """Decode a hex string. Return empty bytes if invalid."""
    try:
        return bytes.fromhex(text)
    except ValueError:
        return b""


def is_private_key(data: bytes) -> bool:
    """Check that ``data`` is one complete PKCS #1, PKCS #8, SEC 1, DSA, OpenSSH or OpenPGP key.

    All nested lengths must match exactly. Public keys and certificates are rejected as non-secret.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _is_openssh_key(data)
        return _is_pgp_key(data) if data[0] & 0x80 else _is_der_key(data)
    except (ValueError, IndexError):
        return False


def is_encrypted_key(cipher: str, iv: bytes, data: bytes) -> bool:
    """Check that the lengths of ``data`` and ``iv`` are valid for the cipher in a PEM header."""
    block_size = _BLOCK_BYTES.get(cipher)
    return (
        len(iv) == block_size
        and len(data) >= _MIN_ENCRYPTED_BYTES
        and not len(data) % block_size
    )


def is_signed_token(token: str) -> bool:
    """Check that a three-part JWT's signature length matches the algorithm in its header."""
    header, payload, signature = map(from_base64, token.split("."))
    try:
        valid_sizes = _SIGNATURE_BYTES[json.loads(header)["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    return bool(payload) and len(signature) in valid_sizes


def _is_der_key(data: bytes) -> bool:
    ((outer_tag, body),) = _parse_der_fields(data)
    fields = [
        field
        for field in _parse_der_fields(body)
        if field[0] not in _CONTEXT_SPECIFIC_TAGS
    ]
    tags, values = zip(*fields)
    if outer_tag != _SEQUENCE:
        return False
    if tags == (_SEQUENCE, _OCTETS):
        return _read_algorithm_oid(values[0]).startswith(_PBE_OID_PREFIXES)
    if values[0] not in (b"\0", b"\1"):
        return False
    if tags == (_INTEGER, _SEQUENCE, _OCTETS):
        return (
            bool(_read_algorithm_oid(values[1]))
            and len(_parse_der_fields(values[2])) == 1
        )
    if tags == (_INTEGER, _OCTETS):
        return values[0] == b"\1" and len(values[1]) >= 20
    return set(tags) == {_INTEGER} and len(tags) in (6, 9) and len(values[1]) >= 32


def _read_algorithm_oid(sequence: bytes) -> bytes:
    tag, value = _parse_der_fields(sequence)[0]
    return value if tag == _IDENTIFIER else b""


def _parse_der_fields(data: bytes) -> list[tuple[int, bytes]]:
    """Parse DER fields into (tag, value) pairs. The fields must span ``data`` exactly."""
    fields, offset = [], 0
    while offset < len(data):
        tag = data[offset]
        size = data[offset + 1]
        offset = offset + 2
        if size & 0x80:
            size_bytes, offset = _read_bytes(data, offset, size & 0x7F)
            size = int.from_bytes(size_bytes)
        value, offset = _read_bytes(data, offset, size)
        fields.append((tag, value))
    return fields


def _is_openssh_key(data: bytes) -> bool:
    cipher, offset = _read_ssh_string(data, len(_OPENSSH_MAGIC))
    for _ in ("key derivation", "its options"):
        _, offset = _read_ssh_string(data, offset)
    key_count, offset = _read_bytes(data, offset, 4)
    public_blob, offset = _read_ssh_string(data, offset)
    private_blob, offset = _read_ssh_string(data, offset)
    key_type, _ = _read_ssh_string(public_blob, 0)
    if (
        int.from_bytes(key_count) != 1
        or not key_type
        or not private_blob
        or len(private_blob) % 8
    ):
        return False
    if cipher != b"none":
        return len(data) - offset in (0, 16)
    checkints_match = private_blob[:4] == private_blob[4:8]
    return (
        offset == len(data)
        and checkints_match
        and _read_ssh_string(private_blob, 8)[0] == key_type
    )


def _is_pgp_key(data: bytes) -> bool:
    tag, key, offset = _read_pgp_packet(data, 0)
    if tag != _PGP_SECRET_KEY or len(key) < _MIN_PGP_KEY_BYTES:
        return False
    while offset < len(data):
        _, _, offset = _read_pgp_packet(data, offset)
    return key[0] in _PGP_VERSIONS and key[5] in _PGP_ALGORITHMS


def _read_pgp_packet(data: bytes, offset: int) -> tuple[int, bytes, int]:
    """Read an old- or new-format OpenPGP packet and return its tag, body and end offset."""
    header = data[offset]
    length_octet = data[offset + 1]
    if header >> 6 == 0b10 and header & 3 != 3:
        size, offset = _read_bytes(data, offset + 1, 1 << (header & 3))
        return header >> 2 & 0x0F, *_read_bytes(data, offset, int.from_bytes(size))
    if header >> 6 != 0b11 or 224 <= length_octet < 255:
        raise ValueError("not a packet of a stated length")
    if length_octet < 192:
        size, offset = length_octet, offset + 2
    elif length_octet < 224:
        size = ((length_octet - 192) << 8) + data[offset + 2] + 192
        offset = offset + 3
    else:
        size = int.from_bytes(data[offset + 2 : offset + 6])
        offset = offset + 6
    return header & 0x3F, *_read_bytes(data, offset, size)


def _read_ssh_string(data: bytes, offset: int) -> tuple[bytes, int]:
    size, offset = _read_bytes(data, offset, 4)
    return _read_bytes(data, offset, int.from_bytes(size))


def _read_bytes(data: bytes, offset: int, size: int) -> tuple[bytes, int]:
    if offset + size > len(data):
        raise ValueError("a length runs past the end of its container")
    return data[offset : offset + size], offset + size
