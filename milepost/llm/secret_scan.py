"""Secret detection using three regex patterns plus structural validation of encoded secrets.

A long base64 or hex string is usually an image, a digest or a certificate. It is reported only if
it decodes to something that parses as a private key or a signed token, or to text that itself
contains a secret. The scan is a single pass with no shuffle.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from milepost.llm.key_formats import (
    from_base64,
    from_hex,
    is_encrypted_key,
    is_private_key,
    is_signed_token,
)
from milepost.llm.spans import Span, redact, spans_in, iter_matching_texts

PATTERN_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = ("private_key", "signed_token", "encoded_secret")
KINDS = PATTERN_KINDS + CONFIRMED_KINDS

_ASSIGNMENT = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 8
_AWS_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

# Matches header lines followed by the body. Line breaks may be escaped, as in a JSON string.
_PEM_BLOCK = re.compile(
    r"-----BEGIN [A-Z0-9 ]+-----"
    r"(?P<headers>(?:(?:\s|\\[rn])++[A-Za-z-]++: [^\r\n\\]{0,200}+){0,8}+)"
    r"(?P<body>[A-Za-z0-9+/=\s\\]++)"
    r"-----END [A-Z0-9 ]+-----"
)
_ENCRYPTION_HEADER = re.compile(r"DEK-Info: ([A-Z0-9-]+),([0-9A-Fa-f]+)")
_CHECKSUM = re.compile(r"=[A-Za-z0-9+/]{4}$")
_LINE_BREAKS = re.compile(r"\s|\\[rn]|\\")
_SIGNED_TOKEN = re.compile(
    r"(?<![\w-])(?=([\w-]{15,}+\.[\w-]++\.[\w-]{40,}+))", re.ASCII
)
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_MAX_BASE64_LINE_LENGTH = 76
_WRAPPED_BASE64 = re.compile(
    r"(?<![A-Za-z0-9+/])((?:[A-Za-z0-9+/]{60,76}\r?\n)++)[A-Za-z0-9+/]*+={0,2}"
)
_ANY_HEX = re.compile(r"[0-9A-Fa-f]{28,}")

# Prefilter: every finding contains a match of at least one of these patterns.
_ANY_CANDIDATE = (
    "|".join(regex.pattern for regex in (_ASSIGNMENT, _AWS_ACCESS_KEY, _BASE64))
    + "|-----BEGIN "
)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans``, with spans sorted by start and then in :data:`KINDS` order.

    Each input row produces one output row, including duplicates and rows with a null id. Null or
    empty text has no spans. An assignment's span covers both its name and its value.
    """
    return docs.select(
        "doc_id", spans_in("text", _find_secrets_in_batch).alias("spans")
    )


def redact_secrets(docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Return all rows of ``docs`` with secrets replaced by ``placeholder``. Null text stays null."""
    return redact(docs, _find_secrets_in_batch, placeholder)


def find_secrets(text: str) -> list[Span]:
    """Return the spans of all secrets in a single text."""
    spans = [
        *(
            Span("assign", *m.span())
            for m in _ASSIGNMENT.finditer(text)
            if len(m[2]) >= _MIN_ASSIGNED_LENGTH
        ),
        *(Span("access", *m.span()) for m in _AWS_ACCESS_KEY.finditer(text)),
        *(Span("hex", *m.span()) for m in _HEX.finditer(text)),
    ]
    covered_end = 0
    for span in sorted(
        _find_confirmed_secrets(text), key=lambda span: (span.start, -span.end)
    ):
        if span.end > covered_end:
            spans.append(span)
            covered_end = span.end
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _find_secrets_in_batch(texts: pa.Array) -> Iterator[tuple[int, list[Span]]]:
    return (
        (row_idx, find_secrets(text))
        for row_idx, text in iter_matching_texts(texts, _ANY_CANDIDATE)
    )


def _find_confirmed_secrets(text: str) -> Iterator[Span]:
    for match in _SIGNED_TOKEN.finditer(text):
        if is_signed_token(match[1]):
            yield Span("signed_token", *match.span(1))
    for match in _PEM_BLOCK.finditer(text):
        dek_info = _ENCRYPTION_HEADER.search(match["headers"])
        if dek_info and is_encrypted_key(
            dek_info[1], from_hex(dek_info[2]), _decode_pem_body(match)
        ):
            yield Span("private_key", *match.span())
    yield from _find_encoded_secrets(text)


def _find_encoded_secrets(text: str) -> Iterator[Span]:
    """Yield spans that decode to a private key or to text containing a secret, ignoring digests.

    The recursion terminates because decoding shortens the text. A block is searched only as its
    longest candidate and line by line; searching all overlapping candidates would double the work
    at each encoding layer.
    """
    searched_end = 0
    for start, end, data in sorted(
        _decode_candidates(text), key=lambda candidate: (candidate[0], -candidate[1])
    ):
        if is_private_key(data):
            yield Span("private_key", start, end)
        elif (end > searched_end or end - start <= _MAX_BASE64_LINE_LENGTH) and (
            decoded := _decode_utf8_or_empty(data)
        ):
            searched_end = max(searched_end, end)
            if any(span.kind != "hex" for span in find_secrets(decoded)):
                yield Span("encoded_secret", start, end)


def _decode_candidates(text: str) -> Iterator[tuple[int, int, bytes]]:
    for match in _PEM_BLOCK.finditer(text):
        yield *match.span(), _decode_pem_body(match)
    for match in _WRAPPED_BASE64.finditer(text):
        # Text after the last full line may be the rest of the block or the next word, so try both.
        for block in (match[0].rstrip(), match[1].rstrip()):
            yield match.start(), match.start() + len(block), from_base64(
                "".join(block.split())
            )
    for pattern, decode in ((_BASE64, from_base64), (_ANY_HEX, from_hex)):
        for match in pattern.finditer(text):
            yield *match.span(), decode(match[0])


def _decode_pem_body(pem_match: re.Match) -> bytes:
    return from_base64(_CHECKSUM.sub("", _LINE_BREAKS.sub("", pem_match["body"])))


def _decode_utf8_or_empty(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return ""
