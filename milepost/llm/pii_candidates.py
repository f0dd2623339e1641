"""Regex patterns and validators for extracting candidate PII spans from text."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.spans import Span, iter_matching_texts

BASE_KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 48
_WORD_PATTERN = re.compile(r"[^\W\d_]+")


class Candidate(NamedTuple):
    """A span with its text, context and validation result (``None`` if it has no validator)."""

    span: Span
    value: str
    before: str
    after: str
    valid: bool | None
    words: list[str]
    """Lowercase alphabetic tokens of ``value``. The next two fields hold the context tokens."""
    words_before: list[str]
    words_after: list[str]


class _PiiPattern(NamedTuple):
    pattern: str
    """Regex whose first group captures the candidate. No pattern backtracks over long runs."""
    hint: str
    """RE2 prefilter that matches every text in which ``pattern`` finds a candidate."""
    check: Callable[[str], bool] | None = None


def extract_digits(value: str) -> str:
    """Return ``value`` with everything except ASCII digits removed."""
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    if not 14 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15


def _is_local_phone(value: str) -> bool:
    digits = extract_digits(value)
    return min(digits[0], digits[3]) >= "2"


def _is_national_id(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_loopback
    except ValueError:
        return False


_NAME_PATTERN = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,20}"
_TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Mme", "Sr", "Sra", "Herr", "Frau")
_TITLE_PATTERN = f"(?:{'|'.join(_TITLES)})"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"

PII_PATTERNS = {
    "email": _PiiPattern(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++",
        "@",
    ),
    "ip": _PiiPattern(
        r"(?<![0-9])([0-9]++(?:\.[0-9]++){3})", r"[0-9]\.[0-9]+\.[0-9]", _is_ip
    ),
    "card": _PiiPattern(
        r"([0-9](?:[\x20-]?[0-9]){12,}+)", r"[0-9](?:[ -]?[0-9]){12}", _is_card
    ),
    "phone": _PiiPattern(r"(\+[0-9][\x20().0-9-]+[0-9])", r"\+[0-9]", _is_phone),
    # A card number adjacent to another number, which the base pattern would merge into one match.
    "bare_card": _PiiPattern(
        r"(?<![0-9])(?=([0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9]))",
        "(?:[0-9]{4}[ -]?){3}",
        _is_card,
    ),
    "spelled_email": _PiiPattern(
        rf"(?<![\w.+-])([\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,5}})",
        _AT,
    ),
    "local_phone": _PiiPattern(
        r"(?<![0-9])((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?![0-9])",
        "[0-9]{3}[ .-][0-9]{4}",
        _is_local_phone,
    ),
    "national_id": _PiiPattern(
        r"(?<![0-9])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9])",
        "[0-9]-[0-9]{2}-[0-9]",
        _is_national_id,
    ),
    "iban": _PiiPattern(
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        _is_iban,
    ),
    "ipv6": _PiiPattern(
        r"(?<![\w:])([0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])",
        "[0-9A-Fa-f]{4}:[0-9A-Fa-f]{0,4}:",
        _is_ipv6,
    ),
    "birth_date": _PiiPattern(
        r"\b([0-9]{1,2}[./][0-9]{1,2}[./](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2})\b",
        "[0-9][./-][0-9]{1,2}[./-][0-9]{2}",
    ),
    "address": _PiiPattern(
        rf"\b([0-9]{{1,5}}(?: {_NAME_PATTERN}){{2,4}})\b", f"[0-9] {_NAME_PATTERN} "
    ),
    "name": _PiiPattern(
        rf"\b(?:{_TITLE_PATTERN}\.? |(?={_NAME_PATTERN} {_NAME_PATTERN}\b))({_NAME_PATTERN}(?: (?!{_TITLE_PATTERN}\b){_NAME_PATTERN}){{0,2}})\b",
        rf"{_NAME_PATTERN} {_NAME_PATTERN}|{_TITLE_PATTERN}\. ",
    ),
}
KINDS = tuple(PII_PATTERNS)


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, list[Candidate]]]:
    """Yield each matching row's index and its candidates, sorted by start offset and then kind."""
    prefilter = "|".join(spec.hint for spec in PII_PATTERNS.values())
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, prefilter))
    filtered_texts = texts.take(row_indices)
    candidates_by_row = {}
    for kind, spec in PII_PATTERNS.items():
        pattern = re.compile(spec.pattern)
        for row, text in iter_matching_texts(filtered_texts, spec.hint):
            spans = (
                Span(kind, *match.span(1))
                for match in pattern.finditer(text)
                if match[1]
            )
            candidates_by_row.setdefault(row, []).extend(
                _build_candidate(span, text) for span in spans
            )
    for row, candidates in candidates_by_row.items():
        if candidates:
            yield row_indices[row].as_py(), sorted(
                candidates, key=lambda c: c.span.start
            )


def _build_candidate(span: Span, text: str) -> Candidate:
    value = text[span.start : span.end]
    validator = PII_PATTERNS[span.kind].check
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    words = (_WORD_PATTERN.findall(part.lower()) for part in (value, before, after))
    return Candidate(
        span, value, before, after, validator(value) if validator else None, *words
    )
