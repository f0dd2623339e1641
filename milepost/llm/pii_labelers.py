"""Heuristic labeling functions that vote on a candidate: 1 for PII, -1 against, 0 to abstain."""

import re

from milepost.llm.pii_candidates import Candidate, extract_digits

# Common English, German, French and Spanish given names and surnames.
GIVEN_NAMES = frozenset(
    """adam alice ana anna antonio barbara bob camille carlos carmen charles claire daniel david
    elena elizabeth emily emma george hans helen isabel jacques james jane javier jean jennifer
    jessica john josé joseph juan julia karen klaus laura linda lisa louis lucía luis manuel maria
    maría marie mark martin mary michael miguel monika nicolas olivia patricia paul peter pierre
    richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang""".split()
)
SURNAMES = frozenset(
    """anderson becker bernard brown clark davis doe dubois dupont durand fernández fischer garcia
    garcía gonzález hernández hoffmann jackson johnson jones lee lefebvre leroy lewis lópez martin
    martínez meyer miller moore moreau müller pérez petit robinson rodríguez sánchez schmidt
    schneider schulz smith taylor thompson wagner walker weber williams wilson""".split()
)
# Street types, and words indicating that a capitalised phrase is not a person's name.
STREET_WORDS = frozenset(
    "avenida avenue blvd boulevard calle court drive lane road rue straße street way".split()
)
IMPERSONAL_WORDS = STREET_WORDS | frozenset(
    """airport all bank city college company corporation county foundation general hotel inc
    institute international lake license ltd museum national new north park policy public river
    school south the this united university version""".split()
)
# Consumer e-mail providers and role-based mailboxes.
MAIL_PROVIDERS = frozenset(
    "aol gmail gmx hotmail icloud mail outlook protonmail yahoo".split()
)
ROLE_MAILBOXES = frozenset(
    "admin info noreply office postmaster sales support webmaster".split()
)
# Issuer prefixes of the major card networks.
CARD_ISSUERS = ("34", "35", "36", "37", "4", "51", "52", "53", "54", "55", "6011", "65")

# Context keywords for each kind of PII, and negative keywords that indicate a non-PII number.
_MAIL_CUES = "contact correo courriel email mail write"
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone"
_HOST_CUES = "address client from host ip login"
_CARD_CUES = "amex card carte credit karte mastercard tarjeta visa"
CUES = {
    kind: frozenset(words.split())
    for kind, words in {
        "email": _MAIL_CUES,
        "spelled_email": _MAIL_CUES,
        "phone": _PHONE_CUES,
        "local_phone": _PHONE_CUES,
        "ip": _HOST_CUES,
        "ipv6": _HOST_CUES,
        "card": _CARD_CUES,
        "bare_card": _CARD_CUES,
        "national_id": "security social ssn taxpayer",
        "iban": "account compte cuenta iban konto",
        "birth_date": "birth birthday born dob geboren nacida nacido né née",
        "address": "address adresse dirección live lives living resides",
        "name": "dear dr frau herr mme mr mrs ms name named patient prof signed sr sra",
    }.items()
}
NEGATIVE_CUES = frozenset(
    "build invoice isbn order part release serial sku version".split()
)

_KNOWN_ENDINGS_BY_KIND = {
    "name": SURNAMES,
    "address": STREET_WORDS,
    "email": MAIL_PROVIDERS,
    "spelled_email": MAIL_PROVIDERS,
}
_AMBIGUOUS_KINDS = ("birth_date", "address", "name")
_CHECK_DIGIT_KINDS = ("card", "bare_card", "iban")
_CUE_DISTANCE = 3


def distinctive_format(candidate: Candidate) -> int:
    """Pattern: vote 1 if the format is unambiguous and validation did not fail."""
    return int(
        candidate.span.kind not in _AMBIGUOUS_KINDS and candidate.valid is not False
    )


def passes_check(candidate: Candidate) -> int:
    """Pattern: vote 1 for a valid check digit, or -1 for any validation failure."""
    return (
        -1
        if candidate.valid is False
        else int(candidate.span.kind in _CHECK_DIGIT_KINDS)
    )


def filler(candidate: Candidate) -> int:
    """Pattern: vote -1 for placeholder values that repeat a single digit or word."""
    digits = extract_digits(candidate.value)
    words = [*candidate.words_before[-1:], *candidate.words, *candidate.words_after[:1]]
    has_repeated_word = candidate.span.kind in _AMBIGUOUS_KINDS and any(
        map(str.__eq__, words, words[1:])
    )
    return -(has_repeated_word or (len(digits) > 3 and len(set(digits)) == 1))


def listed_start(candidate: Candidate) -> int:
    """Gazetteer: vote 1 for a non-final given name or card issuer prefix, -1 for a role mailbox."""
    kind, words = candidate.span.kind, candidate.words
    if kind in ("email", "spelled_email"):
        return -bool(ROLE_MAILBOXES.intersection(words[:1]))
    if kind in ("card", "bare_card"):
        return int(candidate.value.startswith(CARD_ISSUERS))
    return int(kind == "name" and not GIVEN_NAMES.isdisjoint(set(words) - {words[-1]}))


def listed_end(candidate: Candidate) -> int:
    """Gazetteer: vote 1 for a known surname, street type or e-mail provider."""
    known_endings = _KNOWN_ENDINGS_BY_KIND.get(candidate.span.kind, frozenset())
    return int(not known_endings.isdisjoint(candidate.words))


def impersonal_name(candidate: Candidate) -> int:
    """Gazetteer: vote -1 for the name of a place, organisation or document."""
    is_name = candidate.span.kind == "name"
    return -(is_name and not IMPERSONAL_WORDS.isdisjoint(candidate.words))


def announced(candidate: Candidate) -> int:
    """Context: vote 1 if a keyword for this kind of PII precedes or starts the candidate."""
    context_words = [
        *candidate.words_before[-_CUE_DISTANCE:],
        *candidate.words[:-1][:1],
    ]
    return int(not CUES[candidate.span.kind].isdisjoint(context_words))


def announced_otherwise(candidate: Candidate) -> int:
    """Context: vote -1 if the preceding words indicate a version, order number or similar."""
    return -(not NEGATIVE_CUES.isdisjoint(candidate.words_before[-_CUE_DISTANCE:]))


def inside_longer_code(candidate: Candidate) -> int:
    """Context: vote -1 if the candidate is a substring of a longer identifier."""
    prefix_match = re.search(r"\w[-/_.]?\Z", candidate.before[-2:])
    return -bool(prefix_match or re.match(r"[-/_]?\w", candidate.after))


LABELERS = (
    distinctive_format,
    passes_check,
    filler,
    listed_start,
    listed_end,
    impersonal_name,
    announced,
    announced_otherwise,
    inside_longer_code,
)
