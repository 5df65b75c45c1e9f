"""Candidate PII span extraction and the cheap, noisy labeling functions that vote on each candidate."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "secret", "birth_date", "address", "name")

YES, ABSTAIN, NO = 1, 0, -1
CONTEXT_CHARS = 40
CONTEXT_WORDS = 3


class Span(NamedTuple):
    """A half-open text range [start, end), measured in code points."""

    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    """A span with its text, the lowercased context words on each side, and whether it is a base span."""

    span: Span
    text: str
    before: list[str]
    after: list[str]
    is_base: bool


# Base patterns. Each is written to run in linear time on long runs of letters or digits.
_EMAIL_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser patterns that generate candidate spans for the labelers to vote on.
_DIGIT_PATTERNS = {
    "ip": re.compile(
        r"\b[0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){2,7}\b|\b[0-9]{1,4}(?:\[?\.\]?[0-9]{1,4}){3}\b"
    ),
    "card": re.compile(r"\b[0-9]{4}(?:[ -]?[0-9]){9,15}\b"),
    "phone": re.compile(
        r"(?:\(|\b)[0-9]{2,4}(?:\) ?|[ ./-])[0-9]{3,4}[ .-][0-9]{3,4}\b"
    ),
    "account": re.compile(
        r"\b\d{3}-\d{2}-\d{4}\b|\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?\b",
        re.ASCII,
    ),
    "secret": re.compile(
        r"\b(?=\w{0,127}[0-9])(?=\w{0,127}[A-Za-z])\w{20,128}\b", re.ASCII
    ),
    "birth_date": re.compile(
        r"\b[0-9]{4}-[0-9]{2}-[0-9]{2}\b|\b[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}\b"
    ),
    "address": re.compile(r"\b[0-9]{1,5}(?: [A-Z][a-z]{1,20}){2,4}\b"),
}
_OBFUSCATED_AT = re.compile(r"[\[(]at[\])]")
_OBFUSCATED_EMAIL = re.compile(
    r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}){1,5}"
)
_NAME = re.compile(r"[A-Z](?<!\w[A-Z])[a-zß-ÿ]{1,20}+ (?=([A-Z][a-zß-ÿ]{1,20})\b)")
_DIGIT_CLUSTER = re.compile(r"[0-9](?:[^0-9]{0,260}+[0-9])*+")
_DIGIT_MARGIN_CHARS = 130
_WORD = re.compile(r"\w+")

# Expected format for each kind.
_FORMATS = {
    "email": re.compile(r".+\b[A-Za-z]{2,}"),
    "ip": re.compile(
        r"((25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\[?\.\]?|$)){4}|(\w+:){7}\w+|[\w:]+::[\w:]+"
    ),
    "card": re.compile(
        r"[0-9]{4}([ -]?)([0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
    ),
    "phone": re.compile(r"\+.+|\([0-9]+\).+|0.+|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}"),
    "account": re.compile(r"(?!000|666|9)[0-9-]{11}|[A-Z]{2}.{13,}"),
}

# Gazetteers: common given names and surnames, street suffixes, words that end non-person names,
# email providers, card issuer prefixes and well-known API key prefixes.
_GIVEN_NAMES = frozenset(
    "ahmed alice ana anna carlos david elena emma hans james jane jean john jose juan julia laura linda luis maria "
    "marie mary michael mohammed olga paul peter pierre priya robert sarah sophie thomas wei william yuki".split()
)
_SURNAMES = frozenset(
    "bernard brown chen davis doe dubois fischer garcia gonzalez johnson jones khan kim kumar lee lopez martin "
    "martinez miller müller nguyen patel rodriguez rossi schmidt schneider silva smith wang weber williams".split()
)
_STREET_WORDS = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road square st street way".split()
)
_NON_PERSON_WORDS = frozenset(
    "bank city college commons company corp inc institute island license ltd museum park public reserved river "
    "school states street university version".split()
)
_MAIL_PROVIDERS = frozenset("aol gmail gmx hotmail icloud outlook proton yahoo".split())
_CARD_ISSUER_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "65",
)
_KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "sk_live_")

# Preceding keywords that suggest each kind of PII, and those that suggest a span is not PII.
_CONTEXT_KEYWORDS = {
    "email": frozenset("contact email mail write".split()),
    "ip": frozenset("address client host ip login".split()),
    "card": frozenset("amex card carte credit karte mastercard tarjeta visa".split()),
    "phone": frozenset(
        "call cell fax mobile phone tel telefon teléfono téléphone".split()
    ),
    "account": frozenset("account iban konto security ssn".split()),
    "secret": frozenset("api_key apikey bearer key password secret token".split()),
    "birth_date": frozenset("birth birthday born dob geboren nacido né née".split()),
    "address": frozenset("address live lives resides ship".split()),
    "name": frozenset(
        "dear dr frau herr madame monsieur mr mrs ms name señor señora signed".split()
    ),
}
_NON_PII_KEYWORDS = frozenset(
    "build checksum commit hash invoice isbn md5 order published release released serial sha256 sku version".split()
)


def find_base_spans(text: str) -> list[Span]:
    """Return base pattern matches that pass validation. Matches are leftmost and non-overlapping within a kind."""
    spans = list(_find_email_spans(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def candidates(text: str) -> list[Candidate]:
    """Return the base spans plus any matches of the looser patterns that do not overlap them."""
    base_spans = find_base_spans(text)
    covered = bytearray(len(text))
    for _, start, end in base_spans:
        covered[start:end] = b"\1" * (end - start)
    extra_spans = [
        span
        for span in _find_candidate_spans(text)
        if covered.find(1, span.start, span.end) < 0
    ]
    return [
        _build_candidate(text, span, i < len(base_spans))
        for i, span in enumerate(base_spans + extra_spans)
    ]


def _vote_on_pattern(candidate: Candidate) -> int:
    return YES if candidate.is_base else ABSTAIN


def _vote_on_format(candidate: Candidate) -> int:
    pattern = _FORMATS.get(candidate.span.kind)
    return (
        ABSTAIN if pattern is None else YES if pattern.fullmatch(candidate.text) else NO
    )


def _vote_on_numeric_checks(candidate: Candidate) -> int:
    kind, text = candidate.span.kind, candidate.text
    if kind == "card":
        return YES if _passes_luhn(_extract_digits(text)) else NO
    if kind == "ip" and "." in text:
        return YES if _is_ip(re.sub(r"[\[\]]", "", text)) else NO
    if kind == "account" and text[0].isalpha():
        rotated_iban = (text[4:] + text[:4]).replace(" ", "")
        return (
            YES
            if int("".join(str(int(char, 36)) for char in rotated_iban)) % 97 == 1
            else NO
        )
    return ABSTAIN


def _vote_on_char_diversity(candidate: Candidate) -> int:
    return NO if len(set(filter(str.isalnum, candidate.text))) <= 2 else ABSTAIN


def _vote_on_first_word(candidate: Candidate) -> int:
    kind, text = candidate.span.kind, candidate.text
    if kind == "name":
        return YES if text.split()[0].lower() in _GIVEN_NAMES else ABSTAIN
    return (
        YES
        if text.startswith(
            {"card": _CARD_ISSUER_PREFIXES, "secret": _KEY_PREFIXES}.get(kind, ())
        )
        else ABSTAIN
    )


def _vote_on_later_words(candidate: Candidate) -> int:
    kind = candidate.span.kind
    words = _WORD.findall(candidate.text.lower())[1:]
    if kind == "name" and not _NON_PERSON_WORDS.isdisjoint(words + candidate.after[:1]):
        return NO
    gazetteer = {
        "name": _SURNAMES,
        "address": _STREET_WORDS,
        "email": _MAIL_PROVIDERS,
    }.get(kind, frozenset())
    return (
        YES if not gazetteer.isdisjoint(words) else NO if kind == "address" else ABSTAIN
    )


def _vote_on_context_keyword(candidate: Candidate) -> int:
    return (
        ABSTAIN
        if _CONTEXT_KEYWORDS[candidate.span.kind].isdisjoint(candidate.before)
        else YES
    )


def _vote_on_non_pii_keyword(candidate: Candidate) -> int:
    return ABSTAIN if _NON_PII_KEYWORDS.isdisjoint(candidate.before) else NO


LABELERS: dict[str, Callable[[Candidate], int]] = {
    "regex: base pattern": _vote_on_pattern,
    "regex: usual format": _vote_on_format,
    "regex: check digits and ranges": _vote_on_numeric_checks,
    "regex: filler": _vote_on_char_diversity,
    "gazetteer: first word": _vote_on_first_word,
    "gazetteer: later words": _vote_on_later_words,
    "context: personal cue": _vote_on_context_keyword,
    "context: impersonal cue": _vote_on_non_pii_keyword,
}


def _find_email_spans(text: str) -> Iterator[Span]:
    """Match each email domain, then scan backwards for the local part, no further than the previous address or `@`."""
    search_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        at_index = domain.start()
        length = _EMAIL_LOCAL_PART.match(text[search_start:at_index][::-1]).end()
        if length:
            yield Span("email", at_index - length, domain.end())
        search_start = domain.end() if length else at_index


def _find_candidate_spans(text: str) -> Iterator[Span]:
    # Most text has no digits, so only run the digit patterns in windows around digit clusters.
    for digits in _DIGIT_CLUSTER.finditer(text):
        window = (
            max(0, digits.start() - _DIGIT_MARGIN_CHARS),
            digits.end() + _DIGIT_MARGIN_CHARS,
        )
        for kind, pattern in _DIGIT_PATTERNS.items():
            yield from (
                Span(kind, *match.span()) for match in pattern.finditer(text, *window)
            )
    if _OBFUSCATED_AT.search(text):
        yield from (
            Span("email", *match.span()) for match in _OBFUSCATED_EMAIL.finditer(text)
        )
    for match in _NAME.finditer(text):
        if match[0][:-1].lower() not in _CONTEXT_KEYWORDS["name"]:
            yield Span("name", match.start(), match.end(1))


def _build_candidate(text: str, span: Span, is_base: bool) -> Candidate:
    before = _WORD.findall(
        text[max(0, span.start - CONTEXT_CHARS) : span.start].lower()
    )[-CONTEXT_WORDS:]
    after = _WORD.findall(text[span.end : span.end + CONTEXT_CHARS].lower())[
        :CONTEXT_WORDS
    ]
    return Candidate(span, text[span.start : span.end], before, after, is_base)


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(text: str) -> bool:
    return 16 <= len(digits := _extract_digits(text)) <= 19 and _passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
