"""Rule-based PII matching, plus candidate generation and feature extraction for the PII classifier."""

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import regex

RULE_BASED_KINDS = ("email", "ip", "card", "phone")
MODEL_BASED_KINDS = ("mailbox", "host", "account", "telephone", "identity", "secret")
KINDS = RULE_BASED_KINDS + MODEL_BASED_KINDS

# A text must match this pattern to contain any span, so Arrow can filter out the rest up front.
PREFILTER_PATTERN = r"[0-9@=:]|(?i:[\[(]at[\])]| dot )"

# The lookbehinds do not affect the matches. They avoid retrying a long non-matching run at every character.
EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = regex.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = regex.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")

NUMBER_RUN = regex.compile(r"[+(0-9](?:[0-9]|[ ()./-]{1,2}(?=[0-9])){6,}+")
NUMBER_PART = regex.compile(r"[^ ]+")
DIGIT_COUNTS = {
    "account": range(12, 20),
    "telephone": range(7, 16),
    "identity": range(9, 10),
}
DOT = r"(?:\.| dot | ?[\[(]dot[\])] ?)"
AT = regex.compile(
    rf"(?i)(?: ?@ ?| at | ?[\[(]at[\])] ?)[\w-]{{1,63}}+(?:{DOT}[\w-]{{1,63}}+)++"
)
LOCAL_PART = regex.compile(r"(?r)[\w.%+-]{1,64}")
CANDIDATE_PATTERNS = (
    (
        "host",
        regex.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
        ":",
    ),
    (
        "account",
        regex.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
        "",
    ),
    ("secret", regex.compile(r"""[=:] ?["']?\K[^\s"']{5,512}\w"""), ""),
)
TOKEN_SUFFIX = regex.compile(r"[0-9][\w+/-]*+")
TOKEN_PREFIX = regex.compile(r"(?r)[\w+/-]*")
MIN_TOKEN_LENGTH = 16

# One keyword group per entry in MODEL_BASED_KINDS, followed by a group that signals non-PII numbers and codes.
CONTEXT_KEYWORDS = (
    ("mail", "email", "contact", "write", "correo", "courriel"),
    ("ip", "host", "address", "client", "mac"),
    ("card", "visa", "iban", "account", "konto", "carte", "tarjeta"),
    ("phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"),
    ("ssn", "social", "security", "passport", "tax"),
    ("password", "passwd", "pwd", "secret", "token", "key", "bearer"),
    (
        "order",
        "invoice",
        "isbn",
        "version",
        "build",
        "commit",
        "sha",
        "checksum",
        "ref",
        "total",
        "date",
        "serial",
    ),
)
KEYWORD_TO_GROUP = {
    word: group for group, words in enumerate(CONTEXT_KEYWORDS) for word in words
}
CONTEXT_CHARACTERS = 32
WORD = regex.compile(r"\p{L}+")
DIGITS = regex.compile(r"[0-9]+")
NOT_DIGITS = regex.compile(r"[^0-9]+")
DATE = regex.compile(
    r"(?:19|20)\d\d[./-]\d\d?[./-]\d\d?\b|\d\d?[./-]\d\d?[./-](?:19|20)\d\d\b"
)
NUMBER_BEFORE = regex.compile(r"[0-9]\)? $")
NUMBER_AFTER = regex.compile(r" \(?([0-9]+)")


class Span(NamedTuple):
    kind: str
    start: int
    end: int

    def order(self) -> tuple[int, int]:
        return self.start, KINDS.index(self.kind)


def find_rule_based_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each strict pattern that pass validation."""
    spans = (
        [Span("email", *match.span()) for match in EMAIL.finditer(text)]
        if "@" in text
        else []
    )
    spans += [
        Span("ip", *match.span()) for match in IP.finditer(text) if _is_ip(match[0])
    ]
    for match in CARD.finditer(text):
        if 12 <= len(digits := NOT_DIGITS.sub("", match[0])) <= 19 and passes_luhn(
            digits
        ):
            spans.append(Span("card", *match.span()))
    spans += [
        Span("phone", *m.span())
        for m in PHONE.finditer(text)
        if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15
    ]
    return sorted(spans, key=Span.order)


def find_candidate_spans(text: str) -> list[Span]:
    """Return spans that loosely match a PII format. Spans may overlap, and one range may appear under several kinds."""
    pattern_spans = (
        Span(kind, *m.span())
        for kind, pattern, required in CANDIDATE_PATTERNS
        if required in text
        for m in pattern.finditer(text)
    )
    return sorted(
        {
            *_find_number_candidates(text),
            *_find_email_candidates(text),
            *_find_token_candidates(text),
            *pattern_spans,
        }
    )


def features(text: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its kind, value format and surrounding context."""
    value = text[span.start : span.end]
    right_context = text[span.end : span.end + CONTEXT_CHARACTERS]
    left_context = text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start]
    groups = DIGITS.findall(value) or [""]
    char_counts = Counter(value)
    digits = "".join(groups)
    next_number = NUMBER_AFTER.match(right_context)
    keyword_proximity = [0.0] * len(CONTEXT_KEYWORDS)
    for word in WORD.finditer(left_context.lower()):
        if word[0] in KEYWORD_TO_GROUP:
            keyword_proximity[KEYWORD_TO_GROUP[word[0]]] = (
                CONTEXT_CHARACTERS + word.end() - len(left_context)
            )
    return [
        *(span.kind == kind for kind in MODEL_BASED_KINDS),
        *map(
            len,
            (
                value,
                digits,
                groups,
                groups[0],
                groups[-1],
                max(groups, key=len),
                min(groups, key=len),
            ),
        ),
        *(
            sum(map(predicate, value)) / len(value)
            for predicate in (str.isdigit, str.isupper, str.islower)
        ),
        *(char_counts[char] for char in " .-/:(+@"),
        -sum(count * math.log2(count / len(value)) for count in char_counts.values())
        / len(value),
        int(digits[:2] or -1),
        passes_luhn(digits),
        len(value) <= 42 and iban_remainder(value) == 1,
        bool(IP.search(value)),
        bool(DATE.match(value)),
        "dot" in value.lower(),
        keyword_proximity[MODEL_BASED_KINDS.index(span.kind)],
        keyword_proximity[-1],
        max(keyword_proximity),
        left_context.rstrip(" \"'").endswith(("=", ":")),
        left_context[-1:].isalnum(),
        right_context[:1].isalnum(),
        bool(NUMBER_BEFORE.search(left_context)),
        len(next_number[1]) if next_number else 0,
    ]


def passes_luhn(digits: str) -> bool:
    doubled = digits[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    return (
        int(
            "0"
            + "".join(
                str(int(c, 36))
                for c in value[4:] + value[:4]
                if c.isascii() and c.isalnum()
            )
        )
        % 97
    )


def _is_ip(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _find_number_candidates(text: str) -> Iterator[Span]:
    """Yield numeric candidates. Adjacent numbers match as one run, so try every range of its space-separated parts."""
    for run in NUMBER_RUN.finditer(text):
        parts = [
            (*part.span(), len(NOT_DIGITS.sub("", part[0])))
            for part in NUMBER_PART.finditer(text, *run.span())
        ]
        for first, (start, _, _) in enumerate(parts):
            total_digits = 0
            for _, end, digit_count in parts[
                first : first + DIGIT_COUNTS["account"].stop
            ]:
                total_digits += digit_count
                yield from (
                    Span(kind, start, end)
                    for kind, counts in DIGIT_COUNTS.items()
                    if total_digits in counts
                )


def _find_email_candidates(text: str) -> Iterator[Span]:
    """Yield e-mail candidates, including non-ASCII addresses and those obfuscated with "at", "dot" or spaces."""
    for domain in AT.finditer(text):
        if local_part := LOCAL_PART.match(text, 0, domain.start()):
            yield Span("mailbox", local_part.start(), domain.end())


def _find_token_candidates(text: str) -> Iterator[Span]:
    """Yield long tokens that contain a digit as candidate secrets."""
    for suffix in TOKEN_SUFFIX.finditer(text):
        start = TOKEN_PREFIX.match(text, 0, suffix.start()).start()
        if suffix.end() - start >= MIN_TOKEN_LENGTH:
            yield Span("secret", start, suffix.end())
