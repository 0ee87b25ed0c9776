"""PII anchors and the parsers that expand them into validated matches.

Each parser takes the text, the `start` and `end` of its anchor, and `floor`, the lower bound for scanning backwards.
It returns the matched spans and a resume offset. Anchors before that offset can be skipped for this parser.
"""

import ipaddress
import re
from collections.abc import Callable, Sequence
from string import ascii_letters, ascii_lowercase, digits, hexdigits
from typing import NamedTuple

ParseResult = tuple[list[tuple[int, int]], int]

# Keywords that precede a secret, an account number or a phone number, and street name suffixes.
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
    "access_key",
    "secret_key",
)
ACCOUNT_KEYWORDS = ("account", "acct", "passport", "routing", "social security", "ssn")
PHONE_KEYWORDS = ("fax", "mobile", "phone", "tel", "telephone")
STREET_SUFFIXES = ("avenue", "boulevard", "drive", "lane", "road", "street")
# At-signs that are URL-encoded, or obfuscated to hide an address from crawlers.
OBFUSCATED_AT_SIGNS = ("%40", "(at)", "[at]", "{at}")
# Published formats of common API keys, keyed by lowercase prefix.
API_KEY_PATTERNS = {
    "akia": r"AKIA[0-9A-Z]{16}",
    "ghp_": r"ghp_[0-9A-Za-z]{30,}",
    "sk-": r"sk-[0-9A-Za-z_-]{20,}",
    "xoxb-": r"xoxb-[0-9A-Za-z-]{20,}",
}

_MAILBOX_CHARACTERS = frozenset(ascii_letters + digits + "._%+-")
# Cased letters and combining accents only. Other scripts may omit spaces, so their prose would match as a mailbox.
_CASED_LETTERS = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x2000))
    if letter.lower() != letter.upper()
)
_ACCENTS = "".join(map(chr, range(0x300, 0x370)))
_UNICODE_MAILBOX_CHARACTERS = _MAILBOX_CHARACTERS.union(_CASED_LETTERS, _ACCENTS)
_UNICODE_LETTERS = f"A-Za-z{_CASED_LETTERS}{_ACCENTS}"
_IPV6_CHARACTERS = frozenset(hexdigits + ":")
_DIGITS = frozenset(digits)
_STREET_LOOKBACK_CHARS = 80

# Each pattern is matched at a single position and backtracks by at most a few characters.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EXTENDED_DOMAIN = re.compile(
    rf"(?:[{_UNICODE_LETTERS}0-9-]++(?:\.| ?[(\[{{](?i:dot)[)\]}}] ?))+[{_UNICODE_LETTERS}]{{2,}}+"
)
_IPV4_TAIL = re.compile(r"(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CARD_GROUPS = re.compile(
    r"(?<![0-9])[3-6][0-9]{3}(?:[0-9]{12,15}|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"
)
_SHORT_CARD = re.compile(
    r"3(?:[47][0-9]{2}([ -]?)[0-9]{6}\1[0-9]{5}|[068][0-9]{2}([ -])[0-9]{6}\2[0-9]{4})(?!\w)"
)
_LEADING_PHONE = re.compile(r"\+[0-9](?:[ ().-]{0,2}[0-9]){7,14}(?= )")
_NUMBER_AFTER_KEYWORD = re.compile(
    r"(?: (?i:number|no\.?))?[ :#.=]{1,3}(\(?[0-9](?:[ ().-]{0,2}[0-9]){6,19})(?![0-9])"
)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_IPV6_TAIL = re.compile(r"[0-9A-Fa-f:]*+")
_HOUSE_NUMBER_AND_STREET = re.compile(
    r"(?<![\w.,])[0-9]{1,5}[A-Za-z]?(?: [A-Z0-9][\w.']{1,20}){1,3}\Z"
)
_ASSIGNED_VALUE = re.compile(
    r"""["']?[ \t]{0,8}[=:][ \t]{0,8}(?:(["'])([^\s"']{6,})\1|([^\s"',;&]{6,}))"""
)
_API_KEY = re.compile("|".join(API_KEY_PATTERNS.values()))
_CREDENTIALS = re.compile(r"[^\s/:@]++:[^\s/@]++(?=@)")


class Parser(NamedTuple):
    """A parser for one `kind` of PII. `expand` is called at each occurrence of the lowercase `anchors`."""

    kind: str
    anchors: Sequence[str]
    expand: Callable[[str, int, int, int], ParseResult]


def _scan_left(
    text: str, position: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while position > floor and text[position - 1] in allowed_chars:
        position -= 1
    return position


def _is_word_start(text: str, position: int) -> bool:
    return position == 0 or not text[position - 1].isalnum()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in _DIGITS]


def _is_valid_card(text: str, min_digits: int = 16) -> bool:
    card_digits = _extract_digits(text)
    luhn_sum = sum(card_digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2]
    )
    return min_digits <= len(card_digits) <= 19 and luhn_sum % 10 == 0


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _scan_left(text, start, floor, _MAILBOX_CHARACTERS)
    domain = _DOMAIN.match(text, end)
    return (
        ([(span_start, domain.end())], domain.end())
        if domain and span_start < start
        else ([], floor)
    )


def _parse_extended_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an email address with accents or an obfuscated at-sign, which `_parse_email` misses or truncates."""
    if text[start] in "([{":
        start = start - text.endswith(" ", floor, start)
        end = end + text.startswith(" ", end)
    span_start = _scan_left(text, start, floor, _UNICODE_MAILBOX_CHARACTERS)
    domain = _EXTENDED_DOMAIN.match(text, end)
    if not domain or span_start == start:
        return [], end
    is_plain = text[start] == "@" and text[span_start : domain.end()].isascii()
    return [] if is_plain else [(span_start, domain.end())], domain.end()


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _scan_left(text, start, floor, _DIGITS)
    tail = _IPV4_TAIL.match(text, start)
    if not tail or span_start == start:
        return [], floor
    octets = (
        octet.lstrip("0").zfill(3) for octet in text[span_start : tail.end()].split(".")
    )
    is_valid = all(len(octet) == 3 and octet <= "255" for octet in octets)
    return [(span_start, tail.end())] if is_valid else [], tail.end()


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _DIGIT_RUN.match(text, start)
    return (
        [match.span()] if len(match[0]) >= 16 and _is_valid_card(match[0]) else []
    ), match.end()


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _INTERNATIONAL_PHONE.match(text, start)
    if not match:
        return [], floor
    return (
        [match.span()] if 8 <= len(_extract_digits(match[0])) <= 15 else []
    ), match.end()


def _parse_embedded_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a card number that `_parse_card` misses because of an adjacent number, such as its expiry date."""
    match = _DIGIT_RUN.match(text, start)
    if len(match[0]) <= 16 or _is_valid_card(match[0]):
        return [], match.end()
    return [
        card.span()
        for card in _CARD_GROUPS.finditer(text, *match.span())
        if _is_valid_card(card[0])
    ], match.end()


def _parse_short_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a 15-digit card number, or a 14-digit one in the standard 4-6-4 grouping."""
    card = _is_word_start(text, start) and _SHORT_CARD.match(text, start)
    is_fraction = start > 1 and text[start - 1] in ".," and text[start - 2] in _DIGITS
    return (
        ([card.span()], card.end())
        if card and not is_fraction and _is_valid_card(card[0], 14)
        else ([], floor)
    )


def _parse_leading_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number that `_parse_phone` rejects as too long because another number follows it."""
    match = _LEADING_PHONE.match(text, start)
    if match and len(_extract_digits(_INTERNATIONAL_PHONE.match(text, start)[0])) > 15:
        return [match.span()], match.end()
    return [], floor


def _parse_number_after_keyword(
    text: str, start: int, end: int, floor: int
) -> ParseResult:
    match = _is_word_start(text, start) and _NUMBER_AFTER_KEYWORD.match(text, end)
    return ([match.span(1)], match.end()) if match else ([], floor)


def _parse_iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IBAN as the longest prefix with a valid checksum, since uppercase text may follow it.

    The anchor is the boundary between the country code and the check digits, so no keyword is required.
    """
    span_start = start - 1
    match = (
        span_start >= floor
        and _is_word_start(text, span_start)
        and _IBAN.match(text, span_start)
    )
    for span_end in range(match.end(), span_start + 14, -1) if match else ():
        if text[span_end - 1] == " " or text[span_end : span_end + 1].isalnum():
            continue
        iban = text[span_start:span_end].replace(" ", "")
        if (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        ):
            return [(span_start, span_end)], span_end
    return [], floor


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _scan_left(text, start, floor, _IPV6_CHARACTERS)
    span_end = _IPV6_TAIL.match(text, start).end()
    # Matches with fewer than three colons are usually slices or scope operators in source code.
    if (
        text.count(":", span_start, span_end) < 3
        or not _is_word_start(text, span_start)
        or text[span_end : span_end + 1].isalnum()
    ):
        return [], span_end
    try:
        ipaddress.IPv6Address(text[span_start:span_end])
    except ValueError:
        return [], span_end
    return [(span_start, span_end)], span_end


def _parse_street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    is_street_suffix = text[start + 1].isupper() and not text[end : end + 1].isalnum()
    match = is_street_suffix and _HOUSE_NUMBER_AND_STREET.search(
        text, max(floor, start - _STREET_LOOKBACK_CHARS), start
    )
    return ([(match.start(), end)], end) if match else ([], floor)


def _parse_assigned_secret(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a quoted value, or an unquoted one that contains a digit or directly follows an equals sign."""
    match = _ASSIGNED_VALUE.match(text, end)
    if not match:
        return [], floor
    is_secret = (
        match[2] or text[match.start(3) - 1] == "=" or not _DIGITS.isdisjoint(match[3])
    )
    return [match.span(match.lastindex)] if is_secret else [], match.end()


def _parse_api_key(text: str, start: int, end: int, floor: int) -> ParseResult:
    key = _is_word_start(text, start) and _API_KEY.match(text, start)
    return ([key.span()], key.end()) if key else ([], floor)


def _parse_url_credentials(text: str, start: int, end: int, floor: int) -> ParseResult:
    credentials = _CREDENTIALS.match(text, end)
    return ([credentials.span()], credentials.end()) if credentials else ([], floor)


PARSERS = (
    Parser("email", ["@"], _parse_email),
    Parser("ip", [f".{digit}" for digit in digits], _parse_ipv4),
    Parser("card", digits, _parse_card),
    Parser("phone", [f"+{digit}" for digit in digits], _parse_phone),
    Parser("account", digits, _parse_embedded_card),
    Parser("account", ACCOUNT_KEYWORDS, _parse_number_after_keyword),
    Parser("account", ["30", "34", "36", "37", "38"], _parse_short_card),
    Parser(
        "account",
        [letter + digit for letter in ascii_lowercase for digit in digits],
        _parse_iban,
    ),
    Parser("address", ["@", *OBFUSCATED_AT_SIGNS], _parse_extended_email),
    Parser("address", [f"+{digit}" for digit in digits], _parse_leading_phone),
    Parser("address", PHONE_KEYWORDS, _parse_number_after_keyword),
    Parser("address", [f":{digit}" for digit in digits + "abcdef"], _parse_ipv6),
    Parser(
        "address", [f" {suffix}" for suffix in STREET_SUFFIXES], _parse_street_address
    ),
    Parser("secret", SECRET_KEYWORDS, _parse_assigned_secret),
    Parser("secret", list(API_KEY_PATTERNS), _parse_api_key),
    Parser("secret", ["://"], _parse_url_credentials),
)
