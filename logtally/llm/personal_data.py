"""Detect personally identifiable information (PII) in text. Runs on the executors."""

from collections.abc import Iterator
from typing import NamedTuple

import regex

from logtally.llm.names import GIVEN_NAMES, TITLES

NAME_POOL_BY_NAME = {name: names for names in GIVEN_NAMES.values() for name in names}

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV6_GROUP = "[0-9A-Fa-f]{1,4}"
_STRUCTURED_PII_PATTERN = regex.compile(
    rf"""(?<![\p{{L}}\p{{N}}])(?:
        (?<email> [\p{{L}}\p{{N}}][\w.+%'-]{{0,127}}+ @ (?:[\p{{L}}\p{{N}}-]{{1,63}}\.){{1,8}} \p{{L}}{{2,24}} )
      | (?<ipv4> (?<![0-9]\.) {_OCTET} (?:\.{_OCTET}){{3}} (?!\.[0-9]) )
      | (?<ipv6> (?=[A-Fa-f:]{{0,39}}[0-9])
            (?: (?:{_IPV6_GROUP}:){{7}}{_IPV6_GROUP} | (?=\w{{4}})(?:{_IPV6_GROUP}:){{1,6}}(?::{_IPV6_GROUP}){{1,6}} ) (?![\w:]) )
      | (?<iban> [A-Z]{{2}}[0-9]{{2}} (?:\ ?[A-Z0-9]{{4}}){{2,7}} (?:\ ?[A-Z0-9]{{1,3}})? \b )
      | (?<card> (?<![0-9]\.) (?: [0-9]{{13,19}} | [0-9]{{4}} (?:[\ -][0-9]{{4}}){{3}}
            | [0-9]{{4}}[\ -][0-9]{{6}}[\ -][0-9]{{4,5}} ) )
      | (?<ssn> [0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}} )
      | (?<phone> (?:\+1[\ .-]?)? (?<number> (?:\([0-9]{{3}}\)\ ?|[0-9]{{3}}[.-]) [0-9]{{3}}[\ .-][0-9]{{4}} )
            | \+(?:[17]|[0-9]{{2,3}}?) [\ .-]?
              (?<number> (?:\([0-9]{{1,4}}\)|[0-9]{{1,4}}) (?:[\ .-]?[0-9]{{2,4}}){{3,4}} )
            | (?<number> 0[1-9](?:[\ .][0-9]{{2}}){{4}} | 0[1-9][0-9]{{1,3}}[\ /-][0-9]{{3,4}}\ ?[0-9]{{3,4}} ) )
    )(?![0-9])""",
    regex.VERBOSE,
)
_NAME_WORD = regex.compile(
    r"(?<![\p{L}\p{N}])(?:(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]{0,39}|[\p{Arabic}&&\p{L}]{2,20})(?!\w)",
    regex.VERSION1,
)
_WITHIN_NAME = (" ", "-")
_AFTER_ABBREVIATION = (" ", ". ", ".")
_MAX_SURNAMES = 2
_CARD_WORD = regex.compile(r"(?i)\b(?:card|visa|mastercard|amex)\b")

# Matches every text that contains PII, and is simple enough for a non-backtracking regex engine.
PII_PREFILTER_PATTERN = "|".join(
    [
        "[0-9@]",
        *(f"{title}[. ]" for title in TITLES),
        *(f"{n.title()}|{n.upper()}" for n in NAME_POOL_BY_NAME),
    ]
)


class Mention(NamedTuple):
    """A PII span in code points, with its entity ``kind`` and a ``value`` normalized for case and formatting."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Return all PII mentions, non-overlapping and sorted by position."""
    structured_mentions = list(_find_structured_mentions(text))
    masked_parts, offset = [], 0
    for mention in structured_mentions:
        masked_parts += [
            text[offset : mention.start],
            "\0" * (mention.end - mention.start),
        ]
        offset = mention.end
    return sorted(
        [
            *structured_mentions,
            *_find_name_mentions("".join([*masked_parts, text[offset:]])),
        ]
    )


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _fold_case(text: str) -> str:
    """Lowercase the text without changing its length."""
    return text.replace("İ", "i").lower()


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    """Yield emails, IP addresses, IBANs, card numbers, SSNs and phone numbers.

    Numbers with an invalid checksum are assumed to be order numbers or similar and skipped, except for card
    numbers preceded by a card keyword.
    """
    for match in _STRUCTURED_PII_PATTERN.finditer(text):
        kind, start = match.lastgroup, match.start()
        value = _fold_case(match["number"] or match[0])
        if kind not in ("email", "ipv4", "ipv6"):
            value = "".join(filter(str.isalnum, value))
        is_invalid_card = (
            kind == "card"
            and luhn_remainder(value)
            and not _CARD_WORD.search(text, max(start - 24, 0), start)
        )
        if not is_invalid_card and (kind != "iban" or iban_remainder(value) == 1):
            yield Mention(start, match.end(), kind, value)


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Yield every occurrence of a known given name or an inferred surname.

    Surnames are inferred from the capitalized words that follow a given name or a title.
    """
    words = list(_NAME_WORD.finditer(text))
    surnames = set()
    remaining_surnames = 0
    separators = ()
    prev_end = 0
    for word in words:
        remaining_surnames = (
            remaining_surnames if text[prev_end : word.start()] in separators else 0
        )
        separators, prev_end = _WITHIN_NAME, word.end()
        if word[0] in TITLES:
            remaining_surnames = _MAX_SURNAMES
            separators = _AFTER_ABBREVIATION
        elif _fold_case(word[0]) in NAME_POOL_BY_NAME:
            # Uncased scripts give no indication of where a name ends.
            remaining_surnames = _MAX_SURNAMES if word[0][0].isupper() else 0
        elif len(word[0]) == 1:
            separators = _AFTER_ABBREVIATION
        elif remaining_surnames:
            surnames.add(_fold_case(word[0]))
            remaining_surnames -= 1
    for word in words:
        if (value := _fold_case(word[0])) in NAME_POOL_BY_NAME or value in surnames:
            yield Mention(
                *word.span(),
                "given_name" if value in NAME_POOL_BY_NAME else "surname",
                value,
            )
