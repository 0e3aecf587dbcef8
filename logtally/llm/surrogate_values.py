"""Executor-side generation of keyed, format-preserving surrogate values.

A value's *format* lists the allowed symbols at each position. The key defines a secret cyclic permutation of all
values in a format, and a value's candidates are its successors in that cycle. Distinct values therefore have distinct
first candidates, and no value is its own first candidate.
"""

import unicodedata
from collections.abc import Sequence
from hashlib import sha256, shake_256
from math import prod

from logtally.llm.names import CHARACTER_CLASSES, SURNAME_ENDINGS
from logtally.llm.personal_data import NAME_POOL_BY_NAME, iban_remainder, luhn_remainder

Format = list[Sequence[str]]

_CLASS_OF = {
    character: members for members in CHARACTER_CLASSES for character in members
}
_OCTETS = {
    digits: [str(n) for n in range(256) if len(str(n)) == digits]
    for digits in (1, 2, 3)
}
_CHECK = "?"
_FEISTEL_ROUNDS = 10


def parse_value_format(kind: str, value: str) -> tuple[Sequence[str], Format]:
    """Split a value into symbols and return the alphabet for each. Symbols that identify the value's type are fixed."""
    if kind == "given_name":
        return [value], [NAME_POOL_BY_NAME[value]]
    if kind == "ipv4":
        return value.split("."), [_OCTETS[len(octet)] for octet in value.split(".")]
    if kind == "ipv6":
        return value, [
            _CLASS_OF["0"] if c.isdigit() else "abcdef" if c.isalpha() else c
            for c in value
        ]
    prefix_len = suffix_len = 0
    if kind == "email":
        suffix_len = len(value.rpartition(".")[2])
    elif kind == "surname":
        suffix_len = next(
            (len(suffix) for suffix in SURNAME_ENDINGS if value[2:].endswith(suffix)), 0
        )
    elif kind == "card":
        value, prefix_len = value[:-1] + _CHECK, 1
    elif kind == "iban":
        value, prefix_len = value[:2] + 2 * _CHECK + value[4:], 2
    alphabets = [
        _character_class(c) if prefix_len <= i < len(value) - suffix_len else c
        for i, c in enumerate(value)
    ]
    if kind == "phone":
        alphabets[0] = "0" if value[0] == "0" else "123456789"
    return value, alphabets


def format_id(kind: str, alphabets: Format) -> bytes:
    return sha256(repr((kind, alphabets)).encode()).digest()[:16]


def generate_candidate(kind: str, value: str, key: bytes, attempt: int) -> str:
    """Return the value ``attempt`` steps after ``value`` in its format's cycle, with check digits recomputed."""
    symbols, alphabets = parse_value_format(kind, value)
    domain_size, index = prod(map(len, alphabets)), 0
    for symbol, alphabet in zip(symbols, alphabets):
        index = index * len(alphabet) + alphabet.index(symbol)
    subkey = sha256(key).digest() + format_id(kind, alphabets)
    rounds = range(_FEISTEL_ROUNDS)
    index = _permute(
        (_permute(index, domain_size, subkey, rounds) + attempt) % domain_size,
        domain_size,
        subkey,
        rounds[::-1],
    )
    new_symbols = []
    for alphabet in reversed(alphabets):
        index, symbol_index = divmod(index, len(alphabet))
        new_symbols.append(alphabet[symbol_index])
    result = ("." if kind == "ipv4" else "").join(reversed(new_symbols))
    if kind == "card":
        return result[:-1] + str(
            (luhn_remainder(value) - luhn_remainder(result[:-1] + "0")) % 10
        )
    if kind == "iban":
        return result.replace(
            2 * _CHECK, f"{98 - iban_remainder(result.replace(_CHECK, '0')):02}"
        )
    return result


def apply_original_layout(original: str, kind: str, surrogate: str) -> str:
    """Format a surrogate with the casing, separators and country code of the original mention."""
    if kind == "given_name":
        return surrogate.upper() if original.isupper() else surrogate.title()
    if len(surrogate) < len(original):
        remaining = list(surrogate)
        surrogate = "".join(
            remaining.pop() if c.isalnum() and remaining else c
            for c in reversed(original)
        )[::-1]
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(original, surrogate)
    )


def _character_class(character: str) -> str:
    """Return the character's class or, for unlisted letters, the same-category letters in its 128-code-point block."""
    if character in _CLASS_OF or not character.isalpha():
        return _CLASS_OF.get(character, character)
    block = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
    return "".join(
        c
        for c in block
        if c not in _CLASS_OF and _letter_category(c) == _letter_category(character)
    )


def _letter_category(letter: str) -> tuple[str, str, int]:
    return (
        unicodedata.category(letter),
        unicodedata.name(letter, "").partition(" ")[0],
        len(letter.upper()),
    )


def _permute(index: int, domain_size: int, key: bytes, rounds: range) -> int:
    """Apply a keyed permutation of ``range(domain_size)``. Reversing ``rounds`` gives the inverse.

    Uses a Feistel network with cycle walking to keep the result in range (Black and Rogaway, 2002).
    """
    half_bits = (domain_size.bit_length() + 1) // 2
    mask = (1 << half_bits) - 1
    half_bytes = (half_bits + 7) // 8
    while True:
        left, right = index >> half_bits, index & mask
        for round_index in rounds:
            digest = shake_256(
                key + bytes([round_index]) + right.to_bytes(half_bytes, "big")
            ).digest(half_bytes)
            left, right = right, left ^ int.from_bytes(digest, "big") & mask
        if (index := right << half_bits | left) < domain_size:
            return index
