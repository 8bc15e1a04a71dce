"""Column expressions that generate deterministic surrogates for PII entities from a secret key.

An entity's *identity* is the normalized form of its mentions: lowercased and, for numbers, stripped of separators. A
surrogate is another identity of the same kind, which `format_surrogate` then formats to match each mention.
"""

import hashlib
import hmac
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    create_map,
    element_at,
    floor,
    initcap,
    least,
    left,
    length,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    sha2,
    split,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from loadtally.llm.pii_patterns import (
    CARD,
    FAMILY_NAME,
    GIVEN_NAME,
    IBAN,
    IPV4,
    PHONE,
    SSN,
)

# Lengthen the surrogate after this many collisions, in case the format's value space is exhausted.
ATTEMPTS_PER_LENGTH = 8

# Per script: its regex, the consonants and vowels for generated family names, and a suffix rule of the form
# (regex for feminine names, suffix if the original name matches, default suffix).
_SCRIPTS = (
    (r"\p{IsCyrillic}", "бвгдзклмнпрст", "аеиоу", ("[ая]$", "ова", "ов")),
    (r"\p{IsGreek}", "βγδκλμνπρτφχ", "αειο", ("[^ςσ]$", "ίδου", "ίδης")),
    (r"\p{L}", "bcdfghklmnprstvwz", "aeiou", ("(?:ov|ev|sk)a$", "ova", "er")),
)
_NOT_ALPHANUMERIC = r"[^\p{L}\p{N}]"


def normalize_identity(mention: Column, kind: Column) -> Column:
    """Normalize the replaceable part of a mention: lowercase it and strip separators from numeric identifiers."""
    is_numeric_id = kind.isin(CARD.name, PHONE.name, SSN.name, IBAN.name)
    return lower(
        when(is_numeric_id, regexp_replace(mention, _NOT_ALPHANUMERIC, "")).otherwise(
            mention
        )
    )


def keyed_seed(secret: str, *parts: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of ``parts``."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    message = concat_ws(":", *parts).cast("binary")
    return sha2(concat(outer_key, unhex(sha2(concat(inner_key, message), 256))), 256)


def build_name_mapping(
    secret: str, given_names: Mapping[tuple[str, str], Sequence[str]]
) -> dict[str, str]:
    """Build a keyed cyclic permutation of each name list, so the mapping is one-to-one and no name maps to itself."""
    name_mapping = {}
    for names in given_names.values():
        lowercase_names = {name.lower() for name in names}
        cycle = sorted(
            lowercase_names,
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        if len(cycle) < 2 or not all(
            name.isalpha() and name not in name_mapping for name in cycle
        ):
            raise ValueError(
                "each list needs two or more given names, made of letters and in no other list"
            )
        name_mapping |= dict(zip(cycle, cycle[1:] + cycle[:1]))
    return name_mapping


def propose_surrogate(
    kind: Column,
    identity: Column,
    seed: Column,
    attempt: Column,
    name_mapping: Mapping[str, str],
) -> Column:
    """Generate a candidate surrogate deterministically from the identity and the seed for this ``attempt``."""
    extra_length = floor(attempt / ATTEMPTS_PER_LENGTH).cast("int")
    scrambled = _scramble(concat(identity, repeat(lit("0"), extra_length)), seed)
    name_lookup = create_map(
        *(lit(name) for pair in name_mapping.items() for name in pair)
    )
    return (
        when(kind == GIVEN_NAME, name_lookup[identity])
        .when(kind == FAMILY_NAME, _surrogate_family_name(identity, seed, attempt))
        .when(
            (kind == IPV4.name) & (extra_length == 0), _surrogate_ipv4(identity, seed)
        )
        .when(
            kind == CARD.name,
            _with_luhn_digit(concat(left(identity, lit(1)), substr(scrambled, lit(3)))),
        )
        .when(
            kind == IBAN.name,
            _build_iban(left(identity, lit(2)), substr(scrambled, lit(5))),
        )
        .when(
            kind.isin(PHONE.name, SSN.name),
            overlay(scrambled, _seeded_char("234578", seed, lit(-1)), 1),
        )
        .otherwise(scrambled)
    )


def format_surrogate(surrogate: Column, mention: Column, kind: Column) -> Column:
    """Apply the separators and capitalization of ``mention`` to the surrogate."""
    chars = regexp_extract_all(surrogate, lit(r"[\p{L}\p{N}]"), 0)
    # A slot is a letter or digit plus its leading separators. Extra surrogate characters follow the last slot.
    slots = regexp_extract_all(
        mention, lit(rf"\G{_NOT_ALPHANUMERIC}*+[\p{{L}}\p{{N}}]"), 0
    )

    def fill_slot(slot: Column, char: Column) -> Column:
        cased_char = when(slot.rlike(r"\p{Lu}"), upper(char)).otherwise(char)
        return concat_ws("", left(slot, length(slot) - 1), cased_char)

    suffix = substr(mention, length(array_join(slots, "")) + 1)
    formatted = concat(array_join(zip_with(slots, chars, fill_slot), ""), suffix)
    return when(kind.isin(GIVEN_NAME, FAMILY_NAME), initcap(surrogate)).otherwise(
        formatted
    )


def _seeded_index(n_choices: Column | int, seed: Column, position: Column) -> Column:
    return pmod(xxhash64(seed, position), lit(n_choices)).cast("int")


def _seeded_char(alphabet: Column | str, seed: Column, position: Column) -> Column:
    return substr(
        lit(alphabet), _seeded_index(length(lit(alphabet)), seed, position) + 1, lit(1)
    )


def _scramble(identity: Column, seed: Column) -> Column:
    """Replace digits with seeded digits and letters with seeded letters of the same script. Hex input stays hex."""

    def scramble_with(letter_classes: Sequence[tuple[str, str]]) -> Column:
        def replace_char(char: Column, position: Column) -> Column:
            char_classes = [(r"\p{N}", digits), *letter_classes]
            alphabets = [
                when(char.rlike(pattern), alphabet)
                for pattern, alphabet in char_classes
            ]
            return _seeded_char(coalesce(*alphabets, char), seed, position)

        return array_join(transform(split(identity, ""), replace_char), "")

    scripts = [("[a-z]", ascii_lowercase)]
    scripts += [
        (script, consonants + vowels) for script, consonants, vowels, _ in _SCRIPTS
    ]
    return when(
        identity.rlike(r"\A[0-9a-f:]*+\z"), scramble_with([("[a-f]", "abcdef")])
    ).otherwise(scramble_with(scripts))


def _surrogate_family_name(identity: Column, seed: Column, attempt: Column) -> Column:
    """Generate a pronounceable name with the original's script and grammatical gender. Each retry makes it longer."""

    def generate_name(
        consonants: str, vowels: str, suffix_rule: tuple[str, str, str]
    ) -> Column:
        letters = transform(
            sequence(lit(0), 4 + 2 * attempt),
            lambda position: _seeded_char(
                when(position % 2 == 0, consonants).otherwise(vowels), seed, position
            ),
        )
        return concat(
            array_join(letters, ""),
            when(identity.rlike(suffix_rule[0]), suffix_rule[1]).otherwise(
                suffix_rule[2]
            ),
        )

    return coalesce(
        *(
            when(identity.rlike(script), generate_name(*parts))
            for script, *parts in _SCRIPTS
        )
    )


def _surrogate_ipv4(identity: Column, seed: Column) -> Column:
    """Generate an IPv4 address that preserves the number of digits in each octet."""

    def replace_octet(octet: Column, position: Column) -> Column:
        minimum = element_at(lit([1, 10, 100]), length(octet))
        return (
            minimum
            + _seeded_index(least(minimum * 10, lit(255)) - minimum, seed, position)
        ).cast("string")

    return array_join(transform(split(identity, r"\."), replace_octet), ".")


def _with_luhn_digit(number: Column) -> Column:
    def luhn_value(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, translate(digit, digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    values = transform(split(reverse(number), ""), luhn_value)
    total = aggregate(values, lit(0), lambda acc, x: acc + x)
    return concat(number, pmod(-total, lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN from the country code, the ISO 7064 check digits and the account number."""

    def mod97_step(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), mod97_step
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)
