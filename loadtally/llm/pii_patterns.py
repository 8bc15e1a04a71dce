"""PII detection rules: Java regexes for each entity kind, and word lists for recognising names."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    when,
)

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"


@dataclass(frozen=True)
class EntityKind:
    """A PII entity type. ``keep_start`` and ``keep_end`` match the non-identifying prefix and suffix to preserve."""

    name: str
    pattern: str
    keep_start: str = ""
    keep_end: str = ""


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9a-fA-F]{1,4}"
_SECRET_LABEL = r"""(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)["']? ?[=:] ?["']?"""
_API_KEY_PREFIX = "(?:AKIA|ASIA|AIza|gh[opsu]_|hf_|sk-|sk_live_|xox[abp]-)"

EMAIL = EntityKind(
    "email",
    r"[\p{L}\p{N}_.%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    keep_end=r"\.\p{L}+",
)
IPV4 = EntityKind("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)")
IPV6 = EntityKind(
    "ipv6",
    rf"[23fF][0-9a-fA-F]{{3}}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})",
    keep_start=".",
)
# A mistyped card number is still sensitive, so the check digit is not validated.
CARD = EntityKind("card", r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}")
SSN = EntityKind("ssn", r"\d{3}-\d\d-\d{4}")
PHONE = EntityKind(
    "phone",
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
    keep_start=r"\+[17]|\+\d{2,3}(?=\D)|\+\d\d|1(?=(?:\D*\d){10})",
)
IBAN = EntityKind(
    "iban", r"[A-Z]{2}\d\d ?[A-Z0-9]{4} ?\d{4}(?: ?[A-Z0-9]{4}){0,5}(?: ?\d{1,3})?"
)
SECRET = EntityKind(
    "secret",
    # To avoid matching prose, a value after a colon and a space must be quoted or not be a plain word.
    rf"""{_SECRET_LABEL}(?!(?<=: )\p{{L}}++[.,;!?]?(?:\s|$))[^\s"']{{5,}}[^\s"'.,;]|{_API_KEY_PREFIX}[\w-]{{16,}}""",
    keep_start=f"{_SECRET_LABEL}|{_API_KEY_PREFIX}",
)
KINDS = (EMAIL, IPV4, CARD, SSN, PHONE, IPV6, IBAN, SECRET)
GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"

# Common given names, by script and gender. Each name is replaced by another from the same list.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Emily Emma Olivia
        Alice Jane Laura Julia Maria Anna Sophie Claire Ursula Monika Sabine Carmen Lucía Isabel Priya
        Fatima""".split(),
    (
        "latin",
        "male",
    ): """James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew Paul
        Peter George Bob Pierre Jacques Louis Hans Klaus Jürgen Stefan José Carlos Juan Miguel Rahul Ahmed""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Иван Александр Сергей Дмитрий Андрей Алексей Михаил Николай Владимир Павел".split(),
    ("greek", "female"): "Μαρία Ελένη Αικατερίνη Βασιλική Σοφία Αγγελική".split(),
    ("greek", "male"): "Γιώργος Δημήτρης Κωνσταντίνος Γιάννης Νίκος Παναγιώτης".split(),
}
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sra Señor Señora".split()
)

_NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+){0,2}"


def names_in(text: Column, given_names: list[str]) -> Column:
    """Extract distinct name words: those after a title, or a given name and the capitalised word that follows it."""
    titles = rf"(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}+"
    given = rf"(?:{'|'.join(given_names)}) (?:\p{{Lu}}\. )?"
    prefix = rf"(?=\p{{Lu}}){WORD_START}(?:{titles}|(?={given}\p{{Lu}}[\p{{L}}'’]))"
    name_pattern = f"{prefix}((?:{given}){{0,3}}{_NAME_WORD}){WORD_END}"
    full_names = array_join(regexp_extract_all(text, lit(name_pattern), 1), " ")
    return array_distinct(regexp_extract_all(full_names, lit(_NAME_WORD), 0))


def mention_pattern(names: Column) -> Column:
    """Build a regex that matches all PII mentions in a text, including standalone occurrences of ``names``."""
    numeric_pattern = "|".join(kind.pattern for kind in (IPV4, CARD, SSN, PHONE))
    entity_pattern = rf"{EMAIL.pattern}|(?=[\d+(])(?:{numeric_pattern})|{IPV6.pattern}|{IBAN.pattern}|{SECRET.pattern}"
    # Sort descending so that a compound name is tried before its first part.
    alternatives = concat_ws("|", lit(entity_pattern), sort_array(names, asc=False))
    return concat(lit(f"{WORD_START}(?:"), alternatives, lit(f"){WORD_END}"))


def classify_mention(mention: Column, given_names: list[str]) -> Column:
    """Return the name of the mention's entity kind."""
    kinds = [
        when(mention.rlike(rf"\A(?:{kind.pattern})\z"), kind.name) for kind in KINDS
    ]
    return coalesce(
        *kinds, when(mention.isin(given_names), GIVEN_NAME), lit(FAMILY_NAME)
    )


def preserved_affixes(mention: Column, kind_name: Column) -> tuple[Column, Column]:
    """Return the prefix and suffix of a mention that are preserved in its surrogate."""

    def extract(patterns: dict[str, str]) -> Column:
        cases = [
            when(kind_name == name, regexp_extract(mention, pattern, 0))
            for name, pattern in patterns.items()
        ]
        return coalesce(*cases, lit(""))

    prefixes = {
        kind.name: rf"\A(?:{kind.keep_start})" for kind in KINDS if kind.keep_start
    }
    return extract(prefixes), extract(
        {kind.name: rf"(?:{kind.keep_end})\z" for kind in KINDS if kind.keep_end}
    )
