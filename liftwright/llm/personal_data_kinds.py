"""Candidate patterns and labeler rules for each kind of personal data (PII).

Patterns use possessive quantifiers and match only from the start of a character run, so they take linear time
and cannot overflow the stack on long texts.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substring_index,
    transform,
    when,
)

# Gazetteers: common given names, email providers, street suffixes, and prefixes of public API key formats.
GIVEN_NAMES = (
    "alice ana andreas anna anne antonio barbara bob carlos carmen charles daniel david elizabeth emma "
    "francisco hans isabel james jane javier jean jennifer john josé joseph juan julia klaus laura linda "
    "luis manuel maria maría marie mary michael michel nicolas patricia paul peter pierre richard robert "
    "sarah sophie stefan susan thomas ursula william"
)
MAIL_HOSTS = "aol gmail gmx hotmail icloud mail outlook proton yahoo"
STREET_WORDS = (
    "ave avenue blvd boulevard court drive lane place rd road square st street way"
)
KEY_PREFIXES = "AIza AKIA ASIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"

# Words that are capitalised in titles and organisation names, and salutations that precede a person's name.
NON_PERSONAL_WORDS = "all and bank commons company general inc license ltd of public reserved rights the university"
SALUTATIONS = "Contact Dear Dr Frau Hello Herr Hi Mme Mr Mrs Ms Prof Sr Sra"

# Cue words indicating that the following number or code is not a personal identifier.
NON_PERSONAL_CUES = "build checksum commit invoice isbn md5 order release section serial sha1 sha256 sku version"

# Words allowed between a cue and its value.
LINKING_WORDS = "at de is ist me no number on to us"


def regex_alternation(words: str) -> str:
    """Build a regex that matches any of the space-separated words."""
    return f"(?:{'|'.join(words.split())})"


class PersonalDataKind(NamedTuple):
    """Detection rules for one kind of personal data.

    ``well_formed`` validates a match of ``pattern``, returning null to abstain. ``known`` is a regex built from
    a gazetteer, and ``cues`` are context words that typically precede the value. Matches of a ``base`` kind are
    reported if and only if they are well-formed; for other kinds, the trained classifier decides.
    """

    name: str
    pattern: str
    well_formed: Callable[[Column], Column]
    known: str | None
    cues: str
    base: bool = False


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octet_pattern = r"^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
    return forall(split(value, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(_extract_digits(value)).between(16, 19), passes_luhn).otherwise(
        False
    )


_MAIL_CUES = "contact e-mail email mail mailto write"
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone"
_KNOWN_MAIL_HOST = rf"(?i)[@ \])]{regex_alternation(MAIL_HOSTS)}[0-9]*\b"
_OBFUSCATED_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"

PERSONAL_DATA_KINDS = (
    PersonalDataKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        _KNOWN_MAIL_HOST,
        _MAIL_CUES,
        base=True,
    ),
    PersonalDataKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        None,
        "address client host ip server",
        base=True,
    ),
    PersonalDataKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        r"^(?:4[0-9]|5[1-5]|35|6[025])(?:[ -]?[0-9]){14,17}$",
        "card carte credit karte mastercard tarjeta visa",
        base=True,
    ),
    PersonalDataKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
        r"^\+(?:1|7|3[349]|4[49]|5[25]|61|8[16]|91)",
        _PHONE_CUES,
        base=True,
    ),
    PersonalDataKind(
        "spelled_email",
        rf"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++",
        lambda value: value.rlike(r"\b[A-Za-z]{2,6}$"),
        _KNOWN_MAIL_HOST,
        _MAIL_CUES,
    ),
    PersonalDataKind(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
        None,
        _PHONE_CUES,
    ),
    PersonalDataKind(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        None,
        "security ssn taxpayer",
    ),
    PersonalDataKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{16})(?=[A-Za-z_-]*+[0-9]|A[KS]IA[A-Z]{16}\b)(?=[0-9_-]*+[A-Za-z])[\w-]++",
        lambda value: when(value.rlike("^[A-Z0-9]{20}$"), True).when(
            value.rlike("[a-z]{4}[_-][a-z]{4}"), False
        ),
        f"^{regex_alternation(KEY_PREFIXES)}",
        "apikey bearer key passwd password secret token",
    ),
    PersonalDataKind(
        "street",
        r"(?<![\w.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}+",
        lambda value: when(value.startswith("0"), False),
        rf"(?i) {regex_alternation(STREET_WORDS)}$",
        "address lives living resides",
    ),
    PersonalDataKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{regex_alternation(SALUTATIONS)}\b)\p{{Lu}}\p{{Ll}}++ \p{{Lu}}\p{{Ll}}++(?!\p{{L}})",
        lambda value: when(
            substring_index(value, " ", 1) == substring_index(value, " ", -1), False
        ),
        rf"(?iu)^{regex_alternation(GIVEN_NAMES)} ",
        f"{SALUTATIONS} author name signed",
    ),
)
