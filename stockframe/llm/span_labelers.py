"""PII entity types: the regex that finds candidate spans for each, and the labeling functions that vote on them.

A labeler receives a candidate's ``value`` and the context ``before`` and ``after`` it. It returns 1 for PII,
-1 for non-PII, or 0 to abstain. Individual labelers may be noisy. The patterns use possessive quantifiers
and lookbehinds to avoid quadratic backtracking and stack overflows on long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockframe.llm.expressions import let

Labeler = Callable[[Column], Column]
FOR, AGAINST = 1, -1
# The label model counts every vote combination, and an entity type can have up to 3**MAX_LABELERS of them.
MAX_LABELERS = 10


@dataclass(frozen=True)
class EntityType:
    """A PII entity type whose candidates are the leftmost non-overlapping matches of ``pattern``.

    If ``rule`` is set, it alone decides which candidates are reported, and the votes only score them.
    ``needs`` (a substring of every match) and ``numeric`` (every match has a digit) are only prefilters for speed.
    """

    name: str
    pattern: str
    labelers: Mapping[str, Labeler]
    rule: Callable[[Column], Column] | None = None
    needs: str = ""
    numeric: bool = False

    def __post_init__(self) -> None:
        if not 1 <= len(self.labelers) <= MAX_LABELERS:
            raise ValueError(f"A kind takes 1 to {MAX_LABELERS} labelers.")


def regex_labeler(pattern: str, vote: int = FOR) -> Labeler:
    """Build a labeler that votes when the entire value matches ``pattern``."""
    return lambda span: span["value"].rlike(rf"\A(?:{pattern})\z").cast("int") * vote


def validator_labeler(validator: Callable[[Column], Column]) -> Labeler:
    """Build a labeler that votes ``FOR`` if the value passes ``validator`` and ``AGAINST`` otherwise."""
    return lambda span: F.when(validator(span["value"]), FOR).otherwise(AGAINST)


def gazetteer_labeler(words: str, vote: int = FOR) -> Labeler:
    """Build a labeler that votes when the value contains any of the lowercase ``words``."""
    return lambda span: _has_word(span["value"], words).cast("int") * vote


def prefix_labeler(prefixes: str, vote: int = FOR) -> Labeler:
    """Build a labeler that votes when the value's digits start with any of the ``prefixes``."""
    return (
        lambda span: _extract_digits(span["value"])
        .rlike(rf"\A(?:{'|'.join(prefixes.split())})")
        .cast("int")
        * vote
    )


def context_labeler(words: str, vote: int = FOR, within: int = 3) -> Labeler:
    """Build a labeler that votes when the ``within`` words before the value include any of the lowercase ``words``."""
    return lambda span: _has_word(span["before"], words, within).cast("int") * vote


def glued(span: Column) -> Column:
    """Vote against a span embedded in a longer token, such as a hash, a path or a decimal number."""
    continues_left = span["before"].rlike(r"(?:[\p{L}\p{N}_/]|[0-9][.-])\z")
    return (
        continues_left | span["after"].rlike(r"\A(?:[\p{L}\p{N}_/]|[.-][0-9])")
    ).cast("int") * AGAINST


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _has_word(text: Column, words: str, last_n: int | None = None) -> Column:
    text_words = (
        F.slice(F.reverse(extract_words(text)), 1, last_n)
        if last_n
        else extract_words(text)
    )
    return F.arrays_overlap(text_words, F.split(F.lit(words.strip()), r"\s+"))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _non_space_chars(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\S"), 0)


def _is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def is_valid(digits: Column) -> Column:
        total = F.aggregate(
            F.transform(_non_space_chars(F.reverse(digits)), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.length(digits).between(13, 19) & (total % 10 == 0)

    return let(_extract_digits(value), is_valid)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map A-Z to 10-35, and check mod 97 is 1."""
    rotated = _non_space_chars(
        F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    )
    numbers = F.transform(
        rotated, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Gazetteers of common English, German, French and Spanish names, and of keywords for other categories.
_GIVEN_NAMES = """james john robert michael william david richard thomas daniel paul mary patricia jennifer linda
    elizabeth susan sarah emma alice jane hans peter klaus jürgen stefan andreas anna ursula monika sabine jean pierre
    michel philippe nicolas marie sophie nathalie isabelle camille josé antonio juan manuel carlos luis maria maría
    carmen ana laura lucía"""
_FAMILY_NAMES = """smith johnson williams brown jones miller davis wilson taylor clark müller schmidt schneider fischer
    weber meyer wagner becker martin bernard dubois durand leroy moreau dupont garcía garcia rodríguez gonzález
    fernández lópez martínez sánchez pérez"""
_TITLES = "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora sr sra"
_GREETINGS = "dear hello hi contact lieber liebe cher chère estimado estimada"
_INSTITUTIONS = """license licence public general university institute company corporation inc ltd gmbh foundation bank
    museum church school city county river states kingdom republic street road avenue"""
_FUNCTION_WORDS = "the of and in to for is was that this it on as with der die das und ein le la les et une el los las"
_MAIL_PROVIDERS = (
    "gmail googlemail yahoo hotmail outlook icloud proton protonmail gmx yandex orange"
)
_ROLE_MAILBOXES = "noreply info support sales admin webmaster postmaster abuse"
_STREETS = "Street St Road Rd Avenue Ave Lane Drive Boulevard Blvd Court Way"
# Issuer prefixes of the major card networks, and common country calling codes.
_CARD_ISSUERS = "4 51 52 53 54 55 34 37 35 6011 62 65"
_COUNTRY_CODES = "1 7 31 32 33 34 39 41 43 44 49 52 54 55 61 81 86 91"

_MAIL_CUE = context_labeler(
    "email mail write contact reach from cc courriel écrire correo schreiben kontakt"
)
_HOST_CUE = context_labeler("ip address host client login from adresse dirección")
_CARD_CUE = context_labeler(
    "card visa mastercard amex credit debit karte kreditkarte carte tarjeta"
)
_PHONE_CUE = context_labeler(
    "phone tel telephone call mobile cell fax telefon handy téléphone appelez teléfono móvil"
)
_NON_PII_NUMBER_CUE = context_labeler(
    "version release build order invoice isbn serial sku section total tracking",
    AGAINST,
    2,
)

_MAIL_LABELERS = {
    "provider": gazetteer_labeler(_MAIL_PROVIDERS),
    "role": gazetteer_labeler(_ROLE_MAILBOXES, AGAINST),
    "cue": _MAIL_CUE,
}
_NUMBER_LABELERS = {
    "filler": regex_labeler(r"[^0-9]*+([0-9])(?:[^0-9]|\1)*+", AGAINST),
    "other_use": _NON_PII_NUMBER_CUE,
    "glued": glued,
}
_CARD_LABELERS = {
    "layout": regex_labeler(
        r"[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
    ),
    "checksum": validator_labeler(_is_card_number),
    "issuer": prefix_labeler(_CARD_ISSUERS),
    "cue": _CARD_CUE,
    **_NUMBER_LABELERS,
}


def _title_case_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.title().split())})"


_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_CAPITALIZED_WORD = r"\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?+"
_HEX = "[0-9A-Fa-f]"

ENTITY_TYPES = (
    EntityType(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        {"layout": regex_labeler(r".*\.[A-Za-z]{2,}"), **_MAIL_LABELERS},
        rule=lambda value: F.lit(True),
        needs="@",
    ),
    EntityType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        {
            "layout": regex_labeler(r"[1-9][0-9]{1,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}"),
            "local": regex_labeler(r"(?:0|10|127|192\.168|255)\..*", AGAINST),
            "cue": _HOST_CUE,
            **_NUMBER_LABELERS,
        },
        rule=_is_ip_address,
        numeric=True,
    ),
    EntityType(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        _CARD_LABELERS,
        rule=_is_card_number,
        numeric=True,
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        {
            "layout": regex_labeler(r"\+[0-9]{1,3}[ -].*"),
            "country": prefix_labeler(_COUNTRY_CODES),
            "cue": _PHONE_CUE,
            **_NUMBER_LABELERS,
        },
        rule=_is_phone_number,
        needs="+",
        numeric=True,
    ),
    EntityType(
        "spelt_email",
        rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++ ?\[at\] ?[A-Za-z0-9-]++(?:(?:\.| ?\[dot\] ?)[A-Za-z0-9-]++)++",
        {"layout": regex_labeler(r".*[^A-Za-z][a-z]{2,4}"), **_MAIL_LABELERS},
        needs="[at]",
    ),
    EntityType(
        "long_ip",
        rf"(?<![\w:]){_HEX}{{1,4}}+(?:::?{_HEX}{{1,4}}+){{2,7}}+(?![\w:])",
        {
            "layout": validator_labeler(lambda value: value.rlike("::|(?::[^:]++){7}")),
            "cue": _HOST_CUE,
            **_NUMBER_LABELERS,
        },
        needs=":",
        numeric=True,
    ),
    EntityType(
        "card_like",
        r"(?<![0-9])[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}(?![0-9])",
        _CARD_LABELERS,
        numeric=True,
    ),
    EntityType(
        "local_phone",
        r"(?<![0-9])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
        {
            "layout": regex_labeler(r"(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}"),
            "cue": _PHONE_CUE,
            **_NUMBER_LABELERS,
        },
        numeric=True,
    ),
    EntityType(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        {
            "checksum": validator_labeler(_is_iban),
            "cue": context_labeler("iban account konto compte cuenta"),
            **_NUMBER_LABELERS,
        },
        numeric=True,
    ),
    EntityType(
        "national_id",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        {
            "issued": validator_labeler(
                lambda value: ~value.rlike(r"\A(?:000|666|9)|-00-|0000\z")
            ),
            "cue": context_labeler("ssn social security taxpayer"),
            **_NUMBER_LABELERS,
        },
        needs="-",
        numeric=True,
    ),
    EntityType(
        "address",
        rf"(?<![\p{{L}}\p{{N}}])(?:[0-9]{{1,5}}+(?: {_CAPITALIZED_WORD}){{1,3}} {_title_case_alternation(_STREETS)}\b"
        rf"|[0-9]{{1,4}}+,? (?:rue|avenue|boulevard)(?: de| du| des| la){{0,2}}(?: {_CAPITALIZED_WORD}){{1,3}}"
        rf"|(?:\p{{Lu}}\p{{Ll}}+(?:straße|strasse|weg|platz)|(?:Calle|Avenida)(?: {_CAPITALIZED_WORD}){{1,3}},?) [0-9]{{1,4}}\b)",
        {
            "street": gazetteer_labeler(
                "street road avenue lane boulevard rue calle avenida"
            ),
            "layout": regex_labeler(r"\p{L}+(?:straße|strasse) [0-9]{1,3}"),
            "cue": context_labeler(
                "address lives live home ship adresse wohnt wohne habite dirección vive vivo"
            ),
            "business": context_labeler(
                "office store shop museum headquarters", AGAINST
            ),
        },
        numeric=True,
    ),
    EntityType(
        "name",
        rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{N}}])(?!{_title_case_alternation(f'{_TITLES} {_GREETINGS}')}(?!\p{{L}}))"
        rf"(?:{_CAPITALIZED_WORD}(?: \p{{Lu}}\.)?(?: {_CAPITALIZED_WORD}){{1,2}}|(?<=\b{_title_case_alternation(_TITLES)}\.? ){_CAPITALIZED_WORD})",
        {
            "initial": regex_labeler(r".* \p{Lu}\. .*"),
            "stutter": regex_labeler(r"(\S++) \1\b.*", AGAINST),
            "given_name": gazetteer_labeler(_GIVEN_NAMES),
            "family_name": gazetteer_labeler(_FAMILY_NAMES),
            "institution": gazetteer_labeler(_INSTITUTIONS, AGAINST),
            "function_word": gazetteer_labeler(_FUNCTION_WORDS, AGAINST),
            "title": context_labeler(f"{_TITLES} {_GREETINGS}", within=1),
            "cue": context_labeler(
                "name named signed regards sincerely heiße appelle llamo", within=2
            ),
            "article": context_labeler("the an der das le la el", AGAINST, within=1),
        },
    ),
)
