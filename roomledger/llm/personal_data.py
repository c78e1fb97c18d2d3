"""Detect PII and secrets in text with regular expressions, and canonicalize mentions of the same entity.

A *mention* consists of a ``lead``, a contextual prefix such as a title or country code, and the ``value`` to
redact. Patterns only match from the start of a word. Secrets are matched in full regardless of length; all other
lookahead is bounded, so matching runs in linear time.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case given names by script and gender, used both to detect names and as the pool of surrogates.
GivenNames = Mapping[tuple[str, str], Sequence[str]]

GIVEN_NAMES: GivenNames = {
    (
        "latin",
        "female",
    ): """alice anna barbara camille carmen claire claudia elizabeth emily emma hannah isabel jane
        jennifer jessica julia karen katharina laura linda lucía margaret maria marie mary maría monika olivia
        patricia sarah sophie susan""".split(),
    (
        "latin",
        "male",
    ): """andreas andrew antonio carlos charles daniel david françois george jacques james javier jean
        john josé joseph juan jürgen klaus louis luis matthew michael miguel paul peter pierre richard robert
        stefan thomas william""".split(),
    (
        "cyrillic",
        "female",
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
    ("greek", "female"): "αγγελική βασιλική γεωργία ελένη κατερίνα μαρία σοφία".split(),
    ("greek", "male"): "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος χρήστος".split(),
}

# Only cased letters and digits continue a word, since scripts without case often have no spaces either.
_WORD_END = r"(?![\p{LC}\d])"
# Most words are standalone and lower case. Rejecting those early avoids trying every pattern on them.
_WORD_START = r"(?<![a-z])(?<![\p{LC}\d])(?![\s.,]|\p{Ll}++[.,]?\s(?![ =:]))"
_NAME = r"(?:Mc|Mac|O['’])?\p{Lu}\p{Ll}{1,30}+"
_FAMILY_NAME = rf"{_NAME}(?:-{_NAME})?"
_TITLE = r"(?:(?:Mrs?|Ms|Dr|Prof|Mme|Sra?)\.?|Miss|Herr|Frau|Monsieur|Madame|Señora?|Господин|Госпожа) "
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX = r"\p{XDigit}{1,4}+"
_SECRET = r"""[^\s"',;]"""
_SECRET_ASSIGNMENT = (
    r"""(?i:pass(?:word|wd|phrase)|secret|token|(?:api|access|secret)[_-]?key)["']? {0,3}"""
    # After a colon, require a quote or a digit, since a plain word is more likely prose.
    rf"""(?:= {{0,3}}["']?|: {{0,3}}(?:["']|(?={_SECRET}{{0,64}}\d)))"""
)
# Stop a JWT header where another begins; otherwise a run of partial matches would be rescanned from each one.
_JWT_HEADER = r"[A-Za-z\d](?:(?![_-]eyJ[A-Za-z\d][\w-]{7})[\w-]){7,}+"
_NOT_YEARS = r"(?!(?:(?:19|20)\d\d[ -]){3})"
_SEVEN_DIGITS = r"(?=(?:[ ().-]{0,2}\d){7})"
_COUNTRY_CODE = r"\+(?>\d{1,3}(?!\d)|[17]|\d\d)"
_NUMBER_START = r"(?<!\d[.,-])"
_NUMBER_END = r"(?![\p{LC}\d]|[.,-]\d)"

# IBAN length by issuing country.
_IBAN_LENGTHS = "AT20 BE16 CH21 CZ24 DE22 DK18 ES24 FI18 FR27 GB22 GR27 IE22 IT27 LU20 NL18 NO15 PL28 PT25 SE24".split()
_IBAN = "|".join(
    rf"{entry[:2]}\d\d(?: ?[A-Z\d]){{{int(entry[2:]) - 4}}}" for entry in _IBAN_LENGTHS
)

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_DAY = r"(?:3[01]|[12]\d|0?[1-9])"
_DATE = rf"(?:{_YEAR}-{_MONTH}-{_DAY}|(?:{_DAY}\.{_MONTH}\.|{_DAY}/{_MONTH}/|{_MONTH}/{_DAY}/){_YEAR}){_NUMBER_END}"
# Required lookbehind context by kind. The context is not part of the mention.
_CONTEXT_PATTERNS = {
    "birth_date": r"(?=\d)(?<=\b(?i:born|born on|birth|birth ?date|dob|geboren am|née? le|nacid[oa] el):? )"
}

# Street type keywords: after the name, as a compound suffix, or before the name.
_STREET_SUFFIX = "(?:Street|Road|Avenue|Lane|Drive|Boulevard)"
_STREET_COMPOUND_SUFFIX = "(?:straße|strasse|weg|gasse|allee)"
_STREET_PREFIX = "(?i:rue|avenue|boulevard|calle|avenida) (?:de la |des |del |de |du )?"
STREET_WORD = (
    rf"(?i:{_STREET_SUFFIX})$|{_STREET_COMPOUND_SUFFIX}(?= \d)|\b{_STREET_PREFIX}"
)
_STREET_PATTERNS = (
    rf"{_NUMBER_START}\d{{1,5}} (?:{_NAME} ){{1,3}}{_STREET_SUFFIX}{_WORD_END}",
    rf"{_NUMBER_START}\d{{1,4}},? {_STREET_PREFIX}{_NAME}(?:[ -]{_NAME})?{_WORD_END}",
    rf"{_NAME}(?= \d)(?<={_STREET_COMPOUND_SUFFIX}) \d{{1,3}}{_NUMBER_END}",
    rf"(?=\p{{Lu}}){_STREET_PREFIX}{_NAME}(?: {_NAME})?,? \d{{1,3}}{_NUMBER_END}",
)

# Kinds identified by their digits alone, regardless of formatting.
NUMBER_KINDS = ("card", "national_id", "phone")


class PiiDetector:
    """Builds column expressions that detect and parse PII mentions.

    Detects e-mail, IP, MAC and numbered street addresses; card, bank account, phone and social security
    numbers; numeric dates labelled as birth dates; and access keys, private keys, JWTs and password
    assignments. A person is detected by a title or known given name followed by a family name. Once detected,
    either name also matches on its own anywhere in the same text.
    """

    def __init__(self, given_names: GivenNames = GIVEN_NAMES) -> None:
        self._given = sorted({name for names in given_names.values() for name in names})
        given_pattern = "|".join(re.escape(name.capitalize()) for name in self._given)
        # (kind, lead pattern, value pattern). If several match at the same position, the first takes precedence.
        # Every value must contain a letter or digit so that its surrogate can differ from it.
        self._shapes = [
            (
                "email",
                "",
                r"[\p{LC}\d][\p{LC}\d._%+-]{0,63}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
            ),
            ("secret", r"AKIA|ASIA", rf"[A-Z\d]{{16}}{_WORD_END}"),
            (
                "secret",
                r"gh[oprsu]_|sk[-_]|xox[abps]-|Bearer ",
                r"[A-Za-z\d][\w.-]{18,}\w",
            ),
            (
                "secret",
                r"BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----",
                r"\s{0,32}+[A-Za-z\d][A-Za-z\d+/=\s]{31,}+",
            ),
            ("secret", "eyJ", rf"{_JWT_HEADER}(?:\.[\w-]{{8,}}+){{2}}"),
            (
                "secret",
                _SECRET_ASSIGNMENT,
                rf"(?={_SECRET}{{0,64}}[\p{{LC}}\d]){_SECRET}{{6,}}(?<!\.)",
            ),
            ("ipv4", "", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?![\p{{LC}}\d]|\.\d)"),
            (
                "ipv6",
                "",
                rf"(?:{_HEX}:){{2}}(?:(?:{_HEX}:){{5}}|(?:{_HEX}:){{0,4}}:(?:{_HEX}:){{0,4}}){_HEX}{_WORD_END}",
            ),
            (
                "mac",
                "",
                r"(?<!\b\p{XDigit}{2}:)(?:\p{XDigit}{2}:){5}\p{XDigit}{2}(?![\p{LC}\d]|:\p{XDigit})",
            ),
            ("iban", "", rf"(?=[A-Z]{{2}}\d)(?:{_IBAN}){_WORD_END}"),
            ("birth_date", "", _DATE),
            (
                "card",
                "",
                rf"(?<!\d\.)(?:\d{{16}}|[2-6]\d{{12,18}}|3\d{{3}}[ -]\d{{6}}[ -]\d{{4,5}}){_WORD_END}",
            ),
            ("card", "", rf"{_NOT_YEARS}\d{{4}}(?:[ -]\d{{4}}){{3}}{_WORD_END}"),
            ("national_id", "", rf"{_NUMBER_START}\d{{3}}-\d\d-\d{{4}}{_NUMBER_END}"),
            (
                "phone",
                r"(?:\+1[ .-]?|1-)?",
                rf"(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[.-]\d{{4}}{_NUMBER_END}",
            ),
            (
                "phone",
                _COUNTRY_CODE,
                rf"{_SEVEN_DIGITS}(?:[ .-]?\(\d{{1,4}}\))?(?:[ .-]?\d){{4,12}}{_WORD_END}",
            ),
            ("street", "", f"(?:{'|'.join(_STREET_PATTERNS)})"),
            ("person", _TITLE, rf"{_FAMILY_NAME}(?: {_FAMILY_NAME})?{_WORD_END}"),
            (
                "person",
                "",
                rf"(?=\p{{Lu}}\p{{Ll}}{{1,30}}+[ -]\p{{Lu}})(?:(?:{given_pattern})[ -]){{1,3}}{_FAMILY_NAME}{_WORD_END}",
            ),
        ]

    def pattern(self, names: Column | None = None) -> Column:
        """Build a regex that matches any mention, or a standalone occurrence of any of ``names``."""
        mention_pattern = "|".join(
            f"{_CONTEXT_PATTERNS.get(kind, '')}(?:{lead}){value}"
            for kind, lead, value in self._shapes
        )
        if names is None:
            return F.lit(f"{_WORD_START}(?:{mention_pattern})")
        name_pattern = F.when(
            F.size(names) > 0,
            F.concat(F.lit("|(?:"), F.array_join(names, "|"), F.lit(f"){_WORD_END}")),
        )
        return F.concat_ws(
            "", F.lit(f"{_WORD_START}(?:{mention_pattern}"), name_pattern, F.lit(")")
        )

    def parsed(self, mention: Column) -> Column:
        """Parse a mention into a struct of ``kind``, ``lead`` and ``value``, falling back to a standalone name."""

        def build_struct(kind: str, lead: Column, value: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"), lead.alias("lead"), value.alias("value")
            )

        def try_parse(kind: str, regex: str) -> Column:
            return F.when(
                mention.rlike(regex),
                build_struct(
                    kind, *(F.regexp_extract(mention, regex, group) for group in (1, 2))
                ),
            )

        candidates = (
            try_parse(kind, rf"\A({lead})({value})\z")
            for kind, lead, value in self._shapes
        )
        return F.coalesce(*candidates, build_struct("person", F.lit(""), mention))

    @staticmethod
    def names(parsed_mentions: Column) -> Column:
        """Extract the distinct name parts from an array of parsed mentions."""
        person_names = F.array_join(
            F.filter(parsed_mentions, lambda mention: mention["kind"] == "person")[
                "value"
            ],
            " ",
        )
        return F.array_distinct(F.regexp_extract_all(person_names, F.lit("[^ -]+"), 0))

    def entities(self, parsed_mention: Column) -> Column:
        """Convert a parsed mention to an array of mention structs, splitting a person into ``given`` and ``family`` names."""

        def parse_name_part(part: Column, index: Column) -> Column:
            name = F.regexp_replace(part, "^[ -]", "")
            kind = F.when(
                F.array_contains(string_array_literal(self._given), F.lower(name)),
                "given",
            ).otherwise("family")
            lead = F.when(index == 0, parsed_mention["lead"]).otherwise(
                F.substring(part, 1, 1)
            )
            return F.struct(kind.alias("kind"), lead.alias("lead"), name.alias("value"))

        name_parts = F.transform(
            F.split(parsed_mention["value"], "(?=[ -])"), parse_name_part
        )
        return F.when(parsed_mention["kind"] == "person", name_parts).otherwise(
            F.array(parsed_mention)
        )


def canonicalize_entity(kind: Column, value: Column) -> Column:
    """Normalize an entity to its canonical form. Only secrets preserve case, and dates become ``yyyy-MM-dd``."""
    zero_padded = F.regexp_replace(value, r"\b\d\b", "0$0")
    iso_replacement = F.when(is_day_first(value), "$3-$2-$1").otherwise("$3-$1-$2")
    return (
        F.when(kind.isin(*NUMBER_KINDS), F.regexp_replace(value, r"\D", ""))
        .when(kind == "iban", F.lower(F.translate(value, " ", "")))
        .when(
            kind == "birth_date",
            F.regexp_replace(
                zero_padded, F.lit(r"(\d+)[./](\d+)[./](\d+)"), iso_replacement
            ),
        )
        .when(kind == "secret", value)
        .otherwise(F.lower(value))
    )


def is_day_first(date: Column) -> Column:
    """Check whether a year-last date starts with the day: it is dot-separated, or its first number exceeds 12."""
    return date.rlike(r"^(?:\d+\.|(?:1[3-9]|[23]\d)/)")


def string_array_literal(words: Sequence[str]) -> Column:
    """Build an array column by splitting a single string literal, which avoids one call per word."""
    return F.split(F.lit(" ".join(words)), " ")
