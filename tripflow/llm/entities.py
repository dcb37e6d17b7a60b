"""Java regular expressions and column expressions for detecting PII in text.

A *mention* is one match. It consists of *parts*: the values to replace, and the surrounding context to preserve,
such as a title, a country code or a config key.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Anna Barbara Camille Carmen Chloé Claire Elena Elizabeth Emily Emma Fatima Hannah "
    "Isabel Jane Jennifer Julia Laura Linda Lucía Maria María Marie Mary Olivia Patricia Sarah Sofia Sophie Susan",
    (
        "Latin",
        "male",
    ): "Ahmed Antonio Bob Carlos Daniel David François George Hans Jacques James Javier Jean John "
    "José Joseph Juan Jürgen Klaus Luis Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William",
    ("Cyrillic", "female"): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}

# Honorifics that precede a name.
_TITLE = r"(?:(?:Mr|Mrs|Ms|Dr|Prof|Mme|Sra|Sr)\.?|Miss|Herr|Frau|Madame|Monsieur|Señora|Señor)"

_START, _END = r"(?<![\p{L}\d])", r"(?![\p{L}\d])"
_NAME_WORD = r"\p{Lu}\p{Ll}{1,30}+(?:\p{Lu}\p{Ll}{1,30}+)?"
_NAME = rf"(?:[OD]')?{_NAME_WORD}(?:-{_NAME_WORD})?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_KEYWORD = (
    r"(?i:token|secret|passw(?:or)?d|(?:api|access|secret|private)[_-]?key)"
)


@dataclass(frozen=True)
class EntityPattern:
    """Regexes for an entity value and its preceding context. Neither may capture or look outside the combined match."""

    kind: str
    context: str
    value: str


ENTITY_PATTERNS = [
    EntityPattern(
        "email",
        "",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}+",
    ),
    EntityPattern(
        "secret",
        rf"""{_SECRET_KEYWORD}["']? {{0,3}}[:=] {{0,3}}["']""",
        r"""(?=[^\s"']{0,8}\p{Alnum})[^\s"']{8,}+""",
    ),
    EntityPattern(
        "secret",
        rf"{_SECRET_KEYWORD} {{0,3}}[:=] {{0,3}}",
        r"(?=[\w+/-]{0,64}\d)[\w+/-]{8,}+",
    ),
    EntityPattern(
        "secret",
        r"AKIA|AIza|gh[opsu]_|sk-|sk_live_|xox[abp]-|Bearer ",
        r"\p{Alnum}[\w-]{15,}+(?:\.[\w-]++){0,2}",
    ),
    EntityPattern(
        "card", "", r"\d{13,19}+|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
    ),
    EntityPattern("ssn", "", r"\d{3}-\d\d-\d{4}"),
    EntityPattern("ipv4", "", rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityPattern(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?",
        r"\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{4}|\d{3}[.-]\d{3}[.-]\d{4}",
    ),
    EntityPattern(
        "phone", r"\+(?:[17]|\d\d(?:\d(?=[ .-]))?)[ .-]?", r"\d(?:[ .-]?\d){6,11}"
    ),
]


class EntityDetector:
    """Detects ``ENTITY_PATTERNS`` and person names: a listed given name before a surname, or any name after a title."""

    def __init__(self, given_names: Mapping[tuple[str, str], str] = GIVEN_NAMES):
        self.given_names = {
            name: group
            for group, names in given_names.items()
            for name in names.split()
        }
        given_name_regex = (
            "(?:"
            + "|".join(rf"\Q{name}\E" for name in self.given_names or ["\0"])
            + ")"
        )
        person_regex = (
            rf"(?=\p{{Lu}}\p{{Ll}}{{1,30}}+\.? \p{{Lu}})(?:{_TITLE} (?:{given_name_regex} ){{0,2}}{_NAME}(?: {_NAME})?"
            rf"|(?:{given_name_regex} ){{1,2}}{_NAME})"
        )
        entity_regex = "|".join(
            f"(?:{entity.context})(?:{entity.value})" for entity in ENTITY_PATTERNS
        )
        self._opening = rf"{_START}(?=[\p{{L}}\d+(])(?:{entity_regex}|{person_regex}"

    def pattern(self, known_names: Column | None = None) -> Column:
        """Build the regex that matches a mention. Words in the ``known_names`` array also match on their own."""
        names = [] if known_names is None else [known_names]
        return F.concat(
            F.concat_ws("|", F.lit(self._opening), *names), F.lit(f"){_END}")
        )

    def parts(self, mention: Column) -> Column:
        """Split a mention into an array of (kind, piece) structs. Context parts have a null kind."""
        tokens = F.regexp_extract_all(mention, F.lit(r"\p{L}+|\P{L}+"), 0)
        parts = F.transform(
            tokens, lambda token: _make_part(self._name_kind(token), token)
        )
        for entity in reversed(ENTITY_PATTERNS):
            anchored_regex = rf"^({entity.context})({entity.value})\z"
            context, value = (
                F.regexp_extract(mention, anchored_regex, group) for group in (1, 2)
            )
            kind = (
                F.when(luhn_checksum(value) == 0, "card")
                if entity.kind == "card"
                else F.lit(entity.kind)
            )
            matched_parts = F.array(
                _make_part(F.lit(None).cast("string"), context), _make_part(kind, value)
            )
            parts = F.when(mention.rlike(anchored_regex), matched_parts).otherwise(
                parts
            )
        return parts

    def _name_kind(self, token: Column) -> Column:
        is_name = token.rlike(r"^\p{L}{2}") & ~token.rlike(rf"^{_TITLE}\z")
        return F.when(token.isin(*self.given_names), "given_name").when(
            is_name, "surname"
        )


def extract_person_names(parts: Column) -> Column:
    """Return the distinct given names and surnames in an array of parts."""
    return F.array_distinct(
        F.filter(parts, lambda part: part.kind.isin("given_name", "surname")).piece
    )


def luhn_checksum(number: Column) -> Column:
    """Return the Luhn sum of a string's digits modulo 10, which is 0 for a valid card number."""
    digits = F.reverse(F.regexp_extract_all(number, F.lit(r"\d"), 0)).cast("array<int>")
    weighted = F.transform(
        digits, lambda d, i: F.when((i % 2 == 1) & (d < 9), d * 2 % 9).otherwise(d)
    )
    return F.aggregate(weighted, F.lit(0), lambda total, digit: total + digit) % 10


def case_when(
    cases: Sequence[tuple[Column, Column | str]], default: Column | None = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    (condition, value), *remaining_cases = cases
    expr = F.when(condition, value)
    for condition, value in remaining_cases:
        expr = expr.when(condition, value)
    return expr.otherwise(default)


def _make_part(kind: Column, text: Column) -> Column:
    return F.struct(kind.alias("kind"), text.alias("piece"))
