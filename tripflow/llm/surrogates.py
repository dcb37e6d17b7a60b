"""Replace personal data (PII) with format-preserving surrogates, using only built-in Spark functions.

An *entity* is a kind and a value, normalised for case and punctuation. Its surrogate is generated from a keyed
hash, so it is consistent across documents and cannot be reversed without the key. Generation is retried until no
two entities share a surrogate and no surrogate collides with a real value in the corpus.
"""

import hashlib
import hmac
from itertools import count, groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tripflow.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_BYTES,
    select_keyed_texts,
    unnest_documents,
    nest_documents,
)
from tripflow.llm.entities import (
    EntityDetector,
    case_when,
    luhn_checksum,
    extract_person_names,
)
from tripflow.operators.keyed import null_safe_join, stage_lookup_table
from tripflow.sources.schemas import STRING, build_schema
from tripflow.sources.scratch import release_staged, staged, stage_with_total
from tripflow.sources.tables import create_local_df

_ENTITY_KEY = ["kind", "value"]
_NUMERIC_KINDS = ("card", "ssn", "phone")
_CASE_INSENSITIVE_KINDS = ("email", "given_name", "surname")

# Pairs of character class and replacement alphabet. The first match takes precedence.
_ALPHABETS = [
    (r"\d", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"[\p{IsLatin}&&\p{Lu}]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрст"),
    ("[αεηιουωάέήίόύώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδκλμνπρτφχ"),
    (r"\p{IsArabic}", "بتجحدرسعفكلمن"),
    (r"\p{IsHebrew}", "בגדהזחלסרשת"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵周吴明华文国平安"),
    (r"\p{L}", "bcdfghklmnprstvz"),
]
# In secrets, hex letters are only replaced by hex letters, so a hexadecimal secret stays hexadecimal.
_HEX_LETTERS = ("abcdef", "ABCDEF")

# Prefixes and suffixes that a surrogate preserves: the card network, the first digit of a phone number, the
# top-level domain, and gendered surname endings.
_PRESERVED_PREFIXES = {"card": r"^\d", "phone": r"^\d"}
_PRESERVED_SUFFIXES = {
    "email": r"\.\p{L}+$",
    "surname": "(?<=..)(?:sk[ai]|[oe]va?|[оеё]ва?|ина?|ск(?:ий|ая)|ος|ου|ης|ας)$",
}

# After this many collisions, a format is considered exhausted and the surrogate grows by one character.
_ATTEMPTS_PER_LENGTH = 4


def pseudonymise(
    documents: DataFrame, key: str, detector: EntityDetector | None = None
) -> DataFrame:
    """Replace entities in ``text`` with surrogates, and add ``n_entities`` and ``entities`` (kind, surrogate).

    Email addresses, phone, card and social security numbers, IPv4 addresses, secrets and names keep their length,
    punctuation, case and script. Card surrogates pass the Luhn check; numbers that fail it are not treated as
    cards and are left unchanged. Given names are permuted among the listed names of the same gender and script.
    Once a person is detected in a document, standalone mentions of their given name or surname in that document
    are also replaced. A surrogate is longer than the original only if its format is exhausted.

    Text without entities, including null or empty text, is returned unchanged with no entities. When candidate
    surrogates collide, the smaller value takes precedence. The package conventions for duplicate rows, extra
    columns and empty tables apply.
    """
    if not key:
        raise ValueError("surrogates need a key")
    detector = detector or EntityDetector()
    parts = staged(
        _extract_mention_parts(select_keyed_texts(documents), detector), "mentions"
    )
    entities = parts.dropna(subset="kind").select(*_ENTITY_KEY).distinct()
    entry_bytes = DOCUMENT_KEY_BYTES + 2 * F.octet_length("surrogate")
    surrogates = stage_lookup_table(
        assign_surrogates(entities, key, detector), entry_bytes
    )

    part = F.struct(
        "mention_no", "part_no", "kind", _match_mention_format().alias("surrogate")
    )
    edits = parts.join(surrogates, _ENTITY_KEY, "left").groupBy(*DOCUMENT_KEY)
    edits = edits.agg(
        F.sort_array(F.collect_set(part)).alias("parts"), F.max("names").alias("names")
    )
    edits = stage_lookup_table(
        edits, DOCUMENT_KEY_BYTES + 2 * F.octet_length(F.to_json("parts"))
    )
    release_staged(parts)

    def interleave_surrogates(segments: Column) -> Column:
        pieces = F.transform(
            "parts",
            lambda p: F.array(
                F.when(p.part_no == 0, segments[p.mention_no]), p.surrogate
            ),
        )
        return F.concat_ws("", F.flatten(pieces), F.element_at(segments, -1))

    text = F.col("document.text").cast("string")
    rewritten = F.transform(
        F.array(F.split(text, detector.pattern(F.col("names")))), interleave_surrogates
    )[0]
    replaced_entities = F.filter(
        F.transform("parts", lambda p: p.dropFields("mention_no", "part_no")),
        lambda p: ~F.isnull(p.kind),
    )
    return unnest_documents(
        null_safe_join(nest_documents(documents), edits, DOCUMENT_KEY, "left"),
        text=F.when(F.isnull("parts"), text).otherwise(rewritten),
        n_entities=F.zeroifnull(F.array_size(replaced_entities)),
        entities=F.coalesce(replaced_entities, F.array()),
    )


def derive_corpus_key(documents: DataFrame) -> str:
    """Derive a key from a digest of all original texts. It need not be stored, and computing it requires them."""
    hash_sums = (
        F.sum(F.xxhash64(F.lit(salt), "text").cast("decimal(19,0)"))
        for salt in ("first", "second")
    )
    return ":".join(map(str, select_keyed_texts(documents).agg(*hash_sums).first()))


def assign_surrogates(
    entities: DataFrame, key: str, detector: EntityDetector
) -> DataFrame:
    """Assign each distinct entity (kind, value) a ``surrogate`` that is unique within its kind.

    All of the detector's given names are permuted and returned. Other surrogates also differ from every real value.
    """
    spark = entities.sparkSession
    keyed_hash = _keyed_hash(spark, key)
    assignments = entities.filter(F.col("kind") != "given_name").withColumn(
        "surrogate", F.lit(None).cast("string")
    )
    for attempt in count():
        seeded = assignments.withColumn(
            "seed", keyed_hash(F.concat_ws(":", F.lit(attempt), *_ENTITY_KEY))
        )
        candidates = seeded.withColumn(
            "claim",
            F.coalesce(
                "surrogate", _generate_surrogate(attempt // _ATTEMPTS_PER_LENGTH)
            ),
        )
        # Resolve collisions by priority: real values first, then assigned surrogates, then new candidates.
        claims = candidates.selectExpr(
            *_ENTITY_KEY,
            "stack(2, 0, value, if(surrogate IS NULL, 2, 1), claim) AS (rank, claim)",
        )
        is_top_ranked = (
            F.row_number().over(
                Window.partitionBy("kind", "claim").orderBy("rank", "value")
            )
            == 1
        )
        resolved = claims.withColumn(
            "surrogate", F.when(is_top_ranked, F.col("claim"))
        ).filter(F.col("rank") > 0)
        previous = assignments
        assignments, unassigned_count = stage_with_total(
            resolved.select(*previous.columns), F.isnull("surrogate").cast("long")
        )
        release_staged(previous)
        if not unassigned_count:
            return assignments.unionByName(_permute_given_names(spark, key, detector))


def _extract_mention_parts(texts: DataFrame, detector: EntityDetector) -> DataFrame:
    """Return one row per mention part. A document's first mention holds the person ``names`` found in the text."""
    # Exploding a zero- or one-element array drops texts without mentions; a row filter would run the regex twice.
    mentions = F.filter(
        F.array(F.regexp_extract_all("text", detector.pattern(), 0)),
        lambda matches: F.size(matches) > 0,
    )
    matched = texts.withColumn("mentions", F.explode(mentions))
    matched = matched.withColumn(
        "names",
        extract_person_names(
            F.flatten(F.transform("mentions", lambda m: detector.parts(m)))
        ),
    )
    with_standalone_names = F.regexp_extract_all(
        "text", detector.pattern(F.col("names")), 0
    )
    mentions = F.when(F.size("names") > 0, with_standalone_names).otherwise(
        F.col("mentions")
    )
    mention_rows = matched.select(
        *DOCUMENT_KEY, "names", F.posexplode(mentions).alias("mention_no", "mention")
    )
    mention_rows = mention_rows.withColumn(
        "names", F.when(F.col("mention_no") == 0, F.col("names"))
    )
    parts = mention_rows.select(
        "*", F.posexplode(detector.parts(F.col("mention"))).alias("part_no", "part")
    )
    kind = F.col("part.kind")
    piece = F.col("part.piece")
    value = case_when(
        [
            (kind.isin(*_NUMERIC_KINDS), F.regexp_replace(piece, r"\D", "")),
            (kind.isin(*_CASE_INSENSITIVE_KINDS), F.lower(piece)),
        ],
        piece,
    )
    return parts.select(
        *DOCUMENT_KEY, "names", "mention_no", "part_no", "part.*", value.alias("value")
    )


def _keyed_hash(spark: SparkSession, key: str):
    """Return an HMAC-SHA256 column function. The key is passed as data to keep it out of plans and event logs."""
    key_block = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    pads = [bytes(byte ^ pad for byte in key_block) for pad in (0x36, 0x5C)]
    inner, outer = (
        create_local_df(spark, [(pad,)], build_schema(pad=BinaryType())).scalar()
        for pad in pads
    )
    return lambda text: F.sha2(
        F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256
    )


def _generate_surrogate(extra_chars: int) -> Column:
    """Generate a surrogate from ``seed`` that is ``extra_chars`` characters longer than ``value``."""
    kind, value = F.col("kind"), F.col("value")

    def random_below(limit: Column | int, position: Column) -> Column:
        return F.pmod(F.xxhash64("seed", position), limit).cast("int")

    def extract_affix(patterns: dict[str, str]) -> Column:
        cases = [
            (kind == name, F.regexp_extract(value, pattern, 0))
            for name, pattern in patterns.items()
        ]
        return case_when(cases, F.lit(""))

    def replace_character(character: Column, position: Column) -> Column:
        hex_cases = [
            ((kind == "secret") & F.contains(F.lit(digits), character), digits)
            for digits in _HEX_LETTERS
        ]
        alphabet = case_when(
            [
                *hex_cases,
                *(
                    (character.rlike(pattern), letters)
                    for pattern, letters in _ALPHABETS
                ),
            ]
        )
        return F.coalesce(
            F.substring(alphabet, random_below(F.length(alphabet), position) + 1, 1),
            character,
        )

    def replace_octet(digits: Column, position: Column) -> Column:
        bounds = F.array(*map(F.lit, (0, 10, 100, 256)))
        lower, upper = (
            (F.lit(0), F.lit(256))
            if extra_chars
            else (bounds[F.length(digits) - 1], bounds[F.length(digits)])
        )
        return (lower + random_below(upper - lower, position)).cast("string")

    prefix = extract_affix(_PRESERVED_PREFIXES)
    suffix = extract_affix(_PRESERVED_SUFFIXES)
    stem = F.substring(
        value,
        F.length(prefix) + 1,
        F.length(value) - F.length(prefix) - F.length(suffix),
    )
    padded_stem = F.concat(
        F.repeat(F.regexp_extract(stem, r"[\p{L}\d]", 0), extra_chars), stem
    )
    candidate = F.concat_ws(
        "", prefix, F.transform(F.split(padded_stem, ""), replace_character), suffix
    )
    check_digit = (10 - luhn_checksum(F.regexp_replace(candidate, r"\d$", "0"))) % 10
    return case_when(
        [
            (
                kind == "ipv4",
                F.concat_ws(".", F.transform(F.split(value, r"\."), replace_octet)),
            ),
            (
                kind == "card",
                F.regexp_replace(candidate, r"\d$", check_digit.cast("string")),
            ),
        ],
        candidate,
    )


def _permute_given_names(
    spark: SparkSession, key: str, detector: EntityDetector
) -> DataFrame:
    """Map each given name to the next one of the same gender and script, cyclically in keyed-hash order."""
    group_key, mappings = detector.given_names.get, []
    for _, names in groupby(sorted(detector.given_names, key=group_key), group_key):
        cycle = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        if len(cycle) < 2:
            raise ValueError(
                f"{cycle[0]} needs another given name of its gender and script to swap with"
            )
        mappings += [
            ("given_name", name, surrogate)
            for name, surrogate in zip(cycle, cycle[1:] + cycle[:1])
        ]
    return create_local_df(
        spark, mappings, build_schema(kind=STRING, value=STRING, surrogate=STRING)
    )


def _match_mention_format() -> Column:
    """Format ``surrogate`` to match the punctuation or case of the original mention."""
    kind = F.col("kind")
    piece = F.col("piece")
    surrogate = F.col("surrogate")

    def replace_digit(character: Column, position: Column) -> Column:
        digit = F.substring(
            surrogate, F.regexp_count(F.left(piece, position + 1), F.lit(r"\d")), 1
        )
        return F.when(character.rlike(r"\d"), digit).otherwise(character)

    def match_case(character: Column, position: Column) -> Column:
        return F.when(
            F.substring(piece, position + 1, 1).rlike(r"\p{Lu}"), F.upper(character)
        ).otherwise(character)

    extra_digits = F.substr(surrogate, F.length("value") + 1)
    cases = [
        (kind.isNull(), piece),
        (
            kind.isin(*_NUMERIC_KINDS),
            F.concat_ws(
                "", F.transform(F.split(piece, ""), replace_digit), extra_digits
            ),
        ),
        (
            kind.isin(*_CASE_INSENSITIVE_KINDS),
            F.concat_ws("", F.transform(F.split(surrogate, ""), match_case)),
        ),
    ]
    return case_when(cases, surrogate)
