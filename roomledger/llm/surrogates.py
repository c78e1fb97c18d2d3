"""Pseudonymize PII with realistic surrogates, using only DataFrame functions.

Each surrogate is derived from an HMAC of its entity, so it cannot be computed without the key. It preserves the
entity's kind, script and format, and the gender of a name. Corpus-wide collision checks keep the mapping
one-to-one and disjoint from real values: equal entities share a surrogate, and distinct entities never do.

Only mentions are shuffled to build the mapping. The edits are then joined back to the texts once, on their digest.
"""

from functools import reduce
from hashlib import sha256
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.llm.personal_data import (
    GIVEN_NAMES,
    NUMBER_KINDS,
    STREET_WORD,
    PiiDetector,
    GivenNames,
    canonicalize_entity,
    is_day_first,
    string_array_literal,
)
from roomledger.operators.frames import with_pushdown_barrier, union_all
from roomledger.operators.joins import semi_join, skew_safe_join
from roomledger.sources.scratch import checkpoint_to_parquet

# After this many collisions, assume the format's value space is exhausted and lengthen the candidate on each retry.
MAX_FORMAT_PRESERVING_ATTEMPTS = 4

# Maps each character class to its replacement alphabet, so that words remain pronounceable.
_REPLACEMENT_ALPHABETS = {
    r"\d": "0123456789",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτ",
    "[aeiouyà-æè-ïò-öø-ý]": "aeiou",
    r"\p{LC}": "bcdfghklmnprstvz",
}
# Family name suffixes that indicate gender.
_GENDERED_SUFFIX_PATTERN = r"(?<=\p{L}{2})(?:[оеё]ва?|ина?|ск(?:ий|ая)|[oe]va?|ová|sk[ia]|son|dóttir|[οαη]ς|ου)$"


def pseudonymize_pii(
    documents: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add a ``replaced`` count, keeping all rows and other columns.

    ``PiiDetector`` defines what is detected. Null, empty and PII-free texts are unchanged. Duplicate rows are
    preserved, no id column is required, and any existing ``replaced`` column is overwritten. The result depends
    only on the key and the entities in the corpus. Values derived from the key appear in Spark query plans, so
    treat Spark logs as being as sensitive as the key.
    """
    detector = PiiDetector(given_names)
    documents = documents.drop("replaced")
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    mentions = checkpoint_to_parquet(_extract_mentions(documents, digest, detector))
    mapping = build_surrogate_mapping(
        mentions.select("kind", "identity").distinct(), key, given_names
    )
    mapped_mentions = skew_safe_join(mentions, mapping, ["kind", "identity"])
    replacement = F.concat(
        "lead",
        _match_original_format(F.col("kind"), F.col("value"), F.col("surrogate")),
    ).alias("written")
    edits = checkpoint_to_parquet(
        mapped_mentions.select("digest", "names", "mention", "part", replacement)
        .repartition("digest")
        .groupBy("digest", "mention")
        .agg(
            F.array_join(_collect_ordered("part"), "").alias("written"),
            F.max("names").alias("names"),
        )
        .groupBy("digest")
        .agg(
            _collect_ordered("mention").alias("written"), F.max("names").alias("names")
        )
    )

    with_edits = skew_safe_join(
        documents.select(digest, F.struct("*").alias("row")), edits, "digest", "left"
    )
    non_pii_segments = F.split("row.text", detector.pattern(F.col("names")))
    new_text = F.when(F.col("written").isNull(), F.col("row.text")).otherwise(
        _interleave(non_pii_segments, F.col("written"))
    )
    num_replaced = F.coalesce(F.array_size("written"), F.lit(0)).alias("replaced")
    return with_edits.select(
        F.col("row").withField("text", new_text).alias("row"), num_replaced
    ).select("row.*", "replaced")


def build_surrogate_mapping(
    entities: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Assign each distinct (``kind``, ``identity``) pair a unique ``surrogate`` that matches no real value.

    Each pass generates one candidate per unassigned entity. When candidates collide, the first entity in sort order
    gets the value unless it is already reserved. The rest retry, so the number of passes is logarithmic in the
    number of entities. Once a pass's candidates are small enough to broadcast, it shuffles only those candidates
    and the reserved values they match.
    """
    real_value = F.lower("identity").alias("surrogate")
    is_first = (
        F.row_number().over(
            Window.partitionBy("surrogate").orderBy(
                F.asc_nulls_first("kind"), "identity"
            )
        )
        == 1
    )

    def propose_candidates(pending: DataFrame, attempt: int) -> DataFrame:
        seed = _hmac(key, F.concat_ws(" ", F.lit(attempt), "kind", "identity"))
        seeded_entities = with_pushdown_barrier(
            pending.select("kind", "identity", seed.alias("seed")), "seed"
        )
        return _generate_candidates(
            seeded_entities,
            max(attempt + 1 - MAX_FORMAT_PRESERVING_ATTEMPTS, 0),
            given_names,
        )

    def resolve_collisions(
        candidates: DataFrame, reserved_values: DataFrame
    ) -> DataFrame:
        return checkpoint_to_parquet(
            union_all([candidates, reserved_values])
            .withColumn("stands", is_first)
            .where("kind IS NOT NULL")
        )

    results = resolve_collisions(
        propose_candidates(entities, 0), entities.select(real_value)
    )
    reserved = results.select(real_value)
    accepted = []
    for attempt in count(1):
        accepted.append(results.where("stands").drop("stands"))
        reserved, pending = reserved.union(
            accepted[-1].select("surrogate")
        ), results.where("NOT stands")
        if pending.isEmpty():
            return union_all(accepted)
        candidates = checkpoint_to_parquet(propose_candidates(pending, attempt))
        results = resolve_collisions(
            candidates, semi_join(reserved, candidates.select("surrogate"))
        )


def _extract_mentions(
    documents: DataFrame, digest: Column, detector: PiiDetector
) -> DataFrame:
    """Return one row per ``part`` of each ``mention`` in each distinct text. Only the first mention has ``names``."""

    def parse_matches(pattern: Column) -> Column:
        return F.transform(
            F.regexp_extract_all("text", pattern, 0),
            lambda mention: detector.parsed(mention),
        )

    names = F.col("names")
    with_matches = with_pushdown_barrier(
        documents.select("text", parse_matches(detector.pattern()).alias("found")),
        "found",
    )
    with_names = with_matches.where(F.size("found") > 0).select(
        "*", digest, detector.names(F.col("found")).alias("names")
    )
    all_matches = F.when(
        F.size(names) > 0, parse_matches(detector.pattern(names))
    ).otherwise(F.col("found"))
    return (
        with_names.select("digest", "names", all_matches.alias("found"))
        .distinct()
        .select("digest", "names", F.posexplode("found").alias("mention", "parsed"))
        .withColumn("names", F.when(F.col("mention") == 0, names))
        .select(
            "digest",
            "names",
            "mention",
            F.posexplode(detector.entities(F.col("parsed"))).alias("part", "entity"),
        )
        .select("digest", "names", "mention", "part", "entity.*")
        .withColumn("identity", canonicalize_entity(F.col("kind"), F.col("value")))
    )


def _hmac(key: str, message: Column) -> Column:
    key_block = sha256(key.encode()).digest().ljust(64, b"\0")

    def hash_with_pad(data: Column, pad: int) -> Column:
        return F.unhex(
            F.sha2(F.concat(F.lit(bytes(byte ^ pad for byte in key_block)), data), 256)
        )

    return reduce(hash_with_pad, (0x36, 0x5C), message.cast("binary"))


def _random_index(salt: Column | int, num_choices: Column | int) -> Column:
    """Return a deterministic pseudorandom index in ``[0, num_choices)`` from the row's ``seed`` and ``salt``."""
    return F.pmod(F.xxhash64("seed", F.lit(salt)), F.lit(num_choices)).cast("int")


def _generate_candidates(
    seeded_entities: DataFrame, extension_steps: int, given_names: GivenNames
) -> DataFrame:
    """Generate a ``surrogate`` for each entity in the format of its identity, lengthened by ``extension_steps``."""
    kind = F.col("kind")
    original = F.lower("identity")
    randomized = F.col("drawn")
    suffix_pattern = (
        F.when(kind == "email", r"\.[^.]+$")
        .when(kind == "family", _GENDERED_SUFFIX_PATTERN)
        .otherwise(r"\z")
    )
    stem = F.regexp_replace(original, suffix_pattern, F.lit(""))
    template = F.concat(
        F.repeat(F.regexp_extract(original, r"[\p{LC}\d]{1,2}", 0), extension_steps),
        stem,
    )
    is_hex = kind.isin("ipv6", "mac") | (
        (kind == "secret") & original.rlike(r"^[\da-f]+$")
    )
    alphabet_override = F.when(is_hex, "abcdef").when(
        kind == "secret", "abcdefghijklmnopqrstuvwxyz"
    )
    randomized_expr = F.concat(
        _randomize_characters(template, F.col("letters")),
        F.substr(original, F.length(stem) + 1),
    )

    def sample_given_name(names: list[str]) -> Column:
        name_pool = string_array_literal(names)
        sampled_names = (
            F.get(name_pool, _random_index(i, len(names)))
            for i in range(1 + extension_steps)
        )
        return F.when(
            F.array_contains(name_pool, original), F.concat_ws("-", *sampled_names)
        )

    # Fall back to the IPv6 documentation range when the address space is exhausted.
    fallback_address = F.concat_ws(
        ":",
        F.lit("2001:db8"),
        *(F.lower(F.hex(_random_index(i, 2**16))) for i in range(6))
    )
    ipv4_address = F.concat_ws(
        ".",
        _random_index(0, 223) + 1,
        _random_index(1, 256),
        _random_index(2, 256),
        _random_index(3, 254) + 1,
    )
    surrogate = (
        F.when(
            kind == "given", F.coalesce(*map(sample_given_name, given_names.values()))
        )
        .when(kind.isin("ipv4", "ipv6") & F.lit(extension_steps > 0), fallback_address)
        .when(kind == "ipv4", ipv4_address)
        .when(
            kind == "card",
            _append_luhn_digit(
                F.overlay(
                    F.substr(randomized, F.lit(2)), F.substring(original, 1, 1), 1
                )
            ),
        )
        .when(
            kind == "iban",
            _build_iban(F.substring(original, 1, 2), F.substr(randomized, F.lit(5))),
        )
        .when(
            kind == "birth_date",
            _generate_birth_date(
                F.substring(original, 1, 4).try_cast("int"), extension_steps
            ),
        )
        .when(kind == "street", _restore_street_type(randomized, original))
        # Restrict the first digit, since not all digits can start an area code or a social security number.
        .when(
            kind.isin("phone", "national_id"),
            F.overlay(randomized, (_random_index(-1, 7) + 2).cast("string"), 1),
        )
        .otherwise(randomized)
    )
    prepared = with_pushdown_barrier(
        seeded_entities.withColumn("letters", alphabet_override), "letters"
    ).withColumn("drawn", randomized_expr)
    return prepared.select("kind", "identity", surrogate.alias("surrogate"))


def _randomize_characters(template: Column, alphabet_override: Column) -> Column:
    """Randomize each digit and letter within its character class, using ``alphabet_override`` for a-z if non-null."""

    def replace_character(character: Column, position: Column) -> Column:
        class_alphabets = (
            F.when(character.rlike(pattern), alphabet)
            for pattern, alphabet in _REPLACEMENT_ALPHABETS.items()
        )
        alphabet = F.coalesce(
            F.when(character.rlike("[a-z]"), alphabet_override),
            *class_alphabets,
            character
        )
        return F.substr(
            alphabet, _random_index(position, F.length(alphabet)) + 1, F.lit(1)
        )

    return F.array_join(F.transform(F.split(template, ""), replace_character), "")


def _append_luhn_digit(digits: Column) -> Column:
    """Append the Luhn check digit to ``digits``."""

    def apply_weight(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), apply_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(digits, F.pmod(-total, 10).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with valid mod-97 check digits (remainder 1, with letters mapped to 10-35)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_remainder
    )
    return F.format_string("%s%02d%s", country, 98 - remainder, account)


def _generate_birth_date(year: Column, extension_steps: int) -> Column:
    """Generate a date within five years of ``year``, extending the range backwards once it is exhausted.

    The day is between 13 and 28, so it is valid in every month and unambiguous in day-first and month-first formats.
    """
    year_span = min(11 * 4**extension_steps, 900)
    return F.format_string(
        "%d-%02d-%d",
        year + 5 - _random_index(0, year_span),
        _random_index(1, 12) + 1,
        _random_index(2, 16) + 13,
    )


def _restore_street_type(randomized: Column, original: Column) -> Column:
    """Restore the original street type in a randomized address so that it still reads as an address."""
    position = (
        F.regexp_instr(original, F.lit(STREET_WORD))
        + F.length(randomized)
        - F.length(original)
    )
    return F.overlay(randomized, F.regexp_extract(original, STREET_WORD, 0), position)


def _match_original_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """Format the surrogate with the original mention's separators and capitalization."""

    def match_case(old: Column, new: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    slash_format = F.when(is_day_first(value), "$3/$2/$1").otherwise("$2/$3/$1")
    date_format = (
        F.when(value.contains("-"), "$0")
        .when(value.contains("."), "$3.$2.$1")
        .otherwise(slash_format)
    )
    return (
        F.when(
            kind.isin(*NUMBER_KINDS),
            _interleave(F.split(value, r"\d"), F.split(surrogate, "")),
        )
        .when(
            kind == "iban",
            _interleave(F.split(value, r"\w"), F.split(F.upper(surrogate), "")),
        )
        .when(
            kind == "birth_date",
            F.regexp_replace(surrogate, F.lit(r"(\d+)-(\d+)-(\d+)"), date_format),
        )
        .when(
            kind == "given",
            F.translate(F.initcap(F.translate(surrogate, "-", " ")), " ", "-"),
        )
        .otherwise(
            F.array_join(
                F.zip_with(F.split(value, ""), F.split(surrogate, ""), match_case), ""
            )
        )
    )


def _interleave(left: Column, right: Column) -> Column:
    return F.array_join(
        F.zip_with(left, right, lambda first, second: F.concat_ws("", first, second)),
        "",
    )


def _collect_ordered(order_by: str) -> Column:
    """Collect a group's ``written`` values sorted by ``order_by``. Group size is bounded by one text's mentions."""
    return F.sort_array(F.collect_list(F.struct(order_by, "written")))["written"]
