"""Pseudonymizes personal data with synthetic values of the same type, so that text stays realistic for training.

An entity is a value in canonical form: `(555) 010-4477` and `555.010.4477` are the same phone number, and `Silva` in
`Maria Silva` and in `Ms. Silva` is the same family name. Candidate surrogates for each entity are generated from a
keyed hash until one collides with neither a real value in the corpus nor another entity's surrogate. Each mention is
then replaced by its entity's surrogate, preserving format and case, so the mapping is one-to-one across documents.

The implementation uses only built-in Spark functions, with no UDFs.
"""

import hmac
import re
from collections.abc import Mapping
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.corpus import read_documents, store
from martwright.llm.personal_data import (
    ALPHABETS,
    FAMILY_ENDINGS,
    GIVEN_NAMES,
    PATTERNS,
    TITLES,
)
from martwright.operators.joins import lookup, skew_join

# Session config for the secret key of `pseudonymized_documents`. Anyone with the key can verify a guessed real value.
SECRET_KEY_CONF = "spark.martwright.surrogates.secret"
_DEMO_KEY = "for trials only"

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_CAPITALISED = (
    r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}[\p{L}\p{M}]{0,40}+(?:-\p{Lu}[\p{L}\p{M}]{1,40}+)?"
)
_NUMERIC_KINDS = ("card", "ssn", "phone")
_ENTITY_KEYS = ["kind", "value"]
# Candidates per unassigned entity per pass, and the pass limit. Later passes relax the format to resolve collisions.
_DRAWS, _MOST_PASSES = 6, 40


def _characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _keyed_hash(key: str, *message: Column) -> Column:
    """Return a SHA-256 hash of `message` that can only be computed with the secret key."""
    return F.sha2(
        F.concat(F.lit(key), F.sha2(F.concat_ws("\0", F.lit(key), *message), 256)), 256
    )


def _random_index(seed: Column, pos: Column, num_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, pos), F.lit(num_choices)).cast("int")


def _scramble(text: Column, seed: Column) -> Column:
    """Replace each letter and digit with a random one from the same alphabet, falling back to a nearby code point."""

    def replace_char(char: Column, pos: Column) -> Column:
        alphabet = F.get(
            F.filter(F.lit(list(ALPHABETS)), lambda letters: letters.contains(char)), 0
        )
        code_point = F.ascii(char).bitwiseXOR(_random_index(seed, pos, 7) + 1)
        return F.coalesce(
            F.substr(
                alphabet, _random_index(seed, pos, F.length(alphabet)) + 1, F.lit(1)
            ),
            F.when(
                char.rlike(r"\p{L}"),
                F.lower(F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")),
            ),
            char,
        )

    return F.array_join(F.transform(_characters(text), replace_char), "")


def _luhn_sum(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = _characters(F.reverse(digits)).cast("array<int>")
    terms = F.transform(
        reversed_digits,
        lambda digit, pos: F.when(pos % 2 == 0, digit).otherwise(doubled[digit]),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term)


def _propose_surrogate(key: str, relaxation: int) -> Column:
    """Generate a candidate surrogate per (kind, value, seed). `relaxation` controls how much its length may change."""
    kind = F.col("kind")
    value = F.col("value")
    seed = F.col("seed")
    padding = F.lit("ba" * relaxation)

    def generate_octet(digits: Column, pos: Column) -> Column:
        minimum = F.lit([0, 1, 10, 100])[F.length(digits)]
        num_choices = F.lit([0, 9, 90, 155])[F.length(digits)]
        return (
            _random_index(seed, pos, 256)
            if relaxation
            else minimum + _random_index(seed, pos, num_choices)
        ).cast("string")

    # Emails that share a domain get the same surrogate domain. Cards keep their network digit and Luhn validity.
    domain = F.regexp_extract(value, r"@.*\.", 0)
    tld = F.substring_index(value, ".", -1)
    local_part = _scramble(F.concat(padding, F.substring_index(value, "@", 1)), seed)
    card = F.concat(
        F.left(value, F.lit(1)),
        _scramble(F.substr(value, F.lit(2), F.length(value) - 2), seed),
    )
    check_digit = F.pmod(
        _luhn_sum(value) - _luhn_sum(F.concat(card, F.lit("0"))), F.lit(10)
    )
    stem, suffix = (
        F.regexp_extract(value, f"^(..+?)({'|'.join(FAMILY_ENDINGS)}|)$", group)
        for group in (1, 2)
    )
    return (
        F.when(
            kind == "email",
            F.concat(local_part, _scramble(domain, _keyed_hash(key, domain)), tld),
        )
        .when(
            kind == "ip",
            F.array_join(F.transform(F.split(value, r"\."), generate_octet), "."),
        )
        .when(kind == "card", F.concat(card, check_digit.cast("string")))
        .when(
            kind == "family", F.concat(_scramble(F.concat(stem, padding), seed), suffix)
        )
        .otherwise(_scramble(value, seed))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct (kind, value) a `surrogate` that collides with no real value or other surrogate.

    If several entities generate the same candidate, the earliest draw wins, then the smallest value. The result does
    not depend on row order or partitioning. Raises RuntimeError if a format runs out of available surrogates.
    """
    pending = entities = store(entities.select(*_ENTITY_KEYS).distinct())
    reserved = entities.toDF("kind", "surrogate")
    assigned = entities.withColumn("surrogate", F.col("value")).limit(0)
    for attempt in count():
        if pending.isEmpty():
            return assigned
        if attempt == _MOST_PASSES:
            raise RuntimeError(
                f"No free surrogates are left for {pending.first()['kind']}"
            )
        # Candidates are expensive to generate, so use more partitions than the small data size would suggest.
        repartitioned = pending.repartition(
            int(pending.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *_ENTITY_KEYS,
        )
        draws = repartitioned.withColumn(
            "draw",
            F.explode(F.lit(list(range(attempt * _DRAWS, (attempt + 1) * _DRAWS)))),
        )
        seeded = draws.withColumn("seed", _keyed_hash(key, *map(F.col, draws.columns)))
        candidates = store(
            seeded.withColumn("surrogate", _propose_surrogate(key, attempt // 2)).drop(
                "seed"
            )
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        deduped = available.groupBy("kind", "surrogate").agg(
            F.min(F.struct("draw", "value")).alias("first")
        )
        accepted = store(
            deduped.groupBy("kind", "first.value").agg(
                F.min_by("surrogate", "first.draw").alias("surrogate")
            )
        )
        assigned = assigned.union(accepted)
        reserved = reserved.union(accepted.drop("value"))
        pending = store(pending.join(accepted, _ENTITY_KEYS, "left_anti"))


def _build_given_name_mapping(
    names: Mapping[tuple[str, str], str], key: str
) -> dict[str, str]:
    """Order each group by keyed hash and map every name to the next, wrapping around, so that no two collide."""
    mapping = {}
    for group in names.values():
        ordered_names = sorted(set(group.lower().split()) - mapping.keys())
        ordered_names.sort(
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        if len(ordered_names) < 2:
            raise ValueError("Every group needs at least two names of its own")
        mapping |= zip(
            ordered_names, [*ordered_names[1:], ordered_names[0]], strict=True
        )
    return mapping


def _classify_mention(mention: Column, given_names: list[str]) -> Column:
    kind = F.when(F.lower(mention).isin(given_names), "given")
    kind = reduce(
        lambda cases, name: cases.when(mention.rlike(f"^(?:{PATTERNS[name]})$"), name),
        PATTERNS,
        kind,
    )
    return kind.otherwise("family")


def _canonicalize_mention(kind: Column, mention: Column) -> Column:
    """Normalize a mention. Phone numbers keep their last ten digits, so they match with or without a country code."""
    digits = F.regexp_replace(mention, r"\D", "")
    numeric_value = F.when(kind == "phone", F.right(digits, F.lit(10))).when(
        kind.isin(*_NUMERIC_KINDS), digits
    )
    return numeric_value.otherwise(F.lower(mention))


def _format_like_mention(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format a surrogate with the separators, country code and letter case of the mention it replaces."""

    def replace_digit(char: Column, pos: Column) -> Column:
        remaining_digits = F.regexp_count(F.substr(mention, pos + 1), F.lit(r"\d"))
        is_replaced = char.rlike(r"\d") & (remaining_digits <= F.length(surrogate))
        return F.when(
            is_replaced, F.substr(surrogate, -remaining_digits, F.lit(1))
        ).otherwise(char)

    def match_case(char: Column, pos: Column) -> Column:
        is_upper = F.substr(mention, pos + 1, F.lit(1)).rlike(r"\p{Lu}") | (
            mention == F.upper(mention)
        )
        return F.when(is_upper, F.upper(char)).otherwise(char)

    numeric_chars = F.when(
        kind.isin(*_NUMERIC_KINDS), F.transform(_characters(mention), replace_digit)
    )
    return F.array_join(
        numeric_chars.otherwise(F.transform(_characters(surrogate), match_case)), ""
    )


def replace_personal_data(
    docs: DataFrame, key: str, given_names: Mapping[tuple[str, str], str] = GIVEN_NAMES
) -> DataFrame:
    """Return `docs` with personal data in `text` replaced by surrogates, and the replacement count in `n_replaced`.

    Emails, IPv4 addresses and card, social security and phone numbers are detected by regex. A person is detected as a
    known given name or title followed by a capitalised word; that name is then replaced throughout the document, even
    where it appears alone. Text is never truncated, null or empty text is unchanged, ids are ignored, and duplicate
    rows get identical results. An existing `n_replaced` column is overwritten. Empty input yields no rows.

    The key appears as a literal in the query plan, so event logs are as sensitive as the key itself.
    """
    name_mapping = _build_given_name_mapping(given_names, key)
    given_regex = "|".join(map(re.escape, " ".join(given_names.values()).split()))
    person_regex = rf"(?=\p{{Lu}})(?:{given_regex}|(?:{'|'.join(TITLES)})\.?) (?:(?:{given_regex}) ){{0,2}}{_CAPITALISED}"
    numeric_regex = "|".join(
        pattern for kind, pattern in PATTERNS.items() if kind != "email"
    )
    identifier_regex = rf"{PATTERNS['email']}|(?=[\d(+])(?:{numeric_regex})"
    has_pii = F.coalesce(
        F.col("text").rlike(
            f"{_WORD_START}(?:{identifier_regex}|{person_regex}){_WORD_END}"
        ),
        F.lit(False),
    )

    # Only documents that contain personal data are materialized and shuffled.
    text = F.col("row.text")
    pii_docs = docs.where(has_pii).select(F.struct("*").alias("row"))
    person_matches = F.regexp_extract_all(
        text, F.lit(f"{_WORD_START}{person_regex}{_WORD_END}"), 0
    )
    names = F.array_except(
        F.split(F.array_join(person_matches, " "), r"\.? "), F.lit(["", *TITLES])
    )
    alternatives = F.concat_ws(
        "|", F.lit(identifier_regex), "names", F.transform("names", F.upper)
    )
    pattern = F.concat(F.lit(f"{_WORD_START}(?:"), alternatives, F.lit(f"){_WORD_END}"))
    split_docs = store(
        pii_docs.withColumn("names", names).select(
            F.monotonically_increasing_id().alias("number"),
            F.col("row").withField("text", F.lit("")).alias("row"),
            F.split(text, pattern).alias("gaps"),
            F.regexp_extract_all(text, pattern, 0).alias("mentions"),
        )
    )

    mention, kind = F.col("mention"), F.col("kind")
    mentions = split_docs.select(
        "number", F.posexplode("mentions").alias("place", "mention")
    )
    mentions = mentions.withColumn(
        "kind", _classify_mention(mention, list(name_mapping))
    )
    mentions = mentions.withColumn("value", _canonicalize_mention(kind, mention))
    mapped_name = F.map_from_arrays(
        F.lit(list(name_mapping)), F.lit(list(name_mapping.values()))
    )[F.col("value")]
    other_mentions = mentions.where(kind != "given")
    resolved = skew_join(
        other_mentions, assign_surrogates(other_mentions, key), _ENTITY_KEYS
    )
    resolved = resolved.unionByName(
        mentions.where(kind == "given").withColumn("surrogate", mapped_name)
    )

    replacement = F.struct(
        "place", _format_like_mention(mention, kind, F.col("surrogate")).alias("text")
    )
    doc_replacements = resolved.groupBy("number").agg(
        F.sort_array(F.collect_list(replacement)).alias("replacements")
    )
    rebuilt_text = F.array_join(
        F.zip_with(
            "gaps", "replacements.text", lambda gap, new: F.concat_ws("", gap, new)
        ),
        "",
    )
    pseudonymized = lookup(split_docs, doc_replacements, "number").select(
        F.col("row")
        .withField("text", rebuilt_text)
        .withField("n_replaced", F.size("mentions"))
        .alias("row")
    )
    return (
        docs.where(~has_pii)
        .withColumn("n_replaced", F.lit(0))
        .union(pseudonymized.select("row.*"))
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize every document's text with the session's secret key, falling back to a public demo key."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return replace_personal_data(docs, spark.conf.get(SECRET_KEY_CONF, _DEMO_KEY))
