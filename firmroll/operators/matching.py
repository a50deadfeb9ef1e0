"""Fuzzy matching of establishments by trade name and address.

Names and streets are compared ignoring case, accents, punctuation and stopwords. Blocking keys only
generate candidate pairs: records with the same municipality and house number whose name or street
differs by at most one typo. Similarity scoring then decides which pairs match. Blocking combines
name, street or postal code, and house number, so blocks stay small without being truncated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions import contacts
from firmroll.functions.evaluation import evaluate_columns_once
from firmroll.functions.text import empty_to_null, normalize_words, ungarbled
from firmroll.operators.skew import per_key, salted_join
from firmroll.operators.windows import Windows
from firmroll.schema import IDENTIFIER
from firmroll.session import get_shuffle_partitions
from firmroll.sources.storage import materialize

# Minimum normalized Levenshtein similarity for two names or two streets to match.
MIN_SIMILARITY = 0.8

# Words that do not distinguish businesses: articles, legal forms and the default name.
_NAME_STOPWORDS = (
    "A AS DA DAS DE DO DOS E O OS CIA EIRELI EPP LTDA ME MEI SA SEM NOME".split()
)

# Optional qualifiers: either name may omit them, but names with conflicting ones do not match.
_NAME_QUALIFIERS = "BOA BOM NOVA NOVO".split()

# Words that do not distinguish streets: articles, street types, titles and their abbreviations.
_STREET_STOPWORDS = """
    DA DAS DE DO DOS
    ALAMEDA AL AVENIDA AV ESTRADA PRACA RODOVIA RUA R TRAVESSA
    CORONEL CEL DOUTOR DR DOUTORA DRA PROFESSOR PROF
""".split()

# Designators identify one of a series: digits anywhere, or a trailing letter or Roman numeral.
_DESIGNATOR_PATTERN = r"[0-9]+|(?<= )(?:[A-Z]|[IVX]{2,4})$"

_NO_HOUSE_NUMBER = "S/N"

_MATCH_COLUMNS = (
    "municipio written ordered praise marks street street_marks cep house".split()
)


def match_establishments(df: DataFrame) -> DataFrame:
    """Return edges between matching establishments, with identifiers encoded as JSON arrays.

    Names must be similar in original or sorted token order and have the same designators, such as
    the B in BLOCO B. Addresses must have the same house number, and a similar street or the same
    postal code. Without a house number the evidence is weaker: neither street nor postal code may
    conflict, and the name must not match at multiple house numbers, as a chain would.
    """
    features = materialize(_build_match_features(df), "spellings")
    # Deduplicate identical features so they are compared once, represented by their smallest node.
    deduplicated = features.groupBy("spelling", *_MATCH_COLUMNS).agg(
        F.min("node").alias("hub")
    )
    representatives = materialize(deduplicated, "hubs")
    exact_matches = salted_join(
        features.select("spelling", "node"), representatives, ["spelling"]
    )

    left, right = (
        representatives.select(
            F.col("spelling").alias(join_key), F.struct("*").alias(side)
        )
        for join_key, side in (("one", "a"), ("other", "b"))
    )
    pairs = (
        _generate_candidate_pairs(representatives)
        .join(left, "one")
        .join(right, "other")
    )
    pairs = pairs.filter(_names_match() & _addresses_match())
    match_window = Window.partitionBy("one")
    is_unambiguous = F.min("b.house").over(match_window) == F.max("b.house").over(
        match_window
    )
    fuzzy_matches = pairs.withColumn("is_certain", is_unambiguous).filter(
        "b.house IS NULL OR is_certain"
    )
    return exact_matches.select("node", "hub").union(
        fuzzy_matches.select("a.hub", F.col("b.hub").alias("other"))
    )


def _build_match_features(df: DataFrame) -> DataFrame:
    """Build match features and their hash for each ``node`` with a non-empty normalized name."""
    normalized = (
        df.filter(F.col("nome_fantasia").isNotNull())
        .withColumns(
            {"name": ungarbled("nome_fantasia"), "way": ungarbled("logradouro")}
        )
        .withColumns(
            {
                "name": normalize_words("name"),
                "way": normalize_words("way", _STREET_STOPWORDS),
            }
        )
        .withColumn(
            "words",
            F.filter(
                "name", lambda word: ~word.isin(*_NAME_STOPWORDS, *_NAME_QUALIFIERS)
            ),
        )
    )
    # Normalize '12-a' to '12A'. 'S/N' and '0' mean explicitly unnumbered; a blank means unknown.
    house_number = F.regexp_extract(
        F.upper("numero"), r"[1-9][0-9]*(?:[ -]*[A-Z]\b)?", 0
    )
    unnumbered = F.when(F.trim("numero") != "", _NO_HOUSE_NUMBER)
    feature_columns = evaluate_columns_once(
        node=F.to_json(F.array(*IDENTIFIER)),
        written=F.array_join("words", ""),
        ordered=F.array_join(F.sort_array("words"), ""),
        praise=empty_to_null(
            F.array_join(F.array_intersect(F.lit(_NAME_QUALIFIERS), "name"), " ")
        ),
        marks=_extract_designators(
            F.array_except(
                "name", F.lit([word for word in _NAME_STOPWORDS if word[1:]])
            )
        ),
        street=empty_to_null(F.array_join("way", "")),
        street_marks=_extract_designators(F.col("way")),
        cep=contacts.postal_code("cep"),
        house=F.coalesce(
            empty_to_null(F.translate(house_number, " -", "")), unnumbered
        ),
    )
    features = normalized.select("municipio", feature_columns).filter(
        F.col("written") != ""
    )
    return features.withColumn(
        "spelling", F.unhex(F.md5(F.to_json(F.array(*_MATCH_COLUMNS))))
    )


def _extract_designators(words: Column) -> Column:
    return F.array_join(
        F.regexp_extract_all(F.array_join(words, " "), F.lit(_DESIGNATOR_PATTERN), 0),
        " ",
    )


def _deletion_variants(column: str) -> Column:
    """Return a string and its single-character deletions; strings one edit apart share a variant."""
    positions = F.sequence(F.lit(1), F.length(column) + 1)
    return F.transform(
        positions, lambda pos: F.overlay(column, F.lit(""), pos, F.lit(1))
    )


def _generate_candidate_pairs(features: DataFrame) -> DataFrame:
    """Return (``one``, ``other``) pairs sharing a blocking key; ``one`` may lack a house number."""

    def build_blocking_keys(variants: Column | str, exact_column: str) -> Column:
        key_prefix = "municipio", F.lit(exact_column), exact_column
        hashes = F.transform(variants, lambda variant: F.xxhash64(*key_prefix, variant))
        return F.coalesce(F.when(F.col(exact_column).isNotNull(), hashes), F.array())

    # Each row produces dozens of blocking keys, so repartition first to distribute the work.
    repartitioned = features.repartition(
        get_shuffle_partitions(features.sparkSession), "spelling"
    )
    with_variants = repartitioned.withColumn(
        "names", F.array_append(_deletion_variants("written"), F.col("ordered"))
    )
    all_keys = F.concat(
        build_blocking_keys("names", "street"),
        build_blocking_keys("names", "cep"),
        build_blocking_keys(_deletion_variants("street"), "ordered"),
    )
    keyed = with_variants.select(
        "spelling", "house", F.explode_outer(F.array_distinct(all_keys)).alias("key")
    )

    def filter_shared_keys(df: DataFrame, windows: Windows) -> DataFrame:
        return windows.in_groups(
            df, [], F.col("holders") > 1, holders=F.count("spelling")
        )

    shared_keys = materialize(
        per_key(keyed.dropna(subset="key"), ["key"], filter_shared_keys), "keys"
    )
    house_key = F.coalesce("house", F.lit(""))
    left = shared_keys.select(
        F.col("spelling").alias("one"), "key", house_key.alias("door")
    )
    house_or_wildcard = F.explode(
        F.array_distinct(F.array(house_key, F.lit("")))
    ).alias("door")
    right = shared_keys.select(
        F.col("spelling").alias("other"), "key", house_or_wildcard
    )
    pairs = left.join(right, ["key", "door"])
    return pairs.filter("one != other").select("one", "other").distinct()


def _is_equal(feature: str) -> Column:
    """Check whether ``feature`` is equal on both sides of a pair; null if either side is null."""
    return F.col(f"a.{feature}") == F.col(f"b.{feature}")


def _is_similar(feature: str) -> Column:
    a, b = f"a.{feature}", f"b.{feature}"
    return (
        1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b)) >= MIN_SIMILARITY
    )


def _true_if_null(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(True))


def _names_match() -> Column:
    is_similar = _is_similar("written") | _is_similar("ordered")
    return is_similar & _is_equal("marks") & _true_if_null(_is_equal("praise"))


def _addresses_match() -> Column:
    street_match = _is_similar("street") & _is_equal("street_marks")
    cep_match = _is_equal("cep")
    number_match = _is_equal("house") & (F.col("a.house") != _NO_HOUSE_NUMBER)
    return (street_match | cep_match) & (
        number_match | (_true_if_null(street_match) & _true_if_null(cep_match))
    )
