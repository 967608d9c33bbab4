"""Normalisation and fuzzy matching of each store's address variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcellar.operators.joins import skew_join
from starcellar.sources.scratch import checkpoint

# Address words and their standard postal abbreviations.
ABBREVIATIONS = {
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "COURT": "CT",
    "DRIVE": "DR",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "PARKWAY": "PKWY",
    "PLACE": "PL",
    "ROAD": "RD",
    "SQUARE": "SQ",
    "STREET": "ST",
    "SUITE": "STE",
    "NORTH": "N",
    "EAST": "E",
    "SOUTH": "S",
    "WEST": "W",
}

# Never treated as typos of each other: 12 NE MAIN ST is neither 12 NW MAIN ST nor 12 NE MAIN CT.
POSTAL_WORDS = [*ABBREVIATIONS.values(), "NE", "NW", "SE", "SW"]

# Numbers and single letters identify a house, unit or street, so they are excluded from fuzzy matching.
_ALPHABETIC_WORD_PATTERN = r"\A\p{L}\p{L}++\z"
# Words one edit apart also have near-identical prefixes, so blocking on a prefix misses no pair of any length.
_BLOCKING_KEY_LETTERS = 16
_FORM_KEY = ["store_id", "form_id"]


def normalise_address(address: Column) -> Column:
    """Uppercase an address, strip punctuation and extra whitespace, and apply postal abbreviations."""
    abbreviations = F.map_from_arrays(
        F.lit(list(ABBREVIATIONS)), F.lit(list(ABBREVIATIONS.values()))
    )
    words = F.regexp_extract_all(F.upper(address), F.lit(r"[^\s.,;]+"), 0)
    return F.array_join(
        F.transform(words, lambda word: F.coalesce(abbreviations[word], word)), " "
    )


def with_standard_address(variants: DataFrame) -> DataFrame:
    """Add ``standard_address`` to rows of (``store_id``, ``address``, ``weight``).

    A normalised form maps to a higher-weight form for the same store if they differ by one edit in a single word: an
    insertion, deletion, substitution or transposition. The target must itself be a standard form, so edits never
    accumulate through transitive matches.
    """
    normalized = variants.withColumn("form", normalise_address(F.col("address")))
    normalized = checkpoint(normalized.withColumn("form_id", F.xxhash64("form")))
    # The minimum rank is preferred: highest weight, then most postal words, then longest, as typos tend to drop letters.
    postal_word_count = F.size(
        F.filter(F.split("form", " "), lambda word: word.isin(POSTAL_WORDS))
    )
    sort_keys = -F.sum("weight"), -F.max(postal_word_count), -F.max(F.length("form"))
    rank = F.struct(F.array(*sort_keys).alias("preferences"), *_FORM_KEY)
    forms = checkpoint(
        normalized.groupBy(*_FORM_KEY).agg(
            rank.alias("rank"), F.max("form").alias("form")
        )
    )
    form_lookup = forms.select(
        F.col("rank").alias("better"), F.col("form").alias("standard")
    )
    corrections = skew_join(
        _resolve_standard_forms(_find_typo_pairs(forms)), form_lookup, ["better"]
    ).select("rank.*", "standard")
    standard_address = F.coalesce("standard", "form").alias("standard_address")
    return skew_join(normalized, corrections, _FORM_KEY).select(
        *variants.columns, standard_address
    )


def keep_stored_spelling(incoming: DataFrame, versions: DataFrame) -> DataFrame:
    """Replace an incoming address with the store's active address when it is only a spelling variant."""
    incoming = checkpoint(incoming)
    stored = skew_join(
        versions.filter("is_active"), incoming, ["store_id"], "left_semi"
    ).withColumn("weight", F.lit(1))
    variants = stored.select("store_id", "address", "weight").union(
        incoming.select("store_id", "address", F.lit(0))
    )
    is_stored = F.col("weight") == 1
    corrections = (
        with_standard_address(variants.filter(F.isnotnull("address")))
        .groupBy("store_id", "standard_address")
        .agg(
            F.max(F.when(is_stored, F.col("address"))).alias("stored"),
            F.bool_or(~is_stored).alias("is_incoming"),
        )
        .filter("is_incoming")
        .select("store_id", "stored")
    )
    joined = incoming.join(corrections, "store_id", "left")
    return joined.withColumn("address", F.coalesce("stored", "address")).drop("stored")


def _resolve_standard_forms(typo_pairs: DataFrame) -> DataFrame:
    """Map each misspelled form to the best standard form among its ``better`` matches, one chain link per iteration."""
    typo_pairs = checkpoint(typo_pairs)
    resolved = typo_pairs.limit(0)
    while not typo_pairs.isEmpty():
        standard_matches = skew_join(
            typo_pairs,
            typo_pairs.select(F.col("rank").alias("better")),
            ["better"],
            "left_anti",
        )
        resolved = checkpoint(
            resolved.union(standard_matches.groupBy("rank").agg(F.min("better")))
        )
        for join_key in ("rank", "better"):
            typo_pairs = skew_join(
                typo_pairs,
                resolved.select(F.col("rank").alias(join_key)),
                [join_key],
                "left_anti",
            )
        typo_pairs = checkpoint(typo_pairs)
    return resolved


def _find_typo_pairs(forms: DataFrame) -> DataFrame:
    """Pair each form's ``rank`` with the rank, as ``better``, of every preferred form that is one edit away."""
    left = checkpoint(_build_blocking_keys(forms))
    right = left.selectExpr(
        "key", "rank AS better", "spelling AS other", "is_postal AS other_is_postal"
    )
    candidates = left.join(right, "key").filter(
        "better < rank AND NOT (is_postal AND other_is_postal)"
    )
    return (
        candidates.filter(_is_one_edit_apart(F.col("spelling"), F.col("other")))
        .select("rank", "better")
        .distinct()
    )


def _build_blocking_keys(forms: DataFrame) -> DataFrame:
    """Build blocking keys by deleting at most one letter from each form, so forms one edit apart share a key.

    Joining on these keys finds near matches without an all-pairs comparison of a store's addresses. Abbreviated
    words are also keyed by their expanded spelling, since a typo is close to the full word.
    """
    # A form's hash is the XOR of its word hashes, so one word can be replaced without rehashing the others.
    words = F.split("form", " ")
    word_hashes = F.transform(words, lambda word, pos: F.xxhash64(pos, word))
    form_hash = F.aggregate(
        word_hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    context_hash = F.col("form_hash").bitwiseXOR(F.xxhash64("place", "word"))
    expansions = F.map_from_arrays(
        F.lit(list(ABBREVIATIONS.values())), F.lit(list(ABBREVIATIONS))
    )
    prefix = F.left("spelling", F.lit(_BLOCKING_KEY_LETTERS))
    blocking_key = F.struct(
        "rank.store_id",
        F.xxhash64(context_hash, "place", F.overlay(prefix, F.lit(""), "gap", 1)),
    )
    return (
        forms.withColumn("form_hash", form_hash)
        .select("rank", "form_hash", F.posexplode(words).alias("place", "word"))
        .withColumn("spelling", F.explode(F.array("word", expansions[F.col("word")])))
        .filter(F.col("spelling").rlike(_ALPHABETIC_WORD_PATTERN))
        .withColumn("gap", F.explode(F.sequence(F.lit(1), F.length(prefix) + 1)))
        .select(
            blocking_key.alias("key"),
            "rank",
            "spelling",
            F.col("word").isin(POSTAL_WORDS).alias("is_postal"),
        )
    )


def _is_one_edit_apart(word: Column, other: Column) -> Column:
    mismatches = F.zip_with(F.split(word, ""), F.split(other, ""), lambda x, y: x != y)
    mismatch_pos = F.array_position(mismatches, True).cast("int")
    transposed = F.overlay(
        word, F.reverse(F.substr(word, mismatch_pos, F.lit(2))), mismatch_pos, 2
    )
    return (F.levenshtein(word, other, 1) == 1) | (
        (mismatch_pos > 0) & (transposed == other)
    )
