"""PII detection by bootstrapped contextual extraction, using only built-in DataFrame functions.

Identifiers that rules can detect, such as email addresses and assigned credentials, are the *seeds*.
The words around a mention are its context *patterns*. Patterns and candidate values form a bipartite graph
over which confidence is propagated: a pattern is scored from the values it matches, and a value takes the
score of its best pattern. For example, "write to" is learned from email addresses and matches an account
name, which in turn yields the pattern "logged in as". Based on Brin (1998) and Pantel and
Pennacchiotti (2006).
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    reverse,
    right,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from wardledger.llm.frames import Store, split_by_ids, stored, working_tables
from wardledger.llm.pii_spans import (
    PII_FORMATS,
    SPANS_TYPE,
    find_format_spans,
    let,
    find_matches_with_offsets,
    mask_spans,
)
from wardledger.operators.skew import lookup_join

LEARNED_KIND = "identifier"
KINDS = (*(pii_format.kind for pii_format in PII_FORMATS), LEARNED_KIND)

# Candidate identifiers: grouped digits, or a word containing a digit, an underscore or an @.
GROUPED_NUMBER = r"[+(]{0,2}[0-9]++(?:[ ().-]{1,2}[0-9]++)++(?![\p{L}_@])"
MIXED_WORD = r"(?:[A-Za-z]++[.%+-]?+)*+[0-9_@](?:[.%+-]?+[A-Za-z0-9_@]++)*+"
CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9_@.%+-])(?:{GROUPED_NUMBER}|{MIXED_WORD})"
# The key-value separator in source code, JSON, YAML and query strings.
ASSIGNMENT = r"""["']?[ \t]*+[=:][ \t]*+["']?"""
WORD_BREAK = r"[^a-zA-Z\p{L}]+"
# Size of the context window on each side of a mention, in characters.
CONTEXT_CHARS = 80
# Number of hash buckets used to prefilter pattern occurrences, which bounds the broadcast size.
PATTERN_SLOTS = 1 << 20


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for seed selection and pattern acceptance.

    Attributes:
        iterations: Maximum number of confidence propagation rounds (values to patterns and back).
        min_support: Minimum number of distinct trusted values that a pattern must match.
        min_confidence: Minimum mean confidence of a pattern's values, smoothed with one extra zero.
        min_specificity: Minimum fraction of a pattern's occurrences in the corpus that are adjacent to
            a candidate identifier. This excludes generic words such as "the".
        min_length: Minimum length of a learned identifier, in characters.
        credential_names: A string with both letters and digits is a seed if it is assigned to a name
            ending in one of these (case-insensitive).
        min_credential_length: Minimum length of a credential seed. Shorter values may be variable names.
    """

    iterations: int = 4
    min_support: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.2
    min_length: int = 6
    credential_names: tuple[str, ...] = (
        "password",
        "secret",
        "token",
        "apikey",
        "api_key",
        "access_key",
    )
    min_credential_length: int = 16


def detect_pii(
    documents: DataFrame,
    extra_seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return ``doc_id``, a ``row_key`` derived from id and text, and the PII ``spans`` for each input row.

    Spans are ordered by `KINDS` and then by start. ``extra_seeds`` may supply additional seeds in a
    ``value`` column, such as leaked passwords. A null or empty text has no spans. Rows with null or
    duplicate ids are scanned normally, each using its own text. Other columns are ignored.
    """
    texts = documents.select(
        "doc_id", _row_key().alias("row_key"), coalesce("text", lit("")).alias("text")
    )
    with working_tables(documents.sparkSession, "personal-data") as store:
        scan_columns = [
            find_format_spans(col("text")).alias("spans"),
            _extract_mentions(col("text"), settings).alias("mentions"),
            _extract_credentials(col("text"), settings).alias("credentials"),
        ]
        scanned = store(texts.select("doc_id", "row_key", *scan_columns), "scanned")
        mentions = scanned.select("row_key", inline("mentions"))
        seed_values = scanned.select(explode("credentials").alias("value"))
        if extra_seeds is not None:
            seed_values = seed_values.union(extra_seeds.select("value"))
        learned_identifiers = _learn_identifiers(
            texts, mentions, seed_values.distinct(), settings, store
        )

        span = struct(lit(LEARNED_KIND).alias("kind"), "start", "end")
        learned_spans = (
            lookup_join(
                mentions,
                learned_identifiers,
                ["value"],
                "semi",
                spread_by=["row_key", "start"],
            )
            .groupBy("row_key")
            .agg(sort_array(collect_set(span)).alias("added"))
        )
        spans = concat("spans", coalesce("added", array().cast(SPANS_TYPE)))
        joined = lookup_join(
            scanned.select("doc_id", "row_key", "spans"),
            store(learned_spans, "added"),
            ["row_key"],
        )
        return stored(
            joined.select("doc_id", "row_key", spans.alias("spans")), "personal-data"
        )


def mask_pii(
    documents: DataFrame,
    extra_seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Mask the spans found by `detect_pii` in ``text``, keeping all rows and columns of ``documents``."""
    detections = detect_pii(documents, extra_seeds, settings).filter(size("spans") > 0)
    spans = stored(detections.dropDuplicates(["row_key"]), "personal-spans")
    candidate_rows, clean_rows = split_by_ids(
        documents.select("doc_id", struct("*").alias("row")), spans, "doc_id"
    )
    keyed_rows = candidate_rows.select("doc_id", "row.text", "row").select(
        _row_key().alias("row_key"), "row"
    )
    masked_struct = col("row").withField(
        "text", mask_spans(col("row.text"), col("spans"))
    )
    masked_rows = lookup_join(keyed_rows, spans, ["row_key"]).select(
        masked_struct.alias("row")
    )
    return masked_rows.union(clean_rows.select("row")).select("row.*")


def _row_key() -> Column:
    """Build a non-null join key that is equal for rows with the same id and text."""
    return concat_ws(":", "doc_id", xxhash64("text"))


def _context_pattern_keys(
    second_prev_word: Column, prev_word: Column, next_word: Column
) -> list[Column]:
    """Hash a mention's context patterns: the previous word, the previous two words, and the next word."""
    return [
        when(prev_word != "", xxhash64(lit(1), prev_word)),
        when(second_prev_word != "", xxhash64(lit(2), second_prev_word, prev_word)),
        when(next_word != "", xxhash64(lit(3), next_word)),
    ]


def _split_words(text: Column) -> Column:
    return split(lower(text), WORD_BREAK)


def _extract_mentions(text: Column, settings: BootstrapSettings) -> Column:
    """Extract candidate identifiers as structs of ``value``, ``start``, ``end`` and ``patterns``."""

    def build_mention(match: Column) -> Column:
        preceding_words = array_remove(
            _split_words(right(match["before"], lit(CONTEXT_CHARS))), ""
        )
        next_word = get(
            array_remove(_split_words(left(match["after"], lit(CONTEXT_CHARS))), ""), 0
        )
        patterns = let(
            reverse(preceding_words),
            lambda words: array(
                *_context_pattern_keys(get(words, 1), get(words, 0), next_word)
            ),
        )
        return struct(
            *(match[name].alias(name) for name in ("value", "start", "end")),
            array_compact(patterns).alias("patterns"),
        )

    matches = find_matches_with_offsets(
        when(text.rlike("[0-9_@]"), text).otherwise(""), CANDIDATE_PATTERN
    )
    return transform(
        F.filter(matches, lambda match: length(match["value"]) >= settings.min_length),
        build_mention,
    )


def _extract_credentials(text: Column, settings: BootstrapSettings) -> Column:
    """Extract long strings with both letters and digits that are assigned to a name like ``password``."""
    if not settings.credential_names:
        return array().cast("array<string>")

    def is_likely_credential(value: Column) -> Column:
        is_long = length(value) >= settings.min_credential_length
        return is_long & value.rlike("[0-9]") & value.rlike("[A-Za-z]")

    names_regex = "|".join(map(re.escape, settings.credential_names))
    candidate_text = when(text.contains("=") | text.contains(":"), text).otherwise("")
    assigned_values = regexp_extract_all(
        candidate_text, lit(f"(?i:{names_regex}){ASSIGNMENT}({MIXED_WORD})"), 1
    )
    return F.filter(assigned_values, is_likely_credential)


def _learn_identifiers(
    texts: DataFrame,
    mentions: DataFrame,
    seed_values: DataFrame,
    settings: BootstrapSettings,
    store: Store,
) -> DataFrame:
    """Return each trusted ``value`` that matches no known format, including those from ``seed_values``."""
    values = (
        mentions.select("value")
        .distinct()
        .withColumn("formatted", size(find_format_spans(col("value"))) > 0)
    )
    values = store(values, "values")
    unmatched_values = values.filter("NOT formatted")
    seeds = values.filter("formatted").union(
        unmatched_values.join(seed_values, "value", "semi")
    )
    edges = store(_build_pattern_edges(texts, mentions, settings, store), "edges")
    trusted_values = _propagate_confidence(
        seeds.select("value", lit(1.0).alias("trust")), edges, settings, store
    )
    return store(
        unmatched_values.join(trusted_values, "value", "semi").select("value"),
        "learned",
    )


def _propagate_confidence(
    seeds: DataFrame, edges: DataFrame, settings: BootstrapSettings, store: Store
) -> DataFrame:
    """Propagate ``trust`` between values and patterns until no value is added or the iteration limit is hit."""
    trusted_values = store(seeds, "seeds")
    trusted_count = trusted_values.count()
    for _ in range(0 if edges.isEmpty() else settings.iterations):
        patterns = (
            lookup_join(edges, trusted_values, ["value"], spread_by=["pattern"])
            .groupBy("pattern")
            .agg(
                count("trust").alias("support"),
                F.round(F.sum("trust") / (count("*") + 1), 9).alias("trust"),
            )
            .filter(
                (col("support") >= settings.min_support)
                & (col("trust") >= settings.min_confidence)
            )
        )
        matched_values = lookup_join(
            edges,
            store(patterns, "patterns"),
            ["pattern"],
            "inner",
            spread_by=["value"],
        )
        best_scores = (
            trusted_values.union(matched_values.select("value", "trust"))
            .groupBy("value")
            .agg(F.max("trust").alias("trust"))
        )
        trusted_values = store(best_scores, "trusted")
        previous_count = trusted_count
        trusted_count = trusted_values.count()
        if trusted_count == previous_count:
            break
    return trusted_values


def _build_pattern_edges(
    texts: DataFrame, mentions: DataFrame, settings: BootstrapSettings, store: Store
) -> DataFrame:
    """Return distinct (``pattern``, ``value``) edges for patterns with enough support and specificity."""
    edges = store(
        mentions.select(explode("patterns").alias("pattern"), "value")
        .groupBy("pattern", "value")
        .count(),
        "edges",
    )
    patterns = edges.groupBy("pattern").agg(
        count("*").alias("strings"), F.sum("count").alias("mentions")
    )
    patterns = store(
        patterns.filter(col("strings") >= settings.min_support), "patterns"
    )

    bucket = pmod(col("pattern"), lit(PATTERN_SLOTS))
    words = texts.select(_split_words(col("text")).alias("words")).select(
        "words", posexplode_outer("words").alias("at", "word")
    )
    occurrence_counts = (
        words.select(
            stack(
                lit(3),
                *_context_pattern_keys(
                    get("words", col("at") - 1), col("word"), col("word")
                ),
            ).alias("pattern")
        )
        .join(
            broadcast(patterns.select(bucket.alias("slot")).distinct()),
            bucket == col("slot"),
            "semi",
        )
        .groupBy("pattern")
        .agg(count("*").alias("uses"))
    )
    specific_patterns = patterns.join(occurrence_counts, "pattern").filter(
        col("mentions") >= settings.min_specificity * col("uses")
    )
    return lookup_join(
        edges.drop("count"),
        store(specific_patterns.select("pattern"), "specific"),
        ["pattern"],
        "semi",
        spread_by=["value"],
    )
