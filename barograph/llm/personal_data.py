"""Detect personal data (PII) by bootstrapped contextual extraction, using only the DataFrame API.

Strict rules find seed identifiers. The patterns of a candidate token are its surrounding words and
its word shape; patterns and distinct tokens form a bipartite graph. As in Snowball (Agichtein and
Gravano, 2000), confidence is propagated iteratively: patterns are scored by the tokens they match,
and high-confidence patterns label tokens that the rules missed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barograph.llm.corpus import ROW_KEY, doc_id, select_keyed_texts, join_skewed_lookup
from barograph.llm.identifiers import (
    CANDIDATE_RULE,
    RULES,
    FORMAT_PATTERNS,
    DetectionRule,
    is_secret,
)
from barograph.session import materialize

_CANDIDATE = "candidate"
_CONTEXT_CHARS = 60


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and limits for seed expansion.

    A pattern's confidence for a kind is the total confidence of its labelled tokens of that kind,
    divided by its total token count plus one. A pattern is trusted once it has ``min_support``
    labelled tokens and reaches ``min_confidence``. A token that matches the kind's regex in
    ``shapes`` then inherits the confidence of its best trusted pattern. Expansion stops after
    ``rounds`` iterations, or when no new tokens are found.
    """

    min_confidence: float = 0.6
    min_support: int = 3
    rounds: int = 4
    shapes: Mapping[str, str] = field(default_factory=FORMAT_PATTERNS.copy)


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and its detected ``spans``, sorted by start and then kind.

    A span has ``kind``, ``start`` and ``end`` (zero-based code points, end exclusive),
    ``confidence`` and ``by_rule``. All rule-based spans are kept, even where kinds overlap;
    inferred spans never overlap another span. ``seeds`` can supply additional known identifiers as
    ``value`` and ``kind``, for any kind with a format regex. A null or empty text has no spans.
    Duplicate rows each get their own spans but don't bias the patterns, because only distinct
    tokens are counted.
    """
    texts = select_keyed_texts(docs)
    return _with_spans(texts.drop("text"), texts, seeds, bootstrap).select(
        doc_id(), "spans"
    )


def redact(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id`` and ``text`` with each span replaced by its kind, e.g. ``[EMAIL]``."""

    def replace_span(acc: Column, span: Column) -> Column:
        gap_text = F.substr("text", acc["end"] + 1, span["start"] - acc["end"])
        text = F.concat(
            acc["text"], gap_text, F.lit("["), F.upper(span["kind"]), F.lit("]")
        )
        return F.struct(
            text.alias("text"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr("text", acc["end"] + 1))

    texts = select_keyed_texts(docs)
    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    redacted = F.aggregate("spans", initial, replace_span, append_remainder).alias(
        "text"
    )
    return _with_spans(texts, texts, seeds, bootstrap).select(doc_id(), redacted)


def _with_spans(
    df: DataFrame, texts: DataFrame, seeds: DataFrame | None, bootstrap: BootstrapConfig
) -> DataFrame:
    kinds = list(dict.fromkeys([*FORMAT_PATTERNS, *bootstrap.shapes]))
    mentions = materialize(_extract_mentions(texts, kinds, bootstrap.shapes))
    candidates = mentions.filter(F.col("kind").isNull()).drop("kind")

    seed_tokens = candidates.select("token", F.col("seed").alias("kind"))
    if seeds is not None:
        seed_tokens = seed_tokens.union(
            seeds.select(F.xxhash64("value"), _encode_kind(F.col("kind"), kinds))
        )
    labelled = _expand_seeds(
        candidates, seed_tokens.dropna().withColumn("confidence", F.lit(1.0)), bootstrap
    )

    def select_spans(
        matches: DataFrame, confidence: Column, by_rule: bool
    ) -> DataFrame:
        details = confidence.alias("confidence"), F.lit(by_rule).alias("by_rule")
        return matches.select(
            ROW_KEY, F.struct("start", "kind", "end", *details).alias("span")
        )

    def decode_kind(span: Column) -> Column:
        return span.withField("kind", F.element_at(F.lit(kinds), span["kind"]))

    rule_spans = select_spans(
        mentions.filter(F.col("kind").isNotNull()), F.lit(1.0), by_rule=True
    )
    inferred = join_skewed_lookup(
        candidates.filter(~F.col("overlaps")), labelled, "token", [ROW_KEY]
    )
    spans_by_row = (
        rule_spans.union(select_spans(inferred, F.col("confidence"), by_rule=False))
        .groupBy(ROW_KEY)
        .agg(
            F.transform(F.sort_array(F.collect_list("span")), decode_kind).alias(
                "spans"
            )
        )
    )
    return df.join(spans_by_row, ROW_KEY, "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _extract_mentions(
    texts: DataFrame, kinds: list[str], formats: Mapping[str, str]
) -> DataFrame:
    """Return rule-based spans with their ``kind``, and candidate spans with a null kind.

    Kinds are encoded as one-based indices. A candidate has a hashed ``token`` and ``patterns``.
    ``fits`` lists the kinds whose format it matches, and ``seed`` is its seed kind, set if it is a
    secret or ``overlaps`` a rule-based span.
    """
    rule = F.col("rule")
    value = F.col("value")
    kind = F.col("kind")
    is_valid = F.coalesce(
        *[
            F.when(rule == name, detector.check(value))
            for name, detector in RULES.items()
        ]
    )
    matches = _find_rule_matches(texts, {**RULES, _CANDIDATE: CANDIDATE_RULE}).filter(
        (rule == _CANDIDATE) | is_valid
    )

    row_window = Window.partitionBy(ROW_KEY)
    ends, starts = (
        F.when(kind.isNotNull(), F.struct(bound, "kind")) for bound in ("end", "start")
    )
    preceding = F.max(ends).over(row_window.orderBy("start"))
    following = F.min(starts).over(row_window.orderBy(F.desc("start")))
    overlap_kind = F.coalesce(
        F.when(preceding["end"] > F.col("start"), preceding["kind"]),
        F.when(following["start"] < F.col("end"), following["kind"]),
    )
    secret_kind = F.when(F.col("is_secret"), kinds.index("secret") + 1)
    matching_kinds = [
        F.when(value.rlike(regex), kinds.index(name) + 1)
        for name, regex in formats.items()
    ]
    return matches.withColumn("kind", _encode_kind(rule, kinds)).select(
        *(ROW_KEY, "start", "end", "kind", "patterns"),
        F.xxhash64(value).alias("token"),
        F.array_compact(F.array(*matching_kinds)).alias("fits"),
        F.coalesce(overlap_kind, secret_kind).alias("seed"),
        overlap_kind.isNotNull().alias("overlaps"),
    )


def _find_rule_matches(
    texts: DataFrame, rules: Mapping[str, DetectionRule]
) -> DataFrame:
    """Return each ``rule``'s matches with their ``value``, ``start``, ``end`` and ``patterns``.

    Spark's regex extraction doesn't return positions, so they are derived from the lengths of the
    matches and of the text between them, obtained by splitting on the same regex.
    """

    def apply_rule(name: str, rule: DetectionRule) -> Column:
        result = F.struct(
            F.lit(name).alias("rule"),
            F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("value"),
            F.split("text", rule.pattern).alias("before"),
        )
        return F.when(reduce(or_, map(F.col("text").contains, rule.marks)), result)

    rule_results = texts.select(
        ROW_KEY, F.inline(F.array(*map(apply_rule, rules, rules.values())))
    )
    after = F.slice("before", 2, F.array_size("value")).alias("after")
    indexed_match = F.posexplode(F.arrays_zip("value", "before", after)).alias(
        "number", "match"
    )
    value = F.col("match.value")
    before = F.col("match.before")
    exploded = rule_results.select(ROW_KEY, "rule", indexed_match).filter(
        value.isNotNull()
    )
    matches = exploded.select(
        *(ROW_KEY, "rule", "number", value),
        (F.length(before) + F.length(value)).alias("advance"),
        _hash_context_patterns(before, value, F.col("match.after")).alias("patterns"),
        is_secret(F.right(before, F.lit(_CONTEXT_CHARS)), value).alias("is_secret"),
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy(ROW_KEY, "rule").orderBy("number"))
        .cast("int")
    )
    with_end = matches.distinct().repartition(ROW_KEY).withColumn("end", end)
    return with_end.withColumn("start", F.col("end") - F.length("value"))


def _hash_context_patterns(before: Column, value: Column, after: Column) -> Column:
    """Hash a token's contexts: one to three words before it, two after, and one on each side.

    Each punctuation mark or symbol counts as a separate word. The last pattern is the token's
    word shape, with ``9`` for each digit and ``a`` for each run of letters.
    """

    def extract_leading_words(text: Column, n_words: int) -> Column:
        phrase = F.regexp_substr(
            F.lower(text), F.lit(rf"^(?:\s*+(?:[\p{{L}}\d]++|\S)){{{n_words}}}")
        )
        return F.trim(F.regexp_replace(phrase, r"\s++", " ")) if n_words else F.lit("")

    context_chars = F.lit(_CONTEXT_CHARS)
    left = F.reverse(F.right(before, context_chars))
    right = F.left(after, context_chars)
    contexts = [
        F.concat(
            extract_leading_words(left, n_left),
            F.lit("\n"),
            extract_leading_words(right, n_right),
        )
        for n_left, n_right in ((1, 0), (2, 0), (3, 0), (0, 2), (1, 1))
    ]
    word_shape = F.regexp_replace(
        F.regexp_replace(value, "[0-9]", "9"), "[A-Za-z]++", "a"
    )
    return F.transform(
        F.array_compact(F.array(*contexts, word_shape)), lambda x: F.xxhash64(x)
    )


def _expand_seeds(
    candidates: DataFrame, seed_tokens: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return every seed and inferred ``token`` with its ``kind`` and ``confidence``."""
    edges = materialize(
        candidates.select(
            "token", "fits", F.explode("patterns").alias("pattern")
        ).distinct()
    )
    degrees = edges.groupBy("pattern").agg(F.count("*").alias("degree"))
    # A pattern can only label new tokens if it matches more than the minimum support.
    eligible_patterns = degrees.filter(F.col("degree") > bootstrap.min_support)
    graph = materialize(
        join_skewed_lookup(edges, eligible_patterns, "pattern", ["token"])
    )

    labelled = materialize(_select_best_kinds(seed_tokens))
    count = labelled.count()
    for _ in range(bootstrap.rounds):
        confidence = F.round(F.sum("confidence") / (F.max("degree") + 1), 6).alias(
            "confidence"
        )
        trusted_patterns = (
            join_skewed_lookup(graph, labelled, "token", ["pattern"])
            .groupBy("pattern", "kind")
            .agg(confidence, F.count("*").alias("support"))
            .filter(F.col("support") >= bootstrap.min_support)
            .filter(F.col("confidence") >= bootstrap.min_confidence)
        )
        pattern_matches = join_skewed_lookup(
            graph, trusted_patterns, "pattern", ["token"]
        )
        inferred = pattern_matches.filter(F.array_contains("fits", F.col("kind")))
        labelled = materialize(
            _select_best_kinds(labelled.unionByName(inferred.select(labelled.columns)))
        )
        previous_count, count = count, labelled.count()
        if count == previous_count:
            break
    return labelled


def _select_best_kinds(token_labels: DataFrame) -> DataFrame:
    kind = F.min_by("kind", F.struct(-F.col("confidence"), "kind")).alias("kind")
    return token_labels.groupBy("token").agg(
        kind, F.max("confidence").alias("confidence")
    )


def _encode_kind(kind: Column, kinds: list[str]) -> Column:
    return F.nullifzero(F.array_position(F.lit(kinds), kind)).cast("int")
