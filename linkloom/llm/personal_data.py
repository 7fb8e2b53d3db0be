"""Detect personal data (PII) with regex rules, and other identifiers with patterns bootstrapped from rule matches.

Rule matches are *seeds*. Any other token that looks like an identifier is a *candidate*, unless it is a date,
an amount, a version or a match that failed validation, which makes it a *negative seed*. The words around each
such *instance* form context patterns like ``call me _``. Patterns and instances are scored iteratively against each
other over the whole corpus, and a candidate that occurs in a trusted pattern is classified as an identifier.
Only built-in Spark functions are used.
"""

import codecs
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    decode,
    desc,
    element_at,
    encode,
    explode,
    expm1,
    forall,
    format_string,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from linkloom.llm.columns import document_key, unused_column_name, sanitise_text
from linkloom.operators.placement import choose_join_strategy, shuffled
from linkloom.sources.scratch import IterationState, materialize, materialize_with_count


@dataclass(frozen=True)
class DetectionRule:
    """A rule that detects the leftmost, non-overlapping matches of ``pattern`` that pass ``is_valid``.

    Every match must contain the substring ``hint``, which is used as a prefilter. Patterns are possessive and
    anchored by lookbehinds, so they run in linear time and cannot overflow the stack on any input.
    """

    kind: str
    pattern: str
    hint: str = ""
    is_valid: Callable[[Column], Column] = isnotnull


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for scoring context patterns during bootstrapping.

    A pattern's confidence is ``positive / (positive + 2 * negative + unknown / 5 + 1)`` over its distinct instances.
    A seed counts as fully positive and a negative seed as fully negative. A candidate's positive weight is ``decay``
    times the probability that at least one of its trusted patterns is correct; the remainder counts as unknown.

    Attributes:
        iterations: maximum number of scoring iterations; each can propagate one step further from the seeds.
            The default runs to convergence, which is guaranteed because confidences only increase and stay below 1.
        min_confidence: minimum confidence for a pattern to be trusted.
    """

    iterations: int | None = None
    min_confidence: float = 0.7
    decay: float = 0.9


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    doubled = transform(digits, lambda digit, index: digit * (1 + index % 2))
    luhn_sum = aggregate(
        doubled,
        lit(0),
        lambda acc, term: acc + when(term > 9, term - 9).otherwise(term),
    )
    return when(
        length(_extract_digits(value)).between(12, 19), luhn_sum % 10 == 0
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


SEED_RULES = (
    DetectionRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    DetectionRule(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _is_ip_address
    ),
    DetectionRule("card", r"[0-9](?:[ -]?[0-9]){11,}+", "", _is_card_number),
    DetectionRule("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone_number),
)
# Three or more groups of digits, or a token of six or more characters containing a digit or an @.
CANDIDATE_RULE = DetectionRule(
    "identifier",
    r"(?<![\w@./+-])(?:\(?[0-9]{2,}+\)?+(?:[ .-][0-9]{2,}+\b){2,}+|(?=[A-Za-z_./+-]*+[0-9@])[\w@./+-]{5,}\w)",
)
RULES = (*SEED_RULES, CANDIDATE_RULE)

# Dates, year ranges, and amounts or version numbers.
_NON_PII_PATTERN = (
    r"^(\d{4}([-/.])\d\d?\2\d\d?(T\d+)?|\d\d?([-/.])\d\d?\4\d{2,4}"
    r"|(19|20)\d\d[-/](19|20)?\d\d"
    r"|[v+-]?\d+\.\d+(\.\d\d?)?)$"
)
_TOKEN_PATTERN = r"\p{L}+|\p{N}+|\S"
_CONTEXT_CHARACTERS = 48
_PATTERN_BYTES = 8 * _CONTEXT_CHARACTERS


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Add ``spans``: the ``(kind, start, end)`` of all personal data in ``text``, in code points, end exclusive.

    Spans are sorted by start, then by the order of ``RULES``. Seed rule spans may overlap; an ``identifier`` never
    overlaps another span. Null and empty texts have no spans. Texts are never truncated, and null or duplicate
    ids do not affect the result. Every row, including duplicates, gets its own result. An existing ``spans`` column
    is replaced, other columns pass through, and empty input produces empty output.
    """
    spans_col = unused_column_name(docs)
    labelled = transform(
        spans_col,
        lambda span: struct(_span_kind(span).alias("kind"), span["start"], span["end"]),
    )
    spans = coalesce(labelled, array()).cast(
        "array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return (
        _with_pii_spans(docs, spans_col, bootstrap)
        .withColumn("spans", spans)
        .drop(spans_col)
    )


def redact_personal_data(
    docs: DataFrame, bootstrap: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a placeholder such as ``<EMAIL>``, keeping all rows.

    Overlapping spans share the first span's placeholder. Texts that match no rule, including nulls, are left
    unchanged and bypass the shuffle.
    """
    spans_col = unused_column_name(docs)
    has_match = when(
        _has_digit_or_at(),
        sanitise_text().rlike("|".join(rule.pattern for rule in RULES)),
    )
    text = when(col(spans_col).isNull(), col("text")).otherwise(
        _redact_spans(sanitise_text(), col(spans_col))
    )
    redacted = (
        _with_pii_spans(docs.where(has_match), spans_col, bootstrap)
        .withColumn("text", text)
        .drop(spans_col)
    )
    return redacted.union(docs.where(~has_match.eqNullSafe(True)))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return a materialized DataFrame with one row per seed or candidate in each distinct document.

    The columns are the document ``key``, the ``rule`` index, ``is_seed``, ``start``, ``end``, ``covered`` (the
    maximum end offset of earlier seeds), the matched ``value`` and its context ``patterns``.
    """
    texts = docs.where(_has_digit_or_at()).select(
        document_key().alias("key"), sanitise_text().alias("text")
    )
    split_texts = texts.select(
        "key", posexplode(array(*map(_split_at_matches, RULES))).alias("rule", "cut")
    )
    gaps = col("cut.gaps")
    match_structs = transform(
        "cut.values",
        lambda value, index: struct(
            index.alias("number"),
            value.alias("value"),
            length(gaps[index]).alias("skipped"),
            _extract_context_patterns(gaps[index], gaps[index + 1]).alias("patterns"),
        ),
    )
    matches = (
        split_texts.select("key", "rule", inline(match_structs))
        .distinct()
        .repartition("key")
    )

    rule_index, value = col("rule"), col("value")
    end = F.sum(col("skipped") + length(value)).over(
        Window.partitionBy("key", "rule").orderBy("number")
    )
    is_valid = coalesce(
        *(when(rule_index == i, rule.is_valid(value)) for i, rule in enumerate(RULES))
    )
    spans = matches.withColumn("end", end).where(is_valid)
    spans = spans.withColumns(
        {"start": col("end") - length(value), "is_seed": rule_index < len(SEED_RULES)}
    )

    window = Window.partitionBy("key").rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max(when(col("is_seed"), col("end"))).over(
        window.orderBy("start", "rule")
    )
    next_start = F.min(when(col("is_seed"), col("start"))).over(
        window.orderBy(desc("start"), desc("rule"))
    )
    spans = spans.withColumns(
        {"covered": zeroifnull(prev_end), "free_until": coalesce(next_start, "end")}
    )
    no_seed_overlap = (col("covered") <= col("start")) & (
        col("end") <= col("free_until")
    )
    mentions = spans.where(col("is_seed") | no_seed_overlap)
    return materialize(
        mentions.select(
            "key", "rule", "is_seed", "start", "end", "covered", "value", "patterns"
        )
    )


def find_trusted_patterns(
    mentions: DataFrame, bootstrap: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return materialized ``(pattern, confidence)`` rows for the patterns that meet the confidence threshold.

    The graph has one edge per distinct pattern and instance, so duplicate documents count once. Seeds and
    negative seeds have fixed scores; only candidate edges take part in the iterations.
    """
    role = (
        when(col("is_seed"), "seed")
        .when(_is_negative_seed(), "counter")
        .otherwise("candidate")
    )
    instances = mentions.select(
        "patterns", xxhash64("value").alias("instance"), role.alias("role")
    )
    edges = materialize(
        instances.select(
            explode("patterns").alias("pattern"), "instance", "role"
        ).distinct()
    )
    role_counts = (
        count_if(col("role") == name).alias(name)
        for name in ("seed", "counter", "candidate")
    )
    patterns = materialize(edges.groupBy("pattern").agg(*role_counts))
    candidate_edges = edges.where(col("role") == "candidate")

    def select_trusted(pattern_stats: DataFrame, gain: Column) -> DataFrame:
        positive = col("seed") + gain
        confidence = F.round(
            positive
            / (positive + 2 * col("counter") + (col("candidate") - gain) / 5 + 1),
            9,
        )
        return pattern_stats.where(confidence >= bootstrap.min_confidence).select(
            "pattern", confidence.alias("confidence")
        )

    candidate_score = bootstrap.decay * -expm1(F.sum(log1p(-col("confidence"))))
    state = IterationState(
        select_trusted(patterns, lit(0.0)),
        total=zeroifnull(F.sum("confidence")),
        size=F.count("*"),
    )
    for _ in (
        count() if bootstrap.iterations is None else range(1, bootstrap.iterations)
    ):
        prev_total = state.measured["total"]
        trusted = choose_join_strategy(state.measured["size"], _PATTERN_BYTES)(
            state.rows
        )
        scores = (
            candidate_edges.join(trusted, "pattern")
            .groupBy("instance")
            .agg(candidate_score.alias("good"))
        )
        instances, num_instances = materialize_with_count(scores)
        gains = candidate_edges.join(
            choose_join_strategy(num_instances)(instances), "instance"
        ).groupBy("pattern")
        gains = gains.agg(F.sum("good").alias("gained"))
        state.advance(
            select_trusted(
                patterns.join(gains, "pattern", "left"), zeroifnull("gained")
            )
        )
        if state.measured["total"] - prev_total < 1e-6:
            break
    return state.rows


def _with_pii_spans(
    docs: DataFrame, output_col: str, bootstrap: BootstrapSettings
) -> DataFrame:
    """Add each text's sorted seed and trusted candidate spans as ``output_col``, or null if there are none."""
    mentions = find_mentions(docs)
    candidates = mentions.where(~col("is_seed") & ~_is_negative_seed()).withColumn(
        "pattern", explode("patterns")
    )
    trusted = candidates.join(
        find_trusted_patterns(mentions, bootstrap), "pattern", "left_semi"
    ).drop("pattern")
    spans = sort_array(collect_set(struct("start", "rule", "end", "covered")))
    doc_spans = materialize(
        mentions.where("is_seed")
        .unionByName(trusted)
        .groupBy("key")
        .agg(spans.alias("spans"))
    )
    key = f"{output_col}key"
    return (
        docs.withColumn(key, document_key())
        .join(shuffled(doc_spans.toDF(key, output_col)), key, "left")
        .drop(key)
    )


def _is_negative_seed() -> Column:
    """Check whether a non-seed ``value`` is known non-PII, or matches a seed pattern and so failed validation."""
    seed_regex = "|".join(rule.pattern for rule in SEED_RULES)
    return col("value").rlike(_NON_PII_PATTERN) | col("value").rlike(
        f"^(?:{seed_regex})$"
    )


def _has_digit_or_at() -> Column:
    """Return a cheap prefilter that is true for every text containing a rule match."""
    return col("text").rlike("[0-9@]")


def _split_at_matches(rule: DetectionRule) -> Column:
    """Split ``text`` into the rule's matches and the gaps around them, or return null if there is no match."""
    text = col("text")
    parts = struct(
        regexp_extract_all(text, lit(rule.pattern), 0).alias("values"),
        split(text, rule.pattern).alias("gaps"),
    )
    return when(text.contains(rule.hint) & text.rlike(rule.pattern), parts)


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Build an instance's context patterns, keeping those that contain a word.

    The four patterns cover one token before, two tokens before, one token on each side, and two tokens after.
    """

    def tokenize(context: Column) -> Column:
        return regexp_extract_all(
            regexp_replace(lower(context), r"\p{N}+", "0"), lit(_TOKEN_PATTERN), 0
        )

    left = F.slice(
        concat(lit(["^", "^"]), tokenize(F.right(before, lit(_CONTEXT_CHARACTERS)))),
        -2,
        2,
    )
    right = F.slice(
        concat(tokenize(F.left(after, lit(_CONTEXT_CHARACTERS))), lit(["$", "$"])), 1, 2
    )
    patterns = _evaluate_once(
        concat(left, lit(["_"]), right),
        lambda tokens: array(
            *(
                array_join(F.slice(tokens, *span), " ")
                for span in ((2, 2), (1, 3), (2, 3), (3, 3))
            )
        ),
    )
    return F.filter(patterns, lambda pattern: pattern.rlike(r"\p{L}"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without re-evaluating or copying ``value`` at each reference."""
    return transform(array(value), lambda x: func(x))[0]


def _span_kind(span: Column) -> Column:
    return lit([rule.kind for rule in RULES])[span["rule"]]


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace the spans in ``text`` with placeholders.

    Uses fixed-width UTF-32 so that byte offsets can be computed directly; UTF-8 would need a scan for every span.
    """

    def redacted_end(span: Column) -> Column:
        return zeroifnull(greatest(span["end"], span["covered"]))

    def redact_utf32(encoded: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
            with_bom = concat(
                lit(codecs.BOM_UTF32_BE),
                substr(encoded, 4 * start + 1, 4 * (end - start)),
            )
            return decode(with_bom, "UTF-32")

        def redact_span(span: Column, index: Column) -> Column:
            prev_end = redacted_end(get(spans, index - 1))
            placeholder = format_string("<%S>", _span_kind(span))
            return when(
                span["start"] >= prev_end,
                concat(decode_slice(prev_end, span["start"]), placeholder),
            )

        suffix = decode_slice(
            redacted_end(element_at(spans, -1)), shiftright(length(encoded), 2)
        )
        return concat(array_join(transform(spans, redact_span), ""), suffix)

    return _evaluate_once(encode(text, "UTF-32"), redact_utf32)
