"""Allow or block URLs by rule, falling back to two character-level language models when no rule matches.

One model is trained on URLs the rules allow and the other on URLs they block. Each is a variable-order Markov model
with Witten-Bell smoothing. A URL's ``ratio`` is its per-character log-likelihood ratio, which is calibrated into a
probability using held-out, rule-labelled URLs. Only built-in Spark functions are used.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    crc32,
    explode,
    lit,
    log,
    md5,
    regexp_extract,
    regexp_extract_all,
    right,
    struct,
    substring,
    tanh,
    translate,
    unhex,
    var_pop,
    when,
)

from linkloom.llm.columns import unused_column_name, sanitise_text, with_struct_fields
from linkloom.operators.placement import choose_join_strategy
from linkloom.sources.scratch import materialize, materialize_with_count

ALLOW, BLOCK = "allow", "block"

# Start and end markers used to pad each URL for the language models.
_OPENING, _CLOSING = "\x02", "\x03"
_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModelSettings:
    """Training settings for the allow and block language models.

    Attributes:
        context: maximum number of preceding characters used for a prediction.
        min_context_count: contexts with fewer occurrences back off to a shorter context.
        calibration_one_in: one in this many rule-labelled URLs is held out of training for calibration.
    """

    context: int = 4
    min_context_count: int = 3
    calibration_one_in: int = 5


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add each URL's ``host`` and ``path``, plus the longest matching ``rule`` and its ``verdict`` (null if none).

    Host and path are empty for a null URL or one without ``://``. Block rules take precedence on length ties.
    """
    host, path = (
        regexp_extract(sanitise_text("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = with_struct_fields(pages, struct(host.alias("host"), path.alias("path")))
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return with_struct_fields(
        parsed,
        coalesce(
            *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
        ),
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    settings: UrlModelSettings = UrlModelSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``ratio`` and ``allow_probability`` for each ``url``.

    A matching rule takes precedence. Any other URL is allowed if its probability is at least 0.5. Unless the rules
    allow at least one URL and block at least one, the models cannot be compared, so the probability is 0.5 and
    unmatched URLs are allowed. Null URLs are treated as empty, long URLs are not truncated, and URLs are deduplicated
    for training. Every row is classified, including duplicates. Existing columns with an output name are overwritten,
    other columns pass through, and empty input produces empty output.
    """
    labelled_pages = apply_rules(pages, rules)
    url_key = unhex(md5(sanitise_text("url")))
    urls = materialize(
        labelled_pages.select(
            url_key.alias("key"), sanitise_text("url").alias("url"), "verdict"
        ).distinct()
    )
    urls = urls.withColumn(
        "calibrates", crc32("key") % settings.calibration_one_in == 0
    )
    ngrams = urls.select(
        "key",
        "verdict",
        "calibrates",
        explode(_extract_ngrams(settings.context)).alias("gram"),
    )
    count_exprs = (
        count_if((col("verdict") == name) & ~col("calibrates")).alias(name)
        for name in (ALLOW, BLOCK)
    )
    weights, num_ngrams = materialize_with_count(
        compute_ngram_log_ratios(
            materialize(ngrams.groupBy("gram").agg(*count_exprs)), settings
        )
    )
    ratios = ngrams.join(choose_join_strategy(num_ngrams)(weights), "gram").groupBy(
        "key", "verdict", "calibrates"
    )
    ratios = materialize(ratios.agg(F.round(avg("log_ratio"), 9).alias("ratio")))

    slope, intercept = _calibrate(ratios)
    probability = 0.5 + 0.5 * tanh((slope * col("ratio") + intercept) / 2)
    key_col = unused_column_name(labelled_pages)
    scored = labelled_pages.withColumn(key_col, url_key).join(
        ratios.select("key", "ratio").toDF(key_col, f"{key_col}ratio"), key_col
    )
    scored = scored.withColumn("ratio", col(f"{key_col}ratio")).drop(
        key_col, f"{key_col}ratio"
    )
    verdict = coalesce("verdict", when(probability >= 0.5, ALLOW).otherwise(BLOCK))
    return scored.withColumns({"verdict": verdict, "allow_probability": probability})


def compute_ngram_log_ratios(
    counts: DataFrame, settings: UrlModelSettings
) -> DataFrame:
    """Return ``(gram, log_ratio)``: the allow/block log-likelihood ratio of the last character given its context.

    ``counts`` holds ``(gram, allow, block)`` for full-length n-grams. Probabilities are interpolated from the shortest
    context up. Each window partition and join key then has at most one row per character, which avoids skew.
    """
    verdicts, lower_order_df = (ALLOW, BLOCK), None
    for length in range(1, settings.context + 2):
        ngrams = counts.groupBy(right("gram", lit(length)).alias("gram")).agg(
            *(F.sum(v).alias(v) for v in verdicts)
        )
        if lower_order_df is None:
            ngrams, alphabet_size = materialize_with_count(ngrams)
            ngrams = ngrams.withColumns(
                {
                    f"{verdict}_chance": lit(1 / max(alphabet_size, 1))
                    for verdict in verdicts
                }
            )
        else:
            ngrams = ngrams.withColumn("tail", substring("gram", 2, length))
            ngrams = ngrams.join(
                lower_order_df.withColumnRenamed("gram", "tail"), "tail"
            )
        context_window = Window.partitionBy("context")
        probability_cols = []
        for verdict in verdicts:
            total = F.sum(verdict).over(context_window)
            distinct_chars = count_if(col(verdict) > 0).over(context_window)
            backoff = col(f"{verdict}_chance")
            interpolated = (col(verdict) + distinct_chars * backoff) / (
                total + distinct_chars
            )
            probability = when(
                total >= max(settings.min_context_count, 1), interpolated
            ).otherwise(backoff)
            probability_cols.append(probability.alias(f"{verdict}_chance"))
        lower_order_df = ngrams.withColumn(
            "context", substring("gram", 1, length - 1)
        ).select("gram", *probability_cols)
    return lower_order_df.select(
        "gram", log(col(f"{ALLOW}_chance") / col(f"{BLOCK}_chance")).alias("log_ratio")
    )


def _extract_ngrams(context_length: int) -> Column:
    """Extract an n-gram for each character of ``url`` and its end marker, with ``context_length`` preceding characters."""
    padded = concat(lit(_OPENING * context_length), "url", lit(_CLOSING))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{context_length + 1}}}))."), 1)


def _calibrate(ratios: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept mapping ratio to log-odds, assuming Gaussian classes with a shared variance.

    Uses the calibration holdout if it contains both verdicts, and otherwise all rule-labelled URLs.
    """
    labelled = ratios.where(col("verdict").isNotNull())
    for sample in (labelled.where("calibrates"), labelled):
        moments = sample.groupBy("verdict").agg(
            count("*"), avg("ratio"), var_pop("ratio")
        )
        stats_by_verdict = {verdict: stats for verdict, *stats in moments.collect()}
        if len(stats_by_verdict) == 2:
            (allow_count, allow_mean, allow_var), (
                block_count,
                block_mean,
                block_var,
            ) = (stats_by_verdict[ALLOW], stats_by_verdict[BLOCK])
            pooled_variance = max(
                (allow_count * allow_var + block_count * block_var)
                / (allow_count + block_count),
                _MIN_VARIANCE,
            )
            slope = max(allow_mean - block_mean, 0) / pooled_variance
            return (
                slope,
                math.log(allow_count / block_count)
                - slope * (allow_mean + block_mean) / 2,
            )
    return 0.0, 0.0
