"""Sketches for large link tables: distinct counts, heavy hitters, quantiles and a Bloom filter of titles."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from linkloom.operators.graph import drop_self_links
from linkloom.operators.namespaces import with_namespace
from linkloom.operators.placement import choose_join_strategy
from linkloom.sources.scratch import materialize_with_metrics

IN_LINK_SKETCH_BITS = 13
PER_MILLE = (250, 500, 750, 900, 990, 999)
QUANTILE_ACCURACY = 10_000

FILTER_BITS_PER_PAGE = 26
FILTER_PROBES = 8
FILTER_MIN_WORDS = 1024
FILTER_WORDS_PER_SHARD = 4096


def in_link_sketches(links: DataFrame) -> DataFrame:
    """Return the exact ``mentions`` of each ``target`` and a HyperLogLog ``sketch`` of its sources (at most 8 KB)."""
    return (
        drop_self_links(links)
        .groupBy(col("dst").alias("target"))
        .agg(
            count("*").alias("mentions"),
            hll_sketch_agg(xxhash64("src"), IN_LINK_SKETCH_BITS).alias("sketch"),
        )
    )


def merge_in_link_sketches(*batches: DataFrame) -> DataFrame:
    """Merge the sketches of several link batches. A source that appears in multiple batches is counted once."""
    merged = reduce(DataFrame.unionByName, batches).groupBy("target")
    return merged.agg(
        F.sum("mentions").alias("mentions"), hll_union_agg("sketch").alias("sketch")
    )


def estimate_in_degrees(sketches: DataFrame) -> DataFrame:
    """Estimate in-degrees as ``(target, mentions, linking_pages)``, with a standard error of about 1%."""
    estimate = least(hll_sketch_estimate("sketch"), "mentions")
    return sketches.select("target", "mentions", estimate.alias("linking_pages"))


def top_targets(links: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find targets with at least a ``min_support`` fraction of all mentions, without a counter per target.

    The first pass keeps 2 / ``min_support`` Misra-Gries counters per task, which guarantees no false negatives.
    The second pass counts these candidates exactly, and all other rows as one group.
    """
    targets = links.select(col("dst").alias("target")).dropna()
    candidates = targets.freqItems(["target"], min_support / 2).select(
        explode("target_freqItems").alias("candidate")
    )
    join_strategy = choose_join_strategy(math.ceil(2 / min_support))
    matched = targets.join(
        join_strategy(candidates), col("target") == col("candidate"), "left"
    )
    counts, metrics = materialize_with_metrics(
        matched.groupBy(col("candidate").alias("target")).agg(
            count("*").alias("mentions")
        ),
        total=F.sum("mentions"),
    )
    return counts.dropna().where(
        col("mentions") >= min_support * (metrics["total"] or 0) * (1 - 1e-12)
    )


def rank_quantiles(
    saved_ranks: DataFrame, namespaces: DataFrame, per_mille: Sequence[int] = PER_MILLE
) -> DataFrame:
    """Compute approximate ``scaled_rank`` quantiles per namespace, accurate to within one page in 10,000."""
    quantiles = percentile_approx(
        "scaled_rank", [level / 1000 for level in per_mille], QUANTILE_ACCURACY
    )
    return (
        with_namespace(saved_ranks, "title", namespaces)
        .groupBy("namespace")
        .agg(count("*").alias("pages"), quantiles.alias("scaled_rank"))
        .withColumn("per_mille", lit(list(per_mille)))
        .select("namespace", "pages", inline(arrays_zip("per_mille", "scaled_rank")))
        .select("namespace", "per_mille", "pages", "scaled_rank")
    )


def build_title_bloom_filter(titles: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the titles, as rows of ``(word_count, shard, words)``.

    All bits for a title fall in one 64-bit word, so the filter is built by an aggregation and probed by a join,
    and never has to fit on one machine. It uses 3.25 bytes per page and has a false positive rate of about 0.1%.
    """
    pages = titles.select("title").dropna()
    word_count = max(
        FILTER_MIN_WORDS,
        math.ceil(pages.distinct().count() * FILTER_BITS_PER_PAGE / 64),
    )
    zero_words = titles.sparkSession.range(word_count).select(
        col("id").alias("word"), lit(0).alias("bits")
    )
    title = col("title")
    return (
        pages.select(
            _bloom_word_index(title, word_count).alias("word"),
            _bloom_bit_mask(title).alias("bits"),
        )
        .unionByName(zero_words)
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(expr(f"word div {FILTER_WORDS_PER_SHARD}").alias("shard"))
        .agg(sort_array(collect_list(struct("word", "bits")))["bits"].alias("words"))
        .select(lit(word_count).cast("long").alias("word_count"), "shard", "words")
    )


def prefilter_targets(links: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return ``(target, mentions)`` for targets that pass a stored filter from ``build_title_bloom_filter``.

    A small filter is broadcast in packed form, so red links are dropped before any shuffle. A larger filter is
    shuffle-joined to the links by shard. In both cases, only targets that pass the filter are counted.
    """
    word_count = bloom_filter.select("word_count").first()[0]
    join_strategy = choose_join_strategy(
        math.ceil(word_count / FILTER_WORDS_PER_SHARD),
        row_bytes=8 * FILTER_WORDS_PER_SHARD,
    )
    target = col("target")
    bits = col("words")[col("word") % FILTER_WORDS_PER_SHARD]
    return (
        links.select(col("dst").alias("target"))
        .dropna()
        .withColumns(
            {
                "word": _bloom_word_index(target, word_count),
                "wanted": _bloom_bit_mask(target),
            }
        )
        .withColumn("shard", expr(f"word div {FILTER_WORDS_PER_SHARD}"))
        .join(join_strategy(bloom_filter.select("shard", "words")), "shard")
        .where(bits.bitwiseAND(col("wanted")) == col("wanted"))
        .groupBy("target")
        .agg(count("*").alias("mentions"))
    )


def _bloom_word_index(text: Column, word_count: int) -> Column:
    return pmod(xxhash64(text), lit(word_count))


def _bloom_bit_mask(text: Column) -> Column:
    """Build a 64-bit mask, using 6-bit chunks of a second hash as the bit positions to set."""
    digest = xxhash64(lit(1), text)
    positions = (
        shiftrightunsigned(digest, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(FILTER_PROBES)
    )
    one = lit(1).cast("long")
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in positions),
    )
