"""Extract the main text of web pages using a minimum cut between content and boilerplate.

Each block of a page is a graph node. The classifier's log-odds that the block is content set its capacity from the
source, or to the sink if negative. Smoothness edges penalise giving neighbouring blocks different labels, more
heavily the closer they are in the DOM tree. The blocks in the source partition of the minimum cut are the main text.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from linkloom.llm.columns import map_chunks, sanitise_text, with_struct_fields
from linkloom.llm.html_blocks import (
    ARTICLE,
    BOILERPLATE,
    CLEAR,
    CONTENT,
    DISPUTED,
    DOUBTFUL,
    UNMARKED,
    Block,
    page_blocks,
)
from linkloom.llm.min_cut import find_source_partition
from linkloom.llm.training import bounded_sample, logistic_loss, minimise

# All values are in nats. Tags outweigh a block's text score, which in turn outweighs its neighbours.
_REGION_LOG_ODDS = {
    BOILERPLATE: -9.0,
    DOUBTFUL: -7.0,
    UNMARKED: 0.0,
    CONTENT: 4.0,
    ARTICLE: 4.0,
}
_OUTSIDE_CONTENT_LOG_ODDS = -5.0
_MAX_TEXT_LOG_ODDS = 3.0
_LINK_DENSITY_WEIGHT = -4.0
_NEIGHBOUR_EDGE_WEIGHT = 1.6
_SIBLING_EDGE_WEIGHT = 0.8
# Class penalties skip wrappers of the main text. The text score can override an ambiguous class; others also need neighbour support.
_AMBIGUOUS_CLASS_LOG_ODDS = -1.0
_BOILERPLATE_CLASS_LOG_ODDS = -4.0
_CLASS_BOUNDARY_EDGE_WEIGHT = 0.8
_CAPACITY_PER_NAT = 1000

_SENTENCE_TERMINATORS = tuple('.!?…。！？"”»')
_TITLE_TAGS = ("h1", "h2", "h3")
_EXAMPLES_TYPE = "array<struct<features: array<double>, label: int>>"


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression weights: intercept, log text length, and sentence-end, paragraph and heading indicators."""

    weights: tuple[float, ...] = (-5.0, 1.0, 0.7, 1.0, 2.5)


def fit_block_classifier(
    pages: DataFrame, max_pages: int = 2000, prior_weight: float = 0.02
) -> BlockClassifier:
    """Fit a block classifier on a sample of ``max_pages`` distinct pages, using their markup as weak labels.

    Blocks inside an article are labelled as content, and blocks inside a menu, footer or similar as boilerplate.
    Spark aggregates the examples by their discretised features, so only a small table is collected. Weights are
    regularised towards the defaults with strength ``prior_weight`` per example. With no examples, returns the defaults.
    """
    sample_df = bounded_sample(pages.select("html"), "html", max_pages).distinct()
    examples_df = sample_df.select(
        inline(
            map_chunks(
                _extract_training_examples, sanitise_text("html"), _EXAMPLES_TYPE
            )
        )
    )
    count_rows = sorted(examples_df.groupBy("features", "label").count().collect())
    if not count_rows:
        return BlockClassifier()
    features, labels, counts = map(np.array, zip(*count_rows, strict=True))
    prior = np.array(BlockClassifier().weights)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_gradients = logistic_loss(
            features @ weights, labels, counts / counts.sum()
        )
        delta = weights - prior
        return (
            loss + prior_weight / 2 * delta @ delta,
            logit_gradients @ features + prior_weight * delta,
        )

    return BlockClassifier(tuple(minimise(objective, prior).tolist()))


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Add a ``text`` column with the content blocks of ``html`` in document order, separated by blank lines.

    Also adds ``n_blocks`` and ``n_kept``. The text is empty if the page is null, empty or has no content.
    Malformed HTML is parsed leniently, there is no length or depth limit, and ties are classified as content.
    Rows are processed independently, including duplicates. Existing columns with an output name are overwritten,
    other columns pass through, and an empty input produces an empty DataFrame.
    """
    extract = partial(_extract_chunk_text, classifier=classifier)
    return with_struct_fields(
        pages,
        map_chunks(
            extract, sanitise_text("html"), "text string, n_blocks long, n_kept long"
        ),
    )


def _extract_chunk_text(pages: pa.Array, classifier: BlockClassifier) -> pa.Array:
    results = []
    for blocks in map(page_blocks, pages.to_pylist()):
        is_content = find_source_partition(
            _compute_terminal_capacities(blocks, classifier),
            _iter_smoothness_edges(blocks),
        )
        content_texts = [
            block.text for block, keep in zip(blocks, is_content, strict=True) if keep
        ]
        results.append(
            {
                "text": "\n\n".join(content_texts),
                "n_blocks": len(blocks),
                "n_kept": len(content_texts),
            }
        )
    return pa.array(
        results,
        pa.struct({"text": pa.string(), "n_blocks": pa.int64(), "n_kept": pa.int64()}),
    )


def _extract_training_examples(pages: pa.Array) -> pa.Array:
    examples = [
        list(_iter_block_examples(page_blocks(page))) for page in pages.to_pylist()
    ]
    return pa.array(
        examples,
        pa.list_(pa.struct({"features": pa.list_(pa.float64()), "label": pa.int32()})),
    )


def _iter_block_examples(blocks: list[Block]) -> Iterator[dict]:
    threshold = _find_boilerplate_threshold(
        blocks, [_score_block_text(block, BlockClassifier()) for block in blocks]
    )
    for block in blocks:
        region = (
            BOILERPLATE if block.element.suspicion > threshold else block.element.region
        )
        if region in (BOILERPLATE, CONTENT, ARTICLE):
            yield {
                "features": _extract_block_features(block),
                "label": int(region >= CONTENT),
            }


def _extract_block_features(block: Block) -> tuple[float, ...]:
    log_length = round(4 * math.log(len(block.text))) / 4
    tag = block.element.name
    indicators = (
        block.text.endswith(_SENTENCE_TERMINATORS),
        tag in ("p", "blockquote", "pre"),
        tag in _TITLE_TAGS,
    )
    return 1.0, log_length, *map(float, indicators)


def _score_block_text(block: Block, classifier: BlockClassifier) -> float:
    return max(
        -_MAX_TEXT_LOG_ODDS,
        min(
            math.sumprod(classifier.weights, _extract_block_features(block)),
            _MAX_TEXT_LOG_ODDS,
        ),
    )


def _find_boilerplate_threshold(blocks: list[Block], text_scores: list[float]) -> int:
    """Return the lowest boilerplate score whose blocks include prose marked as content, or over 10% of all prose.

    Class keywords up to this score are taken to describe wrappers of the main text rather than adjacent boilerplate.
    """
    prose_lengths = Counter()
    scores_with_content = set()
    for block, text_score in zip(blocks, text_scores, strict=True):
        element = block.element
        if (
            element.region == BOILERPLATE
            or element.name in _TITLE_TAGS
            or block.link_share > 0.5
        ):
            continue
        if text_score > 0 or element.region == ARTICLE:
            prose_lengths[element.suspicion] += len(block.text)
            if element.region >= CONTENT:
                scores_with_content.add(element.suspicion)
    min_length = prose_lengths.total() / 10
    return min(
        (
            score
            for score, length in prose_lengths.items()
            if score in scores_with_content or length > min_length
        ),
        default=CLEAR,
    )


def _compute_region_log_odds(blocks: list[Block]) -> dict[int, float]:
    """Return the log-odds of each region, adjusted for how the page's non-link text is distributed across regions."""
    text_lengths = dict.fromkeys(_REGION_LOG_ODDS, 0.0)
    region_log_odds = dict(_REGION_LOG_ODDS)
    for block in blocks:
        text_lengths[block.element.region] += len(block.text) * (1 - block.link_share)
    if text_lengths[ARTICLE] > 3 * text_lengths[CONTENT]:
        region_log_odds[CONTENT] = region_log_odds[UNMARKED]
    if text_lengths[ARTICLE] + text_lengths[CONTENT] > text_lengths[UNMARKED] / 10:
        region_log_odds[UNMARKED] = _OUTSIDE_CONTENT_LOG_ODDS
    elif text_lengths[DOUBTFUL] > 10 * text_lengths[UNMARKED]:
        region_log_odds[DOUBTFUL] = region_log_odds[UNMARKED]
    return region_log_odds


def _compute_terminal_capacities(
    blocks: list[Block], classifier: BlockClassifier
) -> list[int]:
    text_scores = [_score_block_text(block, classifier) for block in blocks]
    threshold = _find_boilerplate_threshold(blocks, text_scores)
    capacities = []
    region_log_odds = _compute_region_log_odds(
        [block for block in blocks if block.element.suspicion <= threshold]
    )
    for block, text_score in zip(blocks, text_scores, strict=True):
        region = block.element.region
        boilerplate_score = block.element.suspicion
        if boilerplate_score <= threshold:
            markup_log_odds = region_log_odds[region]
        elif boilerplate_score == DISPUTED and region >= CONTENT:
            markup_log_odds = _AMBIGUOUS_CLASS_LOG_ODDS
        else:
            markup_log_odds = min(region_log_odds[region], _BOILERPLATE_CLASS_LOG_ODDS)
        log_odds = (
            text_score + markup_log_odds + _LINK_DENSITY_WEIGHT * block.link_share**2
        )
        capacities.append(round(log_odds * _CAPACITY_PER_NAT))
    return capacities


def _iter_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block to the previous block, and to its previous sibling across inserts such as adverts.

    Blocks in different regions get no edge, as the markup already separates them. A class keyword only lowers the weight.
    """
    last_sibling_indices = {}
    for index, block in enumerate(blocks):
        element = block.element
        prev_element = blocks[index - 1].element
        if index and prev_element.region == element.region:
            weight = (
                _NEIGHBOUR_EDGE_WEIGHT
                if prev_element.suspicion == element.suspicion
                else _CLASS_BOUNDARY_EDGE_WEIGHT
            )
            yield index - 1, index, round(
                _CAPACITY_PER_NAT * weight / max(block.distance - 1, 1)
            )
        sibling_key = element.parent, element.region, element.suspicion
        sibling_index = last_sibling_indices.get(sibling_key, index)
        if sibling_index < index - 1:
            yield sibling_index, index, round(_CAPACITY_PER_NAT * _SIBLING_EDGE_WEIGHT)
        last_sibling_indices[sibling_key] = index
