"""DuckDB reference SQL for the ranking variant queries."""

from linkloom.queries.inputs_sql import (
    DAMPING,
    GRAPH,
    RANKED_GRAPH,
    RESET,
    uniform_edge_weights,
    latest_review,
    namespace_of,
    ranking,
    targets_of,
    uniform_seeds,
)
from linkloom.queries.link_quality_sql import REDIRECTS

_WARM_START_SEEDS = f"""(SELECT title, start * coalesce(scaled_rank, 1) AS start, reset, damping,
        scaled_rank IS NULL AS is_new
    FROM {uniform_seeds("vertices")} LEFT JOIN saved_ranks USING (title))"""
WARM_START_PAGERANK = f"""WITH {GRAPH}, {ranking("ranks", _WARM_START_SEEDS, uniform_edge_weights("edges"), steps=4)}
SELECT title, start AS start_rank, rank, is_new FROM ranks4 JOIN ranks_seeds USING (title)"""

_MENTION_EDGE_WEIGHTS = "(SELECT src, dst, mentions / sum(mentions) OVER (PARTITION BY src) AS share FROM edges)"
WEIGHTED_PAGERANK = f"WITH {GRAPH}, {ranking('ranks', uniform_seeds('vertices'), _MENTION_EDGE_WEIGHTS)} FROM ranks8"

ARTICLE_PAGERANK = f"""WITH {GRAPH}, articles AS (FROM vertices WHERE {namespace_of("title")} = ''),
article_edges AS (FROM edges WHERE src IN (FROM articles) AND dst IN (FROM articles)),
{ranking("ranks", uniform_seeds("articles"), uniform_edge_weights("article_edges"))}
SELECT *, rank > 5 / count(*) OVER () AS reported FROM ranks8"""

REDIRECT_RESOLVED_PAGERANK = f"""WITH RECURSIVE {REDIRECTS},
real_pages AS (SELECT title FROM directory WHERE next_title IS NULL),
followed AS (
    SELECT DISTINCT src, coalesce(final_title, split_part(target, '#', 1)) AS dst
    FROM (SELECT title AS src, unnest({targets_of("markup")}) AS target FROM records)
    LEFT JOIN redirects ON title = split_part(target, '#', 1)),
edges AS (FROM followed WHERE src <> dst AND src IN (FROM real_pages) AND dst IN (FROM real_pages)),
{ranking("ranks", uniform_seeds("real_pages"), uniform_edge_weights("edges"))}
SELECT *, (SELECT count(*) FROM edges WHERE dst = title) AS in_degree FROM ranks8"""

REVERSE_PAGERANK = f"""WITH {RANKED_GRAPH}, turned AS (SELECT dst AS src, src AS dst FROM edges),
{ranking("reversed", uniform_seeds("vertices"), uniform_edge_weights("turned"))}
SELECT title, ranks8.rank, reversed8.rank AS reverse_rank FROM ranks8 JOIN reversed8 USING (title)"""

_DAMPED_SEEDS = f"""(SELECT damping_pct, title, start, start * (1 - damping_pct / 100) AS reset,
        damping_pct / 100 AS damping
    FROM (SELECT title, start, unnest([50, 70, 85, 95]) AS damping_pct FROM {uniform_seeds("vertices")}))"""
DAMPING_SENSITIVITY = f"""WITH {GRAPH}, {ranking("ranks", _DAMPED_SEEDS, uniform_edge_weights("edges"), by="damping_pct")}
FROM (SELECT title, damping_pct, rank, rank > 5 / (SELECT count(*) FROM vertices) AS reported FROM ranks8)
QUALIFY bool_or(reported) OVER (PARTITION BY title)"""

_TOPIC_SEEDS = f"""(SELECT topic, title, coalesce(base, 0) AS start, {RESET} * start AS reset, {DAMPING} AS damping
    FROM (SELECT unnest((SELECT list(DISTINCT topic) FROM portals)) AS topic, title FROM vertices)
    LEFT JOIN portals USING (topic, title))"""
TOPIC_PAGERANK = f"""WITH {GRAPH}, portals AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY topic) AS base
    FROM (SELECT DISTINCT * FROM topic_portals WHERE title IN (FROM vertices))),
{ranking("ranks", _TOPIC_SEEDS, uniform_edge_weights("edges"), by="topic")}
FROM ranks8 WHERE rank > 0"""

_TRUSTED_SEEDS = f"""(SELECT title, label IS FALSE AS trusted, start * trusted::INTEGER AS start,
        reset * trusted::INTEGER AS reset, damping
    FROM {uniform_seeds("vertices")} LEFT JOIN {latest_review("is_spam")} USING (title))"""
TRUST_RANK = f"""WITH {RANKED_GRAPH}, {ranking("trust", _TRUSTED_SEEDS, uniform_edge_weights("edges"))}
SELECT title, trusted, ranks8.rank, trust8.rank AS trust, trust8.rank / ranks8.rank AS trusted_share
FROM ranks8 JOIN trust8 USING (title) JOIN trust_seeds USING (title)"""

_HITS_ITERATIONS = ",\n".join(
    f"""authorities{step} AS MATERIALIZED (
    SELECT dst AS title, sum(hub) / sum(sum(hub)) OVER () AS authority
    FROM edges JOIN hubs{step - 1} ON src = title GROUP BY dst),
hubs{step} AS MATERIALIZED (
    SELECT src AS title, sum(authority) / sum(sum(authority)) OVER () AS hub
    FROM edges JOIN authorities{step} ON dst = title GROUP BY src)"""
    for step in range(1, 9)
)
HUBS_AND_AUTHORITIES = f"""WITH {GRAPH}, hubs0 AS (SELECT title, 1::DOUBLE AS hub FROM vertices), {_HITS_ITERATIONS}
SELECT title, coalesce(hub, 0) AS hub, coalesce(authority, 0) AS authority
FROM vertices LEFT JOIN hubs8 USING (title) LEFT JOIN authorities8 USING (title)"""
