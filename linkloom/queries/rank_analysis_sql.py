"""DuckDB reference SQL for the rank analysis queries."""

from linkloom.queries.inputs_sql import (
    DEGREES,
    GRAPH,
    LIST_COUNT,
    NEW_GRAPH,
    OLD_GRAPH,
    RANKED_LISTS,
    adjacency_of,
    uniform_edge_weights,
    latest_review,
    ranking,
    uniform_seeds,
)

TOP_RANK_CONTRIBUTORS = """WITH votes AS (
    SELECT dst AS title, src, scaled_rank * (count(*) / length) AS vote
    FROM (SELECT title AS src, scaled_rank, len(links) AS length, unnest(links) AS dst FROM saved_ranks)
    WHERE dst IN (SELECT title FROM saved_ranks) GROUP BY dst, src, scaled_rank, length)
SELECT title, (row_number() OVER (PARTITION BY title ORDER BY vote DESC, src))::INTEGER AS position, src, vote,
    count(*) OVER (PARTITION BY title) AS voters, sum(vote) OVER (PARTITION BY title) AS total_votes
FROM votes QUALIFY position <= 3"""

RANK_PERCENTILES = """SELECT title, row_number() OVER downwards AS position,
    (rank() OVER (ORDER BY scaled_rank) - 1) / count(*) OVER () AS share_below,
    sum(scaled_rank) OVER downwards / sum(scaled_rank) OVER () AS running_share
FROM saved_ranks WINDOW downwards AS (ORDER BY scaled_rank DESC, title)"""

IMPORTANT_PAGE_SUBGRAPH = f"""WITH important AS (FROM saved_ranks WHERE scaled_rank > 5), edges AS (
    SELECT DISTINCT * FROM (SELECT title AS src, unnest(links) AS dst FROM important)
    WHERE src <> dst AND dst IN (SELECT title FROM important))
SELECT title, scaled_rank, lists.links, (SELECT count(*) FROM edges WHERE dst = title) AS in_degree
FROM ({adjacency_of("important", "edges")}) lists JOIN important USING (title)"""

_HISTORY = " UNION ALL ".join(
    f"SELECT {step} AS iteration, * FROM ranks{step}" for step in range(9)
)
RANK_MASS_AUDIT = f"""WITH {RANKED_LISTS}, history AS (
    SELECT *, abs(rank - lag(rank) OVER (PARTITION BY title ORDER BY iteration)) AS moved FROM ({_HISTORY})),
astray AS (SELECT src AS title, sum(share) AS share FROM entries WHERE dst NOT IN (SELECT title FROM kept) GROUP BY src)
SELECT iteration, sum(rank) AS total, sum(if(len(links) = 0, rank, 0)) AS on_sinks,
    sum(rank * coalesce(share, 0)) AS to_unknown, sum(moved) AS change,
    count(*) FILTER (rank > 5 / {LIST_COUNT}) AS reported
FROM history JOIN kept USING (title) LEFT JOIN astray USING (title) GROUP BY iteration"""

RANK_MOVERS = f"""WITH {OLD_GRAPH}, {NEW_GRAPH},
{ranking("was", uniform_seeds("old_pages"), uniform_edge_weights("old_edges"))},
{ranking("now", uniform_seeds("new_pages"), uniform_edge_weights("new_edges"))}
SELECT *, new_scaled / old_scaled AS ratio, CASE
    WHEN old_scaled > 5 AND new_scaled > 5 THEN 'stayed' WHEN new_scaled > 5 THEN 'entered' ELSE 'left' END AS status
FROM (SELECT title, rank * count(*) OVER () AS old_scaled FROM was8)
FULL JOIN (SELECT title, rank * count(*) OVER () AS new_scaled FROM now8) USING (title)
WHERE old_scaled > 5 OR new_scaled > 5"""


def _spearman_correlation(signal: str) -> str:
    rank_exprs = ", ".join(
        f"rank() OVER (ORDER BY {column}) + (count(*) OVER (PARTITION BY {column}) - 1) / 2 AS {alias}"
        for column, alias in ((signal, "x"), ("label", "y"))
    )
    return f"""SELECT '{signal}' AS signal, count(*) AS pages, if(isnan(corr(x, y)), NULL, corr(x, y)) AS spearman
FROM (SELECT {rank_exprs} FROM judged)"""


RANK_REVIEW_AGREEMENT = f"""WITH {DEGREES}, judged AS (
    SELECT label, scaled_rank AS saved_rank, in_degree, out_degree
    FROM degrees JOIN saved_ranks USING (title) JOIN {latest_review("importance")} USING (title))
{" UNION ALL ".join(map(_spearman_correlation, ("saved_rank", "in_degree", "out_degree")))}"""

CATEGORY_RANK_LEADERS = f"""WITH {GRAPH}
SELECT dst AS category, (row_number() OVER (PARTITION BY dst ORDER BY scaled_rank DESC, title))::INTEGER AS position,
    title, scaled_rank, count(*) OVER (PARTITION BY dst) AS members,
    sum(scaled_rank) OVER (PARTITION BY dst) AS total_rank
FROM edges JOIN saved_ranks ON src = title
WHERE dst LIKE 'Category:%' AND src NOT LIKE 'Category:%' QUALIFY position <= 5"""

CATEGORY_TREE_ROLLUP = f"""WITH RECURSIVE {GRAPH},
memberships AS (SELECT src, dst FROM edges WHERE dst LIKE 'Category:%'),
below AS (FROM memberships UNION SELECT below.src, up.dst FROM below JOIN memberships up ON below.dst = up.src)
SELECT vertices.title AS category, count(*) FILTER (src LIKE 'Category:%' AND src <> dst) AS subcategories,
    count(*) FILTER (src NOT LIKE 'Category:%') AS pages,
    coalesce(sum(scaled_rank) FILTER (src NOT LIKE 'Category:%'), 0) AS total_rank,
    count(*) FILTER (src = dst) > 0 AS in_cycle
FROM vertices LEFT JOIN below ON dst = vertices.title LEFT JOIN saved_ranks ON src = saved_ranks.title
WHERE vertices.title LIKE 'Category:%' GROUP BY ALL"""
