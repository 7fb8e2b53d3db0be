"""DuckDB reference SQL for the standard PageRank queries."""

from linkloom.queries.inputs_sql import (
    DAMPING,
    DUMP_RECORDS,
    LIST_COUNT,
    LISTS,
    OLD_GRAPH,
    RANKED_GRAPH,
    RANKED_LISTS,
    RESET,
    STATE,
    uniform_edge_weights,
    graph_ctes,
    parsed_records_cte,
    ranking,
    report_of,
    uniform_seeds,
)


def _reports(node_count_sql: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {step} AS iteration, * FROM ({report_of(f'ranks{step}', node_count_sql)})"
        for step in (1, 8)
    )


ADJACENCY_SCAN = f"WITH {LISTS} FROM lists"

ADJACENCY_AUDIT = f"""WITH {LISTS} SELECT
    (SELECT count(*) FROM adjacency_lines) - {LIST_COUNT} AS rejected_lines,
    {LIST_COUNT} AS n,
    (SELECT count(*) FROM kept) AS titles,
    (SELECT count(*) FROM (SELECT 1 FROM lists GROUP BY title HAVING count(DISTINCT links) > 1)) AS conflicting_titles,
    (SELECT count(*) FROM kept WHERE len(links) = 0) AS sinks,
    count(*) AS entries,
    count(*) FILTER (src = dst) AS self_entries,
    count(*) FILTER (dst NOT IN (SELECT title FROM kept)) AS unknown_entries,
    count(*) - count(DISTINCT (src, dst)) AS repeated_entries
FROM entries"""

NODE_COUNT = f"WITH {LISTS} SELECT count(*) AS n FROM lists"

DEDUPE_ADJACENCY = f"WITH {LISTS} FROM kept"

OUT_DEGREE = f"WITH {LISTS} SELECT title, len(links) AS out_degree FROM kept"

RANK_INIT = f"WITH {LISTS} SELECT title, 1 / {LIST_COUNT} AS rank, links, {LIST_COUNT} AS n FROM kept"

RANK_STATE_IO = f"WITH {STATE} FROM state"

RANK_CONTRIBUTIONS = f"WITH {STATE} SELECT title AS src, unnest(links) AS dst, rank / len(links) AS vote FROM state"

VOTE_SUMS = (
    f"SELECT dst AS title, sum(vote) AS votes FROM ({RANK_CONTRIBUTIONS}) GROUP BY dst"
)

PAGE_CONTRIBUTIONS = f"SELECT title, coalesce(votes, 0) AS votes FROM saved_ranks LEFT JOIN ({VOTE_SUMS}) USING (title)"

_RESUMED_RANKING_CTES = ranking(
    "ranks",
    f"(SELECT title, rank AS start, {RESET} / count(*) OVER () AS reset, {DAMPING} AS damping FROM state)",
    "(SELECT title AS src, unnest(links) AS dst, 1 / len(links) AS share FROM state)",
    steps=5,
)

RANK_STEP = f"WITH {STATE}, {_RESUMED_RANKING_CTES} SELECT title, ranks1.rank, links FROM ranks1 JOIN state USING (title)"

RESUME_RANKING = f"WITH {STATE}, {_RESUMED_RANKING_CTES} SELECT *, rank > 5 / count(*) OVER () AS reported FROM ranks5"

RANK_THRESHOLD = (
    f"WITH {STATE} SELECT title, rank FROM state QUALIFY rank > 5 / count(*) OVER ()"
)

RANK_SORT = f"WITH {STATE} SELECT title, rank, row_number() OVER (ORDER BY rank DESC, title) AS position FROM state"

SAVED_RANK_REPORT = """SELECT row_number() OVER (ORDER BY scaled_rank DESC, title) AS position, title,
    scaled_rank / (SELECT count(*) FROM saved_ranks) AS rank
FROM saved_ranks WHERE scaled_rank > 5"""

PAGERANK = f"WITH {RANKED_GRAPH} FROM ranks8"

RANK_SNAPSHOTS = f"WITH {RANKED_LISTS} SELECT 1 AS iteration, * FROM ranks1 UNION ALL SELECT 8, * FROM ranks8"

RANK_REPORT = f"WITH {RANKED_LISTS} {_reports(LIST_COUNT)}"

RESULT_EXPORT = f"""WITH reports AS MATERIALIZED ({RANK_REPORT})
SELECT 'graph' AS result, count(*) AS lines FROM adjacency_lines
UNION ALL SELECT 'num_nodes', 1
UNION ALL SELECT 'iter1.out', count(*) FROM reports WHERE iteration = 1
UNION ALL SELECT 'iter8.out', count(*) FROM reports WHERE iteration = 8"""

DUMP_TO_RANK_REPORT = f"""WITH {OLD_GRAPH}, {ranking("ranks", uniform_seeds("old_pages"), uniform_edge_weights("old_edges"))}
{_reports("(SELECT count(*) FROM old_pages)")}"""

_RANK_ITERATIONS_UNION = " UNION ALL ".join(
    f"SELECT {step} AS iteration, * FROM ranks{step}" for step in range(9)
)

STAGED_DUMP_RANKING = rf"""WITH {DUMP_RECORDS}, {parsed_records_cte("titled", "dump_records")},
fit AS (FROM titled WHERE title NOT IN ('', '@@') AND NOT regexp_matches(title, '[\t\n\r]')),
{graph_ctes("fit", "fit")}, {ranking("ranks", uniform_seeds("fit_pages"), uniform_edge_weights("fit_edges"))}
SELECT iteration, title, saved.rank, (SELECT count(*) FROM fit_edges WHERE src = title) AS out_degree, position
FROM ({_RANK_ITERATIONS_UNION}) AS saved LEFT JOIN ({_reports("(SELECT count(*) FROM fit_pages)")}) USING (iteration, title)"""
