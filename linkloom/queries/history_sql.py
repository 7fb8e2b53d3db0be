"""DuckDB reference SQL for the history queries."""

from linkloom.queries.inputs_sql import (
    DAMPING,
    EDITED_GRAPH,
    EDITS,
    RECORDS,
    RESET,
    adjacency_of,
    ranking,
    targets_of,
)

MERGE_EDITS_INTO_GRAPH = f"""WITH {EDITED_GRAPH}
SELECT title, links, edit_id AS last_edit_id
FROM ({adjacency_of("edited_pages", "edited_edges")}) LEFT JOIN last_edits USING (title)"""

LINK_HISTORY = f"""WITH {EDITS}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY edited_at, edit_id) AS number FROM edits),
held AS (
    SELECT *, number - row_number() OVER (PARTITION BY src, dst ORDER BY number) AS stay
    FROM (SELECT title AS src, unnest(targets) AS dst, number FROM numbered)),
stays AS (SELECT src, dst, min(number) AS first_number, max(number) AS last_number FROM held GROUP BY src, dst, stay)
SELECT src, dst, added.edit_id AS added_edit_id, added.edited_at AS valid_from,
    removed.edit_id AS removed_edit_id, removed.edited_at AS valid_to
FROM stays JOIN numbered added ON added.title = src AND added.number = first_number
LEFT JOIN numbered removed ON removed.title = src AND removed.number = last_number + 1"""

CONTESTED_LINKS = f"""SELECT src, dst, count(*) - 1 AS restorations,
    max(coalesce(valid_to, valid_from)) AS last_changed_at, count(valid_to) < count(*) AS stands
FROM ({LINK_HISTORY}) GROUP BY src, dst HAVING count(*) > 1"""

_MONTHLY_SEEDS = f"""(SELECT month_start, title, count(*) OVER (PARTITION BY month_start) AS n, 1 / n AS start,
    {RESET} / n AS reset, {DAMPING} AS damping FROM monthly_pages)"""
_MONTHLY_EDGE_WEIGHTS = "(SELECT *, 1 / count(*) OVER (PARTITION BY month_start, src) AS share FROM monthly_edges)"
MONTHLY_RANK_HISTORY = f"""WITH {RECORDS}, {EDITS},
dated AS (SELECT *, date_trunc('month', make_timestamp(epoch_us(edited_at)))::DATE AS month FROM edits),
months AS (SELECT list(DISTINCT month) FROM dated),
deciding AS (
    FROM (SELECT *, unnest((FROM months)) AS month_start FROM dated) WHERE month <= month_start
    QUALIFY row_number() OVER (PARTITION BY month_start, title ORDER BY edited_at DESC, edit_id DESC) = 1),
standing AS (
    FROM (SELECT unnest((FROM months)) AS month_start, title, {targets_of("markup")} AS targets FROM records)
    ANTI JOIN deciding USING (month_start, title)
    UNION ALL SELECT month_start, title, targets FROM deciding WHERE NOT deleted),
monthly_pages AS (SELECT DISTINCT month_start, title FROM standing),
monthly_edges AS (
    SELECT DISTINCT * FROM (SELECT month_start, title AS src, unnest(targets) AS dst FROM standing)
    SEMI JOIN (SELECT month_start, title AS dst FROM monthly_pages) USING (month_start, dst) WHERE src <> dst),
{ranking("ranks", _MONTHLY_SEEDS, _MONTHLY_EDGE_WEIGHTS, by="month_start")}
SELECT month_start, title, rank, n FROM ranks8 JOIN ranks_seeds USING (month_start, title) WHERE rank > 5 / n"""
