"""DuckDB reference SQL for the cleaning queries."""

from linkloom.queries.inputs_sql import GRAPH, PAGES, adjacency_of

DISTINCT_PAGES = f"WITH {PAGES} FROM vertices"

DROP_SELF_LINKS = "FROM wiki_links WHERE src <> dst"

DISTINCT_LINKS = "SELECT src, dst, count(*) AS mentions FROM wiki_links WHERE src <> dst GROUP BY ALL"

REMOVE_RED_LINKS = (
    f"FROM ({DISTINCT_LINKS}) WHERE dst IN (SELECT title FROM wiki_titles)"
)

KEEP_LINKLESS_PAGES = f"WITH {GRAPH} SELECT title AS src, dst FROM vertices LEFT JOIN edges ON src = title"

CLEAN_LINK_TABLE = f"""WITH {GRAPH}
SELECT title AS src, dst, coalesce(mentions, 0) AS mentions FROM vertices LEFT JOIN edges ON src = title"""

ADJACENCY_LISTS = f"WITH {GRAPH} {adjacency_of('vertices', 'edges')}"

ADJACENCY_SINK = f"""SELECT concat(title, chr(9), array_to_string(links, chr(9))) AS line_text
FROM ({ADJACENCY_LISTS})"""
