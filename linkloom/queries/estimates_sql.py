"""DuckDB reference SQL for the approximate queries, in cases where their algorithm gives exact results."""

from linkloom.queries.inputs_sql import GRAPH

APPROX_TOP_TARGETS = """SELECT dst AS target, count(*) AS mentions FROM wiki_links WHERE dst IS NOT NULL
GROUP BY dst HAVING 500 * count(*) >= (SELECT count(dst) FROM wiki_links)"""

APPROX_SIMILAR_LINK_SETS = f"""WITH {GRAPH}, sets AS (
    SELECT src, dst, count(*) OVER (PARTITION BY src) AS size FROM edges QUALIFY size >= 5)
SELECT a.src AS title_a, b.src AS title_b, count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src, a.size, b.size HAVING 9 * count(*) >= 4 * (a.size + b.size)"""
