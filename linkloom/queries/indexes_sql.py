"""DuckDB reference SQL for the index queries."""

from linkloom.queries.inputs_sql import GRAPH, MENTIONS, lower_case

ANCHOR_TEXT_INDEX = f"""WITH {MENTIONS}, uses AS (
    SELECT {lower_case("coalesce(nullif(trim(label, ' '), ''), replace(target, '_', ' '))")} AS anchor, target,
        count(*) AS mentions, count(DISTINCT src) AS linking_pages
    FROM mentions WHERE target <> src AND target IN (SELECT title FROM records) GROUP BY ALL)
SELECT *, mentions / sum(mentions) OVER (PARTITION BY anchor) AS share FROM uses"""

BACKLINK_INDEX = f"""WITH {GRAPH}, sliced AS (
    SELECT dst AS title, src, (row_number() OVER (PARTITION BY dst ORDER BY src) + 499) // 500 AS slice_no,
        count(*) OVER (PARTITION BY dst) AS in_degree
    FROM edges)
SELECT title, slice_no, list(src ORDER BY src) AS sources, in_degree FROM sliced GROUP BY ALL"""

TITLE_SEARCH_INDEX = rf"""WITH postings AS (
    SELECT DISTINCT {lower_case("word")} AS term, title, scaled_rank
    FROM (SELECT *, unnest(regexp_extract_all(title, '[\pL\pN]+')) AS word FROM saved_ranks))
SELECT term, (row_number() OVER (PARTITION BY term ORDER BY scaled_rank DESC, title))::INTEGER AS position,
    title, scaled_rank, count(*) OVER (PARTITION BY term) AS matches
FROM postings QUALIFY position <= 10"""
