"""DuckDB reference SQL for the link quality queries."""

from linkloom.queries.inputs_sql import (
    MENTIONS,
    NEW_GRAPH,
    OLD_GRAPH,
    PAGES,
    RECORDS,
    graph_ctes,
    lower_case,
    namespace_of,
)

LINK_CLEANING_FUNNEL = f"""WITH {MENTIONS}, classed AS (
    SELECT src AS title, CASE
        WHEN raw = '' THEN 'empty'
        WHEN target = src THEN 'self'
        WHEN row_number() OVER (PARTITION BY src, target) > 1 THEN 'repeated'
        WHEN target NOT IN (SELECT title FROM records) THEN 'red'
        ELSE 'kept' END AS class
    FROM mentions)
SELECT title, count(class) AS mentions, count(*) FILTER (class = 'empty') AS empty_mentions,
    count(*) FILTER (class = 'self') AS self_links, count(*) FILTER (class = 'repeated') AS repeated_links,
    count(*) FILTER (class = 'red') AS red_links, count(*) FILTER (class = 'kept') AS kept_links
FROM (SELECT DISTINCT title FROM records) LEFT JOIN classed USING (title) GROUP BY title"""

WANTED_PAGES = f"""WITH {PAGES}, red AS (
    SELECT src, dst, count(*) AS mentions FROM wiki_links
    WHERE src IN (FROM vertices) AND dst <> '' AND dst NOT IN (FROM vertices) GROUP BY ALL)
SELECT dst AS target, sum(mentions)::BIGINT AS mentions, count(*) AS linking_pages,
    sum(coalesce(scaled_rank, 0)) AS linking_rank
FROM red LEFT JOIN saved_ranks ON src = title GROUP BY dst"""

_NORMALIZED_NAME = "trim(regexp_replace(regexp_replace(split_part(name, '#', 1), '^:', ''), '[ _]+', '_', 'g'), '_')"
RED_LINK_REPAIRS = f"""WITH {PAGES}, names AS (
    SELECT name, name IN (FROM vertices) AS is_page, {lower_case(f"nfc_normalize({_NORMALIZED_NAME})")} AS loose,
        (SELECT count(*) FROM wiki_links WHERE dst = name) AS mentions
    FROM (SELECT dst AS name FROM wiki_links WHERE dst IS NOT NULL UNION FROM vertices))
SELECT red.name AS target, first(page.name ORDER BY page.mentions DESC, page.name) AS suggestion,
    count(*) AS candidates, red.mentions
FROM names red JOIN names page USING (loose)
WHERE NOT red.is_page AND page.is_page AND loose <> '' GROUP BY ALL"""

TITLE_COLLISIONS = f"""WITH {RECORDS}
SELECT {lower_case("title")} AS folded, count(*) AS records, count(DISTINCT page_xml) AS versions,
    list(DISTINCT title ORDER BY title) AS titles, max(record_id) AS last_record_id
FROM records GROUP BY folded HAVING count(*) > 1"""

NAMESPACE_LINK_MATRIX = f"""WITH {PAGES}, pairs AS (
    SELECT src, dst IN (FROM vertices) AS works, {namespace_of("src")} AS src_namespace,
        {namespace_of("dst")} AS dst_namespace
    FROM (SELECT DISTINCT * FROM wiki_links) WHERE src IN (FROM vertices) AND dst <> '' AND dst <> src)
SELECT src_namespace, dst_namespace, count(*) FILTER (works) AS links, count(*) FILTER (NOT works) AS red_links,
    count(DISTINCT src) AS linking_pages
FROM pairs GROUP BY ALL"""


def _links_only_in(graph: str, other_graph: str, change_type: str) -> str:
    return f"""SELECT src, dst, '{change_type}' AS change, CASE
    WHEN src NOT IN (FROM {other_graph}_pages) THEN 'source'
    WHEN dst NOT IN (FROM {other_graph}_pages) THEN 'target' ELSE 'text' END AS cause
FROM (FROM {graph}_edges EXCEPT FROM {other_graph}_edges)"""


DUMP_LINK_DIFF = f"""WITH {OLD_GRAPH}, {NEW_GRAPH}
{_links_only_in("new", "old", "added")} UNION ALL {_links_only_in("old", "new", "removed")}"""

REDIRECTS = f"""{RECORDS}, directory AS (
    SELECT title, replace(regexp_extract_all(page_xml, '<redirect title="([^"]*)"', 1)[1], ' ', '_') AS next_title
    FROM records QUALIFY record_id = max(record_id) OVER (PARTITION BY title)),
endings AS (
    SELECT title, if(next_title IN (SELECT title FROM directory), 'resolved', 'broken') AS status,
        next_title AS final_title, 1 AS hops
    FROM directory WHERE next_title NOT IN (SELECT title FROM directory WHERE next_title IS NOT NULL)
        AND next_title IS NOT NULL
    UNION ALL
    SELECT directory.title, status, final_title, hops + 1 FROM directory JOIN endings ON next_title = endings.title),
redirects AS (
    SELECT title, coalesce(status, 'loop') AS status, final_title, hops
    FROM directory LEFT JOIN endings USING (title) WHERE next_title IS NOT NULL)"""

RESOLVE_REDIRECTS = f"WITH RECURSIVE {REDIRECTS} FROM redirects"

REDIRECT_LINK_FIXES = f"""WITH RECURSIVE {REDIRECTS}, {graph_ctes("new", "records")}
SELECT src, dst, status, if(status = 'resolved', final_title, NULL) AS final_title
FROM new_edges JOIN redirects ON dst = title"""

UNLINKED_MENTIONS = rf"""WITH {MENTIONS}, stretches AS MATERIALIZED (
    SELECT title AS src, replace(unnest(regexp_split_to_array(
        substr(markup, instr(markup, '>') + 1), '\[\[[^\n\r\x{{85}}\x{{2028}}\x{{2029}}]*?\]\]')), ' ', '_') AS text
    FROM records WHERE contains(markup, '>')),
places AS (
    SELECT src, dst, text, unnest([p FOR p IN range(1, len(text) + 1) IF substr(text, p, len(dst)) = dst]) AS place
    FROM stretches JOIN (SELECT DISTINCT title AS dst FROM records WHERE title <> '') ON contains(text, dst))
SELECT src, dst, count(*) AS occurrences
FROM places ANTI JOIN (SELECT src, target AS dst FROM mentions) USING (src, dst)
WHERE src <> dst
    AND NOT regexp_matches(substr('.' || text, place, 1) || substr(text, place + len(dst), 1), '[\pL\pN]')
GROUP BY ALL"""
