"""DuckDB reference SQL for the streaming jobs' results after all input is processed."""

from linkloom.queries.inputs_sql import (
    EDITED_GRAPH,
    EDITS,
    MENTIONS,
    PAGES,
    uniform_edge_weights,
    ranking,
    report_of,
    uniform_seeds,
)

_ON_TIME_EDITS = f"{EDITS}, punctual AS (FROM edits WHERE epoch_us(received_at) - epoch_us(edited_at) <= 24 * 3600e6)"

STREAM_DUMP_TO_GRAPH = f"""WITH {MENTIONS} SELECT src, target AS dst, count(*) AS mentions FROM mentions
WHERE target <> src AND target IN (SELECT title FROM records) GROUP BY ALL"""

STREAM_CURRENT_PAGES = f"""WITH {EDITS} SELECT title, edit_id, edited_at, editor, deleted, targets,
    (SELECT count(*) FROM edits WHERE edits.title = last_edits.title) AS edits
FROM last_edits"""

STREAM_LINK_CHANGES = f"""WITH {EDITS}, compared AS (
    SELECT *, lag(edit_id) OVER page AS previous_edit_id, coalesce(lag(targets) OVER page, []) AS previous
    FROM edits WINDOW page AS (PARTITION BY title ORDER BY edited_at, edit_id))
SELECT edit_id, title, previous_edit_id, [t FOR t IN targets IF NOT list_contains(previous, t)] AS added,
    [t FOR t IN previous IF NOT list_contains(targets, t)] AS removed
FROM compared"""

STREAM_TOP_TARGETS = f"""WITH {_ON_TIME_EDITS}, windowed AS (
    SELECT to_timestamp((floor(epoch(edited_at) / 86400) - unnest(range(7))) * 86400) AS window_start, target
    FROM (SELECT edited_at, unnest(targets) AS target FROM punctual))
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, target))::INTEGER AS position,
    target, count(*) AS edits
FROM windowed GROUP BY window_start, target QUALIFY position <= 10"""

STREAM_BACKLINK_COUNTS = f"""WITH {PAGES}, {EDITS}, unedited AS (FROM vertices ANTI JOIN last_edits USING (title)),
existing AS (FROM unedited UNION ALL SELECT title FROM last_edits WHERE NOT deleted),
held AS (
    SELECT src, dst FROM wiki_links WHERE src <> dst AND src IN (FROM unedited)
    UNION SELECT title, unnest(targets) FROM last_edits)
SELECT dst AS target, count(*) AS linking_pages, dst IN (FROM existing) AS is_page
FROM held WHERE dst <> '' GROUP BY dst"""

STREAM_EDITOR_SESSIONS = f"""WITH {_ON_TIME_EDITS}, spaced AS (
    SELECT *, epoch_us(edited_at) - lag(epoch_us(edited_at)) OVER (PARTITION BY editor ORDER BY edited_at) AS gap
    FROM punctual WHERE editor IS NOT NULL),
sessions AS (
    SELECT *, count(*) FILTER (gap > 30 * 60e6) OVER (PARTITION BY editor ORDER BY edited_at) AS session FROM spaced)
SELECT editor, min(edited_at) AS first_at, max(edited_at) AS last_at, count(*) AS edits,
    count(DISTINCT title) AS pages, len(list_distinct(flatten(list(targets)))) AS targets
FROM sessions GROUP BY editor, session"""

STREAM_IMPORTANT_PAGE_ALERTS = f"""WITH {EDITS}, watched AS (
    SELECT title, list_distinct([link FOR link IN links IF link NOT IN ('', title)]) AS saved
    FROM saved_ranks WHERE scaled_rank > 5)
SELECT edit_id, title, edited_at, if(deleted, 'deleted', 'stripped') AS reason, len(saved) AS saved_links,
    len(list_intersect(saved, targets)) AS kept_links
FROM edits JOIN watched USING (title) WHERE deleted OR (markup IS NOT NULL AND 2 * kept_links < saved_links)"""

STREAM_RANK_REFRESH = f"""WITH {EDITED_GRAPH}, {ranking("ranks", uniform_seeds("edited_pages"), uniform_edge_weights("edited_edges"))}
{report_of("ranks8", "(SELECT count(*) FROM edited_pages)")}"""
