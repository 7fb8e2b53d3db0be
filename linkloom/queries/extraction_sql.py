"""DuckDB reference SQL for the extraction queries."""

from linkloom.queries.inputs_sql import (
    DUMP_RECORDS,
    MENTIONS,
    NEW_GRAPH,
    OLD_GRAPH,
    RECORDS,
    adjacency_of,
)

XML_RECORD_SCAN = f"WITH {DUMP_RECORDS} FROM dump_records"

PAGE_TITLES = f"WITH {RECORDS} SELECT record_id, title FROM records"

PAGE_TEXT = f"WITH {RECORDS} SELECT record_id, title, markup FROM records"

LOAD_PAGE_TABLE = f"""WITH {RECORDS}
SELECT record_id, title IS NOT NULL AS accepted, title, markup FROM page_records LEFT JOIN records USING (record_id)"""

LINK_MENTIONS = f"WITH {MENTIONS} FROM mentions"

LINK_TARGETS = (
    f"WITH {MENTIONS} SELECT src, target AS dst FROM mentions WHERE raw <> ''"
)

BUILD_LINK_GRAPH = f"WITH {OLD_GRAPH} {adjacency_of('old_pages', 'old_edges')}"

EXTRACT_EDGE_LIST = f"""WITH {NEW_GRAPH}
SELECT src, dst FROM new_edges WHERE src <> '@@' AND dst <> '@@'
UNION ALL SELECT title, '@@' FROM new_pages WHERE title <> '@@'"""

EDGE_LIST_IO = """SELECT split_part(line_text, chr(9), 1) AS src, split_part(line_text, chr(9), 2) AS dst
FROM edge_lines WHERE src NOT IN ('', '@@') AND dst <> ''"""

EDGE_LIST_TO_ADJACENCY = f"""SELECT src AS title, coalesce(list(dst ORDER BY dst) FILTER (dst <> '@@'), []) AS links
FROM ({EDGE_LIST_IO}) GROUP BY src"""
