"""Shared CTEs for the reference SQL. Each rule is implemented independently of the Spark code."""

DAMPING = "0.8500000238418579::DOUBLE"
RESET = "0.15::DOUBLE"


def mentions_of(markup: str) -> str:
    return rf"regexp_extract_all({markup}, '\[\[([^\n\r\x{{85}}\x{{2028}}\x{{2029}}]*?)\]\]', 1)"


def targets_of(markup: str) -> str:
    return f"[replace(split_part(m, '|', 1), ' ', '_') FOR m IN {mentions_of(markup)} IF m <> '']"


def lower_case(text: str) -> str:
    """Build SQL to lowercase ``text``, adding the Unicode rules DuckDB's ``lower`` omits: dotted I and final sigma."""
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def parsed_records_cte(name: str, records: str) -> str:
    """Build the ``<name>`` CTE, which extracts title and markup from the ``records`` that have a title."""
    return f"""{name} AS (
    SELECT *, replace(regexp_extract(page_xml, '(?s)<title>(.*?)</title>', 1), ' ', '_') AS title,
        regexp_extract(page_xml, '(?s)(<text.*?)</text>', 1) AS markup
    FROM {records} WHERE regexp_matches(page_xml, '(?s)<title>.*?</title>'))"""


def graph_ctes(name: str, records: str) -> str:
    """Build the ``<name>_pages`` and ``<name>_edges`` CTEs for the cleaned graph of parsed ``records``."""
    return f"""{name}_pages AS (SELECT DISTINCT title FROM {records}),
{name}_edges AS (
    SELECT DISTINCT src, dst FROM (SELECT title AS src, unnest({targets_of("markup")}) AS dst FROM {records})
    WHERE src <> dst AND dst IN (SELECT title FROM {name}_pages))"""


def uniform_edge_weights(edges: str) -> str:
    """Build the ``edge_weights`` subquery that splits each page's rank evenly across its outgoing ``edges``."""
    return (
        f"(SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM {edges})"
    )


def uniform_seeds(pages: str, num_pages: str = "count(*) OVER ()") -> str:
    """Build the ``seeds`` subquery for standard PageRank over ``pages``."""
    return f"(SELECT title, 1 / {num_pages} AS start, {RESET} / {num_pages} AS reset, {DAMPING} AS damping FROM {pages})"


def ranking(
    name: str, seeds: str, edge_weights: str, steps: int = 8, by: str = ""
) -> str:
    """Unroll PageRank over ``edge_weights`` into the CTEs ``<name>0`` to ``<name><steps>``.

    ``seeds`` has the columns (title, start, reset, damping). ``by`` is an optional grouping column in
    ``seeds``, and possibly in ``edge_weights``; each group is ranked independently.
    """
    join_key = f"{by}, title" if by else "title"
    ctes = [
        f"{name}_seeds AS MATERIALIZED {seeds}",
        f"{name}_shares AS MATERIALIZED {edge_weights}",
        f"{name}0 AS (SELECT {join_key}, start AS rank FROM {name}_seeds)",
    ]
    ctes += (f"""{name}{step} AS MATERIALIZED (
    SELECT {join_key}, reset + damping * coalesce(votes, 0) AS rank
    FROM {name}_seeds LEFT JOIN (
        SELECT {join_key.replace("title", "dst AS title")}, sum(rank * share) AS votes
        FROM (SELECT * RENAME (title AS src) FROM {name}{step - 1}) NATURAL JOIN {name}_shares GROUP BY ALL
    ) USING ({join_key}))""" for step in range(1, steps + 1))
    return ",\n".join(ctes)


def adjacency_of(pages: str, edges: str) -> str:
    return f"""SELECT title, coalesce(list(dst ORDER BY dst) FILTER (dst IS NOT NULL), []) AS links
FROM {pages} LEFT JOIN {edges} ON src = title GROUP BY title"""


def report_of(ranks: str, num_pages: str) -> str:
    """Build SQL to order the pages above the rank threshold. Ranks equal to 13 significant digits count as ties."""
    return f"""SELECT row_number() OVER (ORDER BY printf('%.12e', rank)::DOUBLE DESC, title) AS position, title, rank
FROM {ranks} WHERE rank > 5 / {num_pages}"""


DUMP_RECORDS = """dump_records AS (
    SELECT file_name, unnest(regexp_extract_all(content, '(?s)<page>.*?</page>')) AS page_xml
    FROM (SELECT file_name, string_agg(block_text, chr(10) ORDER BY block_no) AS content
          FROM dump_blocks GROUP BY file_name))"""
OLD_GRAPH = f"{DUMP_RECORDS}, {parsed_records_cte('old_records', 'dump_records')}, {graph_ctes('old', 'old_records')}"
RECORDS = parsed_records_cte("records", "page_records")
NEW_GRAPH = f"{RECORDS}, {graph_ctes('new', 'records')}"

MENTIONS = f"""{RECORDS}, mentions AS (
    SELECT *, CASE WHEN raw <> '' THEN replace(split_part(raw, '|', 1), ' ', '_') END AS target,
        CASE WHEN contains(raw, '|') THEN substr(raw, instr(raw, '|') + 1) END AS label
    FROM (SELECT record_id, generate_subscripts(found, 1)::INTEGER AS mention_no, title AS src, unnest(found) AS raw
          FROM (SELECT record_id, title, {mentions_of("markup")} AS found FROM records)))"""

PAGES = "vertices AS (SELECT DISTINCT title FROM wiki_titles WHERE title IS NOT NULL)"
GRAPH = f"""{PAGES}, edges AS MATERIALIZED (
    SELECT src, dst, count(*) AS mentions FROM wiki_links
    WHERE src <> dst AND src IN (SELECT title FROM vertices) AND dst IN (SELECT title FROM vertices)
    GROUP BY ALL)"""
RANKED_GRAPH = f"{GRAPH}, {ranking('ranks', uniform_seeds('vertices'), uniform_edge_weights('edges'))}"
DEGREES = f"""{GRAPH}, degrees AS (
    SELECT title, (SELECT count(*) FROM edges WHERE src = title) AS out_degree,
        (SELECT count(*) FROM edges WHERE dst = title) AS in_degree
    FROM vertices)"""

LISTS = """lists AS (
    SELECT fields[1] AS title, fields[2:] AS links
    FROM (SELECT string_split(rtrim(line_text, chr(9)), chr(9)) AS fields
          FROM adjacency_lines WHERE contains(line_text, chr(9)))),
kept AS (SELECT title, max(links) AS links FROM lists GROUP BY title),
entries AS (SELECT title AS src, unnest(links) AS dst, 1 / len(links) AS share FROM kept)"""
LIST_COUNT = "(SELECT count(*) FROM lists)"
RANKED_LISTS = (
    f"{LISTS}, {ranking('ranks', uniform_seeds('kept', LIST_COUNT), '(FROM entries)')}"
)

STATE = """state AS (SELECT title, scaled_rank / count(*) OVER () AS rank, links FROM saved_ranks)"""

EDITS = f"""edits AS MATERIALIZED (
    SELECT *, list_sort(list_distinct([
        t FOR t IN {targets_of("if(deleted, '', coalesce(markup, ''))")} IF t <> title])) AS targets
    FROM (SELECT DISTINCT * REPLACE (replace(title, ' ', '_') AS title), edit_kind = 'delete' AS deleted
          FROM page_edits)),
last_edits AS (
    FROM edits QUALIFY row_number() OVER (PARTITION BY title ORDER BY edited_at DESC, edit_id DESC) = 1)"""
EDITED_GRAPH = f"""{RECORDS}, {EDITS}, edited_records AS (
    SELECT title, markup, NULL AS edit_id FROM records ANTI JOIN last_edits USING (title)
    UNION ALL SELECT title, markup, edit_id FROM last_edits WHERE NOT deleted),
{graph_ctes("edited", "edited_records")}"""


def latest_review(label_col: str) -> str:
    return f"""(SELECT title, arg_max({label_col}, (reviewed_at, review_id)) AS label
    FROM page_reviews WHERE {label_col} IS NOT NULL GROUP BY title)"""


def namespace_of(title: str) -> str:
    prefix = f"regexp_extract({title}, '^([^:]*):', 1)"
    return f"coalesce((SELECT ns_prefix FROM wiki_namespaces WHERE ns_prefix = {prefix}), '')"
