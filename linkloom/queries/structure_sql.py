"""DuckDB reference SQL for the graph structure queries."""

from linkloom.queries.inputs_sql import DEGREES, GRAPH

_NEIGHBOURS = f"{GRAPH}, neighbours AS MATERIALIZED (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges)"
_MUTUAL_EDGES = (
    "mutual_edges AS (SELECT src, dst FROM edges INTERSECT SELECT dst, src FROM edges)"
)

PAGE_DEGREES = f"""WITH {DEGREES}, {_MUTUAL_EDGES}
SELECT *, (SELECT count(*) FROM mutual_edges WHERE src = title) AS mutual, CASE
    WHEN in_degree + out_degree = 0 THEN 'isolated'
    WHEN in_degree = 0 THEN 'orphan'
    WHEN out_degree = 0 THEN 'dead_end' ELSE 'linked' END AS status
FROM degrees"""

DELETION_IMPACT = f"""WITH {DEGREES}
SELECT title, in_degree AS broken_links,
    (SELECT count(*) FROM edges JOIN degrees target ON dst = target.title
     WHERE src = page.title AND target.in_degree = 1) AS new_orphans,
    (SELECT count(*) FROM edges JOIN degrees source ON src = source.title
     WHERE dst = page.title AND source.out_degree = 1) AS new_dead_ends
FROM degrees page"""

DEGREE_DISTRIBUTION = f"""WITH {DEGREES}, histogram AS (
    SELECT 'in' AS direction, in_degree AS degree, count(*) AS pages FROM degrees GROUP BY in_degree
    UNION ALL SELECT 'out', out_degree, count(*) FROM degrees GROUP BY out_degree)
SELECT *, sum(pages) OVER (PARTITION BY direction ORDER BY degree DESC) / (SELECT count(*) FROM vertices)
    AS share_at_least
FROM histogram"""

GRAPH_SUMMARY = f"""WITH {DEGREES}, {_MUTUAL_EDGES}, correlation AS (
    SELECT corr(source.out_degree, target.in_degree) AS r
    FROM edges JOIN degrees source ON src = source.title JOIN degrees target ON dst = target.title)
SELECT count(*) AS pages, (SELECT count(*) FROM edges) AS links,
    count(*) FILTER (out_degree = 0) AS sinks, count(*) FILTER (in_degree = 0) AS orphans,
    coalesce(max(in_degree), 0) AS max_in_degree, coalesce(max(out_degree), 0) AS max_out_degree,
    (SELECT count(*) FROM mutual_edges) / nullif(sum(out_degree), 0) AS reciprocity,
    (SELECT r FROM correlation WHERE NOT isnan(r)) AS assortativity,
    1 + 1 / avg(ln(greatest(in_degree, 1) / 9.5)) FILTER (in_degree >= 10) AS tail_exponent
FROM degrees"""

PORTAL_DISTANCES = f"""WITH RECURSIVE {GRAPH}, reached(topic, title, hops, via) USING KEY (topic, title) AS (
    SELECT DISTINCT topic, title, 0, NULL::VARCHAR FROM topic_portals WHERE title IN (FROM vertices)
    UNION ALL
    SELECT reached.topic, dst, min(hops) + 1, min(src) FROM reached JOIN edges ON src = reached.title
    ANTI JOIN recurring.reached seen ON seen.topic = reached.topic AND seen.title = dst GROUP BY ALL)
FROM reached"""

TRIANGLE_CLUSTERING = f"""WITH {_NEIGHBOURS}, closed AS (
    SELECT one.src AS title, count(*) AS triangles
    FROM neighbours one JOIN neighbours other ON one.src = other.src AND one.dst < other.dst
    JOIN neighbours base ON base.src = one.dst AND base.dst = other.dst GROUP BY ALL),
counted AS (
    SELECT title, (SELECT count(*) FROM neighbours WHERE src = title) AS neighbours, coalesce(triangles, 0) AS triangles
    FROM vertices LEFT JOIN closed USING (title))
SELECT *, if(neighbours < 2, 0, 2 * triangles / (neighbours * (neighbours - 1))) AS clustering FROM counted"""

_LABEL_PROPAGATION_CTES = ",\n".join(
    f"""labels{step} AS MATERIALIZED (
    SELECT dst AS title, label FROM voters JOIN labels{step - 1} ON src = title GROUP BY dst, label
    QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, label) = 1)"""
    for step in range(1, 11)
)
LINK_COMMUNITIES = f"""WITH {_NEIGHBOURS}, voters AS (FROM neighbours UNION ALL SELECT title, title FROM vertices),
labels0 AS (SELECT title, title AS label FROM vertices), {_LABEL_PROPAGATION_CTES}
SELECT title, label AS community, count(*) OVER (PARTITION BY label) AS pages FROM labels10"""

CO_CITED_PAGES = f"""WITH {DEGREES}, partners AS (
    SELECT one.dst AS title, two.dst AS other, count(*) AS shared
    FROM edges one JOIN edges two ON one.src = two.src AND one.dst <> two.dst GROUP BY ALL HAVING count(*) >= 2),
scored AS (
    SELECT partners.*, shared / (one.in_degree + two.in_degree - shared) AS score, src IS NOT NULL AS linked
    FROM partners JOIN degrees one USING (title) JOIN degrees two ON two.title = other
    LEFT JOIN edges ON src = partners.title AND dst = other)
SELECT title, (row_number() OVER (PARTITION BY title ORDER BY score DESC, other))::INTEGER AS position,
    other, shared, score, linked
FROM scored QUALIFY position <= 5"""
