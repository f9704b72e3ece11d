"""DuckDB reference query for the only exact result in `linkloom.queries.estimates`."""

from linkloom.queries.inputs_sql import WIKI_CTES

SIMILAR_LINK_SETS = f"""WITH {WIKI_CTES},
sets AS (SELECT *, count(*) OVER (PARTITION BY src) AS size FROM simple_edges QUALIFY size >= 5)
SELECT a.src AS page_a, b.src AS page_b, count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.dst = b.dst AND a.src < b.src AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
GROUP BY a.src, b.src, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))"""
