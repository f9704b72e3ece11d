"""DuckDB SQL equivalents of the queries in `linkloom.queries.scores`."""

from linkloom.queries.inputs_sql import STATE_CTES, WIKI_CTES, namespace_sql

RANK_POSITIONS = """
SELECT page, old_rank, row_number() OVER downward AS position, rank() OVER (ORDER BY old_rank DESC) AS tied_position,
       sum(old_rank) OVER downward / sum(old_rank) OVER () AS running_share
FROM prior_ranks WINDOW downward AS (ORDER BY old_rank DESC, page)"""

CONTRIBUTIONS = f"""WITH {WIKI_CTES},
shares AS (SELECT src, dst, count(*) / sum(count(*)) OVER (PARTITION BY src) AS share FROM edges GROUP BY src, dst)
SELECT src, dst, old_rank * share AS contribution FROM shares JOIN prior_ranks ON page = src"""

TOP_CONTRIBUTORS = f"""WITH sent(source, page, contribution) AS ({CONTRIBUTIONS})
SELECT page, (row_number() OVER (PARTITION BY page ORDER BY contribution DESC, source))::INT AS position,
       source, contribution, sum(contribution) OVER (PARTITION BY page) AS received
FROM sent QUALIFY position <= 3"""

NAMESPACE_FLOW = f"""WITH {WIKI_CTES}
SELECT {namespace_sql("src")} AS src_namespace, {namespace_sql("dst")} AS dst_namespace,
       count(*) AS edges, sum(coalesce(old_rank, 0) / degree) AS flow
FROM (SELECT *, count(*) OVER (PARTITION BY src) AS degree FROM edges) LEFT JOIN prior_ranks ON page = src
GROUP BY ALL"""

TOP_PER_NAMESPACE = f"""WITH {WIKI_CTES}
SELECT namespace, (row_number() OVER (PARTITION BY namespace ORDER BY old_rank DESC, page))::INT AS position,
       page, old_rank, old_rank / sum(old_rank) OVER (PARTITION BY namespace) AS share
FROM (SELECT *, {namespace_sql("page")} AS namespace FROM prior_ranks WHERE page IN (FROM pages))
QUALIFY position <= 10"""

RANK_CONCENTRATION = """
SELECT count(*) AS pages, sum(x) AS total_rank,
       2 * sum(i * x) / (max(n) * sum(x)) - (max(n) + 1) / max(n) AS gini,
       sum(x) FILTER (i > n - ceil(n / 100)) / sum(x) AS top_percent_share,
       sum(x) FILTER (i > n - ceil(n / 10)) / sum(x) AS top_decile_share
FROM (SELECT old_rank AS x, row_number() OVER (ORDER BY old_rank) AS i, count(*) OVER () AS n FROM prior_ranks)"""

INDEGREE_CORRELATION = f"""WITH {WIKI_CTES},
points AS (SELECT old_rank AS x, count(dst) AS y
           FROM pages JOIN prior_ranks USING (page) LEFT JOIN edges ON dst = page GROUP BY page, old_rank),
placed AS (SELECT *, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS x_place,
                     rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS y_place
           FROM points)
SELECT count(*) AS pages,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(min(x) < max(x) AND min(y) < max(y), corr(x_place, y_place), NULL) AS spearman
FROM placed"""

VALIDATED_STATE_LINES = f"""WITH {STATE_CTES},
strays AS (SELECT line_id, count(*) AS found FROM (SELECT line_id, unnest(links) AS link FROM lines)
           WHERE link NOT IN (SELECT page FROM lines) GROUP BY line_id)
SELECT line_id,
       CASE WHEN page IS NULL THEN 'malformed' WHEN line_id IN (SELECT line_id FROM lists) THEN 'ok'
            ELSE 'superseded' END AS status,
       page, rank, len(links) AS out_degree, if(page IS NULL, NULL, coalesce(found, 0)) AS unknown_links
FROM state_lines LEFT JOIN lines USING (line_id) LEFT JOIN strays USING (line_id)"""
