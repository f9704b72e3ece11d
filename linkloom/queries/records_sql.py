"""DuckDB SQL equivalents of the queries in `linkloom.queries.records`."""

from linkloom.queries.inputs_sql import DUMP_CTES, EDITS_CTES, build_rank_ctes

TOP_PAGES = f"WITH {DUMP_CTES}, {build_rank_ctes()} SELECT page, rank, rank * n AS scaled_rank FROM r8 WHERE rank >= 5e0 / n"

PAGE_FIELDS = f"WITH {DUMP_CTES} SELECT record_id, title, page, body FROM fields"

LINK_MENTIONS = f"""WITH {DUMP_CTES}
SELECT *, target IS NOT NULL AND mention_no = min(mention_no) OVER (PARTITION BY record_id, target) AS counted
FROM mentions"""

RECORD_LINKS = f"WITH {DUMP_CTES} FROM links"

LINK_GRAPH = f"""WITH {DUMP_CTES}
SELECT 'page' AS kind, page AS src, '' AS dst, count(*) AS copies FROM fields GROUP BY page
UNION ALL SELECT 'edge', src, dst, count(*) FROM edges GROUP BY src, dst"""

DUPLICATE_TITLES = f"""WITH {DUMP_CTES}
SELECT page, count(*) AS records, count(DISTINCT title) AS spellings, count(DISTINCT body) AS bodies,
       min(record_id) AS first_record_id
FROM fields GROUP BY page HAVING count(*) > 1"""

BUILD_FUNNEL = f"""WITH {DUMP_CTES},
roles AS (SELECT page NOT IN (SELECT src FROM edges) AS dangling, page NOT IN (SELECT dst FROM edges) AS orphan
          FROM pages)
SELECT (SELECT count(*) FROM dump_records) AS records,
       (SELECT count(*) FROM fields) AS titled,
       (SELECT count(*) FROM pages) AS pages,
       (SELECT count(*) FROM mentions) AS mentions,
       (SELECT count(target) FROM mentions) AS targets,
       (SELECT count(*) FROM links) AS links,
       (SELECT count(*) FROM edges) AS edges,
       (SELECT count(DISTINCT (src, dst)) FROM edges) AS distinct_edges,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_links,
       (SELECT count(*) FROM roles WHERE dangling) AS dangling,
       (SELECT count(*) FROM roles WHERE orphan) AS orphans,
       (SELECT count(*) FROM roles WHERE dangling AND orphan) AS isolated"""

ANCHOR_TEXTS = f"""WITH {DUMP_CTES},
labelled AS (
  SELECT page AS src, target,
         trim(mention[if(contains(mention, '|'), strpos(mention, '|') + 1, 3):length(mention) - 2], ' ') AS anchor
  FROM mentions WHERE target <> page AND target IN (FROM pages))
SELECT target AS page, anchor, count(*) AS mentions, count(DISTINCT src) AS linking_pages
FROM labelled WHERE anchor <> '' GROUP BY ALL"""

RANKS_BY_MENTIONS = f"""WITH {DUMP_CTES},
mentioned AS (SELECT page AS src, target AS dst FROM mentions WHERE target IN (FROM pages)),
{build_rank_ctes(edges="mentioned")}
SELECT page, rank FROM r8"""

_REDIRECT_CHAIN_CTES = """
redirects AS MATERIALIZED (
  SELECT fields.page, arg_min(target, mention_no) AS target
  FROM fields JOIN mentions USING (record_id)
  WHERE record_id IN (SELECT min(record_id) FROM fields GROUP BY page) AND target IS NOT NULL
    AND starts_with(translate(body, 'redirct', 'REDIRCT'), '#REDIRECT')
  GROUP BY ALL),
walks AS (
  SELECT page, target, [page] AS seen FROM redirects
  UNION ALL
  SELECT walks.page, redirects.target, list_append(seen, redirects.page)
  FROM walks JOIN redirects ON redirects.page = walks.target WHERE NOT list_contains(seen, redirects.page)),
chain_ends AS (
  SELECT page, target, len(seen)::INT AS hops FROM walks WHERE target NOT IN (SELECT page FROM redirects))"""

RESOLVED_REDIRECTS = f"""WITH RECURSIVE {DUMP_CTES}, {_REDIRECT_CHAIN_CTES}
SELECT page, CASE WHEN hops IS NULL THEN 'loop' WHEN chain_ends.target IN (FROM pages) THEN 'resolved'
                  ELSE 'broken' END AS status,
       chain_ends.target AS final_target, hops
FROM redirects LEFT JOIN chain_ends USING (page)"""

RANKS_THROUGH_REDIRECTS = f"""WITH RECURSIVE {DUMP_CTES}, {_REDIRECT_CHAIN_CTES},
articles AS (FROM pages WHERE page NOT IN (SELECT page FROM redirects)),
moved AS (SELECT src, coalesce(target, dst) AS dst FROM edges LEFT JOIN chain_ends ON page = dst),
folded AS (FROM moved WHERE src IN (FROM articles) AND dst IN (FROM articles)),
{build_rank_ctes(pages="articles", edges="folded")}
SELECT page, rank FROM r8"""

CATEGORY_RANK_TOTALS = f"""WITH {DUMP_CTES}, {build_rank_ctes()}
SELECT dst AS category, count(*) AS members, sum(rank) AS total_rank, max(rank) AS top_rank
FROM (SELECT DISTINCT src, dst FROM links WHERE starts_with(dst, 'Category:')) JOIN r8 ON page = src GROUP BY dst"""

CATEGORY_ANCESTORS = f"""WITH RECURSIVE {DUMP_CTES},
parents AS MATERIALIZED (
  SELECT DISTINCT src, dst FROM edges WHERE starts_with(src, 'Category:') AND starts_with(dst, 'Category:')),
climbs AS (
  SELECT src AS category, dst AS ancestor, 1 AS depth FROM parents
  UNION
  SELECT category, dst, depth + 1 FROM climbs JOIN parents ON src = ancestor
  WHERE depth < (SELECT count(DISTINCT src) FROM parents))
SELECT category, ancestor, min(depth) AS depth FROM climbs WHERE category <> ancestor GROUP BY ALL"""

_EDITED_GRAPH_CTES = f"""{DUMP_CTES}, {EDITS_CTES},
pages_after AS (
  SELECT page FROM pages WHERE page NOT IN (SELECT page FROM last_edits)
  UNION ALL SELECT page FROM last_edits WHERE NOT deleted),
links_after AS (
  SELECT src, dst FROM links WHERE src NOT IN (SELECT page FROM last_edits)
  UNION ALL SELECT page, unnest(targets) FROM last_edits),
edges_after AS (FROM links_after WHERE dst IN (FROM pages_after))"""

MERGED_TARGETS = f"""WITH {_EDITED_GRAPH_CTES}
SELECT page, coalesce(string_agg(DISTINCT dst, chr(9) ORDER BY dst), '') AS targets, edit_id AS last_edit_id
FROM pages_after LEFT JOIN last_edits USING (page) LEFT JOIN links_after ON src = page GROUP BY page, edit_id"""

EDGE_CHANGES = f"""WITH {_EDITED_GRAPH_CTES},
changes AS (
  SELECT *, 'added' AS change FROM (FROM edges_after EXCEPT SELECT src, dst FROM edges)
  UNION ALL SELECT *, 'removed' FROM (SELECT src, dst FROM edges EXCEPT FROM edges_after)),
lasting AS (SELECT *, 'target' AS cause FROM (SELECT src, dst FROM links INTERSECT FROM links_after))
SELECT src, dst, change, coalesce(cause, 'source') AS cause FROM changes LEFT JOIN lasting USING (src, dst)"""

RANKS_BEFORE_AND_AFTER = f"""WITH {_EDITED_GRAPH_CTES}, {build_rank_ctes("b")}, {build_rank_ctes("a", "pages_after", "edges_after")}
SELECT page, b8.rank AS rank_before, a8.rank AS rank_after FROM b8 FULL JOIN a8 USING (page)"""
