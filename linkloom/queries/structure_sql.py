"""DuckDB SQL equivalents of the queries in `linkloom.queries.structure` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from linkloom.queries.inputs_sql import WIKI_CTES

CLEAN_EDGES = f"WITH {WIKI_CTES} SELECT src, dst, count(*) AS copies, min(added_at) AS first_added FROM edges GROUP BY ALL"

ENCODED_GRAPH = f"""WITH {WIKI_CTES}, ids AS (SELECT page, row_number() OVER (ORDER BY page) - 1 AS id FROM pages)
SELECT ids.page, ids.id AS vertex_id, coalesce(string_agg(targets.id, ',' ORDER BY targets.id), '') AS target_ids
FROM ids LEFT JOIN edges ON src = ids.page LEFT JOIN ids AS targets ON targets.page = dst GROUP BY ALL"""

INLINK_RUNS = f"""WITH {WIKI_CTES},
placed AS (SELECT src, dst, (dense_rank() OVER (PARTITION BY dst ORDER BY src) - 1) // 100 AS run FROM edges)
SELECT page, coalesce(run, 0) AS run, coalesce(string_agg(src, chr(9) ORDER BY src), '') AS links,
    count(src) AS link_count
FROM pages LEFT JOIN placed ON dst = page GROUP BY page, placed.run"""

OUTLINK_LISTS = f"""WITH {WIKI_CTES}
SELECT page, coalesce(string_agg(dst, chr(9) ORDER BY dst), '') AS links, count(dst) AS out_degree
FROM pages LEFT JOIN edges ON src = page GROUP BY page"""

_DEGREE_CTES = f"""{WIKI_CTES},
red AS (FROM page_links WHERE dst <> '' AND dst NOT IN (FROM pages)),
degrees AS (
  SELECT page, (SELECT count(*) FROM edges WHERE dst = page) AS in_degree,
               (SELECT count(*) FROM edges WHERE src = page) AS out_degree,
               (SELECT count(*) FROM red WHERE src = page) AS red_links
  FROM pages)"""

PAGE_DEGREES = f"""WITH {_DEGREE_CTES}
SELECT *, CASE WHEN in_degree + out_degree = 0 THEN 'isolated' WHEN in_degree = 0 THEN 'orphan'
               WHEN out_degree = 0 THEN 'dangling' ELSE 'linked' END AS role
FROM degrees"""

DEGREE_DISTRIBUTION = f"""WITH {_DEGREE_CTES}
SELECT direction, degree, count(*) AS pages,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC) / (SELECT count(*) FROM pages) AS tail_share
FROM (SELECT 'in' AS direction, in_degree AS degree FROM degrees UNION ALL SELECT 'out', out_degree FROM degrees)
GROUP BY direction, degree"""

WANTED_PAGES = f"""WITH {_DEGREE_CTES},
asks AS (SELECT src, dst, count(*) AS links, min(added_at) AS added FROM red WHERE src IN (FROM pages) GROUP BY ALL)
SELECT dst AS target, sum(links)::BIGINT AS links, count(*) AS linking_pages,
       sum(coalesce(old_rank, 0)) AS linking_rank, min(added) AS first_added
FROM asks LEFT JOIN prior_ranks ON page = src GROUP BY dst"""

_NORMALIZED_NAME_TEMPLATE = f"translate(replace(replace({{}}, ',', ''), '_', ''), '{ascii_uppercase}', '{ascii_lowercase}')"

LINK_REPAIRS = f"""WITH {_DEGREE_CTES},
missing AS (SELECT dst AS target, count(*) AS links FROM red GROUP BY dst),
shortened AS MATERIALIZED (
  SELECT name, place, substr(name, 1, place - 1) || substr(name, place + 1) AS rest
  FROM (SELECT name, unnest(generate_series(1, length(name))) AS place
        FROM (SELECT page AS name FROM pages UNION ALL SELECT target FROM missing))),
near AS (
  SELECT target, page, 'spelling' AS reason
  FROM missing JOIN pages ON {_NORMALIZED_NAME_TEMPLATE.format("target")} = {_NORMALIZED_NAME_TEMPLATE.format("page")}
  UNION ALL SELECT name, rest, 'typo' FROM shortened
  UNION ALL SELECT rest, name, 'typo' FROM shortened
  UNION ALL SELECT a.name, b.name, 'typo' FROM shortened a JOIN shortened b USING (place, rest))
SELECT target, page, min(reason) AS reason, links
FROM near JOIN missing USING (target) JOIN pages USING (page) GROUP BY ALL"""

MUTUAL_LINKS = f"""WITH {WIKI_CTES}, pairs AS (SELECT src, dst, count(*) AS links FROM edges GROUP BY ALL)
SELECT there.src AS page_a, there.dst AS page_b, there.links AS a_to_b, back.links AS b_to_a
FROM pairs there JOIN pairs back ON back.src = there.dst AND back.dst = there.src WHERE there.src < there.dst"""

COCITED_PAGES = f"""WITH {WIKI_CTES},
pairs AS (SELECT a.dst AS page, b.dst AS related, count(*) AS shared
          FROM simple_edges a JOIN simple_edges b ON a.src = b.src AND a.dst <> b.dst GROUP BY ALL)
SELECT page, (row_number() OVER (PARTITION BY page ORDER BY shared DESC, related))::INT AS position, related, shared
FROM pairs WHERE shared >= 2 QUALIFY position <= 5"""

PAGE_TRIANGLES = f"""WITH {WIKI_CTES},
rising AS (FROM neighbours WHERE src < dst),
corners AS MATERIALIZED (
  SELECT unnest([a.src, a.dst, b.dst]) AS corner
  FROM rising a JOIN rising b ON b.src = a.dst JOIN rising c ON c.src = a.src AND c.dst = b.dst)
SELECT *, if(neighbours < 2, 0, 2 * triangles / (neighbours * (neighbours - 1))) AS clustering
FROM (SELECT page, (SELECT count(*) FROM neighbours WHERE src = page) AS neighbours,
                   (SELECT count(*) FROM corners WHERE corner = page) AS triangles
      FROM pages)"""
