"""DuckDB reference queries for `linkloom.queries.ranks`."""

from linkloom.queries.inputs_sql import WIKI_CTES, build_rank_ctes

PAGE_RANKS = f"WITH {WIKI_CTES}, {build_rank_ctes()} SELECT page, rank FROM r8"

RANK_REPORT = f"{PAGE_RANKS} WHERE rank >= 5e0 / n"

_WARM_START_CTES = f"""{WIKI_CTES}, scored AS (FROM pages LEFT JOIN prior_ranks USING (page)),
{build_rank_ctes(pages="scored", start="coalesce(old_rank, 1e0 / n)")}"""

RANKS_AFTER_ONE_UPDATE = f"WITH {_WARM_START_CTES} SELECT page, old_rank, rank FROM scored JOIN r1 USING (page)"

REPORT_CHANGES = f"""WITH {WIKI_CTES}, {build_rank_ctes()}
SELECT page, r1.rank AS first_rank, r8.rank AS last_rank,
       CASE WHEN r1.rank < 5e0 / n THEN 'entered' WHEN r8.rank < 5e0 / n THEN 'left' ELSE 'stayed' END AS status
FROM r1 JOIN r8 USING (page, n) WHERE greatest(r1.rank, r8.rank) >= 5e0 / n"""

EVERY_ITERATION = " UNION ALL ".join(
    f"SELECT {step} AS iteration, page, rank FROM r{step}" for step in range(9)
)

RANK_MASS_BY_ITERATION = f"""WITH {WIKI_CTES}, {build_rank_ctes()}
SELECT iteration, sum(rank) AS total_rank, sum(if(page IN (SELECT src FROM edges), 0, rank)) AS dangling_rank,
       max(rank) AS top_rank, sum(abs(rank - earlier)) AS total_change
FROM (SELECT *, lag(rank) OVER (PARTITION BY page ORDER BY iteration) AS earlier FROM ({EVERY_ITERATION}))
GROUP BY iteration"""

CONVERGED_RANKS = f"""WITH RECURSIVE {WIKI_CTES}, {build_rank_ctes(updates=0)},
run AS (
  SELECT 0 AS iterations, page, n, rank, 1e0 AS change FROM r0
  UNION ALL
  SELECT iterations + 1, page, n, next_rank, sum(abs(next_rank - rank)) OVER ()
  FROM (SELECT *, 0.15e0 / n + 0.85e0 * coalesce(received, 0) AS next_rank
        FROM run LEFT JOIN (SELECT dst AS page, sum(rank / degree) AS received
                            FROM r_edges JOIN run ON page = src GROUP BY dst) USING (page)
        WHERE change >= 1e-6))
SELECT page, rank, iterations FROM run WHERE change < 1e-6"""

_DANGLING_MASS = "(SELECT coalesce(sum(rank), 0) FROM {before} WHERE page NOT IN (SELECT src FROM edges))"

RANKS_AS_PROBABILITIES = f"""WITH {WIKI_CTES}, {build_rank_ctes(base=f"0.15e0 / n + 0.85e0 * {_DANGLING_MASS} / n")}
SELECT page, rank FROM r8"""

_TOPIC_UPDATE_CTES = ",\n".join(f"""t{step + 1} AS (
  SELECT topic, page, sum(part) AS rank
  FROM (SELECT topic, dst AS page, 0.85e0 * rank / degree AS part FROM t{step} JOIN r_edges ON src = page
        UNION ALL SELECT topic, page, 0.15e0 * rank FROM t0)
  GROUP BY ALL)""" for step in range(8))

TOPIC_RANKS = f"""WITH {WIKI_CTES}, {build_rank_ctes(updates=0)},
t0 AS (SELECT topic, page, 1e0 / count(*) OVER (PARTITION BY topic) AS rank
       FROM (SELECT DISTINCT * FROM topic_portals WHERE page IN (FROM pages))),
{_TOPIC_UPDATE_CTES}
FROM t8"""

_DAMPING_PERCENTS = (50, 70, 85, 95)
_DAMPING_SWEEP_CTES = ",\n".join(
    build_rank_ctes(f"d{p}_", base=f"{100 - p}e-2 / n", damping=f"{p}e-2")
    for p in _DAMPING_PERCENTS
)

RANKS_BY_DAMPING = f"WITH {WIKI_CTES}, {_DAMPING_SWEEP_CTES} " + " UNION ALL ".join(
    f"SELECT {percent} AS damping_percent, page, rank FROM d{percent}_8"
    for percent in _DAMPING_PERCENTS
)

FORWARD_AND_REVERSE_RANKS = f"""WITH {WIKI_CTES}, turned AS (SELECT dst AS src, src AS dst FROM edges),
{build_rank_ctes()}, {build_rank_ctes("t", edges="turned")}
SELECT page, r8.rank, t8.rank AS reverse_rank, t8.rank / r8.rank AS ratio FROM r8 JOIN t8 USING (page)"""

TRUSTED_SHARES = f"""WITH {WIKI_CTES},
judged AS (SELECT page, (page IN (SELECT page FROM page_labels WHERE NOT is_spam))::DOUBLE AS trust FROM pages),
{build_rank_ctes()}, {build_rank_ctes("t", "judged", start="trust / n", base="0.15e0 * trust / n")}
SELECT page, r8.rank, t8.rank AS trusted_rank, t8.rank / r8.rank AS trusted_share FROM r8 JOIN t8 USING (page)"""

_HITS_UPDATE_CTES = ",\n".join(
    f"""a{step + 1} AS (SELECT dst AS page, sum(score) / sum(sum(score)) OVER () AS score
       FROM simple_edges JOIN h{step} ON page = src GROUP BY dst),
h{step + 1} AS (SELECT src AS page, sum(score) / sum(sum(score)) OVER () AS score
       FROM simple_edges JOIN a{step + 1} ON page = dst GROUP BY src)"""
    for step in range(8)
)

HUBS_AND_AUTHORITIES = f"""WITH {WIKI_CTES}, h0 AS (SELECT page, 1e0 AS score FROM pages), {_HITS_UPDATE_CTES}
SELECT page, coalesce(h8.score, 0) AS hub, coalesce(a8.score, 0) AS authority
FROM pages LEFT JOIN h8 USING (page) LEFT JOIN a8 USING (page)"""

_QUARTER_ENDS = {1: "2024-04-01", 2: "2024-07-01", 3: "2024-10-01", 4: "2025-01-01"}
_QUARTERLY_RANK_CTES = ",\n".join(
    build_rank_ctes(
        f"q{quarter}_",
        edges=f"(FROM edges WHERE added_at IS NULL OR added_at < TIMESTAMPTZ '{end} 00:00:00Z')",
    )
    for quarter, end in _QUARTER_ENDS.items()
)

QUARTERLY_REPORTS = f"WITH {WIKI_CTES}, {_QUARTERLY_RANK_CTES} " + " UNION ALL ".join(
    f"SELECT {quarter} AS quarter, page, rank FROM q{quarter}_8 WHERE rank >= 5e0 / n"
    for quarter in _QUARTER_ENDS
)

REFRESHED_SCORES = f"""WITH {_WARM_START_CTES}
SELECT page, CASE WHEN rank IS NULL THEN 'delete' WHEN old_rank IS NULL THEN 'insert' ELSE 'update' END AS change,
       old_rank, rank
FROM prior_ranks FULL JOIN r8 USING (page)"""
