"""Common table expressions, in DuckDB SQL, that the statements of the exact results start from.

The statements follow the definitions as plainly as they can. They are for checking, not for speed.
"""

from __future__ import annotations

# White space, and a mention, with the character classes spelt out.
WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"
MENTION_PATTERN = r"\[\[[^\n\r\x{85}\x{2028}\x{2029}]+?\]\]"


def page_name_sql(title: str) -> str:
    """The page name of a title; null for an empty one."""
    return f"nullif(regexp_replace({title}, '{WHITESPACE_PATTERN}', '_', 'g'), '')"


def mention_target_sql(mention: str) -> str:
    """The target of a mention; null if nothing is left."""
    stop = f"coalesce(nullif(strpos({mention}, '#'), 0), nullif(strpos({mention}, '|'), 0), strpos({mention}, ']'))"
    return f"nullif(replace({page_name_sql(f'substr({mention}, 3, {stop} - 3)')}, ',', ''), '')"


def body_targets_sql(body: str) -> str:
    """The sorted distinct targets of a body."""
    mentions = f"regexp_extract_all(coalesce({body}, ''), '{MENTION_PATTERN}')"
    return f"list_sort(list_distinct(list_transform({mentions}, lambda m: {mention_target_sql('m')})))"


def namespace_sql(page: str) -> str:
    """The namespace of a page name."""
    return f"coalesce(nullif(regexp_extract({page}, '^(Category|File|Talk|Template|User):', 1), ''), 'Main')"


def build_dump_ctes(records: str = "dump_records") -> str:
    """`parsed`, `fields`, `mentions`, `pages`, `links` and `edges` of a table of (record_id, record_xml)."""
    return f"""
parsed AS (
  SELECT *, {page_name_sql("title")} AS page
  FROM (SELECT *, regexp_extract(record_xml, '(?s)<title>(.*?)</title>', 1) AS title,
               regexp_extract(record_xml, '(?s)<text[^>]*>(.*?)</text>', 1) AS body
        FROM {records})),
fields AS MATERIALIZED (FROM parsed WHERE page IS NOT NULL),
mentions AS MATERIALIZED (
  SELECT *, {mention_target_sql("mention")} AS target
  FROM (SELECT record_id, generate_subscripts(found, 1)::INT AS mention_no, page, unnest(found) AS mention
        FROM (SELECT record_id, page, regexp_extract_all(body, '{MENTION_PATTERN}') AS found FROM fields))),
pages AS (SELECT DISTINCT page FROM fields),
links AS (SELECT DISTINCT record_id, page AS src, target AS dst FROM mentions WHERE target IS NOT NULL),
edges AS (FROM links WHERE dst IN (FROM pages))"""


def build_rank_ctes(
    name: str = "r",
    pages: str = "pages",
    edges: str = "edges",
    *,
    start: str = "1e0 / n",
    base: str = "0.15e0 / n",
    damping: str = "0.85e0",
    count: str | None = None,
    updates: int = 8,
) -> str:
    """`<name>0` to `<name><updates>`, each (page, n, rank). In `base`, {before} stands for the last of them."""
    steps = [
        f"{name}_pages AS MATERIALIZED (SELECT *, (SELECT count(*) FROM {count or pages}) AS n FROM {pages})",
        f"{name}_edges AS MATERIALIZED (SELECT src, dst, count(*) OVER (PARTITION BY src) AS degree FROM {edges})",
        f"{name}0 AS (SELECT page, n, {start} AS rank FROM {name}_pages)",
    ]
    for step in range(updates):
        steps.append(
            f"""{name}{step + 1} AS MATERIALIZED (
  SELECT page, n, {base.format(before=f"{name}{step}")} + {damping} * coalesce(received, 0) AS rank
  FROM {name}_pages LEFT JOIN (SELECT dst AS page, sum(rank / degree) AS received
                               FROM {name}_edges JOIN {name}{step} ON page = src GROUP BY dst) USING (page))"""
        )
    return ",\n".join(steps)


DUMP_CTES = build_dump_ctes()

WIKI_CTES = """
pages AS (SELECT DISTINCT page FROM page_titles WHERE page IS NOT NULL),
edges AS MATERIALIZED (FROM page_links WHERE src IN (FROM pages) AND dst IN (FROM pages)),
simple_edges AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
neighbours AS (SELECT src, dst FROM simple_edges UNION SELECT dst, src FROM simple_edges)"""

EDITS_CTES = f"""
edits AS MATERIALIZED (
  SELECT *, {page_name_sql("title")} AS page, edit_kind = 'delete' AS deleted,
         {body_targets_sql("CASE WHEN edit_kind <> 'delete' THEN body END")} AS targets
  FROM (SELECT DISTINCT * FROM page_edits WHERE title <> '')),
last_edits AS (FROM edits QUALIFY row_number() OVER (PARTITION BY page ORDER BY edited_at DESC, edit_id DESC) = 1)"""

_LINE_LINKS = (
    "list_filter(string_split(line_text, chr(9))[2:], lambda link: link <> '') AS links"
)


def list_lines(table: str) -> str:
    """`lines`, the well-formed list lines of `table`, and `lists`, the greatest of each page."""
    return f"""
lines AS (SELECT *, split_part(line_text, chr(9), 1) AS page, {_LINE_LINKS} FROM {table} WHERE page <> ''),
lists AS (FROM lines QUALIFY row_number() OVER (PARTITION BY page ORDER BY line_text DESC) = 1)"""


STATE_CTES = rf"""
lines AS (
  SELECT *, split_part(line_text, ', ', 1) AS page, {_LINE_LINKS},
         try_cast(split_part(split_part(line_text, chr(9), 1), ' ', 2) AS DOUBLE) AS rank
  FROM state_lines WHERE regexp_matches(line_text, '^[^ \t]+, [0-9]+\.[0-9]+(E-[0-9]+)?\t')),
lists AS (FROM lines QUALIFY row_number() OVER (PARTITION BY page ORDER BY line_text DESC, line_id) = 1)"""
