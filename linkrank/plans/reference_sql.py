"""The named queries stated in SQL for DuckDB, as an independent check.

Each constant computes, over views named like the tables (``wiki_lines``,
``rank_state_lines``, ``corpus_files``), the rows its query in
:mod:`linkrank.plans.queries` returns. They are written the obvious,
unscalable way (global windows, recursive-free chains of rounds) on
purpose: they state what the result is, and the tests compare the Spark
plans against them.

DuckDB's regular expressions let ``.`` match CR and other terminators, so
the patterns spell out the excluded characters that ``.`` excludes in Java.
"""

from __future__ import annotations

_ANY = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_TITLE = f"<title>({_ANY}+?)</title>"
_LINK = rf"\[\[{_ANY}*?\]\]"

_BASE = f"""
WITH lines AS (
  SELECT DISTINCT line_no, coalesce(line, '') AS line FROM wiki_lines
), parsed AS (
  SELECT line_no, line,
         regexp_extract_all(line, '{_TITLE}', 1) AS titles,
         regexp_extract_all(line, '{_LINK}', 0) AS spans
  FROM lines
), cleaned AS (
  SELECT *, list_filter(list_transform(spans, lambda s: replace(replace(s, '[[', ''), ']]', '')),
                        lambda s: s <> '') AS links
  FROM parsed
), titled AS (
  SELECT c.line_no, r.i::INTEGER AS title_idx, c.titles[r.i + 1] AS page, c.links
  FROM cleaned c, unnest(range(len(c.titles))) AS r(i)
), graph AS (
  SELECT page, arg_max(links, line_no) AS links FROM titled GROUP BY page
), edges AS (
  SELECT g.page AS src, r.i::INTEGER AS idx, g.links[r.i + 1] AS dst, len(g.links)::BIGINT AS out_degree
  FROM graph g, unnest(range(len(g.links))) AS r(i)
), resolved AS (
  SELECT * FROM edges WHERE dst IN (SELECT page FROM graph)
), n AS (
  SELECT count(DISTINCT line_no)::BIGINT AS n_pages FROM lines WHERE line <> ''
), indeg AS (
  SELECT g.page, count(r.src)::BIGINT AS in_links, count(DISTINCT r.src)::BIGINT AS in_sources
  FROM graph g LEFT JOIN resolved r ON r.dst = g.page GROUP BY g.page
)"""


def _rounds(k: int, start: str = "SELECT page, 1.0::DOUBLE / (SELECT n_pages FROM n) AS rank FROM graph",
            pages: str = "graph", edges: str = "resolved") -> str:
    parts = [f", r0 AS MATERIALIZED ({start})"]
    for i in range(1, k + 1):
        parts.append(
            f""", r{i} AS MATERIALIZED (
  SELECT g.page, 0.85::DOUBLE * coalesce(s.inbound, 0.0::DOUBLE) + 0.15::DOUBLE AS rank
  FROM {pages} g LEFT JOIN (
    SELECT e.dst, sum(p.rank / e.out_degree) AS inbound
    FROM {edges} e JOIN r{i - 1} p ON e.src = p.page GROUP BY e.dst
  ) s ON s.dst = g.page)"""
        )
    return "".join(parts)


# Ties within a relative 1e-12 are ordered by page. Buckets stand in for the exact rule here: they
# part two tied ranks that lie on either side of a bucket's edge, about one pair in ten thousand.
_ORDER = "floor(ln(rank) * 1e12 + 0.4142) DESC, page"

_TITLES = "SELECT line_no, r.i::INTEGER AS idx, titles[r.i + 1] AS title FROM parsed, unnest(range(len(titles))) AS r(i)"

NONEMPTY_LINES_SQL = _BASE + " SELECT line_no, line FROM lines WHERE line <> ''"
COUNT_PAGES_SQL = _BASE + " SELECT n_pages FROM n"
EXTRACT_TITLES_SQL = _BASE + " " + _TITLES
EXTRACT_LINKS_SQL = _BASE + (
    " SELECT line_no, r.i::INTEGER AS idx, spans[r.i + 1] AS raw_link FROM parsed, unnest(range(len(spans))) AS r(i)"
)
CLEAN_LINKS_SQL = _BASE + (
    " SELECT line_no, r.i::INTEGER AS idx, links[r.i + 1] AS link FROM cleaned, unnest(range(len(links))) AS r(i)"
)
PAGE_LINKS_SQL = _BASE + " SELECT line_no, title_idx, page, links FROM titled"
LINK_GRAPH_SQL = _BASE + " SELECT page, links FROM graph"
OUT_DEGREE_SQL = _BASE + " SELECT page, len(links)::BIGINT AS out_degree FROM graph"
LINK_EDGES_SQL = _BASE + " SELECT src, idx, dst, out_degree FROM edges"
DANGLING_PAGES_SQL = _BASE + " SELECT page FROM graph WHERE len(links) = 0"
RESOLVE_LINKS_SQL = _BASE + " SELECT src, idx, dst, out_degree FROM resolved"
MISSING_LINK_TARGETS_SQL = _BASE + """
SELECT dst AS target, count(*)::BIGINT AS n_links, count(DISTINCT src)::BIGINT AS n_sources
FROM edges WHERE dst NOT IN (SELECT page FROM graph) GROUP BY dst"""
_KEY = "lower(trim(regexp_replace(split_part(split_part({0}, '|', 1), '#', 1), '[ _\\t]+', ' ', 'g')))"
_PAGE_KEY = "lower(trim(regexp_replace({0}, '[ _\\t]+', ' ', 'g')))"
NEAR_MISS_LINKS_SQL = _BASE + f"""
, missing AS (
  SELECT dst AS target, count(*)::BIGINT AS n_links, count(DISTINCT src)::BIGINT AS n_sources
  FROM edges WHERE dst NOT IN (SELECT page FROM graph) GROUP BY dst)
SELECT m.target, g.page, m.n_links, m.n_sources
FROM missing m JOIN graph g ON {_KEY.format('m.target')} = {_PAGE_KEY.format('g.page')}
WHERE {_KEY.format('m.target')} <> ''"""
_NS = "CASE WHEN strpos({0}, ':') > 0 THEN split_part({0}, ':', 1) ELSE '' END"
NAMESPACE_LINK_MATRIX_SQL = _BASE + f"""
SELECT {_NS.format('src')} AS source_namespace, {_NS.format('dst')} AS target_namespace,
       count(*)::BIGINT AS links, count(*) FILTER (WHERE dst IN (SELECT page FROM graph))::BIGINT AS resolved_links
FROM edges GROUP BY 1, 2"""
IN_DEGREE_SQL = _BASE + " SELECT page, in_links, in_sources FROM indeg"
ORPHAN_PAGES_SQL = _BASE + """
SELECT page, len(links)::BIGINT AS out_degree FROM graph WHERE page NOT IN (SELECT dst FROM resolved)"""
SELF_LINKING_PAGES_SQL = _BASE + """
SELECT src AS page, count(*)::BIGINT AS self_links, any_value(out_degree) AS out_degree
FROM edges WHERE src = dst GROUP BY src"""
RECIPROCAL_LINK_PAIRS_SQL = _BASE + """
, c AS (SELECT src, dst, count(*)::BIGINT AS n FROM edges WHERE src <> dst GROUP BY src, dst)
SELECT a.src AS page_a, a.dst AS page_b, a.n AS links_a_to_b, b.n AS links_b_to_a
FROM c a JOIN c b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst"""
OUT_DEGREE_HISTOGRAM_SQL = _BASE + """
SELECT len(links)::BIGINT AS out_degree, count(*)::BIGINT AS pages FROM graph GROUP BY 1"""
GRAPH_PROFILE_SQL = _BASE + """
SELECT (SELECT count(*) FROM lines)::BIGINT AS lines,
       (SELECT n_pages FROM n) AS n_pages,
       (SELECT count(*) FROM graph)::BIGINT AS pages,
       (SELECT count(*) FROM edges)::BIGINT AS edges,
       (SELECT count(*) FROM resolved)::BIGINT AS resolved_edges,
       (SELECT count(*) FROM edges WHERE src = dst)::BIGINT AS self_links,
       (SELECT count(*) FROM graph WHERE len(links) = 0)::BIGINT AS dangling_pages,
       (SELECT count(*) FROM indeg WHERE in_links = 0)::BIGINT AS no_inbound_pages"""
MOST_LINKED_PAGES_SQL = _BASE + """
SELECT row_number() OVER (ORDER BY in_links DESC, page)::BIGINT AS position, page, in_links, in_sources
FROM indeg ORDER BY in_links DESC, page LIMIT 100"""
UNTITLED_LINK_LINES_SQL = _BASE + """
SELECT line_no, len(links)::BIGINT AS n_links FROM cleaned WHERE len(titles) = 0 AND len(links) > 0"""
DUPLICATE_TITLES_SQL = _BASE + f"""
SELECT title AS page, count(DISTINCT line_no)::BIGINT AS n_lines,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM ({_TITLES}) t GROUP BY title HAVING count(DISTINCT line_no) >= 2"""
MULTI_TITLE_LINES_SQL = _BASE + """
SELECT line_no, len(titles)::BIGINT AS n_titles, titles FROM parsed WHERE len(titles) >= 2"""
SPLIT_PAGE_LINES_SQL = _BASE + """
, s AS (
  SELECT line_no, titles, len(links) AS nl,
         lead(line_no) OVER w AS next_line_no, lead(len(titles)) OVER w AS next_titles,
         lead(len(links)) OVER w AS next_links
  FROM cleaned WINDOW w AS (ORDER BY line_no))
SELECT line_no, titles, next_line_no, next_links::BIGINT AS lost_links
FROM s WHERE len(titles) > 0 AND nl = 0 AND next_titles = 0 AND next_links > 0"""
REDELIVERED_LINES_SQL = """
SELECT line_no, count(*)::BIGINT AS copies FROM wiki_lines GROUP BY line_no HAVING count(*) >= 2"""
LATE_LINES_SQL = """
WITH l AS (SELECT DISTINCT line_no, fetched_at FROM wiki_lines),
s AS (SELECT line_no, fetched_at,
             min(fetched_at) OVER (ORDER BY line_no DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM l)
SELECT line_no, fetched_at, (epoch_us(fetched_at) - epoch_us(m))::BIGINT AS delay_us
FROM s WHERE fetched_at > m"""
FILE_PROFILE_SQL = _BASE + """
, per_line AS (
  SELECT DISTINCT w.line_no, w.file_id, c.line, len(c.titles) > 0 AS titled, len(c.links) AS nl
  FROM wiki_lines w JOIN cleaned c ON c.line_no = w.line_no)
SELECT f.file_id, f.path,
       count(p.line_no)::BIGINT AS lines,
       count(p.line_no) FILTER (WHERE p.line <> '')::BIGINT AS nonempty_lines,
       count(p.line_no) FILTER (WHERE p.titled)::BIGINT AS titled_lines,
       coalesce(sum(p.nl), 0)::BIGINT AS links
FROM corpus_files f LEFT JOIN per_line p ON p.file_id = f.file_id GROUP BY f.file_id, f.path"""

INITIAL_RANKS_SQL = _BASE + _rounds(0) + " SELECT page, rank FROM r0"
RANK_CONTRIBUTIONS_SQL = _BASE + _rounds(0) + """
SELECT e.src, e.idx, e.dst, r.rank / e.out_degree AS share FROM edges e JOIN r0 r ON e.src = r.page"""
INBOUND_RANK_SQL = _BASE + _rounds(0) + """
SELECT e.dst AS page, sum(r.rank / e.out_degree) AS inbound FROM edges e JOIN r0 r ON e.src = r.page GROUP BY e.dst"""
RANK_STEP_SQL = _BASE + _rounds(1) + " SELECT page, rank FROM r1"
SORT_RANKING_SQL = _BASE + _rounds(1) + f"""
SELECT row_number() OVER (ORDER BY {_ORDER})::BIGINT AS position, page, rank FROM r1"""
PAGERANK_ROUNDS_SQL = _BASE + _rounds(10) + " SELECT page, rank FROM r10"
RANK_HISTORY_SQL = _BASE + _rounds(10) + " " + " UNION ALL ".join(
    f"SELECT page, {k} AS round, rank FROM r{k}" for k in range(11)
)
RANK_WIKI_CORPUS_SQL = _BASE + _rounds(10) + f"""
SELECT row_number() OVER (ORDER BY {_ORDER})::BIGINT AS position, page, rank FROM r10"""
WRITE_RANKING_SQL = RANK_WIKI_CORPUS_SQL
TOP_RANKED_PAGES_SQL = RANK_WIKI_CORPUS_SQL + f" ORDER BY {_ORDER} LIMIT 100"
RANK_MASS_SUMMARY_SQL = _BASE + _rounds(10) + """
SELECT count(*)::BIGINT AS pages, sum(rank) AS rank_sum, min(rank) AS rank_min, max(rank) AS rank_max,
       count(*) FILTER (WHERE abs(rank - 0.15) <= 1e-12 * 0.15)::BIGINT AS pages_at_base
FROM r10"""
RANK_BY_NAMESPACE_SQL = _BASE + _rounds(10) + """
, ns AS (SELECT CASE WHEN strpos(page, ':') > 0 THEN split_part(page, ':', 1) ELSE '' END AS namespace, page, rank
         FROM r10)
SELECT namespace, count(*)::BIGINT AS pages, sum(rank) AS rank_sum, max(rank) AS rank_max,
       arg_min(page, {'k': -floor(ln(rank) * 1e12 + 0.4142), 'p': page}) AS top_page
FROM ns GROUP BY namespace"""
RANK_REPORT_SQL = _BASE + _rounds(10) + f"""
SELECT row_number() OVER (ORDER BY floor(ln(r.rank) * 1e12 + 0.4142) DESC, r.page)::BIGINT AS position,
       r.page, r.rank,
       len(g.links)::BIGINT AS out_degree, i.in_links, i.in_sources, len(g.links) = 0 AS dangling
FROM r10 r JOIN graph g ON g.page = r.page JOIN indeg i ON i.page = r.page"""
STRONGEST_INBOUND_SOURCE_SQL = _BASE + _rounds(9) + """
, s AS (
  SELECT e.dst AS page, e.src AS source, r.rank * count(*) / any_value(e.out_degree) AS share
  FROM resolved e JOIN r9 r ON r.page = e.src GROUP BY e.dst, e.src, r.rank)
SELECT page, arg_min(source, {'k': -floor(ln(share) * 1e12 + 0.4142), 's': source}) AS source, max(share) AS share
FROM s GROUP BY page"""
ROUND_CHANGE_SQL = _BASE + _rounds(10) + ", lost AS (SELECT src, count(*) AS n FROM edges WHERE dst NOT IN (SELECT page FROM graph) GROUP BY src) " + " UNION ALL ".join(
    f"""SELECT {k} AS round, sum(a.rank) AS rank_sum, max(abs(a.rank - b.rank)) AS max_abs_change,
       sum(abs(a.rank - b.rank)) AS l1_change,
       coalesce(sum(b.rank) FILTER (WHERE len(g.links) = 0), 0.0) AS dangling_rank,
       coalesce(sum(CASE WHEN len(g.links) > 0 THEN b.rank * coalesce(l.n, 0) / len(g.links) ELSE 0.0 END), 0.0) AS lost_rank
FROM r{k} a JOIN r{k - 1} b ON a.page = b.page JOIN graph g ON g.page = a.page LEFT JOIN lost l ON l.src = a.page
HAVING count(*) > 0"""
    for k in range(1, 11)
)
BUILD_LINK_GRAPH_SQL = _BASE + " SELECT page, links, 1.0::DOUBLE / (SELECT n_pages FROM n) AS rank FROM graph"
WRITE_LINK_GRAPH_SQL = BUILD_LINK_GRAPH_SQL + """
WHERE strpos(page, chr(9)) = 0 AND strpos(page, chr(10)) = 0 AND strpos(page, chr(13)) = 0
  AND len(list_filter(links, lambda x: x = '' OR strpos(x, '@@@@@') > 0 OR strpos(x, chr(10)) > 0
      OR strpos(x, chr(13)) > 0 OR starts_with(x, '@') OR suffix(x, '@'))) = 0"""

_WRITABLE = """strpos(g.page, chr(9)) = 0 AND strpos(g.page, chr(10)) = 0 AND strpos(g.page, chr(13)) = 0
  AND len(list_filter(g.links, lambda x: x = '' OR strpos(x, '@@@@@') > 0 OR strpos(x, chr(10)) > 0
      OR strpos(x, chr(13)) > 0 OR starts_with(x, '@') OR suffix(x, '@'))) = 0"""
RANK_STATE_ROUNDS_SQL = _BASE + _rounds(10) + " " + " UNION ALL ".join(
    f"SELECT g.page, {k} AS round, g.links, r.rank FROM graph g JOIN r{k} r ON r.page = g.page WHERE {_WRITABLE}"
    for k in range(11)
)

_STATE = r"""
WITH d AS (SELECT DISTINCT line_no, part_file, line FROM rank_state_lines),
t AS (SELECT line_no, part_file, line,
             CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS x FROM d),
p AS (SELECT *, strpos(x, chr(9)) AS tab FROM t),
q AS (SELECT *, CASE WHEN tab > 0 THEN left(x, tab - 1) ELSE '' END AS page,
             CASE WHEN tab > 0 THEN substr(x, tab + 1) ELSE '' END AS rest FROM p),
s AS (SELECT *, length(rest) - strpos(reverse(rest), '#####') - 3 AS cut FROM q),
u AS (SELECT *, CASE WHEN strpos(rest, '#####') > 0 THEN substr(rest, cut + 5) END AS rank_text,
             CASE WHEN strpos(rest, '#####') > 0 THEN left(rest, cut - 1) END AS links_text FROM s),
v AS (SELECT *, regexp_replace(rank_text, '^\s+|\s+$', '', 'g') AS rank_trim FROM u),
c AS (SELECT *, CASE
        WHEN x = '' THEN 'empty'
        WHEN tab = 0 THEN 'no_tab'
        WHEN page = '' THEN 'no_page'
        WHEN strpos(rest, '#####') = 0 THEN 'no_rank'
        WHEN strpos(rank_text, '#') > 0
             OR NOT regexp_full_match(rank_trim, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             OR NOT isfinite(TRY_CAST(rank_trim AS DOUBLE)) THEN 'bad_rank'
      END AS reason FROM v),
ok AS (SELECT line_no, part_file, page,
              CASE WHEN links_text = '' THEN []::VARCHAR[] ELSE string_split(links_text, '@@@@@') END AS links,
              CAST(rank_trim AS DOUBLE) AS rank
       FROM c WHERE reason IS NULL),
state AS (SELECT page, arg_max(links, line_no) AS links, arg_max(rank, line_no) AS rank FROM ok GROUP BY page)"""

READ_LINK_GRAPH_SQL = _STATE + " SELECT page, links, rank FROM state"
VALIDATE_STATE_LINES_SQL = _STATE + """
SELECT line_no, part_file, reason FROM c WHERE reason IS NOT NULL
UNION ALL
SELECT o.line_no, o.part_file, 'superseded' FROM ok o
WHERE o.line_no < (SELECT max(line_no) FROM ok k WHERE k.page = o.page)"""
SORT_STATE_RANKING_SQL = _STATE + """
SELECT row_number() OVER (ORDER BY rank DESC, page)::BIGINT AS position, page, rank FROM state"""
RESUME_RANKING_FROM_STATE_SQL = _STATE + """
, spages AS (SELECT page FROM state),
sedges AS (SELECT s.page AS src, l.dst, len(s.links)::BIGINT AS out_degree
           FROM state s, unnest(s.links) AS l(dst) WHERE l.dst IN (SELECT page FROM state))
""" + _rounds(6, start="SELECT page, rank FROM state", pages="spages", edges="sedges") + f"""
SELECT row_number() OVER (ORDER BY {_ORDER})::BIGINT AS position, page, rank FROM r6"""

# Variants whose result equals another query's.
RANK_SELECTED_FILES_SQL = RANK_WIKI_CORPUS_SQL
RESUME_INTERRUPTED_RANKING_SQL = RANK_WIKI_CORPUS_SQL
INCREMENTAL_RANK_REFRESH_SQL = RANK_WIKI_CORPUS_SQL
STREAM_COUNT_PAGES_SQL = COUNT_PAGES_SQL
STREAM_MISSING_TARGETS_SQL = MISSING_LINK_TARGETS_SQL
STREAM_LINK_GRAPH_UPSERT_SQL = _BASE + """
SELECT page, arg_max(links, line_no) AS links, max(line_no) AS line_no FROM titled GROUP BY page"""
DAILY_ARRIVALS_SQL = """
WITH l AS (SELECT DISTINCT line_no, fetched_at FROM wiki_lines),
s AS (SELECT line_no, fetched_at,
             fetched_at > min(fetched_at) OVER (ORDER BY line_no DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late
      FROM l),
per_rows AS (SELECT fetched_at::DATE AS day, count(*)::BIGINT AS rows FROM wiki_lines GROUP BY 1),
per_lines AS (SELECT fetched_at::DATE AS day, count(*)::BIGINT AS lines,
                     count(*) FILTER (WHERE late)::BIGINT AS late_lines FROM s GROUP BY 1)
SELECT r.day, r.rows, l.lines, l.late_lines FROM per_rows r JOIN per_lines l ON l.day = r.day"""

# Both rankings of the movers report: lines fetched before the cutoff, and all lines.
_BEFORE_SQL = RANK_WIKI_CORPUS_SQL.replace(
    "FROM wiki_lines", "FROM wiki_lines WHERE fetched_at < TIMESTAMP '2026-11-15 00:00:00'", 1
)
RANK_MOVERS_SQL = f"""
SELECT coalesce(b.page, a.page) AS page, b.position AS position_before, a.position AS position_after,
       b.rank AS rank_before, a.rank AS rank_after, b.position - a.position AS moved
FROM ({_BEFORE_SQL}) b FULL OUTER JOIN ({RANK_WIKI_CORPUS_SQL}) a ON a.page = b.page"""
