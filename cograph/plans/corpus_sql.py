"""SQL statements of what the corpus queries return, for DuckDB over the stored tables.

Each constant states in plain SQL what the query of the same purpose in
:mod:`cograph.plans.corpus_queries`, :mod:`cograph.plans.jobs` or
:mod:`cograph.plans.reports` returns, with the tables registered as views
under their names. The tests compare the Spark queries with them.
"""

# Unicode White_Space characters, as a regular-expression class.
_WHITE_SPACE = (
    r"[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

CORPUS_LINES_SQL = """
SELECT split_part(regexp_extract(file_path, '[^/]*$'), '.', 1) AS source,
       file_path,
       line_no,
       CASE WHEN ends_with(text, chr(13)) THEN left(text, length(text) - 1) ELSE text END AS text
FROM book_lines
QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY arrived_at, line_id) = 1
"""

DICTIONARY_TERMS_SQL = f"""
SELECT DISTINCT term FROM (
  SELECT regexp_replace(regexp_replace(raw_term, '^\\x{{FEFF}}', ''),
                        '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g') AS term
  FROM name_list
) WHERE term IS NOT NULL AND term <> ''
"""

TAGGED_LINES_SQL = f"""
WITH lines AS ({CORPUS_LINES_SQL}),
terms AS ({DICTIONARY_TERMS_SQL}),
pattern AS (SELECT string_agg(regexp_escape(term), '|' ORDER BY length(term) DESC, term) AS p FROM terms)
SELECT * FROM (
  SELECT source, file_path, line_no, regexp_extract_all(text, (SELECT p FROM pattern)) AS mentions
  FROM lines WHERE text IS NOT NULL AND text <> ''
) WHERE len(mentions) > 0
"""

SORTED_TAGGED_LINES_SQL = f"""
SELECT source, file_path, line_no, list_sort(mentions) AS mentions FROM ({TAGGED_LINES_SQL})
"""

DISTINCT_LINE_MENTIONS_SQL = f"""
SELECT source, file_path, line_no, list_sort(list_distinct(mentions)) AS mentions FROM ({TAGGED_LINES_SQL})
"""

LINE_PAIRS_SQL = f"""
WITH names AS (SELECT DISTINCT file_path, line_no, unnest(mentions) AS name FROM ({TAGGED_LINES_SQL}))
SELECT a.file_path, a.line_no, a.name AS src, b.name AS dst
FROM names a JOIN names b USING (file_path, line_no)
WHERE a.name <> b.name
"""

PAIR_COUNTS_SQL = f"""
WITH tagged AS ({TAGGED_LINES_SQL}),
names AS (SELECT DISTINCT file_path, line_no, unnest(mentions) AS name FROM tagged)
SELECT a.name AS src, b.name AS dst, count(*)::BIGINT AS cnt
FROM names a JOIN names b USING (file_path, line_no)
WHERE a.name <> b.name
GROUP BY ALL
"""

NAME_STRENGTH_SQL = f"""
SELECT src AS id, sum(cnt)::BIGINT AS strength FROM ({PAIR_COUNTS_SQL}) GROUP BY src
"""

WEIGHTED_EDGES_SQL = f"""
WITH c AS ({PAIR_COUNTS_SQL})
SELECT src, dst, cnt, cnt / sum(cnt) OVER (PARTITION BY src) AS weight FROM c
"""

WEIGHTED_EDGES_FOUR_DECIMALS_SQL = f"""
WITH c AS ({PAIR_COUNTS_SQL}), s AS (SELECT src, sum(cnt) AS t FROM c GROUP BY src)
SELECT src, dst, cnt, ((20000 * cnt + t) // (2 * t)) / 10000.0 AS weight FROM c JOIN s USING (src)
"""

STARTING_SCORES_SQL = f"""
SELECT DISTINCT src AS id, 1.0::DOUBLE AS score FROM ({PAIR_COUNTS_SQL})
"""

NAME_ORDINALS_SQL = f"""
SELECT id, row_number() OVER (ORDER BY id)::BIGINT AS ordinal
FROM (SELECT DISTINCT src AS id FROM ({PAIR_COUNTS_SQL}))
"""

PAGERANK_SCORES_SQL = f"""
WITH RECURSIVE edges AS ({WEIGHTED_EDGES_SQL}),
pr(step, id, score) AS (
  SELECT 0, src, 1.0::DOUBLE FROM edges GROUP BY src
  UNION ALL
  SELECT step + 1, x.id, 0.15 + 0.85 * sum(x.c)
  FROM (
    SELECT p.step, unnest([{{'id': e.dst, 'c': p.score * e.weight}}, {{'id': p.id, 'c': 0.0}}]) AS x
    FROM pr p LEFT JOIN edges e ON e.src = p.id
    WHERE p.step < 15
  )
  GROUP BY step, x.id
)
SELECT id, score FROM pr WHERE step = 15 AND id IS NOT NULL
"""

MENTION_TOTALS_BY_SOURCE_SQL = f"""
WITH tagged AS ({TAGGED_LINES_SQL})
SELECT source, name, count(DISTINCT (file_path, line_no))::BIGINT AS lines, count(*)::BIGINT AS mentions
FROM (SELECT source, file_path, line_no, unnest(mentions) AS name FROM tagged)
GROUP BY source, name
"""

DICTIONARY_COVERAGE_SQL = f"""
WITH tagged AS ({TAGGED_LINES_SQL}),
terms AS ({DICTIONARY_TERMS_SQL}),
hits AS (
  SELECT name AS term, count(DISTINCT (file_path, line_no))::BIGINT AS lines, count(*)::BIGINT AS mentions
  FROM (SELECT file_path, line_no, unnest(mentions) AS name FROM tagged) GROUP BY name
),
vertices AS (SELECT DISTINCT src AS term FROM ({PAIR_COUNTS_SQL}))
SELECT t.term, coalesce(h.lines, 0)::BIGINT AS lines, coalesce(h.mentions, 0)::BIGINT AS mentions,
       v.term IS NOT NULL AS is_vertex
FROM terms t LEFT JOIN hits h USING (term) LEFT JOIN vertices v USING (term)
"""

STRONGEST_PAIRS_SQL = f"""
SELECT row_number() OVER (ORDER BY cnt DESC, src, dst)::BIGINT AS position, src AS a, dst AS b, cnt
FROM ({PAIR_COUNTS_SQL}) WHERE src < dst
QUALIFY position <= 100
"""

COUNT_LINES_VALID_SQL = r"""
WITH l AS (
  SELECT line_id, file_name, line_no, line,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM count_lines
)
SELECT file_name, line_no,
       regexp_extract(t, '^<([^<>,\t]+),([^<>,\t]+)>\t([0-9]+)$', 1) AS src,
       regexp_extract(t, '^<([^<>,\t]+),([^<>,\t]+)>\t([0-9]+)$', 2) AS dst,
       TRY_CAST(regexp_extract(t, '^<([^<>,\t]+),([^<>,\t]+)>\t([0-9]+)$', 3) AS BIGINT) AS cnt
FROM l
WHERE regexp_full_match(t, '<([^<>,\t]+),([^<>,\t]+)>\t([0-9]+)')
  AND src <> dst AND cnt IS NOT NULL
"""

MERGED_COUNT_FILES_SQL = f"""
SELECT src, dst, sum(cnt)::BIGINT AS cnt FROM ({COUNT_LINES_VALID_SQL}) GROUP BY src, dst
"""

BASKET_PAIR_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem
           WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL)
SELECT a.p AS src, b.p AS dst, count(*)::BIGINT AS cnt FROM d a JOIN d b USING (o) WHERE a.p <> b.p GROUP BY ALL
"""
