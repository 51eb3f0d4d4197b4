"""DuckDB SQL that states what the report jobs return, used to test them.

Each constant runs over the catalogue tables registered as views under their own names.
DuckDB lower-cases two letters differently from Spark (which follows Java's full Unicode
rules): dotted capital I must give ``i`` plus U+0307 and a word-final capital sigma ``ς``,
so the token helper spells those two out before lower-casing.
"""

# Title tokens: lower-case, drop trailing ASCII whitespace, split at each ASCII whitespace.
TOKENS_CTE = r"""
tok AS (
  SELECT *, CASE WHEN title IS NULL THEN NULL
                 WHEN t = '' AND title <> '' THEN []::VARCHAR[]
                 ELSE regexp_split_to_array(t, '[ \t\n\x0B\f\r]') END AS tokens
  FROM (SELECT *, regexp_replace(
                    lower(regexp_replace(replace(title, 'İ', 'i' || chr(775)),
                                         '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')),
                    '[ \t\n\x0B\f\r]+\z', '') AS t
        FROM titles)
),
words AS (SELECT title_id, title_type, unnest(tokens) AS word FROM tok)
"""

NAMES_CTE = """
names AS (SELECT person_id, min(person_name) AS person_name, count(*) AS people_rows
          FROM people GROUP BY person_id)
"""


def _credit_counts(role: str, type_filter: str = "") -> str:
    where = f"AND t.title_type = '{type_filter}'" if type_filter else ""
    return f"""
WITH {NAMES_CTE.strip()},
matched AS (SELECT c.person_id, count(*) AS matches
            FROM credits c JOIN titles t ON c.title_id = t.title_id
            WHERE c.category = '{role}' {where} GROUP BY c.person_id)
SELECT CAST(m.matches * n.people_rows AS BIGINT) AS credit_count, n.person_name
FROM matched m JOIN names n ON m.person_id = n.person_id
"""


def _top_people(role: str, type_filter: str = "") -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY credit_count DESC, person_name ASC NULLS FIRST) AS INT) AS place,
       credit_count, person_name
FROM ({_credit_counts(role, type_filter)}) ORDER BY place LIMIT 10
"""


WORD_FREQUENCY_IN_MOVIES = f"""
WITH {TOKENS_CTE.strip()}
SELECT count(*) AS frequency, word FROM words WHERE title_type = 'movie' GROUP BY word
"""

ACTOR_CREDITS_ALL_TITLES = _credit_counts("actor")
PRODUCER_CREDITS_ALL_TITLES = _credit_counts("producer")
DIRECTOR_CREDITS_ALL_TITLES = _credit_counts("director")

RATED_MOVIES = """
SELECT r.rating, r.votes, t.title FROM ratings r JOIN titles t ON r.title_id = t.title_id
WHERE t.title_type = 'movie'
"""

# Ascending rating report over shorts, 15 rows: nulls first, NaN last.
BOTTOM_15_SHORTS_BY_RATING = """
SELECT CAST(row_number() OVER (ORDER BY k1, m, votes NULLS FIRST, label NULLS FIRST) AS INT) AS place,
       m AS measure, votes, label
FROM (SELECT CAST(r.rating AS DOUBLE) AS m, r.votes, t.title AS label,
             CASE WHEN r.rating IS NULL THEN 0 WHEN isnan(r.rating) THEN 2 ELSE 1 END AS k1
      FROM ratings r JOIN titles t ON r.title_id = t.title_id WHERE t.title_type = 'short')
ORDER BY place LIMIT 15
"""

TOP_30_WORDS_ALL_TITLES = f"""
WITH {TOKENS_CTE.strip()}
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, word) AS INT) AS place, frequency, word
FROM (SELECT count(*) AS frequency, word FROM words GROUP BY word) ORDER BY place LIMIT 30
"""

TOP_10_ACTORS_SERIES = _top_people("actor", "tvSeries")
TOP_10_ACTORS_EPISODES = _top_people("actor", "tvEpisode")
TOP_10_ACTORS_MOVIES = _top_people("actor", "movie")
TOP_10_PRODUCERS_ALL_TITLES = _top_people("producer")
TOP_10_DIRECTORS_MOVIES = _top_people("director", "movie")


def _rated(descending: bool, type_filter: str) -> str:
    where = f"WHERE t.title_type = '{type_filter}'" if type_filter else ""
    if descending:
        k1 = "CASE WHEN r.rating IS NULL THEN 2 WHEN isnan(r.rating) THEN 0 ELSE 1 END"
        m = "-CAST(r.rating AS DOUBLE)"
    else:
        k1 = "CASE WHEN r.rating IS NULL THEN 0 WHEN isnan(r.rating) THEN 2 ELSE 1 END"
        m = "CAST(r.rating AS DOUBLE)"
    return f"""
SELECT CAST(row_number() OVER (ORDER BY k1, m, votes NULLS FIRST, title NULLS FIRST) AS INT) AS place,
       rating, votes, title
FROM (SELECT r.rating, r.votes, t.title, {k1} AS k1, {m} AS m
      FROM ratings r JOIN titles t ON r.title_id = t.title_id {where})
ORDER BY place LIMIT 10
"""


TOP_10_RATED_MOVIES = _rated(True, "movie")
BOTTOM_10_RATED_TITLES = _rated(False, "")

# Base rows of every scope and analysis, and both sort directions as one key per row.
REPORT_BASE_CTES = f"""
{TOKENS_CTE.strip()},
{NAMES_CTE.strip()},
scopes(scope, ttype) AS (VALUES ('all', NULL), ('series', 'tvSeries'), ('episodes', 'tvEpisode'),
                                ('movies', 'movie'), ('shorts', 'short')),
base AS (
  SELECT s.scope, 'words' AS analysis, CAST(count(*) AS DOUBLE) AS measure,
         CAST(NULL AS INTEGER) AS votes, w.word AS label
  FROM words w JOIN scopes s ON s.ttype IS NULL OR w.title_type = s.ttype
  GROUP BY s.scope, w.word
  UNION ALL
  SELECT m.scope, m.analysis, CAST(m.matches * n.people_rows AS DOUBLE), CAST(NULL AS INTEGER), n.person_name
  FROM (SELECT s.scope, CASE c.category WHEN 'actor' THEN 'actors' WHEN 'producer' THEN 'producers'
                                        ELSE 'directors' END AS analysis,
               c.person_id, count(*) AS matches
        FROM credits c JOIN titles t ON c.title_id = t.title_id
             JOIN scopes s ON s.ttype IS NULL OR t.title_type = s.ttype
        WHERE c.category IN ('actor', 'producer', 'director')
        GROUP BY 1, 2, 3) m JOIN names n ON m.person_id = n.person_id
  UNION ALL
  SELECT s.scope, 'ratings', CAST(r.rating AS DOUBLE), r.votes, t.title
  FROM ratings r JOIN titles t ON r.title_id = t.title_id
       JOIN scopes s ON s.ttype IS NULL OR t.title_type = s.ttype
),
dirs(direction) AS (VALUES ('desc'), ('asc')),
keyed AS (
  SELECT b.*, d.direction,
         CASE WHEN d.direction = 'asc'
              THEN (CASE WHEN measure IS NULL THEN 0 WHEN isnan(measure) THEN 2 ELSE 1 END)
              ELSE (CASE WHEN measure IS NULL THEN 2 WHEN isnan(measure) THEN 0 ELSE 1 END) END AS k1,
         CASE WHEN d.direction = 'asc' THEN measure ELSE -measure END AS k2
  FROM base b CROSS JOIN dirs d
)
"""

ALL_FIFTY_REPORTS = f"""
WITH {REPORT_BASE_CTES.strip()}
SELECT scope, analysis, direction, place, measure, votes, label FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY scope, analysis, direction
                                    ORDER BY k1, k2, votes NULLS FIRST, label NULLS FIRST) AS INT) AS place
  FROM keyed)
WHERE place <= CASE WHEN analysis = 'words' THEN 30 ELSE 10 END
"""

STORED_REQUEST_REPORTS = f"""
WITH {REPORT_BASE_CTES.strip()},
req AS (
  SELECT request_id,
         CASE scope WHEN 'a' THEN 'all' WHEN 'f' THEN 'series' WHEN 'e' THEN 'episodes'
                    WHEN 'm' THEN 'movies' WHEN 's' THEN 'shorts' END AS scope,
         CASE analysis WHEN 'w' THEN 'words' WHEN 'c' THEN 'actors' WHEN 'p' THEN 'producers'
                       WHEN 'd' THEN 'directors' WHEN 'r' THEN 'ratings' END AS analysis,
         CASE WHEN regexp_full_match(show_num, '-?[0-9]+') THEN TRY_CAST(show_num AS INTEGER) END AS n0,
         show_num,
         CASE WHEN order_flag = 'a' THEN 'asc' ELSE 'desc' END AS direction
  FROM report_requests),
valid AS (
  SELECT request_id, scope, analysis, direction,
         CASE WHEN n0 IS NULL OR n0 < 1 THEN (CASE WHEN analysis = 'words' THEN 30 ELSE 10 END) ELSE n0 END AS n
  FROM req
  WHERE scope IS NOT NULL AND analysis IS NOT NULL AND (show_num IS NULL OR n0 IS NOT NULL))
SELECT request_id, place, measure, votes, label FROM (
  SELECT v.request_id, v.n, k.measure, k.votes, k.label,
         CAST(row_number() OVER (PARTITION BY v.request_id
                                 ORDER BY k.k1, k.k2, k.votes NULLS FIRST, k.label NULLS FIRST) AS INT) AS place
  FROM valid v JOIN keyed k ON k.scope = v.scope AND k.analysis = v.analysis AND k.direction = v.direction)
WHERE place <= n
"""

SCOPES_CTE = """
scopes(scope, ttype) AS (VALUES ('all', NULL), ('series', 'tvSeries'), ('episodes', 'tvEpisode'),
                                ('movies', 'movie'), ('shorts', 'short'))
"""

TITLE_TOKENS = f"""
WITH {TOKENS_CTE.strip()}
SELECT title_id, CAST(len(tokens) AS INTEGER) AS n_tokens, tokens FROM tok
"""

SMALLEST_NAME_PER_PERSON = """
SELECT person_id, min(person_name) AS person_name FROM people GROUP BY person_id
"""

CREDIT_ROWS_PER_CATEGORY = """
SELECT category, count(*) AS frequency FROM credits GROUP BY category
"""

ROWS_AND_IDS_PER_TITLE_TYPE = """
SELECT title_type, count(*) AS n_rows, count(DISTINCT title_id) AS n_ids FROM titles GROUP BY title_type
"""

WORD_FREQUENCY_ALL_SCOPES = f"""
WITH {TOKENS_CTE.strip()}, {SCOPES_CTE.strip()}
SELECT s.scope, w.word, count(*) AS frequency
FROM words w JOIN scopes s ON s.ttype IS NULL OR w.title_type = s.ttype
GROUP BY s.scope, w.word
"""

TOP_30_WORDS_PER_SCOPE = f"""
WITH {TOKENS_CTE.strip()}, {SCOPES_CTE.strip()},
wf AS (SELECT s.scope, w.word, count(*) AS frequency
       FROM words w JOIN scopes s ON s.ttype IS NULL OR w.title_type = s.ttype GROUP BY s.scope, w.word)
SELECT scope, place, word, frequency FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY scope ORDER BY frequency DESC, word) AS INTEGER) AS place FROM wf)
WHERE place <= 30
"""

_ROLE_SCOPE_COUNTS = f"""
{NAMES_CTE.strip()}, {SCOPES_CTE.strip()},
m AS (SELECT c.category AS role, s.scope, c.person_id, count(*) AS matches
      FROM credits c JOIN titles t ON c.title_id = t.title_id
           JOIN scopes s ON s.ttype IS NULL OR t.title_type = s.ttype
      WHERE c.category IN ('actor', 'producer', 'director') GROUP BY 1, 2, 3),
rc AS (SELECT m.role, m.scope, m.person_id, n.person_name,
              CAST(m.matches * n.people_rows AS BIGINT) AS credit_count
       FROM m JOIN names n ON m.person_id = n.person_id)
"""

CREDIT_COUNTS_ALL_ROLES_AND_SCOPES = f"""
WITH {_ROLE_SCOPE_COUNTS.strip()}
SELECT * FROM rc
"""

TOP_10_PEOPLE_PER_ROLE_AND_SCOPE = f"""
WITH {_ROLE_SCOPE_COUNTS.strip()}
SELECT role, scope, place, person_id, person_name, credit_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY role, scope
                                    ORDER BY credit_count DESC, person_name NULLS FIRST, person_id) AS INTEGER) AS place
  FROM rc)
WHERE place <= 10
"""

CREDITS_PER_ROLE_PER_PERSON = """
SELECT c.person_id, n.person_name,
       count(*) FILTER (WHERE category = 'actor') AS n_actor,
       count(*) FILTER (WHERE category = 'actress') AS n_actress,
       count(*) FILTER (WHERE category = 'self') AS n_self,
       count(*) FILTER (WHERE category = 'director') AS n_director,
       count(*) FILTER (WHERE category = 'producer') AS n_producer,
       count(*) FILTER (WHERE category = 'writer') AS n_writer,
       count(*) FILTER (WHERE category IS NULL OR category NOT IN
                        ('actor', 'actress', 'self', 'director', 'producer', 'writer')) AS n_other,
       count(*) AS n_total
FROM credits c LEFT JOIN (SELECT person_id, min(person_name) AS person_name FROM people GROUP BY 1) n
     ON c.person_id = n.person_id
GROUP BY c.person_id, n.person_name
"""

ACTOR_ROWS_AND_DISTINCT_TITLES = """
SELECT person_id, count(*) AS credit_rows, count(DISTINCT title_id) AS distinct_titles
FROM credits
WHERE category = 'actor' AND title_id IN (SELECT title_id FROM titles)
  AND person_id IN (SELECT person_id FROM people)
GROUP BY person_id
"""

CAST_AND_CREW_PER_TITLE = """
SELECT t.title_id, count(c.title_id) AS n_credits, count(DISTINCT c.person_id) AS n_people,
       count(c.title_id) FILTER (WHERE c.category IN ('actor', 'actress', 'self')) AS n_cast,
       count(c.title_id) FILTER (WHERE c.category = 'director') AS n_directors
FROM (SELECT DISTINCT title_id FROM titles) t LEFT JOIN credits c ON c.title_id = t.title_id
GROUP BY t.title_id
"""

MEAN_RATING_OF_ACTOR_TITLES = """
WITH tr AS (SELECT title_id, avg(CAST(rating AS DOUBLE)) AS r FROM ratings
            WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY title_id),
     pt AS (SELECT DISTINCT person_id, title_id FROM credits WHERE category = 'actor')
SELECT person_id, count(*) AS n_rated_titles, avg(r) AS avg_rating
FROM pt JOIN tr ON pt.title_id = tr.title_id GROUP BY person_id
"""

RATING_STATS_PER_TYPE = """
SELECT t.title_type, count(*) AS n_rows,
       count(*) FILTER (WHERE r.rating IS NOT NULL AND NOT isnan(r.rating)) AS n_scored,
       avg(CAST(r.rating AS DOUBLE)) FILTER (WHERE r.rating IS NOT NULL AND NOT isnan(r.rating)) AS avg_rating,
       min(r.rating) FILTER (WHERE r.rating IS NOT NULL AND NOT isnan(r.rating)) AS min_rating,
       max(r.rating) FILTER (WHERE r.rating IS NOT NULL AND NOT isnan(r.rating)) AS max_rating,
       CAST(sum(r.votes) AS BIGINT) AS total_votes
FROM ratings r JOIN titles t ON r.title_id = t.title_id
GROUP BY t.title_type
"""

RATING_BUCKETS_PER_TYPE = """
SELECT t.title_type, CAST(floor(r.rating) AS INTEGER) AS bucket, count(*) AS n_titles
FROM ratings r JOIN titles t ON r.title_id = t.title_id
WHERE r.rating IS NOT NULL AND NOT isnan(r.rating)
GROUP BY 1, 2
"""

TOP_10_TITLES_BY_CREDITS = """
SELECT CAST(row_number() OVER (ORDER BY n_credits DESC, title_id) AS INTEGER) AS place, title_id, title, n_credits
FROM (SELECT t.title_id, t.title, coalesce(c.n, 0) AS n_credits
      FROM (SELECT title_id, min(title) AS title FROM titles GROUP BY 1) t
           LEFT JOIN (SELECT title_id, count(*) AS n FROM credits GROUP BY 1) c ON t.title_id = c.title_id)
ORDER BY place LIMIT 10
"""

WORD_OCCURRENCES_AND_TITLE_ROWS = f"""
WITH {TOKENS_CTE.strip()},
r AS (SELECT row_number() OVER () AS rid, tokens FROM tok),
w AS (SELECT rid, unnest(tokens) AS word FROM r)
SELECT word, count(*) AS frequency, count(DISTINCT rid) AS title_rows FROM w GROUP BY word
"""

TITLES_WITHOUT_RATING = """
SELECT title_id, min(title_type) AS title_type FROM titles
WHERE title_id NOT IN (SELECT title_id FROM ratings) GROUP BY title_id
"""

RATINGS_OF_UNKNOWN_TITLES = """
SELECT title_id, rating, votes FROM ratings WHERE title_id NOT IN (SELECT title_id FROM titles)
"""

CREDITS_WITH_UNKNOWN_IDS = """
SELECT title_id, ordering, person_id, category, job, characters, reason FROM (
  SELECT c.*, CASE WHEN nt AND np THEN 'unknown_both' WHEN nt THEN 'unknown_title'
                   WHEN np THEN 'unknown_person' END AS reason
  FROM (SELECT *, title_id NOT IN (SELECT title_id FROM titles) AS nt,
                  person_id NOT IN (SELECT person_id FROM people) AS np FROM credits) c)
WHERE reason IS NOT NULL
"""

_REPEATED = """
SELECT '{table}' AS table_name, {key} AS id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM (SELECT {cols}, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY {key} HAVING sum(n) > 1
"""

REPEATED_KEYS = " UNION ALL ".join([
    _REPEATED.format(table="titles", key="title_id", cols="title_id, title_type, title"),
    _REPEATED.format(table="people", key="person_id", cols="person_id, person_name"),
    _REPEATED.format(table="ratings", key="title_id", cols="title_id, rating, votes"),
])

SHARED_NAMES = """
SELECT person_name, count(DISTINCT person_id) AS n_ids FROM people
WHERE person_name IS NOT NULL GROUP BY person_name HAVING count(DISTINCT person_id) >= 2
"""

_LATEST = """
SELECT title_id, rating, votes, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY updated_at DESC, received_at DESC,
                                        rating DESC NULLS LAST, votes DESC NULLS LAST) AS rn
  FROM rating_updates WHERE updated_at IS NOT NULL {extra})
WHERE rn = 1
"""

RATINGS_AS_OF_APRIL_2026 = _LATEST.format(
    extra="AND updated_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND received_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'")

UPSERTED_RATINGS = _LATEST.format(extra="") + """
UNION ALL
SELECT title_id, rating, votes, CAST(NULL AS TIMESTAMPTZ) AS updated_at FROM ratings
WHERE title_id NOT IN (SELECT title_id FROM rating_updates WHERE updated_at IS NOT NULL)
"""

RATING_CHANGES = """
SELECT title_id, updated_at, prev_rating, rating, votes FROM (
  SELECT *, lag(rating) OVER w AS prev_rating, row_number() OVER w AS rn
  FROM (SELECT DISTINCT * FROM rating_updates WHERE updated_at IS NOT NULL)
  WINDOW w AS (PARTITION BY title_id ORDER BY updated_at NULLS FIRST, received_at NULLS FIRST,
                                               rating NULLS FIRST, votes NULLS FIRST))
WHERE rn > 1 AND rating IS DISTINCT FROM prev_rating
"""

REFRESHES_PER_DAY = """
SELECT CAST(timezone('UTC', updated_at) AS DATE) AS day, count(*) AS n_updates, count(DISTINCT title_id) AS n_titles
FROM (SELECT DISTINCT * FROM rating_updates WHERE updated_at IS NOT NULL)
GROUP BY 1
"""

LATE_REFRESHES = """
SELECT title_id, updated_at, received_at, (epoch_us(received_at) - epoch_us(updated_at)) / 3600000000.0 AS lag_hours
FROM (SELECT DISTINCT * FROM rating_updates)
WHERE updated_at IS NOT NULL AND epoch_us(received_at) - epoch_us(updated_at) > 48 * 3600000000
"""

_FILE_NAME = "regexp_extract(file_path, '[^/]*$')"
_TABLE_OF_FILE = f"""CASE {_FILE_NAME} WHEN 'title.basics.tsv' THEN 'titles' WHEN 'name.basics.tsv' THEN 'people'
     WHEN 'title.principals.tsv' THEN 'credits' WHEN 'title.ratings.tsv' THEN 'ratings' END"""
_DELIVERY_COLUMNS = {
    "titles": [("title_id", "s"), ("title_type", "s"), ("title", "s")],
    "people": [("person_id", "s"), ("person_name", "s")],
    "credits": [("title_id", "s"), ("ordering", "i"), ("person_id", "s"), ("category", "s"), ("job", "s"),
                ("characters", "s")],
    "ratings": [("title_id", "s"), ("rating", "f"), ("votes", "i")],
}
_FILE_OF_TABLE = {"titles": "title.basics.tsv", "people": "name.basics.tsv",
                  "credits": "title.principals.tsv", "ratings": "title.ratings.tsv"}


def _parsed_delivery(table: str) -> str:
    """Reader rules, field by field: pieces between tabs, quote handling, empty as null, strict numbers."""
    cols = []
    opened = "FALSE"
    for i, (name, kind) in enumerate(_DELIVERY_COLUMNS[table], start=1):
        piece = f"p[{i}]"
        rest = f"array_to_string(p[{i}:], chr(9))"
        never_closes = f"(starts_with({piece}, '\"') AND strpos(substr({piece}, 2), '\"') = 0 AND NOT regexp_matches(substr({rest}, 2), '\"(\\t|\\z)'))"
        closed = f"(starts_with({piece}, '\"') AND length({piece}) >= 2 AND ends_with({piece}, '\"'))"
        value = (f"NULLIF(CASE WHEN {opened} THEN NULL WHEN {never_closes} THEN substr({rest}, 2) "
                 f"WHEN {closed} THEN substr({piece}, 2, length({piece}) - 2) ELSE {piece} END, '')")
        if kind == "i":
            value = f"CASE WHEN regexp_full_match({value}, '-?[0-9]+') THEN TRY_CAST({value} AS INTEGER) END"
        elif kind == "f":
            value = f"CASE WHEN regexp_full_match({value}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({value} AS FLOAT) END"
        cols.append(f"{value} AS {name}")
        opened = f"({opened} OR coalesce({never_closes}, FALSE))"
    return f"""
SELECT file_path, line_no, {', '.join(cols)}
FROM (SELECT file_path, line_no, string_split(ln, chr(9)) AS p
      FROM (SELECT file_path, line_no, regexp_replace(line, '\\r\\z', '') AS ln FROM tsv_lines
            WHERE {_FILE_NAME} = '{_FILE_OF_TABLE[table]}')
      WHERE line_no <> 1 AND ln <> '')
"""


DELIVERED_TITLES = _parsed_delivery("titles")
DELIVERED_PEOPLE = _parsed_delivery("people")
DELIVERED_CREDITS = _parsed_delivery("credits")
DELIVERED_RATINGS = _parsed_delivery("ratings")

ROWS_PER_DELIVERED_FILE = f"""
SELECT file_path, table_name, count(*) FILTER (WHERE line_no <> 1 AND regexp_replace(line, '\\r\\z', '') <> '') AS rows_loaded
FROM (SELECT *, {_TABLE_OF_FILE} AS table_name FROM tsv_lines)
WHERE table_name IS NOT NULL GROUP BY file_path, table_name
"""

ROWS_INGESTED_PER_FILE = f"""
SELECT file_path, table_name, rows_loaded AS rows_ingested FROM ({ROWS_PER_DELIVERED_FILE}) WHERE rows_loaded > 0
"""

MALFORMED_DELIVERED_LINES = f"""
SELECT file_path, line_no, line, reason FROM (
  SELECT file_path, line_no, line,
         CASE WHEN len(p) <> w THEN 'field_count'
              WHEN len(list_filter(p, lambda x: starts_with(x, '"'))) > 0 THEN 'quote'
              WHEN (table_name = 'credits' AND p[2] <> '' AND p[2] <> '\\N' AND NOT regexp_full_match(p[2], '-?[0-9]+'))
                OR (table_name = 'ratings' AND p[2] <> '' AND p[2] <> '\\N'
                    AND NOT regexp_full_match(p[2], '-?[0-9]+(\\.[0-9]+)?'))
                OR (table_name = 'ratings' AND p[3] <> '' AND p[3] <> '\\N' AND NOT regexp_full_match(p[3], '-?[0-9]+'))
              THEN 'bad_number' END AS reason
  FROM (SELECT *, string_split(regexp_replace(line, '\\r\\z', ''), chr(9)) AS p,
               CASE table_name WHEN 'titles' THEN 3 WHEN 'people' THEN 2 WHEN 'credits' THEN 6 ELSE 3 END AS w
        FROM (SELECT *, {_TABLE_OF_FILE} AS table_name FROM tsv_lines)
        WHERE table_name IS NOT NULL AND line_no <> 1 AND regexp_replace(line, '\\r\\z', '') <> ''))
WHERE reason IS NOT NULL
"""

CURRENT_REFRESH_PER_TITLE = """
SELECT title_id, rating, votes, updated_at, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY updated_at DESC, received_at DESC,
                                        rating DESC NULLS LAST, votes DESC NULLS LAST) AS rn
  FROM rating_updates WHERE updated_at IS NOT NULL)
WHERE rn = 1
"""

ON_TIME_REFRESHES_PER_DAY = """
SELECT CAST(date_trunc('day', timezone('UTC', updated_at)) AS TIMESTAMP) AS window_start,
       count(*) AS n_updates, count(DISTINCT title_id) AS n_titles
FROM (SELECT DISTINCT * FROM rating_updates
      WHERE updated_at IS NOT NULL AND epoch_us(received_at) - epoch_us(updated_at) <= 48 * 3600000000)
GROUP BY 1
"""

ON_TIME_REFRESHES_PER_CLOSED_DAY = f"""
SELECT * FROM ({ON_TIME_REFRESHES_PER_DAY})
WHERE window_start + INTERVAL 72 HOURS <= (SELECT max(updated_at) FROM rating_updates)
"""

QUARANTINED_REFRESHES = """
SELECT title_id, rating, votes, updated_at, received_at,
       CASE WHEN updated_at IS NULL THEN 'no_event_time' ELSE 'late' END AS reason
FROM rating_updates
WHERE updated_at IS NULL OR epoch_us(received_at) - epoch_us(updated_at) > 48 * 3600000000
"""

WORD_FREQUENCY_ALL_TITLES = f"""
WITH {TOKENS_CTE.strip()}
SELECT word, count(*) AS frequency FROM words GROUP BY word
"""

ACTOR_CREDITS_PER_PERSON_ID = f"""
WITH {NAMES_CTE.strip()},
matched AS (SELECT c.person_id, count(*) AS matches
            FROM credits c JOIN titles t ON c.title_id = t.title_id
            WHERE c.category = 'actor' GROUP BY c.person_id)
SELECT m.person_id, n.person_name, CAST(m.matches * n.people_rows AS BIGINT) AS credit_count
FROM matched m JOIN names n ON m.person_id = n.person_id
"""

PEOPLE_SHARING_TWO_TITLES = """
WITH m AS (SELECT DISTINCT title_id, person_id FROM credits)
SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS n_titles
FROM m a JOIN m b ON a.title_id = b.title_id AND a.person_id < b.person_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

# Components by min-label propagation over links of people sharing a title, keeping one
# current label per person and continuing while some label still decreases.
COLLABORATION_COMPONENTS = """
WITH RECURSIVE m AS (SELECT DISTINCT title_id, person_id FROM credits),
links AS (SELECT DISTINCT a.person_id AS src, b.person_id AS dst FROM m a JOIN m b
          ON a.title_id = b.title_id AND a.person_id <> b.person_id),
cc(person_id, label) USING KEY (person_id) AS (
  SELECT DISTINCT person_id, person_id FROM m
  UNION
  SELECT n.dst, n.label
  FROM (SELECT l.dst, min(c.label) AS label FROM cc c JOIN links l ON l.src = c.person_id GROUP BY l.dst) n
       JOIN recurring.cc r ON r.person_id = n.dst
  WHERE n.label < r.label)
SELECT person_id, label AS component_id FROM cc
"""

DISTANCES_FROM_HUB_PERSON = """
WITH RECURSIVE m AS (SELECT DISTINCT title_id, person_id FROM credits),
links AS (SELECT DISTINCT a.person_id AS src, b.person_id AS dst FROM m a JOIN m b ON a.title_id = b.title_id
          WHERE a.person_id <> b.person_id),
bfs(person_id, distance) AS (
  SELECT DISTINCT person_id, 0 FROM m WHERE person_id = 'nm0900000042'
  UNION
  SELECT l.dst, b.distance + 1 FROM bfs b JOIN links l ON l.src = b.person_id WHERE b.distance < 64)
SELECT person_id, CAST(min(distance) AS INTEGER) AS distance FROM bfs GROUP BY person_id
"""

# Building blocks of the reports.
SCOPE_ALL = "SELECT * FROM titles"
SCOPE_SERIES = "SELECT * FROM titles WHERE title_type = 'tvSeries'"
SCOPE_EPISODES = "SELECT * FROM titles WHERE title_type = 'tvEpisode'"
SCOPE_MOVIES = "SELECT * FROM titles WHERE title_type = 'movie'"
SCOPE_SHORTS = "SELECT * FROM titles WHERE title_type = 'short'"
ACTOR_CREDITS = "SELECT * FROM credits WHERE category = 'actor'"

_CREDITED = """
credited AS (SELECT c.title_id, c.category, c.person_id, p.person_name, t.title, t.title_type
             FROM credits c JOIN people p ON c.person_id = p.person_id JOIN titles t ON c.title_id = t.title_id)
"""

NAMED_ACTORS_ON_MOVIES = f"""
WITH {_CREDITED.strip()}
SELECT person_id, person_name FROM credited WHERE category = 'actor' AND title_type = 'movie'
"""

RATING_VOTES_TITLE = """
SELECT r.rating, r.votes, t.title FROM ratings r JOIN titles t ON r.title_id = t.title_id
"""

RATINGS_WITH_SCORE = "SELECT title_id, rating AS score, votes FROM ratings"

ACTOR_CREDITS_WITH_NAMES = """
SELECT c.title_id, c.person_id, p.person_name FROM credits c JOIN people p ON c.person_id = p.person_id
WHERE c.category = 'actor'
"""

NAMED_ACTOR_CREDITS_ON_MOVIES = f"""
WITH {_CREDITED.strip()}
SELECT title_id, title, person_id, person_name FROM credited WHERE category = 'actor' AND title_type = 'movie'
"""

CREDITED_ROWS_PER_PERSON = f"""
WITH {_CREDITED.strip()}
SELECT person_id, count(*) AS credit_count, min(person_name) AS person_name FROM credited GROUP BY person_id
"""

RATED_MOVIES_WITH_TYPE = """
SELECT r.title_id, r.rating, r.votes, t.title_type, t.title FROM ratings r JOIN titles t ON r.title_id = t.title_id
WHERE t.title_type = 'movie'
"""

WORD_FREQUENCY_ALL_TITLES_BY_WORD = f"""
WITH {TOKENS_CTE.strip()}
SELECT count(*) AS frequency, word FROM words GROUP BY word
"""

NAME_PER_CREDITED_PERSON = f"""
WITH {_CREDITED.strip()}
SELECT person_id, min(person_name) AS person_name FROM credited GROUP BY person_id
"""

TITLE_TOKENS_JOINED = f"""
WITH {TOKENS_CTE.strip()}
SELECT title_id, CAST(len(tokens) AS INTEGER) AS n_tokens, array_to_string(tokens, '/') AS joined FROM tok
"""

TITLE_WORDS = f"""
WITH {TOKENS_CTE.strip()}
SELECT title_id, word FROM words
"""

FIRST_100_RATINGS_DESCENDING = """
SELECT CAST(row_number() OVER (ORDER BY rating DESC NULLS LAST, title_id) AS INTEGER) AS place, rating, title_id
FROM ratings ORDER BY place LIMIT 100
"""

FIRST_100_RATINGS_ASCENDING = """
SELECT CAST(row_number() OVER (ORDER BY rating ASC NULLS FIRST, title_id) AS INTEGER) AS place, rating, title_id
FROM ratings ORDER BY place LIMIT 100
"""

TOP_10_RATED_TITLES = """
SELECT CAST(row_number() OVER (ORDER BY rating DESC NULLS LAST, votes NULLS FIRST, title NULLS FIRST) AS INTEGER)
       AS place, rating, votes, title
FROM ratings r JOIN titles t ON r.title_id = t.title_id ORDER BY place LIMIT 10
"""

TITLE_TERM_WEIGHTS = f"""
WITH {TOKENS_CTE.strip()},
d AS (SELECT row_number() OVER () AS rid, title_id, tokens FROM tok WHERE title IS NOT NULL),
n AS (SELECT count(*) AS n FROM d),
w AS (SELECT rid, title_id, unnest(tokens) AS word FROM d),
tf AS (SELECT rid, title_id, word, count(*) AS tf FROM w WHERE word <> '' GROUP BY rid, title_id, word),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word)
SELECT tf.title_id, tf.word, tf.tf * ln((n.n + 1.0) / (df.df + 1.0)) AS weight
FROM tf JOIN df ON tf.word = df.word CROSS JOIN n
"""
