"""Plain SQL statements of what the preparation steps compute.

They restate the parsing and cleaning rules over the raw tables (registered as
views ``title_lines``, ``movie_details``, ``rating_lines``) in a second engine,
DuckDB, so the tests can compare the Spark jobs against an independent
reading of the same rules. Each constant is a list of common table
expressions that later statements extend.
"""

# Decode latin-1 bytes, strip, split on the first two commas, parse numbers.
TITLES_CTES = r"""
title_text AS (
  SELECT line_no,
         regexp_replace(
           array_to_string(list_transform(range(0, octet_length(raw)::BIGINT),
             lambda i: chr(('0x' || substr(hex(raw), (2 * i + 1)::BIGINT, 2))::INTEGER)), ''),
           '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g') AS t
  FROM title_lines
),
title_fields AS (
  SELECT line_no,
         regexp_extract(t, '^([^,]*)', 1) AS f0,
         CASE WHEN strpos(t, ',') > 0 THEN regexp_extract(t, '^[^,]*,([^,]*)', 1) END AS f1,
         CASE WHEN regexp_matches(t, '^[^,]*,[^,]*,') THEN regexp_extract(t, '(?s)^[^,]*,[^,]*,(.*)$', 1) END AS f2
  FROM title_text WHERE t <> ''
),
titles AS (
  SELECT line_no,
         CASE WHEN regexp_full_match(trim(f0), '[+-]?[0-9]+') THEN TRY_CAST(trim(f0) AS BIGINT)
              WHEN regexp_full_match(trim(f0), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
               AND TRY_CAST(trim(f0) AS DOUBLE) = floor(TRY_CAST(trim(f0) AS DOUBLE))
              THEN TRY_CAST(TRY_CAST(trim(f0) AS DOUBLE) AS BIGINT) END AS movie_id,
         CASE WHEN regexp_full_match(trim(f1), '[+-]?[0-9]+') THEN TRY_CAST(trim(f1) AS INTEGER)
              WHEN regexp_full_match(trim(f1), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
               AND TRY_CAST(trim(f1) AS DOUBLE) = floor(TRY_CAST(trim(f1) AS DOUBLE))
              THEN TRY_CAST(TRY_CAST(trim(f1) AS DOUBLE) AS INTEGER) END AS release_year,
         CASE WHEN f2 IN ('', 'NULL') THEN NULL ELSE f2 END AS title
  FROM title_fields
)"""

_NUM = "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim({c}) AS DOUBLE) END"

_TEXT_COLUMNS = (
    "title",
    "original_title",
    "genres",
    "overview",
    "vote_average",
    "vote_count",
    "popularity",
    "budget",
    "production_companies",
    "production_countries",
)

# Details as text with missing markers nulled, then with the four numbers parsed.
DETAILS_CTES = (
    "\ndetails AS (\n  SELECT line_no, "
    + ", ".join(f"CASE WHEN CAST({c} AS VARCHAR) IN ('', 'NULL') THEN NULL ELSE CAST({c} AS VARCHAR) END AS {c}" for c in _TEXT_COLUMNS)
    + "\n  FROM movie_details\n),\ndetails_num AS (\n  SELECT line_no, title, original_title, genres, overview, "
    + _NUM.format(c="vote_average")
    + " AS vote_average, "
    + _NUM.format(c="vote_count")
    + " AS vote_count, "
    + _NUM.format(c="replace(popularity, ',', '.')")
    + " AS popularity, "
    + _NUM.format(c="budget")
    + " AS budget, production_companies, production_countries\n  FROM details\n)"
)

_BLOCKED = (
    "coalesce(contains(lower(genres), 'experimental films') OR contains(lower(genres), 'sports') "
    "OR contains(lower(genres), 'sport') OR contains(lower(genres), 'unknown'), false)"
)

# Steps 1 to 5 of the catalog.
CATALOG_CTES = (
    TITLES_CTES
    + ","
    + DETAILS_CTES
    + f""",
first_t AS (SELECT title, min(line_no) AS title_line FROM titles WHERE title IS NOT NULL GROUP BY title),
first_d AS (SELECT title, min(line_no) AS detail_line FROM details WHERE title IS NOT NULL GROUP BY title),
joined AS (
  SELECT t.movie_id, t.release_year, t.title, d.genres, d.overview, d.vote_average, d.vote_count,
         d.popularity, d.budget, d.production_companies, d.production_countries,
         ft.title_line, fd.detail_line
  FROM first_t ft JOIN first_d fd ON ft.title = fd.title
  JOIN titles t ON t.line_no = ft.title_line
  JOIN details_num d ON d.line_no = fd.detail_line
),
complete AS (SELECT * FROM joined WHERE release_year IS NOT NULL AND overview IS NOT NULL),
cleaned AS (SELECT * FROM complete WHERE NOT {_BLOCKED}),
year_range AS (SELECT min(release_year)::DOUBLE AS lo, max(release_year)::DOUBLE AS hi FROM cleaned),
year_binned AS (
  SELECT c.*,
         CASE WHEN r.hi = r.lo THEN 0
              ELSE least(floor((c.release_year - r.lo) * 8 / (r.hi - r.lo)), 7)::INTEGER END AS year_bin,
         r.lo, r.hi
  FROM cleaned c, year_range r
),
catalog AS (
  SELECT movie_id, title, genres, popularity, vote_average, vote_count, overview,
         CASE WHEN hi = lo THEN CAST(trunc(lo)::BIGINT AS VARCHAR) || '-' || CAST(trunc(hi)::BIGINT AS VARCHAR)
              ELSE CAST(trunc(lo + year_bin * (hi - lo) / 8)::BIGINT AS VARCHAR) || '-'
                   || CAST(trunc(lo + (year_bin + 1) * (hi - lo) / 8)::BIGINT AS VARCHAR) END AS release_year_bins,
         release_year, year_bin
  FROM year_binned
)"""
)

# Block-formatted rating lines: forward-fill the header within each file.
RATING_BLOCKS_CTES = r"""
rl AS (
  SELECT line_id, file_name, line_no, line,
         regexp_replace(line, '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g') AS s
  FROM rating_lines
),
rh AS (
  SELECT *,
         CASE WHEN s LIKE '%:' THEN {'h_line': line_no,
              'h_movie': CASE WHEN regexp_full_match(left(s, length(s) - 1), '[+-]?[0-9]+')
                              THEN TRY_CAST(left(s, length(s) - 1) AS BIGINT) END} END AS hdr
  FROM rl
),
rf AS (
  SELECT *,
         last_value(hdr IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st,
         string_split(s, ',') AS fields
  FROM rh
),
rk AS (
  SELECT line_id, file_name, line_no, line, st, fields,
         CASE WHEN s = '' THEN 'empty'
              WHEN hdr IS NOT NULL AND hdr.h_movie IS NOT NULL THEN 'header'
              WHEN hdr IS NOT NULL THEN 'bad_header'
              WHEN st IS NULL THEN 'before_header'
              WHEN st.h_movie IS NULL THEN 'void_block'
              WHEN len(fields) <> 3 THEN 'field_count'
              WHEN NOT (regexp_full_match(fields[1], '[+-]?[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL
                        AND regexp_full_match(fields[2], '[+-]?[0-9]+') AND TRY_CAST(fields[2] AS INTEGER) IS NOT NULL)
                   THEN 'bad_number'
              ELSE 'rating' END AS kind
  FROM rf
),
rating_blocks AS (
  SELECT st.h_movie AS movie_id, TRY_CAST(fields[1] AS BIGINT) AS customer_id,
         TRY_CAST(fields[2] AS INTEGER) AS rating, fields[3] AS date
  FROM rk WHERE kind = 'rating'
),
rating_calendar AS (
  SELECT movie_id, customer_id, rating,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND strftime(TRY_STRPTIME(date, '%Y-%m-%d'), '%Y-%m-%d') = date
              THEN TRY_STRPTIME(date, '%Y-%m-%d')::DATE END AS d
  FROM rating_blocks
),
rating_features AS (
  SELECT movie_id, customer_id, rating,
         month(d)::INTEGER AS month, year(d)::INTEGER AS year, isodow(d)::INTEGER AS weekday,
         CASE WHEN d IS NULL THEN NULL ELSE isodow(d) < 6 END AS is_weekday
  FROM rating_calendar
)"""

# The ratings table of catalog movies and the combined table.
PREPARED_CTES = (
    CATALOG_CTES
    + ","
    + RATING_BLOCKS_CTES
    + """,
ratings AS (
  SELECT * FROM rating_features WHERE movie_id IN (SELECT movie_id FROM catalog)
),
combined AS (
  SELECT r.movie_id, r.customer_id, r.rating, r.month, r.year, r.weekday, r.is_weekday,
         c.title, c.genres, c.popularity, c.vote_average, c.vote_count, c.overview, c.release_year_bins
  FROM ratings r JOIN catalog c ON r.movie_id = c.movie_id
)"""
)


# Ratings of catalog movies with their dates; invalid dates are left out.
DATED_CTES = (
    PREPARED_CTES
    + """,
dated AS (
  SELECT movie_id, customer_id, rating, d AS rated_on FROM rating_calendar
  WHERE d IS NOT NULL AND movie_id IN (SELECT movie_id FROM catalog)
)"""
)


def with_ctes(ctes: str, select: str) -> str:
    """A full statement: ``WITH <ctes> <select>``."""
    return "WITH" + ctes + "\n" + select.strip() + "\n"
