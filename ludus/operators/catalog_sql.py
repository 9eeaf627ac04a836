"""DuckDB SQL stating what the catalog and report jobs return, over the stored
tables registered as views under their own names. Used as an independent
check of the Spark jobs."""


def catalog_core_sql(tie_columns) -> str:
    """The typed columns the reports read, from the first crawl of each appid;
    rows tied on crawl time are taken in the order of ``tie_columns`` (the raw
    columns the report reads), NULLs first."""
    order = ", ".join(["crawled_at"] + [f"{c} NULLS FIRST" for c in tie_columns])
    return CATALOG_CORE_TEMPLATE.replace("{order}", order)


CATALOG_CORE_TEMPLATE = r"""
WITH first_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY appid ORDER BY {order}
    ) AS rn FROM game_rows
  ) WHERE rn = 1
), catalog AS (
  SELECT appid, name,
    CASE WHEN lower(trim(price)) = 'free' THEN CAST(0 AS DECIMAL(10,2))
         WHEN regexp_full_match(replace(trim(price), '$', ''), '[0-9]+(\.[0-9]{1,2})?')
           THEN TRY_CAST(replace(trim(price), '$', '') AS DECIMAL(10,2)) END AS price,
    CASE WHEN regexp_full_match(trim(recommendations), '[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(split_part(trim(recommendations), '.', 1) AS BIGINT) END AS popularity,
    coalesce(lower(trim(platforms_windows)) = 'true', false) AS platforms_windows,
    coalesce(lower(trim(platforms_mac)) = 'true', false) AS platforms_mac,
    coalesce(lower(trim(platforms_linux)) = 'true', false) AS platforms_linux,
    release_date AS release_text,
    CASE WHEN contains(release_date, ',') THEN
           CASE WHEN regexp_full_match(trim(replace(release_date, '"', '')),
                     '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}')
                THEN year(try_strptime(trim(replace(release_date, '"', '')), '%b %d, %Y')) END
         WHEN regexp_full_match(trim(release_date), '[0-9]{4}') THEN CAST(trim(release_date) AS INTEGER)
    END AS year_strict,
    TRY_CAST(NULLIF(regexp_extract(coalesce(release_date, ''), '([0-9]{4})', 1), '') AS INTEGER) AS year_loose
  FROM first_rows
)
"""


PRICE_HISTOGRAM_SQL = catalog_core_sql(["price"]) + r"""
, bins AS (
  SELECT * FROM (VALUES (0, '[0,1)', 0, 1), (1, '[1,10)', 1, 10), (2, '[10,30)', 10, 30),
                        (3, '[30,60)', 30, 60), (4, '[60,100)', 60, 100), (5, '[100,inf)', 100, NULL))
    AS b(bin, label, lo, hi)
), counts AS (
  SELECT b.bin, b.label, count(c.appid) AS games
  FROM bins b LEFT JOIN catalog c ON c.price >= b.lo AND (b.hi IS NULL OR c.price < b.hi)
  GROUP BY b.bin, b.label
)
SELECT bin, label, games, games = max(games) OVER () AS is_max, games = min(games) OVER () AS is_min
FROM counts
"""

POPULARITY_BY_YEAR_SQL = catalog_core_sql(["recommendations", "release_date"]) + r"""
SELECT year_strict AS year, sum(coalesce(popularity, 0)) AS popularity
FROM catalog WHERE year_strict IS NOT NULL GROUP BY year_strict
"""

RELEASE_TREND_SQL = catalog_core_sql(["release_date"]) + r"""
SELECT year_loose AS year, count(*) AS games FROM catalog WHERE year_loose IS NOT NULL GROUP BY year_loose
"""

PLATFORM_MIX_SQL = catalog_core_sql(["platforms_windows", "platforms_mac", "platforms_linux"]) + r"""
, labelled AS (
  SELECT CASE WHEN NOT (platforms_windows OR platforms_mac OR platforms_linux) THEN '无平台支持'
         ELSE concat_ws(' + ', CASE WHEN platforms_windows THEN 'Windows' END,
                        CASE WHEN platforms_mac THEN 'Mac' END, CASE WHEN platforms_linux THEN 'Linux' END)
         END AS combination
  FROM catalog
)
SELECT combination, count(*) AS games,
       CAST(round(CAST(count(*) AS DECIMAL(38, 10)) * 100 / (SELECT count(*) FROM catalog), 2) AS DOUBLE) AS pct
FROM labelled GROUP BY combination
"""

TABLE_TOTALS_SQL = r"""
SELECT (SELECT count(DISTINCT appid) FROM game_rows) AS games, (SELECT count(*) FROM site_users) AS users
"""

POPULAR_GAMES_SQL = catalog_core_sql(["recommendations"]) + r"""
SELECT appid, popularity FROM catalog WHERE popularity IS NOT NULL AND popularity >= 0
"""

POPULAR_POOL_SQL = catalog_core_sql(["recommendations"]) + r"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY coalesce(popularity, 0) DESC, appid) AS INTEGER) AS rank,
         appid, coalesce(popularity, 0) AS popularity
  FROM catalog
) WHERE rank <= 50
"""

CATALOG_PAGE_SQL = catalog_core_sql(["name", "price"]) + r"""
SELECT appid, name, price, CAST(ceil((SELECT count(*) FROM catalog) / 20.0) AS INTEGER) AS total_pages
FROM catalog ORDER BY appid LIMIT 20
"""

CATALOG_DUPLICATES_SQL = r"""
SELECT appid, count(*) AS rows,
  count(DISTINCT (name, price, recommendations, metacritic, controller_support, developers, publishers,
    platforms_windows, platforms_mac, platforms_linux, release_date, minimum_req, recommended_req,
    categories, genres, header_image)) AS versions,
  min(crawled_at) AS first_crawled, max(crawled_at) AS last_crawled
FROM game_rows GROUP BY appid HAVING count(*) > 1
"""

EXTRACT_RELEASE_YEARS_SQL = r"""
SELECT appid, crawled_at, release_date AS release_text,
  CASE WHEN contains(release_date, ',') THEN
         CASE WHEN regexp_full_match(trim(replace(release_date, '"', '')),
                   '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}')
              THEN year(try_strptime(trim(replace(release_date, '"', '')), '%b %d, %Y')) END
       WHEN regexp_full_match(trim(release_date), '[0-9]{4}') THEN CAST(trim(release_date) AS INTEGER)
  END AS year_strict,
  TRY_CAST(NULLIF(regexp_extract(coalesce(release_date, ''), '([0-9]{4})', 1), '') AS INTEGER) AS year_loose
FROM game_rows
"""

NORMALIZE_POPULARITY_SQL = r"""
SELECT appid, crawled_at, recommendations,
  CASE WHEN regexp_full_match(trim(recommendations), '[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(split_part(trim(recommendations), '.', 1) AS BIGINT) END AS popularity
FROM game_rows
"""

PRICE_CHANGE_HISTORY_SQL = r"""
WITH priced AS (
  SELECT appid, crawled_at,
    CASE WHEN lower(trim(price)) = 'free' THEN CAST(0 AS DECIMAL(10,2))
         WHEN regexp_full_match(replace(trim(price), '$', ''), '[0-9]+(\.[0-9]{1,2})?')
           THEN TRY_CAST(replace(trim(price), '$', '') AS DECIMAL(10,2)) END AS price
  FROM game_rows
)
SELECT appid, price, min(crawled_at) AS first_crawled, max(crawled_at) AS last_crawled, count(*) AS crawls
FROM priced GROUP BY appid, price
"""

NORMALIZE_PRICES_SQL = r"""
SELECT appid, crawled_at, price AS price_text,
  CASE WHEN lower(trim(price)) = 'free' THEN CAST(0 AS DECIMAL(10,2))
       WHEN regexp_full_match(replace(trim(price), '$', ''), '[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(replace(trim(price), '$', '') AS DECIMAL(10,2)) END AS price
FROM game_rows
"""

NORMALIZE_RELEASE_DATES_SQL = r"""
SELECT appid, crawled_at, release_date AS release_text,
  CASE WHEN regexp_full_match(trim(release_date),
                              '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}')
         THEN CAST(try_strptime(trim(release_date), '%b %d, %Y') AS DATE)
       WHEN regexp_full_match(trim(release_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(trim(release_date), '%Y-%m-%d') AS DATE)
  END AS release_date
FROM game_rows
"""
