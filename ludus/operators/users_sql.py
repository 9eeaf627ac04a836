"""DuckDB SQL stating what the user and label jobs return, over the stored
tables registered as views under their own names."""

PROFILE_COMPLETENESS_SQL = r"""
SELECT uid, CAST((CASE WHEN age > 0 THEN 50 ELSE 0 END)
  + (CASE WHEN gender IS NOT NULL AND regexp_replace(gender, '\s', '', 'g') <> '' THEN 50 ELSE 0 END) AS INTEGER) AS pct
FROM site_users
"""

PREFERENCE_COMPLETENESS_SQL = r"""
SELECT u.uid, CAST(25 * coalesce(f.n, 0) AS INTEGER) AS pct
FROM site_users u LEFT JOIN (
  SELECT user_id, count(DISTINCT prefer) AS n FROM user_preferences WHERE prefer IS NOT NULL GROUP BY user_id
) f ON f.user_id = u.uid
"""

USER_PROFILES_SQL = r"""
SELECT user_id AS uid,
  coalesce(list_sort(list_distinct(list(value) FILTER (WHERE prefer = 'genre' AND value IS NOT NULL))), []) AS genres,
  coalesce(list_sort(list_distinct(list(value) FILTER (WHERE prefer = 'category' AND value IS NOT NULL))), []) AS categories,
  coalesce(list_sort(list_distinct(list(value) FILTER (WHERE prefer = 'platform' AND value IS NOT NULL))), []) AS platforms,
  coalesce(arg_max_null(value, p_id) FILTER (WHERE prefer = 'price'), 'medium') AS price_tier
FROM user_preferences GROUP BY user_id
"""

LOCALIZE_LABELS_SQL = r"""
SELECT p.p_id, p.user_id, p.prefer, p.value, coalesce(v.label, p.value) AS label
FROM user_preferences p LEFT JOIN (
  SELECT facet, value, min(label) AS label FROM label_vocabulary GROUP BY facet, value
) v ON v.facet = p.prefer AND v.value = p.value
"""

CANONICALIZE_LABELS_SQL = r"""
WITH entries AS (
  SELECT seq, user_id, CAST(s.i AS INTEGER) AS slot, selections[s.i].facet AS facet, selections[s.i].labels AS labels
  FROM preference_submissions, LATERAL (SELECT unnest(range(1, len(selections) + 1)) AS i) s
), labels AS (
  SELECT seq, user_id, slot, facet, CAST(l.j AS INTEGER) AS position, labels[l.j] AS label
  FROM entries, LATERAL (SELECT unnest(range(1, len(labels) + 1)) AS j) l
)
SELECT x.seq, x.user_id, x.slot, x.facet, x.position, x.label, coalesce(v.value, x.label) AS value
FROM labels x LEFT JOIN (
  SELECT facet, label, min(value) AS value FROM label_vocabulary GROUP BY facet, label
) v ON v.facet = x.facet AND v.label = x.label
"""

PICKS_PAGE_SQL = r"""
WITH toks AS (
  SELECT uid, list_filter(list_distinct_ordered, lambda t: regexp_full_match(t, '[0-9]+')) AS ids
  FROM (
    SELECT uid, list_filter(
      list_transform(range(1, len(parts) + 1), lambda i: CASE WHEN list_position(parts, parts[i]) = i THEN parts[i] END),
      lambda x: x IS NOT NULL) AS list_distinct_ordered
    FROM (SELECT uid, string_split(recommend_games, ',') AS parts FROM site_users WHERE recommend_games IS NOT NULL)
  )
)
SELECT uid, CAST(i AS INTEGER) AS position, CAST(ids[i] AS BIGINT) AS appid,
       CAST(ceil(len(ids) / 20.0) AS INTEGER) AS total_pages
FROM toks, LATERAL (SELECT unnest(range(1, len(ids) + 1)) AS i)
WHERE i <= 20
"""

USER_DASHBOARD_SQL = r"""
SELECT u.uid,
  CAST(25 * coalesce(f.n, 0) AS INTEGER) AS pref_score,
  CAST((CASE WHEN u.age > 0 THEN 50 ELSE 0 END)
    + (CASE WHEN u.gender IS NOT NULL AND regexp_replace(u.gender, '\s', '', 'g') <> '' THEN 50 ELSE 0 END) AS INTEGER)
    AS profile_score,
  (SELECT count(DISTINCT appid) FROM game_rows) AS game_count,
  (SELECT count(*) FROM site_users) AS user_count
FROM site_users u LEFT JOIN (
  SELECT user_id, count(DISTINCT prefer) AS n FROM user_preferences WHERE prefer IS NOT NULL GROUP BY user_id
) f ON f.user_id = u.uid
"""
