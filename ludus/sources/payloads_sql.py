"""DuckDB SQL stating what the app-list jobs return."""

FLATTEN_APP_LIST_SQL = r"""
WITH docs AS (
  SELECT list_id, CAST(json_extract(body, '$.applist.apps') AS STRUCT(appid BIGINT, name VARCHAR)[]) AS apps
  FROM app_lists
)
SELECT list_id, CAST(i AS INTEGER) AS position, apps[i].appid AS appid, apps[i].name AS name
FROM docs, LATERAL (SELECT unnest(range(1, len(apps) + 1)) AS i)
"""

NEW_APP_IDS_SQL = (
    "WITH listed AS (" + FLATTEN_APP_LIST_SQL + ")\n"
    "SELECT DISTINCT appid FROM listed WHERE appid IS NOT NULL AND appid NOT IN (SELECT appid FROM game_rows)"
)

SAMPLE_APP_IDS_SQL = (
    "WITH listed AS (" + FLATTEN_APP_LIST_SQL + "), ids AS (SELECT DISTINCT appid FROM listed WHERE appid IS NOT NULL)\n"
    "SELECT CAST(row_number() OVER (ORDER BY md5('42:' || appid)) AS INTEGER) AS rank, appid\n"
    "FROM ids QUALIFY rank <= 300"
)
