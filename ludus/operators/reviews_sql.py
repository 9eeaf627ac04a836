"""DuckDB SQL stating what the review membership jobs return."""

REVIEWS_OF_KNOWN_GAMES_SQL = r"""
SELECT appid, review_id, crawled_at FROM review_rows
WHERE appid IN (SELECT appid FROM game_rows)
"""

REVIEW_ORPHANS_SQL = r"""
SELECT appid, review_id, crawled_at FROM review_rows
WHERE appid NOT IN (SELECT appid FROM game_rows WHERE appid IS NOT NULL)
"""
