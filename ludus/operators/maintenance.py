"""Table maintenance as bulk jobs: each takes the current table and a batch of
changes and returns the next version (plus rejected rows where there are any).
Tables are immutable files, so a caller writes each version to a new location.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludus.functions.text import is_blank
from ludus.operators.catalog import GAMES_COLUMNS
from ludus.operators.dedupe import earliest_per_key, first_per_key
from ludus.operators.numbering import consecutive_index
from ludus.operators.users import FACETS, canonicalize_labels

USER_COLUMNS = ["uid", "mail", "user_name", "age", "gender", "recommend_games", "created_at", "updated_at"]
PREFERENCE_COLUMNS = ["p_id", "user_id", "prefer", "value"]
DEFAULT_AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)

BLANK_FIELD = "blank_field"
MAIL_IN_USE = "mail_in_use"
UNKNOWN_USER = "unknown_user"
MAIL_CLASH = "mail_clash"
UNKNOWN_FACET = "unknown_facet"


def merge_catalog(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored games unchanged plus, for each new appid of the typed batch, its
    earliest crawled row."""
    fresh = batch.join(stored.select("appid"), "appid", "left_anti").select(*GAMES_COLUMNS, "crawled_at")
    first = earliest_per_key(fresh, "appid", "crawled_at")
    return stored.select(*GAMES_COLUMNS).unionByName(first.select(*GAMES_COLUMNS))


def append_reviews(stored: DataFrame, accepted_batch: DataFrame) -> DataFrame:
    """Stored reviews plus accepted batch reviews whose id is not stored."""
    cols = stored.columns
    return stored.unionByName(accepted_batch.join(stored.select("review_id"), "review_id", "left_anti").select(*cols))


def insert_users(users: DataFrame, signups: DataFrame, as_of: datetime = DEFAULT_AS_OF):
    """(next users, rejects). Signups go in seq order; a blank mail or name, or a
    mail (ignoring case) already stored or taken by an earlier accepted signup,
    is rejected. The k-th accepted signup gets uid = max uid + k."""
    s = signups.withColumn("__lmail", F.lower(F.col("mail")))
    blank = is_blank(F.col("mail")) | is_blank(F.col("user_name"))
    existing = users.select(F.lower(F.col("mail")).alias("__lmail")).distinct()
    valid = s.where(~blank).join(existing, "__lmail", "left_anti")
    # The first valid signup per mail wins; later ones find the mail in use.
    winners = first_per_key(valid.select("__lmail", "seq"), ["__lmail"], ["seq"])
    accepted = valid.join(winners, ["__lmail", "seq"], "left_semi")
    rejected = s.join(accepted.select("seq"), "seq", "left_anti").select(
        *signups.columns, F.when(blank, F.lit(BLANK_FIELD)).otherwise(F.lit(MAIL_IN_USE)).alias("reason")
    )
    top = users.agg(F.coalesce(F.max("uid"), F.lit(0)).alias("__max"))
    numbered = consecutive_index(accepted.select("seq", "mail", "user_name", "age", "gender"), ["seq"], "__k")
    new_rows = numbered.crossJoin(F.broadcast(top)).select(  # one-row maximum
        (F.col("__max") + F.col("__k")).alias("uid"), "mail", "user_name", "age", "gender",
        F.lit(None).cast("string").alias("recommend_games"),
        F.lit(as_of).alias("created_at"), F.lit(as_of).alias("updated_at"),
    )
    return users.select(*USER_COLUMNS).unionByName(new_rows.select(*USER_COLUMNS)), rejected


def update_users(users: DataFrame, edits: DataFrame, as_of: datetime = DEFAULT_AS_OF):
    """(next users, rejects). Only each uid's highest-seq edit counts; it is
    rejected for an unknown uid, a blank mail or name, or a mail (ignoring case)
    held by another user or claimed by another user's counted edit."""
    latest = first_per_key(edits.select("uid", "seq", "mail", "user_name", "age", "gender"), ["uid"], [F.col("seq") * -1])
    known = users.select(F.col("uid").alias("__known_uid"))
    latest = latest.join(known, F.col("uid") == F.col("__known_uid"), "left")
    # Owners of a mail: the stored user holding it and every known user whose
    # counted edit claims it. An edit clashes when its mail has another owner.
    stored_mails = users.where(F.col("mail").isNotNull()).select(
        F.lower("mail").alias("__lmail"), F.col("uid").alias("__owner"))
    claimed = latest.where(F.col("mail").isNotNull() & F.col("__known_uid").isNotNull()).select(
        F.lower("mail").alias("__lmail"), F.col("uid").alias("__owner"))
    owners = stored_mails.unionByName(claimed).distinct().groupBy("__lmail").agg(F.count(F.lit(1)).alias("__owners"))
    checked = latest.withColumn("__lmail", F.lower("mail")).join(owners, "__lmail", "left")
    reason = (
        F.when(F.col("__known_uid").isNull(), F.lit(UNKNOWN_USER))
        .when(is_blank(F.col("mail")) | is_blank(F.col("user_name")), F.lit(BLANK_FIELD))
        .when(F.col("__owners") >= 2, F.lit(MAIL_CLASH))
    )
    judged = checked.select("uid", "seq", "mail", "user_name", "age", "gender", reason.alias("reason"))
    good = judged.where(F.col("reason").isNull()).select(
        "uid", *[F.col(c).alias(f"__n_{c}") for c in ("mail", "user_name", "age", "gender")]
    )
    rejected = judged.where(F.col("reason").isNotNull())
    joined = users.join(good, "uid", "left")
    hit = F.col("__n_mail").isNotNull()
    cols = []
    for c in USER_COLUMNS:
        if c in ("mail", "user_name", "age", "gender"):
            cols.append(F.when(hit, F.col(f"__n_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, F.lit(as_of)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols), rejected


def names_unknown_facet(selections: str):
    """Whether a submission names a facet outside the four; one without selections does not."""
    return F.coalesce(F.exists(selections, lambda e: e["facet"].isNull() | ~e["facet"].isin(*FACETS)), F.lit(False))


def replace_preferences(preferences: DataFrame, submissions: DataFrame, vocabulary: DataFrame):
    """(next preferences, rejects). A submission with a facet outside the four is
    rejected whole; each user's accepted submission with the highest seq
    replaces all of that user's rows (labels mapped to stored values, distinct
    (facet, value) pairs). New rows get fresh p_ids above every existing one."""
    bad = submissions.where(names_unknown_facet("selections")).select("seq")
    rejected = submissions.join(bad, "seq", "left_semi").withColumn("reason", F.lit(UNKNOWN_FACET))
    good = submissions.join(bad, "seq", "left_anti")
    winner = first_per_key(good.select("user_id", "seq"), ["user_id"], [F.col("seq") * -1])
    chosen = good.join(winner, ["user_id", "seq"], "left_semi")
    labels = canonicalize_labels(chosen, vocabulary).where(F.col("value").isNotNull())
    new_pairs = labels.select("user_id", F.col("facet").alias("prefer"), "value").distinct()
    top = preferences.agg(F.coalesce(F.max("p_id"), F.lit(0)).alias("__max"))
    numbered = consecutive_index(new_pairs, ["user_id", "prefer", "value"], "__k")
    new_rows = numbered.crossJoin(F.broadcast(top)).select(  # one-row maximum
        (F.col("__max") + F.col("__k")).alias("p_id"), "user_id", "prefer", "value"
    )
    kept = preferences.join(winner.select("user_id"), "user_id", "left_anti")
    return kept.select(*PREFERENCE_COLUMNS).unionByName(new_rows.select(*PREFERENCE_COLUMNS)), rejected


def cascade_delete(games: DataFrame, reviews: DataFrame, users: DataFrame, preferences: DataFrame,
                   deleted_games: DataFrame, deleted_users: DataFrame):
    """Delete parents and their dependent rows. Returns (games, reviews, users,
    preferences, deleted_children) where the last lists every removed child row
    as (child_table, child_key, parent_id)."""
    dg = deleted_games.select("appid").distinct()
    du = deleted_users.select(F.col("uid").alias("user_id")).distinct()
    gone_reviews = reviews.join(dg, "appid", "left_semi").select(
        F.lit("reviews").alias("child_table"), F.col("review_id").alias("child_key"), F.col("appid").alias("parent_id")
    )
    gone_prefs = preferences.join(du, "user_id", "left_semi").select(
        F.lit("preferences").alias("child_table"), F.col("p_id").cast("string").alias("child_key"),
        F.col("user_id").alias("parent_id"),
    )
    return (
        games.join(dg, "appid", "left_anti"),
        reviews.join(dg, "appid", "left_anti"),
        users.join(du.withColumnRenamed("user_id", "uid"), "uid", "left_anti"),
        preferences.join(du, "user_id", "left_anti"),
        gone_reviews.unionByName(gone_prefs),
    )


def _dup_rows(df: DataFrame, key_cols) -> DataFrame:
    """Rows whose key occurs more than once (counted per key, then summed)."""
    return df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("v")
    )


def audit_tables(games: DataFrame, reviews: DataFrame, users: DataFrame, preferences: DataFrame) -> DataFrame:
    """(table, rule, violations) for key, uniqueness, not-null, width and
    reference rules. Every rule is a global aggregate or a grouped count."""

    def rule(table, name, counted: DataFrame):
        return counted.select(F.lit(table).alias("table"), F.lit(name).alias("rule"),
                              F.col("v").cast("bigint").alias("violations"))

    def count_if(df, cond):
        return df.agg(F.count_if(cond).alias("v"))

    def wider(c, n):
        return F.coalesce(F.length(F.col(c)) > n, F.lit(False))

    parts = [
        rule("games", "pk_unique", _dup_rows(games, ["appid"])),
        rule("games", "pk_not_null", count_if(games, F.col("appid").isNull())),
        rule("games", "name_width", count_if(games, wider("name", 255))),
        rule("reviews", "pk_unique", _dup_rows(reviews, ["review_id"])),
        rule("reviews", "pk_not_null", count_if(reviews, F.col("review_id").isNull())),
        rule("reviews", "fk_game", reviews.join(games.select("appid").distinct(), "appid", "left_anti").agg(
            F.count(F.lit(1)).alias("v"))),
        rule("site_users", "pk_unique", _dup_rows(users, ["uid"])),
        rule("site_users", "pk_not_null", count_if(users, F.col("uid").isNull())),
        rule("site_users", "mail_unique", _dup_rows(users.where(F.col("mail").isNotNull()).select(F.lower("mail").alias("m")), ["m"])),
        rule("site_users", "not_null", count_if(users, F.col("mail").isNull() | F.col("user_name").isNull())),
        rule("site_users", "mail_width", count_if(users, wider("mail", 255))),
        rule("site_users", "user_name_width", count_if(users, wider("user_name", 50))),
        rule("site_users", "gender_width", count_if(users, wider("gender", 10))),
        rule("site_users", "recommend_games_width", count_if(users, wider("recommend_games", 255))),
        rule("user_preferences", "pk_unique", _dup_rows(preferences, ["p_id"])),
        rule("user_preferences", "pk_not_null", count_if(preferences, F.col("p_id").isNull())),
        rule("user_preferences", "prefer_width", count_if(preferences, wider("prefer", 50))),
        rule("user_preferences", "value_width", count_if(preferences, wider("value", 100))),
        rule("user_preferences", "pref_unique", _dup_rows(preferences, ["user_id", "prefer", "value"])),
        rule("user_preferences", "fk_user", preferences.join(
            users.select(F.col("uid").alias("user_id")).distinct(), "user_id", "left_anti").agg(F.count(F.lit(1)).alias("v"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
