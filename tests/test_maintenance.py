"""Table maintenance jobs against plain-Python models, and their laws."""

from collections import Counter, defaultdict

import pytest
import model_parsers as RP

from ludus.operators import maintenance as M
from ludus.operators import users as U
from ludus.plans.store import Store
from ludus.sources import tables as T


def blank(v):
    return v is None or RP.strip(v) == ""


@pytest.fixture(scope="module", params=["sf001", "odd"])
def store(spark, request):
    return Store(spark, request.getfixturevalue(request.param))


def test_insert_users(store):
    users = store.users.collect()
    signups = sorted(store.raw(T.SIGNUPS).collect(), key=lambda s: s.seq)
    taken = {u.mail.lower() for u in users}
    top = max(u.uid for u in users)
    expected_new, expected_rejects = [], {}
    for s in signups:
        if blank(s.mail) or blank(s.user_name):
            expected_rejects[s.seq] = M.BLANK_FIELD
        elif s.mail.lower() in taken:
            expected_rejects[s.seq] = M.MAIL_IN_USE
        else:
            taken.add(s.mail.lower())
            expected_new.append((top + len(expected_new) + 1, s.mail, s.user_name, s.age, s.gender))
    got, rejects = M.insert_users(store.users, store.raw(T.SIGNUPS))
    new = sorted((r.uid, r.mail, r.user_name, r.age, r.gender) for r in got.where(f"uid > {top}").collect())
    assert new == expected_new
    assert got.count() == len(users) + len(expected_new)
    assert {r.seq: r.reason for r in rejects.collect()} == expected_rejects
    mails = [r.mail.lower() for r in got.collect()]
    assert len(mails) == len(set(mails))


def test_update_users(store):
    users = {u.uid: u.asDict() for u in store.users.collect()}
    counted = {}
    for e in store.raw(T.PROFILE_EDITS).collect():
        if e.uid not in counted or e.seq > counted[e.uid].seq:
            counted[e.uid] = e
    owners = defaultdict(set)
    for u in users.values():
        owners[u["mail"].lower()].add(u["uid"])
    for e in counted.values():
        if e.uid in users and e.mail is not None:
            owners[e.mail.lower()].add(e.uid)
    expected = {uid: dict(u) for uid, u in users.items()}
    reasons = {}
    for uid, e in counted.items():
        if uid not in users:
            reasons[uid] = M.UNKNOWN_USER
        elif blank(e.mail) or blank(e.user_name):
            reasons[uid] = M.BLANK_FIELD
        elif owners[e.mail.lower()] - {uid}:
            reasons[uid] = M.MAIL_CLASH
        else:
            expected[uid].update(mail=e.mail, user_name=e.user_name, age=e.age, gender=e.gender)
            expected[uid]["updated_at"] = M.DEFAULT_AS_OF
    got, rejects = M.update_users(store.users, store.raw(T.PROFILE_EDITS))
    rows = {r.uid: r.asDict() for r in got.collect()}
    assert rows.keys() == expected.keys()
    for uid, row in expected.items():
        for col in ("mail", "user_name", "age", "gender", "recommend_games", "created_at"):
            assert rows[uid][col] == row[col], (uid, col)
        as_of = M.DEFAULT_AS_OF.replace(tzinfo=None)
        assert (rows[uid]["updated_at"] == as_of) == (row["updated_at"] == M.DEFAULT_AS_OF)
    assert {r.uid: r.reason for r in rejects.collect()} == reasons
    again, _ = M.update_users(got, store.raw(T.PROFILE_EDITS))
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in got.collect())


def test_replace_preferences(store):
    prefs = store.preferences.collect()
    subs = store.raw(T.PREFERENCE_SUBMISSIONS).collect()
    vocab = {}
    for v in store.vocabulary.collect():
        vocab.setdefault((v.facet, v.label), set()).add(v.value)
    valid = [s for s in subs if all(e.facet in U.FACETS for e in (s.selections or []))]
    winner = {}
    for s in valid:
        if s.user_id not in winner or s.seq > winner[s.user_id].seq:
            winner[s.user_id] = s
    expected = Counter((p.user_id, p.prefer, p.value) for p in prefs if p.user_id not in winner)
    for uid, s in winner.items():
        pairs = set()
        for e in s.selections or []:
            for label in e.labels or []:
                value = min(vocab[(e.facet, label)]) if (e.facet, label) in vocab else label
                if value is not None:
                    pairs.add((e.facet, value))
        expected.update((uid, f, v) for f, v in pairs)
    got, rejects = M.replace_preferences(store.preferences, store.raw(T.PREFERENCE_SUBMISSIONS), store.vocabulary)
    rows = got.collect()
    assert Counter((r.user_id, r.prefer, r.value) for r in rows) == expected
    assert len({r.p_id for r in rows}) == len(rows)
    top = max(p.p_id for p in prefs)
    kept = {(p.p_id, p.user_id, p.prefer, p.value) for p in prefs if p.user_id not in winner}
    assert all((r.p_id, r.user_id, r.prefer, r.value) in kept or r.p_id > top for r in rows)
    assert {r.seq for r in rejects.collect()} == {s.seq for s in subs} - {s.seq for s in valid}


def test_audit_clean_and_dirty(spark, store):
    audit = {(r.table, r.rule): r.violations for r in M.audit_tables(store.catalog, store.reviews, store.users, store.preferences).collect()}
    assert len(audit) == 20
    assert audit[("games", "pk_unique")] == 0 and audit[("reviews", "pk_unique")] == 0
    assert audit[("reviews", "fk_game")] == 0
    dup = store.users.unionByName(store.users.limit(2))
    audit2 = {(r.table, r.rule): r.violations for r in M.audit_tables(store.catalog, store.reviews, dup, store.preferences).collect()}
    assert audit2[("site_users", "pk_unique")] == 4 and audit2[("site_users", "mail_unique")] >= 4


def test_cascade_delete(store):
    games, reviews, users, prefs = store.catalog, store.reviews, store.users, store.preferences
    dg = games.where("popularity IS NULL").select("appid")
    du = users.where("age IS NULL").select("uid")
    g, r, u, p, gone = M.cascade_delete(games, reviews, users, prefs, dg, du)
    dead_games = {x.appid for x in dg.collect()}
    dead_users = {x.uid for x in du.collect()}
    assert not {x.appid for x in r.collect()} & dead_games
    assert not {x.user_id for x in p.collect()} & dead_users
    assert gone.count() == reviews.count() - r.count() + prefs.count() - p.count()
    assert g.count() == games.count() - len(dead_games)
