"""Corpus operators against brute force, round trips and hand-written results. All texts are made up."""

import itertools
import random
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ludus.llm import byte_bpe, chat, decontamination, language, line_spread, main_text, near_duplicates, top_k, toxicity, web_archive

# Small made-up documents: a copy, a near copy, an unrelated text, and odd rows.
BASE = " ".join(f"word{i}" for i in range(100))
DOCUMENTS = [
    (1, BASE, "en", "a"), (2, BASE.upper().replace("WORD", "word"), "en", "b"), (3, BASE + " more", "en", "c"),
    (4, " ".join(f"other{i}" for i in range(80)), "de", "a"), (5, None, None, None), (6, "", "en", "a"), (7, "  \n ", "en", "b"),
    (8, "two words", "en", "a"), (9, "two words", "en", "b"), (None, BASE, "en", "a"),
]


def documents(spark: SparkSession, rows=None):
    return spark.createDataFrame(rows or DOCUMENTS, "doc_id long, text string, lang string, source string")


def test_near_duplicates_link_copies_and_leave_odd_rows(spark):
    got = near_duplicates.near_duplicate_groups(documents(spark), width=3, percent=85).collect()
    groups = {r["id"]: r["component_id"] for r in got}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, None: None}
    assert {r["id"]: r["n_shingles"] for r in got if r["id"] in (1, 5, 8)} == {1: 98, 5: 0, 8: 1}
    kept = near_duplicates.drop_near_duplicates(documents(spark).withColumn("component_id", F.lit("mine")))
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8]
    assert near_duplicates.near_duplicate_groups(documents(spark).limit(0)).count() == 0


def test_groups_of_edited_copies_equal_an_exact_comparison(spark):
    # Made-up copies of one text with so few or so many edits that some link and some do not.
    rng = random.Random(4)
    texts = {}
    for i in range(160):
        words = [f"w{k}" for k in range(120)]
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(1000)}"
        texts[i] = words[: rng.randint(105, 120)]
    sets = {i: {tuple(words[k : k + 3]) for k in range(len(words) - 2)} for i, words in texts.items()}
    group = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    rows = [(i, " ".join(words), "en", "a") for i, words in texts.items()]
    got = near_duplicates.near_duplicate_groups(documents(spark, rows), width=3, percent=85).collect()
    assert len(set(group.values())) > 10
    assert {r["id"]: r["component_id"] for r in got} == group


def test_links_of_low_similarity_are_found(spark):
    # Made-up pairs that share 100 of 180 words.
    rows = [(2 * p + side, " ".join([f"p{p}w{i}" for i in range(100)] + [f"p{p}s{side}x{i}" for i in range(40)]), "en", "a")
            for p in range(40) for side in (0, 1)]
    got = near_duplicates.near_duplicate_groups(documents(spark, rows), width=1, percent=50).collect()
    assert {r["id"]: r["component_id"] for r in got} == {i: i - i % 2 for i in range(80)}


def test_boilerplate_stays_with_its_first_document(spark):
    line = "accept all cookies to go on"
    rows = [(i, f"{line}\nown text {i}", "en", site) for i, site in enumerate("abcd")] + [(9, line, "en", "e"), (10, None, "en", "f")]
    got = {r["doc_id"]: r["text"] for r in line_spread.drop_boilerplate(documents(spark, rows)).collect()}
    assert got == {0: f"{line}\nown text 0", 1: "own text 1", 2: "own text 2", 3: "own text 3", 10: None}
    same_site = documents(spark, [(i, line, "en", "a") for i in range(5)])
    assert line_spread.drop_boilerplate(same_site).count() == 5


def test_short_boilerplate_needs_more_sites(spark):
    # Made-up footers: three words need five sites, one word fifteen; Chinese has no blanks between words.
    def left(line, sites):
        rows = [(i, f"{line}\n\nown text {i}", "en", f"site {i}") for i in range(sites)]
        return sum(line in r["text"] for r in line_spread.drop_boilerplate(documents(spark, rows)).collect())

    assert [left("All rights reserved.", n) for n in (4, 5)] == [4, 1]
    assert [left("Menu", n) for n in (14, 15)] == [14, 1]
    assert [left("未经许可不得转载本站内容", n) for n in (2, 3)] == [2, 1]


def test_long_lines_are_boilerplate_from_two_sites_on(spark):
    passage = " ".join(f"word{i}" for i in range(12))
    rows = [(1, f"{passage}\none", "en", "a"), (2, f"{passage}\ntwo", "en", "b"), (3, f"{passage[:-7]}\nthree", "en", "a"),
            (4, f"{passage[:-7]}\nfour", "en", "b")]
    got = {r["doc_id"]: r["text"] for r in line_spread.drop_boilerplate(documents(spark, rows)).collect()}
    assert got == {1: f"{passage}\none", 2: "two", 3: f"{passage[:-7]}\nthree", 4: f"{passage[:-7]}\nfour"}


def _distance(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_edit_distance_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(500):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(2))
        assert decontamination.best_match(item, text)[0] == _distance(item, text)


def test_edited_benchmark_items_are_found(spark):
    item = "which river flows through the old town and under the stone bridge"
    rows = [(1, f"x {item.upper()}!! y", "en", "a"), (2, f"x {item.replace('stone', 'stome')} y", "en", "a"),
            (3, item[:30], "en", "a"), (4, None, "en", "a")]
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    got = decontamination.benchmark_matches(documents(spark, rows), items).collect()
    assert {(r["id"], r["item_id"], r["distance"]) for r in got} == {(1, 7, 0), (2, 7, 1)}


def test_items_that_share_an_id_or_have_none_are_all_found(spark):
    texts = ["the first made up question of them all", "another question with the same number", "a question that has no number at all"]
    items = spark.createDataFrame([(2**53 + 1, texts[0]), (2**53 + 1, texts[1]), (None, texts[2])], "item_id long, text string")
    rows = [(i, text, "en", "a") for i, text in enumerate(texts)] + [(3, " ".join(texts), "en", "a")]
    got = decontamination.benchmark_matches(documents(spark, rows), items).collect()
    ids = [2**53 + 1, 2**53 + 1, None]
    assert sorted(map(str, ((r["id"], r["item_id"]) for r in got))) == sorted(map(str, [*enumerate(ids), *((3, i) for i in ids)]))


def test_texts_with_a_long_part_of_an_item_are_dropped(spark):
    lines = [" ".join(f"{c}{i}" for i in range(30)) for c in "abc"]
    items = spark.createDataFrame([(1, "\n".join(lines))], "item_id long, text string")
    rows = [(1, lines[1], "en", "a"), (2, f"x {lines[0][20:]} y", "en", "a"), (3, lines[0][:40], "en", "a"), (4, None, "en", "a")]
    assert sorted(r["doc_id"] for r in decontamination.drop_contaminated(documents(spark, rows), items).collect()) == [3, 4]


def test_short_items_are_found_as_whole_words(spark):
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "谁写了红楼梦？"), (3, "?!")], "item_id long, text string")
    texts = ["Q: who wrote Hamlet", "who wrote hamlets", "who wrote Hamlt", "请问谁写了红楼梦呢", "who wrote hamlets? Who wrote Hamlet?", "?!"]
    got = decontamination.benchmark_matches(documents(spark, [(i, t, "en", "a") for i, t in enumerate(texts)]), items).collect()
    assert {(r["id"], r["item_id"], r["distance"]) for r in got} == {(0, 1, 0), (3, 2, 0), (4, 1, 0)}


def test_token_ids_equal_the_library_and_decode_back():
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.load_ranks(Path(byte_bpe.default_rank_file()).read_text().splitlines())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    own, rng = byte_bpe.Tokenizer(ranks), random.Random(1)
    texts = ["".join(rng.choices(" \n\t  ab'sreALL12é漢½.,!\x1c\x85　ßa😀", k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["a" * 20_000, "<|endoftext|>", ""]
    for text, ids in zip(texts, own.encode_all(texts)):
        assert ids == library.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_top_k_equals_brute_force(spark):
    rng = random.Random(2)
    vectors = {i: [rng.randint(-3, 3) for _ in range(4)] for i in range(300)}
    rows = [*vectors.items(), (900, None), (None, [1, 2, 3, 4])]
    got = top_k.top_k(spark.createDataFrame(rows, "id long, vector array<long>"), F.col("id") % 10 == 0, 3, pivots=8).collect()
    expected = set()
    for q in range(0, 300, 10):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:3], 1)}
    assert {tuple(r) for r in got} == expected


def test_language_backs_off_to_character_runs(spark):
    rows = [(i, "the thing with this", "en", "a") for i in range(5)] + [(9, "der schnee und schule", "de", "a")] * 5
    model = language.learn_languages(documents(spark, rows).withColumnRenamed("doc_id", "id"))
    evidence = language._Evidence(model)
    assert [language.predict(model, evidence, t)[0] for t in ("this", "schnell", "12 !", None)] == ["en", "de", "und", "und"]


def test_toxic_words_are_seen_through_disguise_but_not_in_exceptions():
    scorer = toxicity.Scorer(toxicity.Lexicon({"scum": 5.0, "trash": 5.0}, ["trash can"], 0.0, 4.0, -3.0))
    scores = [scorer.score(t) for t in ("you ѕсum", "tr4sh!", "a trash can", "viscum album", "", None)]
    assert [s >= 0.5 for s in scores] == [True, True, False, False, False, False]


def test_main_text_leaves_out_the_rest():
    model = main_text.Model(main_text.LABELLED_PAGES)
    page = ("<html><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First <b>bo</b>ld\n line.<p>Second.<div class=comments>"
            "<p>I disagree, as ever.</p></div></article><aside>More</aside><script>var x='<p>';</script><footer>End</footer>")
    assert model.extract(page) == "A & B First bold line. Second."
    assert [model.extract(t) for t in (None, "", "<p", "<script>x")] == ["", "", "", ""]


def test_archive_round_trip_and_revisits(spark):
    rows = [(1, "http://b.example/x y", "<p>é</p>"), (2, None, None), (3, "http://a.example/", "<p>é</p>"), (4, "http://a.example/", "z\r\n\r\nz")]
    archive = web_archive.write_archive(spark.createDataFrame(rows, "id long, url string, html string"))
    keys = [(web_archive.capture_key(web_archive.target(u, i)),) for i, u, _ in rows]
    read = web_archive.read_records(web_archive.find_captures(archive, spark.createDataFrame(keys, "key string"))).collect()
    got = {r["page_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"], r["payload"] and bytes(r["payload"])) for r in read}
    assert got[1] == ("response", None, 9, "<p>é</p>".encode()) and got[3] == ("revisit", 1, 9, None)
    assert got[2][:3] == ("response", None, 0) and got[4][3] == b"z\r\n\r\nz"


def test_role_repair_is_cheapest_and_rendered_in_order(spark):
    rng = random.Random(3)
    for _ in range(200):
        roles = rng.choices(["system", "user", "assistant", "tool"], k=rng.randint(1, 5))
        best = min(sum(chat.steps(r)[a][b][0] for r, a, b in zip(roles, (0, *p), p)) for p in itertools.product(range(4), repeat=len(roles)))
        cut = rng.randint(0, len(roles))
        assert chat.route([chat.costs(roles[:cut]), chat.costs(roles[cut:])])[0] == best
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", None)], "conv_id long, turn long, role string, text string")
    parts = chat.repaired_turns(turns).orderBy("place").collect()
    assert "".join(r["rendered"] for r in parts) == "<|im_start|>user\na\nb<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
