"""Learning of languages and toxicity from small labelled corpora. All texts are made up."""

from ludus.llm import language, toxicity


def test_signs_that_are_no_letters_have_no_language(spark):
    rows = [(i, "the thing with this", "en") for i in range(5)] + [(9, "der schnee und schule", "de")]
    model = language.learn_languages(spark.createDataFrame(rows, "id long, text string, lang string"))
    evidence = language._Evidence(model)
    for text in ("½ ②", "Ⅷ", "12 !", "", " \n", None):
        assert not any(map(str.isalpha, text or "")) or text == "Ⅷ"
        assert language.predict(model, evidence, text) == ("und", 0.0)
    assert language.predict(model, evidence, "thi½ng with")[0] == "en"


def test_a_rare_language_keeps_its_words(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_WORDS", 40)
    rows = [(i, " ".join(f"{a}x{b}" for a in "abcdef" for b in "ghijkl"), "en") for i in range(50)] + [(99, "kaksi kolme", "fi")]
    model = language.learn_languages(spark.createDataFrame(rows, "id long, text string, lang string"))
    assert {"kaksi", "kolme"} <= model.words.keys() and len(model.words) == 22


def test_languages_without_training_rows(spark):
    model = language.learn_languages(spark.createDataFrame([], "id long, text string, lang string"))
    assert language.predict(model, language._Evidence(model), "any words")[0] == "und"


def _labelled(spark):
    rows = [(i, f"you are a vileword{'s' * (i % 2)} {chr(97 + i % 26) * 3} number {i} of many", 1) for i in range(40)]
    rows += [(100 + i, f"you are in a {chr(97 + i % 26) * 3} garden number {i} of many", 0) for i in range(200)]
    return spark.createDataFrame(rows, "id long, text string, toxic int")


def test_a_lexicon_is_learned_and_does_not_depend_on_how_terms_are_counted(spark, monkeypatch):
    lexicon = toxicity.learn_lexicon(_labelled(spark))
    scorer = toxicity.Scorer(lexicon)
    assert [scorer.score(t) >= 0.5 for t in ("what a vileword", "V1LEW0RDS", "a garden", "", None)] == [True, True, False, False, False]
    monkeypatch.setattr(toxicity, "HELD_TERMS", 5)
    assert toxicity.learn_lexicon(_labelled(spark)) == lexicon


def test_labels_of_one_kind_or_none_teach_nothing(spark):
    labelled = _labelled(spark)
    for rows in (labelled.where("toxic = 1"), labelled.where("toxic = 0"), labelled.limit(0)):
        assert toxicity.learn_lexicon(rows) == toxicity.Lexicon()
