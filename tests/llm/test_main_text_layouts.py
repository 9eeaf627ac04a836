"""Main text of pages in layouts that the model was not trained on. All pages are made up."""

import time

import pytest

from ludus.llm import main_text

TEXT = "The river rose overnight, and by morning the lower streets were closed to all traffic. Nobody was hurt."
MODEL = main_text.Model(main_text.LABELLED_PAGES)


@pytest.mark.parametrize("page, expected", [
    (f"<html><body><div><h2>Flood</h2><p>{TEXT}</p><p>{TEXT}</p></div></body></html>", f"Flood {TEXT} {TEXT}"),
    (f"<body><p>{TEXT}</p></body>", TEXT),
    (TEXT, TEXT),
    (f"<body><main><details><p>{TEXT}</p></details></main></body>", TEXT),
    (f"<body><article><h1>Flood</h1><p>{TEXT}</p></article><div id=disqus_thread><p>{TEXT} I saw it</p></div></body>", f"Flood {TEXT}"),
    (f"<body><article><p>{TEXT}</p><form><p>Your mail address please</p></form><p>{TEXT}</p></article></body>", f"{TEXT} {TEXT}"),
    (f"<body><p>{TEXT}</p><script src=/a/>var a=1;</script></body>", TEXT),
    (f"<body><section><h1>Flood</h1><p>{TEXT}</p></section><footer>Imprint</footer></body>", f"Flood {TEXT}"),
    ("", ""), (None, ""), ("<script src=/a/>var a=1;", ""),
])
def test_the_article_and_nothing_else(page, expected):
    assert MODEL.extract(page) == expected


def test_time_grows_with_the_page():
    start = time.process_time()
    main_text.parse("<div>" * 50_000 + TEXT + "</section></div>" * 50_000)
    assert time.process_time() - start < 5
