"""Main text on common forms of pages, each with short and long clutter.  The pages are made up."""

from __future__ import annotations

import pytest

from wellspark.llm.html_text import main_text

STORY = [f"Paragraph {k} tells the story in plain words, with commas, and with enough of them to count." for k in range(6)]
BODY = "".join(f"<p>{p}</p>" for p in STORY)
SHORT = "<p>I liked this, thanks.</p>"
LONG = "".join(f"<p>Somebody else wrote a long remark number {k}, with commas, opinions, and a lot of detail about nothing.</p>" for k in range(12))


@pytest.mark.parametrize("clutter", [SHORT, LONG], ids=["short", "long"])
@pytest.mark.parametrize("page", [
    "<article>{story}</article><section id='comments'><article>{clutter}</article></section>",
    "<div class='post'>{story}</div><div id='comments'>{clutter}</div>",
    "<div class='post'>{story}<div class='comment'>{clutter}</div></div>",
    "<div><div class='sidebar'>{clutter}</div><div>{story}</div></div>",
    "<div>{story}<div class='advertisement'>{clutter}</div></div>",
    "<div class='cookie-banner'>{clutter}</div><div>{story}</div>",
])
def test_clutter_goes_at_any_length(page, clutter):
    assert main_text(f"<body>{page.format(story=BODY, clutter=clutter)}</body>") == "\n".join(STORY)


def test_a_form_around_the_page_is_no_form_in_it():
    login = "<form><label>Name</label><input><button>Go</button></form>"
    assert main_text(f"<body><form id='aspnetForm'><div>{BODY}</div>{login}</form></body>") == "\n".join(STORY)
    assert main_text(f"<body><div>{BODY}</div>{login}</body>") == "\n".join(STORY)


def test_title_and_paragraphs_around_the_article_stay():
    page = f"<main><h1>Title</h1><p>A short lead.</p><article>{BODY}</article><p>The end.</p></main>"
    assert main_text(page).split("\n") == ["Title", "A short lead.", *STORY, "The end."]


def test_a_tagline_in_the_site_header_goes():
    page = f"<body><div class='wrapper'><header><p>News since 1900</p></header><div>{BODY}</div><p>The end.</p></div></body>"
    assert main_text(page).split("\n") == [*STORY, "The end."]
