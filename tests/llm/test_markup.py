"""Tags and comments of web pages, on made-up markup."""

import time

import pytest

from llm.html_extraction import _TOKEN, _within


def _left(html):
    return _TOKEN.sub("|", html)


def test_empty_comments_end_where_they_begin():
    assert _left("a<!-->b<!--->c<!-- x > y -->d<!-- open") == "a|b|c|d|"


def test_quoted_values_may_hold_a_closing_bracket():
    assert _left("""a<img alt='x > y'>b<p title = "1 > 0" id=q>c<br>d<a b="unclosed>e""") == "a|b|c|d|e"


def test_long_tags_take_linear_time():
    start = time.time()
    assert _left("<p " + 'a="b" = ' * 100_000 + ">x") == "|x"
    assert time.time() - start < 5


@pytest.mark.parametrize("name", ["commentList", "user-opinions", "responses", "COMMENTS", "adBanner2"])
def test_names_of_surroundings_are_read_word_by_word(name):
    assert _within("div", f' class="{name}"', (), 0) == (("around", 0),)
