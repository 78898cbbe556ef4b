"""Article text that unusual markup must not cost; the pages are made up for the test."""

import pytest

from slotwise.llm.html_text import main_text, trained_tree

BODY = "The river rose by two metres within one night, and the old bridge had to be closed until the water fell again."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f'<article><header class="entry-header"><h1>High water</h1></header><p>{BODY}</p></article>', f"High water\n\n{BODY}"),
        (f"<article><p title=don't>{BODY}</p></article>", BODY),
        (f'<article><p><img alt="5" tall">{BODY}</p></article>', BODY),
        (f'<article><p data-a = "x > y" data-b=\'>\'>{BODY}</p></article>', BODY),
        (f"<article><p>{BODY} It held <math><mi>x</mi><mo>+</mo><mn>1</mn></math> tons.</p></article>", f"{BODY} It held x+1 tons."),
        (f'<header class="site-header">Our site</header><article><p>{BODY}</p></article>', BODY),
    ],
)
def test_markup(page, text):
    assert main_text(page, trained_tree()) == text
