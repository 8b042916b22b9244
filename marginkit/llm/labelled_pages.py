"""Labelled pages that the main-text extractor learns from.

Pages are put together from common parts of web pages in many layouts. An element
with ``data-main="1"`` belongs to the main text with all that it holds, until an
element with ``data-main="0"``, which is clutter with all that it holds. Unmarked
elements outside both only frame the page.
"""

from __future__ import annotations

import random

#: Elements that hold the main text of a page.
MAIN = (
    "article", "article", "main", "div id=content", "div class=article", "div class='post-body'", "section class=story",
    "div class='entry text'", "td class=content", "article class='post'", "div id=main", "div",
)
#: Clutter with short texts or links, and clutter that may hold long texts.
LINKS = (
    "nav", "nav class=menu", "header", "header class='site-header'", "div id=header", "div id=nav", "div class=navbar",
    "ul class=menu", "p class=breadcrumb", "div class='share social'", "div class=related", "div class=pagination",
    "div class='tags'", "aside class=widget", "div class=toolbar",
)
CLUTTER = (
    "div class=ad", "div class=ads", "div class=advert", "div class='banner promo'", "div class=sponsored", "aside",
    "aside class=sidebar",
    "div class=sidebar", "div id=footer", "footer", "footer", "footer", "td class=sidebar", "footer class='site-footer'", "form", "form class=search",
    "div class='cookie notice'", "div class=consent", "div class='popup alert'", "div class=newsletter", "div class=subscribe",
    "div class=comments", "section id=comments", "div class='reader-comments'", "div class=replies", "div id=disqus",
)
FRAMES = ("div class=page", "div class=wrapper", "div id=container", "div", "table", "div class=row")
#: Parts of a main text; {} is a sentence.
PARTS = (
    "<h2>Part</h2>", "<p>{0}</p>", "<p>{0}{0}{0}</p>", "<p>{0}{0}</p>", "<p>Short one.</p>", "<p>See <a href=#>this other page</a>.</p>",
    "<ul><li>First point</li><li>{0}</li></ul>", "<ol><li><a href=#>A step</a></li><li>Next step</li></ol>", "<blockquote>Quoted words</blockquote>",
    "<table><tr><th>Year</th><td>Ten</td></tr></table>", "<pre>some code</pre>", "<figure><figcaption>A picture</figcaption></figure>",
    "<section><h3>Part</h3><p>{0}</p></section>", "<div><p>{0}</p></div>", "<blockquote><p>{0}</p></blockquote>", "<dl><dt>Word</dt><dd>Sense</dd></dl>",
)
SENTENCE = "A long running sentence with many plain words tells the reader what happened that day. "


def _element(opening: str, inside: str, mark: str = "") -> str:
    return f"<{opening}{mark}>{inside}</{opening.split()[0]}>"


def _clutter(pick: random.Random) -> str:
    if pick.random() < 0.5:
        links = "".join(f"<li><a href=#>{word}</a></li>" for word in ("Home", "World news", "About us")[: pick.randint(1, 3)])
        return _element(pick.choice(LINKS), pick.choice((f"<ul>{links}</ul>", "<a href=#>Home</a>", "<h1>The Site</h1>", "Some words")), " data-main=\"0\"")
    texts = (SENTENCE, f"<p>{SENTENCE}</p>", f"<h3>Title</h3><p>{SENTENCE * 2}</p>", "Few words", f"<div><p>{SENTENCE}</p><p>Nice.</p></div>")
    return _element(pick.choice(CLUTTER), pick.choice(texts), " data-main=\"0\"")


def labelled_pages(count: int = 400, seed: int = 5) -> list[str]:
    """Always the same ``count`` pages."""
    pick, pages = random.Random(seed), []
    for _ in range(count):
        parts = [part.format(SENTENCE) for part in pick.choices(PARTS, k=pick.randint(1, 6))]
        size = pick.choice((20, 100, 400))
        parts += [f"<p>{(SENTENCE * 5)[: pick.randint(5, size)]}</p>" for _ in range(pick.choice((1, 3, 8, 20)))]
        pick.shuffle(parts)
        parts.insert(0, pick.choice(("<h1>Title</h1>", "<header><h1>Title</h1></header>", "<h1>Title</h1><p>By the author</p>")))
        if pick.random() < 0.15:  # no element of its own around the main text
            main = "".join(part.replace(">", " data-main=\"1\">", 1) if part.count("<h") < 2 else "" for part in parts[1:])
        else:
            for _ in range(pick.choice((0, 0, 1, 2, 3))):
                parts.insert(pick.randint(1, len(parts)), _clutter(pick))
            main = _element(pick.choice(MAIN), "".join(parts), " data-main=\"1\"")
        body = "".join(_clutter(pick) for _ in range(pick.randint(0, 4))) + main
        body += "".join(_clutter(pick) for _ in range(pick.randint(0, 4)))
        for _ in range(pick.choice((0, 0, 1, 2))):
            body = _element(pick.choice(FRAMES), body)
        pages.append(f"<html><body>{body}</body></html>")
    return pages
