"""Labelled web pages, composed at random from page parts whose role is known.

An element with the attribute LABEL is content (1) or not (0), and so is all within it
until the next label. The words are invented; only lengths and links matter.
"""

from __future__ import annotations

import random
from collections.abc import Callable

LABEL = "data-content"

#: Page parts that are not content: {few}, {some} and {many} words, {links} and {list} of links.
AROUND = (
    "<nav>{list}</nav>", '<div class="menu">{list}</div>', '<ul id="navigation"><li>{links}</li></ul>', '<div class="breadcrumbs">{links}</div>',
    "<header><h1>{few}</h1><p>{few}</p></header>", '<div id="header"><h2>{few}</h2>{list}</div>', '<div class="site-header masthead">{few}</div>',
    "<aside><h3>{few}</h3><p>{some}</p></aside>", '<div class="sidebar"><h3>{few}</h3>{list}<p>{some}</p></div>', '<div id="side"><div class="widget"><p>{some}</p></div></div>',
    '<div class="ad">{some}</div>', '<div class="advert"><p>{some}</p></div>', '<div class="ads">{few}</div>', '<div id="banner"><p>{some}</p></div>',
    '<div class="sponsored promo"><h4>{few}</h4><p>{some}</p></div>', '<div class="cookie-notice"><p>{some}</p></div>', '<div class="notice">{some}</div>',
    '<div id="consent" role="alert"><p>{some}</p></div>', '<section class="popup modal"><p>{some}</p></section>', '<p class="notice">{some}</p>',
    "<form><p>{some}</p><label>{few}</label></form>", '<div class="newsletter subscribe"><form><p>{few}</p></form></div>', '<form class="search login">{few}</form>',
    '<section class="comments"><h3>{few}</h3><div class="comment"><p>{many}</p></div><div class="comment"><p>{some}</p></div></section>',
    '<div id="comments"><ol class="commentlist"><li><p>{many}</p></li><li><p>{some}</p></li></ol></div>', '<div class="discussion"><article class="reply"><p>{many}</p></article></div>',
    '<section id="comments"><article><p>{some}</p></article><article><p>{many}</p></article></section>',
    '<section class="related"><h3>{few}</h3>{list}</section>', '<div class="share social">{links}</div>',
    "<footer><p>{some}</p></footer>", "<footer>{few} {links}</footer>", '<div class="footer"><p>{some}</p>{list}</div>', '<div id="copyright">{few}</div>',
)
#: What holds the content; most pages also have wrappers around it.
HOLDERS = (
    ("<article>", "</article>"), ("<article>", "</article>"), ("<main>", "</main>"), ("<main><article>", "</article></main>"), ('<div class="content">', "</div>"),
    ('<div id="main"><div class="post">', "</div></div>"), ('<div class="article-body">', "</div>"), ('<div class="entry-content">', "</div>"),
    ('<section class="story">', "</section>"), ('<div class="text">', "</div>"), ("<div>", "</div>"),
)
#: Blocks of content.
WITHIN = (
    "<p>{many}</p>", "<p>{many}</p>", "<p>{some}</p>", "<p>{few}</p>", "<h2>{few}</h2>", "<ul><li>{some}</li><li>{few}</li></ul>", "<ol><li>{some}</li></ol>",
    "<blockquote><p>{some}</p></blockquote>", "<pre>{some}</pre>", "<table><tr><td>{few}</td><td>{few}</td></tr></table>", "<figure><figcaption>{few}</figcaption></figure>",
    "<div>{many}</div>", "<div><p>{some}</p></div>", "<section><h3>{few}</h3><p>{many}</p></section>", "<p>{some} {links}</p>", "<header><h1>{few}</h1></header>",
    '<div class="header-image"><p>{many}</p></div>', '<div class="sidebar-left"><p>{many}</p></div>', '<div class="ad-free"><p>{many}</p><p>{some}</p></div>',
)
#: Content without any block of its own, or with a single one.
SHORT = ("{few}", "{some}", "{many}", "{many}<br>{many}", "<p>{few}</p>", "<p>{some}</p>", "<p>{many}</p>", "<h1>{few}</h1><p>{some}</p>", "<h1>{few}</h1><p>{many}</p>")


def compose_pages(count: int = 400, seed: int = 11) -> list[str]:
    """Labelled pages; the same for the same arguments."""
    draw = random.Random(seed)
    return [_page(draw) for _ in range(count)]


def _page(draw: random.Random) -> str:
    labelled = lambda part, label: part.replace(">", f' {LABEL}="{label}">', 1)
    inner = ["<h1>{few}</h1>"] * (draw.random() < 0.8) + draw.choices(WITHIN, k=draw.randint(1, 12))
    if draw.random() < 0.3:
        inner = [draw.choice(SHORT)]
    if draw.random() < 0.5:
        for part in draw.choices(AROUND, k=draw.randint(1, 4)):
            inner.insert(draw.randint(1, len(inner)), labelled(part, 0))
    start, end = draw.choice(HOLDERS)
    body = labelled(start, 1) + "".join(inner) + end
    before, after = draw.choices(AROUND, k=draw.randint(0, 4)), draw.choices(AROUND, k=draw.randint(0, 4))
    body = "".join([*before, body, *after])
    for _ in range(draw.randint(0, 2)):
        body = draw.choice(("<div>", '<div id="page">', '<div class="wrapper">')) + body + "</div>"
    return f"<html><body>{_fill(body, draw)}</body></html>"


def _fill(part: str, draw: random.Random) -> str:
    words = lambda low, high: " ".join("lorem" for _ in range(draw.randint(low, high)))
    links = lambda: " ".join(f'<a href="#">{words(1, 4)}</a>' for _ in range(draw.randint(2, 6)))
    fillers: dict[str, Callable[[], str]] = {
        "{few}": lambda: words(1, 8), "{some}": lambda: words(4, 30), "{many}": lambda: words(20, 200), "{links}": links,
        "{list}": lambda: "<ul>" + "".join(f'<li><a href="#">{words(1, 4)}</a></li>' for _ in range(draw.randint(2, 8))) + "</ul>",
    }
    for name, filler in fillers.items():
        while name in part:
            part = part.replace(name, filler(), 1)
    return part
