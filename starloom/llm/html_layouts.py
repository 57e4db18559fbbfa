"""Made-up pages in many layouts, with every block marked, to teach what a page's main text is."""

from __future__ import annotations

import random

#: Marks a block of main text in a made-up page.
MAIN = "\x01"
_SYLLABLES = "an ber co da el fi gra hu in jo ka lu mi no or pa qui re sol ta un ver wi xa yo zen th st ing er".split()
_CONTENT = ("article", "main", 'div class="content"', 'div id="content"', 'div class="post-body"', 'div class="entry-content"',
            'section class="article-text"', 'div class="story"', 'div id="main"', "div")
_MENUS = ("nav", 'div class="menu"', 'div id="navigation"', 'ul class="nav-links"', 'div class="breadcrumbs"', 'div role="navigation"')
_HEADERS = ("header", 'div class="header"', 'div id="masthead"', 'div class="top-bar"')
_FOOTERS = ("footer", 'div class="footer"', 'div id="footer"', 'div class="site-info"')
_SIDES = ("aside", 'div class="sidebar"', 'div id="sidebar"', 'div class="widget"', 'div class="related-posts"', 'aside class="right-column"')
_ADS = ('div class="ad"', 'div class="ads banner"', 'div class="advert"', 'div class="sponsored"', 'aside class="promo"', 'div id="ad-slot"')
_NOTICES = ('div class="cookie-notice"', 'div id="cookie-banner"', 'div class="notice"', 'div class="gdpr consent"', 'div class="alert"', 'div role="dialog"')
_COMMENTS = ('section class="comments"', 'div id="comments"', 'ol class="comment-list"', 'div class="reader-comments"', 'div class="discussion replies"', 'section id="comments"')
_FORMS = ("form", 'form class="newsletter"', 'form id="search"', 'form class="login"')


def _words(rng: random.Random, count: int, style: str = "plain") -> str:
    made = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]
    if style == "shouted":
        return " ".join(w.upper() + "!!" for w in made)
    if style == "stuttered":
        return " ".join(made[k // 12 * 12] for k in range(count))
    if style == "marked":
        return " ".join(w + rng.choice((" |", "%%%", "***", "$$$", "###")) for w in made)
    for k in range(0, count, 9):
        made[k] = made[k].capitalize()
    return " ".join(made) + rng.choice((".", ".", "", "?", "!"))


def _in(tag: str, inner: str) -> str:
    return f"<{tag}>{inner}</{tag.split()[0]}>"


def made_up_page(rng: random.Random) -> str:
    """A page whose main blocks begin with ``MAIN``."""
    style = rng.choice(("plain", "plain", "plain", "shouted", "stuttered", "marked"))

    def text(low: int = 4, high: int = 60) -> str:
        return _words(rng, rng.randint(low, high))

    def links(count: int) -> str:
        return "".join(_in(rng.choice(("li", "li", "div")), f'<a href="/{k}">{text(1, 3)}</a>') for k in range(count))

    def side(kind: tuple[str, ...]) -> str:
        tag = rng.choice(kind)
        if kind is _MENUS:
            return _in(tag, rng.choice((links, lambda n: _in("ul", links(n))))(rng.randint(2, 8)))
        if kind is _FORMS:
            return _in(tag, f"<label>{text(1, 4)}</label><input name=q><button>{text(1, 2)}</button>" + rng.choice(("", _in("p", text(3, 15)))))
        if kind is _COMMENTS:
            one = rng.choice(("div", "li", 'div class="comment"', "article", "p"))
            return _in(tag, _in("h3", text(1, 3)) + "".join(_in(one, _in("p", text(3, 50))) for _ in range(rng.randint(1, 5))))
        body = rng.choice((text(2, 30), _in("p", text(3, 40)), _in("h3", text(1, 4)) + _in("ul", links(3)), _in("div", text(3, 30))))
        return _in(tag, rng.choice(("", "&copy; ")) + body)

    def part() -> str:
        mark = lambda low=1, high=80: MAIN + _words(rng, rng.randint(low, high), style if rng.random() < 0.8 else "plain")
        return rng.choice((
            lambda: _in("p", mark()), lambda: _in("p", mark()), lambda: _in("p", mark(20, 120)), lambda: f"<p>{mark()}",
            lambda: f"<p><b>{mark()}<br>{mark()}</p>", lambda: _in("h2", mark(1, 8)), lambda: _in("ul", "".join(_in("li", mark(1, 20)) for _ in range(3))),
            lambda: _in("blockquote", mark()), lambda: f"<p>{mark()} <a href='/x'>{text(1, 4)}</a> {text()}</p>", lambda: _in("div", mark(10)),
            lambda: _in("table", _in("tr", _in("td", mark(1, 5)) + _in("td", mark(1, 5)))), lambda: _in("pre", mark(3, 20))))()

    title = text(3, 9)
    inner = [_in(rng.choice(("h1", "h1", "h2")), MAIN + title)] + [part() for _ in range(rng.randint(1, 12))]
    for kind in (_ADS, _SIDES, _FORMS, _COMMENTS, _NOTICES, _MENUS, _FOOTERS):
        if rng.random() < 0.12:
            inner.insert(len(inner) if kind in (_COMMENTS, _FOOTERS) else rng.randint(1, len(inner)), side(kind))
    body = _in(rng.choice(_CONTENT), "".join(inner))
    before = [side(k) for k in (_HEADERS, _MENUS, _NOTICES, _ADS, _FORMS, _SIDES) if rng.random() < 0.5]
    after = [side(k) for k in (_COMMENTS, _SIDES, _ADS, _NOTICES, _FORMS) if rng.random() < 0.4]
    rng.shuffle(before)
    page = "".join(before) + body + "".join(after) + (side(_FOOTERS) if rng.random() < 0.8 else "")
    for _ in range(rng.randint(0, 2)):
        page = _in(rng.choice(("div", 'div class="wrapper"', 'div id="page"', 'div class="container"')), page)
    return f"<html><head><title>{title}</title></head><body>{page}</body></html>"
