"""Labelled web pages to learn from: common layouts, filled with invented blocks.

Each block has a tag, words for its class, and whether its own text belongs to the article.
"""

from __future__ import annotations

import random

#: Containers of an article: tag and class.
ARTICLES = [
    ("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "article"), ("div", "content"),
    ("div", "post-content"), ("div", "entry-content"), ("div", "article-body"), ("div", "post-body"),
    ("section", "story"), ("section", "article-text"), ("div", "main-text"), ("div", "page-content"), ("div", ""),
]
#: Blocks around or within an article that are no part of it: tag, class and what its items are.
OTHERS = [
    ("nav", "", "links"), ("nav", "menu", "links"), ("div", "menu", "links"), ("ul", "navigation", "links"),
    ("div", "breadcrumbs", "links"), ("div", "pagination", "links"), ("header", "", "short"),
    ("header", "site-header", "short"), ("div", "header", "short"), ("footer", "", "short"),
    ("footer", "site-footer", "links"), ("div", "footer", "short"), ("div", "copyright legal", "short"),
    ("aside", "", "long"), ("aside", "sidebar", "links"), ("div", "sidebar", "long"), ("div", "widget", "links"),
    ("div", "related-posts recommended", "links"), ("div", "ad", "long"), ("div", "ads advert", "long"),
    ("div", "advertisement banner", "short"), ("section", "sponsored promo", "long"), ("div", "cookie-notice", "long"),
    ("div", "cookie consent banner", "long"), ("div", "notice alert", "long"), ("div", "popup modal", "short"),
    ("div", "newsletter subscribe signup", "short"), ("form", "", "short"), ("form", "search", "short"),
    ("form", "login", "short"), ("div", "share social", "links"), ("div", "comments", "comments"),
    ("section", "comments", "comments"), ("ol", "comment-list", "comments"), ("div", "comment reply", "long"),
    ("div", "disqus discussion responses", "comments"),
]
WRAPPERS = [("div", "wrapper"), ("div", "container"), ("div", "page"), ("div", "row"), ("div", "")]
CONTENT_TAGS = ["p", "p", "p", "p", "h2", "h3", "ul", "blockquote", "pre", "table", "figure", "div", "section",
                "plain div", "plain div", "link list"]


def _text(rng: random.Random, low: int, high: int) -> str:
    """Filler of a length between the two, short ones as likely as ten times longer ones."""
    return "x" * round(low * (high / low) ** rng.random())


def _other(rng: random.Random, tag: str, words: str, items: str) -> str:
    if items == "links":
        item = "li" if tag in ("ul", "nav", "ol") or rng.random() < 0.6 else "div"
        inner = "".join(f"<{item}><a href='/'>{_text(rng, 4, 20)}</a></{item}>" for _ in range(rng.randint(2, 7)))
        inner = inner if tag in ("ul", "ol") or item == "div" else f"<ul>{inner}</ul>"
    elif items == "comments":
        opening, closing = rng.choice([("<div class='comment'><p>", "</p></div>"), ("<p>", "</p>"), ("<li>", "</li>")])
        inner = "".join(f"{opening}{_text(rng, 10, 900)}{closing}" for _ in range(rng.randint(1, 4)))
    else:
        inner = _text(rng, 8, 60) if items == "short" else _text(rng, 20, 600)
        inner = f"<p>{inner}</p>" if rng.random() < 0.5 else inner
    return f"<{tag} class='{words}'>{inner}</{tag}>"


def _content(rng: random.Random) -> str:
    tag = rng.choice(CONTENT_TAGS)
    if tag == "ul":
        items = "".join(f"<li data-content>{_text(rng, 10, 150)}</li>" for _ in range(rng.randint(2, 5)))
        return f"<ul data-content>{items}</ul>"
    if tag == "table":
        cells = "".join(f"<td data-content>{_text(rng, 2, 30)}</td>" for _ in range(3))
        return f"<table data-content><tr data-content>{cells}</tr></table>"
    if tag == "plain div":
        return f"<div data-content>{_text(rng, 20, 1500)}</div>"
    if tag == "link list":
        kind = rng.choice(["ul", "ol"])
        items = "".join(f"<li data-content><a href='/'>{_text(rng, 10, 80)}</a></li>" for _ in range(rng.randint(2, 5)))
        return f"<{kind} data-content>{items}</{kind}>"
    if tag in ("div", "section", "figure"):
        return f"<{tag} data-content><p data-content>{_text(rng, 40, 900)}</p></{tag}>"
    return f"<{tag} data-content>{_text(rng, 5, 60) if tag in ('h2', 'h3') else _text(rng, 3, 1500)}</{tag}>"


def _layout_table(rng: random.Random, article: str) -> str:
    """An old page laid out as a table: a menu beside or above the article."""
    menu = "".join(f"<a href='/'>{_text(rng, 4, 20)}</a>{rng.choice([' ', ' | ', '<br>'])}" for _ in range(rng.randint(3, 8)))
    if rng.random() < 0.5:
        menu = "<ul>" + "".join(f"<li><a href='/'>{_text(rng, 4, 20)}</a></li>" for _ in range(rng.randint(2, 8))) + "</ul>"
    between = rng.choice(["", "</tr><tr data-content>"])
    first = f"<tr{' data-content' * (not between)}>"
    return (f"<table data-content>{first}<td>{menu}</td>{between}<td data-content>{article}</td></tr></table>")


def labelled_pages(count: int = 900, seed: int = 11) -> list[str]:
    """Pages whose article blocks, and all elements around them, carry the attribute ``data-content``."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        blocks = [_content(rng) for _ in range(rng.randint(1, 8))]
        for _ in range(rng.choice([0, 0, 1, 2])):
            blocks.insert(rng.randint(0, len(blocks)), _other(rng, *rng.choice(OTHERS[15:])))
        tag, words = rng.choice(ARTICLES)
        heading = f"<h1 data-content>{_text(rng, 5, 90)}</h1>" if rng.random() < 0.7 else ""
        inner = f"<{tag} class='{words}' data-content>{heading}{''.join(blocks)}</{tag}>"
        before = "".join(_other(rng, *rng.choice(OTHERS)) for _ in range(rng.randint(0, 3)))
        after = "".join(_other(rng, *rng.choice(OTHERS)) for _ in range(rng.randint(0, 4)))
        bare = rng.random()
        if bare < 0.06:  # a page of nothing but text
            pages.append(f"<body data-content>{_text(rng, 20, 2000)}</body>")
        elif bare < 0.14:  # an article without a container
            pages.append(f"<body data-content>{before}{heading}{''.join(blocks)}{after}</body>")
        elif bare < 0.26:
            pages.append(f"<body data-content>{before}{_layout_table(rng, heading + ''.join(blocks))}{after}</body>")
        elif rng.random() < 0.4:
            wrapper, kind = rng.choice(WRAPPERS)
            pages.append(f"<body data-content>{before}<{wrapper} class='{kind}' data-content>{inner}{after}</{wrapper}></body>")
        else:
            pages.append(f"<body data-content>{before}{inner}{after}</body>")
    return pages
