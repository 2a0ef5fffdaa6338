"""Labelled example pages for training the main-text model.

Pages are laid out at random from parts that real sites have. Elements of the
main text carry ``data-main="1"`` and other parts inside it ``data-main="0"``;
elements without the attribute have their parent's label. The words are
invented, so that a model can learn structure only.
"""

from __future__ import annotations

import random

# Class and id names that sites give to each part.
MAIN = ("article", "post", "content", "entry", "story", "main", "body", "text", "page-content", "article-body", "post-content", "entry-content")
OTHER = {
    "nav": ("nav", "menu", "navbar", "breadcrumb", "navigation", "topnav", "tabs", "pagination"),
    "header": ("header", "masthead", "banner", "site-header", "logo", "top"),
    "footer": ("footer", "site-footer", "copyright", "legal", "bottom", "colophon"),
    "aside": ("sidebar", "related", "widget", "aside", "recommended", "trending", "popular", "toc", "rail"),
    "notice": ("cookie", "notice", "consent", "alert", "gdpr", "popup", "modal", "overlay", "privacy"),
    "advert": ("ad", "ads", "advert", "sponsor", "promo", "advertisement", "sponsored", "banner-ad", "promotion"),
    "form": ("form", "newsletter", "subscribe", "search", "login", "signup", "contact-form", "subscription"),
    "comments": ("comments", "comment", "discussion", "replies", "respond", "disqus", "reply", "comment-list"),
    "share": ("share", "social", "tags", "meta", "byline", "buttons", "follow"),
}
TAG = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form", "comments": "section"}
PLAIN = 0.15  # share of pages without any other part


def _words(r: random.Random, low: int, high: int) -> str:
    n = r.randint(low, high)
    words = ["".join(r.choice("aeioulnrst") for _ in range(r.randint(2, 8))) for _ in range(n)]
    return " ".join(words).capitalize() + r.choice((".", ".", ""))


def _name(r: random.Random, names: tuple[str, ...], often: float = 0.8) -> str:
    return f' {r.choice(("class", "class", "id"))}="{r.choice(names)}"' if r.random() < often else ""


def _other(r: random.Random, kind: str) -> str:
    """A part that isn't main text."""
    tag = TAG.get(kind, "div") if r.random() < 0.6 else "div"
    attributes = _name(r, OTHER[kind], 0.6 if tag != "div" else 1.0)
    links = "".join(f'<li><a href="/{i}">{_words(r, 1, 4)}</a></li>' for i in range(r.randint(2, 8)))
    if kind == "nav":
        inner = f"<ul>{links}</ul>" if r.random() < 0.8 else links.replace("li>", "span>")
    elif kind == "aside":
        inner = f"<h3>{_words(r, 1, 3)}</h3>" + (f"<ul>{links}</ul>" if r.random() < 0.6 else f"<p>{_words(r, 5, 40)}</p>")
    elif kind == "comments":
        inner = f"<h3>{_words(r, 1, 3)}</h3>" + "".join(
            f'<{t}{_name(r, OTHER["comments"], 0.6)}><p>{_words(r, 3, 60)}</p></{t}>' for t in [r.choice(("div", "li", "article"))] * r.randint(1, 5)
        )
    elif kind == "form":
        inner = f"<p>{_words(r, 2, 12)}</p><label>{_words(r, 1, 2)}</label><input type=text><button>{_words(r, 1, 2)}</button>"
    elif kind in ("footer", "notice", "advert"):
        text = _words(r, 3, 40)
        inner = text if r.random() < 0.5 else f"<p>{text}</p>" + (f"<ul>{links}</ul>" if kind == "footer" else "")
    else:
        inner = r.choice((_words(r, 1, 8), f'<a href="/">{_words(r, 1, 4)}</a>', f"<ul>{links}</ul>"))
    return f'<{tag}{attributes} data-main="0">{inner}</{tag}>'


def _main(r: random.Random) -> str:
    """An article, with other parts inside it now and then."""
    parts = [f"<h1>{_words(r, 2, 10)}</h1>"]
    for _ in range(r.randint(1, 12)):
        kind = r.random()
        if kind < 0.7:
            text = _words(r, 1, 90)
            parts.append(f"<p>{text}" + r.choice(("</p>", "", f' <a href="/x">{_words(r, 1, 3)}</a></p>')))
        elif kind < 0.78:
            parts.append(f"<h2>{_words(r, 1, 7)}</h2>")
        elif kind < 0.84:
            parts.append("<ul>" + "".join(f"<li>{_words(r, 2, 20)}</li>" for _ in range(r.randint(2, 5))) + "</ul>")
        elif kind < 0.88:
            parts.append(f"<blockquote><p>{_words(r, 5, 40)}</p></blockquote>")
        elif kind < 0.91:
            parts.append("<table><tr>" + "".join(f"<td>{_words(r, 1, 4)}</td>" for _ in range(4)) + "</tr></table>")
        elif kind < 0.93:
            parts.append(f"<pre>{_words(r, 5, 30)}</pre>")
        elif kind < 0.95:
            parts.append(f"<figure><figcaption>{_words(r, 3, 15)}</figcaption></figure>")
        else:
            parts.append(_other(r, r.choice(("advert", "share", "form", "aside", "notice"))))
    tag = r.choice(("article", "article", "main", "div", "section", "td"))
    name = _name(r, MAIN, 0.5 if tag in ("article", "main") else 0.9)
    return f'<{tag}{name} data-main="1">{"".join(parts)}</{tag}>'


def _plain(r: random.Random) -> str:
    """A page of a few short paragraphs and nothing else."""
    text = "".join(f"<p>{_words(r, 2, 12)}</p>" for _ in range(r.randint(1, 3)))
    body = f'<body data-main="1">{r.choice((f"<div>{text}</div>", text))}</body>'
    return r.choice((f"<html><head><title>{_words(r, 2, 6)}</title></head>{body}</html>", body))


def labelled_pages(count: int, seed: int = 5) -> list[str]:
    """Pages with labelled elements; the same for the same seed."""
    r = random.Random(seed)
    pages = []
    for _ in range(count):
        if r.random() < PLAIN:
            pages.append(_plain(r))
            continue
        before = [_other(r, k) for k in ("notice", "header", "nav", "advert", "form") if r.random() < 0.55]
        after = [_other(r, k) for k in ("share", "comments", "aside", "advert", "form", "footer") if r.random() < 0.55]
        inner = _main(r)
        if r.random() < 0.4:
            inner = f'<div{_name(r, ("wrapper", "container", "row", "layout", "site"), 0.8)}>{"".join(before[1:])}{inner}{"".join(after[:-1])}</div>'
            before, after = before[:1], after[-1:]
        pages.append(f'<html><head><title>{_words(r, 2, 6)}</title></head><body data-main="0">{"".join(before)}{inner}{"".join(after)}</body></html>')
    return pages
