"""Labelled web pages to learn page layout from.

The pages are made up: common layouts filled with invented words. Each comes with
its main text, so the extractor can be trained on them or on annotated pages of
one's own in the same form.
"""

from __future__ import annotations

import random

#: Wrappers of main text, and of everything around it, as found on common page layouts.
MAIN = ["<article>", "<main>", '<div class="content">', '<div id="main-content">', '<div class="post-body">',
        '<section class="article-text">', '<div class="entry-content">', '<article class="story">', "<div>", "<div>", "<section>"]
CHROME = {
    "menu": ["<nav>", '<div class="menu">', '<ul class="navigation">', '<div class="breadcrumb">', '<div id="nav">'],
    "header": ["<header>", '<div class="header">', '<div id="site-header">', '<div class="topbar">'],
    "footer": ["<footer>", '<div class="footer">', '<div id="footer">', '<div class="copyright">'],
    "sidebar": ["<aside>", '<div class="sidebar">', '<div class="related">', '<aside class="widget">'],
    "notice": ['<div class="cookie notice">', '<div class="cookie-banner">', '<div class="alert">',
               '<div id="consent">', '<div class="notice">', '<div role="dialog" class="popup">'],
    "advert": ['<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="promo">',
               '<div class="sponsored">', '<aside class="advertisement">', '<div class="banner">'],
    "form": ["<form>", '<form class="newsletter">', '<form id="login">', '<form class="search">', '<div class="subscribe">'],
    "comments": ['<section class="comments">', '<div id="comments">', '<div class="comment">', '<ol class="comment-list">'],
    "share": ['<div class="share">', '<div class="social">', '<div class="tags">'],
}


def _closing(opening: str) -> str:
    return f"</{opening[1:].split()[0].rstrip('>')}>"


class _Writer:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.lines: list[str] = []

    def sentence(self, least: int, most: int) -> str:
        letters = "abcdefghiklmnoprstuvwz"
        words = ("".join(self.draw.choices(letters, k=self.draw.randint(2, 9))) for _ in range(self.draw.randint(least, most)))
        return " ".join(words).capitalize() + "."

    def main(self, inner: list[str]) -> str:
        """Headings, paragraphs, lists and quotes; ``inner`` is clutter that stands between them.

        Some articles are short, and some have nameless blocks for paragraphs.
        """
        blocks, paragraph = [], self.draw.choice(["p", "p", "p", "div"])
        for k in range(self.draw.randint(*self.draw.choice([(1, 3), (2, 12)]))):
            tag = "h1" if k == 0 else self.draw.choices([paragraph, "h2", "li", "blockquote", "td", "pre"], [12, 2, 2, 1, 1, 1])[0]
            text = self.sentence(1, 9) if tag[0] == "h" else self.sentence(*self.draw.choice([(1, 5), (8, 60), (40, 120)]))
            self.lines.append(text)
            wrap = {"li": "<ul><li>{}</li></ul>", "td": "<table><tr><td>{}</td></tr></table>"}.get(tag, f"<{tag}>{{}}</{tag}>")
            blocks.append(wrap.format(text))
        for clutter in inner:
            blocks.insert(self.draw.randint(1, len(blocks)), clutter)
        return "".join(blocks)

    def chrome(self, kind: str) -> str:
        opening = self.draw.choice(CHROME[kind])
        if kind in ("menu", "share") or self.draw.random() < 0.25:
            items = "".join(f'<li><a href="/x">{self.sentence(1, 3)}</a></li>' for _ in range(self.draw.randint(1, 8)))
            body = items if opening.startswith(("<ul", "<ol")) else f"<ul>{items}</ul>"
        else:
            tag = self.draw.choice(["", "p", "h3", "div"])
            texts = [self.sentence(*self.draw.choice([(1, 6), (5, 40)])) for _ in range(self.draw.randint(1, 4))]
            body = "".join(f"<{tag}>{t}</{tag}>" for t in texts) if tag else " ".join(texts)
        return f"{opening}{body}{_closing(opening)}"


def sample_pages(count: int = 600, seed: int = 5) -> list[tuple[str, str]]:
    """(html, main text) of ``count`` made-up pages, the same for the same seed."""
    pages = []
    for k in range(count):
        write = _Writer(seed * 100_000 + k)
        inner = [write.chrome(c) for c in write.draw.sample(["advert", "share", "form", "sidebar", "notice"], write.draw.choice([0, 0, 1, 2]))]
        opening = write.draw.choice(MAIN)
        # A few pages have their article among everything else, without an element around it.
        article = write.main(inner)
        body = [article if write.draw.random() < 0.12 else f"{opening}{article}{_closing(opening)}"]
        around = write.draw.sample(sorted(CHROME), write.draw.randint(2, len(CHROME)))
        above = [write.chrome(c) for c in around if c in ("menu", "header", "notice", "advert")]
        below = [write.chrome(c) for c in around if c not in ("menu", "header", "notice", "advert")]
        inside = "".join(above + body + below)
        page = f'<div class="page wrapper">{inside}</div>' if write.draw.random() < 0.4 else inside
        pages.append((f"<html><head><title>x</title></head><body>{page}</body></html>", "\n".join(write.lines)))
    return pages
