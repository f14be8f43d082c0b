"""Labelled example pages: made-up pages in common layouts, with the article marked by ``data-main`` attributes."""

from __future__ import annotations

import random

#: What holds an article.
HOLDERS = """<article>; <article>; <article>; <article>; <article>; <main>; <main>; <article class="post">; <main id="main">; <div class="post-content">; <div class="entry">; <div class="entry-content">;
<div id="content">; <div class="article-body">; <section class="story">; <div class="text">; <div role="main">; <div class="page-content">;
<section>; <div class="news-item">; <div class="body-text">; <div itemprop="articleBody">; <div>""".replace("\n", " ").split("; ")

#: What surrounds or interrupts an article.  L stands for links, T for a text, S for a short one.
CLUTTER = """<nav><ul>L</ul></nav>
<nav>L</nav>
<nav class="breadcrumbs">L</nav>
<div class="menu"><ul>L</ul></div>
<ul class="nav navigation">L</ul>
<ul id="menu">L</ul>
<header><h2>S</h2><p>T</p></header>
<header class="site-header">S L</header>
<div id="header"><p>S</p>L</div>
<div class="masthead topbar">S</div>
<aside><h3>S</h3><p>T</p></aside>
<aside class="sidebar"><p>T</p><ul>L</ul></aside>
<div class="sidebar"><h3>S</h3><p>T</p></div>
<div id="sidebar" class="widget"><ul>L</ul></div>
<div class="cookie-notice"><p>T</p><button>S</button></div>
<div class="cookies consent">T</div>
<div class="notice">T</div>
<div class="alert" role="alert"><p>T</p></div>
<div class="banner">T</div>
<div class="popup modal"><p>T</p></div>
<div class="ad">T</div>
<div class="ads">T</div>
<div class="advert"><p>T</p></div>
<div class="advertisement">T</div>
<div class="sponsored"><a>T</a></div>
<div class="sponsor promo">T</div>
<div id="promotion"><p>T</p></div>
<form><label>S</label><input><button>S</button></form>
<form class="search"><p>T</p><select><option>S<option>S</select></form>
<form><p>T</p><textarea>S</textarea></form>
<div class="newsletter signup subscribe"><p>T</p></div>
<div class="login">S</div>
<section class="comments"><h2>S</h2><div class="comment"><p>T</p></div><div class="comment"><p>T</p><p>T</p></div></section>
<section id="comments"><article class="comment"><p>T</p></article></section>
<ol class="comment-list"><li class="comment">T</li><li class="comment">T</li></ol>
<div class="comment"><p>S</p><p>T</p></div>
<div class="replies responses"><p>T</p></div>
<div id="disqus" class="discussion">T</div>
<div class="reviews reader"><p>T</p></div>
<div class="related"><h3>S</h3><ul>L</ul></div>
<div class="recommended more"><p>T</p>L</div>
<div class="share social">L</div>
<div class="tags">L</div>
<div class="pagination pager">L</div>
<footer><p>T</p></footer>
<footer>S</footer>
<footer>&copy; S T</footer>
<div id="footer" class="copyright">T</div>
<div class="disclaimer legal"><p>T</p></div>""".split("\n")

#: Parts of an article.
PARTS = """<p>T</p>; <p>T</p>; <p>T</p>; <p>T</p>; <p>S</p>; <p>T <a>S</a> T</p>; <h2>S</h2>; <h3>S</h3>; <p><b>T<br>; <div>T</div>; <div><p>T</p><p>S</p></div>;
<ul><li>T</li><li>S</li><li>S</li></ul>; <ol><li>S<li>T</ol>; <blockquote><p>T</p></blockquote>; <blockquote>T</blockquote>; <pre>T</pre>;
<figure><img><figcaption>S</figcaption></figure>; <table><tr><th>S<th>S<tr><td>S<td>T</table>; <dl><dt>S<dd>T</dl>; T; <section><h2>S</h2><p>T</p></section>;
<header><h1>S</h1><p>S</p></header>""".replace("\n", " ").split("; ")


def marked(html: str, label: int) -> str:
    """``html`` with its first element labelled."""
    end = min(i for i in (html.find(">"), html.find(" ")) if i > 0) if html.startswith("<") else 0
    return f"{html[:end]} data-main={label}{html[end:]}" if end else html


def labelled_pages(pages: int = 200, seed: int = 1) -> list[str]:
    """Pages of random parts: an article in a holder or bare, mostly with clutter before, after or within it."""
    rng = random.Random(seed)

    def filled(html: str) -> str:
        words = {"S": (1, 9), "T": (1, rng.choice((12, 60, 250)))}
        links = "".join(f"<li><a href=x>{'w' * rng.randint(2, 9)}</a></li>" for _ in range(rng.randint(1, 8)))
        if "<ul" not in html:
            links = links.replace("<li>", "").replace("</li>", " ")
        return "".join(links if c == "L" else " ".join("w" * rng.randint(1, 9) for _ in range(rng.randint(*words[c]))) + "." if c in words else c for c in html)

    def clutter(most: int) -> list[str]:
        return [marked(filled(c), 0) for c in rng.sample(CLUTTER, rng.randint(0, most))]

    out = []
    for _ in range(pages):
        parts = [filled(c) for c in ["<h1>S</h1>", *rng.choices(PARTS, k=rng.randint(1, 10))]]
        if rng.random() < 0.15:
            article = "".join(marked(p, 1) for p in parts if p.startswith("<"))
        else:
            for extra in clutter(2) if rng.random() < 0.3 else []:
                parts.insert(rng.randint(1, len(parts)), extra)
            holder = rng.choice(HOLDERS)
            article = f"{marked(holder, 1)}{''.join(parts)}</{holder[1:].split()[0].rstrip('>')}>"
        if rng.random() < 0.3:
            article = f'<div class="{rng.choice(("container", "wrapper", "page", "row", "layout site"))}">{"".join(clutter(2))}{article}{"".join(clutter(2))}</div>'
        bare = rng.random() < 0.1
        out.append(article if bare else f"<html><head><title>S</title></head><body>{''.join(clutter(5))}{article}{''.join(clutter(5))}</body></html>")
    return out
