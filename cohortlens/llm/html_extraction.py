"""Main text of web pages by consensus of a host's pages.

Each page's containers are scored by the prose in them, less if their tags or names
speak against an article, and the best one votes for its generalised path of tags and
classes.  The votes are counted per host; then each
page is read again and the containers on its host's winning path give the text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.texts import map_rows, settled

#: Elements that start a new block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog dir div dl dt "
    "fieldset figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hr html "
    "legend li main menu nav noscript ol option p pre section select summary table tbody td "
    "template textarea tfoot th thead title tr ul".split())
#: Elements that can hold an article or a part of a page.
_CONTAINERS = frozenset("article aside body button details dialog div dl fieldset figure footer form "
                        "head header html iframe main menu nav noscript object ol section select svg "
                        "table td template ul video audio canvas".split())
#: Elements whose content is no markup.
_RAW = frozenset("script style textarea title xmp".split())
#: Elements whose text is no text of the page.
_HIDDEN = frozenset("audio button canvas head iframe noscript object select svg template video".split())
#: Elements that seldom hold an article, though some pages lie in one as a whole.
_OTHER = frozenset("aside dialog footer form header menu nav".split())
#: Words in a class, id or role that speak for a part of the page that is no article.
_OTHER_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disclaimer disqus footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice notices notification pagination popup promo promotion related "
    "replies reply responses share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
#: Those of them that can also name a section of an article, as in related-work.
_DOUBTFUL_WORDS = frozenset("ad banner header notice notices promotion related responses share sharing social".split())
#: Words in a class or id that mark the whole article.
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>")
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_BLANK = re.compile(r"\s+")


#: Characters of prose that a section of an article has at least.
_SOME_PROSE = 120


class _Container:
    __slots__ = ("tag", "path", "hidden", "other", "doubtful", "parent", "article", "prose", "worth", "length")

    def __init__(self, tag: str, attributes: str, parent: _Container | None):
        named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes)}
        words = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", " ".join(named.values())).lower()))
        first = re.sub(r"[0-9]+", "#", (named.get("class") or named.get("id") or "").strip().lower())
        self.tag, self.parent, self.prose, self.worth, self.length = tag, parent, 0.0, 0, 0
        self.article = tag in ("article", "main") or bool(words & _ARTICLE_WORDS)
        self.hidden = (parent is not None and parent.hidden) or tag in _HIDDEN
        self.other = tag in _OTHER or (tag not in ("html", "body") and bool(words & _OTHER_WORDS))
        self.doubtful = tag not in _OTHER and words & _OTHER_WORDS <= _DOUBTFUL_WORDS
        step = tag + "".join(f".{word}" for word in sorted(first.split()))
        self.path = f"{parent.path}/{step}" if parent and parent.tag not in ("html", "body") else step

    def left_out(self) -> bool:
        """True for a part of the page that is no part of the article around it.

        An article's own header holds its headline.  A part whose name can go either way
        is judged by its text: it stays if it has some prose and few links.
        """
        if self.tag == "header" and any(outer.article for outer in self.around() if outer is not self):
            return self.worth <= self.length / 2
        return self.other and not (self.doubtful and self.worth >= max(_SOME_PROSE, self.length / 2))

    def around(self) -> Iterator[_Container]:
        """This container and all that it lies in, from the inside out."""
        at = self
        while at is not None:
            yield at
            at = at.parent


def _blocks(page: str):
    """``(container, text, linked characters)`` of each block of text in page order."""
    root = at = _Container("html", "", None)
    parts, links, in_link, pos = [], 0, False, 0

    def close():
        text = _BLANK.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        return text

    while pos < len(page):
        mark = page.find("<", pos)
        if mark < 0:
            mark = len(page)
        if mark > pos:
            parts.append(page[pos:mark])
            links += (mark - pos) * in_link
        if mark == len(page):
            break
        if page.startswith("<!--", mark):
            end = page.find("-->", mark + 4)
            pos = len(page) if end < 0 else end + 3
            continue
        if page.startswith(("<!", "<?"), mark):
            end = page.find(">", mark)
            pos = len(page) if end < 0 else end + 1
            continue
        tag = _TAG.match(page, mark)
        if not tag:  # a plain < in the text
            parts.append("<")
            pos = mark + 1
            continue
        pos, closing, name = tag.end(), tag[1], tag[2].lower()
        if name in _BLOCKS or name in _CONTAINERS:
            text = close()
            if text:
                yield at, text, links
            links = 0
        if name == "a":
            in_link = not closing
        if name in _RAW and not closing:
            end = re.compile(rf"</{name}[\s/>]", re.I).search(page, pos)
            pos = end.start() if end else len(page)
        elif name in _CONTAINERS and name != "html":
            if not closing:
                if not tag[3].endswith("/"):
                    at = _Container(name, tag[3], root if name == "body" else at)
            else:
                found = at
                while found is not None and found.tag != name:
                    found = found.parent
                if found is not None and found.parent is not None:
                    at = found.parent
    text = close()
    if text:
        yield at, text, links


def _best(blocks: list[tuple]) -> _Container | None:
    """The container with the most prose in and just below it.

    What lies in a part that seems to be no article counts by the share of the page's
    prose that the part holds: little in a menu, all of it in a form around the page.
    """
    scored, total = {}, 0
    for container, text, links in blocks:
        worth = max(len(text) - 2 * links, 0)
        total += worth
        for outer in container.around():
            outer.worth += worth
            outer.length += len(text)
    for container, text, links in blocks:
        worth = max(len(text) - 2 * links, 0)
        if worth:
            worth *= min((outer.worth for outer in container.around() if outer.other), default=total) / total
        for outer, share in zip(islice(container.around(), 3), (1.0, 0.5, 0.25), strict=False):
            outer.prose += worth * share
            scored[id(outer)] = outer
    best = max(scored.values(), key=lambda c: (c.prose, c.tag != "html"), default=None)
    return best if best is not None and best.prose else None


def _article_path(best: _Container | None) -> str | None:
    """The path of the outermost article around ``best``: an article's parts belong to it."""
    if best is None:
        return None
    path = best.path
    for outer in best.around():
        if outer.article and outer.tag not in ("html", "body"):
            path = outer.path
    return path


def _page_blocks(page: str) -> list[tuple]:
    return [block for block in _blocks(page) if not block[0].hidden]


def best_path(page: str) -> str | None:
    """The generalised path of the container that holds the page's article."""
    return _article_path(_best(_page_blocks(page)))


def text_on_path(page: str, path: str | None) -> str:
    """The blocks inside containers on ``path``; if it has none, on the page's own best path.

    Parts inside that seem to be no article are left out, but never the page's best
    container, what it lies in, or others on the same paths.
    """
    blocks = _page_blocks(page)
    best = _best(blocks)
    kept = {outer.path for outer in best.around()} if best else set()

    def inside(container, wanted):
        for outer in container.around():
            if outer.path == wanted:
                return True
            if outer.path not in kept and outer.left_out():
                return False
        return wanted is None

    text = " ".join(text for container, text, _ in blocks if path is not None and inside(container, path))
    if text:
        return text
    own = _article_path(best)
    return " ".join(text for container, text, _ in blocks if inside(container, own))


def _host():
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def host_paths(pages: DataFrame) -> DataFrame:
    """``host, path``: the path that most pages of each host vote for; null is all hosts'.

    Only hosts whose vote differs from that of all pages together have a row of their own.
    """
    votes = settled(map_rows(
        pages.select(_host().alias("host"), "html"), ["host", "html"],
        lambda rows: ((host.decode(), path) for host, page in rows
                      if (path := best_path((page or b"").decode())) is not None),
        {"host": "string", "path": "string"})
        .groupBy("host", "path").agg(F.count("*").alias("votes")))
    winner = F.max_by("path", F.struct("votes", "path")).alias("path")
    overall = (votes.groupBy("path").agg(F.sum("votes").alias("votes")).agg(winner)
               .select(F.lit(None).cast("string").alias("host"), "path"))
    common = overall.select(F.col("path").alias("common"))
    own = votes.groupBy("host").agg(winner)
    return overall.unionByName(own.join(F.broadcast(common), F.col("path") != F.col("common")).drop("common"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: the article of every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    comments are left out, unless the page's article lies in what is named so.  White space inside a block becomes one space, and blocks are
    joined by one space.  A null or empty page gives an empty text; a null url counts as
    one host; repeated rows each get their row.
    """
    paths = settled(host_paths(pages))
    common = paths.where("host is null").select("path").first()
    common = common[0] if common else None
    own = paths.where("host is not null").select(F.col("host").alias("own_host"), "path")
    routed = (pages.select("page_id", "url", "html", _host().alias("host"))
              .join(own, F.col("host") == F.col("own_host"), "left")
              .withColumn("path", F.coalesce("path", F.lit(common), F.lit(""))))
    return (map_rows(routed, ["page_id", "url", "html", "path"],
                     lambda rows: ((page_id, url, text_on_path((page or b"").decode(), path.decode()))
                                   for page_id, url, page, path in rows),
                     {"page_id": "long", "url": "string", "text": "string"})
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
