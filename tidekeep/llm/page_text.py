"""Main text of web pages, from the containers that a host's pages agree on.

Each page is read as blocks of text inside nested containers.  A page proposes
the innermost container that holds most of its text; container paths are
generalised to tags and classes without numbers, so pages of one template name
the same path.  The path that most pages of a host propose wins.  It only finds
the article: every page gives the text of the whole container that has a
headline, a lead or other text of its own around that path.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import fs
from .columns import free_name, ref, with_fields

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>|<[!?][^>]*+>", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: elements that hold no text and are never closed
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: elements whose content is not markup
RAW = set("script style textarea title".split())
#: elements that are never part of an article
ASIDE = set("aside button dialog footer form head header iframe menu nav noscript object select svg template".split()) | RAW
CONTAINERS = set("article body div h1 html main section table tbody td tr".split())
BLOCKS = CONTAINERS | ASIDE | set(
    "address blockquote caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary tfoot th thead ul".split())
#: words in a class or id that mark menus, adverts, notices, comments and the like
MARKERS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted related "
    "replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: what such a word may stand with if it is to mark a part of an article
FITTINGS = set(
    "area articles bar block box btn button buttons container content form icons inline inner item items label link "
    "links list module panel posts section slot stories unit wrap wrapper".split())
ARTICLE = re.compile(r"/(?:article|main)\b")
#: a class that names a part of the page only to say that it is there
LAYOUT = re.compile(r"\b(?:has|no|with|without)\b")
ROLES = set("alert banner complementary contentinfo dialog form menu navigation search".split())
#: the share of a page's text that the proposed container holds
MOST = 0.75


def _marks(parts: list[str], in_article: bool) -> bool:
    """Whether the words of a class or id name a menu, advert or the like.

    In an article they must all do so: "related-posts" is one, "related-work" is a part of the text.
    """
    if in_article:
        return not MARKERS.isdisjoint(parts) and all(p in MARKERS or p in FITTINGS or p.isdigit() for p in parts)
    return parts[0] in MARKERS or parts[-1] in MARKERS


def _is_aside(tag: str, attributes: str, in_article: bool = False) -> bool:
    """Whether an element is left out; the header of an article is a part of it."""
    if tag in ASIDE and not (in_article and tag == "header"):
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    for name, value in ATTRIBUTE.findall(attributes):
        for word in value.strip("\"'").lower().split():
            parts = re.split(r"[\W_]+", word)
            if name.lower() == "role":
                if word in ROLES:
                    return True
            elif not LAYOUT.search(word.replace("_", "-")) and _marks(parts, in_article):
                return True
    return False


def _step(tag: str, attributes: str) -> str:
    """A container's tag and classes, with numbers made alike."""
    classes = [v.strip("\"'").lower() for n, v in ATTRIBUTE.findall(attributes) if n.lower() == "class"]
    return ".".join([tag, *re.sub(r"\d+", "#", classes[0]).replace("/", "").split()]) if classes else tag


def blocks(html: str) -> list[tuple[str, str]]:
    """The page's text blocks in order, each with the path of its containers; asides are left out."""
    found: list[tuple[str, str]] = []
    pieces: list[str] = []
    #: open elements as (tag, path, whether text in them is left out)
    stack = [("", "", False)]
    opened: Counter = Counter()

    def close_block() -> None:
        text = " ".join(unescape("".join(pieces)).split()) if pieces else ""
        if text:
            found.append((stack[-1][1], text))
        pieces.clear()

    def close(tag: str) -> None:
        """Closes the innermost element of this tag and all within; an inline one only up to its block."""
        if not opened[tag]:
            return
        at = len(stack) - 1
        while stack[at][0] != tag:
            if tag not in BLOCKS and stack[at][0] in BLOCKS:
                return
            at -= 1
        for name, _, _ in stack[at:]:
            opened[name] -= 1
        del stack[at:]

    at, end = 0, len(html)
    while at < end:
        mark = MARKUP.search(html, at)
        if not stack[-1][2]:
            pieces.append(html[at:mark.start() if mark else end])
        if not mark:
            break
        at = mark.end()
        if not mark[2]:
            continue
        tag, attributes = mark[2].lower(), mark[3]
        if tag in BLOCKS:
            close_block()
        elif tag == "br" and not stack[-1][2]:
            pieces.append(" ")
        if mark[1]:
            close(tag)
            continue
        if tag in RAW:
            finish = re.compile(f"</{tag}", re.I).search(html, at)
            at = finish.start() if finish else end
        if tag in VOID or tag in RAW:
            continue
        if tag in BLOCKS:
            close("p")
        if tag == "li" and stack[-1][0] == "li":
            close("li")
        _, path, aside = stack[-1]
        if tag in CONTAINERS:
            path = f"{path}/{_step(tag, attributes)}"
        stack.append((tag, path, aside or _is_aside(tag, attributes, bool(ARTICLE.search(stack[-1][1])))))
        opened[tag] += 1
    close_block()
    return found


def proposed_path(found: list[tuple[str, str]]) -> str | None:
    """The innermost container path that holds most of a page's text; null for a page without text."""
    own: Counter = Counter()
    for path, text in found:
        own[path] += len(text)
    inside: Counter = Counter()
    for path, size in own.items():
        while path:
            inside[path] += size
            path = path.rpartition("/")[0]
    if not inside:
        return None
    least = MOST * max(inside.values())
    chosen = ""
    for path in sorted((p for p, n in inside.items() if n >= least), key=lambda p: p.count("/")):
        chosen = path
        if _tag(path) in ("article", "main"):
            break
    return chosen


def _within(path: str, place: str) -> bool:
    return path == place or path.startswith(place + "/")


def _tag(path: str) -> str:
    return path.rpartition("/")[2].partition(".")[0]


def article_path(found: list[tuple[str, str]], path: str) -> str:
    """The outermost container around a path that belongs to the same article.

    A container with text or a headline directly in it, beside the path, does, and
    so does one that holds the headline that the path lacks.  One that only adds
    other containers is page layout, and so is the page's body.
    """
    chosen = at = path
    while _tag(at) not in ("article", "main"):
        around = at.rpartition("/")[0]
        if _tag(around) in ("", "html", "body"):
            break
        added = {own for own, _ in found if _within(own, around) and not _within(own, at)}
        headlines = [own for own in added if _tag(own) == "h1"]
        direct = around in added or any(own.rpartition("/")[0] == around for own in headlines)
        lacking = headlines and not any(_tag(own) == "h1" for own, _ in found if _within(own, at))
        if added and not direct and not lacking:
            break
        if added:
            chosen = around
        at = around
    return chosen


def text_under(found: list[tuple[str, str]], path: str | None) -> str:
    """The article's text blocks around a container path, or around the page's own proposal if it has none there."""
    for wanted in (lambda: path, lambda: proposed_path(found)):
        place = wanted()
        if place and any(_within(own, place) for own, _ in found):
            place = article_path(found, place)
            return "\n".join(text for own, text in found if _within(own, place))
    return "\n".join(text for _, text in found)


def with_main_text(pages: DataFrame, html: str = "html", url: str = "url", name: str = "text") -> DataFrame:
    """Adds the main text of every page, blocks joined by line breaks.

    A page without text, or without HTML, has an empty one.  A page without a
    host in its URL gives the text of the container it proposes itself, as does
    one that has no text under its host's path.
    """

    @F.pandas_udf("string")
    def propose(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: proposed_path(blocks(page or "")))

    @F.pandas_udf("string")
    def extract(pages: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([text_under(blocks(page or ""), path) for page, path in zip(pages, paths)], dtype=object)

    host = F.regexp_extract(F.lower(ref(url)), r"^[a-z][a-z0-9+.-]*://([^/?#]+)", 1)
    hosts = F.when(host != "", host)
    votes = (pages.select(hosts.alias("_host"), propose(ref(html)).alias("path")).where("_host IS NOT NULL AND path IS NOT NULL")
             .groupBy("_host", "path").agg(F.count("*").alias("n")))
    # written first, so that Spark knows the table's size before it chooses how to join the pages
    folder = fs.new_work_dir(pages.sparkSession, "host-paths") + "/winners"
    votes.groupBy("_host").agg(F.max_by("path", F.struct("n", "path")).alias("_host_path")).write.parquet(folder)
    winners = pages.sparkSession.read.parquet(folder)
    at, under = free_name(pages, "_host"), free_name(pages, "_host_path")
    named = winners.select(F.col("_host").alias(at), F.col("_host_path").alias(under))
    placed = pages.withColumn(at, hosts).join(named, at, "left")
    text = extract.asNondeterministic()(ref(html), F.col(under))
    return with_fields(placed, F.struct(text.alias(name)), [name]).drop(at, under)
