"""Main text of web pages, by deducing the template that a site's pages share.

A page's tokens are the elements that can hold a part of it, each named by its place among
the others. Tokens
with the same occurrence vector (how often each page of the host has them) form a class. A
class belongs to the template if most pages have it, if its tokens always come in one order,
and if it nests with the other classes: each lies between two tokens of the next outer one.

Text inside a template token fills a slot. A slot that says the same on every page is fixed
and is left out, with menus and the like; one that differs is open. A paragraph
that all stories repeat stays, as it stands in an open slot. Names of elements and classes only
label slots: as menu, header, footer, sidebar, notice, advert, form or comment, or as the article, whose
slots are taken whole and alone.

Null and empty pages give an empty text, an empty table an empty result. Equal pages of a host
count once for its template, and each is extracted. Hosts with fewer than ``MIN_PAGES``
different pages, or without an open slot, have no fixed slots. A column named like the result
is replaced; all others stay.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.session import cut_lineage

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|([^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
#: Elements that stand in a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind closes.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
SCOPES = frozenset("article aside body div footer header main nav ol section table td th ul blockquote".split())
#: Elements, and words in their class, id or role, that are not part of the article. A name
#: counts if it has no words besides these and ``PART_WORDS``: "ad-slot", not "has-sidebar".
ASIDE = frozenset("nav header footer aside form button select dialog menu head".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer menu modal nav navbar navigation"
    " newsletter notice popup promo promoted recommended related respond share sharing sidebar social sponsor sponsored subscribe widget widgets".split()
)
PART_WORDS = frozenset(
    "area bar block bottom box button buttons container form global inner item items left link links list main outer panel posts primary right secondary section signup site slot"
    " top unit wrap wrapper".split()
)
CONTENT = frozenset(("article", "main"))
CONTENT_WORDS = frozenset(("article", "main", "articlebody", "content", "post", "entry"))
#: Elements that can be tokens of a template; the others are parts of a text.
SLOTS = frozenset("article aside body div footer form header main nav section".split())
MIN_SUPPORT = 0.6
MIN_PAGES = 2
LARGE_HOST = 100
SLICES = 64


class Element:
    __slots__ = ("name", "path", "words", "parent", "named_aside", "alike")

    def __init__(self, name: str, words: frozenset[str], parent: Element | None, named_aside: bool = False):
        self.name, self.words, self.parent, self.named_aside = name, words, parent, named_aside
        self.alike: Counter[str] = Counter()
        self.path = ""
        if parent:
            own = ".".join((name, *sorted(words)))
            parent.alike[own] += name in SLOTS
            self.path = f"{parent.path}/{own}/{parent.alike[own]}"

    def is_aside(self) -> bool:
        # An article's own header holds its title.
        inside = self.name == "header" and any(e.name in CONTENT for e in self.around())
        return self.name in ASIDE and not inside or self.named_aside and self.name not in ("body", "html")

    def is_content(self) -> bool:
        return self.name in CONTENT or bool(self.words & CONTENT_WORDS) and self.name in ("div", "section", "td")

    def token(self) -> int:
        import xxhash

        return xxhash.xxh64_intdigest(self.path) - (1 << 63)

    def slot(self) -> Element:
        """The innermost element around a text, or itself, that can be a token."""
        return next((e for e in (self, *self.around()) if e.name in SLOTS), self)

    def around(self) -> Iterator[Element]:
        element = self
        while element := element.parent:
            yield element


def _names_aside(names: str) -> bool:
    """Whether one of an element's whole names says that it is not part of the article."""
    parts = [{w.lower() for w in WORD.findall(name)} for name in names.split()]
    return any(words & ASIDE_WORDS and words <= ASIDE_WORDS | PART_WORDS for words in parts)


def blocks(page: str) -> Iterator[tuple[Element, str | None]]:
    """Every element as it opens, with None, and every block of text with the element around it."""
    at, text = Element("", frozenset(), None), []
    block = at

    def ended() -> Iterator[tuple[Element, str]]:
        if said := " ".join(html.unescape("".join(text)).split()):
            yield block, said
        text.clear()

    for raw, closes, name, attributes, chars in TOKEN.findall(page):
        if chars:
            if not text:
                block = at
            text.append(chars)
            continue
        name = name.lower()
        if name == "br":
            text.append(" ")
        if not name or name in VOID and name != "hr":
            continue
        if name not in INLINE:
            yield from ended()
        if closes:
            if any(e.name == name for e in (at, *at.around())):
                while at.name != name:
                    at = at.parent
                at = at.parent
            continue
        shut = SIBLINGS.get(name, frozenset()) | ({"p"} if name in CLOSES_P else set())
        element = at
        while shut and element.parent and element.name not in SCOPES:
            if element.name in shut:
                at = element.parent
            element = element.parent
        if name in VOID:
            continue
        names = " ".join(map("".join, NAMES.findall(attributes))) if attributes.strip() else ""
        words = frozenset(w.lower() for w in WORD.findall(names))
        named_aside = bool(words & ASIDE_WORDS) and _names_aside(names)
        if name in INLINE and not named_aside:
            words = frozenset()
        at = Element(name, words, at, named_aside)
        if name not in INLINE:
            yield at, None
    yield from ended()


def outline(page: str | None) -> tuple[list[int], dict[int, int | None]]:
    """A page's tokens in order, and for each the digest of the text in its slots, None without any."""
    import xxhash

    tokens: list[int] = []
    said: dict[int, list[str]] = {}
    for element, text in blocks(page or ""):
        if text is None:
            if element.name in SLOTS:
                tokens.append(element.token())
                said.setdefault(tokens[-1], [])
        elif not any(e.is_aside() for e in (element, *element.around())):
            said.setdefault(element.slot().token(), []).append(text)
    digest = lambda texts: xxhash.xxh64_intdigest("\n".join(texts)) - (1 << 63) if texts else None
    return tokens, {token: digest(said[token]) for token in dict.fromkeys(tokens)}


def judge_classes(tokens: list[int], class_of: dict[int, int]) -> dict[int, int | None]:
    """For each class on a page the digest of its tokens' order, None if the class is out of order or
    crosses another one."""
    size = Counter(class_of.values())
    order: dict[int, list[int]] = {}
    broken: set[int] = set()
    begun: list[tuple[int, list[int]]] = []
    for token in tokens:
        if (own := class_of.get(token)) is None:
            continue
        if any(c == own for c, _ in begun):
            while begun[-1][0] != own:  # the outer class goes on before the inner one is complete
                broken.add(begun.pop()[0])
        else:
            begun.append((own, []))
        seen = begun[-1][1]
        seen.append(token)
        if len(seen) == size[own]:
            if order.setdefault(own, seen) != seen:
                broken.add(own)
            begun.pop()
    broken.update(c for c, _ in begun)
    return {c: None if c in broken else hash(tuple(order[c])) for c in order.keys() | broken}


def main_text(page: str | None, template: dict[int, bool]) -> str:
    """The article of a page, one line per block. ``template`` tells which of its tokens have a fixed slot.

    What holds the main element is no aside, whatever its name. The same goes for what holds
    an article element, if the page has no other article and less text besides.
    """
    parts = list(blocks(page or ""))
    holders = {e for element, text in parts if text is None and element.name == "main" for e in element.around()}
    text, is_named = _open_text(parts, template, holders)
    if not is_named:
        around = {e for element, said in parts if said is None and element.name == "article" for e in element.around()}
        if any(e.is_aside() for e in around - holders):
            text = max(text, _open_text(parts, template, holders | around)[0], key=len)
    return text


def _open_text(parts: list[tuple[Element, str | None]], template: dict[int, bool], holders: set[Element]) -> tuple[str, bool]:
    """The text outside asides, and whether a content element holds it."""
    found, contents = [], set()
    for element, text in parts:
        chain = (element, *element.around())
        if any(e not in holders and e.is_aside() for e in chain):
            continue
        if text is None:
            if element.is_content() and (element.name in CONTENT or not template or element.token() in template):
                contents.add(element)
            continue
        found.append((chain, element, text))
    named = {e for e in contents if e.name in CONTENT} or contents
    inner = {e for e in named if e.name == "article"} or named
    if inner and any(inner.intersection(chain) for chain, _, _ in found):
        return "\n".join(text for chain, _, text in found if inner.intersection(chain)), True
    return "\n".join(text for _, element, text in found if not template.get(element.slot().token())), False


def _beside(rows: DataFrame, per_host: DataFrame, large: list[str]) -> DataFrame:
    """``rows`` with what ``per_host`` says about their ``host``; the rows of ``large`` hosts are dealt
    over ``SLICES`` keys."""
    is_large = F.col("host").isin(large)
    slices = F.when(is_large, F.sequence(F.lit(0), F.lit(SLICES - 1))).otherwise(F.array(F.lit(0)))
    dealt = F.when(is_large, F.pmod(F.monotonically_increasing_id(), F.lit(SLICES)).cast("int")).otherwise(F.lit(0))
    return rows.withColumn("slice", dealt).join(per_host.withColumn("slice", F.explode(slices)), ["host", "slice"], "left").drop("slice")


def deduce_templates(pages: DataFrame, large: list[str]) -> DataFrame:
    """Per host the tokens of its template, and whether the slot of each is fixed: columns host,
    token, fixed (two arrays). ``pages`` has host and html.

    A token's occurrence vector is summed up as one number, so tokens meet by an ordinary
    aggregation, and no host's pages are brought together.
    """

    def outlined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, number, page in zip(batch["host"], batch["page"], batch["html"]):
                tokens, said = outline(page)
                count = Counter(tokens)
                rows.append((host, number, tokens, [{"token": t, "n": count[t], "said": d} for t, d in said.items()]))
            yield pd.DataFrame(rows, columns=["host", "page", "tokens", "slots"])

    @F.pandas_udf("array<struct<class:bigint,order:bigint>>")
    def judged(tokens: pd.Series, members: pd.Series, classes: pd.Series) -> pd.Series:
        return pd.Series(
            [
                [{"class": c, "order": o} for c, o in judge_classes(page.tolist(), dict(zip(m.tolist(), of.tolist()))).items()]
                for page, m, of in zip(tokens, members, classes)
            ],
            dtype=object,
        )

    rows = pages.where("html IS NOT NULL").select("host", F.xxhash64("html").alias("page"), "html")
    schema = "host string, page long, tokens array<long>, slots array<struct<token:bigint,n:bigint,said:bigint>>"
    outlines = cut_lineage(rows.mapInPandas(outlined, schema).dropDuplicates(["host", "page"]))
    sizes = outlines.groupBy("host").agg(F.count("*").alias("all")).where(F.col("all") >= MIN_PAGES)
    often = lambda count: F.col(count) >= MIN_SUPPORT * F.col("all")
    tokens = (
        outlines.select("host", "page", F.inline("slots"))
        .groupBy("host", "token")
        .agg(
            F.count("*").alias("pages"),
            F.sum(F.xxhash64("page", "n").cast("decimal(38,0)")).alias("vector"),
            F.count("said").alias("texts"),
            (F.min("said") == F.max("said")).alias("same"),
        )
        .join(sizes, "host")
        .where(often("pages"))
        .withColumn("fixed", often("texts") & F.coalesce("same", F.lit(False)))
        .withColumn("open", F.coalesce(~F.col("same"), F.lit(False)))
    )
    classes = tokens.groupBy("host", "pages", "vector").agg(F.min("token").alias("class"), F.collect_list(F.struct("token", "fixed", "open")).alias("members"))
    classes = cut_lineage(classes.select("host", "class", F.inline("members")))
    # Each of these tokens is on most pages, so a host has few more of them than one page.
    of_host = classes.groupBy("host").agg(F.collect_list(F.struct("token", "class")).alias("m"))
    valid = (
        _beside(outlines.select("host", "tokens"), of_host, large)
        .where("m IS NOT NULL")
        .select("host", F.inline(judged("tokens", F.col("m.token"), F.col("m.class"))))
        .groupBy("host", "class")
        .agg(F.count("*").alias("n"), F.count("order").alias("ordered"), F.min("order").alias("least"), F.max("order").alias("most"))
        .where("n = ordered AND least = most")
    )
    return (
        classes.join(valid.select("host", "class"), ["host", "class"])
        .groupBy("host")
        .agg(F.collect_list(F.struct("token", "fixed")).alias("t"), F.max("open").alias("varies"))
        .select("host", F.col("t.token").alias("token"), F.transform("t", lambda t: t["fixed"] & F.col("varies")).alias("fixed"))
    )


def extract_main_text(pages: DataFrame, url: str = "url", html_column: str = "html", result: str = "text") -> DataFrame:
    """``pages`` with the column ``result``, the main text of each whole page.

    Pages meet their host's template in a join. Those of a host with at least one in
    ``LARGE_HOST`` of all pages are dealt over ``SLICES`` keys, and its template is repeated for each.
    """

    @F.pandas_udf("string")
    def extracted(html_texts: pd.Series, tokens: pd.Series, fixed: pd.Series) -> pd.Series:
        known: dict[bytes, dict[int, bool]] = {b"": {}}
        out = []
        for page, token, is_fixed in zip(html_texts, tokens, fixed):
            key = b"" if token is None else token.tobytes()
            if key not in known:
                known[key] = dict(zip(token.tolist(), is_fixed.tolist()))
            out.append(main_text(page, known[key]))
        return pd.Series(out, dtype=object)

    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))
    hosted = pages.select(host.alias("host"), F.col(html_column).alias("html"), F.struct(*[c for c in pages.columns if c != html_column]).alias("row"))
    sizes = cut_lineage(hosted.groupBy("host").agg(F.count("*").alias("all")))
    total = sizes.agg(F.sum("all")).first()[0] or 0
    # At most LARGE_HOST hosts can be this large.
    large = [r["host"] for r in sizes.where(F.col("all") * LARGE_HOST >= total).select("host").collect()]
    found = _beside(hosted, deduce_templates(hosted.select("host", "html"), large), large)
    columns = [F.col("html" if c == html_column else f"row.`{c}`").alias(c) for c in pages.columns if c != result]
    return found.select(*columns, extracted.asNondeterministic()("html", "token", "fixed").alias(result))
