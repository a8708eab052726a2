"""The main text of web pages, chosen by tag-path ratios.

Text blocks with the same path from the root belong to the same part of a page
template. Long texts with punctuation mark the paths of the article, short ones
those of menus and lists of links. What markup already names as something else,
such as menus, forms, adverts or comments, is left out first, unless it is a name or a
form around most of the page's long text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements whose content is never part of the article.
SKIPPED = frozenset("""aside audio button canvas datalist dialog embed fieldset footer head iframe input
                       menu nav noscript object script select style svg template textarea title video""".split())
# Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption
                      figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre search
                      section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open one of these kinds, up to the nearest of the containers.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
           "option": ({"option"}, {"select"})}
# Words in a class, id or role that name parts other than the article; "has-sidebar" and the like name a layout.
_OTHER_PARTS = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus"
    r"|disclaimer|footer|menu|modal|nav|navbar|navigation|newsletter|notices?|outbrain|pagination|popup|promo\w*"
    r"|related|repl(?:y|ies)|respond|share|sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|taboola|toolbar"
    r"|widget)(?=$|[\s_-])", re.IGNORECASE)
_COMMENTS = re.compile(r"comment|disqus|repl(?:y|ies)|respond", re.IGNORECASE)
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMENT_END = re.compile(r"(?<=--)-*>|--!?>")
# A document type may hold declarations of its own in brackets.
_DECLARATION_END = re.compile(r"(?:(?<=<!doctype)[^>\[]*\[.*?\]\s*)?>", re.IGNORECASE | re.DOTALL)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
_CONTAINERS = ("article", "main", "section", "div", "td")
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Paths with at least this share of the best path's score hold content.
CONTENT_SHARE = 0.2
# The innermost element with at least this share of the chosen text is taken whole.
CONTAINER_SHARE = 0.9
# Texts of this length with punctuation tell whether a name or a form tag can be right about an element.
LONG_TEXT = 100
# An element with a larger share of them is not left out for its name. Comments can outweigh an article.
NAMED_SHARE, COMMENTS_SHARE = 0.5, 0.9


class _Blocks(HTMLParser):
    """Collects the text blocks of a page with their paths, outside all skipped elements.

    Paths are numbered, and each knows the path one step shorter, so that the effort
    grows with the page however deep its elements lie. Elements left out for a name
    or as a form are known by their position in the page. Those in ``trusted`` are
    read; the long texts in the others are measured.
    """

    def __init__(self, trusted: frozenset[tuple[int, int]] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.trusted = trusted
        self.open: list[tuple[str, int, bool]] = []            # tag, path, skipped
        self.count = Counter()                                 # open elements of each tag
        self.paths = Paths()
        self.blocks: list[tuple[int, str, bool]] = []          # path, text, whether it is mostly links
        self.parts: list[str] = []
        self.linked = 0                                        # characters of the block inside links
        self.doubted: list[tuple[int, int]] = []               # depth and number of open named elements
        self.named: list[tuple[int, tuple[int, int], bool]] = []   # the one around it, position, for comments
        self.never = 0                                         # depth of the outermost element skipped for good
        self.unread: list[str] = []
        self.long_texts: list[tuple[int, int]] = []            # innermost named element, length

    def _measure(self) -> None:
        text = " ".join("".join(self.unread).split())
        self.unread = []
        if len(text) >= LONG_TEXT and _PUNCTUATION.search(text):
            self.long_texts.append((self.doubted[-1][1] if self.doubted else -1, len(text)))

    def end_block(self) -> None:
        if self.unread:
            self._measure()
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1][1] if self.open else 0, text, 2 * self.linked > len(text)))
        self.parts, self.linked = [], 0

    def _leave(self, depth: int) -> None:
        left = [tag for tag, _, _ in self.open[depth:]]
        if not BLOCKS.isdisjoint(left):
            self.end_block()
        del self.open[depth:]
        self.count.subtract(left)
        if self.never > depth:
            self.never = 0
        while self.doubted and self.doubted[-1][0] > depth:
            if self.unread:
                self._measure()
            self.doubted.pop()

    def _implied_ends(self, tag: str) -> None:
        closed, within = _CLOSES.get(tag, ({"p"}, {"button", "td", "th", "caption"}) if tag in BLOCKS else ((), ()))
        if not any(self.count[t] for t in closed):
            return
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in within:
                break
            if self.open[depth][0] in closed:
                self._leave(depth)
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag == "hr":
            self._implied_ends(tag)
            self.end_block()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        values = {name: value or "" for name, value in attrs}
        named = " ".join(values.get(n, "") for n in ("class", "id", "role")).strip()
        _, path, inside = self.open[-1] if self.open else ("", 0, False)
        other = tag not in ("html", "body", "main", "article") and bool(named and _OTHER_PARTS.search(named))
        site_header = tag == "header" and not (self.count["article"] or self.count["main"])
        hidden = ("hidden" in values or values.get("aria-hidden") == "true"
                  or bool(_HIDDEN.search(values.get("style", ""))))
        never = tag in SKIPPED or site_header or hidden
        if tag in BLOCKS:
            path = self.paths.below(path, tag, named)
        self.open.append((tag, path, inside or never))
        self.count[tag] += 1
        if self.never:
            return
        if never:
            self.never = len(self.open)
        elif (other or tag == "form") and (at := self.getpos()) not in self.trusted:
            if self.unread:
                self._measure()
            self.open[-1] = tag, path, True
            around = self.doubted[-1][1] if self.doubted else -1
            self.doubted.append((len(self.open), len(self.named)))
            self.named.append((around, at, tag != "form" and bool(_COMMENTS.search(named))))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.count[tag]:
            return
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self._leave(depth)
                break
            if self.open[depth][0] in BLOCKS and tag not in BLOCKS and tag not in SKIPPED:
                break                                           # a stray end of an inline element

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.parts.append(data)
            self.linked += len(data) if self.count["a"] else 0
        elif not self.never:
            self.unread.append(data)

    # Comments, declarations and instructions are passed over, also if they are malformed or have no end.
    def _after(self, end: re.Pattern[str], at: int) -> int:
        found = end.search(self.rawdata, at)
        return found.end() if found else len(self.rawdata)

    def parse_comment(self, i: int, report: bool = True) -> int:
        return self._after(_COMMENT_END, i + 2)

    def parse_html_declaration(self, i: int) -> int:
        return self._after(_DECLARATION_END, i)

    def parse_pi(self, i: int) -> int:
        return self._after(_DECLARATION_END, i)

    def misnamed(self) -> frozenset[tuple[int, int]]:
        """The elements that were left out for their name or tag, but hold most of the page's long text."""
        texts = self.long_texts + [(-1, len(text)) for _, text, _ in self.blocks
                                   if len(text) >= LONG_TEXT and _PUNCTUATION.search(text)]
        found = set()
        for comments, share in ((True, COMMENTS_SHARE), (False, NAMED_SHARE)):
            sizes = [0] * len(self.named)
            for element, size in texts:
                if element >= 0:
                    sizes[element] += size
            for k in range(len(self.named) - 1, -1, -1):         # elements come after those around them
                if self.named[k][0] >= 0:
                    sizes[self.named[k][0]] += sizes[k]
            total = sum(size for _, size in texts)
            left_out = []
            for (around, at, is_comment), size in zip(self.named, sizes):
                judged = is_comment == comments and size > 0
                if judged and size > share * total:
                    found.add(at)
                left_out.append(judged and size <= share * total or around >= 0 and left_out[around])
            texts = [(element, size) for element, size in texts if element < 0 or not left_out[element]]
        return frozenset(found)


class Paths:
    """Numbered paths from the root, 0 being the root itself; longer paths have higher numbers."""

    def __init__(self):
        self.known: dict[tuple[int, str, str], int] = {}
        self.parent, self.tag = [0], [""]

    def below(self, path: int, tag: str, named: str = "") -> int:
        """The path of an element with a tag and a name below another one."""
        number = self.known.setdefault((path, tag, named), len(self.parent))
        if number == len(self.parent):
            self.parent.append(path)
            self.tag.append(tag)
        return number

    def inside(self, top: int) -> list[bool]:
        """For each path, whether it is ``top`` or lies below it."""
        found = [top == 0]
        for path in range(1, len(self.parent)):
            found.append(path == top or found[self.parent[path]])
        return found


def _smoothed(values: list[float]) -> list[float]:
    """Each value averaged with its neighbours, which count half."""
    padded = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]


def content_paths(blocks: list[tuple[int, str, bool]]) -> set[int]:
    """Paths whose blocks hold long, punctuated text.

    Characters and punctuation marks per block are taken over each path, smoothed
    along the page, so that a heading gains from the text below it, and
    multiplied. A path is scored by the mean over its blocks.
    """
    chars, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, text, _ in blocks:
        chars[path] += len(text)
        marks[path] += len(_PUNCTUATION.findall(text))
        count[path] += 1
    lengths = _smoothed([chars[p] / count[p] for p, _, _ in blocks])
    points = _smoothed([(marks[p] + 0.1) / count[p] for p, _, _ in blocks])
    score = defaultdict(float)
    for (path, _, _), length, point in zip(blocks, lengths, points):
        score[path] += (length * point) ** 0.5 / count[path]
    best = max(score.values())
    return {path for path, s in score.items() if s >= CONTENT_SHARE * best}


def _container(paths: Paths, blocks: list[tuple[int, str, bool]], chosen: set[int]) -> int:
    """The element around the article: an article element, or the innermost one with nearly all chosen text."""
    sizes = [0] * len(paths.parent)
    for path, text, _ in blocks:
        if path in chosen:
            sizes[path] += len(text)
    for path in range(len(sizes) - 1, 0, -1):
        sizes[paths.parent[path]] += sizes[path]
    inner = max(p for p, s in enumerate(sizes) if s >= CONTAINER_SHARE * sizes[0])
    around = [inner]
    while around[-1]:
        around.append(paths.parent[around[-1]])
    return next((p for p in around if paths.tag[p] == "article"),
                next((p for p in around if paths.tag[p] in _CONTAINERS), 0))


def _titled(paths: Paths, blocks: list[tuple[int, str, bool]], chosen: set[int], at: int) -> list[int]:
    """The heading at a place and what stands beside it before its first chosen text; empty if it has none."""
    heading, beside = blocks[at][0], [at]
    for k in range(at + 1, len(blocks)):
        path = above = blocks[k][0]
        while above > paths.parent[heading]:                     # paths above have lower numbers
            above = paths.parent[above]
        within = above == paths.parent[heading]
        if path in chosen:
            return beside if within else []
        if not within or paths.tag[path] in _HEADINGS and paths.tag[path] <= paths.tag[heading]:
            return []
        if paths.parent[path] == paths.parent[heading] and not blocks[k][2]:
            beside.append(k)
    return []


def article_blocks(paths: Paths, blocks: list[tuple[int, str, bool]]) -> list[str]:
    """The texts of all blocks with a chosen path, with what else belongs to the article, in page order.

    Headings and short paragraphs seldom have a chosen path. They are added if they
    stand in the article's container, or above chosen text in the same element. Unless
    the container is an article element, it can also hold menus: lists of links, with
    the headings above them, stay out.
    """
    chosen = content_paths(blocks)
    container = _container(paths, blocks, chosen)
    inside, plain = paths.inside(container), paths.tag[container] != "article"
    kept, menu_follows = set(), False
    for k in range(len(blocks) - 1, -1, -1):
        path, _, links = blocks[k]
        heading = paths.tag[path] in _HEADINGS
        if not heading:
            menu_follows = plain and links and path not in chosen
        if (inside[path] or path in chosen) and not (menu_follows and (heading or path not in chosen)):
            kept.add(k)
    for k, (path, _, _) in enumerate(blocks):
        if k not in kept and paths.tag[path] in _HEADINGS:
            kept.update(_titled(paths, blocks, chosen, k))
    return [blocks[k][1] for k in sorted(kept)]


def _parsed(html: str, trusted: frozenset[tuple[int, int]] = frozenset()) -> _Blocks:
    parser = _Blocks(trusted)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by an empty line; empty if there are none."""
    parser = _parsed(html)
    if parser.long_texts and (trusted := parser.misnamed()):
        parser = _parsed(html, trusted)
    return "\n\n".join(article_blocks(parser.paths, parser.blocks)) if parser.blocks else ""


@F.arrow_udf(StringType())
def extract_text(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The main text of each page's whole HTML; empty for a null page.

    Malformed HTML is read as far as possible: comments and declarations without an
    end reach to the end of the page, unclosed elements to that of the one around them.
    """
    for batch in pages:
        yield pa.array([main_text(page.as_py() or "") for page in batch], pa.string())
