"""Reading HTML into a small tree of places and the text blocks that stand in them."""

from __future__ import annotations

import re
from html import unescape

TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z)))""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Elements that never hold the main text.
ASIDE = frozenset("aside button dialog footer form head header iframe menu nav noscript object script select style svg "
                  "template textarea title".split())
#: Words of class names and ids that mark such elements.
ASIDE_WORDS = frozenset("ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary "
                        "consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar "
                        "navigation newsletter notice popup promo promoted related replies share sharing sidebar social "
                        "sponsor sponsored subscribe toolbar widget".split())
#: Those of them that mark what others wrote. The rest may also name a layout, as in "right-sidebar".
COMMENT_WORDS = frozenset("comment comments disqus replies".split())
MAIN = frozenset(["article", "main"])
TITLES = frozenset("h1 h2 hgroup".split())
#: An open element of the first kind ends where one of the second begins.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
#: Elements nested deeper than this count as part of the one around them.
DEEPEST = 100


def _is_aside(tag: str, names: str, marks: frozenset[str] = ASIDE_WORDS) -> bool:
    if tag in ASIDE:
        return True
    if tag in MAIN or tag in ("html", "body") or not names:
        return False
    words = [re.split(r"[^a-z]+", name) for name in names.split() if not re.match(r"(has|with|no|without)[-_]", name)]
    return any(marks.intersection(x) for x in words)


def _in_own_header(open_: list[tuple[str, int, bool]]) -> bool:
    """Whether only the header of an article keeps out what stands here."""
    left_out = [tag for tag, _, out in open_ if out]
    return left_out[0] == "header" and not ASIDE.intersection(left_out[1:])


def read_page(html: str, layouts: bool = False) -> tuple[list[tuple[int, str]], list[tuple[int, str]]]:
    """The places of a page and its text blocks in order, each with the number of its place.

    A place is a path of block elements, told apart by tag and class or id;
    repeated elements, like paragraphs or table rows, share one. It is given as
    the number of the place around it and its label. Menus, forms, scripts and
    other elements that never hold the main text are left out, but for the titles
    in the header of an article. With ``layouts``, class names outside articles
    count only if they mark comments. Character
    references are decoded and white space inside a block becomes one space.
    """
    places, known, blocks = [(-1, "")], {}, []
    open_: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, place, left out
    text: list[str] = []

    def end_block(place: int) -> None:
        words = " ".join(unescape("".join(text)).split())
        if words:
            blocks.append((place, words))
        text.clear()

    at = 0
    while at < len(html):
        found = TAG.search(html, at)
        tag, place, out = open_[-1]
        if not out:
            text.append(html[at : found.start() if found else len(html)])
        if not found:
            break
        at = found.end()
        closing, name, rest = found.groups()
        if not name:
            continue
        name = name.lower()
        if closing:
            if any(x[0] == name for x in open_):
                if name not in INLINE:
                    end_block(place)
                while open_.pop()[0] != name:
                    pass
            continue
        if name == "br":
            text.append(" ")
        if name not in INLINE:
            end_block(place)
            while open_[-1][0] == "p" or name in CLOSED_BY.get(open_[-1][0], ()):
                open_.pop()
            _, place, out = open_[-1]
        names = " ".join(x.strip("\"'").lower() for x in NAMES.findall(rest)) if "=" in rest else ""
        within = any(x[0] in MAIN for x in open_) if layouts or name in TITLES else False
        aside = out or _is_aside(name, names, COMMENT_WORDS if layouts and not within else ASIDE_WORDS)
        if out and within and name in TITLES:
            aside = not _in_own_header(open_)
        if not aside and name not in INLINE and len(open_) < DEEPEST:
            label = f"{name} {names}".strip()
            if (place, label) not in known:
                known[place, label] = len(places)
                places.append((place, label))
            place = known[place, label]
        if name in RAW:
            end = re.compile(f"</{name}", re.I).search(html, at)
            at = end.start() if end else len(html)
        if name not in VOID and not rest.endswith("/>") or name in RAW:
            open_.append((name, place, aside))
    end_block(open_[-1][1])
    return places, blocks
