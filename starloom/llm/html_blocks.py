"""Cut HTML into blocks of text with the tags they stand in."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(svg)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*(?<=/)>"
    r"|<(script|style|noscript|template|svg|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\2\s*>|\Z)"
    r"|<[!?/]?[a-z](?:[^>\"']|\"[^\"]*\"|'[^']*')*(?:>|\Z)", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-z][a-z0-9:-]*)", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PART = re.compile(r"[a-z]+")
#: Tags inside running text, which do not end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that end an open one of the same group, unless one of the tags named stands between.
_CLOSES = {"p": ("p", "div article section main td li blockquote body"), "li": ("li", "ul ol menu"), "tr": ("tr", "table"),
           "td": ("td th", "tr table"), "th": ("td th", "tr table"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select")}
_CLOSES = {k: (frozenset(a.split()), frozenset(b.split())) for k, (a, b) in _CLOSES.items()}


@dataclass
class Block:
    """Text between two block tags; ``path`` has the open tags and the words of their names."""

    text: str
    path: tuple[str, ...]
    linked: float


def blocks(page: str) -> list[Block]:
    """The blocks of a page in order, white space collapsed, character references decoded.

    Comments, scripts, styles and drawings are passed over; an svg tag may close itself.
    Unclosed and misnested tags are accepted.
    """
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    path: tuple[str, ...] = ()
    linked = links = place = 0

    def end() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(text, path, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal path, linked
        if raw:
            if not parts:
                path = tuple(w for _, words in stack for w in words)
            text = html.unescape(raw)
            parts.append(text)
            linked += len(text) if links else 0

    for token in _TOKEN.finditer(page):
        add(page[place:token.start()])
        place = token.end()
        tag = _TAG.match(token[0])
        if not tag or token[1] or token[2]:
            continue
        name = tag[2].lower()
        if name == "a":
            links = not tag[1]
        if name in INLINE:
            continue
        end()
        if tag[1]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
        elif name not in _VOID:
            same, stop = _CLOSES.get(name, ((), ()))
            for k in range(len(stack) - 1, -1, -1) if same else ():
                if stack[k][0] in same:
                    del stack[k:]
                    break
                if stack[k][0] in stop:
                    break
            named = " ".join(x for m in _NAMES.findall(token[0]) for x in m).lower()
            stack.append((name, (f"<{name}>", *_PART.findall(named))))
    add(page[place:])
    end()
    return found
