"""Main text of web pages through wrappers learnt per host.

Pages of one host come from a few templates.  A wrapper is a regular
expression without alternatives over page tokens: tags, text slots, repeated
groups and optional tokens.  It is found by aligning the token streams of
sampled pages one after another; whatever differs becomes optional, whatever
follows itself becomes a repeated group.  A page that fits its host's wrapper is
read through it; one that does not is read by the same rules on its own tags.
"""

from __future__ import annotations

import html as markup
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.graph import saved
from mercato.sources.tables import table_path

#: Pages of each host that its wrapper is learnt from.
SAMPLE_PAGES = 12
#: Share of nodes that a page must have in common with a wrapper to extend it.
ALIKE = 0.5
#: Wrappers up to this size in all are sent to every task; beyond it they are joined by host.
BROADCAST_CHARS = 16_000_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|</?[a-zA-Z](?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>|<[!?/a-zA-Z][^<>]*>|[^<]+|<",
    re.S | re.I,
)
_NAME = re.compile(r"</?\s*([a-zA-Z][\w:-]*)")
_ROLE = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
TEXT = "#"
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var".split())
#: Elements that never hold main text, and words of a class, id or role that say the same.
ASIDE = set("nav header footer aside form button select dialog menu head title".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent footer header "
    "menu nav navbar navigation newsletter notice popup promo related replies share sidebar social sponsor sponsored "
    "subscribe widget complementary contentinfo".split()
)
#: Elements that hold the main text whatever their class says, and class words that tell what else a page has.
PAGE = set("html body main article".split())
_BESIDE = re.compile(r"(?<![\w-])(?:has|with|no|without)[-_][\w-]*")


def tokens(page: str) -> list[tuple[str, str]]:
    """(symbol, source) of each tag and text; comments and unseen elements such as scripts are left out.

    A tag's symbol is its name with the words of its class, id and role.
    """
    out = []
    for match in _TOKEN.finditer(page):
        source = match[0]
        if source[0] != "<" or len(source) == 1:
            out.append((TEXT, source))
        elif match[1] is None and (name := _NAME.match(source)):
            symbol = name[1].lower()
            if source[1] == "/":
                symbol = "/" + symbol
            elif words := " ".join(w.strip("\"'") for w in _ROLE.findall(source)):
                symbol += " " + words.lower()
            out.append((symbol, source))
    return out


def _is_aside(symbol: str, around: bool) -> bool:
    """Whether an element holds no main text; one ``around`` the article is not judged by its class words."""
    name, _, words = symbol.partition(" ")
    if name in ASIDE or name in PAGE or around:
        return name in ASIDE
    return not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", _BESIDE.sub("", words)))


def _around(names: list[str], root: str | None) -> set[int]:
    """Opening tags around the first ``root`` element and around the one with the most texts.

    Others may be teasers or comments, which the class of their surroundings tells.
    """
    opened: list[tuple[str, int]] = []
    found: list[tuple[list[int], set[int]]] = []
    for at, name in enumerate(names):
        if name == TEXT:
            if any(n == root for n, _ in opened):
                found[-1][0].append(at)
        elif name.startswith("/"):
            if any(n == name[1:] for n, _ in opened):
                while opened.pop()[0] != name[1:]:
                    pass
        elif name not in VOID:
            if name == root and all(n != root for n, _ in opened):
                found.append(([], {i for _, i in opened}))
            opened.append((name, at))
    return found[0][1] | max(found, key=lambda f: len(f[0]))[1] if found else set()


def main_tokens(symbols: list[str]) -> list[bool]:
    """Which tokens belong to the main text.

    That is the inside of ``article`` elements, else of ``main``, else of the
    body, without elements that serve as menus, notices, adverts and the like.
    Class words never hide the page, the article or what surrounds it.
    """
    names = [s.partition(" ")[0] for s in symbols]
    root = next((n for n in ("article", "main", "body") if n in names), None)
    around = _around(names, root)
    open_names: list[str] = []
    hidden: list[int] = []
    inside, keep = int(root is None), []
    for at, (symbol, name) in enumerate(zip(symbols, names, strict=True)):
        if name.startswith("/"):
            if name[1:] in open_names:
                while open_names.pop() != name[1:]:
                    pass
                while hidden and hidden[-1] > len(open_names):
                    hidden.pop()
            if root and name[1:] == root:
                inside = max(0, inside - 1)
        elif name != TEXT and name not in VOID:
            open_names.append(name)
            inside += name == root
            if _is_aside(symbol, at in around):
                hidden.append(len(open_names))
        keep.append(bool(inside) and not hidden)
    return keep


def _keys(nodes: list) -> list[tuple]:
    """What two nodes must have in common to be aligned."""
    return [(n[0], n[1] if n[0] == "one" else n[1][0][1], n[3]) for n in nodes]


def _merged(a: list, b: list) -> list:
    """Align two expressions; parts that only one of them has become optional."""
    out = []
    for action, i, j, k, m in SequenceMatcher(None, _keys(a), _keys(b), autojunk=False).get_opcodes():
        if action == "equal":
            for x, y in zip(a[i:j], b[k:m], strict=True):
                out.append([x[0], x[1] if x[0] == "one" else _merged(x[1], y[1]), x[2] or y[2], x[3]])
        else:
            out += [[n[0], n[1], True, n[3]] for n in a[i:j] + b[k:m]]
    return out


def expression(symbols: list[str], main: list[bool]) -> list:
    """Expression of one page: nodes [``one``, symbol, optional, main] and [``many``, nodes, optional, main].

    A tag that comes again before its surrounding element closes begins a
    repeated group, whose body is the alignment of all its repetitions.
    """
    out, i = [], 0
    while i < len(symbols):
        if symbols[i][0] not in "/#":
            again, depth, stop = [i], {}, i
            while stop < len(symbols):
                name = symbols[stop].partition(" ")[0]
                if name[0] == "/":
                    if not depth.get(name[1:]):
                        break
                    depth[name[1:]] -= 1
                elif name != TEXT:
                    depth[name] = depth.get(name, 0) + 1
                    if symbols[stop] == symbols[i] and stop > i:
                        again.append(stop)
                stop += 1
            if len(again) > 1:
                parts = {
                    (tuple(symbols[a:b]), tuple(main[a:b])) for a, b in zip(again, [*again[1:], stop], strict=True)
                }
                body: list = []
                for part in sorted(parts, key=lambda p: (len(p[0]), p)):
                    single = [["one", s, False, m] for s, m in zip(*part, strict=True)]
                    body = _merged(body, single) if body else single
                out.append(["many", body, False, main[i]])
                i = stop
                continue
        out.append(["one", symbols[i], False, main[i]])
        i += 1
    return out


def infer(pages: list[str]) -> list:
    """Wrapper of some pages of one host; pages that share little with the others are left to the general rules."""
    wrapper: list = []
    for stream in sorted({tuple(s for s, _ in tokens(p)) for p in pages}, key=lambda s: (-len(s), s)):
        single = expression(list(stream), main_tokens(list(stream)))
        if not wrapper:
            wrapper = single
        elif SequenceMatcher(None, _keys(wrapper), _keys(single), autojunk=False).ratio() >= ALIKE:
            wrapper = _merged(wrapper, single)
    return wrapper


def read(nodes: list, symbols: tuple[str, ...], at: int, main: list[bool]) -> int | None:
    """Match nodes against symbols from ``at``, noting what is main text; the end of the match, or None."""
    for kind, value, optional, inside in nodes:
        if kind == "one":
            if at < len(symbols) and symbols[at] == value:
                main[at] = inside
                at += 1
            elif not optional:
                return None
        else:
            times = 0
            while at < len(symbols) and (end := read(value, symbols, at, main)) is not None and end > at:
                at, times = end, times + 1
            if not times and not optional:
                return None
    return at


def _joined(found: list[tuple[str, str]], main: list[bool]) -> str:
    """Main text in page order: character references decoded, blocks and white space parted by one space."""
    parts = []
    for (symbol, source), inside in zip(found, main, strict=True):
        if symbol != TEXT:
            if symbol.lstrip("/").partition(" ")[0] not in INLINE:
                parts.append(" ")
        elif inside:
            parts.append(markup.unescape(source))
    return " ".join("".join(parts).split())


def _infer(key: tuple, table: pa.Table) -> pa.Table:
    wrapper = json.dumps(infer([p or "" for p in table["html"].to_pylist()]))
    return pa.table({"host": pa.array([key[0].as_py()], pa.string()), "wrapper": [wrapper]})


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str | None, list] = {}
    layouts: dict[tuple, tuple[list[bool], bool]] = {}
    for batch in batches:
        texts, fits = [], []
        for page, source in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist(), strict=True):
            if len(wrappers) + len(layouts) > 5000:
                wrappers, layouts = {}, {}
            if source not in wrappers:
                wrappers[source] = json.loads(source or "[]")
            found = tokens(page or "")
            layout = (source, tuple(s for s, _ in found))
            if layout not in layouts:
                main = [False] * len(found)
                fit = read(wrappers[source], layout[1], 0, main) == len(found)
                layouts[layout] = (main if fit else main_tokens(list(layout[1])), fit)
            texts.append(_joined(found, layouts[layout][0]))
            fits.append(layouts[layout][1])
        keep = [n for n in batch.schema.names if n not in ("html", "wrapper")]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(n) for n in keep], pa.array(texts, pa.string()), pa.array(fits, pa.bool_())],
            [*keep, "text", "fits_wrapper"],
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, fits_wrapper)`` for every row of ``pages(page_id, url, html)``.

    Wrappers are learnt from up to ``SAMPLE_PAGES`` pages of each host and
    applied to all.  A null page gives an empty text; pages without a host in
    their url form one group; repeated rows are read one by one.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    turn = F.row_number().over(Window.partitionBy("host").orderBy(F.xxhash64("page_id", "url")))
    wrappers = saved(
        pages.where("html IS NOT NULL").select("page_id", "url", "host", "html", turn.alias("turn"))
        .where(F.col("turn") <= SAMPLE_PAGES).groupBy("host").applyInArrow(_infer, "host string, wrapper string")
    )
    size = wrappers.agg(F.sum(F.length("wrapper"))).first()[0] or 0
    joined = pages.join(F.broadcast(wrappers) if size <= BROADCAST_CHARS else wrappers, "host", "left")
    return joined.select("page_id", "url", "html", "wrapper").mapInArrow(
        _extract, "page_id bigint, url string, text string, fits_wrapper boolean"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all web pages."""
    found = extract_text(spark.read.parquet(table_path(data_dir, "pages")))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"), "fits_wrapper")
