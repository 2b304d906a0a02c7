"""Extract the main text of web pages with boosted trees over DOM nodes.

Each element and each block of text is a node with features of its subtree, its
attributes, its depth and its siblings.  Gradient-boosted trees say how likely
a node belongs to the main text.  A page is then decoded as a whole: the choice
with the best total in which nothing is kept below a dropped node.

The trees learn from a bounded sample of the pages themselves, labelled by
their semantic markup.  Each is also shown in disguise, its semantic elements
renamed to plain ones with usual class names and with more surroundings, so
that pages without semantic markup are told apart as well.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.sources.tables import table_path

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[a-z]+")
# Elements that hold no text to read, and those without an end tag.
RAW = {"script", "style", "textarea", "template", "noscript", "title", "iframe", "svg", "math", "select", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# An open element that the start of another of its group ends.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "body", "blockquote", "aside"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Words of tags, classes, ids and roles that stand for the main text, and for what surrounds it.
CONTENT = {"article", "main", "content", "post", "entry", "story", "body", "text", "prose", "page"}
SURROUNDINGS = {
    "ad", "ads", "advert", "advertisement", "aside", "author", "banner", "breadcrumb", "breadcrumbs", "button", "comment",
    "comments", "consent", "cookie", "cookies", "disclaimer", "discussion", "dialog", "footer", "form", "gdpr", "header", "login",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo",
    "related", "replies", "reply", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "tags", "toolbar", "widget"}
MAIN = {"article", "main"}
ASIDE = {"nav", "footer", "aside", "form", "header", "button"}
N_FEATURES = 19


def parse(page: str) -> SimpleNamespace:
    """The page's nodes in order: parent, tag, words of the attributes and, for blocks of text, the text.

    A block is what stands between starts or ends of block elements; character
    references are decoded and white space is one space.
    """
    parent, tag, names, text, links = [-1], ["#root"], [frozenset()], [""], [0]
    open_, run, run_links, in_link = [0], [], 0, 0

    def add(under: int, kind: str, words: frozenset, content: str = "", link: int = 0) -> int:
        for column, value in ((parent, under), (tag, kind), (names, words), (text, content), (links, link)):
            column.append(value)
        return len(parent) - 1

    def end_block() -> None:
        nonlocal run_links
        words = " ".join(html.unescape("".join(run)).split())
        if words:
            add(open_[-1], "#text", frozenset(), words, min(run_links, len(words)))
        run.clear()
        run_links = 0

    def read(chunk: str) -> None:
        nonlocal run_links
        run.append(chunk)
        run_links += len(chunk) * (in_link > 0)

    at = 0
    while (found := TAG.search(page, at)) is not None:
        read(page[at:found.start()])
        at = found.end()
        end, name, attributes = found[1], (found[2] or "").lower(), found[3]
        if not name:
            continue
        if name == "br":
            run.append(" ")
        elif name in INLINE:
            in_link = max(0, in_link + (-1 if end else 1)) if name == "a" else in_link
        elif name in RAW:
            if not end:
                close = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
                at = close.end() if close else len(page)
        elif name not in VOID:
            end_block()
            in_link = 0
            if end:
                if name in (tag[i] for i in open_):
                    while tag[open_.pop()] != name:
                        pass
                continue
            if tag[open_[-1]] == "p" or tag[open_[-1]] in HEADINGS and name in HEADINGS:
                open_.pop()
            for depth in range(len(open_) - 1, 0, -1):
                if tag[open_[depth]] in CLOSES.get(name, ()):
                    del open_[depth:]
                    break
                if tag[open_[depth]] in SCOPES:
                    break
            values = " ".join("".join(m[1:]) for m in ATTRIBUTE.findall(attributes)) if "=" in attributes else ""
            open_.append(add(open_[-1], name, frozenset(WORD.findall(values.lower()))))
        else:
            end_block()
    read(page[at:])
    end_block()
    return SimpleNamespace(parent=parent, tag=tag, names=names, text=text, links=links)


def features(page: SimpleNamespace) -> np.ndarray:
    """A row of numbers for each node."""
    n = len(page.parent)
    size, links, below = [len(t) for t in page.text], list(page.links), [1] * n
    children, child_size, place, depth = [0] * n, [0] * n, [0] * n, [0] * n
    good, bad = [0] * n, [0] * n
    for i in range(n - 1, 0, -1):
        up = page.parent[i]
        size[up] += size[i]
        links[up] += links[i]
        below[up] += below[i]
        child_size[up] += size[i]
    before, seen, rows = 0, [0] * n, []
    for i in range(1, n):
        up = page.parent[i]
        place[i] = children[up]
        children[up] += 1
    for i in range(n):
        up, words = max(page.parent[i], 0), page.names[i] | {page.tag[i]}
        own_good, own_bad = len(words & CONTENT), len(words & SURROUNDINGS)
        if page.tag[i] == "body":
            own_good = 0
        depth[i] = depth[up] + 1 if i else 0
        good[i], bad[i] = good[up] + own_good, bad[up] + own_bad
        total = max(size[0], 1)
        rows.append((
            depth[i], math.log1p(size[i]), links[i] / max(size[i], 1), math.log1p(below[i]), size[i] / below[i], size[i] / total,
            place[i] / max(children[up], 1), children[up], child_size[up] / max(children[up], 1), size[i] / max(size[up], 1),
            own_good, own_bad, good[i], bad[i], page.tag[i] in HEADINGS or page.tag[up] in HEADINGS,
            page.tag[i] == "p" or page.tag[up] == "p", page.tag[i] == "li" or page.tag[up] == "li", before / total, seen[up]))
        seen[up] = size[i]
        before += len(page.text[i])
    return np.array(rows, np.float64)


def labels(page: SimpleNamespace) -> np.ndarray | None:
    """Which nodes are main text by semantic markup, or hold it; None if the page has no such markup."""
    n, inside, aside = len(page.parent), [False] * len(page.parent), [False] * len(page.parent)
    for i in range(1, n):
        up, words = page.parent[i], page.names[i] | {page.tag[i]}
        inside[i] = inside[up] or page.tag[i] in MAIN or "article" in words
        aside[i] = aside[up] or (page.tag[i] not in MAIN | {"body"} and bool(words & SURROUNDINGS))
    kept = np.array(inside) & ~np.array(aside)
    for i in range(n - 1, 0, -1):
        kept[page.parent[i]] |= kept[i]
    return kept if kept.any() else None


def disguise(page: str, dice: random.Random) -> str:
    """The page with other element names and more surroundings of its own words."""
    def block(names: set[str], inner: str) -> str:
        name = dice.choice(sorted(names))
        return f'<div {dice.choice(("class", "id"))}="{dice.choice(("", "site-", "my_"))}{name}">{inner}</div>'

    words = re.sub(r"<[^>]*>|&\w+;", " ", page).split()[-400:] or ["text"]

    def some(least: int, most: int) -> str:
        return " ".join(dice.choices(words, k=dice.randint(least, most)))

    shown = SURROUNDINGS - ASIDE - {"body"}
    remarks = block({"comments", "discussion", "replies", "respond"},
                    "".join(f"<div class='comment'><p>{some(3, 60)}</p></div>" for _ in range(dice.randint(1, 6))))
    form = f"<form><label>{some(1, 4)}</label><p>{some(2, 12)}</p><button>{some(1, 2)}</button></form>"
    extras = [block(shown, f"<p>{some(2, 50)}</p>" * dice.randint(1, 3)) for _ in range(dice.randint(1, 4))]
    if dice.random() < 0.8:  # name the main element by its class, or not at all
        name = dice.choice(["article", "article-body", "main-article"])
        page = re.sub(r"<article[^>]*>", f'<div class="{name}">', page).replace("</article>", "</div>")
    for old in ("nav", "footer", "aside"):
        if dice.random() < 0.5:
            page = re.sub(rf"<{old}[^>]*>", f'<div class="{old}">', page).replace(f"</{old}>", "</div>")
    page = re.sub(r"(<body[^>]*>)", lambda m: m[1] + "".join(extras[::2]), page)
    inside = re.search(r"</p>(?=\s*<p)", page)  # some surroundings stand within the main text
    if inside and dice.random() < 0.5:
        page = page[:inside.end()] + dice.choice([form, *extras]) + page[inside.end():]
    tail = "".join(dice.sample([remarks, form, *extras[1::2]], k=2))
    return re.sub(r"(</body>|\Z)", lambda m: tail + m[1], page, count=1)


def train(pages: DataFrame, most_pages: int = 600) -> list[SimpleNamespace]:
    """Boosted trees learned from the ``most_pages`` pages that come first by a hash of their id.

    They are fewer if over seven eighths of a large table's pages are null.  If
    none of them has semantic markup, the first that have it are taken from the
    whole table.  If there are none either, it is an error, as trees that know
    nothing would drop all text; only pages without any text need no trees.
    """
    spark = pages.sparkSession
    order = F.xxhash64("page_id")
    # Eight times as many pages as needed, so that what goes to one task does not grow with the table.
    total = pages.count()
    bound = (2**64 - 1) * min(total, 8 * most_pages) // max(total, 1) - 2**63
    sample = (pages.where((order <= bound) & F.col("html").isNotNull())
              .select("page_id", "html").orderBy(order).limit(most_pages))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = [np.zeros((0, N_FEATURES))], [np.zeros(0, bool)]
            for key, source in zip(batch.column("page_id").to_pylist(), batch.column("html").to_pylist()):
                dice = random.Random(key)
                for page in map(parse, (source, disguise(source, dice), disguise(source, dice))):
                    if (kept := labels(page)) is not None:
                        x.append(features(page))
                        y.append(kept)
            yield pa.record_batch([pa.array(list(np.concatenate(x)), pa.list_(pa.float64())),
                                   pa.array(np.concatenate(y).astype(float))], ["x", "label"])

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([labels(parse(h.as_py())) is not None for h in batch.column("html")], pa.bool_()))

    def readable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([any(parse(h.as_py()).text) for h in batch.column("html")], pa.bool_()))

    named = pages.where(F.lower("html").rlike("article|<main")).select("page_id", "html")
    for chosen in (sample, named.mapInArrow(marked, named.schema).orderBy(order).limit(most_pages)):
        rows = chosen.mapInArrow(examples, "x array<double>, label double").select(array_to_vector("x").alias("features"), "label")
        rows = rows.persist()
        try:
            if rows.select("label").distinct().count() == 2:
                model = GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.3, seed=7).fit(rows)
                return [_flat(tree._call_java("rootNode"), weight) for tree, weight in zip(model.trees, model.treeWeights)]
        finally:
            rows.unpersist()
    filled = pages.where("html is not null").select("html")
    if not filled.mapInArrow(readable, filled.schema).isEmpty():
        raise ValueError("no page has <article>, <main> or an attribute with the word article to learn main texts from")
    return []


def _flat(root, weight: float) -> SimpleNamespace:
    """A tree as arrays: feature and threshold of each node, its left child (right follows) and value."""
    nodes, feature, threshold, left, value = [root], [], [], [], []
    for node in nodes:  # grows while it is walked
        inner = node.getClass().getSimpleName() == "InternalNode"
        feature.append(node.split().featureIndex() if inner else 0)
        threshold.append(node.split().threshold() if inner else math.inf)
        left.append(len(nodes) if inner else len(feature) - 1)
        value.append(weight * node.prediction())
        if inner:
            nodes += [node.leftChild(), node.rightChild()]
    return SimpleNamespace(feature=np.array(feature), threshold=np.array(threshold), left=np.array(left), value=np.array(value))


def margins(trees: list[SimpleNamespace], x: np.ndarray) -> np.ndarray:
    """The trees' sum for each row: above 0 for main text."""
    total = np.zeros(len(x))
    for tree in trees:
        at = np.zeros(len(x), np.int64)
        for _ in range(5):
            at = tree.left[at] + (x[np.arange(len(x)), tree.feature[at]] > tree.threshold[at])
        total += tree.value[at]
    return total


def decode(parent: list[int], margin: np.ndarray) -> list[bool]:
    """Which nodes to keep: the best total of margins with nothing kept below a dropped node."""
    n, gain = len(parent), margin.tolist()
    for i in range(n - 1, 0, -1):  # gain of keeping a node with the best choice below it
        if gain[i] > 0:
            gain[parent[i]] += gain[i]
    kept = [True] * n
    for i in range(1, n):
        kept[i] = kept[parent[i]] and gain[i] > 0
    return kept


def extract_main_text(pages: DataFrame, trees: list[SimpleNamespace]) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars.

    Blocks are joined in page order by an empty line.  A null or empty page, or
    one without main text, has the empty text; other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for start in range(0, batch.num_rows, 256):
                parsed = [parse(h or "") for h in batch.column("html")[start:start + 256].to_pylist()]
                cuts = np.cumsum([len(p.parent) for p in parsed])[:-1]
                scores = margins(trees, np.concatenate([features(p) for p in parsed]))
                for page, margin in zip(parsed, np.split(scores, cuts)):
                    kept = decode(page.parent, margin)
                    texts.append("\n\n".join(t for t, k in zip(page.text, kept) if t and k))
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, by trees learned from a sample of them."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return extract_main_text(pages, train(pages))
