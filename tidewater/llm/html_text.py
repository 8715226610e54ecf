"""Main text of web pages: element roles, and differences between neighbouring pages of a site.

A page is read as blocks of text.  Blocks inside elements that are no article
by their meaning (menus, footers, forms, ...) are dropped, and so is what lies
outside the article if the page marks one.  Then every page is compared with
the page of the same host whose URL path is nearest: lines that the longest
common subsequence of both pages aligns are template.  They are deleted, but in
a marked article only if they are all links, as menus are: articles of a site
may well share a sentence.  Copies and near copies of a page share its article
too, so they are passed over.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidewater.llm.frames import join_checked, saved, slices
from tidewater.llm.ngram_join import near_duplicates
from tidewater.session import shuffle_partitions

# Elements whose content is no visible text.
HIDDEN = frozenset("script style template noscript title svg math iframe object canvas textarea select option button datalist".split())
# Elements that hold other things than the article.
APART = frozenset("nav header footer aside form dialog menu".split())
APART_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
# Words of class names and ids that name such parts on elements without a meaning of their own.
APART_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb
    breadcrumbs sidebar widget widgets footer masthead cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe signup comment
    comments respond replies disqus share sharing social related recommended pagination""".split())
MAIN = frozenset(["article", "main"])
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4
    h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag of the first kind ends an open element of the second kind that it can't lie in.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
HOLDERS = frozenset("article aside body details dialog div dl fieldset figure footer form header html main menu nav ol section table td th ul".split())

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _apart(name: str, attributes: str, in_main: bool, nested: bool) -> bool:
    """Whether an element holds something other than the article; an article nested in another can be a comment."""
    if name in APART:
        return not (in_main and name == "header")  # an article's own header has its title
    if not attributes or name in ("html", "body", "main") or name == "article" and not nested:
        return False
    for key, *values in ATTRIBUTE.findall(attributes):
        value = "".join(values).lower()
        if value in APART_ROLES if key.lower() == "role" else not APART_WORDS.isdisjoint(re.split(r"[^a-z]+", value)):
            return True
    return False


def blocks(page: str) -> tuple[list[str], bool]:
    """The visible blocks of a page that no element sets apart, and whether they lie in a marked article."""
    found, marked = blocks_and_links(page)
    return [line for line, _ in found], marked


def blocks_and_links(page: str) -> tuple[list[tuple[str, bool]], bool]:
    """Like ``blocks``, each block with whether all its words are links."""
    found: list[tuple[bool, str, bool]] = []
    stack: list[tuple[str, bool, bool, bool]] = []  # name, set apart, in the article, in a link
    apart, main, link, text, unlinked, at = False, False, False, [], [], 0

    def end_block() -> None:
        if text:
            if line := " ".join(html.unescape("".join(text)).split()):
                found.append((main, line, len(unlinked) < len(text) and not re.search(r"\w", html.unescape("".join(unlinked)))))
            text.clear()
            unlinked.clear()

    def leave(depth: int) -> None:
        nonlocal apart, main, link
        del stack[depth:]
        _, apart, main, link = stack[-1] if stack else ("", False, False, False)

    while True:
        tag = TAG.search(page, at)
        if not apart:
            text.append(page[at:tag.start() if tag else len(page)])
            if not link:
                unlinked.append(text[-1])
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3]
        if not name:
            continue
        if name in BLOCKS:
            end_block()
        elif name == "br":
            text.append(" ")
            unlinked.append(" ")
        if closing:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    leave(depth)
                    break
                if stack[depth][0] in HOLDERS and name not in HOLDERS:
                    break
        elif name in HIDDEN and not attributes.endswith("/"):
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            ended = ENDS.get(name, ("p",) if name in BLOCKS else ())
            for depth in range(len(stack) - 1, -1, -1) if ended else ():
                if stack[depth][0] in ended or stack[depth][0] == "p" and name in BLOCKS:
                    leave(depth)
                    break
                if stack[depth][0] in HOLDERS:
                    break
            nested = name == "article" and any(holder == name for holder, *_ in stack)
            apart = apart or _apart(name, attributes, main, nested)
            main = main or name in MAIN or 'role="main"' in attributes
            link = link or name == "a" and "href" in attributes.lower()
            stack.append((name, apart, main, link))
    end_block()
    inside = [block for in_main, *block in found if in_main]
    return (inside, True) if inside else ([block for _, *block in found], False)


def common_lines(own: list[int], other: list[int]) -> list[int]:
    """Positions in ``own`` of a longest common subsequence of two lists."""
    start = 0
    while start < min(len(own), len(other)) and own[start] == other[start]:
        start += 1
    end = 0
    while end < min(len(own), len(other)) - start and own[-1 - end] == other[-1 - end]:
        end += 1
    places: dict[int, list[int]] = {}
    for j in range(len(other) - end - 1, start - 1, -1):
        places.setdefault(other[j], []).append(j)
    # The longest rising sequence of matching positions, kept by its last links.
    tails: list[int] = []
    links: list[tuple[int, tuple | None]] = []
    for i in range(start, len(own) - end):
        for j in places.get(own[i], ()):
            k = bisect_left(tails, j)
            link = (i, links[k - 1] if k else None)
            if k == len(tails):
                tails.append(j)
                links.append(link)
            else:
                tails[k], links[k] = j, link
    middle, link = [], links[-1] if links else None
    while link:
        middle.append(link[0])
        link = link[1]
    return [*range(start), *reversed(middle), *range(len(own) - end, len(own))]


def nearest_pages(pages: DataFrame) -> DataFrame:
    """``id, near``: the page of the same host whose URL path shares the longest start, from rows ``id, host, path, copy``.

    Pages with an equal ``copy`` are copies of each other and never paired.
    Pages are sorted by host and path over all tasks, so the nearest page is
    the next one on either side that is no copy.  Of equally near ones, the one
    before is taken.
    """
    spark, order = pages.sparkSession, ["host", "path", "id"]
    placed = saved(pages.repartitionByRange(shuffle_partitions(spark), *order).withColumn("part", F.spark_partition_id()), "sorted-pages")
    page = F.struct(*order, "copy")
    beside = placed
    for name, by in (("before", order), ("after", [F.desc(column) for column in order])):
        # Where a run of copies starts, the page beside it is another; the rest of the run takes it over.
        window = Window.partitionBy("part").orderBy(*by)
        beside = beside.withColumn("_next", F.lag(page).over(window)).withColumn(
            name, F.last(F.when(F.col("_next.copy") != F.col("copy"), F.col("_next")), ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, 0)))
    inner = saved(beside.drop("_next"), "beside")

    # Only the first and last run of a part look beyond it, and each is one group of copies: so one page per side and part.
    place = F.struct(*order)
    ends = inner.groupBy("part").agg(F.min_by(F.struct(page.alias("page"), F.col("after").alias("other")), place).alias("first"),
                                     F.max_by(F.struct(page.alias("page"), F.col("before").alias("other")), place).alias("last")).orderBy("part").collect()
    beyond: dict[int, list] = {row["part"]: [row["part"]] for row in ends}
    for rows, near_end, far_end in ((ends, "first", "last"), (ends[::-1], "last", "first")):
        held: list = []  # the nearest page so far, and the nearest that is no copy of it
        for row in rows:
            beyond[row["part"]].append(next((one for one in held if one["copy"] != row[near_end]["page"]["copy"]), None))
            seen = [one for one in (row[far_end]["page"], row[far_end]["other"], *held) if one]
            held = [seen[0], *[one for one in seen if one["copy"] != seen[0]["copy"]][:1]]
    kind = "struct<host:string,path:string,id:bigint,copy:bigint>"
    outer = spark.createDataFrame(list(beyond.values()), f"part int, _before {kind}, _after {kind}")
    linked = (inner.join(F.broadcast(outer), "part").withColumn("before", F.coalesce("before", "_before"))
              .withColumn("after", F.coalesce("after", "_after")))

    def shared(page: Column) -> Column:
        """Length of the common start of both paths, null for another host."""
        lengths = F.sequence(F.lit(0), F.least(F.length("path"), F.length(page["path"])))
        equal = F.filter(lengths, lambda n: F.substring(F.col("path"), F.lit(1), n) == F.substring(page["path"], F.lit(1), n))
        return F.when(page["host"] == F.col("host"), F.array_max(equal))

    left, right = shared(F.col("before")), shared(F.col("after"))
    return (linked.select("id", F.when(right.isNull() | (left >= right), F.col("before.id")).otherwise(F.col("after.id")).alias("near"),
                          F.coalesce(left, right).alias("_same")).where("_same is not null and near is not null").select("id", "near"))


def extract_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``<id>, <url>, text, n_chars`` for every page row: blocks of main text, joined by empty lines.

    Character references are decoded and white space within a block is one
    space.  A null or empty page has an empty text.  Pages without an id or
    URL are not compared with others.  Pages whose sets of three-word shingles
    are 90 % alike or more are copies; a page whose host has only copies of it
    keeps all its lines.
    """
    source = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))

    def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            read = [blocks_and_links(page or "") for page in batch.column("html").to_pylist()]
            lines = [[xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass")) - (1 << 63) for line, _ in own] for own, _ in read]
            loose = [[i for i, (_, links) in enumerate(own) if links or not marked] for own, marked in read]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(lines, pa.list_(pa.int64())), pa.array(loose, pa.list_(pa.int32())),
                                              pa.array([marked for _, marked in read], pa.bool_()), pa.array(["\n".join(line for line, _ in own) for own, _ in read], pa.string())],
                                             ["id", "url", "lines", "loose", "marked", "text"])

    # Lines are loose if the page's own marks don't make them part of the article.
    read = saved(source.mapInArrow(read_lines, "id long, url string, lines array<long>, loose array<int>, marked boolean, text string")
                 .where("size(lines) > 0 and id is not null and url is not null").withColumn("mark", F.xxhash64("url", "text", "loose", "marked")), "page-blocks", compression="zstd")
    # One page per id is compared.  Few ids repeat, so the texts need no shuffle for that.
    repeated = saved(read.groupBy("id").agg(F.count("*").alias("rows"), F.min("mark").alias("first")).where("rows > 1"), "repeated-pages")
    texts = join_checked(read, repeated, ["id"], "left", 32).where("first is null or first = mark")
    compared = saved(texts.select("id", "url", "lines", "loose", "marked").dropDuplicates(["id"]), "page-lines")
    # Pages of a host that mark their article have another template than those that don't, so each kind is a host of its own.
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    place = (compared.withColumn("host", F.concat_ws("/", host, F.when(F.col("marked"), "article")))
             .withColumn("path", F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?#]*([^?#]*)", 1)).select("id", "host", "path"))
    copies = near_duplicates(texts, "id", "text", size=3, percent=90).select("id", F.col("component_id").alias("copy")).dropDuplicates(["id"])
    pairs = nearest_pages(place.join(copies, "id"))

    def template(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone = [common_lines(own, other) for own, other in zip(batch.column("lines").to_pylist(), batch.column("other").to_pylist())]
            gone = [[] if len(cut) == size else sorted(set(cut).intersection(loose))
                    for cut, size, loose in zip(gone, batch.column("size").to_pylist(), batch.column("loose").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(gone, pa.list_(pa.int32()))], ["id", "gone"])

    lines = compared.select("id", "lines")
    gone = saved(pairs.join(compared.select("id", "lines", "loose"), "id").join(lines.select(F.col("id").alias("near"), F.col("lines").alias("other")), "near")
                 .select("id", "lines", "loose", "other", F.size("lines").alias("size")).mapInArrow(template, "id long, gone array<int>").where("size(gone) > 0"), "template-lines")

    def write_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = []
            for page, cut in zip(batch.column("html").to_pylist(), batch.column("gone").to_pylist()):
                own, cut = blocks(page or "")[0], set(cut or ())
                texts.append("\n\n".join(line for i, line in enumerate(own) if i not in cut) if cut else "\n\n".join(own))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(np.array([len(text) for text in texts], np.int64))],
                                             ["id", "url", "text", "n_chars"])

    return (join_checked(source, gone, ["id"], "left", 128).mapInArrow(write_text, "id long, url string, text string, n_chars long")
            .withColumnsRenamed({"id": id_col, "url": url_col}))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_texts(spark.read.parquet(f"{base_dir}/pages.parquet"))
