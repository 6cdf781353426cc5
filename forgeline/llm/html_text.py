"""Main text of web pages.

What a site repeats is its frame; what one page alone says is its text.  The
word streams of a host's pages are put in a row and their suffixes sorted, which
shows the runs of words that several pages share.  Blocks made up of such runs
go, and unique ones stay.  Markup then settles what repetition can't: menus of
sites with a single page, readers' comments, and articles that were copied.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.llm.frames import text_slices
from forgeline.operators.quality import broadcast_if_small
from forgeline.sources.store import shared_dir

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text of the page.
UNSEEN = frozenset("head script style template noscript svg math iframe object canvas audio video select textarea button".split())
#: Elements around the text rather than of it.
AROUND = frozenset("nav footer aside menu dialog".split())
#: Words in class, id or role that mark what is not article text.
FOREIGN_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent notice alert "
    "comment comments disqus respond share sharing social related recommended newsletter subscribe".split()
)
#: Words that name a part of the layout.  Such a part may hold the article, and a paragraph so named is text.
LAYOUT_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar complementary popup modal dialog overlay signup login search "
    "footer contentinfo masthead pagination pager toolbar widget".split()
)
#: Elements that hold text rather than parts of the page.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd figcaption caption td th".split())
#: Names that begin so tell what stands elsewhere on the page.
ABOUT_OTHERS = frozenset("has with without no".split())
#: Elements within a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Kinds of text: in an article, anywhere, around it, and in a part of the layout that may yet hold an article.
ARTICLE, OPEN, OTHER, LAYOUT = range(4)
#: Runs of words are first told apart by so many bits of their hash.
FILTER_BITS = 26
_BASE = 0x9E3779B97F4A7C15
#: Bytes of other pages that help to compress a page.
SAMPLE_BYTES = 112_640


class _Page(HTMLParser):
    """Splits a page into blocks, each with its kind."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str]] = []
        self._open: list[tuple[str, int, bool]] = []      # element, kind of its text, whether unseen
        self._held: list[str] = []

    def _end_block(self) -> None:
        if self._held:
            if text := " ".join("".join(self._held).split()):
                kind = self._open[-1][1] if self._open else OPEN
                self.blocks.append((OTHER if kind == LAYOUT else kind, text))
            self._held = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
            if tag not in VOID and any(name == "p" for name, _, _ in self._open[-4:]):
                self._close("p")
        if tag in VOID:
            return
        kind, unseen = self._open[-1][1:] if self._open else (OPEN, False)
        names = [re.split(r"[^a-z]+", name) for key, value in attrs if key in ("class", "id", "role") and value for name in value.lower().split()]
        named = {word for words in names if words[0] not in ABOUT_OTHERS for word in words}
        hidden = any(key == "hidden" or (key, value) == ("aria-hidden", "true") for key, value in attrs)
        unseen = unseen or tag in UNSEEN or hidden
        part = tag not in ("html", "body", "article", "main")
        if tag in AROUND or tag == "header" and kind != ARTICLE or part and named & FOREIGN_NAMES:
            new = OTHER
        elif kind in (OPEN, LAYOUT) and (tag in ("article", "main") or "main" in named and "role" in dict(attrs)):
            new = ARTICLE
        elif kind != OTHER and (tag == "form" or part and tag not in TEXT and named & LAYOUT_NAMES):
            new = LAYOUT
        else:
            new = kind
        if new != kind and tag in INLINE:
            self._end_block()
        self._open.append((tag, new, unseen))

    def _close(self, tag: str) -> None:
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                if tag not in INLINE or self._open[at][1] != (self._open[at - 1][1] if at else OPEN):
                    self._end_block()
                del self._open[at:]
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not (self._open and self._open[-1][2]):
            self._held.append(data)

    def finish(self) -> list[tuple[int, str]]:
        if self.rawdata.startswith("<!--"):     # a comment without an end hides the rest, as in a browser
            self.rawdata = ""
        self.close()
        self._end_block()
        return self.blocks


def page_blocks(html: str | None) -> list[tuple[int, str]]:
    """Blocks of a page in order: kind (ARTICLE, OPEN or OTHER) and text with single spaces."""
    page = _Page()
    page.feed(html or "")
    return page.finish()


def _words(blocks: list[tuple[int, str]]) -> list[str]:
    return [w for _, text in blocks for w in text.split(" ")]


@lru_cache(maxsize=2)
def _codec(sample: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    """Compressor and decompressor of single pages, for which ``sample`` is a dictionary."""
    known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=5, dict_data=known), zstandard.ZstdDecompressor(dict_data=known)


def _lines(html: str | None) -> bytes:
    """Blocks of a page as lines, each with its kind before its text."""
    return "\n".join(f"{kind}{text}" for kind, text in page_blocks(html)).encode("utf-8", "replace")


def _packed(html: str | None, sample: bytes) -> bytes:
    return _codec(sample)[0].compress(_lines(html))


def _unpacked(packed: bytes, sample: bytes) -> list[tuple[int, str]]:
    lines = _codec(sample)[1].decompress(packed).decode()
    return [(int(line[0]), line[1:]) for line in lines.split("\n")] if lines else []


def _sample_of(pages: DataFrame) -> bytes:
    """Text of a few pages, of bounded size.  It saves room where other pages use the same words, and changes no text."""
    some = pages.where("html is not null").select(F.substring("html", 1, 20_000)).limit(200).collect()
    return b"\n".join(_lines(html) for html, in some)[:SAMPLE_BYTES]


def run_keys(streams: list[list[str]], run: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the run that begins at each word, and whether the run is whole.

    The streams stand in a row, each followed by one place for its end.  Equal
    runs have equal hashes of 64 bits in every process.
    """
    lengths = np.array([len(s) for s in streams], np.int64)
    numbers: dict[str, int] = {}
    codes = np.fromiter((n for s in streams for n in (*(numbers.setdefault(w, len(numbers) + 1) for w in s), 0)), np.int64, int(lengths.sum()) + len(lengths))
    words = np.array([w.encode("utf-8", "replace").decode() for w in ("", *numbers)], object)
    hashed = pd.util.hash_array(words, categorize=False)[codes]
    keys = np.zeros(len(codes), np.uint64)
    for k in range(min(run, len(codes))):
        keys[: len(codes) - k] += hashed[k:] * np.uint64(pow(_BASE, k, 1 << 64))
    ends = np.repeat(np.cumsum(lengths + 1) - 1, lengths + 1)
    return keys.view(np.int64), np.arange(len(codes)) + run <= ends


def pages_sharing(streams: list[list[str]], run: int = 8, known: tuple[np.ndarray, np.ndarray] | None = None) -> list[np.ndarray]:
    """For each word of each page, the most pages that share a run of words around it.

    Sorts the suffixes of all streams by their first ``run`` words, by doubling
    the length compared; suffixes that tie there begin the same run.  A word
    counts for every run of that length that holds it; one that lies in no whole
    run has 1.  ``known`` holds hashes of runs (see :func:`run_keys`), sorted, and
    the pages that share them where these streams are only a part of all.
    """
    lengths = [len(s) for s in streams]
    total = sum(lengths) + len(lengths)
    if not total:
        return []
    numbers: dict[str, int] = {}
    ends = iter(range(total, 2 * total))      # each stream ends in a word of its own
    rank = np.fromiter((n for s in streams for n in (*(numbers.setdefault(w, len(numbers)) for w in s), next(ends))), np.int64, total)
    reach = 1
    while reach < run:
        step = min(reach, run - reach)
        later = np.zeros(total, np.int64)
        later[:-step] = rank[step:]
        _, rank = np.unique(rank * (2 * total) + later, return_inverse=True)
        reach += step
    owner = np.repeat(np.arange(len(streams)), [n + 1 for n in lengths])
    order = np.argsort(rank, kind="stable")      # within a run, pages stay in their order
    new_run = np.append(True, np.diff(rank[order]) != 0)
    new_page = new_run | np.append(True, np.diff(owner[order]) != 0)
    run_number = np.cumsum(new_run) - 1
    begun = np.empty(total, np.int64)
    begun[order] = np.bincount(run_number, new_page)[run_number]
    if known is not None and len(known[0]):
        keys, whole = run_keys(streams, run)
        at = np.minimum(np.searchsorted(known[0], keys), len(known[0]) - 1)
        begun = np.where(whole & (known[0][at] == keys), np.maximum(begun, known[1][at]), begun)
    most = begun.copy()
    for back in range(1, min(run, total)):
        np.maximum(most[back:], begun[:-back], out=most[back:])
    cuts = np.cumsum([0, *(n + 1 for n in lengths)])
    return [most[a : a + n] for a, n in zip(cuts, lengths)]


def host_texts(pages: list[str | None], run: int = 8, usual: int = 8) -> list[str]:
    """Main text of all pages of one host; see :func:`main_texts`."""
    return main_texts([page_blocks(p) for p in pages], len(pages), run, usual)


def main_texts(parsed: list[list[tuple[int, str]]], host_pages: int, run: int = 8, usual: int = 8, known: tuple[np.ndarray, np.ndarray] | None = None) -> list[str]:
    """Main text of pages, given as blocks, of a host with ``host_pages`` pages.

    A block is the site's boilerplate if most of its words lie in runs that
    other pages share.  In an article element, where pages may quote or copy
    each other, the runs must stand on at least half of the host's pages and on
    ``usual`` ones, and must leave the article at least half of its text.  What
    repetition leaves goes, too, if its markup names it as a menu, a comment or
    the like: a host with one page repeats nothing, and comments are unique.  A
    page that shares everything is a copy of another and keeps its text.  If
    these are not all of the host's pages, ``known`` has the runs that they share
    with the others.
    """
    shared = pages_sharing([_words(blocks) for blocks in parsed], run, known)
    on_most = max(usual, -(-host_pages // 2))
    texts = []
    for blocks, sharing in zip(parsed, shared):
        ends = np.cumsum([len(text.split(" ")) for _, text in blocks]).tolist()
        own = [2 * np.count_nonzero(sharing[a:b] >= (on_most if kind == ARTICLE else 2)) <= b - a for (kind, _), a, b in zip(blocks, [0, *ends], ends)]
        article = sum(len(text) for kind, text in blocks if kind == ARTICLE)
        copied = 2 * sum(len(text) for (kind, text), o in zip(blocks, own) if kind == ARTICLE and o) < article
        kept = [text for (kind, text), o in zip(blocks, own) if kind != OTHER and (o or kind == ARTICLE and copied)]
        texts.append(" ".join(kept or [text for kind, text in blocks if kind == OPEN]))
    return texts


def _undecided_runs(parsed: list[list[tuple[int, str]]], run: int) -> np.ndarray:
    """Hashes of the runs whose pages must be counted over the whole host.

    These are all runs that touch a block outside article and other elements,
    and those in articles on at least half of these pages: a run on half of a
    host's pages is on half of them in some part, however the host is divided.
    """
    streams = [_words(blocks) for blocks in parsed]
    keys, whole = run_keys(streams, run)
    kinds = np.array([k for blocks in parsed for k in (*(kind for kind, text in blocks for _ in text.split(" ")), OTHER)], np.int8)
    touches_open = kinds == OPEN
    for k in range(1, min(run, len(kinds))):
        touches_open[:-k] |= kinds[k:] == OPEN
    owner = np.repeat(np.arange(len(streams)), [len(s) + 1 for s in streams])
    found, pages = _pages_by_run(keys[whole], owner[whole])
    return np.union1d(keys[whole & touches_open], found[2 * pages >= len(parsed)])


def _pages_by_run(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different runs, sorted, and the number of pages that hold each."""
    order = np.lexsort((owner, keys))
    keys, owner = keys[order], owner[order]
    new_run = np.append(True, np.diff(keys) != 0)[: len(keys)]
    new_page = new_run | np.append(True, np.diff(owner) != 0)[: len(keys)]
    return keys[new_run], np.bincount(np.cumsum(new_run) - 1, new_page, np.count_nonzero(new_run)).astype(np.int64)


def _shared_between_parts(pages: DataFrame, run: int, sample: bytes) -> DataFrame:
    """Runs that several parts of a host share: ``host``, ``part``, ``run`` and
    ``pages``, the number of the host's pages that hold the run.

    The undecided runs mark bits of a filter of fixed size, and every run that
    meets a marked bit is counted.  A bit marked by another run costs time only.
    """
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hosts = [list(group) for _, group in batch.groupby("host")["blocks"]]
            marked = [_undecided_runs([_unpacked(b, sample) for b in group[part]], run) for group in hosts for part in text_slices(group, 1_500_000)]
            bits = np.unique(np.concatenate([*marked, np.empty(0, np.int64)]).view(np.uint64) >> np.uint64(64 - FILTER_BITS))
            word, first = np.unique(bits >> np.uint64(6), return_index=True)
            values = np.bitwise_or.reduceat(np.uint64(1) << (bits & np.uint64(63)), first) if len(bits) else bits
            if len(word):
                yield pd.DataFrame({"word": word.astype(np.int64), "bits": values.view(np.int64)})

    marks = pages.select("host", "blocks").mapInPandas(mark, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[marks["word"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.int64).view(np.uint64)
    shared = pages.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for (host, part), group in batch.groupby(["host", "part"])["blocks"]:
                streams = [_words(_unpacked(b, sample)) for b in group]
                keys, whole = run_keys(streams, run)
                bit = keys.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
                wanted = whole & (shared.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) == 1)
                found, pages = _pages_by_run(keys[wanted], np.repeat(np.arange(len(streams)), [len(s) + 1 for s in streams])[wanted])
                if len(found):
                    rows.append((host, part, found, pages))
            if rows:
                yield pd.DataFrame(rows, columns=["host", "part", "runs", "counts"])

    counted = pages.select("host", "part", "blocks").mapInPandas(count, "host string, part long, runs array<long>, counts array<long>")
    counted = counted.select("host", "part", F.explode(F.arrays_zip("runs", "counts")).alias("each")).select("host", "part", "each.runs", "each.counts").toDF("host", "part", "run", "pages")
    totals = counted.groupBy("host", "run").agg(F.sum("pages").alias("pages"), F.collect_set("part").alias("parts"))
    return totals.where(F.size("parts") > 1).select("host", F.explode("parts").alias("part"), "run", "pages")


def extract_main_text(pages: DataFrame, pages_at_once: int = 512, run: int = 8) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Pages are compared within their host.  A host with more than
    ``pages_at_once`` pages is judged in random parts of about that size, with
    the pages that share a run counted over the whole host, so the texts are
    the same for any size of the parts.  A null or empty page has an empty text;
    pages without a host are compared with each other.  Repeated rows are each
    returned.
    """
    spark = pages.sparkSession
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    counts = pages.select(host.alias("host")).groupBy("host").count()
    large = counts.where(F.col("count") > pages_at_once).select("host", F.col("count").alias("host_pages"))
    hosted = pages.select("page_id", "url", "html", host.alias("host")).join(broadcast_if_small(large, 100_000), "host", "left")
    part = F.pmod(F.xxhash64("page_id", "url"), F.coalesce(F.ceil(F.col("host_pages") / pages_at_once), F.lit(1)))

    sample = _sample_of(pages)

    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(lambda page: _packed(page, sample))

    # pages are parsed once; the passes below read their blocks, each page compressed on its own
    path = f"{shared_dir(spark)}/pages-{uuid.uuid4().hex}"
    blocks = F.pandas_udf(parse, "binary")(F.col("html"))
    hosted.select("page_id", "url", "host", "host_pages", part.alias("part"), blocks.alias("blocks")).write.parquet(path)
    parsed = spark.read.parquet(path)
    between = _shared_between_parts(parsed.where("host_pages is not null"), run, sample)

    def extract(part: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("run")
        host_pages = part["host_pages"].iloc[0]
        texts = main_texts([_unpacked(b, sample) for b in part["blocks"]], len(part) if pd.isna(host_pages) else int(host_pages), run,
                           known=(known["run"].to_numpy(np.int64), known["pages"].to_numpy(np.int64)))
        return pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long"
    return parsed.groupBy("host", "part").cogroup(between.groupBy("host", "part")).applyInPandas(extract, schema)
