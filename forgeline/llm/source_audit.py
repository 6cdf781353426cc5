"""How far the sources of a language differ in their choice of words.

Equal texts are collapsed first: one copy is cut into words, and its counts are
weighted by the copies that each source holds.  Every source then has a smoothed
share of every kept term, in billionths.  A term that a source lacks has the same
share as all others it lacks, so two sources are compared by the terms they both
have and by the number of terms at each share; the zeros are never written out.
All values are whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgeline.llm.frames import checkpointed

#: ASCII letters become lower case, other ASCII characters end a word, and all bytes of longer characters belong to one.
_WORD_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: A task passes its counts on when it holds more terms than this.
TERMS_HELD = 500_000
#: Up to so many sources, their totals are sent to every task.
SOURCES_SENT = 100_000


def _collapsed(documents: DataFrame) -> DataFrame:
    """``lang``, ``text`` as bytes and its ``copies`` per source, one row for each different text of a language."""
    hashed = documents.withColumn("digest", F.sha2("text", 256))
    copies = hashed.groupBy("lang", "digest", "source").count().groupBy("lang", "digest").agg(
        F.collect_list(F.struct("source", "count")).alias("copies"))
    texts = hashed.select("lang", "digest", "text").dropDuplicates(["lang", "digest"])
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "copies")


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of every term by language and source, added up over many texts."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)

    def summed() -> Iterator[pd.DataFrame]:
        for (lang, source), found in counts.items():
            yield pd.DataFrame({"lang": lang, "source": source, "term": list(found), "count": list(found.values()),
                                "documents": [documents[lang, source][term] for term in found]})
        counts.clear()
        documents.clear()

    for batch in batches:
        for lang, text, copies in zip(batch["lang"], batch["text"], batch["copies"]):
            words = text.translate(_WORD_BYTES).split()
            different = set(words)
            for source, number in ((c["source"], c["count"]) for c in copies):
                if number == 1:
                    counts[lang, source].update(words)
                    documents[lang, source].update(different)
                else:
                    counts[lang, source].update({w: n * number for w, n in Counter(words).items()})
                    documents[lang, source].update(dict.fromkeys(different, number))
        if sum(map(len, counts.values())) > TERMS_HELD:
            yield from summed()
    yield from summed()


def _share(count: Column, words: Column) -> Column:
    """Smoothed share of a term in billionths, where ``terms`` kept terms occur ``words`` times; exact at any size."""
    fits = count < 9_000_000_000       # beyond that, the product needs more than a long
    many = (count + 1).cast("decimal(28,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return 1 + F.when(fits, F.call_function("div", (count + 1) * 1_000_000_000, words + F.col("terms"))).otherwise(
        F.call_function("div", many, words + F.col("terms")))


def _difference(p: str, q: str) -> Column:
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div ({q})")


def audit_sources(documents: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare every source of a language with its other sources and with the whole language.

    ``documents`` has ``text``, ``lang`` and ``source``; nulls count as empty
    and other columns are ignored.  A term is a run of letters and non-ASCII
    characters, ASCII letters in lower case; terms in fewer than
    ``min_documents`` documents of the language don't count.  Repeated rows
    count as documents of their own.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has the difference to every other source, part ``term`` the
    ``top_terms`` terms that the source uses most above the language's share.
    Ranks start at 1 with the largest value; ties go to the smaller item.
    A source without any term is compared too; with no kept term in the
    language, all differences are 0.
    """
    empty = F.lit("")
    filled = documents.select(
        F.coalesce("lang", empty).alias("lang"), F.coalesce("source", empty).alias("source"), F.coalesce("text", empty).cast("binary").alias("text"))
    counted = _collapsed(filled).mapInPandas(_term_counts, "lang string, source string, term binary, count long, documents long")
    # once the terms are together, neither of the two sums moves them again
    kept = checkpointed(
        counted.repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("count"), F.collect_list(F.struct("source", "count")).alias("uses"))
        .where(F.col("documents") >= min_documents).select("lang", "term", "count", "uses"))

    used = kept.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("count").alias("words"))
    sources = filled.select("lang", "source").distinct().join(
        kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").join(used, ["lang", "source"], "left")
    sources = checkpointed(sources.fillna(0, ["terms", "words"]).withColumn("unused", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("words")))))
    languages = sources.groupBy("lang").agg(
        F.first("terms").alias("terms"), F.sum("words").alias("words"),
        F.map_from_entries(F.collect_list(F.struct("source", F.struct("words", "unused")))).alias("of_source"))
    if sources.count() <= SOURCES_SENT:
        languages = F.broadcast(languages)
    shares = checkpointed(kept.join(languages, "lang").select(
        "lang", "term", _share(F.col("count"), F.col("words")).alias("overall"), F.transform("uses", lambda use: F.struct(
            use["source"].alias("source"), _share(use["count"], F.col("of_source")[use["source"]]["words"]).alias("share"),
            F.col("of_source")[use["source"]]["unused"].alias("unused"))).alias("uses")))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = shares.select("lang", "term", "overall", F.inline("uses")).where("share > overall").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), _difference("share", "overall").alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)

    pairs = _pair_differences(sources, shares).withColumn("rank", F.row_number().over(by_value))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank").union(terms)


def _pair_differences(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """``value`` of each ``source`` against each other source ``item`` of its language.

    Starts as if neither source used any term, corrects for the terms that one
    of them uses, and then for those that both use.
    """
    other = sources.select("lang", F.col("source").alias("item"), F.col("unused").alias("item_unused"))
    different = F.col("source") != F.col("item")
    neither = sources.join(other, "lang").where(different).select(
        "lang", "source", "item", F.coalesce(F.col("terms") * _difference("unused", "item_unused"), F.lit(0)).alias("value"))
    levels = shares.select("lang", F.inline("uses")).groupBy("lang", "source", "share", "unused").count().join(other, "lang").where(different)
    forth = levels.select("lang", "source", "item", (
        F.col("count") * (_difference("share", "item_unused") - _difference("unused", "item_unused"))).alias("value"))
    back = levels.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), (
        F.col("count") * (_difference("item_unused", "share") - _difference("item_unused", "unused"))).alias("value"))
    # both directions of a pair come from one row
    both = shares.where(F.size("uses") > 1).select("lang", "uses", F.inline("uses")).select(
        "lang", "source", "share", "unused", F.inline("uses").alias("item", "item_share", "item_unused")).where("source < item").groupBy("lang", "source", "item").agg(
            F.sum(_difference("share", "item_share") - _difference("share", "item_unused") - _difference("unused", "item_share") + _difference("unused", "item_unused")).alias("forth"),
            F.sum(_difference("item_share", "share") - _difference("item_share", "unused") - _difference("item_unused", "share") + _difference("item_unused", "unused")).alias("back"))
    way = lambda source, item, value: F.struct(F.col(source).alias("source"), F.col(item).alias("item"), F.col(value).alias("value"))
    both = both.select("lang", F.inline(F.array(way("source", "item", "forth"), way("item", "source", "back"))))
    return neither.union(forth).union(back).union(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
