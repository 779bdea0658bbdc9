"""Find passages of benchmark items in documents by a prefix-filtered join.

A window is ``WINDOW`` consecutive words of an item, or the whole item when it is
shorter. A document holds a window only if it holds the window's rarest word, so
that one word is all that has to be joined: it is the necessary prefix of the
window's words ordered by rarity, since every word must be found. Its place in
the window fixes where the window would start, which must lie inside the
document; what is left is verified word by word.

Words are runs of characters other than ASCII punctuation, blanks and controls,
compared with A-Z lower-cased. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.stages import sized, stored
from strata.session import new_workspace, read_table

WINDOW = 10
#: Bytes of benchmark windows broadcast at once; more windows are joined in several such blocks.
BLOCK_BYTES = 32 << 20
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else; plain ASCII takes the faster way."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def word_list(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for a null."""
    parts = F.array_remove(F.split(ascii_lower(text), _BETWEEN), "")
    return F.coalesce(parts, F.array().cast("array<string>"))


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``(item_id, words)`` for every distinct window of every item."""
    items = benchmark.select("item_id", word_list(F.col("text")).alias("all")).where("size(all) > 0")
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1))))
    return (items.select("item_id", "all", start.alias("start"))
            .select("item_id", F.slice("all", F.col("start"), window).alias("words")).distinct())


def word_counts(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """How often each word ``key`` of the vocabulary occurs in all documents (``key, seen``)."""
    found = documents.select(F.explode(word_list(F.col("text"))).alias("key"))
    return found.join(sized(vocabulary), "key").groupBy("key").agg(F.count("*").alias("seen"))


def rarest_words(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Each window with its rarest word ``key`` and that word's place ``offset`` (from 0)."""
    each = windows.select("item_id", "words", F.posexplode("words").alias("offset", "key")).join(counts, "key", "left")
    first = F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "key", "offset")).alias("first")
    return (each.groupBy("item_id", "words").agg(first)
            .select("item_id", F.col("words").alias("window"), F.size("words").alias("length"),
                    "first.key", "first.offset"))


def occurrences(documents: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Every window found, and one closing row per document with its number of words.

    ``(doc_id, text_mark, n_words, item_id, start, stop)``; word numbers count from
    0 and ``stop`` is exclusive. The closing row has a null window.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_mark"), word_list(F.col("text")).alias("words"))
    # The appended null stands for the end of the document: it joins nothing and always stays.
    each = texts.select("*", F.posexplode(F.array_append("words", F.lit(None))).alias("place", "word"))
    start = F.col("place") - F.col("offset")
    inside = (start >= 0) & (start + F.col("length") <= F.size("words"))
    here = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length"))
    joined = each.join(F.broadcast(prefixes), (F.col("word") == F.col("key")) & inside
                       & (here == F.col("window")), "left")
    return (joined.where(F.col("word").isNull() | F.col("window").isNotNull())
            .select("doc_id", "text_mark", F.when(F.col("word").isNull(), F.col("place")).alias("n_words"),
                    "item_id", F.when(F.col("window").isNotNull(), start).alias("start"),
                    (start + F.col("length")).alias("stop")))


def contamination(documents: DataFrame, benchmark: DataFrame, *, window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(doc_id, n_words, n_hit, items, spans)`` per document.

    ``n_hit`` counts the words that lie in an occurrence of any window, ``items``
    lists the ids of the items found as sorted strings, ``spans`` the found word
    ranges. Null and empty texts have no words and no hits; items without words
    match nothing, items with a null id count as hits but are not listed. Rows
    with equal id and text give one row; other columns are ignored.
    """
    spark = documents.sparkSession
    workspace = new_workspace(spark, "decontamination")
    windows = stored(item_windows(benchmark.select("item_id", "text"), window), workspace, "windows")
    vocabulary = stored(windows.select(F.explode("words").alias("key")).distinct(), workspace, "vocabulary")
    prefixes = stored(rarest_words(windows, word_counts(documents, vocabulary)), workspace, "prefixes")
    total = prefixes.agg(F.sum(F.octet_length(F.array_join("window", " ")) + F.octet_length("key") + 64)).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    found = reduce(DataFrame.union, [
        occurrences(documents, prefixes.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == b)) for b in range(blocks)])
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto")),
        lambda a, s: F.struct((a.hit + F.greatest(s.stop - F.greatest(s.start, a.upto), F.lit(0))).alias("hit"),
                              F.greatest(a.upto, s.stop).alias("upto")), lambda a: a.hit)
    return (found.groupBy("doc_id", "text_mark")
            .agg(F.max("n_words").alias("n_words"), F.collect_set("item_id").alias("items"),
                 F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "stop"))).alias("spans"))
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"), covered.cast("long").alias("n_hit"),
                    F.array_sort(F.col("items").cast("array<string>")).alias("items"), "spans"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, *, window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of any benchmark item, with all their columns."""
    workspace = new_workspace(documents.sparkSession, "decontamination")
    hit = stored(contamination(documents, benchmark, window=window).where("n_hit > 0")
                 .select(F.col("doc_id")).distinct(), workspace, "hit")
    return documents.join(sized(hit), "doc_id", "left_anti").select(*documents.columns)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the share of words found in benchmark items, and a digest of those items."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
