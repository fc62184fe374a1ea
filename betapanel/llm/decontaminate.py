"""Find benchmark passages in documents with a prefix-filtered join of word shingles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from betapanel.llm.sampling import sent_if_small
from betapanel.llm.url_rules import LOWER, UPPER

SHINGLE = 3
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def passage_words(text: Column) -> Column:
    """Words of a text: runs of ASCII letters and digits, lower-cased, and of characters outside ASCII."""
    plain = F.octet_length(text) == F.length(text)
    low = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))  # lower() also changes other letters
    return F.array_remove(F.split(F.coalesce(low, F.lit("")), _BETWEEN), "")


def _shingles(rows: DataFrame, widths: list[int], *keep: str) -> DataFrame:
    """The shingles of each row's ``words`` by place (from 0), for each of the widths.

    Where a shingle would pass the end it is null; a row without words gives one null place.
    """
    shifted = [F.col("words"), *(F.expr(f"slice(words, {k + 1}, greatest(size(words) - {k}, 0))") for k in range(1, max(widths)))]
    zipped = F.arrays_zip(*(c.alias(f"w{k}") for k, c in enumerate(shifted)))
    placed = rows.select(*keep, F.posexplode_outer(zipped).alias("at", "w"))
    hashes = [F.when(F.col(f"w.w{n - 1}").isNotNull(), F.xxhash64(*(F.col(f"w.w{k}") for k in range(n)))) for n in widths]
    if len(hashes) == 1:
        return placed.select(*keep, "at", F.lit(widths[0]).alias("width"), hashes[0].alias("shingle"))
    each = F.explode(F.array(*(F.struct(F.lit(n).alias("width"), h.alias("shingle")) for n, h in zip(widths, hashes))))
    return placed.select(*keep, "at", each.alias("s")).select(*keep, "at", "s.*")


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, most_sent: int = 2_000_000) -> tuple[DataFrame, DataFrame]:
    """Find every place where ``window`` consecutive words of an item occur in a document.

    ``docs`` has doc_id and text, ``items`` has item_id and text; further
    columns are ignored. An item of fewer words, but not none, is one window.
    Returns two tables: row_id, doc_id and n_words for each input row, and
    row_id, item_id, at (place of the first word) and length for each
    occurrence of a window.

    Windows and documents are joined as sets of three-word shingles. A window is
    only contained if all its shingles are, so its rarest shingle in the corpus
    is prefix enough to find all candidates. These must leave room for the
    window before the document's start and end, and then have the window's other
    shingles at their places too. Documents are read once: what is kept of them
    are their word counts and the places of shingles that some item has. The items' distinct shingles
    are broadcast up to ``most_sent`` (16 bytes each); beyond, the join shuffles.
    """
    item_words = (items.select("item_id", passage_words(F.col("text")).alias("words")).filter("size(words) > 0").distinct())
    windows = (item_words.withColumn("length", F.least(F.size("words"), F.lit(window)))
               .withColumn("start", F.explode(F.expr("sequence(0, size(words) - length)")))
               .select("item_id", F.expr("slice(words, start + 1, length)").alias("words"))
               .groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))
               .withColumn("length", F.size("words")).withColumn("window_id", F.xxhash64("words"))).checkpoint()
    widths = sorted(r[0] for r in windows.select(F.least("length", F.lit(SHINGLE))).distinct().collect()) or [SHINGLE]
    parts = (_shingles(windows, widths, "window_id", "length").filter("shingle is not null")
             .filter(F.col("width") == F.least("length", F.lit(SHINGLE))).withColumnRenamed("at", "place")).checkpoint()
    wanted = sent_if_small(parts.select("shingle", F.lit(True).alias("known")).distinct(), most_sent)

    texts = (docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", passage_words(F.col("text")).alias("words"))
             .withColumn("n_words", F.size("words").cast("long")))
    first = (F.coalesce("at", F.lit(0)) == 0) & (F.col("width") == widths[0])
    seen = (_shingles(texts, widths, "row_id", "doc_id", "n_words").join(wanted, "shingle", "left")
            .withColumn("first", first).filter("known or first").drop("width")).checkpoint()
    counts = seen.filter("first").select("row_id", "doc_id", "n_words")
    known = seen.filter("known").select("row_id", "n_words", "at", "shingle")

    rarity = known.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("window_id").orderBy("n", "shingle", "place")
    prefixes = (parts.join(rarity, "shingle").withColumn("nth", F.row_number().over(rarest)).filter("nth = 1")
                .select("window_id", "length", "place", "shingle"))
    candidates = (known.join(prefixes, "shingle").withColumn("begin", F.col("at") - F.col("place"))
                  .filter("begin >= 0 and begin + length <= n_words").select("row_id", "begin", "window_id", "length"))
    needed = F.col("length") - F.least("length", F.lit(SHINGLE)) + 1
    found = (candidates.join(parts.select("window_id", "place", "shingle"), "window_id")
             .withColumn("at", F.col("begin") + F.col("place"))
             .join(known.select("row_id", "at", "shingle"), ["row_id", "at", "shingle"])
             .groupBy("row_id", "begin", "window_id", "length").agg(F.count("*").alias("same")).filter(F.col("same") == needed))
    places = (found.join(windows.select("window_id", "item_ids"), "window_id")
              .select("row_id", F.explode("item_ids").alias("item_id"), F.col("begin").alias("at"), "length"))
    return counts, places


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document are benchmark passages: a row for each row of ``docs``.

    Returns doc_id, n_words, n_hit (words inside any occurrence of a window, see
    ``find_passages``), item_ids (of the items found, as sorted strings) and
    contaminated (n_hit > 0). Null and empty texts have no words.
    """
    counts, places = find_passages(docs, items, window)
    places = places.checkpoint()
    runs = places.select("row_id", "at", "length").distinct()
    words = runs.select("row_id", F.explode(F.expr("sequence(at, at + length - 1)")).alias("word")).distinct()
    hits = words.groupBy("row_id").agg(F.count("*").alias("n_hit"))
    found = places.groupBy("row_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return (counts.join(hits, "row_id", "left").join(found, "row_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def without_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Whole documents that hold no window of any item; keeps all columns of ``docs``, and rows without doc_id."""
    found = contamination(docs, items, window).filter("contaminated and doc_id is not null").select("doc_id").distinct()
    return docs.join(sent_if_small(found), "doc_id", "left_anti").select(docs.columns)
