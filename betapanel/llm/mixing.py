"""Mix sources to target weights: fixed-length blocks of words, drawn by index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: A prime that no count of blocks reaches, so that multiplying by it permutes the indexes below any count.
STRIDE = 2_147_483_629


def source_targets(sized: DataFrame, weights: list[int], most: int) -> DataFrame:
    """How many words the mix takes from each source.

    ``sized`` has source and size. Sources in code-point order, null last, take
    ``weights`` in turn and share the sum of all sizes by them; a target stops
    at ``most`` times its source's size, and what it can't take goes to the
    others by weight. Returns rank (from 0), source, source_size and target.

    Sources are few, and only their totals are ordered here. In the order of
    the level at which they fill up, the first one that stays below its limit
    when the rest is shared tells the common level.
    """
    names = Window.orderBy(F.asc_nulls_last("source"))
    filling = Window.orderBy("fills_at", "rank")
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = F.col("source_size") * most
    cycle = F.array(*map(F.lit, weights))
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("rank", F.row_number().over(names) - 1)
            .withColumn("weight", F.get(cycle, F.col("rank") % len(weights)))
            .withColumn("fills_at", limit / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
                        / F.sum("weight").over(onward))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
            .select("rank", "source", "source_size",
                    F.least(limit.cast("double"), F.coalesce(F.col("level") * F.col("weight"), limit)).alias("target")))


def mix_sources(docs: DataFrame, weights: list[int] = [5, 2, 1], most: int = 3, block_words: int = 2048,
                shard_blocks: int = 4096, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Draw a training mix whose share of each source follows ``weights``.

    ``docs`` has doc_id, text and source; further columns are ignored. Returns
    two tables. The first has a row for each input row: doc_id, text_hash,
    size (words of the text), source_size, target (see ``source_targets``),
    rank and offset (its words' place in its source, null without words). The
    second is the mix: shard, slot, rank, block, offset, first_word and n_words
    of each run of words that it takes from a document. Equal input gives equal
    output.

    Each source's documents, in a pseudorandom order, are cut into blocks of
    ``block_words`` words. A source fills as many slots as its target needs:
    whole passes over its blocks, then a pass in the order of an index
    permutation that stops at the target, so no word is taken more than
    ``most`` times. Every slot is drawn into one of the output shards, each of
    about ``shard_blocks`` slots. The counts of sources in a shard are therefore
    multinomial, on condition that they add up to the targets.
    """
    def chance(*columns):
        return F.xxhash64(F.lit(seed), *columns)

    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64("text").alias("text_hash")).checkpoint()
    sources = source_targets(sized, weights, most).checkpoint()

    rows = (sized.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")
            .withColumn("order", chance("doc_id", "text_hash")).withColumn("part", F.shiftrightunsigned("order", 54)))
    parts = (rows.groupBy("rank", "part").agg(F.sum("size").alias("words"))
             .select("rank", "part", (F.sum("words").over(Window.partitionBy("rank").orderBy("part")) - F.col("words")).alias("start")))
    inside = Window.partitionBy("rank", "part").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    laid = (rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(parts, ["rank", "part"])
            .withColumn("offset", F.when(F.col("size") > 0, F.col("start") + F.col("inside")))
            .select("doc_id", "text_hash", "size", "source_size", "target", "rank", "offset")).checkpoint()

    take = F.least(F.round("target"), F.col("source_size") * most).cast("long")
    slots = (sources.filter("source_size > 0").withColumn("take", take)
             .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
             .withColumn("full", F.floor(F.col("source_size") / block_words))
             .withColumn("passes", F.expr("take div source_size")).withColumn("left", F.expr("take % source_size"))
             .withColumn("picks", F.expr(f"passes * blocks + ceil(left / {block_words})")).filter("picks > 0"))
    total = slots.agg(F.sum("picks")).first()[0] or 0
    shards = max(1, round(total / shard_blocks))
    slots = (slots.withColumn("lot", F.explode(F.expr("sequence(0, (picks - 1) div 10000)")))
             .repartition("rank", "lot")
             .withColumn("pick", F.explode(F.expr("sequence(lot * 10000, least(picks, (lot + 1) * 10000) - 1)")))
             .withColumn("nth", F.expr("pick - passes * blocks"))
             .withColumn("block", F.expr(f"""case when nth < 0 then pick % blocks when nth >= full then full
                                             else (nth * ({STRIDE} % full) + pmod(xxhash64({seed}, rank), full)) % full end"""))
             .withColumn("words", F.expr(f"if(nth < 0, {block_words}, least({block_words}, left - nth * {block_words}))"))
             .withColumn("shard", F.pmod(chance("rank", "pick"), F.lit(shards)).cast("int"))
             .withColumn("slot", F.row_number().over(Window.partitionBy("shard").orderBy(chance("pick", "rank"), "rank", "pick")) - 1)
             .select("shard", "slot", "rank", "block", "words"))

    pieces = (laid.filter("size > 0")
              .select("rank", "offset", "size",
                      F.explode(F.expr(f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})")).alias("block")))
    begin = F.greatest("offset", F.col("block") * block_words)
    end = F.least(F.col("offset") + F.col("size"), F.col("block") * block_words + F.col("words"))
    mix = (pieces.join(slots, ["rank", "block"]).withColumn("n_words", end - begin).filter("n_words > 0")
           .select("shard", "slot", "rank", "block", "offset", (begin - F.col("offset")).alias("first_word"), "n_words"))
    return laid, mix


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """What the mix takes from each document: doc_id, size, source_size, target and taken."""
    laid, mix = mix_sources(docs, **options)
    taken = mix.groupBy("rank", "offset").agg(F.sum("n_words").alias("taken"))
    return (laid.join(taken, ["rank", "offset"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: a row with the columns of ``docs`` for each run of words taken.

    A document that is taken whole keeps its text as it is; of one that spans
    blocks, each row holds the words of one block with the white space after
    them, and n_chars, where there is such a column, is its length. Rows that
    repeat a doc_id and text must be removed before.
    """
    laid, mix = mix_sources(docs, **options)
    runs = (mix.join(laid.select("rank", "offset", "doc_id", "text_hash", "size"), ["rank", "offset"])
            .select(F.col("doc_id").alias("id"), "text_hash", "size", "first_word", "n_words"))
    part = F.expr(r"array_join(slice(regexp_extract_all(text, '[^\\x20\\x09-\\x0D]+[\\x20\\x09-\\x0D]*', 0), "
                  "int(first_word) + 1, int(n_words)), '')")
    text = F.when(F.col("n_words") == F.col("size"), F.col("text")).otherwise(part)
    mixed = docs.join(runs, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_hash")))
    mixed = mixed.withColumn("text", text)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)
