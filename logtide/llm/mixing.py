"""Mix sources of documents to target weights.

The words of each source form one long stream, in a shuffled order of its documents, and the stream is cut into blocks of equal length.
The mix is a row of output shards with a fixed number of slots. How many slots of a shard a source gets is drawn at random by the
targets, so the counts of a shard follow a multinomial distribution. A source's slots are numbered over all shards, and a pseudorandom permutation of
these numbers says which block stands in which slot. Draws beyond a source's target go to sources that were drawn too rarely, so the
totals are met exactly. No state but a few numbers per source is shared, and the same seed gives the same mix.

The mix is built from DataFrame functions and runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.operators.scans import running_aggregates
from logtide.session import stored

BLANK = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
ROUNDS = 24


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """Where ``index`` goes in a pseudorandom permutation of the numbers below ``size``, chosen by ``key``.

    Each round pairs all numbers up by a random sum, and a hash of each pair decides whether its two swap places."""

    def swap(x: Column, i: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*key, i), size) - x, size)
        return F.when(F.xxhash64(*key, i, F.greatest(x, other)) % 2 == 0, x).otherwise(other)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap)


def _reached(ends: Column, value: Column, size: int) -> Column:
    """How many of the rising ``ends`` are at most ``value``, by bisection."""
    strides = F.array(*[F.lit(1 << k) for k in reversed(range(max(1, size.bit_length())))])
    return F.aggregate(strides, F.lit(0), lambda at, n: F.when(F.get(ends, at + n - 1) <= value, at + n).otherwise(at))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """Add ``number`` and ``target`` to one row per ``source`` with its ``source_size``.

    Sources take the ``weights`` in turn, by code point and null last, and share ``share`` times all sizes. A target stops at ``max_repeats`` times
    its source's size, and the others share the rest by weight."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("number") % len(weights))
    limits = sizes.withColumn("number", number).withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_repeats))
    # In the order in which sources fill up, one is full if an even share of what is left would be more than it holds.
    order = Window.orderBy(F.col("most") / F.col("weight"), "number")
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    full = limits.withColumn("full", left * F.col("weight") >= F.col("most") * weight_left)
    rest = F.sum("source_size").over(everyone) * share - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everyone)
    level = F.try_divide(rest, F.sum(F.when(~F.col("full"), F.col("weight"))).over(everyone))
    return full.select("source", "source_size", "number",
                       F.when(F.col("full"), F.col("most")).otherwise(level * F.col("weight")).alias("target"))


def _per_source(table: DataFrame, *columns: str) -> Column:
    """``columns`` of a table with one row per source as arrays by the source's number."""
    rows = F.array_sort(F.collect_list(F.struct("number", *columns)))
    return table.agg(rows.alias("rows")).select(F.struct(*[F.col(f"rows.{c}").alias(c) for c in columns])).scalar()


def mixed_slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """``shard, slot, number, block``: which block of which source stands in each slot of the mix."""
    blocks = F.ceil(F.col("source_size") / block_words)
    quota = F.coalesce(F.round(F.try_divide(F.col("target") * blocks, F.col("source_size"))), F.lit(0)).cast("long")
    planned = targets.select("number", blocks.alias("blocks"), quota.alias("quota")) \
        .withColumn("end", F.sum("quota").over(Window.orderBy("number")))
    total, sources = planned.agg(F.coalesce(F.sum("quota"), F.lit(0)), F.count(F.lit(1))).first()
    word = lambda text: F.lit(f"{seed} {text}")

    draw = F.pmod(F.xxhash64(word("draw"), "id"), F.lit(max(1, total)))
    slots = targets.sparkSession.range(total).withColumn("plan", _per_source(planned, "end")) \
        .select(F.expr(f"id div {shard_slots}").alias("shard"), _reached(F.col("plan.end"), draw, sources).alias("number"))
    drawn = stored(slots.groupBy("shard", "number").agg(F.count(F.lit(1)).alias("n")), "shard-counts")

    # Sources drawn more often than planned give the surplus to those drawn less often.
    both = planned.join(drawn.groupBy("number").agg(F.sum("n").alias("drawn")), "number", "left").fillna(0, ["drawn"]) \
        .withColumn("over", F.greatest(F.col("drawn") - F.col("quota"), F.lit(0))) \
        .withColumn("under", F.greatest(F.col("quota") - F.col("drawn"), F.lit(0)))
    upto = Window.orderBy("number")
    ledger = both.withColumn("over_end", F.sum("over").over(upto)).withColumn("under_end", F.sum("under").over(upto))

    # Counts are small but stand for many slots, so they are spread over a fixed number of tasks.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = running_aggregates(drawn, ["number"], ["shard"], [F.expr("shard div 4096")], sums={"first": "n"}, inclusive=False) \
        .repartition(tasks, "shard").withColumn("above", F.sum("n").over(Window.partitionBy("shard").orderBy("number")) - F.col("n"))
    one = numbered.withColumn("plan", _per_source(ledger, "blocks", "quota", "drawn", "over", "over_end", "under", "under_end")) \
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("i"))
    of = lambda name, number="number": F.get(F.col(f"plan.{name}"), F.col(number))
    placed = one.withColumn("place", permuted(F.col("first") + F.col("i"), of("drawn"), word("block"), F.col("number"))) \
        .withColumn("spare", of("over_end") - of("over") + F.col("place") - of("quota")) \
        .withColumn("taker", F.when(F.col("place") >= of("quota"), _reached(F.col("plan.under_end"), F.col("spare"), sources)))
    given = of("drawn", "taker") + F.col("spare") - (of("under_end", "taker") - of("under", "taker"))
    slot = permuted(F.col("above") + F.col("i"), F.least(F.lit(shard_slots), total - F.col("shard") * shard_slots), word("slot"), F.col("shard"))
    return placed.select("shard", slot.alias("slot"), F.coalesce("taker", "number").alias("number"),
                         F.pmod(F.when(F.col("taker").isNull(), F.col("place")).otherwise(given),
                                F.get(F.col("plan.blocks"), F.coalesce("taker", "number"))).alias("block"))


def _streams(docs: DataFrame, weights: Sequence[float], share: float, max_repeats: float, seed: int, id_col: str, text_col: str,
             source_col: str, with_text: bool) -> tuple[DataFrame, DataFrame]:
    """The documents with their places in their sources' streams, and the sources with their targets."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), text).alias("order"), *[text.alias("text")] * with_text), "document-sizes")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeats), "mix-targets")
    known = sized.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    placed = running_aggregates(known, ["number"], ["order", "id", "size"], [F.shiftright("order", 52)], sums={"start": "size"}, inclusive=False)
    return placed, targets


def _pieces(placed: DataFrame, block_words: int) -> DataFrame:
    """One row for each block that a document has words in: ``block``, the piece's place ``at`` in it, its first word ``skip`` and its length ``words``."""
    first, last = F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}")
    blocks = F.when(F.col("size") > 0, F.sequence(first, last))
    begin, end = F.col("block") * block_words, (F.col("block") + 1) * block_words
    return placed.select("*", F.explode_outer(blocks).alias("block")) \
        .withColumn("skip", F.greatest(begin - F.col("start"), F.lit(0))) \
        .withColumn("at", F.greatest(F.col("start") - begin, F.lit(0))) \
        .withColumn("words", F.least(end, F.col("start") + F.col("size")) - F.greatest(begin, F.col("start")))


def words_taken(docs: DataFrame, weights: Sequence[float] = (1.0,), share: float = 1.0, max_repeats: float = 2, block_words: int = 64,
                shard_slots: int = 1024, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """What a mix takes of each document: ``<id_col>, size, source_size, target, taken``.

    Sizes count words, runs of anything but ASCII white space. ``target`` is what the document's source should give, and ``taken`` the words that the
    mix of ``mixed_texts`` holds of the document, repeats included: at most ``max_repeats`` times its size, as a whole number.
    A null source is one of its own and comes last. Null and empty texts have size 0. Repeated rows are documents of their own.
    """
    placed, targets = _streams(docs, weights, share, max_repeats, seed, id_col, text_col, source_col, with_text=False)
    uses = mixed_slots(targets, block_words, shard_slots, seed).groupBy("number", "block").agg(F.count(F.lit(1)).alias("uses"))
    same = ["id", "size", "source_size", "target", "number", "start"]
    counted = _pieces(placed, block_words).join(uses.hint("merge"), ["number", "block"], "left").groupBy(*same).agg(
        F.sum(F.coalesce(F.col("words") * F.col("uses"), F.lit(0))).alias("taken"), F.count(F.lit(1)).alias("rows"))
    # Only documents without words can share a start with one of their own id; each is reported.
    copies = F.when(F.col("size") == 0, F.col("rows").cast("int")).otherwise(1)
    return counted.select(F.col("id").alias(id_col), "size", "source_size", "target", "taken", F.explode(F.array_repeat(F.lit(0), copies))).drop("col")


def mixed_texts(docs: DataFrame, weights: Sequence[float] = (1.0,), share: float = 1.0, max_repeats: float = 2, block_words: int = 64,
                shard_slots: int = 1024, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: ``shard, slot, <source_col>, text``, where each text is a block of ``block_words`` words of one source.

    A source's last block may be shorter. White space between words becomes one space. ``words_taken`` describes the arguments."""
    placed, targets = _streams(docs, weights, share, max_repeats, seed, id_col, text_col, source_col, with_text=True)
    words = F.array_remove(F.split("text", BLANK), "")
    piece = F.array_join(F.slice(words, F.col("skip").cast("int") + 1, F.col("words").cast("int")), " ")
    pieces = _pieces(placed.filter("size > 0"), block_words).select("number", "block", "source", F.struct("at", piece.alias("text")).alias("piece"))
    filled = pieces.groupBy("number", "block", "source").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    return mixed_slots(targets, block_words, shard_slots, seed).join(filled, ["number", "block"]) \
        .select("shard", "slot", F.col("source").alias(source_col), F.array_join("pieces.text", " ").alias("text"))
