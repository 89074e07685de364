"""Quality rules for documents, with cutoffs whose false rejections are under control.

A document fails on too few words or too much repetition, or when one of its ``MEASURES`` lies above a
cutoff. Cutoffs are chosen for each stratum (such as a language) from labelled documents: one part of them orders
combined cutoffs from lax to strict, and an exact binomial test on the other part shows how far
along that order good documents are rejected no more often than allowed.

Everything here is built from DataFrame functions and runs in the JVM.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.session import stored

BLANK = r"[\x20\x09-\x0D]+"
#: Shares of a text that junk has more of: each is a rule of its own.
MEASURES = ("symbols", "duplicate_lines", "repeated_words", "capitals", "exclamations")
GRID = (0.002, 0.005, 0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.18, 0.25, 0.35, 0.5, 0.7)
WINDOW = 5


def _repeated_words(words: Column, windows: Column) -> Column:
    """Words inside windows that occur at least twice. ``windows`` holds a hash for each start."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(at, j + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    def starts(order: Column) -> Column:
        same = F.filter(order, lambda s, j: F.coalesce(s["h"] == F.get(order, j - 1)["h"], F.lit(False))
                        | F.coalesce(s["h"] == F.get(order, j + 1)["h"], F.lit(False)))
        return F.array_sort(F.transform(same, lambda s: s["i"]))

    # A one-element transform names a value, so that it is computed once.
    once = F.flatten(F.transform(F.array(placed), lambda o: F.transform(F.array(starts(o)), covered)))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(once[0])


def measured(docs: DataFrame, text_col: str = "text", stratum_col: str = "lang", carry: tuple[str, ...] = ()) -> DataFrame:
    """Counts and shares of every text, beside ``row``, a struct of the ``carry`` columns.

    Words are runs of anything but ASCII white space; a null text has none. A null stratum is one of its own."""
    text = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("row"),
                       F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = text.withColumn("words", F.array_remove(F.split("text", BLANK), "")) \
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    hashed = words.withColumn("n_words", F.size("words").cast("long")) \
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    windows = F.slice(F.transform("hashes", lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, WINDOW)])),
                      F.lit(1), F.greatest(F.size("hashes") - WINDOW + 1, F.lit(0)))
    counted = hashed.withColumn("windows", windows).select(
        "row", "stratum", "n_words", F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words"), F.col("windows")).alias("n_repeat_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"), F.regexp_count("text", F.lit("!")).alias("n_exclamations"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.select(
        "row", "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        share("n_symbols", "word_chars").alias("symbols"), share("n_dup_lines", "n_lines").alias("duplicate_lines"),
        share("n_repeat_words", "n_words").alias("repeated_words"), share("n_capitals", "word_chars").alias("capitals"),
        share("n_exclamations", "word_chars").alias("exclamations"))


def log_binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """The logarithm of the exact probability of at most ``k`` hits in ``n`` draws at ``rate``."""
    start = n * math.log1p(-rate)
    odds = rate / (1 - rate)

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i * odds)
        total = F.greatest(state["total"], term) + F.log1p(F.exp(-F.abs(state["total"] - term)))
        return F.struct(term.alias("term"), total.alias("total"))

    first = F.struct(start.alias("term"), start.alias("total"))
    return F.when(k == 0, start).otherwise(F.aggregate(F.sequence(F.lit(1).cast("long"), k), first, add, lambda s: s["total"]))


def _rejected(above: Column, limits: Column) -> Column:
    return reduce(or_, [above[i] > limits[i] for i in range(len(MEASURES))])


def _path(cells: Column) -> Column:
    """Combined limits from lax to strict, each with a place in ``GRID`` for every measure.

    ``cells`` counts ``good`` and ``bad`` documents by how many cutoffs of each measure they lie ``above``. Each
    step lowers the limit that newly rejects the most bad documents for each good one, while more than ten to one, by way
    of all limits in between. It ends when no such limit is left."""
    tries = F.array(*[F.struct(F.lit(m).alias("m"), F.lit(c).alias("c")) for m in range(len(MEASURES)) for c in range(len(GRID))])
    open_end = F.array(*[F.lit(len(GRID))] * len(MEASURES))
    nothing = F.struct(F.lit(0).cast("long").alias("good"), F.lit(0).cast("long").alias("bad"))

    def gain(left: Column, t: Column) -> Column:
        hit = F.filter(left, lambda x: F.get(x["above"], t["m"]) > t["c"])
        return F.aggregate(hit, nothing, lambda a, x: F.struct((a["good"] + x["good"]).alias("good"), (a["bad"] + x["bad"]).alias("bad")))

    def step(state: Column, _: Column) -> Column:
        gains = F.transform(tries, lambda t: F.struct(gain(state["left"], t).alias("n"), t["c"].alias("c"), t["m"].alias("m")))
        worth = F.filter(gains, lambda g: g["n"]["bad"] > 10 * g["n"]["good"])
        best = F.array_max(F.transform(worth, lambda g: F.struct((g["n"]["bad"] / (g["n"]["good"] + 1)).alias("ratio"), g["c"], g["m"])))

        def lowered(b: Column) -> Column:
            limits = F.element_at(state["path"], -1)
            between = F.transform(F.sequence(limits[b["m"]] - 1, b["c"], F.lit(-1)),
                                  lambda c: F.transform(limits, lambda old, i: F.when(i == b["m"], c).otherwise(old)))
            return F.struct(F.filter(state["left"], lambda x: F.get(x["above"], b["m"]) <= b["c"]).alias("left"),
                            F.concat(state["path"], between).alias("path"))

        # A one-element transform names a value, so that it is computed once.
        done = F.struct(F.slice(state["left"], 1, 0).alias("left"), state["path"].alias("path"))
        return F.transform(F.array(best), lambda b: F.when(b.isNull(), done).otherwise(lowered(b)))[0]

    start = F.struct(cells.alias("left"), F.array(open_end).alias("path"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(len(MEASURES) * len(GRID))), start, step, lambda s: F.slice(s["path"], 2, len(MEASURES) * len(GRID)))


def controlled_cutoffs(labelled: DataFrame, false_rejections: float = 0.02, level: float = 0.05) -> DataFrame:
    """``stratum`` and a cutoff for each measure, null where there is none.

    ``labelled`` has ``stratum``, the measures, ``good`` and an id; a hash of the whole row deals it to one of two parts.
    The first part, a third, gives each stratum a path of combined cutoffs from lax to strict. They are tested
    in that order on the other part, up to the first failure, and the last that passes is taken. So each test can use the
    whole rate and the stratum's whole share of ``level``: with probability ``1 - level``, in no stratum do the
    cutoffs together reject more than ``false_rejections`` of good documents.

    About 150 good documents in the second part are enough for one stratum, 220 for each of four. A stratum with
    fewer gets no cutoff.
    """
    above = F.array(*[reduce(lambda a, b: a + b, [(F.col(m) > c).cast("int") for c in GRID]) for m in MEASURES])
    choosing = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in labelled.columns]), F.lit(3)) == 0
    counts = labelled.filter("good is not null").groupBy("stratum", choosing.alias("choosing"), above.alias("above")) \
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    cells = F.collect_list(F.when(F.col("choosing"), F.struct("above", "good", "bad")))
    tested = F.collect_list(F.when(~F.col("choosing") & (F.col("good") > 0), F.struct("above", "good")))
    parts = counts.groupBy("stratum").agg(cells.alias("cells"), tested.alias("tested"), F.sum(F.when(F.col("choosing"), 0).otherwise(F.col("good"))).alias("n"))
    enough = parts.filter(F.col("n") * math.log1p(-false_rejections) <= math.log(level))
    steps = enough.select("stratum", "n", "tested", F.posexplode(_path(F.col("cells"))).alias("step", "limits"))
    k = F.aggregate(F.filter("tested", lambda x: _rejected(x["above"], F.col("limits"))), F.lit(0).cast("long"), lambda a, x: a + x["good"])
    # Each step rejects all that earlier ones do, so none passes after a failure.
    hits = stored(steps.select("stratum", "n", "step", "limits", k.alias("k")), "cutoff-steps")
    bound = F.log(F.lit(level) / F.col("strata"))
    safe = hits.join(F.broadcast(hits.select(F.count_distinct("stratum").alias("strata")))).filter(F.col("k") < F.col("n") * false_rejections) \
        .filter(log_binomial_tail(F.col("k"), F.col("n"), false_rejections) <= bound)
    last = safe.groupBy("stratum").agg(F.max_by("limits", "step").alias("limits"))
    return last.select("stratum", *[F.get(F.array(*map(F.lit, GRID)), F.col("limits")[i]).alias(f"max_{m}") for i, m in enumerate(MEASURES)])


def judged(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
           carry: tuple[str, ...] = (), false_rejections: float = 0.02, level: float = 0.05) -> DataFrame:
    """``measured`` documents with the verdict ``kept``.

    ``labels`` gives ``quality`` (1 good, 0 bad) for some ids. Every text is measured once. Only strata that
    have cutoffs are broadcast, each backed by hundreds of labelled documents or more. Junk that the base rules reject
    anyway has no say in the cutoffs."""
    rows = stored(measured(docs, text_col, stratum_col, tuple({id_col: 0} | dict.fromkeys(carry or docs.columns))), "measures")
    good = labels.filter("quality is not null").groupBy(F.col("doc_id").alias("_id")).agg((F.min("quality") == 1).alias("good"))
    labelled = rows.select(F.col("row")[id_col].alias("_id"), "stratum", "base_failed", *MEASURES).join(good, "_id") \
        .filter(F.col("good") | ~F.col("base_failed"))
    cutoffs = stored(controlled_cutoffs(labelled, false_rejections, level), "cutoffs")
    above = reduce(or_, [F.coalesce(F.col(m) > F.col(f"max_{m}"), F.lit(False)) for m in MEASURES])
    return rows.join(F.broadcast(cutoffs), "stratum", "left").withColumn("kept", ~(F.col("base_failed") | above))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              stratum_col: str = "lang") -> DataFrame:
    """The documents that pass all rules, with their columns as they were."""
    return judged(docs, labels, id_col, text_col, stratum_col).filter("kept").select("row.*")
