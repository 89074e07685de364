"""Find and mask credentials in texts, with a trigram index in front of the patterns.

A pattern such as ``(password|secret)=\\w+`` can only match a text that holds all trigrams of
``password`` or all of ``secret``. These Boolean queries are derived from the patterns
themselves. An inverted index lists the documents of each trigram they mention, its posting lists are
intersected, and only the remaining candidates are searched with the pattern. Patterns without such
trigrams search every text.

The scan is built from DataFrame functions and runs in the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.session import stored


@dataclass(frozen=True)
class Rule:
    """A pattern and the least length that its ``group`` must have for a match to count."""

    pattern: str
    group: int = 0
    min_chars: int = 1


#: Kinds of credentials, in the order in which spans with equal starts are listed.
RULES = {
    "assign": Rule(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": Rule(r"AKIA[A-Z0-9]+", 0, 20),
    "hex": Rule(r"[0-9a-f]+", 0, 24),
    "github": Rule(r"gh[opsru]_[A-Za-z0-9]+", 0, 40),
    "private_key": Rule(r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    "web_token": Rule(r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
}
MASK = "[secret]"
#: Marks a place in an expanded pattern where any text may stand.
GAP = "\0"


def _expansions(parts, limit: int = 256) -> set[str]:
    """The texts that a parsed pattern can match, in lower case and with gaps for what varies."""
    texts = {""}
    for kind, value in parts:
        match str(kind):
            case "LITERAL":
                new = {chr(value).lower()}
            case "SUBPATTERN":
                new = _expansions(value[-1], limit)
            case "BRANCH":
                new = set().union(*(_expansions(branch, limit) for branch in value[1]))
            case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
                least, most, inner = value
                once = _expansions(inner, limit)
                new = once | {""} if (least, most) == (0, 1) else {t + GAP for t in once} if least else {GAP}
            case "AT":
                new = {""}
            case _:
                new = {GAP}
        texts = {a + b for a, b in product(texts, new)} if len(texts) * len(new) <= limit else {GAP}
    return texts


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives, each a set of trigrams that must all occur; None if the pattern needs none."""
    found = {frozenset(run[i:i + 3] for run in text.split(GAP) for i in range(len(run) - 2))
             for text in _expansions(re._parser.parse(pattern))}
    if frozenset() in found:
        return None
    return [a for a in found if not any(b < a for b in found)]


def candidates(docs: DataFrame, rules: Mapping[str, Rule], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, kinds``: the rules whose trigram query each document meets, for those with any."""
    queries = [(kind, n, gram, len(grams)) for kind, rule in rules.items()
               for n, grams in enumerate(trigram_query(rule.pattern) or []) for gram in sorted(grams)]
    terms = F.array(*[F.lit(g) for g in sorted({q[2] for q in queries})])
    postings = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text")) \
        .select("id", F.explode(F.filter(terms, lambda g: F.contains(F.col("text"), g))).alias("gram")).distinct()
    wanted = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(n).alias("way"), F.lit(g).alias("gram"), F.lit(size).alias("size"))
                                 for k, n, g, size in queries])).alias("q")
    asked = docs.sparkSession.range(1).select(wanted).select("q.*")
    met = postings.join(F.broadcast(asked), "gram").groupBy("id", "kind", "way") \
        .agg(F.count(F.lit(1)).alias("n"), F.first("size").alias("size")).filter("n = size")
    return met.groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, as a one-element transform gives it a name."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """The array cut into about as many blocks as each has items. Work that grows with the square of a length then stays small."""
    size = F.ceil(F.sqrt(F.size(items))).cast("int")
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.slice(items, i, size))


def _before_each(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of these numbers, all earlier ones combined, or 0."""
    zero, none = F.lit(0), F.array().cast("array<int>")

    def walk(part: Column, start: Column) -> Column:
        add = lambda s, x: F.struct(combine(s["at"], x).alias("at"), F.concat(s["seen"], F.array(s["at"])).alias("seen"))
        return F.aggregate(part, F.struct(start.alias("at"), none.alias("seen")), add, lambda s: s["seen"])

    whole = lambda blocks: walk(F.transform(blocks, lambda b: F.aggregate(b, zero, combine)), zero)
    return _named(_blocks(values), lambda blocks: F.flatten(F.zip_with(blocks, whole(blocks), walk)))


def _spans(text: Column, kind: str, order: int, rule: Rule) -> Column:
    """``start, order, end, kind`` of every match, in code points. Texts between matches give the places."""
    pattern = F.lit(rule.pattern)
    lengths = lambda texts: F.transform(texts, lambda t: F.length(t))
    matches = F.arrays_zip(lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("size"),
                           lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("value"))
    found = F.zip_with(matches, lengths(F.split(text, rule.pattern, -1)), lambda m, gap: F.struct(
        gap.alias("gap"), m["size"].alias("size"), m["value"].alias("value")))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def placed(all_found: Column) -> Column:
        before = _before_each(F.transform(all_found, lambda m: m["gap"] + F.coalesce(m["size"], F.lit(0))), lambda a, b: a + b)
        spans = F.zip_with(all_found, before, lambda m, at: F.when(m["value"] >= rule.min_chars, F.struct(
            (at + m["gap"]).alias("start"), F.lit(order).alias("order"), (at + m["gap"] + m["size"]).alias("end"), F.lit(kind).alias("kind"))))
        return F.filter(spans, lambda s: s.isNotNull())

    return F.when(F.regexp_like(text, F.lit(_quick(rule))), _named(found, placed)).otherwise(none)


def _quick(rule: Rule) -> str:
    """A pattern that finds out whether any match is long enough, where the whole match is measured."""
    if rule.group == 0 and rule.pattern.endswith("]+") and re.fullmatch(r"\[[^]]+\]\+", rule.pattern):
        return f"{rule.pattern[:-1]}{{{rule.min_chars}}}"
    return rule.pattern


def secret_spans(docs: DataFrame, rules: Mapping[str, Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (a struct of the document's columns) and ``spans``, the matches of all rules by start.

    Matches of one rule are leftmost and don't overlap; those of different rules may. A null text has no
    spans. Rows that share an id are each searched for what any of them may hold; a null id is an id like any other.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    # A stored table has a known size, so few candidates are broadcast and the texts stay where they are.
    indexed = stored(candidates(docs, rules, id_col, text_col), "secret-candidates")
    joined = rows.join(indexed, F.col("_id").eqNullSafe(F.col("id")), "left")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    found = []
    for order, (kind, rule) in enumerate(rules.items()):
        spans = _spans(F.col("_text"), kind, order, rule)
        if trigram_query(rule.pattern) is not None:
            spans = F.when(F.coalesce(F.array_contains("kinds", kind), F.lit(False)), spans).otherwise(none)
        found.append(spans)
    return joined.select("row", F.array_sort(F.concat(*found)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, rules: Mapping[str, Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with every secret in their text replaced by ``MASK``; spans that overlap give one."""
    text = F.col("row")[text_col]
    ends = _before_each(F.transform("spans", lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    gaps = F.filter(F.zip_with("spans", ends, lambda s, at: F.struct(at.alias("start"), s["start"].alias("end"))), lambda g: g["start"] <= g["end"])

    def clean(block: Column) -> Column:
        """The texts before some secrets, each with a mask, taken from the part of the text that they span."""
        first, last = block[0]["start"], F.element_at(block, -1)["end"]
        cut = lambda part: F.transform(block, lambda g: F.concat(F.substring(part, g["start"] - first + 1, g["end"] - g["start"]), F.lit(MASK)))
        return F.array_join(_named(F.substring(text, first + 1, last - first), cut), "")

    rest = F.substring(text, F.array_max(F.transform("spans", lambda s: s["end"])) + 1, F.length(text))
    before = _named(gaps, lambda g: F.array_join(F.transform(_blocks(g), clean), ""))
    masked = F.when(F.size("spans") == 0, text).otherwise(F.concat(before, rest))
    found = secret_spans(docs, rules, id_col, text_col)
    return found.select(*[masked.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
