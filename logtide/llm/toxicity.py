"""A toxicity score from insults that need not be spelled as they were learned.

Words are compared by a subsequence string kernel: they are alike when they share many triples of letters in order,
where gaps count less the longer they are. So ``id-iot`` and ``idioot`` stay close to ``idiot``. Several gaps would
make a word fade, so words with marks inside are also compared without them, and so are the parts between. A support vector machine
separates words of toxic documents from words of clean ones, in the space that the Nyström
method spans over a few landmark words. A document scores as its most toxic word does.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.training import labelled_sample
from logtide.session import stored

DECAY = 0.6
POWER = 3
LONGEST = 16
#: Letters, and places for all other characters.
ALPHABET = 64
#: Pairs of a word's triple and a landmark that are held in memory at once.
LINES = 500_000
SPELLED = re.compile(r"(?<!\S)\S(?:[ ]\S){2,}(?!\S)")
EDGES = ".,;:!?\"'()[]{}*_#$%&|<>…"
#: Punctuation and invisible characters; not accents, which some scripts write as characters of their own.
MARKS = re.compile(r"[!-/:-@\[-`{-\xA9\xAB-\xB4\xB6-\xB9\xBB-\xBF\u2000-\u206F]+")


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, without marks around them.

    A word with marks inside also counts without them, and so does each part between them. Letters that stand one by
    one, with spaces or marks between, are joined to a word, and long words are cut into overlapping parts."""
    text = (text or "").lower()
    words = {w.strip(EDGES) for w in text.split()} | {m.replace(" ", "") for m in SPELLED.findall(text)}
    parts = MARKS.sub(" ", text).split()
    words.update([MARKS.sub("", w) for w in words], parts, [m.replace(" ", "") for m in SPELLED.findall(" ".join(parts))])
    for w in [w for w in words if len(w) > LONGEST]:
        words.remove(w)
        words.update(w[i:i + LONGEST] for i in range(0, len(w) - LONGEST // 2, LONGEST // 2))
    return {w for w in words if len(w) > 2}


@cache
def _triples(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of all triples in a word of some length, and their weights, scaled to a norm of one."""
    places = np.array(list(combinations(range(length), 3)))
    weights = DECAY ** (places[:, 2] - places[:, 0] - 2.0)
    return *places.T, weights / np.sqrt((weights ** 2).sum())


def subsequences(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(which words, codes of their triples, weights)`` for each word length that occurs."""
    by_length = defaultdict(list)
    for i, w in enumerate(words):
        by_length[len(w)].append(i)
    for length, at in by_length.items():
        points = np.array([words[i] for i in at], f"<U{length}").view(np.uint32).reshape(-1, length)
        letters = np.where((points >= 97) & (points <= 122), points - 97, 26 + points % (ALPHABET - 26)).astype(np.int32)
        i, j, k, weights = _triples(length)
        for part in range(0, len(at), 4096):
            x = letters[part:part + 4096]
            yield np.array(at[part:part + 4096]), (x[:, i] * ALPHABET + x[:, j]) * ALPHABET + x[:, k], weights


class Landmarks:
    """A few words that others are compared with."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        entries = [(codes.ravel(), np.repeat(at, codes.shape[1]), np.tile(weights, len(at))) for at, codes, weights in subsequences(self.words)]
        codes, marks, weights = (np.concatenate(c) for c in zip(*entries, strict=True)) if entries else (np.zeros(0, np.int64),) * 3
        order = np.lexsort((weights, marks, codes))
        codes, marks, weights = codes[order], marks[order], weights[order]
        known, first, count = np.unique(codes, return_index=True, return_counts=True)
        self.index = np.zeros(ALPHABET ** 3, np.int32)
        self.index[known] = np.arange(1, len(known) + 1)
        #: Where the entries of each known triple start, how many there are, and the landmark and weight of each entry.
        self.first, self.count, self.marks, self.weights = first, count, marks, weights

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """The kernel of each word with each landmark, raised to ``POWER`` so that only close words count."""
        out, width = np.zeros((len(words), len(self.words)), np.float32), len(self.words)
        counts = np.r_[0, self.count]
        for at, codes, weights in subsequences(words):
            found = self.index[codes]
            # Common triples are in many landmarks, so words are taken together only up to a number of lines.
            part = np.cumsum(counts[found].sum(axis=1)) // LINES
            for here in np.split(np.arange(len(at)), np.flatnonzero(np.diff(part)) + 1):
                row, triple = np.nonzero(found[here])
                known = found[here][row, triple] - 1
                count = self.count[known]
                # One line for each landmark that has the triple; most triples are in one or two landmarks.
                line = np.repeat(np.arange(len(known)), count)
                entry = np.arange(len(line)) + np.repeat(self.first[known] - np.cumsum(count) + count, count)
                sums = np.bincount(row[line] * width + self.marks[entry], self.weights[entry] * weights[triple[line]], len(here) * width)
                out[at[here]] = sums.reshape(len(here), width)
        power = out.copy()
        for _ in range(POWER - 1):
            power *= out
        return power


def diverse(words: Sequence[str], count: int, alike: float = 0.5) -> list[str]:
    """The first ``count`` words of which none is too close to an earlier one."""
    kernel, chosen = Landmarks(words).kernel(words), []
    for i in range(len(words)):
        if len(chosen) < count and all(kernel[i, j] < alike ** POWER for j in chosen):
            chosen.append(i)
    return [words[i] for i in chosen]


class WordModel:
    """A support vector machine in the space that the Nyström method spans over landmark words."""

    def __init__(self, landmarks: Sequence[str], toxic: Sequence[str], clean: Sequence[str], counts: Sequence[int], ridge: float = 0.1):
        """``counts`` tells how much each toxic word weighs."""
        self.marks = Landmarks(landmarks)
        values, axes = np.linalg.eigh(self.marks.kernel(landmarks).astype(float))
        good = values > 1e-4
        project = axes[:, good] / np.sqrt(values[good])
        x = np.hstack([self.marks.kernel([*toxic, *clean]) @ project, np.ones((len(toxic) + len(clean), 1))])
        y = np.array([1.0] * len(toxic) + [-1.0] * len(clean))
        cost = np.r_[np.sqrt(counts) / np.sqrt(counts).sum(), np.full(len(clean), 1 / max(1, len(clean)))] * len(y) / 2
        w = np.zeros(x.shape[1])
        for _ in range(30):  # Newton steps for the squared hinge loss
            inside = y * (x @ w) < 1
            xi, ci = x[inside], cost[inside]
            new = np.linalg.solve(xi.T @ (xi * ci[:, None]) + ridge * np.eye(len(w)), xi.T @ (ci * y[inside]))
            if np.allclose(new, w, atol=1e-6):
                break
            w = new
        self.weights, self.bias = (project @ w[:-1]).astype(np.float32), float(w[-1])
        self.boundary = 0.0

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Above zero for insults, about one for those learned."""
        parts = [self.marks.kernel(words[i:i + 8192]) @ self.weights for i in range(0, len(words), 8192)]
        return np.concatenate([np.zeros(0, np.float32), *parts]) + self.bias


def _margins(docs: DataFrame, model: WordModel, split: Callable[[str | None], set[str]] = words_of) -> DataFrame:
    """``id, margin``: the largest margin of a word in each text, as ``split`` finds them; -2 without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def most(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                texts = [split(t.as_py()) for t in batch.column(1).slice(at, 200)]
                if len(known) > 400_000:
                    known.clear()
                new = list(set().union(*texts).difference(known))
                known.update(zip(new, shared.value.margins(new).tolist(), strict=True))
                found = [max(map(known.__getitem__, words), default=-2.0) for words in texts]
                yield pa.record_batch([batch.column(0).slice(at, 200), pa.array(found, pa.float64())], names=["id", "margin"])

    return docs.select("id", "text").mapInArrow(most, f"id {docs.schema['id'].dataType.simpleString()}, margin double")


def _words(sample: DataFrame) -> DataFrame:
    """``id, word, label`` for every distinct word of each document."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                words = list(words_of(text.as_py()))
                at = pa.array([i] * len(words), pa.int64())
                yield pa.record_batch([batch.column(0).take(at), pa.array(words, pa.string()), batch.column(2).take(at)], names=["id", "word", "label"])

    return sample.select("id", "text", "label").mapInArrow(split, f"id {sample.schema['id'].dataType.simpleString()}, word string, label int")


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, landmarks: int = 64, clean_words: int = 6_000,
        suspects: int = 2_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> WordModel | None:
    """A model learned from at most about ``max_rows`` labelled documents; None if they show no insults.

    Words that stand in toxic documents far more often than chance allows, given how many words were looked at, are
    suspects; at most ``suspects`` are kept, the most surprising first. Each toxic document names its strongest suspects,
    so that words which only come along in copied texts drop out. Words named are learned as insults, also with a mark or
    a letter put in. Clean examples are a sample of ``clean_words`` words, then as many that a first model takes for
    insults although they are in clean documents; landmarks are also chosen from the ``suspects`` closest of these."""
    sample = stored(labelled_sample(docs, labels, label_col, max_rows, id_col, text_col), "labelled")
    words = stored(_words(sample).groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")), "words")
    n, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < n:
        return None
    base, seen, rate = toxic / n, words.count(), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(rate / base) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - rate) / (1 - base))).otherwise(0)
    strange = words.filter(rate > max(0.5, base)).withColumn("surprise", surprise).filter(F.col("surprise") > math.log(100 * seen))
    strange = strange.orderBy(F.desc("surprise"), "word").limit(suspects)
    said = _words(sample.filter("label = 1")).join(F.broadcast(strange), "word").groupBy("id") \
        .agg(F.collect_list(F.struct("surprise", "word")).alias("suspects"))
    telling = said.select(F.explode(F.filter("suspects", lambda s: 2 * s["surprise"] >= F.array_max("suspects")["surprise"])).alias("s")).select("s.word")
    insults = dict(telling.groupBy("word").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "word").collect())
    if not insults:
        return None
    is_clean = words.filter((F.col("toxic") <= F.col("clean") * 2 * base / (1 - base)) & (F.col("clean") > 0))
    share = min(1.0, clean_words / max(1, is_clean.count()))
    clean = sorted(r["word"] for r in is_clean.filter(F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(1_000_000 * share)).select("word").collect())
    rnd = np.random.default_rng(0)
    changed = [w[:i] + c + w[i:] for w in insults for i, c in [(int(rnd.integers(1, len(w))), "-.*x1"[int(rnd.integers(5))])]]
    marks, alike, model = diverse(list(insults), landmarks), [], None
    for _ in range(3):
        model = WordModel([*marks, *alike], [*insults, *changed], clean, [*insults.values()] * 2)
        wrong = _margins(is_clean.select(F.col("word").alias("id"), F.col("word").alias("text")), model, lambda w: {w}).filter("margin > -0.5")
        hard = [r["id"] for r in wrong.orderBy(F.desc("margin"), "id").limit(clean_words).collect()]
        if not (new := set(hard).difference(clean)):
            break
        clean = sorted({*clean, *new})
        alike = diverse([*alike, *hard[:suspects]], 2 * landmarks)
    known = np.array(_margins(sample, model).join(F.broadcast(sample.select("id", "label")), "id").select("margin", "label").collect(), float)
    model.boundary = boundary(known[:, 0], known[:, 1])
    return model


def boundary(margins: np.ndarray, labels: np.ndarray) -> float:
    """The margin that parts toxic from clean documents with the fewest errors, nearer to the clean side of the gap."""
    order = np.argsort(margins)
    m, y = margins[order], labels[order]
    wrong = np.cumsum(y)[:-1] + (1 - y)[::-1].cumsum()[::-1][1:]
    wrong = np.where(m[1:] > m[:-1], wrong, len(m))
    at = int(np.argmin(wrong)) if len(wrong) else 0
    return float(m[at] + (m[min(at + 1, len(m) - 1)] - m[at]) / 3)


def score(docs: DataFrame, model: WordModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, score`` for every row: how likely the text is toxic. Texts without words, and all texts without a model, are not."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    if model is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0.0).alias("score"))
    over = F.col("margin") - model.boundary
    return _margins(rows, model).select(F.col("id").alias(id_col), (1 / (1 + F.exp(-2 * over))).alias("score"))
