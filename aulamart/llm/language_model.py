"""A log-bilinear language model over words, and the probability of whole texts.

One context vector, the sum of a vector for each of the two tokens before a word, predicts the
word in two steps: its class, then the word among those of its class. The most frequent words
have vectors of their own, and their number grows with the corpus. They are cut by rank into
classes of about the square root of that number, so that exact normalisation stays cheap. Rarer
words share classes by how they begin; in such a class, a word has its smoothed share of the
class's tokens in the corpus.

Noise-contrastive estimation fits the vectors to every text of the corpus: every task trains on
its own texts, and the vectors are averaged between rounds, each by how often its word occurred.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulamart.llm.text import find_words, hash_words, mix, text_slices
from aulamart.session import scratch_path

#: Into how many classes words without a vector fall.
SHARED_CLASSES = 64
#: Words with vectors for each unit of the cube root of the corpus's tokens: 5,000 for 4 million
#: tokens, 800,000 (about 200 MB of vectors) for 15 trillion.
OWN_WORDS = 32
#: Words whose counts every task holds, at least; the counts of others are joined.
HELD_WORDS = 200_000
#: Components of a vector. One more holds a target's bias, which meets a constant 1 in the context.
SIZE = 20
COMPONENTS = [f"v{k}" for k in range(SIZE + 1)]
#: The step size of each round of training. Each trains on another part of the texts, and all together on all.
RATES = (0.25, 0.12, 0.06)
#: Tokens whose chances are computed together.
BATCH = 1024


@dataclass(frozen=True)
class LanguageModel:
    """The most frequent words by hash, with counts and ranks, and the vectors of the model.

    A token's type is its word's rank if that is below ``n_own``; then follow the shared classes
    and the end of a text. ``vectors`` has a row for each type one place before, and two places
    before, a target; then one for each class and one for each own word as targets. ``shares``
    has the log share of each class in the corpus and of each own word in its class.
    ``class_sizes`` has the smoothed tokens of the shared classes, ``ends`` counts the texts.
    """

    hashes: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    ends: int
    n_own: int
    class_sizes: np.ndarray
    shares: np.ndarray
    vectors: np.ndarray

    @property
    def width(self) -> int:
        """How many own words a class has."""
        return max(1, int(np.ceil(np.sqrt(self.n_own))))

    @property
    def n_own_classes(self) -> int:
        return -(-self.n_own // self.width)

    @property
    def n_classes(self) -> int:
        return self.n_own_classes + SHARED_CLASSES + 1

    @property
    def n_types(self) -> int:
        return self.n_own + SHARED_CLASSES + 1

    def class_of(self, types: np.ndarray) -> np.ndarray:
        return np.where(types < self.n_own, types // self.width, types - self.n_own + self.n_own_classes)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the shared classes that the words would have, and each text's first word."""
    words = find_words(column)
    whole, start = hash_words(words, [words.ends, np.minimum(words.ends, words.starts + 2)])
    return whole, (start % np.uint64(SHARED_CLASSES)).astype(np.int64), words.first


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for start, stop in text_slices(batch["text"]):
            hashes, classes, _ = _tokens(batch["text"][start:stop])
            hashes, place, counts = np.unique(hashes, return_index=True, return_counts=True)
            found.append((hashes, classes[place], counts))
        if found:
            hashes, classes, counts = (np.concatenate(x) for x in zip(*found, strict=True))
            hashes, place, inverse = np.unique(hashes, return_index=True, return_inverse=True)
            counts = np.bincount(inverse, counts, len(hashes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(classes[place]), pa.array(counts)], ["word", "class", "n"]
            )


def _types(hashes: np.ndarray, classes: np.ndarray, first: np.ndarray, model: LanguageModel):
    """The types of all tokens, ends included, each word's place among the held ones (-1: none), and where words lie."""
    held, types = np.full(len(hashes), -1), classes + model.n_own
    if len(model.hashes):
        at = np.minimum(np.searchsorted(model.hashes, hashes), len(model.hashes) - 1)
        held = np.where(model.hashes[at] == hashes, at, -1)
        ranks = model.ranks[at]
        types = np.where((held >= 0) & (ranks < model.n_own), ranks, types)
    place = np.arange(len(hashes)) + np.repeat(np.arange(len(first) - 1), np.diff(first))
    tokens = np.full(len(hashes) + len(first) - 1, model.n_types - 1)
    tokens[place] = types
    return tokens, held, place


def _contexts(tokens: np.ndarray, starts: np.ndarray, n_types: int) -> np.ndarray:
    """The rows of the vectors of the tokens one and two places before each; before a text, there are ends."""
    out = np.full((len(tokens), 2), n_types - 1)
    out[1:, 0], out[2:, 1] = tokens[:-1], tokens[:-2]
    out[starts] = n_types - 1
    out[starts[starts + 1 < len(tokens)] + 1, 1] = n_types - 1
    return out + [0, n_types]


def _by_class(classes: np.ndarray, model: LanguageModel) -> Iterator[tuple[slice, slice]]:
    """Where the tokens of each class of own words lie among sorted ``classes``, BATCH at most, and the ranks of its words."""
    width, n_own = model.width, model.n_own
    ends = np.searchsorted(classes, np.arange(model.n_own_classes + 1)).tolist()
    for k, (start, end) in enumerate(zip(ends, ends[1:])):
        for at in range(start, end, BATCH):
            yield slice(at, min(end, at + BATCH)), slice(k * width, min(n_own, (k + 1) * width))


def noise_slopes(scores: np.ndarray, targets: np.ndarray, shares: np.ndarray, noise: float = 32.0) -> np.ndarray:
    """How the loss of noise-contrastive estimation changes with each score (row: token, column: choice).

    Each target is told from ``noise`` draws by the log ``shares``; the expectation over them is exact.
    """
    drawn, rows = noise * np.exp(shares), np.arange(len(targets))
    slopes = np.exp(-scores)
    missed = 1 - 1 / (1 + drawn[targets] * slopes[rows, targets])
    slopes += 1 / drawn
    np.reciprocal(slopes, out=slopes)
    slopes[rows, targets] -= missed
    return slopes


def train_vectors(
    model: LanguageModel, tokens: np.ndarray, contexts: np.ndarray, vectors: np.ndarray, squares: np.ndarray, rate: float
) -> None:
    """One step over some tokens, changing ``vectors`` and the sums of their squared slopes.

    A step changes the vectors of most own words, so it should have about as many tokens as there are such words.
    """
    heads = 2 * model.n_types
    words = heads + model.n_classes

    def move(rows, slopes: np.ndarray) -> None:
        total = squares[rows] + slopes**2
        squares[rows] = total
        vectors[rows] -= rate * slopes / np.sqrt(total)

    classes = model.class_of(tokens)
    context = vectors[contexts[:, 0]] + vectors[contexts[:, 1]]
    back = np.empty_like(context)
    for k in range(0, len(tokens), BATCH):
        part = slice(k, k + BATCH)
        slopes = noise_slopes(context[part] @ vectors[heads:words].T, classes[part], model.shares[: model.n_classes])
        back[part] = slopes @ vectors[heads:words]
        move(slice(heads, words), slopes.T @ context[part])
    order = np.argsort(classes, kind="stable")
    tokens, contexts, context, back = tokens[order], contexts[order], context[order], back[order]
    for at, own in _by_class(classes[order], model):
        rows = slice(words + own.start, words + own.stop)
        slopes = noise_slopes(context[at] @ vectors[rows].T, tokens[at] - own.start, model.shares[model.n_classes :][own])
        back[at] += slopes @ vectors[rows]
        move(rows, slopes.T @ context[at])
    back[:, -1] = 0
    sums = [np.bincount(contexts.ravel(), np.repeat(column, 2), heads) for column in back.T.astype(float)]
    move(slice(0, heads), np.stack(sums, axis=1, dtype=np.float32))


def _trained(batches: Iterable[pa.RecordBatch], shared, rate: float) -> Iterator[pa.RecordBatch]:
    """The vectors after training on a task's texts, times how often each occurred."""
    model: LanguageModel = shared.value
    vectors, squares = model.vectors.copy(), np.ones_like(model.vectors)
    seen = np.zeros(len(vectors))
    for batch in batches:
        for start, stop in text_slices(batch["text"]):
            hashes, classes, first = _tokens(batch["text"][start:stop])
            tokens, _, _ = _types(hashes, classes, first, model)
            contexts = _contexts(tokens, first[:-1] + np.arange(stop - start), model.n_types)
            step = max(4 * BATCH, model.n_own)
            for k in range(0, len(tokens), step):
                train_vectors(model, tokens[k : k + step], contexts[k : k + step], vectors, squares, rate)
            own = tokens[tokens < model.n_own] + model.n_classes
            for rows in (contexts.ravel(), 2 * model.n_types + np.concatenate([model.class_of(tokens), own])):
                seen += np.bincount(rows, minlength=len(seen))
    rows = np.flatnonzero(seen)
    for part in np.array_split(rows, len(rows) // 10_000 + 1):
        columns = (vectors[part] * seen[part, None]).T.astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(seen[part]), *map(pa.array, columns)], ["row", "n", *COMPONENTS])


def fit_language_model(corpus: DataFrame, folder: str) -> tuple[LanguageModel, DataFrame]:
    """The model of all texts of ``corpus``, and the counts of all its words (word, class, n).

    The counts stay in ``folder``. The driver gets the most frequent words, sums by class and the
    averaged vectors, whose number grows with the cube root of the corpus.
    """
    spark, texts = corpus.sparkSession, corpus.select("text")
    counts = texts.mapInArrow(_word_counts, "word long, class long, n long")
    counts = counts.groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n"))
    counts.write.parquet(folder)
    counts = spark.read.parquet(folder)
    ends = texts.count()
    sums = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect()
    n_own = int(OWN_WORDS * (ends + sum(row["n"] for row in sums)) ** (1 / 3))
    frequent = counts.orderBy(F.desc("n"), "word").limit(max(HELD_WORDS, n_own)).toArrow().to_pandas()
    n_own = min(n_own, len(frequent))
    n, hashes = frequent["n"].to_numpy(np.int64), frequent["word"].to_numpy(np.int64).view(np.uint64)

    sizes = np.full(SHARED_CLASSES, 0.5)
    for row in sums:
        sizes[row["class"]] += row["n"] + 0.5 * row["types"]
    np.subtract.at(sizes, frequent["class"].to_numpy()[:n_own], n[:n_own] + 0.5)
    order = np.argsort(hashes)
    model = LanguageModel(hashes[order], n[order], order, ends, n_own, sizes, np.empty(0), np.empty(0))
    model = _untrained(model, n[:n_own] + 0.5)
    for k in range(len(RATES)):
        shared = spark.sparkContext.broadcast(model)
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(len(RATES))) == k)
        schema = ", ".join(["row long", "n double", *(f"{name} double" for name in COMPONENTS)])
        trained = part.mapInArrow(partial(_trained, shared=shared, rate=RATES[k]), schema).groupBy("row")
        trained = trained.agg(*((F.sum(name) / F.sum("n")).cast("float").alias(name) for name in COMPONENTS)).toArrow()
        vectors = model.vectors.copy()
        vectors[trained["row"].to_numpy()] = np.stack([trained[name].to_numpy() for name in COMPONENTS], axis=1)
        model = replace(model, vectors=vectors)
    return model, counts


def _untrained(model: LanguageModel, own: np.ndarray, seed: int = 7) -> LanguageModel:
    """The model before training: every choice has its share in the corpus, whatever the context."""
    by_class = np.bincount(np.arange(model.n_own) // model.width, own, model.n_own_classes)
    sizes = np.concatenate([by_class, model.class_sizes, [model.ends + 0.5]])
    inside = own / by_class[np.arange(model.n_own) // model.width]
    shares = np.log(np.concatenate([sizes / sizes.sum(), inside])).astype(np.float32)
    contexts = np.random.default_rng(seed).normal(0, 0.3, (2 * model.n_types, SIZE + 1))
    contexts[:, -1] = 0.5
    targets = np.zeros((len(shares), SIZE + 1))
    targets[:, -1] = shares
    return replace(model, shares=shares, vectors=np.concatenate([contexts, targets]).astype(np.float32))


def _log_chances(scores: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The log10 probability of each row's target among all columns. Scores stay far below the 88 that floats can take."""
    chosen = scores[np.arange(len(targets)), targets]
    return (chosen - np.log(np.exp(scores, out=scores) @ np.ones(scores.shape[1], scores.dtype))) / np.log(10)


def token_chances(model: LanguageModel, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The log10 probability of each token's type after the two tokens before it."""
    heads = 2 * model.n_types
    words = heads + model.n_classes
    contexts, classes = _contexts(tokens, starts, model.n_types), model.class_of(tokens)
    order = np.argsort(classes, kind="stable")
    tokens, contexts, classes = tokens[order], contexts[order], classes[order]
    found = np.empty(len(tokens))
    context = model.vectors[contexts[:, 0]] + model.vectors[contexts[:, 1]]
    for k in range(0, len(tokens), BATCH):
        part = slice(k, k + BATCH)
        found[part] = _log_chances(context[part] @ model.vectors[heads:words].T, classes[part])
    for at, own in _by_class(classes, model):
        rows = slice(words + own.start, words + own.stop)
        found[at] += _log_chances(context[at] @ model.vectors[rows].T, tokens[at] - own.start)
    out = np.empty(len(tokens))
    out[order] = found
    return out


def _scored(batches: Iterable[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """A row with each text's sums over the words held here, and a row for each other word.

    A text's own row has a number of its own in place of a word, so these rows spread evenly.
    """
    model: LanguageModel = shared.value
    held_logs, class_logs = np.log10(model.counts + 0.5), np.log10(model.class_sizes)
    row = TaskContext.get().partitionId() << 36
    for batch in batches:
        for start, stop in text_slices(batch["text"]):
            n = stop - start
            hashes, classes, first = _tokens(batch["text"][start:stop])
            tokens, held, place = _types(hashes, classes, first, model)
            owner = np.repeat(np.arange(n), np.diff(first) + 1)
            model_sum = np.bincount(owner, token_chances(model, tokens, first[:-1] + np.arange(n)), n)
            word_owner, known = owner[place], held >= 0
            logs = np.where(known, held_logs[held] if len(held_logs) else 0.0, 0.0)
            count_sum = np.bincount(word_owner, logs, n) + np.log10(model.ends + 0.5)
            within = np.where(tokens[place] >= model.n_own, logs - class_logs[classes], 0.0)
            rows, rare = row + np.arange(n), np.flatnonzero(~known)
            own = [
                pa.array(mix(rows.astype(np.uint64)).view(np.int64)),
                pa.array(rows),
                pa.array(np.zeros(n, np.int64)),
                batch["doc_id"][start:stop],
                pa.array(np.diff(first) + 1),
                pa.array(np.bincount(word_owner, known, n).astype(np.int64) + (model.ends > 0)),
                pa.array(count_sum),
                pa.array(model_sum + np.bincount(word_owner, within, n)),
            ]
            names = ["word", "row", "times", "doc_id", "n_tokens", "n_known", "counts", "model"]
            yield pa.RecordBatch.from_arrays(own, names)
            other = [pa.array(hashes[rare].view(np.int64)), pa.array(rows[word_owner[rare]]), pa.array(np.ones(len(rare), np.int64))]
            yield pa.RecordBatch.from_arrays([*other, *(pa.nulls(len(rare), x.type) for x in own[3:])], names)
            row += n


def score_texts(documents: DataFrame, corpus: DataFrame) -> DataFrame:
    """Score every text of ``documents`` (doc_id, text) by a model of the texts of ``corpus``.

    Returns one row per document: doc_id, n_tokens (words and one end), n_known (tokens that the
    corpus has), train_tokens, base_score (log10 probability by smoothed word counts alone) and
    score (by the model). A null text is empty: its end is its only token. Repeated rows are
    scored each for itself. An empty corpus gives every token the same probability.
    """
    spark = documents.sparkSession
    model, counts = fit_language_model(corpus, scratch_path(spark, "word-counts"))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = model.ends
    train_tokens, types = totals[0] + ends, totals[1] + (ends > 0)
    shared = spark.sparkContext.broadcast(model)
    schema = "word long, row long, times long, doc_id long, n_tokens long, n_known long, counts double, model double"
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = texts.mapInArrow(partial(_scored, shared=shared), schema)
    rows = rows.join(counts.select("word", "n"), "word", "left")
    rare = F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5))
    found = rows.groupBy("row").agg(
        *(F.max(name).alias(name) for name in ("doc_id", "n_tokens", "counts", "model")),
        (F.max("n_known") + F.count_if((F.col("times") > 0) & F.col("n").isNotNull())).alias("n_known"),
        rare.alias("rare"),
    )
    divisor = float(np.log10(train_tokens + 0.5 * (types + 1)))
    return found.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("counts") + F.col("rare") - F.col("n_tokens") * divisor).alias("base_score"),
        (F.col("model") + F.col("rare")).alias("score"),
    )
