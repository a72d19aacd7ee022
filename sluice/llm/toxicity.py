"""Toxicity of texts by a small convolutional network over hashed words, trained with NumPy.

A word is the sum of the embeddings of its whole form and of its beginnings, so that forms of a toxic
word that no training text has are still told by their stem. Filters over one to three words in a row
respond to the text, each text keeps every filter's largest response, and their weighted sum is its
logit. All weights start at random: without training, scores mean nothing.

What logit counts as toxic depends on the text's language. That is told by the same hashed words, from how often
each language of the training texts has them.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm import tokens
from sluice.session import materialize, ship_package

#: Words and beginnings of words share this many embeddings by their hash.
BUCKETS = 1 << 17
EMBEDDING = 8
#: Bytes of the beginnings that have an embedding of their own.
BEGINNINGS = (4, 5, 6, 7)
#: Words under each filter, and filters of each width.
WIDTHS = (1, 2, 3)
FILTERS = 8
#: About so many documents train each copy of the network; copies are averaged after LOCAL_EPOCHS epochs.
COPY_DOCS = 6_000
EPOCHS = 6
LOCAL_EPOCHS = 2
#: Changes of weights are added up in whole units of this fraction.
CHANGE_UNITS = 1 << 24
BATCH = 64
RATE = 0.1


@dataclass
class Words:
    """The words of some texts: each distinct one's embeddings, their order, and where texts begin."""

    embeddings: np.ndarray
    order: np.ndarray
    bounds: np.ndarray


def words(texts: pa.Array) -> Words:
    """Case and punctuation don't count; a NULL text has no word."""
    data, bounds = tokens.text_bytes(pc.utf8_lower(texts))
    first, last, owner = tokens.word_spans(data, bounds, tokens.SEPARATORS)
    begins = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(bounds) - 1))].astype(np.int64)
    if not len(first):
        return Words(np.zeros((0, 1 + len(BEGINNINGS)), np.int64), owner, begins)
    sums = tokens.prefix_sums(data)
    whole = tokens.span_hashes(sums, first, last)
    _, at, order = np.unique(whole, return_index=True, return_inverse=True)
    hashes = [whole[at], *(tokens.span_hashes(sums, first[at], np.minimum(first[at] + n, last[at])) for n in BEGINNINGS)]
    return Words((np.stack(hashes, axis=1) % np.uint64(BUCKETS)).astype(np.int64), order, begins)


@dataclass
class Network:
    """Embeddings, filters by width, the output layer, and what tells languages apart.

    ``accents`` has the logarithm of each hashed word's share in each language. ``thresholds`` has one logit
    per language and at the end the common one, for texts without a word.
    """

    table: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    offset: np.ndarray
    accents: np.ndarray
    thresholds: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.table, *self.filters, *self.biases, self.output, self.offset]

    def pooled(self, texts: Words, with_places: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Each text's largest response to each filter and, if asked for, the place that gave it."""
        order, bounds = texts.order, texts.bounds
        vectors = self.table[texts.embeddings].sum(axis=1)
        filled = np.flatnonzero(np.diff(bounds) > 0)
        end = np.repeat(bounds[1:], np.diff(bounds))
        peaks = np.zeros((len(bounds) - 1, FILTERS * len(WIDTHS)), np.float32)
        places = np.zeros(peaks.shape, np.int64)
        for i, (kernel, bias) in enumerate(zip(self.filters, self.biases)):
            own = slice(i * FILTERS, (i + 1) * FILTERS)
            values = (vectors @ kernel[0] + bias)[order]
            for j in range(1, len(kernel)):
                there = np.flatnonzero(np.arange(len(order)) + j < end)
                values[there] += (vectors @ kernel[j])[order[there + j]]
            if len(filled):
                peaks[filled, own] = np.maximum.reduceat(values, bounds[filled], axis=0)
            if with_places:
                for t in filled:
                    places[t, own] = bounds[t] + values[bounds[t] : bounds[t + 1]].argmax(axis=0)
        return np.maximum(peaks, 0), places

    def logits(self, texts: Words) -> np.ndarray:
        return self.pooled(texts)[0] @ self.output + self.offset[0]

    def languages(self, texts: Words) -> np.ndarray:
        """The number of each text's likeliest language; one more than the last if there is none."""
        filled = np.flatnonzero(np.diff(texts.bounds) > 0)
        found = np.full(len(texts.bounds) - 1, self.accents.shape[1])
        if len(filled) and self.accents.shape[1]:
            likely = self.accents[texts.embeddings].sum(axis=1)[texts.order]
            found[filled] = np.add.reduceat(likely, texts.bounds[filled], axis=0).argmax(axis=1)
        return found

    def scores(self, texts: Words) -> np.ndarray:
        above = self.logits(texts) - self.thresholds[self.languages(texts)]
        return 1 / (1 + np.exp(np.clip(-above, -50, 50)))

    def slopes(self, texts: Words, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """How the loss of some texts changes with every weight; for embeddings, by the rows that it changes with."""
        peaks, places = self.pooled(texts, with_places=True)
        error = (1 / (1 + np.exp(-np.clip(peaks @ self.output + self.offset[0], -30, 30))) - toxic).astype(np.float32)
        back = error[:, None] * self.output * (peaks > 0)
        vectors = self.table[texts.embeddings].sum(axis=1)
        of_words, of_filters = np.zeros_like(vectors), [np.zeros_like(kernel) for kernel in self.filters]
        for i, kernel in enumerate(self.filters if len(vectors) else []):
            own = slice(i * FILTERS, (i + 1) * FILTERS)
            for j in range(len(kernel)):
                at = places[:, own] + j
                word = texts.order[np.minimum(at, len(texts.order) - 1)]
                pull = np.where(at < texts.bounds[1:, None], back[:, own], 0)
                of_filters[i][j] = np.einsum("tfe,tf->ef", vectors[word], pull)
                np.add.at(of_words, word, np.einsum("tf,ef->tfe", pull, kernel[j]))
        moved = np.flatnonzero(np.abs(of_words).sum(axis=1))
        rows, place = np.unique(texts.embeddings[moved], return_inverse=True)
        of_table = np.zeros((len(rows), EMBEDDING), np.float32)
        np.add.at(of_table, place.reshape(len(moved), -1), of_words[moved][:, None])
        biases = np.split(back.sum(axis=0), len(WIDTHS))
        return rows, of_table, [*of_filters, *biases, peaks.T @ error, error.sum(keepdims=True)]


def start(seed: int = 11) -> Network:
    """A network with random weights."""
    random = np.random.default_rng(seed)
    return Network(
        random.normal(0, 0.1, (BUCKETS, EMBEDDING)).astype(np.float32),
        [random.normal(0, 0.4 / np.sqrt(w), (w, EMBEDDING, FILTERS)).astype(np.float32) for w in WIDTHS],
        [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
        np.full(FILTERS * len(WIDTHS), 0.3, np.float32),
        np.full(1, -2, np.float32),
        np.zeros((BUCKETS, 0), np.float32),
        np.zeros(1),
    )


def sample_labels(
    labels: DataFrame, id_column: str = "doc_id", label_column: str = "toxic", training_docs: int | None = None
) -> tuple[DataFrame, float]:
    """All labelled ids, and the toxic share of all labels. Rows without a label don't count.

    With ``training_docs``, at most so many ids, half for each label: those with the smallest hashes,
    whatever the order of rows.
    """
    rows = labels.select(id_column, (F.col(label_column) == 1).cast("int").alias(label_column)).where(
        F.col(label_column).isNotNull()
    )
    n, toxic = rows.agg(F.count(F.lit(1)), F.sum(label_column)).first()
    if training_docs is not None:
        halves = [
            rows.where(F.col(label_column) == label).orderBy(F.xxhash64(id_column), id_column).limit(training_docs // 2)
            for label in (0, 1)
        ]
        rows = halves[0].unionByName(halves[1])
    return rows, (toxic or 0) / max(n, 1)


def train(
    labelled: DataFrame,
    share: float,
    text_column: str = "text",
    label_column: str = "toxic",
    language_column: str | None = None,
    epochs: int = EPOCHS,
) -> Network:
    """A network fitted on all the given texts, by tasks that each train a copy on their own texts.

    After every ``LOCAL_EPOCHS`` epochs, each weight becomes the mean of the copies that changed it, and
    all go on from there. ``share`` of all texts are toxic. A tenth of the texts is left out of the fitting:
    on them, each language in ``language_column`` gets the threshold that separates the labels best. Without
    any toxic or any clean text, every score is ``share``.
    """
    language = F.lit("") if language_column is None else F.coalesce(F.col(language_column), F.lit(""))
    texts = materialize(
        labelled.select(
            F.coalesce(text_column, F.lit("")).alias("text"), F.col(label_column).alias("toxic"), language.alias("language")
        )
    )
    n, toxic, told = texts.agg(F.count(F.lit(1)), F.sum("toxic"), F.collect_set("language")).first()
    net = start()
    if not n or toxic in (0, n):
        net.output[:] = 0
        net.offset[:] = np.log((share + 1e-6) / (1 - share + 1e-6))
        return net
    ship_package(labelled.sparkSession)
    told = sorted(set(told) - {""})
    left_out = F.pmod(F.xxhash64("text", F.lit("threshold")), F.lit(10)) == 0
    used = texts.where(~left_out).coalesce(-(-n // COPY_DOCS))
    paces = [np.full_like(w, 1e-6) for w in net.weights()]
    counts = np.zeros((BUCKETS, len(told)), np.float32)
    for done in range(0, max(epochs, 1), LOCAL_EPOCHS):
        _train_copies(used, net, paces, counts, told if not done else [], min(LOCAL_EPOCHS, epochs - done))
    net.accents = _accents(counts)
    net.thresholds = _thresholds(*_left_out_logits(texts.where(left_out), net), share, len(told))
    return net


def _train_copies(
    texts: DataFrame, net: Network, paces: list[np.ndarray], counts: np.ndarray, told: list[str], epochs: int
) -> None:
    """Train a copy of the network in each task and bring the means back; count the words of languages ``told``.

    Changes are sent as whole numbers, so that their sums don't depend on the order of tasks.
    """
    held = texts.sparkSession.sparkContext.broadcast((net, paces))
    columns = [f"v{i}" for i in range(EMBEDDING)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        old, old_paces = held.value
        own, own_paces = copy.deepcopy((old, old_paces))
        words_told = np.zeros((BUCKETS, len(told)), np.float32)
        random = np.random.default_rng(7)
        for batch in batches:
            rows = pa.Table.from_batches([batch]).sort_by([("text", "ascending"), ("toxic", "ascending")]).combine_chunks()
            if not len(rows):
                continue
            toxic = rows.column("toxic").to_numpy().astype(np.float32)
            names = np.array(rows.column("language").to_pylist(), dtype=object)
            groups = np.array_split(random.permutation(len(rows)), -(-len(rows) // BATCH))
            read = [words(rows.column("text").combine_chunks().take(pa.array(g))) for g in groups]
            _improve(own, own_paces, read, [toxic[g] for g in groups], epochs, random)
            _count_words(words_told, read, [names[g] for g in groups], told)
        change = _packed([*own.weights(), *own_paces, words_told]) - _packed([*old.weights(), *old_paces, 0 * words_told])
        change = np.rint(change * CHANGE_UNITS).astype(np.int64)
        at = np.flatnonzero(change.any(axis=1))
        yield pa.record_batch([pa.array(at), *(pa.array(c) for c in change[at].T)], ["at", *columns])

    changes = texts.mapInArrow(learn, ", ".join(f"{c} long" for c in ["at", *columns]))
    sums = changes.groupBy("at").agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in columns)).toArrow()
    at, n = sums.column("at").to_numpy(), sums.column("n").to_numpy()
    arrays = [*net.weights(), *paces]
    state = _packed([*arrays, counts])
    n = np.where(at < len(_packed(arrays)), n, 1)
    state[at] += np.stack([sums.column(c).to_numpy() for c in columns], axis=1) / CHANGE_UNITS / n[:, None]
    begin = 0
    for array in [*arrays, counts]:
        end = begin + -(-array.size // EMBEDDING)
        array[...] = state[begin:end].ravel()[: array.size].reshape(array.shape)
        begin = end


def _packed(arrays: list[np.ndarray]) -> np.ndarray:
    """All numbers of some arrays in rows as long as an embedding; each array begins a row."""
    flat = [np.pad(a.ravel().astype(np.float64), (0, -a.size % EMBEDDING)) for a in arrays]
    return np.concatenate(flat).reshape(-1, EMBEDDING)


def _left_out_logits(texts: DataFrame, net: Network) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' logits in hundredths, languages and labels, and how many texts have each combination."""
    held = texts.sparkSession.sparkContext.broadcast(net)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in tokens.steps(batch, "text"):
                own = words(step.column("text"))
                logits = np.rint(np.clip(held.value.logits(own), -50, 50) * 100).astype(np.int64)
                yield pa.record_batch(
                    [pa.array(logits), pa.array(held.value.languages(own).astype(np.int64)), step.column("toxic").cast("int64")],
                    ["logit", "language", "toxic"],
                )

    found = texts.mapInArrow(read, "logit long, language long, toxic long").groupBy("logit", "language", "toxic").count().toArrow()
    logits, language, toxic, n = (found.column(c).to_numpy() for c in ("logit", "language", "toxic", "count"))
    return logits / 100, language, toxic, n


def fit(texts: pa.Array, toxic: np.ndarray, languages: list[str], share: float, epochs: int = EPOCHS) -> Network:
    """``train`` for texts at hand: on nine tenths of them, with thresholds from the rest."""
    random = np.random.default_rng(7)
    order = random.permutation(len(texts))
    held, used = order[: len(order) // 10], order[len(order) // 10 :]
    groups = [g for g in np.array_split(used, -(-len(used) // BATCH)) if len(g)]
    read = [words(texts.take(pa.array(g))) for g in groups]
    net = start()
    _improve(net, [np.full_like(w, 1e-6) for w in net.weights()], read, [toxic[g] for g in groups], epochs, random)
    names = np.array(languages, dtype=object)
    told = sorted(set(languages) - {""})
    counts = np.zeros((BUCKETS, len(told)), np.float32)
    _count_words(counts, read, [names[g] for g in groups], told)
    net.accents = _accents(counts)
    read_held = words(texts.take(pa.array(held)))
    net.thresholds = _thresholds(
        net.logits(read_held), net.languages(read_held), toxic[held], np.ones(len(held)), share, len(told)
    )
    return net


def _improve(
    net: Network, paces: list[np.ndarray], read: list[Words], toxic: list[np.ndarray], epochs: int, random: np.random.Generator
) -> None:
    """Train on groups of texts, each weight by its own pace."""
    table, *others = net.weights()
    pace, *other_paces = paces
    for _ in range(epochs):
        for g in random.permutation(len(read)):
            rows, of_table, slopes = net.slopes(read[g], toxic[g])
            pace[rows] += of_table**2
            table[rows] -= RATE * of_table / np.sqrt(pace[rows])
            for weight, own, slope in zip(others, other_paces, slopes):
                own += slope**2
                weight -= RATE * slope / np.sqrt(own)


def _count_words(counts: np.ndarray, read: list[Words], names: list[np.ndarray], told: list[str]) -> None:
    """Add how often the texts of each language have each hashed word."""
    for texts, name in zip(read, names):
        owner = np.repeat(name, np.diff(texts.bounds))
        for i, language in enumerate(told):
            np.add.at(counts[:, i], texts.embeddings[texts.order[owner == language]], 1)


def _accents(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 1) / (counts + 1).sum(axis=0))


def _thresholds(
    logits: np.ndarray, language: np.ndarray, toxic: np.ndarray, n: np.ndarray, share: float, languages: int
) -> np.ndarray:
    """A threshold for each language with ten texts of each label, the common one for others and at the end."""
    found = np.full(languages + 1, _threshold(logits, toxic, n, share))
    for i in range(languages):
        own = language == i
        if (n * toxic)[own].sum() >= 10 and (n * (1 - toxic))[own].sum() >= 10:
            found[i] = _threshold(logits[own], toxic[own], n[own], share)
    return found


def _threshold(logits: np.ndarray, toxic: np.ndarray, n: np.ndarray, share: float) -> float:
    """The middle of the gap at which most labels are right if ``share`` of all texts are toxic."""
    if not len(toxic) or toxic.min() == toxic.max():
        return 0.0
    values, place = np.unique(logits, return_inverse=True)
    clean_below = np.r_[0, np.cumsum(np.bincount(place, n * (1 - toxic)))] / (n * (1 - toxic)).sum()
    toxic_above = 1 - np.r_[0, np.cumsum(np.bincount(place, n * toxic))] / (n * toxic).sum()
    right = (1 - share) * clean_below + share * toxic_above
    edges = np.r_[values[0] - 1, (values[1:] + values[:-1]) / 2, values[-1] + 1]
    gaps = np.r_[0, np.diff(values), 0]
    best = np.flatnonzero(right >= right.max() - 1e-12)
    return float(edges[best[gaps[best].argmax()]])


def score(docs: DataFrame, network: Network, text_column: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1 for each whole text; 0.5 is the threshold of its language.

    A text that is NULL or has no word gets the score of an empty text. A column named ``toxicity``
    is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        net: Network = held.value
        for texts in batches:
            steps = tokens.steps(pa.record_batch([texts], ["text"]), "text")
            yield pa.array(np.concatenate([*(net.scores(words(step.column("text"))) for step in steps), np.zeros(0)]))

    return docs.withColumn("toxicity", apply(F.col(text_column)))
