"""Scoring texts for toxicity by their worst sentences.

Labels say which documents are toxic, not where.  Each sentence gets its own probability from its words,
and a document is toxic if any of its sentences is: 1 - the product of (1 - p), the noisy-or.  Training
this on document labels teaches the model which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.llm.storage import written
from vitalwatch.llm.wordhash import pieces, words

#: Slots of the weight table.
BITS = 18
#: The most labelled documents that are used for training, which bounds the memory of the Spark driver.
SAMPLE = 10_000
STEPS = 400
#: Toxic documents that must hold a word for it to get a weight, and the pull of weights towards 0.
LEAST_HELD, PENALTY = 4, 0.03
#: Letters, digits and bytes of non-ASCII characters make words here.
NOT_WORD = np.array([not (b >= 128 or chr(b).isalnum()) for b in range(256)])
ENDS_SENTENCE = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    bias: float


def bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word slots, the number of each word's sentence within the batch, and each text's first sentence (and the total).

    Every text has at least one sentence, so an empty text can be scored too.
    """
    hashes, starts, _, first, data = words(texts, space=NOT_WORD)
    slots = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(ENDS_SENTENCE[data], dtype=np.int32)])[starts]
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    new = np.ones(len(slots), bool)
    new[1:] = (ends[1:] != ends[:-1]) | (text[1:] != text[:-1])
    count = np.maximum(np.bincount(text[new], minlength=len(texts)), 1)
    begin = np.concatenate([[0], np.cumsum(count)])
    run = np.cumsum(new) - 1  # sentences with words; texts without words have one more each
    empty = np.concatenate([[0], np.cumsum(np.diff(first) == 0)])
    return slots, run + empty[text], begin


def sentence_scores(model: Model, slots: np.ndarray, sentence: np.ndarray, total: int) -> np.ndarray:
    used = model.weights[slots] != 0
    once = np.unique(sentence[used] * (1 << BITS) + slots[used])  # a word counts once a sentence
    z = model.bias + np.bincount(once >> BITS, model.weights[once & ((1 << BITS) - 1)], total)
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def trained(words: np.ndarray, sentence: np.ndarray, doc: np.ndarray, others: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of the known words and the bias, by gradient steps on the noisy-or's log-likelihood.

    ``words[i]`` stands in sentence ``sentence[i]``, each once a sentence; sentence ``s`` belongs to text
    ``doc[s]``; ``others`` counts each text's sentences without known words, which all score alike.
    A small penalty pulls weights towards 0.
    """
    size = int(words.max()) + 1 if len(words) else 0
    parameters = np.append(np.full(size, 2.0), -5.0)
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    chance = lambda z: np.minimum(1 / (1 + np.exp(-np.clip(z, -30, 30))), 1 - 1e-9)
    for step in range(1, STEPS + 1):
        p = chance(parameters[-1] + np.bincount(sentence, parameters[:-1][words], len(doc)))
        rest = chance(parameters[-1])
        clean = np.exp(np.bincount(doc, np.log1p(-p), len(toxic)) + others * np.log1p(-rest))
        pull = np.where(toxic, clean / np.maximum(1 - clean, 1e-6), -1)
        push = pull[doc] * p
        slope = np.append(np.bincount(words, push[sentence], size) - PENALTY * parameters[:-1], push.sum() + rest * (pull * others).sum()) / len(toxic)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        parameters += 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return parameters[:-1], float(parameters[-1])


def word_bags(texts: DataFrame) -> DataFrame:
    """``(toxic, slots, sentences, n_sentences)``: for each text its words' slots and the sentence of each, from 0."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for piece in pieces(batch.column("text")):
                slots, sentence, begin = bags(piece)
                doc = np.repeat(np.arange(len(piece)), np.diff(begin))[sentence]
                edges = pa.array(np.searchsorted(doc, np.arange(len(piece) + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(edges, pa.array(x.astype(np.int32))) for x in (slots, sentence - begin[doc])]
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(at, len(piece)), *lists, pa.array(np.diff(begin).astype(np.int32))], ["toxic", "slots", "sentences", "n_sentences"])
                at += len(piece)

    return texts.mapInArrow(read, "toxic boolean, slots array<int>, sentences array<int>, n_sentences int")


def telling_words(texts: DataFrame, n_texts: int, n_toxic: int) -> list[int]:
    """The slots of words that toxic texts hold clearly more often than chance would have it."""
    held = texts.select("toxic", F.explode(F.array_distinct("slots")).alias("slot")).groupBy("slot").agg(F.count("*").alias("texts"), F.count_if("toxic").alias("held"))
    chance = F.col("texts") * F.lit(n_toxic / n_texts)
    return sorted(row.slot for row in held.where((F.col("held") >= LEAST_HELD) & (F.col("held") - chance > 5 * F.sqrt(chance) + 1)).select("slot").collect())


def fit(documents: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Model:
    """Learn from ``labels (doc_id, toxic)`` and the texts of those documents.

    At most ``most`` labelled documents are used, picked by a hash of their ids; rows with a null id or
    label are left out, of repeated labels the higher one counts, and equal texts count once, with the
    highest of their labels.  Without both labels the model gives every text the same low or high score.
    Only the places of telling words reach the Spark driver.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("text").agg((F.max("toxic") > 0).alias("toxic"))
    texts = written(word_bags(rows), "bags")
    total = texts.agg(F.count("*").alias("texts"), F.count_if("toxic").alias("toxic")).first()
    if not total.toxic or total.toxic == total.texts:
        return Model(np.zeros(1 << BITS), 5.0 if total.toxic else -5.0)
    used = np.array(telling_words(texts, total.texts, total.toxic), np.int64)
    shared = documents.sparkSession.sparkContext.broadcast(used)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for slots, sentences in zip(batch.column("slots"), batch.column("sentences"), strict=True):
                slots, sentences = slots.values.to_numpy(), sentences.values.to_numpy()
                keep = np.isin(slots, shared.value)
                out.append(np.unique(sentences[keep].astype(np.int64) * (1 << BITS) + slots[keep]))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("n_sentences"), pa.array([x.tobytes() for x in out], pa.binary())], ["toxic", "n_sentences", "places"])

    found = texts.mapInArrow(known, "toxic boolean, n_sentences int, places binary").collect()
    places = [np.frombuffer(row.places, np.int64) for row in found]
    doc = np.repeat(np.arange(len(found)), [len(x) for x in places])
    places = np.concatenate(places)
    new = np.ones(len(places), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (places[1:] >> BITS != places[:-1] >> BITS)
    others = np.array([row.n_sentences for row in found]) - np.bincount(doc[new], minlength=len(found))
    learned, bias = trained(np.searchsorted(used, places & ((1 << BITS) - 1)), np.cumsum(new) - 1, doc[new], others, np.array([row.toxic for row in found]))
    weights = np.zeros(1 << BITS)
    weights[used[: len(learned)]] = learned
    return Model(weights, bias)


def scored(documents: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """``documents`` with ``score`` (0 to 1), ``predicted`` (1 from ``threshold``) and ``offending``.

    ``offending`` lists the numbers, from 0, of the sentences whose own score reaches half.  Null and empty
    texts get the score of a sentence without known words.  Columns of those names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.StructArray:
        scores, numbers, counts = [], [], []
        for piece in pieces(texts):
            slots, sentence, begin = bags(piece)
            p = sentence_scores(shared.value, slots, sentence, int(begin[-1]))
            doc = np.repeat(np.arange(len(piece)), np.diff(begin))
            scores.append(-np.expm1(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), len(piece))))
            bad = np.flatnonzero(p >= 0.5)
            counts.append(np.diff(np.searchsorted(bad, begin)))
            numbers.append(bad - begin[doc[bad]])
        scores, numbers, counts = (np.concatenate([[], *x]) for x in (scores, numbers, counts))
        edges = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(scores), pa.ListArray.from_arrays(pa.array(edges), pa.array(numbers.astype(np.int32)))], ["score", "offending"])

    judge = F.arrow_udf(score, "score double, offending array<int>", F.ArrowUDFType.SCALAR)
    judged = documents.drop("score", "predicted", "offending").select(F.struct("*").alias("row"), judge(F.coalesce("text", F.lit(""))).alias("judged"))
    return judged.select("row.*", "judged.score", (F.col("judged.score") >= threshold).cast("int").alias("predicted"), "judged.offending")
