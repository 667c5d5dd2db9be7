"""Language-model scores by logistic context mixing over the bits of words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthlens.llm.spelling import ORDERS, SLOTS, ContextMixer, word_bits
from healthlens.llm.text import slices
from healthlens.llm.word_contexts import END, KEPT_WORDS, Lexicon, Vocabulary, WordMixer
from healthlens.session import checkpointed

#: Words that come at least once in so many tokens have codes of their own;
#: there are no more than that.
FREQUENT = 1 << 22
PAIRS = "slot long, a double, b double"


@dataclass
class LanguageModel:
    """What scoring needs: the two mixers, the word counts (word, n) as a table,
    and how many tokens are words without a code and words seen once."""

    spelling: ContextMixer
    words: WordMixer
    counts: DataFrame
    tokens: int
    distinct: int
    least: float
    rare: int
    once: int


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) over all texts, the end of a text included."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def rows():
            return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in held], pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for part in slices(batch.column(0)):
                for text in part:
                    held.update(text.lower().split())
                held[END] += len(part)
                if len(held) > KEPT_WORDS:
                    yield rows()
                    held.clear()
        yield rows()

    return docs.select(text_col).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pairs(slots: np.ndarray, a: np.ndarray, b: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part in np.array_split(np.arange(len(slots)), 16):
        yield pa.RecordBatch.from_arrays([pa.array(slots[part], pa.int64()), pa.array(a[part], pa.float64()), pa.array(b[part], pa.float64())], ["slot", "a", "b"])


def _added(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of all tasks, added up by slot."""
    table = pairs.groupBy("slot").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).toArrow()
    return table["slot"].to_numpy(), np.stack([table["a"].to_numpy(), table["b"].to_numpy()], axis=1)


def learn_spelling(counts: DataFrame) -> ContextMixer:
    """Learns from every distinct word once, as unknown words are more like rare
    words than like frequent ones.  Each task corrects weights of its own, and
    these are averaged."""

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ones, times, lessons = np.zeros(SLOTS * len(ORDERS), np.float32), np.zeros(SLOTS * len(ORDERS), np.float32), []
        for batch in batches:
            words = [w.encode() for w in batch.column(0).to_pylist()]
            lessons += words
            for _, bits, slots in word_bits(words) if words else ():
                np.add.at(times, slots.ravel(), np.float32(1))
                np.add.at(ones, slots[:, bits == 1].ravel(), np.float32(1))
        if lessons:
            mixer = ContextMixer(ones, times)
            mixer.learn(lessons)
            used = np.flatnonzero(times)
            n = float(len(lessons))
            weights, refined = mixer.weights.ravel() * n, mixer.refined_ones
            yield from _pairs(used, ones[used], times[used])
            yield from _pairs(len(times) + np.arange(len(weights)), weights, np.full(len(weights), n))
            yield from _pairs(len(times) + len(weights) + np.arange(len(refined)), refined, mixer.refined_times)

    slots, pairs = _added(counts.select("word").mapInArrow(learned, PAIRS))
    mixer = ContextMixer(*np.zeros((2, SLOTS * len(ORDERS)), np.float32))
    size = mixer.weights.size
    whole = np.zeros((len(mixer.times) + size + len(mixer.refined_ones), 2))
    whole[slots] = pairs
    table, weights, refined = np.split(whole, [len(mixer.times), len(mixer.times) + size])
    mixer = ContextMixer(*table.T.astype(np.float32))
    if len(slots):
        mixer.weights = (weights[:, 0] / weights[:, 1]).reshape(mixer.weights.shape).astype(np.float32)
    mixer.refined_ones, mixer.refined_times = refined.T
    return mixer


def learn_contexts(docs: DataFrame, vocabulary: Vocabulary, slot_bits: int, text_col: str = "text") -> WordMixer:
    """Learns from all texts in order, in one pass.  Each task learns by itself;
    the counts are then added up and the weights averaged."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, lexicon = WordMixer(sent.value, slot_bits), Lexicon(sent.value)
        for batch in batches:
            for part in slices(batch.column(0)):
                mixer.learn(*lexicon.contexts(lexicon.read(part)[1]))
        slots, pairs = mixer.learned()
        yield from _pairs(slots, *pairs.T)

    return WordMixer(vocabulary, slot_bits).restore(*_added(docs.select(text_col).mapInArrow(learned, PAIRS)))


def train(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Learns from every text of `docs`.

    The words are counted first.  Frequent words get binary codes, whose bits
    are then predicted from the words before them; all other words are an
    escape and are spelled.  The context tables grow with the number of tokens,
    up to 2^22 slots for each context, so that every executor can hold them.
    """
    counts = count_words(docs, text_col).transform(checkpointed)
    tokens, distinct, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count(F.when(F.col("n") == 1, 1))).first()
    least = tokens / FREQUENT
    frequent = counts.where(F.col("n") >= least).orderBy("word").select(F.xxhash64("word").alias("hash"), "n").toArrow()
    times = frequent["n"].to_numpy()
    rare, once = tokens - int(times.sum()), max(1, once)
    vocabulary = Vocabulary.of(frequent["hash"].to_numpy(), times, rare + once)
    slot_bits = min(22, max(20, tokens.bit_length() - 7))
    return LanguageModel(learn_spelling(counts), learn_contexts(docs, vocabulary, slot_bits, text_col), counts, tokens, distinct, least, rare, once)


def score(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: (`id_col`, n_tokens, n_known, base_score, score,
    bits_per_byte).

    A text's tokens are its lower-cased words (A-Z only) and one end.  `score`
    is the model's log10 probability of the text, each token given those before
    it, and bits_per_byte the same per byte of its tokens.  base_score is that
    of a unigram model with 1 added to each count, and n_known the tokens that
    were learned.  A null text is empty.

    Codes and contexts go to all executors; both have bounded sizes.  Words
    without a code are joined to their counts.
    """
    log_all = float(np.log10(float(model.tokens + model.distinct + 1)))
    sent = docs.sparkSession.sparkContext.broadcast((model.spelling, model.words))
    complete = model.least <= 1

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling, mixer = sent.value
        times = np.append(mixer.vocabulary.times, 0)
        base = np.log10(times + 1.0) - log_all
        lexicon = Lexicon(mixer.vocabulary, spelling.log10)
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                lengths, of = lexicon.read(part)
                places, contexts = lexicon.contexts(of)
                found = places < len(times) - 1
                settled = found | complete
                text_of = np.repeat(np.arange(len(part)), lengths)
                total = mixer.log10(places, contexts) + np.where(settled, lexicon.spelled[of], 0)
                known, base_score, model_score = (np.bincount(text_of, v, len(part)) for v in (found, np.where(settled, base[places], 0), total))
                keys = batch.column(0)[at : at + len(part)].to_numpy()
                at += len(part)
                none = np.zeros(len(part), np.int64)
                size = [len(b" ".join(t.split())) + 1 for t in part]
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys), pa.array([f"\n{k}" for k in keys.tolist()]), pa.array(none), pa.array(none.astype(float)), pa.array(lengths),
                    pa.array(known.astype(np.int64)), pa.array(base_score), pa.array(model_score), pa.array(size, pa.int64())], NAMES)
                rare = np.flatnonzero(~settled)
                if len(rare):
                    pairs, count = np.unique(np.stack([text_of[rare], of[rare]]), axis=1, return_counts=True)
                    names = list(lexicon.number)
                    none, zero = pa.array(np.zeros(len(count), np.int64)), pa.array(np.zeros(len(count)))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[pairs[0]]), pa.array([names[i].decode() for i in pairs[1].tolist()]), pa.array(count),
                        pa.array(lexicon.spelled[pairs[1]]), none, none, zero, zero, none], NAMES)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = numbered.select("row", "text").mapInArrow(
        scored, "row long, word string, k long, spelled double, n_tokens long, n_known long, base double, score double, bytes long")
    if not complete:
        count = F.coalesce("n", F.lit(0))
        # An escaped word is one of the rare words by its count, or a new one by its spelling.
        new = F.col("spelled") + float(np.log10(model.once))
        escaped = F.when(count > 0, F.log10(count + F.pow(F.lit(10.0), new))).otherwise(new) - float(np.log10(model.rare + model.once))
        rows = rows.join(model.counts.where(F.col("n") < model.least), "word", "left").withColumns({
            "base": F.col("base") + F.col("k") * (F.log10(count + 1.0) - log_all),
            "score": F.col("score") + F.when(F.col("k") > 0, F.col("k") * escaped).otherwise(0.0),
            "n_known": F.col("n_known") + F.when(count > 0, F.col("k")).otherwise(0),
        })
    one = rows.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score", "bytes")])
    return numbered.select("row", "id").join(one, "row").select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.col("base").alias("base_score"), "score",
        (-F.col("score") * float(np.log2(10)) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"),
    )


NAMES = ["row", "word", "k", "spelled", "n_tokens", "n_known", "base", "score", "bytes"]
