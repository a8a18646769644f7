"""Score documents with a log-bilinear language model trained on the same corpus.

Text is tokenized on ASCII whitespace, with A-Z lowercased and one end token appended per document. The network
predicts a **symbol**: the end token, one of the most frequent words, or a suffix class for all other words. Within a
symbol, each word has weight ``count + 0.5``, and each class reserves 0.5 for an unseen word. Probabilities therefore
sum to one over a vocabulary of any size, while the network size stays fixed.

All training tokens are counted and used for training. The counts remain in a DataFrame: only those of the most
frequent words are broadcast, which also keeps hot keys out of the join that looks up the remaining words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import Chunks, map_chunks, deduplicate_by_id
from tallyhouse.llm.log_bilinear import LogBilinear, Trainer
from tallyhouse.llm.words import (
    to_list_array,
    factorize,
    offsets,
    positions_in,
    split_words,
    segment_sums,
)
from tallyhouse.sources.scratch import stage

SMOOTHING = 0.5

# Symbol id layout: suffix classes (based on a word's last two bytes), then the end token, then the frequent words.
N_ENDINGS = 251
END_SYMBOL = N_ENDINGS
_END_HASH = 0


@dataclass(frozen=True)
class ModelSettings:
    """Network size and training hyperparameters.

    Training documents are split into ``averagings`` shards. For each shard, every task trains a model replica on its
    own documents, and the replicas' weights are averaged. ``broadcast_words`` does not affect the scores.
    """

    network_words: int = 768
    context: int = 2
    dimensions: int = 16
    noise_samples: int = 16
    learning_rate: float = 0.1
    averagings: int = 3
    broadcast_words: int = 1 << 18


class _Tokens(NamedTuple):
    hashes: np.ndarray
    endings: np.ndarray
    bounds: np.ndarray


def _tokenize(texts: list[bytes]) -> _Tokens:
    words = split_words(texts)
    data = np.frombuffer(words.data, np.uint8)
    text_ends = words.bounds[1:]
    endings = (
        data[words.ends - 2].astype(np.int32) * 37 + data[words.ends - 1]
    ) % N_ENDINGS
    bounds = words.bounds + np.arange(len(words.bounds))
    return _Tokens(
        np.insert(words.hashes, text_ends, _END_HASH),
        np.insert(endings, text_ends, END_SYMBOL),
        bounds,
    )


@dataclass(frozen=True)
class Vocabulary:
    """Hashes and counts of the end token and the most frequent words, plus the smoothed count of each symbol."""

    hashes: np.ndarray
    counts: np.ndarray
    symbol_counts: np.ndarray
    total_tokens: int
    distinct_tokens: int

    def examples(
        self, tokens: _Tokens, context_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context and target symbol. Contexts are left-padded with end tokens."""
        vocab_indices = positions_in(
            tokens.hashes, self.hashes[: len(self.symbol_counts) - N_ENDINGS]
        )
        symbols = np.where(
            vocab_indices >= 0, END_SYMBOL + vocab_indices, tokens.endings
        )
        contexts = np.empty((len(symbols), context_size), symbols.dtype)
        shifted = symbols
        for distance in range(context_size):
            shifted = np.roll(shifted, 1)
            shifted[tokens.bounds[:-1]] = END_SYMBOL
            contexts[:, distance] = shifted
        return contexts, symbols


def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on documents where ``held_out`` is false or null, then score all documents.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the text's
    log10 probability under the smoothed unigram counts (``base_score``) and under the model (``score``), and
    ``perplexity``. The model weights, and therefore the last two columns, vary slightly with input partitioning.

    Null or empty text consists of just the end token. With no training documents, all counts are 0 and all symbols are
    equally likely. Rows with a null id are dropped; for duplicate ids, the row with the greatest text is kept.
    """
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    docs = deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("string"), is_held_out
        )
    )
    train_docs = docs.filter(~F.col("held_out"))
    counts = _count_tokens(train_docs)
    vocabulary = _vocabulary(counts, settings)
    model = _train(train_docs, vocabulary, settings)
    doc_totals = _add_rare_words(
        _score_with_broadcast_counts(docs, vocabulary, model), counts
    )
    log_normalizer = math.log10(
        vocabulary.total_tokens / SMOOTHING + vocabulary.distinct_tokens + 1
    )
    score = F.col("log_counts") + F.col("log_symbols")
    return doc_totals.join(docs.select("doc_id", "held_out"), "doc_id").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(vocabulary.total_tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_normalizer).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_partition(chunks: Chunks) -> Iterator[list]:
        for _, texts in chunks:
            tokens = _tokenize(texts)
            codes, unique_indices = factorize(tokens.hashes)
            yield [
                tokens.hashes[unique_indices].view(np.int64),
                tokens.endings[unique_indices],
                np.bincount(codes),
            ]

    partial_counts = map_chunks(
        docs, count_partition, "word bigint, ending int, n bigint"
    )
    return stage(
        partial_counts.groupBy("word").agg(
            F.min("ending").alias("ending"), F.sum("n").alias("n")
        )
    )


def _vocabulary(counts: DataFrame, settings: ModelSettings) -> Vocabulary:
    token_counts, distinct_counts = np.zeros((2, N_ENDINGS + 1, 64), np.int64)
    histogram = counts.groupBy("ending", F.length(F.bin("n")) - 1).agg(
        F.sum("n"), F.count("*")
    )
    for ending, magnitude, n_tokens, n_distinct in histogram.collect():
        token_counts[ending, magnitude], distinct_counts[ending, magnitude] = (
            n_tokens,
            n_distinct,
        )

    # Derive a minimum count from the histogram so tasks do not have to sort rare words.
    top_k = max(settings.broadcast_words, settings.network_words)
    cumulative_words = np.cumsum(distinct_counts[:N_ENDINGS].sum(axis=0)[::-1])[::-1]
    min_count = 1 << int(np.count_nonzero(cumulative_words[1:] >= max(top_k, 1)))
    candidates = counts.filter(
        (F.col("n") >= min_count) & (F.col("ending") != END_SYMBOL)
    )
    top_words = candidates.orderBy(F.desc("n"), "word").limit(top_k).toArrow()
    hashes, endings, word_counts = (column.to_numpy() for column in top_words.columns)

    network_counts = word_counts[: settings.network_words] + SMOOTHING
    class_counts = (token_counts + SMOOTHING * distinct_counts).sum(axis=1)[
        :N_ENDINGS
    ] - np.bincount(endings[: len(network_counts)], network_counts, N_ENDINGS)
    end_count = token_counts[END_SYMBOL].sum()
    symbol_counts = np.concatenate(
        [class_counts + SMOOTHING, [end_count + SMOOTHING], network_counts]
    )
    hashes = np.insert(hashes, 0, _END_HASH).view(np.uint64)
    word_counts = np.insert(word_counts, 0, end_count)
    return Vocabulary(
        hashes,
        word_counts,
        symbol_counts,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
    )


def _train(
    docs: DataFrame, vocabulary: Vocabulary, settings: ModelSettings
) -> LogBilinear:
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def train_and_average(model: LogBilinear, shard: DataFrame) -> LogBilinear:
        def train_partition(chunks: Chunks) -> Iterator[list]:
            trainer = Trainer(model, settings.noise_samples, settings.learning_rate)
            for ids, texts in chunks:
                examples = vocab_bc.value.examples(_tokenize(texts), model.context)
                trainer.learn(*examples, np.random.default_rng(abs(int(ids[0]))))
            if trainer.tokens_seen:
                weights = trainer.model.weights
                yield [
                    np.arange(len(weights)),
                    weights,
                    np.full(len(weights), trainer.tokens_seen),
                ]

        replica_weights = map_chunks(
            shard, train_partition, "slot bigint, weight float, tokens bigint"
        )
        weighted_mean = F.sum(F.col("weight").cast("double") * F.col("tokens")) / F.sum(
            "tokens"
        )
        indices, means = (
            replica_weights.groupBy("slot").agg(weighted_mean).toArrow().columns
        )
        weights = model.weights.copy()
        weights[indices.to_numpy()] = means.to_numpy()
        return replace(model, weights=weights)

    frequencies = vocabulary.symbol_counts / vocabulary.symbol_counts.sum()
    global_model = LogBilinear.untrained(
        frequencies, settings.context, settings.dimensions
    )
    for shard_id in range(settings.averagings):
        global_model = train_and_average(
            global_model,
            docs.filter(F.pmod(F.xxhash64("doc_id"), settings.averagings) == shard_id),
        )
    return global_model


def _score_with_broadcast_counts(
    docs: DataFrame, vocabulary: Vocabulary, model: LogBilinear
) -> DataFrame:
    """Compute each document's partial scores from the broadcast counts, and list its remaining words in ``rare``.

    Smoothed counts are scaled relative to an unseen word's, so unseen words contribute nothing to ``log_counts``.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def score_partition(chunks: Chunks) -> Iterator[list]:
        vocab = vocab_bc.value
        log_counts = np.log10(vocab.counts / SMOOTHING + 1)
        log_symbol_counts = np.log10(vocab.symbol_counts / SMOOTHING)
        for ids, texts in chunks:
            tokens = _tokenize(texts)
            contexts, symbols = vocab.examples(tokens, model.context)
            log_symbols = (
                model.log_probabilities(contexts, symbols) / math.log(10)
                - log_symbol_counts[symbols]
            )
            vocab_indices = positions_in(tokens.hashes, vocab.hashes)
            is_rare = vocab_indices < 0
            yield [
                ids,
                np.diff(tokens.bounds),
                segment_sums(
                    ~is_rare & (vocab.counts[vocab_indices] > 0), tokens.bounds
                ),
                np.add.reduceat(
                    np.where(is_rare, 0, log_counts[vocab_indices]), tokens.bounds[:-1]
                ),
                np.add.reduceat(log_symbols, tokens.bounds[:-1]),
                to_list_array(
                    tokens.hashes[is_rare].view(np.int64),
                    offsets(is_rare)[tokens.bounds],
                ),
            ]

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_symbols double, rare array<bigint>"
    return stage(map_chunks(docs, score_partition, schema))


def _add_rare_words(partial_scores: DataFrame, counts: DataFrame) -> DataFrame:
    rare_counts = partial_scores.select("doc_id", F.explode("rare").alias("word")).join(
        counts.select("word", "n"), "word"
    )
    rare_totals = rare_counts.groupBy("doc_id").agg(
        F.count("n").alias("rare_n_known"),
        F.sum(F.log10(F.col("n") / SMOOTHING + 1)).alias("rare_log_counts"),
    )
    totals = {
        name: F.col(name) + F.zeroifnull(f"rare_{name}")
        for name in ("n_known", "log_counts")
    }
    return (
        partial_scores.drop("rare")
        .join(rare_totals, "doc_id", "left")
        .withColumns(totals)
    )
