"""Score texts with a hidden Markov language model trained by Baum-Welch on all training tokens.

Each text is tokenized into ASCII-lowercased words followed by an end-of-text token. The hidden states emit symbols: the
most frequent tokens each get a dedicated symbol, and the rest are hashed into shared symbols by their first and last
character. A token's probability given its symbol uses add-one smoothing, with one extra count reserved for unseen
tokens. Every word in the corpus therefore has its own probability, while only the token count table grows with the
corpus. That table is joined, never broadcast or collected.

Texts are tokenized once and stored in dictionary-encoded shards of a few megabytes, each with its own vocabulary. A
word is therefore shuffled at most once per shard, regardless of its frequency.

Every input row is treated as one text, including duplicates and rows without an id. A null text is treated as empty and
contains only the end-of-text token. Texts are never truncated for scoring. If there are no training rows, every token
is out of vocabulary and scores remain finite.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from riskloom.llm import ragged
from riskloom.llm.hidden_markov import HiddenMarkovModel
from riskloom.llm.tables import stored, sum_batches, select_texts
from riskloom.llm.text import TokenizedTexts
from riskloom.operators.joins import lookup
from riskloom.operators.sizing import get_shuffle_partitions
from riskloom.operators.skew import HotKeys

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END = ""
SHARD_BYTES = 8 * 1024 * 1024
_TOKENS_PER_BATCH = {"training": 1 << 16, "scoring": 1 << 19}
_SHARDS_SCHEMA = (
    "doc_ids array<long>, training array<boolean>, lengths array<long>, codes binary, "
    "tokens array<string>, counts array<long>"
)
_SCORES_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"


def shard_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Tokenize ``docs`` into a materialised table of shards. Rows where ``training`` is true form the training set."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in ragged.iter_batch_slices(
                pc.binary_length(batch["text"]).to_numpy(), SHARD_BYTES
            ):
                yield _encode_shard(batch[row_slice])

    shards = select_texts(docs, training.eqNullSafe(True).alias("training")).mapInArrow(
        encode_batches, _SHARDS_SCHEMA
    )
    return stored(
        shards.withColumn("shard", monotonically_increasing_id()), large_rows=True
    )


@dataclass(frozen=True)
class Vocabulary:
    """Training token counts and the mapping from tokens to symbols.

    ``counts`` holds the ``count`` of each training ``token``, and ``frequent`` maps the most frequent tokens to their
    dedicated ``symbol``. ``totals`` and ``distinct`` hold the total and distinct number of training tokens per symbol.
    """

    counts: DataFrame
    frequent: DataFrame
    shared_symbols: int
    totals: np.ndarray
    distinct: np.ndarray

    @classmethod
    def of(
        cls, shards: DataFrame, dedicated_symbols: int = 4096, shared_symbols: int = 512
    ) -> Vocabulary:
        entries = shards.selectExpr(
            "inline(arrays_zip(tokens, counts)) AS (token, count)"
        ).filter("count > 0")
        counts = stored(entries.groupBy("token").agg(F.sum("count").alias("count")))
        top_tokens = (
            counts.orderBy(desc("count"), "token")
            .limit(dedicated_symbols)
            .select("token")
            .toArrow()
        )
        frequent = top_tokens.append_column(
            "symbol", pa.array(shared_symbols + np.arange(len(top_tokens)), pa.int32())
        )
        symbol_stats = np.zeros((2, shared_symbols + len(top_tokens)))
        vocabulary = cls(
            counts,
            shards.sparkSession.createDataFrame(frequent),
            shared_symbols,
            *symbol_stats,
        )
        symbol_stats_df = (
            vocabulary._with_symbols(counts)
            .groupBy("symbol")
            .agg(F.sum("count"), count("*"))
        )
        for symbol, *stats in symbol_stats_df.collect():
            symbol_stats[:, symbol] = stats
        return vocabulary

    def attach(self, shards: DataFrame) -> DataFrame:
        """Replace each shard's tokens with their ``symbols`` and corpus-wide ``counts``."""
        entries = shards.select("shard", posexplode("tokens").alias("code", "token"))
        # Each token appears at most once per shard, so the join has no hot keys.
        with_counts = lookup(entries, self.counts, ["token"], like=HotKeys(["token"]))
        enriched = self._with_symbols(with_counts).selectExpr(
            "shard", "code", "symbol", "nvl(count, 0) AS count"
        )

        def pack_shard(shard: pa.Table) -> pa.Table:
            order = np.argsort(shard["code"].to_numpy())
            packed = {
                f"{name}s": [shard[name].to_numpy()[order].tobytes()]
                for name in ("symbol", "count")
            }
            return pa.table({"shard": shard["shard"][:1], **packed})

        packed_df = enriched.groupBy("shard").applyInArrow(
            pack_shard, "shard long, symbols binary, counts binary"
        )
        texts = shards.drop("tokens", "counts").repartition(
            get_shuffle_partitions(shards), "shard"
        )
        return stored(
            texts.join(
                stored(packed_df, large_rows=True).hint("shuffle_hash"), "shard"
            ),
            large_rows=True,
        )

    def _with_symbols(self, tokens: DataFrame) -> DataFrame:
        shared_symbol = expr(
            f"int(pmod(xxhash64(left(token, 1), right(token, 1)), {self.shared_symbols}))"
        )
        joined = tokens.join(broadcast(self.frequent), "token", "left")
        return joined.withColumn("symbol", coalesce("symbol", shared_symbol))


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    chain: HiddenMarkovModel

    @classmethod
    def train(
        cls,
        enriched_shards: DataFrame,
        vocabulary: Vocabulary,
        states: int = 8,
        iterations: int = 5,
        segment_tokens: int = 256,
        seed: int = 0,
    ) -> LanguageModel:
        """Run Baum-Welch on the training texts in ``enriched_shards``, the output of ``vocabulary.attach``.

        Each iteration sums the expected counts across all partitions. For training only, texts are split into
        consecutive segments of at most ``segment_tokens`` tokens. No segment is dropped.
        """
        hmm = HiddenMarkovModel.random(vocabulary.totals, states, seed)

        def accumulate_counts(total: np.ndarray, batch: pa.RecordBatch) -> None:
            for shard in _Shard.all_of(batch):
                symbols = shard.symbols[
                    shard.codes[np.repeat(shard.training, shard.lengths)]
                ]
                segment_lengths = _segment_lengths(
                    shard.lengths[shard.training], segment_tokens
                )
                for lengths, token_slice in _iter_token_batches(
                    segment_lengths, _TOKENS_PER_BATCH["training"]
                ):
                    total += hmm.expected_counts(
                        symbols[token_slice].astype(np.int64), lengths
                    )

        for _ in range(iterations):
            hmm = HiddenMarkovModel.from_counts(
                sum_batches(enriched_shards, accumulate_counts, hmm.no_counts())
            )
        return cls(vocabulary, hmm)

    def score(self, docs: DataFrame) -> DataFrame:
        """Shard and score arbitrary documents. See ``score_shards`` for the output columns."""
        return self.score_shards(self.vocabulary.attach(shard_texts(docs, lit(False))))

    def score_shards(self, enriched_shards: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``training``, ``n_tokens``, ``n_known``, ``train_tokens`` and two scores for each text.

        ``score`` is the log10 probability under the hidden Markov model. ``base_score`` is the log10 probability under
        a unigram baseline with add-one smoothing.
        """
        hmm = self.chain
        smoothed_totals = self.vocabulary.totals + self.vocabulary.distinct

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (shard for batch in batches for shard in _Shard.all_of(batch)):
                symbol_log_probs = [
                    hmm.log10_likelihoods(
                        shard.symbols[shard.codes[token_slice]], lengths
                    )
                    for lengths, token_slice in _iter_token_batches(
                        shard.lengths, _TOKENS_PER_BATCH["scoring"]
                    )
                ]
                token_log_probs = shard.by_text(
                    np.log10((shard.counts + 1) / (smoothed_totals[shard.symbols] + 1))
                )
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids,
                        "training": shard.training,
                        "n_tokens": shard.lengths,
                        "n_known": shard.by_text(np.sign(shard.counts)),
                        "base_score": shard.by_text(
                            np.log10((shard.counts + 1) / (smoothed_totals.sum() + 1))
                        ),
                        "score": np.concatenate(symbol_log_probs) + token_log_probs,
                    }
                )

        train_tokens = lit(int(self.vocabulary.totals.sum())).cast("long")
        return enriched_shards.mapInArrow(score_batches, _SCORES_SCHEMA).withColumn(
            "train_tokens", train_tokens
        )


def train_and_score(
    docs: DataFrame, training: Column, **train_kwargs: int
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows where ``training`` is true, and return the model and its scores for all rows."""
    shards = shard_texts(docs, training)
    vocabulary = Vocabulary.of(shards)
    enriched_shards = vocabulary.attach(shards)
    model = LanguageModel.train(enriched_shards, vocabulary, **train_kwargs)
    return model, model.score_shards(enriched_shards)


@dataclass(frozen=True)
class _Shard:
    """One deserialised row of the ``Vocabulary.attach`` output.

    ``doc_ids``, ``training`` and ``lengths`` have one entry per text, and ``codes`` has one per token. ``symbols`` and
    ``counts`` are indexed by code.
    """

    doc_ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray

    @classmethod
    def all_of(cls, batch: pa.RecordBatch) -> Iterator[_Shard]:
        for row in batch.to_struct_array():
            packed_dtypes = {"codes": np.int32, "symbols": np.int32, "counts": np.int64}
            yield cls(
                row["doc_ids"].values,
                *(
                    row[name].values.to_numpy(zero_copy_only=False)
                    for name in ("training", "lengths")
                ),
                *(
                    np.frombuffer(row[name].as_buffer(), dtype)
                    for name, dtype in packed_dtypes.items()
                ),
            )

    def by_text(self, code_values: np.ndarray) -> np.ndarray:
        return ragged.segment_sums(
            code_values[self.codes],
            ragged.lengths_to_offsets(self.lengths),
            code_values.dtype,
        )


def _encode_shard(batch: pa.RecordBatch) -> pa.RecordBatch:
    tokenized = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
    tokens = pa.concat_arrays([tokenized.vocabulary.cast(pa.string()), pa.array([END])])
    codes = np.insert(tokenized.codes, tokenized.offsets[1:], len(tokens) - 1)
    lengths = tokenized.counts + 1
    training_mask = np.repeat(batch["training"].to_numpy(zero_copy_only=False), lengths)

    def wrap_in_list(values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    return pa.record_batch(
        {
            "doc_ids": wrap_in_list(batch["doc_id"]),
            "training": wrap_in_list(batch["training"]),
            "lengths": wrap_in_list(lengths),
            "codes": [codes.tobytes()],
            "tokens": wrap_in_list(tokens),
            "counts": wrap_in_list(
                np.bincount(codes[training_mask], minlength=len(tokens))
            ),
        }
    )


def _segment_lengths(lengths: np.ndarray, max_tokens: int) -> np.ndarray:
    """Return the segment lengths after splitting each sequence every ``max_tokens`` tokens."""
    num_segments = -(-lengths // max_tokens)
    return np.minimum(
        np.repeat(lengths, num_segments)
        - max_tokens * ragged.concat_ranges(0, num_segments),
        max_tokens,
    )


def _iter_token_batches(
    lengths: np.ndarray, batch_tokens: int
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield ``(sequence lengths, token slice)`` per batch of about ``batch_tokens`` tokens, keeping sequences whole."""
    offsets = ragged.lengths_to_offsets(lengths)
    return (
        (lengths[batch], slice(offsets[batch.start], offsets[batch.stop]))
        for batch in ragged.iter_batch_slices(lengths, batch_tokens)
    )
