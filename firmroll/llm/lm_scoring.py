"""Score documents with a self-attention language model trained on the corpus itself.

Training uses local SGD: in each phase, every task trains a replica of the same model on its own
partition, and the replicas are averaged. Each training document is used in exactly one phase.
The same input files produce the same model; a different partitioning produces one of equal quality.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.llm.attention import AttentionModel, Trainer
from firmroll.llm.corpus import is_held_out
from firmroll.llm.exchange import broadcast_model, sum_over_tasks
from firmroll.llm.subwords import SubwordEncoder, id_type
from firmroll.llm.unigrams import (
    FREQUENT_WORDS,
    UNIGRAM_STATS_SCHEMA,
    FrequentWords,
    compute_baseline_scores,
    count_words,
)
from firmroll.llm.word_index import WordIndex
from firmroll.llm.words import slice_batches, split_words
from firmroll.sources.parquet import write_scratch

# One in this many documents is held out from training.
FOLDS = 10

# Replicas trained from random weights would learn incompatible representations, making their
# average useless. A single replica is therefore burned in first on a sample of about this many
# tokens, or for several epochs on a smaller sample.
_BURN_IN_TOKENS = 2_000_000
_BURN_IN_SHARE = 1 / 4
_BURN_IN_EPOCHS = 5
_BURN_IN_RATE = 0.025

# Phases after burn-in: (fraction of the remaining documents, learning rate, whether to update
# the embeddings). Embedding updates are the most expensive part of a step.
_TRAINING_PHASES = ((1 / 8, 0.005, True), (1, 0.002, False))


def score_documents(
    docs: DataFrame,
    vocab: Sequence[bytes],
    folds: int = FOLDS,
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Train on all documents that are not ``held_out``, then score every document's full text.

    Texts are ASCII-lowercased, split into words on ASCII whitespace and terminated with an
    end-of-text token. Returns one row per input row with ``doc_id``, ``held_out`` and:

    - ``score``: the model's log10 probability of the text, encoded as ``n_subwords`` token ids
      from the byte-level vocabulary ``vocab``;
    - ``base_score``: the same under a word unigram model with add-0.1 smoothing, along with
      ``n_tokens`` (words plus the end token), ``n_known`` (those in the unigram vocabulary) and
      ``train_tokens`` (the training token count).

    Null or empty text consists of the end token only. Documents with a null id are held out.
    Duplicate rows are trained on and scored once per occurrence. Without training data, all
    subwords are equally likely. Other columns are ignored, and empty input yields no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        is_held_out(F.col("doc_id"), folds).alias("held_out"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    is_training = ~F.col("held_out")
    rare_counts, frequent = count_words(texts.filter(is_training), frequent_words)
    # Materialize the generated row ids before use so that a task retry cannot change them.
    with_row_ids = _encode_texts(texts, vocab, frequent).withColumn(
        "row", F.monotonically_increasing_id()
    )
    training_size = F.sum(F.when(is_training, F.col("n_subwords")))
    encoded = write_scratch(with_row_ids, "subwords", size=training_size)

    model = train(
        encoded.rows.filter(is_training), len(vocab) + 1, encoded.counts["size"] or 0
    )
    baseline = compute_baseline_scores(encoded.rows, rare_counts, frequent)
    scores = _score_encoded_texts(encoded.rows, model).join(baseline, "row")
    return scores.select(
        "doc_id", "held_out", *baseline.columns[1:], "score", "n_subwords"
    )


def train(encoded: DataFrame, vocab_size: int, n_tokens: int) -> AttentionModel:
    """Train a model on ``encoded``, which holds ``n_tokens`` token ids below ``vocab_size``."""
    model = AttentionModel(vocab_size)
    if not n_tokens:
        return model
    sample_key = F.pmod(F.xxhash64("doc_id", "n_subwords"), F.lit(1 << 40)) / (1 << 40)
    seen_fraction = min(_BURN_IN_SHARE, _BURN_IN_TOKENS / n_tokens)
    epochs = min(_BURN_IN_EPOCHS, round(_BURN_IN_TOKENS / (seen_fraction * n_tokens)))
    # Deduplicate so that a heavily repeated text cannot overload the single burn-in task.
    burn_in_df = (
        encoded.filter(sample_key < seen_fraction)
        .select("ids")
        .distinct()
        .repartition(1)
    )
    model = _train_phase(
        burn_in_df.sortWithinPartitions(F.hash("ids")),
        model,
        _BURN_IN_RATE,
        True,
        epochs,
    )
    for phase_fraction, learning_rate, update_embeddings in _TRAINING_PHASES:
        upper_bound = 1 - (1 - seen_fraction) * (1 - phase_fraction)
        phase_df = encoded.filter(
            (sample_key >= seen_fraction) & (sample_key < upper_bound)
        ).select("ids")
        model = _train_phase(phase_df, model, learning_rate, update_embeddings)
        seen_fraction = upper_bound
    return model


def _train_phase(
    df: DataFrame,
    model: AttentionModel,
    learning_rate: float,
    update_embeddings: bool,
    epochs: int = 1,
) -> AttentionModel:
    """Train a replica of ``model`` on each partition and return their token-weighted average.

    Tasks send weight deltas instead of full models, which avoids shuffling unchanged weights.
    """
    load_model = broadcast_model(df.sparkSession, model)
    vocab_size = model.size

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        initial_model = load_model()
        trainer = Trainer(initial_model)
        for batch in slice_batches(batches, "ids"):
            for _ in range(epochs):
                trainer.learn(
                    *_unpack_token_ids(batch["ids"], vocab_size),
                    learning_rate,
                    update_embeddings,
                )
        deltas = np.ones(len(initial_model.state) + 1, np.float32)
        np.subtract(trainer.result().state, initial_model.state, out=deltas[:-1])
        deltas *= np.float32(trainer.tokens)
        return deltas

    total = sum_over_tasks(df, train_partition, len(model.state) + 1, np.float32)
    if not total[-1]:
        return model
    state = model.state + total[:-1] / total[-1]
    return AttentionModel(vocab_size, state, model.seen + int(total[-1]) // epochs)


def _encode_texts(
    texts: DataFrame, vocab: Sequence[bytes], frequent: FrequentWords
) -> DataFrame:
    """Replace each ``text`` with its packed subword ``ids``, subword count and unigram stats."""
    encodings = SubwordEncoder(vocab).spell(frequent.words)
    load_encoder_state = broadcast_model(
        texts.sparkSession, (vocab, frequent, encodings)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches):
            if encoder is None:
                local_vocab, local_frequent, local_encodings = load_encoder_state()
                encoder = SubwordEncoder(local_vocab)
                index = WordIndex(local_frequent.words)
            words = split_words(batch["text"], lower=True)
            word_indices = index.places(words.distinct)
            ids, offsets = encoder.encode(words, local_encodings.take(word_indices))
            packed = [text_ids.tobytes() for text_ids in np.split(ids, offsets[1:-1])]
            passthrough = {name: batch[name] for name in ("doc_id", "held_out")}
            subwords = {"ids": packed, "n_subwords": np.diff(offsets)}
            yield pa.record_batch(
                passthrough | subwords | local_frequent.tally(words, word_indices)
            )
        # The worker is reused for training in NumPy, which cannot use memory pooled by Arrow.
        pa.default_memory_pool().release_unused()

    schema = f"doc_id bigint, held_out boolean, ids binary, n_subwords bigint, {UNIGRAM_STATS_SCHEMA}"
    return texts.mapInArrow(encode_batches, schema)


def _score_encoded_texts(encoded: DataFrame, model: AttentionModel) -> DataFrame:
    load_model = broadcast_model(encoded.sparkSession, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = load_model()
        emissions = local_model.emissions()
        for batch in slice_batches(batches, "ids"):
            scores = local_model.log10_probabilities(
                *_unpack_token_ids(batch["ids"], local_model.size), emissions
            )
            yield batch.drop_columns("ids").append_column("score", pa.array(scores))

    df = encoded.select("row", "doc_id", "held_out", "n_subwords", "ids")
    return df.mapInArrow(
        score_batches, df.drop("ids").withColumn("score", F.lit(0.0)).schema
    )


def _unpack_token_ids(
    packed: pa.Array, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of a batch of texts and the offsets that delimit them."""
    lengths = pc.binary_length(packed).to_numpy() // id_type(vocab_size).itemsize
    ids = np.frombuffer(b"".join(packed.to_pylist()), id_type(vocab_size))
    return ids, np.append(0, np.cumsum(lengths))
