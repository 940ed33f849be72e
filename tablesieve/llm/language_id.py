"""Language identification using a byte-level recurrent network.

The network is trained on a bounded sample that Spark stratifies by language. It is then broadcast and
classifies every byte of every text; a document's probabilities are the mean over its bytes. Texts are
split into segments with context on both sides, so the number of time steps is independent of text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesieve.llm import gru
from tablesieve.llm.arrays import flatten_bytes, parent_indices, concat_ranges
from tablesieve.llm.batches import Columns, map_text_batches
from tablesieve.llm.documents import deterministic_uniform
from tablesieve.operators.joins import lookup
from tablesieve.sources.scratch import checkpoint

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_SEGMENT_BYTES = 256
_CONTEXT_BYTES = 16
_INFERENCE_BATCH_SIZE = 1024
_SLICE_BYTES = 2**22


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters.

    At most ``max_rows`` labelled rows are sampled, taking ``excerpt_chars`` characters from a random offset
    in each. Training runs for ``updates`` steps, each on ``batch_size`` random crops of ``crop_bytes`` bytes.
    """

    max_rows: int = 8000
    excerpt_chars: int = 1000
    units: int = 8
    updates: int = 160
    batch_size: int = 128
    crop_bytes: int = 48
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier: a network and the language for each of its label indices."""

    languages: tuple[str, ...]
    network: gru.Network

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageIdentifier":
        """Train on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters."""
        texts, text_languages = _sample_excerpts(labelled_df, config)
        languages = tuple(sorted(set(text_languages)))
        rng = np.random.default_rng(config.seed)
        network = gru.Network.initial(len(languages), config.units, rng)
        if len(languages) > 1:
            labels = np.array(
                [languages.index(language) for language in text_languages]
            )
            learning_rates = config.learning_rate * np.minimum(
                np.linspace(2, 0.05, config.updates), 1
            )
            gru.train(
                network,
                _iter_training_batches(texts, labels, config, rng),
                learning_rates.tolist(),
            )
        return cls(languages, network)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, its probability ``score``, and ``lang_share`` for each input row.

        ``lang_share`` is the fraction of bytes labelled with that language, and is low for mixed documents. Null
        texts and texts without letters get ``und`` with both values 0, as do all texts if the model has no languages.
        Ties go to the first language in code point order. Duplicate rows are preserved.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        text = F.when(F.col("text").rlike(_LETTER_PATTERN), F.col("text"))
        return map_text_batches(
            docs.select(F.col("doc_id").cast("bigint"), text.alias("text")),
            lambda batch: [
                batch["doc_id"],
                *broadcast_model.value.identify(batch["text"]),
            ],
            "doc_id bigint, lang_pred string, score double, lang_share double",
            slice_bytes=_SLICE_BYTES,
        )

    def identify(self, texts: pa.Array) -> Columns:
        """Return each text's predicted language, its mean probability, and the fraction of bytes labelled with it."""
        if not self.languages:
            return [[UNDETERMINED] * len(texts), *np.zeros((2, len(texts)))]
        prob_sums, votes = np.zeros((2, len(texts), len(self.languages)))
        for text_indices, probabilities in self._label_bytes(*flatten_bytes(texts)):
            is_best = (probabilities == probabilities.max(axis=1, keepdims=True)) & (
                probabilities > 0
            )
            np.add.at(prob_sums, text_indices, probabilities.sum(axis=0).T)
            np.add.at(votes, text_indices, is_best.sum(axis=0, dtype=np.uint16).T)
        labels = prob_sums.argmax(axis=1)
        predictions = (
            pa.array(self.languages)
            .take(pa.array(labels, mask=~votes.any(axis=1)))
            .fill_null(UNDETERMINED)
        )
        return [
            predictions,
            *(
                sums[np.arange(len(labels)), labels] / sums.sum(axis=1).clip(0.5)
                for sums in (prob_sums, votes)
            ),
        ]

    def _label_bytes(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text indices and per-byte probabilities for each batch of segments. Padding has probability 0."""
        n_segments = -(-np.diff(offsets) // _SEGMENT_BYTES)
        text_indices = parent_indices(n_segments)
        starts = concat_ranges(0, n_segments) * _SEGMENT_BYTES - _CONTEXT_BYTES
        for batch_start in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            inputs = _build_padded_batch(
                content,
                offsets,
                text_indices[batch],
                starts[batch],
                _SEGMENT_BYTES + 2 * _CONTEXT_BYTES,
            )
            probabilities = self.network.probabilities(inputs, _CONTEXT_BYTES)
            probabilities *= inputs[_CONTEXT_BYTES:-_CONTEXT_BYTES, None] != gru.PAD
            yield text_indices[batch], probabilities


def _sample_excerpts(
    labelled_df: DataFrame, config: TrainingConfig
) -> tuple[pa.Array, list[str]]:
    """Sample excerpts with their languages. Each language gets an equal share of ``max_rows``, or all its rows."""
    valid_df = labelled_df.select(F.col("lang").cast("string"), "text").where(
        F.isnotnull("lang")
    )
    language_counts = checkpoint(valid_df.groupBy("lang").count())
    quota = config.max_rows / max(language_counts.count(), 1)
    max_offset = F.greatest(F.length("text") - config.excerpt_chars, F.lit(0))
    start = (deterministic_uniform(F.lit(config.seed + 1), "text") * max_offset).cast(
        "int"
    ) + 1
    sample = (
        lookup(valid_df, language_counts, ["lang"], "inner")
        .withColumn(
            "turn", deterministic_uniform(F.lit(config.seed), "text") * F.col("count")
        )
        .where((F.col("turn") < quota) & F.col("text").rlike(_LETTER_PATTERN))
        .select(
            "turn",
            "lang",
            F.substring("text", start, config.excerpt_chars).alias("excerpt"),
        )
        .distinct()
        .orderBy("turn", "lang")
        .limit(config.max_rows)
        .toArrow()
    )
    return sample["excerpt"].combine_chunks(), sample["lang"].to_pylist()


def _iter_training_batches(
    texts: pa.Array,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    content, offsets = flatten_bytes(texts)
    max_starts = np.maximum(np.diff(offsets) - config.crop_bytes, 0)
    while True:
        indices = rng.integers(len(labels), size=config.batch_size)
        yield _build_padded_batch(
            content,
            offsets,
            indices,
            rng.integers(max_starts[indices] + 1),
            config.crop_bytes,
        ), labels[indices]


def _build_padded_batch(
    content: np.ndarray,
    offsets: np.ndarray,
    text_indices: np.ndarray,
    starts: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return ``length`` bytes from each start offset as a (time, batch) array, padding positions outside the text."""
    text_starts = offsets[text_indices]
    text_stops = offsets[text_indices + 1]
    positions = text_starts + starts + np.arange(length)[:, None]
    in_bounds = (positions >= text_starts) & (positions < text_stops)
    return np.where(in_bounds, content.take(positions, mode="clip"), np.uint8(gru.PAD))
