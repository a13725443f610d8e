"""Language identification using string kernels (Ionescu, Popescu and Cahill, 2014).

The kernel counts the distinct character n-grams, up to length ``MAX_NGRAM_LENGTH``, that two texts share,
normalised so that self-similarity is 1. It is evaluated against a small set of landmark texts (the Nystroem
method), and one ridge regression per language is fitted on those values. N-grams are hashed into a fixed
number of buckets (``slots``), so the model size is bounded regardless of the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, map_from_arrays, xxhash64

from termwise.llm.tables import stored
from termwise.llm.tokens import slice_by_bytes
from termwise.operators.ranking import top_n_per_group
from termwise.session import pickle_module_by_value

pickle_module_by_value(__name__)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
HASH_BITS = 16
MAX_BATCH_TEXTS = 128
FIT_TASKS = 12


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    Attributes:
        languages: Supported languages, in ascending order.
        slots: N-gram hash buckets present in at least one landmark. Other buckets add nothing to the kernel.
        weights: Slot-by-language matrix of the landmark vectors multiplied by their regression coefficients.
            Multiplying by it is a cheaper equivalent of multiplying the kernel values by the coefficients.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        sample_size: int = 20_000,
        num_landmarks: int = 320,
        reg_param: float = 0.01,
        seed: int = 0,
    ) -> LanguageModel:
        """Fit the model on the full ``text`` of each row, skipping rows with a null ``lang`` or no letters.

        Args:
            labelled_df: Training data. Duplicate texts each count and are sampled together.
            sample_size: Expected size of the seeded sample, split evenly across languages. A language
                with fewer rows than its quota contributes all of them.
            num_landmarks: Number of landmark texts, also split evenly. Caps the number of languages.
            reg_param: Strength of the ridge penalty on the regressions' kernel norm.
            seed: Seed for sampling examples and landmarks.
        """
        valid_df = labelled_df.select("lang", "text").filter(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        )
        hashed_df = valid_df.withColumn(
            "draw", xxhash64(lit(seed), "text") / 2.0**64 + 0.5
        )
        language_stats = sorted(
            hashed_df.groupBy("lang")
            .agg(count("*"), F.min("draw"))
            .limit(num_landmarks + 1)
            .collect()
        )
        if not language_stats:
            return cls((), np.zeros(0, np.int64), np.zeros((0, 0), np.float32))
        if len(language_stats) > num_landmarks:
            raise ValueError(
                f"there are more than {num_landmarks} languages, and each needs a landmark"
            )
        languages = tuple(language for language, _, _ in language_stats)
        # Sampling could miss a language with few distinct texts, so always include its lowest-hash text.
        fractions = [
            max(sample_size / len(languages) / row_count, min_draw)
            for _, row_count, min_draw in language_stats
        ]
        fraction = map_from_arrays(lit(list(languages)), lit(fractions))[col("lang")]
        sample_df = stored(
            hashed_df.filter(col("draw") <= fraction)
            .groupBy("lang", "draw", "text")
            .count()
        )

        landmarks_df = top_n_per_group(
            sample_df, ["lang"], ["draw"], num_landmarks // len(languages), "place"
        )
        packed = sorted(
            landmarks_df.select(
                arrow_udf(_pack_ngram_presence, "binary")("text")
            ).collect()
        )
        landmark_presence = np.array(
            [np.unpackbits(np.frombuffer(bits, np.uint8)) for (bits,) in packed], bool
        )
        slots = np.flatnonzero(landmark_presence.any(axis=0))
        basis = _l2_normalize_rows(landmark_presence, slots)
        accumulate = partial(
            _accumulate_normal_equations, languages=languages, slots=slots, basis=basis
        )
        partial_sums = (
            sample_df.repartition(FIT_TASKS)
            .mapInArrow(accumulate, "sums binary")
            .collect()
        )
        sums = sum(
            np.frombuffer(row.sums).reshape(len(basis), -1) for row in partial_sums
        )
        gram_matrix = sums[:, : len(basis)]
        targets = sums[:, len(basis) :]
        coefficients = np.linalg.lstsq(
            gram_matrix + reg_param * (basis @ basis.T), targets, rcond=1e-12
        )[0]
        return cls(languages, slots, basis.T @ coefficients.astype(np.float32))

    def predict(self, text: Column | str) -> Column:
        """Classify the full text and return a struct of ``lang`` and ``score`` (regression output clipped to [0, 1]).

        Ties go to the first language. Null texts and texts without letters get ``und`` with score 0, as does
        every text if the model had no valid training data.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            predictions = [
                prediction
                for batch in _batch_texts(texts)
                for prediction in self._guesses(batch)
            ]
            return pa.array(
                predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
            )

        return arrow_udf(predict_batch, "struct<lang: string, score: double>")(text)

    def _guesses(self, texts: list[str]) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        outputs = (
            _l2_normalize_rows(_ngram_presence(texts), self.slots).astype(np.float64)
            @ self.weights
        )
        scores = outputs.max(axis=1).clip(0, 1).round(6).tolist()
        return [
            (
                (self.languages[best_index], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, best_index, score in zip(
                texts, outputs.argmax(axis=1), scores, strict=True
            )
        ]


def filter_by_language_score(
    documents_df: DataFrame, model: LanguageModel, min_score: float = 0.25
) -> DataFrame:
    """Keep rows whose ``text`` is assigned a language with a score of at least ``min_score``. Adds no columns."""
    prediction = model.predict("text")
    return documents_df.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _batch_texts(texts: pa.Array) -> Iterator[list[str]]:
    """Yield lower-cased texts in batches bounded by row count and byte size."""
    for batch_slice in slice_by_bytes(texts):
        encoded = texts[batch_slice].cast(pa.large_binary()).to_pylist()
        for start in range(0, len(encoded), MAX_BATCH_TEXTS):
            yield [
                (text or b"").decode(errors="replace").lower()
                for text in encoded[start : start + MAX_BATCH_TEXTS]
            ]


def _ngram_presence(texts: list[str]) -> np.ndarray:
    """Return a boolean text-by-slot matrix of hashed n-gram presence. Texts are padded with spaces."""
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    code_points = np.frombuffer(
        padding.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    row_starts = np.repeat(
        np.arange(len(texts)) << HASH_BITS, [len(padding) + len(text) for text in texts]
    )
    presence = np.zeros(len(texts) << HASH_BITS, bool)
    hashes = np.ones(len(row_starts), np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes ^= hashes >> np.uint32(15)
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
        presence[row_starts + (hashes >> np.uint32(32 - HASH_BITS))] = True
    return presence.reshape(len(texts), -1)


def _pack_ngram_presence(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            np.packbits(row).tobytes()
            for batch in _batch_texts(texts)
            for row in _ngram_presence(batch)
        ],
        pa.binary(),
    )


def _l2_normalize_rows(presence: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """L2-normalise each presence vector, then select ``slots``. Dot products with the basis are kernel values."""
    norms = np.sqrt([np.count_nonzero(row) for row in presence], dtype=np.float32)
    return presence.take(slots, axis=1) / norms[:, None]


def _accumulate_normal_equations(
    batches: Iterator[pa.RecordBatch],
    languages: tuple[str, ...],
    slots: np.ndarray,
    basis: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sum of [K'K | K'Y], for kernel values K and binary one-vs-rest targets Y."""
    sums = np.zeros((len(basis), len(basis) + len(languages)))
    for batch in batches:
        kernel_blocks = [
            _l2_normalize_rows(_ngram_presence(texts), slots) @ basis.T
            for texts in _batch_texts(batch["text"])
        ]
        kernel = np.concatenate(kernel_blocks, dtype=np.float64)
        targets = np.equal.outer(
            batch["lang"].to_numpy(zero_copy_only=False), np.array(languages, object)
        )
        sums += (kernel.T * batch["count"].to_numpy()) @ np.hstack([kernel, targets])
    yield pa.record_batch({"sums": [sums.tobytes()]})
