"""Compression-based toxicity scoring: toxic text compresses better with a dictionary trained on toxic text.

One zstandard dictionary is trained on toxic and one on ordinary text. Every window of every document is
compressed with both. A window is flagged if the toxic dictionary saves a calibrated number of bytes, and the
flagged windows give a calibrated probability. Scoring takes one scan and no shuffle.

The sizes differ by only a few bytes, so two measures reduce noise. Words are encoded as fixed-width hash codes,
so they match in full or by stem but never on an arbitrary substring. Each dictionary holds its class's
discriminative codes followed by a shared background; zstandard's own trainer would fill each with different
common phrases.
"""

from collections.abc import Iterable
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from stationflow.llm.corpus import annotate, text_or_empty
from stationflow.llm.tasks import Words, batch_function, group_starts, text_batches
from stationflow.llm.training import (
    get_consistent_labels,
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
)

STEM_BYTES = 7
BACKGROUND_CODES = 256
CALIBRATION_FOLDS = 5
SAVINGS_TRIED = range(2, 16)
LOSS_TOLERANCE = 1.0
RIDGE = 0.1
MIN_LIFT = 12
SURPRISE_PER_LOG_CODES = 1.5
TRAINING_SLICE_BYTES = 1 << 19

# Compressible padding. Without it zstandard would store a short window raw and hide the dictionary's savings.
_PADDING = bytes(32)


class ZstdDictionaries(NamedTuple):
    """The contents of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes


class ToxicityModel(NamedTuple):
    """The dictionaries, window size, flagging threshold in bytes, and logistic weights for `_log_count_features`."""

    dictionaries: ZstdDictionaries
    window_words: int
    min_saving: int
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 12 << 20,
    window_words: int = 32,
) -> ToxicityModel:
    """Train on ``labels`` (``doc_id``, ``toxic``), sampling at most ``max_rows`` and ``max_bytes`` per class.

    Texts larger than a quarter of ``max_bytes`` are excluded so that no single text dominates the sample.
    Without examples of both classes the model gives every text a score close to 0.
    """
    labelled = get_consistent_labels(labels, "toxic")
    by_class = [
        labelled.filter(cond).orderBy(xxhash64("doc_id")).limit(max_rows)
        for cond in ("label", "NOT label")
    ]
    sample = sample_labelled_docs(docs, by_class[0].union(by_class[1]), 2 * max_rows)
    sample = sample.filter(octet_length("text") <= max_bytes // 4)
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("label").orderBy("lot")
    )
    capped_sample = sample.withColumn("bytes", cumulative_bytes).filter(
        col("bytes") <= max_bytes
    )

    deduplicated = {}
    for batch in text_batches(
        capped_sample.toArrow().sort_by("lot").to_batches(), TRAINING_SLICE_BYTES
    ):
        for codes, label in zip(
            _encode_words(batch["text"]), batch["label"].to_pylist(), strict=True
        ):
            deduplicated[_minhash_signature(codes), label] = codes
    return _fit(
        list(deduplicated.values()),
        np.array([label for _, label in deduplicated], bool),
        window_words,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, the window count ``n_windows`` and the flagged count ``n_flagged``.

    The score assumes equal class priors, so it exceeds 0.5 when the evidence favours toxic. A null or empty text
    has no windows and scores 0. Texts are never truncated. Rows are scored independently, regardless of id or
    duplicates, and empty input gives empty output. Input columns with the same name as an output column are
    replaced.
    """

    def score(texts: pa.Array) -> pa.Array:
        savings = _compression_savings(
            _encode_words(texts), model.dictionaries, model.window_words
        )
        n_windows, n_flagged = _count_flagged(savings, model.min_saving)
        probs = np.where(
            n_windows > 0,
            sigmoid(
                _log_odds(_log_count_features(n_windows, n_flagged), model.weights)
            ),
            0,
        )
        return pa.StructArray.from_arrays(
            [probs, n_windows, n_flagged], ["score", "n_windows", "n_flagged"]
        )

    return annotate(
        docs,
        batch_function(score, "score double, n_windows long, n_flagged long")(
            text_or_empty()
        ),
    )


def _encode_words(texts: pa.Array) -> list[np.ndarray]:
    """Encode each text as one row per word: 8-byte hashes of the stem and word, ignoring case and punctuation."""
    words = Words(texts)
    encoded = words.values.dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary.cast(pa.string())), r"[^\pL\pN]+", ""
    )
    hash_fn = xxhash.xxh3_64_intdigest
    codes = [
        (hash_fn(word[:STEM_BYTES], 1), hash_fn(word))
        for word in normalized.cast(pa.binary()).to_numpy(False)
    ]
    return np.split(
        np.array(codes, np.uint64).reshape(-1, 2)[encoded.indices.to_numpy()],
        words.bounds[1:-1],
    )


def _minhash_signature(codes: np.ndarray) -> int:
    """Return a MinHash of word trigrams. Near-duplicates usually share it and must not count as separate examples."""
    words = codes[:, 1]
    return int(
        (words + 3 * np.roll(words, 1) + 5 * np.roll(words, 2)).min(initial=2**64 - 1)
    )


def _distinct_word_codes(codes: np.ndarray) -> np.ndarray:
    """Return the codes of a text's distinct words. A repeated word counts once; a stem counts once per word form."""
    return codes[np.unique(codes[:, 1], return_index=True)[1]].ravel()


def _fit(
    encoded_texts: list[np.ndarray], is_toxic: np.ndarray, window_words: int
) -> ToxicityModel:
    """Train the dictionaries and calibrate the model on out-of-fold compression savings."""
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            ZstdDictionaries(b"", b""), window_words, 1, np.array([0, 0, -10.0])
        )
    vocabularies = list(map(_distinct_word_codes, encoded_texts))
    folds = np.arange(len(is_toxic)) % CALIBRATION_FOLDS
    savings, labels = [], is_toxic[np.argsort(folds, kind="stable")]
    for fold in range(CALIBRATION_FOLDS):
        train_rows, test_rows = np.flatnonzero(folds != fold), np.flatnonzero(
            folds == fold
        )
        dictionaries = _train_dictionaries(
            [vocabularies[row] for row in train_rows], is_toxic[train_rows]
        )
        savings += _compression_savings(
            [encoded_texts[row] for row in test_rows], dictionaries, window_words
        )

    def calibrate(min_saving: int) -> tuple[float, int, np.ndarray]:
        features = _log_count_features(*_count_flagged(savings, min_saving))
        weights = fit_logistic(features, labels, RIDGE)
        margin = _log_odds(features, weights)
        return (
            np.logaddexp(0, np.where(labels, -margin, margin)).sum(),
            min_saving,
            weights,
        )

    # Pick the median near-optimal threshold: the lowest flags noise, and the highest misses new word forms.
    fits = list(map(calibrate, SAVINGS_TRIED))
    max_loss = min(loss for loss, _, _ in fits) + LOSS_TOLERANCE
    candidates = [
        (saving, weights) for loss, saving, weights in fits if loss <= max_loss
    ]
    min_saving, weights = candidates[(len(candidates) - 1) // 2]
    weights[-1] -= np.log(is_toxic.sum() / (~is_toxic).sum())
    return ToxicityModel(
        _train_dictionaries(vocabularies, is_toxic), window_words, min_saving, weights
    )


def _train_dictionaries(
    vocabularies: list[np.ndarray], is_toxic: np.ndarray
) -> ZstdDictionaries:
    """Build each class's dictionary from its discriminative codes, followed by the most frequent neutral codes."""
    codes, n_total = _count_codes(vocabularies)
    toxic_codes, toxic_counts = _count_codes(compress(vocabularies, is_toxic))
    n_toxic = np.zeros_like(n_total)
    n_toxic[np.searchsorted(codes, toxic_codes)] = toxic_counts
    prior = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    class_masks = _is_discriminative(n_toxic, n_total, prior), _is_discriminative(
        n_total - n_toxic, n_total, 1 - prior
    )
    neutral = np.flatnonzero(~class_masks[0] & ~class_masks[1])
    background = codes[
        neutral[np.argsort(n_total[neutral], kind="stable")[-BACKGROUND_CODES:]]
    ]
    return ZstdDictionaries(
        *(np.append(codes[mask], background).tobytes() for mask in class_masks)
    )


def _count_codes(vocabularies: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct codes in the vocabularies and their occurrence counts."""
    codes = np.concatenate([np.empty(0, np.uint64), *vocabularies])
    codes.sort()
    starts = group_starts(codes)
    return codes[starts], np.diff(starts, append=len(codes))


def _is_discriminative(
    class_counts: np.ndarray, total_counts: np.ndarray, class_prior: float
) -> np.ndarray:
    """Return a mask of codes at least `MIN_LIFT` times as frequent in the class and significant under a G-test.

    The significance threshold grows with the number of codes to correct for multiple comparisons.
    """
    other_counts = total_counts - class_counts
    g_statistic = sum(
        2 * count * np.log(np.maximum(count, 1) / (total_counts * prior))
        for count, prior in (
            (class_counts, class_prior),
            (other_counts, 1 - class_prior),
        )
    )
    has_min_lift = class_counts / class_prior >= MIN_LIFT * other_counts / (
        1 - class_prior
    )
    return has_min_lift & (
        g_statistic >= SURPRISE_PER_LOG_CODES * np.log1p(len(total_counts))
    )


def _compression_savings(
    encoded_texts: list[np.ndarray], dictionaries: ZstdDictionaries, window_words: int
) -> list[np.ndarray]:
    """Return the bytes the toxic dictionary saves over the ordinary one for each window of each text."""
    compress_toxic, compress_ordinary = (
        _build_compressor(content).compress for content in dictionaries
    )

    def compute_saving(codes: np.ndarray) -> int:
        window = codes.tobytes() + _PADDING
        return len(compress_ordinary(window)) - len(compress_toxic(window))

    return [
        np.array(
            [
                compute_saving(codes[start : start + window_words])
                for start in range(0, len(codes), window_words)
            ]
        )
        for codes in encoded_texts
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor whose search parameters do not depend on the dictionary size."""
    params = zstandard.ZstdCompressionParameters(
        window_log=20,
        hash_log=16,
        chain_log=16,
        search_log=3,
        min_match=6,
        strategy=zstandard.STRATEGY_GREEDY,
    )
    dictionary = zstandard.ZstdCompressionDict(
        _PADDING + content + _PADDING, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _count_flagged(
    savings: list[np.ndarray], min_saving: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.array([len(row) for row in savings]), np.array(
        [(row >= min_saving).sum() for row in savings]
    )


def _log_count_features(n_windows: np.ndarray, n_flagged: np.ndarray) -> np.ndarray:
    """Return log1p of both counts as features, so an isolated flagged window weighs less in a long text."""
    return np.log1p(np.column_stack([n_windows, n_flagged]))


def _log_odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return features @ weights[:-1] + weights[-1]
