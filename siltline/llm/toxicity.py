"""Toxicity scoring with a weighted k-nearest-neighbours (k-NN) classifier.

Toxic and non-toxic texts differ in only a few words, so neighbours over the full vocabulary would
just share a topic. The features are therefore the *markers* (words and stems associated with the
toxic label) plus one catch-all term for all other words. Texts are TF-IDF vectors over these terms,
and a block-max inverted index finds their exact nearest neighbours by cosine similarity. Votes are
weighted by distance and converted to probabilities by Platt scaling, fitted on leave-one-out votes.

The training set is capped at ``max_examples``, so the model can be sent to every executor and the
corpus is never shuffled. Document frequencies are computed over the full corpus.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from siltline.llm.block_max import BlockMaxIndex
from siltline.llm.corpus import select_texts, text_bytes
from siltline.llm.markers import (
    MarkerRule,
    Profile,
    select_markers,
    make_profiler,
    format_marker,
)
from siltline.llm.sampling import sample_by_hash
from siltline.llm.shingles import shingle_hashes
from siltline.operators.broadcast import broadcast_if_small
from siltline.operators.ranking import keep_first
from siltline.session import materialize

# Keeps the weight of an example at distance zero finite.
_DISTANCE_FLOOR = 0.01
_CACHED_PROFILES = 2**14
_MINHASH_SHINGLE_WORDS = 5

_PROFILE_SCHEMA = "struct<terms: array<int>, counts: array<long>>"
_PREDICTION_SCHEMA = """struct<score: double, markers: array<string>,
    evidence: array<struct<doc_id: long, similarity: double, toxic: double, votes: long>>>"""


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for the toxicity model.

    ``max_examples`` caps the training set; larger inputs are sampled by a hash of the ID.
    ``other_weight`` scales the catch-all term for non-marker words.
    """

    neighbours: int = 10
    max_examples: int = 50_000
    other_weight: float = 0.4
    markers: MarkerRule = MarkerRule()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: markers, an index of training examples and calibration parameters.

    Examples with identical profiles share one index entry, which records their minimum ID, total
    count and toxic count.
    """

    markers: Sequence[bytes]
    term_weights: np.ndarray
    index: BlockMaxIndex
    first_ids: np.ndarray
    sizes: np.ndarray
    toxic: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = -np.inf

    def vote(
        self, profile: Profile, held_out: tuple[int, int] = (-1, 0)
    ) -> tuple[float, list]:
        """Return the weighted toxic fraction of the nearest neighbours, and those neighbours.

        ``held_out`` is the (entry index, label) of one example to exclude.
        """
        vector = _vectorize_profile(profile, self.term_weights)
        entries, cosines = self.index.nearest(*vector, self.neighbours + 1)
        is_held_out = entries == held_out[0]
        counts = self.sizes[entries] - is_held_out
        toxic_counts = self.toxic[entries] - is_held_out * held_out[1]
        votes = np.diff(np.minimum(np.cumsum(counts), self.neighbours), prepend=0)
        toxic_rates, cosines = toxic_counts / np.maximum(counts, 1), np.minimum(
            cosines, 1
        )
        weights = votes * cosines / (1 - cosines + _DISTANCE_FLOOR)
        evidence = [
            {
                "doc_id": doc_id,
                "similarity": cosine,
                "toxic": toxic_rate,
                "votes": vote_count,
            }
            for doc_id, cosine, toxic_rate, vote_count in zip(
                self.first_ids[entries].tolist(),
                cosines.tolist(),
                toxic_rates.tolist(),
                votes.tolist(),
            )
            if vote_count
        ]
        return (
            float(weights @ toxic_rates / weights.sum()) if evidence else 0.0
        ), evidence

    def verdict(self, profile: Profile) -> dict:
        """Return a text's calibrated score, matched markers and contributing neighbours."""
        vote, evidence = self.vote(profile)
        return {
            "score": float(_logistic(self.slope * vote + self.intercept)),
            "markers": [format_marker(self.markers[term]) for term in profile[0][:-1]],
            "evidence": evidence,
        }


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on labelled documents. ``labels`` has ``doc_id`` and ``toxic`` (1 or 0).

    Null labels and labels without a matching document are ignored. A document with several labels
    is toxic if any of them is. Without toxic examples, the model scores everything as 0.
    """
    texts = select_texts(docs)
    examples = materialize(
        _sample_training_examples(texts, labels, settings.max_examples)
    )
    markers = select_markers(examples, settings.markers)
    profile_udf = _make_profile_udf(markers)

    doc_freqs = np.zeros(len(markers) + 1)
    terms_df = texts.select(F.explode_outer(profile_udf("text")["terms"]).alias("term"))
    for term, doc_count in terms_df.groupBy("term").count().collect():
        doc_freqs[term] = doc_count
    # Every text has the last (catch-all) term, so its frequency is the total document count.
    term_weights = 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs))
    term_weights[-1] *= settings.other_weight

    # Sorting by profile puts similar examples in the same block, which tightens its upper bound.
    entries = (
        examples.select("doc_id", "toxic", profile_udf("text").alias("profile"))
        .groupBy("profile.terms", "profile.counts")
        .agg(F.min("doc_id"), F.count("*"), F.sum("toxic"))
        .collect()
    )
    entries.sort()
    profiles = [(tuple(entry.terms), tuple(entry.counts)) for entry in entries]
    model = ToxicityModel(
        markers,
        term_weights,
        BlockMaxIndex(
            [_vectorize_profile(profile, term_weights) for profile in profiles],
            len(term_weights),
        ),
        *np.array([entry[2:] for entry in entries], np.int64).reshape(-1, 3).T,
        settings.neighbours,
    )
    return (
        _calibrate_model(docs.sparkSession, model, profiles)
        if model.toxic.any()
        else model
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``markers`` and ``evidence`` for each row.

    ``evidence`` lists the nearest neighbours, grouped by profile, with their ``doc_id``,
    ``similarity``, number of ``votes`` and ``toxic`` fraction. Similarity ties are broken by
    profile sort order. The score depends only on the text.

    Null or empty text is scored like any text without markers. Every row is scored in full,
    including duplicates and rows with a null ID. Other columns are ignored, and empty input gives
    empty output.
    """
    scored_df = docs.select(
        F.col("doc_id").cast("long"), _prediction_column(model).alias("verdict")
    )
    return scored_df.select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below the threshold, unchanged."""
    return docs.where(_prediction_column(model)["score"] < threshold)


def _vectorize_profile(
    profile: Profile, term_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    terms = np.array(profile[0])
    weights = (1 + np.log(profile[1])) * term_weights[terms]
    return terms, weights / np.linalg.norm(weights)


def _arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def _make_profile_udf(markers: Sequence[bytes]) -> Callable[[str], Column]:
    arrow_type = _arrow_type(_PROFILE_SCHEMA)

    @F.arrow_udf(_PROFILE_SCHEMA)
    def profile(texts: pa.Array) -> pa.Array:
        profiler = make_profiler(markers)
        return pa.array([profiler(text.as_py()) for text in texts], arrow_type)

    return profile


def _prediction_column(model: ToxicityModel) -> Column:
    arrow_type = _arrow_type(_PREDICTION_SCHEMA)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        profiler = make_profiler(model.markers)
        cached_predict = lru_cache(_CACHED_PROFILES)(model.verdict)
        for texts in batches:
            yield pa.array(
                [cached_predict(profiler(text.as_py())) for text in texts], arrow_type
            )

    return predict_batches(text_bytes())


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled texts, deduplicated by ID and then by MinHash and label.

    Without deduplication, repeated copies of a toxic text would turn all its words into markers.
    """
    valid_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(int(toxic) != 0) AS toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = broadcast_if_small(sample_by_hash(valid_labels, "doc_id", limit))
    labelled_df = keep_first(
        texts.join(sampled_labels, "doc_id"), ["doc_id"], [F.desc("text")]
    )
    hashed_df = labelled_df.withColumn(
        "family", F.arrow_udf(_minhashes, "long")("text")
    )
    return keep_first(
        hashed_df, ["family", "toxic"], [F.col("text"), F.col("doc_id")]
    ).drop("family")


def _minhashes(texts: pa.Array) -> pa.Array:
    """Return the MinHash of each text's shingles, which most of its near-duplicates share."""
    min_hashes = (
        min(shingle_hashes(text.as_py(), _MINHASH_SHINGLE_WORDS), default=0)
        for text in texts
    )
    return pa.array(np.fromiter(min_hashes, np.uint64).view(np.int64))


def _calibrate_model(
    spark: SparkSession, model: ToxicityModel, profiles: list[Profile]
) -> ToxicityModel:
    """Calibrate the model with Platt scaling on leave-one-out votes."""

    label_counts = np.column_stack([model.sizes - model.toxic, model.toxic])

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch["id"].to_numpy()
            row_indices, labels = np.nonzero(label_counts[entries])
            examples = zip(entries[row_indices], labels, strict=True)
            votes = [
                model.vote(profiles[entry], (entry, label))[0]
                for entry, label in examples
            ]
            counts = label_counts[entries[row_indices], labels]
            yield pa.record_batch({"vote": votes, "label": labels, "size": counts})

    votes_df = spark.range(len(profiles)).mapInArrow(
        score_leave_one_out, "vote double, label long, size long"
    )
    slope, intercept = _platt_scaling(*np.array(votes_df.collect()).T)
    return replace(model, slope=slope, intercept=intercept)


def _platt_scaling(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept by Newton's method. Label smoothing keeps both finite."""
    num_pos = weights @ labels
    num_neg = weights @ (1 - labels)
    targets = np.where(labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = _logistic(features @ coefficients)
        hessian = features.T * (
            weights * predicted * (1 - predicted)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (predicted - targets)))
        coefficients -= step / max(1, np.abs(step).max())
    return coefficients


def _logistic(value: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -value))
