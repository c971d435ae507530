"""A weakly supervised text quality classifier that needs no manual labels.

Heuristic labeling functions vote on every document. Expectation-maximisation estimates each function's accuracy
from their agreement (Dawid and Skene, 1979) and converts the votes to a probability. These soft labels train a
logistic regression on hashed words and word shapes, which also scores texts on which all functions abstain.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode_outer,
    posexplode,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructType

from firmpulse.llm.batches import (
    Batches,
    to_utf8_bytes,
    to_list_array,
    to_struct_array,
    map_texts,
    run_start_mask,
    split_text_batches,
)
from firmpulse.llm.documents import select_texts
from firmpulse.llm.words import (
    CASE_SENSITIVE_TABLE,
    ODD_MULTIPLIER,
    LOWERCASE_ALNUM_TABLE,
    TokenizedTexts,
    count_by_group,
    mix64,
    hash_to_bucket,
)
from firmpulse.operators.partitions import prepare_for_python_udf
from firmpulse.sources.scratch import materialize, scratch_block

MAX_TRAINING_TEXTS = 20_000
MIN_SCORE = 0.5
GOOD, SILENT, BAD = 1, 0, -1

# A word is abusive if it occurs in at least this many texts and at least this fraction of them is labelled toxic.
_MIN_TOXIC_TEXTS, _MIN_TOXIC_SHARE = 3, 0.95
# A text is abusive if it, or any passage in it, reaches both this count and this fraction of abusive words.
_MIN_INSULTS, _MIN_INSULT_SHARE = 2, 0.004

_FEATURE_BITS = 16
_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _BLANK = range(6)
# Label model priors, and their weight as a pseudo-count of documents.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.35
_PRIOR_WEIGHT = 20
# Short texts carry little evidence, so every score is smoothed with this many average pseudo-words.
_PRIOR_WORDS = 4


@dataclass(frozen=True)
class LabelingFunction:
    """A threshold rule on one statistic from :func:`compute_text_statistics`.

    Votes ``GOOD`` up to the ``good`` threshold and ``BAD`` from the ``bad`` threshold, and abstains in between.
    """

    statistic: str
    good: float
    bad: float
    min_words: int = 4

    def vote(self, statistics: dict[str, np.ndarray]) -> np.ndarray:
        scaled_value = (statistics[self.statistic] - self.good) / (self.bad - self.good)
        return np.select(
            [
                statistics["n_words"] < self.min_words,
                scaled_value <= 0,
                scaled_value >= 1,
            ],
            [SILENT, GOOD, BAD],
        )


LABELING_FUNCTIONS = (
    LabelingFunction("letter_share", good=0.88, bad=0.72),
    LabelingFunction("symbol_share", good=0.03, bad=0.07),
    LabelingFunction("capital_share", good=0.2, bad=0.45),
    LabelingFunction("plain_word_share", good=0.8, bad=0.65),
    LabelingFunction("symbol_ending_share", good=0.08, bad=0.2),
    LabelingFunction("letterless_word_share", good=0.12, bad=0.25, min_words=12),
    LabelingFunction("stutter_share", good=0.1, bad=0.3, min_words=8),
    LabelingFunction("echo_share", good=0.1, bad=0.25, min_words=8),
    LabelingFunction("repeated_pair_share", good=0.25, bad=0.5, min_words=12),
    LabelingFunction("top_word_share", good=0.15, bad=0.25, min_words=30),
    LabelingFunction("mean_word_bytes", good=12, bad=25),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each labeling function's accuracy on good and on bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        return np.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good for each row of votes. Abstentions are ignored."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        log_likelihood_ratio = (votes == GOOD) @ good_vote_weights + (
            votes == BAD
        ) @ bad_vote_weights
        return _sigmoid(self.prior_log_odds + log_likelihood_ratio)

    @staticmethod
    def fit(
        votes: np.ndarray, counts: np.ndarray, max_iter: int = 1000
    ) -> "LabelModel":
        """Fit by expectation-maximisation on the distinct rows of ``votes``, weighted by ``counts``."""

        def smoothed_rate(
            successes: np.ndarray, trials: np.ndarray, prior: float
        ) -> np.ndarray:
            return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)

        good_counts = bad_counts = np.zeros(len(counts))
        for _ in range(max_iter):
            model = LabelModel(
                float(
                    smoothed_rate(
                        good_counts.sum(),
                        good_counts.sum() + bad_counts.sum(),
                        _PRIOR_GOOD_SHARE,
                    )
                ),
                smoothed_rate(
                    good_counts @ (votes == GOOD),
                    good_counts @ (votes != SILENT),
                    _PRIOR_ON_GOOD,
                ),
                smoothed_rate(
                    bad_counts @ (votes == BAD),
                    bad_counts @ (votes != SILENT),
                    _PRIOR_ON_BAD,
                ),
            )
            prev_good_counts = good_counts
            good_counts = counts * model.posterior(votes)
            bad_counts = counts - good_counts
            if np.allclose(good_counts, prev_good_counts, rtol=1e-9, atol=1e-9):
                break
        return model


@dataclass(frozen=True)
class QualityModel:
    """The parameters learned by :func:`fit_quality_model`. Model size is independent of the corpus."""

    labellers: Sequence[LabelingFunction]
    label_model: LabelModel
    weights: np.ndarray
    intercept: float


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_training_texts: int = MAX_TRAINING_TEXTS,
) -> QualityModel:
    """Fit the label model on all texts, and train the classifier on at most ``max_training_texts`` of them.

    Texts are deduplicated, and those with the smallest hashes form the training sample. Texts without words
    are excluded. If there is no training data, the model gives every text the prior score.
    """
    spark = docs.sparkSession
    texts = select_texts(docs).select(xxhash64("text").alias("lot"), "text")
    with scratch_block(spark):
        votes_df = texts.select(
            "lot",
            map_texts(
                "text", partial(_serialize_votes, labellers=labellers), "binary"
            ).alias("ballot"),
        )
        votes_df = materialize(votes_df.distinct()).dropna()
        # Safe to collect: there are at most 3 ** len(labellers) distinct vote patterns.
        pattern_counts = votes_df.groupBy("ballot").count().toArrow().sort_by("ballot")
        votes = np.frombuffer(
            b"".join(pattern_counts["ballot"].to_pylist()), np.int8
        ).reshape(-1, len(labellers))
        label_model = LabelModel.fit(votes, pattern_counts["count"].to_numpy())
        if len(votes) == 0:
            return QualityModel(
                labellers,
                label_model,
                np.zeros(2**_FEATURE_BITS),
                label_model.prior_log_odds,
            )

        max_sample_hash = (
            votes_df.orderBy("lot")
            .limit(max_training_texts)
            .agg(F.max("lot"))
            .first()[0]
        )
        sample_df = (
            texts.filter(col("lot") <= max_sample_hash)
            .distinct()
            .repartition(spark.sparkContext.defaultParallelism)
        )
        schema = StructType().add("features", VectorUDT()).add("good", DoubleType())
        examples_df = materialize(
            sample_df.mapInArrow(
                partial(
                    _build_training_examples, labellers=labellers, model=label_model
                ),
                schema,
            )
        )
        # Expand each soft label into two examples, one per class, whose weights sum to one.
        weighted_df = examples_df.select(
            "features",
            posexplode(array(1 - col("good"), "good")).alias("label", "weight"),
        )
        classifier = LogisticRegression(
            weightCol="weight", regParam=0.005, elasticNetParam=1, maxIter=25
        ).fit(weighted_df)
        return QualityModel(
            labellers,
            label_model,
            classifier.coefficients.toArray(),
            classifier.intercept,
        )


def learn_abusive_words(
    docs: DataFrame, labels_df: DataFrame, max_training_texts: int = MAX_TRAINING_TEXTS
) -> list[str]:
    """Return the words, in any language, that are predictive of the ``toxic`` label in ``labels_df``.

    Abusive text can be well written, so the labeling functions cannot detect it. At most ``max_training_texts``
    labelled documents are used, sampled by the hash of ``doc_id``. Null labels are ignored, and a document with
    several labels is toxic if any of them is.
    """
    doc_labels_df = (
        labels_df.select("doc_id", col("toxic").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic"))
    )
    sample_df = (
        doc_labels_df.toDF("doc_id", "toxic")
        .orderBy(xxhash64("doc_id"))
        .limit(max_training_texts)
    )
    examples_df = (
        select_texts(docs)
        .join(broadcast(sample_df), "doc_id")
        .select("text", "toxic")
        .distinct()
    )

    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        normalized = (
            text.translate(LOWERCASE_ALNUM_TABLE).decode(errors="replace")
            for text in to_utf8_bytes(texts)
        )
        return pa.array(
            [list(set(text.split(" ")) - {""}) for text in normalized],
            pa.list_(pa.string()),
        )

    words_df = examples_df.select(
        explode_outer(map_texts("text", extract_distinct_words, "array<string>")).alias(
            "word"
        ),
        "toxic",
    )
    is_abusive = (count("word") >= _MIN_TOXIC_TEXTS) & (
        avg("toxic") >= _MIN_TOXIC_SHARE
    )
    abusive_df = (
        words_df.groupBy("word")
        .agg(is_abusive.alias("is_abusive"))
        .filter("is_abusive")
    )
    return sorted(row.word for row in abusive_df.collect())


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = MIN_SCORE,
    abusive_words: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id`` and the quality scores of ``text`` for every row, including duplicates and null ids.

    ``weak_label`` and ``score`` are the probabilities that the text is good according to the label model and the
    classifier; both are zero for null text and text without words. ``abusive`` flags any text with a passage in
    which ``abusive_words`` recur, regardless of its length or quality. ``keep`` is true if ``score`` is at least
    ``min_score`` and the text is not abusive.
    """
    verdict = _build_quality_verdict(docs, model, min_score, abusive_words)
    return (
        select_texts(docs)
        .select("doc_id", verdict.alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = MIN_SCORE,
    abusive_words: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``keep``, with all their columns."""
    return prepare_for_python_udf(docs).filter(
        _build_quality_verdict(docs, model, min_score, abusive_words)["keep"]
    )


def compute_text_statistics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute the per-text statistics used by labeling functions. Non-ASCII characters count as lowercase letters."""
    n_texts = len(words.counts)
    byte_classes = np.frombuffer(words.folded.translate(_BYTE_CLASSES), np.uint8)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_starts))

    def word_share(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.text[mask], minlength=n_texts) / words.counts.clip(1)

    n_word_bytes = np.bincount(words.text, words.ends - words.starts, n_texts)
    n_letters = n_word_bytes - count_bytes((byte_classes > _UPPER) & words.inside)
    has_letter = np.logical_or.reduceat(byte_classes <= _UPPER, words.starts)
    last_byte_class = byte_classes[words.ends - 1]
    top_word_count = np.zeros(n_texts, np.int64)
    text_idx, _, occurrences = count_by_group(
        words.text, hash_to_bucket(words.hashes, 40), 40
    )
    np.maximum.at(top_word_count, text_idx, occurrences)
    has_previous = ~run_start_mask(words.text)
    bigram_hashes = (np.roll(words.hashes, 1) * ODD_MULTIPLIER + words.hashes)[
        has_previous
    ]
    text_idx, _, occurrences = count_by_group(
        words.text[has_previous], hash_to_bucket(bigram_hashes, 40), 40
    )
    return {
        "n_words": words.counts,
        "mean_word_bytes": n_word_bytes / words.counts.clip(1),
        "letter_share": n_letters / n_word_bytes.clip(1),
        "symbol_share": count_bytes(byte_classes == _SYMBOL) / n_word_bytes.clip(1),
        "capital_share": count_bytes(byte_classes == _UPPER) / n_letters.clip(1),
        "plain_word_share": word_share(
            (byte_classes[words.starts] <= _UPPER) & (last_byte_class != _SYMBOL)
        ),
        "symbol_ending_share": word_share(last_byte_class == _SYMBOL),
        "letterless_word_share": word_share(~has_letter),
        "stutter_share": word_share(_repeated_word_mask(words, 1)),
        "echo_share": word_share(_repeated_word_mask(words, 2)),
        "repeated_pair_share": np.bincount(text_idx, occurrences - 1, n_texts)
        / words.counts.clip(1),
        "top_word_share": top_word_count / words.counts.clip(1),
    }


def _classify_byte(byte: int) -> int:
    char_classes = {
        string.ascii_lowercase: _LOWER,
        string.ascii_uppercase: _UPPER,
        string.digits: _DIGIT,
    }
    char_classes |= {".,:;?'\"()-": _PUNCTUATION, " ": _BLANK}
    return next(
        (
            char_class
            for chars, char_class in char_classes.items()
            if chr(byte) in chars
        ),
        _SYMBOL if byte < 128 else _LOWER,
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _repeated_word_mask(words: TokenizedTexts, lag: int) -> np.ndarray:
    """Return a mask of the words that equal the word ``lag`` positions earlier in the same text."""
    in_same_text = np.arange(len(words.text)) - lag >= words.bounds[words.text]
    return in_same_text & (words.hashes == np.roll(words.hashes, lag))


def _compute_label_matrix(
    words: TokenizedTexts, labellers: Sequence[LabelingFunction]
) -> np.ndarray:
    statistics = compute_text_statistics(words)
    return np.stack([labeller.vote(statistics) for labeller in labellers], 1).astype(
        np.int8
    )


def _serialize_votes(
    texts: pa.Array, labellers: Sequence[LabelingFunction]
) -> pa.Array:
    words = TokenizedTexts(to_utf8_bytes(texts), CASE_SENSITIVE_TABLE)
    return pa.array(
        [row.tobytes() for row in _compute_label_matrix(words, labellers)],
        pa.binary(),
        mask=words.counts == 0,
    )


def _extract_features(words: TokenizedTexts) -> np.ndarray:
    """Return two hashed feature indices per word: one for the word, one for its shape and repetition flags."""
    byte_classes = np.frombuffer(words.folded.translate(_BYTE_CLASSES), np.uint8)
    shape_fields = (
        byte_classes[words.starts],
        byte_classes[words.ends - 2],
        byte_classes[words.ends - 1],
        _repeated_word_mask(words, 1),
        _repeated_word_mask(words, 2),
    )
    shape = sum(
        field.astype(np.uint16) << 3 * i for i, field in enumerate(shape_fields)
    )
    return hash_to_bucket(
        np.stack([words.hashes, mix64(~shape.astype(np.uint64))]), _FEATURE_BITS
    )


def _build_training_examples(
    batches: Batches, labellers: Sequence[LabelingFunction], model: LabelModel
) -> Batches:
    """Yield sparse vectors of feature counts normalized by word count, with the probability that each text is good."""
    for batch in split_text_batches(batches):
        words = TokenizedTexts(to_utf8_bytes(batch["text"]), CASE_SENSITIVE_TABLE)
        text_idx, feature_idx, counts = count_by_group(
            np.tile(words.text, 2), _extract_features(words).ravel(), _FEATURE_BITS
        )
        sizes = np.bincount(text_idx, minlength=len(batch))
        vectors = to_struct_array(
            type=np.zeros(len(batch), np.int8),
            size=np.full(len(batch), 2**_FEATURE_BITS, np.int32),
            indices=to_list_array(sizes, feature_idx.astype(np.int32)),
            values=to_list_array(sizes, counts / words.counts[text_idx]),
        )
        soft_labels = model.posterior(_compute_label_matrix(words, labellers)).clip(
            1e-6, 1 - 1e-6
        )
        yield pa.record_batch({"features": vectors, "good": soft_labels})


def _has_abusive_passage(
    words: TokenizedTexts, abusive_hashes: np.ndarray
) -> np.ndarray:
    """Flag texts whose abusive words reach the count and density thresholds, overall or in any contiguous span."""
    match_positions = np.flatnonzero(np.isin(words.hashes, abusive_hashes))
    n_matches = np.bincount(words.text[match_positions], minlength=len(words.counts))
    is_abusive = n_matches >= np.maximum(_MIN_INSULTS, _MIN_INSULT_SHARE * words.counts)
    span_ends = match_positions[_MIN_INSULTS - 1 :]
    span_starts = match_positions[: len(span_ends)]
    is_dense = (words.text[span_starts] == words.text[span_ends]) & (
        _MIN_INSULT_SHARE * (span_ends - span_starts + 1) <= _MIN_INSULTS
    )
    is_abusive[words.text[span_starts[is_dense]]] = True
    return is_abusive


def _build_quality_verdict(
    docs: DataFrame, model: QualityModel, min_score: float, abusive_words: Sequence[str]
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    abusive_hashes = TokenizedTexts([word.encode() for word in abusive_words]).hashes

    def score_batch(texts: pa.Array) -> pa.Array:
        fitted_model = broadcast_model.value
        raw_texts = to_utf8_bytes(texts)
        words = TokenizedTexts(raw_texts, CASE_SENSITIVE_TABLE)
        normalized_words = TokenizedTexts(raw_texts)
        has_words = words.counts > 0
        weak_label = (
            fitted_model.label_model.posterior(
                _compute_label_matrix(words, fitted_model.labellers)
            )
            * has_words
        )
        weight_sum = np.bincount(
            words.text,
            fitted_model.weights[_extract_features(words)].sum(0),
            len(raw_texts),
        )
        log_odds_sum = (
            fitted_model.intercept * words.counts
            + weight_sum
            + _PRIOR_WORDS * fitted_model.label_model.prior_log_odds
        )
        score = _sigmoid(log_odds_sum / (words.counts + _PRIOR_WORDS)) * has_words
        is_abusive = _has_abusive_passage(normalized_words, abusive_hashes)
        return to_struct_array(
            weak_label=weak_label,
            score=score,
            abusive=is_abusive,
            keep=(score >= min_score) & ~is_abusive,
        )

    return map_texts(
        "text",
        score_batch,
        "weak_label double, score double, abusive boolean, keep boolean",
    )
