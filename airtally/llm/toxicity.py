"""Weakly supervised toxicity scoring: labelling functions, a label model and a linear classifier."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from airtally.llm.arrays import counts_to_offsets, count_pairs
from airtally.llm.documents import select_keyed_texts, sanitize_text, unique_column_name
from airtally.llm.label_model import LabelModel, fit_label_model
from airtally.llm.logistic import SparseRows, fit_logistic, sigmoid
from airtally.llm.runtime import Columns, map_slices, row_function
from airtally.llm.sampling import is_sampled
from airtally.llm.storage import frees_scratch, store
from airtally.llm.terms import BagOfWords, telling_terms
from airtally.llm.voters import STYLE_LABELLING_FUNCTIONS, Voters
from airtally.llm.words import shingle_sets

LABELLED_ROWS = 20_000
UNLABELLED_ROWS = 20_000
TOXICITY_THRESHOLD = 0.5
# Vote pattern counts are collected to the driver, and n functions can produce 2 ** n patterns.
MAX_LABELLING_FUNCTIONS = 20

# Under the prior, a text is non-toxic unless a content-based labelling function fires.
_PRIOR_BIAS, _PRIOR_VOTE = -3.0, 3.5
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts classifier features: text length, abusive word count and density, votes and terms."""

    voters: Voters
    terms: list[str]

    def prior(self) -> np.ndarray:
        """Return the prior weights that regularization shrinks towards."""
        vote_weights = [
            _PRIOR_VOTE * (name not in STYLE_LABELLING_FUNCTIONS)
            for name in self.voters.names
        ]
        return np.array([_PRIOR_BIAS, 0, 0, 0, *vote_weights, *[0] * len(self.terms)])

    def of(self, texts: pa.Array) -> SparseRows:
        """Build a sparse feature matrix with one row per text."""
        bags = BagOfWords(texts)
        votes, abuse_counts = self.voters.poll(bags)
        log_length = np.log1p(bags.lengths / 100)
        log_density = np.log1p(100 * abuse_counts / (bags.lengths + 50))
        dense = np.column_stack(
            [
                np.ones(len(texts)),
                log_length,
                np.log1p(abuse_counts),
                log_density,
                votes,
            ]
        )
        sparse = SparseRows.of(dense)
        entry_idx, term_idx = bags.matches(self.terms)
        row_idx, term_idx, _ = count_pairs(bags.rows[entry_idx], term_idx)
        return SparseRows(
            len(texts),
            np.append(sparse.rows, row_idx),
            np.append(sparse.columns, dense.shape[1] + term_idx),
            np.append(sparse.values, np.ones(len(row_idx))),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier and the label model used to train it. Can be pickled for reuse."""

    features: FeatureExtractor
    weights: np.ndarray
    label_model: LabelModel

    def voter_accuracies(self) -> dict[str, float]:
        """Return each labelling function's estimated accuracy when it fires; 0.5 if it never did."""
        return dict(
            zip(self.features.voters.names, self.label_model.accuracies.tolist())
        )

    def with_scores(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that each document's full `text` is toxic. No other column is read.

        Null text is treated as empty. All rows and columns are preserved, except that an existing
        `output_col` is overwritten. Does not trigger a shuffle.
        """
        prediction = row_function(
            docs.sparkSession, self._score, "score double", sanitize_text("text")
        )
        return docs.withColumn(output_col, prediction["score"])

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Keep the rows that score below the threshold, preserving all columns."""
        score_col = unique_column_name(docs, "score")
        return (
            self.with_scores(docs, score_col)
            .where(col(score_col) < threshold)
            .drop(score_col)
        )

    def _score(self, rows: pa.RecordBatch) -> Columns:
        return {"score": sigmoid(self.features.of(rows["text"]).times(self.weights))}


@frees_scratch
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Voters | None = None,
    *,
    labelled_rows: int = LABELLED_ROWS,
    unlabelled_rows: int = UNLABELLED_ROWS,
) -> ToxicityModel:
    """Fit a toxicity model. `labels` (`doc_id`, `toxic` 0 or 1) is optional and may be partial.

    1. Terms that discriminate labelled toxic texts from the rest become two additional lexicons.
    2. All labelling functions are applied to every document. The label model estimates their
       accuracies and dependencies from the vote pattern counts.
    3. A logistic regression is fitted to the posterior labels, using the votes and additional terms.

    Steps 1 and 3 use a sample of at most `labelled_rows` labelled and about `unlabelled_rows` other
    documents, with most near-duplicates removed. Step 3 is capped at the sum of the two limits.

    Labels with a null id, a null value or no matching document are ignored, and conflicting labels
    are averaged. Null text is treated as empty. If the corpus is empty, the model scores a text as
    toxic when a content-based labelling function fires.
    """
    voters = voters or Voters()
    texts = select_keyed_texts(docs)
    sample = _build_training_sample(texts, labels, labelled_rows, unlabelled_rows)
    labelled = sample.where(col("target").isNotNull())

    learnt_terms = telling_terms(labelled)
    voters = voters.with_lexicons(
        learnt_words=[term for term in learnt_terms if not term.endswith("*")],
        learnt_stems=[term for term in learnt_terms if term.endswith("*")],
    )
    label_model = _train_label_model(
        voters, texts.select("text").unionByName(labelled, True)
    )

    fill_labels = partial(
        _fill_posterior_labels, voters=voters, label_model=label_model
    )
    training_data = store(
        map_slices(sample, fill_labels, "text string, target double"),
        "posterior-labels",
    )
    extractor = FeatureExtractor(
        voters, sorted({*voters.terms, *telling_terms(training_data)})
    )
    weights = _train_classifier(
        training_data, extractor, labelled_rows + unlabelled_rows
    )
    return ToxicityModel(extractor, weights, label_model)


def _build_training_sample(
    texts: DataFrame, labels: DataFrame | None, labelled_rows: int, unlabelled_rows: int
) -> DataFrame:
    """Sample `text` and `target` (null if unlabelled), deduplicated on MinHash and target."""
    if labels is None:
        with_targets = texts.withColumn("target", lit(None).cast("double"))
    else:
        doc_labels = (
            labels.select(col("doc_id").cast("long"), col("toxic").cast("double"))
            .dropna()
            .groupBy("doc_id")
            .agg(avg("toxic").alias("target"))
        )
        sampled_labels = doc_labels.where(
            is_sampled(doc_labels, labelled_rows, "doc_id")
        )
        capped_labels = sampled_labels.orderBy(xxhash64("doc_id")).limit(labelled_rows)
        with_targets = texts.join(broadcast(capped_labels), "doc_id", "left")

    in_sample = col("target").isNotNull() | is_sampled(
        texts, unlabelled_rows, "text_hash"
    )
    sample = map_slices(
        with_targets.where(in_sample).select("text", "target"),
        _with_min_shingle,
        "text string, target double, shingle long",
    )
    deduplicated = sample.groupBy("shingle", "target").agg(F.min("text").alias("text"))
    return store(deduplicated.select("text", "target"), "training-sample")


def _train_label_model(voters: Voters, rows: DataFrame) -> LabelModel:
    if len(voters.names) > MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"There are {len(voters.names)} voters; merge them into {MAX_LABELLING_FUNCTIONS}"
        )
    bit_masks = 1 << np.arange(len(voters.names))

    def encode_votes(batch: pa.RecordBatch) -> Columns:
        return {
            "pattern": voters.poll(BagOfWords(batch["text"]))[0] @ bit_masks,
            "target": batch["target"],
        }

    patterns = map_slices(rows, encode_votes, "pattern long, target double").groupBy(
        "pattern", "target"
    )
    pattern_counts = (
        patterns.count()
        .toArrow()
        .sort_by([("pattern", "ascending"), ("target", "ascending")])
    )
    return fit_label_model(
        pattern_counts["pattern"].to_numpy()[:, None] & bit_masks > 0,
        pattern_counts["count"].to_numpy(),
        pattern_counts["target"].to_numpy(),
        ~np.isin(voters.names, STYLE_LABELLING_FUNCTIONS),
    )


def _train_classifier(
    training_data: DataFrame, extractor: FeatureExtractor, max_rows: int
) -> np.ndarray:
    def extract_features(rows: pa.RecordBatch) -> Columns:
        matrix = extractor.of(rows["text"])
        order = np.argsort(matrix.rows, kind="stable")
        offsets = counts_to_offsets(np.bincount(matrix.rows))
        return {
            "target": rows["target"],
            "columns": pa.ListArray.from_arrays(offsets, matrix.columns[order]),
            "values": pa.ListArray.from_arrays(offsets, matrix.values[order]),
        }

    features = map_slices(
        training_data,
        extract_features,
        "target double, columns array<int>, values array<double>",
    )
    table = features.orderBy(xxhash64(*features.columns)).limit(max_rows).toArrow()
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    coo_arrays = columns.value_parent_indices(), columns.flatten(), values.flatten()
    matrix = SparseRows(table.num_rows, *(array.to_numpy() for array in coo_arrays))
    return fit_logistic(
        matrix, table["target"].to_numpy(), extractor.prior(), _L2_PENALTY
    )


def _with_min_shingle(rows: pa.RecordBatch) -> Columns:
    shingles = shingle_sets(rows["text"], 3)
    min_hashes = np.zeros(rows.num_rows, np.uint64)
    min_hashes[shingles.sizes > 0] = shingles.hashes[
        counts_to_offsets(shingles.sizes)[:-1][shingles.sizes > 0]
    ]
    return {
        "text": rows["text"],
        "target": rows["target"],
        "shingle": min_hashes.view(np.int64),
    }


def _fill_posterior_labels(
    rows: pa.RecordBatch, voters: Voters, label_model: LabelModel
) -> Columns:
    votes, _ = voters.poll(BagOfWords(rows["text"]))
    return {
        "text": rows["text"],
        "target": rows["target"].fill_null(pa.array(label_model.posterior(votes))),
    }
