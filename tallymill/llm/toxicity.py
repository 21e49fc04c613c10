"""Toxicity scoring with a k-nearest-neighbour classifier.

Each text is represented as a TF-IDF vector over all its words. Its exact nearest labelled examples by cosine similarity
are retrieved from a block-max inverted index, and their votes are weighted by squared similarity. Platt scaling, fitted
on the examples' leave-one-out votes, converts the toxic vote share into a probability.

With plain TF-IDF, the nearest neighbours are mostly texts in the same language or on the same topic. Each term weight
therefore includes a supervised factor, which is highest for terms with a strong and statistically significant
association with toxic texts. No term has zero weight.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.llm.batches import (
    Columns,
    iter_chunks,
    to_list_array,
    map_chunks,
    map_partitions,
    lengths_to_offsets,
)
from tallymill.llm.block_max import BlockMaxIndex, Query
from tallymill.llm.frames import prepare_lookup_table, select_texts
from tallymill.llm.words import (
    AlphanumericTokenizer,
    TokenizedTexts,
    find_sorted_indices,
)
from tallymill.runtime.scratch import materialize, scratch_scope

_MAX_POSTINGS = 20_000_000
_BAGS_SCHEMA = "doc_id long, toxic boolean, words array<long>, counts array<int>"
_SCORES_SCHEMA = """doc_id long, score double, vote_share double, cue_words array<string>,
    neighbours array<struct<example_id long, similarity double, toxic boolean>>"""

BagOfWords = tuple[np.ndarray, np.ndarray]
"""The sorted hashes of a text's distinct words, and their counts."""


@dataclass(frozen=True)
class TrainingConfig:
    """The training set size limit and model hyperparameters.

    Training uses at most ``max_examples`` labelled rows, sampled by id hash and balanced across the two classes as far
    as possible. Every word of every example is indexed, so scoring time grows with the number of examples.

    A term's weight is ``idf * (neutral_weight + bias)``, where its toxicity bias ranges from 0 to 1. The bias is halved
    at a G statistic of ``half_evidence`` (15.1 is p < 0.0001) and decays below that; infinity gives plain TF-IDF.
    ``abstention`` is the weight of a constant non-toxic vote, which outweighs distant neighbours.
    """

    max_examples: int = 2000
    neighbours: int = 15
    neutral_weight: float = 0.1
    half_evidence: float = 15.1
    abstention: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted vocabulary hashes, term biases and weights, indexed examples and calibration parameters.

    ``leans`` (the toxicity biases) and ``weights`` each have one extra trailing entry for out-of-vocabulary words.
    """

    fitting: TrainingConfig
    vocabulary: np.ndarray
    leans: np.ndarray
    weights: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_is_toxic: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    def query(self, terms: np.ndarray, counts: np.ndarray) -> Query:
        """Build an index query from a text's L2-normalized vector. Term -1 denotes an out-of-vocabulary word."""
        weights = (1 + np.log(counts)) * self.weights[terms]
        in_vocabulary = terms >= 0
        return terms[in_vocabulary], weights[in_vocabulary] / np.sqrt(weights @ weights)

    def toxic_share(self, examples: np.ndarray, cosines: np.ndarray) -> float:
        votes = cosines**2
        return (
            votes
            @ self.example_is_toxic[examples]
            / (votes.sum() + self.fitting.abstention or 1)
        )


@scratch_scope()
def fit_toxicity(
    docs: DataFrame, labels: DataFrame, fitting: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on ``labels`` (``doc_id``, ``toxic`` as 0 or 1) and their texts. Document frequencies use all ``docs``.

    Labels that are null or have no matching document are ignored. A text with several labels becomes one example, which
    is toxic if at least half of its labels are. Long texts are not truncated; if the index would be too large to
    broadcast, a ``ValueError`` is raised and ``max_examples`` must be lowered. With no toxic examples, every text gets
    the same low score. With empty tables, every text scores 0.5.
    """
    texts = select_texts(docs)
    tokenizer = AlphanumericTokenizer()
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    sample = prepare_lookup_table(_sample_balanced(valid_labels, fitting.max_examples))
    label_aggs = alias_columns(doc_id="min(doc_id)", toxic="avg(int(toxic)) >= 0.5")
    examples = texts.join(sample, "doc_id").groupBy("text").agg(*label_aggs)
    bags = materialize(
        map_chunks(examples, partial(_bag_columns, tokenizer), _BAGS_SCHEMA)
    )
    if (bags.agg(F.sum(F.size("words"))).first()[0] or 0) > _MAX_POSTINGS:
        raise ValueError(
            f"the examples have over {_MAX_POSTINGS} distinct words in all; lower max_examples"
        )
    table = bags.toArrow().sort_by("doc_id")
    vocabulary = np.unique(
        table["words"].combine_chunks().flatten().to_numpy().view(np.uint64)
    )
    model = _build_indexed_model(
        table, vocabulary, _compute_idf(texts, tokenizer, vocabulary), fitting
    )

    votes = map_partitions(
        bags, partial(_leave_one_out_votes, model), "share double, toxic boolean"
    ).toArrow()
    shares, is_toxic = (column.to_numpy() for column in votes.sort_by("share").columns)
    # Calibration is fitted on a balanced sample, so correct the intercept for the class prior of the full label set.
    label_counts, sample_counts = (
        dict(df.groupBy("toxic").count().collect()) for df in (valid_labels, sample)
    )
    toxic_weight, clean_weight = (
        label_counts.get(label, 1) / sample_counts.get(label, 1)
        for label in (True, False)
    )
    slope, intercept = fit_platt_scaling(shares, is_toxic, np.ones(len(shares)))
    return replace(
        model,
        slope=slope,
        intercept=intercept + float(np.log(toxic_weight / clean_weight)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and supporting evidence.

    The evidence is the toxic ``vote_share``, the ``cue_words`` with a toxicity bias of at least 0.5, and the
    ``neighbours`` (``example_id``, ``similarity``, ``toxic``), nearest first with ties broken by id. The score depends
    only on the text, which is never truncated. A text that shares no words with any example, such as a null or empty
    one, has no neighbours and a vote share of 0. Null and duplicate ids pass through, and empty input returns no rows.
    """
    return map_chunks(
        select_texts(docs),
        partial(_score_chunk, model, AlphanumericTokenizer()),
        _SCORES_SCHEMA,
    )


def _sample_balanced(labels: DataFrame, limit: int) -> DataFrame:
    id_hash = F.xxhash64("doc_id")
    toxic, clean = (
        labels.filter(F.col("toxic") == label).orderBy(id_hash).limit(limit)
        for label in (True, False)
    )
    ranked = toxic.union(clean).withColumn(
        "turn", F.row_number().over(Window.partitionBy("toxic").orderBy(id_hash))
    )
    return ranked.orderBy("turn", "toxic").limit(limit).drop("turn")


def _to_bags_of_words(words: TokenizedTexts) -> list[BagOfWords]:
    return [
        np.unique(words.hashes[start:stop], return_counts=True)
        for start, stop in pairwise(words.offsets.tolist())
    ]


def _bag_columns(split: AlphanumericTokenizer, chunk: pa.RecordBatch) -> Columns:
    hashes, counts = zip(*_to_bags_of_words(split(chunk["text"].to_pylist())))
    words = [doc_hashes.view(np.int64) for doc_hashes in hashes]
    return {
        "doc_id": chunk["doc_id"],
        "toxic": chunk["toxic"],
        "words": words,
        "counts": counts,
    }


def _compute_idf(
    texts: DataFrame, split: AlphanumericTokenizer, vocabulary: np.ndarray
) -> np.ndarray:
    """Compute the smoothed IDF of each term, plus a final entry for out-of-vocabulary words (document frequency 1).

    Out-of-vocabulary words contribute to a vector's norm but not to dot products, so they do not change which examples
    are nearest.
    """

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for chunk in iter_chunks(batches):
            for hashes, _ in _to_bags_of_words(split(chunk["text"].to_pylist())):
                counts[np.append(find_sorted_indices(vocabulary, hashes), -1)] += 1
        yield {"term": np.flatnonzero(counts), "texts": counts[counts > 0]}

    partial_counts = map_partitions(
        texts, count_doc_frequencies, "term long, texts long"
    )
    totals = (
        partial_counts.groupBy("term").agg(*alias_columns(texts="sum(texts)")).toArrow()
    )
    *doc_frequencies, n_texts = np.bincount(
        totals["term"].to_numpy(), totals["texts"].to_numpy(), len(vocabulary) + 1
    )
    return 1 + np.log((1 + n_texts) / (1 + np.array([*doc_frequencies, 1])))


def _compute_toxicity_bias(
    terms: np.ndarray, in_toxic: np.ndarray, toxic_share: float, half_evidence: float
) -> np.ndarray:
    """Compute how far each term's toxic rate exceeds the base rate, weighted by G-test significance."""
    toxic_counts = np.bincount(terms, in_toxic)
    total_counts = np.bincount(terms)
    # Correct for length: if toxic texts tend to be longer, every word is more likely to appear in one.
    base_rate = max(toxic_share, toxic_counts.sum() / max(len(terms), 1))
    if not 0 < base_rate < 1:
        return np.zeros(len(total_counts))
    outcomes = (toxic_counts, base_rate), (total_counts - toxic_counts, 1 - base_rate)
    g_statistic = 2 * sum(
        count * np.log(count.clip(min=1) / (total_counts * expected_rate))
        for count, expected_rate in outcomes
    )
    return ((toxic_counts / total_counts - base_rate) / (1 - base_rate)).clip(
        min=0
    ) * _logistic((g_statistic - half_evidence) / 2)


def _build_indexed_model(
    bags: pa.Table, vocabulary: np.ndarray, idf: np.ndarray, fitting: TrainingConfig
) -> ToxicityModel:
    words, counts = (bags[name].combine_chunks() for name in ("words", "counts"))
    example_indices = words.value_parent_indices().to_numpy()
    is_toxic = bags["toxic"].to_numpy()
    terms = np.searchsorted(vocabulary, words.flatten().to_numpy().view(np.uint64))
    biases = np.append(
        _compute_toxicity_bias(
            terms,
            is_toxic[example_indices],
            is_toxic.sum() / max(len(bags), 1),
            fitting.half_evidence,
        ),
        0,
    )
    weights = idf * (fitting.neutral_weight + biases)
    postings = (1 + np.log(counts.flatten().to_numpy())) * weights[terms]
    index = BlockMaxIndex(
        example_indices,
        terms,
        postings / np.sqrt(np.bincount(example_indices, postings**2))[example_indices],
    )
    return ToxicityModel(
        fitting, vocabulary, biases, weights, index, bags["doc_id"].to_numpy(), is_toxic
    )


def _leave_one_out_votes(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each example's toxic vote share, excluding the example itself from its neighbours."""
    k = model.fitting.neighbours
    for batch in batches:
        hashes, counts = (
            [row.values.to_numpy() for row in batch[name]]
            for name in ("words", "counts")
        )
        queries = map(
            model.query,
            (
                find_sorted_indices(model.vocabulary, doc_hashes.view(np.uint64))
                for doc_hashes in hashes
            ),
            counts,
        )
        shares = []
        for doc_id, (examples, cosines, _) in zip(
            batch["doc_id"].to_pylist(), model.index.nearest(queries, k + 1)
        ):
            others = np.flatnonzero(model.example_ids[examples] != doc_id)[:k]
            shares.append(model.toxic_share(examples[others], cosines[others]))
        yield {"share": shares, "toxic": batch["toxic"]}


def _score_chunk(
    model: ToxicityModel, split: AlphanumericTokenizer, chunk: pa.RecordBatch
) -> Columns:
    words = split(chunk["text"].to_pylist())
    queries = []
    cue_words = []
    for (start, stop), (hashes, counts) in zip(
        pairwise(words.offsets), _to_bags_of_words(words)
    ):
        terms, token_hashes = (
            find_sorted_indices(model.vocabulary, hashes),
            words.hashes[start:stop],
        )
        queries.append(model.query(terms, counts))
        cue_positions = sorted(
            start + np.argmax(token_hashes == cue)
            for cue in hashes[model.leans[terms] >= 0.5]
        )
        cue_words.append(list(map(words.spelling, cue_positions)))
    knn_results = [
        (examples, cosines)
        for examples, cosines, _ in model.index.nearest(
            queries, model.fitting.neighbours
        )
    ]
    shares = np.array([model.toxic_share(*neighbours) for neighbours in knn_results])
    return {
        "doc_id": chunk["doc_id"],
        "score": _logistic(model.slope * shares + model.intercept),
        "vote_share": shares,
        "cue_words": cue_words,
        "neighbours": _build_neighbour_evidence(model, *zip(*knn_results)),
    }


def _build_neighbour_evidence(
    model: ToxicityModel, examples: Sequence[np.ndarray], cosines: Sequence[np.ndarray]
) -> pa.ListArray:
    indices = np.concatenate(examples)
    fields = (
        model.example_ids[indices],
        np.concatenate(cosines).clip(max=1),
        model.example_is_toxic[indices],
    )
    neighbours = pa.StructArray.from_arrays(
        fields, ["example_id", "similarity", "toxic"]
    )
    return to_list_array(lengths_to_offsets(list(map(len, examples))), neighbours)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_platt_scaling(
    shares: np.ndarray, is_toxic: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve to count-weighted outcomes by damped Newton's method and return its slope and intercept.

    Targets are smoothed away from 0 and 1 (Platt, 1999), so the slope is finite even if the classes are separable.
    """
    n_toxic = counts[is_toxic].sum()
    n_clean = counts[~is_toxic].sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features, params = np.column_stack([shares, np.ones(len(shares))]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return counts @ (np.logaddexp(0, logits) - targets * logits)

    for _ in range(50):
        scores = _logistic(features @ params)
        hessian = (
            features.T * (counts * scores * (1 - scores))
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * (targets - scores)))
        params = min((params + step / 2**halvings for halvings in range(12)), key=loss)
    return float(params[0]), float(params[1])
