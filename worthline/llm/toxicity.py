"""Score toxicity with a grammar of abusive clauses, fitted to labelled documents.

The grammar's states are fixed. Training adds corpus-specific insults in any language to the
lexicon, fits the arc weights, and calibrates the mapping from their sum to a probability.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    broadcast,
    col,
    count_distinct,
    exp,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from worthline.llm.columns import (
    as_string,
    bind,
    map_slices,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from worthline.llm.memo import kept
from worthline.llm.toxicity_grammar import (
    INSULTS,
    MATCH_TYPES,
    STEM_LENGTHS,
    ClauseMatcher,
    Lexicon,
    Weights,
)
from worthline.sources.storage import pin

THRESHOLD = 0.7
MAX_EXAMPLES = 20_000
EXAMPLES_PER_TASK = 600

# A learned insult must be over this many times more frequent in toxic text than in clean text.
MIN_RATE_RATIO = 20
# Minimum toxic document count, and likelihood ratio against chance, for a learned insult.
MIN_DOCUMENTS = 3
MIN_LIKELIHOOD_RATIO = 500
# A term's toxic context count is capped at this many per toxic document.
MAX_CONTEXTS_PER_DOCUMENT = 2
# Drop a built-in insult with this many clean contexts if its clean rate is at least its toxic rate.
MIN_CLEAN_CONTEXTS = 10

# The logit is an intercept plus terms for log evidence and log density (evidence per DENSITY_WORDS
# words). The priors are the three coefficients used when there are no labels.
DENSITY_WORDS = 100
PRIOR_COEFFICIENTS = (-4.0, 4.0, 0.5)
# L2 regularization strength towards the prior coefficients and the default log weights.
PRIOR_STRENGTH, WEIGHT_STRENGTH = 0.5, 1.0
FIT_STEPS = 2000


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, arc weights and logistic coefficients. The defaults work without any labels."""

    lexicon: Lexicon = Lexicon()
    coefficients: tuple[float, float, float] = PRIOR_COEFFICIENTS
    weights: Weights = Weights()

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1), ``n_clauses`` (matched clauses) and ``evidence`` (their weight).

        Only the ``text`` column is used, and it is never truncated. A null or empty text gets the
        same score as any text without matches.
        """
        temp_col = unique_column_name(docs, "reading")
        match_result = col(temp_col)
        result = struct(
            self._probability(match_result).alias("score"),
            match_result["n_clauses"].alias("n_clauses"),
            match_result["evidence"].alias("evidence"),
        )
        return with_struct_fields(
            docs.withColumn(temp_col, self._reading()), result
        ).drop(temp_col)

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        temp_col = unique_column_name(docs, "reading")
        annotated = docs.withColumn(temp_col, self._reading())
        return annotated.filter(self._probability(col(temp_col)) < threshold).drop(
            temp_col
        )

    def _reading(self) -> Column:
        def match_batch(texts: list[bytes]) -> list[tuple]:
            matcher = kept(ClauseMatcher, self.lexicon, self.weights)
            return list(map(matcher.read, map(as_string, texts)))

        schema = "n_words long, n_clauses long, evidence double, matches array<string>"
        return map_slices(text_or_empty(), match_batch, schema)

    def _probability(self, match_result: Column) -> Column:
        (intercept, evidence_coef, density_coef), evidence = (
            self.coefficients,
            match_result["evidence"],
        )
        density = evidence * _density_factor(match_result)
        logit = (
            intercept + evidence_coef * log1p(evidence) + density_coef * log1p(density)
        )
        return 1 / (1 + exp(-logit))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model to ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    Training uses the full text of at most ``max_examples`` labelled documents, sampled by id hash.
    Null labels and ids are ignored, an id or text with conflicting labels counts as toxic, and
    texts are deduplicated. Extra columns in either table are ignored, and there is no limit on the
    number of learned terms. Returns the default model unless both classes are present.
    """
    sampled_labels = (
        labels.select("doc_id", (col("toxic").cast("int") == 1).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = pin(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    counts = dict(examples.groupBy("toxic").count().collect())
    if len(counts) < 2:
        return ToxicityModel()
    # Texts explode to one row per word, so tasks need far more memory than input size suggests.
    lexicon = _learn_lexicon(
        examples.repartition(sum(counts.values()) // EXAMPLES_PER_TASK + 1)
    )
    match_result = col("reading")
    matches = match_result["matches"]
    counts = [
        size(matches) - size(array_remove(matches, match)) for match in MATCH_TYPES
    ]
    factor = when(
        match_result["n_clauses"] > 0, _density_factor(match_result)
    ).otherwise(1.0)
    grouped_examples = (
        examples.select("toxic", ToxicityModel(lexicon)._reading().alias("reading"))
        .groupBy("toxic", factor, *counts)
        .count()
    )
    rows = np.array(sorted(grouped_examples.collect()), float)
    return ToxicityModel(
        lexicon, *_calibrate(rows[:, 2:-1], rows[:, 1], rows[:, 0], rows[:, -1])
    )


def _density_factor(match_result: Column) -> Column:
    return DENSITY_WORDS / greatest(match_result["n_words"], lit(DENSITY_WORDS))


def _learn_lexicon(examples: DataFrame) -> Lexicon:
    """Learn the words and stems that are significantly overrepresented in toxic texts.

    A stem qualifies only if it has different continuations in toxic texts, so "pathetic" does not
    make "path" an insult. The few words that pass by chance are too rare to affect scores.
    """
    terms = pin(_count_term_contexts(examples))
    word_totals = [
        F.sum(when(~col("is_stem"), col(label))) for label in ("toxic", "clean")
    ]
    total_toxic, total_clean = terms.agg(*word_totals).first()
    if not total_toxic or not total_clean:
        return Lexicon()

    n_toxic = least("toxic", MAX_CONTEXTS_PER_DOCUMENT * col("n_toxic_docs"))
    n_clean = col("clean")

    def llr_term(observed: Column, class_total: int) -> Column:
        expected = (n_toxic + n_clean) * (class_total / (total_toxic + total_clean))
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    log_likelihood_ratio = llr_term(n_toxic, total_toxic) + llr_term(
        n_clean, total_clean
    )
    toxic_rate = n_toxic / total_toxic
    clean_rate = n_clean / total_clean
    learned = (
        terms.filter(~col("is_stem") | col("branches"))
        .filter(toxic_rate > MIN_RATE_RATIO * clean_rate)
        .filter(col("n_toxic_docs") >= MIN_DOCUMENTS)
        .filter(log_likelihood_ratio > np.log(MIN_LIKELIHOOD_RATIO))
        .collect()
    )
    benign = terms.filter(
        col("term").isin(*INSULTS)
        & ~col("is_stem")
        & (n_clean >= MIN_CLEAN_CONTEXTS)
        & (clean_rate >= toxic_rate)
    ).collect()
    words = {row.term for row in learned if not row.is_stem}
    stems = frozenset(row.term for row in learned if row.is_stem)
    return Lexicon(INSULTS - {row.term for row in benign} | words, stems)


def _count_term_contexts(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` contexts of each word and stem.

    A context is a distinct pair of neighbouring words, so near-duplicates and boilerplate count
    once. Also returns ``n_toxic_docs`` and ``branches``, which flags stems that have different
    continuations in toxic texts.
    """

    def add_contexts(words: Column) -> Column:
        return transform(
            words,
            lambda word, i: struct(
                word.alias("word"),
                F.hash(get(words, i - 1), get(words, i + 1)).alias("use"),
            ),
        )

    words = regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0)
    toxic_doc = when(col("toxic"), xxhash64("text")).alias("toxic_doc")
    word = col("word")
    terms = [struct(word.alias("term"), lit(False).alias("is_stem"))] + [
        when(
            F.length(word) >= length,
            struct(word.substr(1, length).alias("term"), lit(True).alias("is_stem")),
        )
        for length in STEM_LENGTHS
    ]
    is_clean = col("toxic_doc").isNull()
    next_letter = when(~is_clean, F.ascii(substring(word, F.length("term") + 1, 1)))
    return (
        examples.select(toxic_doc, bind(words, add_contexts).alias("uses"))
        .select("toxic_doc", inline_outer("uses"))
        .groupBy("word", "use", is_clean)
        .agg(F.min("toxic_doc").alias("toxic_doc"))
        .groupBy("word", "toxic_doc")
        .count()
        .filter(word.isNotNull())
        .select("*", inline(array_compact(array(*terms))))
        .groupBy("term", "is_stem")
        .agg(
            F.sum(when(is_clean, 0).otherwise(col("count"))).alias("toxic"),
            F.sum(when(is_clean, col("count")).otherwise(0)).alias("clean"),
            count_distinct("toxic_doc").alias("n_toxic_docs"),
            (F.min(next_letter) != F.max(next_letter)).alias("branches"),
        )
    )


def _calibrate(
    counts: np.ndarray,
    density_factors: np.ndarray,
    labels: np.ndarray,
    n_texts: np.ndarray,
) -> tuple[tuple[float, ...], Weights]:
    """Fit coefficients and weights by maximum likelihood, regularized towards the defaults.

    Regularization limits overfitting on few labels, and unseen match types keep their default
    weight. Each row of ``counts`` represents ``n_texts`` texts. The weight of an untargeted insult
    is fixed at 1.
    """
    names = Weights._fields[1:]
    indicators = np.array(
        [[name in match.split() for name in names] for match in MATCH_TYPES], float
    )
    prior = np.array([*PRIOR_COEFFICIENTS, *np.log(Weights()[1:])])
    penalty = np.repeat(
        [PRIOR_STRENGTH, WEIGHT_STRENGTH], [len(PRIOR_COEFFICIENTS), len(names)]
    )
    params = prior.copy()
    coefficients, log_weights = np.split(params, [len(PRIOR_COEFFICIENTS)])
    for _ in range(FIT_STEPS):
        weighted_counts = counts * np.exp(indicators @ log_weights)
        evidence = weighted_counts.sum(axis=1)
        density = evidence * density_factors
        features = np.column_stack(
            [np.ones(len(counts)), np.log1p(evidence), np.log1p(density)]
        )
        slope = coefficients[1] / (1 + evidence) + coefficients[2] * density_factors / (
            1 + density
        )
        jacobian = np.hstack(
            [features, slope[:, None] * (weighted_counts @ indicators)]
        )
        errors = (1 + np.tanh(features @ coefficients / 2)) / 2 - labels
        # Use the logistic loss's maximum curvature, 1/4, for a conservative Gauss-Newton step.
        hessian = (jacobian.T * n_texts) @ jacobian / 4 + np.diag(penalty)
        gradient = jacobian.T @ (n_texts * errors) + penalty * (params - prior)
        params -= np.linalg.solve(hessian, gradient)
    return tuple(coefficients.tolist()), Weights(1.0, *np.exp(log_weights).tolist())
