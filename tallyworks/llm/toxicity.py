"""Toxicity classification using two Kneser-Ney bigram models, one for toxic and one for ordinary text.

Independently trained models differ mostly in which rare words each happened to see, and that noise outweighs
a few insults in a long text. Both models therefore use pooled counts. Each stem, word or bigram count is split
between the classes in the same ratio as its backoff (bigram to word to stem to corpus), unless its own counts
differ significantly. A text's margin is its per-word log-likelihood under the toxic model minus that under the
ordinary model.

Training uses every labelled text, so model size grows with the corpus. In backoff form, a log-likelihood is a sum
of one term per stem, word and bigram in the text. The terms are stored in shards that each fit in a task's memory.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.documents import select_id_and_text
from tallyworks.llm.expressions import array_literal
from tallyworks.llm.staging import stage, staged_briefly
from tallyworks.llm.term_sums import (
    PACKED_SCHEMA,
    TermTable,
    iter_batch_slices,
    create_term_table,
    pack_blocks,
    sort_with_indices,
    sum_by_keys,
    unpack_blocks,
)
from tallyworks.llm.word_keys import start_marker_key, compute_word_keys
from tallyworks.operators.joins import skew_safe_join
from tallyworks.operators.sizes import input_bytes

CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75

# Topics and languages are unevenly distributed across classes, so odds within this factor are not significant.
_ORDINARY_ODDS_RATIO = 3.0
# Log-likelihood gain over that range at which a term's own counts get 50% of the interpolation weight.
_EVIDENCE = 6.0
# Minimum fraction of each pooled count given to each class, which limits the influence of a single word.
_SHARED_FLOOR = 0.02
# Added to the word count in the margin, so that a one-word text can't score as confidently as a full page.
_NEUTRAL_WORDS = 10
_SLOPE_PENALTY = 1e-4
_BROADCAST_LABEL_BYTES = 8 << 20
# Amount of text whose bigram counts are merged by a single task.
_CHARACTERS_PER_GROUP = 8_000_000
# Large shuffles run in up to this many sequential chunks, so that only one is on disk at a time.
_PORTIONS = 5
_CHARACTERS_PER_PORTION = 25_000_000
_PAIR_SCHEMA = "before long, word long, ordinary long, toxic long"


@dataclass(frozen=True)
class ToxicityModel:
    """Two language models and the logistic calibration that maps their margin to a probability.

    A word's log-likelihood in each class is `unknown_word` plus its `terms`. An untrained model has `terms=None`.
    """

    terms: TermTable | None
    unknown_word: tuple[float, ...] = (0.0, 0.0)
    slope: float = 0.0
    intercept: float = -np.inf

    def likelihoods(self, text: Column) -> Column:
        """Return a struct with the word count (`words`) and the `ordinary` and `toxic` log-likelihoods.

        Each task loads the entire model. `score_toxicity` and `drop_toxic` avoid this for large models.
        """
        if self.terms is None:
            return F.struct(
                F.size(_tokenize(text)).alias("words"),
                *(F.lit(0.0).alias(name) for name in CLASSES),
            )
        return _log_likelihoods(
            self.terms.sums_in_place(_lowercase(text), _extract_term_keys), self
        )

    def probability(self, likelihoods: Column) -> Column:
        return _sigmoid(self.slope * _margin(likelihoods) + self.intercept)

    @property
    def fits_a_task(self) -> bool:
        return self.terms is None or self.terms.shards == 1


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on all documents whose `doc_id` has a `toxic` label of 0 or 1. Conflicting labels resolve to 1.

    Null ids, labels and texts are ignored, and duplicates count once. Unless both classes contain words, the
    model is untrained and scores every text 0.
    """
    training_df = _build_training_set(docs, labels).withColumn(
        "text", _lowercase(F.col("text"))
    )
    with staged_briefly(training_df, "labelled-texts", compression="zstd") as texts:
        model = _fit_language_models(texts)
        if model.terms is None:
            return model
        margins = _with_log_likelihoods(texts, model).select(
            _margin(F.col("found")).alias("margin"), "toxic", "weight"
        )
        margins = stage(margins, "margins")
    slope, intercept = _fit_logistic_regression(margins)
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1), `predicted` (1 if score >= 0.5) and per-word log-likelihoods.

    Scores depend only on the text. A text that is null or has no words gets a margin of 0 and null likelihoods.
    Duplicate rows and rows with null ids are preserved.
    """
    score = model.probability(F.col("found"))
    return _with_log_likelihoods(select_id_and_text(docs), model).select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        *(
            F.try_divide(f"found.{name}", "found.words").alias(f"{name}_log_likelihood")
            for name in CLASSES
        ),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, unchanged."""
    scored_df = _with_log_likelihoods(
        docs.select("text", F.struct("*").alias("row")), model
    )
    return scored_df.filter(model.probability(F.col("found")) < threshold).select(
        "row.*"
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the deterministic 20% test split. False for null ids."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % 5).eqNullSafe(0)


def _lowercase(text: Column) -> Column:
    return F.lower(F.coalesce(text, F.lit("")))


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(_lowercase(text), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _log_likelihoods(sums: Column, model: ToxicityModel) -> Column:
    word_count = sums["words"] - 1
    log_probs = (
        (sums[name] + word_count * unknown).alias(name)
        for name, unknown in zip(CLASSES, model.unknown_word)
    )
    return F.struct(word_count.alias("words"), *log_probs)


def _with_log_likelihoods(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the `text` column with a `found` struct holding its word count and log-likelihoods."""
    text = F.col("text")
    if model.fits_a_task:
        return rows.withColumn("found", model.likelihoods(text)).drop("text")
    rows = rows.withColumn("text_id", F.xxhash64(text))
    num_chunks = min(_PORTIONS, 2 * model.terms.shards)
    texts = rows.select("text_id", _lowercase(text).alias("text"))
    chunk_size = rows.count() // num_chunks
    chunks = (
        texts.filter(F.pmod("text_id", num_chunks) == chunk_id)
        for chunk_id in range(num_chunks)
    )
    sums = (
        stage(
            model.terms.sums_by_shuffle(chunk, _extract_term_keys, chunk_size), "sums"
        )
        for chunk in chunks
    )
    likelihoods = reduce(DataFrame.union, sums).select(
        "text_id", _log_likelihoods(F.col("sums"), model).alias("found")
    )
    return skew_safe_join(rows.drop("text"), likelihoods, "text_id").drop("text_id")


def _margin(likelihoods: Column) -> Column:
    return (likelihoods["toxic"] - likelihoods["ordinary"]) / (
        likelihoods["words"] + _NEUTRAL_WORDS
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _build_training_set(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return distinct `(toxic, text)` rows with a `weight` that restores the class distribution of `labels`."""
    label = F.col("toxic").cast("int")
    labels = labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
    labels = stage(labels.groupBy("doc_id").agg(F.max(label).alias("toxic")), "labels")
    can_broadcast = input_bytes(labels) <= _BROADCAST_LABEL_BYTES
    texts = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(labels) if can_broadcast else labels, "doc_id")
    )
    label_counts, matched_counts = (
        dict(df.groupBy("toxic").count().collect())
        for df in (labels, texts.select("doc_id", "toxic").distinct())
    )
    weights = array_literal(
        [label_counts.get(c, 0) / matched_counts.get(c, 1) for c in (0, 1)],
        "array<double>",
    )
    return texts.drop("doc_id").distinct().withColumn("weight", weights[label])


def _toxic_share(backoff_share: Column) -> Column:
    """Estimate a term's toxic share from its `toxic` and `ordinary` counts, shrunk towards `backoff_share`."""
    toxic = F.col("toxic")
    total = F.col("toxic") + F.col("ordinary")
    observed = toxic / total
    odds = backoff_share / (1 - backoff_share)
    low, high = (
        odds * ratio / (1 + odds * ratio)
        for ratio in (1 / _ORDINARY_ODDS_RATIO, _ORDINARY_ODDS_RATIO)
    )
    clamped = F.least(F.greatest(observed, low), high)
    log_likelihood_ratio = sum(
        F.when(share > 0, total * share * F.log(share / expected)).otherwise(0.0)
        for share, expected in ((observed, clamped), (1 - observed, 1 - clamped))
    )
    weight = _sigmoid(log_likelihood_ratio - F.log1p(total) / 2 - _EVIDENCE)
    return backoff_share + weight * (
        (toxic + backoff_share) / (total + 1) - backoff_share
    )


def _fit_language_models(texts: DataFrame) -> ToxicityModel:
    """Fit both models on lowercased texts, counting bigrams once per text and words once per distinct predecessor."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
    if not total_bytes:
        return ToxicityModel(None)
    num_chunks = min(_PORTIONS, math.ceil(total_bytes / _CHARACTERS_PER_PORTION))
    num_groups = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        total_bytes // num_chunks // _CHARACTERS_PER_GROUP,
    )
    with ExitStack() as stack:
        chunk_stacks = [stack.enter_context(ExitStack()) for _ in range(num_chunks)]
        chunks = [
            chunk_stack.enter_context(
                staged_briefly(
                    _count_bigrams(texts, chunk_id, num_chunks, num_groups), "pairs"
                )
            )
            for chunk_id, chunk_stack in enumerate(chunk_stacks)
        ]
        words = stack.enter_context(
            staged_briefly(
                _count_continuations(reduce(DataFrame.union, chunks), texts), "words"
            )
        )
        ordinary, toxic, bigram_count, word_count = words.agg(
            *map(F.sum, (*CLASSES, "contexts")), F.count("*")
        ).first()
        if not (ordinary and toxic):
            return ToxicityModel(None)
        prior = toxic / (ordinary + toxic)

        stems = words.groupBy("stem").agg(
            *(F.sum(name).alias(name) for name in CLASSES), F.count("*").alias("forms")
        )
        stems = stage(
            stems.select(
                "stem", "forms", _toxic_share(F.lit(prior)).alias("stem_share")
            ),
            "stems",
        )
        words = skew_safe_join(words, stems, "stem", spread_by="word")
        words = words.withColumn("word_share", _toxic_share(F.col("stem_share"))).drop(
            "stem", *CLASSES
        )
        words = stack.enter_context(staged_briefly(words, "word-shares"))
        # The probability mass discounted from a stem's known forms is reserved for its unseen forms.
        known = _split_count_by_class(
            F.col("contexts") - DISCOUNT, F.col("word_share"), prior
        )
        unseen = _split_count_by_class(
            DISCOUNT * F.col("forms"), F.col("stem_share"), prior
        )
        totals = words.agg(
            *(
                F.sum(mass + reserved / F.col("forms")) + 1
                for mass, reserved in zip(known, unseen)
            )
        ).first()
        word_probs = [mass / total for mass, total in zip(known, totals)]

        terms, backoffs = (
            create_term_table(
                texts.sparkSession, bigram_count + 2 * word_count, CLASSES
            ),
            [],
        )
        for bigrams, chunk_stack in zip(chunks, chunk_stacks):
            with staged_briefly(
                _discount_bigram_counts(bigrams, words, word_probs, prior),
                "pair-masses",
            ) as masses:
                chunk_stack.close()
                backoffs.append(_write_bigram_terms(masses, terms))
        backoffs = reduce(DataFrame.union, backoffs)
        # Word terms include the backoff weight. A text's last word has no successor, so its bigram term cancels it.
        word_terms = words.select(
            "word", *(F.log(mass / reserved) for mass, reserved in zip(known, unseen))
        )
        word_terms = (
            backoffs.union(word_terms).groupBy("before").agg(*map(F.sum, CLASSES))
        )
        end_terms = backoffs.select(
            _bigram_key(F.lit(start_marker_key())), *(-F.col(name) for name in CLASSES)
        )
        terms.append(
            word_terms.union(end_terms)
            .union(stems.select("stem", *map(F.log, unseen)))
            .toDF("key", *CLASSES)
        )
    return ToxicityModel(terms, tuple(-math.log(total) for total in totals))


def _count_bigrams(
    texts: DataFrame, chunk_id: int, num_chunks: int, num_groups: int
) -> DataFrame:
    """Return per-class document frequencies of hashed `(before, word)` bigrams for one chunk of `before` keys."""
    columns = ["before", "word", *CLASSES]

    def extract_bigram_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        ):
            words, _, counts = compute_word_keys(batch_slice["text"])
            text_ids = np.repeat(np.arange(len(batch_slice)), counts)
            indices = np.flatnonzero(
                (text_ids[1:] == text_ids[:-1]) & (words[:-1] % num_chunks == chunk_id)
            )
            bigrams = pa.table(
                {
                    "before": words[indices],
                    "word": words[indices + 1],
                    "text": text_ids[indices],
                }
            )
            prev_word, word, text_id = (
                column.to_numpy()
                for column in sum_by_keys(bigrams, bigrams.column_names)
            )
            toxic = batch_slice["toxic"].to_numpy()[text_id]
            yield pack_blocks(
                pa.table([prev_word, word, 1 - toxic, toxic], columns),
                (prev_word << 1 ^ word) % num_groups,
            )

    def merge_blocks(blocks: pa.Table) -> pa.Table:
        sums = sum_by_keys(unpack_blocks(blocks, columns), columns[:2])
        return sums.take(sort_with_indices(sums["word"].to_numpy())[1])

    blocks = texts.select("toxic", "text").mapInArrow(
        extract_bigram_blocks, PACKED_SCHEMA
    )
    return blocks.groupBy("group").applyInArrow(merge_blocks, _PAIR_SCHEMA)


def _count_continuations(bigrams: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each hashed `word` with its `stem` and continuation counts, per class and overall (`contexts`)."""

    def extract_word_stems(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        ):
            words, stems, _ = compute_word_keys(batch_slice)
            words, order = sort_with_indices(words)
            is_first = np.r_[True, words[1:] != words[:-1]]
            yield pa.record_batch(
                {"word": words[is_first], "stem": stems[order[is_first]]}
            )

    continuations = (F.count_if(F.col(name) > 0).alias(name) for name in CLASSES)
    stems = (
        texts.select("text")
        .mapInArrow(extract_word_stems, "word long, stem long")
        .distinct()
    )
    return (
        bigrams.groupBy("word")
        .agg(*continuations, F.count("*").alias("contexts"))
        .join(stems, "word")
    )


def _split_count_by_class(count: Column, share: Column, prior: float) -> list[Column]:
    """Split a pooled count by class, given its toxic `share` and the corpus-wide toxic share `prior`."""
    lifts = (1 - share) / (1 - prior), share / prior
    return [count * (_SHARED_FLOOR + (1 - _SHARED_FLOOR) * lift) for lift in lifts]


def _discount_bigram_counts(
    bigrams: DataFrame, words: DataFrame, word_probs: list[Column], prior: float
) -> DataFrame:
    """Return each bigram's discounted count and the continuation probability of its `word`, per class."""
    bigrams = skew_safe_join(
        bigrams,
        words.select("word", "word_share", "contexts"),
        "word",
        spread_by="before",
    )
    bigrams = bigrams.withColumn("share", _toxic_share(F.col("word_share")))
    masses = _split_count_by_class(
        F.col("ordinary") + F.col("toxic") - DISCOUNT, F.col("share"), prior
    )
    bigrams = bigrams.select(
        "before", "word", *(value.cast("float") for value in masses + word_probs)
    )
    return bigrams.toDF(
        "before", "word", *CLASSES, *(f"{name}_chance" for name in CLASSES)
    )


def _write_bigram_terms(masses: DataFrame, terms: TermTable) -> DataFrame:
    """Write each bigram's log-likelihood gain over backoff, and return the log backoff weights by `before`."""
    reserved = F.col("reserved")
    contexts = masses.groupBy("before").agg(
        *map(F.sum, CLASSES), DISCOUNT * F.count("*")
    )
    contexts = stage(contexts.toDF("before", *CLASSES, "reserved"), "contexts")
    bigrams = skew_safe_join(
        masses, contexts.drop(*CLASSES), "before", spread_by="word"
    )
    gains = (
        F.log1p(F.col(name) / (reserved * F.col(f"{name}_chance"))).alias(name)
        for name in CLASSES
    )
    terms.append(bigrams.select(_bigram_key(F.col("word")), *gains))
    return contexts.select(
        "before", *((-F.log1p(F.col(name) / reserved)).alias(name) for name in CLASSES)
    )


def _bigram_key(word: Column) -> Column:
    return F.shiftleft("before", 1).bitwiseXOR(word).alias("key")


def _extract_term_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word, stem and bigram keys of each token, and the token count of each text.

    Tokens include start markers. The last word of a text forms a bigram with a start marker.
    """
    words, stems, counts = compute_word_keys(texts)
    return np.array([words, stems, words << 1 ^ np.roll(words, -1)]), counts


def _fit_logistic_regression(margins: DataFrame) -> tuple[float, float]:
    """Fit a weighted logistic regression by Newton's method with step halving. Return `(slope, intercept)`."""
    margin, label, log_odds, fitted = map(
        F.col, ("margin", "toxic", "log_odds", "fitted")
    )
    weight = F.col("weight") / margins.agg(F.avg("weight")).first()[0]
    loss = (
        F.greatest(log_odds, F.lit(0.0))
        + F.log1p(F.exp(-F.abs(log_odds)))
        - label * log_odds
    )
    error = fitted - label
    variance = fitted * (1 - fitted)
    stat_exprs = (
        loss,
        error * margin,
        error,
        variance * margin * margin,
        variance * margin,
        variance * margin,
        variance,
    )
    sums = F.array(*(F.sum(weight * expr) for expr in stat_exprs))

    candidates = np.zeros((1, 2))
    for _ in range(50):
        trials_df = margins.select(
            "*",
            F.posexplode(array_literal(candidates.tolist(), "array<array<double>>")),
        )
        trials_df = trials_df.withColumn("log_odds", F.expr("col[0] * margin + col[1]"))
        stats = (
            trials_df.withColumn("fitted", _sigmoid(log_odds))
            .groupBy("pos")
            .agg(sums)
            .collect()
        )
        stats = np.array([values for _, values in sorted(stats)])
        best = np.argmin(stats[:, 0] + _SLOPE_PENALTY * (candidates**2).sum(axis=1) / 2)
        coefficients = candidates[best]
        hessian = stats[best, 3:].reshape(2, 2) + _SLOPE_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian, stats[best, 1:3] + _SLOPE_PENALTY * coefficients
        )
        candidates = np.array(
            [coefficients - step / 2**halvings for halvings in range(8)]
        )
        if np.allclose(candidates[0], coefficients):
            break
    return float(candidates[0, 0]), float(candidates[0, 1])
