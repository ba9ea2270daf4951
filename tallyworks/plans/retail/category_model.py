"""Product category prediction from the words in the product name.

The model is a table rather than an in-memory object, so it scales with the vocabulary. It uses weighted
voting: the more specific a word is to a category, the higher its weight. A noun like "mallet" therefore
outweighs brands and adjectives, which occur across categories.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.joins import skew_safe_join
from tallyworks.plans.retail.rules import DEFAULT_CATEGORY, normalize_category
from tallyworks.workspace import materialize

# Hold out every fifth product for model evaluation.
_HOLDOUT_MODULUS = 5
# Pseudocount added to each word's total count to down-weight rare words.
_SMOOTHING = 1.0


def predict_categories(products: DataFrame) -> DataFrame:
    """Return `held_out`, `known_category` and `predicted_category` for each cleaned product."""
    category = normalize_category()
    examples = products.select(
        "product_id",
        (F.col("product_id") % _HOLDOUT_MODULUS == 0).alias("held_out"),
        F.when(~category.isin("", DEFAULT_CATEGORY.lower()), category).alias(
            "known_category"
        ),
        _distinct_words("product_name").alias("words"),
    )
    examples = materialize(examples, "product-words")
    training = examples.filter("NOT held_out AND known_category IS NOT NULL")
    training = training.select(F.col("known_category").alias("category"), "words")

    words = examples.select("product_id", F.explode("words").alias("word"))
    predictions = (
        skew_safe_join(
            words, _compute_word_votes(training), "word", spread_by="product_id"
        )
        .groupBy("product_id", "category")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_id")
        .agg(_top_category().alias("elected"))
    )
    majority_class = (
        training.groupBy("category")
        .agg(F.count("*").alias("votes"))
        .agg(_top_category())
        .scalar()
    )
    return examples.join(predictions, "product_id", "left").select(
        "product_id",
        "held_out",
        "known_category",
        F.coalesce("elected", majority_class).alias("predicted_category"),
    )


def _distinct_words(column: str) -> Column:
    """Tokenize into distinct words. Lowercasing then uppercasing case-folds letters like the German sharp s."""
    words = F.regexp_extract_all(F.lower(column), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.array_distinct(F.transform(words, F.upper))


def _compute_word_votes(training: DataFrame) -> DataFrame:
    """Compute a `vote` weight per `word` and `category`. Integer weights keep sums order-independent."""
    share = F.col("count") / (
        F.sum("count").over(Window.partitionBy("word")) + _SMOOTHING
    )
    return (
        training.select(F.explode("words").alias("word"), "category")
        .groupBy("word", "category")
        .count()
        .select(
            "word",
            "category",
            F.round(share * share * 10_000).cast("bigint").alias("vote"),
        )
        .filter("vote > 0")
    )


def _top_category() -> Column:
    """Return the category with the most votes, breaking ties alphabetically."""
    return F.min(F.struct(-F.col("votes"), "category"))["category"]
