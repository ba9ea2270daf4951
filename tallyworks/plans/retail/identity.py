"""Identity resolution and fuzzy matching for accounts without an exact name and email match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import clean_whitespace
from tallyworks.operators.components import connected_components
from tallyworks.operators.edit_distance import find_similar_texts
from tallyworks.operators.joins import skew_safe_join
from tallyworks.plans.retail.rules import is_valid_email
from tallyworks.workspace import materialize

_MIN_PHONE_DIGITS = 7


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group raw accounts into connected components by shared email or phone number.

    Each account gets a `group_id` (the lowest `customer_id` in its group) and a `group_size`.
    """
    contacts = _extract_contacts(customers)
    # Link each account only to the lowest id sharing its contact to keep the edge count linear.
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("first_id"), F.count("*").alias("accounts"))
        .filter("accounts > 1")
    )
    links = skew_safe_join(
        contacts, shared_contacts, "contact", spread_by="customer_id"
    )
    edges = links.select(F.col("first_id").alias("a"), F.col("customer_id").alias("b"))

    components = connected_components(edges).toDF("customer_id", "leader")
    group_stats = components.groupBy("leader").agg(
        F.min("customer_id").alias("lowest"), F.count("*").alias("size")
    )
    customer_groups = skew_safe_join(
        components, group_stats, "leader", spread_by="customer_id"
    )
    return (
        customers.select("customer_id")
        .join(customer_groups, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("lowest", "customer_id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def find_near_duplicates(customers: DataFrame, max_edits: int) -> DataFrame:
    """Find all pairs of cleaned accounts whose concatenated name and email are within edit distance `max_edits`."""
    first_name, last_name, email = (
        F.lower(F.trim(name)) for name in ("first_name", "last_name", "email")
    )
    accounts = customers.filter(is_valid_email(email)).select(
        "customer_id", F.concat_ws("|", first_name, last_name, email).alias("text")
    )
    accounts = materialize(accounts, "match-texts")

    exact_matches = (
        accounts.groupBy("text")
        .count()
        .filter("count > 1")
        .select("text", "text", F.lit(0))
    )
    matches = find_similar_texts(accounts, max_edits).union(exact_matches)
    return (
        matches.join(accounts.toDF("id_a", "text_a"), "text_a")
        .join(accounts.toDF("id_b", "text_b"), "text_b")
        .filter("text_a != text_b OR id_a < id_b")
        .select(
            F.least("id_a", "id_b").alias("customer_id_a"),
            F.greatest("id_a", "id_b").alias("customer_id_b"),
            "distance",
        )
    )


def _extract_contacts(customers: DataFrame) -> DataFrame:
    """Return one row per valid email or phone number. Only emails contain '@', so the two never collide."""
    email, digits = F.col("email"), F.col("digits")
    is_valid_phone = (F.length(digits) >= _MIN_PHONE_DIGITS) & digits.rlike("[1-9]")
    valid_contacts = F.array(
        F.when(is_valid_email(email), email), F.when(is_valid_phone, digits)
    )
    return (
        customers.select(
            F.col("customer_id").cast("bigint"),
            F.lower(clean_whitespace("email")).alias("email"),
            F.regexp_replace("phone", "[^0-9]+", "").alias("digits"),
        )
        .select("customer_id", F.explode(valid_contacts).alias("contact"))
        .dropna()
    )
