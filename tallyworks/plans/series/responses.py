"""Parse raw API responses, classify each fetch and validate its observations."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import parse_date
from tallyworks.functions.numbers import parse_amount
from tallyworks.operators.dedup import Deduplicator
from tallyworks.operators.sizes import repartition_small_input

FETCH = ["fetch_id", "series_id", "fetched_at"]
# A response can be ingested more than once; the duplicates are identical.
ONE_DELIVERY = Deduplicator(key=["fetch_id", "series_id"], by=["fetched_at"])

_ELEMENT = "struct<date: string, value: string>"
_READER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "refused",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}
# Captures the text before the next numeric literal outside a string (group 1) and the literal itself (group 2).
_UP_TO_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}\]])"
)


def decode(payloads_df: DataFrame, keep_spelling: bool = False) -> DataFrame:
    """Explode responses into one row per element of their `observations` array, including invalid elements.

    Each row has the `FETCH` columns, the element's `pos`, and `obs_date` and `obs_value`, which are null if
    parsing fails. A response with no elements yields one row with a null `pos`, and a `failure` reason if it
    is unusable. `keep_spelling` adds the original text as `raw_date` and `raw_value`, but is slower.
    """
    raw_date = F.col("element.date")
    raw_value = F.col("element.value")
    parsed_fields = F.struct(
        parse_date(raw_date).alias("obs_date"),
        parse_amount(raw_value).alias("obs_value"),
    )
    raw_columns = (
        [raw_date.alias("raw_date"), raw_value.alias("raw_value")]
        if keep_spelling
        else []
    )
    # The generator blocks predicate pushdown, so downstream filters don't re-evaluate the parsing expressions.
    return (
        _parse_bodies(repartition_small_input(payloads_df, "fetch_id"), keep_spelling)
        .select(
            *FETCH,
            "failure",
            F.posexplode_outer("observations").alias("pos", "element"),
        )
        .select(
            *FETCH, "failure", "pos", *raw_columns, F.inline(F.array(parsed_fields))
        )
    )


def decode_deduplicated(payloads_df: DataFrame) -> DataFrame:
    """Deduplicate and then `decode` the responses, for outputs that are sensitive to duplicates."""
    return decode(ONE_DELIVERY.apply(payloads_df))


def _parse_bodies(payloads_df: DataFrame, keep_spelling: bool) -> DataFrame:
    """Return the `FETCH` columns with either the parsed `observations` array or a `failure` reason.

    Every body is validated by `from_json` with the same options. Bodies that match the expected schema are
    parsed in a single pass. The rest fall back to per-element parsing, because the parser rejects a whole
    array if one element does not match.
    """
    # The parser ignores anything after the first JSON value. To detect trailing content, wrap the body in an
    # envelope array followed by a sentinel, which comes second if the body is exactly one complete value.
    # The envelope's keys are random, so a body cannot collide with them.
    sentinel = f"x{uuid.uuid4().hex}"
    is_http_ok = F.col("http_status") < 400
    wrapped_body = F.when(
        is_http_ok,
        F.concat(
            F.lit(f'{{"{sentinel}":['), "body", F.lit(f',{{"{sentinel}":true}}]}}')
        ),
    )

    def parse_envelope(text: Column | str, element_type: str | None) -> Column:
        field_ddl = f"observations: array<{element_type}>, " if element_type else ""
        return F.from_json(
            text,
            f"{sentinel} array<struct<{field_ddl}{sentinel}: boolean>>, refused string",
            _READER_OPTIONS,
        )

    def get_observations(envelope: Column) -> Column:
        return F.get(envelope[sentinel], 0)["observations"]

    def is_single_object(envelope: Column) -> Column:
        items = envelope[sentinel]
        return (
            envelope["refused"].isNull()
            & (F.size(items) == 2)
            & F.get(items, 0).isNotNull()
            & F.get(items, 1)[sentinel]
        )

    def parse_element(element: Column, stripped_element: Column) -> Column:
        return F.when(
            stripped_element.contains('"'),
            F.from_json(element, _ELEMENT, _READER_OPTIONS),
        )

    def remove_sentinel(element: Column) -> Column:
        pattern = f'^{sentinel}|"{sentinel}([^"]*)"'
        return F.struct(
            *(
                F.regexp_replace(element[name], pattern, "$1").alias(name)
                for name in ("date", "value")
            )
        )

    # The parser normalizes numeric literals, so encode them as sentinel-prefixed strings to preserve their text.
    # It also returns string elements unquoted, so once escaped quotes are stripped, only actual objects and
    # arrays can still contain a quote.
    elements = get_observations(
        parse_envelope(
            F.regexp_replace("framed", _UP_TO_NUMBER, f'$1"{sentinel}$2"'), "string"
        )
    )
    stripped_elements = get_observations(
        parse_envelope(
            F.regexp_replace("framed", r'(\\[^"u])|\\"|\\u0022', "$1"), "string"
        )
    )
    fallback = F.transform(
        F.zip_with(elements, stripped_elements, parse_element), remove_sentinel
    )

    use_fast_path = (
        F.lit(False)
        if keep_spelling
        else F.ifnull(is_single_object(F.col("typed")), F.lit(False))
    )
    is_well_formed = use_fast_path | is_single_object(F.col("outline"))
    failure = (
        F.when(is_well_formed, "no_observations")
        .when(is_http_ok, "malformed")
        .otherwise("http_error")
    )
    return (
        payloads_df.withColumn("framed", wrapped_body)
        .withColumn("typed", parse_envelope("framed", _ELEMENT))
        .withColumn("outline", F.when(~use_fast_path, parse_envelope("framed", None)))
        .withColumn(
            "observations",
            F.when(use_fast_path, get_observations(F.col("typed"))).when(
                is_well_formed, fallback
            ),
        )
        .select(
            *FETCH,
            F.when(F.isnull("observations"), failure).alias("failure"),
            "observations",
        )
    )


def _is_valid() -> Column:
    return F.expr("obs_date IS NOT NULL AND obs_value IS NOT NULL")


def observations(decoded_df: DataFrame) -> DataFrame:
    """Return one typed row per valid observation."""
    return decoded_df.filter(_is_valid()).select(
        "fetch_id", "pos", "series_id", "fetched_at", "obs_date", "obs_value"
    )


def get_rejected_observations(payloads_df: DataFrame) -> DataFrame:
    """Return the deduplicated invalid observations with their raw text and rejection `reason`."""
    reason = (
        F.when(F.isnull("obs_date"), "bad_date")
        .when(F.expr("raw_value IS NULL OR raw_value IN ('', '.')"), "missing_value")
        .otherwise("bad_value")
    )
    return (
        decode(payloads_df, keep_spelling=True)
        .filter(F.isnotnull("pos") & ~_is_valid())
        .select(
            "fetch_id",
            "pos",
            "series_id",
            "raw_date",
            "raw_value",
            reason.alias("reason"),
        )
        .distinct()
    )


def get_fetch_statuses(decoded_df: DataFrame) -> DataFrame:
    """Return one row per fetch with its `status` and its counts of received and valid observations."""
    status = (
        F.when(F.isnotnull("failure"), F.col("failure"))
        .when(F.col("rows_received") == 0, "empty")
        .when(F.col("rows_loaded") == 0, "no_valid_rows")
        .otherwise("loaded")
    )
    return (
        decoded_df.groupBy(*FETCH, "failure")
        .agg(
            F.count_if(F.expr("coalesce(pos, 0) = 0")).alias("copies"),
            F.count("pos").alias("elements"),
            F.count_if(_is_valid()).alias("valid"),
        )
        .selectExpr(
            "*",
            "elements DIV copies AS rows_received",
            "valid DIV copies AS rows_loaded",
        )
        .select(*FETCH, status.alias("status"), "rows_received", "rows_loaded")
    )
