"""Suggest each catalog dataset's business domain from the tokens in its name and descriptions.

The model is multinomial naive Bayes, represented as a table of counts per term and domain so that it scales to any
vocabulary size. Scoring is leave-one-out: a labelled dataset's own terms are subtracted from the counts used to score
it. This prevents label leakage, so a mismatch with the known domain is real evidence of mislabelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    equal_null,
    exp,
    explode,
    lit,
    ln,
    log1p,
    lower,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from trustgauge.functions.columns import null_to_zero
from trustgauge.functions.text import normalize_name
from trustgauge.learning.accuracy import accuracy
from trustgauge.operators.joins import lookup_join
from trustgauge.runtime import materialize
from trustgauge.sources.payloads import ASSET_LAYOUT, INVENTORY_LAYOUT

# Additive smoothing: pseudocounts for each term's count in a domain and for the domain's total term count.
_TERM_PSEUDOCOUNT = 0.5
_DOMAIN_PSEUDOCOUNT = 100

# Every dataset includes the empty term, so its count in a domain is that domain's dataset count (the class prior).
_PRIOR_TERM = ""


def get_known_domains(inventory: DataFrame) -> DataFrame:
    """Return the normalized domain of each labelled inventory dataset, or null if it has conflicting domains."""
    return (
        INVENTORY_LAYOUT.extract(inventory, "dataset_name", "domain_name")
        .withColumn("domain", normalize_name("domain_name"))
        .where(col("domain") != "")
        .groupBy("dataset_name")
        .agg(
            when(F.min("domain") == F.max("domain"), F.min("domain")).alias(
                "known_domain"
            )
        )
    )


def _extract_terms(assets: DataFrame) -> DataFrame:
    """Return distinct (dataset_name, term) pairs. A prefix distinguishes name tokens from description tokens."""
    name_tokens = regexp_extract_all("dataset_name", lit(r"[\p{L}\p{N}]+"), 0)
    name_terms = transform(name_tokens, lambda token: concat(lit("name "), token))
    description_terms = coalesce(
        regexp_extract_all(lower("description"), lit(r"\p{L}+"), 0), array()
    )
    terms = array_distinct(concat(lit([_PRIOR_TERM]), name_terms, description_terms))
    texts = ASSET_LAYOUT.extract(assets, "dataset_name", "description").select(
        "dataset_name", "description"
    )
    distinct_texts = texts.where(col("dataset_name") != "").distinct()
    return distinct_texts.select(
        "dataset_name", explode(terms).alias("term")
    ).distinct()


def _compute_log_odds(terms: DataFrame) -> DataFrame:
    """Compute leave-one-out `log_odds` for each dataset and domain.

    A domain whose only member is the dataset itself has null log-odds, and is chosen only if no other domain exists.
    """
    labelled_df = terms.where(col("known_domain").isNotNull()).withColumnRenamed(
        "known_domain", "domain"
    )
    term_counts = labelled_df.groupBy("term", "domain").agg(count("*").alias("seen"))
    domain_totals = labelled_df.groupBy("domain").agg(count("*").alias("domain_terms"))
    dataset_totals = terms.groupBy("dataset_name", "known_domain").agg(
        count("*").alias("own_terms")
    )

    is_own_domain = equal_null("known_domain", "domain").cast("int")
    own_term_count = col("own_terms")
    leave_one_out_count = col("seen") - is_own_domain
    domain_scores = (
        lookup_join(terms, term_counts, ["term"], "inner")
        .groupBy("dataset_name", "domain")
        .agg(
            F.sum(when(col("term") == _PRIOR_TERM, leave_one_out_count)).alias("peers"),
            F.sum(log1p(leave_one_out_count / _TERM_PSEUDOCOUNT)).alias("support"),
        )
    )
    leave_one_out_total = col("domain_terms") - is_own_domain * own_term_count
    log_odds = (
        ln("peers")
        + col("support")
        - own_term_count * ln(leave_one_out_total + _DOMAIN_PSEUDOCOUNT)
    )
    candidates = lookup_join(
        dataset_totals,
        lookup_join(domain_scores, domain_totals, ["domain"]),
        ["dataset_name"],
    )
    return candidates.withColumn("log_odds", F.round(log_odds, 9))


def suggest_domains(assets: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each catalog dataset's known domain (if any), most likely domain, and that domain's probability.

    If there are no labelled datasets, the suggestion is null and the confidence is 0.
    """
    terms = materialize(
        lookup_join(
            _extract_terms(assets), get_known_domains(inventory), ["dataset_name"]
        )
    )
    max_log_odds = F.max("log_odds").over(Window.partitionBy("dataset_name"))
    return (
        _compute_log_odds(terms)
        .withColumn("odds", exp(col("log_odds") - max_log_odds))
        .groupBy("dataset_name", "known_domain")
        .agg(
            F.max(struct("log_odds", "domain"))["domain"].alias("suggested_domain"),
            null_to_zero(1 / F.sum("odds")).alias("confidence"),
        )
    )


def held_out_quality(suggestions: DataFrame) -> DataFrame:
    """Return one row with the leave-one-out accuracy and the majority-class baseline."""
    return accuracy(
        suggestions.dropna(subset="known_domain"), "known_domain", "suggested_domain"
    )
