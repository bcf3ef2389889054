"""Campaign contribution reports. Duplicate filings are counted separately unless a report states otherwise."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    desc_nulls_last,
    explode,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from tallymill.columns import quoted
from tallymill.functions import patterns, text
from tallymill.functions.recode import cut
from tallymill.jobs import gifts
from tallymill.jobs.gifts import AMOUNT_COLUMN, AMOUNT_BIN_EDGES
from tallymill.operators.binning import qcut
from tallymill.operators.cleaning import demean
from tallymill.operators.encoding import collect_categories, multi_hot_array, one_hot
from tallymill.operators.ordering import SortedRows, top_n
from tallymill.operators.quantiles import quantiles
from tallymill.operators.reshape import MARGIN_LABEL, infer_pivot_labels, pivot_table
from tallymill.operators.sets import flag_duplicates, union_tagged
from tallymill.operators.statistics import describe, profile
from tallymill.plans.inputs import load_feed_mapping
from tallymill.scratch import scratch_path
from tallymill.sources.delimited import read_csv, write_csv
from tallymill.sources.tables import load_table, save_table

# Candidates and parties to compare, mapped to their output column labels.
MAIN_CANDIDATES = {"Velmoru, Tiskal": "velmoru", "Drazhun, Okkemi": "drazhun"}
PARTIES = {"Heron": "heron", "Lynx": "lynx"}

EXPORT_COLUMNS = (
    "contribution_id",
    "cand_nm",
    "contbr_nm",
    AMOUNT_COLUMN,
    "contb_receipt_dt",
    "memo_text",
)


def _load_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "contributions")


def _amount_desc_order() -> list:
    return [desc_nulls_last(AMOUNT_COLUMN), "contribution_id"]


def occupation_party_totals(
    spark: SparkSession, data_dir: str, above: int = 2_000_000
) -> DataFrame:
    """Sum contributions by occupation and party, for occupations whose total exceeds ``above``."""
    renames = {"lookup_key": "cand_nm", "lookup_value": "party"}
    parties = (
        load_feed_mapping(spark, data_dir, "parties")
        .select(*renames)
        .withColumnsRenamed(renames)
    )
    return gifts.compute_party_totals(
        _load_contributions(spark, data_dir), parties, PARTIES, above
    )


def top_donor_groups(
    spark: SparkSession, data_dir: str, candidates: Mapping[str, str] = MAIN_CANDIDATES
) -> DataFrame:
    """Return each main candidate's top seven occupations and top ten employers by total amount."""
    return gifts.get_top_donor_groups(
        _load_contributions(spark, data_dir),
        list(candidates),
        occupations=7,
        employers=10,
    )


def contribution_size_shares(
    spark: SparkSession, data_dir: str, candidates: Mapping[str, str] = MAIN_CANDIDATES
) -> DataFrame:
    """Compute each main candidate's contribution count, total and share per amount bin, including empty bins."""
    return gifts.compute_shares_by_amount_bin(
        _load_contributions(spark, data_dir), candidates
    )


def contribution_state_shares(
    spark: SparkSession,
    data_dir: str,
    candidates: Mapping[str, str] = MAIN_CANDIDATES,
    above: int = 100_000,
) -> DataFrame:
    """Compute each main candidate's share of contributions per state, for states whose total exceeds ``above``."""
    return gifts.compute_shares_by_state(
        _load_contributions(spark, data_dir), candidates, above
    )


def decile_bucket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and sum of amounts per exact decile bin, including refunds."""
    amounts = _load_contributions(spark, data_dir).filter(isnotnull(AMOUNT_COLUMN))
    return (
        qcut(amounts, AMOUNT_COLUMN, 10)
        .groupBy("bin")
        .agg(
            count("*").alias("n_gifts"),
            F.min(AMOUNT_COLUMN).alias("min_amount"),
            F.max(AMOUNT_COLUMN).alias("max_amount"),
            F.sum(AMOUNT_COLUMN).alias("total"),
        )
    )


def amount_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of amounts, per candidate and overall."""
    amounts = _load_contributions(spark, data_dir).filter(isnotnull(AMOUNT_COLUMN))
    exploded = amounts.withColumn("is_overall", explode(lit([False, True]))).withColumn(
        "cand_nm", when(col("is_overall"), MARGIN_LABEL).otherwise(col("cand_nm"))
    )
    # A placeholder row with a null amount ensures the overall row is present even when there are no amounts.
    placeholder = spark.range(0, 1, numPartitions=1).select(
        lit(True), lit(MARGIN_LABEL), lit(None)
    )
    keys = ["is_overall", "cand_nm"]
    stats = describe(
        exploded.select(*keys, AMOUNT_COLUMN).dropna().union(placeholder),
        keys,
        AMOUNT_COLUMN,
    )
    return stats.withColumnsRenamed({"min": "min_amount", "max": "max_amount"})


def amount_demean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center each amount by subtracting the mean for its candidate and state."""
    demeaned = demean(
        _load_contributions(spark, data_dir), ["cand_nm", "contbr_st"], AMOUNT_COLUMN
    )
    return demeaned.select("contribution_id", "group_count", "group_mean", "demeaned")


def contribution_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each contribution's candidate and amount bin for use as model features."""
    contributions = _load_contributions(spark, data_dir)
    candidate_flags = multi_hot_array(
        array("cand_nm"), collect_categories(contributions, "cand_nm")
    )
    size_flags = one_hot(
        cut(AMOUNT_COLUMN, AMOUNT_BIN_EDGES), range(len(AMOUNT_BIN_EDGES) - 1), "size_"
    )
    return contributions.select(
        "contribution_id", candidate_flags.alias("cand_flags"), *size_flags
    )


def duplicate_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate contributions so that callers can deduplicate by keeping the first or last filing."""
    contributions = _load_contributions(spark, data_dir).select(
        "contribution_id", *gifts.CONTRIBUTION_KEYS
    )
    return flag_duplicates(
        contributions, gifts.CONTRIBUTION_KEYS, "contribution_id"
    ).drop(*gifts.CONTRIBUTION_KEYS)


def contribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the contributions table: data type and non-null, null and distinct counts."""
    return profile(_load_contributions(spark, data_dir))


def largest_contributions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the ``n`` largest contributions per candidate and state."""
    keys = ["cand_nm", "contbr_st"]
    ranked = top_n(
        _load_contributions(spark, data_dir).dropna(subset=[*keys, AMOUNT_COLUMN]),
        _amount_desc_order(),
        n,
        keys,
    )
    return ranked.select(*keys, "rank", "contribution_id", "contbr_nm", AMOUNT_COLUMN)


def _sort_by_amount(spark: SparkSession, data_dir: str) -> SortedRows:
    return SortedRows(
        _load_contributions(spark, data_dir).select("contribution_id", AMOUNT_COLUMN),
        _amount_desc_order(),
    )


def contributions_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each contribution a zero-based global row number, ordered by descending amount."""
    return _sort_by_amount(spark, data_dir).rows.select(
        "contribution_id", "position", AMOUNT_COLUMN
    )


def contribution_slices(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Preview ``n`` rows each from the head, middle and tail of the sorted contributions."""
    sorted_rows = _sort_by_amount(spark, data_dir)
    slices = {
        "head": sorted_rows.head(n),
        "middle": sorted_rows.slice(sorted_rows.size // 2, n),
        "tail": sorted_rows.tail(n),
    }
    return union_tagged(slices, "slice").select(
        "slice", "contribution_id", "position", AMOUNT_COLUMN
    )


def candidate_tail_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5th and 95th percentile amounts per candidate by rank, without interpolation."""
    contributions = _load_contributions(spark, data_dir).filter(isnotnull("cand_nm"))
    return quantiles(
        contributions,
        "cand_nm",
        AMOUNT_COLUMN,
        {"low_amount": 0.05, "high_amount": 0.95},
        method="rank",
    )


def employer_candidate_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the contribution total and count for every employer-candidate pair; a null key marks a margin.

    The wide pivot table, with two columns per candidate, is saved as ``employer_gifts``.
    """
    contributions = gifts.filter_positive_contributions(
        _load_contributions(spark, data_dir)
    )
    pivot_input = contributions.select(
        col("contbr_employer").alias("employer"), "cand_nm", AMOUNT_COLUMN
    ).dropna()
    labels = infer_pivot_labels(pivot_input, "cand_nm")
    measures = {"total": (F.sum, AMOUNT_COLUMN), "n_gifts": (count, AMOUNT_COLUMN)}
    pivoted = pivot_table(
        pivot_input, "employer", "cand_nm", labels, measures, fill=0, margins=True
    ).filter("n_gifts_all > 0")
    candidate_structs = [
        struct(
            lit(candidate).cast("string").alias("cand_nm"),
            *[col(quoted(f"{measure}_{label}")).alias(measure) for measure in measures],
        )
        for candidate, label in (labels | {None: MARGIN_LABEL.lower()}).items()
    ]
    saved = save_table(
        pivoted, output_dir or scratch_path(spark, "output"), "employer_gifts"
    )
    return saved.select(
        when(~col("is_margin"), col("employer")).alias("employer"),
        inline(array(*candidate_structs)),
    )


def refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each refund to every contribution it could reverse, flagging pairs whose amounts offset exactly."""
    return gifts.join_refunds_to_contributions(_load_contributions(spark, data_dir))


def contributions_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export contributions as pipe-delimited CSV with a header and NULL for nulls, then reload with the same schema."""
    contributions = _load_contributions(spark, data_dir)
    path = f"{output_dir or scratch_path(spark, 'output')}/contributions.csv"
    write_csv(
        contributions,
        path,
        separator="|",
        null="NULL",
        header=True,
        columns=EXPORT_COLUMNS,
    )
    schema = contributions.select(*EXPORT_COLUMNS).schema
    return read_csv(
        spark,
        [path],
        schema,
        separator="|",
        null="NULL",
        header=True,
        multiline=True,
        line_end="\n",
    )


def email_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every email address from the memos, with its offset, username, domain and suffix."""
    with_email = _load_contributions(spark, data_dir).filter(
        patterns.has_email("memo_text")
    )
    matches = posexplode(patterns.find_emails("memo_text")).alias("match_no", "match")
    return with_email.select("contribution_id", matches).select(
        "contribution_id",
        "match_no",
        col("match.start").alias("start_at"),
        col("match.text").alias("address"),
        *[f"match.{group}" for group in patterns.EMAIL_GROUPS],
    )


def email_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two versions of each memo: with email addresses redacted, and rewritten as labelled components."""
    return _load_contributions(spark, data_dir).select(
        "contribution_id",
        patterns.has_email("memo_text").alias("has_address"),
        patterns.replace_emails("memo_text", "REDACTED").alias("redacted"),
        patterns.replace_emails(
            "memo_text", "Username: $1, Domain: $2, Suffix: $3"
        ).alias("rewritten"),
    )


def donor_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each donor name split on commas, rejoined with ``::``, tokenized on whitespace and title-cased."""
    name_parts = text.split_literal("contbr_nm", ",", trim=True)
    return _load_contributions(spark, data_dir).select(
        "contribution_id",
        name_parts.alias("pieces"),
        array_join(name_parts, "::").alias("joined"),
        text.find_substring("contbr_nm", ",").alias("comma_at"),
        text.count_substring("contbr_nm", ",").alias("n_commas"),
        text.words(text.replace_text("contbr_nm", ",")).alias("words"),
        text.title_case("contbr_nm").alias("title_case"),
    )
