"""Entry points that run each report on a data directory. An export's raw tables are curated on read."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from survey_lake.reports import customers, follow_up, history, motives, scores, stores
from survey_lake.sources.tables import ExportedTables, open_tables


def score_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net promoter score per store and month."""
    return scores.by_store_month(open_tables(spark, data_dir).surveys())


def score_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score per journey, survey type and channel, with all subtotals."""
    return scores.cube(open_tables(spark, data_dir).surveys())


def score_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's trailing 30-day and year-to-date scores."""
    return scores.compute_rolling_scores(open_tables(spark, data_dir).surveys())


def store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly store rankings with margins of error."""
    return scores.rank_stores(open_tables(spark, data_dir).surveys())


def employee_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's score with that of their peers in the same store."""
    return scores.compute_employee_scores(open_tables(spark, data_dir).surveys())


def score_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly counts per store, flagging significant increases in the share of detractors."""
    return scores.detect_score_drops(open_tables(spark, data_dir).surveys())


def score_by_spend_and_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score by purchase amount and response delay."""
    return scores.by_spend_and_delay(open_tables(spark, data_dir).surveys())


def survey_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each survey's versions with their validity periods (SCD Type 2)."""
    return history.build_survey_history(open_tables(spark, data_dir).deliveries())


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the surveys inserted or updated since ``as_of``."""
    return history.diff_snapshots(open_tables(spark, data_dir).raw_surveys(), as_of)


def score_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's score as restated by late-arriving deliveries and edits."""
    return history.compute_score_restatements(open_tables(spark, data_dir).deliveries())


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per customer with the latest valid contact details."""
    return customers.build_customer_dimension(open_tables(spark, data_dir).surveys())


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared tax ID, email address or phone number."""
    return customers.resolve_identities(open_tables(spark, data_dir).raw_surveys())


def customer_class_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeat customers' transitions between rating classes."""
    return customers.compute_class_transitions(open_tables(spark, data_dir).surveys())


def customer_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 60-day repeat purchase rate per rating."""
    return customers.return_rate(open_tables(spark, data_dir).surveys())


def store_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's names with their validity periods (SCD Type 2)."""
    return stores.build_name_history(open_tables(spark, data_dir).surveys())


def answer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answer, comment and contact detail coverage per store and month."""
    return stores.compute_answer_coverage(open_tables(spark, data_dir).surveys())


def answer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of answers submitted minutes apart for the same employee."""
    return stores.detect_answer_bursts(open_tables(spark, data_dir).surveys())


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to five answers per store and rating class for manual audit, with sampling weights."""
    return stores.draw_stratified_sample(open_tables(spark, data_dir).surveys())


def revision_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the current revisions to one row per changed field."""
    return follow_up.build_change_log(open_tables(spark, data_dir).revisions())


def operator_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each call operator's monthly workload and rating changes."""
    return follow_up.operator_activity(open_tables(spark, data_dir).revisions())


def rating_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare original ratings with current ratings."""
    tables = open_tables(spark, data_dir)
    return follow_up.compute_rating_recovery(tables.surveys(), tables.raw_revisions())


def _load_cases(tables: ExportedTables) -> DataFrame:
    return follow_up.build_cases(
        tables.surveys(), tables.raw_surveys(), tables.raw_revisions()
    )


def detractor_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the detractors contacted and the time to first contact per store."""
    return follow_up.summarize_follow_up(_load_cases(open_tables(spark, data_dir)))


def detractor_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detractors awaiting first contact per store and day."""
    return follow_up.compute_daily_backlog(_load_cases(open_tables(spark, data_dir)))


def detractor_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's queue of detractors to call."""
    tables = open_tables(spark, data_dir)
    return follow_up.build_call_list(tables.surveys(), tables.raw_revisions())


def motive_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most cited motives per store and polarity."""
    return motives.rank_motives(open_tables(spark, data_dir).survey_docs())


def motive_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four motives."""
    return motives.frequent_sets(open_tables(spark, data_dir).survey_docs())


def motive_text_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the flat table's stringified lists into individual motives."""
    tables = open_tables(spark, data_dir)
    return motives.parse_motives_from_text(
        tables.surveys(with_motives=True),
        motives.extract_known_motives(tables.survey_docs()),
    )


def comment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that distinguish detractor comments from promoter comments."""
    return motives.find_distinctive_terms(open_tables(spark, data_dir).surveys())
