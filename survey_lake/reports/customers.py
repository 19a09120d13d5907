"""Customer reports: dimension table, identity resolution and repeat-customer behavior."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from survey_lake.functions.ratings import is_valid_rating, rating_class
from survey_lake.functions.text import (
    email_address,
    has_text,
    phone_digits,
    tax_id_text,
)
from survey_lake.functions.times import micros, micros_between, shift_timestamp
from survey_lake.operators.components import connected_components
from survey_lake.operators.joins import with_group_aggregates
from survey_lake.operators.ordered import previous_value, scan_groups, sum_before
from survey_lake.reports.scores import answers
from survey_lake.session import materialize


def build_customer_dimension(surveys: DataFrame) -> DataFrame:
    """Build one record per customer, using the latest valid value of each contact field."""
    contact_fields = {
        "name": F.when(has_text("customer_name"), F.trim("customer_name")),
        "email": email_address("customer_email"),
        "phone": phone_digits("customer_phone"),
        "cpf": tax_id_text("customer_cpf"),
    }

    def latest_non_null(name: str) -> Column:
        return F.max(
            F.when(F.col(name).isNotNull(), F.struct("rating_dateTime", "id", name))
        )[name].alias(name)

    return (
        surveys.where("customer_id IS NOT NULL")
        .withColumns(contact_fields)
        .groupBy("customer_id")
        .agg(
            *map(latest_non_null, contact_fields),
            F.count("*").alias("n_surveys"),
            F.count_distinct("store_id").alias("n_stores"),
            F.min("rating_dateTime").alias("first_answer"),
            F.max("rating_dateTime").alias("last_answer"),
        )
    )


def resolve_identities(deliveries: DataFrame, max_accounts: int = 10) -> DataFrame:
    """Group accounts linked directly or transitively by a shared tax ID, email address or phone number.

    Identifiers shared by more than ``max_accounts`` accounts are treated as placeholders and ignored.
    """
    identifiers = F.array(
        F.when(F.col("customer_cpf") > 0, F.col("customer_cpf").cast("string")),
        email_address("customer_email"),
        phone_digits("customer_phone"),
    )
    identified = deliveries.where("customer_id IS NOT NULL")
    account_identifiers = materialize(
        identified.select(
            "customer_id", F.posexplode(identifiers).alias("kind", "value")
        ).distinct()
    )
    shared_identifiers = with_group_aggregates(
        account_identifiers.where("value IS NOT NULL"),
        ["kind", "value"],
        F.count("*").alias("holders"),
        F.min("customer_id").alias("first_holder"),
    ).where(F.col("holders").between(2, max_accounts))
    # Linking each account to the identifier's lowest customer ID connects them all without generating every pair.
    edges = shared_identifiers.select("customer_id", "first_holder")
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    return (
        account_identifiers.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("component", "customer_id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def compute_class_transitions(surveys: DataFrame) -> DataFrame:
    """Count transitions between promoter, passive and detractor across each customer's consecutive answers."""
    rated = answers(surveys, "customer_id", "rating_dateTime").select(
        "customer_id", "rating_dateTime", "id", rating_class().alias("to_class")
    )
    transitions = scan_groups(
        rated,
        ["customer_id"],
        ["rating_dateTime", "id"],
        from_class=previous_value("to_class"),
        since=previous_value("rating_dateTime"),
    )
    transition_counts = (
        transitions.where("from_class IS NOT NULL")
        .groupBy("from_class", "to_class")
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.avg(
                micros_between("since", "rating_dateTime") / micros(timedelta(days=1))
            ).alias("mean_days"),
        )
    )
    share = F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy("from_class"))
    return transition_counts.select(
        "from_class",
        "to_class",
        "n_moves",
        "n_customers",
        share.alias("share"),
        "mean_days",
    )


def return_rate(
    surveys: DataFrame, horizon: timedelta = timedelta(days=60)
) -> DataFrame:
    """Compute, per rating, the share of answers followed by a repeat purchase within ``horizon``.

    Only answers whose full horizon is covered by the data are included. To avoid a range join between
    answers and purchases, the customer's cumulative purchase count is compared at both ends of the horizon.
    """
    surveys = materialize(
        surveys.select(
            "id", "customer_id", "timestamp", "rating_dateTime", "rating_value"
        )
    )
    last_purchase_time = surveys.agg(F.max("timestamp")).scalar()
    horizon_start = F.col("rating_dateTime")
    horizon_end = shift_timestamp("rating_dateTime", horizon)
    is_observed = is_valid_rating() & (horizon_end <= last_purchase_time)
    own_purchase_in_horizon = F.coalesce(
        (F.col("timestamp") > horizon_start) & (F.col("timestamp") <= horizon_end),
        F.lit(False),
    )

    def make_event(time: Column, sign: int) -> Column:
        return F.struct(time.alias("time"), F.lit(sign).alias("sign"))

    flagged = surveys.where("customer_id IS NOT NULL").withColumns(
        {"observed": is_observed, "own": own_purchase_in_horizon}
    )
    events = flagged.select(
        "customer_id",
        "id",
        "rating_value",
        "own",
        F.inline(
            F.array(
                make_event(F.col("timestamp"), 0),
                make_event(F.when(F.col("observed"), horizon_start), -1),
                make_event(F.when(F.col("observed"), horizon_end), 1),
            )
        ),
    ).where("time IS NOT NULL")
    # Purchases sort first on ties, so the count at a horizon boundary includes purchases at that timestamp.
    is_boundary = F.col("sign") != 0
    cumulative_counts = scan_groups(
        events,
        ["customer_id"],
        ["time", is_boundary, "id"],
        purchases=sum_before((~is_boundary).cast("int")),
    )
    repeat_purchases = (
        cumulative_counts.where(is_boundary)
        .groupBy("id", "rating_value", "own")
        .agg(
            (
                F.sum(F.col("sign") * F.col("purchases")) - F.col("own").cast("int")
            ).alias("later")
        )
    )
    rating_counts = repeat_purchases.groupBy("rating_value").agg(
        F.count("*").alias("n_observed"),
        F.count_if(F.col("later") > 0).alias("n_returned"),
        F.sum("later").alias("n_later_purchases"),
    )
    return rating_counts.withColumn(
        "return_rate", F.col("n_returned") / F.col("n_observed")
    )
