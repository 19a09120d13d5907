"""A naive Bayes text classifier that stores its model as a table to scale with vocabulary and label count.

Per-label term frequencies are interpolated with corpus frequencies (Jelinek-Mercer smoothing). A term
never seen with a label then adds nothing to its score, so only observed (term, label) pairs are stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_lake.operators.joins import join_on, with_group_aggregates
from survey_lake.operators.ordered import top_n_per_group
from survey_lake.session import materialize

# Log-odds are summed as fixed-point integers in this unit, so summation order cannot affect ties.
_FIXED_POINT_UNIT = 1e-9


def predict_top_labels(
    texts: DataFrame, training_data: DataFrame, limit: int, smoothing: float = 0.3
) -> DataFrame:
    """Return the ``limit`` most likely ``label`` values for each ``id`` in ``texts``, with their ``rank``.

    Both inputs need a ``terms`` array without duplicates; ``training_data`` also needs ``labels``. Both
    are read twice and should be cheap to read. The result is empty if there is no training data.
    """
    # Append a null sentinel term to every example; its count is the number of examples per label.
    term_counts = materialize(
        training_data.select(F.explode("labels").alias("label"), "terms")
        .select(
            "label",
            F.explode(F.array_append("terms", F.lit(None).cast("string"))).alias(
                "term"
            ),
        )
        .groupBy("label", "term")
        .agg(F.count("*").alias("n"))
    )
    n, is_word = F.col("n"), F.col("term").isNotNull()
    label_stats = term_counts.groupBy("label").agg(
        F.sum(F.when(is_word, n)).alias("of_label"),
        F.floor(F.log(F.sum(F.when(~is_word, n))) / _FIXED_POINT_UNIT).alias("prior"),
    )
    word_counts = term_counts.where(is_word)
    pairs = join_on(
        with_group_aggregates(word_counts, ["term"], F.sum(n).alias("of_term")),
        label_stats,
        ["label"],
    )
    lift = (n / F.col("of_label")) / (
        F.col("of_term") / word_counts.agg(F.sum(n)).scalar()
    )
    evidence = F.floor(F.log1p((1 - smoothing) / smoothing * lift) / _FIXED_POINT_UNIT)
    model = materialize(
        pairs.select("term", "label", "prior", evidence.alias("evidence"))
    )

    # Of the labels that share no term with a text, only those with the highest priors can rank in its top N.
    top_labels = label_stats.orderBy(F.desc("prior"), "label").limit(limit)
    defaults = top_labels.agg(
        F.collect_list(
            F.struct("label", "prior", F.lit(0).cast("bigint").alias("evidence"))
        )
    )
    candidates = (
        texts.select("id", F.explode("terms").alias("term"))
        .join(model, "term")
        .drop("term")
        .unionByName(
            texts.withColumn("defaults", defaults.scalar()).select(
                "id", F.inline("defaults")
            )
        )
    )
    scores = candidates.groupBy("id", "label").agg(
        (F.max("prior") + F.sum("evidence")).alias("score")
    )
    return top_n_per_group(scores, ["id"], [F.desc("score"), "label"], limit).select(
        "id", "rank", "label"
    )
