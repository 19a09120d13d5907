"""Reports on the motives customers select and the terms they use in comments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from survey_lake.functions.ratings import in_rating_class, is_valid_rating
from survey_lake.functions.text import labels, terms
from survey_lake.operators.itemsets import find_frequent_itemsets
from survey_lake.operators.joins import join_on
from survey_lake.operators.ordered import top_n_per_group
from survey_lake.operators.versions import current_documents
from survey_lake.session import materialize

# Maps each motive list to the prefix that identifies its items when the two lists are combined.
POLARITY_SIGNS = {"negative": "-", "positive": "+"}


def extract_cited_motives(documents: DataFrame, *fields: str) -> DataFrame:
    """Select ``id``, ``fields`` and the ``negative`` and ``positive`` motives from each survey's latest document.

    Motives are trimmed, lowercased and deduplicated.
    """
    motive_exprs = [
        f"rating.motives.{polarity}.description AS {polarity}"
        for polarity in POLARITY_SIGNS
    ]
    latest_documents = current_documents(documents, *fields, *motive_exprs)
    return latest_documents.withColumns(
        {polarity: labels(polarity) for polarity in POLARITY_SIGNS}
    )


def signed_motives() -> Column:
    """Merge both arrays from ``extract_cited_motives`` into one sorted array of sign-prefixed motives."""

    def prefix_with_sign(polarity: str) -> Column:
        return F.transform(
            polarity, lambda motive: F.concat(F.lit(POLARITY_SIGNS[polarity]), motive)
        )

    return F.sort_array(F.concat(*map(prefix_with_sign, POLARITY_SIGNS)))


def rank_motives(documents: DataFrame, limit: int = 3) -> DataFrame:
    """Rank the most cited motives per store and polarity, with their share of citing surveys and mean rating."""
    group_keys = ["store_id", "polarity"]
    motive_lists = extract_cited_motives(
        documents, "store.id AS store_id", "rating.value AS rating_value"
    ).unpivot(["store_id", "rating_value"], list(POLARITY_SIGNS), "polarity", "motives")
    motive_counts = materialize(
        motive_lists.select(
            *group_keys,
            "rating_value",
            F.posexplode("motives").alias("place", "motive"),
        )
        .groupBy(*group_keys, "motive")
        .agg(
            F.count("*").alias("n_surveys"),
            F.count_if(F.col("place") == 0).alias("n_first"),
            F.avg(F.when(is_valid_rating(), F.col("rating_value"))).alias(
                "mean_rating"
            ),
        )
    )
    # Each non-empty list has exactly one motive at position 0, so summing n_first counts the citing surveys.
    group_totals = motive_counts.groupBy(*group_keys).agg(
        F.sum("n_first").alias("n_citing")
    )
    top_motives = top_n_per_group(
        motive_counts, group_keys, [F.desc("n_surveys"), "motive"], limit
    )
    share = (F.col("n_surveys") / F.col("n_citing")).alias("share")
    return join_on(top_motives, group_totals, group_keys).select(
        *group_keys, "rank", "motive", "n_surveys", share, "mean_rating"
    )


def frequent_sets(
    documents: DataFrame, max_size: int = 4, support_denominator: int = 500
) -> DataFrame:
    """Find frequent itemsets of motives. A ``lift`` of 1 is the value expected under independence.

    An itemset must appear in at least two surveys and have a support of at least ``1 / support_denominator``.
    """
    baskets = (
        extract_cited_motives(documents)
        .groupBy(signed_motives().alias("items"))
        .agg(F.count("*").alias("weight"))
    )
    baskets = materialize(baskets).where(F.size("items") > 0)
    total_weight = baskets.agg(F.sum("weight")).first()[0] or 0
    itemsets = find_frequent_itemsets(
        baskets,
        min_weight=max(2, -(-total_weight // support_denominator)),
        max_size=max_size,
    )
    itemsets = itemsets.withColumn("support", F.col("weight") / total_weight)

    item_support = itemsets.where(F.size("itemset") == 1).selectExpr(
        "itemset[0] AS item", "support AS alone"
    )
    return (
        itemsets.where(F.size("itemset") > 1)
        .withColumn("item", F.explode("itemset"))
        .join(item_support, "item")
        .groupBy("itemset", "weight", "support")
        .agg(F.product("alone").alias("by_chance"))
        .select(
            F.array_join("itemset", " | ").alias("motives"),
            F.size("itemset").alias("size"),
            F.col("weight").alias("n_surveys"),
            "support",
            (F.col("support") / F.col("by_chance")).alias("lift"),
        )
    )


def extract_known_motives(documents: DataFrame) -> DataFrame:
    """Return the distinct ``motive`` values across all documents, trimmed and lowercased."""
    motive_arrays = [
        F.coalesce(f"rating.motives.{polarity}.description", F.array())
        for polarity in POLARITY_SIGNS
    ]
    raw_motives = documents.select(
        F.explode(F.concat(*motive_arrays)).alias("motive")
    ).dropna()
    return raw_motives.select(F.lower(F.trim("motive")).alias("motive")).distinct()


def parse_motives_from_text(surveys: DataFrame, known_motives: DataFrame) -> DataFrame:
    """Parse the flat tables' stringified lists into motives, preserving ``known_motives`` that contain commas.

    Uses greedy left-to-right matching: take the longest token sequence that matches a known motive,
    falling back to a single token. Each distinct string is parsed only once.
    """
    motive_columns = [
        F.col(f"rating_motives_{polarity}_description").alias(polarity)
        for polarity in POLARITY_SIGNS
    ]
    texts = surveys.select("id", *motive_columns).unpivot(
        "id", list(POLARITY_SIGNS), "polarity", "text"
    )
    text = F.col("text")
    texts = materialize(
        texts.where(text.startswith("[") & text.endswith("]") & (text != "[]"))
    )
    known_motives = materialize(known_motives)
    max_tokens = 1 + (
        known_motives.agg(F.max(F.regexp_count("motive", F.lit(",")))).first()[0] or 0
    )

    tokens = F.split(F.substr(text, F.lit(2), F.length(text) - 2), ", ")
    ngrams = (
        texts.select("text")
        .distinct()
        .withColumn("pieces", tokens)
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("pieces"))))
        .withColumn(
            "length",
            F.explode(
                F.expr(f"sequence(1, least({max_tokens}, size(pieces) - start + 1))")
            ),
        )
        .withColumn("run", F.array_join(F.slice("pieces", "start", "length"), ", "))
    )
    matched = ngrams.join(
        known_motives, F.lower(F.trim("run")) == F.col("motive"), "left"
    )
    candidates = matched.withColumn("known", F.col("motive").isNotNull()).where(
        "known OR length = 1"
    )
    candidate_struct = F.struct(
        "start", (-F.col("length")).alias("order"), "length", "run", "known"
    )
    candidates_by_text = candidates.groupBy("text").agg(
        F.collect_list(candidate_struct).alias("options")
    )

    def append_if_adjacent(acc: Column, candidate: Column) -> Column:
        # Candidates are sorted by start, longest first. Accept one only if it starts where the previous match ended.
        last_match = F.try_element_at(acc, F.lit(-1))
        is_adjacent = candidate["start"] == F.coalesce(
            last_match["start"] + last_match["length"], F.lit(1)
        )
        return F.when(is_adjacent, F.concat(acc, F.array(candidate))).otherwise(acc)

    selected_matches = F.aggregate(
        F.sort_array("options"), F.slice("options", 1, 0), append_if_adjacent
    )
    parsed = candidates_by_text.select(
        "text", F.posexplode(selected_matches).alias("index", "taken")
    )
    return join_on(texts, parsed, ["text"]).select(
        "id",
        "polarity",
        (F.col("index") + 1).alias("position"),
        F.nullif("taken.run", F.lit("null")).alias("motive"),
        "taken.known",
    )


def find_distinctive_terms(surveys: DataFrame, min_surveys: int = 5) -> DataFrame:
    """Find terms that distinguish detractor comments from promoter comments.

    A ``ratio`` above 1 means the term is relatively more frequent among detractors.
    """
    non_passive_surveys = surveys.where(
        in_rating_class("detractor") | in_rating_class("promoter")
    )
    survey_terms = non_passive_surveys.select(
        "rating_value", F.posexplode(terms("rating_comment")).alias("place", "term")
    )
    # Each comment with terms has exactly one at position 0, so counting first terms counts those comments.
    is_detractor = in_rating_class("detractor")
    is_first_term = F.col("place") == 0
    term_counts = materialize(
        survey_terms.groupBy("term").agg(
            F.count_if(is_detractor).alias("n_detractors"),
            F.count_if(~is_detractor).alias("n_promoters"),
            F.count_if(is_detractor & is_first_term).alias("first_detractors"),
            F.count_if(~is_detractor & is_first_term).alias("first_promoters"),
        )
    )

    def smoothed_share(segment: str) -> Column:
        return (F.col(f"n_{segment}") + 1) / (
            term_counts.agg(F.sum(f"first_{segment}")).scalar() + 2
        )

    ratio = smoothed_share("detractors") / smoothed_share("promoters")
    return term_counts.where(
        F.col("n_detractors") + F.col("n_promoters") >= min_surveys
    ).select("term", "n_detractors", "n_promoters", ratio.alias("ratio"))
