"""Rank localities by predicted votes for each planned outlet."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from venuelens.operators.joins import broadcast_if_small, salted_join
from venuelens.operators.reshaping import (
    all_present,
    repartition_for_fanout,
    with_columns_evaluated_once,
)
from venuelens.plans.modelling.encoding import MeanLabelEncoding
from venuelens.plans.modelling.frames import CATEGORIES, NUMERIC_FEATURES
from venuelens.plans.modelling.model import VotesModel
from venuelens.plans.modelling.scoring import is_scorable, whole_votes
from venuelens.plans.modelling.sweeps import best_options
from venuelens.plans.modelling.trees import TreeEnsemble
from venuelens.sources.workspace import checkpoint_df, materialize_to_parquet

PROFILE = tuple(name for name in (*CATEGORIES, *NUMERIC_FEATURES) if name != "location")
LOCALITIES_PER_BLOCK = 32
LOCALITIES_PER_SWEEP = 400
LOCATION_SLOT = len(NUMERIC_FEATURES) + CATEGORIES.index("location")


def distinct_localities(listings: DataFrame) -> DataFrame:
    """Return the distinct `location` values of listings that have a name and a location."""
    return (
        listings.filter(all_present(["name", "location"])).select("location").distinct()
    )


def best_localities(
    features: DataFrame, localities: DataFrame, model: VotesModel, k: int = 3
) -> DataFrame:
    """Return the top k localities for each scorable plan.

    `features` is the output of `scoring.plan_features`. `planned_log_votes` is the prediction for
    the plan's original locality. Ties are broken by locality name in code-point order. Plans that
    differ only in locality share a profile, which is scored once per locality.
    """
    plans = model.predict(
        features.filter(is_scorable()).distinct(), "planned_log_votes"
    )
    plans = plans.select(
        "plan_id", struct(*PROFILE).alias("profile"), "planned_log_votes"
    )
    plans = materialize_to_parquet(plans, "planned")
    scored = _top_k_candidates(
        plans.select("profile").distinct(), checkpoint_df(localities), model, k
    )
    rank_window = Window.partitionBy("profile").orderBy(desc("log_votes"), "location")
    position = row_number().over(rank_window).alias("position")
    top_k = (
        with_columns_evaluated_once(scored, log_votes=col("prediction"))
        .select("profile", "location", "log_votes", position)
        .filter(col("position") <= k)
    )
    return salted_join(plans, top_k, "profile", spread_by="plan_id").select(
        "plan_id",
        "position",
        "location",
        "log_votes",
        whole_votes("log_votes").alias("estimated_votes"),
        "planned_log_votes",
    )


def _top_k_candidates(
    profiles: DataFrame, localities: DataFrame, model: VotesModel, k: int
) -> DataFrame:
    """Score every (profile, locality) pair and keep at least the top k per profile."""
    encoding = model.preprocessing
    regressor = model.regressor
    if not (
        isinstance(encoding, MeanLabelEncoding) and isinstance(regressor, TreeEnsemble)
    ):
        profiles_df, localities_df = _prepare_block_join(
            profiles, localities, LOCALITIES_PER_BLOCK
        )
        candidates = profiles_df.join(broadcast_if_small(localities_df), "block")
        return model.predict(candidates.select("profile", "profile.*", "location"))
    # Target encoding maps a locality to one number, so one row can score a profile on a whole block.
    profiles_df, localities_df = _prepare_block_join(
        profiles, localities, LOCALITIES_PER_SWEEP
    )
    placeholders = {
        name: lit(0 if name in NUMERIC_FEATURES else "") for name in PROFILE
    }
    members = sort_array(collect_list(struct("location", "location_figure"))).alias(
        "members"
    )
    blocks = (
        encoding.transform(localities_df.withColumns(placeholders))
        .groupBy("block")
        .agg(members)
    )
    blocks = checkpoint_df(blocks)
    options = blocks.select("block", col("members.location_figure").alias("options"))
    location_lookup = blocks.select(
        "block", posexplode("members.location").alias("option", "location")
    )
    encoded_profiles = encoding.transform(
        profiles_df.select("*", "profile.*", lit("").alias("location"))
    )
    candidates = encoded_profiles.drop("location").join(
        broadcast_if_small(options), "block"
    )
    top_k = best_options(candidates, regressor, LOCATION_SLOT, k)
    return top_k.join(broadcast_if_small(location_lookup), ["block", "option"])


def _prepare_block_join(
    profiles: DataFrame, localities: DataFrame, size: int
) -> tuple[DataFrame, DataFrame]:
    """Add a `block` join key: hash localities into blocks and replicate profiles to every block.

    Profiles are repartitioned up front because the join fans them out.
    """
    num_blocks = max(math.ceil(localities.count() / size), 1)
    profiles_df = profiles.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    localities_df = localities.withColumn(
        "block", pmod(F.hash("location"), lit(num_blocks))
    )
    # Use a hash: `distinct` already partitioned by `profile`, so Spark would skip a shuffle on it.
    return repartition_for_fanout(profiles_df, xxhash64("profile")), localities_df
