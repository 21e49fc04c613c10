"""One-to-one record linkage by name similarity, for two systems that share no join key.

The result equals a greedy pass over all candidate pairs, ordered by descending similarity, then by left and right id.
Links are computed in parallel rounds, since a mutual best match is a link regardless of the other pairs.

Records with the same normalized name form a *set* and have the same candidates, so pairs are stored between sets. A
set's records get consecutive row numbers (``seat``) in id order and are linked in that order. A thousand duplicate
names on each side therefore need one pair and one round instead of a million pairs and a thousand rounds.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from functools import partial, reduce
from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.operators.ordering import with_global_row_number
from tallymill.operators.similarity import normalize_name, set_similarity_join, trigrams
from tallymill.runtime.concurrency import run_concurrently
from tallymill.runtime.scratch import materialize, materialize_all
from tallymill.runtime.sizing import broadcast_if_small

_SIDES = ("left", "right")


def link_by_name(
    left: DataFrame, right: DataFrame, threshold: Decimal | float
) -> DataFrame:
    """Return each left record's ``left_id``, the ``right_id`` and ``similarity`` of its link, and ``candidate_count``.

    Both sides must have a unique ``id`` and a ``name``. Similarity is the Jaccard index of the trigrams of two names,
    using only letters and digits. A name that is null or has fewer than three such characters has no candidates.
    """
    grouped_sides = run_concurrently(
        left.sparkSession,
        partial(_group_by_trigram_set, left, "left"),
        partial(_group_by_trigram_set, right, "right"),
    )
    sets, records = (dict(zip(_SIDES, dfs)) for dfs in zip(*grouped_sides))
    pairs = materialize(set_similarity_join(sets["left"], sets["right"], threshold))
    right_set_sizes = sets["right"].select(
        *alias_columns(right_set="set_id"), "n_records"
    )
    candidate_counts = (
        pairs.join(right_set_sizes, "right_set")
        .groupBy("left_set")
        .agg(*alias_columns(candidates="sum(n_records)"))
    )
    return (
        left.select(alias_columns(left_id="id"))
        .join(
            records["left"].join(
                broadcast_if_small(materialize(candidate_counts)), "left_set"
            ),
            "left_id",
            "left",
        )
        .join(_match_greedily(pairs, records), "left_id", "left")
        .select(
            "left_id",
            "right_id",
            "similarity",
            *alias_columns(candidate_count="nvl(candidates, 0)"),
        )
    )


def _group_by_trigram_set(records: DataFrame, side: str) -> tuple[DataFrame, DataFrame]:
    """Return one side's sets with their trigrams, and its records with their set id and row number."""
    normalized = records.select(
        "id", *alias_columns(letters=normalize_name("name"))
    ).filter("length(letters) >= 3")
    numbered = with_global_row_number(normalized, ["letters", "id"], "seat")
    sets = materialize(
        numbered.groupBy("letters").agg(
            *alias_columns(set_id="min(seat)", n_records="count(*)")
        )
    )
    members = numbered.join(broadcast_if_small(sets), "letters").select(
        "set_id", "seat", "id"
    )
    tokenized = sets.withColumn(
        "characters", F.regexp_extract_all("letters", F.lit("."), 0)
    )
    return (
        tokenized.select(
            "set_id", "n_records", *alias_columns(elements=trigrams("characters"))
        ),
        members.toDF(f"{side}_set", f"{side}_seat", f"{side}_id"),
    )


def _match_greedily(pairs: DataFrame, free: Mapping[str, DataFrame]) -> DataFrame:
    """Match in rounds, alternating the proposing side. Each round is materialized and links at least the best remaining pair."""
    links_by_round = []
    for chooser, other in cycle([_SIDES, _SIDES[::-1]]):
        pairs = pairs.select("left_set", "right_set", "similarity")
        for side in _SIDES:
            set_aggregates = {
                f"{side}_next": f"min({side}_seat)",
                f"{side}_head": f"min({side}_id)",
                f"{side}_free": "count(*)",
            }
            pairs = pairs.join(
                free[side].groupBy(f"{side}_set").agg(*alias_columns(**set_aggregates)),
                f"{side}_set",
            )
        pairs = materialize(pairs)
        if links_by_round and pairs.isEmpty():
            break
        links_by_round.append(materialize(_certain_links(pairs, free, chooser, other)))
        unlinked = (
            free[side].join(links_by_round[-1], f"{side}_id", "left_anti")
            for side in _SIDES
        )
        remaining_candidates = (
            records.join(pairs, f"{side}_set", "left_semi")
            for side, records in zip(_SIDES, unlinked)
        )
        free = dict(zip(_SIDES, materialize_all(*remaining_candidates)))
    return reduce(DataFrame.union, links_by_round)


def _certain_links(
    pairs: DataFrame, free: Mapping[str, DataFrame], chooser: str, other: str
) -> DataFrame:
    """Link each set's unmatched records to its best candidates in order, stopping at the first that a competing set could take."""
    competitor_window = Window.partitionBy(f"{other}_set").orderBy(
        F.desc("similarity"), f"{chooser}_head"
    )
    preference_window = Window.partitionBy(f"{chooser}_set").orderBy(
        F.desc("similarity"), f"{other}_id"
    )
    competitor_sort_key, own_sort_key = (
        F.struct(alias_columns(distance="-similarity", id=f"{chooser}_{suffix}"))
        for suffix in ("head", "id")
    )
    num_candidates_sql = "IF(is_first, least(left_free, right_free), 1)"
    outranks_competitors = F.col("is_first") & (
        F.isnull("rival") | (own_sort_key < F.col("rival"))
    )
    return (
        pairs.withColumns(
            {
                "is_first": F.row_number().over(competitor_window) == 1,
                "rival": F.lead(competitor_sort_key).over(competitor_window),
            }
        )
        .withColumn(
            f"{other}_seat",
            F.explode(
                F.expr(
                    f"sequence({other}_next, {other}_next + {num_candidates_sql} - 1)"
                )
            ),
        )
        .join(free[other].drop(f"{other}_set"), f"{other}_seat")
        .withColumn("turn", F.row_number().over(preference_window))
        .filter(f"turn <= {chooser}_free")
        .withColumn(f"{chooser}_seat", F.expr(f"{chooser}_next + turn - 1"))
        .join(free[chooser].drop(f"{chooser}_set"), f"{chooser}_seat")
        .withColumn(
            "is_certain", F.bool_and(outranks_competitors).over(preference_window)
        )
        .filter("is_certain")
        .select("left_id", "right_id", "similarity")
    )
