"""Each user's best not yet rated businesses in the cities where they rate.

Pairs of a user and a business far outnumber both, so they exist only inside tasks: a task gets a piece
of a city's businesses and some of its visitors, and returns each visitor's best.

Scoring all of a large city would still be quadratic. So its businesses are listed by their `lead`, the
most by which any user can score them above one benchmark business. A user scores the first piece of
the list, and then only the pieces whose lead could displace their last pick (the threshold algorithm
of Fagin et al., 2003). The picks are the same as if all had been scored.
"""

from __future__ import annotations

from statistics import median

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.boosting.bounds import score_margin_upper_bound
from starcast.boosting.crossing import CrossScorer
from starcast.boosting.model import BoostedModel
from starcast.operators.datasets import FeatureTables, find_hot_ids
from starcast.operators.ordering import running_totals, top_per_group
from starcast.operators.skew import HotKeys, two_sided_salted_join, spread_join
from starcast.schema import PAIR_KEYS, PROFILE_FEATURES, USER_FEATURES
from starcast.session import materialize, run_concurrently, get_parallelism

# Whether a business with this lead and id could get into the user's list.
_CAN_ENTER_TOP_K = "needed_lead IS NULL OR lead > needed_lead OR (lead = needed_lead AND business_id < last_id)"

# A task scores this many entries of a city's list at a time, for about this many visitors.
_PIECE = 1000
_VISITORS = 2000

_CITY_CHUNK_KEYS = ["city", "piece"]


def top_recommendations(
    model: BoostedModel,
    tables: FeatureTables,
    ratings: DataFrame,
    businesses: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Up to `k` picks per user by falling prediction, ties by id. Repeated entity rows count with their best.

    `businesses` gives each `business_id` its `city`.
    """
    sources = [
        tables.users,
        tables.profile,
        businesses.select("business_id", "city").dropna(),
    ]
    users, profile, locations = run_concurrently(
        lambda rows: materialize(rows.distinct()), sources
    )
    hot, (crowded_users, crowded_businesses) = find_hot_ids(ratings), tables.crowded
    benchmark = _select_benchmark(model, profile)
    profile = profile.withColumn("lead", score_margin_upper_bound(model, benchmark))
    lists = _rank_candidates_by_city(
        materialize(
            spread_join(profile, locations, ["business_id"], hot=crowded_businesses)
        )
    )

    # A business without a profile is on no list, but rating it still makes its city one of the user's.
    places = locations.join(
        lists.select("business_id", *_CITY_CHUNK_KEYS, "slot"),
        ["business_id", "city"],
        "left",
    )
    rated = two_sided_salted_join(
        ratings.select(*PAIR_KEYS),
        places,
        ["business_id"],
        known=(hot, crowded_businesses),
    )
    visits = rated.groupBy("user_id", "city").agg(
        F.expr("collect_set(if(piece = 0, slot, NULL)) AS seen")
    )
    visits = materialize(
        two_sided_salted_join(visits, users, ["user_id"], known=(hot, crowded_users))
    )

    def best(scores: DataFrame) -> DataFrame:
        # One shuffle serves both steps, unless it would bring all rows of a crowded user together.
        scores = scores if crowded_users else scores.repartition("user_id")
        highest = scores.groupBy(*PAIR_KEYS).agg(
            F.max("prediction").alias("prediction")
        )
        picks = top_per_group(
            highest, ["user_id"], [F.desc("prediction"), "business_id"], k, "pick"
        )
        return picks.select("user_id", "pick", "business_id", "prediction")

    picks = best(
        _top_k_per_chunk(
            model, visits.withColumn("piece", F.lit(0).cast("long")), lists, k
        )
    )
    # The head of a piece bounds all of it.
    heads = lists.filter("piece > 0 AND slot = 0").select(
        *_CITY_CHUNK_KEYS, "lead", "business_id"
    )
    if heads.isEmpty():
        return picks

    picks = materialize(picks)
    bars = _compute_margin_thresholds(
        model, users, picks.filter(F.col("pick") == k), benchmark, crowded_users
    )
    barred = materialize(spread_join(visits.drop("seen"), bars, ["user_id"], "left"))
    further = (
        spread_join(barred, heads, ["city"])
        .filter(_CAN_ENTER_TOP_K)
        .select("user_id", *_CITY_CHUNK_KEYS, *USER_FEATURES)
    )
    seen = (
        rated.filter("piece > 0")
        .groupBy("user_id", *_CITY_CHUNK_KEYS)
        .agg(F.collect_set("slot").alias("seen"))
    )
    further = materialize(further.join(seen, ["user_id", *_CITY_CHUNK_KEYS], "left"))
    return best(
        picks.drop("pick").unionByName(_top_k_per_chunk(model, further, lists, k))
    )


def _select_benchmark(model: BoostedModel, profile: DataFrame) -> dict[str, float]:
    """The features of the business that appeals most to a middling user, because it bounds most tightly."""
    edges = dict(zip(model.features, model.edges))
    middling_user = {
        name: F.lit(median(edges[name].tolist() or [0.0])) for name in USER_FEATURES
    }
    rows = model.predict(profile.withColumns(middling_user), "appeal")
    favourite = rows.orderBy(F.desc("appeal"), "business_id").first()
    return {name: favourite[name] if favourite else 0 for name in PROFILE_FEATURES}


def _rank_candidates_by_city(located: DataFrame) -> DataFrame:
    """Every city's profile rows by falling lead, each with its `piece` of the list and its `slot` in that piece."""
    order = [F.desc("lead"), "business_id", *PROFILE_FEATURES]
    lists = running_totals(
        located.withColumn("n", F.lit(1)), ["city"], order, ["n"], inclusive=False
    )
    place = f"n_so_far DIV {_PIECE} AS piece", f"int(n_so_far % {_PIECE}) AS slot"
    return materialize(lists.selectExpr(*located.columns, *place))


def _top_k_per_chunk(
    model: BoostedModel, visits: DataFrame, lists: DataFrame, k: int
) -> DataFrame:
    """For each stored visit of a user to a piece, the `k` best businesses there outside the slots `seen`."""
    scorer = CrossScorer(model, USER_FEATURES)
    slots = _PIECE

    def pick(visitors: pa.Table, entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("business_id")
        scores = scorer.scores(visitors, entries)
        seen = visitors["seen"].combine_chunks()
        is_seen = np.zeros((len(visitors), slots), bool)
        is_seen[
            pc.list_parent_indices(seen).to_numpy(), pc.list_flatten(seen).to_numpy()
        ] = True
        scores[is_seen[:, entries["slot"].to_numpy()]] = -np.inf
        ids = entries["business_id"].combine_chunks().dictionary_encode()
        if len(ids.dictionary) < len(ids):
            scores = np.maximum.reduceat(
                scores, np.unique(ids.indices.to_numpy(), return_index=True)[1], axis=1
            )
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        top = np.take_along_axis(scores, order, axis=1)
        picked = top > -np.inf
        columns = (
            visitors["user_id"].take(picked.nonzero()[0]),
            ids.dictionary.take(order[picked]),
            top[picked],
        )
        return pa.table(list(columns), names=["user_id", "business_id", "prediction"])

    parties = materialize(
        visits.groupBy(_CITY_CHUNK_KEYS).agg(
            F.expr(f"int(ceil(count(*) / {_VISITORS})) AS parties")
        )
    )
    party = F.pmod(F.hash("user_id", *USER_FEATURES), F.col("parties")).alias("party")
    visitors = spread_join(visits, parties, _CITY_CHUNK_KEYS).select(
        *_CITY_CHUNK_KEYS, party, "user_id", "seen", *USER_FEATURES
    )
    every_party = F.expr("explode(sequence(0, parties - 1)) AS party")
    entries = lists.join(parties, _CITY_CHUNK_KEYS).select(
        *_CITY_CHUNK_KEYS, every_party, "business_id", "slot", *PROFILE_FEATURES
    )
    # The work is the product of the two sides, so these tasks must not be merged by input size.
    cell = [*_CITY_CHUNK_KEYS, "party"]
    tasks = get_parallelism(visits.sparkSession)
    visitors, entries = (
        side.repartition(tasks, *cell).groupBy(cell) for side in (visitors, entries)
    )
    return visitors.cogroup(entries).applyInArrow(
        pick, "user_id string, business_id string, prediction double"
    )


def _compute_margin_thresholds(
    model: BoostedModel,
    users: DataFrame,
    last_picks: DataFrame,
    benchmark: dict[str, float],
    crowded: HotKeys,
) -> DataFrame:
    """Per user with a full list: the lead that a business needs to reach their last pick, and that pick's id."""
    last_picks = last_picks.selectExpr(
        "user_id", "business_id AS last_id", "prediction"
    )
    rows = spread_join(users, last_picks, ["user_id"], hot=crowded)
    rows = model.predict(
        rows.withColumns({name: F.lit(value) for name, value in benchmark.items()}),
        "benchmark",
    )
    return rows.groupBy("user_id", "last_id").agg(
        F.expr("min(prediction - benchmark) AS needed_lead")
    )
