"""Feature and prediction stores that are updated incrementally from deliveries.

Merges are idempotent by delivery id, so retries and accidental replays are safe.
A merge writes only the rows for the users and businesses affected by the delivery.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from starcast.boosting.model import BoostedModel
from starcast.errors import IncompleteOutputError
from starcast.jobs.prediction import PredictionJob
from starcast.operators.datasets import look_up
from starcast.operators.deliveries import (
    ProfileParts,
    add_photo_counts,
    delivered_users,
    feature_changes,
    touched_pairs,
)
from starcast.operators.features import user_features
from starcast.operators.skew import spread_join
from starcast.schema import PAIR_KEYS
from starcast.session import materialized_briefly, run_concurrently
from starcast.sources import storage
from starcast.sources.keyed_table import KeyedTable

INITIAL_LOAD = "initial-load"


class UserStore:
    """User features, with account ages computed at `as_of`, which is fixed when the store is created."""

    def __init__(self, spark: SparkSession, path: str, as_of: datetime) -> None:
        self.table = KeyedTable(spark, path, ("user_id",))
        self._as_of = as_of
        as_of_path = f"{path}/_AS_OF"
        if not storage.exists(spark, as_of_path):
            storage.write_text(spark, as_of_path, as_of.isoformat())
        elif (
            stored_as_of := storage.read_text(spark, as_of_path)
        ) != as_of.isoformat():
            raise ValueError(
                f"the account ages in {path} run up to {stored_as_of}, not {as_of.isoformat()}"
            )

    def load(self, users: DataFrame) -> None:
        """Run the initial load if the table does not exist yet."""
        if not self.table.exists():
            self.table.upsert(user_features(users, self._as_of), INITIAL_LOAD)

    def merge(self, delivery: DataFrame, delivery_id: str) -> None:
        """Upsert exactly one row for each user in the delivery."""
        self.table.upsert(delivered_users(delivery, self._as_of), delivery_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def read_with_origin(self, delivery_id: str) -> DataFrame:
        """Return all rows with the delivery's change type in `origin`: "replaced", "inserted" or "kept"."""
        upserted_keys = self.table.written_by(delivery_id).select("user_id")
        replaced = self.table.read(
            before=delivery_id, matching=upserted_keys
        ).selectExpr("user_id", "'replaced' AS origin")
        origins = upserted_keys.join(replaced.distinct(), "user_id", "left").fillna(
            "inserted", "origin"
        )
        return spread_join(
            self.read(), origins, ["user_id"], "left", self.table.hot_keys()
        ).fillna("kept", "origin")


class BusinessStore:
    """Business profiles, stored alongside the component tables they are built from.

    The profile table is updated last, so readers still see the old profiles if a merge is interrupted.
    """

    def __init__(
        self, spark: SparkSession, path: str, count_category_names: bool = False
    ) -> None:
        self.table = KeyedTable(spark, f"{path}/profile", ("business_id",))
        self._parts = [
            KeyedTable(spark, f"{path}/{name}", ("business_id",))
            for name in ProfileParts._fields
        ]
        self._count_category_names = count_category_names

    def load(
        self, businesses: DataFrame, checkins: DataFrame, photos: DataFrame
    ) -> None:
        """Run the initial load if the profile table does not exist yet."""
        if not self.table.exists():
            self._upsert_parts(
                ProfileParts.of(
                    businesses, checkins, photos, self._count_category_names
                ),
                INITIAL_LOAD,
            )
            self.table.upsert(
                ProfileParts(*(part.read() for part in self._parts)).profile(),
                INITIAL_LOAD,
            )

    def merge(self, delivery: DataFrame, delivery_id: str) -> None:
        """Upsert businesses and check-ins, increment photo counts, and rebuild the affected profiles."""
        if self.table.has(delivery_id):
            return
        features, checkins, photos = self._parts
        updates = ProfileParts.delivered(delivery, self._count_category_names)
        with materialized_briefly(updates.photos) as new_photos:
            all_photos = add_photo_counts(
                photos.read(before=delivery_id, matching=new_photos), new_photos
            )
            self._upsert_parts(updates._replace(photos=all_photos), delivery_id)
        affected_keys = reduce(
            DataFrame.union,
            (
                part.written_by(delivery_id).select("business_id")
                for part in self._parts
            ),
        )
        parts = ProfileParts(
            *run_concurrently(
                lambda part: part.read(matching=affected_keys), self._parts
            )
        )
        self.table.upsert(
            parts.profile(run_concurrently(KeyedTable.hot_keys, [features, checkins])),
            delivery_id,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _upsert_parts(self, parts: ProfileParts, change_id: str) -> None:
        updates_by_table = dict(zip(self._parts, parts))
        run_concurrently(
            lambda table: table.upsert(updates_by_table[table], change_id), self._parts
        )


class PredictionStore:
    """Predictions, each with the `reason` it was last scored.

    The store also persists the model, pairs and features, so it can be updated from a delivery
    without any other input.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._model_path = f"{path}/model.json"
        self._pairs = KeyedTable(spark, f"{path}/pairs")
        self._predictions = KeyedTable(spark, f"{path}/predictions", PAIR_KEYS)

    def load(self, job: PredictionJob) -> None:
        """Persist the job's model and inputs and score all pairs with reason "initial". No-op if already loaded."""
        if self._predictions.exists():
            return
        if not storage.exists(self._spark, self._model_path):
            job.model.save(self._spark, self._model_path)
        inputs = job.inputs
        self._pairs.upsert(inputs.pairs.select(*PAIR_KEYS), INITIAL_LOAD)
        self._users.load(inputs.users)
        self._businesses.load(inputs.businesses, inputs.checkins, inputs.photos)
        self._score(
            self._pairs.read().selectExpr(*PAIR_KEYS, "'initial' AS reason"),
            INITIAL_LOAD,
        )

    def merge(self, delivery: DataFrame, delivery_id: str) -> None:
        """Merge a delivery and rescore the pairs it makes stale. The result matches a full rescore."""
        if self._predictions.has(delivery_id):
            return
        if (last_started_id := self._users.table.last_change()) not in (
            delivery_id,
            self._predictions.last_change(),
        ):
            raise IncompleteOutputError(
                f"delivery {last_started_id} was stopped midway and has to be merged again first"
            )
        self._users.merge(delivery, delivery_id)
        self._businesses.merge(delivery, delivery_id)
        changes = (
            _get_delivery_changes(store.table, delivery_id)
            for store in (self._users, self._businesses)
        )
        with materialized_briefly(
            touched_pairs(self._pairs.read(), *changes, "left")
        ) as stale_pairs:
            self._score(stale_pairs, delivery_id)

    def read(self) -> DataFrame:
        return self._predictions.read()

    @cached_property
    def _model(self) -> BoostedModel:
        return BoostedModel.load(self._spark, self._model_path)

    @cached_property
    def _users(self) -> UserStore:
        return UserStore(self._spark, f"{self._path}/users", self._model.options.as_of)

    @cached_property
    def _businesses(self) -> BusinessStore:
        return BusinessStore(
            self._spark,
            f"{self._path}/businesses",
            self._model.options.count_category_names,
        )

    def _score(self, pairs: DataFrame, change_id: str) -> None:
        tables = [self._users.table, self._businesses.table]
        users, profiles = run_concurrently(
            lambda table: table.read(matching=pairs), tables
        )
        features_df = look_up(
            pairs,
            users,
            profiles,
            "inner",
            crowded=run_concurrently(KeyedTable.hot_keys, tables),
        )
        self._predictions.upsert(
            self._model.predict(features_df).select(*PAIR_KEYS, "prediction", "reason"),
            change_id,
        )


def _get_delivery_changes(table: KeyedTable, delivery_id: str) -> DataFrame:
    """Return `feature_changes` for only the keys written by the delivery."""
    upserted = table.written_by(delivery_id)
    return feature_changes(
        table.read(before=delivery_id, matching=upserted), upserted, *table.keys
    )
