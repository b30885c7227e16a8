"""Names and order of the model's columns, shared by training and scoring."""

from datetime import datetime
from typing import NamedTuple

PAIR_KEYS = ("user_id", "business_id")
ENTITY_KEYS = ("kind", "entity_id")
LABEL = "stars"

USER_COUNTS = ("review_count", "useful", "fans", "funny", "cool")
NOISE_FLAGS = ("is_quiet", "is_average", "is_loud", "is_very_loud")
ATTIRE_FLAGS = ("is_casual", "is_dressy", "is_formal")

USER_FEATURES = (
    "avg_stars_user",
    "num_reviews_user",
    "num_useful_user",
    "num_fans_user",
    "num_funny_user",
    "num_cool_user",
    "days_since_joining",
)
BUSINESS_FEATURES = (
    "stars_biz",
    "num_reviews_biz",
    "pricing_biz",
    "is_open",
    *NOISE_FLAGS,
    "num_attributes",
    "num_true_attributes",
    "num_categories",
    *ATTIRE_FLAGS,
)
PROFILE_FEATURES = (*BUSINESS_FEATURES, "num_checkin", "num_photos")

# The feature vector starts with four user features and ends with the remaining three.
FEATURES = (*USER_FEATURES[:4], *PROFILE_FEATURES, *USER_FEATURES[4:])


class FeatureOptions(NamedTuple):
    """Feature engineering options. A model is only valid with the options it was trained with."""

    as_of: datetime
    count_category_names: bool = False
