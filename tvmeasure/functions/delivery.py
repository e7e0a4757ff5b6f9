"""Column expressions for classifying ad delivery events and extracting their ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tvmeasure.scope import Scope

IMPRESSION_KIND = 1

# The advertising id that every TV sends once its owner has opted out of tracking.
OPTED_OUT_AD_ID = "00000000-0000-0000-0000-000000000000"


def is_served() -> Column:
    """Return whether the event is a served ad, even if the server later dropped it."""
    return F.col("event_kind") == IMPRESSION_KIND


def is_retained() -> Column:
    """Return whether the server retained the event, treating a null ``dropped`` flag as false."""
    return F.col("dropped").isNull() | ~F.col("dropped")


def is_impression() -> Column:
    """Return whether the event is a served ad that was not dropped."""
    return is_served() & is_retained()


def is_owned(scope: Scope) -> Column:
    """Return whether the slot is owned inventory; null if neither id matches and either is null."""
    is_owned_exchange = F.col("exchange_id") == scope.owned_exchange
    return is_owned_exchange | (F.col("seller_id") == scope.owned_seller)


def viewer_audience_id() -> Column:
    """Return the audience id of the TV that received the ad, or null if the event has none."""
    return F.get("audience_ids", 0)


def first_ad_id() -> Column:
    """Return the raw advertising id of the TV that received the ad, without normalization."""
    return F.substring_index("ad_ids_csv", ",", 1)
