"""Registry of built-in queries and saved models, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cupel.plans.audits import queries as audits
from cupel.plans.customers import queries as customers
from cupel.plans.employees import queries as employees
from cupel.plans.orders import queries as orders
from cupel.plans.retail import models as retail_models
from cupel.plans.retail import queries as retail
from cupel.plans.shop import queries as shop
from cupel.plans.tracks import models as track_models
from cupel.plans.tracks import queries as tracks
from cupel.plans.trips import models as trip_models
from cupel.plans.trips import queries as trips
from cupel.plans.weather import queries as weather
from cupel.streaming import queries as streams

_MODULES = (
    trips,
    tracks,
    weather,
    orders,
    retail,
    shop,
    customers,
    employees,
    audits,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

# Scoring functions, keyed by the directory name under which the training query saves the model.
MODELS: dict[str, Callable[[DataFrame, str], DataFrame]] = {
    "fare_model": trip_models.expected_fares,
    "trip_norms": trip_models.ANOMALY_MODEL.score,
    "popularity_model": track_models.expected_popularity,
    "genre_model": track_models.with_likely_genre,
    "moods": track_models.moods,
    "taste_model": retail_models.offers,
}
