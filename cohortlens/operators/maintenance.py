"""Keeping one segmentation in service through a series of dates.

Each decision depends on the one before: the model that serves at a date is
compared with the date's own model, and replaced once they agree too little.
A decision reads only its own date's rows, so the work grows with the rows
and not with the number of earlier models.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.segments import adjusted_rand_index, nearest_centroid, nearest_of_array


@dataclass(frozen=True)
class Service:
    """What was decided at one date: the agreement found (None when there was
    nothing to compare) and the date of the model in service from then on."""
    as_of: _dt.datetime
    ari: float | None
    model_as_of: _dt.datetime | None


def decide_service(rows_at: Callable[[_dt.datetime], DataFrame],
                   models: dict[_dt.datetime, np.ndarray], dates: Sequence[_dt.datetime],
                   features: Sequence[str], threshold: float = 0.8) -> list[Service]:
    """The model in service at each date.

    ``rows_at`` gives a date's rows and ``models`` the centroids fitted at
    each date.  The first date with a model starts the service.  Later, the
    rows are labelled by the model in service and by the date's own model;
    when the adjusted Rand index of the two labelings is below ``threshold``,
    the date's own model takes over at once.  A date without a model of its
    own (no rows) keeps what serves.
    """
    serving = None
    decided = []
    for date in sorted(dates):
        ari = None
        if serving is None:
            serving = date if date in models else None
        elif date in models:
            both = rows_at(date).select(
                nearest_centroid(features, models[serving])["cluster"].alias("served"),
                nearest_centroid(features, models[date])["cluster"].alias("own"))
            ari = adjusted_rand_index(both, "served", "own").first()["ari"]
            if ari < threshold:
                serving = date
        decided.append(Service(date, ari, serving))
    return decided


def service_labels(rows: DataFrame, models: dict[_dt.datetime, np.ndarray],
                   decided: Sequence[Service], features: Sequence[str], key: str) -> DataFrame:
    """(as_of, key, cluster, model_as_of): every row of every date labelled by
    the model in service at that date."""
    table = rows.sparkSession.createDataFrame(
        [(s.as_of, s.model_as_of, models[s.model_as_of].tolist()) for s in decided if s.model_as_of],
        "as_of timestamp_ntz, model_as_of timestamp_ntz, _centroids array<array<double>>")
    # One row per date, each with a few centroids.
    return rows.join(F.broadcast(table), "as_of").select(
        "as_of", key, nearest_of_array(features, F.col("_centroids"))["cluster"].alias("cluster"), "model_as_of")
