"""Training, tuning and publishing the factor model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelrank import tables
from reelrank.operators import als, tuning
from reelrank.operators.als import AlsSettings
from reelrank.operators.factors import FactorModel, recommend_for_users
from reelrank.operators.similarity import cosine_neighbours
from reelrank.sources.store import Store, TableWrite, atomic

MODEL_SETTINGS_MARKER = "model_settings"


def load_model(store: Store) -> FactorModel:
    """Load the saved user and movie factors."""
    return FactorModel(
        store.read(tables.USER_FACTORS), store.read(tables.MOVIE_FACTORS)
    )


def load_model_settings(store: Store) -> AlsSettings | None:
    """Load the saved model's training settings, or return None if its factors were produced externally."""
    settings = store.mark(MODEL_SETTINGS_MARKER)
    return AlsSettings(**settings) if settings else None


def train_model(store: Store, settings: AlsSettings = AlsSettings()) -> None:
    """Fit the model on all ratings and save both factor tables along with the settings."""
    _save(store, _fit_model(store, settings), settings)


def publish_model(
    store: Store,
    settings: AlsSettings = AlsSettings(),
    max_neighbours: int | None = None,
) -> None:
    """Fit the model and overwrite its factors, user recommendations and movie neighbours in one commit.

    With learned factors most movie pairs pass the similarity threshold, so set ``max_neighbours`` for large catalogs.
    Scores are rounded before writing, since single-precision training limits their significant digits.
    """
    model = _fit_model(store, settings)
    user_recs_write = tables.USER_LISTS.replace(
        recommend_for_users(model, round_scores=True)
    )
    _save(
        store,
        model,
        settings,
        user_recs_write,
        _plan_neighbours_write(model.movies, max_neighbours, round_scores=True),
    )


@atomic
def publish_user_lists(store: Store) -> None:
    """Recompute the user recommendations from the saved factors and overwrite their table."""
    store.commit(tables.USER_LISTS.replace(recommend_for_users(load_model(store))))


@atomic
def publish_movie_lists(
    store: Store, max_neighbours: int | None = None, round_scores: bool = False
) -> None:
    """Overwrite the neighbour lists using the saved factors. Movies with no neighbours are dropped from the table."""
    store.commit(
        _plan_neighbours_write(
            store.read(tables.MOVIE_FACTORS), max_neighbours, round_scores
        )
    )


def continue_training(store: Store, settings: AlsSettings = AlsSettings()) -> DataFrame:
    """Warm-start from the saved movie factors, keeping their rank. Save the model and return the training progress."""
    initial_factors = store.read(tables.MOVIE_FACTORS)
    settings = replace(settings, rank=als.vector_length(initial_factors, settings.rank))
    model, progress = als.warm_start(
        als.pack_ratings(store.read(tables.RATINGS)), initial_factors, settings
    )
    _save(store, model, settings)
    return progress


def tune_model(
    store: Store,
    ranks: Sequence[int] = tuning.GRID_RANKS,
    regs: Sequence[float] = tuning.GRID_REGS,
    settings: AlsSettings = AlsSettings(),
) -> AlsSettings:
    """Run a grid search, save each combination's held-out error and return ``settings`` with the best one applied."""
    store.commit(
        tables.TUNING_RESULTS.replace(
            tuning.tune(store.read(tables.RATINGS), ranks, regs, settings)
        )
    )
    return load_tuned_settings(store, settings)


def load_tuned_settings(
    store: Store, settings: AlsSettings = AlsSettings()
) -> AlsSettings:
    """Return ``settings`` with the best rank and regularisation from the latest tuning run."""
    best = store.read(tables.TUNING_RESULTS).filter("is_best").first()
    return replace(settings, rank=best.model_rank, reg=best.reg)


def _fit_model(store: Store, settings: AlsSettings) -> FactorModel:
    return als.train(als.pack_ratings(store.read(tables.RATINGS)), settings)


def _plan_neighbours_write(
    movie_factors: DataFrame, limit: int | None, round_scores: bool
) -> TableWrite:
    """Build the neighbours table write. Its metadata marks the similarities as computed and records any list limit."""
    neighbours = cosine_neighbours(
        movie_factors, limit=limit, round_scores=round_scores
    )
    return tables.MOVIE_NEIGHBOURS.replace(neighbours, computed=True, limit=limit)


def _save(
    store: Store, model: FactorModel, settings: AlsSettings, *extra_writes: TableWrite
) -> None:
    """Commit the factors, settings and ``extra_writes`` together. Any non-finite factor fails the whole commit."""
    is_finite = "array_max(features) < double('Infinity') AND array_min(features) > double('-Infinity')"
    validated_features = expr(
        f"if({is_finite}, features, raise_error('training gave vectors that are not finite'))"
    )
    user_factors, movie_factors = (
        factors.withColumn("features", validated_features) for factors in model
    )
    factor_writes = tables.USER_FACTORS.replace(
        user_factors
    ), tables.MOVIE_FACTORS.replace(movie_factors)
    store.commit(
        *factor_writes, *extra_writes, marks={MODEL_SETTINGS_MARKER: asdict(settings)}
    )
