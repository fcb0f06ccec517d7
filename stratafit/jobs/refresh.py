"""Retrain the serving model on all ratings to date, and publish the result if it is better."""

import logging
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from stratafit.errors import InvalidInputError
from stratafit.operators.factors import extend_model
from stratafit.operators.matrix import build_cells, materialize_by_user, rated_ids
from stratafit.operators.scoring import squared_error
from stratafit.params import TrainingParams
from stratafit.sources.model_registry import ModelRegistry
from stratafit.sources.scratch import Scratch
from stratafit.training.fit import run_epochs
from stratafit.training.layout import prepare

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshOutcome:
    """Total squared error before and after training, and whether the retrained model was chosen."""

    sse_before: float
    sse_after: float
    is_retrained: bool


def refresh_model(
    registry: ModelRegistry, ratings: DataFrame, params: TrainingParams
) -> RefreshOutcome:
    """Warm-start from the serving version, train on valid ratings, and publish a new version.

    New ids are initialized with random vectors. If training does not reduce the squared error (e.g.
    it diverges), the initial model is published instead, so every rated id can still be served.
    """
    version = registry.in_service()
    if version is None:
        raise InvalidInputError("the registry has no version in service to start from")
    current = registry.load(version)
    params = replace(params, rank=current.rank)
    with Scratch(ratings.sparkSession) as scratch:
        cells = materialize_by_user(scratch.save(build_cells(ratings)), scratch)
        extended = extend_model(current, rated_ids(cells), params.seed)
        initial = extended.stored_by(scratch.save)
        training_data = prepare(cells, params, scratch, vectors=initial.factors)
        trained = run_epochs(training_data, initial, params, scratch).stored_by(
            scratch.save
        )
        sse_before = squared_error(cells, initial)
        sse_after = squared_error(cells, trained)
        outcome = RefreshOutcome(
            sse_before, sse_after, is_retrained=sse_after < sse_before
        )
        version = registry.add(
            trained if outcome.is_retrained else initial, **asdict(outcome)
        )
    registry.publish(version)
    log.info("published version %d: %s", version, outcome)
    return outcome
