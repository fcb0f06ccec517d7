"""Low-rank factorization of large, sparse rating tables on Spark."""

import sys

from pyspark import cloudpickle

from stratafit.errors import DivergenceError, InvalidInputError
from stratafit.model import Model
from stratafit.operators.scoring import loss, predict
from stratafit.params import TrainingParams
from stratafit.search.recommend import recommend_items
from stratafit.sources.rating_text import read_ratings
from stratafit.sources.tables import read_model, write_model

__all__ = [
    "DivergenceError",
    "InvalidInputError",
    "Model",
    "TrainingParams",
    "loss",
    "predict",
    "read_model",
    "read_ratings",
    "recommend_items",
    "write_model",
]
__version__ = "0.1.0"

# Pickle task functions by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
