"""Registry of model versions, one of which is active for serving."""

from pyspark.sql import SparkSession

from stratafit.model import Model
from stratafit.sources.tables import read_factor_tables, write_model
