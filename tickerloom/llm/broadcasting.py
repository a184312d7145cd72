"""Broadcast this library's objects without requiring it to be installed on executors."""

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value with its class definition. Plain ``SparkContext.broadcast`` pickles classes by reference."""
    return spark.sparkContext.broadcast(_CodeShippingWrapper(value))


@dataclass(frozen=True)
class _CodeShippingWrapper:
    """Wrapper that serializes its value with cloudpickle and unpickles as the unwrapped value."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
