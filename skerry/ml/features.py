"""Feature types for model input: numeric columns, a numeric array or text."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_
from typing import Any

from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.functions.numbers import is_finite
from skerry.functions.text import words

VECTOR_COL = "_vector"
_WORDS_COL = "_words"


class Features(ABC):
    """A model's input columns and their conversion to an MLlib feature vector."""

    @property
    @abstractmethod
    def columns(self) -> list[str]:
        """The input columns, matched by name."""

    @abstractmethod
    def usable(self) -> Column:
        """Return whether a row is valid for training or scoring; never null."""

    @abstractmethod
    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the model's input column. Invalid rows get a placeholder so they do not fail the batch."""

    def fit_encoders(self, prepared_df: DataFrame) -> list[Transformer]:
        """Fit any transformers needed to encode the prepared column as a feature vector."""
        return []

    def to_document(self) -> dict[str, Any]:
        """Serialize to a JSON-compatible dict that :func:`features_from_document` can load."""
        return {"shape": type(self).__name__, "settings": asdict(self)}


@dataclass(frozen=True)
class NamedNumbers(Features):
    """One numeric column per feature."""

    names: Sequence[str]

    @property
    def columns(self) -> list[str]:
        return list(self.names)

    def usable(self) -> Column:
        return reduce(and_, (is_finite(F.col(name)) for name in self.names))

    def prepare(self, df: DataFrame) -> DataFrame:
        return _with_vector(df, F.array(*self.names), self.usable(), len(self.names))


@dataclass(frozen=True)
class NumberArray(Features):
    """A fixed-size array column with one feature per position."""

    name: str
    size: int

    @property
    def columns(self) -> list[str]:
        return [self.name]

    def usable(self) -> Column:
        return F.array_size(self.name).eqNullSafe(self.size) & F.forall(
            self.name, is_finite
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return _with_vector(df, F.col(self.name), self.usable(), self.size)


@dataclass(frozen=True)
class WordsOf(Features):
    """Binary bag-of-words features for a text column.

    There is no minimum word frequency. Words are hashed into ``buckets``, which bounds the model size
    regardless of corpus size. The model has a weight for each bucket seen in the training data.
    """

    name: str
    buckets: int = 2**20

    @property
    def columns(self) -> list[str]:
        return [self.name]

    def usable(self) -> Column:
        return F.col(self.name).isNotNull()

    def prepare(self, df: DataFrame) -> DataFrame:
        tokens = words(F.coalesce(self.name, F.lit("")))
        bucket_ids = F.transform(
            tokens, lambda token: F.pmod(F.xxhash64(token), F.lit(self.buckets))
        )
        return df.withColumn(
            _WORDS_COL, F.array_distinct(bucket_ids).cast("array<string>")
        )

    def fit_encoders(self, prepared_df: DataFrame) -> list[Transformer]:
        return [
            CountVectorizer(
                inputCol=_WORDS_COL, outputCol=VECTOR_COL, vocabSize=self.buckets
            ).fit(prepared_df)
        ]


def features_from_document(document: dict[str, Any]) -> Features:
    """Deserialize features from the output of :meth:`Features.to_document`."""
    feature_types = {cls.__name__: cls for cls in (NamedNumbers, NumberArray, WordsOf)}
    return feature_types[document["shape"]](**document["settings"])


def _with_vector(
    df: DataFrame, values: Column, is_valid: Column, size: int
) -> DataFrame:
    filled_values = F.when(is_valid, values.cast("array<double>")).otherwise(
        F.array_repeat(F.lit(0.0), size)
    )
    return df.select(
        "*",
        array_to_vector(filled_values).alias(
            VECTOR_COL, metadata={"ml_attr": {"num_attrs": size}}
        ),
    )
