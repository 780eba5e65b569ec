"""Feature engineering helpers shared across models."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, lit

from lauter.sources.scratch import checkpoint


def facts(**values: Column) -> Column:
    """Encode values as an array of terms such as ``country=vale``. Nulls get their own term."""
    terms = (
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in values.items()
    )
    return array(*terms)


def hash_terms(rows: DataFrame, width: int) -> DataFrame:
    """Replace the ``terms`` array with a hashed ``features`` vector and checkpoint the result.

    Feature hashing needs no vocabulary, so the model size does not grow with the data.
    """
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=width, binary=True
    )
    return checkpoint(hasher.transform(rows).drop("terms"))
