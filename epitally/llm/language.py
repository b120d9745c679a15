"""Language identification by naive Bayes over hashed character n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from epitally.llm.frames import with_struct_fields
from epitally.llm.naive_bayes import NaiveBayes, NgramHashing, train_naive_bayes

UNDETERMINED = "und"


def train_language_model(
    training_df: DataFrame, hashing: NgramHashing = NgramHashing()
) -> NaiveBayes:
    """Train on all rows with non-null ``text`` and ``lang``, including duplicates."""
    return train_naive_bayes(training_df, "lang", hashing)


def identify_language(docs: DataFrame, model: NaiveBayes) -> DataFrame:
    """Add the most likely language of each full ``text`` as ``lang_pred``, with its ``score``.

    The score is the posterior probability. Texts that are null or contain no letters get ``und``
    with a score of 0, as do all texts if the model has no labels. Ties are broken alphabetically.
    All rows are preserved, including duplicates, and the two columns overwrite any with the same
    names. No shuffle is required, and long texts are scored passage by passage.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        log_likelihoods = np.zeros((len(texts), len(model.labels)))
        for batch in model.hashing.count(texts):
            np.add.at(log_likelihoods, batch.rows, model.log_likelihoods(batch))
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        posteriors = model.posteriors(log_likelihoods) * has_letter[:, None]
        scores = np.column_stack([np.zeros(len(texts)), posteriors])
        predictions = pa.array([UNDETERMINED, *model.labels]).take(
            scores.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, scores.max(axis=1)], ["lang_pred", "score"]
        )

    return with_struct_fields(docs, predict("text"))
