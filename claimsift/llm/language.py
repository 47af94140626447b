"""Two-stage language identification: predict the family, then the language within that family.

Every classifier is a linear support vector machine (SVM) on hashed byte n-grams of the full text.
Each family has a one-vs-rest SVM. Within a family, each pair of languages has a one-vs-one SVM,
which learns only the features that distinguish those closely related languages.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    explode,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from claimsift.functions.vectors import to_matrix, to_vectors
from claimsift.llm.frames import bounded_sample, map_texts, stored, with_struct_fields
from claimsift.llm.words import to_list_array, join_utf8

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}

TEXTS_PER_LANGUAGE = 500
# Each SVM takes 0.5 MB, and all of them are broadcast to every executor.
MAX_SVMS = 512

_LETTER_PATTERN = r"\p{L}"
_BUCKET_BITS = 17
_NGRAM_SIZES = (2, 3, 4)
_NGRAMS_PER_BATCH = 2**20
_SNIPPET_LENGTHS = (8, 12, 16, 24, 32, 48, 64, 128)
_MARGIN_SLOPE = 4.0
# Normalize ASCII digits, punctuation and whitespace to a space.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


class NgramVectors(NamedTuple):
    """L2-normalized sparse vectors in coordinate format (row, bucket, value), sorted by row."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Vectorize texts, using the square root of each n-gram's relative frequency."""
        joined, starts = join_utf8(pc.utf8_lower(texts))
        padded = joined.translate(_BYTE_NORMALIZATION_TABLE) + b"   "
        four_grams = np.ndarray(len(joined) - 1, "<u4", padded, strides=(1,))
        row_bits = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS, np.diff(starts)
        )
        is_valid = four_grams & 0xFFFF != 0x2020

        batch_counts = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))]
        for ngram_size in _NGRAM_SIZES:
            if ngram_size > 2:
                # An n-gram may include the trailing space but must not cross into the next text.
                is_valid[np.maximum(starts[1:] - ngram_size + 1, starts[:-1] - 1)] = (
                    False
                )
            for start in range(0, len(row_bits), _NGRAMS_PER_BATCH):
                batch = slice(start, start + _NGRAMS_PER_BATCH)
                ngrams = four_grams[batch] << np.uint32(32 - 8 * ngram_size)
                ngrams = (ngrams ^ ngrams >> np.uint32(15)) * np.uint32(0x9E3779B1)
                keys = row_bits[batch] | ngrams >> 32 - _BUCKET_BITS
                batch_counts.append(
                    np.unique(keys[is_valid[batch]], return_counts=True)
                )
        keys, counts = map(np.concatenate, zip(*batch_counts))
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        unique_keys = keys[order[group_starts]]
        counts = np.add.reduceat(counts[order], group_starts)
        rows = (unique_keys >> _BUCKET_BITS).astype(np.int64)
        values = np.sqrt(counts / np.bincount(rows, counts)[rows]).astype(np.float32)
        return cls(rows, (unique_keys & 2**_BUCKET_BITS - 1).astype(np.int32), values)

    def margins(self, svm_weights: np.ndarray, row_count: int) -> np.ndarray:
        """Return the decision margins, with one row per SVM and one column per text."""
        products = (weights[self.buckets] * self.values for weights in svm_weights)
        totals = [np.bincount(self.rows, product, row_count) for product in products]
        return np.array(totals, float).reshape(len(svm_weights), row_count)


def fit_svm(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[int],
    cost: float = 1.0,
    tolerance: float = 0.1,
    max_epochs: int = 50,
) -> np.ndarray:
    """Fit a linear SVM with hinge loss by dual coordinate descent (Hsieh et al., ICML 2008).

    ``vectors`` holds the buckets and values of each L2-normalized training example.
    """
    weights = np.zeros(2**_BUCKET_BITS, np.float32)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for i in rng.permutation(len(labels)).tolist():
            (buckets, values), label, dual = vectors[i], labels[i], duals[i]
            margin_violation = 1 - label * float(weights[buckets] @ values)
            if step := min(max(dual + margin_violation, 0.0), cost) - dual:
                duals[i] += step
                weights[buckets] += step * label * values
                max_step = max(max_step, abs(step))
        if max_step < tolerance:
            break
    return weights


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Trained languages grouped by family, with SVM weights in ``_build_binary_problems`` order."""

    families: tuple[tuple[str, ...], ...]
    machines: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
        texts_per_language: int = TEXTS_PER_LANGUAGE,
    ) -> Self:
        """Train on ``text`` and ``lang``, using at most ``texts_per_language`` distinct texts.

        Rows with no language or no letters are ignored. Each full text is augmented with a few
        short snippets so that the model also learns to classify short texts. The SVMs are trained
        in parallel on the executors.
        """
        labelled = (
            docs.select("lang", "text")
            .dropna()
            .filter(col("text").rlike(_LETTER_PATTERN))
        )
        sample = stored(bounded_sample(labelled, texts_per_language, ["lang"]))
        language_rows = sample.select("lang").distinct().take(MAX_SVMS + 1)
        family_by_language = {
            code: (name,) for name, codes in families.items() for code in codes
        }
        languages_by_family: dict[object, list[str]] = {}
        for (language,) in sorted(language_rows):
            languages_by_family.setdefault(
                family_by_language.get(language, language), []
            ).append(language)
        trained_families = tuple(map(tuple, languages_by_family.values()))
        return cls(
            trained_families,
            _fit_svms(sample, _build_binary_problems(trained_families)),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on each row's full ``text``.

        The score increases with the margins of the predicted family and language; it is not a
        calibrated probability. Texts that are null or have no letters get ``und`` with score 0, as
        do all texts if the model has no languages. Ties resolve to the first code in order.
        Duplicate rows get the same result. Other columns are preserved unless they share a name
        with an added column.
        """
        families = self.families
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.machines)

        def predict_language(texts: pa.Array) -> pa.Array:
            return LanguageModel(families, broadcast_weights.value).predict(texts)

        prediction = map_texts(
            "text", predict_language, "lang_pred string, score double"
        )
        return with_struct_fields(docs, prediction)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        num_texts = len(texts)
        languages = np.full(num_texts, UNDETERMINED, object)
        scores = np.zeros(num_texts)
        if self.families:
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(
                False
            )
            vectors = NgramVectors.of(texts)
            offset = len(self.families)
            margins = vectors.margins(self.machines[:offset], num_texts)
            family_scores = 1 / np.exp(
                _MARGIN_SLOPE * (margins - margins.max(axis=0))
            ).sum(axis=0)
            predicted_family = np.where(has_letter, margins.argmax(axis=0), -1)
            for family_index, family in enumerate(self.families):
                pairwise_svms = self.machines[
                    offset : (offset := offset + len(family) * (len(family) - 1) // 2)
                ]
                in_family = predicted_family == family_index
                family_vectors = NgramVectors(
                    *(field[in_family[vectors.rows]] for field in vectors)
                )
                winners, confidence = _one_vs_one_vote(
                    family_vectors.margins(pairwise_svms, num_texts)[:, in_family],
                    len(family),
                )
                languages[in_family] = np.array(family, object)[winners]
                scores[in_family] = family_scores[in_family] * confidence
        columns = [pa.array(languages, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows identified as one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. By default, every trained language is accepted. A model with no
    languages has no basis for rejecting a text, so it keeps every text that contains a letter.
    """
    if not model.families:
        return docs.filter(col("text").rlike(_LETTER_PATTERN))
    allowed_languages = list(
        languages or (code for family in model.families for code in family)
    )
    predictions = model.identify(docs.select(struct("*").alias("row"), "text"))
    is_accepted = col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
    return predictions.filter(is_accepted).select("row.*")


def _build_binary_problems(families: Sequence[Sequence[str]]) -> list[dict[str, int]]:
    """Return one mapping per SVM from its training languages to their class labels (1 or -1)."""
    all_languages = [code for family in families for code in family]
    return [
        *(
            {code: 1 if code in family else -1 for code in all_languages}
            for family in families
        ),
        *(
            {positive: 1, negative: -1}
            for family in families
            for positive, negative in combinations(family, 2)
        ),
    ]


def _one_vs_one_vote(
    margins: np.ndarray, num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's top-voted language and a confidence from its smallest pairwise margin."""
    pairwise_margins = np.full((num_languages, num_languages, margins.shape[1]), np.inf)
    for (i, j), margin in zip(
        combinations(range(num_languages), 2), margins, strict=True
    ):
        pairwise_margins[i, j], pairwise_margins[j, i] = margin, -margin
    confidence = (1 + np.tanh(_MARGIN_SLOPE * pairwise_margins.min(axis=1) / 2)) / 2
    winners = ((pairwise_margins > 0).sum(axis=1) + confidence).argmax(axis=0)
    return winners, confidence[winners, np.arange(len(winners))]


def _fit_svms(sample: DataFrame, problems: list[dict[str, int]]) -> np.ndarray:
    if len(problems) > MAX_SVMS:
        raise ValueError(f"these languages need more than {MAX_SVMS} machines")
    if not problems:
        return np.zeros((0, 2**_BUCKET_BITS), np.float32)

    def vectorize_texts(texts: pa.Array) -> pa.Array:
        rows, *fields = NgramVectors.of(texts)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        list_arrays = [to_list_array(field, offsets) for field in fields]
        return pa.StructArray.from_arrays(list_arrays, ["buckets", "values"])

    def fit_group(examples: pa.Table) -> pa.Table:
        rows = zip(examples["buckets"], examples["values"], strict=True)
        vectors = [
            (buckets.values.to_numpy(), values.values.to_numpy())
            for buckets, values in rows
        ]
        order = pc.sort_indices(examples["order"]).to_pylist()
        labels = examples["sign"].take(order).to_pylist()
        weights = fit_svm([vectors[i] for i in order], labels)
        return pa.table(
            {"machine": examples["machine"][:1], "weights": to_vectors(weights[None])}
        )

    label_rows = [
        (svm_id, code, label)
        for svm_id, problem in enumerate(problems)
        for code, label in problem.items()
    ]
    label_table = pa.table(dict(zip(("machine", "lang", "sign"), zip(*label_rows))))
    texts = sample.select("lang", explode(_with_snippets(col("text"))).alias("text"))
    features = map_texts(
        "text", vectorize_texts, "buckets array<int>, values array<float>"
    )
    examples = with_struct_fields(
        texts.withColumn("order", xxhash64("*")), features
    ).drop("text")
    training_data = examples.join(
        broadcast(sample.sparkSession.createDataFrame(label_table)), "lang"
    )
    fitted = training_data.groupBy("machine").applyInArrow(
        fit_group, "machine long, weights array<float>"
    )
    return to_matrix(fitted.toArrow().sort_by("machine")["weights"])


def _with_snippets(text: Column) -> Column:
    def sample_snippet(length: int) -> Column:
        num_positions = greatest(F.length(text) - length, lit(0)) + 1
        return text.substr(
            pmod(F.hash(text, lit(length)), num_positions) + 1, lit(length)
        )

    return array_distinct(array(text, *map(sample_snippet, _SNIPPET_LENGTHS)))
