"""Language identification: sparse multinomial logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlane.llm.texts import free_name, text_slices

#: Language of a text that is null or has no letter.
UNDETERMINED = "und"
_PRIMES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


def ngrams(text: str, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams (one to three characters) of a text in lower case, and their counts."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    grams, total = [], np.zeros(len(chars), np.uint32)
    for n, prime in enumerate(_PRIMES):
        if len(chars) <= n:
            break
        total = total[: len(chars) - n] * np.uint32(_PRIMES[0]) + chars[n:]
        mixed = (total ^ (total >> np.uint32(15))) * np.uint32(prime)
        grams.append(mixed >> np.uint32(32 - bits))
    counts = np.bincount(np.concatenate(grams), minlength=1 << bits) if grams else np.zeros(1 << bits, np.int64)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass
class LanguageModel:
    """Weights (n-gram, language), inverse document frequencies, which n-grams are usual, and a temperature."""

    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    usual: np.ndarray
    temperature: float = 1.0
    bits: int = 16

    def features(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF values with logarithmic counts, scaled to length 1."""
        values = (1 + np.log(counts)) * self.idf[found]
        return values / max(np.linalg.norm(values), 1e-12)

    def scores(self, text: str) -> tuple[np.ndarray, float]:
        """Calibrated probability of each language, and the share of the text's n-grams that are usual in training texts."""
        found, counts = ngrams(text, self.bits)
        usual = counts[self.usual[found]].sum() / counts.sum()
        return softmax(self.features(found, counts) @ self.weights[found] / self.temperature), float(usual)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _train(model: LanguageModel, grams: list[tuple], labels: np.ndarray, epochs: int, alpha: float, beta: float, l1: float, l2: float) -> LanguageModel:
    """Follow the regularised leader over the rows; every fifth row calibrates the temperature."""
    rows = [(found, model.features(found, counts)) for found, counts in grams]
    fit = [i for i in range(len(rows)) if i % 5 or len(rows) < 10]
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(fit):
            at, x = rows[i]
            zi, ni = z[at], n[at]
            # Elastic net: weights whose gradient sum stays under l1 are exactly zero.
            w = np.where(np.abs(zi) <= l1, 0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))
            error = softmax(x @ w)
            error[labels[i]] -= 1
            g = x[:, None] * error
            z[at] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[at] = ni + g * g
    model.weights = np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2)).astype(np.float32)
    held = [i for i in range(len(rows)) if i % 5 == 0]
    raw = np.array([rows[i][1] @ model.weights[rows[i][0]] for i in held])
    loss = {t: -np.log(np.maximum(softmax(raw / t)[np.arange(len(held)), labels[held]], 1e-12)).mean() for t in np.geomspace(0.05, 5, 60)}
    model.temperature = float(min(loss, key=loss.get))
    return model


def fit_language_model(
    df: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", rows_per_language: int = 400,
    bits: int = 16, epochs: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1,
) -> LanguageModel:
    """Learn the languages of labelled rows.

    The classifier is fitted on a bounded sample: for each language the ``rows_per_language``
    texts with the least hash of ``key``. Spark counts the n-grams of these whole texts, and
    inverse document frequencies count all labelled rows. Rows without text or language are
    left out. Only the text is an input of the model. Without any labelled row a
    ``ValueError`` is raised.
    """
    labelled = df.select(F.col(language).alias("language"), F.xxhash64(key).alias("h"), F.col(key).alias("k"), F.col(text).alias("t")).filter("language is not null and t is not null")
    first = Window.partitionBy("language").orderBy("h", "k")
    # The ids are ranked without their texts; partial ranks are cut before the shuffle.
    chosen = labelled.select("language", "h", "k").withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= rows_per_language)
    sample = labelled.join(F.broadcast(chosen.select("language", "h", "k")), ["language", "h", "k"]).select("h", "language", "t")
    rows = sorted(sample.mapInArrow(_counted(bits), "h long, language string, found binary, counts binary").collect())
    if not rows:
        raise ValueError("no row has both a text and a language")
    languages = sorted({r["language"] for r in rows})
    labels = np.array([languages.index(r["language"]) for r in rows])
    total, seen = _document_frequencies(labelled.select("t"), bits)
    idf = np.log((1 + total) / (1 + seen)) + 1
    usual = (seen > 0) & (1000 * seen >= total)
    model = LanguageModel(languages, np.zeros((1 << bits, len(languages))), idf, usual, 1.0, bits)
    grams = [(np.frombuffer(r["found"], np.uint32), np.frombuffer(r["counts"], np.uint32)) for r in rows]
    return _train(model, grams, labels, epochs, alpha, beta, l1, l2)


def _counted(bits: int):
    """Replaces each text by its n-grams and their counts, at most ``2**bits`` of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "t"):
            grams = zip(*(ngrams(t.decode(), bits) for t in texts), strict=True)
            columns = [pa.array([x.astype(np.uint32).tobytes() for x in column], pa.binary()) for column in grams]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["h", "language", "found", "counts"])

    return count


def _document_frequencies(texts: DataFrame, bits: int) -> tuple[int, np.ndarray]:
    """The number of texts, and of those that have each n-gram; a task returns one row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((1 << bits) + 1, np.int64)
        for _, values in text_slices(batches, "t"):
            for t in values:
                seen[ngrams(t.decode(), bits)[0]] += 1
            seen[-1] += len(values)
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["gram", "n"])

    rows = texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros((1 << bits) + 1, np.int64)
    seen[rows["gram"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return int(seen[-1]), seen[:-1]


def predict_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, its probability ``score`` and ``familiar`` to each row, from its whole text.

    ``familiar`` is the share of the text's character n-grams that are usual in the texts
    learnt from; it is low where none of their languages fits. A text that is null or has no
    letter is ``und`` with score 0. Other columns stay as they are; columns with one of the
    three names are replaced. An empty table gives an empty result.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for column in batches:
            names, scores, familiar = [], [], []
            for _, texts in text_slices([pa.RecordBatch.from_arrays([column], ["t"])], "t"):
                for value in map(bytes.decode, texts):
                    if any(map(str.isalpha, value)):
                        p, usual = model.scores(value)
                        names.append(model.languages[int(p.argmax())])
                        scores.append(float(p.max()))
                        familiar.append(usual)
                    else:
                        names.append(UNDETERMINED)
                        scores.append(0.0)
                        familiar.append(0.0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(familiar, pa.float64())], new)

    new = ["lang_pred", "score", "familiar"]
    guess = F.arrow_udf(predict, "lang_pred string, score double, familiar double")
    own = free_name(df, "guess")
    found = df.withColumn(own, guess(F.col(text)))
    return found.select(*[c for c in df.columns if c not in new], f"{own}.*")


def fold(doc_id: Column | str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str) else doc_id) % folds
