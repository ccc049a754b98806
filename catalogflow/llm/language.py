"""Language identification by known words, backing off to character n-grams.

The model holds, for each language, the log frequency of the most frequent words of a labelled
sample, and of character n-grams inside its words. A known word is scored by its own frequencies.
An unseen word is read from left to right in the longest n-grams the model knows, down to single
letters. A text's language is the one with the highest sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm.inputs import documents

UNDETERMINED = "und"
_LETTERS = regex.compile(r"\p{L}+")
_LONGEST = 5  # characters of the longest n-grams; words are marked with a space at both ends


class LanguageModel(NamedTuple):
    """Log frequencies: one row of ``words`` and ``ngrams`` scores per entry, one column per language."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    ngrams: dict[str, int]
    ngram_scores: np.ndarray


def _log_frequencies(counts: DataFrame, key: str, languages: list[str], most: int) -> tuple[dict[str, int], np.ndarray]:
    """The ``most`` frequent keys, with smoothed log frequencies by language."""
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    per_language = [F.sum(F.when(F.col("lang") == x, F.col("n")).otherwise(0)).alias(f"n{i}") for i, x in enumerate(languages)]
    top = counts.groupBy(key).agg(F.sum("n").alias("total"), *per_language).where("total > 1")
    rows = top.orderBy(F.col("total").desc(), key).limit(most).collect()
    n = np.array([r[2:] for r in rows], np.float64).reshape(len(rows), len(languages))
    sums = np.array([totals.get(x, 0) for x in languages], np.float64)
    return {r[0]: i for i, r in enumerate(rows)}, np.log((n + 0.5) / (sums + 0.5 * (len(rows) + 1)))


def fit(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 2_000,
    most_words: int = 50_000,
    most_ngrams: int = 50_000,
) -> LanguageModel:
    """Learn from about ``texts_per_language`` texts of each language, chosen by a hash of their id.

    The bounds keep the model, which every task loads, at a fixed size however large the corpus is.
    Rows without text or language teach nothing; without any labelled row the model knows no language.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, np.zeros((0, 0)), {}, np.zeros((0, 0)))
    # Of each language, the share of rows that gives the wanted number.
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col(lang_col) == lang, min(1.0, texts_per_language / n)).otherwise(share)
    chosen = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_000)) < share * 1_000_000
    words = (
        rows.where(chosen)
        .select(F.col(lang_col).alias("lang"), F.explode(F.split(F.lower(F.col(text_col)), r"[^\p{L}]+")).alias("word"))
        .where("word != ''")
        .groupBy("word", "lang")
        .agg(F.count(F.lit(1)).alias("n"))
        .persist()
    )
    known, word_scores = _log_frequencies(words, "word", languages, most_words)
    marked = F.concat(F.lit(" "), "word", F.lit(" "))

    def of_size(n: int) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.length(marked)), lambda i: i <= F.length(marked) - (n - 1))
        return F.transform(starts, lambda i: F.substring(marked, i, n))

    # Each distinct word counts once: n-grams are for words not seen before.
    pieces = [of_size(n) for n in range(1, _LONGEST + 1)]
    ngrams = words.select("lang", F.explode(F.concat(*pieces)).alias("ngram")).groupBy("ngram", "lang").agg(F.count(F.lit(1)).alias("n"))
    parts, ngram_scores = _log_frequencies(ngrams, "ngram", languages, most_ngrams)
    words.unpersist()
    return LanguageModel(languages, known, word_scores, parts, ngram_scores)


class _WordScores(dict):
    """The row of each word in ``table``, which grows by the unseen words as they are met."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.model, self.table = model, model.word_scores.copy()

    def __missing__(self, word: str) -> int:
        marked, i, place = f" {word} ", 0, len(self)
        if place >= len(self.table):
            self.table = np.concatenate([self.table, np.zeros((len(self.table) // 2 + 1024, self.table.shape[1]))])
        score = self.table[place]
        while i < len(marked):
            for n in range(_LONGEST, 0, -1):
                row = self.model.ngrams.get(marked[i : i + n])
                if row is not None:
                    score += self.model.ngram_scores[row]
                    break
            i += n
        self[word] = place
        return place


def _predict(text: str | None, scores: _WordScores) -> tuple[str, float]:
    languages = scores.model.languages
    at = list(map(scores.__getitem__, _LETTERS.findall((text or "").lower()))) if languages else []
    if not at:
        return UNDETERMINED, 0.0
    mean = scores.table[at].mean(axis=0)
    # Words of one text are no independent evidence: it counts as 20 words at most.
    odds = np.exp((mean - mean.max()) * min(len(at), 20))
    return languages[int(odds.argmax())], float(odds.max() / odds.sum())


def _predictions(shared: Broadcast, limit: int) -> Callable[[pa.Array], list[tuple[str, float]]]:
    """A function that predicts a column of texts, and remembers about ``limit`` unseen words."""
    known = LanguageModel(*shared.value)
    scores = _WordScores(known)

    def predict_texts(texts: pa.Array) -> list[tuple[str, float]]:
        nonlocal scores
        found = []
        for text in texts:
            if len(scores) > len(known.words) + limit:
                scores = _WordScores(known)
            found.append(_predict(text.as_py(), scores))
        return found

    return predict_texts


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", limit: int = 200_000) -> DataFrame:
    """One row per row: id, ``lang_pred`` and ``score``, the share of belief in that language.

    The whole text is read and nothing else. A text that is null or has no letter, or a model
    without languages, gives ``und`` with score 0. Of equally good languages the first by name wins.
    A task remembers the scores of about ``limit`` unseen words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def predict_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict_texts = _predictions(shared, limit)
        for batch in batches:
            found = predict_texts(batch.column("text"))
            columns = [batch.column("id"), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score"])

    schema = f"id {dict(rows.dtypes)['id']}, lang_pred string, score double"
    return rows.mapInArrow(predict_task, schema).withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from training: a third of all ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learned from the two thirds that are not held out."""
    docs = documents(spark, folder)
    found = predict(docs, fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5, text_col: str = "text", limit: int = 200_000) -> DataFrame:
    """The rows of ``docs`` whose language the model can tell with at least ``min_score``.

    A model without languages, fitted on unlabelled texts, can tell none apart: every text with a letter stays.
    """
    if not model.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    # Only texts go to Python and only flags come back, so whole documents take no memory there.
    @F.arrow_udf("boolean")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict_texts = _predictions(shared, limit)
        for texts in batches:
            yield pa.array([x != UNDETERMINED and score >= min_score for x, score in predict_texts(texts)], pa.bool_())

    return docs.where(identified(F.col(text_col)))
