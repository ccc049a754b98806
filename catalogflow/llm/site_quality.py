"""Document quality from the text and from where it was found.

Two classifiers, for quality and for toxicity, give each document's own evidence. Sites add to it by
hierarchical empirical Bayes: the rate of a host is shrunk towards the rate of the whole corpus, the
rate of a path towards its host. How strongly is estimated from how much the sites really differ,
so a site with few documents says little. A document's own evidence is left out of its site's rate.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm.inputs import documents
from catalogflow.tables import table_path
from catalogflow.workspace import written

TARGETS = ("quality", "toxic")
_WORDS = re.compile(r"[^\W_]+")
_FORM = 5  # symbols, capitals, repeats, size and a constant


class _Buckets(dict):
    """Feature number of each word, by hash; forgets all when ``limit`` words are known."""

    def __init__(self, n: int, limit: int = 500_000):
        super().__init__()
        self.n, self.limit = n, limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = bucket = zlib.crc32(word.encode("utf-8", "surrogatepass")) % self.n
        return bucket


def text_features(text: str | None, buckets: _Buckets) -> tuple[np.ndarray, list[float]]:
    """The features of a text's distinct words, and its form: the shares of symbols among its
    characters, of words in capitals and of repeated words, and the logarithm of its size."""
    text = text or ""
    words = _WORDS.findall(text)
    distinct = set(words)
    visible = len("".join(text.split()))
    lower = {w.lower() for w in distinct}
    form = [
        1 - sum(map(len, words)) / max(1, visible),
        sum(len(w) > 1 and w.isupper() for w in distinct) / max(1, len(distinct)),
        1 - len(distinct) / max(1, len(words)),
        float(np.log1p(len(words))) / 10,
        1.0,
    ]
    return np.unique(np.fromiter(map(buckets.__getitem__, lower), np.int32, len(lower))), form


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_rows: int = 10_000,
    features: int = 1 << 20,
    steps: int = 300,
) -> np.ndarray:
    """Weights of a logistic regression for each target, learned from about ``most_rows`` documents.

    ``labels`` has the id and a 0/1 column for each target. Documents are chosen by a hash of their
    id; only the hashed words of those come to the driver. Rows without id or with a null label
    teach nothing; of repeated ids the highest label counts.
    """
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
    known = known.agg(*[F.max(t).cast("double").alias(t) for t in TARGETS]).dropna()
    n = known.count()
    if not n:
        raise ValueError("no labelled documents to learn from")
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most_rows / n)))
    # The chosen labels are bounded by most_rows.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = _Buckets(features)
        for batch in batches:
            found = [text_features(t.as_py(), buckets) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([w for w, _ in found], pa.list_(pa.int32())),
                    pa.array([f for _, f in found], pa.list_(pa.float64())),
                    pa.array(np.column_stack([batch.column(t) for t in TARGETS]).tolist(), pa.list_(pa.float64())),
                ],
                ["words", "form", "targets"],
            )

    rows = texts.mapInArrow(read, "words array<int>, form array<double>, targets array<double>").toArrow().combine_chunks()
    if not rows.num_rows:
        raise ValueError("no labelled documents to learn from")
    words = rows["words"].combine_chunks()
    sizes = words.value_lengths().to_numpy()
    column = words.flatten().to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    form = np.array(rows["form"].to_pylist())
    targets = np.array(rows["targets"].to_pylist())
    return np.stack([_logistic(row, column, form, targets[:, i], features, steps) for i in range(len(TARGETS))])


def _logistic(row: np.ndarray, column: np.ndarray, form: np.ndarray, target: np.ndarray, features: int, steps: int, penalty: float = 3e-4) -> np.ndarray:
    """Logistic regression on the form and on words that tell the classes apart.

    Only words whose chi-squared statistic over the texts is above 20 take part. Rare words, which
    would let the model learn texts by heart, never reach it.
    """
    n, positive = len(target), target.sum()
    texts = np.bincount(column, minlength=features)
    expected = texts * positive / n
    off = (np.bincount(column, target[row], features) - expected) ** 2
    with np.errstate(divide="ignore", invalid="ignore"):
        useful = off / expected + off / (texts - expected) > 20
    used = np.flatnonzero(useful)
    at = useful[column]
    row, column = row[at], np.searchsorted(used, column[at])

    # The last form feature is the constant.
    mean, spread = np.append(form[:, :-1].mean(axis=0), 0), np.append(form[:, :-1].std(axis=0) + 1e-6, 1)
    form = (form - mean) / spread
    k = len(used)
    found, seen = np.zeros(k + _FORM), np.full(k + _FORM, 1e-8)
    for step in range(2 * steps):
        if step == steps:  # what has been selected is fitted again, unpenalised
            chosen, seen = found[:k] != 0, np.full(k + _FORM, 1e-8)
        odds = form @ found[k:] + np.bincount(row, found[column], n)
        error = 1 / (1 + np.exp(-odds)) - target
        slope = np.concatenate([np.bincount(column, error[row], k), form.T @ error]) / n
        seen += slope**2
        pace = 0.3 / np.sqrt(seen)
        found -= pace * slope
        if step < steps:
            # An absolute penalty leaves weight only to words that explain texts of their own.
            found[:k] = np.sign(found[:k]) * np.maximum(0, np.abs(found[:k]) - pace[:k] * penalty)
        else:
            found[:k] *= chosen
    weights = np.zeros(features + _FORM)
    weights[used], weights[features:] = found[:k], found[k:] / spread
    weights[-1] -= (found[k:] / spread) @ mean
    return weights


def document_evidence(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """``rows`` (id, host, path, text) with the probability of each target in place of the text."""
    shared = rows.sparkSession.sparkContext.broadcast(weights)
    kept = [c for c in rows.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        features = weights.shape[1] - _FORM
        buckets = _Buckets(features)

        def probabilities(text: str | None) -> Sequence[float]:
            words, form = text_features(text, buckets)
            return 1 / (1 + np.exp(-(weights[:, words].sum(axis=1) + weights[:, features:] @ form)))

        for batch in batches:
            p = np.array([probabilities(t.as_py()) for t in batch.column("text")]).reshape(-1, len(TARGETS))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], *[pa.array(p[:, i]) for i in range(len(TARGETS))]],
                [*kept, *[f"p_{t}" for t in TARGETS]],
            )

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(score, ", ".join([f"{c} {kinds[c]}" for c in kept] + [f"p_{t} double" for t in TARGETS]))


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _shrinkage(groups: DataFrame, target: str, prior: str) -> Column:
    """Documents that a group's prior is worth: the variance within groups over that between them."""
    rate, n, p = F.col(f"s_{target}") / F.col("n"), F.col("n"), F.col(prior)
    total = F.sum(n)
    between = (F.sum(n * (rate - p) ** 2) - F.sum(p * (1 - p))) / total
    return F.greatest(F.lit(1.0), F.sum(n * p * (1 - p)) / total / F.greatest(between, F.lit(1e-4))).alias(f"m_{target}")


def site_posteriors(evidence: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rates of hosts and paths with all that is needed to leave one document out.

    ``evidence`` has host, path and ``p_<target>``. Only sums by path and by host are shuffled.
    """
    sums = [F.sum(f"p_{t}").alias(f"s_{t}") for t in TARGETS]
    paths = evidence.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), *sums)
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), *[F.sum(f"s_{t}").alias(f"s_{t}") for t in TARGETS])
    overall = hosts.agg(*[(F.sum(f"s_{t}") / F.sum("n")).alias(f"mean_{t}") for t in TARGETS])
    hosts = hosts.crossJoin(F.broadcast(overall))  # one row
    hosts = hosts.crossJoin(F.broadcast(hosts.agg(*[_shrinkage(hosts, t, f"mean_{t}") for t in TARGETS])))
    hosts = hosts.select(
        F.col("host").alias("of_host"),
        F.col("n").alias("host_n"),
        *[F.col(f"{x}_{t}").alias(f"host_{x}_{t}") for t in TARGETS for x in ("s", "m")],
        *[f"mean_{t}" for t in TARGETS],
    )
    with_host = paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
    for t in TARGETS:
        with_host = with_host.withColumn(f"host_rate_{t}", F.col(f"host_s_{t}") / F.col("host_n"))
    strength = with_host.agg(*[_shrinkage(with_host, t, f"host_rate_{t}") for t in TARGETS])
    return with_host.drop("of_host"), strength


def judge_documents(
    docs: DataFrame,
    weights: np.ndarray,
    host: Column,
    path: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: id, host, path, own evidence and posterior of each target, and ``kept``.

    A document is kept if it is more likely good than not, and not more likely toxic than not. A
    null or empty text has only its form as evidence. Documents without host or path form a site of
    their own.
    """
    rows = docs.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.col(text_col).alias("text"))
    evidence = written(document_evidence(rows, weights), "document-evidence")

    sites, strength = site_posteriors(evidence)
    sites = sites.withColumnsRenamed({"host": "at_host", "path": "at_path"}).crossJoin(F.broadcast(strength))
    found = evidence.join(sites, F.col("host").eqNullSafe(F.col("at_host")) & F.col("path").eqNullSafe(F.col("at_path")))
    for t in TARGETS:
        own, m = F.col(f"p_{t}"), F.col(f"host_m_{t}")
        host_rate = (F.col(f"host_s_{t}") - own + m * F.col(f"mean_{t}")) / (F.col("host_n") - 1 + m)
        m = F.col(f"m_{t}")
        path_rate = (F.col(f"s_{t}") - own + m * host_rate) / (F.col("n") - 1 + m)
        odds = _logit(own) + _logit(path_rate) - _logit(F.col(f"mean_{t}"))
        found = found.withColumn(t, 1 / (1 + F.exp(-odds)))
    return found.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        *[f"p_{t}" for t in TARGETS],
        *TARGETS,
        ((F.col("quality") >= 0.5) & (F.col("toxic") < 0.5)).alias("kept"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality and toxicity; its source is the host, the source's language section
    the path."""
    docs = documents(spark, folder)
    weights = fit(docs, spark.read.parquet(table_path(folder, "labels")))
    return judge_documents(docs, weights, F.col("source"), F.concat_ws("/", "source", "lang"))
