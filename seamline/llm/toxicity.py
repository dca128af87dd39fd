"""Severity of toxic language by cumulative-link ordinal regression.

One weight per hashed text feature is shared by all severity thresholds: the chance
that a document's grade exceeds threshold k is sigmoid(score - threshold_k). The
score is a sum over the document's distinct features (words, and the first letters of
words, which catch altered endings) that tell toxic documents from others. The expected severity is the sum of these chances.

The model is small and fitted on a bounded sample of labelled documents; every
document is then scored where it lies, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from seamline.llm.words import hash_spans, mix, slices, text_buffers
from seamline.llm.workers import importable

BITS = 18
STEMS = (4, 5)
SIGNIFICANT = 5.0
SLICE_BYTES = 1 << 20
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_LETTER[0x80:] = True


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all rows, each once per row, and their row numbers.
    Words are runs of letters with A-Z lower-cased; words longer than a stem
    length also count by that many of their first bytes."""
    data, offsets = text_buffers(column)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letter = np.concatenate([[False], _LETTER[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(letter[1:] & (~letter[:-1] | edge))
    ends = np.flatnonzero(letter[:-1] & (~letter[1:] | edge))
    row = np.searchsorted(offsets, starts, "right") - 1
    found, rows = [hash_spans(data, starts, ends, lower=True)], [row]
    for n in STEMS:
        long = ends - starts > n
        found.append(mix(hash_spans(data, starts[long], starts[long] + n, lower=True) + np.uint64(n)))
        rows.append(row[long])
    slot = (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)
    both = np.unique(np.concatenate(rows) << BITS | slot)
    return both & ((1 << BITS) - 1), both >> BITS


def telling(slot: np.ndarray, row: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For each feature how many standard errors its frequency in toxic documents
    lies above that in the others; 0 where it occurs in under three documents. Rare
    features would let the model learn the sample by heart."""
    n, bad_rows, good_rows = 1 << BITS, max(toxic.sum(), 1), max((1 - toxic).sum(), 1)
    bad = np.bincount(slot, weights=toxic[row], minlength=n)
    seen = np.bincount(slot, minlength=n)
    rate = seen / len(toxic)
    error = np.sqrt(np.maximum(rate * (1 - rate), 1e-9) * (1 / bad_rows + 1 / good_rows))
    return np.where(seen >= 3, (bad / bad_rows - (seen - bad) / good_rows) / error, 0)


def grades(slot: np.ndarray, row: np.ndarray, toxic: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Severity grades 0 to 3 from yes/no labels: a toxic document's grade follows
    the number of its features that are typical of toxic documents: up to 3, up to
    8, more."""
    hits = np.bincount(row, weights=z[slot] > SIGNIFICANT, minlength=len(toxic))
    return np.where(toxic > 0, 1 + (hits > 3) + (hits > 8), 0).astype(np.int64)


def fit(slot: np.ndarray, row: np.ndarray, grade: np.ndarray, steps: int = 300, rate: float = 0.3,
        decay: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ordered thresholds by gradient ascent (AdaGrad) on the
    cumulative-link likelihood P(grade = k) = s(f - t[k-1]) - s(f - t[k])."""
    weights = np.zeros(1 << BITS)
    levels = int(grade.max(initial=1))
    first, gaps = 1.0, np.full(levels - 1, 0.5)  # thresholds: first, then positive steps
    seen_w, seen_t = np.full(len(weights), 1e-8), np.full(levels, 1e-8)
    n = len(grade)
    for _ in range(steps):
        cuts = np.concatenate([[-np.inf], first + np.concatenate([[0], np.cumsum(np.exp(gaps))]), [np.inf]])
        score = np.bincount(row, weights=weights[slot], minlength=n)
        above = 1 / (1 + np.exp(np.clip(cuts[grade] - score, -40, 40)))
        beyond = 1 / (1 + np.exp(np.clip(cuts[grade + 1] - score, -40, 40)))
        chance = np.maximum(above - beyond, 1e-12)
        slope_a, slope_b = above * (1 - above) / chance, beyond * (1 - beyond) / chance
        by_score = slope_a - slope_b
        grad = np.bincount(slot, weights=by_score[row], minlength=len(weights)) / n - decay * weights
        by_cut = np.zeros(levels + 2)
        np.add.at(by_cut, grade, -slope_a)
        np.add.at(by_cut, grade + 1, slope_b)
        by_cut = by_cut[1:-1] / n
        grad_t = np.concatenate([[by_cut.sum()], [by_cut[k + 1:].sum() * np.exp(g) for k, g in enumerate(gaps)]])
        seen_w += grad ** 2
        seen_t += grad_t ** 2
        weights += rate * grad / np.sqrt(seen_w)
        step = 0.1 * grad_t / np.sqrt(seen_t)
        first, gaps = first + step[0], gaps + step[1:]
    return weights.astype(np.float32), cuts[1:-1]


@F.arrow_udf(ArrayType(IntegerType()))
def _feature_lists(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The hashed features of each text."""
    for column in texts:
        out = []
        for part in slices(pa.record_batch([column], ["text"]), "text", SLICE_BYTES):
            slot, row = features(part.column("text"))
            ends = np.searchsorted(row, np.arange(part.num_rows + 1))
            out.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(slot, pa.int32())))
        yield pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
          most_rows: int = 12_000) -> tuple:
    """Fit on at most ``most_rows`` labelled documents, half of them toxic where there
    are as many, chosen by a hash of the key. Rows without a label are left out. Without
    any labelled document the model finds nothing toxic. Texts stay on the executors; only
    the numbers of their features come to the driver."""
    known = labels.where(F.col(toxic).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("_id"), (F.col(toxic) > 0).cast("int").alias("_toxic"))
    halves = [known.where(F.col("_toxic") == t).orderBy(F.xxhash64("_id"), "_id").limit(most_rows // 2) for t in (0, 1)]
    chosen = docs.select(F.col(key).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text")).join(
        F.broadcast(halves[0].unionByName(halves[1])), "_id")
    sample = importable(chosen).select("_toxic", _feature_lists("_text").alias("slots")).toArrow()
    if not sample.num_rows:
        return np.zeros(1 << BITS, np.float32), np.array([np.inf])
    lists, mark = sample.column("slots").combine_chunks(), sample.column("_toxic").to_numpy().astype(float)
    slot, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    z = telling(slot, row, mark)
    used = np.abs(z[slot]) > SIGNIFICANT
    return fit(slot[used], row[used], grades(slot, row, mark, z))


def severity_of(docs: DataFrame, model: tuple, text: str = "text") -> Column:
    """Column of ``docs`` with ``expected_severity`` and ``toxic`` of a text. Only the text goes to
    Python; all other columns stay where they are."""
    weights, cuts = model
    shipped = importable(docs).sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("expected_severity double, toxic boolean")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            sums, marks = [np.zeros(0)], [np.zeros(0, bool)]
            for part in slices(pa.record_batch([column], ["text"]), "text", SLICE_BYTES):
                slot, row = features(part.column("text"))
                n = np.bincount(row, minlength=part.num_rows)
                total = np.bincount(row, weights=shipped.value[slot], minlength=part.num_rows)
                chances = 1 / (1 + np.exp(np.clip(cuts[None, :] - total[:, None], -40, 40)))
                chances[n == 0] = 0
                sums.append(chances.sum(1))
                marks.append(chances[:, 0] > 0.5)
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(sums)), pa.array(np.concatenate(marks))],
                                             ["expected_severity", "toxic"])

    return score(F.col(text))


def severity(docs: DataFrame, model: tuple, text: str = "text") -> DataFrame:
    """``docs`` with ``expected_severity`` (0 up to the highest grade) and
    ``toxic`` (more likely than not above grade 0). A null, empty or wordless text has
    severity 0. Columns of ``docs`` with these names are replaced."""
    kept = [c for c in docs.columns if c not in ("expected_severity", "toxic")]
    return docs.select(F.struct(*kept).alias("row"), severity_of(docs, model, text).alias("found")).select("row.*", "found.*")


def without_toxic(docs: DataFrame, model: tuple, text: str = "text") -> DataFrame:
    """``docs`` without the rows found toxic, all columns as they were."""
    return docs.where(~severity_of(docs, model, text)["toxic"])


def document_severity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of every document, by a model of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return severity(docs, model).drop("text")
