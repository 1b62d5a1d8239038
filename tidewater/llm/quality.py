"""Quality classifier: a Kneser-Ney character model of trusted text.

Runs of three characters are counted over all trusted documents. An
interpolated, modified Kneser-Ney model turns the counts into probabilities
with joins that are sharded by n-gram, and a document's perplexity says how
unlike trusted text it is. What passes is decided per language, by a high
quantile of the trusted documents, each judged by a model that has not seen it.

Documents are scored where they are read: the model goes to them, in as many
parts of bounded size as it needs. Each part holds all that is known of the
runs around some middle characters, so the parts' log-likelihoods add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrays import text_blocks
from tidewater.llm.filters import sent_to_all
from tidewater.llm.tables import read_corpus, whole_texts
from tidewater.session import job_folder

ORDER = 3
TRUSTED_QUANTILE = 0.998
BROADCAST_ROWS = 2_000_000  # ids of 8 bytes, or a language and its threshold
MODEL_ROWS = 4_000_000  # n-grams of the model that a task holds at a time, 16 bytes each

# An n-gram is a number with 21 bits for each character, the last one lowest.
BITS = 21
CHARACTER = (1 << BITS) - 1
START = 0x110000  # stands before the first character of a text; no character has this number


def character_grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (gram ending at each character, character borders of the rows); line ends and tabs are blanks."""
    for _, _, data, offsets in text_blocks(texts):
        code = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).astype(np.int64)
        code[(code >= 9) & (code <= 13)] = 32
        border = np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), offsets)
        gram = code.copy()
        for back in range(1, ORDER):
            earlier = np.full_like(code, START)
            earlier[back:] = code[:-back]
            for k in range(back):  # characters of the text before do not count
                earlier[(border[:-1] + k)[border[:-1] + k < border[1:]]] = START
            gram |= earlier << (BITS * back)
        yield gram, border


def gram_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of all runs of three characters in the column: gram, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for gram, _ in character_grams(batch.column(0)):
                found, times = np.unique(gram, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], ["gram", "n"])

    return texts.select(text_col).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """What is taken off n-grams seen once, twice and more often."""
    n1, n2, n3, n4 = (max(float(n), 1.0) for n in counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first())
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return [min(max(d, 0.0), float(most)) for most, d in enumerate(raw, 1)]


def kneser_ney(counts: DataFrame) -> DataFrame:
    """Interpolated modified Kneser-Ney model of gram counts: size, context, gram, value.

    Lower orders count in how many contexts a gram occurs. Grams seen once,
    twice and more often are discounted by different amounts, and what is
    taken off goes to the next lower order; the lowest one falls back on equal
    shares for all known characters and one unknown one. ``value`` is the
    probability of a gram's last character after the others or, where
    ``context`` is true, the share that its context leaves to the next lower
    order. The context of single characters is 0.
    """
    levels = [counts]
    for size in range(ORDER - 1, 0, -1):
        levels.append(levels[-1].groupBy(F.col("gram").bitwiseAND((1 << BITS * size) - 1).alias("gram")).agg(F.count(F.lit(1)).alias("n")))
    lower, model = None, None
    for size, level in enumerate(reversed(levels), 1):
        once, twice, often = _discounts(level)
        taken = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(often)
        rows = level.select("gram", "n", taken.alias("taken"), F.shiftright("gram", BITS).alias("before"), F.col("gram").bitwiseAND((1 << BITS * (size - 1)) - 1).alias("rest"))
        left = rows.groupBy("before").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("share"))
        if lower is None:
            rows = rows.withColumn("fallback", F.lit(1 / (level.count() + 1)))
        else:
            rows = rows.join(lower.select(F.col("gram").alias("rest"), F.col("value").alias("fallback")), "rest")
        value = (F.col("n") - F.col("taken")) / F.col("total") + F.col("share") * F.col("fallback")
        lower = rows.join(left, "before").select("gram", value.alias("value"))
        named = lambda table, context: table.select(F.lit(size).alias("size"), F.lit(context).alias("context"), "gram", "value")
        both = named(lower, False).unionByName(named(left.select(F.col("before").alias("gram"), F.col("share").alias("value")), True))
        model = both if model is None else model.unionByName(both)
    return model


@dataclass
class ModelPart:
    """What the model knows of grams whose middle character has the number ``part`` modulo ``parts``."""

    part: int
    parts: int
    tables: dict[tuple[int, bool], tuple[np.ndarray, np.ndarray]]

    @classmethod
    def load(cls, model: DataFrame, part: int = 0, parts: int = 1) -> ModelPart:
        # In a gram of three and its lower order, and in their contexts, the middle character has these places.
        in_gram, in_context = F.shiftright("gram", BITS), F.col("gram")
        middle = F.when(F.col("context"), in_context).otherwise(in_gram).bitwiseAND(CHARACTER)
        rows = model.where((F.col("size") == 1) | (middle % parts == part)).toArrow()
        size, context, gram, value = (rows[name].to_numpy() for name in ("size", "context", "gram", "value"))
        tables = {}
        for key in [(s, c) for s in range(1, ORDER + 1) for c in (False, True)]:
            chosen = np.flatnonzero((size == key[0]) & (context == key[1]))
            chosen = chosen[np.argsort(gram[chosen])]
            tables[key] = gram[chosen], value[chosen]
        return cls(part, parts, tables)

    def _find(self, size: int, context: bool, keys: np.ndarray) -> np.ndarray:
        """The values of some keys; not a number where the model has none."""
        grams, values = self.tables[size, context]
        if not len(grams):
            return np.full(len(keys), np.nan)
        at = np.minimum(np.searchsorted(grams, keys), len(grams) - 1)
        return np.where(grams[at] == keys, values[at], np.nan)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of each gram's last character after the others; 0 for grams of other parts."""
        shares = self.tables[1, True][1]
        probability = np.full(len(grams), shares[0] / (len(self.tables[1, False][0]) + 1) if len(shares) else 1.0)
        for size in range(1, ORDER + 1):
            gram = grams & ((1 << BITS * size) - 1)
            if size > 1:  # an unknown context leaves everything to the next lower order
                share = self._find(size, True, gram >> BITS)
                probability = np.where(np.isnan(share), 1, share) * probability
            known = self._find(size, False, gram)
            probability = np.where(np.isnan(known), probability, known)
        mine = (grams >> BITS & CHARACTER) % self.parts == self.part
        return np.where(mine, np.log10(np.maximum(probability, 1e-12)), 0)


def log_likelihood(text: Column | str, model: ModelPart) -> Column:
    """Log10 probability of each text, as far as this part of the model goes; null for a null or empty text."""

    def score(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for gram, border in character_grams(texts):
            distinct, at = np.unique(gram, return_inverse=True)
            total = np.concatenate(([0.0], np.cumsum(model.log10(distinct)[at])))
            found.append(np.where(np.diff(border) > 0, total[border[1:]] - total[border[:-1]], np.nan))
        values = np.concatenate(found)
        return pa.array(values, pa.float64(), mask=np.isnan(values))

    return F.arrow_udf(score, "double")(text)


def perplexities(rows: DataFrame, model: DataFrame, path: str) -> DataFrame:
    """Perplexity per character of every row's ``text``, next to its other columns; written below ``path``.

    A model of more than ``MODEL_ROWS`` rows is used part by part. Equal texts
    have equal likelihoods, so the parts are added up by the texts' digests.
    """
    parts = max(1, -(-model.count() // MODEL_ROWS))
    kept = [c for c in rows.columns if c != "text"]
    digest = F.md5("text") if parts > 1 else F.lit(None).cast("string")
    for part in range(parts):
        found = log_likelihood("text", ModelPart.load(model, part, parts))
        rows.select(*kept, F.char_length("text").alias("_size"), digest.alias("_digest"), found.alias("_found")).write.parquet(f"{path}/part={part}")
    scored = rows.sparkSession.read.parquet(f"{path}/part=0")
    if parts > 1:
        of_text = rows.sparkSession.read.parquet(path).groupBy("part", "_digest").agg(F.min("_found").alias("_found"))
        scored = scored.drop("_found").join(of_text.groupBy("_digest").agg(F.sum("_found").alias("_found")), "_digest", "left")
    return scored.select(*kept, F.pow(F.lit(10.0), -F.col("_found") / F.col("_size")).alias("perplexity"))


def classify(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", quantile: float = TRUSTED_QUANTILE) -> DataFrame:
    """(id, lang, perplexity, threshold, keep) of every document; ``trusted`` lists the ids of trusted ones.

    The threshold is the quantile of the trusted documents in the same
    language; a language (or a null one) without trusted documents takes that
    of all. Empty and null texts have no perplexity and are not kept; without
    any trusted text there is no threshold, and all others are.

    A model finds texts that it learned from too likely. So there are two, each
    learned from one half of the trusted texts, and every document is judged by
    the one that has not seen it or a copy of it (unless the other half has no
    text). Trusted documents then compare fairly with all others.
    """
    spark = docs.sparkSession
    path = job_folder(spark, "perplexity")
    trusted = trusted.select(F.col(id_col).alias("id")).where("id is not null").distinct()
    rows = whole_texts(docs).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    good = rows.join(sent_to_all(trusted, BROADCAST_ROWS), "id", "left_semi")
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    for k in (0, 1):
        gram_counts(good.where(half != k)).write.parquet(f"{path}/counts/half={k}")
    scored = None
    for k in (0, 1):
        counts = spark.read.parquet(f"{path}/counts/half={k}")
        if counts.isEmpty():
            counts = spark.read.parquet(f"{path}/counts/half={1 - k}")
        kneser_ney(counts).write.parquet(f"{path}/model/half={k}")
        found = perplexities(rows.where(half == k), spark.read.parquet(f"{path}/model/half={k}"), f"{path}/scored/half={k}")
        scored = found if scored is None else scored.unionByName(found)
    known = scored.join(trusted, "id", "left_semi").where("perplexity is not null")
    limit = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000))
    by_language = known.groupBy("lang").agg(limit.alias("own"))
    common = F.lit(known.agg(limit).first()[0]).cast("double")
    judged = scored.join(sent_to_all(by_language, BROADCAST_ROWS), "lang", "left").withColumn("threshold", F.coalesce("own", common))
    keep = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return judged.select(F.col("id").alias(id_col), F.col("lang").alias(lang_col), "perplexity", "threshold", keep.alias("keep"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by a model of those that people labelled as good."""
    return classify(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels").where("quality = 1"))
