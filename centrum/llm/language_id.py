"""Language identification in two steps: the family first, then the language within it.

Texts are described by how often they use each group of three neighbouring
letters.  Linear support vector machines over these shares tell the families
apart, one against the rest; within a family, one machine for every pair of
languages votes.  All machines are trained here, on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrum.llm.byte_text import text_runs
from centrum.sources.tables import table

#: ISO 639-1 codes by family; a language not listed is a family of its own.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "indic": "bn gu hi mr ne pa si ur",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk tr tt uz",
    "uralic": "et fi hu",
}
GROUPS = 2048
PER_LANGUAGE = 1000
UNKNOWN = "und"
#: Lower-case ASCII letters and all bytes of other characters count as themselves, the rest as space.
LETTERS = np.where(np.isin(np.arange(256), [*range(97, 123), *range(128, 256)]), np.arange(256), 32).astype(np.uint32)


def letter_shares(texts: pa.Array) -> Iterator[np.ndarray]:
    """For runs of texts, a row per text: the square roots of its shares of letter groups.  Case is folded, nulls are empty."""
    for _, data, offsets in text_runs(pc.utf8_lower(texts)):
        n = len(offsets) - 1
        counts = np.zeros((n, GROUPS), np.float32)
        if len(data) > 2:
            b = LETTERS[data]
            group = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(32 - 11)
            whole = b[1:-1] != 32
            text = np.repeat(np.arange(n), np.diff(offsets))
            whole &= text[:-2] == text[2:]
            at = text[:-2][whole] * GROUPS + group[whole]
            counts += np.bincount(at, minlength=n * GROUPS).reshape(n, GROUPS)
        yield np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def train_machines(x: np.ndarray, sides: np.ndarray, passes: int = 150, keep: float = 1e-4) -> np.ndarray:
    """Linear support vector machines, one per column of ``sides`` (1, -1, or 0 to leave a row out); the last weight is the bias.

    Minimises the mean squared hinge loss plus ``keep`` times the squared
    weights by accelerated gradient descent.
    """
    x, sides = np.c_[x, np.ones(len(x), np.float32)], sides.astype(np.float32)
    weight = np.float32(1) * (sides != 0) / np.maximum((sides != 0).sum(axis=0), 1).astype(np.float32)
    w = ahead = np.zeros((x.shape[1], sides.shape[1]), np.float32)
    for step in range(passes):
        short = np.maximum(0, 1 - sides * (x @ ahead)) * weight * sides
        new = ahead + np.float32(0.4) * (x.T @ short - np.float32(keep) * ahead)
        w, ahead = new, new + np.float32(step / (step + 3)) * (new - w)
    return w.astype(np.float32)


@dataclass
class LanguageModel:
    """Families, their languages and the machines that tell them apart."""

    families: list[list[str]]
    between: np.ndarray
    within: list[np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, langs: np.ndarray) -> LanguageModel:
        family_of = {lang: family for family, codes in FAMILIES.items() for lang in codes.split()}
        names: dict[str, list[str]] = {}
        for lang in sorted(set(langs)):
            names.setdefault(family_of.get(lang, lang), []).append(lang)
        families = list(names.values())
        among = np.stack([np.isin(langs, f) for f in families], axis=1) * 2.0 - 1 if families else np.zeros((0, 0))
        within = []
        for family in families:
            pairs = list(combinations(family, 2))
            sides = [np.where(langs == a, 1.0, np.where(langs == b, -1.0, 0.0)) for a, b in pairs]
            own = np.isin(langs, family)
            within.append(train_machines(x[own], np.stack(sides, axis=1)[own]) if pairs else np.zeros((GROUPS + 1, 0), np.float32))
        return cls(families, train_machines(x, among), within)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's language, and the product of how sure the family and the closest vote are (0 to 1)."""
        sure = lambda margin: 1 / (1 + np.exp(-4 * np.clip(margin, -9, 9)))
        margins = x @ self.between[:-1] + self.between[-1]
        family = margins.argmax(axis=1)
        score = sure(margins.max(axis=1)).astype(float)
        lang = np.empty(len(x), object)
        for k, (names, machines) in enumerate(zip(self.families, self.within, strict=True)):
            rows = np.flatnonzero(family == k)
            margins = x[rows] @ machines[:-1] + machines[-1]
            votes, least = np.zeros((len(rows), len(names))), np.full((len(rows), len(names)), 9.0)
            for j, (a, b) in enumerate(combinations(range(len(names)), 2)):
                for side, margin in ((a, margins[:, j]), (b, -margins[:, j])):
                    votes[:, side] += margin > 0
                    least[:, side] = np.minimum(least[:, side], margin)
            best = (votes + sure(least) / 2).argmax(axis=1)
            lang[rows] = np.array(names, object)[best]
            score[rows] *= sure(least[np.arange(len(rows)), best])
        return lang, score


def held_out(id_col: str) -> Column:
    """Whether a row is kept from training: a fifth of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(True))


def fit_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = PER_LANGUAGE
) -> LanguageModel:
    """Fit on up to ``per_language`` labelled texts of each language, chosen by a hash of their ids, none of them held out."""
    known = docs.where(~held_out(id_col) & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    known = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).cast("string").alias("text"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = known.select("id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [row.astype("<f4").tobytes() for run in letter_shares(batch.column(1)) for row in run]
            yield pa.record_batch([batch.column(0), pa.array(x, pa.binary())], ["lang", "x"])

    sample = known.join(F.broadcast(chosen.select("id", "lang").distinct()), ["id", "lang"], "left_semi")
    rows = sample.select("lang", "text").mapInArrow(describe, "lang string, x binary").toPandas()
    x = np.frombuffer(b"".join(rows["x"]), "<f4").reshape(-1, GROUPS)
    return LanguageModel.fit(x, rows["lang"].to_numpy(object))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, held_out, lang_pred, score) for every row, from its whole text alone.

    A null text, or one without a letter, is ``und`` with score 0, as is
    every text if the model has seen no labelled row.  Ids may repeat or be
    null (which counts as held out).  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.families, model.between, model.within))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        for batch in batches:
            texts = batch.column(2)
            lettered = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
            lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if model.families and len(texts):
                found = [model.predict(x) for x in letter_shares(texts)]
                lang = np.where(lettered, np.concatenate([f[0] for f in found]), UNKNOWN)
                score = np.where(lettered, np.concatenate([f[1] for f in found]), 0.0)
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(lang, pa.string()), pa.array(score)],
                [id_col, "held_out", "lang_pred", "score"],
            )

    rows = docs.select(F.col(id_col), held_out(id_col).alias("held_out"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(predict, f"`{id_col}` {kind}, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = table(spark, data_dir, "documents")
    return identify(docs, fit_languages(docs))


def with_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without rows that have no language: a null text, or one without a letter.

    A null ``lang`` is filled with the predicted language; other columns are unchanged.  Rows without an id, and all
    rows if none is labelled for training, are judged by their letters alone.  Rows that repeat an id should hold the same text.
    """
    lettered = F.col("text").rlike(r"\p{L}")
    model = fit_languages(docs)
    if not model.families:
        return docs.where(lettered)
    known = identify(docs.where("doc_id is not null"), model).where(F.col("lang_pred") != UNKNOWN)
    known = docs.join(known.groupBy("doc_id").agg(F.min("lang_pred").alias("_found")), "doc_id")
    known = known.withColumn("lang", F.coalesce("lang", "_found")).select(*docs.columns)
    return known.unionAll(docs.where(F.col("doc_id").isNull() & lettered))
