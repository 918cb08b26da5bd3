"""Languages of a text as a mixture, estimated by expectation-maximisation.

Every learned language has a distribution over byte n-grams, counted over all
labelled texts. The words of a text are observations from a mixture of those
languages: expectation-maximisation estimates each language's share, and the
set of languages is the one with the best likelihood after a penalty for every
further language. The prediction is the language with the largest share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.batches import annotate, byte_view, shared, slices
from tickerpulse.llm.hashing import LOWER, gram_buckets, runs
from tickerpulse.session import configure
from tickerpulse.sources.tables import read_table

GRAM, BITS = 4, 16
#: Log-likelihood that each further language must gain per log word, and rounds of estimation.
PENALTY, ROUNDS = 4.0, 12
NONE = "und"

#: ASCII letters in lower case and non-ASCII bytes stay, everything else becomes a space.
LETTERS = np.where((np.arange(256) >= 128) | np.isin(LOWER, np.arange(97, 123)), LOWER, 32).astype(np.uint8)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def count_grams(labelled: DataFrame) -> dict[str, np.ndarray]:
    """N-gram counts per language over all rows of ``(lang, text)``.

    Tasks add up their rows and pass on one array per language; a second, fixed
    number of tasks adds those up before the driver does.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, 1):
                data, edges = byte_view(part.column(1))
                grams = gram_buckets(LETTERS[data], GRAM, BITS)
                for i, lang in enumerate(part.column(0).to_pylist()):
                    own = grams[edges[i] : max(edges[i], edges[i + 1] - GRAM + 1)]
                    total = sums.setdefault(lang, np.zeros(1 << BITS, dtype=np.int64))
                    if len(own) > 4096:
                        total += np.bincount(own, minlength=1 << BITS)
                    else:
                        np.add.at(total, own, 1)
        yield from packed(sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                part = np.frombuffer(counts, dtype=np.int64)
                sums[lang] = sums[lang] + part if lang in sums else part
        yield from packed(sums)

    def packed(sums: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for lang, counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([counts.tobytes()])], names=["lang", "counts"])

    schema = "lang string, counts binary"
    parts = labelled.select("lang", "text").mapInArrow(count, schema)
    totals: dict[str, np.ndarray] = {}
    for row in parts.repartition(8).mapInArrow(add, schema).toLocalIterator():
        part = np.frombuffer(row["counts"], dtype=np.int64)
        totals[row["lang"]] = totals[row["lang"]] + part if row["lang"] in totals else part
    return totals


class LanguageMixture:
    """Mixture inference over the learned languages."""

    def __init__(self, counts: dict[str, np.ndarray]) -> None:
        self.names = sorted(counts)
        table = np.stack([counts[n] for n in self.names], axis=1) + 0.5
        self.scores = np.log(table / table.sum(axis=0)).astype(np.float32)

    def word_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of each word under each language, and the text each word is in."""
        data, edges = byte_view(texts)
        plain = LETTERS[data]
        starts, ends = runs(plain != 32, edges)
        owner = np.searchsorted(edges, starts, side="right") - 1
        grams = self.scores[gram_buckets(np.append(plain, np.full(GRAM, 32, np.uint8)), GRAM, BITS)]
        # From the space before a word on, so that word beginnings count; a text's first word has none.
        begin = np.where(starts > edges[owner], starts - 1, starts)
        stop = np.maximum(begin + 1, np.minimum(ends, edges[owner + 1] - GRAM + 1))
        if not len(starts):
            return np.zeros((0, len(self.names)), np.float32), owner
        bounds = np.stack([begin, stop], axis=1).ravel()
        return np.add.reduceat(grams, bounds, axis=0)[::2], owner

    def best(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """The leading language of each text and how sure it is."""
        n = len(texts)
        scores, owner = self.word_scores(texts)
        words = np.bincount(owner, minlength=n)
        alone = np.zeros((n, len(self.names)))
        ceiling = np.zeros(n)
        filled = np.flatnonzero(words)
        if len(filled):
            firsts = (np.cumsum(words) - words)[filled]
            alone[filled] = np.add.reduceat(scores.astype(np.float64), firsts, axis=0)
            ceiling[filled] = np.add.reduceat(scores.max(axis=1).astype(np.float64), firsts)
        top = alone.argmax(axis=1)
        likelihood = alone.max(axis=1)
        sure = 1 / np.exp(alone - likelihood[:, None]).sum(axis=1)
        cost = PENALTY * np.log(words + 1.0)
        # No mixture can beat every word's own best language: only texts with room above the penalty need one.
        for i in np.flatnonzero(ceiling - likelihood > cost):
            begin = int(np.searchsorted(owner, i))
            leader, share = self.mixture(scores[begin : begin + words[i]], alone[i], likelihood[i], cost[i])
            if share:
                top[i], sure[i] = leader, share
        return [self.names[t] for t in top], sure.tolist()

    def mixture(self, scores: np.ndarray, alone: np.ndarray, single: float, cost: float) -> tuple[int, float]:
        """Leader and its share in the best set of two or more languages, or a zero share if one is better."""
        shift = scores.max(axis=1, keepdims=True)
        chance = np.exp(scores - shift)
        base = float(shift.sum(dtype=np.float64))
        chosen = [int(alone.argmax())]
        best, result = single, (0, 0.0)
        while len(chosen) < len(self.names):
            # Next comes the language that explains best what the chosen ones explain worst.
            gain = np.maximum(chance - chance[:, chosen].max(axis=1, keepdims=True), 0).sum(axis=0)
            chosen.append(int(gain.argmax()))
            if gain.max() <= 0:
                break
            share = np.full(len(chosen), 1 / len(chosen), dtype=np.float32)
            own = chance[:, chosen]
            for _ in range(ROUNDS):
                part = own * share
                part /= part.sum(axis=1, keepdims=True) + 1e-30
                share = part.mean(axis=0)
            value = base + float(np.log(own @ share + 1e-30).sum(dtype=np.float64)) - cost * (len(chosen) - 1)
            if value <= best:
                break
            best, result = value, (chosen[int(share.argmax())], float(share.max()))
        return result


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score`` (0 to 1), learned from ``labelled`` ``(lang, text)``.

    Texts that are null or have no letter get ``und`` and 0, and so does every
    text if nothing was learned. Labels that are null teach nothing. Existing
    columns with the names of the new ones are replaced.
    """
    counts = count_grams(labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()))
    load = shared(docs.sparkSession, counts)

    def make():
        counts = load()
        model = LanguageMixture(counts) if counts else None

        def compute(texts: pa.Array) -> dict:
            known = [model is not None and has_letter(t) for t in texts.to_pylist()]
            names, scores = model.best(texts) if model else ([NONE] * len(texts), [0.0] * len(texts))
            return {
                "lang_pred": [n if k else NONE for n, k in zip(names, known, strict=True)],
                "score": [min(1.0, s) if k else 0.0 for s, k in zip(scores, known, strict=True)],
            }

        return compute

    return annotate(docs, make, "lang_pred string, score double")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Per document its predicted language; a third of the documents, by a hash of the id, is never learned from."""
    configure(spark)
    fold = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, base, "documents").select("doc_id", "lang", "text", fold.alias("held_out"))
    return identify(docs.drop("lang"), docs.where(~F.col("held_out"))).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
