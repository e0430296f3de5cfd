"""Language identification with character language models.

One interpolated Kneser-Ney model of four-character grams is estimated per
language from counts over all training texts.  The grams of all languages are
stored as sorted arrays of 64-bit keys, and a text goes to the language with
the lowest cross-entropy per character.  A text is rejected if even that is
far above what training texts of its language and length show.

Probabilities are computed over all grams.  The scoring tables then leave out a
gram that makes up less than one part in ``MAX_GRAMS`` of its language's grams of
that length, so at most that many of a length remain, however large the corpus
is.  Those that stay keep their probability; the mass of the others goes to the
shorter gram.

A null text, or one without a letter, is ``und`` with score 0 and is
rejected.  A language needs at least one training text with a letter.  With no
training text at all every text is ``und``.  Repeated rows count as often as
they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.stored import stored
from dockpulse.llm.words import text_slices

ORDER = 4
MAX_GRAMS = 1 << 20
DISCOUNT = 0.75
UNKNOWN = "und"
#: A text is rejected if its cross-entropy is so many standard deviations, and
#: so many bits, above its language's mean.  A text of which a part is in another
#: language stays below that; one in an unknown language or of random letters does not.
REJECT_DEVIATIONS, REJECT_BITS = 6.0, 3.0
#: Characters after which a text's evidence counts no further in its score.
SCORE_CHARS = 40
#: Characters of a text that is long enough to show how texts differ beyond chance.
LONG_TEXT = 500

#: Bytes of text scored at once.
SLICE = 2 << 20

SPACE = 0x20
BITS = 16
_MASKS = [np.uint64((1 << (BITS * n)) - 1) for n in range(ORDER + 1)]


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased characters of all texts, each text after three spaces, as
    16-bit codes, and the bounds of the texts.  White space, digits and ASCII
    punctuation count as spaces."""
    lowered = [t.lower() for t in pc.fill_null(texts, "").to_pylist()]
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered))
    pad = " " * (ORDER - 1)
    codes = np.frombuffer((pad + pad.join(lowered)).encode("utf-32-le", "replace"), np.uint32).copy()
    plain = np.full(128, SPACE, dtype=np.uint32)
    plain[97:123] = np.arange(97, 123)
    ascii_ = codes < 128
    codes[ascii_] = plain[codes[ascii_]]
    codes = (codes ^ (codes >> 16)) & 0xFFFF
    stops = np.cumsum(sizes + ORDER - 1)
    return codes.astype(np.uint64), np.stack([stops - sizes, stops])


def _gram_keys(codes: np.ndarray) -> np.ndarray:
    """The four characters that end at each position, in one integer."""
    keys = codes.copy()
    for back in range(1, ORDER):
        keys[back:] |= codes[:-back] << np.uint64(BITS * back)
    return keys


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their summed counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def gram_counts(docs: DataFrame, text_column: str, language_column: str) -> DataFrame:
    """How often each gram occurs in each language: ``lang, gram, n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for first, part in text_slices(batch.column(0), SLICE):
                langs = batch.column(1).slice(first, len(part)).dictionary_encode()
                codes, (starts, stops) = _characters(part)
                keys, labels = _gram_keys(codes), langs.indices.to_numpy(zero_copy_only=False)
                owner = np.full(len(codes), -1, dtype=np.int32)
                sizes = stops - starts
                inside = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
                owner[inside] = np.repeat(labels, sizes)
                for k, lang in enumerate(langs.dictionary.to_pylist()):
                    own = keys[owner == k]
                    parts = held.setdefault(lang, [])
                    parts.append(_summed(own, np.ones(len(own), dtype=np.int64)))
                    if len(parts) > 8:
                        held[lang] = [_summed(*map(np.concatenate, zip(*parts)))]
        for lang, parts in held.items():
            keys, counts = _summed(*map(np.concatenate, zip(*parts)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)],
                ["lang", "gram", "n"],
            )

    counted = docs.select(text_column, language_column).mapInArrow(run, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class KneserNey:
    """One language's model: per order, sorted keys with probabilities, and
    sorted contexts with the share that goes to the next shorter gram."""

    grams: list[np.ndarray]
    probabilities: list[np.ndarray]
    contexts: list[np.ndarray]
    shares: list[np.ndarray]

    @classmethod
    def of(cls, sizes: np.ndarray, keys: np.ndarray, own: np.ndarray, lower: np.ndarray) -> KneserNey:
        """From grams of all lengths with their probabilities and those of the
        grams that are one character shorter."""
        model = cls([], [], [], [])
        for n in range(1, ORDER + 1):
            chosen = np.flatnonzero(sizes == n)
            chosen = chosen[np.argsort(keys[chosen])]
            grams, heads = keys[chosen], keys[chosen] >> np.uint64(BITS)
            contexts, told = _summed(heads, own[chosen])
            # what a context's grams leave is shared out like the shorter grams that they leave
            shares = (1 - told) / np.maximum(1 - _summed(heads, lower[chosen])[1], 1e-12)
            model.grams.append(grams)
            model.probabilities.append(own[chosen])
            model.contexts.append(contexts)
            model.shares.append(np.clip(shares, 1e-9, None))
        return model

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Probability of each gram's last character after the others, with
        as many characters as the model has orders."""
        value = np.full(len(keys), 1.0 / (1 << BITS))
        for n, (grams, own, contexts, shares) in enumerate(
            zip(self.grams, self.probabilities, self.contexts, self.shares), start=1
        ):
            if not len(grams):
                continue
            short = keys & _MASKS[n]
            heads = short >> np.uint64(BITS)
            at = np.minimum(np.searchsorted(contexts, heads), len(contexts) - 1)
            value = np.where(contexts[at] == heads, shares[at] * value, value)
            at = np.minimum(np.searchsorted(grams, short), len(grams) - 1)
            value = np.where(grams[at] == short, own[at], value)
        return value


def gram_probabilities(counts: DataFrame, max_grams: int = MAX_GRAMS) -> DataFrame:
    """``lang, size, gram, own, lower`` from the counts of the longest grams:
    each gram's interpolated probability after its context, and that of the gram
    without its first character.  Shorter grams count in how many different grams
    they end.  Left out are the rare ones, after all have been counted."""
    short = lambda n: F.col("gram").bitwiseAND(F.lit((1 << BITS * n) - 1))
    levels = {ORDER: counts}
    for n in range(ORDER - 1, 0, -1):
        levels[n] = levels[n + 1].groupBy("lang", short(n).alias("gram")).agg(F.count("*").alias("n"))
    kept, below = None, None
    for n in range(1, ORDER + 1):
        context = Window.partitionBy("lang", F.shiftrightunsigned("gram", BITS))
        rows = levels[n].withColumns({"total": F.sum("n").over(context), "kinds": F.count("*").over(context)})
        if below is None:
            rows = rows.withColumn("lower", F.lit(1.0 / (1 << BITS)))
        else:
            rows = rows.withColumn("tail", short(n - 1)).join(below, ["lang", "tail"])
        own = (F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col("kinds") * F.col("lower")) / F.col("total")
        rows = stored(rows.select("lang", "gram", "n", own.alias("own"), "lower"), "grams")
        below = rows.select("lang", F.col("gram").alias("tail"), F.col("own").alias("lower"))
        totals = rows.groupBy("lang").agg(F.sum("n").alias("total")).withColumn("langs", F.expr("count(*) over ()"))
        often = rows.join(totals, "lang").where(F.col("n") * max_grams >= F.col("total") * F.col("langs"))
        often = often.select("lang", F.lit(n).alias("size"), "gram", "own", "lower")
        kept = often if kept is None else kept.union(often)
    return kept


def fit_language_models(counts: DataFrame, max_grams: int = MAX_GRAMS) -> dict[str, KneserNey]:
    """A model per language from ``lang, gram, n``.

    At most ``max_grams`` rows of each length reach the driver.
    """
    table = gram_probabilities(counts, max_grams).toArrow()
    names = np.array(table.column("lang").to_pylist(), dtype=object)
    sizes, keys, own, lower = (table.column(c).to_numpy() for c in ("size", "gram", "own", "lower"))
    keys = keys.view(np.uint64)
    return {
        lang: KneserNey.of(*(column[names == lang] for column in (sizes, keys, own, lower))) for lang in sorted(set(names.tolist()))
    }


def score_languages(docs: DataFrame, models: dict[str, KneserNey], id_column: str, text_column: str, keep: list[str] = []) -> DataFrame:
    """Best language, its cross-entropy in bits per character, the number of
    characters and a score from 0 to 1 per text."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs = list(shared.value)
        for batch in batches:
            for first, part in text_slices(batch.column(1), SLICE):
                codes, (starts, stops) = _characters(part)
                distinct, at = np.unique(_gram_keys(codes), return_inverse=True)
                sizes = stops - starts
                bits = np.zeros((len(langs), len(part)))
                for k, lang in enumerate(langs):
                    cost = -np.log2(shared.value[lang].look_up(distinct))
                    sums = np.concatenate([[0.0], np.cumsum(cost[at])])
                    bits[k] = (sums[stops] - sums[starts]) / np.maximum(sizes, 1)
                lettered = pc.match_substring_regex(pc.fill_null(part, ""), r"\p{L}").to_numpy(zero_copy_only=False)
                lettered = lettered & bool(langs)
                best = bits.argmin(axis=0) if langs else np.zeros(len(part), dtype=np.int64)
                lowest = bits.min(axis=0) if langs else np.zeros(len(part))
                odds = np.exp2((lowest - bits) * np.minimum(sizes, SCORE_CHARS)).sum(axis=0)
                names = [langs[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), lettered.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(c.slice(first, len(part)) for i, c in enumerate(batch.columns) if i != 1),
                        pa.array(names, pa.string()),
                        pa.array(np.where(lettered, 1 / np.maximum(odds, 1), 0.0)),
                        pa.array(np.where(lettered, lowest, np.nan), from_pandas=True),
                        pa.array(sizes),
                    ],
                    [*(n for i, n in enumerate(batch.schema.names) if i != 1), "lang_pred", "score", "bits", "n_letters"],
                )

    rows = docs.select(id_column, text_column, *keep)
    others = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != text_column)
    return rows.mapInArrow(run, f"{others}, lang_pred string, score double, bits double, n_letters long")


def identify_languages(
    docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang"
) -> DataFrame:
    """Predicted language of every text, learned from the rows where
    ``training`` holds and the language is known.

    Returns the id, ``is_training``, ``lang_pred``, ``score``, ``bits`` per
    character and ``rejected``.
    """
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(text_column).alias("text"),
        F.when(training & F.col(text_column).isNotNull(), F.col(language_column)).alias("known"),
        F.coalesce(training, F.lit(False)).alias("is_training"),
    )
    counts = stored(gram_counts(rows.where("known is not null"), "text", "known"), "gram-counts")
    models = fit_language_models(counts)
    scored = stored(score_languages(rows, models, "doc_id", "text", ["known", "is_training"]), "scored-texts")
    # one row per language; by chance, short texts vary with 1/sqrt(length); long ones vary by subject
    bits, size = F.col("bits"), F.col("n_letters")
    short, long = size < LONG_TEXT, size >= LONG_TEXT
    usual = (
        scored.where("known = lang_pred and n_letters > 0")
        .groupBy(F.col("lang_pred").alias("lang"))
        .agg(
            F.avg("bits").alias("mean"),
            F.avg(F.when(short, size)).alias("n"),
            F.avg(F.when(short, size * bits)).alias("nb"),
            F.avg(F.when(short, size * bits * bits)).alias("nbb"),
            F.coalesce(F.var_pop(F.when(long, bits)), F.lit(0.0)).alias("between"),
        )
        .select(
            "lang",
            "mean",
            "between",
            F.coalesce(F.expr("nbb - 2 * mean * nb + mean * mean * n"), F.lit(1.0)).alias("chance"),
        )
    )
    spread = F.sqrt(F.col("between") + F.greatest("chance", F.lit(1.0)) / F.greatest(size, F.lit(1)))
    above = F.col("bits") > F.col("mean") + F.greatest(REJECT_DEVIATIONS * spread, F.lit(REJECT_BITS))
    return scored.join(F.broadcast(usual), scored["lang_pred"] == usual["lang"], "left").select(
        "doc_id",
        "is_training",
        "lang_pred",
        "score",
        "bits",
        ((F.col("lang_pred") == UNKNOWN) | F.coalesce(above, F.lit(False))).alias("rejected"),
    )
