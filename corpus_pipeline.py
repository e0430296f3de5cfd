"""From raw documents to packed training sequences.

Five stages, each reading what the one before it has stored:

1. language: texts that are in none of the corpus's languages go;
2. near duplicates: one document of each group of near copies stays;
3. repeats: passages that an earlier document has are cut from later ones;
4. secrets: credentials are replaced by a mark;
5. packing: what remains becomes training sequences.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm import language, nearduplicates, packing, queries, repeats, secrets
from dockpulse.llm.stored import last_stored, stored
from dockpulse.llm.words import vocabulary_path


def row_key() -> Column:
    """Tells rows apart that share an id, or have none."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def keyed(docs: DataFrame) -> DataFrame:
    """``key`` and ``row``, which holds all columns: no name can clash."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The documents with another text, and its length where they have one."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text reads like one of the languages in ``lang``."""
    texts = docs.select(row_key().alias("key"), "doc_id", "text", "lang")

    def rejected() -> DataFrame:
        found = language.identify_languages(texts, ~queries.held_out(), id_column="key")
        return found.where("rejected").select(F.col("doc_id").alias("key")).distinct()

    return keyed(docs).join(last_stored(rejected, "rejected"), "key", "left_anti").select("row.*")


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.
    Of rows that repeat an id and a text, one stays."""
    texts = docs.select(row_key().alias("doc_id"), "text")

    def copies() -> DataFrame:
        return nearduplicates.near_duplicates(texts).where("not kept").select(F.col("doc_id").alias("key")).distinct()

    return keyed(docs).join(last_stored(copies, "copies"), "key", "left_anti").dropDuplicates(["key"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has.  A character
    that a cut splits goes, too, and so does a document that is cut away whole."""

    def cuts() -> DataFrame:
        cut = repeats.remove_repeats(docs).where("size(removed) > 0")
        whole = F.expr("replace(make_valid_utf8(cast(kept as string)), '\ufffd', '')")
        return cut.select(F.struct("doc_id", "text_crc32").alias("key"), whole.alias("rest")).dropDuplicates(["key"])

    own = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
    rows = docs.select(own.alias("key"), F.struct("*").alias("row"))
    joined = rows.join(last_stored(cuts, "cuts"), "key", "left").where("rest is null or rest <> ''")
    row = F.col("row").withField("text", F.coalesce("rest", "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.when(F.col("rest").isNull(), F.col("row.n_chars")).otherwise(F.length("rest").cast("long")))
    return joined.select(row.alias("row")).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts with every credential replaced by a mark."""
    return with_text(secrets.redact_secrets(docs), F.col("text")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training sequences, one row per piece of a document with its ids."""
    return packing.pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_first_of_near_duplicates),
    ("repeats", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
