"""The corpus operators applied to whole tables, one function per job.

Each takes a session and a folder of tables and returns a DataFrame with one
row per document, query result or url.  Vocabularies are read from the folder
named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm import language, nearduplicates, neighbours, packing, pieces, repeats, secrets, simhash, tokenfile, topk, urls
from dockpulse.llm.words import vocabulary_path
from dockpulse.session import run_dir, shared_dir, table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder; checkpoints go to the shared folder."""
    shared_dir(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document through the sentencepiece vocabulary and back: number of
    ids and digests of the ids and of the decoded text, to verify a
    tokenized corpus against its source."""
    coded = pieces.piece_round_trip(table(spark, tables_dir, "documents"), vocabulary_path("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        "n_disagreements",
    )


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind and their positions."""
    found = secrets.with_secret_spans(table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.col("secret_spans")
    base = F.filter(spans, lambda s: s["kind"] != "checked")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [
        (F.size(spans) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.span_list(base).cast("binary"), 256).alias("base_sha256"),
        secrets.span_list(spans).alias("spans"),
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = table(spark, tables_dir, "documents")
    found = language.identify_languages(docs, ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits", "rejected")


#: Hosts and paths of the default url policy.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(table(spark, tables_dir, "pages"), rules)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 1,024 ids: one
    row per piece with a checksum of its ids."""
    pieces_ = packing.pack_documents(table(spark, tables_dir, "documents"), vocabulary_path("byte_bpe_50k.json"))
    return pieces_.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "tier", "step_group"
    )


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed ids, read them back, and return each
    document's place and a checksum of its ids as read."""
    path = f"{run_dir(spark, 'token-file')}/ids"
    tokenfile.write_token_file(table(spark, tables_dir, "documents"), vocabulary_path("byte_bpe_50k.json"), path)
    stored = tokenfile.read_token_file(spark, path).select(
        "part", "block", "doc_id", "start_in_block", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
    return stored.join(tokenfile.block_starts(spark, path), ["part", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("start_in_block")).alias("start"), "n_tokens", "ids_crc32"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles; the
    first of each group is the one to keep."""
    return nearduplicates.near_duplicates(table(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and groups whose fingerprints differ in
    three bits or fewer."""
    return simhash.simhash_duplicates(table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of an earlier one,
    and a digest of what remains."""
    cut = repeats.remove_repeats(table(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


#: Vectors whose id is a multiple of this are the queries of a search.
QUERY_EVERY = 100
MATCHES = 10


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector, the ten with the highest inner product,
    components as whole numbers of 1,024ths."""
    vectors = table(spark, tables_dir, "embeddings")
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 1024).cast("double")))
    scaled = vectors.select("vec_id", whole.alias("embedding"))
    return topk.search_top_k(scaled, scaled.where(F.col("vec_id") % QUERY_EVERY == 0), MATCHES)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector, the ten nearest others that are found."""
    vectors = table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), MATCHES)
