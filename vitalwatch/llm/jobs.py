"""Runnable jobs over a folder of Parquet tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.llm import bpe, fertility, infill, jaccard, maintext, manifest, mixing, secrets, smallworld, toxicity, urlfilter, vectors, warc
from vitalwatch.llm.storage import shared_folder, use_small_batches

#: The vocabulary used for this corpus, in the folder of tokenizer files.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: The vocabulary, with byte fallback, that texts are measured by.
MEASURE = "piece_bpe_32k.model"
#: Which web addresses may be used: host, start of the path, verdict.
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by at least 90 %."""
    use_small_batches(spark)
    return jaccard.near_duplicate_groups(table(spark, data_dir, "documents"), n=3, percent=90)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's number of BPE tokens, and digests of the ids and of the text decoded from them."""
    ranks = bpe.rank_table(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    decoded = bpe.decode(bpe.encode(table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address may be used, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urlfilter.judged(table(spark, data_dir, "pages").select("page_id", "url"), rules).select("row.page_id", "host", "path", "rule", "verdict")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials."""
    return secrets.scan(table(spark, data_dir, "documents").select("doc_id", "text")).select("row.doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix of sources weighted 5 : 2 : 1 in turn."""
    return mixing.mixed(table(spark, data_dir, "documents"), keep=("doc_id",)).select("row.doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learned from two thirds of the labels; ``held_out`` marks the other third."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, table(spark, data_dir, "labels").where(~held_out))
    scores = toxicity.scored(documents, model)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted", "offending")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared folder and list what reading them back finds."""
    path = shared_folder(spark, "warc")
    warc.write(table(spark, data_dir, "pages"), path)
    header = lambda name: F.col("headers")[name]
    page = lambda name: F.regexp_extract(header(name), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return warc.read(spark, path).where("type <> 'gap'").select(
        page("warc-record-id").alias("page_id"),
        header("warc-payload-length").cast("long").alias("payload_bytes"),
        F.regexp_replace(header("warc-payload-digest"), "^sha1:", "").alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("warc-refers-to").alias("refers_to"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return maintext.extracted(table(spark, data_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return smallworld.near_duplicates(table(spark, data_dir, "embeddings"), least=0.9)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    rows = table(spark, data_dir, "embeddings")
    return vectors.nearest(rows, rows.where("vec_id % 100 = 0"), k=10)


def text_quality(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Which documents are worth keeping, by counts and by how a tokenizer sees their text."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MEASURE)
    rows = fertility.judged(table(spark, data_dir, "documents").select("doc_id", "lang", "text"), vocabulary)
    return rows.select("row.doc_id", *fertility.COUNTS, "base_failed", "kept", "language", "chars_per_token", "byte_share", "entropy")


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document rearranged for fill-in-the-middle training, as digests of the result and of the text rebuilt from it."""
    rows = infill.rearranged(table(spark, data_dir, "documents").select("doc_id", "text"))
    text = infill.restored(F.col("output"), F.col("form"))
    digests = [F.sha2(x.cast("binary"), 256).alias(name) for x, name in ((F.col("output"), "output_sha256"), (text, "restored_sha256"))]
    return rows.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def proved_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof of each document in the dataset's hash tree, and whether it holds after some texts lost their line breaks."""
    rows = table(spark, data_dir, "documents")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    digest = lambda text: F.unhex(manifest.digest_of("doc_id", "source", "lang", "n_chars", text))
    leaves = rows.select(
        manifest.tree_name("source").alias("tree"),
        "doc_id",
        digest(F.col("text")).alias("digest"),
        F.when(changed, digest(F.translate("text", "\n", ""))).alias("tampered"),
    )
    proofs = manifest.proved(leaves, "doc_id").withColumn("fold", manifest.folded(F.coalesce("tampered", "digest"), "path"))
    text = lambda name: F.lower(F.hex(name))
    return proofs.select(
        "doc_id", text("digest").alias("leaf"), text("top").alias("subroot"), text("root").alias("root"),
        F.col("fold.proof").alias("proof_sha256"), F.col("fold.folded").alias("folded_root"), (F.col("fold.folded") == text("root")).alias("verified"),
    )
