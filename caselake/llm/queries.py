"""The operators, each applied to the whole of its table in a folder of ``{table}.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from caselake.session import work_dir
from caselake.llm import exact_copies, language, mixture, near_copies, packing, phrases, pseudonyms, secrets, token_files, vector_search, web_pages

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
MIXTURE_LEVELS = ["domain", "lang", "source"]
#: Weights of domains and languages in the training mixture; everything else weighs 1.
MIXTURE_WEIGHTS = {("crawl",): 2.0, ("curated",): 1.0, ("crawl", "en"): 2.0, ("curated", "en"): 2.0}
#: A demonstration key. Set your own, and keep it secret, to be able to undo pseudonyms.
PSEUDONYM_KEY = b"demonstration key"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 4096 tokens, with a CRC-32 of their ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file())
    crc = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = web_pages.extract_text(_table(spark, folder, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by their id, from which no language model may learn."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train_languages(docs: DataFrame) -> language.LanguageModel:
    return language.train_language_model(docs.where(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a model that has not seen the held-out ones."""
    docs = _table(spark, folder, "documents")
    found = language.identify_language(docs, train_languages(docs))
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("prediction.lang").alias("lang_pred"),
        F.col("prediction.score").alias("score"),
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact_copies.label_copies(_table(spark, folder, "documents"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """As many tokens as there are, mixed by domain, language and source.

    The largest sources of a collection are usually crawls. Here the first source stands for
    them; all others count as curated.
    """
    domain = F.when(F.col("source") == "src0", "crawl").otherwise("curated")
    return mixture.mix(docs.withColumn("domain", domain), MIXTURE_LEVELS, MIXTURE_WEIGHTS)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, and the epochs of them, that a mixture of sources takes."""
    mixed = mix_documents(_table(spark, folder, "documents"))
    return mixed.select("row.doc_id", "row.domain", "row.lang", "row.source", "epoch", "tokens")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts, a digest of the pattern matches, and all spans."""
    found = secrets.scan_secrets(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id",
        *[count(kind) for kind in secrets.KINDS[:3]],
        F.sha2(told(base), 256).alias("base_sha256"),
        told(F.col("secrets")).alias("spans"),
        count("novel"),
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal numbers, dates and addresses replaced by pseudonyms."""
    found = pseudonyms.pseudonymise_documents(_table(spark, folder, "documents"), PSEUDONYM_KEY)
    return found.select("doc_id", "pseudonymised.*")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, over all others."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its number of shingles and its component of near copies."""
    return near_copies.near_copy_components(_table(spark, folder, "documents"))


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back, with a CRC-32 of their ids."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER_FILE), path)
    found = token_files.read_documents(spark, path)
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of each language of the documents."""
    return phrases.best_phrases(_table(spark, folder, "documents"))
