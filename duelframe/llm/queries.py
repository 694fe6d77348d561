"""Each operator applied to its whole table: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelframe.functions.storage import stored
from duelframe.llm.codebooks import codebooks_digest, encode_vectors, train_codebooks, with_label_error
from duelframe.llm.dedup import exact_duplicates
from duelframe.llm.language import identify_languages, train_language_model
from duelframe.llm.mixing import mix_sources, text_tokens
from duelframe.llm.packing import pack_documents
from duelframe.llm.passages import remove_repeated_passages
from duelframe.llm.similar import similar_texts
from duelframe.llm.tokenfiles import read_token_files, write_token_files
from duelframe.llm.warc import read_archives, write_archives


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Texts with language and source."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; a check sum stands for each piece's ids."""
    return pack_documents(read_documents(spark, folder)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return read_archives(write_archives(pages), payloads=False).drop("payload")


def find_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document."""
    return exact_duplicates(read_documents(spark, folder))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def mix_levels(docs: DataFrame) -> dict:
    """Levels of the mixing tree: domain, language and source, as far as ``docs`` has these columns."""
    return {name: F.col(column) for name, column in (("domain", "domain"), ("language", "lang"), ("source", "source")) if column in docs.columns}


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """As many tokens as the corpus has, dealt evenly to languages and their sources, with at most four epochs of each."""
    docs = read_documents(spark, folder)
    levels = mix_levels(docs)
    # Each text is read once, for its number of tokens.
    sized = stored(docs.select("doc_id", *levels.values(), text_tokens().alias("tokens")), "sized")
    total = sized.select(F.sum("tokens")).first()[0] or 0
    return mix_sources(sized, levels, budget=float(total), tokens=F.col("tokens")).select("doc_id", "epoch", "lang", "source", "tokens")


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back; a check sum stands for each document's ids."""
    files = write_token_files(read_documents(spark, folder))
    return read_token_files(files).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def group_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine in ten of their three-word shingles."""
    return similar_texts(read_documents(spark, folder), words=3, percent=90)


def encode_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Short codes of all embeddings, from codebooks of 16 entries for each of 8 parts learned from all of them."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    books = train_codebooks(vectors)
    codes = with_label_error(encode_vectors(vectors, books))
    return codes.select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))


def cut_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    return remove_repeated_passages(read_documents(spark, folder))
