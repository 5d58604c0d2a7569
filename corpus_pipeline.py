"""Clean a corpus of documents and encode it for training, in five stages.

Documents of no known language go; lines that an earlier document holds are dropped; one
document of each near-duplicate group stays; documents that hold benchmark items go; the
rest is encoded. Each stage works on all that the one before kept and is written as Parquet,
so a run that breaks off loses one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.decontaminate import without_items
from salesmart.llm.jobs import PIECE_MODEL, documents, tokenizer_file
from salesmart.llm.language_id import learn_languages, with_known_language
from salesmart.llm.line_index import LineIndex
from salesmart.llm.piece_tokens import encode_and_decode
from salesmart.llm.simhash import one_per_group
from salesmart.session import new_work_folder


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of the languages that their labels teach."""
    return with_known_language(docs, learn_languages(docs))


def first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each long line only in the document with the smallest doc_id that holds it.

    Documents stay, also those that this leaves without text.
    """
    index = LineIndex(spark, new_work_folder(spark, "lines"))
    index.add(docs, batches=2)
    return index.deduplicate(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_per_group(docs, words=4, distance=4)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which no benchmark item occurs."""
    return without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ids of each text's pieces and the text that they decode to."""
    return encode_and_decode(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("language", known_languages),
    ("lines", first_lines),
    ("near-duplicates", distinct_documents),
    ("benchmarks", clean_of_benchmarks),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the result is read from the last one's files."""
    docs = documents(spark, sf_dir)
    folder = new_work_folder(spark, "corpus")
    for i, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}-{name}")
        docs = spark.read.parquet(f"{folder}/{i}-{name}")
    return docs
